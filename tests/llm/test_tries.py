"""Fingerprint groups, the conversation trie and spelling variants against brute force on small rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.llm import components, conversation_trie, fingerprints, list_ranking, spelling

LETTERS = "abcdeéß"


def grouped(n, links):
    group = list(range(n))
    for a, b in links:
        if group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if x == high else x for x in group]
    return group


def test_a_bit_is_the_majority_over_shingle_hashes(spark):
    text = "One  two\tthree Ä four five\x0bsix six six six six six"
    words = "one two three Ä four five six six six six six six".split(" ")
    shingles = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)]
    hashes = [row[0] & (2**64 - 1) for row in spark.createDataFrame([(x,) for x in shingles], "x string").select(F.xxhash64("x")).collect()]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprints.fingerprint(text) == expected
    assert fingerprints.fingerprint("A b") == fingerprints.fingerprint(" a\nB ") != 0
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint(" \n") == 0


@pytest.mark.parametrize("leaf", [fingerprints.LEAF, 4])
def test_links_reach_all_near_fingerprints(spark, scratch_dir, monkeypatch, leaf):
    monkeypatch.setattr(fingerprints, "LEAF", leaf)
    chosen = random.Random(4)
    centers = [chosen.getrandbits(64) for _ in range(60)]
    values = list({center ^ sum(1 << bit for bit in chosen.sample(range(64), chosen.randrange(6))) for center in centers for _ in range(5)} | {0, 15, 1 << 63})
    near = [(i, j) for i in range(len(values)) for j in range(i) if (values[i] ^ values[j]).bit_count() <= 4]
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = fingerprints.link_fingerprints(spark.createDataFrame([(x,) for x in signed], "bits long"), scratch_dir).collect()
    place = {value: i for i, value in enumerate(signed)}
    found = [(place[row["key"]], place[row["leader"]]) for row in links]
    assert grouped(len(values), found) == grouped(len(values), near)


def test_fingerprint_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(300))
    docs = spark.createDataFrame([(7, text, 1), (3, text, 2), (3, text, 2), (9, text + " more", 3), (5, None, 4), (4, "", 5), (1, "else", 6)], "doc_id long, text string, bits int")
    found = sorted((row["doc_id"], row["component_id"]) for row in fingerprints.group_by_fingerprint(docs).collect())
    assert found == [(1, 1), (3, 3), (3, 3), (4, 4), (5, 4), (7, 3), (9, 3)]
    assert fingerprints.group_by_fingerprint(docs.limit(0)).count() == 0


def test_frequent_keys_are_looked_up(spark):
    rows = spark.createDataFrame([(i % 7 if i % 2 else 100, i) for i in range(5000)], "key long, value long")
    found = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("value").alias("first"))
    wanted = {key: row for key, *row in found.collect()}
    looked_up = components.look_up(rows, found, "key").collect()
    assert len(looked_up) == 5000 and all([row["n"], row["first"]] == wanted[row["key"]] for row in looked_up)


def test_positions_in_a_list_across_blocks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(list_ranking, "BLOCK_BITS", 3)
    order = list(range(100))
    random.Random(5).shuffle(order)
    order += range(100, 150)
    links = spark.createDataFrame(list(zip(order, order[1:] + [-1])), "item long, next long")
    assert {row["item"]: row["position"] for row in list_ranking.rank(links, scratch_dir).collect()} == {item: at for at, item in enumerate(order)}


def trie_by_brute_force(conversations):
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        inside = [below[child] for child in children[node]]
        below[node] = (sum(x[0] for x in inside) or 1, sum(x[1] for x in inside) + (len(members[node]) - 1) * words)
        ends = ",".join(str(x) for x in members[node] if len(conversations[x]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows[members[node][0], len(node)] = (parent, len(members[node]), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest())
    return rows


def test_conversation_trie(spark):
    # The turns are made up for the test.
    chosen = random.Random(6)
    hello = (("user", "hello there"), ("bot", "hi"))
    conversations = {i * 3000: hello[:chosen.randrange(3)] + tuple((chosen.choice("ab"), "x " * chosen.randrange(3)) for _ in range(chosen.randrange(4))) for i in range(-5, 60)}
    conversations[1] = tuple(("a", str(i % 3)) for i in range(5000))
    conversations |= {2: conversations[1][:4500], 3: (), 4: (("", ""),), 5: (("", "a:b"),), 6: (("a", "b"),), 7: (("", "7"), ("", "7"))}
    rows = [(i, turn, role or None, text or None, 0) for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    rows = [(i, None if turn == 0 else turn, role, text, x) for i, turn, role, text, x in rows] + [(None, 1, "a", "b", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    found = {(row[0], row[1]): tuple(row[2:]) for row in conversation_trie.build_trie(turns, ids).collect()}
    assert found == trie_by_brute_force(conversations)
    assert conversation_trie.build_trie(turns.limit(0)).count() == 0


def edited_once(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark):
    chosen = random.Random(7)
    stems = ["".join(chosen.choices(LETTERS, k=chosen.randrange(7, 11))) for _ in range(40)]
    counts = Counter()
    for stem in stems:
        for times in (150, 12, 12, 2, 1):
            counts[stem] += times
            at = chosen.randrange(len(stem))
            stem = stem[:at] + chosen.choice(["", chosen.choice(LETTERS), stem[at] + chosen.choice(LETTERS)]) + stem[at + 1:]
    words = [word for word, n in counts.items() for _ in range(n)]
    chosen.shuffle(words)
    texts = [" ".join(words[i::20]).replace("a", "A") + ", É1éa short" for i in range(20)] + ["", None]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, word int")
    n = {word: times for word, times in counts.items() if len(word) >= 7 and times >= 2}
    near = {word: sorted((x for x in n if edited_once(word, x)), key=lambda x: (-n[x], x)) for word in n}
    form = {word: near[word][0] if near[word] and n[near[word][0]] >= 10 * n[word] else None for word in n}

    def root(word):
        return root(form[word]) if form[word] else word

    found = {row["word"]: tuple(row[1:]) for row in spelling.group_variants(docs).collect()}
    assert found == {word: (form[word], root(word), n[word], len(near[word]), n.get(form[word])) for word in n}
    assert len({root(word) for word in n}) < len(n)
    assert spelling.group_variants(docs.limit(0)).count() == 0
