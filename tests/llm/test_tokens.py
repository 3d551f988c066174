"""Token ids, token files, packing and token totals against plain encoding of the same texts."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from keelson.llm import packing, token_files, token_ids, token_totals

TEXTS = ["Plain words, and a stop.", "two  spaces\n\n  and lines\n", "tab\tand other  space", "a\x01b \x01", "don't 1234 été É", "", " ", None, "x" * 5000,
         "a <|endoftext|> b", "A <|ENDOFTEXT|> b<|startoftext|>"]
SCHEMA = "doc_id long, text string, n_tokens string"


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    return path, lambda text: plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_by_word_encoding_gives_the_same_ids(name):
    path, plain = tokenizer(name)
    encoded = token_ids.TokenEncoder(path).encode(TEXTS + TEXTS)
    assert [np.frombuffer(packed, "<u4").tolist() for packed in encoded] == [plain(text) for text in TEXTS + TEXTS]


def test_token_files_hold_the_corpus_in_order_of_id(spark, scratch_dir):
    path, plain = tokenizer("byte_bpe_50k.json")
    rows = [(10 - i, text, "clashing name") for i, text in enumerate(TEXTS)] + [(None, "no id", ""), (3, "same id", "")]
    token_files.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(3), f"{scratch_dir}/files", path, end_id=0)
    found = token_files.describe_token_files(spark, f"{scratch_dir}/files").orderBy("start").collect()
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or "")):
        ids = np.array([*plain(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(row) for row in found] == expected


def test_token_files_of_an_empty_table(spark, scratch_dir):
    path, _ = tokenizer("byte_bpe_50k.json")
    token_files.write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch_dir}/files", path)
    assert token_files.describe_token_files(spark, f"{scratch_dir}/files").count() == 0


def test_binary_lengths():
    assert packing.binary_lengths(2048 * 2 + 5) == [2048, 2048, 4, 1]
    assert all(sum(packing.binary_lengths(n, 8)) == n for n in range(40))


def test_packed_pieces_make_up_each_document(spark, scratch_dir):
    path, plain = tokenizer("word_bpe_49k.json")
    rows = [(i, text, "") for i, text in enumerate(TEXTS)]
    found = packing.pack(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/packed", path, end_id=1, longest=64).collect()
    assert len({row["sequence_id"] for row in found}) == len(found)
    for doc_id, text, _ in rows:
        pieces = sorted((row for row in found if row["doc_id"] == doc_id), key=lambda row: row["start"])
        assert np.frombuffer(b"".join(row["ids"] for row in pieces), "<u4").tolist() == [*plain(text), 1]
        assert all(row["length"] in (1, 2, 4, 8, 16, 32, 64) and len(row["ids"]) == 4 * row["length"] for row in pieces)
    assert {row["length"] for row in packing.bucket(spark, f"{scratch_dir}/packed", 64).collect()} == {64}


def test_totals_follow_inserts_revisions_and_deletes(spark, scratch_dir):
    def send(batch, *rows):
        schema = "source string, lang string, tokenizer string, change string, n_tokens long, old_tokens long"
        return token_totals.apply_changes(spark.createDataFrame(rows, schema), scratch_dir, batch)

    assert send("1", ("a", "en", "v1", "insert", 10, None), ("a", "en", "v1", "insert", 5, None), (None, "en", "v1", "insert", None, None))
    assert send("2", ("a", "en", "v1", "revise", 7, 10), ("a", "en", "v1", "delete", 5, None))
    assert not send("2", ("a", "en", "v1", "delete", 7, None))
    found = {tuple(row) for row in token_totals.read_totals(spark, scratch_dir).collect()}
    assert found == {("a", "en", "v1", 1, 7), (None, "en", "v1", 1, 0)}


def test_counted_tokens(spark):
    path, plain = tokenizer("byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, text, "clashing name") for i, text in enumerate(TEXTS)], SCHEMA)
    found = {row["doc_id"]: row["n_tokens"] for row in token_totals.count_tokens(docs, path, "v1").collect()}
    assert found == {i: len(plain(text)) for i, text in enumerate(TEXTS)}
