"""Merge sorted runs of strings without comparing a common prefix twice."""

from __future__ import annotations


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that agree in their first ``known`` bytes."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    low, high = known, end
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_code(strings: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Sorted strings as the prefix length each shares with the one before, the joined rests, and where each rest ends."""
    shared = [0, *(common_prefix(a, b, 0) for a, b in zip(strings, strings[1:]))][:len(strings)]
    rests, ends, end = [], [], 0
    for string, prefix in zip(strings, shared):
        rests.append(string[prefix:])
        end += len(string) - prefix
        ends.append(end)
    return shared, b"".join(rests), ends


def front_decode(shared: list[int], rest: bytes, ends: list[int]) -> list[tuple[bytes, int]]:
    """The strings again, each with its shared prefix length."""
    strings, before, start = [], b"", 0
    for prefix, end in zip(shared, ends):
        before = before[:prefix] + rest[start:end]
        strings.append((before, prefix))
        start = end
    return strings


def merge_runs(runs: list[list[tuple[bytes, int]]]) -> tuple[list[bytes], list[int], list[tuple[int, int]]]:
    """Merge decoded runs by a loser tree; return the strings in order, the prefix length each shares with the one
    before, and where each came from (run, place).

    Every run's head carries the length of the prefix that it shares with the last string put out. Of two heads, the one
    that shares more is smaller; only heads that share equally much are compared, from that length on. A node of the tree
    keeps the loser of its match, with the prefix length that it shares with the winner.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    heads = [0] * len(runs)
    losers: list[tuple[int, int] | None] = [None] * leaves  # run and shared length; None: a run at its end

    def play(a: tuple[int, int] | None, b: tuple[int, int] | None) -> tuple:
        """Winner and loser."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        x, y = runs[a[0]][heads[a[0]]][0], runs[b[0]][heads[b[0]]][0]
        shared = common_prefix(x, y, a[1])
        return (a, (b[0], shared)) if x[shared:shared + 1] <= y[shared:shared + 1] else (b, (a[0], shared))

    winners: list = [None] * leaves + [(run, 0) if run < len(runs) and runs[run] else None for run in range(leaves)]
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    strings, prefixes, sources = [], [], []
    while winner is not None:
        run, shared = winner
        strings.append(runs[run][heads[run]][0])
        prefixes.append(shared)
        sources.append((run, heads[run]))
        heads[run] += 1
        winner = (run, runs[run][heads[run]][1]) if heads[run] < len(runs[run]) else None
        node = (leaves + run) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
    return strings, prefixes, sources
