"""Counts over whole texts that tell prose from junk, as built-in Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
#: Words in a row that count as repeated when they occur twice in a text.
WINDOW = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_distinct_words", "n_stutters", "n_lines",
          "n_dup_lines", "n_repeat_words")


def repeated_words(words: Column, hashes: Column) -> Column:
    """Words inside windows that occur twice or more; ``hashes`` has the hash of the window at each word.

    Sorting (hash, place) puts equal windows side by side, so the work is n log n in the length of the text.
    """
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeats(all_: Column) -> Column:
        return F.filter(all_, lambda x, k: F.coalesce((F.get(all_, k - 1)["h"] == x["h"]), F.lit(False))
                        | F.coalesce((F.get(all_, k + 1)["h"] == x["h"]), F.lit(False)))

    def covered(starts: Column) -> Column:
        lengths = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)

    # one-element arrays name a value, so that it is computed once and not at each use
    starts = F.get(F.transform(F.array(ordered), lambda all_: F.sort_array(F.transform(repeats(all_), lambda x: x["i"]))), 0)
    return F.get(F.transform(F.array(starts), covered), 0)


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the columns named in ``COUNTS`` (long). Null texts count as empty and have zeros; columns of ``docs`` with
    these names are replaced, all others stay."""
    text, words, hashes = F.coalesce("text", F.lit("")), F.col("_words"), F.col("_windows")
    kept = docs.drop(*COUNTS)
    split = kept.withColumns({
        "_words": F.array_remove(F.split(text, SPACE + "+"), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    windows = F.when(F.size(words) >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))
    split = split.withColumn("_windows", F.coalesce(windows, F.array().cast("array<bigint>")))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
        "n_marks": F.regexp_count(text, F.lit(r"[!?]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_stutters": F.size(F.filter(words, lambda word, i: F.coalesce(word == F.get(words, i - 1), F.lit(False)))),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), repeated_words(words, hashes)).otherwise(0),
    }
    return split.select(*(F.col(f"`{name}`") for name in kept.columns), *(value.cast("long").alias(name) for name, value in counts.items()))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))


def ratios() -> dict[str, Column]:
    """Statistics that do not grow with the length of a text, from the counts; 0 for texts without words."""
    return {
        "symbols": _share("n_symbols", "n_words"),
        "marks": _share("n_marks", "n_words"),
        "capitals": _share("n_capitals", "word_chars"),
        "stutters": _share("n_stutters", "n_words"),
        "dup_lines": _share("n_dup_lines", "n_lines"),
        "repeats": _share("n_repeat_words", "n_words"),
    }
