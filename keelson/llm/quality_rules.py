"""Reject junk by cutoffs that are proven, on labelled documents, to reject few good ones.

Every statistic has a share that prose seldom passes. A document's excess is the largest multiple of these shares that
it reaches, so one cutoff on the excess tightens all statistics together. For each stratum a cutoff may be used only if an
exact binomial test on the stratum's good labelled documents shows that its true rate of false rejections lies below the
limit. The risk of error is shared among the strata. Within one, cutoffs are tested from the loosest on; test values rise
with strictness, so no further correction is needed. Of the cutoffs that pass, the one that gains most is taken: junk
caught less good documents lost, the loosest where several are equal. Where none passes, nothing is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.text_statistics import ratios

#: Shares that prose seldom passes: symbols, exclamation and question marks and doubled words among words, capitals
#: among letters, repeated lines among lines, and words in repeated windows among words.
USUAL = {"symbols": 0.1, "marks": 0.2, "capitals": 0.1, "stutters": 0.05, "dup_lines": 0.3, "repeats": 0.3}
#: Multiples of these shares that are tried as cutoffs, rising.
CUTOFFS = (0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0, 5.0, 7.0, 10.0, 15.0, 20.0)

#: Strata whose cutoffs are sent to every task; more are joined by a shuffle.
BROADCAST_STRATA = 10_000


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """P(X <= successes) for X ~ Binomial(trials, rate), exact, summed from logarithms of the terms.

    From the expected number of successes on it is reported as 1, which no test accepts.
    """
    odds = rate / (1 - rate)
    first = trials * F.log(F.lit(1 - rate))
    start = F.struct(first.alias("term"), F.exp(first).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((trials - i + 1) / i * odds)
        return F.struct(term.alias("term"), (state["sum"] + F.exp(term)).alias("sum"))

    steps = F.when(successes > 0, F.sequence(F.lit(1).cast("long"), successes)).otherwise(F.array().cast("array<bigint>"))
    return F.when(successes >= trials * rate, 1.0).otherwise(F.aggregate(steps, start, add, lambda state: state["sum"]))


def level() -> Column:
    """How many of the cutoffs the document exceeds."""
    excess = F.greatest(*(share / USUAL[name] for name, share in ratios().items()))
    return F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda cutoff: excess > cutoff))


def choose_cutoffs(labelled: DataFrame, limit: float = 0.02, risk: float = 0.05) -> DataFrame:
    """One row for each ``stratum`` that has a proven cutoff, with ``cut``: the level from which documents are rejected.

    ``labelled`` has ``stratum``, ``good`` (boolean) and ``level``. With probability 1 - ``risk`` no stratum loses more
    than ``limit`` of its good documents.
    """
    counted = labelled.groupBy("stratum", "level").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    whole = Window.partitionBy("stratum")  # a row for each level at most
    above = whole.orderBy(F.desc("level"))
    tested = counted.select("stratum", "level", F.sum("good").over(whole).alias("n_good"),
                            F.sum("good").over(above).alias("lost"), F.sum("bad").over(above).alias("caught"))
    strata = tested.agg(F.count_distinct("stratum").alias("strata"))
    passed = (tested.crossJoin(F.broadcast(strata))  # one row
              .where((F.col("level") > 0) & (F.col("caught") > F.col("lost")))
              .where(binomial_tail(F.col("lost"), F.col("n_good"), limit) <= F.lit(risk) / F.col("strata")))
    return passed.groupBy("stratum").agg(F.max_by("level", F.struct(F.col("caught") - F.col("lost"), "level")).alias("cut"))


def judge(counted: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents that have text statistics.

    Texts of under 20 words, or with over 30 % of their words in repeated windows, always fail. ``labels`` has doc_id and
    ``quality`` (1: good, 0: junk; null or conflicting labels are left out). A null stratum counts as an empty one.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rated = counted.drop("base_failed", "kept").withColumns({
        "base_failed": failed, "_stratum": F.coalesce(F.col(stratum).cast("string"), F.lit("")), "_level": level()})
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("low"), F.max("quality").alias("high")).where("low = high")
    labelled = (rated.where(~F.col("base_failed")).select("doc_id", "_stratum", "_level").join(known, "doc_id")
                .select(F.col("_stratum").alias("stratum"), (F.col("low") == 1).alias("good"), F.col("_level").alias("level")))
    cuts = choose_cutoffs(labelled).select(F.col("stratum").alias("_stratum"), F.col("cut").alias("_cut")).checkpoint()
    if cuts.count() <= BROADCAST_STRATA:  # else a language that holds most documents would meet in one task
        cuts = F.broadcast(cuts)
    over = F.coalesce(F.col("_level") >= F.col("_cut"), F.lit(False))
    return rated.join(cuts, "_stratum", "left").withColumn("kept", ~F.col("base_failed") & ~over).drop("_stratum", "_level", "_cut")
