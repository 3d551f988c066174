"""Text statistics, cutoffs, the rule ensemble, the subword model and the pipeline."""

import math
import os

import pytest
from pyspark.sql import functions as F

from keelson.llm import quality_rules, subword_model, text_statistics


def test_text_statistics(spark):
    eight = "a b c d e f g h"
    texts = {1: f"{eight} x {eight}\nline\nline\n \n", 2: "One one two$ |! É", 3: "", 4: None, 5: "a " * 12}
    docs = spark.createDataFrame([(i, text, "kept", 0) for i, text in texts.items()], "doc_id long, text string, words string, n_words int")
    names = ("n_words", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_distinct_words", "n_stutters", "n_lines", "n_dup_lines", "n_repeat_words")
    found = {row["doc_id"]: tuple(row[name] for name in names) for row in text_statistics.add_text_statistics(docs).collect()}
    assert found == {
        1: (19, 25, 0, 0, 0, 10, 1, 3, 1, 16), 2: (4, 14, 2, 1, 2, 4, 0, 1, 0, 0), 3: (0,) * 10, 4: (0,) * 10,
        5: (12, 12, 0, 0, 0, 1, 11, 1, 0, 12)}


@pytest.mark.parametrize("k, n, rate", [(0, 500, 0.01), (3, 900, 0.01), (40, 90, 0.5), (0, 0, 0.1)])
def test_binomial_tail_is_exact(spark, k, n, rate):
    row = spark.createDataFrame([(k, n)], "k long, n long").select(quality_rules.binomial_tail(F.col("k"), F.col("n"), rate)).first()
    exact = sum(math.comb(n, i) * rate**i * (1 - rate) ** (n - i) for i in range(k + 1))
    assert row[0] == pytest.approx(exact if k < n * rate else 1)


def test_only_proven_cutoffs_are_used(spark):
    level = F.when(F.col("id") % 10 == 0, 9).otherwise(F.when(F.col("id") % 1000 == 1, 2).otherwise(0))
    rows = spark.range(20_000).select((F.col("id") % 10 != 0).alias("good"), level.alias("level"),
                                      F.when(F.col("id") < 19_900, "large").otherwise("small").alias("stratum"))
    found = {row["stratum"]: row["cut"] for row in quality_rules.choose_cutoffs(rows).collect()}
    assert found == {"large": 9}  # 90 good documents prove nothing


def test_cutoffs_keep_the_promised_limit(spark):
    """Cutoffs at levels 1 and 2 lose 4 % and 2.1 % of good documents, more than allowed, and would catch more junk."""
    strata, drawn = 400, F.rand(7)
    good = spark.range(strata * 400).select(F.lit(True).alias("good"), (F.col("id") % strata).alias("stratum"), drawn.alias("x"))
    good = good.select("good", "stratum", F.when(F.col("x") < 0.002, 3).when(F.col("x") < 0.021, 2).when(F.col("x") < 0.04, 1).otherwise(0).alias("level"))
    junk = spark.range(strata * 90).select(F.lit(False).alias("good"), (F.col("id") % strata).alias("stratum"), (F.col("id") % 3 + 1).cast("int").alias("level"))
    found = [row["cut"] for row in quality_rules.choose_cutoffs(good.union(junk).checkpoint(), risk=0.05 * strata).collect()]
    assert found.count(3) > 0.8 * strata
    assert len(found) - found.count(3) <= 0.08 * strata  # 5 % and three standard deviations


def test_spelling_sums_over_all_segmentations():
    pieces = ["▁", "▁a", "b", "ab", "▁ab", "bb"]
    model = subword_model.SubwordModel(pieces, subword_model.np.arange(6.0), 9, {b"ab": 4}, 20, 2)

    def ways(text):
        if not text:
            return 1.0
        spelled = math.exp(sum(model.bytes[b] for b in text[0].encode())) * ways(text[1:])
        return spelled + sum(math.exp(log) * ways(text[len(piece):]) for piece, log in model.pieces.items() if text.startswith(piece))

    assert math.exp(model.spell("▁abbé")) == pytest.approx(ways("▁abbé"))
    texts = ["▁abbé", "▁", "▁b▁ab", "▁" + "ab" * 50, "▁😀ab", "▁bb"]
    assert model.spell_all(texts) == pytest.approx([model.spell(text) for text in texts])


def test_pipeline_stages_keep_columns_and_clean_documents(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == first.columns and 0.5 * docs.count() < kept.count() <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_stages_keep_columns_with_clashing_names(spark, data_dir):
    import corpus_pipeline

    folder = os.path.join(data_dir, "sf0.001")
    names = ("score", "n_hit", "masked_text", "n_words", "row", "group")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({name: F.lit(f"own {name}") for name in names})
    for docs_ in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs_, folder)
            assert kept.columns == docs.columns
            assert [tuple(row) for row in kept.select(*names).distinct().collect()] == [tuple(f"own {name}" for name in names)] * (docs_ is docs)
