"""Jobs over the corpus tables: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import (
    decontamination,
    fingerprints,
    near_duplicates,
    packing,
    quality_rules,
    repeated_text,
    rule_ensemble,
    secret_scan,
    subword_model,
    text_statistics,
    token_files,
    token_totals,
)
from keelson.llm.components import look_up
from keelson.session import run_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as flat token files and report each document's place in them."""
    out = run_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), out, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.describe_token_files(spark, out)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the corpus into sequences of power-of-two length and report each piece with a checksum of its ids."""
    packed = packing.pack(table(spark, folder, "documents"), run_folder(spark, "packed"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its words that repeat ten words of a benchmark item, and the items they come from."""
    found = decontamination.find_benchmark_text(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many credentials of each certain kind it holds, and where all reported parts stand."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))

    def count(kind: str):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    certain = F.filter("spans", lambda span: span["kind"].isin(*secret_scan.CERTAIN))
    return found.select("doc_id", *map(count, secret_scan.CERTAIN), F.sha2(places(certain), 256).alias("base_sha256"),
                        places(F.col("spans")).alias("spans"))


def _remainder(parts: int):
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(parts))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a rule ensemble fitted on labels; a quarter of the documents is held out for measuring."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = rule_ensemble.fit_rules(rule_ensemble.training_documents(docs, labels, _remainder(4) != 2))
    scored = rule_ensemble.score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by fixed rules and by cutoffs that are proven to reject few good documents."""
    counted = text_statistics.add_text_statistics(table(spark, folder, "documents").select("doc_id", "lang", "text")).drop("text")
    counted.write.parquet(out := run_folder(spark, "text-statistics"))  # read twice below, and small
    judged = quality_rules.judge(spark.read.parquet(out), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, what stays when every 400-byte string that also starts elsewhere is removed."""
    cut = repeated_text.remove_repeated_text(table(spark, folder, "documents"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a subword model and a word model, both learned from four fifths of the documents."""
    return subword_model.score_texts(table(spark, folder, "documents"), _remainder(5) == 1, tokenizer_file("piece_bpe_32k.model"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the smallest doc_id among its near duplicates, its own where it has none, and their number."""
    groups = near_duplicates.group_near_duplicates(table(spark, folder, "documents"))
    sizes = groups.groupBy("group").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n"))
    return look_up(groups, sizes, "group").select("doc_id", "class_id", F.col("n").alias("class_size"))


def source_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the corpus by source, language and tokenizer, from a batch of inserts that is sent twice."""
    counted = token_totals.count_tokens(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), "byte_bpe_50k")
    out = run_folder(spark, "token-totals")
    for _ in range(2):  # as after a failure; the second time nothing is counted
        token_totals.apply_changes(counted.withColumn("change", F.lit("insert")), out, "documents")
    return token_totals.read_totals(spark, out)


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document its SimHash fingerprint and the smallest doc_id that links of near fingerprints lead to."""
    groups = fingerprints.group_by_fingerprint(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
