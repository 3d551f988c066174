"""From raw documents to packed training sequences.

Each stage takes (spark, documents, folder of tables) and returns a DataFrame, which is written and read again as the next
stage's documents. All stages but the last return the columns that they were given, unchanged but for masked
texts and their lengths. Null texts count as empty; of repeated rows one stays; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm import decontamination, near_duplicates, packing, rule_ensemble, secret_scan
from keelson.llm.jobs import table, tokenizer_file
from keelson.session import run_folder

#: Documents less likely than this to be good are dropped.
LEAST_QUALITY = 0.7


def with_row(docs: DataFrame) -> DataFrame:
    """Text and whole row, so that a column an operator adds can't replace one of the documents'."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it is fitted on the labelled ones."""
    labelled = rule_ensemble.training_documents(docs, table(spark, folder, "labels"), F.lit(True))
    scored = rule_ensemble.score_documents(with_row(docs), rule_ensemble.fit_rules(labelled))
    return scored.where(F.col("score") >= LEAST_QUALITY).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near duplicates, keep the document with the smallest id."""
    return near_duplicates.first_of_each_group(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat ten words in a row of a benchmark item."""
    found = decontamination.find_benchmark_text(with_row(docs), table(spark, folder, "benchmark"))
    return found.where(F.col("n_hit") == 0).select("row.*")


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mask and count the characters anew."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the remaining documents into training sequences of power-of-two length."""
    return packing.pack(docs, run_folder(spark, "packed"), tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secret scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; the result of each is written to the shared work folder."""
    docs, out = table(spark, folder, "documents"), run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/stage{number}")
        docs = spark.read.parquet(f"{out}/stage{number}")
    return docs
