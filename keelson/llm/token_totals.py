"""Token totals by source, language and tokenizer version that are kept up to date by changes, not by recounting.

A batch of changes is summed to one signed row for each key and stored under the batch's id. Totals are the sum of all
stored rows. A batch becomes visible by one rename when it is complete, and an id that is there already is not stored
again, so a batch can be sent twice, or again after a failure, without counting twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.text_map import add_text_columns
from keelson.llm.token_ids import encoder

KEYS = ("source", "lang", "tokenizer")


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """Add ``n_tokens`` and ``tokenizer``. Null texts have no tokens."""
    counted = add_text_columns(docs, "n_tokens long", lambda text, _: (len(encoder(tokenizer).encode([text])[0]) // 4,))
    return counted.withColumn("tokenizer", F.lit(version))


def apply_changes(changes: DataFrame, folder: str, batch: str) -> bool:
    """Add a batch to the totals in ``folder``; return False, and change nothing, if it was added before.

    ``changes`` has the keys, ``change`` (insert, delete or revise), ``n_tokens`` and, for revised counts, ``old_tokens``. Null
    keys are keys of their own; null counts are 0. One writer at a time may add a batch of the same id.
    """
    spark = changes.sparkSession
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/batches/batch={batch}")
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(path):
        return False
    sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).when(F.col("change") == "revise", 0)
    known = F.coalesce(sign, F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null")))).cast("int"))
    tokens, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0)) if "old_tokens" in changes.columns else F.lit(0)
    signed = changes.select(*KEYS, known.alias("docs"), F.when(F.col("change") == "delete", -tokens)
                            .when(F.col("change") == "revise", tokens - old).otherwise(tokens).alias("tokens"))
    written = f"{folder}/unfinished/{uuid.uuid4().hex}"
    signed.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).write.parquet(written)
    store.mkdirs(path.getParent())
    if not store.rename(jvm.org.apache.hadoop.fs.Path(written), path):
        raise RuntimeError(f"batch {batch} could not be added")
    return True


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """``docs`` and ``tokens`` for each key that has any."""
    changes = spark.read.parquet(f"{folder}/batches")
    return changes.groupBy(*KEYS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")).where("docs != 0 or tokens != 0")
