"""Helpers to read, deduplicate, filter and sample a corpus. A corpus directory contains these tables:

documents      doc_id long, text, source, and any other columns
labels         doc_id, quality 0/1, toxic 0/1, for a subset of the documents
benchmark      item_id long, text
conversations  conv_id, turn, role, text
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from marketlens.operators.frames import broadcast_if_small


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, with all columns, as input for operators that compare documents.

    Rows with a null `doc_id` can't be referenced and are dropped. Among rows with the same `doc_id`,
    the one whose text sorts highest is kept. Texts are shuffled only if there are duplicate IDs.
    """
    docs_with_id = docs.where(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        return docs_with_id
    window = Window.partitionBy("doc_id").orderBy(
        desc_nulls_last("row.text"), to_json("row")
    )
    ranked_df = docs_with_id.select("doc_id", struct("*").alias("row")).withColumn(
        "rank", row_number().over(window)
    )
    return ranked_df.where(col("rank") == 1).select("row.*")


def only_documents(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Keep the rows of `docs` whose `doc_id` is in `listed`. Note that `listed` is evaluated twice."""
    return docs.join(broadcast_if_small(listed.select("doc_id")), "doc_id", "left_semi")


def without_documents(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` is in `listed`. Note that `listed` is evaluated twice."""
    return docs.join(broadcast_if_small(listed.select("doc_id")), "doc_id", "left_anti")


def bounded_sample(docs: DataFrame, size: int) -> DataFrame:
    """Deterministically sample up to `size` rows for fitting a small model, taking the lowest `doc_id` hashes."""
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    # Without this prefilter, every task would send its own `size` lowest rows to the global limit.
    candidates = docs.where(hash_fraction * docs.count() <= 2 * size + 100)
    return candidates.orderBy(hash_fraction, "text").limit(size)
