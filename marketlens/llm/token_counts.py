"""Exact token counts, computed by an Arrow UDF that returns only the counts to Spark."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length

from marketlens.functions.numbers import or_zero
from marketlens.llm.corpus import read_table
from marketlens.llm.tokenizer import BatchEncoder

CONTEXT_TOKENS = 2048


def token_count(text: Column | str, encoder: BatchEncoder) -> Column:
    """Return the number of tokens in the full text, or 0 for null."""

    @arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.lengths(texts))

    return n_tokens(text)


def count_tokens(
    docs: DataFrame, encoder: BatchEncoder, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8), `n_tokens` and an `over_limit` flag for each input row.

    Null text is treated as empty. Duplicate rows and rows with a null `doc_id` are included.
    """
    n_bytes = or_zero(octet_length("text")).cast("long")
    counts = docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        token_count("text", encoder).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those that exceed the context length."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        BatchEncoder.load(spark, tokenizer),
        limit,
    )
