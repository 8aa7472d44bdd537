"""Line deduplication across documents, using only built-in Spark expressions.

Boilerplate such as menus, footers and licence notices repeats across pages. Lines are shuffled as 128-bit
hashes and counted with partial aggregation. The positions to drop are then joined back to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    length,
    lit,
    md5,
    posexplode,
    sha2,
    size,
    split,
    transform,
    unhex,
)

from marketlens.llm.corpus import deduplicate_by_id, read_table
from marketlens.llm.expressions import ascii_lower, let, or_empty, positions
from marketlens.operators.frames import prepare_lookup, materialize, temporary_tables

MIN_KEY_CHARS = 10
MIN_DOCUMENTS = 2
WHITE_SPACE = " \t\n\v\f\r"


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Deduplicate lines and return each document's `doc_id`, original `n_lines`, `n_dropped` and remaining `text`.

    The deduplication key is the line with ASCII whitespace trimmed and ASCII letters lowercased. If a key
    has at least `min_chars` code points and occurs in at least `min_documents` documents, its lines are
    kept only in the lowest `doc_id` that contains it. Repeats within one document count once.

    Null or empty text counts as one empty line. Missing and duplicate ids are handled by `deduplicate_by_id`.
    """
    doc_lines = deduplicate_by_id(docs).select(
        "doc_id", split(or_empty("text"), "\n").alias("lines")
    )
    with temporary_tables(docs.sparkSession) as materialize_temp:
        drop_positions = materialize(
            _positions_to_drop(
                materialize_temp(_line_hashes(doc_lines, min_chars)), min_documents
            )
        )
    dropped = coalesce("dropped", array().cast("array<int>"))

    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(positions(size(lines)), dropped),
            lambda position: lines[position],
        )

    # Position lists compress too well for file size to show if a broadcast is safe; a hash join avoids sorting texts.
    return doc_lines.join(drop_positions.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        size(dropped).cast("long").alias("n_dropped"),
        array_join(let(col("lines"), filter_lines), "\n").alias("text"),
    )


def _line_hashes(doc_lines: DataFrame, min_chars: int) -> DataFrame:
    stripped = transform("lines", lambda line: btrim(line, lit(WHITE_SPACE)))
    lines = doc_lines.select("doc_id", posexplode(stripped).alias("position", "line"))
    digest = unhex(md5(ascii_lower(col("line"))))
    return lines.where(length("line") >= min_chars).select(
        "doc_id", "position", digest.alias("hash")
    )


def _positions_to_drop(hashes: DataFrame, min_documents: int) -> DataFrame:
    counts = hashes.groupBy("hash").agg(
        count_distinct("doc_id").alias("documents"), F.min("doc_id").alias("keeper")
    )
    duplicate_hashes = prepare_lookup(counts.where(col("documents") >= min_documents))
    duplicate_lines = hashes.join(duplicate_hashes, "hash").where(
        col("doc_id") != col("keeper")
    )
    return duplicate_lines.groupBy("doc_id").agg(
        collect_list("position").alias("dropped")
    )


def line_dedup_digests(
    spark: SparkSession,
    data_dir: str,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_KEY_CHARS,
) -> DataFrame:
    """Deduplicate lines across documents and return each document's line counts and a digest of its remaining text."""
    cleaned = drop_repeated_lines(
        read_table(spark, data_dir, "documents"), min_documents, min_chars
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
