"""Recovery of CSV records that are not valid UTF-8."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, decode, lit, make_valid_utf8, translate, when

from marketlens.functions.csv_fields import has_multibyte, is_utf8, record_text
from marketlens.operators.frames import prepare_lookup
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import CSV_RECORDS
from marketlens.sources.stored_table import store

# Spark can decode ISO-8859-1, which differs from Windows-1252 only in these bytes.
WINDOWS_ONLY_BYTES = bytes(range(0x80, 0xA0))


def decode_windows_1252(raw_bytes: Column) -> Column:
    """Decode bytes as Windows-1252. Its five unassigned bytes become U+FFFD."""
    latin1_chars, cp1252_chars = (
        WINDOWS_ONLY_BYTES.decode(codec, errors="replace")
        for codec in ("latin-1", "cp1252")
    )
    return translate(decode(raw_bytes, "ISO-8859-1"), latin1_chars, cp1252_chars)


def repair_records(records: DataFrame) -> DataFrame:
    """Return the invalid UTF-8 records with their file's `assumed_encoding`, `repaired_text` and a `lossy` flag.

    A file with at least one valid multi-byte data record is treated as partially corrupted UTF-8.
    Any other file is assumed to be Windows-1252.
    """
    is_valid_multibyte = (col("record_no") > 0) & is_utf8() & has_multibyte()
    utf8_files = (
        records.where(is_valid_multibyte)
        .select("file_name", lit("utf-8").alias("assumed_encoding"))
        .distinct()
    )
    utf8_text = when(col("assumed_encoding") == "utf-8", make_valid_utf8(record_text()))
    return (
        records.where(~is_utf8())
        .join(prepare_lookup(utf8_files), "file_name", "left")
        .fillna("windows-1252", "assumed_encoding")
        .withColumn(
            "repaired_text", utf8_text.otherwise(decode_windows_1252(col("raw_bytes")))
        )
        .withColumn("lossy", col("repaired_text").contains("\N{REPLACEMENT CHARACTER}"))
    )


def repair_delivery(records: DataFrame, output_dir: str) -> DataFrame:
    """Write the repairs and a valid UTF-8 copy of the whole delivery, then return the repairs.

    `output_dir` can then be used as the `data_dir` for validation and load jobs.
    """
    repairs = store(repair_records(records), f"{output_dir}/repairs")
    repaired_records = repairs.withColumn(
        "raw_bytes", col("repaired_text").cast("binary")
    ).select(records.columns)
    store(
        records.where(is_utf8()).unionByName(repaired_records),
        f"{output_dir}/{CSV_RECORDS.name}",
    )
    return repairs.select(
        "record_id", "file_name", "assumed_encoding", "repaired_text", "lossy"
    )


def repair_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair CSV records with invalid encoding, distinguishing Windows-1252 files from corrupted UTF-8 files."""
    return repair_delivery(
        Marketplace.at(spark, data_dir).csv_records,
        output_dir or new_shared_path(spark, "repaired"),
    )
