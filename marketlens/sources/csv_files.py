"""Read CSV files into raw records and write them back, preserving every byte.

A file's table is inferred from its name, falling back to its folder's name, as in `customers.csv`,
`Shop_Customers_00003.csv.gz` or `customers/2024.csv`. Only line feeds outside quotes end a record, so
a file is rejected if it has unbalanced quotes or a record longer than `MAX_RECORD_BYTES`. File size
affects read parallelism, but never the parsed records or whether the file is rejected.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    create_map,
    decode,
    encode,
    explode,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from marketlens.functions.csv_fields import column_names
from marketlens.functions.numbers import or_zero
from marketlens.operators.frames import spread
from marketlens.sources.folders import Folder
from marketlens.sources.schemas import ORDERS, TABLES_BY_NAME, Table
from marketlens.sources.stored_table import HIVE_DEFAULT_PARTITION

BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# Maps the names recognised in file paths to table names.
TABLE_ALIASES = {**{name: name for name in TABLES_BY_NAME}, "orders": ORDERS.name}

MAX_RECORD_BYTES = 16 * 1024 * 1024

# Spark's line reader decompresses files with these extensions. Their byte-order mark is not preserved.
COMPRESSED_SUFFIX_PATTERN = r"\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"

RECORDS_PER_PIECE = 100_000

# Matches everything up to the next line feed outside quotes.
RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'

# This encoding maps each byte to one character, so a regex can run over invalid UTF-8.
BYTE_PRESERVING_ENCODING = "ISO-8859-1"


def write_csv_files(records: DataFrame, folder: str) -> None:
    """Append the records of known tables to `folder` as CSV files, preserving their bytes.

    Each file is written to `table_name=.../first_record=0/file_name=.../part-...`. Large files are
    split into chunks so that no single task has to write a huge file. Every file gets exactly
    one header: its original one, or the declared column names if it has none.
    """
    file_columns = ["table_name", "file_name"]
    known_records = records.where(col("table_name").isin(*TABLES_BY_NAME))
    declared_header = array_join(column_names(), ",").cast("binary")
    original_header = array_max(
        collect_set(when(col("record_no") == 0, col("raw_bytes")))
    )
    header = coalesce(original_header, declared_header).alias("raw_bytes")
    headers = known_records.groupBy(*file_columns).agg(
        lit(0).alias("record_no"), header
    )
    partition_columns = ["table_name", "first_record", "file_name"]
    (
        known_records.where(col("record_no") > 0)
        .select(headers.columns)
        .unionByName(headers)
        .withColumn(
            "first_record", col("record_no") - col("record_no") % RECORDS_PER_PIECE
        )
        .transform(spread, *partition_columns)
        .sortWithinPartitions(*partition_columns, "record_no")
        .select(*partition_columns, col("raw_bytes").cast("string"))
        .write.mode("append")
        .partitionBy(*partition_columns)
        .text(folder, lineSep="\n")
    )


def write_one_file_per_table(records: DataFrame, folder: str) -> dict[str, str]:
    """Write each known table's data records to a single CSV file with its declared header, and return the paths.

    Each file is written by a single task, so prefer `write_csv_files` if multiple files per table are acceptable.
    """
    spark = records.sparkSession
    table_names = spark.range(1, numPartitions=1).select(
        explode(lit(list(TABLES_BY_NAME))).alias("table_name")
    )
    headers = table_names.select(
        "table_name",
        lit(0).alias("record_no"),
        array_join(column_names(), ",").alias("line"),
    )
    data_records = records.where(
        col("table_name").isin(*TABLES_BY_NAME) & (col("record_no") > 0)
    )
    lines = headers.union(
        data_records.select("table_name", "record_no", col("raw_bytes").cast("string"))
    )
    sorted_lines = lines.repartition(
        len(TABLES_BY_NAME), "table_name"
    ).sortWithinPartitions("table_name", "record_no")
    writer = sorted_lines.drop("record_no").write.option("maxRecordsPerFile", 0)
    writer.mode("append").partitionBy("table_name").text(folder, lineSep="\n")
    return {
        name: f"{folder}/table_name={name}/{file_name}"
        for name in TABLES_BY_NAME
        for file_name in Folder(spark, folder).names_in(f"table_name={name}")
    }


def read_csv_files(
    spark: SparkSession,
    path: str,
    whole_file_bytes: int = MAX_RECORD_BYTES,
    crlf: bool = False,
    table: Table | None = None,
) -> DataFrame:
    """Read all records from a file or folder, including headers, into the `raw_csv_records` schema.

    Uncompressed files up to `whole_file_bytes` are split into records by the reading task, avoiding a shuffle.
    If `crlf` is set, a trailing carriage return is stripped from each record. If `table` is set, all files
    are assigned to it. `record_id` is unique within one evaluation but does not imply an order.
    """
    source = _parse_source_metadata(
        lit(table.name)
        if table
        else _infer_table_from_path(Folder(spark, path).depth())
    )
    is_small = col("_metadata.file_size") <= min(whole_file_bytes, MAX_RECORD_BYTES)
    can_read_whole = is_small & ~col("_metadata.file_path").rlike(
        COMPRESSED_SUFFIX_PATTERN
    )
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    records = _split_whole_files(
        files.where(can_read_whole & (col("length") > 0)), source
    )
    if not files.where(~can_read_whole).isEmpty():
        records = records.unionByName(
            _reassemble_records(read_lines(spark.read, path, ~can_read_whole), source)
        )
    if crlf:
        length_without_cr = expr(
            "length(raw_bytes) - int(substr(raw_bytes, -1) = X'0D')"
        )
        records = records.withColumn(
            "raw_bytes", substring("raw_bytes", 1, length_without_cr)
        )
    return _as_raw_records(records)


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    file_filter: Column | str = "true",
) -> DataFrame:
    """Read the lines of the files in `folder` with their file and split metadata, as a batch or a stream."""
    lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines.where(file_filter).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        col("_metadata.file_size").alias("file_size"),
        col("value").alias("line"),
    )


def records_from_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Convert a `read_lines` batch containing complete files of one table to the `raw_csv_records` schema."""
    return _as_raw_records(
        _reassemble_records(lines, _parse_source_metadata(lit(table.name)))
    )


def _split_whole_files(files: DataFrame, source: Column) -> DataFrame:
    text = decode("content", BYTE_PRESERVING_ENCODING)
    terminated_text = when(text.endswith("\n"), text).otherwise(concat(text, lit("\n")))
    validated_text = _value_or_file_error(
        terminated_text, _quote_parity(col("content").cast("string")) == 1
    )
    records = posexplode(regexp_extract_all(validated_text, lit(RECORD_PATTERN), 1))
    return (
        files.select(col("_metadata.file_path").alias("uri"), "content")
        .withColumn("source", source)
        .select("source", records.alias("position", "record"))
        .select(
            "source",
            "position",
            encode("record", BYTE_PRESERVING_ENCODING).alias("raw_bytes"),
        )
    )


def _reassemble_records(lines: DataFrame, source: Column) -> DataFrame:
    """Number records across file splits and reassemble multiline records with quoted line breaks.

    A line starts inside quotes if an odd number of quotes precede it. A first pass computes the
    quote state and record offset at the start of every split, so that each split can then be
    processed independently.
    """
    lines = lines.withColumns(
        {"line_id": monotonically_increasing_id(), "flips": _quote_parity(col("line"))}
    )
    running_window = (
        Window.partitionBy("uri", "split")
        .orderBy("line_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    starts_record = col("ends_quoted") == col("flips")
    bom = when(
        col("lost_mark") & (row_number().over(running_window) == 1),
        lit(BYTE_ORDER_MARK).cast("string"),
    )
    numbered_lines = (
        lines.join(
            _compute_split_start_states(lines).withColumn("source", source),
            ["uri", "split"],
        )
        .withColumn(
            "ends_quoted",
            (col("starts_quoted") + F.sum("flips").over(running_window)) % 2,
        )
        .withColumn(
            "position",
            col("records_before") + count_if(starts_record).over(running_window) - 1,
        )
        .withColumn("line", concat_ws("", bom, "line"))
    )
    is_single_line = (col("flips") == 0) & (col("ends_quoted") == 0)
    sorted_lines = sort_array(collect_list(struct("split", "line_id", "line")))["line"]
    multiline_records = (
        numbered_lines.where(~is_single_line)
        .groupBy("uri", "source", "position")
        .agg(concat_ws("\n", sorted_lines).cast("binary").alias("raw_bytes"))
    )
    single_line_records = numbered_lines.where(is_single_line).select(
        "uri", "source", "position", col("line").cast("binary")
    )
    validated_bytes = _value_or_file_error(
        col("raw_bytes"), length("raw_bytes") > MAX_RECORD_BYTES
    )
    return multiline_records.union(single_line_records).select(
        "source", "position", validated_bytes.alias("raw_bytes")
    )


def _quote_parity(text: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, lit('"')))) % 2


def _value_or_file_error(value: Column, is_invalid: Column) -> Column:
    """Return `value`, or raise an error naming the file at `uri` for rows where `is_invalid` is true."""
    reason = f" has an unpaired quote or a record of over {MAX_RECORD_BYTES} bytes"
    return when(
        is_invalid, raise_error(concat(lit("The CSV file "), "uri", lit(reason)))
    ).otherwise(value)


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute whether each split starts inside quotes and how many records of its file start before it.

    Unterminated quotes are detected here, before any task collects the lines that follow them.
    """
    splits = lines.groupBy("uri", "split", "file_size").agg(
        count("*").alias("lines"),
        F.sum(octet_length("line") + 1).alias("bytes"),
        F.max("line_id").alias("last_line"),
        sort_array(collect_list(when(col("flips") == 1, col("line_id")))).alias(
            "flipping"
        ),
    )
    # Each line with an odd number of quotes toggles the quote state of all later lines in the split.
    deltas = transform(
        "flipping", lambda line_id, i: (col("last_line") - line_id) * (1 - 2 * (i % 2))
    )
    toggled_count = aggregate(
        deltas, lit(0).cast("long"), lambda acc, delta: acc + delta
    )
    records_started = when(col("starts_quoted") == 1, toggled_count).otherwise(
        col("lines") - toggled_count
    )

    preceding_splits = (
        Window.partitionBy("uri")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The line reader strips the byte-order mark, which shows as three unread bytes, or two without a trailing newline.
    unread_bytes = col("file_size") - F.sum("bytes").over(Window.partitionBy("uri"))
    is_bom_stripped = (
        (col("split") == 0)
        & unread_bytes.isin(2, 3)
        & ~col("uri").rlike(COMPRESSED_SUFFIX_PATTERN)
    )
    fully_quoted_bytes = when(
        (col("starts_quoted") == 1) & (size("flipping") == 0), col("bytes")
    )
    has_oversized_record = (
        F.sum(fully_quoted_bytes).over(Window.partitionBy("uri", "flips_before"))
        > MAX_RECORD_BYTES
    )
    has_unpaired_quote = (
        F.sum(size("flipping")).over(Window.partitionBy("uri")) % 2 == 1
    )
    return (
        splits.withColumn(
            "flips_before", or_zero(F.sum(size("flipping")).over(preceding_splits))
        )
        .withColumn("starts_quoted", col("flips_before") % 2)
        .withColumns(
            {
                "records_before": or_zero(
                    F.sum(records_started).over(preceding_splits)
                ),
                "lost_mark": is_bom_stripped,
            }
        )
        .withColumn(
            "starts_quoted",
            _value_or_file_error(
                col("starts_quoted"), has_unpaired_quote | has_oversized_record
            ),
        )
        .select("uri", "split", "starts_quoted", "records_before", "lost_mark")
    )


def _infer_table_from_path(folder_depth: int) -> Column:
    """Infer the table name from `uri`, relative to the input folder. Return null if no table matches."""
    relative_path = regexp_replace(
        "uri", rf"\A[^/]*(?://[^/]*+)?+(?:/[^/]++){{{folder_depth}}}", ""
    )
    alias_pattern = "|".join(TABLE_ALIASES)
    partition_match = nullif(
        regexp_extract(relative_path, rf"/table_name=({alias_pattern})/", 1), lit("")
    )
    path_match = regexp_extract(
        lower(relative_path), rf".*(?<![a-z])({alias_pattern})(?![a-z])", 1
    )
    return create_map(*map(lit, chain.from_iterable(TABLE_ALIASES.items())))[
        coalesce(partition_match, path_match)
    ]


def _parse_source_metadata(table_name: Column) -> Column:
    """Build a struct of `table_name` plus the file name and chunk's first record number parsed from `uri`."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    chunk_pattern = r"/first_record=(\d+)/file_name=([^/]*)/[^/]*\z"
    is_chunk = col("uri").rlike(chunk_pattern)
    name = when(
        is_chunk, percent_decode(regexp_extract("uri", chunk_pattern, 2))
    ).otherwise(substring_index("uri", "/", -1))
    return struct(
        table_name.alias("table_name"),
        when(name == HIVE_DEFAULT_PARTITION, "")
        .otherwise(percent_decode(name))
        .alias("file_name"),
        when(is_chunk, regexp_extract("uri", chunk_pattern, 1).cast("long"))
        .otherwise(0)
        .alias("first_record"),
    )


def _as_raw_records(records: DataFrame) -> DataFrame:
    return records.select(
        (monotonically_increasing_id() + 1).alias("record_id"),
        "source.table_name",
        "source.file_name",
        (col("source.first_record") + col("position")).alias("record_no"),
        "raw_bytes",
    )
