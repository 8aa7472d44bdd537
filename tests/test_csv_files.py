"""Tests for reading and writing CSV files. The malformed bytes are synthetic test data."""

import gzip
import random

import pytest

from marketlens.session import settings
from marketlens.sources import csv_files
from marketlens.sources.csv_files import read_csv_files, write_csv_files
from marketlens.sources.marketplace import Marketplace
from tests.support import assert_same_rows

WHOLE, IN_SPLITS = 10**6, 0


@pytest.mark.parametrize("whole_file_bytes", [WHOLE, IN_SPLITS])
@pytest.mark.parametrize("records_per_piece", [10, 1000])
def test_round_trip_preserves_records(
    spark, sample_dir, tmp_path, monkeypatch, whole_file_bytes, records_per_piece
):
    monkeypatch.setattr(csv_files, "RECORDS_PER_PIECE", records_per_piece)
    records = Marketplace.at(spark, sample_dir).csv_records.where(
        "table_name IN ('order_reviews', 'sellers')"
    )
    write_csv_files(records, str(tmp_path))
    actual = read_csv_files(spark, str(tmp_path), whole_file_bytes)
    assert_same_rows(actual.drop("record_id"), records.drop("record_id"))


@pytest.mark.parametrize("whole_file_bytes", [WHOLE, IN_SPLITS])
@pytest.mark.parametrize("final_line_end", [b"\n", b""])
def test_quoted_multiline_fields_can_span_splits(
    spark, tmp_path, whole_file_bytes, final_line_end
):
    rng = random.Random(1)
    fields = [b"plain", b"", b'""', b'"a""b"', b"\xc3"]
    fields += [b'"\n"', b'"x\r\n""y""\n\nz"', b'"' + b"long\n" * 60 + b'"', b'"\xe9\n"']
    body = [b",".join(rng.choices(fields, k=rng.randint(1, 3))) for _ in range(80)]
    records = [b"\xef\xbb\xbfheader", *body, b"end"]
    (tmp_path / "order_reviews.csv").write_bytes(b"\n".join(records) + final_line_end)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "101"}):
        actual = read_csv_files(spark, str(tmp_path), whole_file_bytes)
        assert_same_rows(
            actual.select("record_no", "raw_bytes"), list(enumerate(records))
        )


@pytest.mark.parametrize("whole_file_bytes", [WHOLE, IN_SPLITS])
def test_reads_gzip_file_regardless_of_size(spark, tmp_path, whole_file_bytes):
    records = [b"header", b'"two\nlines"', *(b"s%d" % i for i in range(1000))]
    (tmp_path / "sellers.csv.gz").write_bytes(gzip.compress(b"\n".join(records)))
    actual = read_csv_files(spark, str(tmp_path), whole_file_bytes)
    assert_same_rows(actual.select("record_no", "raw_bytes"), list(enumerate(records)))


@pytest.mark.parametrize("whole_file_bytes", [WHOLE, IN_SPLITS])
@pytest.mark.parametrize(
    "body",
    [
        b'7" screen\n' + b"s\n" * 9,
        b'"' + b"s\n" * 160 + b'"',
        b'"' + b"s\n" * 400 + b'"',
    ],
)
def test_rejects_unbalanced_quote_or_oversized_record(
    spark, tmp_path, monkeypatch, whole_file_bytes, body
):
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 300)
    (tmp_path / "sellers.csv").write_bytes(b"header\n" + body)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "101"}):
        with pytest.raises(
            Exception,
            match="sellers.csv has an unpaired quote or a record of over 300 bytes",
        ):
            read_csv_files(spark, str(tmp_path), whole_file_bytes).collect()


def test_strips_carriage_returns_only_when_enabled_and_outside_quotes(spark, tmp_path):
    (tmp_path / "sellers.csv").write_bytes(b'h\r\n"a\r\nb"\r\n')
    assert_same_rows(
        read_csv_files(spark, str(tmp_path)).select("raw_bytes"),
        [(b"h\r",), (b'"a\r\nb"\r',)],
    )
    assert_same_rows(
        read_csv_files(spark, str(tmp_path), crlf=True).select("raw_bytes"),
        [(b"h",), (b'"a\r\nb"',)],
    )


def test_infers_table_from_file_or_directory_name(spark, tmp_path):
    table_by_path = {
        "customers.csv": "customers",
        "Sellers.CSV": "sellers",
        "order_items_00003.csv": "order_items",
        "sellers/jan 2024+ç.csv": "sellers",
        "products/product_category_name_translation.csv": "product_category_name_translation",
        "shop_orders_dataset.csv": "marketplace_orders",
        "reorders.csv": None,
        "notes.txt": None,
    }
    input_dir = tmp_path / "geolocation"
    for path in table_by_path:
        (input_dir / path).parent.mkdir(exist_ok=True)
        (input_dir / path).write_text("header\n")
    actual = read_csv_files(spark, str(input_dir)).select("file_name", "table_name")
    assert_same_rows(
        actual,
        [(path.rpartition("/")[2], table) for path, table in table_by_path.items()],
    )
