"""Tests for CSV ingestion and encoding repair. The corrupt records are synthetic test data."""

from calendar import monthrange
from decimal import Decimal

import pytest

from marketlens.ingest.append import import_csv_file
from marketlens.ingest.delivery import receive_delivery, unpack_delivery
from marketlens.ingest.load import load_csv_file, load_csv_folder, load_reviews_csv
from marketlens.ingest.repair import repair_encoding
from marketlens.ingest.staging import strict_csv_load
from marketlens.quality.csv_checks import check_types
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import ORDERS, PAYMENTS, REVIEWS, SELLERS
from marketlens.sources.stored_table import StoredTable, store
from tests.support import (
    assert_same_rows,
    csv_records,
    run_reference_sql,
    collect_dicts,
    make_df,
    collect_sorted_tuples,
    write_tables,
)

CSV_RECORD_CASES = {
    "customers": {
        b"c1,u1,01001,s\xc3\xa3o paulo,SP": None,
        b'"c1",u1,01001,"s\xc3\xa3o paulo",SP': "duplicate_key",
        b"c2,u2,,,": "duplicate_key",
        b'c2,u2,"",,': "duplicate_key",
        b"c3,u3,,s\xe3o paulo,SP": "bad_encoding",
        b"c4,u4": "bad_shape",
        b"c5,,,,SPX": "bad_type",
        b"c6,,,,": "missing_required",
    },
    "marketplace_orders": {
        b"o1,c1,,,,,,": None,
        b"o2,c2,,,,,,": "orphaned",
        b"o3,,,,,,,": None,
    },
    "order_items": {
        b"o1,1,,,,1.005,": None,
        b"o1,01,,,,1.01,": "duplicate_key",
        b"o2,1,,,,,": "orphaned",
        b"o3,1,p9,,,,": "orphaned",
    },
    "geolocation": {b"01001,1,2,,": None, b"01001,1.0,2,,": None},
}


def test_each_record_is_loaded_or_quarantined_with_first_failure_reason(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    for table, records in CSV_RECORD_CASES.items():
        (tmp_path / "in" / f"{table}.csv").write_bytes(
            b"\n".join([b"header", *records]) + b"\n"
        )

    reports = [
        collect_sorted_tuples(
            load_csv_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        )
        for _ in range(2)
    ]

    assert reports[0] == reports[1]
    assert_same_rows(
        StoredTable(spark, tmp_path / "out" / "quarantine").read(),
        [
            (table, f"{table}.csv", record_no, raw, reason)
            for table, records in CSV_RECORD_CASES.items()
            for record_no, (raw, reason) in enumerate(records.items(), start=1)
            if reason
        ],
    )
    loaded = Marketplace.at(spark, f"{tmp_path}/out")
    assert_same_rows(loaded.customers, [("c1", "u1", "01001", "são paulo", "SP")])
    assert_same_rows(loaded.items, [("o1", 1, None, None, None, Decimal("1.01"), None)])


def test_folder_without_recognized_files_fails_before_writing(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "vendors.csv").write_text("header\ns1,,,\n")
    with pytest.raises(ValueError, match="vendors.csv"):
        load_csv_folder(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_loads_single_file_regardless_of_name(spark, tmp_path):
    (tmp_path / "vendors.csv").write_text("header\ns1,01001,,SP\ns2,,,SPX\n")
    loaded = load_csv_file(spark, f"{tmp_path}/vendors.csv", SELLERS, f"{tmp_path}/out")
    assert_same_rows(loaded, [("s1", "01001", None, "SP")])


def test_import_enforces_primary_and_foreign_keys_against_stored_tables(
    spark, tmp_path
):
    for table, rows in (
        (ORDERS, [("o1",)]),
        (PAYMENTS, [("o1", 1), ("gone", 1)]),
        (REVIEWS, [(7,), (2**63 - 1,)]),
    ):
        store(make_df(spark, table, rows), f"{tmp_path}/{table.name}")
    expected_reasons = {
        "o1,01,card,,": "existing_key",
        "o1,2,,,1.0": None,
        "o1,2,,,1": "duplicate_key",
        "o9,1,,,": "orphaned",
        "o1": "bad_shape",
    }
    (tmp_path / "paid.csv").write_text("\n".join(["header", *expected_reasons]))
    (tmp_path / "said.csv").write_text("header\n" + "r1,o1,5,,,,\n" * 2)

    report = import_csv_file(spark, f"{tmp_path}/paid.csv", PAYMENTS, str(tmp_path))
    import_csv_file(spark, f"{tmp_path}/said.csv", REVIEWS, str(tmp_path))

    market = Marketplace.at(spark, str(tmp_path))
    assert_same_rows(report, [("order_payments", 2, 5, 1, 1, 1, 1, 1, 3)])
    assert_same_rows(
        market.payments.select(*PAYMENTS.primary_key),
        [("o1", 1), ("gone", 1), ("o1", 2)],
    )
    quarantine = (
        StoredTable(spark, tmp_path / "order_payments_quarantine")
        .read()
        .select("raw_bytes", "reason")
    )
    assert_same_rows(
        quarantine,
        [
            (record.encode(), reason)
            for record, reason in expected_reasons.items()
            if reason
        ],
    )
    keys = {review["review_pk"] for review in collect_dicts(market.reviews)}
    assert len(keys) == 4 and keys > {7, 2**63 - 1}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_review_load_preserves_text_and_assigns_stable_unique_keys(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    reviews = load_reviews_csv(spark, data_dir)
    keys = [review["review_pk"] for review in collect_dicts(reviews)]

    assert_same_rows(
        reviews.drop("review_pk"), run_reference_sql(data_dir, "sound_reviews")
    )
    assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)
    assert_same_rows(reviews.repartition(3), reviews)


def test_type_checks_handle_boundary_values(spark, tmp_path):
    problems = {
        "o,2147483647,,,,99999999.994,": None,
        "o,-0000000002147483648,,,2024-02-29 23:59:59,-0.005,": None,
        "o,2147483648,,,,,": "overflow",
        "o,1,,,,99999999.995,": "overflow",
        'o,"",,,,,': "unparsable",
        'o,"1\n",,,,,': "unparsable",
        "o,1,,,2023-02-29 00:00:00,,": "unparsable",
        "o,1,,,2023-01-01 00:00:60,,": "unparsable",
        "o,1,,,0000-01-01 00:00:00,,": "unparsable",
        "😀" * 64 + ",1,,,,,": None,
        "o" * 64 + " ,1,,,,,": "too_long",
        "o,1,,,,,,": "field_count",
        "": "field_count",
    }
    records = csv_records(
        {
            ("order_items", "items.csv"): [
                b"header",
                *(text.encode() for text in problems),
            ]
        }
    )
    actual = check_types(spark, write_tables(tmp_path, raw_csv_records=records)).select(
        "record_id", "problem"
    )
    assert_same_rows(
        actual,
        [
            (n, problem)
            for n, problem in enumerate(problems.values(), start=2)
            if problem
        ],
    )


def test_type_checks_flag_exactly_the_invalid_dates(spark, tmp_path):
    dates = [
        (year, month, day)
        for year in (1900, 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    lines = [b"header", *(b"o,1,,,%d-%02d-%02d 23:59:59,," % date for date in dates)]
    data_dir = write_tables(
        tmp_path, raw_csv_records=csv_records({("order_items", "items.csv"): lines})
    )
    invalid_ids = [
        (record_id,)
        for record_id, (year, month, day) in enumerate(dates, start=2)
        if not (1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1])
    ]
    assert_same_rows(check_types(spark, data_dir).select("record_id"), invalid_ids)


def test_receive_delivery_assigns_record_ids_in_file_order(spark, sample_dir, tmp_path):
    receive_delivery(spark, unpack_delivery(spark, sample_dir), str(tmp_path))
    source_rows = sorted(
        record[1:]
        for record in collect_sorted_tuples(
            Marketplace.at(spark, sample_dir).csv_records
        )
    )
    expected = [
        (record_id, *record) for record_id, record in enumerate(source_rows, start=1)
    ]
    assert_same_rows(Marketplace.at(spark, str(tmp_path)).csv_records, expected)


def test_strict_load_skips_rejected_files_and_is_idempotent(spark, tmp_path):
    files = {
        ("sellers", "good.csv"): [b"h", b"s1,,,", b"s1,,,"],
        ("sellers", "bad.csv"): [b"h", b"s2,,,", b",,,"],
    }
    data_dir = write_tables(tmp_path / "in", raw_csv_records=csv_records(files))
    for _ in range(2):
        report = strict_csv_load(spark, data_dir, f"{tmp_path}/out")

    assert_same_rows(
        report,
        [
            ("sellers", "good.csv", 2, 0, None, True, 2),
            ("sellers", "bad.csv", 2, 1, 2, False, 0),
        ],
    )
    staged = StoredTable(spark, tmp_path / "out" / "sellers").read()
    assert_same_rows(staged, [("s1", None, None, None, "good.csv")] * 2)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_encoding_repair_matches_python_codecs(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    records = collect_sorted_tuples(Marketplace.at(spark, data_dir).csv_records)

    def is_utf8(raw: bytes) -> bool:
        return raw.decode(errors="ignore").encode() == raw

    utf8_files = {
        file
        for _, _, file, record_no, raw in records
        if record_no > 0 and is_utf8(raw) and not raw.isascii()
    }
    expected_repairs, expected_records = [], []
    for record_id, table, file, record_no, raw in records:
        if not is_utf8(raw):
            encoding = "utf-8" if file in utf8_files else "windows-1252"
            text = raw.decode(encoding, errors="replace")
            expected_repairs.append((record_id, file, encoding, text, "�" in text))
            raw = text.encode()
        expected_records.append((record_id, table, file, record_no, raw))

    assert_same_rows(repair_encoding(spark, data_dir, str(tmp_path)), expected_repairs)
    assert_same_rows(Marketplace.at(spark, str(tmp_path)).csv_records, expected_records)
