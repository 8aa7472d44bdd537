from marketlens.ingest.load import load_records
from marketlens.quality.audits import geolocation_outliers
from marketlens.quality.constraints import check_constraints
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.stored_table import StoredTable
from tests.support import assert_same_rows, write_tables


def test_counts_violations_for_each_constraint_type(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        customers=[("c1", None, None, None, "SPX"), ("c2", "u2", None, None, "😀😀")],
        marketplace_orders=[("o1", "c1"), ("o2", None), ("o3", "C1"), ("o4", "C1")],
        order_items=[
            ("o1", 1),
            ("o1", 1),
            ("o1", 1),
            ("o1", 2),
            ("o1", None),
            ("o1", None),
        ],
        order_reviews=[(1,), (1,), (None,), (None,)],
    )
    assert_same_rows(
        check_constraints(spark, data_dir).where("violations > 0"),
        [
            ("customers", "not_null", "customer_unique_id", 1),
            ("customers", "max_length", "customer_state", 1),
            ("marketplace_orders", "foreign_key", "customer_id", 2),
            ("order_items", "unique", "order_id+order_item_id", 2),
            ("order_items", "not_null", "order_item_id", 2),
            ("order_reviews", "unique", "review_pk", 1),
            ("order_reviews", "not_null", "review_pk", 2),
        ],
    )


def test_validated_load_has_no_constraint_violations(spark, awkward_dir, tmp_path):
    load_records(Marketplace.at(spark, awkward_dir).csv_records, str(tmp_path))
    assert_same_rows(
        check_constraints(spark, str(tmp_path)).select("violations").distinct(), [(0,)]
    )


def test_geolocation_outliers_are_quarantined_including_duplicates(spark, tmp_path):
    samples = (
        [("z", "-23.5", "-46.6", "near")] * 4
        + [("z", "0", "0", "far")] * 2
        + [("y", "91", "0", "off the globe")]
    )
    geolocation_outliers(
        spark, write_tables(tmp_path / "in", geolocation=samples), str(tmp_path)
    )
    quarantine = StoredTable(spark, tmp_path / "geolocation_quarantine").read()
    assert_same_rows(
        quarantine.select("city"), [("far",), ("far",), ("off the globe",)]
    )
