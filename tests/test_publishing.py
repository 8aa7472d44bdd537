"""Test published directories, the deployed database and the star schema as read by external tools and new sessions."""

from decimal import Decimal

import duckdb
import pytest

from marketlens.plans.deploy import deploy_database
from marketlens.plans.republish import compare_rows
from marketlens.plans.star_schema import build_sales_facts, sales_star_schema
from marketlens.session import settings
from marketlens.sources.folders import Folder
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.published import publish
from marketlens.views.catalog import build_views
from tests.support import assert_same_rows, run_reference_sql, write_tables


def test_publish_overwrites_previous_data_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    initial_df = publish(spark.range(5), str(tmp_path))
    assert_same_rows(publish(initial_df.where("id > 2"), str(tmp_path)), [(3,), (4,)])
    assert_same_rows(
        duckdb.sql(f"FROM '{tmp_path}/**/*.parquet'").fetchall(), [(3,), (4,)]
    )
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_publish_interrupted_between_file_moves_can_be_retried(
    spark, tmp_path, monkeypatch
):
    publish(spark.range(9), str(tmp_path))
    original_move = Folder.move

    def fail_on_second_file(folder: Folder, name: str, new_name: str) -> None:
        if new_name.startswith("part-00001"):
            raise InterruptedError("stopped for the test")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", fail_on_second_file)
        publish(spark.range(0, 2, numPartitions=2), str(tmp_path))
    publish(spark.range(2), str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0,), (1,)])


def test_compare_rows_by_key_is_null_safe_and_ignores_double_columns(spark):
    schema = "name string, n int, rate double"
    before = spark.createDataFrame(
        [(None, None, 0.1), ("a", 1, 0.1), ("b", 1, 0.1)], schema
    )
    after = spark.createDataFrame(
        [(None, None, 0.2), ("a", None, 0.1), ("B", 1, 0.1)], schema
    )
    change_types = {
        "null": "unchanged",
        '"a"': "changed",
        '"b"': "removed",
        '"B"': "added",
    }
    expected = [
        (f'{{"name":{key}}}', change_type) for key, change_type in change_types.items()
    ]
    assert_same_rows(compare_rows(before, after, ["name"]), expected)


def test_deployed_views_match_dataframe_views_in_new_session(
    spark, awkward_dir, tmp_path
):
    spark.sql("CREATE DATABASE shop")
    spark.sql("CREATE VIEW shop.theirs AS SELECT 1 AS one")
    spark.sql("CREATE VIEW shop.v_date_dim AS SELECT 'an older definition' AS note")
    deploy_database(spark, awkward_dir, "shop", str(tmp_path))

    new_session = spark.newSession()
    with settings(new_session, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        for name, expected_df in build_views(
            Marketplace.at(new_session, "catalog:shop")
        ).items():
            assert new_session.catalog.getTable(f"shop.{name}").tableType == "VIEW"
            assert new_session.table(f"shop.{name}").dtypes == expected_df.dtypes
            assert_same_rows(new_session.table(f"shop.{name}"), expected_df)
    assert_same_rows(
        new_session.table("shop.v_order_facts"),
        run_reference_sql(awkward_dir, "refresh_order_facts"),
    )
    assert_same_rows(new_session.table("shop.theirs"), [(1,)])


def test_payments_are_allocated_to_the_cent_when_order_spans_partitions(
    spark, tmp_path, many_tasks
):
    prices = {
        "thirds": ["5", "5", "5"],
        "free": [None, "0"],
        "refund": ["4", "-1"],
        "unpaid": ["7"],
    }
    data_dir = write_tables(
        tmp_path,
        marketplace_orders=[(order,) for order in prices],
        order_items=[
            (order, n, None, None, None, price)
            for order in prices
            for n, price in enumerate(prices[order])
        ],
        order_payments=[
            (order, n, None, 1, amount)
            for n, (order, amount) in enumerate(
                [("thirds", "60"), ("thirds", "40"), ("free", "0.03"), ("refund", "1")]
            )
        ],
    )
    facts = build_sales_facts(Marketplace.at(spark, data_dir), max_rows=2).select(
        "order_id", "paid"
    )
    shares = {
        "thirds": ["33.33", "33.33", "33.34"],
        "free": ["0.01", "0.02"],
        "refund": ["1.33", "-0.33"],
    }
    assert_same_rows(
        facts,
        [(order, Decimal(paid)) for order in shares for paid in shares[order]]
        + [("unpaid", None)],
    )


def test_duplicate_dimension_key_fails_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="dim_seller has the key s1 more than once"):
        sales_star_schema(
            spark,
            write_tables(tmp_path, sellers=[("s1",), ("s1",)]),
            f"{tmp_path}/star",
        )
    assert not (tmp_path / "star").exists()
