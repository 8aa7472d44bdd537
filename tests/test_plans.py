import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from marketlens.dashboard.customers import customer_review_page
from marketlens.dashboard.delivery import delivery_page
from marketlens.dashboard.overview import overview_page
from marketlens.dashboard.sellers import seller_locations, seller_page
from marketlens.ingest.delivery import unpack_delivery
from marketlens.plans.publish import publish_views
from marketlens.plans.rebuild import rebuild
from marketlens.plans.tables import create_tables, register_views
from marketlens.sources.formats import build_reader
from marketlens.sources.marketplace import scan_table
from marketlens.sources.schemas import MODEL_TABLES
from marketlens.sources.stored_table import StoredTable
from tests.support import assert_same_rows, run_reference_sql, collect_sorted_tuples


def test_create_tables_reloads_source_rows_and_profiles_columns(
    spark, awkward_dir, empty_dir, tmp_path
):
    assert (
        create_tables(spark, empty_dir, str(tmp_path)).where("row_count = 0").count()
        == 53
    )
    profile = create_tables(spark, awkward_dir, str(tmp_path))

    expected = []
    for table in MODEL_TABLES:
        source = pq.read_table(f"{awkward_dir}/{table.name}.parquet")
        assert_same_rows(scan_table(spark, "catalog:marketplace", table), source)
        for position, (column, values) in enumerate(
            zip(table.fields, source.columns), start=1
        ):
            counts = (len(values), values.null_count, pc.count_distinct(values).as_py())
            expected.append(
                (
                    table.name,
                    column.name,
                    position,
                    column.data_type.simpleString(),
                    *counts,
                )
            )
    assert_same_rows(profile, expected)


def test_existing_managed_table_is_not_dropped(spark, empty_dir, tmp_path):
    spark.sql("CREATE DATABASE theirs")
    spark.range(3).write.saveAsTable("theirs.sellers")
    with pytest.raises(ValueError, match="theirs.sellers"):
        create_tables(spark, empty_dir, str(tmp_path), database="theirs")
    assert spark.table("theirs.sellers").count() == 3


def test_registered_views_replace_existing_definitions_and_are_queryable(
    spark, awkward_dir
):
    spark.range(1).createOrReplaceTempView("v_reviews_clean")
    register_views(spark, awkward_dir)
    assert_same_rows(
        spark.sql("SELECT * FROM v_reviews_clean"),
        run_reference_sql(awkward_dir, "latest_reviews"),
    )


def test_publish_views_recovers_after_interruption(
    spark, awkward_dir, tmp_path, stop_at
):
    stop_at("csv/v_order_facts")
    with pytest.raises(InterruptedError):
        publish_views(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        publish_views(spark, awkward_dir, str(tmp_path)),
        run_reference_sql(awkward_dir, "publish_views"),
    )
    facts = spark.read.parquet(f"{tmp_path}/parquet/v_order_facts")
    for published_df in (
        facts,
        build_reader(spark, "csv", facts.schema).load(f"{tmp_path}/csv/v_order_facts"),
    ):
        assert_same_rows(published_df, run_reference_sql(awkward_dir, "order_facts"))


def test_rebuild_interrupted_at_each_stage_matches_clean_run(
    spark, sample_dir, tmp_path, stop_at
):
    csv_dir = unpack_delivery(spark, sample_dir)
    for table in ("tables/order_items", "views/v_order_facts", "dashboard/delivery"):
        stop_at(table)
        with pytest.raises(InterruptedError):
            rebuild(spark, csv_dir, str(tmp_path), run_id="monday")
    facts_dir = tmp_path / "views" / "v_order_facts"
    files_before_resume = set(facts_dir.iterdir())

    report = rebuild(spark, csv_dir, str(tmp_path), run_id="monday")

    assert set(facts_dir.iterdir()) == files_before_resume
    assert_same_rows(report, run_reference_sql(sample_dir, "rebuild_from_csv"))
    counts = collect_sorted_tuples(
        StoredTable(spark, tmp_path / "control" / "row_counts").read()
    )
    assert len(counts) == 9 + 5 + 5
    for name, row_count, stage in counts:
        path = f"{tmp_path}/{stage}/{name}"
        assert (
            StoredTable(spark, path).read()
            if stage == "tables"
            else spark.read.parquet(path)
        ).count() == row_count
    pages = {
        "overview": overview_page,
        "delivery": delivery_page,
        "customer_review": customer_review_page,
        "seller_lists": seller_page,
        "seller_map": seller_locations,
    }
    for name, build_page in pages.items():
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/dashboard/{name}"),
            build_page(spark, f"{tmp_path}/tables"),
        )
