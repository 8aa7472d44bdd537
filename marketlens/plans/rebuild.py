"""End-to-end pipeline from CSV files to validated tables, five views and the dashboard tables.

    <output_dir>/tables/      the nine tables and quarantined records
    <output_dir>/views/       the five views
    <output_dir>/dashboard/   the tables for the four dashboard pages
    <output_dir>/control/     the load report and row counts

Views and pages are plain Parquet directories that any tool can read. Each stage reads only the previous
stage's completed output, so rerunning an interrupted job produces the same result as a clean run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlens.dashboard.customers import build_customer_review_table
from marketlens.dashboard.delivery import build_delivery_table
from marketlens.dashboard.overview import build_overview_table
from marketlens.dashboard.sellers import build_seller_tables
from marketlens.dashboard.totals import summarise
from marketlens.ingest.delivery import unpack_delivery
from marketlens.ingest.load import load_csv_folder
from marketlens.operators.frames import row_counts
from marketlens.sources.folders import new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.published import publish_all
from marketlens.sources.stored_table import StoredTable, store
from marketlens.views.catalog import FACTS_VIEW, SELLERS_VIEW, build_views

CONTROL_MEASURES = (
    "orders_count",
    "items_sold",
    "revenue",
    "paid",
    "delivered_orders",
    "late_orders",
    "avg_review_score",
)


def rebuild(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    run_id: str | None = None,
    crlf: bool = False,
) -> DataFrame:
    """Rebuild all outputs from a CSV directory and return the control report for the published facts.

    Pass a unique `run_id` per input batch to skip completed stages on restart.
    Without one, all stages run. Set `crlf` if any files have Windows line endings.
    """

    def read_view(name: str) -> DataFrame:
        return spark.read.parquet(f"{output_dir}/views/{name}", pathGlobFilter="part-*")

    def load_tables() -> DataFrame:
        report = load_csv_folder(spark, csv_dir, f"{output_dir}/tables", crlf)
        stored_report = store(report, f"{output_dir}/control/load_report")
        return stored_report.selectExpr(
            "table_name AS relation_name", "loaded AS row_count"
        )

    def publish_views() -> DataFrame:
        views = build_views(Marketplace.at(spark, f"{output_dir}/tables"))
        return row_counts(publish_all(views, f"{output_dir}/views"), "relation_name")

    def refresh_pages() -> DataFrame:
        pages = build_dashboard_tables(read_view(FACTS_VIEW), read_view(SELLERS_VIEW))
        return row_counts(
            publish_all(pages, f"{output_dir}/dashboard"), "relation_name"
        )

    counts_table = StoredTable(spark, f"{output_dir}/control/row_counts")
    completed_stages = (
        counts_table.progress()
        if run_id and counts_table.progress().get("run_id") == run_id
        else {}
    )
    for stage, run_stage in (
        ("tables", load_tables),
        ("views", publish_views),
        ("dashboard", refresh_pages),
    ):
        if stage not in completed_stages:
            write_counts = (
                counts_table.replace if stage == "tables" else counts_table.append
            )
            write_counts(
                run_stage().withColumn("stage", lit(stage)),
                {"run_id": run_id, stage: "finished"},
            )
    return build_control_report(read_view(FACTS_VIEW))


def build_dashboard_tables(
    facts: DataFrame, sellers: DataFrame
) -> dict[str, DataFrame]:
    """Build the tables for all four pages from the order facts and seller scorecards, keyed by name."""
    return {
        "overview": build_overview_table(facts),
        "delivery": build_delivery_table(facts),
        "customer_review": build_customer_review_table(facts, facts),
        **build_seller_tables(sellers),
    }


def build_control_report(facts: DataFrame) -> DataFrame:
    """Compute monthly control totals for validating a rebuild."""
    return summarise(facts, ["order_month"], CONTROL_MEASURES).withColumnRenamed(
        "items_sold", "items_count"
    )


def rebuild_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the source CSV files and rebuild the validated tables, five views and dashboard tables."""
    return rebuild(
        spark,
        unpack_delivery(spark, data_dir),
        output_dir or new_shared_path(spark, "warehouse"),
    )
