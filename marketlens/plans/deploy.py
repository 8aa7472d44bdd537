"""Register tables and persistent views in the catalog so SQL users can query them after the job ends."""

from __future__ import annotations

import logging
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketlens.changes.orders import get_current_orders
from marketlens.operators.frames import union_by_name
from marketlens.plans.publish import CONTROL_COLUMNS, compute_control_totals
from marketlens.plans.tables import DATABASE, recreate_tables
from marketlens.sources.folders import Folder, new_shared_path
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import ORDERS, Table
from marketlens.sources.stored_table import StoredTable
from marketlens.views.statements import VIEW_STATEMENTS

logger = logging.getLogger(__name__)


def deploy(
    spark: SparkSession, market: Marketplace, database: str, storage_dir: str
) -> None:
    """Create or replace the nine tables and five views in `database`, storing table data under `storage_dir`.

    The views are not materialized, so they reflect table updates. Other objects in the database are unaffected.
    """
    if not re.fullmatch(r"\w+", database):
        raise ValueError(
            f"A database name consists of letters, digits and underscores, unlike {database!r}"
        )
    recreate_tables(spark, market, storage_dir, database)
    for name, statement in VIEW_STATEMENTS.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.{name} AS {statement.format(db=f'`{database}`')}"
        )
    logger.info("Deployed the database %s in %s", database, storage_dir)


def overwrite_table(
    df: DataFrame, table: Table, database: str, storage_dir: str
) -> None:
    """Atomically overwrite a deployed table by switching its location. `df` may read from the same table."""
    path = f"{Folder(df.sparkSession, storage_dir).absolute_path()}/{table.name}-{uuid.uuid4().hex}"
    df.to(table.schema).write.parquet(path)
    sql_params = {"table": f"{database}.{table.name}", "path": path}
    df.sparkSession.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :path", sql_params)


def compute_view_control_totals(spark: SparkSession, database: str) -> DataFrame:
    """Compute control totals for each view, resolving it through the given session's catalog."""
    return union_by_name(
        compute_control_totals(spark.table(f"{database}.{name}"), column).select(
            lit(name).alias("view_name"), "*"
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def deploy_database(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Deploy tables and views, apply the change feed, and return before and after control totals from new sessions.

    If `database` is omitted, a name is generated and logged.
    """
    database = database or f"{DATABASE}_{uuid.uuid4().hex[:8]}"
    output_dir = output_dir or new_shared_path(spark, "database")
    market = Marketplace.at(spark, data_dir)
    totals_path = f"{output_dir}/deployment_figures"

    def record_control_totals(phase: str) -> None:
        new_session = spark.newSession()
        table = StoredTable(new_session, totals_path)
        totals = compute_view_control_totals(new_session, database)
        (table.replace if phase == "deployed" else table.append)(
            totals.select(lit(phase).alias("phase"), "*")
        )

    deploy(spark, market, database, output_dir)
    record_control_totals("deployed")
    overwrite_table(get_current_orders(market), ORDERS, database, output_dir)
    record_control_totals("updated")
    return StoredTable(spark, totals_path).read()
