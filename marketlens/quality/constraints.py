"""Validate the stored tables against their declared constraints.

Unlike a database, file storage doesn't enforce constraints on write. Merges and streams add rows
after the validated load, so this job checks whether the constraints still hold.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from marketlens.operators.frames import union_by_name
from marketlens.quality.keys import profile_candidate_key
from marketlens.sources.marketplace import Marketplace
from marketlens.sources.schemas import MODEL_TABLES, TABLES_BY_NAME, Table


def count_violations(market: Marketplace, table: Table) -> DataFrame:
    """Return one row per table constraint with the number of rows that violate it."""
    return union_by_name(_build_constraint_checks(market, table)).select(
        lit(table.name).alias("table_name"), "*"
    )


def _build_constraint_checks(market: Marketplace, table: Table) -> Iterator[DataFrame]:
    df = market.table(table)
    key_columns = (table.surrogate_key,) if table.surrogate_key else table.primary_key
    predicates = {
        ("not_null", name): f"{name} IS NULL" for name in key_columns + table.not_null
    }
    for column in table.fields:
        if column.max_length:
            predicates["max_length", column.name] = (
                f"length({column.name}) > {column.max_length}"
            )
    yield df.select(
        _explode_violations(
            {
                check: expr(f"count_if({predicate})")
                for check, predicate in predicates.items()
            }
        )
    )

    if key_columns:
        duplicates = expr("row_count - null_rows - distinct_keys")
        yield profile_candidate_key(df, key_columns).select(
            _explode_violations({("unique", "+".join(key_columns)): duplicates})
        )

    for name, parent in table.foreign_keys.items():
        value_counts = df.dropna(subset=name).groupBy(name).count()
        orphans = value_counts.join(
            market.table(TABLES_BY_NAME[parent]), name, "left_anti"
        )
        yield orphans.select(
            _explode_violations(
                {("foreign_key", name): expr("coalesce(sum(count), 0)")}
            )
        )


def _explode_violations(violations: dict[tuple[str, str], Column]) -> Column:
    structs = (
        struct(
            expr(f"'{rule}' AS rule"),
            expr(f"'{columns}' AS column_name"),
            count.alias("violations"),
        )
        for (rule, columns), count in violations.items()
    )
    return inline(array(*structs))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the stored tables that violate a key, not-null or maximum length constraint."""
    market = Marketplace.at(spark, data_dir)
    return union_by_name(count_violations(market, table) for table in MODEL_TABLES)
