"""Delivery time and lateness expressions over the columns of the orders table.

There are two lateness rules because estimated delivery dates have no time of day. Order-level
metrics use `is_late`, which treats a delivery on the estimated day as on time. The seller view
uses `is_after_estimate`, which treats the same delivery as late by 0 days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, isnotnull, when

from marketlens.functions.times import elapsed_days, whole_days

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
HANDED_OVER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

# Statuses of orders that are no longer expected to be delivered.
CANCELED_STATUSES = ("canceled", "unavailable")


def delivery_days() -> Column:
    """Return the whole days from purchase to delivery."""
    return whole_days(PURCHASED, DELIVERED)


def delivery_duration() -> Column:
    """Return the fractional days from purchase to delivery."""
    return elapsed_days(PURCHASED, DELIVERED)


def delay_days() -> Column:
    """Return the whole days from estimated to actual delivery, negative if early."""
    return whole_days(ESTIMATED, DELIVERED)


def is_late() -> Column:
    """Return 1 if delivered at least a full day after the estimate, null if undelivered, otherwise 0."""
    return when(delay_days() > 0, 1).when(isnotnull(DELIVERED), 0)


def is_after_estimate() -> Column:
    """Return true if delivered at any time after the estimate, or null if either timestamp is null."""
    return col(DELIVERED) > col(ESTIMATED)


def outcome() -> Column:
    """Map the `is_late` fact column to a label: 'late', 'on_time' or 'undelivered'."""
    return expr(
        "CASE is_late WHEN 1 THEN 'late' WHEN 0 THEN 'on_time' ELSE 'undelivered' END"
    )


def is_open_order() -> Column:
    """Return true if the order is neither delivered nor canceled. A null status counts as not canceled."""
    status = col("order_status")
    return col(DELIVERED).isNull() & (
        status.isNull() | ~status.isin(*CANCELED_STATUSES)
    )
