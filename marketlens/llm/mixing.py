"""Weighted source mixing with proportionate-fair scheduling, using only built-in Spark expressions.

Each source is shuffled and split into blocks of documents. Block k of a source with weight w is released
at slot floor(k / w) and due before slot ceil((k + 1) / w). Each slot is assigned to the released block with
the earliest deadline. After any number of slots, every source is then less than one block away from its
target share (Baruah et al., "Proportionate Progress: A Notion of Fairness in Resource Allocation", 1996).

Weights are never rounded. The schedule is computed in parallel over ranges of slots, and is identical
to the result of sequential, slot-by-slot scheduling.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    arrays_zip,
    avg,
    bround,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    raise_error,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from marketlens.functions.numbers import or_zero
from marketlens.llm.corpus import deduplicate_by_id, read_table
from marketlens.llm.expressions import let
from marketlens.operators.frames import latest_table, materialize, spread
from marketlens.session import SHUFFLE_PARTITIONS

BLOCK_DOCUMENTS = 4
TEMPERATURE = 2.0
RANGES_PER_PARTITION = 4
CELLS_PER_RUN = 32
TICKET_DIGITS = 38
TICKET_TYPE = f"decimal({TICKET_DIGITS}, 0)"

# Either a DataFrame of `source` and integer `weight` with one row per source, including the null source, or a
# mapping from source name to weight, where the key None pools all unlisted sources, including the null source.
Weights = DataFrame | Mapping[str | None, float]


def compute_temperature_weights(
    docs: DataFrame,
    temperature: float = TEMPERATURE,
    block_documents: int = BLOCK_DOCUMENTS,
    round_down: bool = False,
) -> DataFrame:
    """Compute weights that downsample large sources from r to r ** (1 / temperature) times the mean size.

    Each `source` gets its own `weight`, measured in blocks because a partial block occupies a full slot.
    Sources up to the mean size are therefore included in full, and a tiny source can't end the mix early.

    Rounding up can cancel out slight downsampling. With `round_down`, a downsampled source counts only
    full blocks, but never fewer than a source of the mean size has.
    """
    sizes = materialize(
        deduplicate_by_id(docs).groupBy("source").agg(count("*").alias("size"))
    )
    mean_size = sizes.agg(avg("size")).first()[0] or 1.0
    scaled_size = least(
        "size", bround(mean_size * (col("size") / mean_size) ** (1 / temperature))
    )
    weight = ceil(scaled_size / block_documents)
    if round_down:
        min_weight = ceil(least("size", lit(math.floor(mean_size))) / block_documents)
        weight = greatest(min_weight, floor(scaled_size / block_documents))
    return sizes.select("source", weight.alias("weight"))


def weights_to_tickets(weights: Mapping[str | None, float]) -> dict[str | None, int]:
    """Convert weights to scheduler tickets: the smallest integers with exactly the same ratios."""
    exact_weights = {name: Fraction(str(weight)) for name, weight in weights.items()}
    total = sum(exact_weights.values())
    if total <= 0 or min(exact_weights.values()) < 0:
        raise ValueError("Weights can't be negative, and one must be positive")
    period = math.lcm(
        *((weight / total).denominator for weight in exact_weights.values())
    )
    if period >= 10**TICKET_DIGITS:
        raise ValueError(
            f"The ratio of the weights needs more than {TICKET_DIGITS} digits"
        )
    return {
        name: int(period * weight / total) for name, weight in exact_weights.items()
    }


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in the longest mix that satisfies the weights without repeating a document.

    `doc_id`, `source`
    `target_weight`        the source's fraction of the tickets; pooled sources share one weight
    `block`                the document's block within its source; only the last block can be partial
    `release`, `deadline`  the block's window of slots, deadline exclusive
    `slot`                 the block's assigned slot; past the end of the mix, some slots stay empty
    `selected`             false from the first slot whose source is exhausted
    `mix_order`            the sort key for selected documents, null for the others

    A source without weight is not selected and has no slot, and weights of absent sources are redistributed
    among the others. Deadline ties are broken by lowest source name. The result doesn't depend on input
    order or partitioning. Missing and duplicate ids are handled by `deduplicate_by_id`.
    """
    queue_key, tickets = _build_queues(docs.sparkSession, weights)
    ranked, sizes = _shuffle_queues(
        deduplicate_by_id(docs).select("doc_id", "source", queue_key.alias("lane")),
        seed,
    )
    doc_blocks = materialize(
        ranked.withColumn("block", _floor_div(col("rank"), lit(block_documents)))
    )
    n_blocks = _ceil_div(col("size"), lit(block_documents)).alias("n_blocks")
    queues = materialize(
        sizes.join(tickets, "lane")
        .where("tickets > 0")
        .select("lane", "tickets", n_blocks)
    )

    # Append a sentinel block to each queue. The earliest slot assigned to a sentinel ends the mix.
    sentinels = queues.select("lane", col("n_blocks").alias("block"))
    blocks = (
        doc_blocks.where(col("rank") % block_documents == 0)
        .select("lane", "block")
        .union(sentinels)
    )
    schedule = _schedule(blocks, queues)
    end_slot = (
        schedule.join(sentinels, ["lane", "block"])
        .agg(or_zero(F.min("slot")))
        .first()[0]
    )

    slot = col("slot")
    return doc_blocks.join(schedule, ["lane", "block"], "left").select(
        "doc_id",
        "source",
        or_zero("target_weight").alias("target_weight"),
        "block",
        "release",
        "deadline",
        "slot",
        coalesce(slot < end_slot, lit(False)).alias("selected"),
        when(
            slot < end_slot, slot * block_documents + col("rank") % block_documents
        ).alias("mix_order"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by `plan_mix` in mix order, preserving all columns."""
    docs = deduplicate_by_id(docs)
    plan = materialize(
        plan_mix(docs, weights, block_documents, seed)
        .where("selected")
        .select("doc_id", "mix_order")
    )
    return (
        docs.select("doc_id", struct("*").alias("row"))
        .join(plan, "doc_id")
        .orderBy("mix_order")
        .select("row.*")
    )


def _build_queues(spark: SparkSession, weights: Weights) -> tuple[Column, DataFrame]:
    """Return the expression for a document's queue key, and a DataFrame of `tickets` per queue key (`lane`)."""
    source = col("source")
    if isinstance(weights, DataFrame):
        weight = col("weight")
        weight_error = raise_error(
            lit("A table of weights must hold whole numbers that are not negative")
        )
        tickets = when((weight < 0) | (weight % 1 != 0), weight_error).otherwise(
            weight.cast(TICKET_TYPE)
        )
        return _queue_key(source), weights.select(
            _queue_key(source).alias("lane"), tickets.alias("tickets")
        )
    tickets_by_source = weights_to_tickets(weights)
    names = lit(list(tickets_by_source)).cast("array<string>")
    counts = lit(list(map(str, tickets_by_source.values()))).cast(
        f"array<{TICKET_TYPE}>"
    )
    ticket_table = spark.range(1, numPartitions=1).select(
        inline(arrays_zip(names, counts)).alias("source", "tickets")
    )
    return _queue_key(when(array_contains(names, source), source)), ticket_table.select(
        _queue_key(source).alias("lane"), "tickets"
    )


def _queue_key(name: Column) -> Column:
    """Build a non-null key that preserves the sort order of source names, with nulls last."""
    return coalesce(concat(lit("0"), name), lit("1"))


def _shuffle_queues(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Rank each queue's documents from 0 by a seeded hash, and return them along with the queue sizes.

    Each queue is split into hash ranges that are ranked independently, so a skewed source spans many tasks.
    """
    n_ranges = RANGES_PER_PARTITION * int(
        docs.sparkSession.conf.get(SHUFFLE_PARTITIONS)
    )
    sort_hash = xxhash64(lit(seed), "doc_id")
    bucketed = docs.withColumn(
        "range", shiftright(sort_hash, 64 - n_ranges.bit_length())
    )
    preceding = (
        Window.partitionBy("lane")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = materialize(
        bucketed.groupBy("lane", "range")
        .count()
        .withColumn("before", F.sum("count").over(preceding))
    )
    rank_in_range = (
        row_number().over(
            Window.partitionBy("lane", "range").orderBy(sort_hash, "doc_id")
        )
        - 1
    )
    ranked = bucketed.join(counts, ["lane", "range"]).withColumn(
        "rank", or_zero("before") + rank_in_range
    )
    return ranked.select(*docs.columns, "rank"), counts.groupBy("lane").agg(
        F.sum("count").alias("size")
    )


def _schedule(blocks: DataFrame, queues: DataFrame) -> DataFrame:
    """Schedule earliest deadline first, adding `target_weight`, `release`, `deadline` and `slot` to each block.

    Scheduling is hierarchical: a cell starts as one slot, and a run of cells is one cell of the next level.
    A block that doesn't fit in a run even without a backlog is deferred to the next run. Among the other blocks
    and its backlog, a run takes the earliest deadlines, wherever in the run they are released. The bottom-up pass
    finds each block's earliest feasible cell per level, and the top-down pass places it within its assigned run.
    """
    tickets = col("tickets")
    block = col("block")
    cell = col("cell")
    periods = (col("n_blocks") + 1) / tickets.cast("double")
    totals = queues.agg(
        or_zero(F.sum(tickets)), or_zero(F.max("n_blocks")), or_zero(F.max(periods))
    ).first()
    period, max_blocks, max_periods = int(totals[0]), *totals[1:]
    if (max_blocks + 2) * period >= 10**TICKET_DIGITS or max_periods * period >= 2**60:
        raise ValueError(
            "The weights are too far apart to number the slots of so many documents"
        )
    total_tickets = lit(str(period)).cast(TICKET_TYPE)
    block_windows = blocks.join(queues, "lane").select(
        _ceil_div((block + 1) * total_tickets, tickets).alias("deadline"),
        "lane",
        "block",
        _floor_div(block * total_tickets, tickets).alias("release"),
        (tickets.cast("double") / float(period)).alias("target_weight"),
    )
    with latest_table(blocks.sparkSession) as checkpoint:
        assignments, spans = checkpoint(
            block_windows.withColumn("cell", col("release"))
        ), [1]
        horizon = assignments.agg(or_zero(F.max("deadline"))).first()[0]
        while spans[-1] * CELLS_PER_RUN < horizon:
            scheduled = _schedule_runs(
                assignments.withColumn(f"first_{spans[-1]}", cell), spans[-1]
            )
            assignments = checkpoint(
                scheduled.withColumn("cell", _floor_div(cell, lit(CELLS_PER_RUN)))
            )
            spans.append(spans[-1] * CELLS_PER_RUN)
        for span in reversed(spans[1:]):
            first_cell = f"first_{span // CELLS_PER_RUN}"
            scheduled = _schedule_runs(assignments, span)
            assignments = checkpoint(
                scheduled.withColumn(
                    "cell", greatest(first_cell, cell * CELLS_PER_RUN)
                ).drop(first_cell)
            )
        return materialize(
            _schedule_runs(assignments, 1).withColumnRenamed("cell", "slot")
        )


def _schedule_runs(blocks: DataFrame, span: int) -> DataFrame:
    """Within each run, keep the `span` earliest-deadline blocks in each `cell` and defer the rest to the next cell.

    Blocks due in their current cell can't be deferred and are only counted. At most one block per `lane` is
    due after its cell, so a run's queue doesn't grow with the number of slots it covers.
    """
    run = _floor_div(col("cell"), lit(CELLS_PER_RUN))
    is_due = col("deadline") <= (col("cell") + 1) * span
    due_blocks = blocks.where(is_due)
    counts = map_from_entries(collect_list(struct("cell", "count"))).alias("taken")
    occupancy = due_blocks.groupBy("cell").count().groupBy(run.alias("run")).agg(counts)
    payload_columns = [
        name for name in blocks.columns if name not in ("deadline", "lane")
    ]
    sorted_by_deadline = sort_array(
        collect_list(struct("deadline", "lane", *payload_columns))
    ).alias("queue")
    run_queues = (
        spread(blocks.where(~is_due).withColumn("run", run), "run")
        .groupBy("run")
        .agg(sorted_by_deadline)
    )

    def schedule_cell(cells: Column, current: Column) -> Column:
        def defer_overflow(cutoff: Column) -> Column:
            return transform(
                cells,
                lambda cell, i: when(
                    (cell == current) & (i >= cutoff), current + 1
                ).otherwise(cell),
            )

        pending_indices = array_compact(
            transform(cells, lambda cell, i: when(cell == current, i))
        )
        capacity = least(span - or_zero(try_element_at("taken", current)), size(cells))
        return let(get(pending_indices, capacity.cast("int")), defer_overflow)

    run_cells = sequence(
        col("run") * CELLS_PER_RUN, (col("run") + 1) * CELLS_PER_RUN - 1
    )
    assignments = inline(
        arrays_zip("queue", aggregate(run_cells, col("queue.cell"), schedule_cell))
    ).alias("queued", "to")
    scheduled = (
        run_queues.join(occupancy, "run", "left")
        .select(assignments)
        .select("queued.*", "to")
    )
    return due_blocks.unionByName(scheduled.withColumn("cell", col("to")).drop("to"))


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping | None = None,
    block_documents: int = BLOCK_DOCUMENTS,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in a proportionate-fair source mix. By default, large sources are downsampled."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(
        docs,
        weights or compute_temperature_weights(docs, block_documents=block_documents),
        block_documents,
        seed,
    )
