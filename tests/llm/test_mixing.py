from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import count

import pytest

from marketlens.llm.mixing import (
    weights_to_tickets,
    mix_sources,
    plan_mix,
    compute_temperature_weights,
)
from marketlens.session import SHUFFLE_PARTITIONS, settings
from tests.llm.support import collect_by_id, make_corpus, is_jvm_only_plan


def make_multi_source_corpus(spark, sizes: dict[str | None, int], *extra_rows: tuple):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (doc_id, None if doc_id % 2 else "text", source)
        for doc_id, source in enumerate(sources)
    ]
    return make_corpus(spark, [*rows, *extra_rows])


def schedule_earliest_deadline_first(
    weights: dict[str, Fraction], block_counts: dict[str, int]
) -> list[str]:
    """Return the earliest-deadline-first (EDF) source order, stopping when the next source has no blocks left."""
    scheduled, order = Counter(), []
    for slot in count():
        released = [
            source
            for source, weight in weights.items()
            if math.floor(scheduled[source] / weight) <= slot
        ]
        next_source = min(
            released,
            key=lambda source: (
                math.ceil((scheduled[source] + 1) / weights[source]),
                source,
            ),
        )
        if scheduled[next_source] == block_counts[next_source]:
            return order
        scheduled[next_source] += 1
        order.append(next_source)


def test_plan_matches_edf_schedule_with_lag_below_one_block(spark):
    tickets = {"web": 61, "books": 17, **{f"small{i}": 3 for i in range(7)}}
    sizes = {
        source: 900 if source == "web" else 7 * n_tickets + 5
        for source, n_tickets in tickets.items()
    }
    weights = {source: Fraction(n_tickets, 99) for source, n_tickets in tickets.items()}
    plan = plan_mix(
        make_multi_source_corpus(spark, {**sizes, "unlisted": 5, None: 2}),
        {**tickets, "absent": 50},
        block_documents=2,
    )
    rows = collect_by_id(plan).values()

    schedule = sorted({(row["slot"], row["source"]) for row in rows if row["selected"]})
    assert schedule == list(
        enumerate(
            schedule_earliest_deadline_first(
                weights, {source: math.ceil(size / 2) for source, size in sizes.items()}
            )
        )
    )
    block_counts = Counter()
    for slot, slot_source in schedule:
        block_counts[slot_source] += 1
        assert all(
            abs(block_counts[source] - weight * (slot + 1)) < 1
            for source, weight in weights.items()
        )
    assert len(schedule) > 3 * 99 and len(rows) == sum(sizes.values()) + 7
    assert all(
        row["release"] <= row["slot"] < row["deadline"]
        for row in rows
        if row["source"] in sizes
    )
    assert all(
        row["target_weight"] == float(weights.get(row["source"], 0)) for row in rows
    )
    assert is_jvm_only_plan(plan)


@pytest.mark.parametrize("web_weight", [9001, 1000 * math.pi])
def test_high_precision_weights_are_scheduled_exactly_in_long_mixes(spark, web_weight):
    sizes = {
        "web": 9001,
        "books": 3002,
        "code": 13,
        **{f"rare{size}": size for size in range(1, 8)},
    }
    raw_weights = {**sizes, "web": web_weight}
    exact_weights = {
        source: Fraction(str(weight)) for source, weight in raw_weights.items()
    }
    weights = {
        source: weight / sum(exact_weights.values())
        for source, weight in exact_weights.items()
    }
    rows = collect_by_id(
        plan_mix(make_multi_source_corpus(spark, sizes), raw_weights, block_documents=1)
    ).values()

    schedule = sorted((row["slot"], row["source"]) for row in rows if row["selected"])
    assert all(row["selected"] for row in rows if row["source"] != "web")
    assert schedule == list(enumerate(schedule_earliest_deadline_first(weights, sizes)))
    for row in rows:
        weight = weights[row["source"]]
        assert math.floor(row["block"] / weight) == row["release"] <= row["slot"]
        assert row["slot"] < row["deadline"] == math.ceil((row["block"] + 1) / weight)


def test_mix_follows_plan_regardless_of_partitioning(spark):
    docs = make_multi_source_corpus(
        spark, {"a": 40, "b": 6, None: 4}, (0, "text", "a"), (None, "no id", "a")
    )
    weights = {"a": 0.75, None: 0.25}
    planned = sorted(
        collect_by_id(plan_mix(docs, weights, 1).where("selected")).values(),
        key=lambda row: row["mix_order"],
    )
    with settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        mixed = mix_sources(docs.repartition(3), weights, 1).toArrow()
    assert mixed.column_names == docs.columns
    assert mixed["doc_id"].to_pylist() == [row["doc_id"] for row in planned]
    # The 10 pooled documents (source "b" or null) fill every fourth slot; the mix ends when an 11th is needed.
    assert Counter(mixed["source"].to_pylist()) == {"a": 33, "b": 6, None: 4}


def test_default_weights_downweight_large_sources_without_pooling_rare_ones(spark):
    docs = make_multi_source_corpus(
        spark,
        {"web": 225, "books": 70, "rare": 2, "rarer": 1, None: 2},
        (None, "no id", "rarer"),
    )
    weights = dict(compute_temperature_weights(docs, block_documents=1).collect())
    assert weights == {"web": 116, "books": 65, "rare": 2, "rarer": 1, None: 2}


@pytest.mark.parametrize(
    "sizes, expected", [((64, 16), (12, 4)), ((7, 5, 5), (2, 2, 2))]
)
def test_downweighted_source_rounds_down_to_full_blocks_but_not_below_smaller_sources(
    spark, sizes, expected
):
    weights = compute_temperature_weights(
        make_multi_source_corpus(spark, dict(zip("abc", sizes))), round_down=True
    )
    assert dict(weights.collect()) == dict(zip("abc", expected))


def test_downsamples_large_source_and_fully_retains_thousands_of_small_ones(spark):
    small_sizes = {None: 2, **{f"site{i}": 1 + i % 3 for i in range(2000)}}
    docs = make_multi_source_corpus(spark, {"hot": 2100, **small_sizes})
    rows = [
        row
        for row in collect_by_id(
            plan_mix(docs, compute_temperature_weights(docs))
        ).values()
        if row["selected"]
    ]

    # The "hot" source gets 20 of the first 2,021 slots, plus one more before a small source would need a second block.
    assert Counter(row["source"] for row in rows) == {"hot": 84, **small_sizes}
    assert {row["slot"] for row in rows} == set(range(2022))
    assert all(
        row["target_weight"] == (20 if row["source"] == "hot" else 1) / 2021
        for row in rows
    )
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)


def test_empty_corpus_yields_empty_mix(spark):
    docs = make_corpus(spark, [])
    assert mix_sources(docs, compute_temperature_weights(docs)).isEmpty()


def test_weights_to_tickets_is_exact_and_rejects_negative_weights():
    assert weights_to_tickets({None: 0.1, "b": 0.3, "a": 0.6}) == {
        "a": 6,
        "b": 3,
        None: 1,
    }
    assert weights_to_tickets({"a": math.pi, "b": 1}) == {
        "a": 3_141_592_653_589_793,
        "b": 10**15,
    }
    with pytest.raises(ValueError, match="negative"):
        weights_to_tickets({"a": 2, "b": -1})
