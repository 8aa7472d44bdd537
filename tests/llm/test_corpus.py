"""Tests for filtering documents by id with both broadcast and shuffle joins."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from marketlens.llm.corpus import only_documents, without_documents
from marketlens.llm.near_duplicates import group_near_duplicates
from marketlens.llm.passages import find_repeated_passages
from marketlens.operators.frames import broadcast_if_small
from marketlens.session import settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    joined,
    find_near_duplicate_components,
    generate_words,
    replace_words,
)
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture
def broadcast_at_most(spark, monkeypatch):
    """Yield a setter for the broadcast row limit, so a small corpus can use the join strategy of a large one."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda max_rows: monkeypatch.setattr(
            broadcast_if_small, "__defaults__", (max_rows,)
        )


@pytest.mark.parametrize("max_rows", [1, 1000])
def test_id_filters_handle_duplicate_ids_with_broadcast_or_shuffle_join(
    spark, broadcast_at_most, max_rows
):
    broadcast_at_most(max_rows)
    docs = make_corpus(spark, [(0, "a"), (1, "b"), (2, "c"), (None, "d")])
    doc_ids = spark.range(1000).select((col("id") % 2).alias("doc_id"))
    for filter_fn, expected in ((only_documents, "ab"), (without_documents, "cd")):
        filtered = filter_fn(docs, doc_ids).select("text")
        assert_same_rows(filtered, list(zip(expected)))
        assert ("BroadcastHashJoin" in get_executed_plan(filtered)) == (
            max_rows == 1000
        )


def test_finds_near_duplicates_with_broadcast_disabled(spark, broadcast_at_most):
    broadcast_at_most(-1)
    page = generate_words(100, 1)
    variants = [
        joined(replace_words(page, *range(0, 10 * n_edits, 10)))
        for n_edits in (0, 4, 2, 6, 10, 0)
    ]
    texts = dict(
        enumerate([*variants, joined(generate_words(100, 2)), *EDGE_CASE_TEXTS])
    )
    groups = group_near_duplicates(make_corpus(spark, texts.items())).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups, list(find_near_duplicate_components(texts).items()))


def test_finds_repeated_passages_with_broadcast_disabled(spark, broadcast_at_most):
    broadcast_at_most(-1)
    passage = generate_words(60, 1)
    texts = [
        joined(passage),
        *(joined(generate_words(30, seed), passage) for seed in (2, 3)),
        joined(generate_words(90, 4)),
        *EDGE_CASE_TEXTS,
    ]
    assert_same_rows(
        find_repeated_passages(make_corpus(spark, enumerate(texts))),
        [(1, 0, 30, 90), (2, 0, 30, 90)],
    )
