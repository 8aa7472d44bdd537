"""Tests for benchmark decontamination. All benchmark items are synthetic strings of random letters."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from marketlens.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    joined,
    generate_words,
    is_jvm_only_plan,
    replace_words,
)
from tests.support import assert_same_rows

BENCHMARK_ITEMS = [
    generate_words(13, 1),
    generate_words(40, 2),
    generate_words(9, 3),
    generate_words(7, 4),
    generate_words(40, 2),
    ["la"] * 15,
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    rows = [*enumerate(map(joined, items)), (98, ""), (99, None)]
    return make_corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


def find_overlaps_brute_force(texts: list[str | None]) -> list[tuple]:
    """Compare every n-gram of every benchmark item against every position in every document."""
    matches = {}
    for doc_id, text in enumerate(texts):
        tokens = np.array(
            [hash(token) for token in re.findall(r"[^\W_]+", (text or "").lower())]
        )
        for item_id, item in enumerate(BENCHMARK_ITEMS):
            length, max_mismatches = (13, 2) if len(item) >= 13 else (len(item), 0)
            if 8 <= length <= len(tokens):
                windows = np.lib.stride_tricks.sliding_window_view(tokens, length)
                for offset in range(len(item) - length + 1):
                    mismatches = (
                        windows != list(map(hash, item[offset : offset + length]))
                    ).sum(axis=1)
                    for start in np.flatnonzero(mismatches <= max_mismatches).tolist():
                        matches.setdefault((doc_id, start, start + length), []).append(
                            (item_id, int(mismatches[start]))
                        )
    return [(*window, *map(min, zip(*hits))) for window, hits in matches.items()]


@pytest.mark.parametrize("max_broadcast", [10**6, 0])
def test_overlaps_match_brute_force(spark, max_broadcast):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            joined(replace_words(BENCHMARK_ITEMS[0], *positions))
            for positions in combinations(range(13), 2)
        ),
        *(
            joined(replace_words(BENCHMARK_ITEMS[0], *rng.sample(range(13), 3)))
            for _ in range(30)
        ),
        *(
            joined(
                generate_words(prefix_len, 5),
                replace_words(BENCHMARK_ITEMS[1], *rng.sample(range(40), 7)),
            )
            for prefix_len in range(225, 262, 3)
        ),
        joined(BENCHMARK_ITEMS[0][1:]),
        ",\n".join(BENCHMARK_ITEMS[2]).upper(),
        joined(replace_words(BENCHMARK_ITEMS[2], 8), BENCHMARK_ITEMS[3], ["la"] * 30),
        joined(generate_words(60_000, 6), BENCHMARK_ITEMS[0]),
    ]
    overlaps = find_overlaps(
        make_corpus(spark, enumerate(texts)),
        benchmark(spark),
        max_broadcast=max_broadcast,
    )
    assert_same_rows(overlaps, find_overlaps_brute_force(texts))
    assert is_jvm_only_plan(overlaps)


def test_flags_each_document_once_and_drop_preserves_columns(spark):
    contaminated = (1, joined(["before"], replace_words(BENCHMARK_ITEMS[0], 6)))
    docs = make_corpus(
        spark,
        [
            contaminated,
            contaminated,
            (2, None),
            (2, "clean"),
            (3, None),
            (None, contaminated[1]),
        ],
    )
    clean = [(doc_id, False, 0, None, None, None, None) for doc_id in (2, 3)]
    assert_same_rows(
        flag_contaminated(docs, benchmark(spark)), [(1, True, 1, 0, 1, 1, 14), *clean]
    )
    assert_same_rows(
        drop_contaminated(docs, benchmark(spark)),
        make_corpus(spark, [(2, "clean"), (3, None)]),
    )


def test_empty_corpus_or_benchmark_yields_no_overlaps(spark):
    assert find_overlaps(make_corpus(spark, []), benchmark(spark)).isEmpty()
    assert find_overlaps(
        make_corpus(spark, [(1, joined(BENCHMARK_ITEMS[0]))]), benchmark(spark).limit(0)
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=["1111111"])
