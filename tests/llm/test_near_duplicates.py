from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.arrays import (
    RaggedArray,
    Words,
    unique_per_row,
    sizes_to_bounds,
    hash_shingles,
)
from marketlens.llm.hyperminhash import Sketches, expected_collisions
from marketlens.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    joined,
    find_near_duplicate_components,
    generate_words,
    shingle_set,
    replace_words,
)


def sketches(table: np.ndarray) -> Sketches:
    return Sketches.of(
        RaggedArray(
            np.sort(table).ravel(), sizes_to_bounds([table.shape[1]] * len(table))
        )
    )


def test_hashed_shingles_match_reference_set_sizes_and_intersections():
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "A b C d",
        "a b c d e",
        "É a b c d e",
        "é a b c d e",
    ]
    texts += ["la " * 40, "x" * 99, "x" * 98]
    hashed = (
        unique_per_row(
            hash_shingles(Words.of(pa.array(["skipped", *texts])[1:]).hashes(), 5)
        )
        .to_lists()
        .to_pylist()
    )
    expected = list(map(shingle_set, texts))
    assert [len({*a} & {*b}) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]
    assert list(map(len, hashed)) == list(map(len, expected))


@pytest.mark.parametrize("size", [7, 70, 7000])
def test_estimates_and_register_match_rate_approximate_true_jaccard(size):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (400, size * 8 // 7), np.uint64
    )
    left = sketches(hashes[:, :size])
    right = Sketches.from_arrow(sketches(hashes[:, -size:]).to_arrow())
    assert left.jaccard(right).mean() == pytest.approx(0.75, abs=0.01)
    assert left.jaccard(right).min() > SimilarityRule().screen
    assert (left.registers == right.registers).mean() == pytest.approx(0.75, abs=0.01)


def test_register_collisions_match_bias_correction():
    hashes = np.random.default_rng(0).integers(0, 2**64, (2, 12_000, 300), np.uint64)
    left, right = map(sketches, hashes)
    n_collisions = (
        left.filled & right.filled & (left.registers == right.registers)
    ).sum()
    assert n_collisions == pytest.approx(
        expected_collisions(left.sizes, right.sizes).sum(), rel=0.2
    )
    assert abs(left.jaccard(right).mean()) < 4e-5


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    page = generate_words(140, 1)
    boilerplate = generate_words(60, 2)
    borderline = generate_words(40, 3)
    revisions = [generate_words(200, 4)]
    for step in range(12):
        revisions.append(
            replace_words(revisions[-1], *range(step * 16, step * 16 + 16, 5))
        )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        joined(borderline[:34]),
        joined(borderline, ["just", "enough", "more", "words"]),
        joined(borderline[:33], generate_words(4, 5), borderline[:7]),
        *map(joined, revisions),
        *(
            joined(
                replace_words(
                    page, *rng.sample(range(140), rng.randint(2, 5)), mark=f"v{n}"
                )
            )
            for n in range(150)
        ),
        *(
            joined(boilerplate, generate_words(rng.randint(6, 30), 100 + n))
            for n in range(150)
        ),
        *[joined(generate_words(90, 6))] * 30,
        joined(generate_words(60_000, 7)),
        joined(generate_words(54_000, 7)).upper().replace("É", "é"),
    ]
    rng.shuffle(texts)
    texts = {3 * i - 50: text for i, text in enumerate(texts)}
    duplicate_row = next(iter(texts.items()))
    null_id_row = (None, joined(page))
    actual = collect_by_id(
        group_near_duplicates(
            make_corpus(spark, [*texts.items(), duplicate_row, null_id_row])
        )
    )
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == find_near_duplicate_components(texts)
    assert all(
        row["n_shingles"] == len(shingle_set(texts[doc_id]))
        for doc_id, row in actual.items()
    )
    assert all(
        row["kept"] == (doc_id == row["component_id"]) for doc_id, row in actual.items()
    )


def test_empty_corpus_yields_empty_result_with_same_columns(spark):
    docs = make_corpus(spark, [])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and deduplicated.isEmpty()
