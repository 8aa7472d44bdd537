from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np

from marketlens.llm import passages
from marketlens.llm.arrays import RaggedArray, sizes_to_bounds, mix64
from marketlens.llm.compact_windows import (
    find_cartesian_tree_nodes,
    find_similar_spans,
    min_window_cardinality,
    find_uncovered_tokens,
)
from marketlens.llm.passages import (
    DEFAULT_RULE,
    find_repeated_passages,
    passage_dedup_report,
    remove_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TO_LOWER,
    collect_by_id,
    make_corpus,
    joined,
    generate_words,
    replace_words,
    split_words,
)
from tests.support import get_executed_plan


def make_ragged(rows: list[list[int]]) -> RaggedArray:
    values = np.array([value + 1 for row in rows for value in row], np.uint64)
    return RaggedArray(mix64(values), sizes_to_bounds(list(map(len, rows))))


def find_exact_duplicate_positions(texts: dict[int, str | None]) -> dict[int, set[int]]:
    """Return each document's word positions covered by a 50-word window that also occurs in a lower-id document."""
    first_doc_ids = {}
    duplicates = {doc_id: set() for doc_id in texts}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text and text.translate(TO_LOWER))
        for start in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(hash(tuple(words[start : start + 50])), doc_id)
                != doc_id
            ):
                duplicates[doc_id].update(range(start, start + 50))
    return duplicates


def find_near_duplicate_positions(texts: dict[int, list[str]]) -> set[tuple[int, int]]:
    """Return the (doc_id, position) pairs to remove, comparing each 50-word window with those of lower-id documents."""
    shingles = {
        doc_id: list(map(hash, zip(*(words[i:] for i in range(5)))))
        for doc_id, words in texts.items()
    }
    windows = {
        doc_id: [{*hashes[i : i + 46]} for i in range(len(hashes) - 45)]
        for doc_id, hashes in shingles.items()
    }
    duplicates = set()
    for source_id, doc_id in combinations(sorted(texts), 2):
        matched = set()
        for (start, doc_window), source_window in product(
            enumerate(windows[doc_id]), windows[source_id]
        ):
            if 4 * len(doc_window & source_window) >= 3 * len(
                doc_window | source_window
            ):
                shared_positions = [
                    pos
                    for pos in range(start, start + 46)
                    if shingles[doc_id][pos] in source_window
                ]
                matched.update(range(shared_positions[0], shared_positions[-1] + 5))
        starts = [
            start for start in matched if matched.issuperset(range(start, start + 50))
        ]
        duplicates.update(
            (doc_id, pos) for start in starts for pos in range(start, start + 50)
        )
    return duplicates


def collect_removed_positions(
    spark, texts: dict[int, list[str]]
) -> set[tuple[int, int]]:
    spans = find_repeated_passages(
        make_corpus(spark, [(doc_id, joined(words)) for doc_id, words in texts.items()])
    )
    return {
        (row.doc_id, pos)
        for row in spans.collect()
        for pos in range(row.start, row.end)
    }


def test_each_long_subsequence_maps_to_exactly_one_window_with_its_min_hash():
    rng = random.Random(0)
    rows = [
        [],
        [1] * 4,
        [7] * 30,
        *(
            [rng.randrange(vocab_size) for _ in range(40)]
            for vocab_size in (3, 20, 10**9)
        ),
    ]
    hashes = make_ragged(rows)
    nodes = find_cartesian_tree_nodes(hashes, 5).T.tolist()
    for i, row in enumerate(hashes.to_lists().to_pylist()):
        for start in range(len(row)):
            for end in range(start + 5, len(row) + 1):
                pivots = [
                    pos
                    for row_idx, low, pos, high in nodes
                    if row_idx == i and low <= start <= pos < end <= high
                ]
                assert [row[pos] for pos in pivots] == [min(row[start:end])]


def test_similar_spans_match_sliding_window_jaccard():
    rng = random.Random(1)
    left_rows = [
        [100 * pair + rng.randrange(25) for _ in range(rng.randint(8, 60))]
        for pair in range(60)
    ]
    right_rows = [
        [value if rng.random() < 0.85 else value + 50 for value in row]
        for row in left_rows
    ]
    expected = set()
    for pair, (left, right) in enumerate(zip(left_rows, right_rows)):
        for start in range(len(left) - 7):
            a = {*left[start : start + 8]}
            b = {*right[start : start + 8]}
            if 4 * len(a & b) >= 3 * len(a | b):
                expected |= {
                    (pair, pos) for pos in range(start, start + 8) if left[pos] in right
                }
    spans = find_similar_spans(
        make_ragged(left_rows), make_ragged(right_rows), 8, 75
    ).T.tolist()
    covered = {
        (pair, pos) for pair, first, last in spans for pos in range(first, last + 1)
    }
    actual = {
        (pair, pos) for pair, pos in covered if left_rows[pair][pos] in right_rows[pair]
    }
    assert actual == expected != set()


def test_computes_min_window_cardinality_and_uncovered_tokens():
    rng = random.Random(2)
    rows = [[rng.randrange(6) for _ in range(size)] for size in (7, 30, 3, 40)]
    values, tokens = sum(rows, []), make_ragged(rows)
    span_ids = [1] * 7 + [0] * 2 + [2] * 28 + [0] * 3 + [3] * 20 + [4] * 20
    starts = [
        start
        for low, high in zip(tokens.bounds, tokens.bounds[1:])
        for start in range(low, high - 6)
    ]
    token_windows = [
        [slice(start, start + 7) for start in starts if start <= pos < start + 7]
        for pos in range(len(values))
    ]

    expected = [
        min((len({*values[window]}) for window in windows), default=7)
        for windows in token_windows
    ]
    assert min_window_cardinality(tokens, 7).tolist() == expected
    assert find_uncovered_tokens(tokens, np.array(span_ids), 7).tolist() == [
        *range(7, 15),
        *range(54, 66),
    ]


def test_windows_are_computed_once_and_match_first_occurrence_across_batches(
    spark, monkeypatch
):
    n_trees = spark.sparkContext.accumulator(0)

    def spy_on_windows(batches, rule):
        for batch in batches:
            n_trees.add(rule.hashes * batch.num_rows)
            yield from original_windows([batch], rule)

    original_windows = passages._windows
    monkeypatch.setattr(passages, "_windows", spy_on_windows)
    texts = [
        (doc_id, joined(generate_words(doc_id, 100 + doc_id), generate_words(60, 1)))
        for doc_id in range(12, 0, -1)
    ]
    actual = find_repeated_passages(make_corpus(spark, texts).repartition(5))

    assert sorted(actual.collect()) == [
        (doc_id, 1, doc_id, doc_id + 60) for doc_id in range(2, 13)
    ]
    assert n_trees.value == DEFAULT_RULE.hashes * len(texts)


def test_finds_first_occurrences_by_bucket_without_grouping_by_min_hash(spark):
    intermediates = []
    docs = make_corpus(
        spark,
        [(doc_id, joined(generate_words(300, doc_id % 2))) for doc_id in range(-2, 6)],
    ).repartition(3)
    shared_windows = passages._find_shared_windows(
        docs, DEFAULT_RULE, lambda df: intermediates.append(df) or df
    )

    matches = {
        (row.doc_id, row.source_id, row.shift) for row in shared_windows.collect()
    }
    assert matches == {(doc_id, doc_id % 2 - 2, 0) for doc_id in range(-2, 6)}
    plan = get_executed_plan(intermediates[0])
    assert "hashpartitioning(bucket" in plan and "Window" not in plan


def test_counts_shared_shingles_across_tasks_and_copies(spark):
    rows = [
        (3, 0, [*range(50)], 1, 3),
        (-1, 7, [*range(40, 90)], 1, -1),
        (4, 0, [*range(100, 150)], 5, 9),
        (5, 0, [200] * 50, 1, 5),
        (6, 0, [300] * 50, 2, 8),
    ]
    originals = spark.createDataFrame(
        rows, "doc_id long, offset int, words array<int>, copies long, last long"
    )
    shingle_counts = passages._count_shared_shingles(originals, DEFAULT_RULE).drop(
        "shingle"
    )
    assert sorted(shingle_counts.collect()) == [(-1, 2, 46)] * 6 + [(4, 5, 46)] * 46 + [
        (6, 92, 1)
    ]


def test_keeps_duplicate_passages_only_in_lowest_id_document(spark):
    frequent = generate_words(50, 1)
    shadowed = generate_words(50, 2)
    near_original = generate_words(200, 3)
    long_doc = generate_words(30_000, 4)
    repetitive = ["la"] * 70 + ["di"] * 9
    exact_cases = [
        *EDGE_CASE_TEXTS,
        joined(shadowed[:49], generate_words(30, 5)),
        joined(generate_words(30, 6), shadowed[1:]),
        joined(generate_words(9, 7), shadowed, generate_words(9, 8)),
        joined(shadowed).upper().replace("É", "é"),
        *(
            joined(
                generate_words(offset, 100 + offset),
                frequent,
                generate_words(40 - offset, 200 + offset),
            )
            for offset in range(41)
        ),
        joined(generate_words(70, 9), generate_words(70, 9)),
        joined(repetitive, ["la"] * 20),
        joined(generate_words(5, 10), repetitive),
        joined(long_doc),
        joined(long_doc[20_000:], long_doc[:9_000]),
        joined(near_original),
        f" \tfirst\n\n{joined(frequent)}\r\nlast  words\n",
    ]
    texts = dict(enumerate(exact_cases, start=-3))
    near_duplicates = {
        500: joined(
            generate_words(20, 11),
            replace_words(near_original, 40, 90, 140, 180),
            generate_words(20, 12),
        ),
        501: joined(near_original[:45], near_original[46:92]),
    }
    docs = make_corpus(
        spark,
        [
            *texts.items(),
            *near_duplicates.items(),
            (500, near_duplicates[500]),
            (None, joined(frequent)),
        ],
    )
    cleaned = collect_by_id(remove_passages(docs, find_repeated_passages(docs)))
    removed = {
        doc_id: {
            pos for span in row["passages"] for pos in range(span["start"], span["end"])
        }
        for doc_id, row in cleaned.items()
    }

    assert removed == {
        **find_exact_duplicate_positions(texts),
        500: {*range(20, 220)},
        501: {*range(91)},
    }
    for doc_id, text in {**texts, **near_duplicates}.items():
        remaining = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed[doc_id]
        ]
        assert split_words(cleaned[doc_id]["text"]) == remaining
        assert removed[doc_id] or cleaned[doc_id]["text"] == text
        assert all(span["source_id"] < doc_id for span in cleaned[doc_id]["passages"])
    assert cleaned[max(texts)]["text"] == " \tfirst\n\nlast  words\n"


def test_finds_near_duplicates_despite_earlier_less_similar_versions(spark):
    texts = []
    for seed in range(12):
        original = generate_words(50, seed)
        texts += [
            original,
            replace_words(original, 10, 25),
            replace_words(original, 10, 25, 40),
        ]
    # Every shingle of this passage occurs in at least 40 documents before the only similar one.
    shadowed = generate_words(50, 20)
    texts += [[*shadowed[:30], *generate_words(30, 100 + seed)] for seed in range(40)]
    texts += [
        replace_words(shadowed, *positions, mark=f"m{seed}-")
        for seed in range(40)
        for positions in ((5, 12), (20, 27), (34, 45))
    ]
    texts += [shadowed, replace_words(shadowed, 40)]
    # Here the earliest document meets the similarity threshold, but its matching span is too short.
    passage = generate_words(50, 21)
    texts += [
        [*passage[:45], *generate_words(5, 22)],
        replace_words(passage, 25),
        passage,
    ]
    texts = dict(enumerate(texts))

    expected = find_near_duplicate_positions(texts)
    assert {doc_id for doc_id, _ in expected} == {
        *range(2, 36, 3),
        len(texts) - 4,
        len(texts) - 1,
    }
    assert collect_removed_positions(spark, texts) == expected


def test_report_lists_both_sources_of_adjacent_passages(spark, tmp_path):
    first = generate_words(60, 1)
    second = generate_words(60, 2)
    texts = {
        2: joined(first),
        5: joined(second),
        7: joined(generate_words(60, 3)),
        9: joined(first, second),
    }
    make_corpus(spark, texts.items()).write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_id(passage_dedup_report(spark, str(tmp_path)))

    actual = {
        doc_id: (row["shares_passage"], row["source_ids"])
        for doc_id, row in report.items()
    }
    assert actual == {2: (True, []), 5: (True, []), 7: (False, []), 9: (True, [2, 5])}
    assert (report[9]["n_passages"], report[9]["n_removed_words"]) == (1, 120)


def test_empty_corpus_yields_no_passages(spark):
    docs = make_corpus(spark, [])
    assert remove_passages(docs, find_repeated_passages(docs)).isEmpty()
