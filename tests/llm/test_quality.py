from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from marketlens.llm.corpus import read_table
from marketlens.llm.quality import (
    LikelihoodRatio,
    drop_low_quality,
    fit_on_labels,
    score_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    joined,
    generate_words,
    is_jvm_only_plan,
    split_words,
)
from tests.support import assert_same_rows


def compute_expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_base_metrics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    repeated_words = generate_words(25, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c\n \n \na b c\na b c \n#<a>* $%&|",
        joined(generate_words(49, 2)),
        joined(generate_words(50, 2)),
        joined(repeated_words, generate_words(50, 3), repeated_words),
        joined(repeated_words, generate_words(49, 3), repeated_words),
        joined(rng.choices(generate_words(90, 4), k=150_000)),
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[8])]
    docs = make_corpus(spark, rows)
    neutral_model = LikelihoodRatio([0])
    scored = score_documents(docs, neutral_model)

    expected = [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows]
    assert_same_rows(scored, [(*row, not row[-1], 0.0) for row in expected])
    assert is_jvm_only_plan(scored)
    filtered = drop_low_quality(docs, neutral_model)
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("doc_id"), [row[:1] for row in expected if not row[-1]]
    )


def test_score_is_mean_log_ratio_of_smoothed_frequencies(spark):
    trusted = make_corpus(spark, [(1, "good")] * 6)
    raw = make_corpus(spark, [(1, "good")] * 6 + [(2, "!!")] * 6)
    model = LikelihoodRatio.fit(trusted, raw, smoothing=1)
    scored = score_documents(
        make_corpus(spark, [(1, "good"), (2, "!!"), (3, "good!!"), (4, "unseen")]),
        model,
    )
    good_score, bad_score = 0.559616, -1.386294
    assert_same_rows(
        scored.select("doc_id", "score"),
        [(1, good_score), (2, bad_score), (3, (good_score + bad_score) / 3), (4, 0.0)],
    )


def test_model_predicts_held_out_labels(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    model = fit_on_labels(
        docs, read_table(spark, sample_dir, "labels").where("doc_id % 2 = 0")
    )
    predictions = collect_by_id(
        score_documents(docs, model).where("doc_id % 2 = 1 AND NOT base_failed")
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out = [label for label in labels if label["doc_id"] in predictions]
    for quality in (0, 1):
        kept_flags = [
            predictions[label["doc_id"]]["kept"]
            for label in held_out
            if label["quality"] == quality
        ]
        assert sum(kept_flags) / len(kept_flags) == pytest.approx(quality, abs=0.01)


def test_empty_training_data_yields_zero_weights(spark):
    empty_docs = make_corpus(spark, [])
    assert not any(
        LikelihoodRatio.fit(empty_docs, make_corpus(spark, [(1, "some text")])).weights
    )
    assert score_documents(
        empty_docs, LikelihoodRatio.fit(empty_docs, empty_docs)
    ).isEmpty()
