"""Tests for PII detection and redaction. All names, numbers, addresses and credentials are synthetic."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm.corpus import read_table
from marketlens.llm.crf import ChainModel, order_by_time_step
from marketlens.llm.pii import (
    find_personal_data,
    pattern_spans,
    redact,
    summarise_spans,
)
from marketlens.llm.pii_examples import EXAMPLE_SCHEMA, generate_synthetic_examples
from marketlens.llm.tagger import Tagger
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, read_texts
from tests.support import assert_same_rows, collect_dicts

BOUNDS = np.array([0, 3, 4, 4, 9, 11])


def spans_by_the_plain_patterns(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    def is_luhn_valid(value: str) -> bool:
        return (
            sum(
                sum(map(int, str(digit << i % 2)))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def score_all_label_paths(
    model: ChainModel, features: np.ndarray
) -> list[dict[tuple, float]]:
    """Return the score of every possible label path for each sequence."""
    return [
        {
            path: sum(
                emissions[t, label] + model.transitions[(0, *path)[t], label]
                for t, label in enumerate(path)
            )
            for path in product(range(3), repeat=len(emissions))
        }
        for emissions in np.split(model.weights[features].sum(axis=0), BOUNDS[1:-1])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir) -> Tagger:
    return Tagger.train(
        generate_synthetic_examples(
            read_table(spark, sample_dir, "documents").where("doc_id % 2 = 0")
        )
    )


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"a@.._ -+()é\n",
        "b.c",
        "1",
        "25",
        "0255",
        "256",
        "1.2.3",
        "4242 4242 4242 4242",
        "+1 (202) 555-0100",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(4000)]
    assert list(map(pattern_spans, texts)) == list(
        map(spans_by_the_plain_patterns, texts)
    )
    assert {kind for text in texts for kind, *_ in pattern_spans(text)} == {
        "email",
        "ip",
        "card",
        "phone",
    }


@pytest.mark.parametrize("seed", range(3))
def test_viterbi_and_gradient_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    parameters, direction = rng.normal(size=(2, 8, 3))
    features = rng.integers(0, 5, (2, 11))
    labels = rng.integers(0, 3, 11)
    model = ChainModel(parameters[:5], parameters[5:])
    best_labels = [
        label
        for scores in score_all_label_paths(model, features)
        for label in max(scores, key=scores.get)
    ]
    assert model.decode(features, BOUNDS).tolist() == best_labels

    def compute_loss(theta: np.ndarray) -> float:
        sequences = zip(
            score_all_label_paths(ChainModel(theta[:5], theta[5:]), features),
            np.split(labels, BOUNDS[1:-1]),
        )
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(true_path)]
            for scores, true_path in sequences
        )

    order, steps = order_by_time_step(BOUNDS)
    finite_diff = (
        compute_loss(parameters + 1e-6 * direction)
        - compute_loss(parameters - 1e-6 * direction)
    ) / 2e-6
    gradient = model.gradient(features[:, order], np.eye(3)[labels[order]], steps)
    assert (gradient * direction).sum() == pytest.approx(finite_diff)


def test_tags_held_out_examples_with_few_false_positives_on_plain_text(
    spark, sample_dir, tagger
):
    held_out = collect_dicts(
        generate_synthetic_examples(
            read_table(spark, sample_dir, "documents").where("doc_id % 2 = 1"),
            1000,
            seed=1,
        )
    )
    expected = {
        (row, *span.values())
        for row, example in enumerate(held_out)
        for span in example["spans"]
    }
    predicted = set(tagger.tag(pa.array([example["text"] for example in held_out])))
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))
    plain_texts = [
        text
        for text in read_texts(sample_dir).values()
        if not re.search("[0-9@=]", text)
    ]
    assert len({row for row, *_ in tagger.tag(pa.array(plain_texts))}) <= 0.005 * len(
        plain_texts
    )


def test_reports_and_redacts_both_pattern_and_tagger_spans(spark, tagger):
    text = "😀 to ana@example.com or 192.0.2.1 and\nthe card 4242 4242 4242 4242 of Mrs. Erika Muster on (202) 555-0100."
    base_spans = "email:5:20,ip:24:33,card:47:66"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, text),
        (7, text),
        (None, "x" * 500_000 + "@" + " the" * 20_000),
    ]
    empty_summary = (0, 0, 0, 0, sha256(b"").hexdigest())
    pii_row = (
        7,
        1,
        1,
        1,
        0,
        sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},person:75:87,telephone:91:105",
    )
    report = summarise_spans(
        find_personal_data(make_corpus(spark, rows), tagger)
    ).toArrow()
    assert_same_rows(
        report.drop_null(),
        [*((doc_id, *empty_summary, "") for doc_id in range(5)), pii_row, pii_row],
    )
    assert report.num_rows == len(rows)

    redacted = (
        "😀 to [EMAIL] or [IP] and\nthe card [CARD] of Mrs. [PERSON] on [TELEPHONE]."
    )
    assert_same_rows(
        redact(make_corpus(spark, [(1, text), (2, None)]), tagger),
        make_corpus(spark, [(1, redacted), (2, None)]),
    )


def test_empty_training_data_or_corpus_yields_no_spans(spark):
    empty_tagger = Tagger.train(spark.createDataFrame([], EXAMPLE_SCHEMA))
    assert not list(empty_tagger.tag(pa.array(["Mrs. Erika Muster"]))) and not list(
        empty_tagger.tag(pa.array([None, ""]))
    )
    assert find_personal_data(
        make_corpus(spark, []),
        Tagger.train(generate_synthetic_examples(make_corpus(spark, []), 50)),
    ).isEmpty()
