"""A span tagger: a conditional random field (CRF) over word-shape features in a context window.

"Dr." has the shape `Aa.` and "555-0100" the shape `9-9`. Shapes generalise across languages and
from a few examples to unseen values. Each line is one sequence with BIO (begin, inside, outside) labels.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from marketlens.llm.arrays import Words, sizes_to_bounds, enumerate_rows, hash_slices
from marketlens.llm.crf import ChainModel

MAX_EXAMPLES = 10_000

# Rarer attribute values map to UNKNOWN, which also trains the model on out-of-vocabulary values.
MIN_FEATURE_COUNT = 4
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
BEYOND_LINE, UNKNOWN, FIRST_KNOWN = range(3)
OUTSIDE_LABEL = 0

LENGTH_CLASSES = (2, 3, 4, 5, 6, 8, 11, 15, 20, 28)
MAX_DIGITS = 20

# Character classes. Those present in a word are encoded as a single bitmask attribute.
CHARACTER_SETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "@",
    "=",
    "-_",
    ":",
    "/",
)

# Sentence punctuation to strip from both ends of a span.
EDGE_PUNCTUATION = b"\"'.,;:!?"


@dataclass(frozen=True)
class Tagger:
    """A CRF span tagger. Label 2k + 1 begins a span of `kinds[k]`, and 2k + 2 continues it."""

    kinds: Sequence[str]
    vocabularies: Sequence[np.ndarray]
    model: ChainModel

    @classmethod
    def train(cls, examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
        """Train on rows of `text` and `spans`, an array of (kind, start, end) with code point offsets.

        Collects at most `max_examples` rows to the driver, choosing those with the lowest text hash.
        Null `spans` are treated as empty. A tagger trained without any spans predicts none.
        """
        sample = (
            examples.select("text", "spans")
            .orderBy(xxhash64("text"), "text", "spans")
            .limit(max_examples)
        )
        table = sample.toArrow()
        spans = [
            (row, span)
            for row, row_spans in enumerate(table["spans"].to_pylist())
            for span in row_spans or ()
        ]
        kinds = sorted({span["kind"] for _, span in spans})
        words = Words.of(table["text"].combine_chunks())

        code_points = _code_point_offsets(words)
        starts = code_points[words.starts]
        ends = code_points[words.ends]
        labels = np.zeros(len(words.starts), np.int64)
        for row, span in spans:
            row_offset = code_points[words.text.bounds[row]]
            begin_label = 2 * kinds.index(span["kind"]) + 1
            first_word = np.searchsorted(ends, row_offset + span["start"], "right")
            span_labels = labels[
                first_word : np.searchsorted(starts, row_offset + span["end"])
            ]
            span_labels[:1], span_labels[1:] = begin_label, begin_label + 1

        attributes = _extract_word_attributes(words)
        line_bounds = _line_bounds(words)
        value_counts = (np.unique(values, return_counts=True) for values in attributes)
        vocabularies = [
            values[counts >= MIN_FEATURE_COUNT] for values, counts in value_counts
        ]
        n_features = len(CONTEXT_OFFSETS) * sum(
            FIRST_KNOWN + len(vocabulary) for vocabulary in vocabularies
        )
        features = _build_feature_indices(attributes, vocabularies, line_bounds)
        return cls(
            kinds,
            vocabularies,
            ChainModel.fit(
                features, labels, line_bounds, (n_features, 2 * len(kinds) + 1)
            ),
        )

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int]]:
        """Yield (row, kind, start, end) for each predicted span, in order, with code point offsets."""
        words = Words.of(texts)
        line_bounds = _line_bounds(words)
        labels = self.model.decode(
            _build_feature_indices(
                _extract_word_attributes(words), self.vocabularies, line_bounds
            ),
            line_bounds,
        )
        kind_ids = (labels - 1) // 2
        is_continuation = np.r_[
            (labels != OUTSIDE_LABEL)
            & (labels % 2 == 0)
            & (kind_ids == np.roll(kind_ids, 1)),
            False,
        ]
        is_continuation[line_bounds] = False
        first_words = np.flatnonzero((labels != OUTSIDE_LABEL) & ~is_continuation[:-1])
        last_words = np.flatnonzero((labels != OUTSIDE_LABEL) & ~is_continuation[1:])
        code_points = _code_point_offsets(words)
        for first_word, start, end in zip(
            first_words, words.starts[first_words], words.ends[last_words]
        ):
            span_bytes = words.text.values[start:end].tobytes()
            start, end = end - len(span_bytes.lstrip(EDGE_PUNCTUATION)), start + len(
                span_bytes.rstrip(EDGE_PUNCTUATION)
            )
            if start < end:
                row = np.searchsorted(words.text.bounds, start, "right") - 1
                row_offset = code_points[words.text.bounds[row]]
                yield int(row), self.kinds[kind_ids[first_word]], *(
                    code_points[[start, end]] - row_offset
                ).tolist()


def _extract_word_attributes(words: Words) -> list[np.ndarray]:
    """Return four attributes per word: shape, length bucket with character class bitmask, digit count and hash."""
    byte_to_symbol = np.arange(256, dtype=np.uint8)
    byte_to_mask = np.zeros(256, np.uint8)
    byte_to_symbol[0x80:] = ord("a")
    for symbol, characters in zip(b"aA9", CHARACTER_SETS):
        byte_to_symbol[list(characters.encode())] = symbol
    for bit, characters in enumerate(CHARACTER_SETS):
        byte_to_mask[list(characters.encode())] = 1 << bit

    symbols = byte_to_symbol[words.text.values]
    accented_capitals = np.flatnonzero(
        (words.text.values[:-1] == 0xC3) & (words.text.values[1:] <= 0x9E)
    )
    symbols[accented_capitals] = symbols[accented_capitals + 1] = ord("A")
    is_run_start = np.r_[symbols != np.roll(symbols, 1), True]
    is_run_start[words.text.bounds] = True
    run_offsets = sizes_to_bounds(is_run_start)
    shapes = hash_slices(
        symbols[is_run_start[:-1]], run_offsets[words.starts], run_offsets[words.ends]
    )

    char_class_mask = np.bitwise_or.reduceat(
        byte_to_mask[words.text.values], words.starts
    )
    length_class = np.searchsorted(LENGTH_CLASSES, words.ends - words.starts, "right")
    digit_counts = np.minimum(
        np.add.reduceat(symbols == ord("9"), words.starts, dtype=np.int64), MAX_DIGITS
    )
    return [
        shapes,
        length_class << 8 | char_class_mask,
        digit_counts,
        words.hashes().values,
    ]


def _build_feature_indices(
    attributes: Sequence[np.ndarray],
    vocabularies: Sequence[np.ndarray],
    line_bounds: np.ndarray,
) -> np.ndarray:
    """Build the feature index matrix, with one row per (attribute, context offset) and one column per word."""
    padding = max(CONTEXT_OFFSETS)
    line_ids, _ = enumerate_rows(np.diff(line_bounds))
    positions = np.arange(len(line_ids)) + padding * (line_ids + 1)
    rows, feature_offset = [], 0
    for values, vocabulary in zip(attributes, vocabularies):
        vocab_indices = np.searchsorted(vocabulary, values)
        is_known = vocab_indices < len(vocabulary)
        is_known[is_known] = vocabulary[vocab_indices[is_known]] == values[is_known]
        padded_ids = np.full(len(line_ids) + padding * len(line_bounds), BEYOND_LINE)
        padded_ids[positions] = np.where(is_known, FIRST_KNOWN + vocab_indices, UNKNOWN)
        for offset in CONTEXT_OFFSETS:
            rows.append(feature_offset + padded_ids[positions + offset])
            feature_offset += FIRST_KNOWN + len(vocabulary)
    return np.stack(rows)


def _line_bounds(words: Words) -> np.ndarray:
    """Return the index of the first word of each non-blank line, followed by the total word count."""
    breaks = np.r_[np.flatnonzero(words.text.values == ord("\n")), words.text.bounds]
    return np.unique(np.searchsorted(words.starts, breaks))


def _code_point_offsets(words: Words) -> np.ndarray:
    """Map byte offsets to code point offsets. In UTF-8, every byte except 10xxxxxx starts a code point."""
    return sizes_to_bounds(words.text.values >> 6 != 0b10)
