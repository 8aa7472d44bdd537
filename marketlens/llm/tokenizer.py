"""Exact batch encoding with a public tokenizer, in bounded memory.

The texts of an Arrow batch are treated as one byte buffer and encoded in batches of equal size, so
a long text can span several batches. Texts are split only at existing token boundaries: before the
space or line feed that follows a word. The resulting pieces repeat frequently, so each worker
process tokenizes a piece once and caches its ids.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm.arrays import (
    RaggedArray,
    sizes_to_bounds,
    hash_slices,
    is_white_space,
)

DEFAULT_FILE = "word_bpe_49k.json"
BATCH_BYTES = 2**21
MAX_CACHE_BYTES = 2**26

# Limits memory use: the tokenizer's result objects take about a kilobyte per piece.
PIECES_PER_CALL = 5_000

# The second-to-last UTF-8 byte of every non-ASCII whitespace character. Text is never split right after one.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Every (word, separator, word) combination is tested to detect tokenizers that merge across a split point.
PROBE_WORDS = ("of", "the", "It's", "12", "a.", "(b)", "é", "\u0301x", "語", "c\u00a0")
PROBE_SEPARATORS = (" ", "  ", "\n", "\n\n", " \n", "\n ", "\t ", "\r\n")


@dataclass(frozen=True)
class BatchEncoder:
    """Produces the same ids as tokenizing each text whole, without special tokens, truncation or padding."""

    tokenizer: Broadcast
    per_worker: Broadcast
    cut_before: bytes
    vocabulary_size: int
    sha256: str
    batch_bytes: int

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str | None = None,
        batch_bytes: int = BATCH_BYTES,
    ) -> BatchEncoder:
        """Load a `tokenizers` .json or a SentencePiece .model file and broadcast it to the executors.

        Defaults to `DEFAULT_FILE` in the TOKENIZER_DIR directory. Texts are encoded whole if a probe shows
        that splitting changes the ids, for example when the tokenizer adds a prefix space.
        """
        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"Name a tokenizer file, or set TOKENIZER_DIR to a folder with {DEFAULT_FILE}"
            )
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        content = file.read_bytes()
        if file.suffix == ".model":
            tokenizer, delimiters = SentencePieceProcessor(model_proto=content), b""
            vocab_size = tokenizer.vocab_size()
        else:
            tokenizer = Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            delimiters = bytes(
                delimiter
                for delimiter in b" \n"
                if _is_split_invariant(tokenizer, bytes([delimiter]))
            )
            vocab_size = tokenizer.get_vocab_size()
        # Each worker process reuses its own copy of a broadcast value across tasks, so the dict can hold its cache.
        broadcast = spark.sparkContext.broadcast
        return cls(
            broadcast(tokenizer),
            broadcast({}),
            delimiters,
            vocab_size,
            hashlib.sha256(content).hexdigest(),
            batch_bytes,
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text, or 0 for null."""
        return sum(
            (counts for counts, _ in self._batches(texts)),
            np.zeros(len(texts), np.int64),
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as unsigned 32-bit integers, or an empty row for null."""
        lengths = np.zeros(len(texts), np.int64)
        chunks = [np.empty(0, np.uint8)]
        for counts, ids in self._batches(texts):
            lengths += counts
            chunks.append(RaggedArray.of_bytes(ids.dictionary_decode()).values)
        return RaggedArray(
            np.concatenate(chunks).view(np.uint32), sizes_to_bounds(lengths)
        )

    def _batches(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.DictionaryArray]]:
        """Yield the token count per text and the packed ids per piece for each batch of bytes."""
        text, offset = RaggedArray.of_bytes(texts), 0
        n_batches = max(1, round(len(text.values) / self.batch_bytes))
        for start, end in pairwise(
            np.arange(n_batches + 1) * len(text.values) // n_batches
        ):
            piece_bounds = np.r_[
                offset, _find_split_offsets(text, start, end, self.cut_before)
            ]
            offset = piece_bounds[-1]
            pieces = (
                RaggedArray(text.values, piece_bounds).to_binaries().dictionary_encode()
            )
            packed_ids = self._memo().packed_ids(pieces.dictionary)
            token_bounds = sizes_to_bounds(
                RaggedArray.of_bytes(packed_ids).sizes[pieces.indices.to_numpy()] // 4
            )
            counts = np.diff(
                token_bounds[
                    np.searchsorted(
                        piece_bounds, text.bounds.clip(piece_bounds[0], offset)
                    )
                ]
            )
            yield counts, pa.DictionaryArray.from_arrays(pieces.indices, packed_ids)

    def _memo(self) -> _TokenCache:
        worker_state = self.per_worker.value
        if "memo" not in worker_state or worker_state["memo"].is_full():
            worker_state["memo"] = _TokenCache(self.tokenizer.value)
        return worker_state["memo"]


class _TokenCache:
    """Caches token ids by piece, in flat arrays that take a third of the memory of a dict.

    Lookups binary-search the sorted hashes, then compare the stored piece. A final sentinel keeps them in bounds.
    """

    def __init__(self, tokenizer: Tokenizer | SentencePieceProcessor):
        self._tokenizer = tokenizer
        self._pieces = self._packed = pa.array([b""], pa.large_binary())
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def is_full(self) -> bool:
        return self._pieces.nbytes + self._packed.nbytes > MAX_CACHE_BYTES

    def packed_ids(self, pieces: pa.Array) -> pa.Array:
        """Return the ids of the given distinct pieces as packed 32-bit integers, encoding and storing cache misses."""
        piece_bytes = RaggedArray.of_bytes(pieces)
        hashes = hash_slices(
            piece_bytes.values, piece_bytes.bounds[:-1], piece_bytes.bounds[1:]
        )
        sort_order = np.argsort(hashes)
        slots = np.empty(len(hashes), np.int64)
        slots[sort_order] = np.searchsorted(self._hashes, hashes[sort_order])
        cache_indices = self._places[slots]
        misses = sort_order[
            np.asarray(pc.not_equal(self._pieces.take(cache_indices), pieces))[
                sort_order
            ]
        ]
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            self._packed = pa.concat_arrays(
                [self._packed, *self._encoded(pieces.take(misses))]
            )
            self._pieces = pa.concat_arrays([self._pieces, pieces.take(misses)])
            self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
            self._places = np.insert(self._places, slots[misses], cache_indices[misses])
        return self._packed.take(cache_indices)

    def _encoded(self, pieces: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(pieces), PIECES_PER_CALL):
            texts = [
                piece.decode(errors="replace")
                for piece in np.asarray(pieces.slice(start, PIECES_PER_CALL))
            ]
            yield pa.array(
                [array("I", ids).tobytes() for ids in _encode(self._tokenizer, texts)],
                pa.large_binary(),
            )


def _encode(
    tokenizer: Tokenizer | SentencePieceProcessor, texts: list[str]
) -> list[list[int]]:
    """Encode the texts in one tokenizer call, single-threaded because Spark already runs a task per core."""
    if isinstance(tokenizer, SentencePieceProcessor):
        return tokenizer.encode(texts, num_threads=1)
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _find_split_offsets(
    text: RaggedArray, start: int, end: int, delimiters: bytes
) -> np.ndarray:
    """Return the byte offsets in (`start`, `end`] where a text ends or can be safely split."""
    data = text.values
    candidates = (
        start
        + 1
        + np.flatnonzero(
            np.isin(data[start + 1 : end + 1], list(delimiters), kind="sort")
        )
    )
    last_byte = data[candidates - 1]
    second_last_byte = data[candidates - 2]
    after_space = is_white_space(last_byte) | (
        (last_byte >= 0x80)
        & np.isin(second_last_byte, UNICODE_SPACE_BYTES, kind="sort")
    )
    is_split = np.zeros(end - start + 1, bool)
    is_split[candidates[~after_space] - start] = True
    is_split[text.bounds[(text.bounds > start) & (text.bounds <= end)] - start] = True
    return start + np.flatnonzero(is_split)


def _is_split_invariant(tokenizer: Tokenizer, delimiter: bytes) -> bool:
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.rstrip or delimiter.decode() in token.content.lstrip()
        for token in added_tokens
    ):
        return False
    probe = " ".join(map("".join, product(PROBE_WORDS, PROBE_SEPARATORS, PROBE_WORDS)))
    text = RaggedArray.of_bytes(pa.array([probe]))
    pieces = RaggedArray(
        text.values, np.r_[0, _find_split_offsets(text, 0, len(text.values), delimiter)]
    ).to_binaries()
    expected_ids, *piece_ids = _encode(
        tokenizer, [probe, *pieces.cast(pa.string()).to_pylist()]
    )
    return expected_ids == list(chain.from_iterable(piece_ids))
