from __future__ import annotations

import io
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm.corpus import read_table
from marketlens.llm.token_counts import count_tokens
from marketlens.llm.token_store import TokenStore
from marketlens.llm.tokenizer import DEFAULT_FILE, BatchEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    joined,
    generate_words,
    read_texts,
)
from tests.support import assert_same_rows

WHITESPACE_CHARS = [
    *" " * 6,
    *"\n\n\t\r\x0b\x1c\x85\xa0\N{OGHAM SPACE MARK}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}",
]
EDGE_CASE_FRAGMENTS = [
    *WHITESPACE_CHARS,
    "the",
    "It",
    "'s",
    "e",
    "\N{COMBINING ACUTE ACCENT}",
    "Σ",
    "à",
    "語",
    "12",
    "!",
    "<|endoftext|>",
]


def tokenizer_path(name: str = DEFAULT_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_unchunked(texts, name: str = DEFAULT_FILE) -> list[list[int]]:
    non_null_texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode(
            non_null_texts
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text, add_special_tokens=False).ids for text in non_null_texts
    ]


@pytest.fixture(scope="module")
def encoder(spark) -> BatchEncoder:
    return BatchEncoder.load(spark)


@pytest.mark.parametrize(
    ("name", "cuts"),
    [
        (DEFAULT_FILE, b" \n"),
        ("byte_bpe_50k.json", b" \n"),
        ("piece_bpe_32k.model", b""),
    ],
)
def test_chunked_encoding_matches_unchunked_encoding(spark, name, cuts):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(90)))
        for _ in range(500)
    ]
    texts = [*EDGE_CASE_TEXTS, "x" * 900, *random_texts, None]
    small_batch_encoder = BatchEncoder.load(
        spark, tokenizer_path(name), batch_bytes=101
    )
    expected = encode_unchunked(texts, name)
    assert small_batch_encoder.cut_before == cuts
    assert (
        small_batch_encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected
    )
    assert small_batch_encoder.lengths(pa.array(texts)[3:]).tolist() == list(
        map(len, expected[3:])
    )


def test_count_tokens_handles_edge_cases(spark, encoder):
    texts = [
        *EDGE_CASE_TEXTS,
        "the " * 2048,
        "the " * 2049,
        joined(generate_words(2_000, 1) * 200),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    counts = map(len, encode_unchunked(text for _, text in rows))
    expected = [
        (doc_id, len((text or "").encode()), n, n > 2048)
        for (doc_id, text), n in zip(rows, counts)
    ]
    assert_same_rows(count_tokens(make_corpus(spark, rows), encoder), expected)
    assert count_tokens(make_corpus(spark, []), encoder).isEmpty()


def test_store_writes_all_ids_in_order_as_standard_zstd(
    spark, sample_dir, encoder, tmp_path, many_tasks
):
    texts = dict(sorted(read_texts(sample_dir).items()))
    ids = [np.array([*tokens, 1], "<u4") for tokens in encode_unchunked(texts.values())]
    store = TokenStore.write(
        read_table(spark, sample_dir, "documents"), str(tmp_path), encoder
    )

    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc_id, offset, len(tokens), zlib.crc32(tokens))
        for doc_id, offset, tokens in zip(texts, offsets, ids)
    ]
    assert_same_rows(store.checksums().drop("stored_bytes"), expected)

    run_dir = tmp_path / store.manifest.run
    shards = sorted(run_dir.glob("shards/*.zst"))
    compressed = b"".join(map(Path.read_bytes, shards))
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict((run_dir / "dictionary.zdict").read_bytes())
    )
    decompressed = decompressor.stream_reader(
        io.BytesIO(compressed), read_across_frames=True
    ).read()
    assert decompressed == np.concatenate(ids).astype("<u2").tobytes()
    size_without_dictionary = sum(
        len(zstandard.compress(tokens.astype("<u2").tobytes())) for tokens in ids
    )
    assert len(shards) > 1 and len(compressed) < 0.9 * size_without_dictionary

    for shard in shards[1:]:
        shard.write_text(
            "deliberately ruined for the test, with a header of the usual length"
        )
    assert store.read(col("doc_id") == 3).first().ids == ids[3].tolist()
    with pytest.raises(Exception, match="written with another dictionary"):
        store.checksums().collect()


def test_interrupted_write_of_edge_case_rows_can_be_retried(
    spark, encoder, tmp_path, stop_at
):
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (9, "twice"), (9, "twice")]
    stop_at("/a store")
    path = f"{tmp_path}/a store"
    with pytest.raises(InterruptedError):
        TokenStore.write(make_corpus(spark, rows), path, encoder)
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, path)

    store = TokenStore.write(
        make_corpus(spark, rows[::-1]), path, encoder, end_id=70_000
    )
    ids = [[*tokens, 70_000] for tokens in encode_unchunked(text for _, text in rows)]
    expected = list(
        zip([doc_id for doc_id, _ in rows], accumulate(map(len, ids), initial=0), ids)
    )
    assert_same_rows(store.read().drop("byte_length"), expected)
    with pytest.raises(FileExistsError):
        TokenStore.write(make_corpus(spark, rows), path, encoder)
