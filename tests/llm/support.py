"""Synthetic test corpora and pure Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row rank count seed start end group lines spans kept lane mix_order key_0".split()
)
TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
EDGE_CASE_TEXTS = (None, "", " \t\n", "one", "\n\nTwo words É\x0b😀\r\n")


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a corpus from (doc_id, text[, source]) tuples, with extra columns to catch name collisions."""
    rows = [(*row, "web")[:3] for row in rows]
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "source": pa.array([row[2] for row in rows], pa.string()),
        **{name: pa.repeat("theirs", len(rows)) for name in CONFLICTING_COLUMNS},
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def generate_words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def replace_words(words: Sequence[str], *positions: int, mark: str = "x") -> list[str]:
    return [f"{mark}{i}" if i in positions else word for i, word in enumerate(words)]


def joined(*parts: Sequence[str]) -> str:
    return " ".join(word for part in parts for word in part)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_texts(data_dir: str, table_name: str = "documents") -> dict[int, str | None]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = split_words(text and text.translate(TO_LOWER))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_near_duplicate_components(texts: Mapping[int, str | None]) -> dict[int, int]:
    """Map each document to the lowest id in its connected component, comparing all pairs that share a shingle."""
    shingles = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    component = {doc_id: doc_id for doc_id in texts}
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        low, high = sorted((component[a], component[b]))
        if low != high and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return component


def is_jvm_only_plan(df: DataFrame) -> bool:
    return not re.search(
        "Python|Pandas|Arrow|Cartesian",
        df._jdf.queryExecution().executedPlan().toString(),
    )
