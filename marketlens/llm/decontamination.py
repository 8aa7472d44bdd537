"""Benchmark decontamination with spaced seeds, using only built-in Spark expressions.

Exact n-gram matching misses a test question in which a name or number was replaced. A spaced seed
hashes only the tokens under the 1s of a mask, so substitutions under its 0s leave it unchanged
(Ma et al., "PatternHunter", 2002). The masks here are lossless (Kucherov et al., "Multiseed Lossless
Filtration", 2005): wherever the allowed substitutions fall in a window, some mask avoids them all.
Documents are joined to the benchmark on seed, and each hit is verified against the surrounding tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    col,
    concat,
    count,
    explode,
    inline,
    least,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from marketlens.functions.numbers import or_zero
from marketlens.llm.corpus import deduplicate_by_id, read_table, without_documents
from marketlens.llm.expressions import let, find_all_matches, positions
from marketlens.operators.frames import materialize

# Tokens are lowercased runs of letters and digits, so matching ignores case, punctuation and line breaks.
TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# Texts are split into chunks of this many tokens to bound the row size when exploding by position.
CHUNK_TOKENS = 256

# Seeds are eight bytes each. This limit covers a benchmark suite of several million tokens.
MAX_BROADCAST_SEEDS = 20_000_000


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: `window` consecutive tokens must match an item with at most `substitutions` mismatches.

    An item shorter than the window must match exactly and in full. Items with fewer than `min_item_tokens`
    tokens are ignored, because such short phrases are too common to indicate contamination.
    """

    window: int = 13
    substitutions: int = 2
    min_item_tokens: int = 8
    masks: Sequence[str] = ("1111111", "111010111", "111010000111")

    def __post_init__(self) -> None:
        if not all(
            set(mask) <= {"0", "1"} and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError("A mask consists of 0s and 1s, and starts and ends with 1")
        if not self.window - self.lead <= self.min_item_tokens <= self.window:
            raise ValueError(
                "min_item_tokens must lie between the shortest mask's length and the window"
            )
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(substituted) for placement in self._placements()
            ):
                raise ValueError(
                    f"These masks miss a window with substitutions at {substituted}"
                )

    @property
    def lead(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def _placements(self) -> list[set[int]]:
        return [
            {shift + offset for offset in _offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]


def _offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


DEFAULT_RULE = OverlapRule()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    max_broadcast: int = MAX_BROADCAST_SEEDS,
) -> DataFrame:
    """Return one row per document window that overlaps the benchmark (`item_id`, `text`).

    The columns are `doc_id`, `start` and `end` (token positions, end exclusive), the lowest matching `item_id`
    and the minimum `substitutions` against any item. Null texts have no tokens, and duplicate items count
    once. With up to `max_broadcast` benchmark seeds, only hits are shuffled; otherwise, all seeds are.
    """
    item_seeds = _generate_seeds(benchmark, "item_id", rule).where(
        col("n_tokens") >= rule.min_item_tokens
    )
    length = least("n_tokens", lit(rule.window)).alias("length")
    seed_index = materialize(
        item_seeds.groupBy(
            "seed", _seed_context(rule).alias("item_context"), length
        ).agg(F.min("item_id").alias("item_id"))
    )
    doc_seeds = _generate_seeds(docs, "doc_id", rule)
    if seed_index.count() <= max_broadcast:
        doc_seeds = doc_seeds.join(
            broadcast(seed_index.select("seed")), "seed", "left_semi"
        )
    hits = doc_seeds.select(
        "doc_id", "position", "seed", _seed_context(rule).alias("context")
    ).join(seed_index, "seed")
    windows = hits.select(
        "doc_id", "item_id", "length", inline(_matching_windows(rule))
    )
    return windows.groupBy("doc_id", "start").agg(
        (col("start") + F.max("length")).alias("end"),
        F.min("item_id").alias("item_id"),
        F.min("substitutions").alias("substitutions"),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return each document's `doc_id`, `contaminated` flag, overlap count `n_windows` and `find_overlaps` summary.

    `item_id`, `substitutions`, `first_token` and `end_token` are null for a clean document.
    Missing and duplicate ids are handled by `deduplicate_by_id`.
    """
    docs = deduplicate_by_id(docs)
    summaries = (
        find_overlaps(docs, benchmark, rule)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_windows"),
            F.min("item_id").alias("item_id"),
            F.min("substitutions").alias("substitutions"),
            F.min("start").alias("first_token"),
            F.max("end").alias("end_token"),
        )
    )
    return (
        docs.select("doc_id")
        .join(summaries, "doc_id", "left")
        .select(
            "doc_id",
            col("n_windows").isNotNull().alias("contaminated"),
            or_zero("n_windows").alias("n_windows"),
            *summaries.columns[2:],
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop the documents that `flag_contaminated` would flag, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return without_documents(
        docs,
        materialize(find_overlaps(docs, benchmark, rule).select("doc_id").distinct()),
    )


def _generate_seeds(texts: DataFrame, id_column: str, rule: OverlapRule) -> DataFrame:
    """Generate one `seed` per token `position` and mask, null where the mask extends past the end of the text."""
    padding_size = rule.lead + rule.window - 1

    def split_into_chunks(padded: Column) -> Column:
        n_tokens = size(padded) - padding_size

        def build_chunk(start: Column) -> Column:
            chunk = F.slice(padded, start + 1, CHUNK_TOKENS + padding_size)
            return struct(
                n_tokens.alias("n_tokens"), start.alias("first"), chunk.alias("stretch")
            )

        return transform(positions(n_tokens, CHUNK_TOKENS), build_chunk)

    def compute_seed(mask: str) -> Column:
        seed_tokens = [
            col("stretch")[col("at") + (rule.lead + offset)]
            for offset in _offsets(mask)
        ]
        return when(
            seed_tokens[-1].isNotNull(), xxhash64(lit(int(mask, 2)), *seed_tokens)
        )

    pad_token = lit(None).cast("int")
    tokens = transform(
        find_all_matches(lower("text"), TOKEN_PATTERN), lambda token: F.hash(token)
    )
    padded = concat(
        array_repeat(pad_token, rule.lead),
        tokens,
        array_repeat(pad_token, rule.window - 1),
    )
    return (
        texts.select(id_column, inline(let(padded, split_into_chunks)))
        .withColumn("at", explode(positions(size("stretch") - padding_size)))
        .withColumn("seed", explode(array(*map(compute_seed, rule.masks))))
        .withColumn("position", col("first") + col("at"))
    )


def _seed_context(rule: OverlapRule) -> Column:
    """Return the tokens spanning all windows that contain the seed, null-padded beyond either end of the text."""
    return F.slice("stretch", col("at") + 1, rule.lead + rule.window)


def _matching_windows(rule: OverlapRule) -> Column:
    """Return the windows around a hit that satisfy the rule. Those that overrun either text sum to null and fail."""
    max_substitutions = when(
        col("length") == rule.window, rule.substitutions
    ).otherwise(0)

    def build_windows(flags: Column) -> Column:
        def build_window(shift: Column) -> Column:
            n_mismatches = aggregate(
                F.slice(flags, shift + 1, col("length")), lit(0), lambda acc, x: acc + x
            )
            return struct(
                (col("position") - rule.lead + shift).alias("start"),
                n_mismatches.alias("substitutions"),
            )

        return transform(positions(lit(rule.lead + 1)), build_window)

    mismatch_flags = zip_with(
        "context", "item_context", lambda left, right: (left != right).cast("int")
    )
    return F.filter(
        let(mismatch_flags, build_windows),
        lambda window: window["substitutions"] <= max_substitutions,
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few token substitutions."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
