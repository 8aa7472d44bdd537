"""Near-duplicate detection by LSH banding of HyperMinHash registers, verified on full shingle sets.

No step compares all pairs in a bucket, so it scales even if a third of the corpus is copies of one page:

1. Documents with identical shingle sets are deduplicated to their lowest `doc_id`.
2. The rest are bucketed by bands of registers, and each is compared with its bucket's lowest `doc_id`.
3. If a bucket still spans several components, edges between its other members may be missing. Prefix
   filtering on their rarest shingles gives an exact overlap bound (Xiao et al., "Efficient Similarity Joins
   for Near Duplicate Detection", 2008), and the remaining candidate pairs are checked, most likely first.

Every candidate pair is prefiltered by the collision-corrected Jaccard estimate before the sets are fetched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    min_by,
    row_number,
    struct,
    substring,
    xxhash64,
)

from marketlens.llm.arrays import Words, unique_per_row, hash_shingles, split_batches
from marketlens.llm.corpus import (
    deduplicate_by_id,
    only_documents,
    read_table,
    without_documents,
)
from marketlens.llm.hyperminhash import BUCKETS, REGISTER_BYTES, SKETCH_TYPE, Sketches
from marketlens.operators.components import find_connected_components
from marketlens.operators.frames import (
    Materialize,
    prepare_lookup,
    broadcast_if_small,
    materialize,
    temporary_tables,
)

# A pair is discarded without verification only if its estimate is this many standard errors below the threshold.
PREFILTER_STANDARD_ERRORS = 5

# Smaller sets bypass the prefilter: their estimates are too coarse, and they are cheap to verify.
PREFILTER_MIN_SIZE = 32

# Growth factor and cap for the number of leaders compared per shingle in each pass. Up to the cap,
# Spark selects them before the shuffle. Passes continue until no candidates remain.
LEADER_GROWTH = 64
MAX_LEADERS_PER_PASS = 1000


@dataclass(frozen=True)
class SimilarityRule:
    """Documents are near duplicates if the Jaccard similarity of their shingle sets is at least `percent`.

    With 4 registers per band, the probability that two documents share no bucket is five in a million
    at exactly 75% similarity, and less than one in ten billion at 85%.
    """

    shingle_words: int = 5
    percent: int = 75
    band_registers: int = 4

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.band_registers <= BUCKETS
        ):
            raise ValueError(f"Impossible similarity: {self}")

    @property
    def screen(self) -> float:
        """Minimum Jaccard estimate for a pair to pass the prefilter."""
        threshold = self.percent / 100
        return (
            threshold
            - PREFILTER_STANDARD_ERRORS
            * math.sqrt(threshold * (1 - threshold) / BUCKETS)
            - 1 / BUCKETS
        )


DEFAULT_SIMILARITY = SimilarityRule()


def group_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles`, `component_id` (the lowest connected `doc_id`) and `kept` flag.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and shingles are compared as 64-bit
    hashes. Text with too few words for a shingle counts as one shingle. Text that is null or has no words
    has no shingles and matches nothing. Missing and duplicate ids are handled by `deduplicate_by_id`.
    """
    texts = deduplicate_by_id(docs).select(col("doc_id").cast("long"), "text")
    with temporary_tables(docs.sparkSession) as materialize_temp:
        sketches = materialize_temp(_compute_sketches(texts, rule, with_sets=False))
        duplicates = materialize_temp(_find_duplicate_sets(sketches))
        members = materialize_temp(
            _bucket_members(without_documents(sketches, duplicates), rule)
        )
        components = _ConnectedComponents(
            materialize_temp(
                _compute_sketches(only_documents(texts, members), rule, with_sets=True)
            ),
            rule,
            materialize_temp,
        )
        non_leaders = members.where(col("doc_id") != col("lowest"))
        components.try_pairs(
            non_leaders.select("doc_id", col("lowest").alias("leader"))
        )
        _link_remaining_duplicates(components, non_leaders)

        originals = sketches.join(duplicates, "doc_id", "left").withColumn(
            "original", coalesce("original", "doc_id")
        )
        return materialize(
            components.label(originals, "original").select(
                "doc_id",
                col("sketch.size").alias("n_shingles"),
                col("group").alias("component_id"),
                (col("doc_id") == col("group")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep only the lowest `doc_id` of each component found by `group_near_duplicates`, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return without_documents(
        docs, group_near_duplicates(docs, rule).where(~col("kept"))
    )


class _ConnectedComponents:
    """Connected components of the `candidates`, based on the edges verified so far."""

    def __init__(
        self, candidates: DataFrame, rule: SimilarityRule, materialize_temp: Materialize
    ):
        self.candidates = candidates
        self.rule = rule
        self.temporary = materialize_temp
        self._roots = candidates.select(
            col("doc_id").alias("node"), col("doc_id").alias("root")
        ).limit(0)

    def label(self, df: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Set `group` to the lowest `doc_id` in the component of the document in `id_column`."""
        with_roots = df.drop("group").join(
            self._roots.toDF(id_column, "group"), id_column, "left"
        )
        return with_roots.withColumn("group", coalesce("group", id_column))

    def try_pairs(self, pairs: DataFrame) -> None:
        """Prefilter the (`doc_id`, `leader`) pairs, verify those that pass, and merge the components of matches.

        A leader may appear in very many pairs, so its set is joined last and replicated only after the shuffle.
        """

        def select_as_leader(column: str) -> DataFrame:
            return self.candidates.select("doc_id", column).toDF(
                "leader", f"leader_{column}"
            )

        with_sketches = (
            pairs.distinct()
            .join(select_as_leader("sketch"), "leader")
            .join(self.candidates, "doc_id")
        )
        prefiltered = with_sketches.where(
            _passes_prefilter("sketch", "leader_sketch", self.rule.screen)
        )
        intersection_size = F.size(array_intersect("set", "leader_set")).cast("long")
        total_size = F.size("set").cast("long") + F.size("leader_set")
        is_similar = (
            100 + self.rule.percent
        ) * intersection_size >= self.rule.percent * total_size
        edges = self.temporary(
            prefiltered.join(select_as_leader("set"), "leader")
            .where(is_similar)
            .select("doc_id", "leader")
        )
        if not edges.isEmpty():
            self._roots = find_connected_components(edges.union(self._roots))


def _compute_sketches(
    texts: DataFrame, rule: SimilarityRule, with_sets: bool
) -> DataFrame:
    """Compute each document's `sketch`, plus either its shingle `set` or a 128-bit `digest` of that set."""
    shingle_words = rule.shingle_words

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = unique_per_row(
                hash_shingles(Words.of(batch["text"]).hashes(), shingle_words)
            )
            if with_sets:
                extra_column = {"set": sets.to_lists().view(pa.list_(pa.int64()))}
            else:
                extra_column = {
                    "digest": list(
                        map(
                            xxhash.xxh3_128_digest,
                            np.split(sets.values, sets.bounds[1:-1]),
                        )
                    )
                }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "sketch": Sketches.of(sets).to_arrow(),
                    **extra_column,
                }
            )

    extra_schema = "set array<long>" if with_sets else "digest binary"
    return texts.mapInArrow(
        sketch_batches, f"doc_id long, sketch {SKETCH_TYPE}, {extra_schema}"
    )


def _passes_prefilter(sketch: str, other_sketch: str, min_estimate: float) -> Column:
    @arrow_udf("boolean")
    def is_candidate(left_array: pa.Array, right_array: pa.Array) -> pa.Array:
        left = Sketches.from_arrow(left_array)
        right = Sketches.from_arrow(right_array)
        is_small = np.maximum(left.sizes, right.sizes) < PREFILTER_MIN_SIZE
        return pa.array(is_small | (left.jaccard(right) >= min_estimate))

    return is_candidate(sketch, other_sketch)


def _find_duplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return each `doc_id` whose shingle set duplicates that of a lower id, with the lowest id as its `original`."""
    digests = sketches.where(col("sketch.size") > 0).select("doc_id", "digest")
    counts = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("holders")
    )
    duplicates = digests.join(
        prepare_lookup(counts.where(col("holders") > 1)), "digest"
    )
    return duplicates.where(col("doc_id") != col("original")).select(
        "doc_id", "original"
    )


def _bucket_members(sketches: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return `bucket`, `doc_id` and the bucket's `lowest` id for LSH buckets with more than one document."""
    band_bytes = rule.band_registers * REGISTER_BYTES
    size = col("sketch.size")
    # Skip sets so small that one extra shingle puts them below the threshold; they only match identical sets.
    eligible = sketches.where(100 * size >= rule.percent * (size + 1))
    bands = range(BUCKETS // rule.band_registers)
    keys = [
        xxhash64(
            lit(band), substring("sketch.registers", band * band_bytes + 1, band_bytes)
        )
        for band in bands
    ]
    banded = eligible.select("doc_id", explode(array(*keys)).alias("bucket"))
    counts = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"), count("*").alias("members")
    )
    return banded.join(
        prepare_lookup(counts.where(col("members") > 1).drop("members")), "bucket"
    )


def _link_remaining_duplicates(
    components: _ConnectedComponents, non_leaders: DataFrame
) -> None:
    """Add all missing edges among documents that share a bucket with another component.

    Each pass compares the documents containing a shingle with a few leaders, then removes those leaders.
    The first pass uses the most likely match, which merges a cluster of near duplicates. Later passes use
    the most likely matches outside one component, sampled in proportion to its size. A shingle is resolved
    once those are all removed, so the sampled component's members are never compared with each other.
    """
    labelled = components.label(non_leaders.select("bucket", "doc_id"))
    unresolved = labelled.join(
        _keys_in_multiple_groups(labelled, "bucket", components.temporary),
        "bucket",
        "left_semi",
    )
    postings = components.temporary(
        _prefix_filter_shingles(components, components.temporary(unresolved))
    )
    n_leaders = 1
    leader_window = Window.partitionBy("shingle").orderBy(
        col("size") - col("reach"), "doc_id"
    )
    while True:
        sampled_component = min_by("group", xxhash64("doc_id", lit(n_leaders)))
        bounds = _keys_in_multiple_groups(
            postings,
            "shingle",
            components.temporary,
            low=F.min("size"),
            high=F.max("reach"),
            drawn=sampled_component,
        )
        active = postings.join(bounds, "shingle").where("reach >= low AND size <= high")
        if active.isEmpty():
            return
        eligible = (
            active if n_leaders == 1 else active.where(col("group") != col("drawn"))
        )
        ranked = eligible.withColumn("rank", row_number().over(leader_window)).where(
            col("rank") <= n_leaders
        )
        leaders = broadcast_if_small(
            components.temporary(ranked.select(postings.columns))
        )
        candidate_pairs = active.join(
            leaders.select("shingle", struct("*").alias("leader")), "shingle"
        ).where(
            (col("group") != col("leader.group"))
            & (col("size") <= col("leader.reach"))
            & (col("leader.size") <= col("reach"))
        )
        components.try_pairs(
            candidate_pairs.select("doc_id", col("leader.doc_id").alias("leader"))
        )
        remaining = active.join(leaders, ["shingle", "doc_id"], "left_anti").select(
            postings.columns
        )
        postings = components.temporary(components.label(remaining))
        n_leaders = min(n_leaders * LEADER_GROWTH, MAX_LEADERS_PER_PASS)


def _prefix_filter_shingles(
    components: _ConnectedComponents, unresolved: DataFrame
) -> DataFrame:
    """Return the shingles that could be the rarest one a document shares with a near duplicate in another component.

    The overlap is then limited to that shingle and the document's more frequent ones, which gives
    an upper bound, `reach`, on the other document's size.
    """
    percent = components.rule.percent
    postings = components.label(
        only_documents(components.candidates, unresolved)
    ).select(
        "doc_id",
        "group",
        col("sketch.size").alias("size"),
        explode("set").alias("shingle"),
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    shared = postings.join(
        _keys_in_multiple_groups(
            postings, "shingle", components.temporary, holders=count("*")
        ),
        "shingle",
    )
    with_overlap = shared.withColumn(
        "overlap", row_number().over(frequency_window).cast("long")
    )
    max_match_size = floor((100 + percent) * col("overlap") / percent) - col("size")
    prefix_shingles = with_overlap.where(100 * col("overlap") >= percent * col("size"))
    return prefix_shingles.select(
        "shingle", "doc_id", "group", "size", max_match_size.alias("reach")
    )


def _keys_in_multiple_groups(
    df: DataFrame, key: str, materialize_temp: Materialize, **aggregates: Column
) -> DataFrame:
    """Return the values of `key` that occur in more than one `group`, with any additional aggregates."""
    in_multiple_groups = (F.min("group") != F.max("group")).alias("several")
    aggregated = df.groupBy(key).agg(
        in_multiple_groups, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return broadcast_if_small(
        materialize_temp(aggregated.where("several").drop("several"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 75% Jaccard similarity on five-word shingles, keeping each group's lowest id."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
