"""Substring deduplication: remove passages that are exact or near duplicates of one in an earlier document.

1. For each of several hash functions, compute compact windows from a text's shingles: ranges of
   passage start positions that share a min-hash.
2. Match each window to the earliest one in the corpus with the same min-hash, which resolves most duplicates.
3. Use an interval join to find the start positions where enough hash functions agree on the source position.
4. Verify those candidates against their source using the Jaccard similarity of their shingles.
5. The earliest document with a min-hash may contain only part of a passage, or a variant, and mask the true source.
   Start positions with enough min-hash matches but no verified source are therefore compared with more documents
   in each iteration, until they are resolved or no potentially similar source remains.

Exact duplicates are always found and near duplicates are found with high probability,
regardless of which other documents share their min-hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    lead,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sha2,
    size,
    sort_array,
    stack,
    struct,
    when,
    xxhash64,
    zip_with,
)

from marketlens.llm.arrays import (
    RaggedArray,
    Words,
    enumerate_rows,
    mix64,
    iter_row_ranges,
    hash_shingles,
    split_batches,
)
from marketlens.llm.buckets import (
    find_key_runs,
    iter_record_chunks,
    apply_by_hash_bucket,
)
from marketlens.llm.compact_windows import (
    find_cartesian_tree_nodes,
    select_lookup_keys,
    find_similar_spans,
    min_window_cardinality,
    find_uncovered_tokens,
)
from marketlens.llm.corpus import (
    deduplicate_by_id,
    only_documents,
    read_table,
    without_documents,
)
from marketlens.llm.expressions import let
from marketlens.operators.frames import (
    Materialize,
    broadcast_if_small,
    materialize,
    temporary_tables,
)

VERIFIED_WORDS_PER_STEP = 2**17
KEYED_WORDS_PER_STEP = 2**14
INITIAL_SOURCE_LIMIT = 4
SOURCE_LIMIT_GROWTH_FACTOR = 16
WORD_WITH_WHITESPACE_PATTERN = r"\s*\S+\s*"
EXCERPT_KEY = ["doc_id", "offset"]
WINDOWS_SCHEMA = "doc_id long, min_hash long, centre int, start int, end int, leads boolean, source_id long, there int"
SPANS_SCHEMA = "doc_id long, source_id long, start int, end int"
SHINGLE_POSITIONS_SCHEMA = "doc_id long, offset int, at int, shingle long"
LOOKUP_KEYS_SCHEMA = f"{SHINGLE_POSITIONS_SCHEMA}, start int, end int, reach long"
POSTINGS_SCHEMA = f"{SHINGLE_POSITIONS_SCHEMA}, size int, copies long, last long"
SHINGLE_COUNTS_SCHEMA = "shingle long, first long, holders long, smallest int"
WINDOW_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("min_hash", "<i8"),
        ("centre", "<i4"),
        ("start", "<i4"),
        ("end", "<i4"),
        ("leads", "?"),
        ("is_shared", "?"),
    ]
)
POSTING_DTYPE = np.dtype(
    [
        ("shingle", "<i8"),
        ("doc_id", "<i8"),
        ("last", "<i8"),
        ("copies", "<i8"),
        ("size", "<i4"),
    ]
)


@dataclass(frozen=True)
class PassageRule:
    """A passage is a duplicate if each `min_words` window is at least `percent` similar to one in an earlier document.

    A candidate is verified only if `min_hashes` of the `hashes` agree. Two out of four gives 95% recall for a
    single window exactly at the threshold, and a longer passage has many windows that can match.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 75
    hashes: int = 4
    min_hashes: int = 2

    def __post_init__(self) -> None:
        sizes_valid = (
            0 < self.shingle_words < self.min_words
            and 0 < self.min_hashes <= self.hashes
        )
        if not sizes_valid or not 0 < self.percent <= 100:
            raise ValueError(f"Impossible rule: {self}")

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


DEFAULT_RULE = PassageRule()


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per maximal duplicate passage: `doc_id`, the earliest `source_id` found, `start` and `end`.

    Positions are zero-based word offsets, end exclusive. Words are split on ASCII whitespace, with A to Z
    lowercased. The lowest `doc_id` keeps a passage and gets no row, and duplicates within a document are
    ignored. Null and short texts have no passages. Null and duplicate ids are handled by `deduplicate_by_id`.
    """
    return _find_passages_with_sources(docs, rule).drop("source_ids")


def _find_passages_with_sources(docs: DataFrame, rule: PassageRule) -> DataFrame:
    """Return the duplicate passages, each with the `source_ids` of all verified spans merged into it."""
    texts = deduplicate_by_id(docs).select(col("doc_id").cast("long"), "text")
    with temporary_tables(docs.sparkSession) as materialize_temp:
        shared_windows = _find_shared_windows(texts, rule, materialize_temp)
        matches = shared_windows.where(col("doc_id") != col("source_id")).withColumn(
            "weight", lit(1)
        )
        candidates = materialize_temp(
            _find_covered_ranges(matches, rule.min_hashes, "source_id", "shift")
        )
        spans = materialize_temp(_verify_candidates(candidates, texts, rule))
        verified = materialize_temp(_filter_by_min_words(_merge_spans(spans), rule))

        last_start = col("end") - rule.min_words
        resolved = verified.withColumns(
            {"end": last_start + 1, "weight": lit(-rule.hashes)}
        )
        unresolved = materialize_temp(
            _find_covered_ranges(
                matches.unionByName(resolved, allowMissingColumns=True), rule.min_hashes
            )
        )
        if unresolved.isEmpty():
            return materialize(verified)
        excerpts = materialize_temp(
            _extract_unresolved_excerpts(
                unresolved, shared_windows, texts, rule, materialize_temp
            )
        )
        return materialize(
            _extend_with_remaining_sources(
                spans, verified, excerpts, texts, rule, materialize_temp
            )
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, its sorted `passages`, and its `text` with those passages removed.

    A passage's trailing whitespace is removed too. The rest is preserved byte for byte, and null text stays null.
    """
    texts = deduplicate_by_id(docs).select("doc_id", "text")
    sorted_passages = sort_array(collect_list(struct("start", "end", "source_id")))
    passages_by_doc = (
        passages.groupBy("doc_id")
        .agg(sorted_passages.alias("passages"))
        .hint("shuffle_hash")
    )

    def drop_passage_words(words: Column) -> Column:
        starts = array_prepend("passages.end", 0)
        ends = array_append("passages.start", size(words))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    remaining_text = array_join(
        let(
            regexp_extract_all("text", lit(WORD_WITH_WHITESPACE_PATTERN), 0),
            drop_passage_words,
        ),
        "",
    )
    updated_docs = (
        only_documents(texts, passages)
        .join(passages_by_doc, "doc_id")
        .withColumn("text", remaining_text)
    )
    return updated_docs.unionByName(
        without_documents(texts, passages).withColumn("passages", array())
    )


def _find_shared_windows(
    texts: DataFrame, rule: PassageRule, materialize_temp: Materialize
) -> DataFrame:
    """Return windows whose `min_hash` occurs in multiple documents, with the earliest source and the `shift` to it.

    Windows are generated and shuffled once. Only each batch's representatives are grouped by min-hash, so frequent
    values don't cause skew. The other windows get their source through a join, whose hot keys Spark can split.
    """

    def key_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for windows in iter_record_chunks(_windows(batches, rule), WINDOW_DTYPE):
            salt = np.where(
                windows["leads"],
                0,
                mix64(windows["doc_id"].view(np.uint64)).view(np.int64),
            )
            yield windows["min_hash"] ^ salt, windows

    candidate_windows = materialize_temp(
        apply_by_hash_bucket(
            texts, key_windows, WINDOW_DTYPE, _with_earliest_sources, WINDOWS_SCHEMA
        )
    )
    is_representative = col("leads")
    source_cols = ["source_id", "there"]
    representatives = candidate_windows.where(is_representative)
    earliest_sources = representatives.where(col("doc_id") == col("source_id")).select(
        "min_hash", *source_cols
    )
    other_windows = materialize_temp(
        candidate_windows.where(~is_representative)
        .drop(*source_cols)
        .join(earliest_sources, "min_hash")
    )
    shared_windows = representatives.unionByName(other_windows).withColumn(
        "shift", col("there") - col("centre")
    )
    return shared_windows.drop("leads", "there", "centre")


def _windows(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield, per Cartesian tree node, the range [`start`, `end`) where minimum-length passages with its min-hash start.

    `leads` marks a batch's first node per min-hash. That node `is_shared` if another document in the batch has it too.
    """
    salts = mix64(np.arange(1, rule.hashes + 1, dtype=np.uint64))
    for batch in split_batches(batches):
        tokens = hash_shingles(Words.of(batch["text"]).hashes(), rule.shingle_words)
        for salt in salts:
            hashes = RaggedArray(mix64(tokens.values ^ salt), tokens.bounds)
            row, low, centre, high = find_cartesian_tree_nodes(hashes, rule.width)
            doc_id = batch["doc_id"].to_numpy()[row]
            min_hash = hashes.values[hashes.bounds[row] + centre]
            is_representative, is_shared = _flag_representative_windows(
                min_hash, doc_id, centre
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_id,
                    "min_hash": min_hash.view(np.int64),
                    "centre": centre.astype(np.int32),
                    "start": np.maximum(low, centre - rule.width + 1).astype(np.int32),
                    "end": np.minimum(centre, high - rule.width).astype(np.int32) + 1,
                    "leads": is_representative,
                    "is_shared": is_shared,
                }
            )


def _flag_representative_windows(
    min_hash: np.ndarray, doc_id: np.ndarray, centre: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hash_order, _, sizes = find_key_runs(min_hash)
    duplicates = hash_order[np.repeat(sizes > 1, sizes)]
    order = duplicates[
        np.lexsort((centre[duplicates], doc_id[duplicates], min_hash[duplicates]))
    ]
    _, run_starts, sizes = np.unique(
        min_hash[order], return_index=True, return_counts=True
    )
    first = order[run_starts]
    last = order[run_starts + sizes - 1]
    is_representative = np.ones(len(min_hash), bool)
    is_shared = np.zeros(len(min_hash), bool)
    is_representative[duplicates] = False
    is_representative[first], is_shared[first] = True, doc_id[first] != doc_id[last]
    return is_representative, is_shared


def _with_earliest_sources(windows: np.ndarray) -> dict[str, np.ndarray]:
    """Return a bucket's shared representative windows with their earliest source, plus all non-representatives."""
    representatives, others = np.flatnonzero(windows["leads"]), np.flatnonzero(
        ~windows["leads"]
    )
    order, run_starts, sizes = find_key_runs(windows["min_hash"][representatives])
    representatives, run_ids = representatives[order], np.repeat(
        np.arange(len(sizes)), sizes
    )
    doc_id = windows["doc_id"][representatives]
    earliest = np.empty(len(sizes), np.int64)
    is_earliest = doc_id == np.minimum.reduceat(doc_id, run_starts)[run_ids]
    earliest[run_ids[is_earliest]] = representatives[is_earliest]
    is_shared = windows["is_shared"][representatives] | (sizes[run_ids] > 1)
    selected, sources = (
        windows.take(np.r_[indices[is_shared], others])
        for indices in (representatives, earliest[run_ids])
    )
    window_cols = {
        name: selected[name] for name in WINDOW_DTYPE.names if name != "is_shared"
    }
    return {**window_cols, "source_id": sources["doc_id"], "there": sources["centre"]}


def _find_covered_ranges(
    intervals: DataFrame, min_weight: int, *keys: str
) -> DataFrame:
    """Interval join: per document and `keys`, find maximal ranges where the total `weight` is at least `min_weight`."""
    endpoints = stack(lit(2), "start", "weight", "end", -col("weight")).alias(
        "start", "step"
    )
    partitioned = intervals.select(
        "doc_id", *keys, "start", "end", "weight"
    ).repartition("doc_id", *keys)
    deltas = partitioned.select("doc_id", *keys, endpoints)
    # Most intervals start where another ends, so cancel out those endpoints before sorting.
    deltas = (
        deltas.groupBy("doc_id", *keys, "start")
        .agg(F.sum("step").alias("step"))
        .where(col("step") != 0)
    )
    window_spec = Window.partitionBy("doc_id", *keys).orderBy("start")
    is_covered = col("level") >= min_weight
    was_covered = col("level") - col("step") >= min_weight
    crossings = deltas.withColumn("level", F.sum("step").over(window_spec)).where(
        is_covered != was_covered
    )
    return (
        crossings.withColumn("end", lead("start").over(window_spec))
        .where(is_covered)
        .drop("step", "level")
    )


def _hash_words(texts: DataFrame) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes = Words.of(batch["text"]).hashes()
            int32_hashes = RaggedArray(hashes.values.astype(np.int32), hashes.bounds)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "words": int32_hashes.to_lists()}
            )

    return texts.mapInArrow(hash_batches, "doc_id long, words array<int>")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rule: PassageRule
) -> DataFrame:
    """Verify candidates, slicing excerpts at the joins so a widely quoted source isn't shuffled in full for each."""
    sources = _hash_words(
        only_documents(texts, candidates.select(col("source_id").alias("doc_id")))
    )
    start = greatest("start", -col("shift"))
    length = (
        least(col("end") - 1 + rule.min_words, size("words") - col("shift")) - start
    )
    source_excerpts = (
        candidates.join(sources.toDF("source_id", "words"), "source_id")
        .where(length >= rule.min_words)
        .withColumn("theirs", F.slice("words", start + col("shift") + 1, length))
        .select("doc_id", "source_id", start.alias("start"), "theirs")
    )
    with_words = source_excerpts.join(
        _hash_words(only_documents(texts, candidates)), "doc_id"
    )
    excerpts = with_words.withColumn(
        "words", F.slice("words", col("start") + 1, size("theirs"))
    )
    equal_length_pairs = excerpts.withColumn(
        "theirs", F.slice("theirs", 1, size("words"))
    )
    return equal_length_pairs.mapInArrow(
        partial(_find_similar_spans, rule=rule), SPANS_SCHEMA
    )


def _shingle_excerpts(excerpts: pa.Array, rule: PassageRule) -> RaggedArray:
    words = RaggedArray.of_lists(excerpts)
    return hash_shingles(
        RaggedArray(words.values.astype(np.uint64), words.bounds), rule.shingle_words
    )


def _find_similar_spans(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_row_ranges(
            RaggedArray.of_lists(batch["words"]).sizes, VERIFIED_WORDS_PER_STEP
        ):
            chunk = batch[rows]
            doc_shingles = _shingle_excerpts(chunk["words"], rule)
            source_shingles = _shingle_excerpts(chunk["theirs"], rule)
            pair_idx, first, last = find_similar_spans(
                doc_shingles, source_shingles, rule.width, rule.percent
            )
            offset = chunk["start"].to_numpy()[pair_idx]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(pair_idx),
                    "source_id": chunk["source_id"].take(pair_idx),
                    "start": (offset + first).astype(np.int32),
                    "end": (offset + last + rule.shingle_words).astype(np.int32),
                }
            )


def _extract_unresolved_excerpts(
    unresolved: DataFrame,
    shared_windows: DataFrame,
    texts: DataFrame,
    rule: PassageRule,
    materialize_temp: Materialize,
) -> DataFrame:
    """Return the `offset` and `words` of each excerpt that shares enough min-hashes with unresolved start positions."""
    overlaps = (col("start") < col("until")) & (col("since") < col("end"))
    matches = shared_windows.where(col("doc_id") != col("source_id"))
    unresolved_starts = broadcast_if_small(unresolved.toDF("doc_id", "since", "until"))
    unresolved_hashes = (
        matches.join(unresolved_starts, "doc_id").where(overlaps).select("min_hash")
    )
    matching_windows = shared_windows.join(
        broadcast_if_small(materialize_temp(unresolved_hashes.distinct())), "min_hash"
    )
    ranges = materialize_temp(
        _find_covered_ranges(
            matching_windows.withColumn("weight", lit(1)), rule.min_hashes
        )
    )
    words = F.slice(
        "words", col("start") + 1, col("end") - col("start") - 1 + rule.min_words
    )
    with_words = broadcast_if_small(ranges).join(
        _hash_words(only_documents(texts, ranges)), "doc_id"
    )
    return with_words.select(
        "doc_id", col("start").alias("offset"), words.alias("words")
    )


def _extend_with_remaining_sources(
    spans: DataFrame,
    verified: DataFrame,
    excerpts: DataFrame,
    texts: DataFrame,
    rule: PassageRule,
    materialize_temp: Materialize,
) -> DataFrame:
    """Extend the `verified` passages, checking more of the earlier sources in each iteration until none remain.

    The earliest of identical excerpts represents them all as a source. Lookups use `select_lookup_keys`,
    which avoids pairing up the many documents that share only a phrase or a line.
    """
    merged_spans = materialize_temp(_merge_and_flag_passages(spans, verified, rule))
    originals = materialize_temp(_deduplicate_excerpts(excerpts))
    postings = originals.mapInArrow(
        partial(_generate_shingle_postings, rule=rule), POSTINGS_SCHEMA
    )
    shingle_counts = materialize_temp(_count_shared_shingles(originals, rule))
    earlier_stats = _collect_earlier_shingle_stats(
        _with_spans(excerpts, merged_spans, rule), shingle_counts, rule
    )
    pending = excerpts.join(materialize_temp(earlier_stats), EXCERPT_KEY)
    rank_window = Window.partitionBy("shingle", "size").orderBy("doc_id", "at")
    source_limit = INITIAL_SOURCE_LIMIT
    # Pad each window with the surrounding words to check whether its source contains a full passage.
    padded_bounds = {
        "start": greatest(col("start") - rule.min_words, lit(0)),
        "end": col("end") + rule.min_words,
    }
    while True:
        lookup_keys = materialize_temp(
            _with_spans(pending, merged_spans, rule).mapInArrow(
                partial(_generate_lookup_keys, rule=rule), LOOKUP_KEYS_SCHEMA
            )
        )

        matching_postings = postings.join(
            broadcast_if_small(
                materialize_temp(lookup_keys.select("shingle").distinct())
            ),
            "shingle",
        )
        ranked = matching_postings.withColumn(
            "rank", row_number().over(rank_window)
        ).where(col("rank") <= source_limit)
        sources = ranked.selectExpr(
            "shingle", "size", "rank", "doc_id AS source_id", "at AS there"
        )
        matches = lookup_keys.join(materialize_temp(sources), "shingle").where(
            "source_id < doc_id AND size <= reach"
        )
        aligned = matches.withColumns(
            {**padded_bounds, "shift": col("there") - col("at"), "weight": lit(1)}
        )
        candidates = materialize_temp(
            _find_covered_ranges(aligned, 1, "source_id", "shift")
        )
        if candidates.isEmpty():
            break
        spans = spans.unionByName(
            materialize_temp(_verify_candidates(candidates, texts, rule))
        )
        merged_spans = materialize_temp(_merge_and_flag_passages(spans, verified, rule))

        excerpts_at_limit = materialize_temp(
            matches.where(col("rank") == source_limit).select(EXCERPT_KEY).distinct()
        )
        if excerpts_at_limit.isEmpty():
            break
        pending = materialize_temp(
            pending.join(excerpts_at_limit, EXCERPT_KEY, "left_semi")
        )
        source_limit = source_limit * SOURCE_LIMIT_GROWTH_FACTOR
    return merged_spans.where("is_passage").drop("is_passage")


def _merge_and_flag_passages(
    spans: DataFrame, verified: DataFrame, rule: PassageRule
) -> DataFrame:
    """Merge spans, setting `is_passage` on those with a verified passage or enough consecutive words from one source."""
    single_source_passages = _filter_by_min_words(
        _merge_spans(spans.withColumn("source", col("source_id")), "source"), rule
    )
    passages = (
        single_source_passages.select(spans.columns)
        .union(verified.select(spans.columns))
        .withColumn("is_passage", lit(True))
    )
    flagged = passages.unionByName(spans.withColumn("is_passage", lit(False)))
    return _merge_spans(flagged, is_passage=F.max("is_passage"))


def _with_spans(
    excerpts: DataFrame, merged_spans: DataFrame, rule: PassageRule
) -> DataFrame:
    """Add a `spans` column listing the known spans that overlap each excerpt."""
    # Cap non-passage spans below `min_words`: a match that makes one a passage must extend beyond any part that short.
    end = when(col("is_passage"), col("end")).otherwise(
        least("end", col("start") + rule.min_words - 1)
    )
    spans_by_doc = merged_spans.groupBy("doc_id").agg(
        collect_list(struct("start", end.alias("end"))).alias("spans")
    )
    excerpt_start = col("offset")
    excerpt_end = col("offset") + size("words")
    overlapping = F.filter(
        "spans",
        lambda span: (span["start"] < excerpt_end) & (excerpt_start < span["end"]),
    )
    return excerpts.join(spans_by_doc, "doc_id", "left").withColumn(
        "spans", coalesce(overlapping, array())
    )


def _deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Keep the earliest of identical excerpts, with their count (`copies`) and highest `doc_id` (`last`)."""
    groups = excerpts.groupBy(xxhash64("words")).agg(
        F.min(struct(*EXCERPT_KEY)).alias("first"),
        count("*").alias("copies"),
        F.max("doc_id").alias("last"),
    )
    return excerpts.join(groups.select("first.*", "copies", "last"), EXCERPT_KEY)


def _generate_shingle_postings(
    originals: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield one posting per `shingle` and position (`at`) in the deduplicated excerpts.

    `size` is the minimum distinct shingle count of any window covering the position. Only the words are
    materialized, because they take far less space than the postings.
    """
    for batch, tokens in _iter_excerpt_chunks(originals, rule):
        min_cardinality = min_window_cardinality(tokens, rule.width).astype(np.int32)
        duplicate_stats = {
            name: np.repeat(batch[name].to_numpy(), tokens.sizes)
            for name in ("copies", "last")
        }
        yield pa.record_batch(
            {
                **_places(batch, tokens, slice(None)),
                "size": min_cardinality,
                **duplicate_stats,
            }
        )


def _count_shared_shingles(originals: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each cross-document `shingle` with its `first` document, occurrence count (`holders`) and `smallest` size.

    Postings are pre-aggregated before the shuffle, so frequent shingles don't skew the buckets.
    """

    def pre_aggregate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for totals in map(
            _aggregate_postings_by_shingle,
            iter_record_chunks(
                _generate_shingle_postings(batches, rule), POSTING_DTYPE
            ),
        ):
            yield totals["shingle"], totals

    def aggregate_shared(holders: np.ndarray) -> dict[str, np.ndarray]:
        totals = _aggregate_postings_by_shingle(holders)
        shared_totals = totals.compress(totals["doc_id"] < totals["last"])
        fields = {
            "shingle": "shingle",
            "first": "doc_id",
            "holders": "copies",
            "smallest": "size",
        }
        return {name: shared_totals[field] for name, field in fields.items()}

    return apply_by_hash_bucket(
        originals, pre_aggregate, POSTING_DTYPE, aggregate_shared, SHINGLE_COUNTS_SCHEMA
    )


def _aggregate_postings_by_shingle(holders: np.ndarray) -> np.ndarray:
    order, run_starts, _ = find_key_runs(holders["shingle"])
    sorted_postings = holders.take(order)
    totals = sorted_postings.take(run_starts)
    for name, reducer in {
        "doc_id": np.minimum,
        "last": np.maximum,
        "copies": np.add,
        "size": np.minimum,
    }.items():
        totals[name] = reducer.reduceat(sorted_postings[name], run_starts)
    return totals


def _collect_earlier_shingle_stats(
    excerpts: DataFrame, counted: DataFrame, rule: PassageRule
) -> DataFrame:
    """For each excerpt, collect into `known` the statistics of shingles that also occur in an earlier document.

    Each entry has the position (`at`), occurrence count (`holders`) and `smallest` size. Positions whose windows all
    lie within one of the `spans` are skipped: passages only grow, so no iteration will look them up.
    """

    def iter_uncovered_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, tokens in _iter_excerpt_chunks(batches, rule):
            uncovered = find_uncovered_tokens(
                tokens, _assign_span_ids(batch, tokens, rule), rule.width
            )
            yield pa.record_batch(_places(batch, tokens, uncovered))

    positions = excerpts.mapInArrow(
        iter_uncovered_positions, SHINGLE_POSITIONS_SCHEMA
    ).join(counted, "shingle")
    duplicates = positions.where("first < doc_id").repartition(*EXCERPT_KEY)
    return duplicates.groupBy(EXCERPT_KEY).agg(
        collect_list(struct("at", "holders", "smallest")).alias("known")
    )


def _generate_lookup_keys(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield the shingles to look up, each with the range [`start`, `end`) of passage start positions it covers."""
    for batch, tokens in _iter_excerpt_chunks(batches, rule):
        index_offsets = tokens.bounds[:-1] - batch["offset"].to_numpy()
        frequencies, min_cardinality = np.zeros((2, len(tokens.values)), np.int64)
        row, position, *stats = _flatten_struct_lists(batch["known"])
        (
            frequencies[index_offsets[row] + position],
            min_cardinality[index_offsets[row] + position],
        ) = stats

        span_ids = _assign_span_ids(batch, tokens, rule)
        key_indices, first, last, max_cardinality = select_lookup_keys(
            tokens, frequencies, min_cardinality, span_ids, rule.width, rule.percent
        )
        key_cols = _places(batch, tokens, key_indices)
        start, end = (
            (key_cols["at"] + index - key_indices).astype(np.int32)
            for index in (first, last + 1)
        )
        yield pa.record_batch(
            {**key_cols, "start": start, "end": end, "reach": max_cardinality}
        )


def _assign_span_ids(
    excerpts: pa.RecordBatch, tokens: RaggedArray, rule: PassageRule
) -> np.ndarray:
    """Return the one-based id of the span containing each token, or 0 for tokens outside all `spans`."""
    index_offsets = tokens.bounds[:-1] - excerpts["offset"].to_numpy()
    row, start, end = _flatten_struct_lists(excerpts["spans"])
    low = np.maximum(index_offsets[row] + start, tokens.bounds[row])
    high = np.minimum(
        index_offsets[row] + end - rule.shingle_words + 1, tokens.bounds[row + 1]
    )
    span_idx, offset_in_span = enumerate_rows(np.maximum(high - low, 0))
    span_ids = np.zeros(len(tokens.values), np.int64)
    span_ids[low[span_idx] + offset_in_span] = span_idx + 1
    return span_ids


def _flatten_struct_lists(lists: pa.Array) -> tuple[np.ndarray, ...]:
    row, _ = enumerate_rows(lists.value_lengths().to_numpy())
    return row, *(field.to_numpy() for field in lists.flatten().flatten())


def _iter_excerpt_chunks(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    for batch in batches:
        for rows in iter_row_ranges(
            RaggedArray.of_lists(batch["words"]).sizes, KEYED_WORDS_PER_STEP
        ):
            yield batch[rows], _shingle_excerpts(batch[rows]["words"], rule)


def _places(
    excerpts: pa.RecordBatch, tokens: RaggedArray, selection: np.ndarray | slice
) -> dict[str, np.ndarray]:
    row, position = (indices[selection] for indices in enumerate_rows(tokens.sizes))
    doc_id, offset = (excerpts[name].to_numpy()[row] for name in ("doc_id", "offset"))
    doc_position = (offset + position).astype(np.int32)
    return {
        "doc_id": doc_id,
        "offset": offset,
        "at": doc_position,
        "shingle": tokens.values[selection].view(np.int64),
    }


def _merge_spans(spans: DataFrame, *keys: str, **aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans per document and `keys`."""
    window_spec = Window.partitionBy("doc_id", *keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flags = spans.withColumn("opens", col("start") > prev_max_end)
    with_passage_ids = with_start_flags.withColumn(
        "passage", count_if("opens").over(window_spec)
    )
    merged = with_passage_ids.groupBy("doc_id", *keys, "passage").agg(
        F.min("source_id").alias("source_id"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        collect_set("source_id").alias("source_ids"),
        *(column.alias(name) for name, column in aggregates.items()),
    )
    return merged.drop("passage")


def _filter_by_min_words(spans: DataFrame, rule: PassageRule) -> DataFrame:
    return spans.where(col("end") - col("start") >= rule.min_words)


def passage_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in earlier documents, and report on every document.

    `shares_passage` is also true for source documents, which keep a passage that is removed from others.
    """
    docs = read_table(spark, data_dir, "documents")
    passages = _find_passages_with_sources(docs, DEFAULT_RULE)
    edges = passages.select("doc_id", explode("source_ids").alias("source_id"))
    with_source_docs = edges.union(edges.select("source_id", lit(None)))
    sources_by_doc = with_source_docs.groupBy("doc_id").agg(
        sort_array(collect_set("source_id")).alias("source_ids")
    )
    n_removed = aggregate(
        "passages",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    report = remove_passages(docs, passages).select(
        "doc_id",
        size("passages").cast("long").alias("n_passages"),
        n_removed.alias("n_removed_words"),
        sha2("text", 256).alias("kept_sha256"),
    )
    return report.join(sources_by_doc, "doc_id", "left").select(
        "doc_id",
        col("source_ids").isNotNull().alias("shares_passage"),
        "n_passages",
        "n_removed_words",
        coalesce("source_ids", array()).alias("source_ids"),
        "kept_sha256",
    )
