"""Quality filtering with a hashed n-gram likelihood ratio, using only built-in Spark expressions.

Unigrams and bigrams are hashed into a fixed number of buckets and counted separately for trusted texts
and the full raw corpus (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). A document's score is its log-likelihood ratio under the two multinomials,
divided by its n-gram count. There is no resampling: the same threshold applies to every document,
so the result depends only on its text and the model. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from marketlens.llm.corpus import only_documents, read_table
from marketlens.llm.expressions import (
    WORD_PATTERN,
    let,
    find_all_matches,
    or_empty,
    positions,
)

BUCKETS = 2**15
SMOOTHING = 2.0

# Ordinary text scores about 0. At this threshold, the typical n-gram is a third less likely in trusted text.
MIN_SCORE = math.log(2 / 3)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Punctuation runs are separate tokens and case is preserved, so the counts capture markup and all-caps text.
TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Weights are fixed-point integers in millionths of a nat, so sums are exact.
WEIGHT_SCALE = 1_000_000


@dataclass(frozen=True)
class LikelihoodRatio:
    """Hashed n-gram model with one weight per bucket: log p(trusted) - log p(raw), scaled by `WEIGHT_SCALE`."""

    weights: Sequence[int]

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        raw: DataFrame,
        buckets: int = BUCKETS,
        smoothing: float = SMOOTHING,
    ) -> LikelihoodRatio:
        """Fit weights from the n-gram counts of `text` in both tables, collecting only one row per bucket.

        `smoothing` is added to each trusted count, and a proportional amount to each raw count. Buckets
        with few observations therefore get a weight near 0, and all weights are 0 if there is no trusted text.
        """
        texts = trusted.select("text", lit(True).alias("trusted")).union(
            raw.select("text", lit(False))
        )
        counts = (
            texts.select("trusted", explode(_ngram_hashes("text")).alias("hash"))
            .groupBy(pmod("hash", lit(buckets)).alias("bucket"))
            .agg(
                count_if("trusted").alias("trusted"),
                count_if(~col("trusted")).alias("raw"),
            )
            .collect()
        )
        trusted_to_raw_ratio = sum(row.trusted for row in counts) / max(
            1, sum(row.raw for row in counts)
        )
        weights = [0] * buckets
        for row in counts:
            ratio = (row.trusted + smoothing) / (
                row.raw * trusted_to_raw_ratio + smoothing
            )
            weights[row.bucket] = round(WEIGHT_SCALE * math.log(ratio))
        return cls(weights)

    def score(self, text: Column | str) -> Column:
        """Return the mean log-likelihood ratio of the text's n-grams in nats, or 0 if it has none."""
        # Spark constant-folds this into one array; a list literal would cost a JVM call per weight.
        weights = split(lit(",".join(map(str, self.weights))), ",").cast("array<int>")

        def mean_weight(hashes: Column) -> Column:
            buckets = lit(len(self.weights))
            zero = lit(0).cast("long")
            total = aggregate(
                hashes, zero, lambda acc, ngram: acc + weights[pmod(ngram, buckets)]
            )
            return total / greatest(size(hashes), lit(1)) / WEIGHT_SCALE

        return let(_ngram_hashes(text), mean_weight)


def score_documents(
    docs: DataFrame, model: LikelihoodRatio, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score every input row, including duplicates and rows with a null `doc_id`. Null text is treated as empty.

    `n_words`         number of words, split on ASCII whitespace
    `word_chars`      number of code points in words
    `n_symbols`       occurrences of # * $ % & | < >
    `n_dup_lines`     non-blank lines that duplicate an earlier line
    `n_repeat_words`  words in any trigram that occurs more than once in the text
    `base_failed`     too few words, or more than half of them repeated
    `kept`            not `base_failed`, and `score` is at least `min_score`
    `score`           see `LikelihoodRatio.score`
    """
    return docs.select(
        "doc_id", inline(array(_evaluate_quality(or_empty("text"), model, min_score)))
    )


def drop_low_quality(
    docs: DataFrame, model: LikelihoodRatio, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to the rows that `score_documents` marks as `kept`, preserving all columns."""
    return docs.where(_evaluate_quality(or_empty("text"), model, min_score)["kept"])


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> LikelihoodRatio:
    """Fit with all `docs` as the raw corpus, and those labelled `quality` 1 and not `toxic` as the trusted set."""
    trusted_labels = labels.where((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return LikelihoodRatio.fit(only_documents(docs, trusted_labels), docs)


def _ngram_hashes(text: Column | str) -> Column:
    def with_bigrams(unigrams: Column) -> Column:
        bigrams = transform(
            positions(size(unigrams) - 1),
            lambda pos: F.hash(unigrams[pos], unigrams[pos + 1]),
        )
        return concat(unigrams, bigrams)

    return let(
        transform(find_all_matches(text, TOKEN_PATTERN), lambda token: F.hash(token)),
        with_bigrams,
    )


def _evaluate_quality(text: Column, model: LikelihoodRatio, min_score: float) -> Column:
    def compute_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    def apply_thresholds(metrics: Column, score: Column) -> Column:
        n_words = metrics["n_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
        )
        passed = ~base_failed & (score >= min_score)
        return (
            metrics.withField("base_failed", base_failed)
            .withField("kept", passed)
            .withField("score", score)
        )

    metrics_col = let(find_all_matches(text, WORD_PATTERN), compute_metrics)
    return let(
        metrics_col,
        lambda metrics: let(
            model.score(text), lambda score: apply_thresholds(metrics, score)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, sorting by hash first so only a few candidates need a string comparison."""

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_hash_and_position(pos: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(pos)).cast("long"), 32) + pos

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at"))

    packed_hashes = transform(positions(size(words) - 2), pack_hash_and_position)
    candidates = _filter_to_duplicate_keys(
        packed_hashes, lambda packed: shiftright(packed, 32)
    )
    repeated = _filter_to_duplicate_keys(
        transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    return size(
        array_distinct(
            flatten(transform(repeated["at"], lambda pos: array(pos, pos + 1, pos + 2)))
        )
    )


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort primarily by that key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, pos: Column) -> Column:
            return (key(item) == key(get(sorted_items, pos - 1))) | (
                key(item) == key(get(sorted_items, pos + 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return let(sort_array(items), keep_adjacent_duplicates)


def quality_verdicts(
    spark: SparkSession, data_dir: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Score every document against those labelled high quality, and flag the ones that pass the quality filter."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(
        docs, fit_on_labels(docs, read_table(spark, data_dir, "labels")), min_score
    )
