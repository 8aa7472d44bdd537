"""Extract recurring complaint phrases from negative reviews.

Reviews are too short for topic modelling to work well. Instead, a complaint is an n-gram in a title or
message that is frequent in negative reviews, rare in positive ones, and not a fragment of a longer
phrase. This needs no stop-word list and yields phrases like "veio com defeito" instead of a bag of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    when,
)

from marketlens.functions.columns import unpivot_columns
from marketlens.functions.delivery import outcome
from marketlens.functions.numbers import or_zero, ratio
from marketlens.functions.text import normalise_clauses, phrases
from marketlens.operators.frames import (
    prepare_lookup,
    materialize,
    with_column_computed_once,
)
from marketlens.operators.ranking import descending_order
from marketlens.sources.marketplace import Marketplace
from marketlens.views.orders import FactJoin, build_order_facts
from marketlens.views.reviews import is_low_score

TOPICS = 50
MIN_POSITIVE_SCORE = 4

# Longer complaints are represented by their last MAX_PHRASE_WORDS words.
MAX_PHRASE_WORDS = 8

# Complaint thresholds: the minimum count and share of negative reviews containing the phrase,
# and the minimum lift over its share of positive reviews.
MIN_REVIEWS = 3
MIN_SHARE = 0.002
MIN_LIFT = 3

# A phrase is a fragment if longer recurring phrases account for at least this share of its reviews.
FRAGMENT_SHARE = 0.8

# Sentinel values that cannot collide with a phrase. Every review gets the first, so its rows hold the totals.
ALL_REVIEWS_KEY = ""
OTHER_TEXT = "(other)"
NO_TEXT = "(no text)"
UNKNOWN_ORDER = "(unknown order)"


def discover_complaints(reviews: DataFrame, topics: int = TOPICS) -> list[str]:
    """Return up to `topics` complaint phrases, most frequent first."""
    is_negative = is_low_score()
    is_positive = col("review_score") >= MIN_POSITIVE_SCORE
    counts = materialize(
        _with_phrases(
            reviews.where((is_negative | is_positive) & _review_text().rlike(r"\p{L}")),
            MAX_PHRASE_WORDS + 1,
        )
        .withColumn("topic", explode(array_append("phrases", ALL_REVIEWS_KEY)))
        .groupBy("topic")
        .agg(count_if(is_negative).alias("low"), count_if(is_positive).alias("happy"))
        .where(col("low") >= MIN_REVIEWS)
    )
    totals = (
        counts.where(col("topic") == ALL_REVIEWS_KEY)
        .select(struct("low", "happy"))
        .scalar()
    )
    negative_share, positive_share = (
        or_zero(ratio(count_col, totals[count_col])) for count_col in ("low", "happy")
    )
    threshold = greatest(positive_share * MIN_LIFT, lit(MIN_SHARE))
    complaints = _drop_phrase_fragments(
        counts.where((col("topic") != ALL_REVIEWS_KEY) & (negative_share >= threshold)),
        counts,
    )

    # Drop phrases that end in another multi-word complaint: "veio com defeito" covers "o kit veio com defeito".
    suffix = explode(regexp_extract_all("topic", lit(r" (?=(.+ .+))"), 1))
    redundant = complaints.select("topic", suffix.alias("ending")).join(
        complaints.select(col("topic").alias("ending")), "ending"
    )
    deduplicated = complaints.join(redundant.select("topic"), "topic", "left_anti")
    return [
        row.topic
        for row in deduplicated.orderBy(*descending_order("low", "topic")).take(topics)
    ]


def _drop_phrase_fragments(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Drop phrases that mostly occur as a prefix ("o produto veio") or suffix ("com defeito") of a longer phrase.

    Subjects vary, so only the most frequent left extension counts, except for unigrams, where all are summed.
    """
    multiword_counts = counts.where(col("topic").contains(" "))
    prefix = regexp_replace("topic", r" \S+\z", "").alias("topic")
    right_extensions = multiword_counts.groupBy(prefix).agg(
        F.sum("low").alias("continued")
    )
    left_extensions = multiword_counts.groupBy(
        regexp_replace("topic", r"\A\S+ ", "").alias("topic")
    ).agg(F.max("low").alias("by_one_word"), F.sum("low").alias("by_any_word"))
    n_words = size(split("topic", " "))
    left_count = when(n_words == 1, col("by_any_word")).when(
        n_words < MAX_PHRASE_WORDS, col("by_one_word")
    )
    is_complete = (
        or_zero(greatest("continued", left_count)) < col("low") * FRAGMENT_SHARE
    )
    with_extensions = candidates.join(right_extensions, "topic", "left").join(
        left_extensions, "topic", "left"
    )
    return materialize(
        with_extensions.where(is_complete & (n_words <= MAX_PHRASE_WORDS)).select(
            "topic", "low"
        )
    )


def compare_complaints(
    reviews: DataFrame, order_facts: DataFrame, topics: list[str]
) -> DataFrame:
    """Count the negative reviews that mention each topic: overall, by category and by delivery outcome.

    A review counts towards every topic in its title or message. Reviews with no matching topic fall under
    '(other)' or '(no text)', and those with no matching order under the dimension member '(unknown order)'.
    `share` is the fraction of the group's `low_reviews`, and `lift` is its ratio to the topic's overall share.
    """
    matched_topics = array_intersect("phrases", lit(topics).cast("array<string>"))
    fallback = array(when(size("phrases") > 0, OTHER_TEXT).otherwise(NO_TEXT))
    review_topics = array_append(
        when(size(matched_topics) > 0, matched_topics).otherwise(fallback),
        ALL_REVIEWS_KEY,
    )
    orders = prepare_lookup(
        order_facts.select(
            "order_id",
            col("main_category").alias("category"),
            outcome().alias("lateness"),
        )
    )
    dimensions = {
        name: when(isnull("lateness"), UNKNOWN_ORDER).otherwise(col(name))
        for name in orders.columns[1:]
    }
    group_window = Window.partitionBy("dimension", "member")
    topic_window = Window.partitionBy("topic")
    return (
        _with_phrases(reviews.where(is_low_score()), MAX_PHRASE_WORDS)
        .select("order_id", review_topics.alias("topics"))
        .join(orders, "order_id", "left")
        .withColumn("topic", explode("topics"))
        .select(
            "topic",
            unpivot_columns({"all": lit(None), **dimensions}, "dimension", "member"),
        )
        .groupBy("topic", "dimension", "member")
        .agg(count("*").alias("topic_reviews"))
        .withColumn("low_reviews", F.max("topic_reviews").over(group_window))
        .where(col("topic") != ALL_REVIEWS_KEY)
        .withColumn("share", ratio("topic_reviews", "low_reviews"))
        .withColumn(
            "lift",
            ratio(
                "share",
                F.max(when(col("dimension") == "all", col("share"))).over(topic_window),
            ),
        )
    )


def _review_text() -> Column:
    return concat_ws(".", "review_comment_title", "review_comment_message")


def _with_phrases(reviews: DataFrame, max_words: int) -> DataFrame:
    with_clauses = with_column_computed_once(
        reviews, "clauses", normalise_clauses(_review_text())
    )
    ngrams = phrases(col("clauses"), range(1, max_words + 1))
    return with_clauses.select("order_id", "review_score", ngrams.alias("phrases"))


def complaint_topics(
    spark: SparkSession, data_dir: str, topics: int = TOPICS
) -> DataFrame:
    """Discover recurring complaints in low-score reviews and compute their shares by category and lateness."""
    market = Marketplace.at(spark, data_dir)
    order_facts = build_order_facts(market, FactJoin.CATEGORY)
    return compare_complaints(
        market.reviews, order_facts, discover_complaints(market.reviews, topics)
    )
