"""PII detection and redaction using four strict regex patterns and a trained tagger for what they miss.

The patterns find email addresses, IPv4 addresses, card numbers and international phone numbers. The
conditional random field adds obfuscated emails, local phone numbers, account and identity numbers,
credentials, names and street addresses. Both run over full texts in a single pass with no shuffle.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat_ws,
    sha2,
    size,
    transform,
)

from marketlens.llm.arrays import RaggedArray, iter_row_ranges
from marketlens.llm.corpus import read_table
from marketlens.llm.pii_examples import generate_synthetic_examples
from marketlens.llm.tagger import Tagger

Span = tuple[str, int, int]
SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def _is_email(found: str) -> bool:
    return "@" in found


def _is_ip(found: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (octet.lstrip("0") for octet in found.split("."))
    )


def _is_card(found: str) -> bool:
    digits = [int(character) for character in reversed(found) if character.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(found: str) -> bool:
    return 10 <= sum(map(str.isdigit, found)) <= 15


# A match that fails validation is dropped without a retry. The optional domain and the lookbehind
# don't affect results: they stop the search from restarting at every character of a long run.
PATTERNS = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


def pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass its validator."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def detect_pii_spans(text: Column | str, tagger: Tagger) -> Column:
    """Return an array of (kind, start, end) in code points, end exclusive, sorted by start and then `PATTERNS` order.

    Includes all pattern matches, plus the tagger spans that don't overlap any of them. Null text has no spans.
    """
    arrow_type = pa.list_(
        pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    )

    @arrow_udf(SPANS_TYPE)
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        batches = (
            texts[rows] for rows in iter_row_ranges(RaggedArray.of_bytes(texts).sizes)
        )
        return pa.array(
            [
                row_spans
                for batch in batches
                for row_spans in _detect_spans_in_batch(batch, tagger)
            ],
            arrow_type,
        )

    return detect_spans_udf(text)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return `doc_id` and the PII `spans` for every input row, including duplicates and rows with a null `doc_id`."""
    return docs.select("doc_id", detect_pii_spans("text", tagger).alias("spans"))


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in `text` with its kind, e.g. `[EMAIL]`, preserving all rows, columns and null texts."""

    @arrow_udf("string")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return docs.withColumn("text", redact_udf("text", detect_pii_spans("text", tagger)))


def _detect_spans_in_batch(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    matched_positions = {}
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        spans_by_row[row] = pattern_spans(
            texts[row].as_buffer().to_pybytes().decode(errors="replace")
        )
        matched_positions[row] = {
            pos for _, start, end in spans_by_row[row] for pos in range(start, end)
        }
    for row, kind, start, end in tagger.tag(texts):
        if row not in matched_positions or matched_positions[row].isdisjoint(
            range(start, end)
        ):
            spans_by_row[row].append((kind, start, end))
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row]


def _redact_text(text: str | None, spans: list[dict]) -> str | None:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:] if spans else text


def summarise_spans(found: DataFrame) -> DataFrame:
    """Summarise each `find_personal_data` row: counts per pattern, a digest of their spans, and all spans as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return found.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def personal_data_report(
    spark: SparkSession, data_dir: str, examples: str | None = None
) -> DataFrame:
    """Detect PII in every document. `examples` is the path to a labelled Parquet table; defaults to synthetic data."""
    docs = read_table(spark, data_dir, "documents")
    tagger = Tagger.train(
        spark.read.parquet(examples) if examples else generate_synthetic_examples(docs)
    )
    return summarise_spans(find_personal_data(docs, tagger))
