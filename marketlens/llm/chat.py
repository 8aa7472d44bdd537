"""Chat formatting by prefix-target expansion.

Each assistant turn becomes a separate training example: all earlier turns are its context, and
loss is computed on that reply only. A turn is rendered as `<start>role<separator>text<end>`. Control
strings inside roles and texts are escaped, so that content cannot inject turn boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from marketlens.llm.expressions import let, or_empty, positions
from marketlens.operators.frames import spread

ASSISTANT = "assistant"

# Total example size is quadratic in conversation length, so examples are built in chunks of this many.
EXAMPLES_PER_RUN = 16


@dataclass(frozen=True)
class ChatTemplate:
    """The three turn markers, and other `reserved` strings that a tokenizer would treat as control tokens.

    Escaping inserts a backslash after the first character of a control string, as in `<\\/s>`. If it
    already has backslashes there, one more is added, so escaping is reversible. All other text is unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: Sequence[str] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|startoftext|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "Control strings need two characters, no backslash, and an opener used nowhere else"
            )
        markers = (self.start, self.separator, self.end)
        if sum(
            marker.startswith(prefix) for marker in markers for prefix in markers
        ) > len(markers):
            raise ValueError("No turn marker may begin with another")

    @property
    def controls(self) -> list[str]:
        return [self.start, self.separator, self.end, *self.reserved]

    def escape(self, text: Column) -> Column:
        patterns = (
            rf"\Q{control[0]}\E(?=\\*+\Q{control[1:]}\E)" for control in self.controls
        )
        return regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        patterns = (
            rf"(?<=\Q{control[0]}\E\\)(?=\\*+\Q{control[1:]}\E)"
            for control in self.controls
        )
        return regexp_replace(text, rf"\\(?:{'|'.join(patterns)})", "")

    def render(self, role: Column, text: Column) -> Column:
        """Render a single turn, escaping its role and text."""
        parts = (
            lit(self.start),
            self.escape(role),
            lit(self.separator),
            self.escape(text),
            lit(self.end),
        )
        return concat(*parts)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of the exact original (role, text) turns."""

        def parse_turn(rendered: Column) -> Column:
            role = substring_index(
                substring_index(rendered, self.separator, 1), self.start, -1
            )
            text = substring_index(rendered, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            F.filter(split(formatted, rf"\Q{self.end}\E"), lambda part: part != ""),
            parse_turn,
        )


DEFAULT_TEMPLATE = ChatTemplate()


def expand_replies(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Build one training example per assistant row of `turns` (`conv_id`, `turn`, `role`, `text`).

    `conv_id`, `example`      conversation ID and zero-based example index within it
    `text`                    all turns up to and including the reply
    `loss_start`, `loss_end`  zero-based code point offsets of the reply within `text`, end exclusive
    `trainable`               false only for the extra example that preserves trailing turns with no reply
    `is_last`                 whether the example contains the whole conversation

    Null roles and texts become empty strings, and rows with a null `conv_id` are dropped. Rows are sorted by
    `turn` (nulls last), role and text; duplicates are kept as separate turns. Each conversation is collected into
    one row, as its last example requires anyway, but a long conversation's examples are built across many tasks.
    """
    role, text = or_empty("role"), or_empty("text")
    message = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    conversations = (
        turns.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(sort_array(collect_list(message)).alias("said"))
    )
    chunks = conversations.select(
        "conv_id",
        size("said").alias("n_turns"),
        inline(_group_cut_points(col("said"), template)),
    )
    is_long = col("n_turns") > EXAMPLES_PER_RUN
    chunks = chunks.where(~is_long).union(
        spread(chunks.where(is_long), "conv_id", "first")
    )

    def build_example(cut: Column) -> Column:
        prefix = array_join(F.slice("rendered", 1, cut["turns"]), "")
        reply = substring_index(
            col("rendered")[cut["turns"] - 1], template.separator, -1
        )
        reply_chars = when(
            cut["trainable"], length(reply) - len(template.end)
        ).otherwise(0)
        return struct(prefix.alias("text"), reply_chars.alias("reply_chars"))

    cut_points = chunks.select("*", posexplode("cuts").alias("in_run", "cut"))
    loss_end = length("text") - len(template.end)
    return cut_points.select("*", inline(array(build_example(col("cut"))))).select(
        "conv_id",
        (col("first") + col("in_run")).alias("example"),
        "text",
        (loss_end - col("reply_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "cut.trainable",
        (col("cut.turns") == col("n_turns")).alias("is_last"),
    )


def _cut_point(n_turns: Column, trainable: Column) -> Column:
    return struct(n_turns.alias("turns"), trainable.alias("trainable"))


def _group_cut_points(messages: Column, template: ChatTemplate) -> Column:
    """Group the cut points where examples end into chunks, each with the `rendered` turns it needs."""
    candidates = transform(
        messages, lambda turn, i: _cut_point(i + 1, turn["role"] == ASSISTANT)
    )
    all_cuts = F.filter(
        candidates, lambda cut: cut["trainable"] | (cut["turns"] == size(messages))
    )
    all_rendered = transform(
        messages, lambda turn: template.render(turn["role"], turn["text"])
    )

    def build_chunks(cuts: Column, rendered: Column) -> Column:
        def build_chunk(start: Column) -> Column:
            chunk_cuts = F.slice(cuts, start + 1, EXAMPLES_PER_RUN)
            chunk_turns = F.slice(rendered, 1, element_at(chunk_cuts, -1)["turns"])
            return struct(
                start.alias("first"),
                chunk_cuts.alias("cuts"),
                chunk_turns.alias("rendered"),
            )

        return transform(positions(size(cuts), EXAMPLES_PER_RUN), build_chunk)

    return let(
        all_cuts,
        lambda cuts: let(all_rendered, lambda rendered: build_chunks(cuts, rendered)),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Compute round-trip metrics per conversation, to verify that formatting neither lost nor leaked any text.

    `n_turns`, `turns_sha256`    turn count, and checksum of each turn's role, line feed, text and line feed
    `loss_chars`, `loss_sha256`  length and checksum of the unescaped text in all loss spans, in order
    `formatted_chars`            total code points across all examples
    `n_examples`                 number of trainable examples
    """

    def summarise_turns(turns: Column) -> Column:
        lines = transform(
            turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
        )
        return struct(
            size(turns).cast("long").alias("count"),
            sha2(array_join(lines, ""), 256).alias("sha256"),
        )

    loss_text = substring(
        "text", col("loss_start") + 1, col("loss_end") - col("loss_start")
    )
    parsed_df = examples.select(
        "conv_id",
        "trainable",
        when(col("is_last"), let(template.parse(col("text")), summarise_turns)).alias(
            "turns"
        ),
        struct("example", template.unescape(loss_text).alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    conversations = parsed_df.groupBy("conv_id").agg(
        F.max("turns").alias("turns"),
        array_join(sort_array(collect_list("reply"))["text"], "").alias("replies"),
        F.sum("chars").alias("formatted_chars"),
        count_if("trainable").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        col("turns.count").alias("n_turns"),
        col("turns.sha256").alias("turns_sha256"),
        length("replies").cast("long").alias("loss_chars"),
        sha2("replies", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )
