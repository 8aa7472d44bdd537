"""Generate a small synthetic training set for the PII tagger, for corpora without labelled examples.

Synthetic values are inserted into snippets sampled from the corpus, so the tagger learns to recognise
both. Non-PII numbers, codes and repeated words are inserted unlabelled as negative examples. None of the
values belong to a real person.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, substring

from marketlens.llm.corpus import bounded_sample

N_EXAMPLES = 4_000
SNIPPET_CHARS = 70
NEGATIVE_EXAMPLE_FRACTION = 0.5
EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# In a template, «...» marks the span, {d3} is three digits and {a2-8} is two to eight lowercase letters.
ALPHABETS = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "d": string.digits,
    "x": "0123456789abcdef",
    "K": string.ascii_uppercase + "234567",
    "k": string.ascii_letters + string.digits,
    "p": "!#$%&*.,?|",
}
PLACEHOLDER_PATTERN = re.compile(r"\{(\w)(\d+)(?:-(\d+))?}")
NAME_TEMPLATE = "{A1}{a3-9}"

PII_TEMPLATES = {
    "mailbox": (
        "«{a3-8}@{a4-8}.{a2-3}»",
        "«{a3-8}.{a3-8}{d0-2}@{a4-8}.{a2-3}»",
        "«{a3-8} [at] {a4-8} [dot] {a2-3}»",
        "«{a3-8}.{a3-8} (at) {a4-8} (dot) {a2-3}»",
        "«{a3-8}[at]{a4-8}.{a2-3}»",
        "«{a3-8}(at){a4-8}.{a2-3}»",
    ),
    "telephone": (
        "«({d3}) {d3}-{d4}»",
        "«{d3}-{d3}-{d4}»",
        "«+{d1-2} ({d3}) {d3}-{d4}»",
        "«+{d2} {d2-4} {d3-4} {d4}»",
        "«0{d2-4}/{d6-7}»",
        "Tel. «0{d2-4} {d6-7}»",
        "phone: «{d3} {d3} {d4}»",
    ),
    "account": (
        "«{d15-16}»",
        "«{d4} {d4} {d4} {d4}»",
        "«{d4}-{d4}-{d4}-{d4}»",
        "«{A2}{d20}»",
        "«{A2}{d2} {d4} {d4} {d4} {d4} {d2}»",
    ),
    "identity": ("«{d3}-{d2}-{d4}»", "SSN «{d3}-{d2}-{d4}»", "passport «{A1-2}{d7-8}»"),
    "device": (
        "«{x4}:{x3-4}:{x4}:{x4}:{x4}:{x4}:{x4}:{x4}»",
        "«{x2}:{x2}:{x2}:{x2}:{x2}:{x2}»",
    ),
    "secret": (
        'token = "«{x32-40}»"',
        'api_key = "«{k24-40}»"',
        "«password={x12-20}»",
        "«password={k10-18}»",
        "«secret={k16-32}»",
        "password: «{k8-14}»",
        "Bearer «{k28-40}»",
        "«{A4}{K16}»",
        "«{a2-3}_{k30-36}»",
    ),
    "person": tuple(
        f"{prefix} «{NAME_TEMPLATE} {NAME_TEMPLATE}»"
        for prefix in (
            "Mr.",
            "Mrs.",
            "Ms.",
            "Dr.",
            "Dear",
            "Name:",
            "Frau",
            "Mme",
            "Sra.",
            "my name is",
        )
    ),
    "street": tuple(
        f"«{{d1-4}} {NAME_TEMPLATE} {suffix}»"
        for suffix in ("Street", "Avenue", "Road", "Lane")
    ),
}
NON_PII_TEMPLATES = (
    "{d1-6}",
    "{d4}",
    "{d1-2}.{d1-2}",
    "version {d1}",
    "Version {d1}.{d1-2}",
    "v{d1}.{d1-2}.{d1-2}",
    "{d4}-{d2}-{d2}",
    "{d2}/{d2}/{d4}",
    "{d2}.{d2}.{d4}",
    "{d2}:{d2}",
    "{d4}-{d4}",
    "${d1-3}.{d2}",
    "{d1-3},{d3}",
    "{d1-2}%",
    "({d1-4})",
    "{a1-6} = {d1-3}",
    "{a2-6}={a2-6}",
    '"{a3-9}"',
    "{a14-30}",
    "{A1}{a14-26}",
    "{a6-20}{p1-4}",
    "{A2-24}{p0-3}",
    "{A2-4} {A2}-{A2} {d1}.{d1}",
    "https://{a4-9}.{a2-3}/{a3-9}",
    f"{NAME_TEMPLATE} {NAME_TEMPLATE}",
    f"{NAME_TEMPLATE}. {NAME_TEMPLATE} {NAME_TEMPLATE}",
    f"{{A1}}{{a1-3}}. {NAME_TEMPLATE} {NAME_TEMPLATE}",
    f"{{A1}}{{a1-3}} {NAME_TEMPLATE} {NAME_TEMPLATE}",
)


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = N_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate `n_examples` rows of `text` and `spans`, using one snippet from each of up to `n_examples` documents."""
    offset = pmod(
        F.hash("doc_id", lit(seed)), greatest(length("text") - SNIPPET_CHARS, lit(1))
    )
    sample = bounded_sample(docs.select("doc_id", "text"), n_examples).dropna(
        subset="text"
    )
    snippets = sorted(
        row[0]
        for row in sample.select(substring("text", offset + 1, SNIPPET_CHARS)).collect()
    )
    # Skip snippets that may already contain PII: it would be unlabelled and train the tagger to miss it.
    clean_snippets = [
        snippet.split() for snippet in snippets if not re.search(r"[0-9@=]", snippet)
    ] or [[]]
    rng = random.Random(seed)
    rows = [
        _generate_example(clean_snippets[i % len(clean_snippets)], rng)
        for i in range(n_examples)
    ]
    return docs.sparkSession.createDataFrame(rows, EXAMPLE_SCHEMA)


def _generate_example(
    words: Sequence[str], rng: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    def fill_placeholder(placeholder: re.Match) -> str:
        alphabet, min_len, max_len = placeholder.groups()
        return "".join(
            rng.choices(
                ALPHABETS[alphabet],
                k=rng.randint(int(min_len), int(max_len or min_len)),
            )
        )

    kind, template = rng.choice(
        [
            (kind, template)
            for kind, templates in PII_TEMPLATES.items()
            for template in templates
        ]
    )
    if rng.random() < NEGATIVE_EXAMPLE_FRACTION:
        kind, template = None, rng.choice(NON_PII_TEMPLATES)
    value = PLACEHOLDER_PATTERN.sub(fill_placeholder, template) + rng.choice(
        ("", "", "", ".", ",")
    )
    if words and not kind and rng.random() < 0.2:
        value = " ".join(
            [rng.choice((str, str.title))(rng.choice(words))] * rng.randint(2, 12)
        )
    insert_pos = rng.randint(0, len(words))
    before, after = (
        part if rng.random() < 0.9 else []
        for part in (words[:insert_pos], words[insert_pos:])
    )
    start = sum(len(word) + 1 for word in before)
    spans = (
        [(kind, start + value.index("«"), start + value.index("»") - 1)] if kind else []
    )
    return " ".join([*before, re.sub("[«»]", "", value), *after]), spans
