from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from marketlens import llm
from marketlens.cli import build_parser, find_jobs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    joined,
    generate_words,
    replace_words,
)
from tests.support import collect_dicts


def write_corpus(spark, folder, rows, trusted_ids=(), benchmark_items=()) -> str:
    labelled = make_corpus(spark, [(doc_id, None) for doc_id in trusted_ids])
    labels = labelled.selectExpr("doc_id", "1 AS quality", "int(NULL) AS toxic")
    benchmark = make_corpus(spark, enumerate(benchmark_items)).withColumnRenamed(
        "doc_id", "item_id"
    )
    for name, df in {
        "documents": make_corpus(spark, rows),
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


def test_applies_every_stage_and_writes_tokens_in_mix_order(spark, tmp_path):
    # The benchmark item is synthetic, generated from random letters.
    item = generate_words(20, 1)
    clean = [
        (
            doc_id,
            joined(generate_words(120, 100 + doc_id)),
            "web" if doc_id < 64 else None,
        )
        for doc_id in range(80)
    ]
    low_quality = [
        (100, " $$$ ".join(generate_words(400, 2)), "web"),
        *((101 + i, text, "web") for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    near_duplicate = (201, joined(replace_words(generate_words(120, 101), 60)), None)
    duplicates = [
        (200, clean[0][1], "web"),
        near_duplicate,
        clean[2],
        (None, *clean[3][1:]),
    ]
    contaminated = (300, joined(generate_words(100, 3), replace_words(item, 9)), "web")
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean, *low_quality, *duplicates, contaminated],
        range(40),
        [joined(item)],
    )

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == make_corpus(spark, []).columns
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        outputs[name] = [
            row
            for file in sorted((tmp_path / name).glob("*.parquet"))
            for row in collect_dicts(pq.read_table(file))
        ]
    ids = {name: [row["doc_id"] for row in rows] for name, rows in outputs.items()}

    assert Counter(ids["quality"]) == Counter(
        row[0] for row in [*clean, *duplicates, contaminated]
    )
    assert sorted(ids["near_dedup"]) == [*range(80), 300]
    assert sorted(ids["decontamination"]) == list(range(80))
    source_counts = Counter(row["source"] for row in outputs["mixing"])
    assert source_counts[None] == 16 and 48 <= source_counts["web"] < 64
    assert [
        row["doc_id"]
        for row in sorted(outputs["token_output"], key=lambda row: row["start"])
    ] == ids["mixing"]
    assert ids["mixing"] != sorted(ids["mixing"])


def test_empty_corpus_yields_empty_token_store(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, []), f"{tmp_path}/tokens"
    ).isEmpty()
    assert (tmp_path / "tokens" / "manifest.json").exists()


def test_corpus_jobs_have_separate_cli():
    assert all(
        name in build_parser(llm).format_help()
        for name in ("quality_verdicts", "token_shards")
    )
    assert not set(find_jobs(llm)) & set(find_jobs())
