"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/scratch corpus_pipeline.py CORPUS_DIR OUTPUT_DIR

Each stage's output is written to Parquet and read back by the next stage, so losing an executor only
recomputes part of one stage. Every stage except the last preserves its input columns.
The first stage drops null and empty texts; the second drops rows without a `doc_id` and duplicates.
An empty corpus produces an empty token store.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
)

from marketlens.llm.corpus import read_table
from marketlens.llm.decontamination import drop_contaminated
from marketlens.llm.mixing import mix_sources, compute_temperature_weights
from marketlens.llm.near_duplicates import drop_near_duplicates
from marketlens.llm.quality import drop_low_quality, fit_on_labels
from marketlens.llm.token_store import TokenStore
from marketlens.llm.tokenizer import BatchEncoder
from marketlens.operators.frames import materialize, temporary_tables
from marketlens.session import build_session
from marketlens.sources.folders import new_shared_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or unlike those labelled as high quality."""
    return drop_low_quality(
        docs, fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the dominant sources and sort the documents so that sources are evenly interleaved."""
    return mix_sources(docs, compute_temperature_weights(docs, round_down=True))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token store and return its checksums. Uses the storage order of `docs` to preserve the mix."""
    input_file = input_file_name()
    storage_order = [
        length(input_file),
        input_file,
        input_file_block_start(),
        monotonically_increasing_id(),
    ]
    output_path = output_dir or new_shared_path(spark, "tokens")
    return TokenStore.write(
        docs, output_path, BatchEncoder.load(spark), order=storage_order
    ).checksums()


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus in `sf_dir` and return one row per document in the token store."""
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as to_temp_table:
        for _, stage in transform_stages:
            docs = to_temp_table(stage(spark, docs, sf_dir))
        return materialize(write_stage(spark, docs, sf_dir, output_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    stored = run(build_session(), arguments.corpus_dir, arguments.output_dir)
    stored.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
