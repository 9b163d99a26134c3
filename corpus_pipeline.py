"""Five-stage pipeline that turns raw documents into packed training rows.

Each stage takes a session, the previous stage's output and the input table directory. All but the last preserve
the input schema, including extra columns. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from refundry.llm.decontamination import drop_contaminated
from refundry.llm.jobs import (
    MIX_CONFIG,
    SOURCE_WEIGHTS,
    read_table,
    build_training_rows,
)
from refundry.llm.languages import filter_by_language_share, train_language_model
from refundry.llm.mixing import assign_round_robin_weights, mix_sources
from refundry.llm.near_duplicates import MinHashConfig, drop_near_duplicates
from refundry.session import get_session
from refundry.sources.scratch import materialise


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are at least 50% in one labelled language. Drop texts that are null or have no letters."""
    return filter_by_language_share(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the least id, of each class of near duplicates. Wordless texts all stay."""
    return drop_near_duplicates(docs, MinHashConfig(similarity=0.8, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain an entire short benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document at most twice to match the target source weights. Null counts as a source."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS), MIX_CONFIG
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return the packed rows."""
    return build_training_rows(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="new folder for the packed rows, as Parquet")
    options = parser.parse_args()
    run(get_session("corpus pipeline"), options.data_dir).write.parquet(options.out_dir)
