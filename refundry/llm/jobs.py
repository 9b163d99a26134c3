"""Jobs that run the operators on a directory of tables with production settings.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from refundry.llm.collocations import mine_collocations
from refundry.llm.cross_entropy import cross_entropy_difference
from refundry.llm.decontamination import benchmark_overlap
from refundry.llm.divergence import DivergenceAudit, source_divergence
from refundry.llm.languages import identify_languages, train_language_model
from refundry.llm.license_catalogue import load_bundled_licenses
from refundry.llm.licenses import scan_licenses
from refundry.llm.mixing import MixConfig, assign_round_robin_weights, plan_mix
from refundry.llm.near_duplicates import MinHashConfig, cluster_near_duplicates
from refundry.llm.packing import pack_documents, read_packed
from refundry.llm.phrases import PhraseSearchConfig
from refundry.llm.repeats import RepeatSearchConfig, remove_repeats
from refundry.sources.scratch import new_scratch_path

MIX_CONFIG = MixConfig(volume=1.5, max_epochs=2)
SOURCE_WEIGHTS = (3, 1, 2)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

_NEAR_DEDUP_CONFIG = MinHashConfig(similarity=0.85, shingle_words=5)
_HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS STRING)) % 5 <=> 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(
        documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS), MIX_CONFIG
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates, and whether it is the one to keep."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), _NEAR_DEDUP_CONFIG
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference between the labelled high-quality set and the full corpus."""
    positive_labels = read_table(spark, data_dir, "labels").filter("quality = 1")
    return cross_entropy_difference(
        read_table(spark, data_dir, "documents"), positive_labels
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with benchmark items and a digest of the matching item ids."""
    overlap = benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundled licences that each document matches or references, as a comma-separated list."""
    matches = scan_licenses(
        read_table(spark, data_dir, "documents"), load_bundled_licenses(spark)
    )
    return matches.selectExpr(
        "doc_id",
        "digest",
        "is_license",
        "array_join(license_ids, ',') AS licenses",
        "scope",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages. The 20% of documents marked ``held_out`` are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(f"NOT ({_HOLDOUT_PREDICATE})"))
    )
    mixture = "array_join(transform(languages, part -> format_string('%s:%.3f', part.lang, part.share)), ',')"
    return predictions.selectExpr(
        "doc_id",
        f"{_HOLDOUT_PREDICATE} AS held_out",
        "lang_pred",
        "score",
        f"{mixture} AS mixture",
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13+ words found in an earlier document; return word counts and a digest of the remaining text."""
    cleaned = remove_repeats(
        read_table(spark, data_dir, "documents"), RepeatSearchConfig(min_words=13)
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from the others in its language, and its top 200 overrepresented terms."""
    return source_divergence(
        read_table(spark, data_dir, "documents"),
        DivergenceAudit(min_documents=3, top_terms=200),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words that occur at least 30 times."""
    documents = read_table(spark, data_dir, "documents")
    return mine_collocations(
        documents,
        PhraseSearchConfig(max_words=4, min_count=30),
        top=2000,
        nested_pct=80,
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of token ids, write them as shards and read them back."""
    return build_training_rows(read_table(spark, data_dir, "documents"), out_dir)


def build_training_rows(
    documents: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into ``out_dir``, or a new shared scratch directory, and return the packed rows.

    The vocabulary is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    output_path = out_dir or new_scratch_path(documents.sparkSession, "packed")
    return read_packed(
        pack_documents(
            documents, os.path.join(tokenizer_dir, VOCABULARY_FILE), output_path
        )
    )
