"""Tests for the corpus jobs on the sample tables, checked against reference SQL and held-out labels."""

import duckdb
import pytest

from refundry.llm import jobs, statements
from refundry.llm.languages import filter_by_language_share, train_language_model
from tests.comparison import assert_same_rows
from tests.llm.corpus import table
from tests.rows import collect_by_key, read_table


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicate_classes, statements.NEAR_DUPLICATE_CLASSES_SQL),
        (jobs.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (jobs.repeats_removed, statements.REPEATS_REMOVED_SQL),
        (jobs.source_differences, statements.SOURCE_DIFFERENCES_SQL),
        (jobs.top_collocations, statements.TOP_COLLOCATIONS_SQL),
    ],
    ids=["near duplicates", "contamination", "repeats", "divergence", "collocations"],
)
def test_job_matches_reference_sql(spark, medium_tables, job, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{medium_tables}/{name}.parquet").create_view(name)
    actual = job(spark, medium_tables)
    expected = connection.sql(statement)
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall())


def test_language_predictions_match_held_out_labels(spark, medium_tables):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table(medium_tables, "documents")
    }
    predictions = collect_by_key(
        jobs.document_languages(spark, medium_tables).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert 0.15 < len(predictions) / len(labels) < 0.25
    assert sum(
        labels[doc_id] == prediction for doc_id, prediction in predictions.items()
    ) >= 0.98 * len(predictions)


def test_language_filter_drops_unseen_scripts_and_gibberish(spark, medium_tables):
    # Synthetic samples: Thai, Russian and gibberish.
    texts = [
        "ภาษาไทยเป็นภาษาราชการ",
        "Съешь же ещё этих мягких булок",
        "qzx jkw vvvb xkcdq wrtp zzq",
    ]
    model = train_language_model(jobs.read_table(spark, medium_tables, "documents"))
    assert (
        filter_by_language_share(table(spark, enumerate(texts)), model).collect() == []
    )


def test_high_quality_documents_have_lower_loss_difference(spark, large_tables):
    scores = collect_by_key(
        jobs.quality_scores(spark, large_tables), "doc_id", "loss_difference"
    )
    labels = read_table(large_tables, "labels")
    poor_scores, good_scores = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert sum(good < poor for good in good_scores for poor in poor_scores) > 0.8 * len(
        good_scores
    ) * len(poor_scores)


def test_detects_every_license_line(spark, medium_tables):
    licenses_by_doc = collect_by_key(
        jobs.document_licenses(spark, medium_tables), "doc_id", "licenses"
    )
    for row in read_table(medium_tables, "documents"):
        assert bool(licenses_by_doc[row["doc_id"]]) == any(
            keyword in row["text"].lower() for keyword in ("license", "rights reserved")
        )


def test_source_mix_upsamples_corpus_by_50_percent(spark, medium_tables):
    plan = jobs.source_mix(spark, medium_tables).collect()
    assert sum(row.taken for row in plan) == pytest.approx(
        1.5 * sum(row.size for row in plan), rel=0.02
    )
    assert max(row.copies for row in plan) == 2
