"""Tests that corpus jobs return the same rows when shuffle output is lost and recomputed, as after executor failure."""

from collections import Counter

import pytest

from refundry.llm import jobs

JOBS = (
    jobs.source_mix,
    jobs.benchmark_contamination,
    jobs.document_licenses,
    jobs.document_languages,
    jobs.packed_sequences,
)


@pytest.mark.usefixtures("ranks_file", "without_broadcasts")
@pytest.mark.parametrize("job", JOBS)
def test_job_results_are_unchanged_after_shuffle_output_loss(
    spark, small_tables, request, job
):
    def run_job():
        return Counter(map(repr, job(spark, small_tables).collect()))

    baseline = run_job()
    request.getfixturevalue("shuffle_output_keeps_vanishing")
    assert baseline and run_job() == baseline
