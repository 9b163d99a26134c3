"""Results must not change when shuffle output is lost and recomputed, as happens after an executor failure."""

import pytest

from refundry.jobs import cleaning, exceptions, refunds
from tests.awkward import generate_edge_case_tables
from tests.comparison import ReferenceResults


@pytest.mark.usefixtures("shuffle_output_keeps_vanishing")
@pytest.mark.parametrize(
    "job",
    [cleaning.dropped_duplicates, refunds.facet_values, exceptions.exception_register],
)
def test_job_recovers_from_lost_shuffle_output(spark, tables, job):
    data_dir = tables(**generate_edge_case_tables())
    result = job(spark, data_dir)
    ReferenceResults(data_dir).assert_equal(
        job.__name__, result.dtypes, result.collect()
    )
