"""Tests for persisted audit runs: commit integrity, Spark job counts and querying without the source data."""

import shutil
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

import pytest

from refundry import Audit, Desk
from refundry.audit import MetricsAudit
from refundry.explorer import RunExplorer
from refundry.jobs import exceptions, full_run, publishing, quality, refunds, reports
from refundry.plans.classification import TEXT_COLUMNS
from refundry.plans.refunds import RefundFilter
from refundry.sources.outputs import IncompleteRunError
from tests.comparison import assert_same_rows
from tests.effort import effort
from tests.rows import make_export_line
from tests.test_full_run import hash_files


@pytest.fixture(scope="module")
def run_dir(spark, small_tables, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run")
    full_run.refund_audit_run(spark, small_tables, out_dir=str(output_dir))
    original_hashes = hash_files(output_dir)
    yield str(output_dir)
    assert hash_files(output_dir) == original_hashes


@pytest.fixture
def copied_run(run_dir, tmp_path):
    return shutil.copytree(run_dir, tmp_path / "copy")


def test_explorer_jobs_read_stored_run_without_source_data(spark, stated, run_dir):
    jobs = (
        *(
            refunds.refund_explorer,
            refunds.refund_selection_totals,
            refunds.refund_selection_by_month,
        ),
        *(
            refunds.facet_values,
            exceptions.exception_explorer,
            exceptions.exception_evidence,
        ),
        full_run.stored_run_explorer,
    )
    with ThreadPoolExecutor() as pool:
        result_dfs = list(
            pool.map(lambda job: job(spark, "no inputs", run_dir=run_dir), jobs)
        )
    for job, result_df in zip(jobs, result_dfs, strict=True):
        stated.assert_equal(job.__name__, result_df.dtypes, result_df.collect())


@pytest.mark.parametrize(
    ("selection", "classes", "sources"),
    [
        (RefundFilter(), [], []),
        (
            RefundFilter(agent_tier=[1, 2], order_channel=["web", "none such"]),
            ["ambiguous"],
            ["agent note"],
        ),
    ],
)
def test_facet_totals_match_filtering_by_each_value(
    spark, stated, run_dir, selection, classes, sources
):
    pages = {
        "refunds": (
            [row for row in stated.rows("canonical_tickets") if row["has_refund"]],
            asdict(selection),
        ),
        "exceptions": (
            stated.rows("exception_register"),
            {"exception_class": classes, "evidence_source": sources},
        ),
    }

    def compute_filtered_totals(rows, filters):
        active_filters = {
            facet: allowed
            for facet, allowed in filters.items()
            if allowed or facet == "exception_class"
        }
        amounts = [
            row["refund_amount_norm"]
            for row in rows
            if all(row[facet] in active_filters[facet] for facet in active_filters)
        ]
        return (
            len(amounts),
            sum(amounts),
            float(sum(amounts)) / len(amounts) if amounts else None,
        )

    expected = []
    for page, (rows, filters) in pages.items():
        expected.append(
            (page, "all", "all", True, *compute_filtered_totals(rows, filters))
        )
        for facet, allowed in filters.items():
            for value in {row[facet] for row in rows} - {None}:
                totals = compute_filtered_totals(rows, filters | {facet: [value]})
                expected.append((page, facet, str(value), value in allowed, *totals))
    with effort(spark) as init_metrics:
        explorer = RunExplorer(spark, run_dir)
    assert init_metrics.jobs == 0
    assert_same_rows(explorer.totals(selection, classes, sources).collect(), expected)


def test_explorer_returns_ticket_evidence_and_filtered_refunds(spark, stated, run_dir):
    explorer = RunExplorer(spark, run_dir)
    expected_row = stated.rows("exception_evidence")[0]
    assert [
        row.asDict() for row in explorer.evidence(expected_row["ticket_id"]).collect()
    ] == [expected_row]
    assert_same_rows(
        explorer.refunds(refunds.DEFAULT_REFUND_FILTER).collect(),
        stated.table("refund_explorer").fetchall(),
    )


def test_interrupted_rerun_is_rejected_as_incomplete(
    spark, tables, copied_run, monkeypatch
):
    new_input_dir = tables(ticket_export=[make_export_line("t", "5")])
    original_write_report = reports.write_report

    def fail_unless_reason_summary(outputs, tier, name, *args):
        if name != "reason_summary":
            raise InterruptedError
        return original_write_report(outputs, tier, name, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "write_report", fail_unless_reason_summary)
        full_run.refund_audit_run(spark, new_input_dir, out_dir=str(copied_run))
    expected_error = "unfinished run: processed/canonical_tickets, processed/dropped_duplicates, public/reason_summary$"
    for job in (full_run.stored_run_explorer, full_run.board_pack):
        with pytest.raises(IncompleteRunError, match=expected_error):
            job(spark, new_input_dir, run_dir=str(copied_run))
    with pytest.raises(
        IncompleteRunError, match="mixes runs: .* against reason_summary$"
    ):
        publishing.headlines_from_files(spark, f"{copied_run}/public")

    full_run.refund_audit_run(spark, new_input_dir, out_dir=str(copied_run))
    assert [
        row.ticket_id
        for row in RunExplorer(spark, str(copied_run)).refunds(RefundFilter()).collect()
    ] == ["t"]


def test_explorer_rejects_partial_or_uncommitted_run(spark, run_dir, tmp_path):
    partial_dir = shutil.copytree(
        run_dir,
        tmp_path / "a",
        ignore=shutil.ignore_patterns("*2025Q2", "agent_totals"),
    )
    expected_error = "changed since: processed/canonical_tickets; missing or unreadable: private/agent_totals, public/agent_tot"
    with pytest.raises(IncompleteRunError, match=expected_error):
        RunExplorer(spark, str(partial_dir))
    uncommitted_dir = shutil.copytree(
        run_dir, tmp_path / "b", ignore=shutil.ignore_patterns("run.json")
    )
    with pytest.raises(
        IncompleteRunError,
        match="unfinished run: processed/canonical_tickets, .*business_case$",
    ):
        RunExplorer(spark, str(uncommitted_dir))


def test_audit_and_quality_checks_stay_within_spark_job_limits(spark, small_tables):
    with effort(spark) as audit_metrics:
        full_run.refund_audit_run(spark, small_tables).collect()
    with effort(spark) as check_metrics:
        quality.quality_checks(spark, small_tables).collect()
    assert audit_metrics.jobs <= 55 and check_metrics.jobs <= 45, (
        audit_metrics.jobs,
        check_metrics.jobs,
    )


def test_aggregate_reports_and_row_checks_do_not_rescan_fact_table(
    spark, small_tables, stated
):
    audit = Audit(Desk(spark, small_tables))
    fact_files = set(audit.canonical_tickets.inputFiles())
    report_names = (
        "quarterly_bridge",
        "reconciliation_ledger",
        "period_refunds",
        "reason_summary",
        "agent_monthly",
    )
    for name in (
        *report_names,
        "agent_totals",
        "team_summary",
        "catchall_review_table",
        "target_sensitivity",
    ):
        assert fact_files.isdisjoint(audit[name].inputFiles()), name
    with effort(spark) as check_metrics:
        for name in ("domain_checks", "reference_checks"):
            stated.assert_equal(name, audit[name].dtypes, audit[name].collect())
    assert check_metrics.rows_read == 0


def test_metrics_audit_excludes_free_text_columns(spark, small_tables):
    audit = MetricsAudit(Desk(spark, small_tables))
    assert set(TEXT_COLUMNS).isdisjoint(
        [*audit.canonical_tickets.columns, *audit.dropped_duplicates.columns]
    )


def test_dropped_duplicates_do_not_block_on_fact_table_planning(
    spark, tables, monkeypatch
):
    planning_started = threading.Event()
    resume_planning = threading.Event()
    original_canonical = Desk.canonical

    def blocking_canonical(desk, keys):
        planning_started.set()
        assert resume_planning.wait(120)
        return original_canonical(desk, keys)

    monkeypatch.setattr(Desk, "canonical", blocking_canonical)
    audit = Audit(
        Desk(
            spark,
            tables(
                ticket_export=[
                    make_export_line("TK-1"),
                    make_export_line("TK-1"),
                    make_export_line("TK-2"),
                ]
            ),
        )
    )
    with ThreadPoolExecutor() as pool:
        fact_future = pool.submit(lambda: audit.canonical_tickets)
        assert planning_started.wait(120)
        dropped_df = audit.dropped_duplicates
        resume_planning.set()
    assert (dropped_df.count(), fact_future.result().count()) == (1, 2)
