"""Tests for the CLI, the policy file and the shared scratch directory."""

import json
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from refundry import Policy, cli
from refundry.jobs.catalogue import all_jobs
from refundry.session import run_concurrently
from refundry.sources import files, scratch
from tests.rows import make_export_line, read_csv


def test_every_job_is_a_subcommand_with_help():
    parser = cli.build_parser()
    for name in all_jobs():
        assert parser.parse_args([name, "some/folder"]).job == name
    assert "refund_audit_run" in parser.format_help()


def test_every_job_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text(),
        re.MULTILINE,
    )
    assert documented == list(all_jobs())


def test_cli_applies_policy_file_and_saves_or_prints_rows(
    spark, tables, tmp_path, capsys
):
    folder = tables(
        ticket_export=[make_export_line("small", "20", refund_reason_code="GW-OTHER")]
    )
    (tmp_path / "policy.json").write_text(
        json.dumps({"goodwill_cap": 10, "cutover": "2025-01-01"})
    )
    cli.main(
        [
            "over_cap_refunds",
            folder,
            "--policy",
            f"{tmp_path}/policy.json",
            "--save",
            f"{tmp_path}/rows",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/rows").first().ticket_id == "small"
    cli.main(["refund_explorer", folder, "--selection", '{"month": ["2026-01"]}'])
    assert "small" in capsys.readouterr().out


def test_array_columns_can_be_saved_as_csv(spark, tables, tmp_path):
    folder = tables(
        ticket_export=[make_export_line("t", "20", agent_notes="rs 20 (35)")]
    )
    cli.main(["note_amount_agreement", folder, "--save", f"{tmp_path}/rows", "--csv"])
    assert [row["quoted_amounts"] for row in read_csv(tmp_path / "rows")] == ["20|35"]


@pytest.mark.parametrize(
    "setting",
    [{"legacy_divisor": 0}, {"run_rate_quarters": []}, {"pseudonym_digits": 65}],
)
def test_invalid_policy_raises(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        Policy(**setting)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    scratch_df = scratch.materialise(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in scratch_df.inputFiles()
    )


def test_temporary_scratch_table_deletes_only_its_own_files(spark):
    other_df = scratch.materialise(spark.range(2))
    with scratch.materialised(spark.range(3)) as scratch_df:
        paths = scratch_df.inputFiles()
        assert scratch_df.count() == 3
    assert not any(files.exists(spark, path) for path in paths)
    assert other_df.count() == 2


def test_scratch_path_requires_checkpoint_dir_on_cluster(spark):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=context,
        _jvm=spark._jvm,
        _jsparkSession=spark._jsparkSession,
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "table")


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            {
                "fails": lambda: 1 / 0,
                "slow": lambda: finished.append(spark.range(9).count()),
            },
        )
    assert finished == [9]
