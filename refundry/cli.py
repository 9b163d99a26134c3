"""Command-line interface: one subcommand per job, with the job's keyword parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date, datetime

from refundry.desk import Desk
from refundry.jobs.catalogue import all_jobs
from refundry.jobs.intake import DELIVERY_RESULTS
from refundry.operators.text_model import TextModel
from refundry.plans.learning import LearnedClassifier
from refundry.plans.refunds import RefundFilter
from refundry.policy import DEFAULT_POLICY, Policy
from refundry.session import get_session
from refundry.sources.csv_files import write_csv


def _parse_refund_filter(text: str) -> RefundFilter:
    return RefundFilter(**json.loads(text))


def _load_learned_classifier(desk: Desk, model_dir: str) -> LearnedClassifier:
    model_name = model_dir.rstrip("/").rpartition("/")[2]
    return LearnedClassifier(
        TextModel.load(desk.tables.spark, model_dir), desk.rulebook, model_name
    )


# argparse settings for each job keyword parameter.
_OPTIONS = {
    "out_dir": {
        "help": "folder for the processed, private and public outputs (default: a new scratch folder)"
    },
    "policy": {
        "type": Policy.from_json,
        "metavar": "FILE",
        "help": "JSON file that overrides policy fields",
    },
    "classifier": {
        "metavar": "MODEL_DIR",
        "help": "stored topic model to use instead of the topic rules",
    },
    "classifiers": {
        "nargs": "+",
        "metavar": "MODEL_DIR",
        "help": "stored topic models to try against the rules",
    },
    "run_dir": {
        "help": "output folder of an earlier audit, to use instead of a new one"
    },
    "landing_dir": {
        "help": "folder with one numbered subfolder per delivery, instead of the landed_files table"
    },
    "drop_ids": {
        "nargs": "+",
        "type": int,
        "help": "deliveries to audit (default: all)",
    },
    "result": {
        "choices": DELIVERY_RESULTS,
        "help": "which result to read (default: figures)",
    },
    "sheets_dir": {
        "help": "folder of returned sheets such as sheet-12.csv, instead of the review_labels table"
    },
    "arrivals_dir": {
        "help": "folder where export files arrive as Parquet (default: backfill from the export)"
    },
    "state_dir": {
        "help": "folder of the stored result and its progress; reuse it to resume"
    },
    "batch_bytes": {"type": int, "help": "most bytes of files that one batch takes in"},
    "selection": {
        "type": _parse_refund_filter,
        "metavar": "JSON",
        "help": 'allowed values, such as {"agent_tier": [2]}',
    },
    "dimensions": {
        "nargs": "+",
        "help": "columns of the canonical fact to break down by",
    },
    "classes": {"nargs": "*", "help": "exception classes to list"},
    "evidence_sources": {
        "nargs": "*",
        "help": "evidence sources to list (default: all)",
    },
    "sheet_id": {"type": int, "help": "number in the new sheet's file name"},
    "sheet_ids": {
        "nargs": "+",
        "type": int,
        "help": "sheets to report on (default: all)",
    },
    "team": {"help": "team to show (default: the first)"},
    "ticket_id": {"help": "case to look up (default: all)"},
    "reported_at": {
        "type": datetime.fromisoformat,
        "help": "moment at which the figures were reported",
    },
    "changed_on": {
        "type": date.fromisoformat,
        "help": "first day of the new refund policy",
    },
    "test_from": {
        "type": datetime.fromisoformat,
        "help": "refunds from this moment on are kept out of training",
    },
    "buckets": {"type": int, "help": "hash buckets for the terms of each topic"},
    "min_notes": {
        "type": int,
        "help": "notes that a wording needs to count as recurring",
    },
    "strict": {
        "action": "store_true",
        "help": "fail when an order, customer or product key repeats",
    },
    "force": {"action": "store_true", "help": "replace existing review sheets"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="refundry", description="Reconcile and audit refunds in ticket exports."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in all_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="folder of the input tables, as Parquet or CSV"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the returned rows to this new folder, as Parquet",
        )
        subparser.add_argument("--csv", action="store_true", help="save as CSV instead")
        for option in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job_name, data_dir, save_path, as_csv = (
        options.pop(key) for key in ("job", "data_dir", "save", "csv")
    )
    spark = get_session(f"refundry {job_name}")
    desk = Desk(spark, data_dir, options.get("policy", DEFAULT_POLICY))
    if "classifier" in options:
        options["classifier"] = _load_learned_classifier(desk, options["classifier"])
    if "classifiers" in options:
        options["classifiers"] = [
            desk.rulebook,
            *(_load_learned_classifier(desk, path) for path in options["classifiers"]),
        ]
    result_df = all_jobs()[job_name](spark, data_dir, **options)
    if save_path and as_csv:
        write_csv(result_df, save_path, mode="errorifexists")
    elif save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(50, truncate=80)
