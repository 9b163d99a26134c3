"""Tests for sampling tickets, issuing review sheets and scoring returned sheets. All data is synthetic."""

import csv
from collections import Counter

import pytest

from refundry.jobs import publishing, review
from tests.awkward import generate_edge_case_tables
from tests.comparison import ReferenceResults
from tests.rows import (
    collect_by_key,
    make_export_line,
    make_product,
    read_csv,
    read_table,
    sheet_row,
)

QUOTAS = {"confirmed": 10, "likely": 10, "ambiguous": 8, "not_confirmed": 12}


@pytest.fixture(params=["sample", "awkward"])
def folder(request, tables, small_tables):
    return (
        small_tables
        if request.param == "sample"
        else tables(**generate_edge_case_tables(tickets=150))
    )


def assert_sampled_from(rows, pool, quota):
    assert sorted(row.draw_no for row in rows) == list(
        range(1, min(quota, len(pool)) + 1)
    )
    assert len({row.ticket_id for row in rows} & pool) == len(rows)
    assert all(row.pool_size == len(pool) for row in rows)


def test_review_sample_fills_quotas_with_unlabelled_tickets(spark, folder):
    labelled_ids = {row["ticket_id"] for row in read_table(folder, "sample_labels")}
    grades = ReferenceResults(folder).rows("exception_grades")
    sampled_rows = review.stratified_review_sample(spark, folder).collect()
    for grade, quota in QUOTAS.items():
        pool = {
            row["ticket_id"] for row in grades if row["exception_class"] == grade
        } - labelled_ids
        assert_sampled_from(
            [row for row in sampled_rows if row.existing_prediction == grade],
            pool,
            quota,
        )


def test_holdout_sample_excludes_dev_sample(spark, folder):
    pools = {}
    for row in ReferenceResults(folder).rows("graded_refunds"):
        unflagged_stratum = (
            "random_catchall"
            if row["refund_reason_code"] == "GW-OTHER"
            else "random_coded"
        )
        pools.setdefault(
            f"exc_{row['exception_class']}" if row["case_no"] else unflagged_stratum,
            set(),
        ).add(row["ticket_id"])
    sampled_rows = review.holdout_sample_draw(spark, folder).collect()
    for stratum, pool in pools.items():
        for sample_name, quotas in (("dev", (15, 10)), ("holdout", (11, 6))):
            rows = [
                row
                for row in sampled_rows
                if (row.sample_name, row.sample_group) == (sample_name, stratum)
            ]
            assert_sampled_from(rows, pool, quotas[stratum.startswith("exc_")])
            pool = pool - {row.ticket_id for row in rows}


def test_review_sheet_contains_only_evidence_for_sampled_tickets(
    spark, folder, tmp_path
):
    sheet = sorted(review.review_sheet(spark, folder, out_dir=str(tmp_path)).collect())
    sampled_predictions = collect_by_key(
        review.stratified_review_sample(spark, folder),
        "ticket_id",
        "existing_prediction",
    )
    redacted = collect_by_key(
        publishing.redacted_ticket_text(spark, folder),
        "ticket_id",
        "customer_message",
        "agent_notes",
    )
    tickets_by_id = {
        row["ticket_id"]: row
        for row in ReferenceResults(folder).rows("canonical_tickets")
    }
    assert {
        row.ticket_id: row.existing_prediction for row in sheet
    } == sampled_predictions
    assert (
        sum(
            a.existing_prediction != b.existing_prediction
            for a, b in zip(sheet, sheet[1:], strict=False)
        )
        > 8
    )
    for row in sheet:
        ticket = tickets_by_id[row.ticket_id]
        same_order_tickets = [
            f"{other_id} (refund={'NY'[other['has_refund']]}, replacement_issued={other['replacement_issued'] or ''})"
            for other_id, other in sorted(tickets_by_id.items())
            if ticket["order_id"] is not None
            and other["order_id"] == ticket["order_id"]
            and other is not ticket
        ]
        expected_basis = {
            "order_id": "quoted on ticket",
            "fallback_cust_sku": "inferred (customer+SKU)",
        }.get(ticket["order_join"], "none")
        assert (row.refund_amount_inr, row.product_name) == (
            ticket["refund_amount_norm"],
            ticket["product_name"],
        )
        assert row.created_at == (
            ticket["created_at"] and f"{ticket['created_at']:%Y-%m-%d %H:%M}"
        )
        assert (row.order_id_basis, row.other_tickets_same_order) == (
            expected_basis,
            "; ".join(same_order_tickets),
        )
        assert (row.customer_message, row.agent_notes) == redacted[row.ticket_id]
        assert row[12:21] == ("",) * 9
    written_rows = read_csv(tmp_path / "private/review_sheets")
    assert [int(row["sheet_row"]) for row in written_rows] == list(
        range(1, len(sampled_predictions) + 1)
    )
    assert list(written_rows[0])[-1] == "existing_prediction"


def test_overwriting_existing_sheet_requires_force(spark, tables, tmp_path):
    review.review_sheet(spark, tables(), out_dir=str(tmp_path))
    updated_folder = tables(ticket_export=[make_export_line("t", "1")])
    with pytest.raises(FileExistsError):
        review.review_sheet(spark, updated_folder, out_dir=str(tmp_path))
    assert read_csv(tmp_path / "private/review_sheets") == []
    assert (
        review.review_sheet(
            spark, updated_folder, out_dir=str(tmp_path), force=True
        ).count()
        == 1
    )


def test_review_metrics_report_sheet_status_and_agreement(spark, tables):
    pairs = [
        ("confirmed", " Confirmed\t"),
        ("likely", "not_confirmed"),
        ("not_confirmed", "likely"),
        ("ambiguous", ""),
    ]
    rows = [sheet_row(*pair) for pair in pairs] + [
        sheet_row("likely", None, 2),
        sheet_row("likely", "maybe", 3),
    ]
    rows += [
        sheet_row("likely", "likely", sheet_id)
        for sheet_id in (4, 5)
        for _ in range(40)
    ]
    metrics_df = review.review_metrics(
        spark, tables(review_labels=rows), sheet_ids=[1, 2, 3, 4, 404]
    )
    assert collect_by_key(
        metrics_df,
        "sheet_id",
        "status",
        "total_rows",
        "reviewed",
        "correct",
        "fp",
        "fn",
        "accuracy",
    ) == {
        1: ("partial", 4, 3, 1, 1, 1, 1 / 3),
        2: ("pending", 1, 0, 0, 0, 0, None),
        3: ("partial", 1, 0, 0, 0, 0, None),
        4: ("complete", 40, 40, 40, 0, 0, 1),
        404: ("missing", 0, 0, 0, 0, 0, None),
    }


def write_returned_sheet(path, *rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(rows)


def test_scoring_accepts_all_prediction_column_aliases(spark, tables, tmp_path):
    for sheet_id, alias in enumerate(
        ["existing_prediction", "prediction", "ai_or_rule_prediction"]
    ):
        rows = [
            ["LIKELY ", "likely", "NA", "junk"],
            ["NA", "likely", "two\nlines"],
            ["", "likely", "", "Yes"],
        ]
        write_returned_sheet(
            tmp_path / f"sheet-{sheet_id}.csv",
            ["human_label", alias, "reasoning", "correct"],
            *rows,
        )
    scored_rows = review.review_scoring(
        spark, tables(), sheets_dir=str(tmp_path)
    ).collect()
    assert Counter(
        (row.human_label, row.reasoning, row.correct) for row in scored_rows
    ) == {
        ("LIKELY ", "NA", "Yes"): 3,
        ("NA", "two\nlines", "No"): 3,
        ("", "", ""): 3,
    }
    rescored_rows = review.review_scoring(
        spark, tables(review_labels=[row.asDict() for row in scored_rows])
    ).collect()
    assert sorted(rescored_rows) == sorted(scored_rows)


def test_scoring_rejects_duplicate_sheet_ids_and_invalid_file_names(
    spark, tables, tmp_path
):
    for name in ("alice-1.csv", "sheet-2.CSV"):
        write_returned_sheet(tmp_path / name, ["human_label"], ["likely"])
    assert set(
        collect_by_key(
            review.review_scoring(spark, tables(), sheets_dir=str(tmp_path)), "sheet_id"
        )
    ) == {1, 2}
    for name in ("bob-1.csv", "final.csv", "sheet-3.xlsx"):
        write_returned_sheet(tmp_path / name, ["human_label"], ["likely"])
    with pytest.raises(
        ValueError, match=": alice-1.csv, bob-1.csv, final.csv, sheet-3.xlsx$"
    ):
        review.review_scoring(spark, tables(), sheets_dir=str(tmp_path))


def test_review_sheet_round_trip_preserves_file_name_and_content(
    spark, tables, tmp_path
):
    folder = tables(
        ticket_export=[
            make_export_line("t", "1", agent_notes='write to a@b.example,\r\n"now"')
        ]
    )
    review.review_sheet(spark, folder, sheet_id=7, out_dir=str(tmp_path))
    sheets_dir = tmp_path / "private/review_sheets"
    assert [path.name for path in sheets_dir.iterdir()] == ["sheet-7.csv"]
    labelled_row = read_csv(sheets_dir)[0] | {
        "human_label": " Not_Confirmed",
        "reasoning": ' NA\r\\"é" ',
        "correct": "junk",
    }
    write_returned_sheet(
        sheets_dir / "sheet-7.csv", labelled_row, labelled_row.values()
    )
    returned_bytes = (sheets_dir / "sheet-7.csv").read_bytes()

    scored_rows = review.score_sheet_files(
        spark, str(sheets_dir), out_dir=str(tmp_path)
    ).collect()
    assert read_csv(tmp_path / "private/scored_sheet_files") == [
        labelled_row | {"correct": "Yes"}
    ]
    assert [(row.file_name, row.agent_notes) for row in scored_rows] == [
        ("sheet-7.csv", 'write to [EMAIL],\r\n"now"')
    ]
    assert (
        review.score_sheet_files(
            spark, str(tmp_path / "private/scored_sheet_files")
        ).collect()
        == scored_rows
    )
    assert (sheets_dir / "sheet-7.csv").read_bytes() == returned_bytes


def test_issuing_sheets_keeps_all_rows_clears_labels_and_refuses_overwrite(
    spark, tables, tmp_path
):
    labels = [
        sheet_row("likely", "likely", 4, ticket_id=ticket_id)
        for ticket_id in ("t", "gone", None, "t")
    ]
    folder = tables(
        ticket_export=[make_export_line("t", None, agent_notes="hi")],
        review_labels=[*labels, sheet_row(None, "x", 5)],
    )
    review.issue_review_sheets(spark, folder, out_dir=str(tmp_path))
    columns = (
        "sheet_row",
        "ticket_id",
        "order_id_basis",
        "agent_notes",
        "human_label",
        "existing_prediction",
    )
    assert [
        tuple(row[name] for name in columns)
        for row in read_csv(tmp_path / "private/review_sheets")
    ] == [
        ("1", "t", "none", "hi", "", "likely"),
        ("2", "gone", "", "", "", "likely"),
        ("3", "", "", "", "", "likely"),
        ("4", "t", "none", "hi", "", "likely"),
        ("1", "", "", "", "", ""),
    ]
    with pytest.raises(FileExistsError, match="sheet-4.csv, sheet-5.csv"):
        review.issue_review_sheets(spark, folder, out_dir=str(tmp_path))


def test_scoring_rejects_overlapping_output_path_and_extra_cells(
    spark, tables, tmp_path
):
    sheets_dir = tmp_path / "private/scored_sheets"
    write_returned_sheet(
        sheets_dir / "sheet-1.csv",
        ["human_label"],
        ["likely", "a cell under no header"],
    )
    with pytest.raises(ValueError, match="overlaps the input"):
        review.review_scoring(
            spark, tables(), sheets_dir=str(sheets_dir), out_dir=str(tmp_path)
        )
    with pytest.raises(Exception, match="row 1 of sheet 1 has more cells"):
        review.review_scoring(spark, tables(), sheets_dir=str(sheets_dir))
    assert (sheets_dir / "sheet-1.csv").exists()


def test_summary_is_not_published_without_reviewed_rows(spark, tables, tmp_path):
    unreviewed_folder, reviewed_folder = (
        tables(review_labels=[sheet_row("likely", label)])
        for label in ("maybe", "likely")
    )
    assert (
        review.public_review_summary(
            spark, unreviewed_folder, out_dir=str(tmp_path)
        ).count()
        == 0
    )
    assert not list(tmp_path.iterdir())
    review.public_review_summary(spark, reviewed_folder, out_dir=str(tmp_path))
    assert [
        row["accuracy"] for row in read_csv(tmp_path / "public/review_summary")
    ] == ["1.0"]
    review.public_review_summary(spark, unreviewed_folder, out_dir=str(tmp_path))
    assert [
        row["accuracy"] for row in read_csv(tmp_path / "public/review_summary")
    ] == ["1.0"]


def test_human_labels_determine_signoff_status(spark, tables, tmp_path):
    flagged_ids = ("upheld", "cleared", "disputed", "unsure", "only ai")
    export = [
        make_export_line(ticket_id, "10", replacement_issued="Y", product_sku="S1")
        for ticket_id in flagged_ids
    ]
    export += [
        make_export_line("missed", "7"),
        make_export_line("rightly passed", "1"),
        make_export_line("no refund"),
    ]
    verdicts = [
        *[("upheld", " Likely\t", "INDEPENDENT")] * 2,
        *(
            ("upheld", "confirmed", "author"),
            ("upheld", "no idea", "author"),
            ("cleared", "not_confirmed", "author"),
        ),
        *(
            ("disputed", "confirmed", "author"),
            ("disputed", "not_confirmed", "independent"),
        ),
        *(
            ("unsure", "ambiguous", "author"),
            ("only ai", "confirmed", "ai_assistant"),
            ("missed", "likely", "author"),
        ),
        *(
            ("rightly passed", "ambiguous", "author"),
            ("no refund", "likely", "author"),
            (None, "likely", "author"),
        ),
    ]
    labels = [
        sheet_row(
            "confirmed",
            label,
            sheet_id,
            ticket_id=ticket_id,
            reviewer_type=reviewer_type,
        )
        for sheet_id, (ticket_id, label, reviewer_type) in enumerate(verdicts)
    ]
    review.exception_signoff(spark, tables(ticket_export=export), out_dir=str(tmp_path))
    folder = tables(
        ticket_export=export, products=[make_product("S1")], review_labels=labels
    )
    assert [
        tuple(row)
        for row in review.exception_signoff(
            spark, folder, out_dir=str(tmp_path)
        ).collect()
    ] == [
        ("cleared", "confirmed", 1, 0, 0, "cleared", 10, 740),
        ("only ai", "confirmed", 0, 0, 0, "pending", 10, 740),
        ("disputed", "confirmed", 2, 1, 1, "unresolved", 10, 740),
        ("unsure", "confirmed", 1, 0, 0, "unresolved", 10, 740),
        ("upheld", "confirmed", 3, 3, 2, "upheld", 10, 740),
        ("missed", "not_confirmed", 1, 1, 0, "upheld", 7, None),
    ]
    totals = [
        list(row.values())
        for row in read_csv(tmp_path / "private/exception_signoff_totals")
    ]
    assert len(totals) == 5 and totals[2] == [
        "confirmed",
        "unresolved",
        "2",
        "20.00",
        "1480.00",
    ]
