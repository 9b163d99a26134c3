"""Tests for PII redaction and publishing. All names, addresses and phone numbers are synthetic."""

import re

import pytest

from refundry.jobs import publishing
from refundry.plans import privacy
from refundry.policy import Policy
from refundry.sources.tables import MissingInputError
from tests.awkward import generate_edge_case_tables
from tests.comparison import ReferenceResults
from tests.rows import (
    make_assignment,
    collect_by_key,
    make_export_line,
    read_csv,
    read_table,
)

# Reference patterns for email addresses and phone numbers.
EMAIL_PATTERN = r"[\w.+-]+@[\w-]+\.[\w.]+"
PHONE_PATTERN = r"(?<!\w)\+?\d[\d\s-]{8,}\d(?!\w)"


def tokenise_names(*names):
    tokens = {
        token
        for name in filter(None, names)
        for token in [name.strip(), *re.findall(r"\S{3,}", name)]
    }
    return sorted(tokens - {""}, key=lambda token: (-len(token), token))


def reference_redact(text, customer_name, agent_tokens):
    """Redact text by brute force. Temporary control characters stop later tokens from matching the placeholders."""
    text = text or ""
    for sentinel, names in (
        ("\1", tokenise_names(customer_name)),
        ("\2", agent_tokens),
    ):
        for name in names:
            text = re.sub(rf"(?i)(?<!\w){re.escape(name)}(?!\w)", sentinel, text)
    text = re.sub(EMAIL_PATTERN, "[EMAIL]", text)
    text = re.sub(PHONE_PATTERN, "[PHONE]", text)
    return text.replace("\1", "[CUSTOMER]").replace("\2", "[AGENT]")


@pytest.mark.parametrize("source", ["sample", "awkward"])
def test_redaction_matches_brute_force_reference(spark, tables, small_tables, source):
    folder = (
        small_tables if source == "sample" else tables(**generate_edge_case_tables())
    )
    customer_names = {
        row["customer_id"]: row["name"] for row in read_table(folder, "shop_customers")
    }
    agent_tokens = tokenise_names(
        *(row["name"] for row in read_table(folder, "agent_roster"))
    )
    text_columns = ["customer_message", "agent_notes"]
    expected = {
        ticket["ticket_id"]: tuple(
            reference_redact(
                ticket[col], customer_names.get(ticket["customer_id"]), agent_tokens
            )
            for col in text_columns
        )
        for ticket in ReferenceResults(folder).rows("kept_lines")
    }
    assert (
        collect_by_key(
            publishing.redacted_ticket_text(spark, folder), "ticket_id", *text_columns
        )
        == expected
    )


def test_redaction_handles_edge_case_names(spark, tables):
    agent_names = [
        "Xu Li",
        "Li Weixin",
        "Agent Customer",
        "Émile (Snr)",
        "a.b\\Ec",
        "İpek",
        "***",
        "Ulv-Ani",
    ]
    cases = {
        "ASHA rao, ashamed": "[CUSTOMER], ashamed",
        "Other Person": "Other Person",
        "xu li; Xu  Li; Xu": "[AGENT]; Xu  Li; Xu",
        "Xu Li Weixin": "Xu [AGENT]",
        "the customer Asha and agent Xu Li": "the [AGENT] [CUSTOMER] and [AGENT] [AGENT]",
        "ÉMILE (snr) x(Snr) (Snr)": "[AGENT] x(Snr) [AGENT]",
        "a.b\\Ec axb\\Ec": "[AGENT] axb\\Ec",
        "ipek": "[AGENT]",
        "by *** and ulv-ani, not Ulv": "by [AGENT] and [AGENT], not Ulv",
        "rao@example.com or buyer7@example.com": "[CUSTOMER]@example.com or [EMAIL]",
    }
    folder = tables(
        ticket_export=[
            make_export_line(text, customer_id="C1", agent_notes=text) for text in cases
        ],
        shop_customers=[
            {"customer_id": "C1", "name": " Asha Rao "},
            {"customer_id": "C2", "name": "Other Person"},
        ],
        agent_roster=[make_assignment("A", name=name) for name in agent_names],
    )
    result = collect_by_key(
        publishing.redacted_ticket_text(spark, folder),
        "ticket_id",
        "agent_notes",
        "customer_message",
    )
    assert result == {text: (redacted, "") for text, redacted in cases.items()}


def test_detects_collisions_between_short_pseudonyms(spark, tables):
    folder = tables(
        ticket_export=[
            make_export_line(f"t{n}", customer_id="C1", agent_id=" ")
            for n in range(200)
        ]
    )
    result = collect_by_key(
        publishing.pseudonym_collisions(
            spark, folder, policy=Policy(pseudonym_digits=1)
        ),
        "prefix",
    )
    assert tuple(result["case"]) == ("case", 200, 16, 200, False)
    assert tuple(result["customer"]) == ("customer", 1, 1, 0, True)
    assert tuple(result["agent"]) == ("agent", 0, 0, 0, True)


def test_pii_audit_flags_raw_ids_in_any_string_column(spark):
    report_df = spark.sql(
        "VALUES ('see TK-1', 'TK-2'), ('tk-3', NULL), (NULL, 'TK-4') AS t(team, code)"
    )
    assert tuple(privacy.audit_pii_leaks({"r": report_df}).first()) == (
        "r",
        3,
        "",
        2,
        False,
    )


def test_public_agent_export_drops_names_and_pseudonymises_ids(spark, tables, tmp_path):
    folder = tables(
        ticket_export=[make_export_line("t", "1", agent_id="AG-1")],
        agent_roster=[make_assignment("AG-1", name="Mira")],
    )
    pseudonym = (
        publishing.public_agent_export(spark, folder, out_dir=str(tmp_path))
        .first()
        .agent_id
    )
    for name in ("agent_totals", "agent_monthly"):
        (private_row,), (public_row,) = read_csv(tmp_path / "private" / name), read_csv(
            tmp_path / "public" / name
        )
        assert (private_row["agent_id"], private_row["agent_name"]) == ("AG-1", "Mira")
        assert (
            public_row["agent_id"] == pseudonym != "AG-1"
            and "agent_name" not in public_row
        )
    assert len(list(tmp_path.glob("*/*"))) == 4


def test_headlines_require_all_four_files_with_headers(spark, tables, tmp_path):
    with pytest.raises(
        MissingInputError,
        match="quarterly_bridge, reason_summary, agent_totals, target_sensitivity",
    ):
        publishing.headlines_from_files(spark, f"{tmp_path}/public")
    published_rows = publishing.published_headlines(
        spark, tables(ticket_export=[make_export_line("t", "5")]), out_dir=str(tmp_path)
    ).collect()
    assert (
        publishing.headlines_from_files(spark, f"{tmp_path}/public").collect()
        == published_rows
    )
    spark.range(1).write.csv(
        f"{tmp_path}/public/reason_summary", mode="overwrite", header=False
    )
    with pytest.raises(
        ValueError, match="reason_summary does not start with the header"
    ):
        publishing.headlines_from_files(spark, f"{tmp_path}/public")
