"""Tests for row-level expressions. The malformed values and contact details are synthetic."""

import hashlib
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from refundry.functions import cues, masking, parsing, stats, text
from refundry.functions.sql import is_in, literal, safe_divide
from refundry.operators.frames import from_rows
from refundry.sources.schemas import build_schema


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression over string column ``x`` maps each key of ``cases`` to its value."""

    def assert_expression(expression, cases):
        result_df = (
            from_rows(spark, [[value] for value in cases], build_schema("x"))
            .repartition(1)
            .selectExpr("x", expression)
        )
        assert dict(map(tuple, result_df.collect())) == cases

    return assert_expression


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "\\u0041",
        "50% _x_",
        "a\r\nb",
        "",
        None,
        True,
        -7,
        1e-9,
        Decimal("1.50"),
    ]
    + [date(2025, 3, 9), datetime(2025, 3, 9, 2, 30)],
)
def test_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_is_in_never_returns_null(check):
    check(is_in("x", ["a"]), {"a": True, "b": False, None: False})
    check(is_in("x", []), {"a": False, None: False})


@pytest.mark.parametrize("ansi", ["true", "false"])
class TestParsing:
    @pytest.fixture(autouse=True)
    def mode(self, configured, ansi):
        with configured({"spark.sql.ansi.enabled": ansi}):
            yield

    def test_parses_timestamps(self, check):
        invalid = [
            "2025-02-30 10:00",
            "2025-01-01 24:00",
            "2025-01-01 10:60",
            "0000-01-01 00:00",
            "25-01-01 10:00",
        ]
        invalid += [
            "2025-01-01 10:00:00",
            "2025-01-01T10:00",
            " 2025-01-01 10:00",
            "2025-01-01 10:00\n",
            "2025-01-01",
            "",
            None,
        ]
        valid = {
            "2025-3-7 9:5": datetime(2025, 3, 7, 9, 5),
            "2024-02-29 23:59": datetime(2024, 2, 29, 23, 59),
            "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
        }
        check(parsing.parse_time("x"), valid | dict.fromkeys(invalid))

    def test_parses_amounts(self, check):
        valid = {
            " 12 ": "12",
            "+1.005": "1.01",
            "-1.005": "-1.01",
            ".5": "0.5",
            "5.": "5",
            "7867E+02": "786700",
        }
        valid |= {
            "0e99": "0",
            "1e-99999999": "0",
            "0.005": "0.01",
            "9999999999999999.99": "9999999999999999.99",
        }
        invalid = [
            "1,290",
            "₹490",
            "NaN",
            "Infinity",
            "0x10",
            "1d",
            "1e",
            ".",
            "",
            "१२",
            "1 2",
            "1e16",
            "1e99999999999",
            None,
        ]
        check(
            parsing.parse_amount("x"),
            {k: Decimal(v) for k, v in valid.items()} | dict.fromkeys(invalid),
        )

    def test_parses_integers(self, check):
        valid = {
            "4": 4,
            "4.0": 4,
            " 12 ": 12,
            "-3": -3,
            "1e2": 100,
            "0.0e-99999999": 0,
            "2147483647": 2147483647,
        }
        invalid = [
            "3.5",
            "4.001",
            "two",
            "5/5",
            "x",
            "",
            "2147483648",
            "1e-99999999",
            "1e400",
            None,
        ]
        check(parsing.parse_whole("x"), valid | dict.fromkeys(invalid))

    def test_month_and_quarter_labels(self, check):
        timestamp_expr = parsing.parse_time("x")
        check(
            parsing.month_label(timestamp_expr),
            {"2025-12-31 23:59": "2025-12", "0999-1-1 0:0": "0999-01", "x": "unknown"},
        )
        check(
            parsing.quarter_label(timestamp_expr),
            {"2025-04-01 00:00": "2025Q2", "0999-1-1 0:0": "0999Q1", None: "unknown"},
        )

    def test_division_by_zero_is_null(self, check):
        check(safe_divide("1", "x"), {"4": 0.25, "0": None, None: None})


def test_normalises_text_and_labels(check):
    check(
        text.normalise("x"),
        {"\t A\N{NO-BREAK SPACE}\r\n  É b\N{EM SPACE}": "a é b", " ": "", None: ""},
    )
    check(text.normalise_label("x"), {"\n Not  Sure\t": "not  sure", None: ""})


def test_detects_boilerplate_notes(check):
    boilerplate = [
        None,
        "...",
        "-",
        "Done. (SOP 7.1)",
        "(sop 1) (sop 2.2)",
        "CX  OK!",
        "." * 50_000,
    ]
    informative = [
        "ok done",
        "done é",
        "(sop 1) ok",
        "ok (sop 1) (sop 2)",
        "_",
        "7",
        "." * 50_000 + "x",
    ]
    check(
        text.is_boilerplate(text.normalise("x")),
        dict.fromkeys(boilerplate, True) | dict.fromkeys(informative, False),
    )


def test_extracts_quoted_amounts(check):
    cases = {
        "RS.\N{NO-BREAK SPACE}120 (45) rs45": [120, 45, 45],
        "hours 22": [22],
        "rs 1,290 (7)": [],
        "rs12345678": [123456],
    }
    check(text.quoted_amounts("x"), cases)


def test_wilson_interval(spark):
    def compute_interval(successes, trials):
        return tuple(
            spark.range(1)
            .selectExpr(*stats.wilson_interval(successes, trials).values())
            .first()
        )

    assert compute_interval("37", "40") == pytest.approx((0.80135, 0.97416), abs=1e-5)
    assert compute_interval("0", "7")[0] == 0 and compute_interval("7", "7")[1] == 1
    assert compute_interval("0", "0") == (None, None)
    assert compute_interval("50000000000", "100000000000") == pytest.approx(
        (0.5, 0.5), abs=1e-5
    )


def test_pseudonymises_ids(check):
    def compute_digest(message, digits=10):
        return hashlib.sha256(message.encode()).hexdigest()[:digits].upper()

    check(
        masking.pseudonymise_id("x", "agent"),
        {
            " É1": f"agent-{compute_digest('agent| É1')}",
            "": "",
            " \t": " \t",
            None: None,
        },
    )
    # The secret is a dummy value for this test.
    check(
        masking.pseudonymise_id("x", "case", 16, "pepper"),
        {"7": f"case-{compute_digest('pepper|case|7', 16)}"},
    )


def test_masks_emails_and_phone_numbers(check):
    long_word = "a" * 200_000 + "@"
    check(
        masking.mask_emails("x"),
        {
            "to é.a+b@ex-ample.co.in, now": "to [EMAIL], now",
            "a@b": "a@b",
            long_word: long_word,
        },
    )
    check(masking.mask_emails("x"), {"a@b.c-d@e.f": "[EMAIL][EMAIL]"})
    phones = {"call +91 00000-00000.": "call [PHONE].", "on 2025-06-21": "on [PHONE]"}
    check(
        masking.mask_phones("x"),
        phones
        | {value: value for value in ("123456789", "x1234567890", "1234567890x")},
    )


@pytest.mark.parametrize(
    ("pattern", "words"),
    [
        ("Cancel|good ?will", {"cancel", "good"}),
        ("(charged|billed|paid) (twice|two times)", {"twice", "two times"}),
        ("(^|[^a-z|(])(dent|dented)([^a-z]|$)", {"dent"}),
        ("colou?r", {"colo"}),
        ("cancel|[0-9]+", set()),
        ("(maybe)?", set()),
        (r"\bword", set()),
        ("(?!not)this", set()),
    ],
)
def test_extracts_required_literals(pattern, words):
    assert cues.extract_required_literals(pattern) == words


_patterns = st.recursive(
    st.sampled_from(["a", "B", "ab", " ", ".", "[a|]", "[^b)]", "(^|a)", "(b|$)"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("{}|{}".format, inner, inner),
        st.builds("({}){}".format, inner, st.sampled_from(["", "?", "+", "{0,2}"])),
        st.builds(
            "{}a{}".format, inner, st.sampled_from(["?", "+", "*", "{2,3}", "+?"])
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=1000, deadline=None, database=None)
@given(_patterns, st.text("ab |", max_size=7))
def test_substring_prefilter_has_no_false_negatives(pattern, sample):
    required_literals = cues.extract_required_literals(pattern)
    if required_literals and re.search(pattern, sample, re.IGNORECASE):
        assert any(substring in sample for substring in required_literals)
