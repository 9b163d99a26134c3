"""SQL expression builders for cleaning and parsing free text."""

from refundry.functions.sql import literal

# Contents of regex character classes: Unicode whitespace, and Unicode letters, digits and the underscore.
SPACE = r"\p{IsWhite_Space}"
WORD = r"\p{L}\p{N}_"

# Boilerplate that agents enter when they have nothing to record, and the standard operating procedure (SOP) tag.
BOILERPLATE_REPLIES = ("cx ok", "done", "see prev", "ok", "noted", "closed", "resolved")
_PROCEDURE_TAG_PATTERN = r"\(sop [\p{Nd}.]+\)"

_NON_WORD_PATTERN = f"[^{WORD}]*"
_BOILERPLATE_PATTERN = rf"\A(?:{_NON_WORD_PATTERN}(?:{'|'.join(BOILERPLATE_REPLIES)}|{_PROCEDURE_TAG_PATTERN})(?:{_NON_WORD_PATTERN}{_PROCEDURE_TAG_PATTERN})?)?{_NON_WORD_PATTERN}+\z"
_IRREGULAR_SPACE_PATTERN = f"{SPACE}(?:{SPACE}+|(?<! ))"
_TRIM_PATTERN = rf"\A{SPACE}+|(?<!{SPACE}){SPACE}++\z"
_QUOTED_AMOUNT_PATTERN = rf"(?:\(|[rR][sS]\.?{SPACE}*)([0-9]{{2,6}})"


def normalise(text: str) -> str:
    """Lowercase and trim the text and collapse whitespace. Null becomes an empty string."""
    return f"lower(trim(regexp_replace(coalesce({text}, ''), {literal(_IRREGULAR_SPACE_PATTERN)}, ' ')))"


def strip(text: str) -> str:
    """Remove all leading and trailing whitespace; Spark's ``trim`` removes plain spaces only."""
    return f"regexp_replace({text}, {literal(_TRIM_PATTERN)}, '')"


def is_not_blank(text: str) -> str:
    """Check whether the text contains a non-whitespace character."""
    return f"{text} RLIKE {literal(f'[^{SPACE}]')}"


def split_words(text: str) -> str:
    """Split the text into whitespace-delimited tokens."""
    return f"regexp_extract_all({text}, {literal(f'[^{SPACE}]+')}, 0)"


def normalise_label(text: str) -> str:
    """Strip and lowercase a manually entered label for comparison. Null becomes an empty string."""
    return f"lower(coalesce({strip(text)}, ''))"


def is_boilerplate(normalised_note: str) -> str:
    """Check whether a note contains only punctuation, SOP tags and at most one boilerplate reply."""
    return f"{normalised_note} RLIKE {literal(_BOILERPLATE_PATTERN)}"


def quoted_amounts(note: str) -> str:
    """Extract the integer rupee amounts that follow ``Rs`` or an opening parenthesis, in order of appearance."""
    return f"CAST(regexp_extract_all({note}, {literal(_QUOTED_AMOUNT_PATTERN)}, 1) AS ARRAY<INT>)"
