"""Case-insensitive regex matching with a cheap substring prefilter.

The JVM regex engine tries every alternative of a pattern at every position in the text. Most texts contain
none of the literals a pattern requires, and ``contains`` rules them out several times faster.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from refundry.functions.sql import literal

# One element of a rule pattern (a character class or a single character), followed by its quantifiers.
_REGEX_ELEMENT = re.compile(r"(\[[^\]]+\]|.)((?:[?*+]|\{[^}]*\})*)", re.DOTALL)
# Patterns with escapes, special groups or brackets inside a character class are not prefiltered.
_UNSUPPORTED_SYNTAX = re.compile(r"\\|\(\?|\[\^?\]|\[[^\]]*\[")


def matches(lower_case_text: str, pattern: str) -> str:
    """Build a predicate that is true when the regex matches anywhere in the text, ignoring case."""
    flags = "(?i)" if pattern.isascii() else "(?iu)"
    regex_match = f"{lower_case_text} RLIKE {literal(flags + pattern)}"
    prefilter = " OR ".join(
        f"contains({lower_case_text}, {literal(word)})"
        for word in sorted(extract_required_literals(pattern))
    )
    return f"(({prefilter}) AND {regex_match})" if prefilter else regex_match


def extract_required_literals(pattern: str) -> set[str]:
    """Return lower-case literals such that every match contains at least one, or an empty set if undetermined."""
    if not pattern.isascii() or _UNSUPPORTED_SYNTAX.search(pattern):
        return set()
    literals, _ = _extract_group_literals(
        iter(_REGEX_ELEMENT.findall(pattern.lower() + ")"))
    )
    return {
        word
        for word in literals
        if not any(other in word for other in literals - {word})
    }


def _extract_group_literals(
    elements: Iterator[tuple[str, str]],
) -> tuple[set[str], str]:
    """Parse up to the closing parenthesis and return the group's required literals and its quantifier."""
    alternatives: list[set[str]] = []
    candidates: list[set[str]] = []
    current_literal = ""
    for element, quantifier in elements:
        if len(element) == 1 and element not in "()|.^$" and not quantifier:
            current_literal += element
            continue
        candidates.append({current_literal} if current_literal else set())
        current_literal = ""
        if element == "(":
            group_literals, group_quantifier = _extract_group_literals(elements)
            candidates.append(set() if group_quantifier else group_literals)
        elif element in ("|", ")"):
            alternatives.append(max(candidates, key=_score_selectivity))
            candidates = []
        if element == ")":
            return (
                set().union(*alternatives) if all(alternatives) else set()
            ), quantifier
    return set(), ""


def _score_selectivity(words: set[str]) -> tuple[int, int, int]:
    """Score a set of literals. Five characters is selective enough; beyond that, smaller sets are faster to check."""
    min_length = min(map(len, words), default=0)
    return min(min_length, 5), -len(words), min_length
