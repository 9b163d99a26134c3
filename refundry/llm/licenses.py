"""Recognise licences by the digest of their canonical text, with built-in functions alone.

The canonical form follows the SPDX matching guidelines: case, white space, punctuation, list markers, copyright
notices and equivalent spellings make no difference. Any other change does, so a match is never approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from refundry.functions.sql import is_in, literal, recode
from refundry.llm.documents import KEY_EXPR, TEXT_EXPR, with_bindings
from refundry.operators.frames import with_columns_once, aggregate
from refundry.operators.joins import lookup_join_stored
from refundry.operators.membership import bloom_might_contain
from refundry.sources.scratch import materialise

# Spellings that mean the same in a licence, as they read once spaces and punctuation are gone.
_EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# A year or a second sign tells a notice from a sentence or a list item that happens to start alike. It ends with
# its line or its sentence, or where the terms begin.
_COPYRIGHT_MARKERS = ("copyright", "©", "(c)")
_TERMS_START_PATTERN = (
    "permission|licen[cs]ed|released|distributed|redistribution|everyone|this|spdx"
)
_COPYRIGHT_NOTICE_PATTERN = (
    r"(?m)(?:©|\(c\) *(?:\d{4}|copyright)|copyright:? *(?:©|\(c\)|\d{4}|[\[<{]))"
    rf".*?(?:$|(?=\b(?:{_TERMS_START_PATTERN})\b)|(?<=\p{{L}}{{3}})(?<!inc|ltd|corp)\. (?=\p{{L}}))"
    r"(?:[^\p{L}\p{N}]*+all rights reserved)?"
)
# A marker is known by the punctuation before it, not by the start of a line, so that wrapping makes no difference.
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}.:;]*+"
_LIST_MARKER_PATTERN = rf"([.:;]{_SEPARATOR_PATTERN}(?:(?:and|or)\s{_SEPARATOR_PATTERN})?)(?<=[\s(])(?:\d{{1,2}}|[a-z]|[ivx]{{2,4}})(?=[.)]\s)"
_NON_WORD_PATTERN = r"[^a-z\n\p{L}\p{N}]+"

# Runs of paragraphs are tried if they begin and end like a known text. So many characters are compared, by a hash
# with so many values, which bounds what a catalogue of any size adds to the plan.
_EDGE_CHARACTERS, _EDGE_HASHES = 10, 2**16


def scan_licenses(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Look up each document's entire text, and each entire line, paragraph and run of them, among the ``known`` texts.

    ``known`` has ``license_id`` and ``text``. The result has ``doc_id``, the SHA-256 ``digest`` of the canonical
    text, ``is_license`` (the whole document is a known text), the sorted ``license_ids`` of all matches, and the
    ``scope`` of the widest: ``document``, ``paragraph`` (one or several), ``line`` or null.

    Texts of any length count in full. Null and empty ones have the digest of the empty text and match nothing.
    A text known under several ids gets them all; known rows with a null id are skipped. Repeated rows are
    reported once, null ids included. Other columns are ignored, and no rows give no rows.
    """
    canonical = _canonicalise(
        known.filter("license_id IS NOT NULL").select("license_id", "text")
    ).filter("lines != ''")
    entries = materialise(
        with_columns_once(
            canonical, flat=r"replace(lines, '\n', '')", digest=_digest("lines")
        )
    )
    catalogue = materialise(
        aggregate(entries, ["digest"], ids="collect_set(license_id)")
    )

    def units(breadth: int, texts: str) -> str:
        return f"transform({texts}, unit -> struct({breadth} AS breadth, unit))"

    texts = _canonicalise(documents.selectExpr(KEY_EXPR, "text"))
    whole = units(2, "array(lines)")
    paragraphs = units(
        1,
        r"filter(split(lines, '\n\n+'), part -> part != lines AND contains(part, '\n'))",
    )
    single_lines = units(
        0, r"IF(form = 0, array_distinct(split(lines, '\n')), array())"
    )
    runs = units(1, _find_candidate_passages(entries.filter(r"contains(lines, '\n')")))
    parts = texts.selectExpr(
        "key", "form", f"inline(concat({whole}, {runs}, {paragraphs}, {single_lines}))"
    )
    hashed = with_columns_once(parts, digest=_digest("unit")).drop("unit")
    suspects = materialise(
        hashed.filter(
            (hashed.breadth == 2)
            | bloom_might_contain("digest", catalogue.select("digest"))
        )
    )
    found = aggregate(
        lookup_join_stored(suspects, catalogue, ["digest"], "key"),
        ["key"],
        digest="lower(hex(max(digest) FILTER (WHERE breadth = 2 AND form = 0)))",
        license_ids="sort_array(array_distinct(flatten(collect_set(ids))))",
        widest="max(breadth) FILTER (WHERE ids IS NOT NULL)",
    )
    scope = "CASE widest WHEN 2 THEN 'document' WHEN 1 THEN 'paragraph' WHEN 0 THEN 'line' END AS scope"
    return found.selectExpr(
        "key.doc_id", "digest", "widest <=> 2 AS is_license", "license_ids", scope
    )


def _canonicalise(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``lines``: its letters and digits in lower case, still broken into lines.

    ``form`` 0 lacks the copyright notices. A text that has any also comes in form 1, with them: some licences
    have notices of their own, and after rewrapping nothing tells where those end.
    """
    lowered = rf"replace(replace(replace(lower({TEXT_EXPR}), '\r\n', '\n'), '\r', '\n'), '&', 'and')"
    may_have_notice = " OR ".join(
        f"contains(lowered, {literal(sign)})" for sign in _COPYRIGHT_MARKERS
    )
    both = rf"array_distinct(array(regexp_replace(lowered, {literal(_COPYRIGHT_NOTICE_PATTERN)}, '\n'), lowered))"
    forms = with_bindings(
        f"IF({may_have_notice}, {both}, array(lowered))", lowered=lowered
    )
    formed = texts.selectExpr(
        "* EXCEPT (text)", f"posexplode_outer({forms}) AS (form, text)"
    )
    unmarked = (
        f"regexp_replace(concat('. ', text), {literal(_LIST_MARKER_PATTERN)}, '$1')"
    )
    lines = f"regexp_replace({unmarked}, {literal(_NON_WORD_PATTERN)}, '')"
    return with_columns_once(formed, lines=rf"btrim({lines}, '\n')").drop("text")


def _find_candidate_passages(known: DataFrame) -> str:
    """The runs of paragraphs in ``lines`` that begin and end like known texts, and are at most twice as long."""

    def opening(text: str) -> str:
        return f"pmod(hash(left({text}, {_EDGE_CHARACTERS})), {_EDGE_HASHES})"

    def closing(text: str) -> str:
        return opening(
            f"right({_normalise_spelling(f'right({text}, {3 * _EDGE_CHARACTERS})')}, {_EDGE_CHARACTERS})"
        )

    def paragraphs_where(condition: str) -> str:
        chosen = f"filter(sequence(0, size(parts) - 1), nth -> {condition})"
        before = "aggregate(slice(parts, 1, nth), 0, (so_far, part) -> so_far + octet_length(part))"
        return f"transform({chosen}, nth -> named_struct('nth', nth, 'at', {before}))"

    reaches = dict(
        aggregate(
            known, [opening("flat")], reach="2 * max(octet_length(flat))"
        ).collect()
    )
    closings = [
        edge for (edge,) in known.selectExpr(closing("flat")).distinct().collect()
    ]
    reach = recode(opening("parts[first.nth]"), reaches, 0)
    ends = "filter(lasts, last -> last.nth > first.nth AND last.at - first.at < reach)"
    run = "array_join(slice(parts, first.nth + 1, last.nth - first.nth + 1), '')"
    return with_bindings(
        f"flatten(transform(firsts, first -> {with_bindings(f'transform({ends}, last -> {run})', reach=reach)}))",
        parts=r"transform(split(lines, '\n\n+'), part -> replace(part, '\n', ''))",
        firsts=paragraphs_where(is_in(opening("parts[nth]"), reaches)),
        lasts=paragraphs_where(
            f"size(firsts) > 0 AND {is_in(closing('parts[nth]'), closings)}"
        ),
    )


def _normalise_spelling(text: str) -> str:
    for variant, standard in _EQUIVALENT_SPELLINGS.items():
        text = f"replace({text}, '{variant}', '{standard}')"
    return text


def _digest(lines: str) -> str:
    flat = rf"replace({lines}, '\n', '')"
    return f"unhex(sha2({_normalise_spelling(flat)}, 256))"
