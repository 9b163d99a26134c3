"""Rebuild conversations from messages that quote one another, with built-in functions alone.

A message's lines are sorted into levels by their leading ``>`` signs; level 0 is what its author wrote. Passages
of every level are normalised and hashed. Quoted hashes are joined to the messages that wrote them, and the best
match at the shallowest level is the message replied to. Passages come in three kinds, from weakest to strongest:
a sentence, which survives trimming; a whole level; and a level with the one beneath it, which tells apart stock
replies such as "Thanks!".
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from refundry.functions.sql import literal
from refundry.llm.documents import TEXT_EXPR, bloom_filter_join
from refundry.llm.groups import with_exclusive_prefix_sum
from refundry.operators.frames import (
    with_columns,
    with_columns_once,
    union_by_name,
    aggregate,
)
from refundry.operators.joins import lookup_join, lookup_join_stored
from refundry.operators.membership import bloom_might_contain
from refundry.sources.scratch import Store, materialise, workspace

_QUOTE_PREFIX_PATTERN = literal(r"^[ \t>]*> ?")
_ATTRIBUTION_PATTERN = literal(
    r"(?i)\b(wrote|writes|said|schrieb|escribió|a écrit) ?:\s*$"
)
_SENTENCE_END_PATTERN = literal(r"(?<=[.!?])\s+|\n[ \t]*\n")
_NON_WORD_PATTERN = literal(r"[^\p{L}\p{N}\p{M}]+")
_ALPHANUMERIC_PATTERN = literal(r"[\p{L}\p{N}]")
_WHITESPACE_PATTERN = literal(r"\s+")

# Identifies a message and orders all messages in time, with unknown times last.
_MESSAGE_KEY_EXPR = """struct(
    sent_at IS NULL AS undated, sent_at, message_id, xxhash64(scope, role, text IS NULL, text) AS content)"""


def thread_messages(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """Per message: its ``conversation``, ``turn``, ``depth``, ``message_id``, ``parent_id``, ``role`` and own ``text``.

    ``messages`` has ``message_id``, ``sent_at`` (any ordered type), ``role`` and ``text``. If ``scope`` names a
    column, such as a subject, only messages that agree in it are linked. A conversation is named by its first
    message's ``message_id`` and a hash. Turns count from 0 by depth and then by time, so each reply follows its
    parent. Quotes and the lines that introduce them are removed, except between two code fences. Unless earlier
    messages account for them, the quoted lines come back as ``unmatched_quotes``, so no text vanishes.

    Only an earlier message can be a parent; ids break ties in time, and null times come last. Of messages with the
    same wording the latest is taken. If another reply claims that one too, the link is ``ambiguous`` and is not
    made. A sentence that differing messages share links nothing. If the parent is missing, a deeper quote links
    to the nearest ancestor. Texts of any length count in full; null and empty ones are conversations of one empty
    turn. Repeated rows count once, while rows that only share an id, null included, stay apart. Other columns are
    ignored, and no rows give no rows.
    """
    rows = messages.selectExpr(
        "sent_at", "message_id", "role", "text", f"xxhash64({scope or 0}) AS scope"
    )
    rows = rows.selectExpr(
        f"{_MESSAGE_KEY_EXPR} AS message", "scope", "role", f"{TEXT_EXPR} AS text"
    )
    parsed = materialise(_parse_messages(rows))
    with workspace() as store:
        links = materialise(_resolve_parents(parsed, store))
        parents = links.filter("parent IS NOT NULL").select("message", "parent")
        places = links.join(_resolve_thread_roots(parents, store), "message", "left")
        placed = parsed.select("message").distinct().join(places, "message", "left")
        rooted = ["coalesce(ancestor, message) AS root", "coalesce(depth, 0) AS depth"]
        nodes = store(
            placed.selectExpr(
                "message", "parent.message_id AS parent_id", "ambiguous", *rooted
            )
        )
        turns = with_exclusive_prefix_sum(
            nodes, "1", group="root", order=["depth", "message"]
        )
    bodies = parsed.select("message", "role", "text").dropDuplicates(["message"])
    return _with_unmatched_quotes(
        links.filter("NOT explained"), turns.join(bodies, "message"), rows
    ).selectExpr(
        "struct(root.message_id AS id, xxhash64(root) AS hash) AS conversation",
        "sum_before AS turn",
        "depth",
        "message.message_id",
        "parent_id",
        "role",
        "text",
        "coalesce(ambiguous, false) AS ambiguous",
        "unmatched_quotes",
    )


def to_chat_format(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """The result of ``thread_messages`` as ``conversation_id``, ``part`` and an ordered array of ``messages``.

    A conversation continues in further parts instead of growing into one unbounded row. No turn is lost.
    """
    entry = "struct(turn, message_id, parent_id, role, text AS content, ambiguous, unmatched_quotes)"
    parts = aggregate(
        turns,
        ["conversation", f"turn DIV {turns_per_part} AS part"],
        messages=f"sort_array(collect_list({entry}))",
    )
    return parts.selectExpr("conversation.id AS conversation_id", "part", "messages")


def _with_lines(rows: DataFrame) -> DataFrame:
    """Add ``lines``, each with its ``level`` and its ``text`` without quote marks."""
    marks = f"IF(fence % 2 = 1 AND fence < size(fenced) - 1, '', regexp_extract(line, {_QUOTE_PREFIX_PATTERN}, 0))"
    line = f"struct(regexp_count({marks}, '>') AS level, substr(line, length({marks}) + 1) AS text)"
    fenced = with_columns_once(
        rows,
        fenced=r"split(concat('\n', regexp_replace(text, '\r\n?', '\n')), '\n(?=```)')",
    )
    lines = rf"flatten(transform(fenced, (part, fence) -> transform(split(part, '\n'), line -> {line})))"
    return with_columns_once(fenced, lines=lines)


def _with_unmatched_quotes(
    chosen: DataFrame, turns: DataFrame, rows: DataFrame
) -> DataFrame:
    """Add the quoted lines of a few chosen messages as ``unmatched_quotes``. Other quotes are never carried along."""
    if chosen.isEmpty():
        return with_columns(turns, unmatched_quotes="string(NULL)")
    quoted = "transform(filter(lines, line -> line.level > 0), line -> concat(repeat('> ', line.level), line.text))"
    lines = _with_lines(bloom_filter_join(rows, chosen, "message", "left_semi"))
    quotes = lines.selectExpr(
        "message", rf"array_join({quoted}, '\n') AS unmatched_quotes"
    )
    return turns.join(quotes.distinct(), "message", "left")


def _parse_messages(rows: DataFrame) -> DataFrame:
    """Each message's own ``text`` and the hashed ``passages`` of all its levels."""
    next_level = "IF(trim(get(lines, nth + 1).text) = '', get(lines, nth + 2), get(lines, nth + 1)).level"
    introduces_quote = (
        f"{next_level} > line.level AND line.text RLIKE {_ATTRIBUTION_PATTERN}"
    )
    # Other levels leave a blank line behind, so that the answers between them stay separate paragraphs.
    kept = "filter(spoken, (line, nth) -> line.level = level OR get(spoken, nth - 1).level = level)"
    level_text = rf"btrim(array_join(transform({kept}, line -> IF(line.level = level, line.text, '')), '\n'), '\n')"
    wordings = f"transform(split(lower(said), {_SENTENCE_END_PATTERN}), part -> regexp_replace(part, {_NON_WORD_PATTERN}, ''))"

    def passages(kind: int, texts: str) -> str:
        return f"transform({texts}, said -> struct(level, {kind} AS kind, xxhash64(scope, {kind}, said) AS hash))"

    beneath = "IF(get(levels, nth + 1) = level + 1, array(concat(wholes[nth], '>', wholes[nth + 1])), array())"
    sentences = f"array_distinct(filter(sentences[nth], part -> part RLIKE {_ALPHANUMERIC_PATTERN}))"
    all_kinds = f"concat({passages(0, sentences)}, {passages(1, 'array(wholes[nth])')}, {passages(2, beneath)})"
    # A passage without letters or digits, such as an emoji, is taken as it stands.
    whole = f"IF(texts[nth] RLIKE {_ALPHANUMERIC_PATTERN}, array_join(parts, ''), regexp_replace(texts[nth], {_WHITESPACE_PATTERN}, ''))"
    steps = {
        "spoken": f"filter(lines, (line, nth) -> ({introduces_quote}) IS NOT TRUE)",
        "levels": "sort_array(array_union(array(0), spoken.level))",
        "texts": f"transform(levels, level -> {level_text})",
        "sentences": f"transform(texts, said -> {wordings})",
        "wholes": f"transform(sentences, (parts, nth) -> {whole})",
        "passages": f"flatten(transform(levels, (level, nth) -> IF(wholes[nth] = '', array(), {all_kinds})))",
    }
    rows = _with_lines(rows)
    for column, expression in steps.items():
        rows = with_columns_once(rows, **{column: expression})
    return rows.selectExpr(
        "message",
        "role",
        "texts[0] AS text",
        "xxhash64(wholes[0]) AS wording",
        "passages",
    )


def _resolve_parents(parsed: DataFrame, store: Store) -> DataFrame:
    """Per quoting ``message``: its ``parent`` if any, whether that is ``ambiguous``, and if all is ``explained``.

    No match beats that of a reply's whole nearest level. So sentences and deeper levels, which are most of all
    passages, are shuffled only for the replies that have no such match.
    """
    nearest = "array_min(filter(passages.level, level -> level > 0)) AS nearest"
    passages = parsed.selectExpr("*", nearest).selectExpr(
        "message", "wording", "nearest", "inline(passages)"
    )
    written = passages.filter("level = 0")
    quoted = passages.filter("level > 0").drop("wording")
    matched = store(
        _find_best_matches(
            quoted.filter("kind > 0 AND level = nearest"),
            written.filter("kind > 0"),
            store,
        )
    )
    unmatched = matched.filter("parent IS NULL").select("message")
    if not unmatched.isEmpty():
        sought = store(bloom_filter_join(quoted, unmatched, "message", "left_semi"))
        candidates = written.filter(bloom_might_contain("hash", sought.select("hash")))
        matched = matched.filter("parent IS NOT NULL").unionByName(
            store(_find_best_matches(sought, candidates, store))
        )
    claims = aggregate(
        matched, ["parent"], claims="count(*)", doubted="bool_or(has_rivals)"
    )
    judged = lookup_join(
        matched,
        claims.filter("claims > 1 AND doubted"),
        ["parent"],
        scatter_by="message",
    )
    ambiguous = "(has_rivals AND doubted) IS TRUE"
    verdict = (f"IF({ambiguous}, NULL, parent) AS parent", f"{ambiguous} AS ambiguous")
    return judged.selectExpr("message", *verdict, "explained")


def _find_best_matches(
    quoted: DataFrame, written: DataFrame, store: Store
) -> DataFrame:
    """For each quoting ``message``, the earlier one that best explains its passages, or null.

    That ``parent`` ``has_rivals`` if other earlier messages wrote all the same passages.
    """
    writers = {"parent": "min(message)", "repeated": "min(message) < max(message)"}
    origins = aggregate(
        written, ["hash"], **writers, is_telling="min(wording) = max(wording)"
    )
    origins = store(origins.filter("is_telling"))
    matches = with_columns(
        lookup_join_stored(quoted, origins, ["hash"], "message"), has_rivals="false"
    )
    if not (repeated := origins.filter("repeated").select("hash")).isEmpty():
        matches = union_by_name(
            matches.filter("repeated IS NOT TRUE"),
            _find_latest_source_messages(quoted, written, repeated, store),
        )
    earlier = "IF(parent < message, parent, NULL) AS parent"
    counts = {"kind": "max(kind)", "n": "count(*)", "sentences": "count_if(kind = 0)"}
    votes = aggregate(
        matches,
        ["message", earlier, "level"],
        **counts,
        has_rivals="bool_and(has_rivals)",
    )
    best = "max(struct(-level, kind, n, parent, has_rivals)) FILTER (WHERE parent IS NOT NULL)"
    explained = "count(parent) > 0 AND count_if(parent IS NULL AND sentences > 0) = 0"
    chosen = aggregate(votes, ["message"], best=best, explained=explained)
    return chosen.select("message", "best.parent", "best.has_rivals", "explained")


def _find_latest_source_messages(
    quoted: DataFrame, written: DataFrame, hashes: DataFrame, store: Store
) -> DataFrame:
    """The quotes of some much-written passages, each with the last message before it to write that passage."""
    writings = with_columns(written.select("hash", "message"), writes="1")
    events = bloom_filter_join(
        union_by_name(with_columns(quoted, writes="0"), writings),
        hashes,
        "hash",
        "left_semi",
    )
    counted = store(
        with_exclusive_prefix_sum(
            store(events.distinct()),
            "writes",
            group="hash",
            order=["message", "writes"],
        )
    )
    writers = counted.filter("writes = 1").selectExpr(
        "hash", "sum_before + 1 AS sum_before", "message AS parent"
    )
    found = lookup_join_stored(
        counted.filter("writes = 0"), writers, ["hash", "sum_before"], "message"
    )
    return with_columns(found, has_rivals="sum_before > 1")


def _resolve_thread_roots(parents: DataFrame, store: Store) -> DataFrame:
    """Each reply's first ``ancestor`` and ``depth``. Every pass doubles the distance that a pointer spans."""
    paths = parents.selectExpr(
        "message", "parent AS ancestor", "1L AS depth", "false AS at_root"
    )
    while not paths.filter("NOT at_root").isEmpty():
        onward = paths.selectExpr(
            "message AS ancestor", "struct(ancestor, depth, at_root) AS onward"
        )
        jumped = lookup_join(
            paths.filter("NOT at_root"),
            onward,
            ["ancestor"],
            scatter_by="message",
            keys_like=paths,
        )
        further = jumped.selectExpr(
            "message",
            "coalesce(onward.ancestor, ancestor) AS ancestor",
            "depth + coalesce(onward.depth, 0) AS depth",
            "coalesce(onward.at_root, true) AS at_root",
        )
        paths = store(paths.filter("at_root").unionByName(further))
    return paths.drop("at_root")
