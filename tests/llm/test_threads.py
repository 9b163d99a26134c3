"""Tests for reconstructing conversation threads from quoted text. All messages are synthetic."""

import textwrap
from collections import Counter

import pytest

from refundry.llm.threads import to_chat_format, thread_messages
from tests.llm.corpus import generate_words, table, sort_rows
from tests.rows import collect_by_key

MESSAGE_SCHEMA = "message_id STRING, sent_at BIGINT, role STRING, text STRING"


def make_messages_df(spark, texts):
    return table(
        spark,
        [
            (message_id, sent_at, "user", text)
            for sent_at, (message_id, text) in enumerate(texts.items())
        ],
        MESSAGE_SCHEMA,
    )


def quote_message(text):
    return "On Monday, someone wrote:\n" + textwrap.indent(
        text, "> ", lambda line: True
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_reconstructs_random_reply_trees(spark, rng):
    bodies, rows, expected = [], [], {}
    for message_id in range(300):
        bodies.append(" ".join(generate_words(rng, 12)) + ".")
        parent = (
            rng.choice([None, 0, rng.randrange(message_id)])
            if message_id > 40
            else (message_id - 1 if message_id else None)
        )
        root, depth = (
            (message_id, 0)
            if parent is None
            else (expected[parent][0], expected[parent][2] + 1)
        )
        expected[message_id] = root, parent, depth
        history = (
            ""
            if parent is None
            else quote_message(textwrap.fill(bodies[parent].upper(), 30))
        )
        if depth > 1:
            history += "\n" + textwrap.indent(
                quote_message(bodies[expected[parent][1]]), ">"
            )
        rows.append(
            (message_id, message_id, "user", f"{bodies[message_id]}\n\n{history}")
        )
    rng.shuffle(rows)
    turns = thread_messages(
        table(
            spark,
            rows,
            MESSAGE_SCHEMA.replace("message_id STRING", "message_id BIGINT"),
        )
    )
    actual = collect_by_key(
        turns.selectExpr("*", "conversation.id"),
        "message_id",
        "id",
        "parent_id",
        "depth",
        "text",
    )
    assert actual == {
        message_id: (*tree_position, bodies[message_id])
        for message_id, tree_position in expected.items()
    }

    parts = [
        row.messages
        for row in sorted(
            to_chat_format(turns, turns_per_part=16)
            .filter("conversation_id = 0")
            .collect()
        )
    ]
    expected_order = sorted(
        (depth, message_id)
        for message_id, (root, _, depth) in expected.items()
        if root == 0
    )
    assert [(turn.turn, turn.message_id) for part in parts for turn in part] == [
        (turn, message_id) for turn, (_, message_id) in enumerate(expected_order)
    ]
    assert {len(part) for part in parts[:-1]} == {16}


def test_handles_partial_inline_boilerplate_and_misleading_quotes(spark):
    signature = "Sent from my pocket telephone."
    texts = {
        "too early": "> Shall we meet at the harbour on Friday?\nHow did I know?",
        "plan": f"Shall we meet at the harbour on Friday? I could bring the large tent.\n\n{signature}",
        "other": f"Does anybody have a ladder to lend me?\n\n{signature}",
        "inline": "> Shall we meet at the\r\n> harbour on Friday?\r\nYes.\r\n> I could bring the large tent.\r\nDo.",
        "thanks 1": "Thanks!\n" + quote_message("I could bring the large tent."),
        "thanks 2": "Thanks!\n"
        + quote_message("Does anybody have a ladder to lend me?"),
        "welcome": "Any time.\n"
        + quote_message(
            "Thanks!\n" + quote_message("Does anybody have a ladder to lend me?")
        ),
        "orphan": "Me too.\n> This message never reached the archive.\n> > Does anybody have a ladder to lend me?",
        "signature only": f"> {signature}\nWhich model?",
        "code": "Try:\n```\n>>> I could bring the large tent.\n```\nAs the manual said:",
    }
    assert collect_by_key(
        thread_messages(make_messages_df(spark, texts)),
        "message_id",
        "parent_id",
        "text",
    ) == {
        "too early": (None, "How did I know?"),
        "plan": (None, texts["plan"]),
        "other": (None, texts["other"]),
        "inline": ("plan", "Yes.\n\nDo."),
        "thanks 1": ("plan", "Thanks!"),
        "thanks 2": ("other", "Thanks!"),
        "welcome": ("thanks 2", "Any time."),
        "orphan": ("other", "Me too."),
        "signature only": (None, "Which model?"),
        "code": (None, texts["code"]),
    }


def test_prefers_partial_direct_quote_over_full_nested_quote(spark):
    question = "Does anybody have a ladder to lend me?"
    offer = "There is one behind my garden shed."
    texts = {
        "question": question,
        "offer": f"{offer} Come by whenever it suits you.\n{quote_message(question)}",
        "trimmed": "I found it.\n"
        + quote_message(f"{offer}\n{quote_message(question)}"),
        "unknown": "Who said that?\n"
        + quote_message("Nobody in this archive wrote these words."),
    }
    parents = collect_by_key(
        thread_messages(make_messages_df(spark, texts)), "message_id", "parent_id"
    )
    assert parents == {
        "question": None,
        "offer": "question",
        "trimmed": "offer",
        "unknown": None,
    }


def test_handles_edge_case_rows(spark):
    long_text = "A line of filler.\n" * 20_000 + "And this is how the long one ends."
    rows = [
        ("null", 1, None, None),
        ("empty", 1, "user", ""),
        *[("b", 2, "user", "hello")] * 2,
        ("a", 2, "user", "Hello!"),
        ("c", 2, "bot", "> hello"),
        (None, None, "bot", "> hello\nhi"),
        ("long", 3, "user", long_text),
        ("long", 4, "bot", "> And this is how the long one ends.\nPhew"),
    ]
    turns = thread_messages(table(spark, rows, MESSAGE_SCHEMA))
    assert sort_rows(
        turns.select("conversation.id", "turn", "message_id", "role", "text").collect()
    ) == sort_rows(
        [
            ("null", 0, "null", None, ""),
            ("empty", 0, "empty", "user", ""),
            ("b", 0, "b", "user", "hello"),
            ("a", 0, "a", "user", "Hello!"),
            ("c", 0, "c", "bot", ""),
            (None, 0, None, "bot", "hi"),
            ("long", 0, "long", "user", long_text),
            ("long", 1, "long", "bot", "Phew"),
        ]
    )
    assert {row.message_id for row in turns.filter("ambiguous").collect()} == {
        "c",
        None,
    }


def test_parent_links_for_duplicate_texts_match_brute_force_search(spark, rng):
    bodies = generate_words(rng, 300, 120)
    quotes = generate_words(rng, 300, 140)
    parent_candidates = [
        [
            earlier_id
            for earlier_id in range(message_id)
            if bodies[earlier_id] == quotes[message_id]
        ]
        for message_id in range(300)
    ]
    reply_counts = Counter(
        candidates[-1] for candidates in parent_candidates if candidates
    )
    expected = {}
    for message_id, candidates in enumerate(parent_candidates):
        ambiguous = len(candidates) > 1 and reply_counts[candidates[-1]] > 1
        parent = str(candidates[-1]) if candidates and not ambiguous else None
        expected[str(message_id)] = (
            parent,
            ambiguous,
            None if candidates else f"> {quotes[message_id]}",
        )
    messages = make_messages_df(
        spark,
        {
            str(message_id): f"> {quotes[message_id]}\n{bodies[message_id]}"
            for message_id in range(300)
        },
    )
    assert (
        collect_by_key(
            thread_messages(messages),
            "message_id",
            "parent_id",
            "ambiguous",
            "unmatched_quotes",
        )
        == expected
    )


def test_conversations_with_identical_first_messages_are_not_merged(spark):
    rows = [(f"q{n}", 2 * n, "user", "Hello") for n in range(1000)]
    rows += [
        (f"a{n}", 2 * n + 1, "bot", f"{quote_message('Hello')}\nAnswer {n}")
        for n in range(1000)
    ]
    chats = to_chat_format(
        thread_messages(table(spark, rows, MESSAGE_SCHEMA))
    ).collect()
    assert {tuple(turn.message_id for turn in chat.messages) for chat in chats} == {
        (f"q{n}", f"a{n}") for n in range(1000)
    }


def test_timestamp_ties_are_flagged_ambiguous_unless_resolved_by_scope(spark):
    rows = [(f"q{n}", 0, "user", "Hello", n) for n in (1, 2, None)]
    rows += [(f"a{n}", 1, "bot", f"> Hello\nAnswer {n}", n) for n in (1, 2, None)]
    messages = table(spark, rows, f"{MESSAGE_SCHEMA}, subject INT")
    unscoped, scoped = (
        thread_messages(messages, scope).filter("role = 'bot'")
        for scope in (None, "subject")
    )
    assert set(
        collect_by_key(unscoped, "message_id", "parent_id", "ambiguous").values()
    ) == {(None, True)}
    assert collect_by_key(scoped, "message_id", "parent_id", "ambiguous") == {
        f"a{n}": (f"q{n}", False) for n in (1, 2, None)
    }


def test_handles_short_unicode_and_unmatched_quotes_and_unclosed_code_fences(spark):
    texts = {
        "status": "The build is green. Can we ship it today?",
        "short": "> Can we ship it today?\nYes.",
        "open fence": "Run this:\n```\nmake\n" + quote_message("The build is green."),
        "work": "काम",
        "less": "> कम\nक्यों",
        "thumb": "👍",
        "to thumb": "> 👍\nGlad you like it.",
        "own marks": "My shell says\n> command not found\nWhy?",
        "both": "> The build is green.\nNot here:\n> 3 tests failed.",
    }
    actual = collect_by_key(
        thread_messages(make_messages_df(spark, texts)),
        "message_id",
        "parent_id",
        "text",
        "unmatched_quotes",
    )
    assert actual == {
        **{
            message_id: (None, texts[message_id], None)
            for message_id in ("status", "work", "thumb")
        },
        "short": ("status", "Yes.", None),
        "open fence": ("status", "Run this:\n```\nmake", None),
        "less": (None, "क्यों", "> कम"),
        "to thumb": ("thumb", "Glad you like it.", None),
        "own marks": (None, "My shell says\n\nWhy?", "> command not found"),
        "both": ("status", "Not here:", "> The build is green.\n> 3 tests failed."),
    }


def test_empty_input_returns_no_conversations(spark):
    assert to_chat_format(thread_messages(make_messages_df(spark, {}))).collect() == []
