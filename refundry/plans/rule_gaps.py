"""Propose rulebook patterns from recurring phrases in notes that match no topic rule."""

from __future__ import annotations

from pyspark.sql import DataFrame

from refundry.functions.sql import literal, safe_divide, total
from refundry.functions.stats import wilson_interval
from refundry.functions.text import normalise, is_boilerplate
from refundry.operators.frames import with_columns_once, aggregate
from refundry.operators.joins import lookup_join, lookup_join_stored
from refundry.sources.scratch import materialise

_CLAUSE_DELIMITER = r"[.,;:!?()\[\]/]| - "
_NOT_LETTERS = r"[^\p{L}\p{M}]+"
_DOUBLED_LETTER = r"(.)(?=\1)"
_WORD_DELIMITER = "[^a-z]+"

# A word is treated as a typo of a near match that is at least this many times as frequent. Words below the
# length range are too similar to tell apart, and tokens above it are not real words.
_TYPO_FREQUENCY_RATIO = 5
_TYPO_LENGTH_RANGE = (5, 30)

# Use a strict z-score to allow for multiple comparisons: thousands of wordings are tested at once.
_STRICT_Z = 3.29

# Minimum fraction of a wording's tickets that need a message-derived topic for the majority vote to apply.
_MIN_VOTE_COVERAGE = 0.2


def propose_cues(refunds: DataFrame, min_notes: int) -> DataFrame:
    """Return one row per spelling of each recurring wording in unexplained notes, with a candidate ``cue_pattern``.

    ``refunds`` must include the rulebook's topics. Notes are split into clauses, and clauses that differ only in
    typos, dropped vowels, doubled letters or numbers are grouped as one wording. A typo is a word of 5 to 30 letters
    that nearly matches a much more frequent one. Greetings, sign-offs and other boilerplate are just as common in
    explained notes, so a wording is kept only if it is significantly more common in unexplained ones.
    ``suggested_topic`` is a majority vote over customer message topics. Wording-level metrics repeat on each row.
    """
    notes = with_columns_once(refunds, note=normalise("agent_notes")).filter(
        f"NOT {is_boilerplate('note')}"
    )
    spellings = materialise(_count_spellings(notes))
    keyed_spellings = materialise(
        lookup_join(
            spellings.filter("spelling != ''"),
            _build_wording_keys(spellings),
            ["spelling"],
        )
    )
    unexplained = keyed_spellings.filter("NOT explained")
    gaps = _filter_unexplained_wordings(
        keyed_spellings, spellings.filter("spelling = ''"), min_notes
    )
    variants = aggregate(
        unexplained, ["wording_key", "spelling"], spelling_notes="sum(notes)"
    )
    top_spelling = "min_by(spelling, struct(-spelling_notes, spelling))"
    named_gaps = gaps.join(
        aggregate(
            variants, ["wording_key"], wording=top_spelling, spellings="count(*)"
        ),
        "wording_key",
    )
    wordings = named_gaps.join(_vote_on_topics(unexplained), "wording_key", "left")
    proposals = lookup_join(
        variants,
        wordings,
        ["wording_key"],
        scatter_by="spelling",
        keys_like=unexplained,
        how="inner",
    )
    has_majority = f"2 * topic_votes > all_votes AND all_votes >= {_MIN_VOTE_COVERAGE} * unexplained_notes"
    return proposals.selectExpr(
        "wording",
        "unexplained_notes",
        "explained_notes",
        "refund_value",
        "spellings",
        f"IF({has_majority}, topic, NULL) AS suggested_topic",
        f"{safe_divide('topic_votes', 'all_votes')} AS topic_agreement",
        "spelling",
        "spelling_notes",
        f"concat('(^|[^a-z])', replace(spelling, ' ', {literal(_WORD_DELIMITER)}), '([^a-z]|$)') AS cue_pattern",
    )


def _filter_unexplained_wordings(
    keyed_spellings: DataFrame, note_totals: DataFrame, min_notes: int
) -> DataFrame:
    """Keep recurring wordings whose explained rate is at most half the baseline, with statistical significance."""
    counts = aggregate(
        keyed_spellings,
        ["wording_key"],
        unexplained_notes="sum(IF(explained, 0, notes))",
        explained_notes="sum(IF(explained, notes, 0))",
        refund_value=total("refund_value", "NOT explained"),
    )
    baseline = aggregate(
        note_totals, share=safe_divide("sum(IF(explained, notes, 0))", "sum(notes)")
    )
    note_count = "unexplained_notes + explained_notes"
    upper_bound = wilson_interval("explained_notes", note_count, _STRICT_Z)["ci_high"]
    rarely_explained = f"{safe_divide('explained_notes', note_count)} <= usual / 2 AND ({upper_bound} < usual OR usual = 0)"
    recurring = counts.filter(f"unexplained_notes >= {literal(min_notes)}")
    return recurring.withColumn("usual", baseline.scalar()).filter(rarely_explained)


def _count_spellings(notes: DataFrame) -> DataFrame:
    """Count notes per clause spelling. An empty clause is added to every note, so its rows hold the overall totals."""
    letters_only = f"trim(regexp_replace(clause, {literal(_NOT_LETTERS)}, ' '))"
    clauses = f"array_union(array(''), transform(split(note, {literal(_CLAUSE_DELIMITER)}), clause -> {letters_only}))"
    return aggregate(
        notes.selectExpr("*", f"explode({clauses}) AS spelling"),
        [
            "spelling",
            "ai_topic_source = 'notes' AS explained",
            "IF(ai_topic_source = 'message', ai_topic, NULL) AS topic",
        ],
        notes="count(*)",
        refund_value=total("refund_amount_norm"),
    )


def _build_wording_keys(spellings: DataFrame) -> DataFrame:
    """Build a ``wording_key`` per spelling by correcting typos, then removing non-initial vowels and repeated letters."""
    spelling_counts = aggregate(spellings, ["spelling"], notes="sum(notes)")
    words = spelling_counts.selectExpr(
        "*", "posexplode(split(spelling, ' ')) AS (position, word)"
    )
    # Key by hash to avoid duplicating a long clause on every word row.
    words = words.selectExpr(
        "sha2(spelling, 256) AS id",
        "IF(position = 0, spelling, NULL) AS spelling",
        "notes",
        "position",
        "word",
    )
    words = materialise(words)
    corrected = lookup_join_stored(
        words,
        _find_typo_corrections(aggregate(words, ["word"], uses="sum(notes)")),
        ["word"],
        "id",
    )
    consonants = (
        f"regexp_replace(coalesce(meant, word), {literal('(?<=.)[aeiouy]')}, '')"
    )
    word_key = f"regexp_replace({consonants}, {literal(_DOUBLED_LETTER)}, '')"
    return aggregate(
        corrected,
        ["id"],
        spelling="max(spelling)",
        wording_key=f"array_join(sort_array(collect_list(struct(position, {word_key} AS word))).word, ' ')",
    ).drop("id")


def _find_typo_corrections(vocabulary: DataFrame) -> DataFrame:
    """Map each typo to its correction in the ``meant`` column.

    Uses symmetric delete matching: two words match if they are equal after deleting at most one letter from each.
    Only the most frequent word per deletion variant is kept, which avoids pairwise comparisons.
    """
    deletions = "transform(sequence(0, length(word)), at -> concat(left(word, at), substring(word, at + 2)))"
    candidates = vocabulary.filter(
        f"length(word) BETWEEN {_TYPO_LENGTH_RANGE[0]} AND {_TYPO_LENGTH_RANGE[1]}"
    )
    variants = candidates.selectExpr("*", f"explode({deletions}) AS remainder")
    most_frequent = aggregate(variants, ["remainder"], rival="max(struct(uses, word))")
    best_matches = aggregate(
        lookup_join(variants, most_frequent, ["remainder"]),
        ["word", "uses"],
        best="max(rival)",
    )
    return best_matches.filter(
        f"best.uses >= {_TYPO_FREQUENCY_RATIO} * uses"
    ).selectExpr("word", "best.word AS meant")


def _vote_on_topics(unexplained: DataFrame) -> DataFrame:
    """Return the most frequent customer message topic for each wording, with vote counts."""
    vote_counts = aggregate(
        unexplained.filter("topic IS NOT NULL"),
        ["wording_key", "topic"],
        votes="sum(notes)",
    )
    return aggregate(
        vote_counts,
        ["wording_key"],
        topic="min_by(topic, struct(-votes, topic))",
        topic_votes="max(votes)",
        all_votes="sum(votes)",
    )
