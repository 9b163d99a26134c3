"""Search texts for phrases from a dictionary that may be too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame

from refundry.functions.masking import fold_case
from refundry.functions.sql import literal
from refundry.functions.text import WORD
from refundry.operators.frames import with_columns, aggregate
from refundry.operators.joins import lookup_join, lookup_join_stored
from refundry.operators.membership import bloom_might_contain
from refundry.sources.scratch import materialise


def _extract_words(text: str) -> str:
    return f"regexp_extract_all({fold_case(text)}, {literal(f'[{WORD}]+')}, 0)"


def _extract_symbols(text: str) -> str:
    return f"array_distinct(regexp_extract_all({fold_case(text)}, {literal(f'[^A-Z {WORD}]')}, 0))"


def find_candidate_phrases(
    texts: DataFrame, key: str, text: str, phrases: DataFrame
) -> DataFrame:
    """Return a ``phrases`` array for each ``key`` whose text may match the single-column ``phrases`` DataFrame.

    Every case-insensitive, whole-word match is found. Whitespace and punctuation are ignored, so the caller
    must verify each candidate. A Bloom filter and the first join keep only the few words that appear in the
    dictionary; the rest are never shuffled. The second join matches n-grams of those words against whole
    phrases, so a common first name does not fan out to every full name that contains it.
    """
    # Index a phrase with no words by its first symbol.
    tokens_expr = f"coalesce(nullif({_extract_words('phrase')}, array()), slice({_extract_symbols('phrase')}, 1, 1))"
    tokenised_phrases = materialise(
        with_columns(phrases.toDF("phrase"), words=tokens_expr)
    )
    phrase_words = tokenised_phrases.selectExpr(
        "size(words) AS length", "posexplode(words) AS (position, word)"
    )
    vocabulary = aggregate(
        phrase_words, ["word"], reach="max(IF(position = 0, length, 1))"
    )
    text_words = texts.selectExpr(
        key,
        f"posexplode(concat({_extract_words(text)}, {_extract_symbols(text)})) AS (position, word)",
    )
    candidate_words = materialise(
        text_words.filter(bloom_might_contain("word", phrase_words.select("word")))
    )
    matched_words = aggregate(
        lookup_join_stored(candidate_words, vocabulary, ["word"], key, how="inner"),
        [key],
        hits="sort_array(collect_list(struct(position, word, reach)))",
    )
    ngrams_expr = """array_distinct(flatten(transform(hits, (hit, start) ->
        transform(sequence(1, hit.reach), length -> array_join(slice(hits, start + 1, length).word, ' ')))))"""
    matches = lookup_join(
        matched_words.selectExpr(key, f"explode({ngrams_expr}) AS wording"),
        tokenised_phrases.selectExpr("array_join(words, ' ') AS wording", "phrase"),
        ["wording"],
        scatter_by=key,
        keys_like=candidate_words.selectExpr("word AS wording"),
        how="inner",
    )
    return aggregate(matches, [key], phrases="collect_list(phrase)")
