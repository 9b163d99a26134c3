"""Mine collocations: frequent phrases whose parts rarely occur separately."""

from __future__ import annotations

from pyspark.sql import DataFrame

from refundry.llm.groups import top_n_per_group
from refundry.llm.phrases import PhraseSearchConfig, count_phrases
from refundry.operators.frames import with_columns, aggregate
from refundry.operators.joins import PrecountedHotKeys, lookup_join
from refundry.sources.scratch import materialise

_PHRASE_KEY = ["lang", "phrase"]


def mine_collocations(
    documents: DataFrame,
    config: PhraseSearchConfig,
    top: int = 2000,
    nested_pct: int = 80,
) -> DataFrame:
    """Return the ``top`` collocations for each language.

    The columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. A frequent multi-word
    phrase occurs ``a`` times among the language's ``n`` words. When it is split in two, the parts occur ``l`` and
    ``r`` times, giving the Dice coefficient 2a / (l + r). ``score`` is the minimum over all splits, in millionths
    rounded down; ties go to the first split. A phrase is excluded if any longer frequent phrase containing it has
    at least ``nested_pct`` per cent as many occurrences.

    Phrases are ranked by descending score, then descending ``a``, then byte order. Null text is treated as empty
    and a null language as ``und``. Texts are not truncated and rows are not deduplicated. Other columns are ignored,
    and the result is empty if no phrase is frequent. See ``count_phrases`` for how words and phrases are defined.
    """
    phrase_counts, language_totals = count_phrases(documents, config)
    frequent = materialise(phrase_counts)
    candidates = frequent.filter("contains(phrase, ' ')").selectExpr(
        *_PHRASE_KEY, "occurrences AS a", "split(phrase, ' ') AS words"
    )
    scored = _find_weakest_splits(candidates, frequent).join(
        _get_max_enclosing_counts(candidates), _PHRASE_KEY, "left"
    )
    non_nested = scored.filter(f"(100BD * enclosing >= {nested_pct}BD * a) IS NOT TRUE")
    top_phrases = top_n_per_group(
        non_nested, ["lang"], ["score DESC", "a DESC", "phrase"], top
    )
    columns = (
        "lang",
        "bigint(rank) AS rank",
        "phrase",
        "a",
        "l",
        "r",
        "words AS n",
        "score",
    )
    return lookup_join(top_phrases, language_totals, ["lang"]).selectExpr(*columns)


def _slice_phrase(start: str, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def _find_weakest_splits(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Find each candidate's lowest-scoring split, salting hot keys in the joins.

    A part occurs at least as often as its phrase, so it is always present in ``frequent``.
    """
    parts = frequent.withColumnRenamed("phrase", "part")
    hot_keys = PrecountedHotKeys(parts, "occurrences")
    splits = candidates.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
    for side, part in {
        "l": _slice_phrase("1", "cut"),
        "r": _slice_phrase("cut + 1", "size(words)"),
    }.items():
        joined = lookup_join(
            with_columns(splits, part=part),
            parts,
            ["lang", "part"],
            scatter_by="phrase",
            keys_like=hot_keys,
        )
        splits = joined.withColumnRenamed("occurrences", side)
    min_split_expr = "min(struct(2000000BD * a DIV (l + r) AS score, cut, l, r))"
    return aggregate(splits, _PHRASE_KEY, a="max(a)", weakest=min_split_expr).select(
        *_PHRASE_KEY, "a", "weakest.*"
    )


def _get_max_enclosing_counts(candidates: DataFrame) -> DataFrame:
    """For each nested phrase, return the highest count among the longer phrases that contain it."""
    with_lengths = candidates.filter("size(words) > 2").selectExpr(
        "*", "explode(sequence(2, size(words) - 1)) AS length"
    )
    subphrases = with_lengths.selectExpr(
        "*", "explode(sequence(1, size(words) - length + 1)) AS start"
    )
    return aggregate(
        subphrases,
        ["lang", f"{_slice_phrase('start', 'length')} AS phrase"],
        enclosing="max(a)",
    )
