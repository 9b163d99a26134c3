"""Language identification for multilingual texts (based on Lui, Lau and Baldwin, TACL 2014).

Each language has a byte n-gram model of its words, and a text is a mixture that draws each word from one language.
Expectation-maximisation (EM) estimates the mixture weights per text. Languages are selected greedily, as long as
each improves the log-likelihood by more than a penalty. A uniform background component absorbs the words that no
trained language explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from refundry.llm.arrays import (
    to_list_array,
    get_string_buffers,
    split_batches,
    lengths_to_offsets,
    slice_by_bytes,
    split_words,
)
from refundry.llm.documents import TEXT_EXPR
from refundry.operators.frames import aggregate
from refundry.sources.scratch import materialised

UNDETERMINED = "und"

_NGRAM_ORDER = 4
_BUCKET_BITS = 18
_WORD_START, _WORD_END = "\x02", "\x03"
# Smoothing pseudo-count given to the estimate from the next lower n-gram order.
_PRIOR_COUNT = 8
# Cap, in nats, on the evidence that a single word can contribute against a language.
_MAX_WORD_EVIDENCE = 30
# Background probability of each byte and of the end-of-word marker: uniform over an alphabet.
_BACKGROUND_PROBABILITY = 1 / 27
_EM_TOLERANCE = 1e-3
# Maximum number of per-language count tables a task buffers before flushing one.
_HELD_LANGUAGES = 32
_CHUNK_BYTES = 8 * 2**20
_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"


@dataclass(frozen=True)
class LanguageModel:
    """Sparse n-gram hash ``buckets`` and their ``counts`` per language. The last bucket holds the total byte count."""

    languages: tuple[str, ...]
    buckets: tuple[np.ndarray, ...]
    counts: tuple[np.ndarray, ...]


def train_language_model(
    labelled_df: DataFrame, max_model_bytes: int = 2**28
) -> LanguageModel:
    """Train a model by counting the n-grams of every ``text`` whose ``lang`` is not null.

    Rows are neither truncated nor deduplicated. Texts without letters contribute nothing, and empty input yields a
    model with no languages. Each language takes 8 bytes per non-empty bucket, up to 2 MB. The model is broadcast to
    every task, so one larger than ``max_model_bytes`` raises ``ValueError`` before it is collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang: dict[str, np.ndarray] = {}

        def flush_counts(lang: str) -> pa.RecordBatch:
            buckets = np.flatnonzero(counts := counts_by_lang.pop(lang))
            return pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(buckets)),
                    "bucket": buckets,
                    "count": counts[buckets],
                }
            )

        for chunk in split_batches(batches):
            for lang in pc.unique(chunk["lang"]).to_pylist():
                counts_by_lang[lang] = counts_by_lang.pop(lang, 0) + _count_ngrams(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang))
                )
                if len(counts_by_lang) > _HELD_LANGUAGES:
                    yield flush_counts(next(iter(counts_by_lang)))
        yield from map(flush_counts, list(counts_by_lang))

    texts = labelled_df.filter("lang IS NOT NULL").selectExpr(
        "CAST(lang AS STRING) AS lang", f"{TEXT_EXPR} AS text"
    )
    partial_counts = texts.mapInArrow(
        count_partition, "lang STRING, bucket BIGINT, count BIGINT"
    )
    with materialised(
        aggregate(
            partial_counts, ["lang", "int(bucket) AS bucket"], count="float(sum(count))"
        )
    ) as bucket_counts:
        if (model_bytes := 8 * bucket_counts.count()) > max_model_bytes:
            raise ValueError(
                f"the model would take {model_bytes} bytes; clean the lang column or raise max_model_bytes"
            )
        model_df = aggregate(
            bucket_counts, ["lang"], cells="collect_list(struct(bucket, count))"
        )
        model_table = (
            model_df.select("lang", "cells.bucket", "cells.count")
            .toArrow()
            .sort_by("lang")
        )
    arrays = (
        tuple(row.values.to_numpy() for row in model_table[name])
        for name in ("bucket", "count")
    )
    return LanguageModel(tuple(model_table["lang"].to_pylist()), *arrays)


def identify_languages(
    documents: DataFrame, model: LanguageModel, penalty: float = 10.0
) -> DataFrame:
    """Return each row's ``doc_id``, ``languages`` with their shares, and the top one as ``lang_pred`` and ``score``.

    The shares sum to 1 minus the background share. Gibberish and unknown scripts therefore score near 0, though
    ``lang_pred`` is still the best-fitting trained language.

    Each additional language must improve the log-likelihood by ``penalty`` nats plus half the log of the word
    count. Only the text is used, without truncation. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the model has no languages. Ties go to the first language in code point order. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input yields an empty result.
    """
    return documents.select(
        "doc_id", _build_prediction_column(documents, model, penalty).alias("guess")
    ).select("doc_id", "guess.*")


def filter_by_language_share(
    documents: DataFrame,
    model: LanguageModel,
    min_share: float = 0.5,
    penalty: float = 10.0,
) -> DataFrame:
    """Keep the rows, with all columns, whose top language from ``identify_languages`` has at least ``min_share``.

    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return documents.filter(expr(TEXT_EXPR).rlike(r"\p{L}"))
    score = _build_prediction_column(documents, model, penalty)["score"]
    return documents.filter(score >= min_share if min_share > 0 else score > 0)


def _build_prediction_column(
    documents: DataFrame, model: LanguageModel, penalty: float
) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))
    chunk_bytes = _CHUNK_BYTES // max(len(model.languages), 2)

    def predict_batch(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        return pa.concat_arrays(
            [
                _predict_languages(texts[rows], local_model, penalty)
                for rows in slice_by_bytes(texts, chunk_bytes)
            ]
        )

    return arrow_udf(predict_batch, _PREDICTION_SCHEMA)(expr(TEXT_EXPR))


def _extract_alphabetic_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary as lower-case letters, and the word and text index of each token containing a letter."""
    vocabulary, word_ids, word_counts = split_words(texts)
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[word_ids]
    normalised_words = pc.replace_substring_regex(
        pc.utf8_lower(vocabulary), r"[^\pL\pM]+", ""
    )
    return (
        normalised_words,
        word_ids[has_letter],
        np.repeat(np.arange(len(texts)), word_counts)[has_letter],
    )


def _hash_ngrams(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Add boundary markers to the words and hash the n-grams ending at each byte.

    Return the buckets for each n-gram order, each byte's position within its word, and the word offsets.
    """
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(_WORD_START, words, _WORD_END, "")
    )
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    hashes = np.ones(len(data), np.uint32)
    buckets_by_order = []
    for _ in range(_NGRAM_ORDER):
        hashes = (np.roll(hashes ^ hashes >> 15, 1) + data) * np.uint32(0x9E3779B1)
        buckets_by_order.append((hashes >> (32 - _BUCKET_BITS)).astype(np.intp))
    return buckets_by_order, positions, offsets


def _count_ngrams(texts: pa.Array) -> np.ndarray:
    """Return the n-gram count per bucket, followed by the total byte count excluding start-of-word markers."""
    words, word_ids, _ = _extract_alphabetic_words(texts)
    buckets_by_order, positions, offsets = _hash_ngrams(words)
    weights = np.repeat(np.bincount(word_ids, minlength=len(words)), np.diff(offsets))
    counts = sum(
        np.bincount(buckets, weights * (positions >= context_len), 2**_BUCKET_BITS)
        for context_len, buckets in enumerate(buckets_by_order)
    )
    return np.append(counts, weights[positions > 0].sum()).astype(np.int64)


def _compute_word_likelihoods(words: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return word likelihoods relative to each word's most likely language.

    The matrix has one column per word, one row per language, and a final row for the background.
    """
    buckets_by_order, positions, offsets = _hash_ngrams(words)
    in_word_masks = [positions >= context_len for context_len in range(_NGRAM_ORDER)]
    log_probs = np.empty((len(model.languages) + 1, len(words)))
    log_probs[-1] = (np.diff(offsets) - 1) * np.log(_BACKGROUND_PROBABILITY)
    for lang_id, sparse_counts in enumerate(
        zip(model.buckets, model.counts, strict=True)
    ):
        counts = np.zeros(2**_BUCKET_BITS + 1, np.float32)
        counts.put(*sparse_counts)
        probs = np.full(len(positions), 1 / 256, np.float32)
        context_counts = counts[-1]
        for buckets, in_word in zip(buckets_by_order, in_word_masks, strict=True):
            ngram_counts = counts[buckets]
            smoothed_probs = (
                np.minimum(ngram_counts, context_counts) + _PRIOR_COUNT * probs
            ) / (context_counts + _PRIOR_COUNT)
            probs = np.where(in_word, smoothed_probs, probs)
            context_counts = np.roll(ngram_counts, 1)
        probs[offsets[:-1]] = 1
        log_probs[lang_id] = np.add.reduceat(
            np.log(np.maximum(probs, np.finfo(np.float32).tiny)),
            offsets[:-1],
            dtype=float,
        )
    return np.exp(
        np.clip(
            log_probs - log_probs[:-1].max(axis=0),
            -_MAX_WORD_EVIDENCE,
            _MAX_WORD_EVIDENCE,
        )
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    words, word_ids, text_ids = _extract_alphabetic_words(texts)
    shares = np.zeros((len(texts), len(model.languages) + 1))
    fallback_ids = np.zeros(len(texts), np.intp)
    if len(word_ids) and model.languages:
        nonempty_rows, word_counts = np.unique(text_ids, return_counts=True)
        likelihoods = np.take(_compute_word_likelihoods(words, model), word_ids, axis=1)
        responsibilities = _compute_responsibilities(
            likelihoods,
            word_counts,
            _select_languages(likelihoods, word_counts, penalty),
        )
        bytes_by_lang = _sum_per_text(
            responsibilities * pc.binary_length(words).to_numpy()[word_ids], word_counts
        )
        shares[nonempty_rows, 1:] = (bytes_by_lang / bytes_by_lang.sum(axis=0))[:-1].T
        fallback_ids[nonempty_rows] = (
            _sum_per_text(np.log(likelihoods[:-1]), word_counts).argmax(axis=0) + 1
        )
    labels = pa.array([UNDETERMINED, *model.languages])
    ranking = np.argsort(-shares, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares, ranking, axis=1)
    is_present = sorted_shares > 0
    detected = pa.StructArray.from_arrays(
        [labels.take(ranking[is_present]), sorted_shares[is_present]], ["lang", "share"]
    )
    predicted_ids = np.where(is_present[:, 0], ranking[:, 0], fallback_ids)
    columns = [
        labels.take(predicted_ids),
        sorted_shares[:, 0],
        to_list_array(detected, is_present.sum(axis=1)),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "languages"])


def _select_languages(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily select each text's languages by penalised log-likelihood and return their mixture weights.

    Candidates are tried in descending order of their weight in the full mixture.
    """
    full_weights, full_loglik = _fit_mixture(
        likelihoods, word_counts, np.ones((len(likelihoods), len(word_counts)))
    )
    ranking = np.argsort(-full_weights, axis=0, kind="stable")
    lang_ids = np.arange(len(likelihoods))[:, None]
    best_weights = (lang_ids == ranking[0]).astype(float)
    best_loglik = _compute_log_likelihood(likelihoods, word_counts, best_weights)
    min_gain = penalty + np.log(word_counts) / 2
    for candidate in ranking[1:]:
        # The full mixture is an upper bound on any subset's log-likelihood, so most texts need no refit.
        active = np.flatnonzero(full_loglik - best_loglik > min_gain)
        if not len(active):
            break
        initial_weights = np.maximum(full_weights, _EM_TOLERANCE) * (
            (best_weights > 0) | (lang_ids == candidate)
        )
        active_likelihoods = np.compress(
            np.repeat(full_loglik - best_loglik > min_gain, word_counts),
            likelihoods,
            axis=1,
        )
        weights, loglik = _fit_mixture(
            active_likelihoods, word_counts[active], initial_weights[:, active]
        )
        accepted = loglik - best_loglik[active] > min_gain[active]
        best_weights[:, active[accepted]], best_loglik[active[accepted]] = (
            weights[:, accepted],
            loglik[accepted],
        )
    return best_weights


def _fit_mixture(
    likelihoods: np.ndarray, word_counts: np.ndarray, initial_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorised EM and return the mixture weights and log-likelihoods. Each text converges independently."""
    weights = initial_weights / initial_weights.sum(axis=0)
    active = np.arange(len(word_counts))
    active_likelihoods = likelihoods
    while len(active):
        counts = word_counts[active]
        new_weights = (
            _sum_per_text(
                _compute_responsibilities(
                    active_likelihoods, counts, weights[:, active]
                ),
                counts,
            )
            / counts
        )
        unconverged = (
            np.abs(new_weights - weights[:, active]).max(axis=0) > _EM_TOLERANCE
        )
        weights[:, active] = new_weights
        active = active[unconverged]
        active_likelihoods = np.compress(
            np.repeat(unconverged, counts), active_likelihoods, axis=1
        )
    return weights, _compute_log_likelihood(likelihoods, word_counts, weights)


def _compute_responsibilities(
    likelihoods: np.ndarray, word_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the posterior probability of each language for each word."""
    joint = likelihoods * np.repeat(weights, word_counts, axis=1)
    return np.divide(joint, joint.sum(axis=0), out=joint)


def _compute_log_likelihood(
    likelihoods: np.ndarray, word_counts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return _sum_per_text(
        np.log((likelihoods * np.repeat(weights, word_counts, axis=1)).sum(axis=0)),
        word_counts,
    )


def _sum_per_text(values: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, lengths_to_offsets(word_counts)[:-1], axis=-1)
