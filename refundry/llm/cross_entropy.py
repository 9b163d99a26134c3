"""Score documents by cross-entropy difference (Moore and Lewis, ACL 2010).

Two unpruned word-bigram models are trained: the target model on selected documents, the background model on all.
They share the corpus vocabulary and the same smoothing, so their losses differ only because of the training data.
Both models stay distributed. Each block of documents sends its distinct n-grams through a butterfly allreduce and
receives their counts in the other blocks. Block and node sizes are independent of corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from refundry.llm.arrays import (
    combine_hashes,
    flatten_lists,
    hash_words,
    lengths_to_offsets,
    expand_ranges,
    split_words,
)
from refundry.llm.butterfly import (
    PACKET_SCHEMA,
    ButterflyNetwork,
    Outbox,
    unpack_counts,
)
from refundry.llm.documents import KEY_EXPR, TEXT_EXPR
from refundry.operators.frames import with_columns, union_by_name, aggregate

_SCORE_SCHEMA = """doc_id BIGINT, in_target BOOLEAN, n_tokens BIGINT,
    target_loss DOUBLE, background_loss DOUBLE, loss_difference DOUBLE"""


@dataclass(frozen=True)
class Smoothing:
    """Fixed interpolation weights for the bigram and unigram estimates. The rest goes to a uniform distribution."""

    bigram: float = 0.3
    unigram: float = 0.6

    def __post_init__(self) -> None:
        if min(self.bigram, self.unigram) < 0 or self.bigram + self.unigram >= 1:
            raise ValueError(
                "the weights must not be negative and must leave something for unseen words"
            )


def cross_entropy_difference(
    documents: DataFrame,
    target: DataFrame,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = 6 * 2**20,
    max_senders: int = 4096,
) -> DataFrame:
    """Score documents in bits per token under both models. A lower ``loss_difference`` is closer to the target.

    ``target`` lists the ``doc_id`` of the in-domain documents. The result has ``doc_id``, ``in_target``,
    ``n_tokens``, ``target_loss``, ``background_loss`` and ``loss_difference``. Scoring is leave-one-out: a
    document's own counts are excluded from both models. ``block_bytes`` is the amount of text a task processes at
    a time, and ``max_senders`` the maximum number of count packets it merges. Neither affects the scores; with the
    defaults, two merge levels handle 100 TB.

    Texts are tokenised on ASCII whitespace, with A-Z lowercased and an end-of-text token appended. They are not
    truncated; null and empty texts have only that token. Rows and target ids are deduplicated, and a null id is
    never in the target. A model with no training data is uniform. Identical texts score the same unless only one is
    in the target. Other columns are ignored, and empty input yields an empty result.
    """
    texts = documents.selectExpr(KEY_EXPR, f"{TEXT_EXPR} AS text").select(
        "key.*", "text"
    )
    corpus_bytes = (
        aggregate(texts, size="coalesce(sum(octet_length(text) + 16), 0)").first().size
    )
    block_count = corpus_bytes // block_bytes + 1
    network = ButterflyNetwork.over(block_count, max_senders)
    rows = union_by_name(
        texts, target.selectExpr("CAST(doc_id AS BIGINT) AS doc_id").dropna().distinct()
    )
    blocks = with_columns(
        rows, block=f"pmod(xxhash64(coalesce(doc_id, text_hash)), {block_count})"
    ).groupBy("block")

    packets_by_level = network.climb(
        blocks.applyInArrow(
            lambda block: _Block(block, network).outbox.packets(), PACKET_SCHEMA
        )
    )
    top_nodes = packets_by_level[-1].groupBy("receiver")
    shard_stats = top_nodes.applyInArrow(
        _count_words, "words BIGINT, target BIGINT, background BIGINT"
    )
    corpus_stats = (
        aggregate(shard_stats, **{name: f"sum({name})" for name in shard_stats.columns})
        .selectExpr("struct(*)")
        .scalar()
    )
    replies = network.descend(packets_by_level).withColumn("corpus", corpus_stats)
    cogrouped = blocks.cogroup(replies.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda block, block_replies: _score_block(
            block, block_replies, network, smoothing
        ),
        _SCORE_SCHEMA,
    )


class _Block:
    """A block of tokenised documents, stored as indices into an ``outbox`` of target and background n-gram counts."""

    def __init__(self, rows: pa.Table, network: ButterflyNetwork) -> None:
        has_text = rows["text"].is_valid()
        # Sort so that the counting and scoring passes assign the same n-gram indices regardless of row order.
        key_cols = ["doc_id", "text_hash"]
        distinct = (
            rows.filter(has_text)
            .group_by(key_cols, use_threads=False)
            .aggregate([("text", "one")])
        )
        distinct = distinct.sort_by([(name, "ascending") for name in key_cols])
        self.doc_ids = distinct["doc_id"]
        self.in_target = pc.is_in(
            self.doc_ids, rows["doc_id"].filter(pc.invert(has_text)).combine_chunks()
        ).to_numpy()

        vocabulary, word_ids, lengths = split_words(
            distinct["text_one"].combine_chunks()
        )
        self.n_tokens = lengths + 1
        self.owners = np.repeat(np.arange(len(lengths), dtype=np.int32), self.n_tokens)
        # Append an end-of-text token to each text. It is also the context for the next text's first word.
        word_hashes = np.append(hash_words(vocabulary), np.uint64(0))
        token_ids = np.full(len(self.owners), len(vocabulary), np.int64)
        token_ids[expand_ranges(lengths_to_offsets(self.n_tokens)[:-1], lengths)] = (
            word_ids
        )
        encoded_bigrams = pa.array(
            np.roll(token_ids, 1) * len(word_hashes) + token_ids
        ).dictionary_encode()
        context_ids, next_ids = np.divmod(
            encoded_bigrams.dictionary.to_numpy(), len(word_hashes)
        )

        # Tag the lowest bit: unigram hashes are even and bigram hashes are odd.
        tag_bit = np.uint64(1)
        ngram_hashes = np.concatenate(
            (
                word_hashes & ~tag_bit,
                combine_hashes(word_hashes[context_ids], word_hashes[next_ids])
                | tag_bit,
            )
        )
        unigrams = token_ids
        bigrams = len(word_hashes) + encoded_bigrams.indices.to_numpy()
        target_mask = self.in_target[self.owners]
        samples = ((unigrams[target_mask], bigrams[target_mask]), (unigrams, bigrams))
        counts = np.column_stack(
            [
                np.bincount(np.concatenate(sample), minlength=len(ngram_hashes))
                for sample in samples
            ]
        )

        self.outbox = Outbox(network, 0, rows["block"][0].as_py(), ngram_hashes, counts)
        self.unigrams, self.bigrams = (
            self.outbox.places[unigrams],
            self.outbox.places[bigrams],
        )

    def own_counts(self, ngram_indices: np.ndarray) -> np.ndarray:
        """Return the within-document count of each token's n-gram."""
        doc_ngram_keys = self.owners * np.int64(len(self.outbox.places)) + ngram_indices
        key_indices = pa.array(doc_ngram_keys).dictionary_encode().indices.to_numpy()
        return np.bincount(key_indices)[key_indices]


def _count_words(packets: pa.Table) -> pa.Table:
    ngram_hashes = flatten_lists(packets["keys"])
    is_unigram = ngram_hashes & 1 == 0
    n_target, n_background = unpack_counts(packets["counts"])[is_unigram].sum(axis=0)
    return pa.table(
        {
            "words": [len(pc.unique(ngram_hashes[is_unigram]))],
            "target": [n_target],
            "background": [n_background],
        }
    )


def _score_block(
    rows: pa.Table, replies: pa.Table, network: ButterflyNetwork, smoothing: Smoothing
) -> pa.Table:
    block = _Block(rows, network)
    if not len(replies):
        return _build_score_table(block, np.empty(0), np.empty(0))
    corpus_stats = replies["corpus"][0].as_py()
    target_totals, background_totals = block.outbox.totals(replies).T
    doc_unigram_counts = block.own_counts(block.unigrams)
    doc_bigram_counts = block.own_counts(block.bigrams)

    def compute_loss(
        totals: np.ndarray, total_tokens: int, is_training_doc: np.ndarray
    ) -> np.ndarray:
        is_training_token = is_training_doc[block.owners]
        unigram_counts = totals[block.unigrams] - is_training_token * doc_unigram_counts
        bigram_counts = totals[block.bigrams] - is_training_token * doc_bigram_counts
        context_counts = np.roll(unigram_counts, 1)
        offsets = lengths_to_offsets(block.n_tokens)
        context_counts[offsets[:-1]] = unigram_counts[offsets[1:] - 1]
        p_uniform = 1 / corpus_stats["words"]
        n_train = (total_tokens - is_training_doc * block.n_tokens)[block.owners]
        p_unigram = np.divide(
            unigram_counts,
            n_train,
            out=np.full(len(unigram_counts), p_uniform),
            where=n_train > 0,
        )
        p_bigram = np.divide(
            bigram_counts,
            context_counts,
            out=p_unigram.copy(),
            where=context_counts > 0,
        )
        probs = (
            p_uniform
            + smoothing.unigram * (p_unigram - p_uniform)
            + smoothing.bigram * (p_bigram - p_uniform)
        )
        return -np.bincount(block.owners, np.log2(probs)) / block.n_tokens

    target_loss = compute_loss(target_totals, corpus_stats["target"], block.in_target)
    background_loss = compute_loss(
        background_totals, corpus_stats["background"], np.ones_like(block.in_target)
    )
    return _build_score_table(block, target_loss, background_loss)


def _build_score_table(
    block: _Block, target_loss: np.ndarray, background_loss: np.ndarray
) -> pa.Table:
    losses = {
        "target_loss": target_loss,
        "background_loss": background_loss,
        "loss_difference": target_loss - background_loss,
    }
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "in_target": block.in_target,
            "n_tokens": block.n_tokens,
            **losses,
        }
    )
