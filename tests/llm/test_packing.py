"""Tests for tokenization against tiktoken, bin packing against a linear search, and shard round trips."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from refundry.llm import jobs
from refundry.llm.packing import best_fit_decreasing, pack_documents, read_packed
from refundry.llm.tokens import SPLIT_PATTERN, Encoder, read_ranks
from tests.llm.corpus import generate_words, table, sort_rows
from tests.rows import read_table

EDGE_CASE_FRAGMENTS = [
    *"aé'1.s\n\t\x1c\x85\xa0\u2003\u2028\u3000中😀",
    " ",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(ranks_file):
    return Encoder(read_ranks(ranks_file))


@pytest.fixture(scope="module")
def plain(ranks_file):
    return tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(ranks_file),
        special_tokens={},
    )


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoding_distinct_words_matches_full_text_encoding(encoder, plain, texts):
    ids, lengths = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [[*plain.encode_ordinary(text), encoder.end_id] for text in texts]
    assert (ids.tolist(), lengths.tolist()) == (
        list(itertools.chain(*expected)),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("repeats", [400, 100_000])
def test_encoding_long_text_without_spaces_matches_tiktoken(encoder, plain, repeats):
    text = f"{'information' * repeats}'s{''.join(EDGE_CASE_FRAGMENTS).replace(' ', '') * 300}"
    assert encoder.encode(pa.array([text]))[0].tolist() == [
        *plain.encode_ordinary(text),
        encoder.end_id,
    ]


def test_millions_of_consecutive_spaces_round_trip(encoder, plain):
    text = " " * 2_000_000 + "end"
    assert plain.decode(encoder.encode(pa.array([text]))[0][:-1].tolist()) == text


def test_packing_sample_corpus_preserves_all_token_ids(
    spark, small_tables, plain, encoder
):
    texts = [row["text"] for row in read_table(small_tables, "documents")]
    packed = (
        row.input_ids[: row.cu_seqlens[-1]]
        for row in jobs.packed_sequences(spark, small_tables).collect()
    )
    expected = ([*plain.encode_ordinary(text), encoder.end_id] for text in texts)
    assert sorted(itertools.chain(*packed)) == sorted(itertools.chain(*expected))


@given(data=st.data(), capacity=st.integers(1, 40))
def test_assigns_each_segment_to_best_fit_row(data, capacity):
    lengths = np.array(data.draw(st.lists(st.integers(1, capacity), min_size=1)))
    rows, columns = best_fit_decreasing(lengths, capacity)
    used_by_row = {}
    for segment in np.argsort(-lengths, kind="stable"):
        expected_offset = max(
            (
                used
                for used in used_by_row.values()
                if used + lengths[segment] <= capacity
            ),
            default=0,
        )
        assert used_by_row.get(rows[segment], 0) == columns[segment] == expected_offset
        used_by_row[rows[segment]] = expected_offset + lengths[segment]


def unpack(rows):
    """Reassemble each packed document from its segments and yield its id and tokens."""
    segments = sorted(
        (row.shard, doc_number, offset, doc_id, row.input_ids[start:end])
        for row in rows
        for doc_id, doc_number, offset, (start, end) in zip(
            row.doc_ids,
            row.doc_numbers,
            row.doc_offsets,
            itertools.pairwise(row.cu_seqlens),
            strict=True,
        )
    )
    for _, doc_segments in itertools.groupby(segments, lambda segment: segment[:2]):
        tokens = []
        for *_, offset, doc_id, ids in doc_segments:
            assert offset == len(tokens)
            tokens += ids
        yield doc_id, tokens


def test_documents_round_trip_through_shards(
    spark, rng, tmp_path, ranks_file, encoder, plain, configured
):
    documents = [
        (doc_id, " ".join(generate_words(rng, rng.randint(1, 40), 50)))
        for doc_id in range(400)
    ]
    documents += [
        (1, None),
        (2, ""),
        (None, "é\r\n😀 <|endoftext|>"),
        *[(3, "twice")] * 2,
    ]
    documents += [(4, "a" * 200_000 + " b")]
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        manifest = pack_documents(
            table(spark, documents).coalesce(2),
            ranks_file,
            str(tmp_path),
            64,
            shard_tokens=3000,
        )
    rows = read_packed(manifest).collect()
    restored = list(unpack(rows))
    assert {tokens[-1] for _, tokens in restored} == {encoder.end_id}
    assert sort_rows(
        (doc_id, plain.decode(tokens[:-1])) for doc_id, tokens in restored
    ) == sort_rows((doc_id, text or "") for doc_id, text in documents)
    assert sum(len(row.doc_ids) for row in rows) == sum(
        -(-len(tokens) // 64) for _, tokens in restored
    )

    shards = manifest.collect()
    assert len(shards) > 2 and sum(shard.n_padding for shard in shards) < 0.03 * sum(
        shard.n_tokens for shard in shards
    )
    for shard in shards:
        stem = shard.path.removeprefix("file:")
        ids = np.load(f"{stem}.input_ids.npy", "r")
        positions = np.load(f"{stem}.position_ids.npz")["position_ids"]
        for row in (row for row in rows if stem.endswith(row.shard)):
            expected_positions = [
                position
                for start, end in itertools.pairwise(row.cu_seqlens)
                for position in range(end - start)
            ]
            assert (
                ids[row.row].tolist() == row.input_ids
                and row.position_resets == row.cu_seqlens[:-1]
            )
            assert positions[row.row].tolist() == expected_positions + [0] * (
                64 - len(expected_positions)
            )


def test_empty_input_writes_no_shards_and_existing_output_is_rejected(
    spark, tmp_path, ranks_file
):
    assert (
        read_packed(
            pack_documents(table(spark, []), ranks_file, str(tmp_path))
        ).collect()
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        pack_documents(table(spark, [(1, "late")]), ranks_file, str(tmp_path))
