"""End-to-end tests of the five pipeline stages on a synthetic corpus with a test case for each stage."""

from collections import Counter

import corpus_pipeline
from refundry.llm.decontamination import drop_contaminated
from refundry.llm.fingerprints import with_fingerprint
from refundry.llm.mixing import MixConfig, mix_sources
from refundry.sources.scratch import materialise
from tests.llm.corpus import check_passthrough_and_collect, table

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"


def write_inputs(spark, input_dir, documents, benchmark_items):
    table(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    table(spark, benchmark_items, "item_id BIGINT, text STRING").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_drops_only_expected_rows(spark, rng, tmp_path, ranks_file):
    def generate_text(n_words):
        return " ".join(
            "".join(rng.choices("ka ti mo nu re su".split(), k=4))
            for _ in range(n_words)
        )

    original = generate_text(200)
    benchmark_text = generate_text(12)
    clean_rows = [
        (doc_id, generate_text(50), "aa", rng.choice(["web", "books"]))
        for doc_id in range(10, 50)
    ]
    clean_rows += [
        (1, original, "aa", "web"),
        (None, generate_text(50), None, None),
        (2, generate_text(30_000), "aa", "zines"),
    ]
    dropped_by_stage = {
        "language_id": [
            (3, None, None, None),
            (4, "", "aa", "web"),
            (5, "1 2 3", "aa", "web"),
        ],
        "near_dedup": [
            (*duplicate, "aa", "web")
            for duplicate in (
                (1, original),
                (6, original.upper()),
                (7, f"{original} ka"),
            )
        ],
        "decontamination": [
            (8, f"{generate_text(40)} {benchmark_text}", "aa", "books")
        ],
    }
    remaining = Counter(
        [*clean_rows, *(row for rows in dropped_by_stage.values() for row in rows)]
    )
    input_dir = write_inputs(
        spark, tmp_path, remaining.elements(), [(1, benchmark_text)]
    )
    docs, (*filters, (_, mix), (_, pack)) = (
        spark.read.parquet(f"{input_dir}/documents.parquet"),
        corpus_pipeline.STAGES,
    )
    for name, stage in filters:
        docs = materialise(stage(spark, docs, input_dir))
        remaining -= Counter(dropped_by_stage[name])
        assert Counter(check_passthrough_and_collect(docs)) == remaining

    docs = materialise(mix(spark, docs, input_dir))
    copy_counts = Counter(check_passthrough_and_collect(docs))
    assert copy_counts.keys() == remaining.keys() and {
        copy_counts[row] for row in clean_rows[:-1]
    } == {2}
    segments = pack(spark, docs, input_dir).selectExpr(
        "inline(arrays_zip(doc_ids, doc_offsets))"
    )
    packed_counts = Counter(
        row.doc_ids for row in segments.filter("doc_offsets = 0").collect()
    )
    assert packed_counts == Counter(row[0] for row in copy_counts.elements())


def test_handles_empty_corpus(spark, tmp_path, ranks_file):
    packed = corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], []))
    assert "input_ids" in packed.columns and packed.collect() == []


def test_operators_chain_without_materialising_intermediate_results(spark):
    documents = table(
        spark,
        [(1, "one", "aa", "web"), (2, "two", "aa", "web"), (3, "leak", "aa", "web")],
        DOCUMENT_SCHEMA,
    )
    for benchmark_text in ("leak", "two"):
        documents = drop_contaminated(
            documents,
            table(spark, [(1, benchmark_text)], "item_id BIGINT, text STRING"),
        )
    mixed = mix_sources(
        documents, spark.sql("SELECT 'web' AS source, 1 AS weight"), MixConfig(volume=2)
    )
    assert (
        with_fingerprint(mixed)
        .selectExpr("lang", "size(fingerprint)", "doc_id")
        .collect()
        == [("aa", 16, 1)] * 2
    )
