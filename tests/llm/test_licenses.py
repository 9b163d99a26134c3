"""Tests for license detection across common formatting variants. Copyright holder names are fictional."""

import hashlib
import textwrap
from importlib import resources

import pytest

from refundry.llm.license_catalogue import read_licenses, load_bundled_licenses
from refundry.llm.licenses import scan_licenses
from tests.llm.corpus import generate_words, table, sort_rows

LICENSE_SCHEMA = "license_id STRING, text STRING"


def read_license_text(license_id):
    return (
        (resources.files("refundry.llm") / "license_texts" / f"{license_id}.txt")
        .read_text()
        .partition("\n")[2]
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_matching_ignores_only_cosmetic_differences(spark):
    mit = read_license_text("MIT")
    bsd = read_license_text("BSD-3-Clause")
    uppercase_mit = textwrap.indent(
        f"© Acme\n{textwrap.fill(mit.upper(), 30)}", " * "
    ).replace("\n", "\r\n")
    bsd_with_copyright = f"Copyright 1999 Acme.\nAll rights reserved.\n{bsd.replace('HOLDER OR', 'OWNER OR')}"
    mpl_header = textwrap.indent(
        read_license_text("MPL-2.0").replace("https", "http"), "// "
    )
    cases = [
        (
            f"The MIT Licence (MIT)\n\nCopyright (c) 2020 A. Nobody\n{mit}",
            ["MIT"],
            "document",
        ),
        (uppercase_mit, ["MIT"], "document"),
        (
            mit.replace("sublicense", "sub-licence")
            .replace('"', "”")
            .replace(" and ", " & "),
            ["MIT"],
            "document",
        ),
        (bsd_with_copyright, ["BSD-3-Clause"], "document"),
        (
            bsd.replace("1. ", "(a) ").replace("2. ", "* ").replace("3. ", "(c) "),
            ["BSD-3-Clause"],
            "document",
        ),
        (read_license_text("BSD-2-Clause"), ["BSD-2-Clause"], "document"),
        (mit.replace("without restriction", "with restriction"), [], None),
        (f"{mit}The Software shall be used for good.", [], None),
        (
            mit.replace(
                "\n\nTHE SOFTWARE",
                "\n\nThe Software shall be used for good.\n\nTHE SOFTWARE",
            ),
            [],
            None,
        ),
        (
            textwrap.indent(mit, "# ", lambda line: True)
            + "\nimport sys\n\nprint(sys.argv)",
            ["MIT"],
            "paragraph",
        ),
        (
            f"MIT License Copyright (c) 2020 A. Nobody {' '.join(mit.split())}",
            ["MIT"],
            "document",
        ),
        ("Copyright 2020 Acme. Licensed under the MIT License.", ["MIT"], "document"),
        (f"Copyright 2020 Acme. No commercial use.\n{mit.lstrip()}", [], None),
        (f"{mpl_header}\nint main() {{}}", ["MPL-2.0"], "paragraph"),
        (
            "Intro\nReleased under the MIT License.\nLICENCED UNDER CC BY-NC 4.0",
            ["CC-BY-NC-4.0", "MIT"],
            "line",
        ),
        ("This is not released under the MIT License.", [], None),
        (
            "Filler line.\n" * 50_000 + "All rights reserved.",
            ["LicenseRef-All-Rights-Reserved"],
            "line",
        ),
    ]
    matches_df = scan_licenses(
        table(spark, enumerate(text for text, _, _ in cases)),
        load_bundled_licenses(spark),
    )
    expected = [(scope == "document", ids, scope) for _, ids, scope in cases]
    assert [row[2:] for row in sorted(matches_df.collect())] == expected


def test_detects_full_license_texts_regardless_of_line_wrapping(spark):
    cases = []
    for path in (resources.files("refundry.llm") / "license_texts" / "full").iterdir():
        text, license_id = path.read_text(), path.name.removesuffix(".txt")
        one_line = " ".join(text.split())
        cases += [
            (variant, license_id, "document")
            for variant in (text, one_line, textwrap.fill(one_line, 47))
        ]
        cases += [
            (f"Third-party notices\n\n{text}\n\nThe end.", license_id, "paragraph")
        ]
        cases += [(one_line.replace(" not ", " "), None, None)]
    matches_df = scan_licenses(
        table(spark, enumerate(text for text, _, _ in cases)),
        load_bundled_licenses(spark),
    )
    assert len(cases) == 40
    for row, (_, license_id, scope) in zip(
        sorted(matches_df.collect()), cases, strict=True
    ):
        assert row.scope == scope and license_id in (row.license_ids or [None]), (
            license_id,
            scope,
        )


def test_results_match_brute_force_search_over_paragraph_spans(spark, rng):
    clauses = [" ".join(generate_words(rng, 6)) for _ in range(4)]
    licenses = {f"L{i}": rng.choices(clauses, k=rng.randint(1, 4)) for i in range(8)}
    documents = [
        rng.choices([*clauses, "some other text"], k=rng.randint(1, 9))
        for _ in range(200)
    ]
    texts = (
        "\n\n".join(textwrap.fill(f"{clause.upper()}!", 25) for clause in paragraphs)
        for paragraphs in documents
    )
    catalogue_df = table(
        spark,
        [
            (license_id, "\n".join(paragraphs))
            for license_id, paragraphs in licenses.items()
        ],
        LICENSE_SCHEMA,
    )
    results = sorted(
        scan_licenses(table(spark, enumerate(texts)), catalogue_df).collect()
    )
    for row, paragraphs in zip(results, documents, strict=True):
        spans = [
            paragraphs[start:end]
            for end in range(len(paragraphs) + 1)
            for start in range(end)
        ]
        assert row.license_ids == [
            license_id for license_id, text in licenses.items() if text in spans
        ]
        assert row.is_license == (paragraphs in licenses.values())


def test_handles_edge_case_rows(spark):
    licenses = [
        ("b", "Do as you like"),
        ("a", "do as you like."),
        ("a", "Do as you like"),
        (None, "No"),
        ("c", None),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "Copyright 2001 Acme"),
        *[(4, "DO AS YOU LIKE")] * 2,
        (4, "No"),
        (None, "No"),
    ]
    empty_hash, matched_hash, unmatched_hash = (
        hashlib.sha256(text).hexdigest() for text in (b"", b"doasyoulike", b"no")
    )
    assert sort_rows(
        scan_licenses(
            table(spark, rows), table(spark, licenses, LICENSE_SCHEMA)
        ).collect()
    ) == sort_rows(
        [
            *((doc_id, empty_hash, False, [], None) for doc_id in (1, 2, 3)),
            (4, matched_hash, True, ["a", "b"], "document"),
            *((doc_id, unmatched_hash, False, [], None) for doc_id in (4, None)),
        ]
    )


def test_handles_empty_corpus_or_catalogue(spark):
    assert scan_licenses(table(spark, []), load_bundled_licenses(spark)).collect() == []
    assert (
        scan_licenses(
            table(spark, [(1, read_license_text("MIT"))]),
            table(spark, [], LICENSE_SCHEMA),
        )
        .first()
        .license_ids
        == []
    )


def test_reads_license_catalogue_from_directory(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Keep it\nin the house.\n")
    assert read_licenses(spark, str(tmp_path)).collect() == [
        ("House-1.0", "Keep it\nin the house.\n")
    ]
