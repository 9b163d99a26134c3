"""Load known licence texts from the bundled set or from a folder, such as the plain-text SPDX licence list."""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from refundry.operators.frames import from_rows
from refundry.sources.schemas import build_schema

# Alternative licence names used in one-line notices, keyed by SPDX identifier.
_LICENSE_ALIASES = {
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0-only": [
        "GNU General Public License, version 2",
        "GNU General Public License v2.0",
        "GPLv2",
    ],
    "GPL-3.0-only": [
        "GNU General Public License, version 3",
        "GNU General Public License v3.0",
        "GPLv3",
    ],
    "ISC": [],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
}
_GRANT_PHRASES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
)
_LICENSE_NAME_TEMPLATES = ("{}", "the {}", "the {} License", "a {} License")


def load_bundled_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for common licences: full texts, standard headers and one-line notices."""
    return from_rows(
        spark,
        [*_read_long_texts(), *_read_short_texts(), *_generate_notices()],
        build_schema("license_id", "text"),
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``license_id`` and ``text`` from a folder with one ``<license_id>.txt`` file per licence."""
    texts = spark.read.text(folder, wholetext=True, pathGlobFilter="*.txt")
    return texts.selectExpr(
        "regexp_replace(_metadata.file_name, '[.]txt$', '') AS license_id",
        "value AS text",
    )


def _read_bundled_texts(*path_parts: str) -> Iterator[tuple[str, str]]:
    for path in resources.files(__package__).joinpath(*path_parts).iterdir():
        if path.is_file():
            yield path.name.removesuffix(".txt"), path.read_text(encoding="utf-8")


def _read_long_texts() -> Iterator[tuple[str, str]]:
    """Yield each licence in ``license_texts/full``, both as published and without the appendix after its terms."""
    for license_id, text in _read_bundled_texts("license_texts", "full"):
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        yield from (
            (license_id, variant)
            for variant in dict.fromkeys((text, terms + end_marker, terms))
        )


def _read_short_texts() -> Iterator[tuple[str, str]]:
    """Yield each licence in ``license_texts`` with variants of its title line, which copies may change or omit."""
    for license_id, text in _read_bundled_texts("license_texts"):
        title, _, body = text.partition("\n")
        for heading in ("", title, f"The {title}", f"The {title} ({license_id})"):
            yield license_id, f"{heading}\n{body}"


def _generate_notices() -> Iterator[tuple[str, str]]:
    yield "LicenseRef-All-Rights-Reserved", "All rights reserved."
    for license_id, aliases in _LICENSE_ALIASES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in (license_id, *aliases):
            yield from (
                (license_id, f"{grant} {template.format(name)}.")
                for grant in _GRANT_PHRASES
                for template in _LICENSE_NAME_TEMPLATES
            )
