"""Licence texts and notices, found by the digest of their canonical form.

A text's canonical form has no case, punctuation, copyright lines, names of
holders or spelling variants.  The digests of whole documents and of their single lines are joined
with the digests of known licence texts, so only complete texts match, and the
join carries digests instead of texts.

The full texts lie in license_texts/, one file per licence.  The Creative Commons
licences other than CC0 are known by their notices only.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import read_table

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# SPDX names and the texts or notices that stand for them.
KNOWN = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC.format(condition=", provided that the above copyright notice and this permission notice appear in all copies")),
    ("0BSD", _ISC.format(condition="")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
]

TEXTS = Path(__file__).resolve().parent / "license_texts"

# What the licences are called in headings and notices.
NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "ISC": ["ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD License", "Zero-Clause BSD"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", 'Apache License, Version 2.0 (the "License")'],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal License"],
}
for _short, _long, _versions in [
    ("GPL", "GNU General Public License", ["1.0", "2.0", "3.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("LGPL", "GNU Library General Public License", ["2.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.2", "1.3"]),
]:
    for _version in _versions:
        _number = _version.removesuffix(".0")
        NAMES[f"{_short}-{_version}"] = [f"{_long}{v}{n}" for v in (" version ", " v", " ") for n in {_number, _version}] + [f"{_short}v{_number}", f"{_short}-{_version}"]
for _short, _long in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version, _area in (("4.0", "International"), ("3.0", "Unported")):
        _full = f"Creative Commons {_long} {_version}"
        NAMES[f"CC-{_short}-{_version}"] = [f"CC {_short} {_version}", _full, f"{_full} License", f"{_full} {_area}", f"{_full} {_area} License"]

# Spellings that count as the same, after lower-casing and removal of punctuation.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement", "organisation": "organization", "v 2 0": "version 2 0", "https": "http"}
# Names of holders and old addresses, in which copies of one licence differ.
HOLDERS = {
    "neither the name of .{1,120}? nor the names of (its|their|any) contributors": "neither the name of the holder nor the names of its contributors",
    "software is provided by .{1,120}? as is": "software is provided by the holder as is",
    "in no event shall .{1,120}? be liable": "in no event shall the holder be liable",
    "(51 franklin st|59 temple place|675 mass ave).{1,60}? usa ": "",
}


def known_texts() -> list[tuple[str, str]]:
    """Full texts, with the usual headings, and notices of the common licences, as rows (license, text)."""
    full = [(name, text) for name, text in KNOWN if "\n" in text]
    full += [(path.stem, path.read_text()) for path in sorted(TEXTS.glob("*.txt"))]
    end = "END OF TERMS AND CONDITIONS"  # what follows tells how to apply the licence, and is often left out
    full += [(name, text[: text.index(end) + cut]) for name, text in full if end in text for cut in (0, len(end))]
    # Conditions are numbered or have bullets.
    full += [(name, re.sub(r"(?m)^ *\d\. ", "* ", text)) for name, text in full if name.startswith("BSD")]
    rows = KNOWN + full
    for name, text in full:
        rows += [(name, f"{the}{title}\n{text}") for title in NAMES.get(name, []) for the in ("", "The ")]
    for name, titles in NAMES.items():
        for verb in ("Licensed", "Released", "Distributed", "Available", *(f"This {what} is {how}" for what in ("work", "project", "software", "program", "file", "document") for how in ("licensed", "released", "distributed"))):
            rows += [(name, f"{verb} under {the}{title}") for title in titles for the in ("", "the ", "a ", "the terms of the ")]
        rows += [(name, f"SPDX-License-Identifier: {name}{which}") for which in ("", *(("-only", "-or-later") if name.split("-")[0] in ("GPL", "LGPL", "AGPL", "GFDL") else ()))]
    return rows


def canonical(text: Column) -> Column:
    """The text in lower case without punctuation, copyright lines, holders' names and spelling variants."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n]*((copyright|\(c\)|©)[^\n]*(\d{4}|yyyy|all rights reserved)[^\n]*|all rights reserved[^\p{L}\n]*)$", " ")
    text = F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), r"[^\p{L}\p{N}]+", " ")
    for variant, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {variant} "), F.lit(f" {usual} "))
    for wording, usual in HOLDERS.items():
        text = F.regexp_replace(text, wording, usual)
    return F.trim(text)


def license_matches(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Known licence texts (license, text) in documents (doc_id, text, ...).

    A document matches as a whole or by any of its lines.  Returns one row per
    input document and licence found in it: doc_id, license, n_lines that match,
    and whole_text.  Documents without a match, null texts and texts that are
    empty in canonical form give no row.  Rows that repeat a doc_id count
    together.  Other columns are ignored.
    """
    digests = known.select("license", F.sha2(canonical(F.col("text").cast("string")), 256).alias("digest"), F.length(canonical(F.col("text").cast("string"))).alias("size"))
    digests = digests.where("size > 0").select("license", "digest").distinct()
    text = F.col("text").cast("string")
    parts = documents.select(F.col("doc_id"), text.alias("text")).where("text is not null")
    whole = F.struct(F.col("text").alias("part"), F.lit(True).alias("whole"))
    lines = F.transform(F.split("text", "\n"), lambda line: F.struct(line.alias("part"), F.lit(False).alias("whole")))
    parts = parts.select("doc_id", F.inline(F.concat(F.array(whole), lines)))
    found = parts.select("doc_id", "whole", F.sha2(canonical(F.col("part")), 256).alias("digest")).join(digests, "digest")
    return found.groupBy("doc_id", "license").agg(F.count_if(~F.col("whole")).alias("n_lines"), F.max("whole").alias("whole_text"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences in the whole `documents` table."""
    return license_matches(read_table(spark, folder, "documents"), spark.createDataFrame(known_texts(), "license string, text string"))
