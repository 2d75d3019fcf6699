"""Licence texts found by the digest of their canonical form.

Texts are lower-cased, lines with a copyright notice are dropped, punctuation
and white space become single spaces and equivalent spellings are made one.
What remains is hashed, and the digests are joined with those of known texts:
for each document as a whole, and for each of its lines.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(copyright\s*(\(c\)|©|\d{4})|\(c\)|©)[^\n]*$"
#: Spellings that stand for the same word.
EQUIVALENT = {
    "licence": "license", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "non commercial": "noncommercial", "organisation": "organization", "favour": "favor", "whilst": "while",
    "version": "v", "gnu gpl": "gnu general public license", "gplv3": "gnu general public license v 3",
}

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
#: Longer full texts, one file for each licence.
TEXTS = Path(__file__).with_name("license_texts")
#: (licence, text): short full texts and the notices by which works name their licence.
KNOWN_TEXTS = [
    ("MIT", MIT_GRANT),
    ("MIT", "MIT License\n" + MIT_GRANT),
    ("MIT", "The MIT License (MIT)\n" + MIT_GRANT),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies. {ISC_WARRANTY}"),
    ("0BSD", f"{ISC_GRANT}. {ISC_WARRANTY}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("proprietary", "All rights reserved."),
]


def canonical_digest(text: Column) -> Column:
    """SHA-256 of the canonical form; null where nothing is left of the text."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, word in EQUIVALENT.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {word} "))
    text = F.trim(text)
    return F.when(text != "", F.sha2(text, 256))


def usual_forms(text: str) -> set[str]:
    """A full text as works carry it: with its template filled in, without its appendix, title or bullet numbers."""
    forms = {text, re.sub(r"(?mi)^\W*copyright \[yyyy\].*$", "", text)}
    forms |= {f[: end.end()] for f in forms if (end := re.search(r"END OF TERMS AND CONDITIONS", f))}
    if grant := re.search(r"Redistribution and use in source and binary forms", text):
        body = text[grant.start() :]
        bodies = {body, re.sub(r"(?m)^\s*\d\. ", "", body)}
        clauses = len(re.findall(r"(?m)^\s*\d\. ", body))
        titles = ["", f"BSD {clauses}-Clause License\n", f"The BSD {clauses}-Clause License\n"]
        forms |= {t + rights + b for t in titles for rights in ("", "All rights reserved.\n") for b in bodies}
    return forms | {f.replace("https://", "http://") for f in forms} | {re.sub("http://", "https://", f) for f in forms}


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of all known full texts and notices."""
    files = sorted(TEXTS.glob("*.txt"))
    return KNOWN_TEXTS + [(f.stem, form) for f in files for form in sorted(usual_forms(f.read_text("utf-8")))]


def known_licenses(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """(digest, license) of the given (licence, text) pairs, or of all known texts."""
    rows = spark.createDataFrame(known_texts() if texts is None else texts, "license string, text string")
    digests = rows.groupBy(canonical_digest(F.col("text")).alias("digest")).agg(F.min("license").alias("license"))
    # Only digests go on to the joins, which makes the table small enough to broadcast.
    return spark.createDataFrame(digests.collect(), digests.schema)


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, digest, license, notices) for every document.

    ``license`` is set if the entire text is a known one, ``notices`` lists the
    licences named by lines that are known texts.  Null and empty texts have no
    digest and match nothing.  Repeated rows are returned as often as they
    appear; rows that share a doc_id share their notices.
    """
    whole = docs.select("doc_id", canonical_digest(F.col("text")).alias("digest")).join(known, "digest", "left")
    lines = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
    notices = (
        lines.select("doc_id", canonical_digest(F.col("line")).alias("digest"))
        .join(known, "digest")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("license")).alias("notices"))
    )
    return whole.join(notices, "doc_id", "left").select(
        "doc_id", "digest", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
