"""Finding known licence texts by the digest of their canonical form."""

from __future__ import annotations

import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.storage import small_table

#: Spellings that licence texts use for the same thing, and the one kept.
EQUIVALENT = (
    ("licence", "license"), ("sublicence", "sublicense"), ("sub license", "sublicense"),
    ("acknowledgement", "acknowledgment"), ("copyright owner", "copyright holder"),
    ("favour", "favor"), ("fulfil ", "fulfill "), ("merchantibility", "merchantability"),
    ("non commercial", "noncommercial"), ("organisation", "organization"),
    ("per cent", "percent"), ("whilst", "while"), ("wilful", "willful"), ("https", "http"),
)
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”‘’«»–—•·"

#: Names under which notices refer to a licence, and its SPDX identifier.
NAMED = (
    ("MIT License", "MIT"),
    ("Apache License, Version 2.0", "Apache-2.0"),
    ("GNU General Public License, version 2", "GPL-2.0"),
    ("GNU General Public License, version 3", "GPL-3.0"),
    ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
    ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    ("Mozilla Public License, version 2.0", "MPL-2.0"),
    ("BSD 2-Clause License", "BSD-2-Clause"),
    ("BSD 3-Clause License", "BSD-3-Clause"),
    ("ISC License", "ISC"),
    ("CC0 1.0", "CC0-1.0"),
    ("CC BY 4.0", "CC-BY-4.0"),
    ("CC BY-SA 4.0", "CC-BY-SA-4.0"),
    ("CC BY-NC 4.0", "CC-BY-NC-4.0"),
    ("CC BY-NC-SA 4.0", "CC-BY-NC-SA-4.0"),
    ("CC BY-ND 4.0", "CC-BY-ND-4.0"),
)
NOTICES = ("Released under", "Licensed under", "Distributed under", "Available under",
           "This work is licensed under", "This software is licensed under",
           "This project is licensed under", "This file is licensed under")

#: Licence texts short enough to be found whole in a document.
TEXTS = (
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
)


#: By licence, digests of the canonical forms of its full text: with its usual
#: headings and without, with and without the appendix on how to apply it.
FULL_TEXTS = Path(__file__).with_name("licence_digests.json")


def known_licences() -> list[tuple[str, str]]:
    """``(licence, text)`` of full texts and of the usual one-line notices."""
    notices = [(licence, f"{start} {the}{name}") for name, licence in NAMED
               for start in NOTICES for the in ("the ", "")]
    tags = [(licence, f"SPDX-License-Identifier: {licence}") for _, licence in NAMED]
    return [*TEXTS, *notices, *tags]


def _usual_spelling(text: Column) -> Column:
    for variant, kept in EQUIVALENT:
        text = F.replace(text, F.lit(variant), F.lit(kept))
    return text


def whole_text(lines: Column) -> Column:
    """Canonical lines as one, with variant spellings across line ends too."""
    return _usual_spelling(F.array_join(lines, " "))


def canonical_lines(text: Column) -> Column:
    """A text's lines without case, punctuation, copyright lines and variant
    spellings; words are one space apart."""
    # The copyright sign becomes the word, so that one rule finds both.
    plain = F.replace(F.lower(text), F.lit("©"), F.lit("copyright "))
    plain = F.translate(plain, PUNCTUATION + "\t\r\v\f ", " " * (len(PUNCTUATION) + 5))
    plain = _usual_spelling(F.regexp_replace(plain, "  +", " "))
    lines = F.transform(F.split(plain, "\n"), lambda x: F.trim(x))
    return F.filter(lines, lambda x: (x != "") & ~x.rlike(r"^(?:copyright (?:c |copyright |\d)|c \d)"))


def find_licences(docs: DataFrame, known: Sequence[tuple[str, str]] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences whose entire text is a document, or a line of one.

    Returns a row for each licence in each document: the id, ``licence``,
    ``whole`` (the document is nothing else) and ``lines`` (the numbers, among
    the lines that count, of those that are a notice of that licence).

    Texts are brought into a canonical form and looked up by SHA-256 in a
    join; ``known`` holds ``(licence, text)`` pairs, by default
    :func:`known_licences` and the digests in :data:`FULL_TEXTS`. Each text is looked up once as a whole and once
    for each different line.

    Null and blank texts hold no licence. Rows that repeat an id count as one
    document. Other columns aren't used. An empty table gives no rows.
    """
    spark = docs.sparkSession
    full = []
    if known is None:
        known = known_licences()
        full = [(licence, x) for licence, found in json.loads(FULL_TEXTS.read_text()).items()
                for x in found]

    def digest(line: Column) -> Column:
        return F.sha2(line, 256)

    digests = (small_table(spark, known, "licence string, text string")
               .select("licence", digest(whole_text(canonical_lines(F.col("text"))))
                       .alias("digest"))
               .union(small_table(spark, full, "licence string, digest string")).distinct())
    lines = docs.select(F.col(id_col).alias("id"), canonical_lines(F.col(text_col)).alias("lines"))
    # Line 0 stands for the whole text.
    units = lines.select("id", F.posexplode(F.concat(
        F.array(whole_text(F.col("lines"))), "lines")).alias("line", "text")).where("text != ''")
    return (units.select("id", "line", digest(F.col("text")).alias("digest"))
            .join(digests, "digest")
            .groupBy("id", "licence")
            .agg(F.max(F.col("line") == 0).alias("whole"),
                 F.array_sort(F.collect_set(F.when(F.col("line") > 0, F.col("line")))).alias("lines"))
            .withColumnRenamed("id", id_col))
