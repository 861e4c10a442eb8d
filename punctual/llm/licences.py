"""Recognise licences by the digests of their whole texts.

A text is brought to a canonical form in which differences that don't matter in
law are gone: case, punctuation, white space, copyright lines and equivalent
spellings.  The digest of that form is looked up among those of known licences.
The same is done for every single line, as notices often stand on a line of
their own in a longer document.

All of it is DataFrame functions: no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.llm.common import let
from punctual.llm.licence_digests import WHOLE_TEXTS

# Spellings that licence texts use for the same word, each with the form kept here.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "authorised": "authorized",
    "favour": "favor",
    "honour": "honor",
    "judgement": "judgment",
    "whilst": "while",
    "cc by": "creative commons attribution",
    "gnu gpl": "gnu general public license",
    "version": "v",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "https": "http",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

# SPDX identifier, and a text that grants the licence: its own text or a usual notice.  Longer licences are known by the
# digests in WHOLE_TEXTS.
KNOWN = (
    ("MIT", MIT),
    ("MIT", "MIT License\n\n" + MIT),
    ("MIT", "The MIT License (MIT)\n\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", "ISC License\n\n" + ISC),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
)


# A line that says whose the text is: the word or sign, then a sign, a year (or the place for one) or a name; or that all
# rights are reserved.  Lines of a
# licence can begin with "copyright holders", or with "(c)" as the third item of a list; they stay.
NOT_A_NAME = (
    "and|grants?|holders?|infringements?|interests?|in|is|laws?|licen[cs]es?|notices?|on|or|owners?|ownership|permissions?"
    "|protection|related|rights?|similar|statements?|status|treaty|treaties"
)
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:(?i:copyright)[^\p{L}\p{N}\n]*(?:(?i:\(c\))|[©\d<\[{])"
    rf"|(?:Copyright|COPYRIGHT):? +(?:by +)?(?!(?i:{NOT_A_NAME})\b)\p{{L}}"
    r"|(?i:\(c\)) *(?:(?i:copyright)|[\d<\[{])|©|(?i:all rights reserved)(?=[^\p{L}\p{N}\n]*(?:\n|$)))[^\n]*(?:\n|$)"
)


def canonical(text: Column) -> Column:
    """The text without case, punctuation, copyright lines and differences of spelling; words have one space between."""
    plain = F.regexp_replace(text, COPYRIGHT_LINE, "")
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}]+", " "), F.lit(" "))

    def spelled(words: Column) -> Column:
        for other, kept in SPELLINGS.items():
            words = F.replace(words, F.lit(f" {other} "), F.lit(f" {kept} "))
        return F.trim(words)

    return let(plain, spelled)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def scan(docs: DataFrame, known: tuple[tuple[str, str], ...] = KNOWN) -> DataFrame:
    """(doc_id, licence, notices, digest) for every row of ``docs``.

    ``licence`` is what the whole text is (null: no known licence), ``notices``
    lists in alphabetical order what its single lines are, ``digest`` is that of
    the whole text.  A null text counts as empty, which is no licence.  Repeated
    rows get equal results."""
    texts = docs.sparkSession.createDataFrame(list(known), "spdx string, text string")
    whole = docs.sparkSession.createDataFrame(list(WHOLE_TEXTS), "licence string, digest string")
    digests = texts.select(digest(F.col("text")).alias("digest"), F.col("spdx").alias("licence")).unionByName(whole).dropDuplicates(["digest"])
    names = F.create_map(*[F.lit(x) for r in digests.collect() for x in (r["digest"], r["licence"])])
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda x: x != "")
    notices = F.filter(F.transform(lines, lambda x: F.try_element_at(names, digest(x))), lambda x: x.isNotNull())
    rows = docs.select("doc_id", digest(text).alias("digest"), F.array_join(F.array_sort(F.array_distinct(notices)), ",").alias("notices"))
    return rows.join(F.broadcast(digests), "digest", "left").select("doc_id", "licence", "notices", "digest")
