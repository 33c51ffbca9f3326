"""Licence scans by canonical digest.

A text is brought into a canonical form (lower case, no punctuation, no copyright lines, one spelling for
words that are written in several ways) and its digest is joined with the digests of known licence texts
and notices. The whole text is looked up, and each of its lines, since notices stand on a line of their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlens.sources.tables import read_table

# Spellings that licence comparisons treat as equal: the right one replaces the left one.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright holder": "copyright owner",
    "merchantibility": "merchantability",
    "per cent": "percent",
    "whilst": "while",
    "https": "http",
}

# Parts of licence texts that each work fills in: names of holders, and the address of a publisher that moved.
FILLED_IN = {
    r"neither the names? of .{1,200}? nor the names? of (\w+ )?contributors": "neither the name of the copyright owner nor the names of its contributors",
    r"provided by .{1,200}? as is": "provided by the copyright owners and contributors as is",
    r"as is and .{1,200}? disclaims? all warranties": "as is and the author disclaims all warranties",
    r"in no event shall .{1,200}? be liable": "in no event shall the copyright owner be liable",
    r"\b(51 franklin st|59 temple place|675 mass ave).{1,60}? usa\b ?": "",
}
_FILLED_IN_NEAR = ("in no event shall", "free software foundation")

# Titles that stand above licence texts which have none of their own.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", "BSD 2-Clause \"Simplified\" License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", "BSD 3-Clause \"New\" or \"Revised\" License"),
}

_AS_IS = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
    "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
    "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, "
    "DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
    "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
# Short licence texts and the notices by which works name their licence, by SPDX identifier.
KNOWN = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
     "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
     "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
     "conditions: The above copyright notice and this permission notice shall be included in all copies or substantial "
     "portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, "
     "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND "
     "NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
     "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
     "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. " + _AS_IS),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted. " + _AS_IS),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
)


# A line that is a copyright notice: a year, a sign, a field to fill in or a name follows. Lines of running
# text that begin with "copyright holder" or with an item (c) are none.
_NOTICE = (
    r"(?m)^[^\p{L}\p{N}\n]*(?:"
    r"(?i:copyright)[ \t:,]*(?:(?i:\(c\))|[©\[<{]|\d{4})"
    r"|(?:(?i:\(c\))|©)[ \t]*(?:(?i:copyright)|[\[<{]|\d{4})"
    r"|©[ \t]*\p{L}"
    r"|(?:Copyright|COPYRIGHT)[ \t]+(?:(?:by|BY|the|The|THE)[ \t]+)?"
    r"(?!(?i:holders?|owners?|ownership|notices?|licen[cs]es?|laws?|acts?|and|or|in|on|of|is|are|also)\b)\p{Lu}"
    r")[^\n]*|^[^\p{L}\p{N}\n]*(?i:all rights reserved)[^\p{L}\p{N}\n]*(?=\n|\z)"
)


def canonical_lines(text: Column) -> Column:
    """The text in lower case without punctuation and copyright notices, its line ends kept; null is empty."""
    form = F.regexp_replace(F.coalesce(text, F.lit("")), _NOTICE, "")
    return F.regexp_replace(F.lower(form), r"[^\p{L}\p{N}\n]+", " ")


def respelled(lines: Column) -> Column:
    """Canonical lines joined into one, with one spelling for words written in several ways."""

    def respell(form: Column) -> Column:
        same = form
        for spelling, right in EQUIVALENT.items():
            same = F.regexp_replace(same, rf"\b{spelling}(?=s?\b)", right)
        filled = same
        for part, right in FILLED_IN.items():
            filled = F.regexp_replace(filled, part, right)
        same = F.when(reduce(or_, (form.contains(near) for near in _FILLED_IN_NEAR)), F.trim(filled)).otherwise(same)
        # A search for plain text costs far less than the patterns, which few texts need.
        return F.when(reduce(or_, (form.contains(spelling) for spelling in (*EQUIVALENT, *_FILLED_IN_NEAR))), same).otherwise(form)

    # As the item of an array, the joined text is computed once for all searches.
    return F.transform(F.array(F.trim(F.regexp_replace(lines, r"\s+", " "))), respell)[0]


def canonical(text: Column) -> Column:
    """The canonical form in one line, which does not depend on where the text's lines end."""
    return respelled(canonical_lines(text))


def known_texts() -> list[tuple[str, str]]:
    """(licence, text) of every known notice and licence text, by SPDX identifier.

    A licence text is there with and without its title, the numbers of its conditions (in short texts) and
    the appendix on how to apply it, since works leave these out.
    """
    stored = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")]
    found = set(KNOWN)
    for licence, text in (*stored, *(k for k in KNOWN if len(k[1]) > 300)):
        bodies = {text, re.split(r"(?<=END OF TERMS AND CONDITIONS)", text)[0]}
        if licence in TITLES:
            bodies.add(re.sub(r"(?m)^\d\. ", "", text))
            bodies |= {f"{title}\n\n{body}" for title in TITLES[licence] for body in bodies}
        else:
            bodies |= {body.lstrip().split(end, 1)[1] for body in bodies for end in ("\n", "\n\n")}
        found |= {(licence, body) for body in bodies}
    return sorted(found)


def known_digests(spark: SparkSession, known: Iterable[tuple[str, str]] | None = None) -> DataFrame:
    """(digest, licence) of (licence, text) pairs, by default of all known texts."""
    texts = spark.createDataFrame(list(known_texts() if known is None else known), "licence string, text string")
    return texts.groupBy(F.sha1(canonical(F.col("text"))).alias("digest")).agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, digests: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text_digest, whole_licence, licences) of every row, by unique key.

    whole_licence names the licence that the entire text is, else null. licences lists, in order, those
    that the text or one of its lines is; most texts have none. A null or empty text matches nothing.
    digests is a fixed list of licence texts, far smaller than the documents.
    """
    form = docs.select(F.col(key).alias(key), canonical_lines(F.col(text)).alias("form"))
    units = form.select(key, F.sha1(respelled(F.col("form"))).alias("text_digest"),
                        F.transform(F.array_distinct(F.split("form", "\n")), lambda x: F.sha1(respelled(x))).alias("lines"))
    units = units.select(key, "text_digest", F.explode(F.array_union(F.array("text_digest"), "lines")).alias("digest"))
    found = units.join(digests, "digest", "left")
    whole = F.max(F.when(F.col("digest") == F.col("text_digest"), F.col("licence")))
    return found.groupBy(key).agg(F.first("text_digest").alias("text_digest"), whole.alias("whole_licence"),
                                  F.array_sort(F.collect_set("licence")).alias("licences"))


def scan_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document states or is."""
    return scan_licences(read_table(spark, data_dir, "documents"), known_digests(spark))
