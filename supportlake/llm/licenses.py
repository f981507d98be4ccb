"""Recognise licences by the digest of a whole text in canonical form.

Case, punctuation, white space, copyright lines and equivalent spellings vary
between copies of one licence. With these normalised, equal licences have equal
SHA-256 digests, and a hash join finds them. Both a document as a whole and each
of its lines are looked up, since notices such as "Released under the MIT
License." stand on a line of their own.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Beginnings of words that are spelled in other ways in licence texts; the first is replaced by the second.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "noninfringement": "non infringement", "copyright holder": "copyright owner",
    "merchantibility": "merchantability", "favour": "favor", "organisation": "organization", "v3": "version 3", "v2": "version 2",
    "https": "http", "per cent": "percent",
}
# BSD licences name their owner in these places.
OWNERS = {
    r"neither the name of .{1,120}? nor the names of \w+ contributors": "neither the name of the owner nor the names of its contributors",
    r"this software is provided by .{1,120}? as is and any express": "this software is provided by the owner as is and any express",
    r"in no event shall .{1,120}? be liable for any direct": "in no event shall the owner be liable for any direct",
}
# A line that begins with "copyright" names an owner, unless one of these words of licence texts follows.
NOT_OWNERS = """notice notices holder holders owner owners ownership law laws license licence licenses permission patent patents statement
    statements line lines disclaimer interest treaty doctrines and or the on in of to is are if also those""".split()
COPYRIGHT_LINE = (r"^[^\p{L}]*(©|(copyright|\(c\)).*(\d{4}|©|\(c\))|copyright\s+(?!(" + "|".join(NOT_OWNERS) + r")\b)\p{L})")

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""


def _whole_texts() -> list[tuple[str, str]]:
    """(licence, text) of the files in license_texts, in the forms in which they are usually copied.

    Licences come with or without the appendix on how to apply them, and BSD
    licences with or without a title, numbers and the reservation of rights.
    """
    out = []
    folder = resources.files(__package__) / "license_texts"  # the package may lie in a zip
    for path in sorted((f for f in folder.iterdir() if f.name.endswith(".txt")), key=lambda f: f.name):
        text, name = path.read_text("utf-8"), path.name.removesuffix(".txt")
        forms = [text, re.sub(r"(?m)^.*\[yyyy\].*$", "", text)]
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms += [terms, terms + end] if end else []
        if name.startswith("BSD"):
            forms += [re.sub(r"(?m)^All rights reserved\.$", "", f) for f in forms]
            forms += [re.sub(r"(?m)^\s*\d\. ", "", f) for f in forms]
            title = f"BSD {name[4]}-Clause License\n"
            forms += [title + f for f in forms] + [f'{title[:-1]} ("{other}")\n{f}' for other in ("Simplified BSD License", "New BSD License") for f in forms]
        out += [(name, form) for form in dict.fromkeys(forms)]
    return out


# (SPDX identifier, whole text of a licence or of its usual notice)
KNOWN_LICENSES = [
    ("MIT", _MIT), ("MIT", "MIT License\n" + _MIT), ("MIT", "The MIT License (MIT)\n" + _MIT), ("ISC", _ISC), ("ISC", "ISC License\n" + _ISC),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."), ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."), ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."), ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    *_whole_texts(),
]


def canonical_lines(text: Column) -> Column:
    """The lines of a text as lower-case words and numbers, one space apart, without copyright lines and empty ones."""
    lines = F.filter(F.split(F.lower(text), "\n"), lambda line: ~line.rlike(COPYRIGHT_LINE))
    return F.filter(F.transform(lines, lambda line: F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))), lambda line: line != "")


def _spelled(text: Column) -> Column:
    """One spelling for each word. Each word must have a space before it."""
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {other}"), F.lit(f" {usual}"))
    return text


def canonical(lines: Column) -> Column:
    """A whole text in canonical form, from its lines."""
    text = _spelled(F.concat(F.lit(" "), F.array_join(lines, " ")))
    for pattern, usual in OWNERS.items():
        text = F.when(F.contains(text, F.lit(pattern.split(" .")[0])), F.regexp_replace(text, pattern, usual)).otherwise(text)
    return F.trim(text)


def digest(text: Column) -> Column:
    return F.sha2(canonical(canonical_lines(text)), 256)


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """(doc_id, whole_license, licenses) for each row: the licence that the text as a whole is, and all that it or a line of it names.

    ``known`` holds (license, text) and defaults to common licences and usual
    notices. Texts without a match have null and an empty array; so have null
    texts. If two known licences have one digest, the smaller name counts.
    """
    spark = docs.sparkSession
    known = known if known is not None else spark.createDataFrame(KNOWN_LICENSES, "license string, text string")
    known = known.where("license is not null").select("license", canonical(canonical_lines(F.col("text"))).alias("text")).where("text != ''")
    known = known.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("license").alias("license"))
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("row"))
    # The whole text has line 0. Lines are spelled together, each after a line break and a space.
    lines = texts.select("row", canonical_lines(F.col("text")).alias("lines"))
    each = F.split(_spelled(F.concat(F.lit(" "), F.array_join("lines", "\n "))), "\n")
    parts = lines.select("row", F.posexplode(F.concat(F.array(canonical(F.col("lines"))), each)).alias("line", "part"))
    found = (parts.withColumn("digest", F.sha2(F.trim("part"), 256)).join(known, "digest").groupBy("row")
                  .agg(F.min(F.when(F.col("line") == 0, F.col("license"))).alias("whole_license"), F.sort_array(F.collect_set("license")).alias("licenses")))
    return texts.join(found, "row", "left").select("doc_id", "whole_license", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))
