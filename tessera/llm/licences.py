"""Recognise licence texts by the digest of their canonical form.

A text is reduced to its lower-case letters and digits, without copyright
lines, with equivalent spellings made equal and without the owners that some
terms name.  The digest of what is left is
looked up among those of known licences, for whole documents and for each of
their lines, so that notices inside other text are found as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import read_table

# Spellings that licence comparison treats as the same word.
EQUIVALENT = {
    "licence": "license", "sublicence": "sublicense", "organisation": "organization", "authorisation": "authorization",
    "authorised": "authorized", "utilisation": "utilization", "merchantibility": "merchantability",
    "noninfringment": "noninfringement", "whilst": "while", "https": "http",
}
# Words that follow "copyright" or "(c)" where a line of the terms begins with
# it, and not a statement of who owns the work.
TERMS_AFTER_COPYRIGHT = ("also|and|are|disclaimers?|doctrines|holders?|if|interests?|in|is|laws?|licenses?|licences?|like|line"
                         "|notices?|of|on|or|owners?|ownership|patents?|permission|resulting|rights?|statements?|those|to"
                         "|the (software|library|program)|treaty")
TERMS_AFTER_C = "representations|the|under|you"
COPYRIGHT_LINE = (rf"^\W*(copyright\b(?!\W*({TERMS_AFTER_COPYRIGHT})\b)|\(c\)(?!\W*({TERMS_AFTER_C})\b)|©"
                  r"|all rights reserved)")

AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
{AS_IS}"""
ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
ISC = f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
{ISC_TERMS}"""
ZERO_BSD = f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.
{ISC_TERMS}"""

# Where the terms name the owners, in canonical form: what comes before and after.
OWNERS = (("neitherthenameof", "(?:northenames?ofs?|or)(?:its|their|his|her|any|other)?contributors"),
          ("thissoftwareisprovidedby", "asis"), ("innoeventshall", "beliable"))

# Short licences and the notices by which documents refer to any.
KNOWN: Mapping[str, tuple[str, ...]] = {
    "MIT": (MIT, "MIT License\n" + MIT, "Released under the MIT License.", "Licensed under the MIT License."),
    "ISC": (ISC, "ISC License\n" + ISC, "Licensed under the ISC License."),
    "0BSD": (ZERO_BSD, "BSD Zero Clause License\n" + ZERO_BSD),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0."),
    "GPL-3.0-only": ("This work is licensed under the GNU General Public License, version 3.",
                     "Licensed under the GNU General Public License, version 3."),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0."),
    "CC0-1.0": ("Released under CC0 1.0.", "This work is released into the public domain under CC0 1.0."),
}


def full_texts() -> dict[str, list[str]]:
    """Licence texts kept as files, each also without the advice on how to
    apply it that follows its terms, and lists also with numbers."""
    found = {}
    for file in files("tessera.llm").joinpath("licence_texts").iterdir():
        text = file.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        number = iter(range(1, 10))
        numbered = re.sub(r"^ *\*(?= )", lambda m: f"{next(number)}.", text, flags=re.M) if "BSD" in file.name else text
        found[file.name.removesuffix(".txt")] = sorted({text, terms, terms + end, numbered})
    return found


def canonical_line(line: Column) -> Column:
    """Canonical form of one line; null for copyright lines."""
    lowered = F.lower(line)
    letters = F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", "")
    for word, usual in EQUIVALENT.items():
        letters = F.replace(letters, F.lit(word), F.lit(usual))
    return F.when(~F.rlike(lowered, F.lit(COPYRIGHT_LINE)), letters)


def known_digests(spark: SparkSession, known: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """``licence, digest`` of every text in ``known``, by default of all that
    this module and its files have."""
    named = [*KNOWN.items(), *full_texts().items()] if known is None else known.items()
    texts = spark.createDataFrame([(name, t) for name, all_texts in named for t in all_texts],
                                  "licence string, text string")
    return texts.select("licence", _digest(F.array_join(_canonical_lines("text"), "")).alias("digest")).distinct()


def _canonical_lines(text: str) -> Column:
    return F.filter(F.transform(F.split(text, "\n"), canonical_line), lambda x: x.isNotNull() & (x != ""))


def _without_owner(canonical: Column, before: str, after: str) -> Column:
    """``canonical`` with the owner between the terms ``before`` and ``after``,
    however long, as one sign."""
    pieces = F.split(canonical, before, -1)
    named = F.transform(pieces, lambda x, i: F.when(i == 0, x).otherwise(F.regexp_replace(x, f"^.+?{after}", "*")))
    return F.array_join(named, before)


def _digest(canonical: Column) -> Column:
    unnamed = canonical
    for before, after in OWNERS:
        unnamed = _without_owner(unnamed, before, after)
    return F.sha2(F.when(F.contains(canonical, F.lit(OWNERS[-1][0])), unnamed).otherwise(canonical), 256)


def licences_of(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences found in each document: ``doc_id, licence, whole_text, lines``.

    ``known`` has ``licence, digest``.  ``whole_text`` tells whether the
    document as a whole is a known text, ``lines`` how many of its lines are.
    Rows that share an id are reported together; documents without a match,
    null and empty texts give no row.
    """
    lines = docs.select("doc_id", F.explode(F.array(_canonical_lines("text"))).alias("lines"))
    digests = lines.select("doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), _digest(F.array_join("lines", "")).alias("digest"))),
        F.transform("lines", lambda x: F.struct(F.lit(False).alias("whole"), _digest(x).alias("digest"))))).alias("of"))
    found = digests.select("doc_id", "of.*").join(known, "digest")
    return found.groupBy("doc_id", "licence").agg(
        F.bool_or("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("lines"))


def licences_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in the documents in ``folder``."""
    return licences_of(read_table(spark, folder, "documents"), known_digests(spark))
