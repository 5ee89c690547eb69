"""Known licence texts in other spellings and layouts, and given notices."""

import os
import textwrap
from collections import Counter

from tessera.llm import licences

SCHEMA = "doc_id long, text string, licence string, digest string"


def test_spellings_and_layouts(spark):
    mit = licences.MIT
    rows = [(1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence")),
            (2, " ".join(mit.split())), (3, mit + " And one more term."), (4, "Some text.\n * Released under the MIT Licence!\nMore."),
            (5, "© Me\nReleased under the MIT license\nreleased under the MIT license"), (6, None), (7, ""), (8, "\n\n"),
            (9, "(c) nobody"), (None, "Licensed under CC BY-NC 4.0."), (10, licences.ISC), (10, licences.ISC)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = licences.licences_of(docs, licences.known_digests(spark)).collect()
    assert {(r.doc_id, r.licence, r.whole_text, r.lines) for r in found} == {
        (1, "MIT", True, 0), (2, "MIT", True, 1), (4, "MIT", False, 1), (5, "MIT", False, 2),
        (None, "CC-BY-NC-4.0", True, 1), (10, "ISC", True, 0)}
    assert licences.licences_of(docs.limit(0), licences.known_digests(spark)).count() == 0


def test_any_line_width(spark):
    owners = ["Copyright (c) 2020 Somebody", "Copyright Somebody, Inc. and other contributors", "(c) Somebody", "© 2020 Me",
              "Copyright 2020 Me", "COPYRIGHT BY ME"]
    rows = [(width, owners[width % len(owners)] + "\n\n" + "\n".join(textwrap.fill(p, width) for p in text.split("\n\n")), name, None)
            for width in range(30, 121) for name, text in [("MIT", licences.MIT), ("ISC", licences.ISC)]]
    found = licences.licences_of(spark.createDataFrame(rows, SCHEMA), licences.known_digests(spark)).where("whole_text")
    assert {(r.doc_id, r.licence) for r in found.collect()} == {(r[0], r[2]) for r in rows}


def test_indented_lines_and_long_owners(spark):
    bsd = licences.full_texts()["BSD-3-Clause"][0]
    owner = "The Regents of the Very Long Named Institute " * 20
    rows = [(width, textwrap.indent(textwrap.fill(licences.ISC, width), " " * 30), "ISC", None) for width in range(40, 80)]
    rows.append((100, bsd.replace("the copyright holder nor", owner + "nor").replace(
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS", owner.upper()), "BSD-3-Clause", None))
    rows.append((101, "This software is provided by in no event shall " * 50_000, None, None))
    found = licences.licences_of(spark.createDataFrame(rows, SCHEMA), licences.known_digests(spark)).where("whole_text")
    assert {(r.doc_id, r.licence) for r in found.collect()} == {(r[0], r[2]) for r in rows if r[2]}


def test_full_texts(spark):
    texts = licences.full_texts()
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause"} <= set(texts)
    rows = [(i, "Copyright (c) 2020 Me\n" + t, name, None) for i, (name, t) in enumerate(
        (name, t) for name, all_texts in texts.items() for t in all_texts)]
    bsd = texts["BSD-3-Clause"][0].replace("the copyright holder nor", "Some Firm nor").replace(
        "THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "SOME FIRM")
    rows += [(1000, bsd, "BSD-3-Clause", None), (1001, bsd.replace("binary", "any"), None, None)]
    found = licences.licences_of(spark.createDataFrame(rows, SCHEMA), licences.known_digests(spark)).where("whole_text")
    assert {(r.doc_id, r.licence) for r in found.collect()} == {(r[0], r[2]) for r in rows if r[2]}


def test_given_notices(spark, data_root):
    folder = os.path.join(data_root, "odd")
    notices = {n: k for k, texts in licences.KNOWN.items() for n in texts}
    want = Counter((r.doc_id, notices[line]) for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
                   for line in (r.text or "").split("\n") if line in notices)
    found = {(r.doc_id, r.licence): r.lines for r in licences.licences_from_tables(spark, folder).collect()}
    assert found == dict(want) and found
