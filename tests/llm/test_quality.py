"""Counts against a plain implementation; verdicts on made-up documents."""

import os
import random
import re

import pytest

from tessera.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, counts string"


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside),
            sum(a == b for a, b in zip(words, words[1:])))


@pytest.mark.parametrize("text", [
    None, "", " \n\n", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 30,
    "é\xa0b #|<\n\n é\xa0b #|<\né\xa0b #|<", " ".join(random.Random(2).choices("ab", k=300)),
    "z a b c d e f g h\ny a b c d e f g h\tq"])
def test_counts(text):
    assert quality.count_text(text) == plain_counts(text)


def prose(rng, n=120):
    return ". ".join(" ".join(rng.choice(["rain", "falls", "over", "some", "quiet", "hills", "and",
                                          "people", "walk", "home"]) + rng.choice(["", "s", "ly", "er"])
                              for _ in range(12)) for _ in range(n // 12))


def test_junk_is_rejected_and_prose_kept(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng), "en", "big" if i % 3 else f"small{i % 40}", "x") for i in range(600)]
    junk = [(1000 + i, " ".join(w + "###" for w in prose(rng).split()), "en", "big", None)
            for i in range(150)]
    odd = [(2000, None, None, None, None), (2001, "", "en", "big", None), (2001, "", "en", "big", None),
           (2002, prose(rng), None, None, None), (None, prose(rng, 40_000), "en", "big", None)]
    judged = quality.judge_documents(spark.createDataFrame(rows + junk + odd, SCHEMA)).collect()
    assert len(judged) == len(rows + junk + odd)
    assert {r.doc_id for r in judged if r.kept} == {*range(600), 2002, None}


def test_too_few_rows_to_compare(spark):
    row = (1, "a text of twenty words " * 5, "en", "s", None)
    good = (2, " ".join(f"word{i}" for i in range(30)), "en", "s", None)
    kept = quality.judge_documents(spark.createDataFrame([row, good], SCHEMA)).where("kept")
    assert [r.doc_id for r in kept.collect()] == [2]
    assert quality.judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_labelled_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    judged = quality.quality_from_tables(spark, folder).join(labels, "doc_id").where("not base_failed")
    found = {(r.quality, r.kept): r["count"] for r in judged.groupBy("quality", "kept").count().collect()}
    assert found.get((1, False), 0) <= 0.002 * found[1, True]
    assert found.get((0, True), 0) <= 0.02 * found[0, False]


def test_rows_are_dropped_by_their_own_verdict(spark):
    """One text is usual in one source and an outlier in the other."""
    rng = random.Random(6)
    signs = [" ".join(w + "##" for w in prose(rng).split()) for _ in range(301)]
    rows = [(i, signs[i], "en", "signs", None) for i in range(300)]
    rows += [(1000 + i, prose(rng), "en", "plain", None) for i in range(300)]
    twice = [(5000, signs[300], "en", source, source) for source in ("signs", "plain")]
    kept = quality.keep_good(spark.createDataFrame(rows + twice, SCHEMA)).where("doc_id = 5000").collect()
    assert [r.counts for r in kept] == ["signs"]
