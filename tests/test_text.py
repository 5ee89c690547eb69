from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.operators import text as X
from tessera.operators.ranking import global_rank
from tests.sql_check import assert_same_rows

# Odd lines: empty, all spaces, doubled and trailing spaces, tabs, upper case,
# and the same accented word in composed and decomposed form.
ODD_LINES = ["The cat  sat.", "", "   ", " lead", "trail  ", "a\tb c", "THE CAT",
             "café café", "the the the"]


def jvm_tokens(line):
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return trimmed.split(" ") if trimmed else []


@pytest.fixture(scope="module")
def odd_lines(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(ODD_LINES)], "line_id long, line string")


def test_word_count_matches_brute_force(odd_lines):
    want = Counter(t for s in ODD_LINES for t in jvm_tokens(s))
    got = {r.word: r.n for r in X.word_count(odd_lines).collect()}
    assert got == dict(want)
    assert got["café"] == 1 and got["café"] == 1 and got[""] == 3


def test_word_ranking_is_consecutive_and_ordered(odd_lines):
    rows = X.word_ranking(odd_lines).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.n, r.word) for r in rows]
    assert keys == sorted(keys)


def test_global_rank_over_many_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7919 % 5000).alias("v"),
                                            (F.col("id") % 17).alias("g"))
    ranked = global_rank(df, [F.desc("g"), F.asc("v")], partitions=9).collect()
    want = sorted(((r.g, r.v) for r in ranked), key=lambda x: (-x[0], x[1]))
    got = [(r.g, r.v) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert got == want
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
    adaptive = global_rank(df, [F.desc("g"), F.asc("v")]).collect()
    assert [(r.g, r.v) for r in sorted(adaptive, key=lambda r: r["rank"])] == want


def test_keyword_frequency_folds_case_not_space(spark):
    lines = spark.createDataFrame([("Spark",), ("spark",), ("SPARK",), (" spark",), ("",),
                                   ("big data",)], "line string")
    got = [tuple(r) for r in X.keyword_frequency(lines).collect()]
    assert got == [("spark", 3), ("", 1), (" spark", 1), ("big data", 1)]


def test_token_stats_and_positions(odd_lines):
    toks = [t for s in ODD_LINES for t in jvm_tokens(s)]
    r = X.token_length_stats(odd_lines).first()
    assert (r.n_tokens, r.total_length) == (len(toks), sum(len(t) for t in toks))
    assert r.avg_length == pytest.approx(sum(len(t) for t in toks) / len(toks))
    rows = X.line_tokens(odd_lines).collect()
    by_line = {}
    for row in rows:
        by_line.setdefault(row.line_id, []).append((row.position, row.token))
    for i, s in enumerate(ODD_LINES):
        parts = [t for _, t in sorted(by_line.get(i, []))]
        assert parts == jvm_tokens(s)
        if parts:
            assert " ".join(parts) == s.rstrip(" ")


def test_empty_input_gives_null_mean(spark):
    empty = spark.createDataFrame([], "line string")
    r = X.token_length_stats(empty).first()
    assert (r.n_tokens, r.total_length, r.avg_length) == (0, 0, None)


def test_step_count_independent_of_partitioning(odd_lines):
    a = sorted(map(tuple, X.word_step_count(odd_lines, 3).collect()))
    b = sorted(map(tuple, X.word_step_count(odd_lines.repartition(5), 3).collect()))
    assert a == b
    assert dict(a)["the"] == 1 + 3 * (3 - 1)


def test_approx_distinct_words_within_bounds(spark, sf001):
    r = X.approx_distinct_words_from_tables(spark, sf001).first()
    exact = X.word_count_from_tables(spark, sf001)
    n_words = exact.count()
    n_tokens = exact.agg(F.sum("n")).first()[0]
    assert r.n_tokens == n_tokens
    assert abs(r.distinct_words - n_words) <= 0.05 * n_words


def test_approx_distinct_words_counts_the_empty_token(spark):
    lines = spark.createDataFrame([("",), ("a a",), (" b",)], "line string")
    r = X.approx_distinct_words(lines).first()
    assert (r.distinct_words, r.n_tokens) == (3, 5)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("fn, sql", [
    (X.word_count_from_tables, X.WORD_COUNT_SQL),
    (X.word_ranking_from_tables, X.WORD_RANKING_SQL),
    (X.keyword_frequency_from_tables, X.KEYWORD_FREQUENCY_SQL),
    (X.token_length_stats_from_tables, X.TOKEN_LENGTH_STATS_SQL),
    (X.line_tokens_from_tables, X.LINE_TOKENS_SQL),
    (X.word_step_count_from_tables, X.WORD_STEP_COUNT_SQL),
])
def test_text_reports_match_sql(spark, request, folder_fixture, fn, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(fn(spark, folder), folder, sql)
