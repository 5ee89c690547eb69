import os
import random

import pytest

from tessera.operators import genres, scores
from tessera.plans import rating_report
from tessera.sources.delimited import unescape
from tessera.streaming import sources
from tessera.tables import read_table
from tests.sql_check import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (genres.genre_rating_trends_from_tables, genres.GENRE_RATING_TRENDS_SQL),
    (scores.score_person_match_from_tables, scores.SCORE_PERSON_MATCH_SQL)])
def test_jobs_match_sql(spark, sf001, odd, job, sql):
    for folder in (sf001, odd):
        assert_same_rows(job(spark, folder), folder, sql)


def test_reports_do_not_read_the_ratings_again(spark, scratch):
    tables = {"ratings": ([(338, 1, 4.0, 5), (338, 1, 4.0, 5), (338, 2, None, 6), (7, 1, 2.0, 7), (7, 9, 3.0, 8)],
                          "user_id long, movie_id long, rating double, rated_at long"),
              "movies": ([(1, "One", "x"), (1, "One", "x"), (2, None, None)], "movie_id long, title string, genres string"),
              "users": ([(338, 26, "F"), (7, None, None), (8, 26, "M")], "user_id long, age int, gender string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    reports = rating_report.all_reports(*(read_table(spark, scratch, t) for t in tables), f"{scratch}/titles")
    assert not [f for f in reports.inputFiles() if "/ratings.parquet/" in f]
    found = {}
    for r in reports.collect():
        found.setdefault(r.report, []).append((r.user_id, r.movie_id, r.title, r.rating, r.n, r.avg_rating))
    assert {name: sorted(rows, key=str) for name, rows in found.items()} == {
        "user_ratings": [(338, 1, None, 4.0, None, None)] * 2 + [(338, 2, None, None, None, None)],
        "movie_by_id": [(None, 1, "One", None, None, None)] * 2,
        "user_rated_titles": [(338, None, "One", 4.0, None, None)] * 4 + [(338, None, None, None, None, None)],
        "most_active_users": [(338, None, None, None, 3, None), (7, None, None, None, 2, None)],
        "most_rated_movies": [(None, 1, None, None, 3, None), (None, 2, None, None, 1, None),
                              (None, 9, None, None, 1, None)],
        "movie_popularity": [(None, 1, "One", None, 3, None), (None, 2, None, None, 1, None)],
        "top_movies_with_ties": [(None, 1, "One", None, 3, None)],
        "extreme_age_users": [(338, None, None, None, None, None), (8, None, None, None, None, None)],
        "avg_rating_by_age": [(None, None, None, None, None, 4.0)]}


def test_unescape_reads_escapes_from_the_left(spark):
    df = spark.createDataFrame([("\\\\\\n",), ("\\\\n",), (None,), ("",)], "t string")
    assert [r[0] for r in df.select(unescape(df.t)).collect()] == ["\\\n", "\\n", None, ""]


def test_feed_folders_name_their_lines(spark, scratch):
    for feed, text in (("123", "a\r\n\n"), ("my feed.txt", " b\n")):
        os.makedirs(f"{scratch}/in/source={feed}")
        with open(f"{scratch}/in/source={feed}/part", "w", newline="") as f:
            f.write(text)
        lines = sources.plain_text_stream(spark, f"{scratch}/in", feed_folders=True)
        query = sources.start_line_table(lines, f"{scratch}/out", f"{scratch}/ckpt", {"availableNow": True})
        query.awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect()))
    assert got == [("123", ""), ("123", "a\r"), ("my feed.txt", " b")]
