import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tessera.operators import udf
from tessera.plans.rating_report import run_rating_report
from tessera.tables import read_table, table_path
from tessera.operators.text import LINE_TOKENS_SQL
from tests.sql_check import assert_same_rows


def test_row_function_and_predicate(spark):
    df = spark.createDataFrame([(1, 10, 4.5), (2, 20, 3.0), (3, 30, None), (4, 40, 4.0)],
                               "user_id long, movie_id long, rating double")
    high = udf.filter_rows(df, udf.is_high_rating, ["rating"])
    assert sorted(r.user_id for r in high.collect()) == [1, 4]
    mapped = udf.map_rows(df, udf.centre_ratings, udf.CENTRED_SCHEMA).collect()
    assert sorted((r.user_id, r.centred) for r in mapped if r.centred is not None and not math.isnan(r.centred)) == [
        (1, 1.75), (2, 0.25), (4, 1.25)]


def test_flat_map_matches_built_in_tokens(spark, odd):
    from tessera.operators.text import line_tokens
    lines = spark.createDataFrame([(1, "a  b "), (2, ""), (3, "   "), (4, " x\ty"), (5, "é")],
                                  "line_id long, line string")
    got = sorted(map(tuple, udf.flat_map_rows(lines, udf.split_line_tokens, udf.TOKEN_ROWS_SCHEMA).collect()))
    assert got == sorted(map(tuple, line_tokens(lines).collect()))
    table = udf.udtf_flat_map_from_tables(spark, odd)
    assert_same_rows(table, odd, LINE_TOKENS_SQL)


def test_partition_function_sees_each_partition_once(spark):
    df = spark.range(0, 1000, 1, 4).select(F.col("id").alias("rated_at"))
    rows = udf.map_partitions(df, udf.partition_summary, udf.PARTITION_SUMMARY_SCHEMA).collect()
    assert sorted(r.partition for r in rows) == [0, 1, 2, 3]
    assert sum(r.rows for r in rows) == 1000


def test_rating_report_writes_every_report(spark, sf001, scratch):
    summary = run_rating_report(spark, table_path(sf001, "ratings"), table_path(sf001, "movies"),
                                table_path(sf001, "users"), f"{scratch}/reports")
    got = {r.report: r.rows for r in summary.collect()}
    assert set(got) == {"user_ratings", "movie_by_id", "most_active_users", "most_rated_movies",
                        "movie_popularity", "top_movies_with_ties", "extreme_age_users",
                        "avg_rating_by_age", "user_rated_titles"}
    assert got["most_active_users"] == 3
    assert got["movie_popularity"] == read_table(spark, sf001, "ratings").join(
        read_table(spark, sf001, "movies").select("movie_id").distinct(), "movie_id").select("movie_id").distinct().count()


def test_whole_recommender_job_writes_reports(spark, sf001, scratch):
    from tessera.plans.recommender import run_recommender
    lines = read_table(spark, sf001, "ratings").select(F.concat_ws(
        "::", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in
                ("user_id", "movie_id", "rating", "rated_at")]).alias("value"))
    lines.write.text(f"{scratch}/lines")
    job, recs = run_recommender(spark, f"{scratch}/lines", read_table(spark, sf001, "movies"),
                                f"{scratch}/out", user=384, seed=5)
    users = job.ratings.filter(F.col("rating").isNotNull()).select("user_id").distinct().count()
    assert recs.count() == users
    history = spark.read.json(f"{scratch}/out/user_history")
    want = read_table(spark, sf001, "ratings").filter("user_id = 384").count()
    assert history.count() == want
    top = spark.read.json(f"{scratch}/out/user_top_titles")
    assert top.count() == (20 if want else 0)


def test_rating_report_reads_csv_like_parquet(spark, odd, scratch):
    from tessera.sources.csv import write_csv
    paths = {}
    for t in ("ratings", "movies", "users"):
        paths[t] = f"{scratch}/{t}_csv"
        write_csv(read_table(spark, odd, t), paths[t])
    from_csv = run_rating_report(spark, paths["ratings"], paths["movies"], paths["users"],
                                 f"{scratch}/csv_reports", input_format="csv")
    from_parquet = run_rating_report(spark, table_path(odd, "ratings"), table_path(odd, "movies"),
                                     table_path(odd, "users"), f"{scratch}/pq_reports")
    assert sorted(map(tuple, from_csv.collect())) == sorted(map(tuple, from_parquet.collect()))
    for name in ("movie_popularity", "avg_rating_by_age", "user_rated_titles"):
        a = spark.read.json(f"{scratch}/csv_reports/{name}").collect()
        b = spark.read.json(f"{scratch}/pq_reports/{name}").collect()
        assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_outputs_follow_the_table(spark, sf001, scratch):
    from tessera.plans.recommender import als_training_mse_from_tables
    ratings = read_table(spark, sf001, "ratings").where("rating is not null").limit(500)
    read_table(spark, sf001, "movies").write.parquet(table_path(scratch, "movies"))
    for n in (400, 300):
        ratings.limit(n).write.mode("overwrite").parquet(table_path(scratch, "ratings"))
        assert als_training_mse_from_tables(spark, scratch).first().n == n
