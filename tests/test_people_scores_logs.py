import datetime as dt

import pytest
from pyspark.sql import functions as F
from tessera.operators import people as P
from tessera.operators import scores as S
from tessera.operators.aggregates import aggregate_by_key, row_count_aggregator
from tests.sql_check import assert_same_rows


@pytest.fixture(scope="module")
def people(spark):
    return spark.createDataFrame(
        [(1, "Ann Lee", 30, "F", 160), (2, " Bob Ray", 17, "M", 40), (3, "Ann Lee", None, "M", 99),
         (4, None, 25, None, None), (5, "ÉVA KIS", 99, "m", 10), (-7, "Cy Day", 40, "M", 180)],
        "person_id long, name string, age int, gender string, height int")


def test_average_and_empty(spark, people):
    r = P.average_age(people).first()
    assert r.n == 5 and r.avg_age == pytest.approx((30 + 17 + 25 + 99 + 40) / 5)
    e = P.average_age(people.filter("age > 1000")).first()
    assert (e.n, e.avg_age) == (0, None)


def test_gender_height_stats(people):
    r = P.gender_height_stats(people).first()
    assert (r.n_male, r.n_female, r.max_male_height) == (3, 1, 199.0)


def test_labels_and_threshold(people):
    labels = {r.person_id: r.label for r in P.name_labels(people).collect()}
    assert labels[2] == "Name:  Bob Ray" and labels[4] is None
    assert sorted(r.person_id for r in P.people_over_age(people, 20).collect()) == [-7, 1, 4, 5]


def test_bucket_lists_and_fold(people):
    got = {r.bucket: r.ages for r in P.bucket_value_lists(people, 2).collect()}
    # ids 1, 3, 5 and -7 fall in bucket 1 (3 has no age); ids 2 and 4 in bucket 0
    assert got == {"part_1": [99, 40, 30], "part_0": [25, 17]}
    got3 = {r.bucket: r.ages for r in P.bucket_value_lists(people.repartition(3), 2).collect()}
    assert got3 == got
    assert P.seeded_age_fold(people, 1, 2).first().total == 30 + 17 + 25 + 99 + 40 + 3


def test_fold_example_from_one_to_ten(spark):
    ages = spark.range(1, 11).select(F.col("id").alias("person_id"), F.col("id").cast("int").alias("age"))
    assert P.seeded_age_fold(ages, 1, 2).first().total == 58
    got = {r.bucket: r.ages for r in P.bucket_value_lists(ages, 2).collect()}
    assert got == {"part_0": [10, 8, 6, 4, 2], "part_1": [9, 7, 5, 3, 1]}


def test_quantiles_are_data_values_near_exact_rank(spark, sf001):
    rows = P.approx_age_quantiles_from_tables(spark, sf001).collect()
    ages = sorted(r.age for r in spark.read.parquet(f"{sf001}/people.parquet").collect()
                  if r.age is not None)
    n = len(ages)
    for r in rows:
        assert r.age in set(ages)
        lo = sum(a < r.age for a in ages)
        hi = sum(a <= r.age for a in ages)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n
    empty = P.approx_age_quantiles(spark.createDataFrame([], "age int"))
    assert [r.age for r in empty.collect()] == [None, None, None]


def test_score_rules_on_made_up_rows(spark):
    scores = spark.createDataFrame(
        [("A", "100"), ("B", "095"), ("C", "95.5"), ("D", "+95"), ("E", "99999999999"),
         ("F", "a"), ("G", ""), ("H", None), (None, "97"), ("I", " 97")], "name string, score string")
    assert sorted(r.name or "-" for r in S.high_scorer_names_strict(scores).collect()) == ["-", "A", "B"]
    lenient = sorted(r.name or "-" for r in S.high_scorer_names_lenient(scores).collect())
    assert lenient == ["-", "A", "B", "C", "D", "E", "I"]


def test_profiles_multiply_repeats(spark):
    scores = spark.createDataFrame([("Ann", "97"), ("Ann", "97"), ("Bo", "91"), (None, "99"),
                                    ("Cy", "95.5")], "name string, score string")
    people = spark.createDataFrame([("Ann", 30), ("Ann", None), ("Bo", 20), (None, 40)],
                                   "name string, age int")
    got = sorted(map(tuple, S.high_scorer_profiles(scores, people).collect()),
                 key=lambda t: (t[0], t[1] is None, t[1]))
    assert got == [("Ann", 30, 97), ("Ann", 30, 97), ("Ann", None, 97), ("Ann", None, 97),
                   ("Bo", 20, 91)]


def test_custom_count_counts_nulls_and_ignores_partitioning(spark):
    rows = [("x", None), ("x", "1"), (None, None), ("y", "2")] + [("hot", str(i)) for i in range(500)]
    df = spark.createDataFrame(rows, "name string, score string")
    want = {"x": 2, None: 1, "y": 1, "hot": 500}
    for d in (df, df.repartition(7), df.coalesce(1)):
        got = {r.name: r.value for r in aggregate_by_key(d, ["name"], "score", row_count_aggregator(),
                                                          fan_in=3).collect()}
        assert got == want


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("fn, sql", [
    (P.corrected_heights_from_tables, P.CORRECTED_HEIGHTS_SQL),
    (P.people_over_age_from_tables, P.PEOPLE_OVER_AGE_SQL),
    (P.name_labels_from_tables, P.NAME_LABELS_SQL),
    (P.bucket_value_lists_from_tables, P.BUCKET_VALUE_LISTS_SQL),
    (P.seeded_age_fold_from_tables, P.SEEDED_AGE_FOLD_SQL),
    (S.high_scorer_names_lenient_from_tables, S.HIGH_SCORER_NAMES_LENIENT_SQL),
    (S.high_scorer_names_strict_from_tables, S.HIGH_SCORER_NAMES_STRICT_SQL),
    (S.score_checked_increment_from_tables, S.SCORE_CHECKED_INCREMENT_SQL),
    (S.score_rows_per_name_from_tables, S.SCORE_ROWS_PER_NAME_SQL),
])
def test_reports_match_sql(spark, request, folder_fixture, fn, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(fn(spark, folder), folder, sql)


def test_people_tables_against_sql(spark, sf001):
    people = spark.read.parquet(f"{sf001}/people.parquet")
    assert_same_rows(P.average_age(people), sf001, P.AVERAGE_AGE_SQL)
    assert_same_rows(P.gender_height_stats(people), sf001, P.GENDER_HEIGHT_STATS_SQL)
    scores = spark.read.parquet(f"{sf001}/scores.parquet")
    assert_same_rows(S.high_scorer_profiles(scores, people), sf001, S.HIGH_SCORER_PROFILES_SQL)


def test_profile_chunks_expand_to_exact_pair_counts(spark):
    scores = spark.createDataFrame([("Ann", "97")] * 7 + [("Bo", "91")], "name string, score string")
    people = spark.createDataFrame([("Ann", 30)] * 5 + [("Ann", None), ("Bo", 20)], "name string, age int")
    got = S.high_scorer_profiles(scores, people, 90, pairs_per_chunk=4)
    counts = {(r.name, r.age): r["count"] for r in got.groupBy("name", "age").count().collect()}
    assert counts == {("Ann", 30): 35, ("Ann", None): 7, ("Bo", 20): 1}


def test_custom_count_keeps_large_integer_keys_exact(spark):
    big = 2**62 + 1
    df = spark.createDataFrame([(big, "a"), (big, None), (big + 2, "b"), (None, "c")], "k long, v string")
    got = {r.k: r.value for r in aggregate_by_key(df, ["k"], "v", row_count_aggregator()).collect()}
    assert got == {big: 2, big + 2: 1, None: 1}
