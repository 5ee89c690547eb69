import pytest

from tessera.operators import people, ratings
from tessera.operators import sql_reports as Q
from tessera.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, odd):
    return {n: read_table(spark, odd, n) for n in ("ratings", "users", "people", "page_logs")}


def same(a, b, ordered=False):
    ra, rb = [tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()]
    if ordered:
        assert ra == rb
    else:
        assert sorted(ra, key=str) == sorted(rb, key=str)


def test_parameters_are_bound_not_spliced(spark):
    # a made-up name that would change the query if it were pasted into the text
    tricky = spark.createDataFrame([(1, "x' OR '1'='1"), (2, "y")], "person_id long, name string")
    stmt = "SELECT person_id FROM {t} WHERE name = :n"
    assert [r[0] for r in Q.run_sql(spark, stmt, {"n": "x' OR '1'='1"}, t=tricky).collect()] == [1]
    assert Q.run_sql(spark, stmt, {"n": "x"}, t=tricky).count() == 0


def test_tables_by_plain_name(spark, odd):
    spark.range(3).createOrReplaceTempView("users")  # the session's own view
    count = Q.sql_over_views_from_tables(spark, odd, "SELECT count(*) AS n FROM ratings r JOIN users USING (user_id) "
                                                     "WHERE rating > :least", {"least": 4})
    assert spark.table("users").count() == 3
    assert not spark.catalog.tableExists("ratings")
    spark.catalog.dropTempView("users")
    r, u = read_table(spark, odd, "ratings"), read_table(spark, odd, "users")
    assert count.first().n == r.where("rating > 4").join(u, "user_id").count() > 0
