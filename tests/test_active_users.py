"""Active users at once, day by day, and after a day was replaced."""

import datetime as dt
import os
import random

import pytest

from tessera.plans.active_users import ACTIVE_USERS_SQL, active_users_from_tables, extend_active_users
from tests.sql_check import assert_same_rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_equals_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same_rows(active_users_from_tables(spark, folder), folder, ACTIVE_USERS_SQL)


def plain(rows, spans=(1, 2, 5)):
    return sorted((day, *[len({u for d, u in rows if u is not None and 0 <= (day - d).days < span})
                          for span in spans]) for day in {d for d, _ in rows})


def test_days_one_after_another(spark, scratch):
    rng = random.Random(2)
    days = [dt.date(2026, 11, 28) + dt.timedelta(i) for i in (3, 0, 1, 9, 4, 5)]  # late days and gaps
    ids = [None, 0, 1, 32_767, 32_768, 32_769, 10**12, -5]
    seen = {}
    for day in [*days, days[1]]:  # the last one is replaced
        seen[day] = [(day, user) for user in rng.choices(ids, k=rng.randint(1, 5))]
        new = spark.createDataFrame(seen[day], "log_date date, user_id long")
        got = extend_active_users(new, f"{scratch}/kept", (1, 2, 5))
        assert sorted(map(tuple, got.collect())) == plain([r for rows in seen.values() for r in rows])
    nothing = extend_active_users(new.limit(0), f"{scratch}/kept", (1, 2, 5))
    assert sorted(map(tuple, nothing.collect())) == sorted(map(tuple, got.collect()))


def test_days_without_users(spark, scratch):
    rows = [(dt.date(2026, 1, 1), None), (dt.date(2026, 1, 3), None)]
    got = extend_active_users(spark.createDataFrame(rows, "log_date date, user_id long"), f"{scratch}/kept")
    assert sorted(map(tuple, got.collect())) == [(d, 0, 0, 0) for d, _ in rows]
