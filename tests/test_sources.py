import datetime as dt
import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tessera.plans.high_scorers import save_high_scorer_profiles, warehouse_high_scorers
from tessera.sources import csv, delimited, files, jsonl


def write_text(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return path


def test_colon_ratings_round_trip_and_failure(spark, scratch):
    good = write_text(f"{scratch}/good", ["1::10::4.5::100", "2::20::::101", "3::30::5.0::102"])
    rows = sorted(map(tuple, delimited.read_colon_ratings(spark, good).collect()))
    assert rows == [(1, 10, 4.5, 100), (2, 20, None, 101), (3, 30, 5.0, 102)]
    for bad_line in ["4::40::3.0", "4::40::3.0::1::extra", "x::40::3.0::1"]:
        bad = write_text(f"{scratch}/bad{abs(hash(bad_line))}", ["1::10::4.5::100", bad_line])
        with pytest.raises(Exception, match="malformed"):
            delimited.read_colon_ratings(spark, bad).select("user_id").count()


def test_pipe_users_keep_spaces(spark, scratch):
    path = write_text(scratch, ["1|25| F|writer|01234", "2||M |artist|", "3|40||||"])
    with pytest.raises(Exception, match="malformed"):
        delimited.read_pipe_users(spark, path).collect()
    path2 = write_text(f"{scratch}/ok", ["1|25| F|writer|01234", "2||M |artist|"])
    assert sorted(map(tuple, delimited.read_pipe_users(spark, path2).collect())) == [
        (1, 25, " F"), (2, None, "M ")]


def test_space_ages_require_both_fields(spark, scratch):
    ok = write_text(f"{scratch}/ok", ["1 30", "2 0"])
    assert sorted(map(tuple, delimited.read_space_ages(spark, ok).collect())) == [(1, 30), (2, 0)]
    bad = write_text(f"{scratch}/bad", ["1 30", "2 "])
    with pytest.raises(Exception, match="malformed"):
        delimited.read_space_ages(spark, bad).count()


def test_split_sets_malformed_lines_aside(spark, scratch):
    path = write_text(scratch, ["2026-12-01\t5\t\t7\tsearch\t View", "garbage",
                                "2026-13-01\t5\t1\t7\tsearch\tView", "2026-12-02\tx\t1\t7\ta\tb"])
    rows, rejects = delimited.read_delimited_split(spark, path, delimited.ACTIVITY_LOG_SCHEMA, "\t")
    assert [tuple(r) for r in rows.collect()] == [(dt.date(2026, 12, 1), 5, None, 7, "search", " View")]
    assert sorted(r.line for r in rejects.collect()) == sorted(
        ["garbage", "2026-13-01\t5\t1\t7\tsearch\tView", "2026-12-02\tx\t1\t7\ta\tb"])


def test_csv_round_trip_keeps_null_empty_quotes_and_spaces(spark, scratch):
    # Made-up titles with commas, quotes, padding and non-Latin letters.
    movies = spark.createDataFrame(
        [(1, 'Garden, The (1981)', "Drama"), (2, ' "Quoted" ', ""), (3, "東京 (2001)", None),
         (4, "", "(no genres listed)")], "movie_id long, title string, genres string")
    out = f"{scratch}/movies"
    csv.write_csv(movies, out)
    csv.write_csv(movies, out)  # a second run replaces the first
    back = csv.read_movies_csv(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, movies.collect()))


def test_csv_bad_id_fails_even_when_pruned(spark, scratch):
    path = write_text(scratch, ["movie_id,title,genres", "1,A,B", "x,C,D"])
    with pytest.raises(Exception, match="malformed"):
        csv.read_movies_csv(spark, path).select("title").collect()


def test_named_strings_trim_second_field(spark, scratch):
    path = write_text(scratch, ["Ann Lee,  30 ", " Bo ,", "Cy,7"])
    df = csv.read_named_strings(spark, path, "name age")
    assert df.columns == ["name", "age"]
    assert sorted(map(tuple, df.collect()), key=str) == sorted(
        [("Ann Lee", "30"), (" Bo ", None), ("Cy", "7")], key=str)


def test_people_csv_with_runtime_schema(spark, scratch):
    path = write_text(scratch, ["1, Ann ,30", "2,,", "3,Bo,"])
    rows = sorted(map(tuple, csv.read_people_csv(spark, path).collect()))
    assert rows == [(1, " Ann ", 30), (2, None, None), (3, "Bo", None)]


def test_json_scores_infer_text_and_strings_parse(spark, scratch):
    path = write_text(scratch, ['{"name":"Andy","score":100}', '{"name":"Lily","score":"a"}',
                                '{"name":"Michael"}', '{"score":9999999999999999999}',
                                '{"name":"Z","score":"095"}'])
    got = sorted(map(tuple, jsonl.read_scores_json(spark, path).collect()), key=str)
    assert got == sorted([("Andy", "100"), ("Lily", "a"), ("Michael", None),
                          (None, "9999999999999999999"), ("Z", "095")], key=str)
    texts = spark.createDataFrame([('{"name": "Andy", "age": 17}',), ('{"name": null, "age": null}',)],
                                  "json string")
    parsed = jsonl.parse_json_column(texts, "json", jsonl.NAME_AGE_JSON_SCHEMA)
    assert sorted(map(tuple, parsed.collect()), key=str) == sorted([("Andy", 17), (None, None)], key=str)


def test_parquet_export_refuses_existing_folder(spark, scratch):
    people = spark.createDataFrame([("a",), (None,), ("a",)], "name string")
    out = f"{scratch}/names"
    files.export_parquet(people, ["name"], out)
    assert sorted(map(tuple, spark.read.parquet(out).collect()), key=str) == sorted(
        [("a",), (None,), ("a",)], key=str)
    with pytest.raises(AnalysisException):
        files.export_parquet(people, ["name"], out)


def test_high_scorer_profiles_saved_once(spark, scratch):
    path = write_text(f"{scratch}/scores", ['{"name":"Ann","score":97}', '{"name":"Ann","score":"95.5"}',
                                            '{"name":"Bo","score":"091"}', '{"score":99}'])
    people = spark.createDataFrame([("Ann", 30), ("Bo", None), ("Ann", 31)], "name string, age int")
    out = f"{scratch}/profiles"
    got = save_high_scorer_profiles(spark, path, people, out)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [("Ann", 30, 97), ("Ann", 31, 97), ("Bo", None, 91)], key=str)
    assert glob.glob(f"{out}/*.json.gz") and not glob.glob(f"{out}/*.json")
    with pytest.raises(AnalysisException):
        save_high_scorer_profiles(spark, path, people, out)


def test_warehouse_job_is_repeatable(spark, scratch):
    p = write_text(f"{scratch}/p", ["Ann\x0130", "Bo\x01\\N", "\\N\x0150", "Cy\x01x"])
    s = write_text(f"{scratch}/s", ["Ann\x0195", "Ann\x01+97", "Bo\x0199", "Cy\x0195.5",
                                    "\\N\x0199", "Dee\x0199"])
    first = warehouse_high_scorers(spark, p, s, "wh_test", f"{scratch}/db", 90)
    rows = sorted(map(tuple, first.collect()), key=str)
    assert rows == sorted([("Ann", 30, 95), ("Ann", 30, 97), ("Bo", None, 99)], key=str)
    again = warehouse_high_scorers(spark, p, s, "wh_test", f"{scratch}/db", 90)
    assert sorted(map(tuple, again.collect()), key=str) == rows
    assert spark.table("wh_test.people").count() == 4


def test_declared_text_schema_reads_scores_like_inference(spark, scratch):
    path = write_text(scratch, ['{"name":"Andy","score":100}', '{"name":"Lily","score":"a"}',
                                '{"name":"Mo","score":99999999999999999999}', '{"score":" 7"}'])
    inferred = sorted(map(tuple, jsonl.read_scores_json(spark, path).collect()), key=str)
    declared = sorted(map(tuple, jsonl.read_scores_json(spark, path, infer=False).collect()), key=str)
    assert inferred == declared


def test_shuffle_sizing():
    from tessera.session import shuffle_partitions_for
    assert shuffle_partitions_for(10 * 1024**2, 8) == 16
    assert shuffle_partitions_for(100 * 1024**4, 8000) == 40960


def test_csv_columns_are_found_by_header_name(spark, scratch):
    path = write_text(f"{scratch}/r", ["movie_id,rated_at,user_id,rating", "7,100,1,4.5"])
    row = csv.read_csv(spark, path, csv.RATINGS_CSV_SCHEMA).first()
    assert (row.user_id, row.movie_id, row.rating, row.rated_at) == (1, 7, 4.5, 100)
    with pytest.raises(ValueError, match="title"):
        csv.read_movies_csv(spark, write_text(f"{scratch}/m", ["movie_id,genres", "1,x"]))
    users = write_text(f"{scratch}/u", ["user_id,age,gender", "5,30,F"])
    assert tuple(csv.read_users_csv(spark, users).first()) == (5, 30, "F", None, None)


def test_titles_with_line_breaks_survive_csv(spark, scratch):
    movies = spark.createDataFrame([(1, 'Two\nlines, "quoted"', "A|B"), (2, "", None)], csv.MOVIES_SCHEMA)
    csv.write_csv(movies, f"{scratch}/m")
    assert sorted(map(tuple, csv.read_movies_csv(spark, f"{scratch}/m").collect())) == sorted(map(tuple, movies.collect()))


def test_colon_movies(spark, scratch):
    path = write_text(f"{scratch}/m", ["1::Heat, \"The\" :::Drama", "2::", "3::a::b::c"])
    assert sorted(map(tuple, delimited.read_colon_movies(spark, path).collect())) == [
        (1, 'Heat, "The" '), (2, ""), (3, "a")]
    for bad in ("x::title", "4"):
        with pytest.raises(Exception, match="malformed"):
            delimited.read_colon_movies(spark, write_text(f"{scratch}/{len(bad)}", [bad])).collect()


def test_warehouse_keeps_backslashes_in_names(spark, scratch):
    p = write_text(f"{scratch}/p", ["A\\\\B\x0130", "A\\\\n\x0131"])
    s = write_text(f"{scratch}/s", ["A\\\\B\x0195", "A\\\\n\x0196"])
    got = warehouse_high_scorers(spark, p, s, "wh_names", f"{scratch}/db", 90)
    assert sorted(map(tuple, got.collect())) == [("A\\B", 30, 95), ("A\\n", 31, 96)]


def test_ratings_without_header(spark, scratch, odd):
    from tessera.plans.rating_report import run_rating_report
    path = write_text(f"{scratch}/r", ["338,1,4.5", "338,2,", "7,1,3,2026-01-01"])
    rows = [tuple(r) for r in delimited.read_plain_ratings(spark, path).collect()]
    assert sorted(rows, key=str) == sorted([(338, 1, 4.5), (338, 2, None), (7, 1, 3.0)], key=str)
    for bad in ("user,movie,rating", "1,2", "1,x,3", "1,2,good", ""):
        with pytest.raises(Exception, match="malformed rating line"):
            delimited.read_plain_ratings(spark, write_text(f"{scratch}/{len(bad)}", [bad])).select("user_id").collect()
    movies, users = spark.createDataFrame([(1, "One", "x")], "movie_id long, title string, genres string"), \
        spark.createDataFrame([(338, 27, "F"), (7, 30, "M")], "user_id long, age int, gender string")
    for table, label in ((movies, "m"), (users, "u")):
        csv.write_csv(table, f"{scratch}/{label}")
    report = run_rating_report(spark, path, f"{scratch}/m", f"{scratch}/u", f"{scratch}/out", input_format="plain_ratings")
    assert {r[0]: r[1] for r in report.collect()}["user_ratings"] == 2
