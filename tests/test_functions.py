import datetime as dt
from tessera.functions.numbers import (checked_increment, is_plain_digits, lenient_number,
                                       signed_int, strict_int)
from tessera.functions.people import corrected_height
from tessera.functions.render import bracketed_row, delimited_line
from tessera.functions.text import space_token_count, space_token_length_total, space_tokens


def test_space_tokens_follow_jvm_split(spark):
    lines = ["a  b ", " a", "", "  ", "a\tb", "x", "é é"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(space_tokens("line")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["a\tb"], ["x"], ["é", "é"]]


def test_token_count_and_length_match_arrays(spark):
    lines = ["a  b ", " a", "", "  ", "a\tb", "héllo wörld  ", "é x", None]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    rows = df.select(space_tokens("line").alias("t"), space_token_count("line").alias("n"),
                     space_token_length_total("line").alias("len")).collect()
    for r in rows:
        if r.t is None:
            assert r.n is None
            continue
        assert r.n == len(r.t)
        assert r.len == sum(len(x) for x in r.t)


def test_number_rules(spark):
    texts = ["100", "095", "90", "95.5", "+95", "99999999999", "a", "", None, " 97", "97\n",
             "NaN", "٩٥", "-3", "1e2", "９９"]
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    rows = df.select("s", strict_int("s").alias("strict"), lenient_number("s").alias("lenient"),
                     is_plain_digits("s").alias("ok"), checked_increment("s").alias("inc"),
                     signed_int("s").alias("signed")).collect()
    by = {r.s: r for r in rows}
    assert [t for t in texts if by[t].strict is not None and by[t].strict > 90] == ["100", "095"]
    assert [t for t in texts if by[t].lenient is not None and by[t].lenient > 90] == [
        "100", "095", "95.5", "+95", "99999999999", " 97", "97\n", "1e2"]
    assert by[None].ok is False and by[""].ok is False and by["97\n"].ok is False
    assert by["123" if "123" in by else "100"].inc == 101
    assert by["99999999999"].inc is None and by["99999999999"].ok is True
    assert by["+95"].signed == 95 and by["-3"].signed == -3 and by[" 97"].signed is None


def test_height_correction_examples(spark):
    rows = [(10, "M"), (10, "F"), (99, "M"), (99, "F"), (100, "M"), (40, "U"), (None, "M"), (60, None)]
    df = spark.createDataFrame(rows, "h int, g string")
    got = [r[0] for r in df.select(corrected_height("h", "g")).collect()]
    assert got == [160, 110, 199, 149, 100, 90, None, 60]


def test_rendering(spark):
    df = spark.createDataFrame([(1, 2, 4.0, None), (3, 4, None, dt.date(2026, 1, 2))],
                               "u long, m long, r double, d date")
    rows = df.select(bracketed_row("u", "m", "r").alias("b"),
                     delimited_line(["u", "r", "d"], "\t").alias("l")).collect()
    assert [r.b for r in rows] == ["[1,2,4.0]#", "[3,4,null]#"]
    assert [r.l for r in rows] == ["1\t4.0\t", "3\t\t2026-01-02"]
