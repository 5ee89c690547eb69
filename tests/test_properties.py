import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.functions.numbers import lenient_number, strict_int
from tessera.functions.text import space_token_count, space_token_length_total, space_tokens

LINE = st.text(alphabet=" ab\tÉé.́", max_size=12)
SCORE = st.one_of(st.none(), st.text(alphabet="0123456789+-.eE \t\nab٩", max_size=8))
FAST = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def jvm_tokens(line):
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return trimmed.split(" ") if trimmed else []


def strict_ref(s):
    if s is None or not re.fullmatch(r"[0-9]+", s):
        return None
    v = int(s)
    return v if v <= 2**31 - 1 else None


def lenient_ref(s):
    if s is None:
        return None
    t = s.strip(" \t\n\r")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


@FAST
@given(st.lists(LINE, min_size=1, max_size=30))
def test_tokens_match_jvm_split(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    rows = df.select(space_tokens("line").alias("t"), space_token_count("line").alias("n"),
                     space_token_length_total("line").alias("len")).collect()
    for line, r in zip(lines, rows):
        want = jvm_tokens(line)
        assert r.t == want and r.n == len(want) and r.len == sum(len(x) for x in want)


@FAST
@given(st.lists(SCORE, min_size=1, max_size=30))
def test_number_rules_match_plain_python(spark, texts):
    df = spark.createDataFrame([(s,) for s in texts], "s string")
    rows = df.select(strict_int("s").alias("a"), lenient_number("s").alias("b")).collect()
    for s, r in zip(texts, rows):
        assert r.a == strict_ref(s)
        want = lenient_ref(s)
        assert (r.b is None and want is None) or r.b == want
