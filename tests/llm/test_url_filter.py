"""Rules on odd URLs; the model on held-out, made-up hosts."""

import random

from tessera.llm import url_filter

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]
SCHEMA = "id long, url string, verdict string"


def test_parts_and_rules(spark):
    want = {
        None: ("", "", None), "": ("", "", None), "example.org/es/": ("", "", None),
        "http://Example.ORG/es/1?x=/fr/": ("example.org", "/es/1", "example.org/es/"),
        "https://a.b.example.org/en/17#es": ("a.b.example.org", "/en/17", "example.org/en/1"),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/"), "http://example.org": ("example.org", "", None),
        "http://a.com?q=http://b.org/": ("a.com", "", None), "http://É.com/fr/": ("É.com", "/fr/", "com/fr/"),
        "http://u.com/FR/": ("u.com", "/FR/", None), "://com/de/": ("com", "/de/", "com/de/"),
        "http://a.org:80/es/": ("a.org:80", "/es/", None), "http://a.org/1\n2": ("a.org", "/1\n2", "org/")}
    rows = [(i, u, "old") for i, u in enumerate(want)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, SCHEMA), RULES, url_filter.UrlModel(None, {}))
    assert got.columns == ["id", "url", "host", "path", "rule", "verdict"]
    found = {r.url: r for r in got.collect()}
    assert {u: (r.host, r.path, r.rule) for u, r in found.items()} == want
    for r in found.values():
        assert r.verdict == next((v for h, p, v in RULES if h + p == r.rule), "allow")


def test_model_on_held_out_urls(spark):
    rng = random.Random(1)

    def url(bad):
        site = rng.choice(["win-cash", "pill-shop", "bets4u"] if bad else ["news", "library", "garden", "school"])
        return f"http://{rng.choice(['www', 'm', 'blog'])}.{site}.example.{rng.choice(['com', 'net'])}/{rng.randrange(10 ** 6)}"

    rows = [(url(i % 4 == 0), i % 4 == 0) for i in range(1600)]
    model = url_filter.train(spark.createDataFrame([*rows[:800], (None, True), ("x", None)], "url string, unwanted boolean"))
    test = url_filter.with_parts(spark.createDataFrame(rows[800:], "url string, bad boolean"))
    found = model.with_unwanted(test).where("bad <> unwanted").count()
    assert found <= 8


def test_without_labels_nothing_is_unwanted(spark):
    empty = spark.createDataFrame([], "url string, unwanted boolean")
    model = url_filter.train(empty)
    urls = spark.createDataFrame([(1, "http://a.net/", "x"), (1, "http://a.net/", "x")], SCHEMA)
    assert [r.verdict for r in url_filter.judge_urls(urls, [], model).collect()] == ["allow", "allow"]
    assert url_filter.judge_urls(urls.limit(0), RULES, model).count() == 0
