"""Budgets and selections of small, made-up sources."""

from collections import Counter, defaultdict

import pytest

from tessera.llm import mixing

SCHEMA = "doc_id long, text string, lang string, source string, tokens string, epoch int, cut string"


def documents(spark, sizes, words=10):
    """sizes: {(lang, source): number of documents of ten words}."""
    rows, n = [], 0
    for (lang, source), count in sizes.items():
        for _ in range(count):
            rows.append((n, f"text{n} " + "word " * (words - 1), lang, source, "t", 7, "c"))
            n += 1
    return spark.createDataFrame(rows, SCHEMA)


def tokens_by_source(df):
    found = Counter()
    for r in df.collect():
        found[r.lang, r.source] += r.n_tokens
    return dict(found)


def fill(budget, children):
    """Plain water filling: children {name: (weight, room)}."""
    got, open_ = dict.fromkeys(children, 0.0), set(children)
    while budget > 1e-9 and open_:
        total = sum(children[c][0] for c in open_)
        tight = [c for c in open_ if children[c][1] <= budget * children[c][0] / total]
        if not tight:
            for c in open_:
                got[c] = budget * children[c][0] / total
            break
        for c in tight:
            got[c], open_ = children[c][1], open_ - {c}
        budget -= sum(children[c][1] for c in tight)
    return got


def test_shortages_go_to_siblings_first(spark):
    sizes = {("en", "a"): 300, ("en", "b"): 5, ("en", "c"): 200, ("de", "a"): 100, ("de", None): 30,
             (None, "z"): 2}
    targets = mixing.MixTargets({"short/en": 2, "short/en/c": 3}, tokens=3000, max_epochs=2)
    got = tokens_by_source(mixing.mix(documents(spark, sizes), targets))
    langs = defaultdict(int)
    for (lang, _), n in sizes.items():
        langs[lang] += 20 * n
    by_lang = fill(3000, {lang: (2 if lang == "en" else 1, room) for lang, room in langs.items()})
    for lang, budget in by_lang.items():
        leaves = fill(budget, {k: (3 if k == ("en", "c") else 1, 20 * n) for k, n in sizes.items() if k[0] == lang})
        for leaf, n in leaves.items():
            assert n - 10 < got.get(leaf, 0) <= n + 0.01, leaf


def test_epochs_and_seeds(spark):
    docs = documents(spark, {("en", "a"): 100, ("en", "b"): 10})
    first = mixing.mix(docs, mixing.MixTargets(tokens=500, max_epochs=3))
    uses = Counter((r.source, r.doc_id) for r in first.collect())
    assert {s: (min(n for (x, _), n in uses.items() if x == s), max(n for (x, _), n in uses.items() if x == s))
            for s in "ab"} == {"a": (1, 1), "b": (2, 3)}
    assert sum(uses.values()) == 50
    again = mixing.mix(docs.repartition(7), mixing.MixTargets(tokens=500, max_epochs=3))
    other = mixing.mix(docs, mixing.MixTargets(tokens=500, max_epochs=3, seed=1))
    assert Counter((r.source, r.doc_id) for r in again.collect()) == uses
    assert Counter((r.source, r.doc_id) for r in other.collect()) != uses


@pytest.mark.parametrize("tokens, want", [(0, 0), (1100, 110), (None, 110), (10 ** 9, 440)])
def test_budgets_at_the_limits(spark, tokens, want):
    docs = documents(spark, {("en", "a"): 100, ("en", "b"): 10})
    mixed = mixing.mix(docs, mixing.MixTargets(tokens=tokens))
    assert mixed.count() == want
    assert mixed.columns == ["doc_id", "text", "lang", "source", "tokens", "cut", "domain", "n_tokens", "epoch"]


def test_odd_rows(spark):
    rows = [(1, None, "en", "a", None, None, None), (2, "", "en", "a", None, None, None),
            (3, " \n", None, None, None, None, None), (None, "two words", None, None, None, None, None),
            (5, "same row", "en", "a", None, None, None), (5, "same row", "en", "a", None, None, None),
            (6, "w " * 5000, "en", "a", None, None, None)]
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA), mixing.MixTargets(tokens=10 ** 6, max_epochs=1))
    assert sorted((r.doc_id or 0, r.n_tokens, r.domain) for r in mixed.collect()) == [
        (0, 2, "short"), (5, 2, "short"), (5, 2, "short"), (6, 5000, "long")]
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_branches_of_weight_zero_give_no_room(spark):
    docs = documents(spark, {("en", "a"): 60, ("en", "b"): 500, ("de", "a"): 300})
    targets = mixing.MixTargets({"short/en/b": 0}, tokens=2000, max_epochs=1)
    got = tokens_by_source(mixing.mix(docs, targets))
    assert set(got) == {("en", "a"), ("de", "a")} and got["en", "a"] == 600
    assert 1390 <= got["de", "a"] <= 1400
