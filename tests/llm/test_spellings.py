"""Near words against a comparison of all pairs on small vocabularies."""

import random
from collections import Counter

import pytest

from tessera.llm import spellings
from tessera.llm.spellings import SpellingRules

SMALL = SpellingRules(cell_words=40, leaf_words=4, sample=150)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def all_pairs(words, rules):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= rules.least_length).items()
              if n >= rules.least_count}
    near = {w: sorted((-counts[o], o) for o in counts if one_edit(w, o)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= rules.ratio * counts[w] else None for w in counts}
    out = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return out


def grouped(spark, words, rules):
    rows = spark.createDataFrame([(w, 1) for w in words], "word string, n string")
    got = [tuple(r) for r in spellings.group_spellings(rows, rules).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcdeéß", k=rng.randint(7, 10))) for _ in range(60)]
    words = [None, "", "short"]
    for stem in stems:
        words += [stem] * rng.choice([2, 3, 40, 400])
        for _ in range(6):
            at = rng.randrange(len(stem))
            typo = stem[:at] + rng.choice(["", "a", "é" + stem[at]]) + stem[at + 1:]
            words += [typo] * rng.choice([1, 2, 2, 4, 30])
    rng.shuffle(words)
    assert grouped(spark, words, SMALL) == all_pairs(words, SMALL)


def test_letters_in_another_order(spark):
    """Words with the same letters cannot be told apart by their counts."""
    rng = random.Random(5)
    words = ["".join(rng.sample("abcdefgh", 8)) for _ in range(300)] + ["abcdefgx", "abcdefg", "abcdefghi"]
    assert grouped(spark, words * 2, SMALL) == all_pairs(words * 2, SMALL)


def test_chains_ties_and_very_long_words(spark):
    long = "ab" * 30_000
    words = (["worddda"] * 2 + ["wordddb"] * 20 + ["worddbb"] * 200 + ["wordbbb"] * 2000
             + ["wordddc"] * 20 + [long] * 3 + [long[:-1]] * 30)
    got = {r[0]: r for r in grouped(spark, words, SpellingRules())}
    assert got["worddda"][1:] == ("wordddb", "wordbbb", 2, 2, 20)
    assert got[long][1:3] == (long[:-1], long[:-1])


@pytest.mark.parametrize("words", [[], [None], ["sevennn"]])
def test_nothing_to_group(spark, words):
    assert grouped(spark, words, SpellingRules()) == set()


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "ABCDEFG-École abcdef\tÉCOLESS xabcdefgh1", "w"), (None, None, None), (2, "", "")],
                                 "doc_id long, text string, word string")
    assert sorted(map(tuple, spellings.words_of(docs).collect())) == [
        (1, "abcdefg"), (1, "xabcdefgh"), (1, "Écoless")]
