"""Counts against a plain search over all splits and a public tokenizer."""

import os
import random
from functools import lru_cache

import pytest

from tessera.llm import token_counts as tc

PIECES = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.1, "▁a": -2.2, "aba": -4.4, "bb": -4.9, "é": -5.0}


def plain(word):
    """Best (score, fewest tokens) over all ways to split a word."""
    node = "▁" + word

    @lru_cache(None)
    def best(at):
        if at == len(node):
            return 0.0, 0
        size = len(node[at].encode())
        options = [(best(at + 1)[0] + (min(PIECES.values()) - 10) * size, best(at + 1)[1] - size)]
        for end in range(at + 1, len(node) + 1):
            if node[at:end] in PIECES:
                options.append((best(end)[0] + PIECES[node[at:end]], best(end)[1] - 1))
        return max((round(s, 9), n) for s, n in options)
    return -best(0)[1]


def test_words_match_plain_search():
    rng = random.Random(1)
    words = {"".join(rng.choices("aabbé漢", k=rng.randrange(1, 12))) for _ in range(300)}
    counter = tc.TrieCounter(PIECES)
    counter.learn(sorted(words)[::3])
    counter.learn(words)
    assert {w: counter[w] for w in words} == {w: plain(w) for w in words}


def test_counts_match_a_unigram_tokenizer(spark, data_root):
    tokenizers = pytest.importorskip("tokenizers")
    pieces = tc.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], tc.VOCABULARY_FILE))
    model = tokenizers.Tokenizer(tokenizers.models.Unigram([("<unk>", -1e3), *pieces.items()], 0, False))
    model.pre_tokenizer = tokenizers.pre_tokenizers.Metaspace()
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).where("lang = 'en'")
    rows = tc.with_token_counts(docs.select("text"), pieces).collect()
    want = [len(model.encode(" ".join(r.text.split())).ids) for r in rows]
    same = sum(r.n_tokens == n for r, n in zip(rows, want))
    assert same >= 0.95 * len(rows)  # ties between splits may be settled otherwise


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 9), (2, " \n", 9), (3, "a ab\tb", 9), (3, "a ab\tb", 9), (None, "a " * 90_000, 9)],
                                 "doc_id long, text string, n_tokens long")
    got = sorted((r.doc_id or 0, r.n_tokens) for r in tc.with_token_counts(docs, PIECES).collect())
    each = plain("a") + plain("ab") + plain("b")
    assert got == [(0, 90_000 * plain("a")), (1, 0), (2, 0), (3, each), (3, each)]
    assert tc.with_token_counts(docs.limit(0), PIECES).count() == 0
