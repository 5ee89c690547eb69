"""Spelling variants: words one letter apart, grouped under their common form.

Two words one edit apart have nearly the same letters: one letter more, one
less, or one swapped for another.  Words are therefore looked up in k-d trees
over their letter counts, one tree for each word length.  A small tree, built
from a sample, deals the words of one length to cells; each cell is searched in
a task of its own with a tree over all its words.  A word visits only cells and
branches that a single edit can lead to, and candidates are then compared
letter by letter.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage

LETTERS = "A-Za-zÀ-ÿ"
N_LETTERS = 26 + 64  # a-z, then U+00C0 to U+00FF
AT_ONCE = 1 << 22    # pairs, or letters of pairs, compared in one step
FOUND = "word string, n_near long, best_n long, best string"


@dataclass(frozen=True)
class SpellingRules:
    """``ratio``: how many times as frequent a word's form must be.

    ``cell_words`` is the number of words that one task searches at once, and
    ``sample`` bounds the words whose letter counts are sent to the driver in
    order to draw the cells.  Neither changes the result.
    """
    least_length: int = 7
    least_count: int = 2
    ratio: int = 10
    cell_words: int = 20_000
    sample: int = 100_000
    leaf_words: int = 48


def words_of(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """``doc_id, word`` for each run of at least ``least_length`` letters in
    ``text``; only A-Z are lower-cased.  Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def letter_rows(words: pd.Series) -> np.ndarray:
    """Words of one length as rows of code points."""
    width = len(words.iloc[0])
    return np.array(words.to_list(), f"U{width}").view(np.uint32).reshape(-1, width).astype(np.uint8)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """How often each word has each letter: one row for each letter."""
    kinds = np.where(rows < 0xC0, rows - ord("a"), rows - 0xC0 + 26)
    counts = np.zeros((N_LETTERS, len(rows)), np.int32)
    for place in range(rows.shape[1]):
        counts[kinds[:, place], np.arange(len(rows))] += 1
    return counts


class LetterTree:
    """K-d tree that halves words by how often they have one letter."""

    def __init__(self, counts: np.ndarray, leaf_words: int):
        self.splits: list[tuple[int, int, int, int]] = []  # letter, most on the low side, children
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, leaf_words)

    def _grow(self, counts: np.ndarray, leaf_words: int) -> int:
        """Nodes are numbered from 0, leaves as -1, -2 and so on."""
        waiting, root = [(np.arange(counts.shape[1]), None, 0)], 0
        while waiting:
            members, parent, side = waiting.pop()
            letter = most = None
            if len(members) > leaf_words:
                for some in (members[::len(members) // 256 + 1], members):
                    mean = counts[:, some].mean(1).astype(np.int32)
                    share = (counts[:, some] <= mean[:, None]).mean(1)
                    letter = int(np.abs(share - 0.5).argmin())
                    if share[letter] < 1:
                        most = int(mean[letter])
                        break
            if most is None:
                self.leaves.append(members)
                number = -len(self.leaves)
            else:
                number = len(self.splits)
                self.splits.append((letter, most, 0, 0))
                low = counts[letter, members] <= most
                waiting += [(members[low], number, 2), (members[~low], number, 3)]
            if parent is None:
                root = number
            else:
                node = list(self.splits[parent])
                node[side] = number
                self.splits[parent] = tuple(node)
        return root

    def reach(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the words that lie in its box, or would with up to
        ``more`` (0 or 1) letters added and ``fewer`` taken away."""
        n = counts.shape[1]
        free = -1  # this change is still to be made; else the letter that it took
        waiting = [(self.root, np.arange(n), np.full(n, free if more else N_LETTERS, np.int8),
                    np.full(n, free if fewer else N_LETTERS, np.int8))]
        while waiting:
            node, who, added, taken = waiting.pop()
            if not len(who):
                continue
            if node < 0:
                yield -node - 1, who
                continue
            letter, most, low_node, high_node = self.splits[node]
            count = counts[letter, who] + (added == letter) - (taken == letter)
            low = count <= most
            up = np.flatnonzero((count == most) & (added == free))
            down = np.flatnonzero((count == most + 1) & (taken == free))
            high, low = np.flatnonzero(~low), np.flatnonzero(low)
            to_low, to_high = np.concatenate([low, down]), np.concatenate([high, up])
            low_taken, high_added = taken[to_low], added[to_high]
            low_taken[len(low):] = letter
            high_added[len(high):] = letter
            waiting += [(low_node, who[to_low], added[to_low], low_taken),
                        (high_node, who[to_high], high_added, taken[to_high])]


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """For pairs of rows: is exactly one letter replaced, or one inserted in
    ``long`` where that is longer?"""
    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(1) == 1
    begin = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1)
    return begin + end >= width


def _halves(rows: np.ndarray, at: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what comes before ``at`` and of what follows ``skip`` letters
    after it.  Words one edit apart agree on one of the two."""
    odd = np.random.default_rng(1).integers(1, 1 << 62, rows.shape[1], np.uint64) * 2 + 1
    return (rows[:, :at] * odd[:at]).sum(1), (rows[:, at + skip:] * odd[:rows.shape[1] - at - skip]).sum(1)


def near_pairs(visitors: np.ndarray, homes: np.ndarray, tree: LetterTree) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all visiting and home words one edit apart; the lengths of
    the two sides differ by at most one."""
    longer = homes.shape[1] - visitors.shape[1]
    at = min(visitors.shape[1], homes.shape[1]) // 2
    v_begin, v_end = _halves(visitors, at, max(0, -longer))
    h_begin, h_end = _halves(homes, at, max(0, longer))
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for leaf, who in tree.reach(letter_counts(visitors), longer >= 0, longer <= 0):
        members = tree.leaves[leaf]
        step = max(1, AT_ONCE // len(members))
        for start in range(0, len(who), step):
            part = who[start:start + step]
            alike = ((v_begin[part, None] == h_begin[members]) | (v_end[part, None] == h_end[members])).nonzero()
            v, h = part[alike[0]], members[alike[1]]
            some = max(1, AT_ONCE // homes.shape[1])
            for i in range(0, len(v), some):
                a, b = visitors[v[i:i + some]], homes[h[i:i + some]]
                near = one_edit_apart(a, b) if longer >= 0 else one_edit_apart(b, a)
                found.append((v[i:i + some][near], h[i:i + some][near]))
    return tuple(map(np.concatenate, zip(*found)))


def search_cell(cell: pd.DataFrame, leaf_words: int) -> pd.DataFrame:
    """For each visiting word with near words among the cell's own: their
    number and the best of them, which is the most frequent, then the first in
    code-point order."""
    home = cell[cell.home].sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
    visiting = cell[~cell.home]
    out = []
    if len(home) and len(visiting):
        homes = letter_rows(home.word)
        tree = LetterTree(letter_counts(homes), leaf_words)
        for _, group in visiting.groupby(visiting.word.str.len()):
            v, h = near_pairs(letter_rows(group.word), homes, tree)
            best = np.full(len(group), len(home))
            np.minimum.at(best, v, h)
            some = best < len(home)
            top = home.iloc[best[some]]
            out.append(pd.DataFrame({
                "word": group.word.to_numpy()[some], "n_near": np.bincount(v, minlength=len(group))[some],
                "best_n": top.n.to_numpy(), "best": top.word.to_numpy()}))
    return pd.concat(out) if out else pd.DataFrame(columns=["word", "n_near", "best_n", "best"])


def _draw_cells(words: DataFrame, rules: SpellingRules) -> tuple[dict[int, LetterTree], dict[tuple[int, int], int]]:
    """A tree for each length whose leaves are cells, and the number of parts
    for cells that no letter count can split further."""
    @F.pandas_udf("binary")
    def counted(batch: pd.Series) -> pd.Series:
        out = pd.Series(index=batch.index, dtype=object)
        for _, group in batch.groupby(batch.str.len()):
            out[group.index] = [row.tobytes() for row in letter_counts(letter_rows(group)).T]
        return out

    total = words.count()
    share = min(1.0, rules.sample / max(1, total))
    chosen = words.where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < math.ceil(share * (1 << 20)))
    sample = chosen.select(F.length("word").alias("size"), counted("word").alias("counts")).toPandas()
    trees, parts = {}, {}
    in_cell = max(1, round(rules.cell_words * share))
    for size, group in sample.groupby("size"):
        counts = np.stack([np.frombuffer(c, np.int32) for c in group.counts], 1)
        trees[size] = LetterTree(counts, in_cell)
        for leaf, members in enumerate(trees[size].leaves):
            parts[size, leaf] = -(-len(members) // (2 * in_cell))
            trees[size].leaves[leaf] = members[:0]  # only the splits are sent on
    return trees, parts


def near_words(words: DataFrame, rules: SpellingRules = SpellingRules()) -> DataFrame:
    """``word, n_near, best_n, best`` for each word that has near words.

    ``words`` has distinct words of :data:`LETTERS`, lower-cased, with their
    count ``n``; it is read several times and should be cheap to read.
    """
    trees, parts = _draw_cells(words, rules)
    whole = LetterTree(np.zeros((N_LETTERS, 0), np.int32), 1)  # a length without a sample is one cell

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, group in batch.groupby(batch.word.str.len()):
                counts = letter_counts(letter_rows(group.word))
                turn = pd.util.hash_array(group.word.to_numpy(object))
                for other in (size - 1, size, size + 1, None):  # None: the word's own place
                    home = other is None
                    tree = trees.get(size if home else other, whole)
                    for cell, who in tree.reach(counts, not home and other >= size, not home and other <= size):
                        n_parts = parts.get((size if home else other, cell), 1)
                        for part in range(n_parts):
                            own = (turn[who] % n_parts).astype(np.int32)
                            yield pd.DataFrame({
                                "size": size if home else other, "cell": cell,
                                "home_part": own if home else part, "visit_part": part if home else own,
                                "home": home, "word": group.word.to_numpy()[who], "n": group.n.to_numpy()[who]})

    keys = ["size", "cell", "home_part", "visit_part"]
    dealt = words.select("word", "n").mapInPandas(
        deal, "size int, cell int, home_part int, visit_part int, home boolean, word string, n long")
    n_cells = sum(n * n for n in parts.values()) or 1
    leaf_words = rules.leaf_words
    found = dealt.repartition(n_cells, *keys).groupBy(*keys).applyInPandas(
        lambda cell: search_cell(cell, leaf_words), FOUND)
    best = F.min(F.struct((-F.col("best_n")).alias("order"), F.col("best").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.order")).alias("best_n"), F.col("best.word").alias("best"))


def group_spellings(words: DataFrame, rules: SpellingRules = SpellingRules()) -> DataFrame:
    """Group the words in ``words``, which has one row for each occurrence.

    Words below the least length or count are left out, as are nulls; other
    columns are not looked at.  A word's ``form`` is its most frequent near
    word (ties: the first in code-point order) if that is ``ratio`` times as
    frequent, else null.  ``root`` follows forms to the last one.  Returns
    ``word, form, root, n, n_near, form_n``; no rows for no words.
    """
    counted = cut_lineage(words.where(F.length("word") >= rules.least_length).groupBy("word")
                          .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= rules.least_count))
    is_form = F.col("best_n") >= rules.ratio * F.col("n")
    judged = cut_lineage(counted.join(near_words(counted, rules), "word", "left").select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best_n")).alias("form_n")))
    # Counts grow by the ratio with each form, which bounds the length of a chain.
    most = judged.agg(F.max("n")).first()[0] or 1
    forms = judged.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, max(2, rules.ratio))))):
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = cut_lineage(forms.join(further, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root")))
    return judged.join(forms, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
