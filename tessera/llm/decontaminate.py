"""Find benchmark items inside training documents by greedy string tiling.

Runs of five words that a document shares with an item are its seeds: they are
found by a join on their hashes.  Where the seeds could cover enough of an
item, the two texts are tiled: the longest common run of words that is still
unmarked in both is marked, again and again.  The share of the item that ends
up marked does not depend on the order of its passages.

Only runs that both texts share can be marked, so the places of the seeds are
all that tiling needs of a document; its text is read once and never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage, drop_rows, row_key
from tessera.tables import read_table

WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2 ** 64))
WORDS_REMEMBERED = 200_000
SEEDS_AT_ONCE = 500_000


class WordHashes(dict):
    """XXH64 of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        found = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return found

    def of(self, text: str | None) -> np.ndarray:
        """Hashes of the words of a text: runs of letters and digits, case
        ignored."""
        return np.array([self[w] for w in WORD.findall((text or "").lower())], np.uint64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` words, in text order."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, np.uint64)
    powers = np.cumprod(np.full(len(words), BASE))
    sums = np.append(np.uint64(0), np.cumsum(words * powers))
    # Dividing by the power at the start makes equal runs agree everywhere.
    return (sums[length:] - sums[:-length]) * np.cumprod(np.full(count, INVERSE))


def tile(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two texts given as word hashes.

    Marks common runs of at least ``least`` words, longest first and of equal
    ones the first in the item, then in the text; no word is used twice.
    Returns ``(item start, text start, length)`` of each tile.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)

    def common(length: int) -> list[tuple[int, int]]:
        """Unmarked runs of this length in both, by hash and then by word."""
        def whole(free: np.ndarray) -> np.ndarray:
            marked = np.append(0, np.cumsum(~free))
            return marked[length:] == marked[:-length]
        if min(len(item), len(text)) < length:
            return []
        ours, theirs = run_hashes(item, length), run_hashes(text, length)
        at_item, at_text = np.flatnonzero(whole(free_item)), np.flatnonzero(whole(free_text))
        at_text = at_text[np.isin(theirs[at_text], ours[at_item])]
        places: dict[int, list[int]] = {}
        for j in at_text.tolist():
            places.setdefault(int(theirs[j]), []).append(j)
        return [(i, j) for i in at_item.tolist() for j in places.get(int(ours[i]), ())
                if (item[i: i + length] == text[j: j + length]).all()]

    tiles: list[tuple[int, int, int]] = []
    longest = min(len(item), len(text))
    while longest >= least:
        # A common run of some length holds one of every shorter length.
        low, high = least - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            if common(middle):
                low = middle
            else:
                high = middle - 1
        longest = low
        if longest < least:
            break
        for i, j in common(longest):
            if free_item[i: i + longest].all() and free_text[j: j + longest].all():
                free_item[i: i + longest] = free_text[j: j + longest] = False
                tiles.append((i, j, longest))
    return tiles


def _seeds(texts: Iterable[str | None], length: int) -> pd.Series:
    known = WordHashes()
    return pd.Series([run_hashes(known.of(t), length).view(np.int64) for t in texts], dtype=object)


def _document_seeds(docs: DataFrame, length: int) -> DataFrame:
    """Distinct seeds of every document and where they begin, ``doc_key, seed,
    text_places``.

    Texts are taken one by one and seeds handed on in small batches, so that a
    task holds little beside the batch of texts it reads.
    """
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            rows, found, times, places, waiting = [], [], [], [], 0
            for i in range(len(texts)):
                runs = run_hashes(known.of(texts[i].as_py()), length)
                own, counts = np.unique(runs, return_counts=True)
                rows.append(np.full(len(own), i))
                found.append(own)
                times.append(counts)
                places.append(np.argsort(runs, kind="stable").astype(np.int32))  # seed by seed, like ``own``
                waiting += len(runs)
                if waiting >= SEEDS_AT_ONCE or i == len(texts) - 1:
                    ends = np.cumsum(np.concatenate([[0], *times]), dtype=np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [keys.take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(found).view(np.int64)),
                         pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(places)))],
                        names=["doc_key", "seed", "text_places"])
                    rows, found, times, places, waiting = [], [], [], [], 0

    keyed = docs.select(row_key().alias("doc_key"), "text")
    return keyed.mapInArrow(seeds, f"doc_key {keyed.schema['doc_key'].dataType.simpleString()}, "
                            "seed long, text_places array<int>")


def shared_words(item: np.ndarray, shared: list[dict], length: int) -> np.ndarray:
    """Word hashes of a document where it shares runs of ``length`` words with
    the item, up to the last of them, and 0 elsewhere.

    ``shared`` has the ``seed`` of each run that the document shares with any
    item and its ``text_places``.
    """
    at = {seed: i for i, seed in enumerate(run_hashes(item, length).view(np.int64).tolist())}
    shared = [s for s in shared if s["seed"] in at]
    text = np.zeros(max(s["text_places"][-1] for s in shared) + length, np.uint64)
    for s in shared:
        places = np.array(s["text_places"])
        for k in range(length):
            text[places + k] = item[at[s["seed"]] + k]
    return text


def _with_tiles(pairs: DataFrame, least: int) -> DataFrame:
    """Replace ``item_text`` and ``shared``, the last columns, by the ``tiles``."""
    places = pa.list_(pa.struct([(n, pa.int32()) for n in ("item_start", "text_start", "length")]))

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            *others, texts, shared = batch.columns
            items = (known.of(t.as_py()) for t in texts)
            tiles = [[dict(zip(("item_start", "text_start", "length"), t))
                      for t in tile(item, shared_words(item, s.as_py(), least), least)]
                     for item, s in zip(items, shared)]
            yield pa.RecordBatch.from_arrays([*others, pa.array(tiles, places)],
                                             names=[*batch.schema.names[:-2], "tiles"])

    kept = pairs.drop("item_text", "shared").schema
    return pairs.mapInArrow(tiled, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept)
                            + ", tiles array<struct<item_start: int, text_start: int, length: int>>")


def benchmark_overlaps(docs: DataFrame, items: DataFrame, least_run: int = 5,
                       coverage: float = 0.6) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``.  A pair is
    returned if common runs of at least ``least_run`` words cover at least the
    share ``coverage`` of the item's words.  That is containment of a short
    item, not similarity of two documents: a lower share than for copies
    still finds items of which single words were changed, and boilerplate
    sentences stay far below it.  Items with fewer words than ``least_run``
    cannot be told from chance and match nothing, like null and empty texts.

    Returns ``doc_id, text_key, item_id, item_words, covered_words, coverage,
    tiles``; repeated rows of either table give one pair.
    """
    @F.pandas_udf("array<long>")
    def seeds(texts: pd.Series) -> pd.Series:
        return _seeds(texts, least_run)

    items = items.select("item_id", F.xxhash64("text").alias("item_key"),
                         F.col("text").alias("item_text")).where("item_text is not null").distinct()
    item_seeds = cut_lineage(items.select("item_id", "item_key", F.posexplode(seeds("item_text"))
                                          .alias("place", "seed")).withColumn(
        "n_seeds", F.count("*").over(Window.partitionBy("item_id", "item_key"))))
    # Places are kept once for a document, not for each item that shares them: a
    # long text may repeat a phrase of many items.
    shared = cut_lineage(_document_seeds(docs, least_run).join(item_seeds, "seed", "left_semi")
                         .groupBy("doc_key").agg(F.collect_set(F.struct("seed", "text_places")).alias("shared")))
    # What the seeds of an item cover bounds what any tiling can mark.
    reach = F.size(F.array_distinct(F.flatten(F.transform(
        "places", lambda p: F.sequence(p, p + least_run - 1)))))
    hits = (shared.select("doc_key", F.explode("shared.seed").alias("seed")).join(item_seeds, "seed")
            .groupBy("doc_key", "item_id", "item_key")
            .agg(F.collect_set("place").alias("places"), F.max("n_seeds").alias("n_seeds"))
            .where(reach >= coverage * (F.col("n_seeds") + least_run - 1))
            .select("doc_key", "item_id", "item_key", (F.col("n_seeds") + least_run - 1).alias("item_words")))
    # A given number of partitions keeps adaptive execution from tiling these
    # small rows in a few tasks.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = _with_tiles(
        hits.repartition(parts, "doc_key").join(shared, "doc_key")
        .join(items.withColumnRenamed("item_id", "_id").withColumnRenamed("item_key", "_key"),
              F.col("item_id").eqNullSafe(F.col("_id")) & (F.col("item_key") == F.col("_key")))
        .select("doc_key", "item_id", "item_words", "item_text", "shared"), least_run)
    covered = F.aggregate("tiles", F.lit(0), lambda n, t: n + t["length"])
    return (pairs.withColumn("covered_words", covered)
            .withColumn("coverage", F.col("covered_words") / F.col("item_words"))
            .where(F.col("coverage") >= coverage)
            .select("doc_key.*", "item_id", "item_words", "covered_words", "coverage", "tiles")
            .dropDuplicates(["doc_id", "text_key", "item_id"]))


def drop_contaminated(docs: DataFrame, items: DataFrame, least_run: int = 5,
                      coverage: float = 0.6) -> DataFrame:
    """``docs`` without the rows that contain an item; see
    :func:`benchmark_overlaps`."""
    found = benchmark_overlaps(docs, items, least_run, coverage)
    return drop_rows(docs, found.select(F.struct("doc_id", "text_key").alias("rejected_key")))


def contaminated_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in ``folder`` that contain an item of its benchmark."""
    found = benchmark_overlaps(read_table(spark, folder, "documents"),
                               read_table(spark, folder, "benchmark"))
    return found.drop("text_key")
