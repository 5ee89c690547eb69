"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; two documents are linked when their
fingerprints differ in few of them.  Linked fingerprints are found through an
inverted index on bytes at fixed positions: with at most ``b`` differing bits,
at least ``8 - b`` of the eight bytes agree.  Every fingerprint is filed under
each choice of that many positions, so a pair that meets in a bucket has
reached the guaranteed count of shared bytes, and is then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage, row_key
from tessera.llm.components import connected_components
from tessera.tables import read_table

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
# Buckets with more members than this are searched by trying every allowed
# change of bits instead of comparing members with each other.
COMPARE_UP_TO = 20_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the text's word shingles as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z lower-cased.  A text with
    fewer words than a shingle counts as one shingle; null or no words: 0.
    """
    packed = b" ".join((text or "").encode("utf-8", "replace").lower().split())
    if not packed:
        return 0
    gaps = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(packed))
    if len(starts) > shingle_words:
        starts, ends = starts[: 1 - shingle_words or None], ends[shingle_words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        some = slice(at, at + HASHES_AT_ONCE)
        digests = b"".join([xxhash.xxh64_digest(packed[i:j], HASH_SEED)
                            for i, j in zip(starts[some].tolist(), ends[some].tolist())])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add the BIGINT column ``fingerprint`` of each row's whole text."""
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of_texts("text"))


def _links_in_bucket(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Connect the distinct fingerprints of a bucket that can reach each other
    over at most ``max_bits`` changed bits a step; each gets one link, to the
    first of its component."""
    members = np.sort(members)
    links, free = [], np.ones(len(members), bool)
    flips = None
    if len(members) > COMPARE_UP_TO:
        varied = np.bitwise_or.reduce(members ^ members[0])
        places = [1 << i for i in range(64) if int(varied) >> i & 1]
        flips = np.array([sum(c) for n in range(1, max_bits + 1)
                          for c in combinations(places, n)], np.uint64)
    for first in range(len(members)):
        if not free[first]:
            continue
        free[first], reached = False, [first]
        while reached:
            at = members[reached.pop()]
            if flips is None:
                near = np.flatnonzero(free & (np.bitwise_count(members ^ at) <= max_bits))
            else:
                wanted = at ^ flips
                near = np.searchsorted(members, wanted).clip(max=len(members) - 1)
                near = near[(members[near] == wanted) & free[near]]
            free[near] = False
            reached += near.tolist()
            links += [(first, i) for i in near.tolist()]
    signed = members.view(np.int64).tolist()
    return [(signed[a], signed[b]) for a, b in links]


def _links_of_partition(batches: Iterator[pa.RecordBatch], max_bits: int
                        ) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of a partition sorted by bucket.  A bucket may
    go on over several batches."""
    def found(members: np.ndarray) -> pa.RecordBatch:
        links = np.array(_links_in_bucket(members, max_bits), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])],
                                          names=["a", "b"])

    open_key, open_parts = None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        choice, shared, prints = (batch.column(i).to_numpy(zero_copy_only=False)
                                  for i in range(3))
        prints = prints.view(np.uint64)
        edges = np.flatnonzero((choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])) + 1
        starts, ends = np.append(0, edges), np.append(edges, len(prints))
        if open_key == (choice[0], shared[0]):
            open_parts.append(prints[: ends[0]])
            starts, ends = starts[1:], ends[1:]
        if len(starts):
            if sum(map(len, open_parts)) > 1:
                yield found(np.concatenate(open_parts))
            for i in np.flatnonzero(ends[:-1] - starts[:-1] > 1):
                yield found(prints[starts[i]: ends[i]])
            open_key = (choice[-1], shared[-1])
            open_parts = [prints[starts[-1]:].copy()]
    if sum(map(len, open_parts)) > 1:
        yield found(np.concatenate(open_parts))


def near_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints differing in at most
    ``max_bits`` (0 to 7) bits.

    ``prints`` has the distinct values of one BIGINT column ``fingerprint``.
    A bucket's members agree in all but ``max_bits`` bytes, which bounds it at
    ``256 ** max_bits`` members whatever the input holds; it gives one link
    per member, not all its pairs.
    """
    if not 0 <= max_bits < 8:
        raise ValueError("max_bits must be 0 to 7")
    masks = [sum(0xFF << 8 * i for i in kept) for kept in combinations(range(8), 8 - max_bits)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    filed = prints.select(
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long"))
                               for m in masks])).alias("choice", "shared"), "fingerprint")
    return (filed.repartition("choice", "shared").sortWithinPartitions("choice", "shared")
            .mapInArrow(lambda batches: _links_of_partition(batches, max_bits),
                        "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """Group the documents whose fingerprints are linked, directly or through
    others.

    Returns one row per row of ``docs``: ``doc_id, text_key, fingerprint,
    component, component_id``, where ``component`` is the fingerprint that
    stands for the group, ``component_id`` the smallest ``doc_id`` in it (null
    if none of them has one) and ``text_key`` the XXH64 of the text.  Only
    ``component`` tells groups apart when ids are missing or repeated.  Rows with a null or empty text share the fingerprint 0 and so one
    group; repeated rows are all returned; an empty table gives no rows.
    Other columns are not looked at.
    """
    prints = cut_lineage(with_fingerprints(docs.select("doc_id", "text"), shingle_words)
                         .select("doc_id", F.xxhash64("text").alias("text_key"), "fingerprint"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    groups = connected_components(near_fingerprints(distinct.select("fingerprint"), max_bits))
    placed = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
              .select("fingerprint", "least_id",
                      F.coalesce("component", "fingerprint").alias("component")))
    least = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return (prints.join(placed.join(least, "component").select("fingerprint", "component", "component_id"),
                        "fingerprint")
            .select("doc_id", "text_key", "fingerprint", "component", "component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """Keep one document of each group: the one with the smallest id, where a
    missing id comes first and equal ids are told apart by their text's key.
    If that very row is repeated, one copy stays.  Columns stay as they are."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = (groups.groupBy("component")
             .agg(F.min(F.struct("doc_id", "text_key")).alias("kept_key")).select("kept_key"))
    kept = docs.withColumn("_row_key", row_key()).join(
        first, F.col("_row_key") == F.col("kept_key"), "left_semi")
    return kept.dropDuplicates(["_row_key"]).drop("_row_key")


def near_duplicates_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every document in ``folder``."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
                         .alias("fingerprint"), "component_id")
