"""Remove lines that repeat an earlier line, exactly or but for one word.

Near copies are found through deletion neighbourhoods: two lines are one word
edit apart if they agree once a word is deleted from one or both.  Since one
edit leaves the start or the end of a line as it is, only lines that share
such an end with a different line are given variants at all.  Everything runs
as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage, lookup_side
from tessera.tables import read_table

# One changed word of five leaves a similarity of 0.8; shorter lines have to
# be equal.
LEAST_WORDS = 5


def _fixed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions read as values.  The one-row
    generator keeps the optimizer from copying their computation to every
    place that reads them; its outer form, from a check that it gives a row."""
    added = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline_outer(F.array(added)))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line of every document, trimmed, with a 128-bit identity.  A
    blank line is only identical to itself."""
    # The key comes first, or the whole text would be hashed again for each line.
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.split("text", "\n").alias("lines"))
    # The outer form keeps the optimizer from splitting texts once more to skip nulls.
    lines = keyed.select("doc_id", "text_key", F.posexplode_outer("lines").alias("place", "line")).where(
        "place is not null")
    lines = lines.withColumn("line", F.btrim("line"))
    blank = F.col("line") == ""
    return lines.select(
        "doc_id", "text_key", "place", "line",
        F.when(blank, F.xxhash64("doc_id", "text_key")).otherwise(F.xxhash64("line")).alias("id1"),
        F.when(blank, F.col("place").cast("long")).otherwise(F.xxhash64(F.lit(1), "line")).alias("id2"))


def _shared_ends(n: Column) -> Column:
    """Hashes of the first and last ``k`` words, where ``k`` is the greatest
    power of two with ``2 k < n``.  Lines whose neighbours by length may have
    the next smaller ``k`` get hashes for that as well."""
    def ends(bits: Column) -> list[Column]:
        k = F.shiftright(F.call_function("shiftleft", F.lit(1), bits), 2)
        return [F.xxhash64(k, F.lit(side), F.call_function("substring_index", "line", F.lit(" "), side * k))
                for side in (1, -1)]

    def size(m: Column) -> Column:
        return F.length(F.bin(m)).cast("int")

    own, smaller = ends(size(n - 1)), ends(size(n - 2))
    return (F.when(n < LEAST_WORDS, F.array().cast("array<long>"))
            .when((n > LEAST_WORDS) & (size(n - 1) > size(n - 2)), F.array(*own, *smaller))
            .otherwise(F.array(*own)))


def _one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two word arrays are at most one insertion, deletion or
    replacement apart: what they share from both ends leaves one word."""
    def shared(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda u, v: u.eqNullSafe(v)), False)
        return F.when(differs == 0, F.size(x)).otherwise(differs - 1)
    longer = F.greatest(F.size(a), F.size(b))
    return shared(a, b) + shared(F.reverse(a), F.reverse(b)) >= longer - 1


def near_repeats(docs: DataFrame) -> DataFrame:
    """Identities ``id1, id2`` of the distinct lines that are one word edit
    away from a line that first occurs earlier."""
    n = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    lines = _fixed(_lines(docs).where("line <> ''"), n=n)
    ends = lines.select("*", F.explode_outer(_shared_ends(F.col("n"))).alias("end")).where("end is not null")
    shared = lookup_side(ends.groupBy("end").agg(F.min("id1").alias("a"), F.max("id1").alias("b"))
                         .where("a <> b").select("end"))
    # Numbered in the order of their first occurrence.
    lines = cut_lineage(
        ends.join(shared, "end", "left_semi").groupBy("id1", "id2")
        .agg(F.min(F.struct("doc_id", "text_key", "place")).alias("first"), F.min("line").alias("line"))
        .orderBy("first").select(F.monotonically_increasing_id().alias("nr"), "id1", "id2",
                                 F.split("line", " ").alias("words")))

    hashed = _fixed(lines.select("nr", "words"), hashes=F.transform("words", lambda w, i: F.struct(
        F.xxhash64(i, w).alias("placed"), F.xxhash64(w).alias("word"))))

    def total(field: str) -> Column:
        return F.aggregate("hashes", F.lit(0).cast("long"), lambda t, h: t.bitwiseXOR(h[field]))

    hashed = _fixed(hashed.select("nr", "hashes"), n=F.size("hashes"), placed=total("placed"),
                    word=total("word"))
    deleted = hashed.select("nr", "n", F.posexplode(F.transform("hashes", lambda h: F.struct(
        F.col("placed").bitwiseXOR(h["placed"]).alias("placed"),
        F.col("word").bitwiseXOR(h["word"]).alias("word")))).alias("gap", "rest"))

    # A word replaced: all others are equal and in place, so each line of a
    # group is one edit from the first.
    replaced = deleted.select("nr", F.xxhash64("n", "gap", "rest.placed", "rest.word").alias("variant"))
    groups = lookup_side(replaced.groupBy("variant").agg(F.min("nr").alias("first"), F.max("nr").alias("last"))
                         .where("first < last").select("variant", "first"))
    pairs = replaced.join(groups, "variant").select(F.col("nr").alias("later"), F.col("first").alias("earlier"))
    # A word added or removed: what is left of one line is the whole other.
    whole = lookup_side(hashed.select(F.xxhash64("n", "word").alias("variant"), F.col("nr").alias("other")))
    pairs = pairs.union(
        deleted.select("nr", F.xxhash64(F.col("n") - 1, "rest.word").alias("variant"))
        .join(whole, "variant").select(F.greatest("nr", "other"), F.least("nr", "other")))

    later = lines.select(F.col("nr").alias("later"), "id1", "id2", F.col("words").alias("a"))
    earlier = lines.select(F.col("nr").alias("earlier"), F.col("words").alias("b"))
    return (pairs.where("earlier < later").distinct().join(later, "later").join(earlier, "earlier")
            .where(_one_edit_apart(F.col("a"), F.col("b"))).select("id1", "id2").distinct())


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each line kept only where it occurs first.

    Lines are compared without surrounding spaces.  Order is by ``doc_id``
    (missing ids first), then by text key and place.  A line also goes if it
    differs by one added, removed or replaced word from a line that first
    occurs earlier, if it has at least :data:`LEAST_WORDS` words.  Blank lines
    stay.  A document may be left with an empty text; null texts stay null.
    Rows repeated with id and text get the same result; all other columns stay
    as they are.
    """
    near = cut_lineage(near_repeats(docs))
    first = (_lines(docs).groupBy("id1", "id2")
             .agg(F.min(F.struct("doc_id", "text_key", "place")).alias("first"))
             .join(near, ["id1", "id2"], "left_anti"))
    places = (first.groupBy(F.struct("first.doc_id", "first.text_key").alias("_kept_in"))
              .agg(F.sort_array(F.collect_list("first.place")).alias("_places")))
    joined = docs.withColumn("_row_key", F.struct("doc_id", F.xxhash64("text").alias("text_key"))).join(
        places, F.col("_row_key") == F.col("_kept_in"), "left")
    text = F.array_join(F.transform(F.coalesce("_places", F.array().cast("array<int>")),
                                    lambda i: F.col("_lines")[i]), "\n")
    return _fixed(joined, _lines=F.split("text", "\n")).select(
        *[F.when(F.col("text").isNotNull(), text).alias("text") if c == "text" else c
          for c in docs.columns])


def line_dedup_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in ``folder`` without their repeated lines."""
    return drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
