"""Mix sources to target weights.

Domains, their languages and their sources form a tree.  The token budget runs
down the tree in proportion to the children's weights.  What a source cannot
fill, even with repeated epochs, goes to the other sources of its language,
then to the domain's other languages, and only then to other domains.  Each
source gives whole epochs and then the start of one more, in a seeded order.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import cut_lineage, lookup_side
from tessera.tables import read_table

LEVELS = ("domain", "lang", "source")
WHITE_SPACE = " \t\n\r\x0b\x0c"


@dataclass(frozen=True)
class MixTargets:
    """What to select.

    ``weights`` maps paths such as ``long``, ``long/en`` or ``long/en/news``
    to weights relative to their siblings; others weigh 1, and 0 leaves a
    branch out.  ``tokens`` is the budget; without one it is the number of
    tokens there are.  No text is used more than ``max_epochs`` times.
    ``long_tokens`` parts the domains ``long`` and ``short``.
    """
    weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0
    long_tokens: int = 1000


def with_leaf(docs: DataFrame, targets: MixTargets) -> DataFrame:
    """Add ``_tokens`` (words of the whole text) and ``_leaf``, the path of
    domain, language and source."""
    words = F.split(F.trim("text", F.lit(WHITE_SPACE)), "[\x20\x09-\x0d]+")
    blank = F.trim("text", F.lit(WHITE_SPACE)) == ""
    docs = docs.withColumn("_tokens", F.when(F.col("text").isNull() | blank, 0).otherwise(F.size(words)))
    domain = F.when(F.col("_tokens") >= targets.long_tokens, "long").otherwise("short")
    return docs.withColumn("_leaf", F.struct(domain.alias("domain"), "lang", "source"))


def _share_out(leaves: DataFrame, targets: MixTargets) -> DataFrame:
    """Add ``budget`` to ``leaves`` (``_leaf, tokens``), from the root down.
    Leaves in a branch of weight 0 are left out, so they give no room either."""
    listed = F.create_map(*[F.lit(x) for item in targets.weights.items()
                            for x in (item[0], float(item[1]))]) if targets.weights else None

    def weight_at(depth: int) -> Column:
        name = F.concat_ws("/", *[F.coalesce(F.col("_leaf")[x], F.lit("")) for x in LEVELS[:depth]])
        return F.coalesce(F.try_element_at(listed, name), F.lit(1.0)) if listed is not None else F.lit(1.0)

    for depth in range(1, len(LEVELS) + 1):
        leaves = leaves.where(weight_at(depth) > 0)
    total = F.lit(targets.tokens) if targets.tokens is not None else F.sum("tokens").over(Window.partitionBy())
    shared = leaves.select("*", total.cast("double").alias("budget"))
    for depth, level in enumerate(LEVELS, 1):
        path = [F.col("_leaf")[x] for x in LEVELS[:depth]]
        parent = [F.col("node")[x] for x in LEVELS[:depth - 1]]
        nodes = (shared.groupBy(F.struct(*[p.alias(x) for p, x in zip(path, LEVELS)]).alias("node"),
                                weight_at(depth).alias("weight"))
                 .agg((F.sum("tokens") * targets.max_epochs).cast("double").alias("room"),
                      F.first("budget").alias("above")))
        # Siblings fill up in order of room per weight; the level reached by
        # the others is the highest that any point of that order gives.
        order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), "node")
        full = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.select("*", ((F.col("above") - full) / left).alias("reach"))
        reach = F.max("reach").over(Window.partitionBy(*parent))
        nodes = nodes.select("node", F.least("room", reach * F.col("weight")).alias("budget"))
        shared = cut_lineage(
            leaves.withColumn("node", F.struct(*[F.col("_leaf")[x].alias(x) for x in LEVELS[:depth]]))
            .join(nodes, "node").select("_leaf", "tokens", "budget"))
    return shared


def _order(targets: MixTargets) -> Column:
    """Place of a text in its source's first epoch that is not used whole."""
    return F.xxhash64(F.lit(targets.seed), "epochs", "doc_id", "text_key")


def leaf_cuts(docs: DataFrame, targets: MixTargets = MixTargets()) -> DataFrame:
    """What to take of every leaf: ``_leaf, tokens, budget, epochs, cut``.

    All of it ``epochs`` times, and once more the texts whose seeded order
    value is at most ``cut`` (null: none).
    """
    texts = cut_lineage(with_leaf(docs, targets).where("_tokens > 0").select(
        "doc_id", F.xxhash64("text").alias("text_key"), "_leaf", F.col("_tokens").cast("long").alias("n")))
    leaves = cut_lineage(texts.groupBy("_leaf").agg(F.sum("n").alias("tokens")))
    # A little tolerance, since shares of the budget are not whole numbers.
    budgets = lookup_side(_share_out(leaves, targets).select(
        "*", F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("epochs")).select(
        "*", (F.col("budget") - F.col("epochs") * F.col("tokens") + 1e-3).alias("rest")))
    # Sums over 256 ranges of the order values tell which range holds the cut of
    # a leaf.  That range is parted again, and what is left of it looked at row
    # by row, so that no task reads more than a sliver of a leaf.
    placed = texts.join(budgets, "_leaf").select("_leaf", "n", _order(targets).alias("at"))
    within = budgets.select("_leaf", "rest", F.lit(-1 << 63).alias("low"), F.lit((1 << 63) - 1).alias("high"))
    whole = []
    for bits in (56, 48, 0):
        up_to = F.sum("n").over(Window.partitionBy("_leaf").orderBy("low"))
        ranges = cut_lineage(
            placed.join(within, "_leaf").where(F.col("at").between(F.col("low"), F.col("high")))
            .groupBy("_leaf", "rest", F.shiftleft(F.shiftright("at", bits), bits).alias("low"))
            .agg(F.sum("n").alias("n")).select("*", up_to.alias("up_to")))
        high = F.col("low").bitwiseOR(F.lit((1 << bits) - 1).cast("long"))
        whole.append(ranges.where("up_to <= rest").select("_leaf", high.alias("cut")))
        within = lookup_side(ranges.where("up_to > rest and up_to - n < rest").select(
            "_leaf", (F.col("rest") - F.col("up_to") + F.col("n")).alias("rest"), "low", high.alias("high")))
    cuts = reduce(DataFrame.union, whole).groupBy("_leaf").agg(F.max("cut").alias("cut"))
    return budgets.drop("rest").join(cuts, "_leaf", "left")


def mix(docs: DataFrame, targets: MixTargets = MixTargets()) -> DataFrame:
    """The selected rows of ``docs``, once for each epoch that uses them.

    Keeps all columns and adds ``domain, n_tokens, epoch``, which replace
    columns of those names.  A null language or source is a branch like any
    other; texts without words are never selected; rows repeated with id and
    text are taken or left together.  Reads only as much of a source's last
    epoch as fits the budget, so the total stays below it by less than a text
    per source.
    """
    cuts = lookup_side(leaf_cuts(docs, targets)).select(F.col("_leaf").alias("_of"), "epochs", "cut")
    docs = docs.drop("domain", "n_tokens", "epoch")
    own = docs.columns
    chosen = with_leaf(docs, targets).where("_tokens > 0").select(
        F.struct(*own).alias("_row"), "_leaf", "_tokens", "doc_id", F.xxhash64("text").alias("text_key")
    ).join(cuts, F.col("_leaf") == F.col("_of"))
    uses = F.col("epochs") + F.when(_order(targets) <= F.col("cut"), 1).otherwise(0)
    return chosen.select("_row", "_leaf", "_tokens", uses.cast("int").alias("_uses")).where("_uses > 0").select(
        "_row.*", F.col("_leaf.domain").alias("domain"), F.col("_tokens").alias("n_tokens"),
        F.explode(F.sequence(F.lit(1), "_uses")).alias("epoch"))


# Relative to their siblings: half of the tokens from long texts, English three
# times any other language, all sources alike.
BALANCED = MixTargets(weights={"long/en": 3, "short/en": 3})


def mix_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Selection from the documents in ``folder`` by :data:`BALANCED` weights."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return mix(docs, BALANCED).drop("text")
