"""Mergeable distinct-count sketches.

Distinct counts use Apache DataSketches HLL (``hll_sketch_agg``).  Unlike a
fixed-size HyperLogLog++ buffer, the sketch starts as a short list of hashes
and only grows to its full ``2**lg_k`` registers for large groups, so many
small groups (one per movie or per day) stay cheap.  With ``lg_k = 14`` the
relative standard error is about 0.8%; small groups are counted almost
exactly.  Sketches are partial-aggregated per task and merged after the
shuffle, and can be kept and unioned later with ``hll_union_agg``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_K = 14
# DataSketches skips empty strings; a fixed one-character prefix keeps the
# empty text countable without changing which texts are distinct.
_TEXT_PREFIX = "\u0001"


def approx_distinct(values: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null numbers (or non-empty texts)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, lg_k))


def approx_distinct_texts(texts: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null texts, the empty text included."""
    c = F.col(texts) if isinstance(texts, str) else texts
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit(_TEXT_PREFIX), c), lg_k))
