"""Corrections for raw population readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Height correction: readings below LOW_READING are raised by LOW_OFFSET; a
# result still below ADULT_MINIMUM is raised by the offset for the gender.
LOW_READING = 50
LOW_OFFSET = 50
ADULT_MINIMUM = 100
GENDER_OFFSETS = {"M": 100, "F": 50}


def corrected_height(height: Column | str, gender: Column | str) -> Column:
    """Apply the two-step height correction; null heights stay null."""
    h = F.col(height) if isinstance(height, str) else height
    g = F.col(gender) if isinstance(gender, str) else gender
    raised = F.when(h < LOW_READING, h + LOW_OFFSET).otherwise(h)
    out = None
    for code, offset in GENDER_OFFSETS.items():
        cond = (raised < ADULT_MINIMUM) & (g == F.lit(code))
        out = F.when(cond, raised + offset) if out is None else out.when(cond, raised + offset)
    return out.otherwise(raised).cast("int")
