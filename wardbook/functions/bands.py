"""Banding and flag parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands: upper edges (exclusive) and their labels; the last label has no edge.
AGE_EDGES = (18, 40, 60)
AGE_LABELS = ("Paediatric", "Young Adult", "Middle-Aged", "Senior")

# Cost bands: upper edges (exclusive) and their labels; an edge belongs to the
# higher band.
COST_EDGES = (5000.0, 20000.0, 50000.0)
COST_LABELS = ("Low", "Medium", "High", "Critical")


def band(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label a number by the first edge it is below; NULL falls to the last label."""
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs exactly one more label than edges")
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for edge, label in zip(edges, labels):
        cond = col < F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def age_band(c: Column | str = "age") -> Column:
    return band(c, AGE_EDGES, AGE_LABELS)


def cost_band(c: Column | str = "treatment_cost") -> Column:
    return band(c, COST_EDGES, COST_LABELS)


def parse_flag(c: Column | str) -> Column:
    """True only when the raw value equals ``true`` ignoring case, untrimmed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(col) == F.lit("true"), F.lit(False))
