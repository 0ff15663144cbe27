"""Latest-record-wins de-duplication and the four dimension builders.

De-duplication is an aggregate, not a window: ``max`` over a struct that
starts with the lineage order (run_date, source_file, line_no) picks the
latest row per key. Spark runs it as a partial aggregate on each map task
before the shuffle, so a key received millions of times still sends only one
candidate row per map task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.entities import LINEAGE
from wardbook.functions import age_band, cost_band


def latest_per_key(df: DataFrame, key: str, order: Sequence[str] = LINEAGE) -> DataFrame:
    """Keep, per key, the whole row that comes last by ``order``.

    Rows tied on ``order`` must be identical (copies of one received line), so
    the survivor is well defined. Idempotent: applying it to its own output
    returns the same rows.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    latest = df.groupBy(key).agg(F.max(ordered).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *rest]])


def dim_patients(clean: DataFrame) -> DataFrame:
    """One current row per patient with its age band."""
    latest = latest_per_key(clean.select("patient_id", "age", "gender", "city", *LINEAGE), "patient_id")
    return latest.select("patient_id", "age", "gender", "city", age_band("age").alias("age_band"))


def dim_doctors(clean: DataFrame) -> DataFrame:
    """One current row per doctor."""
    latest = latest_per_key(clean.select("doctor_id", "name", "specialization", *LINEAGE), "doctor_id")
    return latest.select("doctor_id", "name", "specialization")


def dim_departments(clean: DataFrame) -> DataFrame:
    """One current row per department; a later rename replaces the earlier name."""
    latest = latest_per_key(clean.select("department_id", "department_name", *LINEAGE), "department_id")
    return latest.select("department_id", "department_name")


def dim_treatments(clean: DataFrame) -> DataFrame:
    """One current row per treatment, latest price winning, with its cost band."""
    latest = latest_per_key(
        clean.select("treatment_id", "treatment_name", "treatment_cost", *LINEAGE), "treatment_id"
    )
    return latest.select(
        "treatment_id", "treatment_name", "treatment_cost", cost_band("treatment_cost").alias("cost_band")
    )
