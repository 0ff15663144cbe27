"""Declarative data-quality checks over the marts.

A check passes when it finds no failing rows. Checks come in five kinds:
unique, not_null, relationships (foreign key has a parent row),
accepted_values and accepted_range. The declared checks of the star schema
are listed in ``DECLARED_CHECKS``; ``quality_report`` evaluates all of them
with one aggregate per table for the row-wise kinds.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.entities import ACCEPTED_GENDERS


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str               # unique | not_null | relationships | accepted_values | accepted_range
    parent: str | None = None       # relationships: the dimension table (same-named key)
    values: tuple = ()              # accepted_values
    min_value: float | None = None  # accepted_range


def _declared() -> tuple[Check, ...]:
    checks = [
        Check("fact_admissions", "admission_id", "unique"),
        Check("fact_admissions", "admission_id", "not_null"),
    ]
    for fk, parent in (("patient_id", "dim_patients"), ("doctor_id", "dim_doctors"),
                       ("department_id", "dim_departments"), ("treatment_id", "dim_treatments")):
        checks.append(Check("fact_admissions", fk, "not_null"))
        checks.append(Check("fact_admissions", fk, "relationships", parent=parent))
    checks.append(Check("fact_admissions", "length_of_stay", "not_null"))
    checks.append(Check("fact_admissions", "length_of_stay", "accepted_range", min_value=0))
    for table, key in (("dim_patients", "patient_id"), ("dim_doctors", "doctor_id"),
                       ("dim_departments", "department_id"), ("dim_treatments", "treatment_id")):
        checks.append(Check(table, key, "unique"))
        checks.append(Check(table, key, "not_null"))
    checks.append(Check("dim_patients", "gender", "accepted_values", values=ACCEPTED_GENDERS))
    checks.append(Check("dim_treatments", "treatment_cost", "accepted_range", min_value=0))
    return tuple(checks)


# The 22 declared checks of the star schema.
DECLARED_CHECKS = _declared()

MART_KEYS = {
    "fact_admissions": "admission_id",
    "dim_patients": "patient_id",
    "dim_doctors": "doctor_id",
    "dim_departments": "department_id",
    "dim_treatments": "treatment_id",
}


def duplicated_keys(df: DataFrame, column: str, tasks: int = 0) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts.

    Nearly every value of a key is a group of its own, so a large table needs
    many ``tasks`` to count them in memory; 0 leaves the number to the session.
    """
    keys = df.where(F.col(column).isNotNull()).select(F.col(column).alias("key_value"))
    return (
        (keys.repartition(tasks, "key_value") if tasks else keys)
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no equal parent key (left anti join)."""
    parent_key = parent_key or column
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_pk"), "left_anti")


def outside_values(df: DataFrame, column: str, values) -> DataFrame:
    """Distinct non-NULL values outside the accepted list, with row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _rowwise_failures(df: DataFrame, checks: list[Check]) -> dict[Check, F.Column]:
    exprs = {}
    for c in checks:
        col = F.col(c.column)
        if c.kind == "not_null":
            exprs[c] = F.count_if(col.isNull())
        elif c.kind == "accepted_range":
            exprs[c] = F.count_if(col.isNotNull() & (col < F.lit(c.min_value)))
    return exprs


def quality_report(marts: Mapping[str, DataFrame], checks=DECLARED_CHECKS, fact_tasks: int = 0) -> DataFrame:
    """One row per check: table_name, column_name, check_name, failures, status.

    Failures count: unique, distinct values occurring more than once;
    not_null, NULL rows; relationships, child rows without a parent;
    accepted_values, distinct values outside the list; accepted_range,
    values below the minimum. ``fact_tasks`` is the number of tasks that count
    the fact's keys.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    for table, table_checks in by_table.items():
        df = marts[table]
        rowwise = _rowwise_failures(df, table_checks)
        if rowwise:
            # One pass over the table for every row-wise check.
            items = list(rowwise.items())
            agg = df.agg(*[e.cast("bigint").alias(f"c{i}") for i, (_, e) in enumerate(items)])
            parts.append(agg.select(F.explode(F.array(*[
                F.struct(F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                         F.lit(c.kind).alias("check_name"), F.col(f"c{i}").alias("failures"))
                for i, (c, _) in enumerate(items)
            ])).alias("r")).select("r.*"))
        for c in table_checks:
            if c.kind == "unique":
                failing = duplicated_keys(df, c.column, fact_tasks if table == "fact_admissions" else 0)
            elif c.kind == "relationships":
                failing = orphans(df, c.column, marts[c.parent])
            elif c.kind == "accepted_values":
                failing = outside_values(df, c.column, c.values)
            else:
                continue
            parts.append(failing.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
                F.lit(c.table).alias("table_name"), F.lit(c.column).alias("column_name"),
                F.lit(c.kind).alias("check_name"), "failures",
            ))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))
