"""Declared constraints checked as set operations: keys, references, ranges, domains.

Each check returns one row per violation, so a report can count them, list
them, or join them back to the offending rows. Parquet enforces none of these,
so they are how a data team notices a bad load.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_recon import schemas


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(tables: Mapping[str, DataFrame], keys=schemas.KEYS) -> DataFrame:
    """Key values found in two or more rows; nulls are not values here.

    Every key column contributes its values as text to one union, and a single aggregation counts
    them all: one shuffle for every key of every table, with map-side partial counts. Most values are
    distinct and each is held in memory, so a row has the number of its key column, not its names.
    """
    tagged = _union([
        tables[table].where(F.col(column).isNotNull()).select(F.lit(number).alias("key"), F.col(column).cast("string").alias("value"))
        for number, (table, column) in enumerate(keys)
    ])
    names = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name")) for table, column in keys])
    return (
        tagged.groupBy("key", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .withColumn("key", F.get(names, "key"))
        .select("key.table_name", "key.column_name", "value", "n")
    )


def reference_violations(tables: Mapping[str, DataFrame], references=schemas.REFERENCES) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key.

    One anti join per reference, on the key's own type: a small parent such as the gateways is
    broadcast, and only references to large parents shuffle. Adaptive execution splits hot keys.
    """
    parts = []
    for child, column, parent, parent_column in references:
        dangling = tables[child].where(F.col(column).isNotNull()).join(
            tables[parent].select(F.col(parent_column).alias(column)), column, "left_anti"
        )
        parts.append(dangling.select(
            F.lit(child).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(schemas.first_column(child)).cast("string").alias("row_key"),
            F.col(column).cast("string").alias("value"),
        ))
    return _union(parts)


def range_violations(tables: Mapping[str, DataFrame], ranges=schemas.RANGES) -> DataFrame:
    """Rows whose non-null amount or balance fails its range check."""
    parts = []
    for table, column, predicate in ranges:
        key = schemas.first_column(table)
        parts.append(
            tables[table]
            .where(F.col(column).isNotNull() & ~F.expr(predicate))
            .select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col(key).cast("string").alias("row_key"),
                F.col(column).cast("decimal(15,2)").alias("value"),
            )
        )
    return _union(parts)


def _cell_checks(table: str, columns: list[str], ranges: Sequence[tuple[str, str, str]]) -> list:
    """(column, rule, failing-condition, value) for every cell rule of one table."""
    checks = []
    for c in schemas.NOT_NULL.get(table, []):
        if c in columns:
            checks.append((c, "NOT_NULL", F.col(c).isNull(), F.lit(None).cast("string")))
    for (t, c), allowed in schemas.DOMAINS.items():
        if t == table and c in columns:
            checks.append((c, "DOMAIN", F.col(c).isNotNull() & ~F.col(c).isin(*allowed), F.col(c).cast("string")))
    for (t, c), limit in schemas.LENGTHS.items():
        if t == table and c in columns:
            checks.append((c, "LENGTH", F.char_length(F.col(c)) > limit, F.col(c).cast("string")))
    for t, c, predicate in ranges:
        if t == table and c in columns:
            checks.append((c, "RANGE", F.col(c).isNotNull() & ~F.expr(predicate), F.col(c).cast("string")))
    return checks


def domain_violations(tables: Mapping[str, DataFrame], ranges: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Missing required values, values outside their enumerations and over-long text; on request also failed ``ranges``.

    One scan per table: every rule becomes a nullable struct, the non-null
    ones are exploded into violation rows.
    """
    parts = []
    for table, df in tables.items():
        checks = _cell_checks(table, df.columns, ranges)
        if not checks:
            continue
        key = schemas.first_column(table)
        hits = F.array(
            *[
                F.when(cond, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), value.alias("value")))
                for c, rule, cond, value in checks
            ]
        )
        parts.append(
            df.select(F.col(key).cast("string").alias("row_key"), F.explode(F.filter(hits, lambda x: x.isNotNull())).alias("v"))
            .select(F.lit(table).alias("table_name"), "row_key", "v.column_name", "v.rule", "v.value")
        )
    return _union(parts)


def constraint_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violations per table and kind: KEY counts surplus rows, the others count violations."""
    keys = key_violations(tables).groupBy("table_name").agg(F.sum(F.col("n") - 1).alias("n_violations"))
    keys = keys.withColumn("kind", F.lit("KEY"))
    refs = reference_violations(tables).groupBy("table_name").agg(F.count(F.lit(1)).alias("n_violations"))
    refs = refs.withColumn("kind", F.lit("REFERENCE"))
    cells = domain_violations(tables, schemas.RANGES).groupBy("table_name", F.col("rule").alias("kind")).agg(
        F.count(F.lit(1)).alias("n_violations")
    )
    return (
        _union([keys, refs, cells])
        .select("table_name", "kind", F.col("n_violations").cast("long").alias("n_violations"))
        .where(F.col("n_violations") > 0)
    )
