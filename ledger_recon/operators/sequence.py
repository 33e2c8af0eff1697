"""Global ranks and fresh ids without funnelling rows into one task.

``row_number()`` over a window with no ``partitionBy`` moves every row to a
single partition. ``with_rank`` computes the same 1..n positions the way a
distributed sort does:

1. range-partition the rows on the full sort key (Spark samples the key to
   pick balanced boundaries, so a timestamp shared by many rows is split on
   the tie-breaker), and sort each partition;
2. number rows inside each partition;
3. count rows per partition - a table with one row per partition, whose size
   is bounded by the partition count - and turn the counts into offsets;
4. broadcast the offsets and add them.

The numbered partitions are written once with ``checkpoint()`` to the shared
checkpoint folder, so the counting pass and the numbering pass read the very
same partitions, even when the input order upstream is not deterministic and
even after an executor is lost. The sort key should be unique (end it with a
row id); rows equal in every key column get consecutive ranks in some order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledger_recon.session import checkpoint_root

_PART, _LOCAL = "__rank_part", "__rank_local"


def default_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def with_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` over the whole frame.

    Strings in ``order`` sort ascending with nulls first. The result is
    range-partitioned by ``order``.
    """
    n = num_partitions or default_partitions(df)
    keys = _order_cols(order)
    return numbered(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys), name)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: 1 to n, in the order of the partitions and of the rows in them."""
    checkpoint_root(df.sparkSession)
    rows = (
        df.withColumn(_PART, F.spark_partition_id())
        # monotonically_increasing_id is (partition << 33) + position in the task.
        .withColumn(_LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = rows.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a running sum over this table is cheap on one task.
    offsets = counts.select(
        _PART,
        (F.sum("__n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    ).fillna(0, ["__offset"])
    return (
        rows.join(F.broadcast(offsets), _PART, "left")
        .withColumn(name, F.col(_LOCAL) + F.coalesce(F.col("__offset"), F.lit(0)) + 1)
        .drop(_PART, _LOCAL, "__offset")
    )


def assign_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    after: Column | int | None = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add increasing ids ``after + rank`` in ``order``: fresh keys for appended rows.

    ``after`` is the largest id already used (a scalar, or a one-value column
    such as ``max(recon_id)`` computed by a join).
    """
    ranked = with_rank(df, order, "__rank", num_partitions)
    base = F.lit(after or 0) if not isinstance(after, Column) else after
    return ranked.withColumn(name, (base + F.col("__rank")).cast("long")).drop("__rank")


def max_id(df: DataFrame, column: str) -> DataFrame:
    """One row, one column ``__max_id``: the largest existing id, 0 for an empty table."""
    return df.agg(F.coalesce(F.max(column), F.lit(0)).cast("long").alias("__max_id"))


def assign_ids_after(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    existing: DataFrame,
    existing_column: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Like ``assign_ids`` with ids above every ``existing_column`` value of ``existing``.

    The maximum is a one-row aggregate evaluated as a scalar subquery.
    """
    ranked = with_rank(df, order, "__rank", num_partitions)
    # A scalar subquery: Spark runs the one-row aggregate first and inlines its value.
    return ranked.withColumn(name, (max_id(existing, existing_column).scalar() + F.col("__rank")).cast("long")).drop(
        "__rank"
    )


def with_running_totals(
    df: DataFrame, group: Sequence[str], order: Sequence[str | Column], values: dict[str, str], num_partitions: int | None = None
) -> DataFrame:
    """Add, for each ``name: column`` of ``values``, the total of ``column`` up to and including the row, in ``order``
    within its ``group``; and as ``<name>_all`` the total of the whole group.

    Rows are range-partitioned on group and order, so a group with very many rows is spread over many tasks. Totals
    run inside each part, and what the group's earlier parts hold is added: one row per group and part.
    """
    checkpoint_root(df.sparkSession)
    keys = [*_order_cols(group), *_order_cols(order)]
    parts = df.repartitionByRange(num_partitions or default_partitions(df), *keys).withColumn(_PART, F.spark_partition_id()).checkpoint()
    # Groups compare null-safely: null becomes a value of its own.
    key = F.struct(*group)
    parts = parts.withColumn("__group", F.to_json(key))
    by_part = Window.partitionBy("__group").orderBy(_PART)
    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("__group")
    sums = parts.groupBy("__group", _PART).agg(*[F.sum(c).alias(f"__{n}") for n, c in values.items()])
    offsets = sums.select(
        "__group", _PART,
        *[F.coalesce(F.sum(f"__{n}").over(earlier), F.lit(0)).alias(f"__{n}_before") for n in values],
        *[F.sum(f"__{n}").over(whole).alias(f"{n}_all") for n in values],
    )
    here = Window.partitionBy("__group", _PART).orderBy(*_order_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    return (
        parts.join(offsets, ["__group", _PART])
        .withColumns({n: F.coalesce(F.sum(c).over(here), F.lit(0)) + F.col(f"__{n}_before") for n, c in values.items()})
        .drop("__group", _PART, *[f"__{n}_before" for n in values])
    )


def with_totals_between(
    df: DataFrame, points: DataFrame, by: Sequence[str], at: str, after: str, upto: str, values: dict[str, str]
) -> DataFrame:
    """Add to each row of ``df`` the totals over the ``points`` of equal ``by`` with ``after < at <= upto``.

    Such a total is the difference of two running totals, so no row meets the points in its range one by one, and
    neither a hot key nor a crowded range costs more than other rows. ``by`` must not be null; the times are numbers.
    """
    ask = df.select(*by, F.col(after).alias("__after"), F.col(upto).alias("__upto")).distinct()
    asks = ask.select(*by, "__after", "__upto", F.explode(F.array("__after", "__upto")).alias("__at"))
    events = points.select(*by, F.col(at).alias("__at"), *[F.col(c).alias(f"__v_{n}") for n, c in values.items()]).unionByName(
        asks, allowMissingColumns=True
    )
    # Points come before the questions asked at their time.
    run = with_running_totals(
        events.withColumn("__asks", F.col("__upto").isNotNull()), by, ["__at", "__asks"], {n: f"__v_{n}" for n in values}
    ).where("__asks")

    def total(name: str) -> Column:
        return (
            F.max(F.when(F.col("__at") == F.col("__upto"), F.col(name))) - F.max(F.when(F.col("__at") == F.col("__after"), F.col(name)))
        ).alias(name)

    answers = run.groupBy(*by, "__after", "__upto").agg(*[total(n) for n in values])
    return (
        df.withColumns({"__after": F.col(after), "__upto": F.col(upto)})
        .join(answers, [*by, "__after", "__upto"], "left")
        .drop("__after", "__upto")
    )
