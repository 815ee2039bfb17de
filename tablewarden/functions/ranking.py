"""Exact running totals over a sorted key without a single-task window.

A global ``Window.orderBy`` moves every row to one task. Instead rows are
range-partitioned by the key, each partition keeps its own running total, and
a per-partition offset (one number per partition, collected to the Spark driver)
is added back through a broadcast join of at most ``parts`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from tablewarden.functions.frames import join_null_safe, literal_rows


def _range_parts(df: DataFrame, order: list[Column], parts: int | None) -> DataFrame:
    """Rows range-partitioned by ``order`` with their partition id, checkpointed
    so the partition each row landed in is fixed before offsets are computed."""
    spark = df.sparkSession
    if parts is None:
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(parts, *order)
            .withColumn("_part", F.spark_partition_id())
            .checkpoint(eager=True))


def running_totals(df: DataFrame, order: list[Column], weights: dict[str, Column],
                   inclusive: bool = True, parts: int | None = None) -> DataFrame:
    """Add one column per entry of ``weights``: the sum of its weight over the
    rows before each row in ``order`` (and the row itself when ``inclusive``).
    Rows that tie on ``order`` are taken in an arbitrary but fixed order, as
    ``row_number`` takes them."""
    spark = df.sparkSession
    ranged = _range_parts(df, order, parts)
    kinds = [ranged.select(w.alias("w")).schema["w"].dataType for w in weights.values()]
    per_part = ranged.groupBy("_part").agg(
        *[F.sum(w).alias(f"w{i}") for i, w in enumerate(weights.values())]).orderBy("_part").collect()
    offsets, running = [], [0] * len(weights)
    for row in per_part:
        offsets.append((int(row["_part"]), *running))
        running = [total + (row[f"w{i}"] or 0) for i, total in enumerate(running)]
    schema = StructType([StructField("_opart", LongType()),
                         *[StructField(f"_offset{i}", kind) for i, kind in enumerate(kinds)]])
    off = F.broadcast(literal_rows(spark, offsets, schema))
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    totals = {out: (F.col(f"_offset{i}") + F.coalesce(F.sum(w).over(within), F.lit(0))).cast(kinds[i])
              for i, (out, w) in enumerate(weights.items())}
    return (ranged.join(off, F.col("_part").cast("long") == F.col("_opart"))
            .withColumns(totals).drop("_part", *schema.names))


def running_total(df: DataFrame, order: list[Column], weight: Column, out: str,
                  inclusive: bool = True, parts: int | None = None) -> DataFrame:
    """``running_totals`` of one weight."""
    return running_totals(df, order, {out: weight}, inclusive, parts)


def lower_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group of ``keys``: ``n``, how many rows have a ``value``, and
    ``median``, the one at rank ``ceil(n / 2)``. Groups without any are left
    out; null keys form groups.

    Values are counted first and ranked by a running count over all groups, so
    the values of a large group are spread over many tasks.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    ranked = running_total(counts, [*map(F.col, keys), F.col(value)], F.col("_rows"), "_rank")
    ends = ranked.groupBy(*keys).agg(F.sum("_rows").alias("n"), F.max("_rank").alias("_end"))
    middle = F.col("_end") - F.col("n") + F.ceil(F.col("n") / 2)
    return (join_null_safe(ranked, ends, keys).filter(F.col("_rank") >= middle)
            .groupBy(*keys).agg(F.first("n").alias("n"), F.min(value).alias("median")))


def weight_before(df: DataFrame, order_col: str, weight_col: str,
                  parts: int | None = None, out: str = "weight_before") -> DataFrame:
    """Add ``out``: the sum of ``weight_col`` over rows whose ``order_col``
    is smaller. ``order_col`` must be unique (for example after a group-by)."""
    return running_total(df, [F.col(order_col)], F.col(weight_col).cast("long"), out,
                         inclusive=False, parts=parts)


def row_numbers(df: DataFrame, order: list[Column], out: str = "row_num",
                parts: int | None = None) -> DataFrame:
    """Add ``out``: 1, 2, ... in ``order``, the result of a global
    ``row_number`` window without moving every row to one task."""
    numbered = running_total(df, order, F.lit(1).cast("long"), out, parts=parts)
    return numbered.withColumn(out, F.col(out).cast("int"))
