"""Small DataFrame helpers used across operators."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null, keeping one copy of each key.

    Spark plans ``<=>`` keys as a hash or sort-merge equi-join, so this costs
    the same as a plain join.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys])
    joined = left.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined
    if how in ("right", "right_outer"):
        for k in keys:
            joined = joined.withColumn(k, F.col(f"__r_{k}"))
    elif how in ("full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(f"__r_{k}")))
    return joined.drop(*[f"__r_{k}" for k in keys])


def literal_rows(spark, rows: list[tuple], schema) -> DataFrame:
    """A small DataFrame of literal rows built inside the JVM (a local
    relation), so reading it needs no Python worker."""
    from pyspark.sql.types import StructType
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not rows:
        return spark.createDataFrame([], schema)
    if len(rows) > 100:  # as one expression they would take long to plan
        # whole numbers fit fractional columns here too, as they do in the casts below
        kinds = [{"float": float, "double": float, "decimal": Decimal}.get(f.dataType.typeName()) for f in schema.fields]
        rows = [tuple(kind(v) if kind and isinstance(v, int) else v for v, kind in zip(row, kinds)) for row in rows]
        return spark.createDataFrame(rows, schema)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name)
                          for v, f in zip(row, schema.fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs))).select(
        *[F.col(f.name) for f in schema.fields])


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` saved to the checkpoint folder, hinted for broadcast only when it
    holds at most ``max_rows`` rows; a larger frame is joined by a shuffle."""
    saved = df.checkpoint(eager=True)
    return F.broadcast(saved) if saved.count() <= max_rows else saved
