"""Building blocks shared by the operators: null-safe key joins, and numbering and top-k inside groups that stay balanced when one
group holds a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipflow.runs import kept

def _rename(df: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    return df.withColumnsRenamed({k: prefix + k for k in keys})


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str,
                 null_safe: Sequence[str] = ()) -> DataFrame:
    """Equi-join on ``keys`` keeping one copy of each key column.

    Keys listed in ``null_safe`` treat null as equal to null (``<=>``);
    Spark still plans this as a hash or sort-merge equi-join.
    """
    r = _rename(right, keys, "_r_")
    cond = None
    for k in keys:
        if k in null_safe:
            c = left[k].eqNullSafe(r["_r_" + k])
        else:
            c = left[k] == r["_r_" + k]
        cond = c if cond is None else cond & c
    out = left.join(r, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    return out.drop(*["_r_" + k for k in keys])


def sequence_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                    name: str, kind: str = "int") -> DataFrame:
    """Number the rows of each group 1, 2, 3 ... by ``order_cols`` (ascending, nulls last).

    A window per group would put a whole group, however large, in one task.
    Instead the rows are range-partitioned and sorted by (group, order), so a
    large group spans many tasks, and each row's place in that order is
    written down with it.  A group's part in one task is consecutive, so a
    row's number is its distance from the part's first row plus the rows in the
    group's earlier parts.  There is one such count per group and task; the counts
    are kept as well, as Spark then knows how few they are and joins them without
    another shuffle of the rows.

    The placed rows are kept in the run folder: the numbers then come from one
    fixed order, even where a lost executor makes Spark repeat a step.  Select
    the columns that are needed before numbering, and take ``kind`` bigint where
    a group may have more than two billion rows.
    """
    keys = [F.col(c).asc_nulls_last() for c in [*group_cols, *order_cols]]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = kept(ordered.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    # The upper bits of a place are the task's number, the lower 33 the row's.
    placed = placed.withColumn("_part", F.shiftright("_place", 33))
    parts = placed.groupBy(*group_cols, "_part").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_rows")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    parts = kept(parts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows"), "parts")
    out = join_on_keys(placed, parts, [*group_cols, "_part"], "inner", null_safe=group_cols)
    number = F.col("_place") - F.col("_first") + F.col("_before") + 1
    return out.withColumn(name, number.cast(kind)).drop("_place", "_part", "_first", "_before")


def top_k_within(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int,
                 name: str, salt_col: str, salts: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1 to ``k``.

    Rows are first ranked inside (group, salt) buckets, where the salt is a
    hash of ``salt_col`` so a large group is cut across ``salts`` tasks; only
    the best ``k`` of each bucket take part in the final ranking per group.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts)))
    w_bucket = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    short = salted.withColumn("_r", F.row_number().over(w_bucket)).filter(F.col("_r") <= k)
    w_group = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = short.withColumn(name, F.row_number().over(w_group)).filter(F.col(name) <= k)
    return ranked.drop("_salt", "_r")
