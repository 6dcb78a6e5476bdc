"""Global dense ranks, leaderboards and rank backfill, without a single-task sort.

A global ``dense_rank()`` over an unpartitioned window moves every row into
one task.  :func:`dense_rank_desc` instead ranks the *distinct* values:

1. distinct values (a partial aggregate, so a value shared by many names
   becomes one row before the shuffle);
2. each value goes to a range bucket whose bounds come from approximate
   quantiles of the values (bucket 0 holds the largest values);
3. values are ranked inside their bucket (one window task per bucket);
4. each bucket's offset is the number of distinct values in better buckets,
   computed over the bucket-size table, which has one row per bucket;
5. the ranked values are joined back to the rows on the value.

Ties share a rank, ranks have no gaps, and the result does not depend on how
the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import shuffle_partitions

# Accuracy of the quantile sketch used to place bucket bounds.  Bounds only
# balance the buckets; ranks are exact whatever the bounds.
_BOUND_ACCURACY = 2_000


def rank_buckets(spark, requested: int | None = None) -> int:
    """Number of range buckets: the shuffle parallelism, within [1, 4096]."""
    return max(1, min(requested or shuffle_partitions(spark), 4096))


def value_bounds(df: DataFrame, columns: list[str], buckets: int) -> dict[str, list[float]]:
    """Bucket bounds for several value columns, from one pass.

    Bounds are approximate quantiles of each column's *distinct* values, so
    every bucket gets a similar number of values to rank even when most rows
    share a few values.  The columns are stacked as ``(column, value)``, made
    distinct, and summarised per column.
    """
    if buckets <= 1 or not columns:
        return {c: [] for c in columns}
    probs = [i / buckets for i in range(1, buckets)]
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("entry")
    ).select("entry.column", "entry.value")
    distinct_values = stacked.where(F.col("value").isNotNull()).distinct()
    rows = distinct_values.groupBy("column").agg(
        F.percentile_approx("value", probs, _BOUND_ACCURACY).alias("bounds")
    ).collect()
    found = {r["column"]: sorted({float(v) for v in r["bounds"] if v is not None}) for r in rows}
    return {c: found.get(c, []) for c in columns}


def dense_rank_desc(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    bounds: list[float] | None = None,
) -> DataFrame:
    """Add ``rank_col``: dense rank of ``value_col``, 1 for the largest value.

    Rows whose value is null are dropped.  ``bounds`` (ascending bucket
    bounds) may be passed in when several ranks share one quantile pass.
    """
    ranked_rows = df.where(F.col(value_col).isNotNull())
    if bounds is None:
        bounds = value_bounds(ranked_rows, [value_col], rank_buckets(df.sparkSession))[value_col]
    values = ranked_rows.select(F.col(value_col).alias("_v")).distinct()
    if bounds:
        edges = F.array(*[F.lit(b) for b in bounds])
        below = F.size(F.filter(edges, lambda b: b < F.col("_v").cast("double")))
        bucket = F.lit(len(bounds)) - below
    else:
        bucket = F.lit(0)
    bucketed = values.withColumn("_bucket", bucket)
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(F.desc("_v")))
    )
    # One row per bucket: the running total runs over at most len(bounds)+1 rows.
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked_values = local.join(F.broadcast(offsets), "_bucket").select(
        F.col("_v"), (F.col("_offset") + F.col("_local")).cast("bigint").alias(rank_col)
    )
    return ranked_rows.join(ranked_values, ranked_rows[value_col] == ranked_values["_v"]).drop("_v")



def dense_rank_within(df: DataFrame, group_cols: list[str], value_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: dense rank of ``value_col`` within each group, 1 for the largest.

    Only the distinct ``(group, value)`` pairs are ranked (one window task
    per group), then joined back to the rows.  A group's distinct values are
    far fewer than its rows: ``k`` distinct non-negative integer totals sum
    to at least ``k(k-1)/2``, so a group whose totals add up to ``S`` has at
    most about ``sqrt(2S)`` of them, however many names share a total.
    Rows whose value or group key is null are dropped.
    """
    ranked_rows = df.where(F.col(value_col).isNotNull())
    values = ranked_rows.select(*group_cols, F.col(value_col).alias("_v")).distinct()
    order = Window.partitionBy(*group_cols).orderBy(F.desc("_v"))
    ranked_values = values.select(
        *group_cols, F.col("_v").alias(value_col), F.dense_rank().over(order).cast("bigint").alias(rank_col)
    )
    return ranked_rows.join(ranked_values, [*group_cols, value_col]).select(*df.columns, rank_col)

def leaderboard(ranks: DataFrame, rank_col: str, n: int) -> DataFrame:
    """First ``n`` rows by rank, then name (code-point order): ``(name, rank)``.

    The cut is at ``n`` rows, not at rank ``n``; ties at the cut go to the
    alphabetically first names.  Planned as a top-k (no full sort).
    """
    return (
        ranks.select("name", F.col(rank_col).cast("bigint").alias("rank"))
        .orderBy(F.col("rank").asc(), F.col("name").asc())
        .limit(n)
    )


def leaderboards(ranks_long: DataFrame, n: int) -> DataFrame:
    """First ``n`` rows of every board of ``(board, name, rank)``.

    ``row_number() <= n`` per board is planned with a partial group limit
    before the shuffle, so each board sends at most ``n`` rows per mapper.
    """
    order = Window.partitionBy("board").orderBy(F.col("rank").asc(), F.col("name").asc())
    return (
        ranks_long.withColumn("_row", F.row_number().over(order))
        .where(F.col("_row") <= n)
        .select("board", "name", "rank")
    )


def rank_maxima(ranks_long: DataFrame) -> dict[str, int]:
    """Worst rank of each board (one small aggregate job)."""
    return {r["board"]: r["worst"] for r in ranks_long.groupBy("board").agg(F.max("rank").alias("worst")).collect()}


def backfill(rank, worst: int | None):
    """Rank of a name, or the board's worst rank + 1 (0 if nobody is ranked)."""
    fill = F.lit(0 if worst is None else worst + 1).cast("bigint")
    return F.coalesce(rank, fill)
