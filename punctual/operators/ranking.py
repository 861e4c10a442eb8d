"""Running totals and ranks over an ordering, without one task per group.

A window partitioned only by a class label or a model puts a whole group in
one task.  Instead, rows get a bucket that is monotone in the ordering.  The
per-bucket totals form a small table whose own running totals give each
bucket's offset; a window partitioned by (group, bucket) then finishes the
job inside each bucket.  The answer is the same as a single window, and the
work spreads over as many tasks as there are buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash-ordered ranks: 65,536 buckets keep each (group, bucket) window small even when
# one class holds most of a very large table; the bucket table itself stays tiny.
DEFAULT_BUCKETS = 1 << 16


def uniform_bucket(u: Column | str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of a value spread evenly over [0, 1), such as a keyed hash draw."""
    c = F.col(u) if isinstance(u, str) else u
    return F.least(F.floor(c * F.lit(buckets)), F.lit(buckets - 1)).cast("long")


def log_bucket(x: Column | str, resolution: int = 4096) -> Column:
    """Bucket monotone in any finite number: sign(x) * log1p(|x|), finely cut.

    Only populated buckets exist, so the bucket table never outgrows the
    distinct values; a fine cut keeps values packed in a narrow range apart."""
    c = (F.col(x) if isinstance(x, str) else x).cast("double")
    return F.floor(F.signum(c) * F.log1p(F.abs(c)) * F.lit(resolution)).cast("long")


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    sum_cols: list[str],
    bucket: Column,
    prefix: str = "before_",
    descending: bool = False,
) -> DataFrame:
    """Add ``<prefix><c>``: the sum of ``c`` over rows of the same group that come
    strictly earlier in ``order_cols`` order (ascending, or descending).

    ``bucket`` must be monotone non-decreasing in the ordering (ascending), and
    rows should be unique in ``group_cols + order_cols``.
    """
    b = df.withColumn("_bucket", bucket)
    per_bucket = b.groupBy(*group_cols, "_bucket").agg(*[F.sum(c).alias(c) for c in sum_cols])
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    w_bucket = Window.partitionBy(*group_cols).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(c).over(w_bucket), F.lit(0)).alias(f"_off_{c}") for c in sum_cols],
    )
    inner_order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    w_inner = Window.partitionBy(*group_cols, "_bucket").orderBy(*inner_order).rowsBetween(Window.unboundedPreceding, -1)
    inner = b.select("*", *[F.coalesce(F.sum(c).over(w_inner), F.lit(0)).alias(f"_in_{c}") for c in sum_cols])
    joined = inner.join(offsets, on=[*group_cols, "_bucket"], how="inner")
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"{prefix}{c}") for c in sum_cols],
    )


def rank_within(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    bucket: Column,
    name: str = "rank",
) -> DataFrame:
    """1-based row number within each group in ``order_cols`` order (rows unique in it)."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(ones, group_cols, order_cols, ["_one"], bucket, prefix="_before")
    return ranked.withColumn(name, (F.col("_before_one") + F.lit(1)).cast("long")).drop("_one", "_before_one")
