"""Stratified splits and folds that do not depend on partitioning.

Each key gets a keyed hash draw; within each label class, keys are ranked by
(draw, key) with the bucketed ranking, and the rank decides the split or
fold.  Shares per class are exact: test takes round(0.2 n) keys (halves up),
validation round(0.2 m) of the remaining m.  The same seed and keys always
give the same assignment, whatever the row order or the number of
partitions; another seed gives another assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.hashing import keyed_uniform
from punctual.operators.ranking import DEFAULT_BUCKETS, log_bucket, rank_within, uniform_bucket


def _round_share(n: Column, share: float) -> Column:
    """round(share * n), halves up, in exact integer arithmetic for shares with 2 decimals."""
    num = int(round(share * 100))
    return F.floor((n * F.lit(2 * num) + F.lit(100)) / F.lit(200)).cast("long")


def class_counts(df: DataFrame, label: str) -> DataFrame:
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))


def stratified_split(
    df: DataFrame,
    label: str = "label",
    key: str = "id",
    test: float = 0.2,
    validation: float = 0.2,
    seed: int = 42,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``split`` ('train', 'validation', 'test'); keys must be unique."""
    drawn = df.withColumn("_u", keyed_uniform(seed, "split", key))
    ranked = rank_within(drawn, [label], ["_u", key], uniform_bucket("_u", buckets), name="_rank")
    with_n = ranked.join(F.broadcast(class_counts(df, label)), on=label)
    n_test = _round_share(F.col("_class_n"), test)
    n_val = _round_share(F.col("_class_n") - n_test, validation)
    split = (
        F.when(F.col("_rank") <= n_test, F.lit("test"))
        .when(F.col("_rank") <= n_test + n_val, F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return with_n.withColumn("split", split).drop("_u", "_rank", "_class_n")


def stratified_folds(
    df: DataFrame,
    k: int,
    shuffle: bool = True,
    label: str = "label",
    key: str = "id",
    seed: int = 42,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Add ``fold`` (0..k-1); within each class fold sizes differ by at most one.

    Shuffled: folds follow the keyed hash rank, dealt round-robin.
    Ordered: keys ascending are cut into k contiguous blocks, earlier blocks
    taking the extra rows.
    """
    if shuffle:
        drawn = df.withColumn("_u", keyed_uniform(seed, "fold", key))
        ranked = rank_within(drawn, [label], ["_u", key], uniform_bucket("_u", buckets), name="_rank")
        return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_u", "_rank")
    ranked = rank_within(df, [label], [key], log_bucket(key), name="_rank")
    with_n = ranked.join(F.broadcast(class_counts(df, label)), on=label)
    n = F.col("_class_n")
    q = F.floor(n / F.lit(k))
    r = n - q * F.lit(k)
    i = F.col("_rank") - F.lit(1)
    big = r * (q + F.lit(1))
    fold = F.when(i < big, F.floor(i / (q + F.lit(1)))).otherwise(r + F.floor((i - big) / q))
    return with_n.withColumn("fold", fold.cast("int")).drop("_rank", "_class_n")
