"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.context import materialize, run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, safe from lost executors."""
    return materialize(df, run_folder(df.sparkSession, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_key(text: Column) -> Column:
    """Tells rows with the same id but different texts apart; null and empty texts differ."""
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def total_before(values: Column, block: int = 256) -> Callable[[Column], Column]:
    """Sum of the array's first i values, as a function of i.

    Sums of whole blocks come first, so that an array of n values costs about
    n * (block + n / block) steps, not n * n."""
    add = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)
    return lambda blocks: lambda i: add(F.slice(blocks, F.lit(1), (i / block).cast("int"))) + add(
        F.slice(values, (i / block).cast("int") * block + 1, (i % block).cast("int"))
    )


def block_sums(values: Column, block: int = 256) -> Column:
    add = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.transform(
        F.sequence(F.lit(0), (F.size(values) / block).cast("int")),
        lambda b: add(F.slice(values, b * block + 1, F.lit(block))),
    )


def with_text(found: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``found`` (row, text) as ``columns``, with the new text and its length."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in columns])
