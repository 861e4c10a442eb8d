"""Meet the members of equal groups from two tables, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 4096


def meet(
    residents: DataFrame, visitors: DataFrame, compare: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str, block: int = BLOCK
) -> DataFrame:
    """``compare(residents, visitors)`` for every group, named by the column ``cell`` of both tables.

    A group with more than about ``block`` members on a side is cut into blocks,
    and each block of one side meets each of the other exactly once; so no task
    holds a whole group and no pair is lost.  The number of distinct cells must
    be bounded, as their sizes are sent to every task."""
    visitors = visitors.toDF(*visitors.columns)  # both may come from one table
    sizes = (
        residents.groupBy("cell")
        .agg(F.ceil(F.count("*") / block).cast("int").alias("rows_in"))
        .join(visitors.groupBy("cell").agg(F.ceil(F.count("*") / block).cast("int").alias("rows_out")), "cell")
    )

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64(*[c for c in side.columns if c != "cell"]), F.col(own)).cast("int")
        return (
            side.join(F.broadcast(sizes), "cell")
            .withColumn(f"{own}_", place)
            .withColumn(f"{other}_", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .drop("rows_in", "rows_out")
            .withColumnsRenamed({"rows_in_": "row_block", "rows_out_": "visitor_block"})
        )

    keys = ["cell", "row_block", "visitor_block"]
    left, right = dealt(residents, "rows_in", "rows_out"), dealt(visitors, "rows_out", "rows_in")

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, schema)
