"""Feature expressions: category codes, indicators and the five derived ratios.

Codes and indicators are built from the form's allowed values, frozen at fit
time, so one request encoded alone gets exactly the columns and values it
would get inside any batch.  A value that is not exactly allowed, or null,
gets a null code or null indicators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Features the models see, in training order (the key is never a feature).
FEATURE_ORDER = [
    "customer_care_calls",
    "customer_rating",
    "cost_of_the_product",
    "prior_purchases",
    "product_importance",
    "gender",
    "discount_offered",
    "weight_in_gms",
    "warehouse_block_B",
    "warehouse_block_C",
    "warehouse_block_D",
    "warehouse_block_F",
    "mode_of_shipment_Road",
    "mode_of_shipment_Ship",
    "cost_to_weight_ratio",
    "cost_times_weight",
    "discount_ratio",
    "care_calls_to_purchases",
    "cost_weight_discount_interaction",
]

DERIVED_FEATURES = [
    "cost_to_weight_ratio",
    "cost_times_weight",
    "discount_ratio",
    "care_calls_to_purchases",
    "cost_weight_discount_interaction",
]

# Derived features whose undefined values (a zero denominator) take the median.
MEDIAN_FILLED = ["cost_to_weight_ratio", "care_calls_to_purchases"]

LABEL_CODED = ["product_importance", "gender"]
ONE_HOT = ["warehouse_block", "mode_of_shipment"]


def category_code(col: str | Column, levels: list[str]) -> Column:
    """Position of the value among ``levels`` (already sorted); null when not exactly allowed."""
    c = F.col(col) if isinstance(col, str) else col
    position = F.array_position(F.array(*[F.lit(v) for v in levels]), c)
    return F.when(position > 0, (position - 1).cast("int"))


def indicator_columns(col: str, levels: list[str], drop_first: bool = True) -> list[Column]:
    """``<col>_<level>`` 0/1 indicators for each level but the first; null when not allowed."""
    c = F.col(col)
    allowed = c.isin(*levels)
    kept = levels[1:] if drop_first else levels
    return [F.when(allowed, (c == F.lit(v)).cast("int")).alias(f"{col}_{v}") for v in kept]


def raw_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null (undefined) for a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def cost_to_weight_ratio(offset: int = 0) -> Column:
    return raw_ratio(F.col("cost_of_the_product"), F.col("weight_in_gms") + F.lit(offset))


def cost_times_weight() -> Column:
    return F.col("cost_of_the_product").cast("double") * F.col("weight_in_gms").cast("double")


def discount_ratio(offset: int = 0) -> Column:
    """discount / cost; a zero cost gives 0."""
    return F.coalesce(raw_ratio(F.col("discount_offered"), F.col("cost_of_the_product") + F.lit(offset)), F.lit(0.0))


def care_calls_to_purchases() -> Column:
    return raw_ratio(F.col("customer_care_calls"), F.col("prior_purchases") + F.lit(1))


def derived_feature_columns(medians: dict[str, float], offset: int = 0) -> list[Column]:
    """The five derived features; undefined ratios take the given medians.

    The interaction uses the filled cost-to-weight ratio, so it is always defined.
    """
    ratio = F.coalesce(cost_to_weight_ratio(offset), F.lit(float(medians["cost_to_weight_ratio"])))
    calls = F.coalesce(care_calls_to_purchases(), F.lit(float(medians["care_calls_to_purchases"])))
    interaction = ratio * (F.col("discount_offered").cast("double") + F.lit(1.0))
    return [
        ratio.alias("cost_to_weight_ratio"),
        cost_times_weight().alias("cost_times_weight"),
        discount_ratio(offset).alias("discount_ratio"),
        calls.alias("care_calls_to_purchases"),
        interaction.alias("cost_weight_discount_interaction"),
    ]


def feature_array(columns: list[str] = FEATURE_ORDER) -> Column:
    """The features as one array<double>, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])
