"""Profiling jobs over the raw shipments table.

All of them read ``shipments`` as stored (repeated rows included unless a
job says otherwise) and return small tables that describe it: schema, null
counts, distributions, correlations, histograms, box plots, densities and
rule violations.  Each is the table a chart would be drawn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punctual.functions.rules import field_reason
from punctual.operators import profile
from punctual.operators.cleaning import drop_duplicates, duplicate_summary
from punctual.sources.tables import (
    CATEGORY_INPUTS,
    LABEL,
    NUMERIC_INPUTS,
    SHIPMENT_COLUMNS,
    load_domains,
    shipments,
)

DENSITY_COLUMNS = ["customer_care_calls", "customer_rating", "cost_of_the_product", "discount_offered", "weight_in_gms"]
CROSSTAB_COLUMNS = ["mode_of_shipment", "product_importance", "warehouse_block"]


def shipments_schema_profile(spark: SparkSession, base: str) -> DataFrame:
    """Each column's position, name, type and non-null count, with row and column counts."""
    return profile.schema_profile(shipments(spark, base))


def numeric_column_summary(spark: SparkSession, base: str) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    return profile.numeric_summary(shipments(spark, base), NUMERIC_INPUTS + [LABEL])


def categorical_column_summary(spark: SparkSession, base: str) -> DataFrame:
    """Non-null count, distinct values, most frequent value and its frequency per text column."""
    return profile.categorical_summary(shipments(spark, base), CATEGORY_INPUTS)


def missing_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Nulls per column and their share of all rows."""
    return profile.missing_counts(shipments(spark, base))


def distinct_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-null values per column, compared exactly."""
    return profile.distinct_counts(shipments(spark, base))


def duplicate_row_count(spark: SparkSession, base: str) -> DataFrame:
    """rows, distinct rows, duplicates and ids carrying conflicting rows."""
    return duplicate_summary(shipments(spark, base))


def shipments_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """One copy of each distinct row, every column compared (nulls equal)."""
    return drop_duplicates(shipments(spark, base))


def category_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Frequency and rank of each value of the category columns and the label."""
    return profile.value_counts(shipments(spark, base), CATEGORY_INPUTS + [LABEL])


def category_value_shares(spark: SparkSession, base: str) -> DataFrame:
    """Share of each value among its column's non-null rows."""
    return profile.value_shares(shipments(spark, base), CATEGORY_INPUTS + [LABEL])


def label_crosstabs(spark: SparkSession, base: str) -> DataFrame:
    """Late and on-time counts per value of mode, importance and block."""
    return profile.crosstab_label(shipments(spark, base), CROSSTAB_COLUMNS, LABEL)


def numeric_correlations(spark: SparkSession, base: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of the numeric columns and the label."""
    return profile.correlation_matrix(shipments(spark, base), NUMERIC_INPUTS + [LABEL])


def auto_bin_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Histograms of the integer inputs with numpy's automatic bin count."""
    df = shipments(spark, base)
    return profile.auto_bin_histogram(df, NUMERIC_INPUTS)


def box_plot_stats(spark: SparkSession, base: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of the integer inputs."""
    return profile.box_stats(shipments(spark, base), NUMERIC_INPUTS)


def outlier_values(spark: SparkSession, base: str) -> DataFrame:
    """Every integer input value outside its column's box-plot fences (nothing removed)."""
    return profile.outlier_rows(shipments(spark, base), NUMERIC_INPUTS)


def pair_density_grid(spark: SparkSession, base: str) -> DataFrame:
    """20 x 20 joint counts of each pair of five numeric columns per label class."""
    return profile.pair_density(shipments(spark, base), DENSITY_COLUMNS, LABEL, bins=20)


def class_density_curves(spark: SparkSession, base: str) -> DataFrame:
    """Class-share-weighted Gaussian densities of five numeric columns on 200 points."""
    return profile.class_density(shipments(spark, base), DENSITY_COLUMNS, LABEL, grid=200)


def first_rows_preview(spark: SparkSession, base: str) -> DataFrame:
    """The five rows with the smallest id (ties by the other columns, nulls first)."""
    df = shipments(spark, base)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in SHIPMENT_COLUMNS]).limit(5)


def shipments_rule_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking each input rule of the scoring form, per field and reason."""
    domains = load_domains(spark, base)
    df = shipments(spark, base)
    parts = [
        F.struct(F.lit(d.field).alias("field"), field_reason(d).alias("reason"))
        for d in sorted(domains, key=lambda d: d.position)
    ]
    label_reason = F.when(F.col(LABEL).isNull(), F.lit("missing")).when(~F.col(LABEL).isin(0, 1), F.lit("unknown"))
    parts.append(F.struct(F.lit(LABEL).alias("field"), label_reason.alias("reason")))
    broken = df.select(F.explode(F.filter(F.array(*parts), lambda s: s["reason"].isNotNull())).alias("_r"))
    return broken.groupBy("_r.field", "_r.reason").agg(F.count(F.lit(1)).cast("long").alias("n"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


_NUMERIC_SUMMARY_COLUMNS = NUMERIC_INPUTS + [LABEL]

NUMERIC_COLUMN_SUMMARY_SQL = _union(
    [
        f"SELECT '{c}' AS \"column\", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
        f"min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
        f"quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max FROM shipments"
        for c in _NUMERIC_SUMMARY_COLUMNS
    ]
)

MISSING_VALUE_COUNTS_SQL = _union(
    [f"SELECT '{c}' AS \"column\", count(*) - count({c}) AS missing, (count(*) - count({c})) / count(*) AS share FROM shipments" for c in SHIPMENT_COLUMNS]
)

DISTINCT_VALUE_COUNTS_SQL = _union([f"SELECT '{c}' AS \"column\", count(DISTINCT {c}) AS \"distinct\" FROM shipments" for c in SHIPMENT_COLUMNS])

SHIPMENTS_SCHEMA_PROFILE_SQL = _union(
    [
        f"SELECT {i + 1} AS position, '{c}' AS \"column\", "
        f"CASE typeof(any_value({c})) WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE 'string' END AS type, "
        f"count({c}) AS non_null, count(*) AS rows, {len(SHIPMENT_COLUMNS)} AS columns FROM shipments"
        for i, c in enumerate(SHIPMENT_COLUMNS)
    ]
)

_CATEGORY_VALUES_SQL = _union(
    [f"SELECT '{c}' AS \"column\", CAST({c} AS VARCHAR) AS value FROM shipments WHERE {c} IS NOT NULL" for c in CATEGORY_INPUTS + [LABEL]]
)

CATEGORY_VALUE_COUNTS_SQL = f"""
SELECT \"column\", value, n, CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY n DESC, value) AS INTEGER) AS rank
FROM (SELECT \"column\", value, count(*) AS n FROM ({_CATEGORY_VALUES_SQL}) GROUP BY \"column\", value)
"""

CATEGORY_VALUE_SHARES_SQL = f"""
SELECT \"column\", value, n, n / sum(n) OVER (PARTITION BY \"column\") AS share
FROM (SELECT \"column\", value, count(*) AS n FROM ({_CATEGORY_VALUES_SQL}) GROUP BY \"column\", value)
"""

CATEGORICAL_COLUMN_SUMMARY_SQL = f"""
WITH v AS (SELECT \"column\", value, count(*) AS n FROM ({_union([f"SELECT '{c}' AS \"column\", {c} AS value FROM shipments WHERE {c} IS NOT NULL" for c in CATEGORY_INPUTS])}) GROUP BY \"column\", value),
r AS (SELECT *, row_number() OVER (PARTITION BY \"column\" ORDER BY n DESC, value) AS rk FROM v)
SELECT \"column\", sum(n) AS count, count(*) AS \"distinct\", max(CASE WHEN rk = 1 THEN value END) AS top, max(n) AS freq
FROM r GROUP BY \"column\"
"""

DUPLICATE_ROW_COUNT_SQL = """
WITH d AS (SELECT DISTINCT * FROM shipments)
SELECT (SELECT count(*) FROM shipments) AS rows,
       (SELECT count(*) FROM d) AS distinct_rows,
       (SELECT count(*) FROM shipments) - (SELECT count(*) FROM d) AS duplicates,
       (SELECT count(*) FROM (SELECT id FROM d GROUP BY id HAVING count(*) >= 2)) AS conflicting_ids
"""

SHIPMENTS_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM shipments"

LABEL_CROSSTABS_SQL = _union(
    [
        f"SELECT '{c}' AS \"column\", {c} AS value, count(*) FILTER (WHERE {LABEL} = 0) AS late, "
        f"count(*) FILTER (WHERE {LABEL} = 1) AS on_time, count(*) FILTER (WHERE {LABEL} IN (0, 1)) AS total, "
        f"count(*) FILTER (WHERE {LABEL} = 1) / count(*) FILTER (WHERE {LABEL} IN (0, 1)) AS on_time_share "
        f"FROM shipments WHERE {LABEL} IS NOT NULL AND {c} IS NOT NULL GROUP BY {c}"
        for c in CROSSTAB_COLUMNS
    ]
)

_CORR_COLUMNS = NUMERIC_INPUTS + [LABEL]
NUMERIC_CORRELATIONS_SQL = _union(
    [
        f"SELECT '{a}' AS a, '{b}' AS b, regr_count({b}, {a}) AS n, "
        f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
        f"THEN greatest(-1.0, least(1.0, regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})))) END AS r FROM shipments"
        for a in _CORR_COLUMNS
        for b in _CORR_COLUMNS
    ]
)

_BOX_VALUES_SQL = _union([f"SELECT id, '{c}' AS \"column\", {c} AS value FROM shipments WHERE {c} IS NOT NULL" for c in NUMERIC_INPUTS])
_FENCES_SQL = f"""
SELECT \"column\", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS low,
       quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS high
FROM ({_BOX_VALUES_SQL}) GROUP BY \"column\"
"""

BOX_PLOT_STATS_SQL = f"""
WITH v AS ({_BOX_VALUES_SQL}), f AS ({_FENCES_SQL})
SELECT f.column, q1, median, q3,
       min(CASE WHEN value >= low THEN value END)::DOUBLE AS lower_whisker,
       max(CASE WHEN value <= high THEN value END)::DOUBLE AS upper_whisker,
       count(*) FILTER (WHERE value < low OR value > high) AS outliers
FROM v JOIN f USING (\"column\") GROUP BY f.column, q1, median, q3
"""

OUTLIER_VALUES_SQL = f"""
WITH v AS ({_BOX_VALUES_SQL}), f AS ({_FENCES_SQL})
SELECT id, \"column\", value, CASE WHEN value < low THEN 'low' ELSE 'high' END AS side
FROM v JOIN f USING (\"column\") WHERE value < low OR value > high
"""

_PAIR_BINS = ", ".join(
    f"CASE WHEN max({c}) OVER () > min({c}) OVER () THEN least(19, floor(({c} - min({c}) OVER ()) * 20.0 / (max({c}) OVER () - min({c}) OVER ()))) ELSE 0 END AS b_{c}"
    for c in DENSITY_COLUMNS
)
PAIR_DENSITY_GRID_SQL = f"""
WITH s AS (SELECT *, {_PAIR_BINS} FROM shipments WHERE {LABEL} IS NOT NULL)
""" + _union(
    [
        f"SELECT '{a}' AS a, '{b}' AS b, {LABEL} AS label, CAST(b_{a} AS INTEGER) AS bin_a, CAST(b_{b} AS INTEGER) AS bin_b, count(*) AS n "
        f"FROM s WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL"
        for i, a in enumerate(DENSITY_COLUMNS)
        for b in DENSITY_COLUMNS[i + 1:]
    ]
)

FIRST_ROWS_PREVIEW_SQL = "SELECT * FROM shipments ORDER BY " + ", ".join(f"{c} NULLS FIRST" for c in SHIPMENT_COLUMNS) + " LIMIT 5"

SHIPMENTS_RULE_VIOLATIONS_SQL = """
WITH d AS (SELECT * FROM field_domains),
cat AS (
  SELECT d.field,
         CASE WHEN v.value IS NULL THEN 'missing' WHEN NOT list_contains(d.allowed, v.value) THEN 'unknown' END AS reason
  FROM (""" + _union([f"SELECT '{c}' AS field, {c} AS value FROM shipments" for c in CATEGORY_INPUTS]) + """) v JOIN d USING (field)
),
num AS (
  SELECT d.field,
         CASE WHEN v.value IS NULL THEN 'missing' WHEN v.value < d.min_value THEN 'below' WHEN v.value > d.max_value THEN 'above' END AS reason
  FROM (""" + _union([f"SELECT '{c}' AS field, {c} AS value FROM shipments" for c in NUMERIC_INPUTS]) + """) v JOIN d USING (field)
),
lab AS (
  SELECT 'reached_on_time' AS field,
         CASE WHEN reached_on_time IS NULL THEN 'missing' WHEN reached_on_time NOT IN (0, 1) THEN 'unknown' END AS reason
  FROM shipments
)
SELECT field, reason, count(*) AS n FROM (SELECT * FROM cat UNION ALL SELECT * FROM num UNION ALL SELECT * FROM lab)
WHERE reason IS NOT NULL GROUP BY field, reason
"""
