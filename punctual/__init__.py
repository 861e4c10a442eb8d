"""punctual: on-time delivery analytics and classification on Apache Spark.

The package profiles and cleans shipment tables, encodes and derives model
features, makes reproducible stratified splits, trains and evaluates a suite
of classifiers with Spark ML, explains them, and scores new requests in batch
or as a stream with the same fitted feature state used in training.

Subpackages:
    sources    -- reading tables, writing exports, saving and loading bundles
    functions  -- column expressions: derived features, codes, rules, decisions
    operators  -- DataFrame operators: profiling, ranking, splits, metrics, models
    plans      -- ready-made jobs, each a function of (spark, table_dir)
    streaming  -- Structured Streaming intake and scoring
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
