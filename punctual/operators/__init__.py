"""DataFrame operators: ranking, profiling, cleaning, splits, metrics, neighbours and models."""
