"""Ready-made jobs.  Each job is a function of (spark, table_dir) returning a DataFrame."""
