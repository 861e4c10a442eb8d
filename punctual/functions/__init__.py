"""Column expressions: keyed hashes, derived features, category codes, form rules, decisions."""
