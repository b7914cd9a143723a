"""DataFrame -> DataFrame operators: extraction, merges, quality checks, ranking and the split."""
