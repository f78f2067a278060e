"""Generic DataFrame operators: lookups, merges, keys, quality checks, profiling."""
