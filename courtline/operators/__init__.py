"""Generic DataFrame operators: flattening, statistics, quality checks."""
