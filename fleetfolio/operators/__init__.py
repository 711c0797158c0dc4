"""General-purpose, skew-tolerant DataFrame operators. None requires all rows of a key to fit in a single task."""
