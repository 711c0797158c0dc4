"""Column expressions: UTC time, strict JSON, tagged documents and comparisons."""
