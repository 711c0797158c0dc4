"""Ready-made runs of the library's jobs.

Each plan takes a session and a folder of input tables, runs one job with the fleet's usual settings and
returns its result. What it writes goes to a new scratch folder, so plans can't disturb each other or real
tables. Beside the plans lie DuckDB statements of the same results, which the tests compare them with.
"""
