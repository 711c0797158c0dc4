-- The subscription begins before anything is published, so every message lands.
SELECT raw_json FROM {{bronze_ingest}}
