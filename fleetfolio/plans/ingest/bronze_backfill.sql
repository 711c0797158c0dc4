SELECT raw_json FROM {{bronze_ingest}}
UNION ALL
SELECT raw_json FROM ev_backfill
