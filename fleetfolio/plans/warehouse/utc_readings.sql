-- Silver with its times as zoneless UTC, so that no statement depends on the session's zone.
SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM ev_readings
