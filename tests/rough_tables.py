"""Copy the input tables and inject synthetic nulls, key skew, duplicates and malformed JSON."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from fleetfolio.sources.inputs import SCHEMAS

NULLABLE_COLUMNS = {
    "ev_messages": ["value"],
    "ev_backfill": ["raw_json"],
    "ev_readings": ["vehicle_id", "vin", "driver_id", "driver_name", "timestamp"],
    "driver_history": ["driver_id", "driver_name", "effective_to"],
    "served_vehicles": ["vin"],
    "form_details": ["body"],
    "form_requests": ["item_key", "payload"],
    "search_terms": ["term"],
}
HOT_KEYS = {
    "ev_readings": {"vehicle_id": "hot", "driver_id": "hot", "station_id": "hot"},
    "driver_history": {"driver_id": "hot", "driver_name": "NA", "surrogate_key": 7},
    "form_requests": {"item_key": "48260"},
}
TABLES_WITH_DUPLICATES = ["ev_backfill", "ev_readings", "driver_history"]


def write_dirty_copy(source_dir, target_dir):
    rng = random.Random(1)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        for row in rows:
            row.update(
                {
                    column: hot_key
                    for column, hot_key in HOT_KEYS.get(name, {}).items()
                    if rng.random() < 1 / 3
                }
            )
            row.update(
                {
                    column: None
                    for column in NULLABLE_COLUMNS.get(name, [])
                    if rng.random() < 0.08
                }
            )
            if "attrs" in row and rng.random() < 0.1:
                row["attrs"] = row["attrs"][:-1]
        if name in TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), f"{target_dir}/{name}.parquet"
        )
