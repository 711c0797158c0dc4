"""Command-line interface for running jobs with `python -m fleetfolio` or spark-submit."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fleetfolio.forms import requests, search, sync, transfer
from fleetfolio.forms.pipeline import refresh_and_search
from fleetfolio.forms.stores import STORES
from fleetfolio.plans.registry import PLANS
from fleetfolio.session import build_session
from fleetfolio.sources import topics
from fleetfolio.sources.inputs import SCHEMAS
from fleetfolio.sources.tables import list_superseded_folders
from fleetfolio.streaming import ingest, live_tables
from fleetfolio.streaming.store_updates import start_store_updates
from fleetfolio.telemetry import events, gold, layers, pipeline, serving

_LIVE_TABLES = {
    "station-load": (live_tables.station_load_table, live_tables.start_station_load),
    "vehicle-state": (live_tables.vehicle_state_table, live_tables.start_vehicle_state),
    "charging-visits": (live_tables.visit_table, live_tables.start_charging_visits),
}


def _read_table(spark: SparkSession, location: str, schema_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[schema_name]).parquet(location)


def _parse_topic(text: str) -> topics.Topic:
    """Parse a folder path or a local JSON broker/source config file, which keeps secrets off the command line."""
    if not text.endswith(".json"):
        return topics.folder_topic(text)
    config = json.loads(Path(text).read_text("utf-8"))
    return (
        topics.kafka_topic(**config) if "servers" in config else topics.Topic(**config)
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _run_bronze(spark: SparkSession, args: Namespace) -> None:
    """Land a topic's messages in the bronze table."""
    query = ingest.start_bronze(
        spark, args.topic, args.bronze, args.checkpoint, args.from_latest, args.interval
    )
    query.awaitTermination()


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Append recovered events to the bronze table, once per backfill name."""
    if not layers.backfill_bronze(
        _read_table(spark, args.recovered, "ev_backfill"), args.bronze, args.name
    ):
        print(f"backfill {args.name} was already in the table")


def _run_silver(spark: SparkSession, args: Namespace) -> None:
    """Clean bronze records and stream them into the silver table."""
    watermark_delay = (
        None
        if args.deduplicate_minutes is None
        else timedelta(minutes=args.deduplicate_minutes)
    )
    locations = args.bronze, args.silver, args.checkpoint
    query = ingest.start_silver(
        spark,
        *locations,
        watermark_delay,
        dict(args.field),
        args.interval,
        args.bronze_format,
    )
    query.awaitTermination()


def _run_adopt(spark: SparkSession, args: Namespace) -> None:
    """Migrate legacy silver and bronze tables of any file format into one new silver table."""
    legacy_silver = layers.silver_table(spark, args.silver, args.silver_format)
    legacy_bronze = layers.bronze_table(spark, args.bronze, args.bronze_format)
    ingest.migrate_legacy_tables(
        legacy_silver, legacy_bronze, args.output, args.checkpoint
    )


def _run_rebuild_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the silver table, deduplicating events by earliest arrival."""
    recovered_df = _read_table(spark, args.recovered, "ev_backfill")
    layers.rebuild_silver(
        topics.read_messages(spark, args.topic), recovered_df, args.silver
    )


def _run_gold(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from the silver table."""
    readings_df = layers.silver_table(spark, args.silver, args.silver_format).read()
    gold.build_star(readings_df, args.gold, args.load_time).row_counts().show()


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Load the star schema and export it to the locations of its external SQL tables."""
    readings_df = layers.silver_table(spark, args.silver, args.silver_format).read()
    pipeline.refresh_serving(
        readings_df, args.gold, args.output, args.database, args.load_time
    )


def _run_serve(spark: SparkSession, args: Namespace) -> None:
    """Export the star schema as plain Parquet and register it as SQL tables."""
    serving.serve_star(
        gold.read_star_schema(spark, args.gold), args.output, args.database
    )


def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Run bronze, silver, gold and serving in order."""
    backfills = {
        name: _read_table(spark, location, "ev_backfill")
        for name, location in args.backfill
    }
    pipeline.run_pipeline(
        spark, args.topic, args.lake, args.database, args.load_time, backfills
    ).show()


def _run_live(spark: SparkSession, args: Namespace) -> None:
    """Keep a live table up to date from the silver table."""
    open_table, start_query = _LIVE_TABLES[args.table]
    readings_df = layers.silver_table(spark, args.silver).read_stream()
    start_query(
        readings_df, open_table(spark, args.output), args.checkpoint, args.interval
    ).awaitTermination()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Replay the silver table into a topic."""
    topics.publish(
        events.to_messages(layers.silver_table(spark, args.silver).read()), args.topic
    )


def _run_load_store(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a document store with a Parquet export."""
    STORES[args.keyed_by].table(spark, args.store).replace(
        _read_table(spark, args.export, f"forms_by_{args.keyed_by}")
    )


def _run_import_store(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a document store with type-tagged items read from JSON Lines."""
    store = replace(
        STORES[args.keyed_by], key=args.key_attribute or STORES[args.keyed_by].key
    )
    outcomes_df = transfer.import_items(
        transfer.read_lines(spark, args.lines), store, args.store, args.errors
    )
    outcomes_df.groupBy("status").count().show()


def _run_export_store(spark: SparkSession, args: Namespace) -> None:
    """Export a document store as plain JSON Lines."""
    store = STORES[args.keyed_by]
    transfer.export_documents(store.read(spark, args.store), store, args.output)


def _run_sync(spark: SparkSession, args: Namespace) -> None:
    """Sync the listed forms into the store keyed by code."""
    listings_df = _read_table(spark, args.listings, "form_listings")
    details_df = _read_table(spark, args.details, "form_details")
    sync.sync_forms(listings_df, details_df, args.store, args.errors, args.batch)


def _run_get(spark: SparkSession, args: Namespace) -> None:
    """Process the get requests in a request log."""
    store = STORES[args.keyed_by]
    requests_df = _read_table(spark, args.requests, "form_requests")
    requests.process_get_requests(
        requests_df, store.read(spark, args.store), store
    ).write.parquet(args.output)


def _run_apply(spark: SparkSession, args: Namespace) -> None:
    """Apply the puts, updates and deletes in a request log."""
    requests_df = _read_table(spark, args.requests, "form_requests")
    requests.apply_requests(
        requests_df, STORES[args.keyed_by], args.store, args.errors, args.batch
    )


def _run_follow_requests(spark: SparkSession, args: Namespace) -> None:
    """Stream requests from a folder and apply them to a document store."""
    requests_df = spark.readStream.schema(SCHEMAS["form_requests"]).parquet(
        args.requests
    )
    query = start_store_updates(
        requests_df,
        STORES[args.keyed_by],
        args.store,
        args.errors,
        args.checkpoint,
        args.interval,
    )
    query.awaitTermination()


def _run_search_store(spark: SparkSession, args: Namespace) -> None:
    """Search the fields of stored forms for a term and save the matches."""
    store = STORES[args.keyed_by]
    print(
        search.search_store(
            store.read(spark, args.store), args.term, args.output, store
        )
    )


def _run_refresh_forms(spark: SparkSession, args: Namespace) -> None:
    """Sync the store keyed by code, apply the requests and search it."""
    listings_df = _read_table(spark, args.listings, "form_listings")
    details_df = _read_table(spark, args.details, "form_details")
    requests_df = _read_table(spark, args.requests, "form_requests")
    print(
        refresh_and_search(
            listings_df,
            details_df,
            requests_df,
            args.store,
            args.output,
            args.term,
            args.template,
        )
    )


def _run_search_pages(spark: SparkSession, args: Namespace) -> None:
    """Search the sections of a parent's listed child forms for a term and save the matches."""
    pages_df = _read_table(spark, args.pages, "form_search_pages")
    print(
        search.search_pages(
            pages_df, args.types, args.parent, args.term, args.output, args.errors
        )
    )


def _run_superseded(spark: SparkSession, args: Namespace) -> None:
    """List the table folders superseded by newer writes."""
    for folder in list_superseded_folders(spark, args.location):
        print(folder)


def _run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a registered plan on a folder of input tables."""
    result_df = PLANS[args.plan](spark, args.data_dir)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _required_option(description: str, **kwargs) -> dict:
    return {"required": True, "help": description, **kwargs}


def _build_options() -> dict[str, dict]:
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    return {
        "plan": {
            "choices": sorted(PLANS),
            "metavar": "PLAN",
            "help": "one of: %(choices)s",
        },
        "data_dir": {"help": "folder that holds the input tables as NAME.parquet"},
        "location": {"help": "location of a table"},
        "--save": {
            "help": "new folder for the whole result, instead of showing its first rows"
        },
        "--topic": _required_option(
            "folder of messages, or FILE.json that describes a broker or a source",
            type=_parse_topic,
        ),
        "--lake": _required_option("folder that holds all layers and checkpoints"),
        "--bronze": _required_option("location of the bronze table"),
        "--silver": _required_option("location of the silver table"),
        "--bronze-format": {
            "default": "parquet",
            "help": "file format of the bronze table, such as json",
        },
        "--silver-format": {
            "default": "parquet",
            "help": "file format of the silver table, such as orc",
        },
        "--gold": _required_option("folder of the gold tables"),
        "--database": _required_option("SQL database for the served tables"),
        "--checkpoint": _required_option("location of the stream's checkpoint"),
        "--interval": {
            "help": "keep running with this trigger interval, such as '30 seconds'"
        },
        "--from-latest": {
            "action": "store_true",
            "help": "skip what the topic holds at the first start",
        },
        "--deduplicate-minutes": {
            "type": float,
            "help": "drop repeated events, and those this late",
        },
        "--field": {
            **key_value_kwargs,
            "metavar": "NAME=TYPE",
            "help": "a further message field to keep",
        },
        "--backfill": {
            **key_value_kwargs,
            "metavar": "NAME=LOCATION",
            "help": "recovered events to add once",
        },
        "--recovered": _required_option("Parquet table of recovered events"),
        "--name": _required_option("name under which the backfill is recorded"),
        "--load-time": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "ISO time; default now",
        },
        "--table": _required_option(
            "which live table to keep", choices=sorted(_LIVE_TABLES)
        ),
        "--store": _required_option("location of the document store"),
        "--keyed-by": _required_option(
            "the store's kind of key", choices=sorted(STORES)
        ),
        "--key-attribute": {
            "help": "name of the items' key, if it isn't the store's usual one"
        },
        "--template": {
            "default": "template",
            "help": "attribute that holds the fields to search",
        },
        "--export": _required_option("Parquet export of the store"),
        "--lines": _required_option("JSON lines of whole tagged items"),
        "--listings": _required_option("Parquet table of saved listings"),
        "--details": _required_option("Parquet table of saved form details"),
        "--pages": _required_option("Parquet table of saved search pages"),
        "--requests": _required_option("Parquet table of requests"),
        "--batch": {
            "help": "name of this run; running it again under that name writes nothing"
        },
        "--types": _required_option("form types to search", nargs="+"),
        "--parent": _required_option("id of the parent form", type=int),
        "--term": _required_option("literal, case-sensitive text to look for"),
        "--output": _required_option("folder for the output"),
        "--errors": _required_option("folder for the report of unusable input"),
    }


_COMMANDS = {
    "bronze": (_run_bronze, "--topic --bronze --checkpoint --from-latest --interval"),
    "backfill": (_run_backfill, "--recovered --bronze --name"),
    "silver": (
        _run_silver,
        "--bronze --silver --checkpoint --deduplicate-minutes --field --interval --bronze-format",
    ),
    "adopt": (
        _run_adopt,
        "--silver --silver-format --bronze --bronze-format --output --checkpoint",
    ),
    "rebuild-silver": (_run_rebuild_silver, "--topic --recovered --silver"),
    "gold": (_run_gold, "--silver --silver-format --gold --load-time"),
    "serve": (_run_serve, "--gold --output --database"),
    "refresh": (
        _run_refresh,
        "--silver --silver-format --gold --output --database --load-time",
    ),
    "pipeline": (_run_pipeline, "--topic --lake --database --load-time --backfill"),
    "live": (_run_live, "--table --silver --output --checkpoint --interval"),
    "publish": (_publish, "--silver --topic"),
    "load-store": (_run_load_store, "--export --store --keyed-by"),
    "import-store": (
        _run_import_store,
        "--lines --store --keyed-by --key-attribute --errors",
    ),
    "export-store": (_run_export_store, "--store --keyed-by --output"),
    "sync": (_run_sync, "--listings --details --store --errors --batch"),
    "get": (_run_get, "--requests --store --keyed-by --output"),
    "apply": (_run_apply, "--requests --store --keyed-by --errors --batch"),
    "follow-requests": (
        _run_follow_requests,
        "--requests --store --keyed-by --errors --checkpoint --interval",
    ),
    "search-store": (_run_search_store, "--store --keyed-by --term --output"),
    "search-pages": (
        _run_search_pages,
        "--pages --types --parent --term --output --errors",
    ),
    "refresh-forms": (
        _run_refresh_forms,
        "--listings --details --requests --store --template --term --output",
    ),
    "superseded": (_run_superseded, "location"),
    "plan": (_run_plan, "plan data_dir --save"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "fleetfolio", description="Spark jobs for fleet telemetry and form documents."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    options = _build_options()
    for name, (handler, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(option, **options[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args.run(build_session(), args)
