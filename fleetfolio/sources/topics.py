"""Message topics backed by a Kafka-compatible broker or emulated with a folder of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fleetfolio.sources.folders import make_folder, publish_folder
from fleetfolio.sources.inputs import SCHEMAS

MESSAGE_SCHEMA = SCHEMAS["ev_messages"]


@dataclass(frozen=True)
class Topic:
    """A Spark data source and its options. The options may contain secrets, so they are excluded from the repr."""

    format: str
    options: Mapping[str, str] = field(repr=False)


def folder_topic(location: str, **options: str) -> Topic:
    return Topic("parquet", {"path": location, **options})


def kafka_topic(
    servers: str, name: str, login: tuple[str, str] | None = None, **options: str
) -> Topic:
    """Configure a Kafka topic. A (user, password) `login` enables SASL/PLAIN authentication over TLS.

    Requires Spark's Kafka connector on the classpath. A message's `arrival_seq` is its offset, so it only
    defines ordering within a partition.
    """
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": name,
        "topic": name,
    }
    if login:
        user, password = (
            credential.replace("\\", "\\\\").replace('"', '\\"') for credential in login
        )
        kafka_options |= {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f'username="{user}" password="{password}";'
            ),
        }
    return Topic("kafka", {**kafka_options, **options})


def _load_topic(
    reader: DataFrameReader | DataStreamReader, topic: Topic, **overrides: str
) -> DataFrame:
    options = {**topic.options, **overrides}
    if topic.format == "kafka":
        records = (
            reader.format("kafka")
            .option("startingOffsets", "earliest")
            .options(**options)
            .load()
        )
        return records.selectExpr(
            "offset AS arrival_seq", "timestamp AS enqueued_at", "value"
        )
    return reader.format(topic.format).options(**options).schema(MESSAGE_SCHEMA).load()


def read_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read the topic's current messages as a batch."""
    return _load_topic(spark.read, topic)


def subscribe(spark: SparkSession, topic: Topic) -> DataFrame:
    """Stream the topic from its earliest message."""
    return _load_topic(spark.readStream, topic)


def subscribe_from_latest(
    spark: SparkSession, topic: Topic, checkpoint: str
) -> DataFrame:
    """Stream messages published after `checkpoint` was first used, skipping any that expire before they are read."""
    if topic.format == "kafka":
        return _load_topic(
            spark.readStream, topic, startingOffsets="latest", failOnDataLoss="false"
        )
    # Folders have no offsets, so start from the latest file modification time and persist it for restarts.
    published_at = F.unix_micros("_metadata.file_modification_time")
    make_folder(spark, topic.options["path"])
    publish_folder(
        read_messages(spark, topic).agg(F.max(published_at).alias("head")),
        checkpoint,
        "subscription",
    )
    start_after = (
        spark.read.schema("head BIGINT")
        .parquet(f"{checkpoint}/subscription")
        .first()["head"]
    )
    messages = _load_topic(spark.readStream, topic, ignoreMissingFiles="true")
    return (
        messages if start_after is None else messages.filter(published_at > start_after)
    )


def publish(messages: DataFrame, topic: Topic) -> None:
    """Publish each row's binary `value` as an unkeyed message."""
    messages.select("value").write.format(topic.format).options(**topic.options).mode(
        "append"
    ).save()
