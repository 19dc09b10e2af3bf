"""Subscribe to a Kafka topic and decode its raw bytes into text records."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Default Kafka connection settings.
DEFAULT_BROKERS = "localhost:9092"
DEFAULT_TOPIC = "temperatures"


@dataclass(frozen=True)
class Subscription:
    """Connection settings for a Kafka topic.

    Attributes:
        brokers: Comma-separated ``host:port`` addresses.
        topic: The single topic to read.
        truststore: Path to a truststore on every executor. Setting it enables TLS.
        truststore_password: The truststore password, if any.
        client_settings: Additional Kafka client settings, such as those for SASL. These override
            the settings derived from the other fields.
        max_batch_records: Maximum number of records per micro-batch, so that a large backlog is
            processed incrementally.
    """

    brokers: str = DEFAULT_BROKERS
    topic: str = DEFAULT_TOPIC
    truststore: str | None = None
    truststore_password: str | None = field(default=None, repr=False)
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_batch_records: int = 50_000_000

    def source_options(self) -> dict[str, str]:
        """Return options for Spark's Kafka source. A new query starts at the earliest offset."""
        client_config = {"bootstrap.servers": self.brokers}
        if self.truststore:
            client_config["security.protocol"] = "SSL"
            client_config["ssl.truststore.location"] = self.truststore
            if self.truststore_password:
                client_config["ssl.truststore.password"] = self.truststore_password
        client_config.update(self.client_settings)
        return {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.max_batch_records),
            **{f"kafka.{name}": value for name, value in client_config.items()},
        }


def subscribe(
    spark: SparkSession, subscription: Subscription, stand_in: DataFrame | None = None
) -> DataFrame:
    """Read the topic as a stream of text records.

    When no broker is available, pass a stream of captured wire records as ``stand_in``.
    """
    wire_records = (
        read_wire_stream(spark, subscription) if stand_in is None else stand_in
    )
    return as_text_records(wire_records, subscription.topic)


def read_wire_stream(
    spark: SparkSession, subscription: Subscription, *extra_topics: str
) -> DataFrame:
    """Stream wire records from the topic and any extra ones. Requires ``spark-sql-kafka-0-10``."""
    reader = spark.readStream.format("kafka").options(**subscription.source_options())
    topics = ",".join([subscription.topic, *extra_topics])
    return as_wire_records(reader.option("subscribe", topics).load())


def as_wire_records(kafka_rows: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the wire record schema."""
    return kafka_rows.selectExpr(
        "topic",
        "CAST(`partition` AS BIGINT) AS partition_id",
        "`offset` AS record_offset",
        "`key` AS key_bytes",
        "`value` AS payload_bytes",
        "`timestamp` AS ts",
    )


def as_text_records(wire_records: DataFrame, topic: str) -> DataFrame:
    """Filter to one topic and decode key and payload, replacing invalid UTF-8 with U+FFFD."""
    return wire_records.where(col("topic") == topic).selectExpr(
        "make_valid_utf8(CAST(key_bytes AS STRING)) AS record_key",
        "make_valid_utf8(CAST(payload_bytes AS STRING)) AS payload",
        "ts",
        "partition_id",
        "record_offset",
    )
