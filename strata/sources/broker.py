"""Kafka source for the order topic. Requires Spark's Kafka connector on the classpath."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.secrets import require_settings

# Kafka JAAS login modules by SASL mechanism.
_LOGIN_MODULES = {
    "PLAIN": "org.apache.kafka.common.security.plain.PlainLoginModule",
    "SCRAM-SHA-256": "org.apache.kafka.common.security.scram.ScramLoginModule",
    "SCRAM-SHA-512": "org.apache.kafka.common.security.scram.ScramLoginModule",
}


def _quote(text: str) -> str:
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'


@dataclass(frozen=True)
class Topic:
    """An additional order topic and its target Bronze table.

    Messages are read from the broker, or replayed from the `recorded` Parquet directory. Progress
    is checkpointed under the name `stream`, which is derived from the table name by default.
    """

    name: str
    table: str
    stream: str = ""
    recorded: str = ""

    def __post_init__(self):
        object.__setattr__(self, "stream", self.stream or f"land_{self.table}")


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings. Set `login_module` on platforms that shade the Kafka client."""

    servers: str
    topic: str
    username: str = ""
    password: str = field(default="", repr=False)
    security_protocol: str = "SASL_SSL"
    sasl_mechanism: str = "PLAIN"
    login_module: str | None = None
    starting_offsets: str = "earliest"
    messages_per_batch: int = 1_000_000_000
    messages_per_task: int = 1_000_000

    def reader_options(self) -> dict[str, str]:
        """Build options for Spark's Kafka source. Fail before connecting if a secret is missing."""
        required_settings = {"broker.servers": self.servers, "broker.topic": self.topic}
        sasl_options = {}
        if self.security_protocol.startswith("SASL"):
            required_settings |= {
                "broker.username": self.username,
                "broker.password": self.password,
            }
            login_module = self.login_module or _LOGIN_MODULES[self.sasl_mechanism]
            credentials = (
                f"username={_quote(self.username)} password={_quote(self.password)}"
            )
            sasl_options = {
                "kafka.sasl.mechanism": self.sasl_mechanism,
                "kafka.sasl.jaas.config": f"{login_module} required {credentials};",
            }
        require_settings(required_settings)
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.security.protocol": self.security_protocol,
            **sasl_options,
            "subscribe": self.topic,
            # Only applies to the first run; later runs resume from the checkpoint.
            "startingOffsets": self.starting_offsets,
            # Offsets that expired during an outage are skipped. The offset audit reports them.
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            # Split a hot Kafka partition across multiple tasks.
            "maxRecordsPerPartition": str(self.messages_per_task),
        }

    def messages(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame with the `topic_messages` schema."""
        return spark.readStream.load(format="kafka", **self.reader_options()).select(
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("broker_time"),
            F.col("value").alias("payload"),
        )
