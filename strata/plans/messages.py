"""Parsing and diagnostics for messages from the Kafka order topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import cells, json_text
from strata.operators.skew import lookup_join
from strata.plans.sent_columns import ORDER_FIELDS, SourceColumn, project_columns
from strata.session import materialize

OFFSET_KEY = ("kafka_partition", "kafka_offset")

# Declared payload fields and their JSON types. All fields are nullable.
PAYLOAD_FIELDS = {
    "order_id": "string",
    "user_id": "string",
    "amount": "number",
    "order_date": "string",
    "status": "string",
    "_ingested_at": "string",
}


def sent_orders(messages: DataFrame) -> DataFrame:
    """Extract one raw order row per message. An unparseable payload yields null order fields."""
    columns = {**ORDER_FIELDS, "_ingested_at": SourceColumn("produced_at")}
    parsed_df = messages.select(
        *OFFSET_KEY, json_text.parse_object(_payload_text(), columns).alias("order")
    )
    return parsed_df.select(
        *project_columns(columns, cells.JSON, F.col("order").getField), *OFFSET_KEY
    )


def _payload_text() -> Column:
    return json_text.decode_utf8(F.col("payload"))


def _with_fields(messages: DataFrame, fields: Column) -> DataFrame:
    # Use a generator to evaluate `fields` once; each later filter would recompute a plain expression.
    return messages.withColumn("fields", F.explode(F.array(fields)))


def dead_letters(messages: DataFrame) -> DataFrame:
    """Return messages that ingestion fully or partly parses to nulls, with `fault` and payload."""

    def flag_type_mismatch(name: str) -> Column:
        actual_type = json_text.json_type(F.col("fields")[name])
        return F.when(~actual_type.isin(PAYLOAD_FIELDS[name], "null"), name)

    declared_fields = json_text.parse_object(
        json_text.wrap_as_object(_payload_text(), "value"), PAYLOAD_FIELDS
    )
    mismatched_fields = F.concat_ws(
        ",", *map(flag_type_mismatch, sorted(PAYLOAD_FIELDS))
    )
    fault = (
        F.when(F.zeroifnull(F.length("payload")) == 0, "no_payload")
        .when(F.col("fields").isNull(), "malformed")
        .when(~json_text.starts_like_object(_payload_text()), "not_object")
        .when(mismatched_fields != "", "wrong_type")
    )
    return (
        _with_fields(messages, declared_fields)
        .withColumns(
            {"fault": fault, "bad_fields": F.nullif(mismatched_fields, F.lit(""))}
        )
        .where(F.col("fault").isNotNull())
        .select(*OFFSET_KEY, "broker_time", "fault", "bad_fields", "payload")
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Report count, time range and declared status for each top-level field and JSON type seen."""
    declared_types = [
        F.struct(F.lit(name).alias("field_name"), F.lit(json_type).alias("json_type"))
        for name, expected_type in PAYLOAD_FIELDS.items()
        for json_type in (expected_type, "null")
    ]
    fields = json_text.get_unknown_fields(F.col("fields"), ())
    return (
        _with_fields(messages, json_text.parse_fields(_payload_text()))
        .select("broker_time", F.inline(fields).alias("field_name", "value"))
        .groupBy("field_name", json_text.json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("message_count"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn(
            "declared", F.struct("field_name", "json_type").isin(declared_types)
        )
    )


def backlog(messages: DataFrame, topic_rows: DataFrame) -> DataFrame:
    """Return the pending message count and oldest broker time for each partition with a backlog.

    `skipped_offsets` counts the offsets between the last ingested offset and the first pending
    one. These can never be ingested.
    """
    offset = F.col("kafka_offset")
    ingested_offset = F.col("landed_offset")
    max_offsets_df = topic_rows.groupBy("kafka_partition").agg(
        F.max(offset).alias("landed_offset")
    )
    return (
        lookup_join(messages, materialize(max_offsets_df), ["kafka_partition"])
        .where(ingested_offset.isNull() | (offset > ingested_offset))
        .groupBy("kafka_partition", ingested_offset)
        .agg(
            F.count("*").alias("waiting_messages"),
            F.min("broker_time").alias("waiting_since"),
            (F.min(offset) - ingested_offset - 1).alias("skipped_offsets"),
        )
    )
