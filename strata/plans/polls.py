"""Classify recorded API responses and extract their orders.

A response body may be an array of orders, an object with such an array under `data`, or a single order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import cells, json_text
from strata.operators.skew import lookup_join
from strata.operators.timeline import Timeline, sum_before
from strata.plans.sent_columns import SourceColumns, project_columns, rescued
from strata.sources.catalog import ORDER_COLUMNS

# Responses with more records than this are repartitioned so that one task does not process them all.
LONG_ANSWER_RECORDS = 10_000


def _parse_records(document: Column, declared: Column) -> Column:
    """Return all fields of each record in `document`, falling back to the `declared` fields if it is null."""
    single_record = F.when(
        json_text.starts_like_object(F.col("body")),
        F.array(declared.dropFields("data")),
    )
    data_records = json_text.parse_object_array(json_text.get_field(document, "data"))
    return (
        F.when(json_text.has_field(document, "data"), data_records)
        .when(document.isNotNull(), F.array(document))
        .otherwise(
            json_text.structs_to_fields(
                F.coalesce(declared["data"], single_record), ORDER_COLUMNS
            )
        )
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's body with `outcome`, `succeeded`, `record_count` and `records` columns."""
    body, document, declared, parsed_records = map(
        F.col, ("body", "document", "declared", "records")
    )
    declared_fields = json_text.parse_object(
        json_text.wrap_as_object(body, "data"), ORDER_COLUMNS, "data"
    )
    has_json_content_type = F.coalesce(
        F.col("content_type").contains("application/json"), F.lit(False)
    )
    outcome = (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") >= 400, "http_error")
        .when(~has_json_content_type, "not_json")
        .when(document.isNull() & declared.isNull(), "invalid_json")
        .when(parsed_records.isNull() | F.exists(parsed_records, F.isnull), "bad_shape")
        .when(F.size(parsed_records) == 0, "empty")
        .otherwise("landed")
    )
    succeeded = F.col("outcome").isin("empty", "landed")
    return (
        responses.withColumn("document", json_text.parse_any(body, "data"))
        .withColumn("declared", F.when(document.isNull(), declared_fields))
        .withColumn("records", _parse_records(document, declared))
        .withColumn("outcome", outcome)
        .withColumns(
            {
                "succeeded": succeeded,
                "record_count": F.when(succeeded, F.size(parsed_records)),
            }
        )
        .withColumn("record_count", F.col("record_count").cast("bigint"))
        .drop("body", "document", "declared")
    )


def records(polls: DataFrame) -> DataFrame:
    """Explode the `landed` polls from `classify_responses` into each record's `fields` and index `n`."""
    exploded = polls.where(F.col("outcome") == "landed").select(
        "poll_id",
        F.col("endpoint").alias("api_source"),
        F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias(
            "api_fetched_at"
        ),
        (F.col("record_count") > LONG_ANSWER_RECORDS).alias("is_long"),
        F.posexplode("records").alias("n", "fields"),
    )
    repartitioned = exploded.where("is_long").repartition("poll_id", "n")
    return exploded.where("NOT is_long").unionByName(repartitioned)


def extract_orders(exploded_records: DataFrame, columns: SourceColumns) -> DataFrame:
    """Return one raw order row for each row produced by `records`.

    Values that do not match their column's type go to `rescued_data`, and fields outside the schema
    go to the `extra_fields` map.
    """
    fields = F.col("fields")
    values = F.array(*(json_text.get_field(fields, name) for name in columns))
    values_by_name = {
        name: F.col("values")[index] for index, name in enumerate(columns)
    }
    return exploded_records.withColumn("values", values).select(
        "poll_id",
        (F.col("n") + 1).alias("record_no"),
        *project_columns(columns, cells.JSON, values_by_name.get),
        "api_source",
        "api_fetched_at",
        rescued(columns, cells.JSON, values_by_name.get),
        json_text.fields_to_text_map(
            json_text.get_unknown_fields(fields, columns)
        ).alias("extra_fields"),
    )


def endpoint_report(outcomes: DataFrame) -> DataFrame:
    """Count polls, failed polls and records per endpoint, and flag whether every poll succeeded."""
    return outcomes.groupBy("endpoint").agg(
        F.count("*").alias("polls"),
        F.count_if(~F.col("succeeded")).alias("failed_polls"),
        F.zeroifnull(F.sum("record_count")).alias("records"),
        F.every("succeeded").alias("endpoint_ok"),
    )


def with_endpoint_status(outcomes: DataFrame) -> DataFrame:
    """Join each poll's outcome with its endpoint's `endpoint_ok` flag."""
    endpoint_status = endpoint_report(outcomes).select("endpoint", "endpoint_ok")
    return lookup_join(outcomes, endpoint_status, ["endpoint"]).select(
        "poll_id", "endpoint", "outcome", "succeeded", "record_count", "endpoint_ok"
    )


def outages(outcomes: DataFrame) -> DataFrame:
    """Group each endpoint's consecutive failed polls into outages; `recovered_at` is null if ongoing."""
    succeeded = F.col("succeeded")
    fetched_at = F.col("fetched_at")
    # Gaps and islands: consecutive failures and the success that ends them share a prior success count.
    return (
        Timeline.of_few_keys(outcomes, ["endpoint"], ["fetched_at", "poll_id"])
        .look(successes=sum_before(succeeded.cast("int")))
        .rows()
        .groupBy("endpoint", "successes")
        .agg(
            F.min(F.when(~succeeded, fetched_at)).alias("first_failed_at"),
            F.max(F.when(~succeeded, fetched_at)).alias("last_failed_at"),
            F.count_if(~succeeded).alias("failed_polls"),
            F.max(F.when(succeeded, fetched_at)).alias("recovered_at"),
        )
        .where(F.col("failed_polls") > 0)
        .drop("successes")
    )
