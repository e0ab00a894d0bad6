"""Order definitions: business key, normalization, validation and deduplication rules."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import is_finite, to_money
from strata.functions.times import strict_date, zoned_time
from strata.operators import validation
from strata.operators.history import Versioning, opened
from strata.operators.latest import latest_per_key

KEY = ("order_id", "user_id")
STATE = ("amount", "order_date", "status")
VERSIONS = Versioning(KEY, STATE)

# Accepted order statuses.
STATUSES = ("pending", "completed", "failed", "cancelled")

# Ingestion metadata for a Kafka message.
ARRIVAL_COLUMNS = ("kafka_partition", "kafka_offset", "ingestion_time")

# Sort keys for selecting an order's latest row. All rows in a load share an ingestion time, so
# ties are broken by Kafka offset and partition or, in feeds without them, by column values.
OFFSET_PRECEDENCE = ("ingestion_time", "kafka_offset", "kafka_partition")
VALUE_PRECEDENCE = ("ingestion_time", "amount", "status", "order_date")


def clean_id(name: str) -> Column:
    """Trim and uppercase an id column."""
    return F.upper(F.trim(name))


def given_id(name: str) -> Column:
    """Normalize an id column, converting blank ids to null."""
    return F.when(F.trim(name) != "", clean_id(name))


def clean_status() -> Column:
    """Trim and lowercase the status column."""
    return F.lower(F.trim("status"))


def event_time() -> Column:
    """Return the producer timestamp, falling back to ingestion time if it cannot be parsed."""
    return F.coalesce(zoned_time(F.col("produced_at")), F.col("ingestion_time"))


def with_clean_ids(df: DataFrame) -> DataFrame:
    """Normalize both key columns."""
    return df.withColumns({name: clean_id(name) for name in KEY})


def normalize(df: DataFrame) -> DataFrame:
    """Normalize ids and status, and add `order_date_parsed` while keeping the raw date."""
    parsed_date = strict_date(F.col("order_date"))
    return with_clean_ids(df).withColumns(
        {"status": clean_status(), "order_date_parsed": parsed_date}
    )


def validation_rules() -> validation.Rules:
    """Return the conditions that make a Bronze row invalid, in reporting order.

    The rules check normalized values without modifying the row, so it can be quarantined as is.
    """
    amount = F.col("amount")
    date_text = F.col("order_date")
    return {
        "missing_order_id": F.col("order_id").isNull() | (F.trim("order_id") == ""),
        "missing_user_id": F.col("user_id").isNull(),
        "missing_amount": amount.isNull() | ~is_finite(amount),
        "negative_amount": is_finite(amount) & (amount < 0),
        "missing_order_date": date_text.isNull(),
        "unparseable_order_date": date_text.isNotNull()
        & strict_date(date_text).isNull(),
        "invalid_status": F.col("status").isNull() | ~clean_status().isin(*STATUSES),
    }


def verdict() -> Column:
    """Return the first rule that a Bronze row violates, or null if it is valid."""
    return validation.first_violation(validation_rules())


def clean_orders(valid_df: DataFrame) -> DataFrame:
    """Normalize the ids and status of valid Bronze rows and cast `order_date` to a date."""
    parsed_date = F.col("order_date").try_cast("date")
    return with_clean_ids(valid_df).withColumns(
        {"status": clean_status(), "order_date": parsed_date}
    )


def split(df: DataFrame) -> validation.ValidationResult:
    """Split the input into normalized valid rows and raw rejected rows with an `error_message`."""
    valid_df, rejected_df = validation.split(df, validation_rules())
    return validation.ValidationResult(clean_orders(valid_df), rejected_df)


def valid_orders(df: DataFrame) -> DataFrame:
    """Filter to valid Bronze rows and normalize them."""
    return clean_orders(df.where(verdict().isNull()))


def verdicts(df: DataFrame) -> DataFrame:
    """Return every Bronze row with normalized ids, `is_valid` and `error_message`."""
    validated_df = with_clean_ids(df.withColumn("error_message", verdict()))
    return validated_df.withColumn("is_valid", F.col("error_message").isNull())


def violations(df: DataFrame) -> DataFrame:
    """Return rejected Bronze rows with all their rule violations and a violation count."""
    failed_rules = F.col("violations")
    return (
        df.where(verdict().isNotNull())
        .withColumn("violations", validation.all_violations(validation_rules()))
        .withColumns(
            {
                "violations": F.array_join(failed_rules, ","),
                "violation_count": F.size(failed_rules),
            }
        )
    )


def latest_valid_orders(
    df: DataFrame, *extra_columns: str, precedence: Sequence[str] = OFFSET_PRECEDENCE
) -> DataFrame:
    """Return each order's latest valid row with its key, state, `precedence` and extra columns."""
    columns = dict.fromkeys((*KEY, *STATE, *precedence, *extra_columns))
    return latest_per_key(valid_orders(df).select(*columns), KEY, precedence)


def new_versions(latest_df: DataFrame, run_time: datetime) -> DataFrame:
    """Project deduplicated rows to the Silver schema as versions valid from `run_time`."""
    projected_df = latest_df.select(
        *KEY,
        *STATE,
        F.col("ingestion_time").alias("order_timestamp"),
        F.lit(run_time).alias("processing_time"),
        "load_id",
    )
    return opened(projected_df, run_time)


def with_money(versions_df: DataFrame) -> DataFrame:
    """Add the exact amount as `money`, and as `earned` for completed orders."""
    money_df = versions_df.withColumn("money", to_money(F.col("amount")))
    return money_df.withColumn(
        "earned", F.when(has_status("completed"), F.col("money"))
    )


def has_status(status: str) -> Column:
    """Check whether a normalized or stored row has exactly this status."""
    return F.col("status") == status


def current_orders(history: DataFrame) -> DataFrame:
    """Return current Silver versions with money columns, without deduplicating by key."""
    return with_money(history.where("is_current"))


def dated_orders(history: DataFrame) -> DataFrame:
    """Return current orders with a non-null date, adding the month start as `order_month`."""
    dated_df = current_orders(history).where(F.col("order_date").isNotNull())
    return dated_df.withColumn("order_month", F.trunc("order_date", "month"))
