"""Table definitions for the order warehouse."""

from strata.sources.layout import Layout

FEEDS = ("bronze_kafka", "bronze_api", "bronze_files")

# Raw order schema, as sent by the source systems.
RAW_ORDER_SCHEMA = (
    "order_id string, user_id string, amount double, order_date string, status string"
)
ORDER_COLUMNS = ("order_id", "user_id", "amount", "order_date", "status")

_KEY_SCHEMA = "order_id string, user_id string"
_ORDER_SCHEMA = f"{_KEY_SCHEMA}, amount double, order_date date, status string"
_OFFSET_SCHEMA = "kafka_partition int, kafka_offset bigint"
_ARRIVAL_SCHEMA = f"{_OFFSET_SCHEMA}, ingestion_time timestamp"
_VALIDITY_SCHEMA = "valid_from timestamp, valid_to timestamp, is_current boolean"
_LINEAGE_SCHEMA = (
    "ingestion_time timestamp, ingestion_date date, source_system string, "
    "processing_time timestamp, load_id string"
)
_TOPIC_ROW_SCHEMA = (
    f"{RAW_ORDER_SCHEMA}, produced_at string, {_OFFSET_SCHEMA}, {_LINEAGE_SCHEMA}"
)
_DAILY_METRICS_SCHEMA = (
    "total_orders bigint, completed_orders bigint, failed_orders bigint, "
    "unique_customers bigint, total_revenue double"
)
_HOURLY_SCHEMA = (
    "hour_timestamp timestamp, order_date date, order_hour int, order_count bigint, "
    "total_revenue double, avg_order_value double"
)
_CUSTOMER_SCHEMA = (
    "user_id string, total_orders bigint, completed_orders bigint, total_spent double, "
    "avg_completed_order_value double, first_order_date date, last_order_date date, "
    "customer_lifetime_value double, order_frequency_days double, is_active boolean"
)


def _date_partitioned_layout(
    columns: str, date_col: str, timestamp_col: str, is_history: bool = False
) -> Layout:
    """Build a layout partitioned by an added `date_col` column, derived from `timestamp_col`."""
    derived = {date_col: f"date({timestamp_col})"}
    return Layout(
        f"{columns}, {date_col} date", date_col, is_history=is_history, derived=derived
    )


_SIGHTINGS = _date_partitioned_layout(
    f"{_ORDER_SCHEMA}, valid_from timestamp, {_ARRIVAL_SCHEMA}",
    "seen_date",
    "valid_from",
)

APPEND_TABLES = {
    # Recorded raw input
    "topic_messages": Layout(
        f"{_OFFSET_SCHEMA}, broker_time timestamp, payload binary"
    ),
    "api_responses": Layout(
        "poll_id bigint, endpoint string, fetched_at timestamp, http_status int, "
        "content_type string, body string"
    ),
    "landing_files": Layout(
        "file_path string, file_format string, modified_at timestamp, content string"
    ),
    # Bronze
    "bronze_kafka": Layout(_TOPIC_ROW_SCHEMA, "ingestion_date"),
    "bronze_topics": Layout(f"{_TOPIC_ROW_SCHEMA}, topic string", "ingestion_date"),
    "bronze_api": Layout(
        f"{RAW_ORDER_SCHEMA}, api_source string, api_fetched_at string, {_LINEAGE_SCHEMA}, "
        "poll_id bigint, record_no int, rescued_data string, extra_fields map<string,string>",
        "ingestion_date",
    ),
    "bronze_files": Layout(
        f"{RAW_ORDER_SCHEMA}, file_path string, rescued_data string, {_LINEAGE_SCHEMA}, "
        "extra_fields map<string,string>",
        "ingestion_date",
    ),
    "dead_letters": Layout(
        f"{_OFFSET_SCHEMA}, broker_time timestamp, fault string, bad_fields string, payload binary"
    ),
    # Silver
    "order_sightings": _SIGHTINGS,
    "silver_sightings": _SIGHTINGS,
    # Streaming state and intermediate tables
    "distinct_events": Layout(
        f"{RAW_ORDER_SCHEMA}, produced_at string, {_ARRIVAL_SCHEMA}, sent_date date",
        "sent_date",
    ),
    "pending_sightings": _date_partitioned_layout(
        f"{_KEY_SCHEMA}, ingestion_time timestamp, is_pending boolean",
        "ingestion_date",
        "ingestion_time",
    ),
    "pending_clock": Layout("ingestion_time timestamp", is_summary=True),
    "feed_sightings": _date_partitioned_layout(
        f"{_KEY_SCHEMA}, ingestion_time timestamp, file_rows bigint, topic_rows bigint",
        "ingestion_date",
        "ingestion_time",
    ),
    # Monitoring
    "api_polls": Layout(
        "poll_id bigint, endpoint string, fetched_at timestamp, outcome string, succeeded boolean, "
        "record_count bigint"
    ),
    "ingestion_metrics": Layout(
        "table_name string, record_count bigint, unique_orders bigint, earliest_order date, "
        "latest_order date, last_ingestion_time timestamp, metric_time timestamp",
        is_summary=True,
    ),
    "silver_metrics": Layout(
        "table_name string, total_rows bigint, current_rows bigint, unique_orders bigint, "
        "negative_amounts bigint, null_order_dates bigint, metric_time timestamp",
        is_summary=True,
    ),
    "quality_results": Layout(
        "rule_id bigint, table_name string, check_name string, row_count bigint, measured double, "
        "passed boolean, message string, checked_at timestamp",
        is_summary=True,
    ),
    "health_metrics": Layout(
        "metric_name string, table_name string, metric_value double, status string, "
        "severity string, measured_at timestamp, row_count bigint",
        is_summary=True,
    ),
}

VERSIONED_TABLES = {
    # Rule configuration tables
    "quality_rules": Layout(
        "rule_id bigint, table_name string, current_only boolean, check_kind string, "
        "column_name string, threshold double, min_value double, max_value double, "
        "max_age_hours double",
        is_summary=True,
    ),
    "sla_rules": Layout(
        "sla_id bigint, table_name string, timestamp_column string, max_age_minutes int",
        is_summary=True,
    ),
    # Bronze, validated and compacted
    "valid_rows": Layout(f"{_ARRIVAL_SCHEMA}, {_ORDER_SCHEMA}"),
    "rejected_rows": Layout(
        f"{_ARRIVAL_SCHEMA}, {RAW_ORDER_SCHEMA}, error_message string"
    ),
    "bronze_kafka_compact": Layout(_TOPIC_ROW_SCHEMA, "ingestion_date"),
    "bronze_api_compact": Layout(
        f"api_source string, {RAW_ORDER_SCHEMA}, row_count bigint, poll_count bigint, "
        "first_seen timestamp, last_seen timestamp"
    ),
    # Silver
    "silver_orders": Layout(
        f"{_ORDER_SCHEMA}, order_timestamp timestamp, order_key string, {_VALIDITY_SCHEMA}, "
        "processing_time timestamp, load_id string",
        "order_date",
        is_history=True,
        # The surrogate key of an order, stable across versions and runs.
        derived={"order_key": "md5(concat_ws('|', order_id, user_id))"},
    ),
    "silver_marks": Layout(
        "source_table string, last_processed_time timestamp, updated_at timestamp",
        is_summary=True,
    ),
    "quarantine": Layout(
        f"source_table string, {_ARRIVAL_SCHEMA}, original_data string, error_message string, "
        "error_type string, bronze_load_id string, quarantine_timestamp timestamp"
    ),
    "released_orders": Layout(
        f"source_table string, {_ARRIVAL_SCHEMA}, {_ORDER_SCHEMA}, date_repaired boolean, "
        "status_repaired boolean, replayed boolean"
    ),
    "late_orders": Layout(
        f"source_table string, {_ORDER_SCHEMA}, ingestion_time timestamp, load_id string"
    ),
    "order_history": _date_partitioned_layout(
        f"{_ORDER_SCHEMA}, {_VALIDITY_SCHEMA}, version_no int",
        "start_date",
        "valid_from",
        is_history=True,
    ),
    # Gold
    "gold_daily": Layout(
        f"order_date date, order_day_key string, {_DAILY_METRICS_SCHEMA}, avg_order_value double, "
        "min_order_value double, max_order_value double, processing_timestamp timestamp",
        "order_date",
        is_summary=True,
    ),
    "gold_customers": Layout(f"{_CUSTOMER_SCHEMA}, processing_timestamp timestamp"),
    "gold_hourly": Layout(
        f"{_HOURLY_SCHEMA}, processing_timestamp timestamp",
        "order_date",
        is_summary=True,
    ),
    "date_dimension": Layout(
        "full_date date, date_key string, year int, month int, day int, day_of_week int, "
        "quarter int, week_of_year int, is_weekend boolean, month_name string, day_name string",
        is_summary=True,
    ),
    "customer_sketches": Layout(
        "order_date date, order_count bigint, customers binary", is_summary=True
    ),
    # Maintained by streaming jobs
    "live_orders": Layout(f"{_ORDER_SCHEMA}, {_ARRIVAL_SCHEMA}", "order_date"),
    "live_daily": Layout(f"order_date date, {_DAILY_METRICS_SCHEMA}", is_summary=True),
    "live_hourly": Layout(
        "hour_timestamp timestamp, status string, update_count bigint, total_amount double",
        is_summary=True,
    ),
    "live_reject_rate": Layout(
        "window_start timestamp, window_end timestamp, row_count bigint, rejected_rows bigint, "
        "reject_share double, alert boolean",
        is_summary=True,
    ),
    "customer_sessions": _date_partitioned_layout(
        "user_id string, session_start timestamp, session_end timestamp, row_count bigint, "
        "completed_rows bigint",
        "end_date",
        "session_end",
    ),
    "waiting_orders": _date_partitioned_layout(
        f"{_KEY_SCHEMA}, pending_since timestamp, deadline timestamp, resolved_at timestamp",
        "pending_date",
        "pending_since",
    ),
    "feed_matches": _date_partitioned_layout(
        f"{_KEY_SCHEMA}, file_time timestamp, match_count bigint, first_match timestamp, "
        "last_match timestamp",
        "file_date",
        "file_time",
    ),
    # Models
    "segment_centres": Layout(
        "segment int, feature string, centre double, mean double, deviation double",
        is_summary=True,
    ),
    "customer_segments": Layout(
        "user_id string, recency_days int, total_orders bigint, total_spent double, segment int"
    ),
    "churn_scores": Layout(
        "user_id string, prior_orders bigint, recency_days int, churned boolean, churn_score double"
    ),
    "failure_risks": Layout(
        f"{_KEY_SCHEMA}, valid_from timestamp, amount double, failed boolean, risk_score double"
    ),
    "order_forecast": Layout(
        "order_date date, actual_orders bigint, baseline_orders bigint, forecast_orders double",
        is_summary=True,
    ),
    "model_quality": Layout(
        "model string, metric string, value double, measured_at timestamp",
        is_summary=True,
    ),
}

# Maps a Bronze table to the table that serves its compacted date partitions.
COMPACTED_TABLES = {"bronze_kafka": "bronze_kafka_compact"}

# The tables and views in each layer downstream of Bronze.
LAYERS = {
    "silver": """
        silver_orders silver_marks silver_sightings quarantine released_orders late_orders
        valid_rows rejected_rows order_history order_sightings live_orders pending_sightings
        feed_sightings
        """.split(),
    "gold": """
        gold_daily gold_customers gold_hourly date_dimension customer_sketches view_daily_orders
        view_ranked_customers view_hourly_trends live_daily live_hourly customer_sessions
        segment_centres customer_segments churn_scores failure_risks order_forecast
        """.split(),
    "monitoring": """
        api_polls ingestion_metrics silver_metrics quality_results health_metrics quality_rules
        sla_rules live_reject_rate waiting_orders pending_clock feed_matches model_quality
        """.split(),
}
