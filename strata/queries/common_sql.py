"""Shared DuckDB SQL fragments for the reference queries.

The SQL deliberately favors simplicity over scalability so that it serves as an independent check
of the Spark plans. Each table is registered as a view of the same name; the time zone is UTC.
"""

RUN_TIME = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"
CLOSING_TIME = "TIMESTAMPTZ '2024-12-01 00:00:00+00'"
STATUSES = "('pending', 'completed', 'failed', 'cancelled')"
OFFSET_PRECEDENCE = "ingestion_time DESC, kafka_offset DESC, kafka_partition DESC"
VALUE_PRECEDENCE = "ingestion_time DESC, amount DESC, status DESC, order_date DESC"
FEED_NAMES = (
    "(VALUES ('bronze_kafka'), ('bronze_api'), ('bronze_files')) names(table_name)"
)


def clean_id(column: str) -> str:
    """Trim and uppercase an ID. DuckDB does not convert the sharp s to SS automatically."""
    return f"upper(replace(trim({column}, ' '), 'ß', 'ss'))"


def parse_strict_date(column: str) -> str:
    """Parse a date string in strict yyyy-MM-dd format, yielding NULL if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d\d\d\d-\d\d-\d\d') AND {column} >= '0001'
                     THEN try_cast({column} AS DATE) END"""


def money(cents_expr: str) -> str:
    """Sum a cents expression and convert it to currency units, yielding 0 for empty input."""
    return f"coalesce(sum({cents_expr}), 0) / 100"


def round_hundredths(dividend: str, divisor: str) -> str:
    """Divide two integers, round half away from zero, then convert from hundredths to units."""
    magnitude = f"(2 * abs({dividend}) + ({divisor})) // nullif(2 * ({divisor}), 0)"
    return f"sign({dividend}) * ({magnitude}) / 100"


def mean(cents_expr: str) -> str:
    """Average a cents expression and convert it to currency units, rounded to the cent."""
    return round_hundredths(f"sum({cents_expr})", f"count({cents_expr})")


def with_violations(relation: str) -> str:
    """Normalize Bronze rows, adding the parsed date as `day` and rule violations as `broken`."""
    return f"""(
        SELECT *, list_filter([
            CASE WHEN coalesce(order_id, '') = '' THEN 'missing_order_id' END,
            CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
            CASE WHEN amount IS NULL OR NOT isfinite(amount) THEN 'missing_amount' END,
            CASE WHEN isfinite(amount) AND amount < 0 THEN 'negative_amount' END,
            CASE WHEN order_date IS NULL THEN 'missing_order_date' END,
            CASE WHEN order_date IS NOT NULL AND day IS NULL THEN 'unparseable_order_date' END,
            CASE WHEN coalesce(status, '') NOT IN {STATUSES} THEN 'invalid_status' END
        ], lambda name: name IS NOT NULL) AS broken
        FROM (
            SELECT * REPLACE ({clean_id("order_id")} AS order_id, {clean_id("user_id")} AS user_id,
                              lower(trim(status, ' ')) AS status),
                   {parse_strict_date("order_date")} AS day
            FROM {relation}))"""


def valid_orders(relation: str) -> str:
    """Select the normalized Bronze rows that pass validation."""
    return f"""(SELECT * EXCLUDE (day, broken) REPLACE (day AS order_date)
                FROM {with_violations(relation)} WHERE len(broken) = 0)"""


def repaired_orders(relation: str) -> str:
    """Select rejected Bronze rows, repairing dd/MM/yyyy dates and the `canceled` spelling."""
    return rf"""(
        SELECT * EXCLUDE (day, broken) REPLACE (
                   regexp_replace(order_date, '^(\d\d)/(\d\d)/(\d\d\d\d)$', '\3-\2-\1')
                   AS order_date,
                   CASE WHEN status = 'canceled' THEN 'cancelled' ELSE status END AS status),
               contains(order_date, '/') AS date_repaired, status = 'canceled' AS status_repaired
        FROM {with_violations(relation)} WHERE len(broken) > 0)"""


def latest_valid_orders(relation: str, order_by: str = OFFSET_PRECEDENCE) -> str:
    """Select the latest valid record for each order."""
    return f"""(SELECT * FROM {valid_orders(relation)}
                QUALIFY row_number() OVER (PARTITION BY order_id, user_id ORDER BY {order_by}) = 1)"""


def watermark_for(table_name_expr: str) -> str:
    """Look up the watermark of the table named by a SQL expression, defaulting to -infinity."""
    return f"""coalesce((SELECT last_processed_time FROM silver_marks
                         WHERE source_table = {table_name_expr}), TIMESTAMPTZ '-infinity')"""


def merge_history(history: str, incoming: str, run_time: str = RUN_TIME) -> str:
    """Merge one row per order into the SCD Type 2 history; `touched` flags closed or added rows."""
    is_unchanged = """(s.amount = w.amount AND s.status = w.status
               AND s.order_date IS NOT DISTINCT FROM w.order_date)"""
    return f"""(
        WITH stored AS MATERIALIZED (FROM {history}), won AS MATERIALIZED (FROM {incoming})
        SELECT order_id, user_id, valid_from, s.amount, s.order_date, s.status, order_timestamp,
               CASE WHEN s.is_current AND NOT {is_unchanged} AND w.status IS NOT NULL
                    THEN 'closed' END AS touched,
               CASE WHEN touched IS NULL THEN s.valid_to ELSE {run_time} END AS valid_to,
               s.is_current AND touched IS NULL AS is_current, s.load_id
        FROM (SELECT COLUMNS(lambda name: name != 'touched') FROM stored) s
        LEFT JOIN won w USING (order_id, user_id)
        UNION ALL
        SELECT order_id, user_id, {run_time}, amount, order_date, status, ingestion_time,
               'added', NULL, true, load_id
        FROM won w
        WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.order_id = w.order_id
                          AND s.user_id = w.user_id AND s.is_current AND {is_unchanged}))"""


def with_cents(relation: str) -> str:
    """Add the amount in cents as `cents`, and also as `earned` for completed orders."""
    return f"""(
        SELECT *, CASE WHEN isfinite(amount)
                       THEN (amount::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT END AS cents,
               CASE WHEN status = 'completed' THEN cents END AS earned
        FROM {relation})"""


def build_history(valid_from_expr: str) -> str:
    """Build the SCD Type 2 history from valid Kafka rows, effective from `valid_from_expr`."""
    return f"""
        WITH counted AS (
            SELECT *, {valid_from_expr} AS valid_from FROM {valid_orders("bronze_kafka")}
            QUALIFY row_number() OVER (
                PARTITION BY order_id, user_id, valid_from ORDER BY {OFFSET_PRECEDENCE}) = 1),
        opening AS (
            SELECT * FROM counted
            QUALIFY (amount, status, order_date) IS DISTINCT FROM lag((amount, status, order_date))
                OVER (PARTITION BY order_id, user_id ORDER BY valid_from))
        SELECT order_id, user_id, valid_from, amount, order_date, status,
               lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current,
               (row_number() OVER w)::INT AS version_no
        FROM opening WINDOW w AS (PARTITION BY order_id, user_id ORDER BY valid_from)"""


PRODUCED_TIME = r"""
    CASE WHEN regexp_full_match(produced_at,
                  '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
         THEN try_cast(produced_at AS TIMESTAMPTZ) END"""
EVENT_TIME = f"coalesce({PRODUCED_TIME}, ingestion_time)"

FEEDS = """(
    SELECT 'bronze_kafka' AS table_name, * FROM bronze_kafka
    UNION ALL BY NAME SELECT 'bronze_api' AS table_name, * FROM bronze_api
    UNION ALL BY NAME SELECT 'bronze_files' AS table_name, * FROM bronze_files)"""
TOPIC_WATERMARK = watermark_for("'bronze_kafka'")
UNPROCESSED_ROWS = (
    f"(SELECT * FROM bronze_kafka WHERE ingestion_time > {TOPIC_WATERMARK})"
)
CURRENT_ORDERS = with_cents("(SELECT * FROM silver_orders WHERE is_current)")
DATED_ORDERS = f"""(SELECT *, date_trunc('month', order_date)::DATE AS order_month
             FROM {CURRENT_ORDERS} WHERE order_date IS NOT NULL)"""
