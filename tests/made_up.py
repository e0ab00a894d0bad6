"""Small test datasets. All IDs, payloads and malformed records are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from strata.functions.times import utc

NAN, INF = float("nan"), float("inf")

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_RAW_ORDER_COLUMNS = dict(
    order_id=_TEXT, user_id=_TEXT, amount=pa.float64(), order_date=_TEXT, status=_TEXT
)
_KAFKA_POSITION_COLUMNS = dict(kafka_partition=pa.int32(), kafka_offset=pa.int64())
_LINEAGE_COLUMNS = dict(
    ingestion_time=_TIME,
    ingestion_date=pa.date32(),
    source_system=_TEXT,
    processing_time=_TIME,
    load_id=_TEXT,
)
_SCD2_COLUMNS = dict(
    order_timestamp=_TIME, valid_from=_TIME, valid_to=_TIME, is_current=pa.bool_()
)
_RULE_SETTING_COLUMNS = dict.fromkeys(
    ("threshold", "min_value", "max_value", "max_age_hours"), pa.float64()
)

SNAPSHOT_COLUMNS = {
    "topic_messages": dict(
        _KAFKA_POSITION_COLUMNS, broker_time=_TIME, payload=pa.binary()
    ),
    "api_responses": dict(
        poll_id=pa.int64(),
        endpoint=_TEXT,
        fetched_at=_TIME,
        http_status=pa.int32(),
        content_type=_TEXT,
        body=_TEXT,
    ),
    "landing_files": dict(
        file_path=_TEXT, file_format=_TEXT, modified_at=_TIME, content=_TEXT
    ),
    "bronze_kafka": dict(
        _RAW_ORDER_COLUMNS,
        produced_at=_TEXT,
        **_KAFKA_POSITION_COLUMNS,
        **_LINEAGE_COLUMNS,
    ),
    "bronze_api": dict(
        _RAW_ORDER_COLUMNS, api_source=_TEXT, api_fetched_at=_TEXT, **_LINEAGE_COLUMNS
    ),
    "bronze_files": dict(
        _RAW_ORDER_COLUMNS, file_path=_TEXT, rescued_data=_TEXT, **_LINEAGE_COLUMNS
    ),
    "silver_orders": dict(
        _RAW_ORDER_COLUMNS,
        order_date=pa.date32(),
        **_SCD2_COLUMNS,
        processing_time=_TIME,
        load_id=_TEXT,
    ),
    "silver_marks": dict(
        source_table=_TEXT, last_processed_time=_TIME, updated_at=_TIME
    ),
    "quality_rules": dict(
        rule_id=pa.int64(),
        table_name=_TEXT,
        current_only=pa.bool_(),
        check_kind=_TEXT,
        column_name=_TEXT,
        **_RULE_SETTING_COLUMNS,
    ),
    "sla_rules": dict(
        sla_id=pa.int64(),
        table_name=_TEXT,
        timestamp_column=_TEXT,
        max_age_minutes=pa.int32(),
    ),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named snapshot table's schema; missing fields are null."""
    return pa.Table.from_pylist(rows, pa.schema(SNAPSHOT_COLUMNS[table_name]))


def make_dataframe(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet snapshot and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SNAPSHOT_COLUMNS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_topic_and_api_snapshot(folder, *payloads: str) -> str:
    """Write a snapshot with each payload as both a Kafka message and an API response."""
    timestamp = utc(2025, 4, 1)
    message = dict(kafka_partition=0, broker_time=timestamp)
    response = dict(
        endpoint="shop",
        fetched_at=timestamp,
        http_status=200,
        content_type="application/json",
    )
    return write_snapshot(
        folder,
        topic_messages=[
            dict(message, kafka_offset=i, payload=text.encode())
            for i, text in enumerate(payloads)
        ],
        api_responses=[
            dict(response, poll_id=i, body=text) for i, text in enumerate(payloads)
        ],
    )


def landed(time: datetime, offset: int = 0, **fields) -> dict:
    """Build a Bronze row that is valid for any feed, with `fields` as overrides."""
    order = dict(
        order_id="A",
        user_id="U",
        amount=10.0,
        order_date="2025-01-01",
        status="pending",
    )
    source_metadata = dict(
        kafka_partition=0, kafka_offset=offset, api_source="shop", file_path="a.csv"
    )
    lineage = dict(
        ingestion_time=time, ingestion_date=time.date(), processing_time=time
    )
    return (
        order
        | source_metadata
        | lineage
        | dict(source_system="test", api_fetched_at="")
        | fields
    )


def version(valid_from: datetime, valid_to: datetime | None = None, **fields) -> dict:
    """Build a Silver SCD2 row for the default order in `landed`, with `fields` as overrides."""
    order = dict(order_id="A", user_id="U", amount=10.0, order_date=date(2025, 1, 1))
    timestamps = dict(
        order_timestamp=valid_from,
        valid_from=valid_from,
        valid_to=valid_to,
        processing_time=valid_from,
    )
    return (
        order
        | timestamps
        | dict(status="pending", is_current=valid_to is None)
        | fields
    )


VALID_ORDER = '{"order_id":"a1","user_id":"u1","amount":5,"order_date":"2025-04-02","status":"failed"}'

KAFKA_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"\x80\xfe",
    b'{"order_id": "\xff"}',
    *(
        text.encode()
        for text in (
            VALID_ORDER,
            f" \n{VALID_ORDER}\t",
            VALID_ORDER + " junk",
            VALID_ORDER * 2,
            f"{VALID_ORDER},{VALID_ORDER}",
            VALID_ORDER + "]",
            VALID_ORDER[:-1],
            VALID_ORDER.replace('"', "'"),
            f"[{VALID_ORDER}]",
            "null",
            "7",
            '"ok"',
            "{}",
            "heartbeat",
            '{"amount": NaN}',
            '{"order_id": "x", "amount": 01}',
            '{"order_id": "x",}',
            "{1: 2}",
            '1, "more": 2',
            '{"amount": 1.}',
            '{"amount": true, "order_id": "{}", "user_id": "\\u005b1]", "[k": ["[", 2, false]}',
            '{"order_id": "", "amount": "12.5", "status": null}',
            '{"order_id": 17, "user_id": true, "amount": "NaN", "order_date": [1, "é"]}',
            '{"status": {"z": 1.0, "a": null}, "amount": {"amount": 3}, "user_id": "after"}',
            '{"Order_ID": "x", "Status": "pending", "amount": 1e3, "_ingested_at": 1700000000}',
            '{"order_id": 1, "order_id": "last", "note": "x", "note": 2, "in": {"a": 1, "a": 2}}',
            '{"order_id": "\\u00e9\\n📦", "amount": -0.5, "": [], "a.b": false}',
        )
    ),
]

API_RESPONSE_BODIES = [
    None,
    "",
    "[]",
    "null",
    '"ok"',
    "<html>closed</html>",
    VALID_ORDER,
    f"[{VALID_ORDER},\n {VALID_ORDER}, {{}}]",
    f"[{VALID_ORDER}, null]",
    f"[{VALID_ORDER}, 3]",
    f"[[{VALID_ORDER}]]",
    f"[{VALID_ORDER}] []",
    f"[{VALID_ORDER}",
    json.dumps([VALID_ORDER]),
    f'{{"count": 1, "data": [{VALID_ORDER}], "order_id": "outer"}}',
    f'{{"data": {VALID_ORDER}}}',
    f'{{"Data": [{VALID_ORDER}]}}',
    '{"data": null}',
    '{"data": []}',
    '{"data": "[]"}',
    '[], "data": []',
    '[{"n": 1, "x": 2, "ok": true, "N": "1", "load_id": 3, "none": null, "": 1}, {"x": 2.0}]',
    '[{"n": 1.0, "x": "3", "ok": 1, "N": [], "none": 1234567890123456789, "amount": false}]',
    ' [{"order_id": 5, "amount": "1.5", "seller": {"id": 7}, "tag": 1, "tag": 2, "data": 1}] ',
]

_CSV_HEADER = "order_id,user_id,amount,order_date,status"
LANDING_FILES = {
    "plain.csv": f"{_CSV_HEADER}\na,u,1.50,2025-04-01,pending\na,u,1.50,2025-04-01,pending\n",
    "a/empty.csv": "",
    "a/blank.csv": "\r\n\n",
    "a/header only.csv": f"{_CSV_HEADER},unused\n",
    "a/day=1/crlf+100%.csv": "\ufeffstatus,amount,order_id\r\n\r\nfailed,-3,b\r\n ,,\r\nx,tbd,c",
    "_hidden/.late.csv": f"\n\n{_CSV_HEADER}\n{_CSV_HEADER}\nshort\n \nd,u,2,x,y,extra,\n{_CSV_HEADER}\n",
    "../up.csv": f'{_CSV_HEADER},note\n"e,1","""u""","1,5",,"","say ""hi"", 配達"\nf,u,7,,,"cut, of',
    "/names.csv": (
        "order_id,Status,file_path,a.b `c`,,batch,n\ng,X,p,q,r,TRUE,12\nh,,,,,false,1.5\n"
    ),
    "types.csv": "n,day,big\n-4,2025-02-28,1234567890123456789\n,2024-02-29,1\n",
    "注文" * 60 + ".csv": "n,day,big,flag,m\nx,2025-02-30,7,TRUE,1\n3,,,false,2\n",
    "later types.csv": "flag,m,amount\nyes,1.5,1e3\nfalse,4,\n",
    "lines.json": f'\ufeff{VALID_ORDER}\r\n\n{{"order_id": "cut\n[1]\n{{"amount": "tbd", "pos": 2}}',
    "none.json": "",
}
LANDING_FILES |= {
    "a/again.csv.gz": LANDING_FILES["plain.csv"],
    "a/header again.csv": LANDING_FILES["a/header only.csv"],
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with few keys and timestamps, so ties, boundary values and overlaps are common."""
    rng = random.Random(seed)

    def sample_value(common_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.12 else common_values)

    def make_boundary_times(*base_times: datetime) -> list[datetime]:
        minutes = (0, 15, 30, 60, 24 * 60, 48 * 60, -15, -24 * 60, -7 * 24 * 60)
        deltas = [
            timedelta(minutes=m, microseconds=us) for m in minutes for us in (0, 1)
        ]
        return [base_time + delta for base_time in base_times for delta in deltas]

    statuses = ["pending", "pending", "completed", "completed", "failed", "cancelled"]
    keys = [
        (f"O{i % 30}", sample_value([f"U{i % 17}"], ["CU-GUEST", "", "Ü"]))
        for i in range(48)
    ]
    keys += keys[:1] * 20
    load_times = make_boundary_times(
        utc(2025, 1, 1), utc(2025, 2, 1), utc(2025, 3, 1), utc(2025, 3, 28)
    )
    ingestion_events = rng.sample(
        [(p, o, t) for p in (0, 3) for o in range(400) for t in load_times], 600
    )

    def generate_bronze_row(partition: int, offset: int, time: datetime) -> dict:
        order_id, user_id = rng.choice(keys)
        produced_at = rng.choice(load_times).isoformat()
        return landed(
            time,
            offset if offset < 390 else offset * 10**9,
            kafka_partition=partition,
            order_id=sample_value(
                [order_id], [None, "", "  ", f" {order_id.lower()} ", "\tO1", "größe"]
            ),
            user_id=sample_value(
                [user_id], [None, " ", user_id.lower(), "\xa0U1", f"N{offset}"]
            ),
            amount=sample_value(
                [10.0, 10.0, 0.0, 1.005], [None, NAN, INF, -INF, -2.5, 2e6, 0.125]
            ),
            order_date=sample_value(
                ["2025-01-01", "2025-01-01", "2024-11-30"],
                [
                    None,
                    "",
                    "2025-02-30",
                    "2025-1-1",
                    " 2024-01-01",
                    "31/01/2025",
                    "2099-12-31",
                ]
                + [
                    "1970-01-01",
                    "2025-01-01\n",
                    "1999",
                    "2101-3-4T05",
                    "20250101",
                    "0000-01-01",
                ],
            ),
            status=sample_value(
                statuses, [None, "", " Completed ", "canceled", "pending\t", "terminé"]
            ),
            produced_at=sample_value(
                [produced_at, time.isoformat()],
                [
                    None,
                    "junk",
                    produced_at[:19],
                    produced_at[:19] + "Z",
                    produced_at[:19] + "-04:00",
                ],
            ),
            load_id=sample_value([None], ["replay"]),
        )

    def generate_feed_with_duplicates(events: list) -> list[dict]:
        rows = [generate_bronze_row(*event) for event in events]
        return rows + rng.choices(rows, k=len(rows) // 10)

    version_times = make_boundary_times(
        utc(2024, 3, 1), utc(2024, 10, 1), utc(2024, 12, 1), utc(2025, 1, 1)
    )
    version_keys = {
        (*rng.choice(keys[8:]), rng.choice(version_times)) for _ in range(300)
    }
    order_dates = [
        date(2024, 12, 1) + timedelta(n)
        for n in (0, -1, -7, -30, -31, -62, -200, 1, 29, 30)
    ]
    history = [
        version(
            valid_from,
            rng.choice(
                [None, rng.choice(version_times), valid_from + timedelta(minutes=15)]
            ),
            order_id=order_id,
            user_id=user_id,
            amount=sample_value(
                [10.0, 10.0, 0.01, 1.005], [NAN, -2.675, -10.0, 0.0, 3e9, 1e6]
            ),
            order_date=sample_value(
                order_dates + [date(2025, 1, 1)] * 4, [None, date(1970, 1, 1)]
            ),
            status=sample_value(statuses, ["Completed", "on_hold"]),
            order_timestamp=sample_value([valid_from], [None, utc(2025, 3, 20)]),
            is_current=rng.random() < 0.45,
        )
        for order_id, user_id, valid_from in sorted(version_keys)
    ]

    responses = [
        (200, "application/json; charset=utf-8", body) for body in API_RESPONSE_BODIES
    ] + [
        (None, None, None),
        (None, "application/json", "[]"),
        (400, "application/json", VALID_ORDER),
        (399, "application/json", VALID_ORDER),
        (200, "Application/JSON", VALID_ORDER),
        (200, None, VALID_ORDER),
    ]
    tables = [
        "silver_orders",
        "bronze_kafka",
        "bronze_api",
        "bronze_files",
        "api_responses",
    ]
    columns = [
        "order_id",
        "amount",
        "order_date",
        "load_id",
        "processing_time",
        "ingestion_date",
    ]
    edge_case_columns = ["Amount", "order_key", "valid_to", "http_status", "a`b"]
    return {
        "topic_messages": [
            dict(
                kafka_partition=i % 2,
                kafka_offset=i * 3,
                broker_time=utc(2025, 4, 10 + i % 3),
                payload=payload,
            )
            for i, payload in enumerate(KAFKA_PAYLOADS + KAFKA_PAYLOADS[5:7])
        ],
        "api_responses": [
            dict(
                poll_id=i,
                endpoint="calm" if response[2] == '{"data": []}' else "shop",
                fetched_at=utc(
                    2025, 4, 12 if "1.0" in str(response) else 2, 7, 5, 9, i % 2 * 120
                ),
                **dict(zip(("http_status", "content_type", "body"), response)),
            )
            for i, response in enumerate(responses)
        ],
        "landing_files": [
            dict(
                file_path=path,
                file_format="json" if path.endswith(".json") else "csv",
                modified_at=utc(2025, 4, 12 + i % 2),
                content=content,
            )
            for i, (path, content) in enumerate(LANDING_FILES.items())
        ],
        "bronze_kafka": generate_feed_with_duplicates(ingestion_events[:400]),
        "bronze_api": [
            row | {"load_id": rng.choice("xyz")}
            for row in generate_feed_with_duplicates(ingestion_events[400:500])
        ],
        "bronze_files": generate_feed_with_duplicates(
            ingestion_events[500:] + [(0, 0, time) for time in version_times * 2]
        ),
        "silver_orders": history,
        "silver_marks": [
            dict(source_table=name, last_processed_time=watermark, updated_at=watermark)
            for name, watermark in [
                ("bronze_kafka", utc(2025, 1, 1)),
                ("bronze_api", utc(2025, 6, 1)),
                ("retired", utc(2020, 1, 1)),
            ]
        ],
        "quality_rules": [
            dict(
                rule_id=i,
                table_name=sample_value(tables, ["sla_rules", "../x", "Silver_Orders"]),
                current_only=rng.choice([None, False, False, True]),
                check_kind=sample_value(
                    ["not_null", "unique", "range", "freshness"], ["Unique"]
                ),
                column_name=sample_value(columns, edge_case_columns),
                threshold=rng.choice([None, 0.5, 1.0]),
                min_value=rng.choice([None, 0.0, -10.0]),
                max_value=rng.choice([None, 1e6, INF]),
                max_age_hours=rng.choice([None, 0.0, 5000.0]),
            )
            for i in range(120)
        ],
        "sla_rules": [
            dict(
                sla_id=i,
                table_name=sample_value(tables, ["retired", "Bronze_Kafka"]),
                timestamp_column=sample_value(
                    columns[2:], ["Processing_Time", "valid_to"]
                ),
                max_age_minutes=rng.choice([0, 2880, 10**6]),
            )
            for i in range(40)
        ],
    }
