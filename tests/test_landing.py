"""Compare topic, API and file ingestion against a pure Python reference implementation."""

import csv
import json
import re
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from strata.functions.times import utc
from strata.plans import polls
from strata.queries import landing
from tests.compare import assert_same_rows, records
from tests.made_up import write_topic_and_api_snapshot

TEXT_FIELDS = ("order_id", "user_id", "order_date", "status")
DECLARED_TYPES = dict.fromkeys((*TEXT_FIELDS, "_ingested_at"), "string") | {
    "amount": "number"
}
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
MALFORMED = object()
INFERRED_TYPES = {
    ("integer",): "bigint",
    ("decimal",): "double",
    ("decimal", "integer"): "double",
    ("boolean",): "boolean",
    ("date",): "date",
}


@pytest.fixture(params=["sf0.01", "odd", "empty"])
def folder(request, snapshots, data_root) -> str:
    return snapshots.get(request.param) or str(data_root / request.param)


def stored(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def parse_json(text: bytes | str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(
            text.decode() if isinstance(text, bytes) else text,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return MALFORMED


def json_type(value) -> str:
    return JSON_TYPES.get(type(value), "number")


def as_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_json_object(text) -> dict:
    document = parse_json(text)
    return document if isinstance(document, dict) else {}


def extract_order(fields: dict) -> dict:
    raw_amount = fields.get("amount")
    amount = float(raw_amount) if json_type(raw_amount) == "number" else None
    return {name: as_text(fields.get(name)) for name in TEXT_FIELDS} | {
        "amount": amount
    }


def position(message: dict) -> dict:
    return {name: message[name] for name in ("kafka_partition", "kafka_offset")}


def drop_landing_time(df) -> list[dict]:
    rows = records(df)
    for row in rows:
        ingestion_time = row.pop("ingestion_time")
        assert row.pop("ingestion_date") == ingestion_time.date()
        assert row.pop("processing_time", ingestion_time) == ingestion_time
    return rows


def test_topic_orders(spark, folder):
    expected = [
        position(message)
        | extract_order(fields := parse_json_object(message["payload"]))
        | dict(
            produced_at=as_text(fields.get("_ingested_at")),
            source_system="kafka",
            load_id=None,
        )
        for message in stored(folder, "topic_messages")
    ]
    assert_same_rows(
        drop_landing_time(landing.land_topic_orders(spark, folder)), expected
    )


def offsets_of(messages: list[dict]) -> dict:
    offsets = [message["kafka_offset"] for message in messages]
    return dict(
        kafka_partition=messages[0]["kafka_partition"],
        row_count=len(offsets),
        first_offset=min(offsets),
        last_offset=max(offsets),
        with_order_id=sum(
            parse_json_object(m["payload"]).get("order_id") is not None
            for m in messages
        ),
    )


def test_topic_restart(spark, folder):
    grouped_messages = defaultdict(list)
    for message in stored(folder, "topic_messages"):
        run_no = 1 if message["broker_time"] < utc(2025, 4, 11) else 2
        grouped_messages[run_no, message["kafka_partition"]].append(message)
    expected = [
        offsets_of(messages) | {"run_no": key[0]}
        for key, messages in grouped_messages.items()
    ]
    assert_same_rows(landing.land_topic_restart(spark, folder), expected)


def test_multiple_topics(spark, folder):
    expected = []
    for message in stored(folder, "topic_messages"):
        topic = "west" if message["kafka_partition"] % 2 else "east"
        fields = parse_json_object(message["payload"])
        run_no = (
            1 if topic == "east" and message["broker_time"] < utc(2025, 4, 11) else 2
        )
        metadata = dict(table_name=f"bronze_{topic}", topic=topic, run_no=run_no)
        order = extract_order(fields) | dict(
            produced_at=as_text(fields.get("_ingested_at"))
        )
        expected.append(position(message) | metadata | order)
    assert_same_rows(landing.land_many_topics(spark, folder), expected)


def test_continuous_ingestion_consumes_backlog(spark, folder):
    messages_by_partition = defaultdict(list)
    for message in stored(folder, "topic_messages"):
        messages_by_partition[message["kafka_partition"]].append(message)
    expected = [
        row
        | {
            "skipped_offsets": row["last_offset"]
            - row["first_offset"]
            + 1
            - row["row_count"]
        }
        for row in map(offsets_of, messages_by_partition.values())
    ]
    assert_same_rows(landing.land_live_topic(spark, folder), expected)
    assert not spark.streams.active


def test_dead_letters(spark, folder):
    expected = []
    for message in stored(folder, "topic_messages"):
        payload = message.pop("payload")
        fields = parse_json_object(payload)
        bad_fields = [
            n
            for n in sorted(DECLARED_TYPES)
            if json_type(fields.get(n)) not in (DECLARED_TYPES[n], "null")
        ]
        faults = {
            "no_payload": not payload,
            "malformed": parse_json(payload) is MALFORMED,
            "not_object": not isinstance(parse_json(payload), dict),
            "wrong_type": bad_fields,
        }
        if fault := next((name for name, applies in faults.items() if applies), None):
            size = None if payload is None else len(payload)
            expected.append(
                message
                | dict(
                    fault=fault,
                    bad_fields=",".join(bad_fields) or None,
                    payload_bytes=size,
                )
            )
    assert_same_rows(landing.topic_dead_letters(spark, folder), expected)


def test_schema_drift(spark, folder):
    occurrences = defaultdict(list)
    for message in stored(folder, "topic_messages"):
        for name, value in parse_json_object(message["payload"]).items():
            occurrences[name, json_type(value)].append(message["broker_time"])
    expected = [
        dict(
            field_name=name,
            json_type=field_type,
            message_count=len(timestamps),
            first_seen=min(timestamps),
            last_seen=max(timestamps),
            declared=name in DECLARED_TYPES
            and field_type in (DECLARED_TYPES[name], "null"),
        )
        for (name, field_type), timestamps in occurrences.items()
    ]
    assert_same_rows(landing.payload_schema_drift(spark, folder), expected)


def test_topic_backlog(spark, folder):
    ingested_offsets, backlog = {}, defaultdict(list)
    for row in sorted(
        stored(folder, "bronze_kafka"), key=lambda row: row["kafka_offset"]
    ):
        ingested_offsets[row["kafka_partition"]] = row["kafka_offset"]
    for message in stored(folder, "topic_messages"):
        if message["kafka_offset"] > ingested_offsets.get(
            message["kafka_partition"], -1
        ):
            backlog[message["kafka_partition"]].append(message)

    def summarize_backlog(partition: int, messages: list[dict]) -> dict:
        last_ingested = ingested_offsets.get(partition)
        first_pending = min(message["kafka_offset"] for message in messages)
        return dict(
            kafka_partition=partition,
            landed_offset=last_ingested,
            waiting_messages=len(messages),
            waiting_since=min(message["broker_time"] for message in messages),
            skipped_offsets=(
                None if last_ingested is None else first_pending - last_ingested - 1
            ),
        )

    expected = [summarize_backlog(*entry) for entry in backlog.items()]
    assert_same_rows(landing.topic_backlog(spark, folder), expected)


def classify_poll(poll: dict) -> tuple[str, list | None]:
    if poll["http_status"] is None:
        return "no_response", None
    if poll["http_status"] >= 400:
        return "http_error", None
    if "application/json" not in (poll["content_type"] or ""):
        return "not_json", None
    match parse_json(poll["body"]):
        case [*api_records] | {"data": api_records}:
            pass
        case document if document is MALFORMED:
            return "invalid_json", None
        case document:
            api_records = [document]
    if not isinstance(api_records, list) or not all(
        isinstance(record, dict) for record in api_records
    ):
        return "bad_shape", None
    return "landed" if api_records else "empty", api_records


def test_poll_outcomes(spark, folder):
    classified_polls = [
        (poll, *classify_poll(poll)) for poll in stored(folder, "api_responses")
    ]
    failed_endpoints = {
        poll["endpoint"]
        for poll, _, api_records in classified_polls
        if api_records is None
    }
    expected = [
        dict(
            poll_id=poll["poll_id"],
            endpoint=poll["endpoint"],
            outcome=outcome,
            succeeded=api_records is not None,
            record_count=None if api_records is None else len(api_records),
            endpoint_ok=poll["endpoint"] not in failed_endpoints,
        )
        for poll, outcome, api_records in classified_polls
    ]
    assert_same_rows(landing.api_poll_outcomes(spark, folder), expected)


def test_json_parsing_matches_python_on_mutated_payloads(spark, tmp_path):
    # This order and all of its mutations are synthetic test data.
    order = r'{"order_id": "a\"1", "amount": -1.5, "status": [true, {"k": "["}], "x": {"y": null}}'
    payloads = {
        text[:index] + replacement + text[index + deleted_chars :]
        for text in (order, f'{{"data": [{order}, {{}}]}}', f"[{order}]")
        for index in range(len(text))
        for replacement in ("", *'"\\,:]}{[\n')
        for deleted_chars in (0, 1, 999)
    }
    folder = write_topic_and_api_snapshot(tmp_path, *payloads)
    for check in (
        test_poll_outcomes,
        test_dead_letters,
        test_topic_orders,
        test_schema_drift,
    ):
        check(spark, folder)


def test_api_outages(spark, folder):
    expected, open_outages = [], {}
    responses = stored(folder, "api_responses")
    for poll in sorted(
        responses, key=lambda poll: (poll["fetched_at"], poll["poll_id"])
    ):
        endpoint = poll["endpoint"]
        fetched_at = poll["fetched_at"]
        if classify_poll(poll)[1] is None:
            new_outage = dict(
                endpoint=endpoint,
                first_failed_at=fetched_at,
                failed_polls=0,
                recovered_at=None,
            )
            outage = open_outages.setdefault(endpoint, new_outage)
            outage.update(
                last_failed_at=fetched_at, failed_polls=outage["failed_polls"] + 1
            )
        elif endpoint in open_outages:
            expected.append(open_outages.pop(endpoint) | {"recovered_at": fetched_at})
    assert_same_rows(
        landing.api_outage_periods(spark, folder), [*expected, *open_outages.values()]
    )


@pytest.mark.parametrize("long_from", [polls.LONG_ANSWER_RECORDS, 2])
def test_api_orders(spark, folder, monkeypatch, long_from):
    monkeypatch.setattr(polls, "LONG_ANSWER_RECORDS", long_from)
    expected = []
    for poll in stored(folder, "api_responses"):
        fetched_at = poll["fetched_at"].isoformat(timespec="microseconds")
        poll_metadata = dict(
            api_source=poll["endpoint"],
            api_fetched_at=fetched_at,
            load_id=f"api_{fetched_at}",
        )
        for record_no, record in enumerate(classify_poll(poll)[1] or [], 1):
            record_metadata = dict(
                poll_id=poll["poll_id"], record_no=record_no, source_system="api"
            )
            expected.append(extract_order(record) | poll_metadata | record_metadata)
    assert_same_rows(
        drop_landing_time(landing.land_api_orders(spark, folder)), expected
    )


def is_type_compatible(data_type: str, value) -> bool:
    return {
        "bigint": type(value) is int and abs(value) < 10**18,
        "double": json_type(value) == "number",
        "boolean": type(value) is bool,
        "string": True,
    }[data_type]


def test_typed_api_fields(spark, folder):
    rows_by_endpoint = defaultdict(list)
    for poll in stored(folder, "api_responses"):
        run_no = 1 if poll["fetched_at"] < utc(2025, 4, 11) else 2
        for record in classify_poll(poll)[1] or []:
            rows_by_endpoint[poll["endpoint"]].append((run_no, record))
    expected = []
    for endpoint, rows in rows_by_endpoint.items():
        names = {
            name
            for _, record in rows
            for name, value in record.items()
            if value is not None
        }
        for name in (names - {"", *TEXT_FIELDS}) | {"amount"}:
            values = [
                (run, record[name])
                for run, record in rows
                if record.get(name) is not None
            ]
            first_run = min((run for run, _ in values), default=1)
            first_run_values = [value for run, value in values if run == first_run]
            candidate_types = ("bigint", "double", "boolean", "string")
            inferred = next(
                t
                for t in candidate_types
                if all(is_type_compatible(t, v) for v in first_run_values)
            )
            data_type = "double" if name == "amount" else inferred
            valid_count = sum(
                is_type_compatible(data_type, value) for _, value in values
            )
            expected.append(
                dict(
                    endpoint=endpoint,
                    column_name=name,
                    data_type=data_type,
                    filled_rows=valid_count,
                )
                | dict(
                    rescued_rows=len(values) - valid_count,
                    missing_rows=len(rows) - len(values),
                )
            )
    assert_same_rows(landing.land_api_typed_fields(spark, folder), expected)


def split_nonempty_lines(file: dict) -> list[str]:
    return [
        line
        for line in re.split(r"\r?\n", file["content"].removeprefix("\ufeff"))
        if line
    ]


def csv_table(file: dict) -> tuple[list[str], list[list[str]]]:
    header, *body = [
        next(csv.reader([line])) for line in split_nonempty_lines(file)
    ] or [[]]
    return header, body


def parse_csv_orders(file: dict) -> list[dict]:
    header, body = csv_table(file)
    rows = []
    for cells in body:
        fields = {name: cell for name, cell in zip(header, cells) if cell}
        is_number = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", fields.get("amount", ""))
        rescued = len(cells) > len(header) or ("amount" in fields and not is_number)
        rows.append(
            {name: fields.get(name) for name in TEXT_FIELDS}
            | dict(
                amount=float(fields["amount"]) if is_number else None, rescued=rescued
            )
        )
    return rows


def read_csv_files(folder: str) -> list[dict]:
    return [
        file for file in stored(folder, "landing_files") if file["file_format"] == "csv"
    ]


def test_csv_orders(spark, folder):
    actual = drop_landing_time(landing.land_csv_files(spark, folder))
    assert all(
        (row.pop("rescued_data") is not None) == row["rescued"] for row in actual
    )
    expected = [
        row | dict(file_path=file["file_path"], source_system="cloud_files")
        for file in read_csv_files(folder)
        for row in parse_csv_orders(file)
    ]
    assert_same_rows(actual, expected)


def test_file_schema_evolution(spark, folder):
    runs_by_column, non_null_counts, total_rows = defaultdict(set), Counter(), 0
    for file in read_csv_files(folder):
        header, body = csv_table(file)
        total_rows += len(body)
        non_null_counts.update(
            name for cells in body for name, cell in zip(header, cells) if cell
        )
        for name in set(header) - {"", "amount", *TEXT_FIELDS}:
            runs_by_column[name].add(1 if file["modified_at"] < utc(2025, 4, 13) else 2)
    expected = [
        dict(column_name=n, first_run=min(runs_by_column[n]))
        | dict(
            filled_rows=non_null_counts[n], null_rows=total_rows - non_null_counts[n]
        )
        for n in runs_by_column
    ]
    assert_same_rows(landing.land_files_new_columns(spark, folder), expected)


def test_file_sources(spark, folder):
    expected = []
    for file in stored(folder, "landing_files"):
        if file["file_format"] == "csv":
            rows = parse_csv_orders(file)
        else:
            rows = [
                extract_order(parse_json_object(line))
                for line in split_nonempty_lines(file)
            ]
        non_null_counts = {
            f"with_{n}": sum(r[n] is not None for r in rows)
            for n in ("order_id", "amount")
        }
        metadata = {name: file[name] for name in ("file_path", "file_format")}
        expected.append(metadata | non_null_counts | {"row_count": len(rows)})
    assert_same_rows(landing.land_file_sources(spark, folder, strict=True), expected)


def kind_of(cell: str) -> str:
    patterns = {
        "integer": "-?[0-9]{1,18}",
        "decimal": r"-?[0-9]+\.[0-9]+",
        "boolean": "true|false",
    }
    for cell_type, pattern in patterns.items():
        if re.fullmatch(pattern, cell.lower()):
            return cell_type
    try:
        return "date" if date.fromisoformat(cell).isoformat() == cell else "text"
    except ValueError:
        return "text"


def test_schema_inference(spark, folder):
    file_counts = Counter()
    type_counts = defaultdict(Counter)
    for header, body in map(csv_table, read_csv_files(folder)):
        file_counts.update(set(header) - {""})
        for name, cell in (
            pair for cells in body for pair in zip(header, cells) if pair[1]
        ):
            type_counts[name][kind_of(cell)] += 1
    expected = [
        {
            f"{t}_cells": type_counts[name][t]
            for t in ("integer", "decimal", "boolean", "date", "text")
        }
        | dict(column_name=name, file_count=count)
        | dict(
            inferred_type=INFERRED_TYPES.get(tuple(sorted(type_counts[name])), "string")
        )
        for name, count in file_counts.items()
    ]
    assert_same_rows(landing.file_schema_inference(spark, folder), expected)


def test_typed_file_columns(spark, folder):
    values_by_file_column = defaultdict(list)
    observed_types = defaultdict(dict)
    for file in read_csv_files(folder):
        header, body = csv_table(file)
        for index, name in enumerate(header):
            values = [row[index] for row in body if index < len(row) and row[index]]
            run_no = 1 if file["modified_at"] < utc(2025, 4, 13) else 2
            observed_types[name].setdefault(run_no, set()).update(map(kind_of, values))
            if values and name not in ("", *TEXT_FIELDS):
                values_by_file_column[file["file_path"], name] += values
    expected = {}
    for (path, name), values in values_by_file_column.items():
        first_run_types = tuple(sorted(observed_types[name][min(observed_types[name])]))
        data_type = (
            "double"
            if name == "amount"
            else INFERRED_TYPES.get(first_run_types, "string")
        )
        valid_values = [
            c
            for c in values
            if data_type in ("string", INFERRED_TYPES.get((kind_of(c),)))
        ]
        if data_type == "double":
            valid_values = [
                cell for cell in values if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell)
            ]
        total = None
        if valid_values and data_type not in ("string", "date"):
            total = sum(
                c.lower() == "true" if data_type == "boolean" else float(c)
                for c in valid_values
            )
        rescued_count = len(values) - len(valid_values)
        expected[path, name] = (
            data_type,
            len(valid_values),
            rescued_count,
            pytest.approx(total),
        )
    actual = landing.land_files_typed_columns(spark, folder).collect()
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected


def test_duplicate_files(spark, folder):
    expected, first_path_by_content = [], {}
    files = stored(folder, "landing_files")
    for file in sorted(
        files, key=lambda file: (file["modified_at"], file["file_path"])
    ):
        original_path = first_path_by_content.setdefault(
            file["content"], file["file_path"]
        )
        record_count = len(split_nonempty_lines(file)) - (file["file_format"] == "csv")
        if record_count > 0 and original_path != file["file_path"]:
            duplicate = {name: file[name] for name in ("file_path", "modified_at")}
            expected.append(
                duplicate | dict(record_count=record_count, original_path=original_path)
            )
    assert_same_rows(landing.landing_file_copies(spark, folder), expected)
