"""Tests for landing jobs under restarts, source failures and schema evolution."""

import json
from datetime import date
from email import message_from_string
from io import BytesIO
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.response import addinfourl

import pyarrow as pa
import pytest
from pyarrow import orc, parquet

from strata.functions.times import utc
from strata.jobs import api_landing, bronze, file_landing, silver, topic_landing
from strata.jobs.failures import RunFailedError
from strata.queries import landing
from strata.sources.broker import Broker, Topic
from strata.sources.endpoints import Answer, Endpoint, ask
from strata.sources.secrets import MissingSettingError
from strata.sources.streams import FileSource
from tests import made_up
from tests.compare import records, collect_sorted_tuples
from tests.restarts import stopped


def publish_messages(spark, topic_dir, offsets, payload=made_up.VALID_ORDER.encode()):
    messages = [
        dict(
            kafka_partition=0,
            kafka_offset=offset,
            broker_time=utc(2025, 4, 1),
            payload=payload,
        )
        for offset in offsets
    ]
    made_up.make_dataframe(spark, "topic_messages", messages).write.parquet(
        str(topic_dir), mode="append"
    )
    return topic_landing.recorded_topic(spark, str(topic_dir))


def test_restart_does_not_duplicate_written_batch(spark, warehouse, tmp_path):
    messages_df = publish_messages(spark, tmp_path / "topic", [1, 5])
    with stopped("after", "bronze_kafka"):
        topic_landing.land_topic(
            warehouse, messages_df, clock=lambda: utc(2025, 4, 1, 23, 59)
        )
    messages_df = publish_messages(spark, tmp_path / "topic", [9])
    topic_landing.land_topic(warehouse, messages_df, clock=lambda: utc(2025, 4, 2))

    assert collect_sorted_tuples(warehouse.read("bronze_kafka"), "kafka_offset") == [
        (1,),
        (5,),
        (9,),
    ]
    partitions = warehouse.table("bronze_kafka").folder.names("ingestion_date=*")
    assert partitions == ["ingestion_date=2025-04-01", "ingestion_date=2025-04-02"]


def test_dead_letters_preserve_raw_payload(spark, warehouse, tmp_path):
    topic_landing.collect_dead_letters(
        warehouse, publish_messages(spark, tmp_path / "topic", [1], b"\x80\xff")
    )
    dead_letters = collect_sorted_tuples(
        warehouse.read("dead_letters"), "fault", "payload"
    )
    assert dead_letters == [("malformed", b"\x80\xff")]


def test_create_tables_is_idempotent_and_metrics_are_appended(
    spark, warehouse, tmp_path
):
    bronze.create_tables(warehouse)
    bronze.log_metrics(warehouse, utc(2025, 4, 1))
    topic_landing.land_topic(
        warehouse, publish_messages(spark, tmp_path / "topic", [1, 2])
    )
    bronze.create_tables(warehouse)
    bronze.log_metrics(warehouse, utc(2025, 4, 2))
    metrics_df = warehouse.read("ingestion_metrics").where(
        "table_name = 'bronze_kafka'"
    )
    assert collect_sorted_tuples(metrics_df, "record_count") == [(0,), (2,)]


# The credentials and hosts below are dummy test values.
KAFKA_CONNECTION = dict(
    servers="broker.invalid:9092", topic="orders", username="me", password='p"w\\'
)


def test_broker_options_authenticate_and_skip_expired_offsets():
    options = Broker(**KAFKA_CONNECTION).reader_options()
    jaas_config = options["kafka.sasl.jaas.config"]
    assert jaas_config.endswith('required username="me" password="p\\"w\\\\";')
    assert (options["failOnDataLoss"], options["startingOffsets"]) == (
        "false",
        "earliest",
    )
    assert "password" not in repr(Broker(**KAFKA_CONNECTION))


def test_plaintext_broker_does_not_require_credentials():
    broker = Broker("broker.invalid:9092", "orders", security_protocol="PLAINTEXT")
    assert "kafka.sasl.jaas.config" not in broker.reader_options()


@pytest.mark.parametrize("password", ["", "${BROKER_PASSWORD}"])
def test_landing_raises_on_missing_credentials(spark, snapshots, password):
    broker = Broker(**KAFKA_CONNECTION | {"password": password})
    with pytest.raises(MissingSettingError, match="broker.password"):
        landing.land_live_topic(spark, snapshots["empty"], broker=broker)


def test_kafka_reader_uses_broker_options_and_tolerates_expired_offsets(
    spark, snapshots, tmp_path, monkeypatch
):
    connector_columns = ("partition", "offset", "timestamp", "value")
    stub_df = publish_messages(spark, tmp_path / "topic", [1, 2, 900]).toDF(
        *connector_columns
    )
    load_calls = []

    def fake_load(_reader, **options):
        load_calls.append(options)
        return stub_df

    monkeypatch.setattr(type(spark.readStream), "load", fake_load)
    broker = Broker(**KAFKA_CONNECTION)
    summary_df = landing.land_live_topic(spark, snapshots["empty"], broker=broker)
    assert load_calls == [{"format": "kafka"} | broker.reader_options()]
    assert collect_sorted_tuples(summary_df, "with_order_id", "skipped_offsets") == [
        (3, 897)
    ]


def test_endpoint_failure_is_isolated_and_extra_fields_are_preserved(warehouse):
    responses = {
        "good": Answer(
            200, "application/json", '[{"order_id": "a", "seller": {"id": 7}}, {}]'
        ),
        "idle": Answer(200, "application/json", "[]"),
        "down": Answer(),
    }
    endpoints = [Endpoint(name, f"https://{name}.invalid") for name in responses]
    for _ in range(2):
        report = api_landing.poll_and_land(
            warehouse,
            endpoints,
            utc(2025, 4, 1),
            lambda endpoint: responses[endpoint.name],
        )
    assert report.failures() == ["endpoint down: 1 of 1 polls failed"]
    endpoint_statuses = collect_sorted_tuples(
        report.endpoints(), "endpoint", "endpoint_ok"
    )
    assert endpoint_statuses == [("down", False), ("good", True), ("idle", True)]
    bronze_rows = collect_sorted_tuples(
        warehouse.read("bronze_api"), "order_id", "extra_fields"
    )
    assert bronze_rows == [("a", [("seller", '{"id":7}')]), (None, None)]


@pytest.mark.parametrize("table", ["api_responses", "bronze_shop_records"])
def test_interrupted_poll_is_ingested_exactly_once_after_restart(warehouse, table):
    def poll(order_id: str, *time_parts: int):
        response = Answer(
            200, "application/json", json.dumps({"order_id": order_id, "items": 2})
        )
        endpoints = [Endpoint("shop", "https://shop.invalid", typed_fields=True)]
        return api_landing.poll_and_land(
            warehouse, endpoints, utc(*time_parts), lambda _: response
        )

    with stopped("after", table):
        poll("first", 2025, 4, 1, 23, 58)
    assert poll("second", 2025, 4, 2, 0, 3).outcomes.count() == 2
    bronze_rows = collect_sorted_tuples(
        warehouse.read("bronze_shop_records"), "order_id", "items"
    )
    assert bronze_rows == [("first", 2), ("second", 2)]


def test_topic_failure_is_isolated_and_rerun_is_idempotent(spark, warehouse, tmp_path):
    publish_messages(spark, tmp_path / "east", [1, 2])
    topics = [
        Topic(name, f"bronze_{name}", recorded=f"{tmp_path}/{name}")
        for name in ("east", "gone")
    ]
    for _ in range(2):
        (failure,) = topic_landing.land_topics(warehouse, topics)
    assert failure.startswith("topic gone")
    bronze_rows = collect_sorted_tuples(
        warehouse.read("bronze_east"), "topic", "kafka_offset"
    )
    assert bronze_rows == [("east", 1), ("east", 2)]


def test_failed_polls_raise_in_strict_mode(spark, snapshots):
    with pytest.raises(RunFailedError, match="endpoint shop"):
        landing.api_poll_outcomes(spark, snapshots["odd"], strict=True)


@pytest.fixture
def server(monkeypatch):
    """Mock HTTP calls to return `statuses` in order, recording requests and retry delays."""
    state = SimpleNamespace(statuses=[], requests=[], pauses=[])

    def fake_urlopen(request, timeout):
        state.requests.append(
            (request.method, request.unredirected_hdrs.get("Authorization"))
        )
        status = state.statuses.pop(0)
        headers = message_from_string("content-type: application/json")
        if status is None:
            raise TimeoutError(timeout)
        if status >= 400:
            raise HTTPError(request.full_url, status, "refused", headers, None)
        return addinfourl(BytesIO('["é"]'.encode()), headers, request.full_url, status)

    monkeypatch.setattr("strata.sources.endpoints.urlopen", fake_urlopen)
    monkeypatch.setattr(
        "strata.sources.endpoints.time", SimpleNamespace(sleep=state.pauses.append)
    )
    return state


def test_request_sends_headers_and_is_skipped_if_secret_is_unresolved(server):
    server.statuses = [200]
    unresolved = Endpoint(
        "shop", "https://shop.invalid", headers={"Authorization": "Bearer ${KEY}"}
    )
    assert ask(unresolved) == Answer()
    resolved = Endpoint(
        "shop", "https://shop.invalid", "POST", {"Authorization": "Bearer made-up"}
    )
    assert ask(resolved) == Answer(200, "application/json", '["é"]')
    assert server.requests == [("POST", "Bearer made-up")]


@pytest.mark.parametrize(
    ("statuses", "pauses"),
    [
        ([None, 503, 200], [1, 2]),
        ([404], []),
        ([429] * 4, [1, 2, 4]),
        ([None] * 4, [1, 2, 4]),
    ],
)
def test_retries_only_transient_errors_up_to_limit(server, statuses, pauses):
    server.statuses = list(statuses)
    assert ask(Endpoint("shop", "https://shop.invalid")).http_status == statuses[-1]
    assert (server.statuses, server.pauses) == ([], pauses)


def test_endpoint_can_override_target_table(warehouse):
    endpoints = [
        Endpoint("shop", "https://shop.invalid"),
        Endpoint("kiosk", "https://kiosk.invalid", table="bronze_kiosk"),
    ]
    response = Answer(200, "application/json", "{}")
    api_landing.poll_and_land(warehouse, endpoints, utc(2025, 4, 1), lambda _: response)
    assert collect_sorted_tuples(warehouse.read("bronze_api"), "api_source") == [
        ("shop",)
    ]
    assert collect_sorted_tuples(warehouse.read("bronze_kiosk"), "api_source") == [
        ("kiosk",)
    ]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


def test_new_files_evolve_schema_and_are_ingested_once(warehouse, inbox):
    contents = [
        "order_id\na\n",
        "quantity,order_id\n2,b\n",
        "order_id,quantity\nc,a few\n",
    ]
    for i, content in enumerate(contents):
        (inbox / f"{i}.csv").write_text(content)
        file_landing.land_files(warehouse, FileSource(str(inbox)))
    file_landing.land_files(warehouse, FileSource(str(inbox)))
    bronze_rows = collect_sorted_tuples(
        warehouse.read("bronze_files"), "file_path", "order_id", "quantity"
    )
    assert bronze_rows == [
        ("0.csv", "a", None),
        ("1.csv", "b", "2"),
        ("2.csv", "c", "a few"),
    ]


def test_small_files_are_coalesced_on_ingestion(spark, warehouse, inbox):
    num_cores = spark.sparkContext.defaultParallelism
    # Each task reads up to 128 small files, so this input needs more tasks than there are cores.
    for i in range(140 * num_cores):
        (inbox / f"{i}.csv").write_text(f"order_id\n{i}\n")
    file_landing.land_files(warehouse, FileSource(str(inbox)))
    bronze_df = warehouse.read("bronze_files")
    assert bronze_df.count() == 140 * num_cores
    assert len(bronze_df.inputFiles()) <= num_cores


def test_malformed_csv_preserves_all_values(warehouse, inbox):
    (inbox / "a.csv").write_text("amount,first,second,,amount\ntbd,1,2,3,4,5,6\n")
    file_landing.land_files(warehouse, FileSource(str(inbox)))
    (row,) = records(warehouse.read("bronze_files"))
    assert json.loads(row["rescued_data"]) == {
        "amount": "tbd",
        "surplus_cells": ["5", "6"],
    }
    assert (row["first"], row["second"]) == ("1", "2")
    assert dict(row["extra_fields"]) == {"4:": "3", "5:amount": "4"}


@pytest.mark.parametrize("cache", ["kept", "lost"])
def test_csv_header_applies_to_all_file_splits(
    spark, warehouse, inbox, either_route, monkeypatch, cache
):
    if cache == "lost":
        # Disable caching so every step rereads the file, as it would after executor loss.
        monkeypatch.setattr(type(spark.range(0)), "persist", lambda df: df)
    (inbox / "big.csv").write_text(
        "status,order_id\n" + "".join(f"a,{n}\n" for n in range(3000))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        file_landing.land_files(warehouse, FileSource(str(inbox)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    bronze_rows = collect_sorted_tuples(
        warehouse.read("bronze_files"), "status", "order_id"
    )
    assert bronze_rows == sorted((("a", str(n)) for n in range(3000)), key=repr)


def test_source_failure_is_isolated_and_malformed_lines_are_rescued(warehouse, inbox):
    (inbox / "a.json").write_text('{"order_id": "a", "shop": 3}\n{"order_id": "cu\n')
    sources = [
        FileSource(str(inbox / "absent"), "csv", "bronze_files"),
        FileSource(str(inbox), "json", "bronze_partners"),
    ]
    (failure,) = file_landing.land_sources(warehouse, sources)
    assert "absent" in failure
    valid_row, truncated_row = collect_sorted_tuples(
        warehouse.read("bronze_partners"), "order_id", "shop", "rescued_data"
    )
    assert valid_row == ("a", "3", None)
    assert json.loads(truncated_row[2]) == {"line": '{"order_id": "cu'}


@pytest.mark.parametrize("writer", [parquet, orc], ids=["parquet", "orc"])
def test_ingests_columnar_files_with_different_schemas(warehouse, inbox, writer):
    source = FileSource(str(inbox), writer.__name__.removeprefix("pyarrow."))
    (inbox / "day=1").mkdir()
    (inbox / "empty").touch()
    batches = [
        {},
        {"a[1]": dict(order_id=7, amount=1e7, order_date=date(2025, 4, 1))},
        {
            "day=1/b": dict(order_id="b", amount="tbd", shop={"id": 3}),
            "c d": dict(order_id="c", amount=2),
            "e": dict(order_id="e", amount="1.50"),
        },
        {},
    ]
    for files in batches:
        for name, record in files.items():
            writer.write_table(pa.Table.from_pylist([record]), inbox / name)
        file_landing.land_files(warehouse, source)

    columns = ("file_path", "order_id", "amount", "order_date", "shop", "rescued_data")
    assert collect_sorted_tuples(warehouse.read("bronze_files"), *columns) == [
        ("a[1]", "7", 1e7, "2025-04-01", None, None),
        ("c d", "c", 2.0, None, None, None),
        ("day=1/b", "b", None, None, '{"id":3}', '{"amount":"tbd"}'),
        ("e", "e", 1.5, None, None, None),
    ]


def test_csv_header_cannot_override_reserved_silver_columns(warehouse, inbox):
    header = "order_id,user_id,amount,order_date,status,source_table,kafka_offset,error_message"
    (inbox / "a.csv").write_text(
        f"{header}\na,u,1,2025-01-01,failed,x,y,z\nb,,,,,x,y,z\n"
    )
    file_landing.land_files(warehouse, FileSource(str(inbox)))
    silver.refine(warehouse, utc(2025, 4, 1), ["bronze_files"])

    assert collect_sorted_tuples(warehouse.read("silver_orders"), "order_id") == [
        ("A",)
    ]
    (rejected,) = records(warehouse.read("quarantine"))
    assert rejected["error_message"] == "missing_user_id"
    assert {"x", "y", "z"} <= set(json.loads(rejected["original_data"]).values())


def test_schema_evolution_does_not_duplicate_quarantined_rows(warehouse, inbox):
    for day, content in enumerate(["order_id\na\na\n", "order_id,note\na,\n"], 1):
        (inbox / f"{day}.csv").write_text(content)
        file_landing.land_files(warehouse, FileSource(str(inbox)))
        silver.reprocess(warehouse, utc(2025, 4, day), ["bronze_files"])
    quarantined_rows = [
        json.loads(row)
        for (row,) in collect_sorted_tuples(
            warehouse.read("quarantine"), "original_data"
        )
    ]
    assert sorted(row["file_path"] for row in quarantined_rows) == [
        "1.csv",
        "1.csv",
        "2.csv",
    ]
