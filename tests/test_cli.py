"""Run each CLI command against a real warehouse and verify its exit code."""

import pytest

from strata import cli
from strata.functions.times import now
from strata.jobs.reports import REPORTS
from strata.sources.warehouse import Warehouse
from tests import made_up
from tests.compare import collect_sorted_tuples


def make_cli_runner(folder, settings: str):
    settings_file = folder / "settings.toml"
    settings_file.write_text(f'warehouse = "{folder}/warehouse"\n{settings}')
    return lambda *args: cli.main(["--settings", str(settings_file), *args])


@pytest.mark.usefixtures("spark")
def test_run_persists_results_before_exiting_with_failure(tmp_path, capsys):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    settings = (
        f'silver_feeds = ["bronze_files"]\nfile_sources = [{{ folder = "{inbox}" }}]'
    )
    strata = make_cli_runner(tmp_path, settings)

    header = "order_id,user_id,amount,order_date,status\n"
    (inbox / "1.csv").write_text(header + "a,u,12.5,2025-01-01,completed\n")
    assert strata("run") == 0
    (inbox / "2.csv").write_text(header + "b,u,2000000,2025-01-01,completed\n")
    assert strata("run") == 1
    capsys.readouterr()
    assert (
        strata("sql", "SELECT total_spent, customer_rank FROM view_ranked_customers")
        == 0
    )
    assert "2000012.5" in capsys.readouterr().out
    assert strata("check") == 1
    assert strata("land-topic") == 1


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return tmp_path_factory.mktemp("shop")


@pytest.fixture(scope="module")
def strata(spark, shop):
    """CLI runner for a warehouse seeded with a valid, a repairable and a malformed message."""
    repairable = made_up.VALID_ORDER.replace("a1", "a2").replace("failed", "canceled")
    messages = [
        dict(
            kafka_partition=0,
            kafka_offset=offset,
            broker_time=now(),
            payload=text.encode(),
        )
        for offset, text in enumerate([made_up.VALID_ORDER, repairable, "heartbeat"])
    ]
    made_up.make_dataframe(spark, "topic_messages", messages).write.parquet(
        f"{shop}/topic"
    )
    run = make_cli_runner(
        shop, f'recorded_topic = "{shop}/topic"\nnaming.gold = "dashboards"'
    )
    assert run("run") == 0
    return run


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("setup", "bronze_kafka"),
        ("land-topic", ""),
        ("dead-letters", ""),
        ("land-api", "endpoint_ok"),
        ("land-files", ""),
        ("silver --reprocess", ""),
        ("gold --since 2025-01-01", "view_hourly_trends"),
        ("monitor", "silver_orders is"),
        ("history checks", "unique:order_id"),
        ("history health", "freshness_minutes"),
        ("stream reject-rate", ""),
        ("learn segments 2025-04-03", ""),
        ("learn churn 2025-04-03", ""),
        ("learn failure-risk 2025-04-03", ""),
        ("learn forecast 2025-04-03", ""),
        ("as-of 9000-01-01", "A1"),
        ("restated 2025-04-03", "revenue_change"),
        ("repair", ""),
        ("backfill", ""),
        ("sort-out", ""),
        ("compact", ""),
        ("restore 9000-01-01", "version"),
        ("unused", ""),
    ],
)
def test_commands(strata, capsys, command, shown):
    capsys.readouterr()
    assert strata(*command.split()) == 0
    assert shown in capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_reports(spark, strata, tmp_path, name):
    assert strata("report", name, "--to", f"{tmp_path}/report") == 0
    assert spark.read.parquet(f"{tmp_path}/report").columns


def test_overdue_fails_until_stuck_orders_stream_has_run(strata):
    assert [strata("overdue"), strata("stream", "stuck-orders"), strata("overdue")] == [
        1,
        0,
        0,
    ]


def test_redrive_adds_repaired_order_to_silver(spark, strata, shop):
    assert strata("redrive") == 0
    silver_df = Warehouse(spark, f"{shop}/warehouse").read("silver_orders")
    assert collect_sorted_tuples(silver_df, "order_id", "status") == [
        ("A1", "failed"),
        ("A2", "cancelled"),
    ]
