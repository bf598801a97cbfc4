import shutil
from datetime import date

import pytest

from fundgauge import cli
from fundgauge.store.store import Store
from fundgauge.store.tables import FUND_METRICS
from tests.compare import assert_same_rows, run_reference_sql


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*arguments):
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_cli


def test_as_of_defaults_to_run_time_date():
    args = cli.parse_arguments(
        ["rate", "--store", "s", "--run-time", "2025-06-28 06:00"]
    )
    assert args.as_of == date(2025, 6, 28)


def test_query_command_writes_result(spark, run, tiny, tmp_path):
    run("query", "rsi_episodes", "--input", tiny, "--output", tmp_path / "result")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_reference_sql("rsi_episodes", tiny),
    )


def test_end_to_end_from_setup_to_ratings(run, tiny, tmp_path):
    store_args = ("--store", tmp_path / "store")
    assert "timestamp_ntz" in run(
        "setup", *store_args, "--import-from", tiny, "--default-funds"
    )
    assert "SPDR Gold Trust" in run("funds", *store_args)
    assert (
        run("metrics", *store_args, "--symbol", "ZQH000", "--rows", 3).count("ZQH000")
        == 3
    )
    assert "volatility_30d" in run(
        "train", *store_args, "--newest-rows", 500, "--trees", 3
    )
    assert "ZQH000" in run("predict", "ZQH000", *store_args)
    assert "2031-01-04" in run("rate", *store_args, "--as-of", "2031-01-04")
    assert "2031-01-04" in run("latest", *store_args)
    run("stream", "scores", *store_args, "--input", tiny)
    assert (tmp_path / "store" / "live_ratings").is_dir()


def test_setup_derives_bucket_count_from_imported_table_size(
    spark, run, tiny, tmp_path, monkeypatch
):
    monkeypatch.setattr("fundgauge.store.store.BYTES_PER_BUCKET", 10_000)
    run("setup", "--store", tmp_path, "--import-from", tiny)
    assert Store(spark, tmp_path).table(FUND_METRICS).buckets > 1


def test_ingestion_and_maintenance_commands(run, tiny, tmp_path):
    store_args = ("--store", tmp_path / "store")
    last_week_args = ("--as-of", "2025-06-28", "--period", "5d")
    assert "ZQH000" in run("collect", *store_args, "--input", tiny, *last_week_args)
    assert run("superseded", *store_args) == ""
    for command in ("backfill", "collect-feed", "apply-updates", "append-scores"):
        run(command, *store_args, "--input", tiny)
    assert "metric_updates" in run("quarantine", *store_args)
    for folder in run("superseded", *store_args).splitlines():
        shutil.rmtree(folder)
    assert run("superseded", *store_args) == ""
    assert (
        run("metrics", *store_args, "--symbol", "ZQH000", "--show", 999).count("ZQH000")
        == 365
    )
