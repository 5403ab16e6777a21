"""End-to-end CLI tests, from synthetic transactions to logged predictions."""

import json
from pathlib import Path

import pytest

from spendcast import cli
from spendcast.plans import tables

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture
def run(warehouse):
    return lambda *args: cli.main(["--namespace", warehouse.namespace, *map(str, args)])


def test_pipeline_from_transaction_log_to_daily_predictions(run, warehouse, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps(
            {
                "ignore_columns": ["text_column"],
                "window_stride": "month",
                "days_lookahead": 90,
            }
        )
    )
    transactions_table = tables.SYNTHETIC_TRANSACTIONS
    assert run("synthesize", "--rows", 3000) == 0
    assert (
        run(
            "build-features",
            transactions_table,
            "--kind",
            "train_rolling",
            "--settings",
            settings_path,
        )
        == 0
    )
    assert run("train", tables.TRAINING, "--family", "linear") == 0
    assert run("daily", transactions_table) == 0
    assert (
        warehouse.read(tables.PREDICTIONS).count()
        == warehouse.read(tables.SCORING).count()
        > 0
    )
    assert (
        warehouse.read(tables.PREDICTIONS)
        .filter("datediff(lookahead_stop, lookahead_start) != 89")
        .isEmpty()
    )
    assert run("drop", tables.PREDICTIONS, "never_there") == 0
    assert not warehouse.exists(tables.PREDICTIONS)


@pytest.mark.slow
@pytest.mark.parametrize(
    ("line", "table"),
    [
        (
            "load-transactions {data}/transaction_log.parquet --settings {examples}/shop.yaml",
            tables.TRANSACTIONS,
        ),
        (
            "flatten-events {data}/web_events.parquet --spec {examples}/events.yaml",
            tables.WEB_TRANSACTIONS,
        ),
        (
            "prepare-orders {data}/retail_orders.parquet --regions {regions}",
            tables.ORDERS,
        ),
        (
            "load-predictions {data}/service_predictions.parquet",
            tables.CURRENT_PREDICTIONS,
        ),
        (
            "backfill {data}/transaction_log.parquet 2024-05-31 --settings {examples}/shop.yaml",
            tables.SCORING_HISTORY,
        ),
        ("stream-events {data}/web_events.parquet", "streamed_web_transactions"),
    ],
    ids=lambda value: value.split()[0],
)
def test_commands_write_output_tables_with_example_settings(
    run, warehouse, folders, tmp_path, line, table
):
    pytest.importorskip("yaml")
    regions_path = tmp_path / "regions.json"
    regions_path.write_text(json.dumps({"75": {"code": "R1"}}))
    paths = {
        "data": folders["small"],
        "examples": EXAMPLES_DIR,
        "regions": regions_path,
    }
    assert run(*(arg.format(**paths) for arg in line.split())) == 0
    assert not warehouse.read(table).isEmpty()


def test_user_error_prints_short_message_and_exits_nonzero(run, capsys):
    assert run("show", "missing") == 1
    assert capsys.readouterr().err.startswith(
        "spendcast show: LookupError: There is no table missing"
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert command in capsys.readouterr().out
