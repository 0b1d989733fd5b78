"""End-to-end CLI tests, from ingesting quote responses to loading the warehouse."""

import json

import pytest

from tests.support import assert_rows, at, write_raw_file, make_raw_line
from tickflow.cli import main
from tickflow.schemas import CURATED_TICK, QUOTE_RESPONSE


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a function that runs a command, expanding `~` to `tmp_path`, and returns its parsed JSON report."""

    def run_command(command: str):
        assert main([arg.replace("~", str(tmp_path)) for arg in command.split()]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def test_pipeline_stages_run_individually(run, frame, warehouse, tmp_path):
    responses = [
        (1, 1, "feed", status, '{"symbol":"A","price":2}', at(), 5)
        for status in (200, 500)
    ]
    frame(responses, QUOTE_RESPONSE).write.parquet(str(tmp_path / "inbox" / "poll"))
    assert run("ingest --responses ~/inbox --raw ~/raw --quarantine ~/rejects") == {
        "accepted": 1,
        "rejected": 1,
    }
    assert (
        run("compact-raw --raw ~/raw --destination ~/packed")[0]["arrival_date"]
        == "2025-01-01"
    )
    assert run("curate --raw ~/packed --curated ~/loose") == {
        "raw_rows": 1,
        "kept_rows": 1,
    }
    assert (
        run("compact-curated --curated ~/loose --destination ~/curated")["rows_after"]
        == 1
    )
    assert run("publish --curated ~/curated --namespace cli") == {
        "table": "`cli`.`curated_prices`"
    }
    path_args = "--curated ~/curated --warehouse ~/warehouse"
    assert run(f"load-latest {path_args}")["outcome"] == "loaded"
    assert run(f"load {path_args} --gate ~/gate")["outcome"] == "skipped"
    assert (
        run(f"backfill {path_args} --first 2025-01-01 --last 2025-01-01")["loaded_rows"]
        == 1
    )
    assert run("mart --warehouse ~/warehouse --mart ~/mart") == {"bars": 1}
    assert_rows(warehouse.fact.rows(), [("A", 2.0, at())])


def test_workflow_reports_each_stage(run, raw):
    write_raw_file(raw, at(), make_raw_line("A", 1.0, at()))
    curate_result, load_result = run("curate-then-load --lake ~")
    assert (curate_result["state"], load_result["report"]["loaded_rows"]) == (
        "SUCCEEDED",
        1,
    )
    assert (
        run("maintain --lake ~ --keep-raw-from 2025-01-02")["raw"]["rows_before"] == 1
    )
    stages = [
        result["stage"] for result in run("cycle --lake ~ --publish --gated --mart")
    ]
    assert stages == ["ingest", "curate", "publish", "load", "mart"]


def test_warehouse_maintenance(run, ticks, frame, warehouse, tmp_path):
    ticks(("A", 1.0, at())).write.parquet(str(tmp_path / "batch"))
    frame([("A", 2.0, at(), "file", at())], CURATED_TICK).write.parquet(
        str(tmp_path / "inbox")
    )
    assert len(run("bootstrap --warehouse ~/warehouse --fact ~/batch")["tables"]) == 3
    run("merge --batch ~/batch --warehouse ~/warehouse --mode append")
    assert run("repair --warehouse ~/warehouse") == {"rows": 1}
    run("stream upsert --inbox ~/inbox --root ~/job --warehouse ~/warehouse")
    assert_rows(warehouse.fact.rows(), [("A", 2.0, at())])


def test_query_writes_result_to_parquet(spark, run, awkward_snapshot):
    report = run(f"query row_counts --snapshot {awkward_snapshot} --output ~/counts")
    assert spark.read.parquet(report["output"]).first().raw_rows == 450


def test_failure_prints_error_and_returns_nonzero_exit_code(spark, tmp_path, capsys):
    assert (
        main(
            [
                "curate",
                "--raw",
                str(tmp_path / "raw"),
                "--curated",
                str(tmp_path / "curated"),
            ]
        )
        == 1
    )
    assert "no tick is left" in capsys.readouterr().err
