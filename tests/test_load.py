"""Tests for warehouse loads: pending partition detection, reruns, interruptions, backfills and the quality gate."""

from datetime import date

import pytest

from tests.support import (
    assert_rows,
    at,
    with_read_counter,
    list_data_files,
    open_duckdb_snapshot,
    rows_of,
)
from tickflow.errors import NoPartitionsError
from tickflow.functions.days import UNDATED, Day, with_date_parts
from tickflow.operators.partitions import build_partition_inventory
from tickflow.plans.load import (
    LoadReport,
    LoadStep,
    backfill,
    load_latest,
    load_pending,
    bootstrap_warehouse,
)
from tickflow.plans.quality_gate import QualityGate
from tickflow.queries.loading import list_partitions
from tickflow.queries.shared_sql import date_parts, partition_path
from tickflow.schemas import CURATED_TICK, LEDGER_ENTRY

OVERLONG_SYMBOL = "L" * 21


def path(day: int) -> str:
    return Day(2025, 1, day).path


def test_load_is_idempotent_and_reloads_partitions_with_new_data(
    curated, warehouse, ticks
):
    rows = [
        ("A", 1.0, at(1)),
        ("A", 1.0, at(2)),
        ("A", 1.0, at(2)),
        (None, 1.0, at(2)),
        ("A", 1.0, None),
    ]
    curated.append(ticks(*rows, (OVERLONG_SYMBOL, 1.0, at(2))))
    assert load_pending(curated, warehouse) == LoadReport(
        "loaded", (UNDATED.path, path(1), path(2)), 5, 1
    )

    files_before = list_data_files(warehouse.fact.root)
    ledger_before = rows_of(warehouse.ledger())
    assert load_pending(curated, warehouse) == LoadReport("skipped")
    assert list_data_files(warehouse.fact.root) == files_before
    assert_rows(warehouse.ledger(), ledger_before)

    curated.append(ticks(("B", 2.0, at(2))))
    assert load_pending(curated, warehouse) == LoadReport("loaded", (path(2),), 4, 1)
    assert_rows(warehouse.fact.rows(), [*rows, ("B", 2.0, at(2))])
    assert_rows(warehouse.set_aside.rows(), [(OVERLONG_SYMBOL, 1.0, at(2))])
    assert warehouse.staging().isEmpty()


def test_partition_is_rewritten_only_when_existing_key_changes(
    curated, warehouse, ticks
):
    rows, file_sets = [], []
    for new_rows in (
        [("A", 1.0, at()), (None, 1.0, at())],
        [("A", 2.0, at(1, 1))],
        [("A", 1.0, at())],
    ):
        curated.append(ticks(*new_rows))
        load_pending(curated, warehouse)
        assert_rows(warehouse.fact.rows(), rows := rows + new_rows)
        file_sets.append(list_data_files(warehouse.fact.root))
    assert file_sets[0] < file_sets[1] and not file_sets[1] & file_sets[2]


@pytest.mark.parametrize("last_step", LoadStep)
def test_rerun_completes_interrupted_load(curated, warehouse, ticks, last_step):
    bootstrap_warehouse(
        warehouse,
        fact=ticks(("A", 1.0, at()), ("B", 1.0, at())),
        staged=ticks(("LEFTOVER", 1.0, at())),
    )
    curated.append(ticks(("A", 2.0, at()), (None, 3.0, at())))

    def interrupt_load(step):
        if step == last_step:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_pending(curated, warehouse, on_step=interrupt_load)
    assert warehouse.ledger().count() == (last_step == LoadStep.LEDGER_WRITTEN)
    load_pending(curated, warehouse)
    assert_rows(
        warehouse.fact.rows(), [("A", 2.0, at()), ("B", 1.0, at()), (None, 3.0, at())]
    )
    assert (warehouse.ledger().count(), warehouse.staging().count()) == (1, 0)


def test_partition_stays_pending_when_file_arrives_during_load(
    curated, warehouse, ticks
):
    curated.append(ticks(("A", 1.0, at())))

    def add_file(step):
        if step == LoadStep.STAGED:
            curated.append(ticks(("B", 1.0, at())))

    load_pending(curated, warehouse, on_step=add_file)
    assert load_pending(curated, warehouse).partitions == (path(1),)
    assert_rows(warehouse.fact.rows(), [("A", 1.0, at()), ("B", 1.0, at())])


def test_ledger_entries_without_fingerprint_fall_back_to_file_timestamps(
    curated, warehouse, ticks, frame
):
    curated.append(ticks(("A", 1.0, at(1)), ("A", 1.0, at(2))))
    warehouse.append_ledger(
        frame([(path(1), at(3)), (path(2), at(100_000))], LEDGER_ENTRY)
    )
    assert load_pending(curated, warehouse).partitions == (path(1),)


def test_latest_partition_is_selected_by_date_and_loaded_once(
    curated, warehouse, ticks
):
    curated.append(ticks(("A", 1.0, None)))
    with pytest.raises(NoPartitionsError):
        load_latest(curated, warehouse)
    curated.append(ticks(("A", 1.0, at(9)), ("A", 2.0, at(10)), ("A", 3.0, at(0))))
    assert load_latest(curated, warehouse) == LoadReport("loaded", (path(10),), 1)
    assert load_latest(curated, warehouse) == LoadReport("skipped")
    assert_rows(warehouse.fact.read(), [("A", 2.0, at(10), 2025, 1, 10)])


def test_backfill_overwrites_partitions_in_range_even_without_curated_data(
    curated, warehouse, ticks
):
    warehouse.append(ticks(*(("STALE", 1.0, at(day)) for day in (1, 2, 3))))
    curated.append(
        ticks(("A", 1.0, at(1)), ("A", 2.0, at(2)), (OVERLONG_SYMBOL, 2.0, at(2)))
    )
    for _ in range(2):
        report = backfill(curated, warehouse, date(2025, 1, 2), date(2025, 1, 4))
        assert report == LoadReport("loaded", (path(2),), 1, 1)
        assert_rows(warehouse.fact.rows(), [("STALE", 1.0, at(1)), ("A", 2.0, at(2))])
    assert load_pending(curated, warehouse).partitions == (path(1),)
    with pytest.raises(ValueError, match="after its end"):
        backfill(curated, warehouse, date(2025, 1, 2), date(2025, 1, 1))


def test_quality_gate_blocks_partition_until_error_rate_is_within_threshold(
    spark, curated, warehouse, ticks, tmp_path
):
    gate = QualityGate(spark, str(tmp_path / "gate"))
    curated.append(
        ticks(
            ("A", 1.0, at(1)),
            (" A", 0.0, at(2)),
            *(("A", 1.0, at(2, hour)) for hour in range(18)),
        )
    )
    report = load_pending(curated, warehouse, gate=gate)
    assert (report.partitions, report.held_back) == ((path(1),), (path(2),))
    assert_rows(gate.quarantine.rows(), [(" A", 0.0, at(2), True, True, False)])

    curated.append(ticks(("B", 1.0, at(2))))
    report = load_pending(curated, warehouse, gate=gate)
    assert (report.partitions, report.held_back) == ((path(2),), ())


def test_quality_gate_scans_input_only_for_totals_hot_keys_and_invalid_rows(
    spark, ticks, tmp_path
):
    duplicate_key_rows = [("A", 1.0, at()), ("A", None, at())]
    null_key_rows = [(None, 1.0, at()), ("A", 1.0, None)] * 2
    rows = [
        *duplicate_key_rows,
        *null_key_rows,
        ("", 1.0, at()),
        ("a", 1.0, at()),
        ("A", 1.0, at(2)),
    ]
    gate = QualityGate(spark, str(tmp_path / "gate"))
    read_counter = spark.sparkContext.accumulator(0)
    gate.check(with_read_counter(ticks(*rows), read_counter))
    assert read_counter.value == 3 * len(rows)
    gate.check(ticks())
    expected = [
        (at(1).date(), 6, 3, 1, 2, 5, False),
        (at(2).date(), 1, 0, 0, 0, 0, True),
        (None, 2, 0, 0, 0, 0, False),
    ]
    assert_rows(gate.report.rows(), expected)


def test_inventory_counts_files_and_rows_per_partition(spark, awkward_snapshot):
    expected = open_duckdb_snapshot(awkward_snapshot).sql(
        f"""SELECT {partition_path()} AS path, {date_parts()}, count(DISTINCT file_name), count(*), max(written_at),
            path = '{path(10)}' FROM curated_ticks GROUP BY 1, 2, 3, 4"""
    )
    assert_rows(
        list_partitions(spark, awkward_snapshot).drop("fingerprint"),
        expected.fetchall(),
    )


def test_fingerprint_ignores_row_order_and_detects_file_changes(frame):
    def compute_fingerprint(file_names: str) -> int:
        df = frame([("A", 1.0, None, name, at()) for name in file_names], CURATED_TICK)
        (partition,) = build_partition_inventory(with_date_parts(df)).collect()
        assert partition.is_latest is False
        return partition.fingerprint

    assert compute_fingerprint("aab") == compute_fingerprint("baa")
    assert (
        len({compute_fingerprint(names) for names in ("aab", "aa", "aabc", "abb")}) == 4
    )
