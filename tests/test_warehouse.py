"""Tests for warehouse tables: merges, file layout, length limits, and recovery from interrupted rewrites."""

from collections import Counter
from datetime import date
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    assert_rows,
    at,
    with_read_counter,
    list_data_files,
    rows_of,
)
from tickflow.errors import DestinationNotEmptyError
from tickflow.functions.days import UNDATED, Day
from tickflow.operators import merge
from tickflow.plans.load import bootstrap_warehouse
from tickflow.plans.mart import DailyMart
from tickflow.plans.repair import repair_fact
from tickflow.schemas import CURATED_TICK, LEDGER_ENTRY
from tickflow.sources.day_table import DayPartitionedTable
from tickflow.sources.warehouse import Warehouse
from tickflow.streaming.ticks import FactUpserter

TICK_LISTS = st.lists(
    st.tuples(
        st.sampled_from(["A", "a", "", None]),
        st.sampled_from([1.0, 2.0, None]),
        st.sampled_from([at(), None]),
    )
)


def list_partition_files(table: DayPartitionedTable, day: int) -> set[str]:
    return {file for file in list_data_files(table.root) if f"/day={day}/" in file}


@settings(max_examples=12, deadline=None, derandomize=True)
@given(TICK_LISTS, TICK_LISTS, st.booleans())
def test_upsert_equals_delete_by_key_then_insert(ticks, fact, batch, nulls_match):
    batch_keys = {
        (symbol, time)
        for symbol, _, time in batch
        if nulls_match or None not in (symbol, time)
    }
    retained_rows = [
        (symbol, price, time)
        for symbol, price, time in fact
        if (symbol, time) not in batch_keys
    ]
    assert_rows(
        merge.upsert(ticks(*fact), ticks(*batch), nulls_match=nulls_match),
        retained_rows + batch,
    )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse, ticks):
    warehouse.append(ticks(("A", 1.0, at(1)), ("A", 1.0, at(2)), ("B", 1.0, at(2))))
    unaffected_files = list_partition_files(warehouse.fact, 1)
    batch = [("A", 2.0, at(2)), ("A", 3.0, at(2)), ("A", 4.0, at(3))]
    warehouse.upsert(ticks(*batch))
    assert list_partition_files(warehouse.fact, 1) == unaffected_files
    catalog_df = spark.table(warehouse.fact_table).select(
        "symbol", "price", "timestamp"
    )
    assert_rows(catalog_df, [("A", 1.0, at(1)), ("B", 1.0, at(2)), *batch])


def test_streaming_upsert_rewrites_partition_only_if_existing_row_changes(
    spark, warehouse, frame, tmp_path
):
    job = FactUpserter(spark, str(tmp_path / "inbox"), str(tmp_path / "job"), warehouse)

    def run_batch(*versions):
        rows = [
            (symbol, price, time, "file", written_at)
            for symbol, price, time, written_at in versions
        ]
        frame(rows, CURATED_TICK).write.mode("append").parquet(job.inbox)
        job.catch_up()
        return [list_partition_files(warehouse.fact, day) for day in (1, 2, 3, 4)]

    before = run_batch(*(("A", 0.0, at(day), at(5)) for day in (1, 2, 3, 4)))
    stale_row = ("A", 9.0, at(1), at(4))
    unchanged_rows = [("A", 0.0, at(day), at(6)) for day in (2, 3)]
    after = run_batch(
        stale_row,
        *unchanged_rows,
        ("NEW", 1.0, at(3), at(6)),
        ("A", -0.0, at(4), at(6)),
    )
    assert (
        after[:2] == before[:2]
        and after[2] > before[2]
        and after[3].isdisjoint(before[3])
    )
    expected = [
        *(("A", "0.0", at(day)) for day in (1, 2, 3)),
        ("NEW", "1.0", at(3)),
        ("A", "-0.0", at(4)),
    ]
    assert_rows(
        job.result().withColumn("price", F.col("price").cast("string")), expected
    )


def test_insert_only_batch_reads_version_and_fact_tables_once(
    spark, warehouse, frame, tmp_path, monkeypatch
):
    job = FactUpserter(spark, str(tmp_path / "inbox"), str(tmp_path / "job"), warehouse)
    job.apply(frame([("A", 1.0, at(), "file", at())], CURATED_TICK), 0)
    read_rows = DayPartitionedTable.rows
    counters = {
        table: spark.sparkContext.accumulator(0)
        for table in (job.versions, warehouse.fact)
    }
    monkeypatch.setattr(
        DayPartitionedTable,
        "rows",
        lambda table, *days: with_read_counter(
            read_rows(table, *days), counters[table]
        ),
    )
    job.apply(
        frame(
            [("B", NAN, at(), "file", at()), (None, 1.0, at(), "file", at())] * 2,
            CURATED_TICK,
        ),
        1,
    )
    assert [counter.value for counter in counters.values()] == [1, 1]
    assert_rows(job.result(), [("A", 1.0, at()), ("B", NAN, at())])


@pytest.mark.parametrize("repeats", [[], [("B", -0.0, at()), ("B", 3.0, at())]])
def test_reloading_partition_inserts_all_new_rows_unchanged(warehouse, ticks, repeats):
    existing_rows = [("A", 1.0, at()), (None, 1.0, at())] * 2
    rows = [
        *existing_rows,
        ("B", -0.0, at()),
        ("", None, at()),
        (None, NAN, None),
        *repeats,
    ]
    warehouse.append(ticks(*existing_rows))
    for batch in (rows, rows, []):
        warehouse.upsert_again(ticks(*batch), [Day.of(at()), UNDATED])
    assert sorted(map(repr, rows_of(warehouse.fact.rows()))) == sorted(
        map(repr, rows_of(ticks(*rows)))
    )


def test_inserting_new_keys_preserves_existing_files(warehouse, ticks):
    warehouse.append(ticks(("A", 1.0, at()), (None, 1.0, at())))
    existing_files = list_data_files(warehouse.fact.root)
    assert (
        warehouse.insert_new(
            ticks(
                ("A", 2.0, at()), (None, 1.0, at()), ("B", 1.0, at()), ("B", 2.0, at())
            )
        )
        == 3
    )
    assert existing_files < list_data_files(warehouse.fact.root)


def test_partition_reads_as_empty_after_all_rows_are_deleted(spark, warehouse, ticks):
    warehouse.append(ticks(("A", 1.0, at(1)), ("A", 1.0, at(2)), ("A", 1.0, None)))
    unaffected_files = list_partition_files(warehouse.fact, 2)
    for _ in range(2):
        warehouse.delete_keys(
            ticks(("A", None, at(1)), (None, 1.0, at(2)), ("A", 1.0, None))
        )
        assert_rows(warehouse.fact.rows(), [("A", 1.0, at(2)), ("A", 1.0, None)])
    assert spark.table(warehouse.fact_table).count() == 2
    assert list_partition_files(warehouse.fact, 2) == unaffected_files


def test_crash_during_partition_overwrite_causes_no_data_loss(
    warehouse, ticks, monkeypatch
):
    warehouse.append(ticks(("A", 1.0, at()), ("ONLY-HERE", 1.0, at())))

    def crash_after_deleting(table, days, rows):
        for file in list_data_files(table.root):
            (Path(table.root) / file).unlink()
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(DayPartitionedTable, "_overwrite", crash_after_deleting)
        warehouse.upsert(ticks(("A", 2.0, at())))
    for price in (2.0, 3.0):
        warehouse.upsert(ticks(("A", price, at())))
    warehouse.fact.recover()
    assert_rows(warehouse.fact.rows(), [("A", 3.0, at()), ("ONLY-HERE", 1.0, at())])


def test_append_ignores_uncommitted_files_from_killed_job(warehouse, ticks):
    orphaned_task_dir = (
        f"{warehouse.fact.root}/_temporary/0/task_202501010000_0001_m_000000"
    )
    ticks(("A", 1.0, at())).write.parquet(
        f"{orphaned_task_dir}/year=2025/month=1/day=1"
    )
    warehouse.append(ticks(("A", 1.0, at())))
    assert_rows(warehouse.fact.rows(), [("A", 1.0, at())])


def test_fact_files_are_sorted_and_range_partitioned_with_skewed_timestamps_split(
    spark, warehouse, monkeypatch
):
    epoch_seconds = F.when(F.col("id") % 3 == 0, 50_000).otherwise(
        F.pmod(F.xxhash64("id"), F.lit(200_000))
    )
    df = spark.range(0, 60_000, numPartitions=16).select(
        F.lit("A").alias("symbol"),
        F.lit(1.0).alias("price"),
        F.timestamp_seconds(epoch_seconds).alias("timestamp"),
    )
    monkeypatch.setattr("tickflow.sources.day_table._MAX_FILE_ROWS", 8_000)
    assert warehouse.append(df) == 60_000
    files = [
        pq.ParquetFile(Path(warehouse.fact.root) / file)
        for file in list_data_files(warehouse.fact.root)
    ]
    file_timestamps = [
        file.read()["timestamp"].cast("int64").to_pylist() for file in files
    ]
    assert all(column == sorted(column) for column in file_timestamps)
    assert all(
        earlier[1] <= later[0]
        for earlier, later in pairwise(sorted((t[0], t[-1]) for t in file_timestamps))
    )
    assert max(map(len, file_timestamps)) < 12_000
    assert all(
        file.metadata.row_group(0).column(2).statistics.has_min_max for file in files
    )


def test_read_range_prunes_partitions(warehouse, ticks):
    warehouse.append(
        ticks(
            *(("A", 1.0, at(day, hour)) for day in (1, 2, 3) for hour in (0, 12)),
            ("A", 1.0, None),
        )
    )
    range_df = warehouse.read_range(at(2, 12), at(3))
    assert_rows(range_df, [("A", 1.0, at(2, 12))])
    assert {
        Day.from_path(file.rpartition("/")[0]) for file in range_df.inputFiles()
    } == {Day(2025, 1, 2)}


@pytest.mark.parametrize("write", [Warehouse.stage, Warehouse.append, Warehouse.upsert])
def test_rejects_symbol_over_length_limit_including_trailing_spaces(
    warehouse, ticks, write
):
    with pytest.raises(Exception, match="symbol has more than 20 characters"):
        write(warehouse, ticks(("A" * 20 + " ", 1.0, at())))
    assert warehouse.fact.rows().isEmpty() and warehouse.staging().isEmpty()


def test_bootstrap_skips_rows_exceeding_length_limits(warehouse, ticks, frame):
    df = ticks(("Å" * 20, 1.0, at()), ("A" * 21, 1.0, at()))
    bootstrap_warehouse(
        warehouse,
        fact=df,
        staged=df,
        ledger=frame([("p" * 500, None), ("p" * 501, None)], LEDGER_ENTRY),
    )
    assert [
        table.count()
        for table in (warehouse.fact.rows(), warehouse.staging(), warehouse.ledger())
    ] == [1, 1, 1]
    with pytest.raises(DestinationNotEmptyError):
        bootstrap_warehouse(warehouse, fact=df)


def test_reopening_warehouse_restores_dropped_catalog_entries(
    spark, warehouse, ticks, tmp_path
):
    warehouse.append(ticks(("A", 1.0, at())))
    warehouse.record_loads({Day(2025, 1, 1): 7})
    spark.sql(f"DROP NAMESPACE {warehouse.namespace} CASCADE")
    reopened = Warehouse(spark, str(tmp_path / "warehouse"))
    assert_rows(spark.table(reopened.fact_table), [("A", 1.0, at(), 2025, 1, 1)])
    assert_rows(reopened.ledger().drop("loaded_at"), [("year=2025/month=1/day=1/", 7)])


def test_repairs_fact_table_in_place(warehouse, ticks):
    row_counts = Counter(
        {("A", 1.0, at()): 3, ("A", 2.0, at()): 1, (None, None, None): 2}
    )
    warehouse.append(ticks(*row_counts.elements()))
    report_df = repair_fact(warehouse.fact.read(), warehouse)
    assert {row[:3]: row[6] for row in rows_of(report_df)} == row_counts
    assert_rows(warehouse.fact.rows(), row_counts)


def test_mart_rewrites_only_affected_partitions_and_drops_bars_without_ticks(
    warehouse, ticks, tmp_path
):
    warehouse.append(ticks(("A", 1.0, at(1)), ("A", 2.0, at(2))))
    mart = DailyMart(warehouse, str(tmp_path / "mart"))
    mart.refresh()
    unaffected_files = list_partition_files(mart.bars, 1)
    mart.upsert(ticks(("A", -1.0, at(2))))
    assert_rows(mart.bars.rows(), [("A", date(2025, 1, 1), 1.0, 1.0, 1.0, 1.0, 1)])
    assert list_partition_files(mart.bars, 1) == unaffected_files
