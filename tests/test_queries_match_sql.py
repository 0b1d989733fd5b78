"""Compare each query with its SQL equivalent, if any, in DuckDB on typical, edge-case and empty tables."""

from functools import partial

import pytest

from tests.support import assert_matches_sql, data_folder
from tickflow.errors import EmptyBatchError, NoPartitionsError
from tickflow.queries import discover_queries, get_equivalent_sql
from tickflow.session import run_concurrently

QUERIES = discover_queries()

EMPTY_INPUT_ERRORS = {
    "curate_ticks": EmptyBatchError,
    "require_non_empty": EmptyBatchError,
    "incremental_load": NoPartitionsError,
    "gated_load": NoPartitionsError,
    "load_latest_partition": NoPartitionsError,
    "load_restart_recovery": NoPartitionsError,
}


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_equivalent_sql(query)]
)
def test_query_matches_equivalent_sql(spark, awkward_snapshot, empty_snapshot, name):
    query = QUERIES[name]

    def check_snapshot(snapshot):
        if snapshot == empty_snapshot and name in EMPTY_INPUT_ERRORS:
            with pytest.raises(EMPTY_INPUT_ERRORS[name]):
                query(spark, snapshot)
            return
        try:
            assert_matches_sql(
                query(spark, snapshot), get_equivalent_sql(query), snapshot
            )
        except Exception as error:
            error.add_note(f"snapshot: {snapshot}")
            raise

    snapshots = [data_folder("sf0.01"), awkward_snapshot, empty_snapshot]
    run_concurrently(
        spark, *(partial(check_snapshot, snapshot) for snapshot in snapshots)
    )


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not get_equivalent_sql(query)]
)
def test_query_without_sql_returns_no_rows_for_empty_tables(
    spark, empty_snapshot, name
):
    assert QUERIES[name](spark, empty_snapshot).collect() == []
