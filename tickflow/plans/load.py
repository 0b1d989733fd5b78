"""The load stage: load curated partitions into the fact table via staging.

Every load runs the same steps, ordered so that a rerun can complete an interrupted load from the stored tables
alone. Staging is overwritten, so stale rows are never loaded. Whole days are merged with null-safe key matching, so
the merge is idempotent. The ledger is written after the fact table, so it never records an incomplete load.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickflow.errors import NoPartitionsError
from tickflow.functions.days import UNDATED, Day, days_between, in_days
from tickflow.functions.rules import fits_max_length, has_valid_symbol_length
from tickflow.operators.partitions import find_pending_partitions
from tickflow.plans.quality_gate import QualityGate
from tickflow.plans.reporting import logged
from tickflow.schemas import MAX_PARTITION_PATH_LENGTH
from tickflow.session import run_concurrently
from tickflow.sources.curated_zone import CuratedZone
from tickflow.sources.warehouse import Warehouse
from tickflow.sources.writers import require_no_partitions

_log = logging.getLogger(__name__)


class LoadStep(StrEnum):
    """The steps of a load, each marking a completed write."""

    STAGED = "staged"
    FACT_WRITTEN = "fact written"
    LEDGER_WRITTEN = "ledger written"


@dataclass(frozen=True)
class LoadReport:
    """The result of a load. `outcome` is `loaded`, or `skipped` if there were no partitions to load."""

    outcome: str
    partitions: tuple[str, ...] = ()
    loaded_rows: int = 0
    set_aside_rows: int = 0
    held_back: tuple[str, ...] = ()


def log_step(step: LoadStep) -> None:
    """Log a completed load step. This is the default progress callback."""
    _log.info("load: %s", step)


def discover_partitions(
    curated: CuratedZone, days: Collection[Day] | None = None
) -> dict[Day, int]:
    """Return the folder fingerprint of each curated partition, optionally restricted to `days`.

    Call this before reading any rows, so that a file arriving later leaves its partition pending.
    """
    curated.recover()
    return {
        day: summary.fingerprint for day, summary in curated.summaries(days).items()
    }


def find_pending_days(
    partitions: dict[Day, int], curated: CuratedZone, ledger: DataFrame
) -> dict[Day, bool]:
    """Map each pending partition from `discover_partitions` to whether this library has loaded it before.

    Changes are detected using the last recorded fingerprint, falling back to the last load time if there is none.
    """
    last_loads = (
        ledger.filter(
            F.col("partition_path").isin(*_partition_paths(partitions))
            & F.col("loaded_at").isNotNull()
        )
        .groupBy("partition_path")
        .agg(
            F.max_by(
                "fingerprint",
                F.when(F.col("fingerprint").isNotNull(), F.col("loaded_at")),
            )
        )
    )
    last_fingerprints = {
        Day.from_path(path): fingerprint for path, fingerprint in last_loads.collect()
    }
    unchanged_days = {
        day
        for day, fingerprint in last_fingerprints.items()
        if fingerprint == partitions[day]
    }
    if days_without_fingerprint := {
        day for day, fingerprint in last_fingerprints.items() if fingerprint is None
    }:
        changed_partitions = (
            find_pending_partitions(curated.versions(days_without_fingerprint), ledger)
            .select("partition_path")
            .collect()
        )
        unchanged_days |= days_without_fingerprint - {
            Day.from_path(path) for (path,) in changed_partitions
        }
    return {
        day: last_fingerprints.get(day) is not None
        for day in partitions
        if day not in unchanged_days
    }


@logged
def load_pending(
    curated: CuratedZone,
    warehouse: Warehouse,
    *,
    gate: QualityGate | None = None,
    on_step: Callable[[LoadStep], None] = log_step,
) -> LoadReport:
    """Upsert every partition that is new or has changed since its last load.

    With a quality `gate`, pending days are checked first, and those that fail stay pending. Raises
    `NoPartitionsError` if the curated zone is empty.
    """
    partitions = discover_partitions(curated)
    if not partitions:
        raise NoPartitionsError(f"no partition in {curated.root}")
    pending = find_pending_days(partitions, curated, warehouse.ledger())
    failed_days = []
    if gate and pending:
        gate.check(curated.rows(pending))
        failed_days = gate.failed_days(pending)
    partitions_to_load = {
        day: partitions[day] for day in pending if day not in failed_days
    }
    days_to_reload = [day for day in partitions_to_load if pending[day]]
    return replace(
        _upsert(partitions_to_load, curated, warehouse, on_step, days_to_reload),
        held_back=_partition_paths(failed_days),
    )


@logged
def load_latest(
    curated: CuratedZone,
    warehouse: Warehouse,
    *,
    on_step: Callable[[LoadStep], None] = log_step,
) -> LoadReport:
    """Upsert the latest dated partition, unless it already has a ledger entry.

    Use `load_pending` for earlier days and for files that arrive after the partition is loaded. Raises
    `NoPartitionsError` if no partition has a date.
    """
    newest_first = (
        discover_partitions(curated, [day])
        for day in reversed(curated.days())
        if day != UNDATED
    )
    latest = next(filter(None, newest_first), None)
    if not latest:
        raise NoPartitionsError(f"no dated partition in {curated.root}")
    is_new = (
        warehouse.ledger()
        .filter(F.col("partition_path").isin(*_partition_paths(latest)))
        .isEmpty()
    )
    return _upsert(latest if is_new else {}, curated, warehouse, on_step)


@logged
def backfill(
    curated: CuratedZone,
    warehouse: Warehouse,
    first: date,
    last: date,
    *,
    on_step: Callable[[LoadStep], None] = log_step,
) -> LoadReport:
    """Rebuild the fact partitions `first` through `last` from the curated zone, regardless of the ledger.

    Fact rows in that range with no curated counterpart are deleted, even for days with no curated data at all.
    """
    if first > last:
        raise ValueError(f"the range starts on {first}, after its end on {last}")
    days = days_between(first, last)
    partitions = discover_partitions(curated, days)
    return _load(
        partitions,
        curated,
        warehouse,
        lambda staged: warehouse.replace_days(days, staged),
        on_step,
    )


def bootstrap_warehouse(
    warehouse: Warehouse,
    *,
    fact: DataFrame | None = None,
    staged: DataFrame | None = None,
    ledger: DataFrame | None = None,
) -> None:
    """Populate a new warehouse from an existing one. Rows with over-length strings are dropped, never truncated."""
    jobs = []
    if fact is not None:
        require_no_partitions(warehouse.fact.folder)
        jobs.append(lambda: warehouse.append(fact.filter(has_valid_symbol_length())))
    if staged is not None:
        jobs.append(lambda: warehouse.stage(staged.filter(has_valid_symbol_length())))
    if ledger is not None:
        jobs.append(
            lambda: warehouse.append_ledger(
                ledger.filter(
                    fits_max_length("partition_path", MAX_PARTITION_PATH_LENGTH)
                )
            )
        )
    if jobs:
        run_concurrently(warehouse.spark, *jobs)


def stage_days(
    curated: CuratedZone, warehouse: Warehouse, days: Collection[Day]
) -> tuple[int, int]:
    """Stage `days`, routing rows with over-length symbols to `set_aside`. Return the staged and rejected counts."""
    ticks = curated.rows(days)
    observation = Observation()
    observed_ticks = ticks.observe(
        observation,
        F.count_if(has_valid_symbol_length()).alias("fit"),
        F.count_if(~has_valid_symbol_length()).alias("long"),
    )
    warehouse.stage(observed_ticks.filter(has_valid_symbol_length()))
    if observation.get["long"]:
        warehouse.set_aside.replace(days, ticks.filter(~has_valid_symbol_length()))
    return observation.get["fit"], observation.get["long"]


def _partition_paths(days: Collection[Day]) -> tuple[str, ...]:
    return tuple(day.path for day in sorted(days, key=lambda day: day.key))


def _upsert(
    partitions: dict[Day, int],
    curated: CuratedZone,
    warehouse: Warehouse,
    on_step: Callable[[LoadStep], None],
    days_to_reload: Collection[Day] = (),
) -> LoadReport:
    if not partitions:
        warehouse.clear_staging()
        return LoadReport("skipped")

    def merge(staged: DataFrame) -> None:
        new_days = partitions.keys() - days_to_reload
        warehouse.upsert(
            staged.filter(in_days(new_days)), nulls_match=True, days=new_days
        )
        if days_to_reload:
            warehouse.upsert_again(
                staged.filter(in_days(days_to_reload)), days_to_reload
            )

    return _load(partitions, curated, warehouse, merge, on_step)


def _load(
    partitions: dict[Day, int],
    curated: CuratedZone,
    warehouse: Warehouse,
    write_fact: Callable[[DataFrame], None],
    on_step: Callable[[LoadStep], None],
) -> LoadReport:
    staged_count, rejected_count = stage_days(curated, warehouse, partitions)
    on_step(LoadStep.STAGED)
    write_fact(warehouse.staging())
    on_step(LoadStep.FACT_WRITTEN)
    warehouse.record_loads(partitions)
    on_step(LoadStep.LEDGER_WRITTEN)
    warehouse.clear_staging()
    return LoadReport(
        "loaded", _partition_paths(partitions), staged_count, rejected_count
    )
