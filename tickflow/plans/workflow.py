"""Pipeline orchestration. Each stage runs incrementally and starts only after the previous one has succeeded."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickflow.errors import NoPartitionsError, TickflowError
from tickflow.plans.curate import CurateReport, curate_new
from tickflow.plans.ingest import IngestReport, ingest_new
from tickflow.plans.load import LoadReport, load_pending
from tickflow.plans.mart import DailyMart
from tickflow.plans.quality_gate import QualityGate
from tickflow.sources.curated_zone import CuratedZone
from tickflow.sources.raw_zone import Quarantine, RawZone
from tickflow.sources.warehouse import Warehouse

CURATE_ATTEMPTS = 2

_log = logging.getLogger(__name__)

# The publish stage returns the table name; the mart stage returns the refreshed partition paths.
StageReport = IngestReport | CurateReport | LoadReport | str | tuple[str, ...]


@dataclass(frozen=True)
class Lake:
    """The storage locations of one deployment. Bookmarks track which files each stage has processed."""

    inbox: str
    raw: RawZone
    quarantine: Quarantine
    curated: CuratedZone
    warehouse: Warehouse
    gate: QualityGate
    mart: DailyMart
    ingest_bookmark: str
    curate_bookmark: str

    @classmethod
    def at(cls, spark: SparkSession, root: str, namespace: str | None = None) -> "Lake":
        """Create a `Lake` with the standard directory layout under `root`."""
        warehouse = Warehouse(spark, f"{root}/warehouse", namespace)
        return cls(
            inbox=f"{root}/responses",
            raw=RawZone(spark, f"{root}/raw"),
            quarantine=Quarantine(spark, f"{root}/quarantine"),
            curated=CuratedZone(spark, f"{root}/curated"),
            warehouse=warehouse,
            gate=QualityGate(spark, f"{root}/gate"),
            mart=DailyMart(warehouse, f"{root}/mart"),
            ingest_bookmark=f"{root}/bookmarks/ingest",
            curate_bookmark=f"{root}/bookmarks/curate",
        )


@dataclass(frozen=True)
class StageOutcome:
    """The final state of a stage: SUCCEEDED with its report, FAILED with its error, or NOT_STARTED."""

    stage: str
    state: str
    attempts: int = 0
    report: StageReport | None = None
    error: str | None = None


class WorkflowError(TickflowError):
    """Raised when a stage fails on its final attempt. `outcomes` holds the state of every stage."""

    def __init__(self, outcomes: list[StageOutcome]):
        super().__init__(
            ", ".join(f"{outcome.stage} {outcome.state}" for outcome in outcomes)
        )
        self.outcomes = outcomes


def curate_then_load(lake: Lake) -> list[StageOutcome]:
    """Curate the new raw files, with one retry, and then load the partitions that changed."""
    return _run_stages(
        {"curate": partial(_curate, lake), "load": partial(_load, lake, None)}
    )


def run_cycle(
    lake: Lake,
    *,
    sources: DataFrame | None = None,
    publish: bool = False,
    gated: bool = False,
    refresh_mart: bool = False,
) -> list[StageOutcome]:
    """Process new response files from the inbox through the raw and curated zones into the fact table.

    With `sources`, response bodies are parsed using each provider's field names. With `publish`, the curated zone
    is registered in the warehouse's namespace. With `gated`, partitions that fail the quality gate stay pending.
    With `refresh_mart`, the mart is refreshed for the loaded days.
    """
    stages = {
        "ingest": partial(
            ingest_new,
            lake.inbox,
            lake.raw,
            lake.quarantine,
            lake.ingest_bookmark,
            sources=sources,
        ),
        "curate": partial(_curate, lake),
        "publish": publish and partial(lake.curated.publish, lake.warehouse.namespace),
        "load": partial(_load, lake, lake.gate if gated else None),
        "mart": refresh_mart and lake.mart.catch_up,
    }
    return _run_stages(
        {name: run_stage for name, run_stage in stages.items() if run_stage}
    )


def _curate(lake: Lake) -> CurateReport:
    return curate_new(lake.raw, lake.curated, lake.curate_bookmark)


def _load(lake: Lake, gate: QualityGate | None) -> LoadReport:
    try:
        return load_pending(lake.curated, lake.warehouse, gate=gate)
    except NoPartitionsError:
        # Curation has just succeeded, so an empty zone only means that no ticks have arrived yet.
        return LoadReport("skipped")


def _run_stages(stages: dict[str, Callable[[], StageReport]]) -> list[StageOutcome]:
    outcomes = {name: StageOutcome(name, "NOT_STARTED") for name in stages}
    for name, run_stage in stages.items():
        max_attempts = CURATE_ATTEMPTS if name == "curate" else 1
        for attempt in range(1, max_attempts + 1):
            try:
                outcomes[name] = StageOutcome(name, "SUCCEEDED", attempt, run_stage())
                break
            except Exception as error:
                _log.warning(
                    "%s failed on attempt %d of %d: %s",
                    name,
                    attempt,
                    max_attempts,
                    error,
                )
                outcomes[name] = StageOutcome(name, "FAILED", attempt, error=str(error))
                if attempt == max_attempts:
                    raise WorkflowError(list(outcomes.values())) from error
    return list(outcomes.values())
