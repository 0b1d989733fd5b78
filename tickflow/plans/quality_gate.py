"""A data quality gate that determines which curated day partitions can be loaded."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.days import Day, collect_distinct_days
from tickflow.operators.quality import (
    QUALITY_FLAGS,
    evaluate_daily_quality,
    compute_daily_totals,
    find_invalid_ticks,
)
from tickflow.schemas import DATE_COLUMNS, TICK
from tickflow.session import cached
from tickflow.sources.day_table import DayPartitionedTable

_FLAGGED_TICK_SCHEMA = ", ".join([TICK, *(f"{flag} BOOLEAN" for flag in QUALITY_FLAGS)])
_DAILY_REPORT_SCHEMA = (
    "tick_date DATE, row_count BIGINT, bad_symbol_rows BIGINT, bad_price_rows BIGINT, repeated_key_rows BIGINT, "
    "flagged_rows BIGINT, passed BOOLEAN"
)


class QualityGate:
    """Stores daily check results in `report`, and invalid ticks with their quality flags in `quarantine`."""

    def __init__(self, spark: SparkSession, root: str, tolerated_percent: int = 5):
        self.report = DayPartitionedTable(
            spark, f"{root}/report", _DAILY_REPORT_SCHEMA, "tick_date"
        )
        self.quarantine = DayPartitionedTable(
            spark, f"{root}/quarantine", _FLAGGED_TICK_SCHEMA
        )
        self.tolerated_percent = tolerated_percent

    def check(self, ticks: DataFrame) -> None:
        """Run quality checks on complete days of ticks, overwriting any previous results for those days."""
        with cached(compute_daily_totals(ticks)) as totals:
            days = collect_distinct_days(totals)
            self.quarantine.replace(days, find_invalid_ticks(ticks))
            self.report.replace(
                days,
                evaluate_daily_quality(
                    totals, self.quarantine.rows(days), self.tolerated_percent
                ),
            )

    def failed_days(self, days: Collection[Day]) -> list[Day]:
        """Return the subset of `days` that failed their latest check."""
        return [
            Day(*row)
            for row in self.report.read(days)
            .filter(~F.col("passed"))
            .select(*DATE_COLUMNS)
            .collect()
        ]
