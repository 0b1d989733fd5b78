"""Warehouse storage: a staging table, a time-sorted fact table and a ledger of loaded partitions."""

from collections.abc import Callable, Collection, Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.days import (
    Day,
    days_between,
    collect_distinct_days,
    in_days,
    with_date_parts,
)
from tickflow.functions.rules import fits_max_length
from tickflow.operators import merge
from tickflow.schemas import (
    DATE_PARTS,
    MAX_PARTITION_PATH_LENGTH,
    MAX_SYMBOL_LENGTH,
    TICK,
    TICK_COLUMNS,
)
from tickflow.session import cached, small_frame
from tickflow.sources import catalog
from tickflow.sources.day_table import DayPartitionedTable
from tickflow.sources.folders import Folder
from tickflow.sources.writers import appending

_TICK_DDL = f"symbol VARCHAR({MAX_SYMBOL_LENGTH}), price DOUBLE, timestamp TIMESTAMP"
_LEDGER_DDL = f"partition_path VARCHAR({MAX_PARTITION_PATH_LENGTH}), loaded_at TIMESTAMP, fingerprint BIGINT"


def _enforce_max_length(column: str, max_length: int) -> Column:
    """Return the column, failing the job if a value is too long. VARCHAR alone would trim trailing spaces to fit."""
    error_message = F.concat(
        F.lit(f"{column} has more than {max_length} characters: "), F.col(column)
    )
    return (
        F.when(fits_max_length(column, max_length), F.col(column))
        .otherwise(F.raise_error(error_message))
        .alias(column)
    )


def _validate_symbol_length(ticks: DataFrame) -> DataFrame:
    return ticks.select(
        _enforce_max_length("symbol", MAX_SYMBOL_LENGTH), "price", "timestamp"
    )


class Warehouse:
    """The warehouse stored under `root`. Initialization creates any missing objects and preserves existing data.

    Its three SQL tables are registered in `namespace`, which defaults to a name derived from the location. The tables
    are external, so a new application can recover their state even without a persistent metastore.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        folder = Folder(spark, root)
        self.spark = spark
        self.namespace = namespace or catalog.derive_namespace(folder)
        self.staging_table = catalog.qualify_table_name(self.namespace, "staged_prices")
        self.fact_table = catalog.qualify_table_name(self.namespace, "fact_prices")
        self.ledger_table = catalog.qualify_table_name(self.namespace, "load_ledger")
        self.fact = DayPartitionedTable(
            spark,
            f"{folder.path}/fact",
            TICK,
            time_clustered=True,
            on_write=self._publish_fact,
        )
        self.set_aside = DayPartitionedTable(spark, f"{folder.path}/set_aside", TICK)
        self._ledger_folder = Folder(spark, f"{folder.path}/ledger")

        catalog.create_namespace(
            spark, self.namespace, Folder(spark, f"{folder.path}/namespace")
        )
        staging_columns = f"{_TICK_DDL}, {DATE_PARTS}"
        catalog.create_external_table(
            Folder(spark, f"{folder.path}/staging"), self.staging_table, staging_columns
        )
        catalog.create_external_table(
            self._ledger_folder, self.ledger_table, _LEDGER_DDL
        )
        if catalog.create_external_table(
            self.fact.folder, self.fact_table, _TICK_DDL, by_day=True
        ):
            self._publish_fact(self.fact.days())

    def staging(self) -> DataFrame:
        """Read the staging table."""
        return self._current(self.staging_table)

    def stage(self, ticks: DataFrame) -> None:
        """Overwrite the staging table with `ticks`, discarding any rows left by an interrupted load."""
        with_date_parts(_validate_symbol_length(ticks)).write.insertInto(
            self.staging_table, overwrite=True
        )

    def clear_staging(self) -> None:
        """Truncate the staging table."""
        self.stage(small_frame(self.spark, [], TICK))

    def ledger(self) -> DataFrame:
        """Read the load ledger: `partition_path`, `loaded_at` and, where known, the `fingerprint` of the files."""
        return self._current(self.ledger_table)

    def record_loads(self, fingerprints: Mapping[Day, int | None]) -> None:
        """Append one ledger row per loaded partition, with the current timestamp."""
        records = [(day.path, fingerprint) for day, fingerprint in fingerprints.items()]
        loads = small_frame(
            self.spark, records, "partition_path STRING, fingerprint BIGINT"
        )
        self.append_ledger(
            loads.coalesce(1).withColumn("loaded_at", F.current_timestamp())
        )

    def append_ledger(self, entries: DataFrame) -> None:
        """Append ledger entries as is. `fingerprint` is optional, to support entries from other systems."""
        fingerprint = (
            F.col("fingerprint") if "fingerprint" in entries.columns else F.lit(None)
        )
        path = _enforce_max_length("partition_path", MAX_PARTITION_PATH_LENGTH)
        typed_entries = entries.select(
            path, "loaded_at", fingerprint.cast("long").alias("fingerprint")
        )
        appending(typed_entries).parquet(self._ledger_folder.path)
        self.spark.catalog.refreshTable(self.ledger_table)

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Read the fact rows in [`start`, `end`), pruning partitions and row groups outside the range."""
        inclusive_end = end - timedelta(microseconds=1)
        days = days_between(
            start.astimezone(UTC).date(), inclusive_end.astimezone(UTC).date()
        )
        return self.fact.rows(days).filter(
            (F.col("timestamp") >= start) & (F.col("timestamp") < end)
        )

    def append(self, ticks: DataFrame) -> int:
        """Append ticks to the fact table without checking for existing keys, and return the row count."""
        return self.fact.append(_validate_symbol_length(ticks))

    def upsert(
        self,
        batch: DataFrame,
        *,
        nulls_match: bool = False,
        days: Collection[Day] | None = None,
    ) -> None:
        """Delete the fact rows that share a key with `batch` and insert all rows of `batch`.

        Each key belongs to one day partition, so only the batch's `days` are read and rewritten. Pass them if known.
        """
        days = collect_distinct_days(batch) if days is None else days
        self.rewrite_days(
            days, lambda fact: merge.upsert(fact, batch, nulls_match=nulls_match)
        )

    def upsert_again(
        self, batch: DataFrame, days: Collection[Day], key_filter: Column | None = None
    ) -> None:
        """Upsert a batch on `days` with null-safe key matching, optimized for rows that may already be stored.

        Partitions in which no existing row changes keep their files, and only rows with new keys are appended. Each
        row of a growing partition is therefore written once, however often it is redelivered. `key_filter` is a
        predicate on the key that every batch row must satisfy, used to skip stored rows that cannot match.
        """

        def read_existing(target_days: Collection[Day]) -> DataFrame:
            return self.fact.rows(target_days).filter(
                F.lit(True) if key_filter is None else key_filter
            )

        self.fact.recover()
        dated_batch = with_date_parts(batch)
        with cached(merge.find_changed_keys(read_existing(days), batch)) as changes:
            updated_days = collect_distinct_days(changes.filter(F.col("fact_rows") > 0))
            append_only_days = set(days) - set(updated_days)
            new_keys = with_date_parts(changes).filter(in_days(append_only_days))
            (max_rows_per_key,) = new_keys.agg(F.max("batch_rows")).first()
            if max_rows_per_key == 1:
                # With one row per key, the diff already contains the full rows, so neither side is rescanned.
                self.append(new_keys)
            elif max_rows_per_key:
                new_rows = merge.anti_join_on_key(
                    dated_batch.filter(in_days(append_only_days)),
                    read_existing(append_only_days),
                    nulls_match=True,
                )
                with cached(new_rows):
                    self.append(new_rows)
        self.upsert(
            dated_batch.filter(in_days(updated_days)),
            nulls_match=True,
            days=updated_days,
        )

    def insert_new(self, batch: DataFrame) -> int:
        """Append the rows of `batch` whose key is not in the fact table as new files, and return the row count."""
        self.fact.recover()
        with cached(
            merge.anti_join_on_key(
                batch.select(*TICK_COLUMNS),
                self.fact.rows(collect_distinct_days(batch)),
            )
        ) as new_rows:
            return self.append(new_rows)

    def delete_keys(self, batch: DataFrame) -> None:
        """Delete the fact rows whose key is in `batch`. Only the partitions for those keys are rewritten."""
        keys = merge.select_non_null_keys(batch)
        self.rewrite_days(
            collect_distinct_days(keys), lambda fact: merge.anti_join_on_key(fact, keys)
        )

    def rewrite_days(
        self, days: Collection[Day], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the fact partitions for `days` by applying `transform`. A crash cannot lose existing rows."""
        self.fact.recover()
        if self.fact.holds_any(days):
            self.fact.rewrite(
                days, lambda fact: _validate_symbol_length(transform(fact))
            )
        elif days:
            self.fact.replace(
                days,
                _validate_symbol_length(transform(small_frame(self.spark, [], TICK))),
            )

    def replace_days(self, days: Collection[Day], ticks: DataFrame) -> None:
        """Overwrite the fact partitions for `days`. All `ticks` must fall on those days and be stored elsewhere."""
        self.fact.replace(days, _validate_symbol_length(ticks))

    def _current(self, table: str) -> DataFrame:
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def _publish_fact(self, days: Collection[Day]) -> None:
        catalog.register_partitions(self.spark, self.fact_table, days)
