"""Incremental, exactly-once file processing whose cost scales with the amount of new data.

A source folder is split into sections: one per day partition, plus one for all unpartitioned files. A fully
processed partition is not listed again unless its summary changes. The remaining sections are listed and anti-joined
against their partitions of the processed-files table. This detects late-arriving files in old partitions without
holding every file name in memory.
"""

import json
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F

from tickflow.schemas import DATE_COLUMNS
from tickflow.session import small_frame
from tickflow.sources.folders import ALLOW_COLONS_OPTIONS, Folder
from tickflow.sources.inbox import get_max_batch_bytes
from tickflow.sources.writers import require_no_stream_log

_FILES_PER_LISTING = 100_000
_UNPARTITIONED_SECTION = "elsewhere"
_DAY_PARTITION_PATTERN = r"\A(year=[^/]+/month=[^/]+/day=[^/]+)/"


@dataclass(frozen=True)
class FileBatch:
    """A batch of unprocessed `files` under `paths`. `settles` holds the summaries of the partitions it completes."""

    paths: Sequence[str]
    files: Sequence[Row]
    settles: Mapping[str, list[int]] = field(default_factory=dict)

    def read(self, reader: DataFrameReader) -> DataFrame:
        """Read only the files in this batch. Spark prunes the others without opening them."""
        hashes = ", ".join(f"{file.path_hash}L" for file in self.files)
        df = reader.options(recursiveFileLookup=True, **ALLOW_COLONS_OPTIONS).load(
            list(self.paths)
        )
        return df.filter(f"xxhash64(_metadata.file_path) IN ({hashes})")


class Bookmark:
    """Tracks a job's processed files and publishes its output through a commit log. Runs must not overlap."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = Folder(spark, f"{root}/handled")
        self._commits = Folder(spark, f"{root}/transactions")

    def new_files(self, source: Folder) -> Iterator[FileBatch]:
        """Yield unprocessed files in `source`, batched by `spark.tickflow.maxBytesPerBatch`, to pass to `handling`."""
        committed_summaries = self.recover()
        sections = _list_section_paths(source)
        summaries = {
            name: list(source.child(*sections[name]).summary())
            for name in sections
            if name != _UNPARTITIONED_SECTION
        }
        changed_days = [
            name
            for name, summary in summaries.items()
            if summary != committed_summaries.get(name)
        ]
        section_chunks = _chunk_by_size(
            changed_days,
            [summaries[name][0] for name in changed_days],
            _FILES_PER_LISTING,
        )
        for names in section_chunks + [[_UNPARTITIONED_SECTION]] * (
            _UNPARTITIONED_SECTION in sections
        ):
            paths = [
                f"{source.path}/{entry}" for name in names for entry in sections[name]
            ]
            files, listed_bytes = self._unhandled(source, names, paths)
            # Bytes missing from the listing belong to a hidden file that is still being written.
            completed = {
                name: summaries[name]
                for name in summaries.keys() & names
                if listed_bytes[name] == summaries[name][1]
            }
            batches = _chunk_by_size(
                files, [file.size for file in files], get_max_batch_bytes(self.spark)
            )
            for batch in batches:
                yield FileBatch(paths, batch, completed if batch is batches[-1] else {})
            if completed and not batches:
                self._commit([], completed)

    @contextmanager
    def handling(
        self, batch: FileBatch, *destinations: Folder
    ) -> Iterator[list[Folder]]:
        """Open a `transaction` that also marks the files in `batch` as processed."""
        with self.transaction(self.table, *destinations, settles=batch.settles) as (
            bookmark_staging,
            *staging_dirs,
        ):
            yield staging_dirs
            names_df = small_frame(
                self.spark, [(file.name,) for file in batch.files], "name STRING"
            )
            # A typical batch writes one bookmark file; a multi-day backlog writes its files in parallel.
            days = {
                match[1]
                for file in batch.files
                if (match := re.match(_DAY_PARTITION_PATTERN, file.name))
            }
            self.mark(names_df.coalesce(max(len(days), 1)), bookmark_staging)

    @contextmanager
    def transaction(
        self, *destinations: Folder, settles: Mapping | None = None
    ) -> Iterator[list[Folder]]:
        """Yield an empty staging folder per destination. Staged output is committed to all destinations or none.

        Writing a single commit file commits the transaction, after which the staged files are moved into place.
        If the job fails during the move, `recover` moves the remaining files.
        """
        for destination in destinations:
            require_no_stream_log(destination)
        with ExitStack() as stack:
            staging_dirs = [
                stack.enter_context(folder.child("_drafts").workspace())
                for folder in destinations
            ]
            yield staging_dirs
            moves = [
                (staging.uri, folder.uri)
                for staging, folder in zip(staging_dirs, destinations, strict=True)
            ]
            self._commit(moves, settles or {})
            self._publish(moves)

    def recover(self) -> dict[str, list[int]]:
        """Finish publishing the last commit and return the summaries of fully processed day partitions."""
        _, commit = self._last_commit()
        self._publish(commit["moves"])
        return commit["settled"]

    def handled(self, sections: Iterable[str] | None = None) -> DataFrame:
        """Return the source-relative `name` of each processed file in `sections` (default: all)."""
        folders = (
            [self.table]
            if sections is None
            else [self.table.child(f"section={name}") for name in sections]
        )
        reader = self.spark.read.schema("name STRING").option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(folder.path for folder in folders if folder.exists()))

    @staticmethod
    def mark(files: DataFrame, staging_dir: Folder) -> None:
        """Mark files as processed by writing each `name` to a transaction's staging folder for `table`."""
        files.select("name", _section_column()).write.mode("append").partitionBy(
            "section"
        ).parquet(staging_dir.path)

    def _unhandled(
        self, source: Folder, sections: Sequence[str], paths: Sequence[str]
    ) -> tuple[list[Row], Counter]:
        """Return the unprocessed files in `sections` and the total bytes listed per section.

        Processed files are aggregated into one row per section before being collected to the driver.
        """
        listing = source.listing(paths).join(
            self.handled(sections).withColumn("old", F.lit(True)), "name", "left"
        )
        new_file_cols = [
            F.when(F.col("old").isNull(), F.col(name)).alias(name)
            for name in ("name", "path_hash")
        ]
        rows = (
            listing.groupBy(_section_column(), *new_file_cols)
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        listed_bytes = Counter()
        for row in rows:
            listed_bytes[row.section] += row.size
        return sorted(row for row in rows if row.name), listed_bytes

    def _last_commit(self) -> tuple[int, dict]:
        """Return the commit count and latest commit. IDs are contiguous, so a binary search avoids a listing."""
        upper_bound = 1
        while self._commits.contains(str(upper_bound - 1)):
            upper_bound *= 2
        count = bisect_left(
            range(upper_bound),
            True,
            key=lambda commit_id: not self._commits.contains(str(commit_id)),
        )
        return count, (
            json.loads(self._commits.read_text(str(count - 1)))
            if count
            else {"moves": [], "settled": {}}
        )

    def _commit(
        self, moves: Sequence[tuple[str, str]], settles: Mapping[str, list[int]]
    ) -> None:
        count, last = self._last_commit()
        self._commits.write_text(
            str(count),
            json.dumps({"moves": moves, "settled": {**last["settled"], **settles}}),
        )

    def _publish(self, moves: Sequence[tuple[str, str]]) -> None:
        for staging_uri, destination_uri in moves:
            Folder(self.spark, destination_uri).take_files_of(
                Folder(self.spark, staging_uri)
            )


def _section_column() -> Column:
    day = F.regexp_replace(
        F.regexp_extract("name", _DAY_PARTITION_PATTERN, 1), "[=/]", "-"
    )
    return F.when(day == "", _UNPARTITIONED_SECTION).otherwise(day).alias("section")


def _list_section_paths(source: Folder) -> dict[str, list[str]]:
    """Map each section of `source` to its relative paths."""
    partition_paths, unpartitioned_paths = [""], []
    for column in DATE_COLUMNS:
        entries = [
            (parent, name)
            for parent in partition_paths
            for name in source.child(parent).names()
        ]
        unpartitioned_paths += [
            parent + name
            for parent, name in entries
            if not name.startswith(f"{column}=")
        ]
        partition_paths = [
            f"{parent}{name}/"
            for parent, name in entries
            if name.startswith(f"{column}=")
        ]
    sections = {re.sub("[=/]", "-", path[:-1]): [path] for path in partition_paths}
    return sections | (
        {_UNPARTITIONED_SECTION: unpartitioned_paths} if unpartitioned_paths else {}
    )


def _chunk_by_size(items: Sequence, sizes: Sequence[int], limit: int) -> list[list]:
    """Split `items`, in order, into chunks of total size at most `limit`. An oversized item gets its own chunk."""
    chunks, chunk_size = [], 0
    for item, size in zip(items, sizes, strict=True):
        if not chunks or chunk_size + size > limit:
            chunks, chunk_size = [*chunks, []], 0
        chunks[-1].append(item)
        chunk_size += size
    return chunks
