"""Folder operations on any Hadoop-compatible file system configured in Spark."""

import copy
import hashlib
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pollers name their files after the fetch time. Hadoop's checksummed LocalFileSystem cannot open file names
# containing colons, but RawLocalFileSystem can. These reader options do not affect other file systems.
ALLOW_COLONS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Object stores only emulate directories, so their directory modification times are unreliable.
_SCHEMES_WITH_FOLDER_MTIME = ("file", "hdfs", "viewfs")


class FolderSummary(NamedTuple):
    """A folder's recursive file count, total size in bytes and modification time (0 if unsupported)."""

    files: int
    size: int
    changed_at: int

    @property
    def fingerprint(self) -> int:
        """A 64-bit hash of the summary, for change detection."""
        return int.from_bytes(
            hashlib.sha256(repr(tuple(self)).encode()).digest()[:8], signed=True
        )


class Folder:
    """A folder on a Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _entry(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._new_path(self.path)).toString()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._system.exists(self._new_path(self.path))

    def contains(self, name: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        return self._system.exists(self._entry(name))

    def child(self, name: str) -> "Folder":
        """Return the subfolder at the given relative path."""
        child = copy.copy(self)
        child.path = f"{self.path}/{name}".rstrip("/")
        return child

    def names(self) -> list[str]:
        """List entry names, excluding those Spark treats as hidden."""
        statuses = (
            self._system.listStatus(self._new_path(self.path)) if self.exists() else []
        )
        return [
            name
            for status in statuses
            if not (name := status.getPath().getName()).startswith(("_", "."))
        ]

    def summary(self) -> FolderSummary:
        """Get the folder's content summary from the file system, without fetching individual file names."""
        path = self._new_path(self.path)
        content_summary = self._system.getContentSummary(path)
        supports_mtime = self._system.getUri().getScheme() in _SCHEMES_WITH_FOLDER_MTIME
        mtime = (
            self._system.getFileStatus(path).getModificationTime()
            if supports_mtime
            else 0
        )
        return FolderSummary(
            content_summary.getFileCount(), content_summary.getLength(), mtime
        )

    def name_of_file(self) -> Column:
        """Return a column with the relative source file path of each row read from under this folder."""
        base_path = (
            self._system.makeQualified(self._new_path(self.path)).toUri().getRawPath()
        )
        return F.regexp_replace(
            "_metadata.file_path",
            rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{base_path.count('/')}}}/",
            "",
        )

    def listing(self, paths: Sequence[str]) -> DataFrame:
        """List the relative `name`, `path_hash` and `size` of this folder's files under `paths`. No file is opened."""
        files = (
            self.spark.read.options(recursiveFileLookup=True, **ALLOW_COLONS_OPTIONS)
            .format("binaryFile")
            .load(list(paths))
        )
        columns = self.name_of_file(), F.xxhash64("_metadata.file_path"), "length"
        metadata_df = files.select(*columns).toDF("name", "path_hash", "size")
        return metadata_df.coalesce(self.spark.sparkContext.defaultParallelism)

    def take_files_of(self, staging_dir: "Folder") -> None:
        """Recursively move files from `staging_dir` into this folder, preserving relative paths and existing files."""
        self.create()
        for name in staging_dir.names():
            target_path = self._entry(name)
            if not self._system.exists(target_path):
                if not self._system.rename(staging_dir._entry(name), target_path):
                    raise OSError(
                        f"could not move {staging_dir.path}/{name} to {self.path}"
                    )
            elif self._system.getFileStatus(target_path).isDirectory():
                self.child(name).take_files_of(staging_dir.child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching a relative glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._entry(pattern)) or []
        ]

    def first_match(self, pattern: str) -> str | None:
        """Return the name of the first file matching a relative glob pattern, or None."""
        matches = self._system.globStatus(self._entry(pattern))
        return matches[0].getPath().getName() if matches else None

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._system.mkdirs(self._new_path(self.path))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._system.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_path = self._entry(f".{name}.{uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(bytearray(content))
        if not self._system.rename(temp_path, self._entry(name)):
            raise OSError(f"could not create {self.path}/{name}")

    @contextmanager
    def workspace(self) -> Iterator["Folder"]:
        """Yield a new, uniquely named subfolder that is deleted on success and retained on failure."""
        name = uuid4().hex
        temp_dir = self.child(name)
        temp_dir.create()
        yield temp_dir
        self._system.delete(self._entry(name), True)
