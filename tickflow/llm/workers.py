"""Distribute the library to executors so that their Python workers can import it."""

import io
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark.sql import SparkSession

from tickflow.session import new_scratch_path
from tickflow.sources.folders import Folder

_ARCHIVE_NAME = "tickflow-workers.zip"
_distribution_lock = Lock()


def distribute_library(spark: SparkSession) -> None:
    """Zip the library source and ship it to the executors via shared storage, once per application."""
    with _distribution_lock:
        if any(file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, module in _iter_modules(files("tickflow"), "tickflow"):
                archive.writestr(name, module.read_bytes())
        folder = Folder(spark, new_scratch_path(spark, "library"))
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")


def _iter_modules(package: Traversable, path: str) -> Iterator[tuple[str, Traversable]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry
