"""Distribute this package to executors, so that tasks can import it without it being installed."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

import demandloom
from demandloom.sources.filesystem import SharedPath
from demandloom.workspace import new_scratch_path

_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's source files and register them with `addPyFile`, once per SparkContext."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                files(demandloom), demandloom.__name__
            ):
                archive.writestr(name, source.read_bytes())
        zip_path = SharedPath(
            spark,
            f"{new_scratch_path(spark, 'package')}/demandloom-{uuid.uuid4().hex}.zip",
        )
        zip_path.create(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri())
        _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
