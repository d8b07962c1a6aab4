"""Parquet tables with atomic incremental updates whose cost scales with the size of the update."""

import json
import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, pmod, xxhash64
from pyspark.sql.types import StructType

from demandloom.operators.combining import union_by_name
from demandloom.sources.filesystem import SharedPath

BUCKETS = 16

# A segment is compacted with all newer ones once their total size reaches this fraction of its own. This keeps
# both the segment count and the write amplification logarithmic in the table size.
MERGE_SHARE = 0.5


class SegmentedTable(ABC):
    """A merge-on-read table with one row per key, stored as segments.

    An update writes its rows as a new segment, then commits a small manifest listing the active segments. The
    manifest also stores the writer's `progress`, so data and progress are committed atomically. If `lookup_keys`
    is set, segments are hash-partitioned on them into `buckets` buckets; an existing table keeps its bucket count.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        lookup_keys: Sequence[str] = (),
        buckets: int = BUCKETS,
    ) -> None:
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._keys = list(keys)
        self._lookup_keys = list(lookup_keys)
        manifest_files = (
            name
            for name in (self._root / "manifests").children()
            if name.endswith(".json")
        )
        self._version = max(
            (int(name.removesuffix(".json")) for name in manifest_files), default=0
        )
        self._buckets = self._manifest().get("buckets", buckets)

    @property
    def progress(self) -> dict[str, Any]:
        """The progress metadata committed by the last update, or an empty dict before the first."""
        return self._manifest()["progress"]

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        segments = self._manifest()["segments"]
        return self._combined(self._scan(segments), segments)

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Return current rows whose lookup keys occur in `lookup_df` (null-safe), reading only their buckets."""
        if not (segments := self._manifest()["segments"]):
            return self._scan(segments)
        keys_df = lookup_df.select(*self._lookup_keys).distinct()
        df = self._scan(
            segments,
            [row.bucket for row in keys_df.select(self._bucket()).distinct().collect()],
        )
        keys_df = keys_df.toDF(*(f"wanted_{key}" for key in self._lookup_keys))
        join_condition = [
            col(key).eqNullSafe(col(f"wanted_{key}")) for key in self._lookup_keys
        ]
        return self._combined(df.join(keys_df, join_condition, "left_semi"), segments)

    def update(self, df: DataFrame, progress: Mapping[str, Any]) -> None:
        """Commit `df` and `progress`, compacting segments if needed. `df` must have one row per key."""
        previous_manifest = self._manifest()
        version = previous_manifest["version"] + 1
        segments = previous_manifest["segments"] | self._write(df, version)
        sizes = list(segments.values())
        compactable_indices = [
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= MERGE_SHARE * size
        ]
        if compactable_indices:
            to_compact = list(segments)[compactable_indices[0] :]
            retained = {
                name: size for name, size in segments.items() if name not in to_compact
            }
            segments = retained | self._write(
                self._combined(self._scan(to_compact), to_compact), version
            )
        manifest = {
            "version": version,
            "buckets": self._buckets,
            "segments": segments,
            "progress": dict(progress),
        }
        temp_path = self._root / f"manifests/{uuid.uuid4().hex}.draft"
        self._manifest_path(version).publish_text(json.dumps(manifest), temp_path)

    def unused_folders(self) -> list[str]:
        """List compacted or orphaned segment directories, for a retention policy to delete once no reader needs them."""
        manifest = self._manifest()
        finished = (
            name
            for name in (self._root / "data").children()
            if int(name.split("-")[0]) <= manifest["version"]
        )
        return [
            f"{self._root}/data/{name}"
            for name in finished
            if name not in manifest["segments"]
        ]

    @abstractmethod
    def _combine(self, column: str) -> Column:
        """Return the aggregate that merges a key's values across segments. `age` is 0 for the newest segment."""

    def _combined(self, df: DataFrame, segments: Collection[str]) -> DataFrame:
        if len(segments) > 1:
            value_columns = (
                name for name in self._schema.names if name not in self._keys
            )
            # Keys are unique within a segment, so partial aggregation before the shuffle would not help.
            grouped = df.repartition(*self._keys).groupBy(*self._keys)
            df = grouped.agg(
                *(self._combine(name).alias(name) for name in value_columns)
            )
        return df.select(*self._schema.names)

    def _scan(
        self, segments: Collection[str], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        if not segments:
            return self._spark.range(0).select(
                *(lit(None).cast(c.dataType).alias(c.name) for c in self._schema)
            )
        tables = (
            self._spark.read.schema(self._schema).parquet(f"{self._root}/data/{name}")
            for name in segments
        )
        df = union_by_name(
            table.withColumn("age", lit(len(segments) - i))
            for i, table in enumerate(tables, 1)
        )
        return df if buckets is None else df.filter(col("bucket").isin(buckets))

    def _write(self, df: DataFrame, version: int) -> dict[str, int]:
        """Write a new segment and return `{name: row_count}`, or an empty dict if it has no rows."""
        name = f"{version:010d}-{uuid.uuid4().hex}"
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        if self._lookup_keys:
            # Rebalancing splits large buckets into multiple files and coalesces small ones into a single task.
            writer = (
                typed_df.select("*", self._bucket())
                .hint("rebalance", "bucket")
                .write.partitionBy("bucket")
            )
        else:
            writer = typed_df.write
        writer.parquet(f"{self._root}/data/{name}")
        row_count = self._scan([name]).count()
        return {name: row_count} if row_count else {}

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self._lookup_keys), lit(self._buckets)).alias("bucket")

    def _manifest_path(self, version: int) -> SharedPath:
        return self._root / f"manifests/{version:010d}.json"

    def _manifest(self) -> dict[str, Any]:
        """Load the latest manifest, probing forward from the last known version to avoid a directory listing."""
        while self._manifest_path(self._version + 1).is_file():
            self._version += 1
        if self._version:
            return json.loads(self._manifest_path(self._version).read_text())
        return {"version": 0, "segments": {}, "progress": {}}


class AdditiveTable(SegmentedTable):
    """A table that sums values by key across updates."""

    def _combine(self, column: str) -> Column:
        return F.sum(column)


class UpsertTable(SegmentedTable):
    """A table that upserts by key, keeping the latest row."""

    def _combine(self, column: str) -> Column:
        return min_by(column, "age")
