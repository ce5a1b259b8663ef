"""A Parquet-backed table of per-key features that supports upserts.

An upsert writes only the changed keys to a new part directory, then commits a small JSON version file listing
the table's parts and the batches it contains. Readers use the latest version, so partial writes are never
visible, and replayed batches are detected and skipped. Concurrent writers are not supported.
"""

import logging
import uuid
from bisect import bisect_left
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, when

from loanweave.operators.relational import semi_join, union_all
from loanweave.operators.rollup import Rollup
from loanweave.sources import files
from loanweave.sources.schemas import to_ddl

log = logging.getLogger(__name__)

# Parts are compacted above this count to keep reads cheap.
MAX_PARTS = 16
_MAX_VERSIONS = 10**9


@dataclass(frozen=True)
class _TableVersion:
    """Version metadata: part directories (oldest first) and the last sequence number merged from each source."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    schema: str = ""
    merged: dict[str, int] = field(default_factory=dict)


class FeatureTable:
    """Stores a rollup's features with their partial aggregates so they can be updated incrementally."""

    def __init__(self, spark: SparkSession, folder: str, rollup: Rollup) -> None:
        self.spark = spark
        self.folder = folder
        self.rollup = rollup

    def read(self) -> DataFrame:
        """Return the key, the features and the latest batch's merge_action (inserted, updated or unchanged)."""
        version = self._newest_version()
        if not version.parts:
            raise FileNotFoundError(f"Nothing has been merged into {self.folder} yet")
        action = when(col("version") == version.number, col("merge_action")).otherwise(
            "unchanged"
        )
        return self._current_rows(version).select(
            self.rollup.key, *self.rollup.features, action.alias("merge_action")
        )

    def merge(self, totals: DataFrame, source: str, sequence: int = 0) -> None:
        """Upsert one batch of per-key aggregates, skipping the batch if it has already been merged.

        A batch is identified by its `source` and a `sequence` number that increases within that source.
        """
        prev_version = self._newest_version()
        if prev_version.merged.get(source, -1) >= sequence:
            log.info("%s already holds delivery %s/%s", self.folder, source, sequence)
            return

        batch_df = totals.persist()
        try:
            changed_df = self._changed_rows(prev_version, batch_df)
            parts = [*prev_version.parts, self._write_part(changed_df)]
        finally:
            batch_df.unpersist()
        version = _TableVersion(
            prev_version.number + 1,
            parts,
            to_ddl(dict(changed_df.dtypes)),
            prev_version.merged | {source: sequence},
        )
        if len(parts) > MAX_PARTS:
            version = replace(version, parts=self._combine_parts(version))
        files.publish_json(
            self.spark, self._version_path(version.number), asdict(version)
        )

    def unused_parts(self) -> list[str]:
        """List parts orphaned by compaction or failed merges. They are safe to delete while no job uses the table."""
        parts_dir = files.join(self.folder, "parts")
        active_parts = self._newest_version().parts
        return [
            files.join(parts_dir, name)
            for name in files.list_names(self.spark, parts_dir)
            if name not in active_parts
        ]

    def _version_path(self, number: int) -> str:
        return files.join(self.folder, "versions", f"{number}.json")

    def _newest_version(self) -> _TableVersion:
        """Load the latest version. Numbering is contiguous, so a binary search avoids an ever-growing file listing."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_path(number))

        latest = bisect_left(range(1, _MAX_VERSIONS), True, key=is_missing)
        return (
            _TableVersion(**files.read_json(self.spark, self._version_path(latest)))
            if latest
            else _TableVersion()
        )

    def _changed_rows(self, version: _TableVersion, batch_df: DataFrame) -> DataFrame:
        partial_aggs = (
            [batch_df, self._stored_totals(version, batch_df)]
            if version.parts
            else [batch_df]
        )
        action = (
            when(count("*") > 1, "updated").otherwise("inserted").alias("merge_action")
        )
        merged_df = self.rollup.merge(union_all(partial_aggs), action)
        return self.rollup.with_features(merged_df).withColumn(
            "version", lit(version.number + 1)
        )

    def _stored_totals(self, version: _TableVersion, batch_df: DataFrame) -> DataFrame:
        """Return stored aggregates for the batch's keys. Files are sorted, so pages outside the key range are skipped."""
        key = self.rollup.key
        min_key, max_key = batch_df.agg(F.min(key), F.max(key)).first()
        in_range_df = self._scan(version, version.parts).filter(
            col(key).between(min_key, max_key)
        )
        return self._newest_per_key(semi_join(in_range_df, batch_df, key)).select(
            *batch_df.columns
        )

    def _combine_parts(self, version: _TableVersion) -> list[str]:
        """Compact the parts, deferring a rewrite of the large base part until the deltas have as many rows."""
        base_part, *delta_parts = version.parts
        delta_df = self._scan(version, delta_parts)
        if (
            len(delta_parts) > 1
            and delta_df.count() < self._scan(version, [base_part]).count()
        ):
            return [base_part, self._write_part(self._newest_per_key(delta_df))]
        return [self._write_part(self._current_rows(version))]

    def _current_rows(self, version: _TableVersion) -> DataFrame:
        """Return the current snapshot. The base part is unique by key, so only the smaller deltas need deduplicating."""
        base_part, *delta_parts = version.parts
        if not delta_parts:
            return self._scan(version, [base_part])
        delta_df = self._scan(version, delta_parts)
        unchanged_df = self._scan(version, [base_part]).join(
            delta_df, self.rollup.key, "left_anti"
        )
        return unchanged_df.unionByName(self._newest_per_key(delta_df))

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        """Return the latest row per key. A key has at most one row per part, which bounds the window size."""
        latest_first = Window.partitionBy(self.rollup.key).orderBy(desc("version"))
        return (
            rows.withColumn("_age", row_number().over(latest_first))
            .filter("_age = 1")
            .drop("_age")
        )

    def _scan(self, version: _TableVersion, parts: list[str]) -> DataFrame:
        paths = [files.join(self.folder, "parts", part) for part in parts]
        return self.spark.read.schema(version.schema).parquet(*paths)

    def _write_part(self, rows: DataFrame) -> str:
        part_name = uuid.uuid4().hex
        rows.sortWithinPartitions(self.rollup.key).write.parquet(
            files.join(self.folder, "parts", part_name)
        )
        return part_name
