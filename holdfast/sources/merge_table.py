"""A merge-on-read Parquet table that keeps the latest row per key without a full rewrite on every upsert."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from holdfast.operators.merging import upsert_changes, get_latest_per_key
from holdfast.sources import files
from holdfast.sources.buckets import read_bucketed, write_bucketed
from holdfast.sources.commits import CommittedFolder

SNAPSHOT, CHANGES = "snapshot", "changes"

# Compact once the change sets exceed this fraction of the snapshot size or their count reaches the threshold.
COMPACT_AT_SHARE = 0.5
COMPACTION_THRESHOLD = 64
BUCKET_BYTES = 32 * 2**20


class MergeTable:
    """A snapshot plus subsequent change sets, merged at read time.

    A merge writes only the changed rows, so its cost scales with the increment, not the table. The
    row with the highest ``version`` columns is kept, so merges are idempotent and order-independent.
    Snapshots are bucketed by the key, so a read shuffles only the changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        version: Sequence[str],
    ):
        self._spark = spark
        self._folder = CommittedFolder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = key
        self._version = version

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._folder.latest() is not None

    def replace(self, rows: DataFrame, size: int = 0) -> None:
        """Overwrite the table with ``rows``, one per key. ``size`` is their estimated Parquet size in bytes."""
        num_buckets = min(
            size // BUCKET_BYTES + 1,
            int(self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        with self._folder.commit_next(f"{num_buckets}-{SNAPSHOT}") as path:
            write_bucketed(self._conformed(rows), path, self._key, num_buckets)

    def rebase(self, rows: DataFrame, size: int = 0) -> None:
        """Like :meth:`replace`, but reapply previously merged rows, identified by a non-null version."""
        if self.exists():
            merged_df = self.read().filter(col(self._version[0]).isNotNull())
            rows = upsert_changes(
                self._conformed(rows), merged_df, self._key, self._version
            )
        self.replace(rows, max(size, sum(self._live_sizes())))

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert ``changes_df`` into the table. A failed write leaves the last committed state intact."""
        is_first_write = not self.exists()
        # The first merge's size is unknown until it is written, so bucketing is deferred to the second merge.
        with self._folder.commit_next(SNAPSHOT if is_first_write else CHANGES) as path:
            get_latest_per_key(
                self._conformed(changes_df), self._key, self._version
            ).write.parquet(path, mode="overwrite")
        snapshot_size, *change_sizes = self._live_sizes()
        needs_compaction = (
            len(change_sizes) >= COMPACTION_THRESHOLD
            or sum(change_sizes) > COMPACT_AT_SHARE * snapshot_size
        )
        if not is_first_write and (
            needs_compaction or not _parse_bucket_count(self._live_paths()[0])
        ):
            self.replace(self.read(), snapshot_size + sum(change_sizes))

    def read(self) -> DataFrame:
        """Return the current rows. The result stays valid while later merges are written."""
        paths = self._live_paths()
        if len(paths) < 2:
            return self._scan(paths)
        snapshot_df = self._scan(paths[:1])
        changes_df = self._scan(paths[1:])
        if num_buckets := _parse_bucket_count(paths[0]):
            snapshot_df = read_bucketed(
                self._spark, paths[0], self._schema, self._key, num_buckets
            )
            changes_df = changes_df.repartition(num_buckets, self._key)
        if len(paths) > 2:
            changes_df = get_latest_per_key(changes_df, self._key, self._version)
        return upsert_changes(snapshot_df, changes_df, self._key, self._version)

    def _live_paths(self) -> list[str]:
        """Return the paths of the latest snapshot and subsequent change sets, in commit order."""
        paths = []
        for entry in self._folder.entries():
            paths.insert(0, self._folder.path(entry))
            if entry.endswith(SNAPSHOT):
                break
        return paths

    def _live_sizes(self) -> list[int]:
        return [files.size_in_bytes(self._spark, path) for path in self._live_paths()]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        missing_fields = [
            field
            for field in self._schema
            if field.name in self._version and field.name not in rows.columns
        ]
        versioned_df = rows.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
        return versioned_df.select(self._schema.names)


def _parse_bucket_count(snapshot_path: str) -> int | None:
    """Parse the bucket count from a snapshot path, or return None if the snapshot is not bucketed."""
    match = re.search(rf"/\d+-(\d+)-{SNAPSHOT}$", snapshot_path)
    return int(match[1]) if match else None
