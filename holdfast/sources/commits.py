"""Directories that use commit markers to hide incomplete writes from readers."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from holdfast.sources import files


@dataclass(frozen=True)
class CommittedFolder:
    """A directory of named entries, each marked as committed once all its files are written.

    Readers only see committed entries, so a job that fails mid-write leaves the previous state
    intact. Concurrent writers are not supported. Superseded entries are never deleted.
    """

    spark: SparkSession
    root: str

    def entries(self) -> Iterator[str]:
        """Iterate over the committed entry names in descending order."""
        return files.iter_names_descending(self.spark, f"{self.root}/_commits")

    def path(self, entry: str) -> str:
        """Return the data directory of ``entry``."""
        return f"{self.root}/{entry}"

    def latest(self) -> str | None:
        """Return the path of the latest committed entry, or None if there is none."""
        return next(map(self.path, self.entries()), None)

    @contextmanager
    def commit(self, entry: str) -> Iterator[str]:
        """Yield the output path for ``entry`` and commit it if the block succeeds."""
        yield self.path(entry)
        files.write_json(
            self.spark,
            f"{self.root}/_commits/{entry}",
            {"committed_at": datetime.now(UTC)},
        )

    def commit_next(self, suffix: str) -> AbstractContextManager[str]:
        """Like :meth:`commit`, but prefix the entry with the next sequence number so it sorts last."""
        latest_entry = next(self.entries(), None)
        sequence_number = int(latest_entry.partition("-")[0]) + 1 if latest_entry else 0
        return self.commit(f"{sequence_number:010d}-{suffix}")
