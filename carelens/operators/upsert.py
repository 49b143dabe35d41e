"""A stored table of records whose newest version wins.

Each batch is appended as a run of its own, so a small batch costs a small
write, whatever the size of the table.  Readers take the newest version of
each key over all runs.  To keep their number low, runs are merged in steps:
after every 8th batch the last 8, after every 64th the last 64 and so on.  A
row is so rewritten once per step, and a table of n batches is read from at
most seven runs per step.

Newest-wins makes merging independent of the order, size and repetition of
batches.  Rows that should disappear stay as tombstones (a non-NULL
``deleted_col``), so that an older version arriving later cannot bring them
back.  A run counts only once it is complete: a batch that stopped halfway is
written again, one that is complete is not.  A table takes one writer at a
time; readers need not wait for it.

Merged runs stay on disk, as a reader may still use them.  ``replaced_runs``
names them for the clean-up of the storage.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators.dedup import top_per_group
from carelens.session import apply_required_conf
from carelens.sources.fs import matching_paths

# Runs that one merge brings together.
FAN = 8


class Run(NamedTuple):
    """The batches from number ``first`` to ``last``."""

    first: int
    last: int
    batch: str

    @property
    def folder(self) -> str:
        return f"run={self.first:09d}-{self.last:09d}-{self.batch}"

    @classmethod
    def of(cls, folder: str) -> Run:
        first, last, batch = folder.removeprefix("run=").split("-", 2)
        return cls(int(first), int(last), batch)

    def within(self, other: Run) -> bool:
        return other.first <= self.first and self.last <= other.last


def _live(runs: list[Run]) -> list[Run]:
    """The runs that no wider one replaces."""
    span = lambda run: run.last - run.first
    return [r for r in runs if not any(span(o) > span(r) and r.within(o) for o in runs)]


@dataclass(frozen=True)
class VersionedTable:
    """The table at ``path`` with one current row per ``key``: the one that is
    greatest in the columns ``version``.  ``partition_by`` must follow from
    the key."""

    path: str
    key: tuple[str, ...]
    version: tuple[str, ...]
    partition_by: str | None = None

    def merge(self, rows: DataFrame, batch: str) -> None:
        """Add a batch of versions; ``batch`` must identify its content."""
        spark = rows.sparkSession
        apply_required_conf(spark)
        runs = self._runs(spark)
        number = next((r.last for r in runs if r.batch == batch), None)
        if number is None:
            number = max((r.last for r in runs), default=0) + 1
            runs.append(self._write(rows, Run(number, number, batch)))
        reach = 1
        while number % (reach * FAN) == 0:
            reach *= FAN
        merged = Run(number - reach + 1, number, "merged")
        if reach > 1 and merged not in runs:
            self._write(self._read(spark, [r for r in _live(runs) if r.within(merged)]), merged)

    def current(self, spark: SparkSession, deleted_col: str | None = None,
                within: DataFrame | None = None) -> DataFrame:
        """The newest row of each key, without tombstones; ``within`` limits
        it to the values of ``partition_by`` that it holds."""
        apply_required_conf(spark)
        rows = self._read(spark, _live(self._runs(spark)))
        if within is not None:
            rows = rows.join(within, self.partition_by, "left_semi")
        rows = self._newest(rows)
        return rows.where(F.col(deleted_col).isNull()) if deleted_col else rows

    def replaced_runs(self, spark: SparkSession) -> list[str]:
        """Folders that new readers no longer use."""
        runs = self._runs(spark)
        live = _live(runs)
        return [f"{self.path}/{r.folder}" for r in runs if r not in live]

    def _runs(self, spark: SparkSession) -> list[Run]:
        done = matching_paths(spark, f"{self.path}/run=*/_SUCCESS")
        return sorted(Run.of(path.split("/")[-2]) for path in done)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return top_per_group(rows, self.key, [F.col(c).desc() for c in self.version])

    def _read(self, spark: SparkSession, runs: list[Run]) -> DataFrame:
        return spark.read.option("basePath", self.path) \
            .parquet(*(f"{self.path}/{r.folder}" for r in runs)).drop("run")

    def _write(self, rows: DataFrame, run: Run) -> Run:
        newest = self._newest(rows)
        if self.partition_by:
            newest = newest.hint("rebalance", self.partition_by)
        writer = newest.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(f"{self.path}/{run.folder}")
        return run
