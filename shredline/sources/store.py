"""Versioned Parquet tables: what each batch wrote, and now and then a full copy.

Batch ``n`` appends only its own rows, as ``<root>/<table>/v=<n>`` (overwriting any partial
attempt), so a small batch into a large table is a small write. A table is all rows up to a
version together; readers pick what counts among them. After its tables a batch writes its
checkpoints, and finally a commit row. A batch that crashed before its commit row is invisible
and is simply redone, which makes every batch replayable. A full copy (``rebase``) replaces
everything before it, for quick reads and for deletes. A table format with ``MERGE`` would do
this itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

COMMITS, BASES = "_commits", "_bases"


def read_if_present(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet. Any other fault
    (rights, damaged files, a store that is down) is raised, never taken for an empty state."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


@dataclass
class TableStore:
    spark: SparkSession
    root: str

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version:09d}"

    def write(self, df: DataFrame, table: str, version: int) -> DataFrame:
        """Writes one snapshot (overwriting a partial earlier attempt) and reads it back."""
        df.write.mode("overwrite").parquet(self.path(table, version))
        return self.spark.read.schema(df.schema).parquet(self.path(table, version))

    def read(self, table: str, version: int, schema: str | StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table, version))

    def rows(self, table: str, initial: DataFrame, version: int | None) -> DataFrame:
        """All rows that make up a table after batch ``version`` (None: before the first one):
        the newest full copy, or ``initial`` if there is none, and what came later."""
        if version is None:
            return initial
        base = self._newest(BASES, version)
        first = initial if base is None else self.read(f"{table}.base", base, initial.schema)
        later = read_if_present(self.spark, f"{self.root}/{table}", initial.schema)
        if later is None:
            return first
        return first.unionByName(later.where(F.col("v").between(-1 if base is None else base + 1, version)).drop("v"))

    def rebase(self, tables: dict[str, DataFrame], version: int) -> None:
        """Writes full copies of tables as they are after batch ``version``. They count from the
        moment that the last one is complete."""
        for table, rows in tables.items():
            self.write(rows, f"{table}.base", version)
        self._record(BASES, version)

    def commit(self, version: int) -> None:
        """Marks batch ``version`` complete; written after all of its tables."""
        self._record(COMMITS, version)

    def committed(self) -> list[int]:
        """All committed batch versions, ascending."""
        c = self._versions(COMMITS)
        return [] if c is None else sorted(int(r["version"]) for r in c.distinct().collect())

    def last_committed(self, before: int | None = None) -> int | None:
        """Newest committed batch (below ``before`` when given), or None."""
        return self._newest(COMMITS, None if before is None else before - 1)

    def read_all(self, table: str, versions: list[int]) -> DataFrame | None:
        """Union of what several batches wrote to a table."""
        paths = [self.path(table, v) for v in versions]
        return self.spark.read.parquet(*paths) if paths else None

    def _record(self, log: str, version: int) -> None:
        self.spark.createDataFrame([(version,)], "version bigint").coalesce(1).write.mode("append").parquet(f"{self.root}/{log}")

    def _versions(self, log: str) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.root}/{log}", "version bigint")

    def _newest(self, log: str, at_most: int | None) -> int | None:
        versions = self._versions(log)
        if versions is None:
            return None
        if at_most is not None:
            versions = versions.where(F.col("version") <= at_most)
        newest = versions.agg(F.max("version")).first()[0]
        return None if newest is None else int(newest)
