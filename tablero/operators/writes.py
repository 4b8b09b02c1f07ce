"""Versioned table publishing: write a new version, then commit it.

A report or an updated table is never overwritten in place.  Each run
writes a fresh version folder; only after Spark's job commit succeeds is a
small commit marker created next to it.  Readers take the version of the
newest marker, so a stopped or failed run leaves the previous version
current and readable, and no partial output is ever visible.  Versions can
carry a label (a period, for instance) so that a rerun for the same period
finds the committed result instead of applying an update twice.

Markers are created with the Hadoop FileSystem API of the session, which
works the same on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablero.session import output_root

_SEP = "__"


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{output_root(spark)}/tablero").rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    @classmethod
    def for_source(cls, spark: SparkSession, source: str) -> "TableStore":
        """Store of the tables derived from one source folder.

        Derived tables of different sources never share versions, so a
        period label committed for one source is never reused for another.
        """
        clean = source.rstrip("/")
        tag = clean.rsplit("/", 1)[-1] or "source"
        digest = hashlib.sha1(clean.encode()).hexdigest()[:10]
        return cls(spark, f"{output_root(spark)}/tablero/{tag}-{digest}")

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _commits(self, name: str) -> list[tuple[str, str, str, str]]:
        """(sequence, label, run, kind) of every commit, oldest first."""
        folder = self._Path(f"{self._table_dir(name)}/_commits")
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            parts = status.getPath().getName().split(_SEP)
            if len(parts) == 4:
                found.append((parts[0], parts[1], parts[2], parts[3]))
        return sorted(found)

    def _commit(self, name: str, label: str, run: str, kind: str) -> None:
        seq = f"{time.time_ns():020d}"
        marker = self._Path(f"{self._table_dir(name)}/_commits/{seq}{_SEP}{label}{_SEP}{run}{_SEP}{kind}")
        self._fs.create(marker, False).close()

    def _version_path(self, name: str, label: str, run: str) -> str:
        return f"{self._table_dir(name)}/_v/{label}-{run}"

    def publish(self, df: DataFrame, name: str, label: str = "v", partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of table ``name`` and commit it."""
        run = uuid.uuid4().hex[:12]
        target = self._version_path(name, label, run)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._commit(name, label, run, "full")
        return target

    def append(self, df: DataFrame, name: str, label: str = "load") -> str:
        """Write ``df`` as a new part of table ``name``; readers see the union of parts."""
        run = uuid.uuid4().hex[:12]
        target = self._version_path(name, label, run)
        df.write.mode("errorifexists").parquet(target)
        self._commit(name, label, run, "append")
        return target

    @contextmanager
    def group(self, name: str, label: str = "v") -> Iterator[str]:
        """A new folder for several tables, which become visible together when the block ends without an error."""
        run = uuid.uuid4().hex[:12]
        yield self._version_path(name, label, run)
        self._commit(name, label, run, "full")

    def current_parts(self, name: str) -> list[str]:
        """Folders that make up the current table: the last full version and later appends."""
        commits = self._commits(name)
        first = 0
        for i, c in enumerate(commits):
            if c[3] == "full":
                first = i
        return [self._version_path(name, c[1], c[2]) for c in commits[first:]]

    def committed_path(self, name: str, label: str) -> str | None:
        """Folder of the newest committed version with ``label``, or None."""
        matching = [c for c in self._commits(name) if c[1] == label]
        if not matching:
            return None
        _, lbl, run, _ = matching[-1]
        return self._version_path(name, lbl, run)

    def versions(self, name: str) -> list[str]:
        """Committed version folders, oldest first."""
        return [self._version_path(name, c[1], c[2]) for c in self._commits(name)]

    def labelled_versions(self, name: str) -> list[tuple[str, str]]:
        """Label and folder of every committed version, oldest first."""
        return [(c[1], self._version_path(name, c[1], c[2])) for c in self._commits(name)]

    def read_labelled(self, name: str, labels: set[str]) -> DataFrame | None:
        """The part of a table written last under each of ``labels``, or None.

        An earlier part with the same label comes from a run that stopped and was repeated.
        """
        parts = {label: path for label, path in self.labelled_versions(name) if label in labels}
        return self.spark.read.parquet(*parts.values()) if parts else None

    def read(self, name: str, path: str | None = None) -> DataFrame:
        """Read the current table (or the single version at ``path``)."""
        parts = [path] if path else self.current_parts(name)
        if not parts:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(*parts)


def publish_view(df: DataFrame, name: str, store: TableStore) -> DataFrame:
    """Store ``df`` and show it under a catalog name, which every session of the catalog reads."""
    return publish_alias(df.sparkSession, name, store.publish(df, name))


def publish_alias(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Show the Parquet table at ``path`` under a catalog name.

    The name reads whatever the folder holds at the time, so that it shows the
    new rows after the table is replaced.
    """
    quoted = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{quoted}`")
    return spark.table(name)
