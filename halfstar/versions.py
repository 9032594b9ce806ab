"""Stored tables that change together.

A ``TableStore`` replaces a table in place, so a stop in the middle of a write
can lose it.  Here a new version of one or several tables is first written
beside the old one.  Then a list of the tables' new locations is added as a
single file, which makes them current all at once.  A job that is stopped
before that leaves the old version as it was.

One job at a time may write.  Folders of older versions stay, for readers that
still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.session import TableStore

_LIST = "version long, step string, name string, path string"


class VersionedTables:
    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def _current(self) -> dict:
        """Version and locations of every current table: one row for each part of a table."""
        if not self.store.exists("_versions"):
            return {"version": 0, "paths": {}}
        listed = self.spark.read.schema(_LIST).parquet(self.store.path("_versions"))
        last = listed.agg(F.max("version")).first()[0]
        paths: dict[str, list[str]] = {}
        for row in listed.where(F.col("version") == last).collect():
            if row["name"] is not None:
                paths.setdefault(row["name"], []).append(row["path"])
        return {"version": last, "paths": paths}

    def read(self, name: str) -> DataFrame | None:
        """The current version of a table; None if there is none."""
        paths = self._current()["paths"].get(name)
        return self.spark.read.parquet(*paths) if paths else None

    def has_step(self, step: str) -> bool:
        """Whether a version was made by this step, so that a repeated step can be left out."""
        if not self.store.exists("_versions"):
            return False
        listed = self.spark.read.schema(_LIST).parquet(self.store.path("_versions"))
        return not listed.where(F.col("step") == step).isEmpty()

    def commit(self, tables: dict[str, DataFrame], *, added: dict[str, DataFrame] | None = None, step: str = "") -> None:
        """Replace ``tables`` and add the rows of ``added`` to tables of these names, all at once."""
        now = self._current()
        paths = dict(now["paths"])
        for name, rows in tables.items():
            paths[name] = [self._write(name, rows)]
        for name, rows in (added or {}).items():
            paths[name] = [*paths.get(name, []), self._write(name, rows)]
        listed = [(now["version"] + 1, step, name, path) for name, own in paths.items() for path in own]
        self._switch(self.spark.createDataFrame(listed, _LIST))

    def _write(self, name: str, rows: DataFrame) -> str:
        path = self.store.path(f"{name}/{uuid.uuid4().hex}")
        rows.write.parquet(path)
        return path

    def _switch(self, listed: DataFrame) -> None:
        listed.coalesce(1).write.mode("append").parquet(self.store.path("_versions"))
