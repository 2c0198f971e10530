"""Parquet tables made of parts that are replaced one by one and change together.

The rows of a table are dealt to groups, such as the days of transactions or
the hash buckets of customers.  A write puts each group that it touches into a
new folder, ``<table>/v=<write>/balde=<group>``, and leaves all others alone.
One small file under ``estado`` then names the folders that make up every
table.  Until that file is there, readers see the old state of all tables, so a
write that fails loses nothing, and no reader sees one table ahead of another.

SQL views read the same file, so they follow every change by themselves.
"""

from __future__ import annotations

import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakebank.sources.tables import delete_path, empty_frame, list_dir, path_exists

GROUP = "balde"
STATE = "partes map<string, array<string>>"
NO_ROWS = "vazia/vazio"

# Streams of one lake commit from several threads of a process.
_locks: defaultdict[str, threading.RLock] = defaultdict(threading.RLock)


class Change(NamedTuple):
    """New parts of a table, and the groups whose older parts they replace."""

    table: str
    parts: list[str]
    replaced: Collection[str] = ()


class PartedTables:
    """Several tables under one folder that always change together."""

    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, T.StructType]):
        self.spark, self.path, self.schemas = spark, path.rstrip("/"), schemas
        self.lock = _locks[self.path]
        self._written: set[str] = set()

    def _states(self) -> list[int]:
        return sorted(int(name[2:]) for name in list_dir(self.spark, f"{self.path}/estado")
                      if name.startswith("n=") and path_exists(self.spark, f"{self.path}/estado/{name}/_SUCCESS"))

    def exists(self) -> bool:
        return bool(self._states())

    def parts(self) -> dict[str, list[str]]:
        """The current parts of every table as ``<write>/<group>``."""
        states = self._states()
        return self.spark.read.schema(STATE).parquet(f"{self.path}/estado/n={states[-1]}").first()["partes"] if states else {}

    def create(self) -> None:
        """Makes all tables, without rows, unless they exist."""
        with self.lock:
            if not self.exists():
                for table, schema in self.schemas.items():
                    write, group = NO_ROWS.split("/")
                    empty_frame(self.spark, schema).write.mode("overwrite").parquet(f"{self.path}/{table}/v={write}/{GROUP}={group}")
                self.commit([])

    def read(self, table: str, groups: Collection[str] | None = None) -> DataFrame:
        """A table as it is now, or some of its groups; only their files are read."""
        paths = [f"{self.path}/{table}/v={write}/{GROUP}={group}" for write, group in (p.split("/") for p in self.parts().get(table, ()))
                 if groups is None or group in groups]
        return self.spark.read.schema(self.schemas[table]).parquet(*paths) if paths else empty_frame(self.spark, self.schemas[table])

    def write(self, table: str, rows: DataFrame) -> list[str]:
        """Writes ``rows``, whose column ``balde`` names their group, and returns the new parts, which nobody reads yet."""
        write = f"r{uuid.uuid4().hex}"
        folder = f"{self.path}/{table}/v={write}"
        rows.select(*self.schemas[table].fieldNames(), GROUP).write.option("compression", "zstd").partitionBy(GROUP).parquet(folder)
        parts = [f"{write}/{name.partition('=')[2]}" for name in list_dir(self.spark, folder) if name.startswith(f"{GROUP}=")]
        return parts

    def commit(self, changes: Collection[Change]) -> None:
        """Makes changes of one or more tables visible, all at once.

        Parts that this object committed earlier and that neither the new nor the
        last state holds are deleted.
        """
        with self.lock:
            before = self.parts()
            after = {table: list(before.get(table, ())) for table in self.schemas}
            for table, parts, replaced in changes:
                after[table] = [p for p in after[table] if p.split("/")[1] not in replaced] + parts
            if after == before:
                return
            number = max(self._states(), default=0) + 1
            state = self.spark.range(1).select(F.create_map(*[x for table, parts in after.items() for x in (
                F.lit(table), F.array(*map(F.lit, parts)).cast("array<string>"))]).alias("partes"))
            state.write.parquet(f"{self.path}/estado/n={number}")
            self._written |= {f"{table}/{p}" for table, parts, _ in changes for p in parts}
            held = {f"{table}/{p}" for state in (before, after) for table, parts in state.items() for p in parts}
            for part in self._written - held:
                table, write, group = part.split("/")
                folder = f"{self.path}/{table}/v={write}"
                delete_path(self.spark, f"{folder}/{GROUP}={group}")
                if not any(name.startswith(f"{GROUP}=") for name in list_dir(self.spark, folder)):
                    delete_path(self.spark, folder)
            self._written &= held

    def select_current(self, table: str) -> str:
        """SQL that always reads the table's current rows."""
        columns = ", ".join(f"`{c}`" for c in self.schemas[table].fieldNames())
        return (f"SELECT {columns} FROM parquet.`{self.path}/{table}` WHERE array_contains("
                f"(SELECT max_by(partes, n)['{table}'] FROM parquet.`{self.path}/estado`), concat(v, '/', {GROUP}))")
