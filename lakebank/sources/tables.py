"""Parquet layers on any Hadoop file system.

* Bronze: append-only ZSTD Parquet folders, one per entity.
* Silver: parts that are replaced one by one, see :mod:`lakebank.sources.parts`.
* Small derived tables: replaced whole.  Spark cannot overwrite a path that the
  same plan reads, so each write makes a new ``v=<n>`` folder and readers take
  the newest committed one.  A table object deletes the folders that it wrote
  itself, but for its last two.
* Date-partitioned outputs use dynamic partition overwrite, so a rerun replaces
  only the days it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def delete_path(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All Parquet files under ``path`` as one table; a missing folder is an empty table."""
    if not path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return empty_frame(spark, schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_bronze(df: DataFrame, path: str) -> None:
    """Append a batch as ZSTD Parquet.  An empty batch writes no file."""
    if df.isEmpty():
        return
    df.write.mode("append").option("compression", "zstd").parquet(path)


def write_partitioned(df: DataFrame, path: str, date_col: str, fmt: str = "parquet") -> None:
    """Write one folder per value of ``date_col``; a rerun replaces only those values.

    Rows are range-partitioned on (day, row hash): each task writes one or a few
    days, and a large day is spread over many tasks, so files stay few and even.
    """
    from pyspark.sql import functions as F

    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    (df.repartitionByRange(F.col(date_col), spread).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .option("compression", "zstd")
       .partitionBy(date_col).format(fmt).save(path))


class SnapshotTable:
    """A table replaced whole by each write, kept as numbered snapshot folders."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._written: list[str] = []

    def _versions(self) -> list[int]:
        out = []
        for name in list_dir(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit():
                if path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                    out.append(int(name[2:]))
        return sorted(out)

    def current_path(self) -> str | None:
        v = self._versions()
        return f"{self.path}/v={v[-1]:06d}" if v else None

    def exists(self) -> bool:
        return self.current_path() is not None

    def read(self) -> DataFrame:
        p = self.current_path()
        if p is None:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(p)

    def create_if_missing(self) -> None:
        if not self.exists():
            self.replace(empty_frame(self.spark, self.schema))

    def replace(self, df: DataFrame) -> str:
        v = self._versions()
        nxt = f"{self.path}/v={(v[-1] + 1 if v else 1):06d}"
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").option("compression", "zstd").parquet(nxt)
        self._written.append(nxt)
        while len(self._written) > 2:
            delete_path(self.spark, self._written.pop(0))
        return nxt
