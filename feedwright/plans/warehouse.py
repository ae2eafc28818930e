"""Pipeline tables stored as Parquet under one root folder.

Two kinds of table:

* rewritten tables (staging, dead letters, marts, the merged feed) keep numbered versions,
  `<root>/<name>/version=000001`, ...; a write goes to a new version and readers take the
  newest one whose `_SUCCESS` marker exists. A table can therefore be rebuilt from its own
  previous version, and a failed write leaves the previous version in place.
* appended tables (landing, rejected lines, the audit log) keep one folder per load batch,
  `<root>/<name>/load_batch=<id>`; rewriting a batch after a retry replaces only that batch.

Files are never deleted here.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = "version="
_BATCH = "load_batch"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # File system access through Hadoop, which works for local, HDFS and object stores.
    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _children(self, path: str) -> list[str]:
        p = self._path(path)
        fs = self._fs(p)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]

    def _exists(self, path: str) -> bool:
        p = self._path(path)
        return bool(self._fs(p).exists(p))

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Rewritten tables ----------------------------------------------------------------
    def versions(self, name: str) -> list[int]:
        found = []
        for child in self._children(self.table_path(name)):
            if child.startswith(_VERSION) and self._exists(f"{self.table_path(name)}/{child}/_SUCCESS"):
                found.append(int(child[len(_VERSION):]))
        return sorted(found)

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/{_VERSION}{version:06d}"

    def read(self, name: str, schema: StructType | None = None, version: int | None = None) -> DataFrame | None:
        versions = self.versions(name)
        if version is None:
            if not versions:
                return None
            version = versions[-1]
        elif version not in versions:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.version_path(name, version))

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Write `df` as the next version (or the given one) and return the stored table."""
        if version is None:
            existing = self.versions(name)
            version = (existing[-1] if existing else 0) + 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.version_path(name, version))
        stored = self.read(name, schema=df.schema, version=version)
        return stored.select(*df.columns)

    # Appended tables -----------------------------------------------------------------
    def batch_path(self, name: str, batch: str) -> str:
        return f"{self.table_path(name)}/{_BATCH}={batch}"

    def append(self, name: str, df: DataFrame, batch: str) -> None:
        """Write one batch of an appended table; a retried batch replaces its own folder only."""
        df.write.mode("overwrite").parquet(self.batch_path(name, batch))

    def append_names(self, name: str, names: list[str], batch: str) -> None:
        """Write one batch of a table that lists a few names, without a Spark job."""
        for file, content in (("names.json", json.dumps(names)), ("_SUCCESS", "")):
            path = self._path(f"{self.batch_path(name, batch)}/{file}")
            out = self._fs(path).create(path, True)
            out.write(content.encode())
            out.close()

    def read_names(self, name: str, batch: str) -> list[str]:
        """The names that one batch lists."""
        return json.loads(self.spark.read.text(f"{self.batch_path(name, batch)}/names.json", wholetext=True).first()["value"])

    def append_batches(self, name: str, df: DataFrame, batches: list[str]) -> None:
        """Write several batches at once; the column load_batch of `df` tells each row's own."""
        self._write_folders(name, df, _BATCH, batches)

    def write_versions(self, name: str, df: DataFrame, versions: list[int]) -> None:
        """Write several versions at once; the column version of `df` tells each row's own."""
        padded = df.withColumn("version", F.lpad(F.col("version").cast("string"), 6, "0"))
        self._write_folders(name, padded, "version", [f"{v:06d}" for v in versions])

    def _write_folders(self, name: str, df: DataFrame, column: str, values: list[str]) -> None:
        """Spread rows over the folders `<column>=<value>`, which count from the markers written last."""
        folders = [f"{self.table_path(name)}/{column}={value}" for value in values]
        for folder in filter(self._exists, folders):  # what a stopped run left gives way
            df.drop(column).where(F.lit(False)).write.mode("overwrite").parquet(folder)
        df.write.mode("append").partitionBy(column).parquet(self.table_path(name))
        for folder in folders:
            marker = self._path(f"{folder}/_SUCCESS")
            self._fs(marker).create(marker, True).close()

    def batches(self, name: str) -> list[str]:
        prefix = f"{_BATCH}="
        return sorted(
            c[len(prefix):]
            for c in self._children(self.table_path(name))
            if c.startswith(prefix) and self._exists(f"{self.table_path(name)}/{c}/_SUCCESS")
        )

    def batch_of_row(self) -> Column:
        """The batch that a row of an appended table was read from."""
        return F.regexp_extract(F.col("_metadata.file_path"), f"/{_BATCH}=([^/]+)/", 1)

    def read_appended(self, name: str, schema: StructType, batches: list[str] | None = None) -> DataFrame | None:
        batches = self.batches(name) if batches is None else batches
        if not batches:
            return None
        return self.spark.read.schema(schema).parquet(*[self.batch_path(name, b) for b in batches])
