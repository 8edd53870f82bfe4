"""A folder of Parquet tables replaced together through commit records.

Each publication writes its tables into a fresh version folder, then adds one
commit record that names the folders of the tables it wrote. Readers put all
records together, the latest counting for each table, so they see all tables of
a publication or none; a run that stops before its commit leaves the previous
tables in place, and rerunning simply publishes again. Publications may overlap:
each record has a path of its own, so none can hide or replace another. Commit
records are small JSON files written by Spark itself, so any file system Spark
can write to works.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

COMMIT_SCHEMA = StructType([
    StructField("version", StringType()),
    StructField("tables", MapType(StringType(), StringType())),
    StructField("run", StringType()),
])


def read_or_none(spark: SparkSession, path: str, reader=None) -> DataFrame | None:
    """Read a Parquet folder, or None when nothing was written there yet."""
    try:
        return (reader or spark.read).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


class Publication:
    """Tables being written for one commit; nothing is visible until ``commit``."""

    def __init__(self, warehouse: Warehouse, run: str):
        self.warehouse = warehouse
        self.run = run
        self.paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write one table of this publication and return it read back from its files."""
        path = f"{self.warehouse.root}/tables/{self.run}/{name}"
        df.write.mode("overwrite").parquet(path)
        self.paths[name] = path
        return self.warehouse.spark.read.parquet(path)

    def commit(self) -> str:
        """Make the written tables visible and return the version number.

        Each commit takes the number after the newest one it sees. Overlapping commits may take the same
        number; of the tables that both wrote, those of the greater run name count.
        """
        version = f"{int(self.warehouse.latest_version() or 0) + 1:020d}"
        record = self.warehouse.spark.createDataFrame([(version, self.paths, self.run)], COMMIT_SCHEMA)
        record.coalesce(1).write.json(f"{self.warehouse.root}/_commits/{version}-{self.run}")
        return version


class Warehouse:
    """Parquet tables under ``root`` with atomic, all-or-nothing publication."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits/*/*.json")
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return self.spark.createDataFrame([], COMMIT_SCHEMA)
            raise

    def latest_version(self) -> str | None:
        return self._commits().agg(F.max("version")).first()[0]

    def _latest(self) -> dict[str, str]:
        """The folder of each table's latest version."""
        paths = self._commits().select("version", "run", F.explode("tables").alias("name", "path"))
        return dict(paths.groupBy("name").agg(F.max_by("path", F.struct("version", "run"))).collect())

    def begin(self) -> Publication:
        """Start a publication; the tables it does not rewrite stay as they are."""
        return Publication(self, uuid.uuid4().hex)

    def snapshot(self) -> dict[str, DataFrame]:
        """All tables, read from one consistent set of folders."""
        return {name: self.spark.read.parquet(path) for name, path in self._latest().items()}

    def table(self, name: str) -> DataFrame:
        paths = self._latest()
        if name not in paths:
            raise KeyError(f"table {name} has not been published under {self.root}")
        return self.spark.read.parquet(paths[name])

    def register(self, *names: str) -> None:
        """Register published tables as session views under their names."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)
