"""Helpers for reading and writing tables in a job's output folder."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtide.session import run_concurrently
from gridtide.sources import filesystem, scratch


class OutputFolder:
    """A folder of named Parquet tables and JSON metadata files.

    If no folder is given, output goes to scratch space, so the job does the same work either
    way and its result can still be read.
    """

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = str(folder) if folder else scratch.new_folder(spark, "output")

    def path(self, *parts: str) -> str:
        """Return the path of an entry under the output folder."""
        return filesystem.join_path(self.folder, *parts)

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table and return it as read back from storage."""
        writer = df.write.options(**filesystem.STATIC_OVERWRITE_OPTIONS)
        writer.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
        stored_df = self.spark.read.schema(df.schema).parquet(self.path(name))
        return stored_df.select(*df.columns) if partition_by else stored_df

    def store_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently with `store`."""
        stored_dfs = run_concurrently(
            self.spark, lambda name: self.store(name, tables[name]), tables
        )
        return dict(zip(tables, stored_dfs))

    def load(self, name: str) -> DataFrame:
        """Read a previously written table."""
        return self.spark.read.parquet(self.path(name))

    def write_note(self, name: str, metadata: dict) -> None:
        """Write a JSON metadata file, such as a step's completion marker."""
        filesystem.write_note(self.spark, self.path(f"{name}.json"), metadata)

    def read_note(self, name: str) -> dict | None:
        """Return the metadata saved under ``name``, or None if it does not exist."""
        return filesystem.read_note(self.spark, self.path(f"{name}.json"))


class RowCount:
    """Counts rows as they are written to a table, avoiding a separate scan.

    There must be no shuffle between the count and the write, or a stage retry would double-count.
    """

    def __init__(self):
        self._observation = Observation()

    def attached_to(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the row count observation attached."""
        return df.observe(self._observation, F.count("*").alias("n_rows"))

    def total(self) -> int:
        """Return the row count. Call only after the write has finished."""
        return self._observation.get["n_rows"]


def from_records(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from records, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
