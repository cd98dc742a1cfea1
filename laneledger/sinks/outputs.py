"""Named output tables under a single folder, each overwritten on rerun."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from laneledger import filesystem
from laneledger.runtime import scratch_folder

_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}
FORMATS = tuple(_FORMAT_OPTIONS)
_TABLE_FILE_GLOB = "{part-*,date=*,month=*,page=*,_*,.*}"


@dataclass(frozen=True)
class SavedTable:
    """The path, schema and file format needed to read a saved table."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        configured_reader = reader.options(**_FORMAT_OPTIONS[self.file_format])
        return configured_reader.load(filesystem.literal_path(self.path))


@dataclass(frozen=True)
class OutputFolder:
    """A job's output folder. Only the named tables under it are ever overwritten.

    A name such as `alerts/feed=OCR` refers to one partition of the `alerts` table. This lets
    separate jobs each overwrite their own partition of a shared table.
    """

    spark: SparkSession
    path: str

    @classmethod
    def at(cls, spark: SparkSession, path: str | None) -> OutputFolder:
        """Return the output folder at `path`, defaulting to a new shared scratch folder."""
        return cls(spark, path or scratch_folder(spark, "output"))

    def save(
        self,
        name: str,
        rows: DataFrame,
        by_date: bool = False,
        file_format: str = "parquet",
    ) -> SavedTable:
        """Write `rows` as the table `name`, partitioned by date if `by_date` is set.

        Overwrites an existing table, but raises FileExistsError if the folder has unrelated files.
        """
        table = SavedTable(self.spark, f"{self.path}/{name}", rows.schema, file_format)
        if not filesystem.contains_only_matches(
            self.spark, table.path, _TABLE_FILE_GLOB
        ):
            raise FileExistsError(f"{table.path} holds files that no earlier run wrote")
        writer = date_partitioned_writer(rows) if by_date else rows.write
        writer.options(
            partitionOverwriteMode="static", **_FORMAT_OPTIONS[file_format]
        ).save(table.path, file_format, mode="overwrite")
        return table

    def retire(self, name: str) -> None:
        """Truncate the table `name` if it exists, leaving a folder with no data files."""
        if self.has(name):
            empty_df = self.spark.range(0).selectExpr("id", "date(NULL) AS date")
            self.save(name, empty_df, by_date=True)

    def has(self, name: str) -> bool:
        """Return whether the table `name` exists."""
        return filesystem.exists(self.spark, f"{self.path}/{name}")


def date_partitioned_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that partitions by `date` and produces few files per partition.

    The rebalance hint colocates each date's rows while splitting skewed dates across tasks.
    """
    return rows.hint("rebalance", "date").write.partitionBy("date")
