"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from harvestry import schemas

INPUT_SCHEMAS = {
    "crop_records": schemas.CROP_RECORD,
    "crop_revisions": schemas.CROP_REVISION,
    "temperature_readings": schemas.TEMPERATURE_READING,
    "chem_index_points": schemas.INDEX_POINT,
    "flag_definitions": schemas.FLAG_DEFINITION,
    "crop_lines": schemas.DELIMITED_LINE,
    "temperature_lines": schemas.DELIMITED_LINE,
    "temperature_alt_lines": schemas.DELIMITED_LINE,
    "flag_lines": schemas.DELIMITED_LINE,
    "series_lines": schemas.JSON_LINE,
}


@dataclass(frozen=True)
class Dataset:
    """The input tables in a data directory, read with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream of its existing files, followed by new files as they arrive."""
        # The file source rejects a single-file path but accepts a glob pattern that matches it.
        pattern = self.path(f"{{{table}}}")
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table])
        # The default maxFileAge skips files modified more than a week before the newest one.
        reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
        return reader.parquet(pattern)
