"""The input tables and their declared schemas.

A data folder holds one Parquet file or folder per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from castmart.runtime.folders import Folder

PERSON_FIELDS = (
    "name",
    "gender",
    "known_for_department",
    "original_name",
    "popularity",
)
PERSON_SCHEMA = "name string, gender int, known_for_department string, original_name string, popularity double"


@dataclass(frozen=True)
class InputTable:
    """A Parquet input table. The explicit schema avoids schema inference from file footers."""

    name: str
    schema: str

    def path(self, spark: SparkSession, data_dir: str) -> str:
        location = Folder(spark, data_dir) / f"{self.name}.parquet"
        if not location.exists():
            raise FileNotFoundError(
                f"Source table {self.name} is missing: {location.path}"
            )
        return location.path

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(spark, data_dir))

    def read_stream(
        self, spark: SparkSession, data_dir: str, **options: object
    ) -> DataFrame:
        """Read the table as a file stream. ``options`` are passed to Spark's file source."""
        path = self.path(spark, data_dir)
        # The file source requires a folder or a glob. This glob also matches a single file.
        path_glob = f"{path[:-1]}[{path[-1]}]"
        return (
            spark.readStream.schema(self.schema).options(**options).parquet(path_glob)
        )


RAW_PEOPLE = InputTable("raw_people", PERSON_SCHEMA)
PARTNER_PEOPLE = InputTable("partner_people", PERSON_SCHEMA)
CSV_UPLOADS = InputTable(
    "csv_uploads", "upload_id bigint, file_name string, content string"
)
CSV_LINES = InputTable(
    "people_csv", "line_id bigint, file_id bigint, line_no int, line_text string"
)
SOURCE_FILES = InputTable(
    "source_files",
    "file_id bigint, source_name string, file_name string, loaded_at timestamp_ntz, "
    "expected_rows bigint",
)
PEOPLE_FEED = InputTable(
    "people_feed",
    "reading_id bigint, person_id bigint, observed_at timestamp_ntz, loaded_at timestamp_ntz, "
    f"is_removed boolean, {PERSON_SCHEMA}",
)
DEPARTMENT_SECTORS = InputTable(
    "department_sectors", "department string, sector string"
)
SAVED_VIEWS = InputTable(
    "saved_views",
    "view_id bigint, title string, departments array<string>, genders array<string>, "
    "tiers array<string>, score_range struct<min_score: double, max_score: double>, "
    "name_text string, sort_by string, sort_desc boolean, page_no int",
)
