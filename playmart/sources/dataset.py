"""Reader for a folder of exported Parquet tables, the input to the ``queries`` modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.model import CATALOGUE, EVENTS, SONGPLAYS, STAR_TABLES, Table
from playmart.sources.files import Location
from playmart.sources.layout import Layout
from playmart.sources.raw_json import RECORD_SCHEMA, files_to_records
from playmart.sources.scratch import create_scratch_folder
from playmart.sources.streams import read_parquet_stream
from playmart.sources.warehouse import Warehouse

_SPREAD_BYTES_PER_CORE = 64 << 20


class Dataset:
    """A folder of tables named ``<name>.parquet``, each a single file or a folder of files.

    * Raw JSON: ``log_lines``, ``song_files`` and the path mapping ``log_paths``.
    * Staging: ``events_data`` and ``song_data``.
    * An existing star schema: ``stored_songplays``, ``stored_users`` and so on.
    * Maintenance: ``archived_events`` and ``erasure_requests``.

    Only the tables that a query reads need to exist, and none is ever modified.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, table: Table) -> DataFrame:
        """Read a staging table or the stored copy of a star table."""
        return self._read(_file_name(table), table.schema)

    def staging(self) -> tuple[DataFrame, DataFrame]:
        """Read the staged events and the staged catalogue."""
        return self.read(EVENTS), self.read(CATALOGUE)

    def star(self) -> dict[str, DataFrame]:
        """Read the five stored star tables, keyed by name."""
        return {table.name: self.read(table) for table in STAR_TABLES}

    def erasure_requests(self) -> DataFrame:
        return self._read("erasure_requests", "user_id bigint")

    def log_lines(self) -> DataFrame:
        return self._spread("log_lines", self._read("log_lines", RECORD_SCHEMA))

    def song_files(self) -> DataFrame:
        files = self._read("song_files", "file_path string, body string")
        return self._spread("song_files", files_to_records(files))

    def log_paths(self) -> dict[str, str]:
        """Return the JSON path of each event column that has one."""
        paths = self._read("log_paths", "column_name string, json_path string")
        return dict(paths.filter(F.lower("column_name").isin(EVENTS.columns)).collect())

    def event_stream(self) -> DataFrame:
        return self._stream(EVENTS.name, EVENTS.schema)

    def log_line_stream(self) -> DataFrame:
        return self._spread("log_lines", self._stream("log_lines", RECORD_SCHEMA))

    def warehouse(self, *tables: Table) -> Warehouse:
        """Create a scratch warehouse seeded with ``tables`` and laid out for the dataset's size."""
        activity_tables = ("log_lines", _file_name(EVENTS), _file_name(SONGPLAYS))
        locations = [Location(self.spark, self._path(name)) for name in activity_tables]
        layout = Layout.for_size(sum(loc.size() for loc in locations if loc.exists()))
        warehouse = Warehouse(self.spark, create_scratch_folder(self.spark), layout)
        for table in tables:
            warehouse.create(table, adopt=self._path(_file_name(table)))
        return warehouse

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _spread(self, name: str, records: DataFrame) -> DataFrame:
        """Repartition a raw table across all cores if it is too small for one input split per core.

        JSON compresses so well that a few megabytes on disk can take seconds to parse.
        """
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            Location(self.spark, self._path(name)).size()
            > num_cores * _SPREAD_BYTES_PER_CORE
        ):
            return records
        return records.repartition(num_cores, "file_path", "line_no")

    def _stream(self, name: str, schema: str) -> DataFrame:
        # The streaming file source rejects a single-file path, but accepts a glob that matches it.
        return read_parquet_stream(
            self.spark, f"{self.folder}/{{{name}.parquet}}", schema
        )


def _file_name(table: Table) -> str:
    return f"stored_{table.name}" if table in STAR_TABLES else table.name
