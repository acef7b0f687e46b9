"""A warehouse with one catalog namespace per layer, backed by a folder of Parquet tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from castmart.operators.frames import create_empty_df, union_by_name
from castmart.runtime.folders import Folder
from castmart.runtime.scratch import create_scratch_folder

# Placeholder for the warehouse prefix in a view's SQL.
PREFIX = "{prefix}"

_STAMP = "_stamp"
_VIEW = "_view.sql"
_INVENTORY_SCHEMA = (
    "table_schema string, table_name string, table_type string, n_rows bigint"
)


class MissingTableError(LookupError):
    """Raised when a table or view does not exist, or its last write did not complete."""


class Warehouse:
    """Manages tables and views named ``layer.name``, exposed to SQL as ``<prefix>layer.name``.

    The prefix isolates warehouses that share a catalog. The folder is the source of truth:
    each session registers objects in its catalog on first use, so the stages of a refresh can
    run as separate applications without a metastore.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str = ""):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"A prefix may hold only letters, digits and underscores: {prefix!r}"
            )
        self.spark = spark
        self.root = Folder(spark, Folder(spark, path).uri())
        self.prefix = prefix
        self._registered: set[str] = set()
        self._folders: dict[str, Folder] = {}

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with a unique prefix in shared scratch space."""
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse").path,
            f"run_{uuid.uuid4().hex[:12]}_",
        )

    def store(self, name: str, df: DataFrame, stamp: str | None = None) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads it back.

        The stamp identifies the table's inputs and serves as a commit marker. It is cleared
        first and written last, so a table with a stamp is complete.
        """
        folder = self._folder(name)
        if not self._is_registered(name):
            self._create_namespace(name)
        if folder.exists():
            folder.ensure_replaceable()
            folder.write_note(_STAMP, "")
        self._registered.discard(name)
        df.write.saveAsTable(
            self.prefix + name, "parquet", "overwrite", path=folder.path
        )
        self._registered.add(name)
        folder.write_note(_STAMP, stamp or uuid.uuid4().hex)
        return self.spark.table(self.prefix + name)

    def stamp(self, name: str) -> str | None:
        """Return a complete table's stamp, or the stamp shared by all of a view's source tables."""
        folder = self._folder(name)
        if query := folder.read_note(_VIEW):
            stamps = {self.stamp(source) for source in _get_view_dependencies(query)}
            return stamps.pop() if len(stamps) == 1 else None
        return folder.read_note(_STAMP)

    def size_in_bytes(self, name: str) -> int:
        return self._folder(name).size_in_bytes()

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view. Warehouse table names in ``query`` must start with ``PREFIX``.

        This is a no-op if the view already has the same definition.
        """
        if self._folder(name).read_note(_VIEW) != query:
            self._register_view(name, query, "CREATE OR REPLACE VIEW")
            self._folder(name).write_note(_VIEW, query)

    def table(self, name: str) -> DataFrame:
        """Read a table or a view by name."""
        self._register(name)
        return self.spark.table(self.prefix + name)

    def register(self, layers: Iterable[str]) -> None:
        """Register the layers' complete tables and their views in the session catalog."""
        for layer in layers:
            folder = self.root / layer
            for name in folder.children_holding(_STAMP) + folder.children_holding(
                _VIEW
            ):
                with suppress(MissingTableError):
                    self._register(f"{layer}.{name}")

    def objects(self, layers: Iterable[str]) -> list[tuple[str, str, str]]:
        """Return the layer, name and type of each catalog table and view in the given layers."""
        layers = list(layers)
        self.register(layers)
        entries = {layer: self._catalog_entries(layer).items() for layer in layers}
        return [
            (layer, name, table_type)
            for layer in layers
            for name, table_type in entries[layer]
        ]

    def inventory(self, layers: Iterable[str]) -> DataFrame:
        """List the layers' tables and views from the catalog, each with its row count."""
        counts = [
            self.spark.table(f"{self.prefix}{layer}.{name}").select(
                lit(layer).alias("table_schema"),
                lit(name).alias("table_name"),
                lit(table_type).alias("table_type"),
                count("*").alias("n_rows"),
            )
            for layer, name, table_type in self.objects(layers)
        ]
        return (
            union_by_name(counts)
            if counts
            else create_empty_df(self.spark, _INVENTORY_SCHEMA)
        )

    def _catalog_entries(self, layer: str) -> dict[str, str]:
        namespace = self.prefix + layer
        if not self.spark.catalog.databaseExists(namespace):
            return {}
        entries = {}
        for keyword, table_type in (("TABLES", "BASE TABLE"), ("VIEWS", "VIEW")):
            for _, name, is_temporary in self.spark.sql(
                f"SHOW {keyword} IN {namespace}"
            ).collect():
                if not is_temporary:
                    entries[name] = table_type
        return entries

    def _is_registered(self, name: str) -> bool:
        """Return whether a table is in the catalog. Raise if it points to another location."""
        if name not in self._registered:
            if not self.spark.catalog.tableExists(self.prefix + name):
                return False
            details = self.spark.sql(f"DESCRIBE EXTENDED {self.prefix}{name}").collect()
            location = next(
                (row[1] for row in reversed(details) if row[0] == "Location"), ""
            )
            if location != self._folder(name).path:
                raise ValueError(
                    f"{self.prefix}{name} already names a table outside {self.root.path}; "
                    "give this warehouse another prefix"
                )
            self._registered.add(name)
        return True

    def _register(self, name: str) -> None:
        """Check that a table or view is complete, and register it in the catalog if needed."""
        if not self.stamp(name):
            raise MissingTableError(f"{name} has not been built in {self.root.path}")
        folder = self._folder(name)
        if query := folder.read_note(_VIEW):
            if not self.spark.catalog.tableExists(self.prefix + name):
                self._register_view(name, query, "CREATE VIEW IF NOT EXISTS")
        elif not self._is_registered(name):
            self._create_namespace(name)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.prefix}{name} USING parquet "
                f"LOCATION {_quote_sql_string(folder.path)}"
            )

    def _register_view(self, name: str, query: str, command: str) -> None:
        for source in _get_view_dependencies(query) - self._registered:
            self._register(source)
        self._create_namespace(name)
        self.spark.sql(
            f"{command} {self.prefix}{name} AS {query.replace(PREFIX, self.prefix)}"
        )

    def _create_namespace(self, name: str) -> None:
        layer = name.partition(".")[0]
        location = _quote_sql_string((self.root / layer).path)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION {location}"
        )

    def _folder(self, name: str) -> Folder:
        if not re.fullmatch(r"\w+\.\w+", name, re.ASCII):
            raise ValueError(f"Expected a name of the form layer.table, not {name!r}")
        return self._folders.setdefault(name, self.root / name.replace(".", "/"))


def publish_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a session-scoped temporary view and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _get_view_dependencies(view_query: str) -> set[str]:
    return set(re.findall(rf"{re.escape(PREFIX)}(\w+\.\w+)", view_query))


def _quote_sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
