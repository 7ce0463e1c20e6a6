"""Layered tables: ``bronze``, ``silver`` and ``gold`` schemas in the session
catalog, each table stored as Parquet under one root folder.

A store under the session's warehouse folder uses the schemas' plain names.  One
with a root of its own adds a short hash of it, so several stores in a session
don't see each other's tables.

Tables are external (``USING parquet LOCATION``).  A rebuild writes a new
version beside the old ones and then switches the table to it, so a query that
still reads the old version goes on undisturbed.  On a cluster the root must be
shared storage.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


def _quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _text(value: object) -> str:
    """A value as an SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Layers:
    """Read, replace and publish tables of the layered store."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        shared = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        self.root = (root or shared).rstrip("/")
        self.suffix = "" if self.root == shared else f"_{hashlib.sha256(self.root.encode()).hexdigest()[:8]}"

    def path(self, layer: str, name: str) -> str:
        """Folder holding a table's files."""
        return f"{self.root}/{layer}/{name}"

    def schema(self, layer: str) -> str:
        """The catalog schema that holds a layer's tables."""
        return layer + self.suffix

    def qualified(self, layer: str, name: str) -> str:
        """A table's name for use in SQL."""
        return f"{_quote(self.schema(layer))}.{_quote(name)}"

    def ensure_layer(self, layer: str) -> None:
        """Create the layer's schema when it is missing."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(self.schema(layer))}")

    def holds(self, layer: str, name: str) -> bool:
        """Whether the store has a table or view of that name."""
        return self.spark.catalog.tableExists(self.qualified(layer, name))

    def location(self, layer: str, name: str) -> str | None:
        """The folder of a table's current version; None without the table."""
        if not self.holds(layer, name):
            return None
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(layer, name)}").where("col_name = 'Location'").first()
        return described and described.data_type

    def table(self, layer: str, name: str) -> DataFrame:
        """A stored table or view."""
        return self.spark.table(self.qualified(layer, name))

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        properties: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Replace a table with ``df`` and return the stored table.

        The new version has a folder of its own, so ``df`` may read the table
        it replaces, and a schema change is picked up.  ``properties`` are kept
        with the table; see ``property``.
        """
        self.ensure_layer(layer)
        location = f"{self.path(layer, name)}/{uuid.uuid4()}"
        df.write.partitionBy(*partition_by).parquet(location)
        self._drop(layer, name)
        qualified, split = self.qualified(layer, name), ""
        if partition_by:
            split = f"PARTITIONED BY ({', '.join(map(_quote, partition_by))})"
        kept = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in (properties or {}).items())
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema)
        options = f"TBLPROPERTIES ({kept})" if kept else ""
        self.spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet {split} LOCATION {_text(location)} {options}")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")
        return self.table(layer, name)

    def property(self, layer: str, name: str, key: str) -> str | None:
        """A property that ``overwrite`` stored with the table; None without
        the property or the table."""
        if not self.holds(layer, name):
            return None
        found = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(layer, name)}").collect()}
        return found.get(key)

    def replace_partitions(self, df: DataFrame, layer: str, name: str, column: str) -> DataFrame:
        """Replace the partitions of ``column`` that ``df`` has rows for, add
        those that are new, and return the stored table.

        The rest of the table is neither read nor written.  New files go to a
        folder of their own, so ``df`` may read what it replaces.  A partition
        moves there in one step, so a job that stops in between loses no rows.
        """
        location = f"{self.path(layer, name)}/{uuid.uuid4()}"
        df.write.partitionBy(column).parquet(location)
        qualified = self.qualified(layer, name)
        folder = F.regexp_extract("_metadata.file_path", "^(.*)/", 1)
        written = self.spark.read.schema(df.schema).parquet(location).select(column, folder).distinct().collect()
        for value, path in written:
            part = f"PARTITION ({_quote(column)} = {_text(value)})"
            self.spark.sql(f"ALTER TABLE {qualified} ADD IF NOT EXISTS {part} LOCATION {_text(unquote(path))}")
            self.spark.sql(f"ALTER TABLE {qualified} {part} SET LOCATION {_text(unquote(path))}")
        return self.table(layer, name)

    def _drop(self, layer: str, name: str) -> None:
        """Drop a table or view of that name, whichever it is."""
        if not self.holds(layer, name):
            return
        kind = self.spark.catalog.getTable(self.qualified(layer, name)).tableType
        what = "VIEW" if kind == "VIEW" else "TABLE"
        self.spark.sql(f"DROP {what} IF EXISTS {self.qualified(layer, name)}")

    def publish_view(self, sql: str, layer: str, name: str) -> DataFrame:
        """Publish a query as a view, re-evaluated on every read."""
        self.ensure_layer(layer)
        qualified = self.qualified(layer, name)
        if self.holds(layer, name) and self.spark.catalog.getTable(self.qualified(layer, name)).tableType != "VIEW":
            self._drop(layer, name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {sql}")
        return self.table(layer, name)


def row_count_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One labelled row count per table, stacked with ``UNION ALL``.

    Each count is a separate partial aggregation, so no table's rows move; the
    union only stacks one row per table.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias("tbl"), F.col("rows"))
        for label, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
