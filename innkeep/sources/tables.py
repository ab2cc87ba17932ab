"""Read the hotel's tables and publish multi-table changes atomically.

A *source* is a directory with one `<table>.parquet` file or subdirectory per table, a directory
that a job has published to, or a mapping from table names to DataFrames.

Files are immutable. A job writes new Parquet directories under its output directory, then commits
a small manifest listing the directories of every table. Readers use the latest manifest, so they
see all of a job's changes or none, and an interrupted job needs no rollback.
"""

from __future__ import annotations

import json
import logging
import os
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from innkeep.functions.rules import listing
from innkeep.operators.frames import union_all
from innkeep.schema import MONEY, SCHEMAS, WIDE_MONEY
from innkeep.session import map_concurrently
from innkeep.sources.files import HadoopPath
from innkeep.sources.scratch import new_output_path

# A table that reaches this many directories is compacted into one on the next append.
MAX_PARTS = 256

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableLayout:
    """A table's manifest entry: its schema, Parquet `parts` and optional partition column.

    Each part is a path relative to the output directory, or an absolute path into the source.
    """

    schema: str
    parts: list[str]
    filed_by: str | None = None


@dataclass(frozen=True)
class Upsert:
    """Rows to update or insert by `key`. Keys must be unique and non-null."""

    rows: DataFrame
    key: list[str]


@dataclass(frozen=True)
class StagedWrite:
    """Rows written to the output directory but not yet committed to a manifest."""

    rows: DataFrame
    part: str


@dataclass(frozen=True)
class Change:
    """The table replacements, appends and upserts produced by one job.

    `filed_by` maps each partitioned table to its partition column. `marks` holds progress markers
    that are committed together with the data.
    """

    replace: Mapping[str, DataFrame | StagedWrite] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    upsert: Mapping[str, Upsert] = field(default_factory=dict)
    filed_by: Mapping[str, str] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    @property
    def tables(self) -> list[str]:
        return [*self.replace, *self.append, *self.upsert]

    def __or__(self, other: Change) -> Change:
        conflicts = set(self.tables) & set(other.tables)
        if conflicts:
            raise ValueError(f"Two changes to the same tables: {sorted(conflicts)}")
        attrs = [attr.name for attr in fields(self)]
        return Change(
            **{attr: {**getattr(self, attr), **getattr(other, attr)} for attr in attrs}
        )


class Store:
    """A snapshot of a directory's tables, as of when the store was opened or last published.

    Tables never published here are read from `base`, the job's source. Without a `base`, they are
    read from the source recorded in the latest manifest, or else from `<table>.parquet`.
    """

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, base: Tables | None = None
    ):
        self.spark = spark
        self.folder = str(HadoopPath(spark, os.fspath(folder)))
        manifests = HadoopPath(spark, f"{self.folder}/_versions").children()
        versions = [
            int(name.split(".")[0]) for name in manifests if name.endswith(".json")
        ]
        self.version = max(versions, default=0)
        manifest = (
            json.loads(self._manifest(self.version).read_text()) if versions else {}
        )
        self.published = {
            name: TableLayout(**t) for name, t in manifest.get("tables", {}).items()
        }
        self.marks: dict[str, int] = manifest.get("marks", {})
        if isinstance(base, Store) and base.folder == self.folder:
            base = None
        if base is None and manifest.get("base"):
            base = Store(spark, manifest["base"])
        self.base = base

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.published:
            return self._read(self.published[name])
        if self.base is not None:
            return self.base[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.plain_path(name))

    def has(self, name: str) -> bool:
        """Return whether the table exists in this store or its source."""
        if name in self.published:
            return True
        if self.base is None:
            return HadoopPath(self.spark, self.plain_path(name)).exists()
        return (
            self.base.has(name) if isinstance(self.base, Store) else name in self.base
        )

    def plain_path(self, name: str) -> str:
        """Return the path of a table's raw input files."""
        if self.base is None:
            return f"{self.folder}/{name}.parquet"
        if not isinstance(self.base, Store):
            raise TypeError(
                f"{name} was given as a DataFrame, so it has no files to follow"
            )
        return self.base.plain_path(name)

    def stage(
        self, name: str, rows: DataFrame, keep: Column
    ) -> tuple[StagedWrite, StagedWrite]:
        """Split `rows` on `keep` in one write. Return the rows for table `name` and the rejects."""
        directory = f"{self._new_directory()}/{name}"
        flagged_df = rows.withColumn("kept", keep)
        flagged_df.write.parquet(f"{self.folder}/{directory}", partitionBy="kept")

        def read_partition(part: str, schema: StructType) -> StagedWrite:
            HadoopPath(self.spark, f"{self.folder}/{part}").create_folder()
            return StagedWrite(self._read(TableLayout(schema.json(), [part])), part)

        accepted = read_partition(
            f"{directory}/kept=true", rows.select(*SCHEMAS[name].names).schema
        )
        return accepted, read_partition(f"{directory}/kept=false", rows.schema)

    def publish(self, change: Change, drop_others: bool = False) -> None:
        """Write a change set and commit it atomically as a new version.

        With `drop_others`, the new version contains only the tables in `change`. If another job has
        published since this store was opened, FileExistsError is raised and nothing is committed.
        """
        version = self.version + 1
        directory = self._new_directory()
        new_layouts = map_concurrently(
            self.spark,
            lambda name: self._write(name, change, f"{directory}/{name}.parquet"),
            change.tables,
        )
        tables = new_layouts if drop_others else self.published | new_layouts
        marks = ({"rebuilt": version} if drop_others else self.marks) | dict(
            change.marks
        )
        base = self.base.folder if isinstance(self.base, Store) else None
        manifest = {"base": base, "marks": marks, "tables": tables}
        self._manifest(version).create_text(
            json.dumps(manifest, indent=1, default=asdict)
        )
        self.version, self.published, self.marks = version, tables, marks
        _logger.info(
            "Published version %d of %s: %s",
            version,
            self.folder,
            ", ".join(new_layouts),
        )

    def unused_directories(self) -> list[str]:
        """List unreferenced data directories left by older versions and interrupted jobs.

        They are safe to delete once no reader is using them.
        """
        parts = [part for table in self.published.values() for part in table.parts]
        referenced = {part.split("/")[1] for part in parts if part.startswith("data/")}
        names = HadoopPath(self.spark, f"{self.folder}/data").children()
        candidates = (name for name in names if int(name.split("-")[0]) <= self.version)
        return sorted(
            f"{self.folder}/data/{name}"
            for name in candidates
            if name not in referenced
        )

    def _new_directory(self) -> str:
        return f"data/{self.version + 1:06}-{uuid.uuid4().hex[:12]}"

    def _manifest(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.folder}/_versions/{version:06}.json")

    def _address(self, part: str) -> str:
        return f"{self.folder}/{part}" if part.startswith("data/") else part

    def _parts(self, name: str) -> list[str] | None:
        """Return the table's current part paths, or None if it was supplied as a DataFrame."""
        if name in self.published:
            return self.published[name].parts
        if name not in SCHEMAS:
            return []
        if self.base is None:
            return [self.plain_path(name)]
        base_parts = self.base._parts(name) if isinstance(self.base, Store) else None
        return base_parts and [self.base._address(part) for part in base_parts]

    def _write(self, name: str, change: Change, part: str) -> TableLayout:
        """Write the changes for one table. Appends reuse the existing parts where possible."""
        existing_parts = []
        partition_column = change.filed_by.get(name)
        if name in change.replace:
            rows = change.replace[name]
        elif name in change.upsert:
            rows = change.upsert[name].rows
            key = change.upsert[name].key
            if name in self.published and rows.isEmpty():
                return self.published[name]
            if self._parts(name) != []:
                unchanged_df = self[name].join(rows.select(*key), key, "left_anti")
                rows = rows.unionByName(unchanged_df)
        else:
            rows = change.append[name]
            existing_parts = self._parts(name)
            if existing_parts is None or len(existing_parts) >= MAX_PARTS:
                rows = self[name].unionByName(rows)
                existing_parts = []
            elif existing_parts:
                # The empty union coerces each column to the wider of its existing and new types.
                rows = self[name].limit(0).unionByName(rows)

        if isinstance(rows, StagedWrite):
            return TableLayout(rows.rows.schema.json(), [rows.part])
        if name in SCHEMAS:
            rows = cast_to_schema(name, rows.select(*SCHEMAS[name].names))
        rows.write.parquet(self._address(part), partitionBy=partition_column)
        return TableLayout(
            rows.schema.json(), [*existing_parts, part], partition_column
        )

    def _read(self, layout: TableLayout) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(json.loads(layout.schema)))
        paths = [self._address(part) for part in layout.parts]
        if layout.filed_by:
            return union_all(reader.parquet(path) for path in paths)
        return reader.parquet(*paths)


Tables = Store | Mapping[str, DataFrame]
Source = str | os.PathLike | Tables
Target = str | os.PathLike | None


def cast_to_schema(name: str, rows: DataFrame) -> DataFrame:
    """Cast a table's columns to their declared types, e.g. after reading from text files.

    Values that fail to cast become null. The load rejects those rows using `uncastable_values`.
    """
    casts = _build_casts(name, rows)
    return rows.withColumns(casts) if casts else rows


def uncastable_values(name: str, rows: DataFrame) -> Column:
    """List each row's columns and values that `cast_to_schema` cannot cast, or null if none."""
    raw_values = {column: F.col(column).cast("string") for column in rows.columns}
    return listing(
        (
            F.concat(F.lit(f"{column}: "), raw_values[column]),
            (raw_values[column] != "") & cast_value.isNull(),
        )
        for column, cast_value in _build_casts(name, rows).items()
    )


def _build_casts(name: str, rows: DataFrame) -> dict[str, Column]:
    actual_types = {column.name: column.dataType for column in rows.schema}
    return {
        column.name: F.col(column.name).try_cast(column.dataType)
        for column in SCHEMAS.get(name, [])
        if actual_types.get(column.name, column.dataType) != column.dataType
        and (actual_types[column.name], column.dataType) != (WIDE_MONEY, MONEY)
    }


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the source's tables by name, with their declared column types."""
    if isinstance(source, Mapping):
        return {name: cast_to_schema(name, rows) for name, rows in source.items()}
    return source if isinstance(source, Store) else Store(spark, source)


def open_store(spark: SparkSession, source: Source, target: Target = None) -> Store:
    """Open `target` as an overlay on `source`. Tables already published there take precedence.

    Without a `target`, output is written to a new directory under `spark.checkpoint.dir`.
    """
    return Store(
        spark, target or new_output_path(spark), base=open_tables(spark, source)
    )
