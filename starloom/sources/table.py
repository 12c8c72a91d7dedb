"""Versioned tables with atomic commits on plain partitioned files.

Each write goes to new folders, ``<table>/<partition>=<value>/write=<id>``, and becomes visible only when a small
manifest of the table's active folders is committed to its journal. Readers therefore never see a partial write, a
job can read the table it is overwriting, and a crash leaves the previous version intact. This module never deletes
files; ``retired_folders`` lists the paths that storage lifecycle rules may reclaim.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from starloom.schemas import DATE, TEXT, columns
from starloom.sources.files import Folder, Journal
from starloom.sources.inputs import empty_dataframe

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Column added by ``read_by_file`` that holds each row's source file.
SOURCE_FILE_COLUMN = "stored_in"

PARQUET_OPTIONS = {"compression": "zstd"}

PartitionValues = tuple[str | None, ...]


class Partition(NamedTuple):
    """A partition column. ``rule`` is the SQL expression that derives it when it is missing from the input."""

    name: str
    kind: DataType
    rule: str | None = None


BY_BATCH = (Partition("batch_date", DATE),)


def _parse_partition_values(folder: str) -> PartitionValues:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[:-1])
    return tuple(None if value == _NULL_PARTITION else value for value in values)


def _parent_folder(file_path: str) -> str:
    return unquote(file_path).rpartition("/")[0]


def _source_file_filter(files: Collection[str]) -> Column:
    return F.expr(
        f"{SOURCE_FILE_COLUMN} IN ({', '.join(map(repr, files))})" if files else "false"
    )


def get_source_files(df: DataFrame) -> list[str]:
    """Return the distinct source files of a DataFrame read with ``read_by_file``."""
    return [row[0] for row in df.select(SOURCE_FILE_COLUMN).distinct().collect()]


@dataclass
class StoredTable:
    """A versioned, single-writer table with the given ``schema``, stored under ``path``.

    Partition columns outside the schema affect only the file layout; ``read`` can optionally include them. Writes
    accept ``notes``, JSON metadata that is committed atomically with the data to track progress.
    ``rebalance`` shuffles rows into evenly sized files per partition; disable it for bulk writes to few partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitions: Sequence[Partition] = ()
    sort_by: Sequence[str] = ()
    rebalance: bool = True
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=PARQUET_OPTIONS.copy)

    def __post_init__(self) -> None:
        self._folder = Folder(self.spark, self.path)
        self._journal = Journal(self.spark, f"{self.path}/_versions")
        self._partition_names = [partition.name for partition in self.partitions]

    @property
    def name(self) -> str:
        return self._folder.path.rpartition("/")[2]

    def version(self) -> int:
        """Return the current version, which increases with every commit and can be used for time travel."""
        return self._journal.last_number()

    def exists(self) -> bool:
        return "schema" in self._journal.latest()

    def notes(self) -> dict[str, Any]:
        return self._journal.latest().get("notes", {})

    def folders(self) -> list[str]:
        return self._journal.latest().get("folders", [])

    def batches(self) -> set[date]:
        """Return the batch dates that have data. The first partition column must be a batch date."""
        return {
            date.fromisoformat(values[0])
            for values in map(_parse_partition_values, self.folders())
            if values[0]
        }

    def retired_folders(self, keep_from_version: int) -> list[str]:
        """List replaced or uncommitted folders, and replaced files, that are unused from ``keep_from_version`` on."""
        versions = range(keep_from_version, self.version() + 1)
        referenced = {
            name
            for version in versions
            for name in self._journal.read(version).get("folders", [])
        }
        referenced.update(self.folders())
        unreferenced = [
            name for name in self._folders_of_write("*") if name not in referenced
        ]
        replaced_files = self._journal.read(keep_from_version).get("replaced_files", [])
        return [
            f"{self.path}/{name}"
            for name in [*unreferenced, *map(unquote, replaced_files)]
        ]

    def read(
        self,
        version: int | None = None,
        *,
        layout: bool = False,
        only: Collection[PartitionValues] | None = None,
    ) -> DataFrame:
        """Read a snapshot as of ``version`` (the latest by default). Later writes do not affect the result.

        ``layout`` adds the partition columns outside the schema; ``only`` restricts the read to those partitions.
        """
        df, schema_cols = self._scan(version, only)
        return df.drop(SOURCE_FILE_COLUMN) if layout else df.select(*schema_cols)

    def read_by_file(self, files: Collection[str] | None = None) -> DataFrame:
        """Read rows with their partition columns and ``SOURCE_FILE_COLUMN``, scanning only ``files`` if given."""
        df, _ = self._scan(None, None)
        return df if files is None else df.where(_source_file_filter(files))

    def stamp(self, predicate: Callable[[PartitionValues], bool]) -> str:
        """Return a fingerprint that changes whenever data changes in a partition matching ``predicate``."""
        manifest = self._journal.latest()
        folders = [
            name
            for name in manifest.get("folders", [])
            if predicate(_parse_partition_values(name))
        ]
        files = [
            name
            for name in manifest.get("replaced_files", [])
            if predicate(_parse_partition_values(_parent_folder(name)))
        ]
        return hashlib.sha256(repr(sorted(folders + files)).encode()).hexdigest()

    def read_batches(self, batches: Collection[date]) -> DataFrame:
        """Read the partitions whose first column is in ``batches``, without listing the other folders."""
        return self.read(only=self._partitions_of_batches(batches))

    def partitions_of(self, df: DataFrame) -> set[PartitionValues]:
        """Return the distinct partition values for the rows in ``df``."""
        partition_exprs = [
            self._partition_value(df, partition).cast("string")
            for partition in self.partitions
        ]
        return {tuple(row) for row in df.select(*partition_exprs).distinct().collect()}

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._journal.add({"schema": self.schema.jsonValue()})

    def drop(self) -> None:
        """Drop the table if it exists, without deleting its files."""
        if self.exists():
            self._journal.add({})

    def append(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> bool:
        """Append ``df`` and return whether the table changed. An empty ``df`` alone writes no file or version."""
        return self._change(df, lambda partition: False, notes)

    def overwrite(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> bool:
        return self._change(df, lambda partition: True, notes)

    def replace_partitions(
        self,
        partitions: Collection[PartitionValues],
        df: DataFrame | None,
        notes: Mapping[str, Any] | None = None,
    ) -> bool:
        """Overwrite ``partitions`` with ``df``. Partitions with no replacement rows are cleared."""
        return self._change(df, lambda partition: partition in partitions, notes)

    def replace_batches(self, batches: Collection[date], df: DataFrame | None) -> bool:
        """Overwrite the partitions whose first column is in ``batches`` with ``df``, or clear them if it is None."""
        return self.replace_partitions(self._partitions_of_batches(batches), df)

    def replace_where(self, condition: Column, df: DataFrame | None = None) -> bool:
        """Replace the rows matching ``condition`` with ``df``, rewriting only the affected partitions."""
        affected_partitions = self.partitions_of(
            self.read(layout=True).where(condition)
        )
        retained_df = self.read(layout=True, only=affected_partitions).where(
            ~condition.eqNullSafe(True)
        )
        return self.replace_partitions(
            affected_partitions,
            retained_df if df is None else retained_df.unionByName(self._laid_out(df)),
        )

    def replace_files(
        self,
        files: Collection[str],
        df: DataFrame,
        notes: Mapping[str, Any] | None = None,
    ) -> bool:
        """Replace individual ``files`` with ``df``, leaving the other files in their partitions unchanged."""
        return self._change(df, lambda partition: False, notes, files)

    def _scan(
        self, version: int | None, only: Collection[PartitionValues] | None
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows with partition and source file columns, and the declared schema's column names."""
        manifest = (
            self._journal.latest() if version is None else self._journal.read(version)
        )
        table_schema = (
            StructType.fromJson(manifest["schema"])
            if "schema" in manifest
            else self.schema
        )
        full_schema = columns(
            table_schema,
            **{partition.name: partition.kind for partition in self.partitions},
        )
        folders = [
            name
            for name in manifest.get("folders", [])
            if only is None or _parse_partition_values(name) in only
        ]
        if not folders:
            return (
                empty_dataframe(
                    self.spark, columns(full_schema, **{SOURCE_FILE_COLUMN: TEXT})
                ),
                table_schema.names,
            )
        reader = self.spark.read.format(self.file_format).options(
            basePath=self.path, **self.options
        )
        df = reader.schema(columns(full_schema, write=TEXT)).load(
            [f"{self.path}/{name}" for name in folders]
        )
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(self.partitions) - 2
        )
        df = df.select(*full_schema.names, relative_path.alias(SOURCE_FILE_COLUMN))
        replaced_files = manifest.get("replaced_files")
        return (
            df.where(~_source_file_filter(replaced_files)) if replaced_files else df
        ), table_schema.names

    def _partitions_of_batches(self, batches: Collection[date]) -> set[PartitionValues]:
        iso_dates = {batch.isoformat() for batch in batches}
        return {
            values
            for values in map(_parse_partition_values, self.folders())
            if values[0] in iso_dates
        }

    def _partition_value(self, df: DataFrame, partition: Partition) -> Column:
        is_derived = partition.rule is not None and partition.name not in df.columns
        return F.expr(partition.rule if is_derived else f"`{partition.name}`")

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Validate ``df`` against the schema and select only the table's data and partition columns."""
        actual_types = dict(df.dtypes)
        invalid_cols = [
            column.name
            for column in self.schema
            if actual_types.get(column.name) != column.dataType.simpleString()
        ]
        if invalid_cols:
            raise TypeError(
                f"Columns {invalid_cols} are missing or do not have the types that {self.name} declares."
            )
        return df.select(
            *[name for name in self.schema.names if name not in self._partition_names],
            *[
                self._partition_value(df, partition).alias(partition.name)
                for partition in self.partitions
            ],
        )

    def _folders_of_write(self, write_id: str) -> list[str]:
        return self._folder.glob(
            "/".join(
                [*(f"{name}=*" for name in self._partition_names), f"write={write_id}"]
            )
        )

    def _write_files(self, df: DataFrame) -> list[str]:
        write_id = uuid.uuid4().hex
        df = self._laid_out(df)
        if self.partitions and self.rebalance:
            df = df.hint("rebalance", *self._partition_names)
        partition_cols = [*self._partition_names, "write"]
        (
            df.withColumn("write", F.lit(write_id))
            .sortWithinPartitions(*partition_cols, *self.sort_by)
            .write.format(self.file_format)
            .options(**self.options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .partitionBy(*partition_cols)
            .mode("append")
            .save(self.path)
        )
        return self._folders_of_write(write_id)

    def _change(
        self,
        df: DataFrame | None,
        should_replace: Callable[[PartitionValues], bool],
        notes: Mapping[str, Any] | None,
        files: Collection[str] = (),
    ) -> bool:
        version = self.version()
        old_manifest = {
            "schema": self.schema.jsonValue(),
            "folders": [],
            "replaced_files": [],
            "notes": {},
        }
        old_manifest |= self._journal.read(version)
        retained_folders = dict.fromkeys(
            name
            for name in old_manifest["folders"]
            if not should_replace(_parse_partition_values(name))
        )
        new_manifest = old_manifest | {
            "folders": [
                *retained_folders,
                *([] if df is None else self._write_files(df)),
            ],
            "replaced_files": [
                name
                for name in [*old_manifest["replaced_files"], *files]
                if _parent_folder(name) in retained_folders
            ],
            "notes": {**old_manifest["notes"], **(notes or {})},
        }
        if new_manifest != old_manifest:
            self._journal.add(new_manifest, after=version)
        return new_manifest != old_manifest
