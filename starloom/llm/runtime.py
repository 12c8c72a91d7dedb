"""Helpers for running this package's Arrow code on executors and persisting intermediate tables to shared storage."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import text_slices
from starloom.operators.joins import hot_key_hashes, salted_join
from starloom.session import create_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to executors, once per application, so they can import it without installing it."""
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it was loaded from an archive that Spark already distributes.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = create_scratch_folder(spark, "library")
        folder.create_bytes(f"{_PACKAGE_DIR.name}.zip", buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{_PACKAGE_DIR.name}.zip")
        _shipped_app_ids.add(sc.applicationId)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back. Unlike a checkpoint, this allows column pruning."""
    path = f"{create_scratch_folder(df.sparkSession, label).path}/rows"
    df.write.option("compression", "zstd").option(
        "parquet.compression.codec.zstd.level", 1
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, salting the hot keys of ``df``. Reads ``df`` twice."""
    return salted_join(df, lookup, keys, how, hot_key_hashes(df, keys))


def sanitized_text(column: str = "text") -> Column:
    """Normalize text for the operators: nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def fingerprint() -> Column:
    """Return the SHA-256 digest of the sanitized text, which identifies exact duplicates."""
    return F.unhex(F.sha2(sanitized_text(), 256)).alias("fingerprint")


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It receives batches of a few megabytes with no nulls."""
    ship_library(spark)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[batch]) for batch in text_slices(texts)])

    return F.arrow_udf(apply_in_batches, return_type)(sanitized_text())


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``df`` as top-level columns, replacing any with the same names.

    The fields are expanded with a generator so that a downstream filter on one of them cannot re-evaluate the struct.
    """
    fields = df.select(struct_col).schema[0].dataType.names
    replaced_names = {name.lower() for name in fields}
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*passthrough_cols, F.inline_outer(F.array(struct_col)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once. A plain expression is re-evaluated at every reference."""
    return F.get(F.transform(F.array(value), lambda x: body(x)), 0)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
