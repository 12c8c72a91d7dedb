"""Validate the daily drops: profile them, write a cleaned copy alongside the raw data, and store rejected rows.

All outputs are partitioned by batch, and revalidating a batch overwrites its outputs.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.functions.cells import MAX_SAFE_DIGITS
from starloom.functions.text import concat_matching_names
from starloom.operators.csv_lines import (
    IS_DATA_LINE,
    bind_cells,
    header_names,
    missing_cells,
    parse_lines,
)
from starloom.operators.joins import lookup_join
from starloom.operators.profile import count_missing, missing_values
from starloom.operators.rows import absent_value_flags, union_all
from starloom.plans.loading import BatchReport, build_batch_reports, of_batches
from starloom.plans.star import OPTIONAL_COLUMNS
from starloom.schemas import COUNT, DATE, DOUBLE, TEXT, columns
from starloom.session import run_in_parallel, materialize
from starloom.sources.csv_files import (
    CSV_OPTIONS,
    EXPORTED_DIGITS,
    GZIP_CSV_OPTIONS,
    with_line_numbers,
)
from starloom.sources.lake import Lake
from starloom.sources.table import StoredTable

log = logging.getLogger(__name__)


class CsvDrop(NamedTuple):
    """Specification of a CSV source whose accepted rows count as rows of the typed drop named by ``feeds``."""

    feeds: str
    schema: StructType
    id_digits: int = MAX_SAFE_DIGITS


TYPED_DROPS = ("payment_drop", "rental_drop")

# Schemas of the kiosk files.
CSV_SCHEMAS = {"payment.csv": schemas.PAYMENT, "rental.csv": schemas.RENTAL}

# The operational database exports the same tables with floating-point amounts and full-width IDs.
CSV_DROPS = {
    "payment.csv": CsvDrop("payment_drop", schemas.PAYMENT),
    "rental.csv": CsvDrop("rental_drop", schemas.RENTAL),
    "payment_export.csv": CsvDrop(
        "payment_drop", columns(schemas.PAYMENT, amount=DOUBLE), EXPORTED_DIGITS
    ),
    "rental_export.csv": CsvDrop("rental_drop", schemas.RENTAL, EXPORTED_DIGITS),
}

_PROFILE_SCHEMA = columns(
    batch_date=DATE, column_name=TEXT, line_count=COUNT, missing_count=COUNT
)
_REJECTED_LINE_SCHEMA = columns(schemas.CSV_DROP, file_path=TEXT, reason=TEXT)


@dataclass(frozen=True)
class ValidatedDrop:
    """Validation output tables for one source. ``quarantined`` holds the lines of files rejected in full."""

    cleaned: StoredTable
    rejected: StoredTable
    profile: StoredTable
    quarantined: StoredTable

    @classmethod
    def of(cls, lake: Lake, source: str) -> ValidatedDrop:
        """Return the output tables for a typed drop (``payment_drop``) or a CSV drop (``payment.csv``).

        The cleaned copy of a CSV drop is also stored as CSV.
        """
        name = f"{source.removesuffix('.csv').partition('_')[0]}_cleaned"
        if source in CSV_DROPS:
            schema = columns(CSV_DROPS[source].schema, batch_date=DATE)
            rejected_schema = _REJECTED_LINE_SCHEMA
            # Exports arrive as large files, which need no rebalancing but are worth compressing.
            is_export = source not in CSV_SCHEMAS
            storage_options = {
                "options": GZIP_CSV_OPTIONS if is_export else CSV_OPTIONS,
                "rebalance": not is_export,
            }
            cleaned = lake.cleaned_copy(
                source, name, schema, file_format="csv", **storage_options
            )
        else:
            rejected_schema = columns(schemas.DATED_SOURCES[source], reason=TEXT)
            cleaned = lake.cleaned_copy(
                source, name, schemas.DATED_SOURCES[source], rebalance=False
            )
        output_schemas = {
            "rejected": rejected_schema,
            "profile": _PROFILE_SCHEMA,
            "quarantined": _REJECTED_LINE_SCHEMA,
        }
        return cls(
            cleaned,
            **{
                kind: lake.findings(source, kind, schema)
                for kind, schema in output_schemas.items()
            },
        )

    def store(
        self,
        checked: DataFrame,
        rejects: DataFrame,
        missing_flags: Mapping[str, Column],
        batches: Sequence[date],
    ) -> list[BatchReport]:
        """Write the ``accepted`` rows, ``rejects`` and profile. One aggregation counts both rows and missing values."""

        def profile_and_report() -> list[BatchReport]:
            counts = materialize(
                count_missing(
                    checked,
                    ["batch_date"],
                    {**missing_flags, "accepted": F.col("accepted")},
                )
            )
            self.profile.replace_batches(
                batches, counts.where("column_name != 'accepted'")
            )
            return build_batch_reports(
                self.cleaned.name,
                counts.where("column_name = 'accepted'").drop("column_name"),
                batches,
            )

        *_, reports = run_in_parallel(
            checked.sparkSession,
            lambda: self.cleaned.replace_batches(batches, checked.where("accepted")),
            lambda: self.rejected.replace_batches(batches, rejects),
            profile_and_report,
        )
        return reports


def get_drop_sources(drop: str) -> list[str]:
    """Return all lake sources for a typed drop: the drop itself and the CSV drops that feed it."""
    return [drop, *(source for source, spec in CSV_DROPS.items() if spec.feeds == drop)]


def validate_deliveries(
    lake: Lake, drop: str, batches: Sequence[date]
) -> list[BatchReport]:
    """Validate each source from ``get_drop_sources`` that has landed data for the given batches."""
    landed = [
        source
        for source in get_drop_sources(drop)
        if set(lake.batches(source)) & set(batches)
    ]
    return [
        report
        for source in landed or [drop]
        for report in validate_source(lake, source, batches)
    ]


def validate_source(
    lake: Lake, source: str, batches: Sequence[date]
) -> list[BatchReport]:
    """Validate a typed or CSV drop as the daily job does, including CSV header checks."""
    if source in CSV_DROPS:
        return validate_csv_drop(lake, source, batches, check_headers=True)
    return validate_typed_drop(lake, source, batches)


def read_cleaned_rows(lake: Lake, drop: str, batches: Sequence[date]) -> DataFrame:
    """Read the batches' accepted rows from every source in ``get_drop_sources``, cast to the drop's schema."""
    typed_table, *csv_tables = (
        ValidatedDrop.of(lake, source).cleaned for source in get_drop_sources(drop)
    )
    cast_cols = [F.col(field.name).cast(field.dataType) for field in typed_table.schema]
    return union_all(
        table.read_batches(batches).select(*cast_cols)
        for table in [typed_table, *filter(StoredTable.exists, csv_tables)]
    )


def parse_data_lines(lines: DataFrame, file_name: str) -> DataFrame:
    """Parse the data lines for ``file_name``, adding ``accepted`` and a rejection ``reason``. Supports streaming."""
    return _parse_with_reject_reason(
        lines.where(F.col("file_name") == file_name).where(IS_DATA_LINE),
        CSV_DROPS[file_name],
    )


def validate_lines(
    lake: Lake, file_name: str, batches: Sequence[date], lines: DataFrame
) -> DataFrame:
    """Validate files given as numbered ``lines``. Return each data line with its parsed values and validation result."""
    checked = materialize(
        parse_data_lines(of_batches(lines, batches), file_name).withColumns(
            _null_unless_rejected("line_text")
        )
    )
    rejects = checked.where("NOT accepted").withColumn(
        "file_path", F.lit(None).cast("string")
    )
    ValidatedDrop.of(lake, file_name).store(
        checked, rejects, _missing_flags(CSV_DROPS[file_name]), batches
    )
    return checked


def validate_csv_drop(
    lake: Lake, source: str, batches: Sequence[date], check_headers: bool = False
) -> list[BatchReport]:
    """Validate the CSV files in a source's date partitions. The first line of each file is its header.

    With ``check_headers``, an entire file is quarantined if its header does not list the declared columns in order.
    Lines are parsed during the scan. Only failed lines keep their raw text and are assigned line numbers.
    """
    spec = CSV_DROPS[source]
    outputs = ValidatedDrop.of(lake, source)
    lines = lake.scan_lines(source, batches).withColumn("file_name", F.lit(source))
    parsed = materialize(
        _parse_with_reject_reason(lines, spec).withColumns(
            _null_unless_rejected("line_text", "file_path")
        )
    )

    header_aggs = [
        F.min("position").alias("header_at"),
        F.min_by("line_text", "position").alias("line_text"),
    ]
    has_valid_header = header_names().eqNullSafe(F.lit(spec.schema.names)) | F.lit(
        not check_headers
    )
    headers = parsed.where("split_start = 0").groupBy("file_id").agg(*header_aggs)
    files = materialize(
        headers.select("file_id", "header_at", has_valid_header.alias("is_sound"))
    )

    quarantined = None
    if not files.where("NOT is_sound").isEmpty():
        log.warning(
            "Some %s files have the wrong header; see %s.",
            source,
            outputs.quarantined.path,
        )
        invalid_file_lines = materialize(
            lookup_join(
                lines,
                files.where("NOT is_sound"),
                ["file_id"],
                "left_semi",
                like=parsed,
            )
        )
        quarantined = with_line_numbers(
            invalid_file_lines, invalid_file_lines
        ).withColumn("reason", F.lit("header differs from the declared one"))
    outputs.quarantined.replace_batches(batches, quarantined)

    valid_file_lines = lookup_join(
        parsed, files.where("is_sound"), ["file_id"], "inner"
    )
    checked = valid_file_lines.where(
        "position != header_at AND (accepted OR line_text != '')"
    )
    return outputs.store(
        checked,
        with_line_numbers(checked.where("NOT accepted"), parsed),
        _missing_flags(spec),
        batches,
    )


def validate_typed_drop(
    lake: Lake, source: str, batches: Sequence[date]
) -> list[BatchReport]:
    """Validate a typed drop, rejecting rows with a null or NaN in a required column."""
    raw = lake.read(source, batches)
    missing_col_names = concat_matching_names(absent_value_flags(raw, OPTIONAL_COLUMNS))
    checked = raw.withColumns(
        {
            "accepted": missing_col_names == "",
            "reason": F.concat(F.lit("missing: "), missing_col_names),
        }
    )
    missing_flags = missing_values(raw.drop("batch_date"))
    return ValidatedDrop.of(lake, source).store(
        checked, checked.where("NOT accepted"), missing_flags, batches
    )


def profile_csv_drops(lines: DataFrame) -> DataFrame:
    """Count missing values in each declared column, per batch and file name, without parsing the values."""
    return union_all(
        count_missing(
            bind_cells(
                lines.where(F.col("file_name") == file_name).where(IS_DATA_LINE),
                schema.names,
            ),
            ["batch_date", "file_name"],
            missing_cells(schema.names),
        )
        for file_name, schema in CSV_SCHEMAS.items()
    )


def _parse_with_reject_reason(lines: DataFrame, spec: CsvDrop) -> DataFrame:
    parsed = parse_lines(lines, spec.schema, OPTIONAL_COLUMNS, spec.id_digits)
    return parsed.withColumn(
        "reason", F.expr("if(accepted, NULL, 'missing or unreadable: ' || unreadable)")
    )


def _missing_flags(spec: CsvDrop) -> dict[str, Column]:
    return {name: F.col(f"missing.{name}") for name in spec.schema.names}


def _null_unless_rejected(*col_names: str) -> dict[str, Column]:
    return {name: F.when(~F.col("accepted"), F.col(name)) for name in col_names}
