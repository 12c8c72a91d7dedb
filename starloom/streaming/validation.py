"""Streaming validation of CSV lines as they arrive in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from starloom.operators.csv_lines import IS_DATA_LINE
from starloom.operators.rows import union_with_labels, union_all
from starloom.plans.validation import CSV_SCHEMAS, parse_data_lines
from starloom.schemas import CSV_DROP, DATE, ID, INT, TEXT, columns

_SKIP_REASON = "header or empty line"


class LineValidation:
    """Write accepted rows to ``accepted/<file name>`` as typed records and all other raw lines to ``quarantine``.

    The outputs are Parquet file sinks partitioned by batch date; their metadata logs provide exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def writers(self, lines_df: DataFrame) -> list[DataStreamWriter]:
        parsed_by_file = {
            file_name: parse_data_lines(lines_df, file_name)
            for file_name in CSV_SCHEMAS
        }
        accepted_writers = [
            self._sink(
                df.where("accepted").select(*self._typed(file_name).names),
                f"accepted/{file_name}",
            )
            for file_name, df in parsed_by_file.items()
        ]
        skipped_df = lines_df.where(f"NOT ({IS_DATA_LINE})").where(
            F.col("file_name").isin(*CSV_SCHEMAS)
        )
        rejected_dfs = [df.where("NOT accepted") for df in parsed_by_file.values()]
        quarantine_inputs = [
            skipped_df.withColumn("reason", F.lit(_SKIP_REASON)),
            *rejected_dfs,
        ]
        quarantine_df = union_all(
            df.select(*CSV_DROP.names, "reason") for df in quarantine_inputs
        )
        return [*accepted_writers, self._sink(quarantine_df, "quarantine")]

    def accepted(self, file_name: str) -> DataFrame:
        return self._spark.read.schema(self._typed(file_name)).parquet(
            f"{self._root}/accepted/{file_name}"
        )

    def quarantined(self) -> DataFrame:
        return self._spark.read.schema(columns(CSV_DROP, reason=TEXT)).parquet(
            f"{self._root}/quarantine"
        )

    def line_counts(self) -> DataFrame:
        """Count the skipped, accepted and rejected lines in the outputs by batch date and file name."""
        accepted_df = union_with_labels(
            {name: self.accepted(name).select("batch_date") for name in CSV_SCHEMAS},
            "file_name",
        )
        lines_df = union_all(
            [
                accepted_df,
                self.quarantined().select("file_name", "batch_date", "reason"),
            ],
            fill_missing=True,
        )
        return lines_df.groupBy("batch_date", "file_name").agg(
            F.count_if(F.col("reason") == _SKIP_REASON).alias("skipped_lines"),
            F.count_if(F.isnull("reason")).alias("accepted_lines"),
            F.count_if(F.col("reason") != _SKIP_REASON).alias("rejected_lines"),
        )

    @staticmethod
    def _typed(file_name: str) -> StructType:
        return columns(CSV_SCHEMAS[file_name], file_id=ID, line_no=INT, batch_date=DATE)

    def _sink(self, df: DataFrame, name: str) -> DataStreamWriter:
        sink_options = {
            "path": f"{self._root}/{name}",
            "checkpointLocation": f"{self._root}/checkpoints/{name}",
        }
        return (
            df.writeStream.format("parquet")
            .partitionBy("batch_date")
            .options(**sink_options)
        )
