"""Tests for stored tables, the data lake, CSV readers, SQL over named DataFrames and JDBC databases."""

from __future__ import annotations

import re
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom import schemas
from starloom.schemas import DATE, ID, TEXT, columns
from starloom.session import create_scratch_folder, get_checkpoint_dir
from starloom.sources.csv_files import read_csv_inferred, read_csv_lines, read_csv_typed
from starloom.sources.files import ConcurrentWriteError, Journal
from starloom.sources.jdbc import configured_database, embedded_database
from starloom.sources.lake import Lake, IncompleteDeliveryError
from starloom.sources.ranges import DateRange, range_partitioned_table
from starloom.sources.table import BY_BATCH, StoredTable
from starloom.sources.views import run_sql
from starloom.sources.warehouse import Mart
from tests.support import at, to_multiset, day, files_under, make_df, executed_plan

ITEM_SCHEMA = columns(id=ID, note=TEXT, batch_date=DATE)
MONDAY = day("2007-12-24")
TUESDAY = day("2007-12-25")
STORED_ROWS = [(1, "a", MONDAY), (2, None, MONDAY), (3, "c", TUESDAY), (4, "d", None)]
JOB_FAILURE = (Py4JJavaError, PySparkException)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    table = StoredTable(
        spark, str(tmp_path / "items"), ITEM_SCHEMA, BY_BATCH, sort_by=["id"]
    )
    table.append(make_df(spark, ITEM_SCHEMA, STORED_ROWS))
    return table


@pytest.fixture
def payments(spark):
    return make_df(
        spark,
        schemas.PAYMENT_DROP,
        [{"payment_id": 1, "batch_date": MONDAY}, {"batch_date": TUESDAY}],
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_empty_append_writes_no_files(table):
    files_before = files_under(table.path)
    assert not table.append(table.read().where("id < 0"))
    assert files_under(table.path) == files_before


def test_failed_overwrite_leaves_table_unchanged(spark, table):
    note_expr = "if(id = 999, raise_error('lost'), 'x') AS note"
    failing_df = spark.range(1000).selectExpr(
        "id", note_expr, "DATE '2008-01-01' AS batch_date"
    )
    with pytest.raises(JOB_FAILURE):
        table.overwrite(failing_df)
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)


def test_self_overwrite_preserves_snapshot_isolation(table):
    snapshot_df = table.read()
    table.overwrite(table.read().where("id = 1"))
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS[:1])
    assert (
        to_multiset(snapshot_df)
        == to_multiset(table.read(version=1))
        == to_multiset(STORED_ROWS)
    )
    assert table.retired_folders(keep_from_version=1) == []
    assert len(table.retired_folders(keep_from_version=2)) == 3


def test_replace_where_rewrites_only_affected_partitions(spark, table):
    unaffected_folders = {name for name in table.folders() if str(TUESDAY) in name}
    table.replace_where(
        F.col("note").isin("a", "d"), make_df(spark, ITEM_SCHEMA, [(9, "new", MONDAY)])
    )
    assert to_multiset(table.read()) == to_multiset(
        [*STORED_ROWS[1:3], (9, "new", MONDAY)]
    )
    assert unaffected_folders < set(table.folders())


def test_append_rejects_column_type_mismatch(table):
    with pytest.raises(TypeError, match="id"):
        table.append(table.read().withColumn("id", F.col("id").cast("float")))


def test_files_are_sorted_for_data_skipping(spark, table):
    unsorted_df = spark.range(5000).selectExpr(
        "xxhash64(id) AS id", "'x' AS note", "DATE '2008-01-01' AS batch_date"
    )
    table.overwrite(unsorted_df)
    (folder,) = table.folders()
    for file in Path(table.path, folder).glob("*.parquet"):
        ids = pq.ParquetFile(file).read()["id"].to_pylist()
        assert ids == sorted(ids)


def test_journal_rejects_second_concurrent_write(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.add({"writer": 1}, after=0)
    with pytest.raises(ConcurrentWriteError):
        journal.add({"writer": 2}, after=0)
    assert journal.records() == [{"writer": 1}]


def test_journal_reads_latest_record_from_any_writer(spark, tmp_path):
    reader = Journal(spark, str(tmp_path))
    for number in range(1, 20):
        Journal(spark, str(tmp_path)).add({"number": number})
        assert number % 6 or reader.latest() == {"number": number}


def test_fact_sale_is_partitioned_and_pruned_by_half_year(spark, warehouse):
    timestamps = [
        "2007-06-01",
        "2007-06-30 23:59:59.999999",
        "2007-07-01",
        "2007-12-30",
        "2039-01-01",
    ]
    sales = [
        {"payment_id": 1, "payment_date": at(ts), "insert_date": MONDAY}
        for ts in timestamps
    ]
    warehouse.fact_sale.append(make_df(spark, schemas.FACT_SALE, sales))
    partition_counts_df = (
        warehouse.fact_sale.read(layout=True).groupBy("payment_half").count()
    )
    assert dict(partition_counts_df.collect()) == {
        "2007h1": 2,
        "2007h2": 2,
        "2039h1": 1,
    }

    Mart(warehouse).release()
    june_df = Mart(warehouse).sales_between(day("2007-06-02"), day("2007-06-30"))
    assert june_df.count() == 1 and re.search(
        r"PartitionFilters: \[[^]]*2007h1", executed_plan(june_df)
    )


@pytest.mark.parametrize(
    "ranges",
    [
        [],
        [DateRange("unrouted", MONDAY, TUESDAY)],
        [DateRange("backwards", TUESDAY, MONDAY)],
        [DateRange("one", MONDAY, TUESDAY), DateRange("two", MONDAY, TUESDAY)],
    ],
)
def test_invalid_partition_ranges_are_rejected(spark, tmp_path, ranges):
    with pytest.raises(ValueError):
        range_partitioned_table(spark, str(tmp_path), ITEM_SCHEMA, "batch_date", ranges)


def test_landing_is_idempotent_and_reads_scan_only_requested_batches(lake, payments):
    lake.land("payment_drop", payments)
    lake.land("payment_drop", payments)
    monday_df = lake.read("payment_drop", [MONDAY])
    assert monday_df.count() == 1 and all(
        str(MONDAY) in file for file in monday_df.inputFiles()
    )
    missing_batch_df = lake.read("payment_drop", [day("2007-12-31")])
    assert missing_batch_df.isEmpty() and missing_batch_df.dtypes == payments.dtypes


def test_orphaned_staging_files_do_not_duplicate_rows(lake, payments):
    staging_path = (
        f"{lake.root}/payment_drop/_temporary/0/task_0/batch_date={MONDAY}/copy=raw"
    )
    payments.drop("batch_date").write.parquet(staging_path)
    lake.land("payment_drop", payments)
    assert to_multiset(lake.read("payment_drop")) == to_multiset(payments)


def test_partially_landed_batch_is_not_listed_or_treated_as_complete(lake, payments):
    lake.land("payment_drop", payments.where(F.col("batch_date") == MONDAY))
    with pytest.raises(JOB_FAILURE):
        lake.land(
            "payment_drop",
            payments.withColumn("staff_id", F.raise_error("lost").cast("long")),
        )
    payments.drop("batch_date").write.parquet(
        f"{lake.root}/payment_drop/batch_date={TUESDAY}/copy=raw"
    )

    assert lake.batches("payment_drop") == [MONDAY]
    with pytest.raises(RuntimeError, match=f"stopped halfway.*{TUESDAY}"):
        lake.land("payment_drop", payments)


def test_failed_landing_stays_incomplete_until_abandoned(
    spark, lake, payments, tmp_path
):
    payments.write.parquet(f"{tmp_path}/delivered")
    source_df = spark.read.parquet(f"{tmp_path}/delivered")
    monday_df, tuesday_df = (
        source_df.where(F.col("batch_date") == batch) for batch in (MONDAY, TUESDAY)
    )
    with pytest.raises(JOB_FAILURE):
        lake.land(
            "payment_drop",
            monday_df.withColumn("staff_id", F.raise_error("lost").cast("long")),
        )
    lake.land("payment_drop", tuesday_df)
    with pytest.raises(IncompleteDeliveryError, match="payment_drop"):
        lake.require_complete("payment_drop")
    lake.abandon_landings()
    lake.require_complete("payment_drop")
    assert lake.batches("payment_drop") == [TUESDAY]


def test_expire_soft_deletes_batches_in_user_provided_lake(spark, lake, payments):
    lake.land("payment_drop", payments)
    (expired_path,) = lake.expire(day("2008-01-08"))
    lake.expire(day("2008-01-01"))
    assert Lake(spark, lake.root).batches("payment_drop") == [TUESDAY]
    assert files_under(expired_path)


def test_expire_deletes_files_in_scratch_lake(spark, payments):
    folder = create_scratch_folder(spark, "lake")
    lake = Lake(spark, folder)
    lake.land("payment_drop", payments)
    cleaned_table = lake.cleaned_copy(
        "payment_drop", "payment_cleaned", schemas.PAYMENT_DROP
    )
    cleaned_table.append(payments)
    lake.expire(day("2008-01-08"))
    assert to_multiset(cleaned_table.read()) == to_multiset(lake.read("payment_drop"))
    assert folder.path.startswith(get_checkpoint_dir(spark))
    assert folder.glob("payment_drop/batch_date=*") == [
        f"payment_drop/batch_date={TUESDAY}"
    ]


def test_landed_lines_round_trip_verbatim(spark, lake):
    # Synthetic, deliberately malformed lines.
    raw_lines = [
        '"1","4,99"',
        ' 1 , "open',
        "#1,2",
        "back\\slash,é",
        ",,",
        " ",
        "tab\there",
    ]
    source_df = make_df(
        spark,
        "batch_date date, line_text string",
        [(MONDAY, line) for line in raw_lines],
    )
    lake.land_lines("payment.csv", ["a", "b"], source_df)
    rows = lake.read_lines("payment.csv").orderBy("line_no").collect()
    assert rows[0].line_text == "a,b" and sorted(
        row.line_text for row in rows[1:]
    ) == sorted(raw_lines)


def test_large_file_is_split_into_ordered_parts_with_headers(spark, lake, monkeypatch):
    monkeypatch.setattr("starloom.sources.lake._LINES_PER_PART", 40)
    lines = ["a,b", *(f' "{i}",' * (i % 3) for i in range(99))]
    rows = [
        (5, line_no, "payment.csv", MONDAY, text)
        for line_no, text in enumerate(lines, 1)
    ]
    lake.land_files(
        "payment.csv", make_df(spark, schemas.CSV_DROP, rows[::-1]).repartition(3)
    )
    parts = [
        file.read_text().splitlines()
        for file in sorted(Path(lake.root).glob("**/file=5/part=*/*.txt"))
    ]
    assert [part[0] for part in parts] == ["a,b"] * 3 and [
        line for part in parts for line in part[1:]
    ] == lines[1:]


def test_line_numbers_are_continuous_across_input_splits(spark, setting, tmp_path):
    for file_name, line_count in (("large.csv", 3000), ("small.csv", 2)):
        (tmp_path / file_name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, line_count + 1))
        )
    setting("spark.sql.files.maxPartitionBytes", 1000)
    rows = read_csv_lines(spark, [str(tmp_path)]).collect()
    assert len(rows) == 3002 and all(row.line_text == str(row.line_no) for row in rows)
    assert len({row.file_id for row in rows}) == 2


def test_csv_columns_map_by_position_and_large_float_keys_keep_precision(
    spark, tmp_path
):
    (tmp_path / "items.csv").write_text(
        'x,y\n16777217.0,"say ""hi"", then "\n12.5\n2,b,surplus\n'
    )
    typed_df = read_csv_typed(
        spark, str(tmp_path / "items.csv"), columns(id=ID, note=TEXT)
    )
    assert to_multiset(typed_df) == to_multiset(
        [(2**24 + 1, 'say "hi", then '), (None, None), (2, "b")]
    )
    assert read_csv_inferred(spark, str(tmp_path / "items.csv")).dtypes == [
        ("x", "double"),
        ("y", "string"),
    ]


def test_run_sql_preserves_existing_temp_views(spark):
    spark.range(100).createTempView("numbers")
    try:
        statement = "WITH odd AS (SELECT * FROM numbers WHERE id % 2 = 1) SELECT id, '{x}' FROM odd ORDER BY id DESC;"
        assert run_sql(spark, {"numbers": spark.range(4)}, statement).collect() == [
            (3, "{x}"),
            (1, "{x}"),
        ]
        assert spark.table("numbers").count() == 100
    finally:
        spark.catalog.dropTempView("numbers")


def test_partitioned_jdbc_read_is_lossless(spark):
    rows = [
        (-(2**63), "pad  ", Decimal("-0.01"), at("2007-03-11 02:30:00.000001")),
        (2**63 - 1, "𝄞" * 40_000, Decimal("99999999.99"), None),
        (None, "", None, at("1969-12-31 23:59:59")),
        (0, None, None, None),
    ]
    with embedded_database(spark) as database:
        database.append(
            "items",
            make_df(
                spark,
                "id long, note string, price decimal(10,2), moment timestamp_ntz",
                rows,
            ),
        )
        stored_df = database.read("items", split_by="id")
        assert stored_df.rdd.getNumPartitions() > 1 and to_multiset(
            stored_df
        ) == to_multiset(rows)


def test_outlier_id_does_not_skew_jdbc_partitions(spark):
    with embedded_database(spark) as database:
        database.append(
            "items", spark.range(400).selectExpr(f"if(id = 0, {2**62}, id) AS id")
        )
        partition_counts_df = (
            database.read("items", split_by="id")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert [row_count for _, row_count in partition_counts_df.collect()] == [
            100
        ] * 4


def test_append_unseen_is_idempotent_and_write_errors_propagate(spark):
    with embedded_database(spark) as database:
        database.append("items", make_df(spark, ITEM_SCHEMA, STORED_ROWS[:1]))
        batch_df = make_df(
            spark,
            ITEM_SCHEMA,
            [(1, "corrected", TUESDAY), (5, "x", TUESDAY), (5, "y", TUESDAY)],
        )
        assert [
            database.append_unseen("items", batch_df, ["id"]) for _ in range(2)
        ] == [2, 0]
        with pytest.raises(JOB_FAILURE):
            database.append("items", batch_df.withColumn("batch_date", F.lit(True)))


def test_jdbc_config_is_read_from_session_and_repr_hides_password(spark, setting):
    assert configured_database(spark) is None
    # The URL and password are dummy values.
    setting("spark.starloom.jdbc.url", "jdbc:postgresql://db.example/star")
    setting("spark.starloom.jdbc.password", "not-a-secret")
    setting("spark.starloom.jdbc.connections", 3)
    database = configured_database(spark)
    assert database.properties == {
        "password": "not-a-secret"
    } and "not-a-secret" not in repr(database)
    assert (database.url, database.connections) == (
        "jdbc:postgresql://db.example/star",
        3,
    )
