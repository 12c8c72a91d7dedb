"""Tests for the shuffle volume and output size of the loads. All test data is synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators.constraints import foreign_key_violations
from starloom.operators.day_sets import join_within_days
from starloom.operators.dedup import deduplicate_by_key
from starloom.plans import dimensions, stock
from starloom.plans.daily import DailyJob
from starloom.plans.landing import land_csv_files, land_export
from starloom.plans.validation import ValidatedDrop, validate_csv_drop
from tests.shop import MONDAY, write_export
from tests.support import to_multiset, files_under, make_df, shuffled_bytes

DAYS = [MONDAY + timedelta(days=offset) for offset in range(14)]
ENTITIES = 3000

# Incompressible text (128 bytes per entity) and its total size across all entities and days.
RANDOM_TEXT_SQL = "sha2(CAST(n AS STRING), 512)"
RANDOM_TEXT_BYTES = 128 * ENTITIES * len(DAYS)


def snapshots(spark, schema, count: int = ENTITIES, **exprs: str) -> DataFrame:
    """Generate ``count`` entities (index ``n``) per day, one partition per day; columns not in ``exprs`` are null."""
    base_df = spark.range(0, count * len(DAYS), 1, len(DAYS)).selectExpr(
        f"id % {count} AS n", f"id DIV {count} AS day"
    )
    exprs = {"batch_date": f"date_add(DATE '{MONDAY}', CAST(day AS INT))", **exprs}
    return base_df.select(
        [
            F.expr(exprs.get(field.name, "NULL")).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def shop_snapshots(spark) -> dict[str, DataFrame]:
    kind_expr = "get(array('city', 'country', 'language', 'category'), CAST(n AS INT))"
    specs = {
        "store": {"count": 2, "store_id": "n", "address_id": "n"},
        "customer": {"customer_id": "n", "address_id": "n"},
        "address": {"address_id": "n", "address": RANDOM_TEXT_SQL, "city_id": "1"},
        "lookup": {
            "count": 4,
            "lookup_id": "1",
            "kind": kind_expr,
            "lookup_name": "'A'",
            "country_id": "1",
        },
        "film": {
            "film_id": "n",
            "description": RANDOM_TEXT_SQL,
            "language_id": "1",
            "category_id": "1",
        },
    }
    return {
        name: snapshots(spark, schemas.INPUT_TABLES[f"{name}_snapshot"], **spec)
        for name, spec in specs.items()
    }


def test_join_within_days_matches_equi_join_on_batch_date_and_key(spark):
    date_expr = "if(id % 41 = 0, NULL, date_from_unix_date(CAST(id % 150 - 75 AS INT))) AS batch_date"
    df = spark.range(3000).selectExpr(
        date_expr, "nullif(id % 7, 0) AS key", "nullif(id % 4, 0) AS own"
    )
    lookup_df = spark.range(900).selectExpr(
        date_expr, "nullif(id % 11, 0) AS key", "nullif(id DIV 400, 0) AS name"
    )
    assert to_multiset(join_within_days(df, key=lookup_df)) == to_multiset(
        df.distinct().join(lookup_df, ["batch_date", "key"])
    )


def test_landing_does_not_shuffle_rows(spark, lake):
    films_df = shop_snapshots(spark)["film"]
    assert (
        shuffled_bytes(spark, lambda: lake.land("film_snapshot", films_df))
        < RANDOM_TEXT_BYTES / 100
    )
    assert to_multiset(lake.read("film_snapshot")) == to_multiset(films_df)


def test_dimension_loads_shuffle_snapshot_text_about_once(spark, warehouse, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    *store_customer_address_dfs, lookups_df, films_df = shop_snapshots(spark).values()
    for load in (
        lambda: dimensions.load_films(warehouse, films_df, lookups_df, DAYS),
        lambda: dimensions.load_stores_and_customers(
            warehouse, *store_customer_address_dfs, lookups_df, DAYS
        ),
    ):
        assert 0 < shuffled_bytes(spark, load) < 2.5 * RANDOM_TEXT_BYTES
    assert (
        warehouse.dim_film.read().count()
        == warehouse.dim_customer.read().count()
        == ENTITIES
    )


def test_small_files_are_compacted_but_validated_individually(spark, lake):
    header = ",".join(schemas.PAYMENT.names)
    line = "1,2,3,4,4.99,2007-12-17 12:00:00"
    files = {file_id: {1: header, 2: line} for file_id in range(200)}
    files |= {
        200: {1: header, 2: "", 3: ' "bad\t'},
        201: {1: "other,names", 2: line},
        202: {2: header},
    }
    rows = [
        (file_id, line_no, "payment.csv", MONDAY, text)
        for file_id in files
        for line_no, text in files[file_id].items()
    ]
    land_csv_files(lake, make_df(spark, schemas.CSV_DROP, rows).repartition(3))
    assert len(files_under(f"{lake.root}/payment.csv/batch_date={MONDAY}")) < 20
    landed_df = lake.read_lines("payment.csv")
    assert to_multiset(landed_df.select("line_no", "line_text")) == to_multiset(
        [(1, ""), *((row[1], row[4]) for row in rows)]
    )
    assert landed_df.select("file_id").distinct().count() == len(files)

    validate_csv_drop(lake, "payment.csv", [MONDAY], check_headers=True)
    validated_drop = ValidatedDrop.of(lake, "payment.csv")
    select_exprs = ["substring_index(file_path, '=', -1)", "line_no", "line_text"]
    assert validated_drop.cleaned.read().count() == 200
    assert to_multiset(
        validated_drop.rejected.read().selectExpr(*select_exprs)
    ) == to_multiset([("200", 3, ' "bad\t')])
    expected_quarantined = [
        ("201", 1, "other,names"),
        ("201", 2, line),
        ("202", 1, ""),
        ("202", 2, header),
    ]
    assert to_multiset(
        validated_drop.quarantined.read().selectExpr(*select_exprs)
    ) == to_multiset(expected_quarantined)


def test_raw_and_cleaned_payments_use_less_storage_than_export(lake, tmp_path):
    export_dir = Path(write_export(tmp_path, MONDAY))
    lines = [f"{i},{i % 97},3,{i},4.99,{MONDAY} 12:00:00" for i in range(20_000)]
    export_size = (export_dir / "payment.csv").write_text(
        "\n".join([",".join(schemas.PAYMENT.names), *lines])
    )
    land_export(lake, str(export_dir), MONDAY)
    validate_csv_drop(lake, "payment_export.csv", [MONDAY], check_headers=True)
    assert (
        sum(
            file.stat().st_size
            for file in files_under(f"{lake.root}/payment_export.csv")
        )
        < export_size
    )
    raw_df = lake.read_lines("payment_export.csv").where("line_no > 1")
    assert to_multiset(raw_df.select("line_no", "line_text")) == to_multiset(
        enumerate(lines, 2)
    )
    assert ValidatedDrop.of(
        lake, "payment_export.csv"
    ).cleaned.read().distinct().count() == len(lines)


def test_foreign_key_check_against_large_dimension_does_not_shuffle_fact_rows(
    spark, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", 10_000)
    fact_df = spark.range(0, 400_000, 1, 2).selectExpr(
        "xxhash64(id) AS id", "id % 4000 AS customer"
    )

    def check_violations(dim_size: int) -> None:
        violations_df = foreign_key_violations(
            fact_df, ["id"], {"customer": spark.range(dim_size)}
        )
        assert to_multiset(violations_df.select("id", "orphan_id")) == to_multiset(
            fact_df.where(F.col("customer") >= dim_size)
        )

    assert shuffled_bytes(spark, lambda: check_violations(3998)) < 400_000
    check_violations(3300)


def test_unchanged_inventory_is_shuffled_once_and_not_aggregated(spark):
    store_expr = "if(n = 0 AND day > 6, 2, 1)"
    inventory_df = snapshots(
        spark,
        schemas.INVENTORY_SNAPSHOT,
        inventory_id="n",
        film_id="n DIV 2",
        store_id=store_expr,
    )
    movements_df = stock.compute_stock_movements(inventory_df, DAYS)
    assert shuffled_bytes(spark, movements_df.collect) < 1.5 * shuffled_bytes(
        spark, inventory_df.repartition("inventory_id").collect
    )
    expected = [(DAYS[7], 1, 0, 2, 0, 0, 1, 0, 1), (DAYS[7], 2, 0, 0, 0, 1, 0, 0, 1)]
    assert to_multiset(movements_df.where(F.col("batch_date") > MONDAY)) == to_multiset(
        expected
    )


def test_large_inventory_batch_is_landed_by_multiple_tasks(spark, lake, monkeypatch):
    monkeypatch.setattr("starloom.sources.lake._ROWS_PER_TASK", ENTITIES // 4)
    inventory_df = snapshots(spark, schemas.INVENTORY_SNAPSHOT, inventory_id="n").where(
        F.col("batch_date") == MONDAY
    )
    lake.land(stock.SOURCE, inventory_df)
    rows_per_file = dict(
        lake.read(stock.SOURCE)
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    )
    assert (
        sum(rows_per_file.values()) == ENTITIES
        and max(rows_per_file.values()) < ENTITIES / 2
    )


def test_replay_shuffles_text_of_replayed_batches_about_once(spark, lake, warehouse):
    for name in ("film", "lookup"):
        lake.land(f"{name}_snapshot", shop_snapshots(spark)[name])
    job = DailyJob(lake, warehouse)
    job.catch_up()
    assert 0 < shuffled_bytes(spark, lambda: job.replay(DAYS[7])) < RANDOM_TEXT_BYTES
    assert warehouse.dim_film.read().count() == ENTITIES


def test_restart_shuffles_text_of_pending_batches_about_once(spark, lake, warehouse):
    for name in ("film", "lookup"):
        lake.land(f"{name}_snapshot", shop_snapshots(spark)[name])
    DailyJob(lake, warehouse).run(DAYS[6])
    assert (
        0
        < shuffled_bytes(spark, DailyJob(lake, warehouse).catch_up)
        < RANDOM_TEXT_BYTES
    )
    assert warehouse.dim_film.read().count() == ENTITIES


def test_deduplication_conflict_check_adds_little_shuffle_overhead(spark):
    value_exprs = [f"pmod(xxhash64(id, {i}), 100000) AS value{i}" for i in range(8)]
    df = spark.range(0, 20_000, 1, 2).selectExpr("3 * id AS id", *value_exprs)
    baseline_bytes = shuffled_bytes(spark, df.repartition("id").collect)
    assert (
        0
        < shuffled_bytes(spark, deduplicate_by_key(df, ["id"]).collect)
        < 1.5 * baseline_bytes
    )
