"""Test the persisted output and idempotency of load and repair jobs."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from starloom import schemas
from starloom.plans import dimensions, facts, stock
from starloom.plans.loading import BatchReport
from starloom.plans.rental_state import merge_rentals, rental_state
from starloom.plans.validation import ValidatedDrop, validate_csv_drop
from starloom.reports.sales import sales_by_dimensions
from tests import shop
from tests.shop import MONDAY, NOON, TUESDAY, WEDNESDAY, payment, rental
from tests.support import at, to_multiset, files_under, make_df

DAYS = [MONDAY, TUESDAY, WEDNESDAY]


def film_snapshots(spark, film_rows):
    """Build snapshots from (film_id, category_id, rating, batch_date) tuples, plus lookups for categories 1 and 2."""
    columns = ("film_id", "category_id", "rating", "batch_date")
    films = make_df(
        spark,
        schemas.FILM_SNAPSHOT,
        [{**dict(zip(columns, row)), "language_id": 1} for row in film_rows],
    )
    lookups = [
        ("language", 1, "English  "),
        ("category", 1, "Drama"),
        ("category", 2, "Comedy"),
    ]
    daily_lookups = [(*lookup, batch_date) for lookup in lookups for batch_date in DAYS]
    return films, make_df(
        spark,
        "kind string, lookup_id long, lookup_name string, batch_date date",
        daily_lookups,
    )


def make_sale(payment_id, batch_date, **overrides):
    defaults = {"store_id": 1, "payment_date": NOON, "sale_amount": Decimal("1.00")}
    return {
        "payment_id": payment_id,
        "insert_date": batch_date,
        **defaults,
        **overrides,
    }


def test_validation_preserves_raw_file_and_rerun_overwrites_cleaned_output(lake):
    raw_path = Path(lake.root, f"payment.csv/batch_date={MONDAY}/copy=raw/kiosk.csv")
    raw_path.parent.mkdir(parents=True)
    # Synthetic rows: one valid, one with a missing value and a malformed value.
    csv_text = "header\n1,2.0,3,4,4.99,2007-12-17 12:00:00.000001\n5,None,3,4,four,2007-12-17 12:00:00\n"
    raw_path.write_text(csv_text)
    validated = ValidatedDrop.of(lake, "payment.csv")

    validate_csv_drop(lake, "payment.csv", [MONDAY])
    (cleaned_path,) = raw_path.parent.parent.glob("copy=payment_cleaned/*/*.csv")
    assert cleaned_path.read_text().splitlines() == [
        ",".join(schemas.PAYMENT.names),
        "1,2,3,4,4.99,2007-12-17 12:00:00.000001",
    ]
    (rejected,) = validated.rejected.read().collect()
    assert (rejected.line_no, rejected.reason) == (
        3,
        "missing or unreadable: customer_id,amount",
    )
    assert to_multiset(
        validated.profile.read().where("missing_count > 0")
    ) == to_multiset([(MONDAY, "customer_id", 2, 1)])
    assert raw_path.read_text() == csv_text

    raw_path.write_text("header\n")
    validate_csv_drop(lake, "payment.csv", [MONDAY])
    assert validated.cleaned.read().isEmpty() and validated.rejected.read().isEmpty()


def test_invalid_header_quarantines_entire_file(lake, setting):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    raw_dir = Path(lake.root, f"payment.csv/batch_date={MONDAY}/copy=raw")
    raw_dir.mkdir(parents=True)
    # Synthetic files: one with a valid header and a bad last line, one with swapped columns, and one without a header.
    header = schemas.PAYMENT.names
    line = "1,2,3,4,4.99,2007-12-17 12:00:00"
    files = {
        "sound": [",".join(header), *[line] * 200, "", "bad"],
        "swapped": [",".join(header[::-1]), line],
    }
    for name, lines in (files | {"headless": [line]}).items():
        (raw_dir / name).write_text("\n".join(lines))

    (report,) = validate_csv_drop(lake, "payment.csv", [MONDAY], check_headers=True)
    validated = ValidatedDrop.of(lake, "payment.csv")
    assert (report.yielded, report.written, validated.cleaned.read().count()) == (
        201,
        200,
        200,
    )
    assert to_multiset(
        validated.rejected.read().select("line_no", "line_text")
    ) == to_multiset([(203, "bad")])
    quarantined_df = validated.quarantined.read().select("line_no", "line_text")
    assert to_multiset(quarantined_df) == to_multiset(
        [*enumerate(files["swapped"], 1), (1, line)]
    )


def test_films_load_incrementally_with_rejects_and_batch_reports(
    spark, warehouse, caplog
):
    film_rows = [(1, 1, "PG", MONDAY), (1, 1, "R", TUESDAY), (1, 1, "PG", WEDNESDAY)]
    films, lookups = film_snapshots(
        spark,
        [*film_rows, (2, 1, None, MONDAY), (2, 2, None, MONDAY), (3, 9, None, MONDAY)],
    )

    for batch_date in DAYS:
        assert dimensions.load_films(warehouse, films, lookups, [batch_date]) == [
            BatchReport("dim_film", batch_date, 1, 1)
        ]
    assert to_multiset(
        warehouse.dim_film.read().select("rating", "insert_date")
    ) == to_multiset(zip(["PG", "R", "PG"], DAYS))
    expected_rejects = [(MONDAY, 2, "conflict"), (MONDAY, 3, "no_category")]
    assert to_multiset(
        dimensions.rejected_films_table(warehouse).read()
    ) == to_multiset(expected_rejects)

    files_before = files_under(warehouse.dim_film.path)
    empty_batch_date = WEDNESDAY.replace(day=20)
    dimensions.load_films(warehouse, films, lookups, [*DAYS, empty_batch_date])
    assert files_under(warehouse.dim_film.path) == files_before
    assert f"Batch {empty_batch_date} yields no rows for dim_film." in caplog.text


def test_load_dates_is_idempotent(spark, warehouse):
    sources = shop.sources(
        spark,
        [payment(1, 1, MONDAY)],
        [rental(1, MONDAY, return_date=at("2039-01-01 10:00"))],
    )
    written_counts = [
        dimensions.load_dates(warehouse, sources.payments, sources.rentals, [MONDAY])[
            0
        ].written
        for _ in range(2)
    ]
    assert written_counts == [2, 0] and warehouse.dim_date.version() == 1


def test_load_sales_is_idempotent_and_records_rejection_reasons(spark, warehouse):
    payments = [
        *[
            payment(1, 10, MONDAY),
            payment(1, 10, MONDAY, amount=4.98999977),
            payment(1, 10, TUESDAY, amount=9.0),
        ],
        *[payment(2, 10, MONDAY), payment(2, 10, MONDAY, amount=1.0)],
        payment(3, 10, MONDAY, amount=float("inf")),
        payment(4, 99, MONDAY),
        payment(5, 11, MONDAY),
        payment(6, 10, MONDAY, staff_id=99),
    ]
    rentals = [
        rental(10, MONDAY),
        rental(10, TUESDAY),
        rental(11, MONDAY, inventory_id=99),
    ]
    sources = shop.sources(spark, payments, rentals)
    for batch_date in (MONDAY, TUESDAY, MONDAY):
        facts.load_sales(warehouse, sources, [batch_date])

    expected_sale = (
        1,
        5,
        shop.FILM,
        shop.CLERKS_STORE,
        NOON,
        Decimal("4.99"),
        NOON,
        None,
        MONDAY,
    )
    assert (
        to_multiset(warehouse.fact_sale.read()) == to_multiset([expected_sale])
        and warehouse.fact_sale.version() == 1
    )
    expected_rejects = [
        (2, "conflict"),
        (2, "conflict"),
        (3, "invalid"),
        (4, "no_rental"),
        (5, "no_inventory"),
        (6, "no_staff"),
    ]
    assert to_multiset(
        facts.rejected_payments_table(warehouse).read().select("payment_id", "outcome")
    ) == to_multiset(expected_rejects)


def test_pending_payments_match_late_arriving_rentals_across_runs(spark, warehouse):
    payments = [payment(1, 10, TUESDAY), payment(2, 20, MONDAY), payment(3, 30, MONDAY)]
    payments += [payment(4, 10, MONDAY, staff_id=99), payment(4, 10, TUESDAY)]
    sources = shop.sources(spark, payments, [rental(10, MONDAY), rental(20, TUESDAY)])
    runs = [
        facts.load_sales_with_history(warehouse, sources, [batch_date])
        for batch_date in (MONDAY, TUESDAY, TUESDAY)
    ]

    assert [
        dict(run.select("payment_id", "days_waited").collect()) for run in runs
    ] == [{}, {1: 0, 2: 1}, {}]
    assert to_multiset(
        warehouse.fact_sale.read().select("payment_id", "insert_date")
    ) == to_multiset([(1, TUESDAY), (2, TUESDAY)])
    unloaded_df = (
        facts.unloaded_payments_table(warehouse)
        .read()
        .select("payment_id", "unmatched")
    )
    assert to_multiset(unloaded_df) == to_multiset([(3, "no_rental"), (4, "no_staff")])


def test_load_placeholder_customers_is_idempotent(spark, warehouse):
    customer_refs = [
        make_df(
            spark,
            "customer_id long, day date",
            [(1, MONDAY), (2, TUESDAY), (None, MONDAY)],
        )
    ]
    snapshots = make_df(
        spark, schemas.CUSTOMER_SNAPSHOT, [{"customer_id": 2, "batch_date": TUESDAY}]
    )
    assert [
        dimensions.load_placeholder_customers(
            warehouse, customer_refs, snapshots
        ).count()
        for _ in range(2)
    ] == [1, 0]
    assert to_multiset(warehouse.dim_customer.read()) == to_multiset(
        [(1, *[None] * 7, MONDAY)]
    )


def test_merge_rentals_is_order_independent_and_idempotent(spark, warehouse):
    returned_at = at("2007-12-18 09:00")
    returned = rental(1, TUESDAY, return_date=returned_at, last_update=returned_at)
    checked_out = rental(1, MONDAY)
    state = rental_state(warehouse)
    for batch_rows in (
        [returned],
        [rental(2, WEDNESDAY)],
        [checked_out],
        [checked_out],
    ):
        merge_rentals(state, make_df(spark, schemas.RENTAL_DROP, batch_rows))
    merged_df = state.read().select(
        "rental_id", "return_date", "batch_date", "first_batch"
    )
    assert to_multiset(merged_df) == to_multiset(
        [(1, returned_at, TUESDAY, MONDAY), (2, None, WEDNESDAY, WEDNESDAY)]
    )


def test_stock_loads_incrementally_and_skips_unchanged_snapshots(
    spark, lake, warehouse
):
    inventory_rows = [(1, 7, 1, MONDAY), (2, 7, 1, MONDAY), (3, 7, 1, MONDAY)]
    inventory_rows += [
        (*item, batch_date)
        for item in [(1, 7, 1), (2, 7, None), (4, 7, None)]
        for batch_date in (TUESDAY, WEDNESDAY)
    ]
    lake.land(
        stock.SOURCE, make_df(spark, schemas.INVENTORY_SNAPSHOT, inventory_rows * 2)
    )
    for batch_date in (*DAYS, TUESDAY):
        stock.load_stock(lake, warehouse, [batch_date])
    expected = [(MONDAY, 1, 7, 0, 3, 0, 0, 0, 3)]
    expected += [
        (TUESDAY, 1, 7, 3, 0, 0, 1, 1, 1),
        (TUESDAY, None, 7, 0, 1, 1, 0, 0, 2),
    ]
    assert (
        to_multiset(stock.fact_stock(warehouse).read()) == to_multiset(expected)
        and stock.fact_stock(warehouse).version() == 2
    )


def test_sales_by_dimensions_filters_on_point_in_time_attributes(spark):
    sales = make_df(
        spark,
        schemas.FACT_SALE,
        [make_sale(1, MONDAY), make_sale(2, TUESDAY, payment_date=at("2007-12-18"))],
    )
    stores = make_df(
        spark,
        "store_id long, city string, insert_date date",
        [(1, "Old ", MONDAY), (1, "New", TUESDAY)],
    )
    assert to_multiset(
        sales_by_dimensions(sales, {"store": stores}, ["day"], {"store_city": ["Old"]})
    ) == to_multiset([(17, 1, Decimal(1))])
    with pytest.raises(ValueError, match="store_planet"):
        sales_by_dimensions(sales, {"store": stores}, ["store_planet"])
