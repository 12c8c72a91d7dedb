"""Tests for entry points on small synthetic inputs, with expected results computed by hand rather than from SQL."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starloom.queries import drops, history, quality, reports
from tests.awkward_tables import write_tables
from tests.shop import MONDAY, NOON, TUESDAY, WEDNESDAY, payment, rental
from tests.support import at, to_multiset, day

THURSDAY = day("2007-12-20")
JANUARY, FEBRUARY, MARCH, APRIL = (day(f"2007-0{month}-15") for month in range(1, 5))

# Customer 1 has a padding-only change, changes country, then moves back as inactive; customer 2 first appears in March.
CUSTOMER_VERSIONS = [
    {
        "customer_id": 1,
        "first_name": "Ada",
        "active": 1,
        "country": "North",
        "insert_date": JANUARY,
    },
    {
        "customer_id": 1,
        "first_name": "Ada ",
        "city": "",
        "active": 1,
        "country": "North",
        "insert_date": FEBRUARY,
    },
    {
        "customer_id": 1,
        "first_name": "Ada",
        "active": 1,
        "country": None,
        "insert_date": MARCH,
    },
    {
        "customer_id": 1,
        "first_name": "Ada",
        "active": 0,
        "country": "North",
        "insert_date": APRIL,
    },
    {
        "customer_id": 2,
        "first_name": "Bo",
        "active": 1,
        "country": "North",
        "insert_date": MARCH,
    },
]


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda query, *cols, **tables: to_multiset(
        query(spark, write_tables(tmp_path, tables)).select(*cols or "*")
    )


def listed(key_col: str, batches_by_id: dict) -> list[dict]:
    return [
        {key_col: key, "batch_date": batch}
        for key, batches in batches_by_id.items()
        for batch in batches
    ]


def test_changed_entities_reports_first_changed_table_in_join_chain(result_of):
    def make_snapshots(rows: list[dict], changes: dict[int, dict | None]) -> list[dict]:
        """Build Monday and Tuesday snapshots, applying ``changes`` to Tuesday by row index; None deletes a row."""
        updated = [
            row | changes.get(n, {})
            for n, row in enumerate(rows)
            if changes.get(n, {}) is not None
        ]
        return [
            row | {"batch_date": batch}
            for batch, snapshot in ((MONDAY, rows), (TUESDAY, updated))
            for row in snapshot
        ]

    customers = [
        {"customer_id": n, "first_name": "Ada", "address_id": n} for n in range(6)
    ]
    addresses = [{"address_id": n, "district": "North", "city_id": n} for n in range(6)]
    cities = [
        {"kind": "city", "lookup_id": n, "lookup_name": "Town", "country_id": n}
        for n in range(6)
    ]
    countries = [
        {"kind": "country", "lookup_id": n, "lookup_name": "Land"} for n in range(6)
    ]
    customer_changes = {
        0: {"first_name": "ada"},
        5: {"first_name": "Ada  ", "last_update": NOON},
    }
    actual = result_of(
        history.changed_entities,
        customer_snapshot=make_snapshots(customers, customer_changes)
        + listed("customer_id", {6: [TUESDAY]}),
        address_snapshot=make_snapshots(
            addresses, {0: {"district": "South"}, 1: None, 4: {"phone": "555"}}
        ),
        lookup_snapshot=make_snapshots(cities, {2: {"lookup_name": None}})
        + make_snapshots(countries, {3: {"lookup_name": "X"}}),
    )
    expected_causes = {0: "customer", 1: "address", 2: "city", 3: "country", 6: "new"}
    assert actual == to_multiset((TUESDAY, *cause) for cause in expected_causes.items())


def test_snapshot_removals_detects_repeated_deletes_using_per_table_batches(result_of):
    actual = result_of(
        history.snapshot_removals,
        customer_snapshot=listed(
            "customer_id",
            {1: [MONDAY, MONDAY, WEDNESDAY], 2: [TUESDAY, WEDNESDAY, THURSDAY]},
        ),
        store_snapshot=listed("store_id", {1: [MONDAY, THURSDAY], 2: [MONDAY]}),
    )
    customer_removals = [
        ("customer", 1, TUESDAY, MONDAY, WEDNESDAY),
        ("customer", 1, THURSDAY, WEDNESDAY, None),
    ]
    assert actual == to_multiset(
        [*customer_removals, ("store", 2, THURSDAY, MONDAY, None)]
    )


def test_scd2_change_log_ignores_padding_and_includes_null_transitions(result_of):
    expected = [
        (1, MARCH, "country", "North", None, FEBRUARY),
        (1, APRIL, "country", None, "North", MARCH),
        (1, APRIL, "active", "1", "0", MARCH),
    ]
    assert result_of(
        history.scd2_change_log, stored_customer=CUSTOMER_VERSIONS
    ) == to_multiset(expected)


def test_scd2_compaction_merges_only_padded_version(result_of):
    actual = result_of(
        history.scd2_compaction,
        "customer_id",
        "insert_date",
        "absorbed",
        stored_customer=CUSTOMER_VERSIONS,
    )
    assert actual == to_multiset(
        [(1, JANUARY, 1), (1, MARCH, 0), (1, APRIL, 0), (2, MARCH, 0)]
    )


def test_scd2_month_end_census_counts_each_customer_once_per_month(result_of):
    expected = [
        (day("2007-01-31"), "North", 1, 1, 1),
        (day("2007-02-28"), "North", 1, 1, 0),
        (day("2007-03-31"), None, 1, 1, 0),
        (day("2007-03-31"), "North", 1, 1, 1),
        (day("2007-04-30"), "North", 2, 1, 0),
    ]
    assert result_of(
        history.scd2_month_end_census, stored_customer=CUSTOMER_VERSIONS
    ) == to_multiset(expected)


def test_primary_key_check_distinguishes_duplicates_from_conflicts(result_of):
    payments = [
        payment(1, 1, MONDAY),
        *[payment(2, 1, MONDAY, amount=0.0), payment(2, 1, WEDNESDAY, amount=-0.0)],
        *[
            payment(3, 1, TUESDAY),
            payment(3, 1, TUESDAY),
            payment(3, 1, TUESDAY, amount=4.98999977),
        ],
        payment(1, 1, MONDAY, payment_date=None),
    ]
    expected = [
        (2, NOON, "duplicate", 2, 1, MONDAY, WEDNESDAY),
        (3, NOON, "conflict", 3, 2, TUESDAY, TUESDAY),
        (1, None, "null_key", 1, 1, MONDAY, MONDAY),
    ]
    assert result_of(quality.primary_key_check, payment_drop=payments) == to_multiset(
        expected
    )


def test_unique_check_flags_only_keys_with_conflicting_current_rows(result_of):
    films = [
        (1, 1, MONDAY),
        (1, 2, MONDAY),
        (1, 1, TUESDAY),
        (2, 1, MONDAY),
        (2, 2, MONDAY),
    ]
    actual = result_of(
        quality.unique_check,
        stored_sale=[
            {"payment_id": 5, "payment_date": ts} for ts in (NOON, at("2007-12-18"))
        ],
        film_snapshot=[
            dict(zip(("film_id", "category_id", "batch_date"), film)) for film in films
        ],
        rental_drop=[
            rental(8, MONDAY),
            rental(8, MONDAY),
            rental(None, MONDAY),
            rental(None, MONDAY, staff_id=9),
        ],
    )
    assert actual == to_multiset([("stored_sale", 5, 2), ("film_snapshot", 2, 2)])


def test_header_drift_classifies_matching_reordered_and_different_headers(result_of):
    files = [
        [
            '" Payment_ID ",customer_id,staff_id,rental_id,amount,payment_date',
            '1,2,3,4,"5,0",6',
            "",
            "1,2",
        ],
        ["customer_id,payment_id,staff_id,rental_id,amount,payment_date"],
        [
            "payment_id,staff_id,rental_id,total,payment_date",
            "1,2,3,4,5,6",
            "1,2,3,4,5,6",
        ],
    ]
    rows = [
        (i, line_no, "payment.csv", MONDAY, text)
        for i, file in enumerate(files)
        for line_no, text in enumerate(file, 1)
    ]
    cols = ["file_id", "status", "missing_columns", "header_cells", "ragged_lines"]
    expected = [
        (0, "match", "", 6, 1),
        (1, "reordered", "", 6, 0),
        (2, "different", "customer_id,amount", 5, 2),
    ]
    assert result_of(drops.csv_header_drift, *cols, csv_drop=rows) == to_multiset(
        expected
    )


def test_sales_reports_handle_refunds_unknown_films_and_country_changes(result_of):
    payments = [
        ("2007-01-01", 7, "4.00"),
        ("2007-03-20", 7, "2.50"),
        ("2007-03-21", 7, "-1.00"),
        ("2007-03-22", 8, None),
    ]
    sales = [
        {
            "customer_id": 1,
            "payment_date": at(paid_at),
            "film_id": film_id,
            "sale_amount": amount and Decimal(amount),
        }
        for paid_at, film_id, amount in payments
    ]
    films = [
        {"film_id": 7, "rating": "G", "batch_date": MONDAY},
        {"film_id": 7, "rating": "R ", "batch_date": TUESDAY},
    ]
    cols = ["month", "rating", "sale_count", "revenue"]
    by_rating = result_of(
        reports.sales_by_rating_month, *cols, stored_sale=sales, film_snapshot=films
    )
    assert by_rating == to_multiset(
        [(1, "R", 1, Decimal(4)), (3, "R", 2, Decimal("1.5")), (3, None, 1, Decimal(0))]
    )

    cols = ["country", "sales_then", "revenue_then", "sales_now", "revenue_now"]
    by_geography = result_of(
        reports.sales_by_customer_geography,
        *cols,
        stored_sale=sales,
        stored_customer=CUSTOMER_VERSIONS,
    )
    assert by_geography == to_multiset(
        [
            ("North", 1, Decimal(4), 4, Decimal("5.5")),
            (None, 3, Decimal("1.5"), 0, Decimal(0)),
        ]
    )


# All sales for store 1: (customer ID, film ID, amount, rental time, return and payment time). 2007-03-31 was a Saturday.
SAMPLE_SALES = [
    (1, 7, 50, "2007-03-29 10:00", "2007-03-31 10:00"),
    (1, 8, 15, "2007-03-29 10:01", "2007-03-31 10:30"),
    (1, 9, 5, "2007-03-31 10:00", "2007-04-02 10:00"),
    (2, 7, 30, "2007-03-29 10:00", "2007-04-02 10:00"),
    (2, 8, 0, "2007-04-02 09:00", "2007-04-02 10:31"),
]
EXPECTED_SALES_REPORTS = {
    "sales_calendar_totals": {
        "grain": ["all", "year", "quarter", "quarter", "month", "month", "day", "day"],
        "revenue": [100, 100, 65, 35, 65, 35, 65, 35],
        "customers": [2, 2, 1, 2, 1, 2, 1, 2],
    },
    "sales_by_weekday_hour": {
        "dayofweek": [7, 2],
        "hour": [10, 10],
        "store_share": [0.4, 0.6],
    },
    "top_films_by_category": {
        "quarter": [1, 1, 2, 2],
        "film_rank": [1, 2, 1, 2],
        "revenue": [50, 15, 30, 0],
    },
    "store_daily_trend": {
        "revenue": [65, 0, 35],
        "revenue_7d": [65, 65, 100],
        "month_to_date": [65, 0, 35],
    },
    "film_revenue_classes": {
        "film_id": [7, 8, 9],
        "cumulative_revenue": [80, 95, 100],
        "revenue_class": "ABC",
    },
    "customer_rfm": {
        "customer_id": [1, 2],
        "r_score": [1, 1],
        "f_score": [3, 1],
        "m_score": [3, 1],
    },
    "cohort_retention": {
        "months_since": [0, 1, 0],
        "cohort_size": [1, 1, 1],
        "revenue": [65, 5, 30],
    },
    "customer_visits": {
        "customer_id": [1, 1, 2, 2],
        "sale_count": [2, 1, 1, 1],
        "revenue": [65, 5, 30, 0],
    },
    "next_film_transitions": {
        "film_id": [7],
        "next_film_id": [8],
        "customers": [2],
        "share": [1.0],
    },
    "late_returns_by_store": {
        "month": [3, 4],
        "return_count": [2, 2],
        "late_count": [1, 1],
        "late_days": [1, 2],
    },
    "discs_on_loan_daily": {
        "checkouts": [3, 0, 1, 0, 1],
        "checkins": [0, 0, 2, 0, 3],
        "on_loan": [3, 3, 2, 2, 0],
    },
}


@pytest.mark.parametrize("name", EXPECTED_SALES_REPORTS)
def test_report_matches_expected_output_for_sample_sales(result_of, name):
    films = [
        {
            "film_id": film_id,
            "category_id": 1,
            "rental_duration": 2,
            "batch_date": MONDAY,
        }
        for film_id in (7, 8)
    ]
    category = {
        "kind": "category",
        "lookup_id": 1,
        "lookup_name": "Drama",
        "batch_date": MONDAY,
    }
    sales = [
        (
            payment_id,
            customer_id,
            film_id,
            1,
            at(paid_at),
            Decimal(amount),
            at(rented_at),
            at(paid_at),
            APRIL,
        )
        for payment_id, (customer_id, film_id, amount, rented_at, paid_at) in enumerate(
            SAMPLE_SALES
        )
    ]
    expected = EXPECTED_SALES_REPORTS[name]
    tables = {
        "stored_sale": sales,
        "film_snapshot": films,
        "lookup_snapshot": [category],
    }
    assert result_of(getattr(reports, name), *expected, **tables) == to_multiset(
        zip(*expected.values(), strict=True)
    )
