"""Synthetic test data and CSV exports for a rental shop with one film, one inventory item and one staff member."""

from __future__ import annotations

from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from starloom import schemas
from starloom.plans.facts import SaleSources
from starloom.plans.landing import EXPORT_SCHEMAS
from tests.support import at, day, make_df

MONDAY, TUESDAY, WEDNESDAY = (
    day(f"2007-12-{day_of_month}") for day_of_month in (17, 18, 19)
)
NOON = at("2007-12-17 12:00")
FILM = 7
DISC = 70
CLERK = 3
CLERKS_STORE = 1
DISCS_STORE = 2


def payment(
    payment_id: int, rental_id: int, batch_date: date, **overrides: object
) -> dict:
    defaults = {
        "customer_id": 5,
        "staff_id": CLERK,
        "amount": 4.99,
        "payment_date": NOON,
    }
    return {
        "payment_id": payment_id,
        "rental_id": rental_id,
        "batch_date": batch_date,
        **defaults,
        **overrides,
    }


def rental(rental_id: int, batch_date: date, **overrides: object) -> dict:
    defaults = {
        "rental_date": NOON,
        "inventory_id": DISC,
        "customer_id": 6,
        "staff_id": 4,
        "last_update": NOON,
    }
    return {"rental_id": rental_id, "batch_date": batch_date, **defaults, **overrides}


def sources(
    spark: SparkSession, payments: list[dict], rentals: list[dict]
) -> SaleSources:
    return SaleSources(
        make_df(spark, schemas.PAYMENT_DROP, payments),
        make_df(spark, schemas.RENTAL_DROP, rentals),
        make_df(
            spark,
            schemas.INVENTORY,
            [{"inventory_id": DISC, "film_id": FILM, "store_id": DISCS_STORE}],
        ),
        make_df(spark, schemas.STAFF, [{"staff_id": CLERK, "store_id": CLERKS_STORE}]),
    )


def write_export(base_dir: Path, batch_date: date, rating: str = "PG") -> str:
    """Write one day's CSV export and return its directory.

    The export contains two sales, one payment with a null amount, and the film with the given rating.
    """
    timestamp = f"{batch_date} 09:30:00"
    base_id = 10 * batch_date.day
    tables = {
        "payment": [
            f"{base_id + offset},5.0,3.0,{base_id}.0,{amount},{timestamp}"
            for offset, amount in enumerate([4.99, 1, ""])
        ],
        "rental": [f"{base_id},{timestamp},70.0,5.0,,3.0,{timestamp}"],
        "inventory": [f"70,7.0,1.0,{timestamp}"],
        "staff": ["3,Kim,Clerk,11.0,kim@shop.example,1.0"],
        "film": [
            f'7,Night Train,"Slow, then fast",2006.0,1.0,3.0,4.99,90.0,19.99,{rating},{timestamp}'
        ],
        "film_category": [f"7,2.0,{timestamp}"],
        "customer": [
            f"5,1.0,Ada,Renter,ada@mail.example,11.0,t,2006-02-14,{timestamp},1.0"
        ],
        "address": [f"11,1 High Street,,North,21.0,00123,555,{timestamp}"],
        "store": [f"1,3.0,11.0,{timestamp}"],
        "city": [f"21,Milltown,31.0,{timestamp}"],
        "country": [f"31,Examplia,{timestamp}"],
        "category": [f"2,Drama,{timestamp}"],
        "language": [f"1,English     ,{timestamp}"],
    }
    export_dir = base_dir / f"export-{batch_date}"
    export_dir.mkdir()
    for name, lines in tables.items():
        header = ",".join(EXPORT_SCHEMAS[name].names)
        (export_dir / f"{name}.csv").write_text("\n".join([header, *lines]))
    return str(export_dir)
