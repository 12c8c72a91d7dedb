"""Small edge-case input tables that satisfy the declared key constraints and no others.

Values are sampled from small pools to produce frequent ties, duplicates, conflicts and orphaned foreign keys. All
names, emails and malformed cells are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from starloom.schemas import INPUT_TABLES, PAYMENT, RENTAL
from tests.support import arrow_table

BATCHES = [date(2007, 12, day) for day in (20, 21, 23, 24, 26, 27, 28)] + [
    date(2008, 1, 2)
]

CUSTOMERS = [-(2**63), 0, *range(1, 20), 2**24 + 1, 2**63 - 1]
TEXTS = [
    "Ann",
    "Ann  ",
    " Ann",
    "ann",
    "",
    " ",
    "None",
    "Nonesuch",
    "NULL",
    "Zo\xeb",
    "Zoe\u0308",
    'a,"b"',
    "x" * 256,
]
EMAILS = [
    *(f"user{number}@mail.example" for number in range(12)),
    " USER1@mail.example",
    "none",
    "",
]
AMOUNTS = [
    4.99,
    4.98999977,
    0.0,
    -0.0,
    -2.5,
    0.125,
    99999999.994,
    99999999.996,
    1e30,
    float("nan"),
    float("inf"),
]
TIMESTAMPS = [
    datetime(2007, 3, 11, 2, 30),
    datetime(2007, 11, 4, 1, 30),
    datetime(2007, 6, 1),
    datetime(2007, 12, 29, 23, 59, 59, 999999),
    datetime(1969, 12, 31, 23, 0),
    datetime(2039, 1, 1, 12, 0),
]
BAD_CELLS = [
    *[
        "",
        " ",
        "None",
        "NULL",
        "NaN",
        "null",
        "7.00",
        "+7",
        "1e3",
        "1" * 19,
        "٧",
        '"4,99"',
        ".5",
        "100000000",
    ],
    *[
        "2007-02-30 10:00:00",
        "2007-12-20",
        "2007-12-20T10:00:00",
        "2007-12-20 24:00:00",
        "2007-12-20 10:00:00.1234567",
    ],
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def pick(self, pool, null: float = 0.04):
        return None if self.chance(null) else self.random.choice(list(pool))

    def moment(self, base_date: date, null: float = 0.04) -> datetime | None:
        midnight = datetime(base_date.year, base_date.month, base_date.day)
        nearby_timestamps = [
            midnight + timedelta(hours=hours) for hours in range(-144, 49, 12)
        ]
        return self.pick(TIMESTAMPS if self.chance(0.08) else nearby_timestamps, null)

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + [row for row in rows if self.chance(0.15)]
        self.random.shuffle(rows)
        return rows

    def payment(self, batch_date: date) -> dict:
        return {
            "payment_id": self.pick(range(150, 330)),
            "customer_id": self.pick([*CUSTOMERS, 77]),
            "staff_id": self.pick(range(9)),
            "rental_id": self.pick(range(45)),
            "amount": self.pick(AMOUNTS if self.chance(0.4) else [2.49]),
            "payment_date": self.moment(batch_date),
            "batch_date": batch_date,
        }

    def rental(self, batch_date: date) -> dict:
        return {
            "rental_id": self.pick(range(120 if self.chance(0.3) else 40)),
            "rental_date": self.moment(batch_date),
            "inventory_id": self.pick(range(14)),
            "customer_id": self.pick(CUSTOMERS),
            "return_date": self.moment(batch_date + timedelta(days=3), null=0.5),
            "staff_id": self.pick(range(9)),
            "last_update": self.moment(batch_date),
            "batch_date": batch_date,
        }

    def drops(self, make_row, batch_dates: list[date]) -> list[dict]:
        rows = [make_row(batch_date) for batch_date in batch_dates for _ in range(40)]
        redelivered = [
            {**row, "batch_date": self.random.choice(batch_dates)}
            for row in rows
            if self.chance(0.2)
        ]
        return self.repeated(rows + redelivered)

    def snapshots(self, key: str, ids, **pools) -> list[dict]:
        """Generate snapshots in which entities change, revert and disappear, with one batch missing entirely."""
        rows = []
        missing_batch = self.random.choice(BATCHES[1:-1])
        for entity_id in ids:
            state = {column: self.pick(pool) for column, pool in pools.items()}
            for batch_date in BATCHES:
                column = self.random.choice(list(pools))
                snapshot = (
                    {**state, column: self.pick(pools[column])}
                    if self.chance(0.35)
                    else state
                )
                state = snapshot if self.chance(0.5) else state
                if batch_date != missing_batch and self.chance(0.93):
                    rows.append({key: entity_id, **snapshot, "batch_date": batch_date})
        return self.repeated(rows)

    def films(self) -> list[dict]:
        pools = dict(
            title=TEXTS,
            description=TEXTS,
            rating=TEXTS,
            rental_rate=AMOUNTS,
            replacement_cost=AMOUNTS,
        )
        int_pools = dict(
            language_id=range(4),
            category_id=range(4),
            rental_duration=range(-1, 6),
            length=[0, 90],
        )
        rows = self.snapshots(
            "film_id",
            range(9),
            **pools,
            **int_pools,
            release_year=[2006],
            last_update=BATCHES,
        )
        return rows + [
            {**row, "category_id": self.pick([4, 5], 0)}
            for row in rows
            if self.chance(0.15)
        ]

    def lookups(self) -> list[dict]:
        ids_by_kind = {
            "city": range(5),
            "country": range(3),
            "category": range(5),
            "language": range(4),
        }
        return [
            {
                **row,
                "kind": kind,
                "country_id": row["country_id"] if kind == "city" else None,
            }
            for kind, ids in ids_by_kind.items()
            for row in self.snapshots(
                "lookup_id", ids, lookup_name=TEXTS, country_id=[0, 0, 1, 1, 2, 2, 3]
            )
        ]

    def sales(self) -> list[dict]:
        days = [
            date(2007, 3, 11),
            date(2007, 4, 30),
            date(2007, 5, 1),
            date(2007, 6, 1),
            date(2007, 6, 2),
        ]
        days += [
            date(2007, 9, 20),
            date(2007, 11, 4),
            date(2007, 11, 30),
            date(2007, 12, 1),
            date(2007, 12, 30),
        ]
        rows_by_key = {}
        for _ in range(160):
            day = self.random.choice(days)
            visit = {
                "customer_id": self.pick([*CUSTOMERS, 88]),
                "store_id": self.pick(range(5)),
            }
            visit |= {"customer_id": 1, "store_id": 1} if self.chance(0.33) else {}
            rented_at = datetime(day.year, day.month, day.day) - timedelta(
                hours=12 * self.random.randrange(12)
            )
            for _ in range(self.random.randint(1, 4)):
                paid_at = datetime(day.year, day.month, day.day) + timedelta(
                    minutes=30 * self.random.randrange(48)
                )
                row = visit | {
                    "payment_id": self.random.randrange(200),
                    "film_id": self.pick(range(11)),
                    "payment_date": paid_at + timedelta(microseconds=self.chance(0.2)),
                    "sale_amount": self.pick(
                        map(Decimal, ["4.99", "2.50", "0.00", "-4.99", "0.01"])
                    ),
                    "rental_date": self.pick([rented_at]),
                    "return_date": self.pick(
                        rented_at + timedelta(hours=hours)
                        for hours in range(-12, 170, 12)
                    ),
                    "insert_date": day
                    + timedelta(days=self.random.choice([0, 0, 0, 1, 7])),
                }
                rows_by_key[row["payment_id"], row["payment_date"]] = row
        return list(rows_by_key.values())

    def customer_versions(self) -> list[dict]:
        """Generate stored customer versions, some dated on or after the lake's batch dates."""
        days = [
            date(2007, 3, 11),
            date(2007, 4, 30),
            date(2007, 5, 1),
            date(2007, 5, 31),
            date(2007, 11, 4),
            *BATCHES,
        ]
        text_columns = [
            "first_name",
            "last_name",
            "address",
            "district",
            "city",
            "country",
        ]
        rows = []
        for customer_id in self.random.sample(CUSTOMERS, 17):
            state = {column: self.pick(TEXTS) for column in text_columns} | {
                "active": self.pick([0, 1])
            }
            for insert_date in sorted(
                self.random.sample(days, self.random.randint(1, 6))
            ):
                state = state | (
                    {self.random.choice(text_columns): self.pick(TEXTS)}
                    if self.chance(0.6)
                    else {}
                )
                rows.append(
                    {"customer_id": customer_id, **state, "insert_date": insert_date}
                )
        return rows

    def versions(self, key: str, ids, text_columns: list[str]) -> list[dict]:
        """Generate stored versions of films or stores, some dated on or between the lake's batch dates."""
        days = [date(2007, 3, 11), date(2007, 11, 4), date(2007, 12, 22), *BATCHES]
        version_keys = [
            (entity_id, day) for entity_id in ids for day in self.random.sample(days, 2)
        ]
        return [
            {key: entity_id, "insert_date": day}
            | {column: self.pick(TEXTS) for column in text_columns}
            for entity_id, day in version_keys
        ]

    def csv_lines(self) -> list[dict]:
        rows = []
        file_specs = [
            ("payment.csv", PAYMENT, self.payment),
            ("rental.csv", RENTAL, self.rental),
        ]
        for file_id in range(24):
            batch_date = self.random.choice(BATCHES[:3])
            file_name, schema, make_row = file_specs[file_id % 2]
            columns = schema.names
            headers = [
                columns,
                columns,
                [f'" {cell.upper()}"' for cell in columns],
                columns[::-1],
                columns[1:],
                columns * 2,
                [""],
            ]
            lines = [",".join(self.random.choice(headers))]
            for _ in range(self.random.choice([0, 2, 20])):
                record = make_row(batch_date)
                cells = [
                    "" if record[column] is None else str(record[column])
                    for column in columns
                ]
                cells = [
                    self.pick(BAD_CELLS, 0) if self.chance(0.04) else cell
                    for cell in cells
                ]
                cells = [
                    f"{cell}.0" if cell.isdigit() and self.chance(0.2) else cell
                    for cell in cells
                ]
                cells = [
                    self.random.choice(["{}", "{}", " {} ", '"{}"', '" {}"']).format(
                        cell
                    )
                    for cell in cells
                ]
                line = ",".join(
                    self.random.choice([cells] * 8 + [cells[:2], [*cells, '"a,b"']])
                )
                lines += self.random.choice([[line]] * 8 + [[line, line], [line, ""]])
            file_info = {
                "file_id": file_id,
                "file_name": "notes.csv" if file_id == 23 else file_name,
                "batch_date": batch_date,
            }
            rows += [
                {**file_info, "line_no": line_no, "line_text": line}
                for line_no, line in enumerate(lines, 1)
            ]
        return rows


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    generator = _EdgeCaseGenerator(seed)
    postal_codes = [
        "00123",
        "123.0",
        "123 ",
        " 123",
        "-1",
        "AB1",
        "None",
        "",
        "1234567890",
    ]
    customer_pools = dict(
        first_name=TEXTS,
        last_name=TEXTS,
        email=EMAILS,
        address_id=range(31),
        active=[0, 1, 32768],
    )
    tables = {
        "csv_drop": generator.csv_lines(),
        "payment_drop": generator.drops(generator.payment, BATCHES[1:]),
        "rental_drop": generator.drops(generator.rental, BATCHES[:3] + BATCHES[4:]),
        "inventory": [
            {
                "inventory_id": inventory_id,
                "film_id": generator.pick(range(11), 0.1),
                "store_id": generator.pick(range(3), 0.1),
            }
            for inventory_id in range(1, 17)
        ],
        "staff": [
            {"staff_id": staff_id, "store_id": generator.pick(range(5), 0.2)}
            for staff_id in range(8)
        ],
        "film_snapshot": generator.films(),
        "customer_snapshot": generator.snapshots(
            "customer_id", CUSTOMERS, **customer_pools
        ),
        "address_snapshot": generator.snapshots(
            "address_id",
            range(30),
            address=TEXTS,
            district=TEXTS,
            city_id=range(6),
            postal_code=postal_codes,
        ),
        "store_snapshot": generator.snapshots(
            "store_id", range(4), address_id=range(31)
        ),
        "lookup_snapshot": generator.lookups(),
        "stored_sale": generator.sales(),
        "stored_customer": generator.customer_versions(),
        "stored_film": generator.versions(
            "film_id", range(4, 10), ["title", "rating", "category"]
        ),
        "stored_store": generator.versions("store_id", range(2), ["address", "city"]),
        "inventory_snapshot": generator.snapshots(
            "inventory_id", range(40), film_id=range(3), store_id=range(3)
        ),
    }
    return write_tables(output_dir, tables)
