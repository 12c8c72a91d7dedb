"""Schema definitions for the data lake sources and the warehouse star schema.

Ids are 64-bit integers, monetary values are decimals after cleaning, and timestamps have no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema of nullable columns from ``base``, with ``types`` overriding or appending columns."""
    base_types = {field.name: field.dataType for field in base or ()}
    return StructType(
        [StructField(name, dtype) for name, dtype in {**base_types, **types}.items()]
    )


PAYMENT = columns(
    payment_id=ID,
    customer_id=ID,
    staff_id=ID,
    rental_id=ID,
    amount=MONEY,
    payment_date=TIMESTAMP_NTZ,
)
RENTAL = columns(
    rental_id=ID,
    rental_date=TIMESTAMP_NTZ,
    inventory_id=ID,
    customer_id=ID,
    return_date=TIMESTAMP_NTZ,
    staff_id=ID,
    last_update=TIMESTAMP_NTZ,
)

CSV_DROP = columns(
    file_id=ID, line_no=INT, file_name=TEXT, batch_date=DATE, line_text=TEXT
)
PAYMENT_DROP = columns(PAYMENT, amount=DOUBLE, batch_date=DATE)
RENTAL_DROP = columns(RENTAL, batch_date=DATE)

INVENTORY = columns(inventory_id=ID, film_id=ID, store_id=ID, last_update=DATE)
STAFF = columns(
    staff_id=ID, first_name=TEXT, last_name=TEXT, address_id=ID, email=TEXT, store_id=ID
)

FILM = columns(
    film_id=ID,
    title=TEXT,
    description=TEXT,
    release_year=INT,
    language_id=ID,
    rental_duration=INT,
    rental_rate=DOUBLE,
    length=INT,
    replacement_cost=DOUBLE,
    rating=TEXT,
    last_update=DATE,
)
CUSTOMER = columns(
    customer_id=ID,
    store_id=ID,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    address_id=ID,
    activebool=TEXT,
    create_date=DATE,
    last_update=TIMESTAMP_NTZ,
    active=INT,
)
ADDRESS = columns(
    address_id=ID,
    address=TEXT,
    address2=TEXT,
    district=TEXT,
    city_id=ID,
    postal_code=TEXT,
    phone=TEXT,
    last_update=TIMESTAMP_NTZ,
)
STORE = columns(
    store_id=ID, manager_staff_id=ID, address_id=ID, last_update=TIMESTAMP_NTZ
)

FILM_SNAPSHOT = columns(FILM, category_id=ID, batch_date=DATE)
CUSTOMER_SNAPSHOT = columns(CUSTOMER, batch_date=DATE)
ADDRESS_SNAPSHOT = columns(ADDRESS, batch_date=DATE)
STORE_SNAPSHOT = columns(STORE, batch_date=DATE)
INVENTORY_SNAPSHOT = columns(inventory_id=ID, film_id=ID, store_id=ID, batch_date=DATE)
LOOKUP_SNAPSHOT = columns(
    lookup_id=ID,
    kind=TEXT,
    lookup_name=TEXT,
    country_id=ID,
    last_update=TIMESTAMP_NTZ,
    batch_date=DATE,
)

DIM_DATE = columns(
    date=DATE, datekey=ID, year=INT, month=INT, day=INT, quarter=INT, dayofweek=INT
)
DIM_FILM = columns(
    film_id=ID,
    title=TEXT,
    description=TEXT,
    release_year=INT,
    rental_duration=INT,
    rental_rate=MONEY,
    length=INT,
    replacement_cost=MONEY,
    rating=TEXT,
    language=TEXT,
    category=TEXT,
    insert_date=DATE,
)
DIM_STORE = columns(
    store_id=ID,
    address=TEXT,
    district=TEXT,
    postal_code=TEXT,
    city=TEXT,
    country=TEXT,
    insert_date=DATE,
)
DIM_CUSTOMER = columns(
    customer_id=ID,
    first_name=TEXT,
    last_name=TEXT,
    active=INT,
    address=TEXT,
    district=TEXT,
    city=TEXT,
    country=TEXT,
    insert_date=DATE,
)
FACT_SALE = columns(
    payment_id=ID,
    customer_id=ID,
    film_id=ID,
    store_id=ID,
    payment_date=TIMESTAMP_NTZ,
    sale_amount=MONEY,
    rental_date=TIMESTAMP_NTZ,
    return_date=TIMESTAMP_NTZ,
    insert_date=DATE,
)

# Primary keys of the star schema tables, in load order: dimensions before the fact table that references them.
PRIMARY_KEYS = {
    "dim_date": ["datekey"],
    "dim_film": ["film_id", "insert_date"],
    "dim_store": ["store_id", "insert_date"],
    "dim_customer": ["customer_id", "insert_date"],
    "fact_sale": ["payment_id", "payment_date"],
}

# Date-partitioned sources, delivered as one folder per day.
DATED_SOURCES = {
    "payment_drop": PAYMENT_DROP,
    "rental_drop": RENTAL_DROP,
    "film_snapshot": FILM_SNAPSHOT,
    "customer_snapshot": CUSTOMER_SNAPSHOT,
    "address_snapshot": ADDRESS_SNAPSHOT,
    "store_snapshot": STORE_SNAPSHOT,
    "lookup_snapshot": LOOKUP_SNAPSHOT,
}

# Sources delivered as current-state extracts, with no history.
CURRENT_EXTRACTS = {"inventory": INVENTORY, "staff": STAFF}

INPUT_TABLES = {
    **DATED_SOURCES,
    **CURRENT_EXTRACTS,
    "csv_drop": CSV_DROP,
    "stored_sale": FACT_SALE,
    "stored_customer": DIM_CUSTOMER,
    "stored_film": DIM_FILM,
    "stored_store": DIM_STORE,
    "inventory_snapshot": INVENTORY_SNAPSHOT,
}

# Target SQL types in a relational copy of the star schema, keyed by source table and column.
SOURCE_DOMAINS = {
    "film_snapshot": {
        "title": "varchar(255)",
        "description": "varchar(255)",
        "rental_rate": "decimal(10,2)",
        "rating": "char(20)",
    },
    "customer_snapshot": {
        "first_name": "varchar(50)",
        "last_name": "varchar(50)",
        "active": "smallint",
    },
    "address_snapshot": {"address": "varchar(255)", "district": "varchar(50)"},
    "payment_drop": {"amount": "decimal(10,2)"},
}
STORE_ADDRESS_DOMAINS = {
    "address": "char(255)",
    "district": "char(255)",
    "postal_code": "int",
}
