"""Shared DuckDB SQL fragments for the expected results. They favour readability over performance."""

PAYMENT_COLUMNS = [
    "payment_id",
    "customer_id",
    "staff_id",
    "rental_id",
    "amount",
    "payment_date",
]
RENTAL_COLUMNS = [
    "rental_id",
    "rental_date",
    "inventory_id",
    "customer_id",
    "return_date",
    "staff_id",
    "last_update",
]
CSV_COLUMNS = {"payment.csv": PAYMENT_COLUMNS, "rental.csv": RENTAL_COLUMNS}

DATED_TABLES = [
    "payment_drop",
    "rental_drop",
    "film_snapshot",
    "customer_snapshot",
    "address_snapshot",
    "store_snapshot",
    "lookup_snapshot",
]

CUSTOMER_ATTRIBUTES = "first_name, last_name, active, address, district, city, country"


def normalize_string(expr: str) -> str:
    return f"nullif(rtrim({expr}, ' '), '')"


def normalize_columns(*col_names: str) -> str:
    return ", ".join(
        f"{normalize_string(name)} AS {name.rpartition('.')[2]}" for name in col_names
    )


def is_nan(expr: str) -> str:
    """Build a NaN check that compares the value as a string.

    DuckDB can constant-fold ``isnan`` to false based on Parquet statistics, which exclude NaN.
    """
    return f"CAST({expr} AS VARCHAR) LIKE '%nan'"


def to_money(amount: str) -> str:
    return f"TRY_CAST(CAST({amount} AS VARCHAR) AS DECIMAL(10, 2))"


def total(amount: str) -> str:
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(20, 2))"


def date_key(timestamp: str) -> str:
    return f"(CAST({timestamp} AS DATE) - DATE '1970-01-01') * 86400"


def calendar_columns(day: str) -> str:
    return f"""year({day})::INT AS year, month({day})::INT AS month, day({day})::INT AS day,
               quarter({day})::INT AS quarter, dayofweek({day})::INT + 1 AS dayofweek"""


def date_series(start: str, end: str) -> str:
    return f"CAST(unnest(generate_series(CAST({start} AS DATE), CAST({end} AS DATE), INTERVAL 1 DAY)) AS DATE)"


def with_validity_range(versions: str, key: str) -> str:
    """Add a half-open validity date range to each version. A key's first version has no lower bound."""
    return f"""(
        SELECT *, if(row_number() OVER w = 1, DATE '-infinity', insert_date) AS covers_from,
               coalesce(lead(insert_date) OVER w, DATE 'infinity') AS covers_to
        FROM {versions} WINDOW w AS (PARTITION BY {key} ORDER BY insert_date))"""


def is_valid_at(version: str, timestamp: str) -> str:
    return f"CAST({timestamp} AS DATE) >= {version}.covers_from AND CAST({timestamp} AS DATE) < {version}.covers_to"


def new_versions(
    snapshots: str, key: str, attributes: str, existing: str | None = None
) -> str:
    """Build a subquery for the versions that an SCD Type 2 load of ``snapshots`` appends to ``existing``."""
    existing = existing or f"(SELECT * FROM {snapshots} WHERE false)"
    return f"""(
        SELECT {key}, {attributes}, insert_date FROM (
            SELECT *, true AS offered FROM {snapshots} AS s ANTI JOIN {existing} AS t USING ({key}, insert_date)
            UNION ALL BY NAME SELECT *, false AS offered FROM {existing})
        WINDOW w AS (PARTITION BY {key} ORDER BY insert_date)
        QUALIFY offered
            AND (row_number() OVER w = 1 OR row({attributes}) IS DISTINCT FROM lag(row({attributes})) OVER w))"""


SALE_MEASURES = f"count(*) AS sale_count, {total('sale_amount')} AS revenue"
PAYMENT_MONTH = "year(payment_date)::INT AS year, month(payment_date)::INT AS month"


def split_lines(cell_pattern: str = '(?:"[^"]*"|[^,])*') -> str:
    """Build a subquery that splits CSV lines into ``cells``, given a regex matching one cell."""
    return rf"""(
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '({cell_pattern}),', 1),
            lambda cell: trim(regexp_replace(cell, '^"(.*)"$', '\1'), ' ')) AS cells
        FROM csv_drop)"""


CSV_CELLS = split_lines()


def parsed_lines(file_name: str, id_digits: int = 18, lines: str = CSV_CELLS) -> str:
    """Build a subquery that parses the data lines for ``file_name`` into typed columns with an ``accepted`` flag."""

    def parse_cell(name: str, cell: str) -> str:
        if name.endswith("_id"):
            return rf"TRY_CAST(regexp_extract({cell}, '^(-?\d{{1,{id_digits}}})(\.0)?$', 1) AS BIGINT)"
        if name == "amount":
            return rf"if(regexp_full_match({cell}, '-?\d+(\.\d+)?'), TRY_CAST({cell} AS DECIMAL(10, 2)), NULL)"
        timestamp_pattern = (
            r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
        )
        return f"if(regexp_full_match({cell}, '{timestamp_pattern}'), TRY_CAST({cell} AS TIMESTAMP), NULL)"

    col_names = CSV_COLUMNS[file_name]
    select_list = ", ".join(
        f"{parse_cell(name, f'cells[{position}]')} AS {name}"
        for position, name in enumerate(col_names, 1)
    )
    accepted = " AND ".join(
        f"{name} IS NOT NULL" for name in col_names if name != "return_date"
    )
    return f"""(
        SELECT *, {accepted} AS accepted FROM (
            SELECT file_id, line_no, batch_date, {select_list}
            FROM {lines} WHERE file_name = '{file_name}' AND line_no <> 1 AND line_text <> ''))"""


COMPLETE_PAYMENTS = f"(SELECT * FROM payment_drop WHERE COLUMNS(*) IS NOT NULL AND NOT {is_nan('amount')})"
COMPLETE_RENTALS = (
    "(SELECT * FROM rental_drop WHERE COLUMNS(* EXCLUDE (return_date)) IS NOT NULL)"
)
PRICED_PAYMENTS = (
    f"(SELECT * REPLACE ({to_money('amount')} AS amount) FROM payment_drop)"
)
VALID_PAYMENTS = f"(SELECT * FROM {PRICED_PAYMENTS} WHERE COLUMNS(*) IS NOT NULL)"


def drop_conflicting(relation: str, key: str, batch_col: str = "batch_date") -> str:
    return f"(SELECT * FROM (SELECT DISTINCT * FROM {relation}) QUALIFY count(*) OVER (PARTITION BY {batch_col}, {key}) = 1)"


def matched_sales(
    payments: str = VALID_PAYMENTS, rentals: str = COMPLETE_RENTALS
) -> str:
    return f"""(
        SELECT p.payment_id, p.customer_id, i.film_id, s.store_id, p.payment_date, p.amount AS sale_amount,
               r.rental_date, r.return_date, p.batch_date AS insert_date
        FROM {drop_conflicting(payments, "payment_id")} AS p
        JOIN {drop_conflicting(rentals, "rental_id")} AS r ON r.rental_id = p.rental_id AND r.batch_date = p.batch_date
        JOIN inventory AS i ON i.inventory_id = r.inventory_id
        JOIN staff AS s ON s.staff_id = p.staff_id)"""


QUALIFY_FIRST_PAYMENT = (
    "QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY insert_date) = 1"
)
NEW_SALES = f"(SELECT * FROM {matched_sales()} AS m ANTI JOIN stored_sale USING (payment_id) {QUALIFY_FIRST_PAYMENT})"

GEOGRAPHY = f"""(
    SELECT DISTINCT a.batch_date, a.address_id, {normalize_columns("a.address", "a.district", "a.postal_code")}, a.city_id,
           {normalize_string("ci.lookup_name")} AS city, {normalize_string("co.lookup_name")} AS country
    FROM address_snapshot AS a
    JOIN lookup_snapshot AS ci ON ci.kind = 'city' AND ci.batch_date = a.batch_date AND ci.lookup_id = a.city_id
    JOIN lookup_snapshot AS co
        ON co.kind = 'country' AND co.batch_date = a.batch_date AND co.lookup_id = ci.country_id)"""

FLAT_STORES = f"""(
    SELECT DISTINCT store_id, address, district, postal_code, city, country, batch_date AS insert_date
    FROM store_snapshot JOIN {GEOGRAPHY} AS g USING (batch_date, address_id))"""

FLAT_CUSTOMERS = f"""(
    SELECT DISTINCT customer_id, {normalize_columns("first_name", "last_name")}, active, address, district, city, country,
           batch_date AS insert_date
    FROM customer_snapshot JOIN {GEOGRAPHY} AS g USING (batch_date, address_id))"""

FLAT_FILMS = f"""(
    SELECT DISTINCT film_id, {normalize_columns("title", "description")}, release_year, rental_duration,
           {to_money("rental_rate")} AS rental_rate, length, {to_money("replacement_cost")} AS replacement_cost,
           {normalize_columns("rating")}, {normalize_string("l.lookup_name")} AS language, {normalize_string("c.lookup_name")} AS category,
           f.batch_date AS insert_date
    FROM film_snapshot AS f
    JOIN lookup_snapshot AS l ON l.kind = 'language' AND l.batch_date = f.batch_date AND l.lookup_id = f.language_id
    JOIN lookup_snapshot AS c ON c.kind = 'category' AND c.batch_date = f.batch_date AND c.lookup_id = f.category_id)"""

NORMALIZED_STORED_CUSTOMERS = f"""(
    SELECT * REPLACE ({normalize_columns("first_name", "last_name", "address", "district", "city", "country")})
    FROM stored_customer)"""

LATEST_FILMS = """(
    SELECT * FROM film_snapshot
    QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY batch_date DESC, category_id NULLS LAST) = 1)"""

LATEST_STORE_LOCATIONS = f"""(
    SELECT store_id, city, country FROM {FLAT_STORES}
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY insert_date DESC) = 1)"""

LATEST_RENTALS = """(
    SELECT *, min(batch_date) OVER (PARTITION BY rental_id) AS first_batch FROM rental_drop WHERE rental_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY
        last_update DESC NULLS LAST, batch_date DESC, return_date DESC NULLS LAST, rental_date DESC NULLS LAST,
        inventory_id DESC NULLS LAST, customer_id DESC NULLS LAST, staff_id DESC NULLS LAST) = 1)"""
