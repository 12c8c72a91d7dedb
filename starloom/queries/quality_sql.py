"""DuckDB SQL equivalents of the entry points in ``quality``."""

from starloom.queries import common_sql as common
from starloom.queries import loads_sql
from starloom.schemas import DOUBLE, FILM_SNAPSHOT, TEXT

_DELIVERIES = [
    f"SELECT '{name}' AS table_name, batch_date, 1 AS one FROM {name}"
    for name in common.DATED_TABLES
]


def _missing_film_columns(missing_pattern: str) -> str:
    """Build SQL listing a film row's columns that are null, NaN or text matching ``missing_pattern``."""
    checks = []
    for field in FILM_SNAPSHOT:
        predicates = {
            TEXT: f"regexp_matches({field.name}, '{missing_pattern}')",
            DOUBLE: common.is_nan(field.name),
        }
        checks.append(
            f"if({field.name} IS NULL OR {predicates.get(field.dataType, 'false')}, '{field.name}', NULL)"
        )
    return f"list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL)"


def _violations(
    table: str, key: str, column: str, condition: str, length: str = "NULL"
) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, batch_date, count(*) AS bad_rows,
           count(DISTINCT {key}) AS bad_ids, max({length})::INT AS longest
    FROM {table} WHERE {condition} GROUP BY batch_date"""


def _length_violations(table: str, key: str, column: str, max_length: int) -> str:
    length = f"length(rtrim({column}, ' '))"
    return _violations(table, key, column, f"{length} > {max_length}", length)


def _money_violations(table: str, key: str, column: str) -> str:
    return _violations(
        table,
        key,
        column,
        f"{column} IS NOT NULL AND {common.to_money(column)} IS NULL",
    )


def _duplicate_keys(table: str, key: str, latest_batch_only: bool = False) -> str:
    batch_filter = (
        f"QUALIFY batch_date = max(batch_date) OVER (PARTITION BY {key})"
        if latest_batch_only
        else ""
    )
    return f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count
    FROM (SELECT DISTINCT * FROM {table} WHERE {key} IS NOT NULL {batch_filter}) GROUP BY {key} HAVING count(*) > 1"""


def _orphan_ids(column: str, dimension: str) -> str:
    return f"""
    SELECT payment_id, payment_date, '{column}' AS column_name, {column} AS orphan_id, NULL::DATE AS orphan_date
    FROM stored_sale WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {dimension})"""


def _orphan_dates(column: str) -> str:
    return f"""
    SELECT payment_id, payment_date, '{column}', NULL, {column}::DATE
    FROM stored_sale WHERE {column}::DATE NOT IN (SELECT insert_date FROM stored_sale)"""


def _foreign_key_violations(column: str) -> str:
    is_date = column.endswith("_date")
    key_expr, dimension = (
        (common.date_key(column), "date")
        if is_date
        else (column, column.removesuffix("_id"))
    )
    return f"""
    SELECT 'fact_sale', 'foreign key {column}', count(*) FROM fact
    WHERE {column} IS NOT NULL AND {key_expr} NOT IN (SELECT id FROM star WHERE table_name = 'dim_{dimension}')"""


CONFORM_TYPES = rf"""
WITH judged AS (
    SELECT *, length(address) > 255 AS bad_address, length(district) > 255 AS bad_district,
           NOT regexp_full_match(postal_code, '\d{{1,9}}(\.0)?') AS bad_code
    FROM (SELECT DISTINCT address_id, batch_date, {common.normalize_columns("address", "district", "postal_code")}
          FROM address_snapshot))
SELECT address_id, batch_date, if(bad_address, NULL, address) AS address, if(bad_district, NULL, district) AS district,
       if(bad_code, NULL, TRY_CAST(split_part(postal_code, '.', 1) AS INT)) AS postal_code,
       concat_ws(',', if(bad_address, 'address', NULL), if(bad_district, 'district', NULL),
                 if(bad_code, 'postal_code', NULL)) AS failed_columns
FROM judged"""

MISSING_FLAGS = f"""
SELECT DISTINCT film_id, category_id, batch_date, array_to_string(loose, ',') AS missing_columns,
       len(loose)::INT AS missing_count, len(exact)::INT AS exact_count
FROM (SELECT *, {_missing_film_columns("^$|None|NULL")} AS loose, {_missing_film_columns("^(None|NULL)?$")} AS exact
      FROM film_snapshot)
WHERE len(loose) > 0"""

NONEMPTY_CHECK = f"""
WITH delivered AS ({" UNION ALL ".join(_DELIVERIES)}),
expected AS (
    SELECT batch_date, unnest({common.DATED_TABLES}) AS table_name
    FROM (SELECT {common.date_series("min(batch_date)", "max(batch_date)")} AS batch_date FROM delivered))
SELECT batch_date, table_name, count(one) AS row_count, count(one) > 0 AS passed
FROM expected LEFT JOIN delivered USING (batch_date, table_name) GROUP BY ALL"""

PRIMARY_KEY_CHECK = """
WITH grouped AS (
    SELECT payment_id, payment_date, count(*) AS row_count,
           count(DISTINCT row(customer_id, staff_id, rental_id, amount + 0.0)) AS variants,
           min(batch_date) AS first_batch, max(batch_date) AS last_batch
    FROM payment_drop GROUP BY ALL)
SELECT payment_id, payment_date,
       CASE WHEN payment_id IS NULL OR payment_date IS NULL THEN 'null_key'
            WHEN variants > 1 THEN 'conflict' ELSE 'duplicate' END AS violation,
       row_count, variants, first_batch, last_batch
FROM grouped WHERE payment_id IS NULL OR payment_date IS NULL OR row_count > 1"""

UNIQUE_CHECK = " UNION ALL ".join(
    [
        _duplicate_keys("stored_sale", "payment_id"),
        _duplicate_keys("film_snapshot", "film_id", latest_batch_only=True),
        _duplicate_keys("rental_drop", "rental_id", latest_batch_only=True),
    ]
)

FOREIGN_KEY_CHECK = " UNION ALL ".join(
    [
        _orphan_ids("customer_id", "stored_customer"),
        _orphan_ids("film_id", "film_snapshot"),
        _orphan_ids("store_id", "store_snapshot"),
        _orphan_dates("payment_date"),
        _orphan_dates("rental_date"),
        _orphan_dates("return_date"),
    ]
)

# The loads never write duplicate primary keys, so only foreign keys can have violations.
STAR_AUDIT = " UNION ALL ".join(
    [
        f"""WITH star AS {loads_sql.STAR_ROWS}, fact AS (FROM stored_sale UNION ALL FROM {common.NEW_SALES})
        SELECT table_name, 'primary key' AS constraint_name, 0::BIGINT AS bad_rows FROM {loads_sql.STAR_TABLES}""",
        *map(
            _foreign_key_violations,
            [
                "customer_id",
                "film_id",
                "store_id",
                "payment_date",
                "rental_date",
                "return_date",
            ],
        ),
    ]
)

DOMAIN_CHECK = " UNION ALL ".join(
    [
        _length_violations("film_snapshot", "film_id", "title", 255),
        _length_violations("film_snapshot", "film_id", "description", 255),
        _length_violations("film_snapshot", "film_id", "rating", 20),
        _length_violations("customer_snapshot", "customer_id", "first_name", 50),
        _length_violations("customer_snapshot", "customer_id", "last_name", 50),
        _length_violations("address_snapshot", "address_id", "address", 255),
        _length_violations("address_snapshot", "address_id", "district", 50),
        _violations(
            "customer_snapshot",
            "customer_id",
            "active",
            "active NOT BETWEEN -32768 AND 32767",
        ),
        _money_violations("film_snapshot", "film_id", "rental_rate"),
        _money_violations("payment_drop", "payment_id", "amount"),
    ]
)

BROKEN_DIMENSION_CHAINS = """
WITH resident AS (
    SELECT batch_date, 'store' AS entity, store_id AS entity_id, address_id FROM store_snapshot
    UNION SELECT batch_date, 'customer', customer_id, address_id FROM customer_snapshot)
SELECT r.batch_date, entity, entity_id,
       CASE WHEN a.address_id IS NULL THEN 'address'
            WHEN ci.kind IS NULL THEN 'city' ELSE 'country' END AS missing_link,
       CASE WHEN a.address_id IS NULL THEN r.address_id
            WHEN ci.kind IS NULL THEN a.city_id ELSE ci.country_id END AS missing_id
FROM resident AS r
LEFT JOIN address_snapshot AS a ON a.batch_date = r.batch_date AND a.address_id = r.address_id
LEFT JOIN lookup_snapshot AS ci ON ci.kind = 'city' AND ci.batch_date = r.batch_date AND ci.lookup_id = a.city_id
LEFT JOIN lookup_snapshot AS co ON co.kind = 'country' AND co.batch_date = r.batch_date AND co.lookup_id = ci.country_id
WHERE co.kind IS NULL
UNION
SELECT f.batch_date, 'film', film_id, if(l.kind IS NULL, 'language', 'category'),
       if(l.kind IS NULL, language_id, category_id)
FROM film_snapshot AS f
LEFT JOIN lookup_snapshot AS l ON l.kind = 'language' AND l.batch_date = f.batch_date AND l.lookup_id = language_id
LEFT JOIN lookup_snapshot AS c ON c.kind = 'category' AND c.batch_date = f.batch_date AND c.lookup_id = category_id
WHERE l.kind IS NULL OR c.kind IS NULL"""

BATCH_VOLUME_ANOMALIES = f"""
WITH daily AS (
    SELECT batch_date, count(payment_id) AS row_count
    FROM (SELECT {common.date_series("min(insert_date)", "max(insert_date)")} AS batch_date FROM stored_sale) AS d
    LEFT JOIN stored_sale ON insert_date = batch_date GROUP BY ALL),
compared AS (
    SELECT *, (SELECT if(count(*) = 4, median(e.row_count::DOUBLE), NULL) FROM daily AS e
               WHERE daily.batch_date - e.batch_date IN (7, 14, 21, 28)) AS expected_rows
    FROM daily)
SELECT *, CASE WHEN expected_rows IS NULL THEN 'unknown' WHEN 2 * row_count < expected_rows THEN 'low'
               WHEN row_count > 2 * expected_rows THEN 'high' ELSE 'normal' END AS status
FROM compared"""

OVERLAPPING_RENTALS = f"""
WITH rental AS {common.LATEST_RENTALS}
SELECT r.rental_id, r.inventory_id, r.rental_date, count(*) AS blockers,
       first(e.rental_id ORDER BY e.rental_date, e.rental_id) AS first_blocker_id
FROM rental AS r JOIN rental AS e ON e.inventory_id = r.inventory_id
WHERE (e.rental_date < r.rental_date OR (e.rental_date = r.rental_date AND e.rental_id < r.rental_id))
  AND (e.return_date IS NULL OR e.return_date > r.rental_date)
GROUP BY ALL"""

LATE_ARRIVAL_REPORT = """
WITH event AS (
    SELECT 'payment_drop' AS table_name, batch_date, payment_date::DATE AS day FROM payment_drop
    UNION ALL SELECT 'rental_drop', batch_date, last_update::DATE FROM rental_drop)
SELECT table_name, batch_date,
       CASE WHEN day IS NULL THEN 'unknown' WHEN batch_date < day THEN 'future' WHEN batch_date = day THEN 'on_time'
            WHEN batch_date - day <= 14 THEN 'late' ELSE 'beyond_replay' END AS lateness,
       count(*) AS row_count, count(DISTINCT day) AS event_days, max(batch_date - day)::INT AS max_delay
FROM event GROUP BY ALL"""
