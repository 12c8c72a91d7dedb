"""DuckDB reference queries for the entry points in ``loads``."""

from starloom.queries import common_sql as common

FILM_ATTRIBUTES = """title, description, release_year, rental_duration, rental_rate, length, replacement_cost,
                      rating, language, category"""
NEW_STORES = common.new_versions(
    common.FLAT_STORES, "store_id", "address, district, postal_code, city, country"
)
NEW_CUSTOMERS = common.new_versions(
    common.FLAT_CUSTOMERS,
    "customer_id",
    common.CUSTOMER_ATTRIBUTES,
    common.NORMALIZED_STORED_CUSTOMERS,
)
_ADDRESS_STATES = f"""(
    SELECT DISTINCT address_id, city_id, {common.normalize_columns("address", "address2", "district", "postal_code", "phone")},
           batch_date AS insert_date
    FROM address_snapshot)"""
_ADDRESS_ATTRIBUTES = "address, address2, district, city_id, postal_code, phone"
VALID_FILMS = common.drop_conflicting(common.FLAT_FILMS, "film_id", "insert_date")
_DEDUPLICATED_PAYMENTS = common.drop_conflicting(common.VALID_PAYMENTS, "payment_id")
_VALID_RENTALS = common.drop_conflicting(common.COMPLETE_RENTALS, "rental_id")


def _accepted_rows(file_name: str) -> str:
    return f"(SELECT * EXCLUDE (file_id, line_no) FROM {common.parsed_lines(file_name)} WHERE accepted)"


LOAD_DIM_DATE = f"""
WITH seen AS (
    SELECT unnest([payment_date, rental_date, return_date])::DATE AS date, NULL::DATE AS batch_date FROM stored_sale
    UNION ALL SELECT payment_date::DATE, batch_date FROM {common.COMPLETE_PAYMENTS}
    UNION ALL SELECT unnest([rental_date, return_date])::DATE, batch_date FROM {common.COMPLETE_RENTALS})
SELECT {common.date_key("date")} AS datekey, date, {common.calendar_columns("date")},
       if(bool_or(batch_date IS NULL), NULL, min(batch_date)) AS added_by
FROM seen WHERE date IS NOT NULL GROUP BY date"""

LOAD_DIM_FILM = (
    f"SELECT * FROM {common.new_versions(VALID_FILMS, 'film_id', FILM_ATTRIBUTES)}"
)

LOAD_DIM_STORE_CUSTOMER = f"""
SELECT 'dim_customer' AS dimension, customer_id AS entity_id, first_name, last_name, active, address, district,
       NULL AS postal_code, city, country, insert_date
FROM {NEW_CUSTOMERS}
UNION ALL
SELECT 'dim_store', store_id, NULL, NULL, NULL, address, district, postal_code, city, country, insert_date
FROM {NEW_STORES}"""

LOAD_SCD2 = f"SELECT * FROM {common.new_versions(_ADDRESS_STATES, 'address_id', _ADDRESS_ATTRIBUTES)}"

LOAD_FACT_SALE = f"SELECT * FROM {common.NEW_SALES}"

LOAD_FACT_FROM_CSV = f"""
SELECT * FROM {common.matched_sales(_accepted_rows("payment.csv"), _accepted_rows("rental.csv"))} {common.QUALIFY_FIRST_PAYMENT}"""

LOAD_FACT_WITH_RENTAL_HISTORY = f"""
WITH rental AS {_VALID_RENTALS},
payment AS (
    SELECT * FROM {_DEDUPLICATED_PAYMENTS} AS p ANTI JOIN stored_sale USING (payment_id)
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY batch_date) = 1),
due AS (
    SELECT *, greatest(batch_date, first_seen) AS insert_date
    FROM payment
    JOIN (SELECT rental_id, min(batch_date) AS first_seen FROM rental GROUP BY ALL) AS f USING (rental_id)),
paired AS (
    SELECT due.*, r.inventory_id, r.rental_date, r.return_date
    FROM due JOIN rental AS r ON r.rental_id = due.rental_id AND r.batch_date <= due.insert_date
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY r.batch_date DESC) = 1)
SELECT payment_id, customer_id, film_id, staff.store_id, payment_date, amount AS sale_amount, rental_date, return_date,
       insert_date, (insert_date - batch_date)::INT AS days_waited
FROM paired JOIN inventory USING (inventory_id) JOIN staff USING (staff_id)"""

FACT_RECONCILIATION = f"""
WITH valid AS {common.VALID_PAYMENTS},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY batch_date, payment_id) AS copy_no
    FROM valid JOIN (
        SELECT batch_date, payment_id, count(*) AS variants FROM (SELECT DISTINCT * FROM valid) GROUP BY ALL
    ) AS v USING (batch_date, payment_id)),
judged AS (
    SELECT p.batch_date, p.amount,
           CASE WHEN variants > 1 THEN 'conflict'
                WHEN copy_no > 1 THEN 'repeat'
                WHEN p.payment_id IN (SELECT payment_id FROM stored_sale) OR n.insert_date < p.batch_date
                    THEN 'already_loaded'
                WHEN r.rental_id IS NULL THEN 'no_rental'
                WHEN r.inventory_id NOT IN (SELECT inventory_id FROM inventory) THEN 'no_inventory'
                WHEN p.staff_id NOT IN (SELECT staff_id FROM staff) THEN 'no_staff'
                ELSE 'loaded' END AS outcome
    FROM numbered AS p
    LEFT JOIN {common.NEW_SALES} AS n ON n.payment_id = p.payment_id
    LEFT JOIN {_VALID_RENTALS} AS r ON r.rental_id = p.rental_id AND r.batch_date = p.batch_date
    UNION ALL
    SELECT batch_date, NULL, 'invalid' FROM {common.PRICED_PAYMENTS}
    WHERE {" OR ".join(f"{name} IS NULL" for name in common.PAYMENT_COLUMNS)})
SELECT batch_date, outcome, count(*) AS row_count, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM judged GROUP BY ALL"""

LOAD_INFERRED_CUSTOMERS = """
WITH used AS (
    SELECT customer_id, insert_date AS used_on FROM stored_sale
    UNION ALL SELECT customer_id, batch_date FROM payment_drop
    UNION ALL SELECT customer_id, batch_date FROM rental_drop),
known AS (
    SELECT customer_id, min(insert_date) AS resolved_on
    FROM (SELECT customer_id, insert_date FROM stored_customer
          UNION ALL SELECT customer_id, batch_date FROM customer_snapshot)
    GROUP BY ALL)
SELECT customer_id, min(used_on) AS inferred_on, resolved_on, count(*) AS early_uses
FROM used LEFT JOIN known USING (customer_id)
WHERE customer_id IS NOT NULL AND (resolved_on IS NULL OR used_on < resolved_on) GROUP BY ALL"""

UPSERT_RENTAL_STATE = f"SELECT * FROM {common.LATEST_RENTALS}"

STAR_TABLES = "(SELECT unnest(['dim_date', 'dim_film', 'dim_store', 'dim_customer', 'fact_sale']) AS table_name)"

# All rows in the loaded star schema: table name, ID, load batch (null for pre-existing rows) and sale amount.
STAR_ROWS = f"""(
    SELECT 'fact_sale' AS table_name, payment_id AS id, insert_date AS added_by, sale_amount FROM {common.NEW_SALES}
    UNION ALL SELECT 'fact_sale', payment_id, NULL, sale_amount FROM stored_sale
    UNION ALL SELECT 'dim_customer', customer_id, insert_date, NULL FROM {NEW_CUSTOMERS}
    UNION ALL SELECT 'dim_customer', customer_id, NULL, NULL FROM stored_customer
    UNION ALL SELECT 'dim_store', store_id, insert_date, NULL FROM {NEW_STORES}
    UNION ALL SELECT 'dim_film', film_id, insert_date, NULL FROM ({LOAD_DIM_FILM})
    UNION ALL SELECT 'dim_date', datekey, added_by, NULL FROM ({LOAD_DIM_DATE}))"""

RUN_DAILY_BATCH = f"""
WITH batch AS ({" UNION ".join(f"SELECT batch_date FROM {name}" for name in common.DATED_TABLES)})
SELECT batch_date, table_name,
       count(id) FILTER (added_by = batch_date) AS rows_added,
       count(id) FILTER (added_by IS NULL OR added_by <= batch_date) AS rows_total,
       if(table_name = 'fact_sale', {common.total("if(added_by = batch_date, sale_amount, NULL)")}, NULL)
           AS amount_added
FROM (SELECT * FROM batch, {STAR_TABLES} AS t) AS expected LEFT JOIN {STAR_ROWS} AS stored USING (table_name)
GROUP BY batch_date, table_name"""
