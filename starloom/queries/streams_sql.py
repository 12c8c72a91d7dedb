"""DuckDB reference queries for the results of the entry points in ``streams`` after all input is processed."""

from starloom.queries import common_sql as common

_ACCOUNT_STATES = f"""(
    SELECT DISTINCT customer_id, {common.normalize_columns("first_name", "last_name")}, active, address_id,
           batch_date AS insert_date
    FROM customer_snapshot)"""

STREAM_VALIDATE_DROPS = f"""
WITH verdict AS (
    SELECT file_id, line_no, accepted FROM {common.parsed_lines("payment.csv")}
    UNION ALL SELECT file_id, line_no, accepted FROM {common.parsed_lines("rental.csv")})
SELECT batch_date, file_name, count(*) FILTER (accepted IS NULL) AS skipped_lines,
       count(*) FILTER (accepted) AS accepted_lines, count(*) FILTER (NOT accepted) AS rejected_lines
FROM csv_drop LEFT JOIN verdict USING (file_id, line_no)
WHERE file_name IN ('payment.csv', 'rental.csv') GROUP BY ALL"""

STREAM_FACT_LOAD = f"SELECT * FROM {common.NEW_SALES}"

STREAM_UNIQUE_PAYMENTS = f"""
SELECT * FROM {common.VALID_PAYMENTS} QUALIFY row_number() OVER (
    PARTITION BY payment_id ORDER BY batch_date, payment_date, amount, customer_id, staff_id, rental_id) = 1"""

STREAM_STORE_HOURLY_SALES = f"""
SELECT store_id, date_trunc('hour', payment_date) AS hour_start, {common.SALE_MEASURES} FROM stored_sale GROUP BY ALL"""

STREAM_PAYMENT_RENTAL_JOIN = """
SELECT DISTINCT payment_id, p.batch_date AS payment_batch, rental_id, r.batch_date AS rental_batch, inventory_id,
       return_date
FROM payment_drop AS p JOIN rental_drop AS r USING (rental_id)
WHERE payment_id IS NOT NULL AND abs(p.batch_date - r.batch_date) <= 3"""

STREAM_CUSTOMER_HISTORY = f"""
SELECT customer_id, insert_date, (row_number() OVER (PARTITION BY customer_id ORDER BY insert_date))::INT AS version_no,
       first_name, last_name, active, address_id
FROM {common.new_versions(_ACCOUNT_STATES, "customer_id", "first_name, last_name, active, address_id")}"""

STREAM_OPEN_RENTALS = """
SELECT rental_id, min(inventory_id) AS inventory_id, min(customer_id) AS customer_id, min(rental_date) AS out_since,
       max(batch_date) AS last_batch
FROM rental_drop WHERE rental_id IS NOT NULL GROUP BY rental_id HAVING count(return_date) = 0"""
