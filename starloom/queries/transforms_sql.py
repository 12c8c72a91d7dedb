"""DuckDB reference queries for the entry points in ``transforms``."""

from starloom.queries import common_sql as common

PROJECT_RENAME = f"""
SELECT payment_id, customer_id, payment_date, amount AS sale_amount, batch_date AS insert_date
FROM {common.PRICED_PAYMENTS}"""

FILTER_NOT_NULL = "SELECT * FROM rental_drop WHERE return_date IS NOT NULL"

DROP_INCOMPLETE = f"SELECT * FROM {common.COMPLETE_PAYMENTS}"

STAMP_BATCH = """
SELECT *, (SELECT coalesce(max(batch_date), DATE '1970-01-01') FROM rental_drop) AS insert_date FROM inventory"""

NEW_KEYS = "SELECT * FROM payment_drop ANTI JOIN stored_sale USING (payment_id)"

UNION_DATES = f"""
SELECT batch_date, 'payment_date' AS role, payment_date AS moment FROM {common.COMPLETE_PAYMENTS}
UNION ALL SELECT batch_date, 'rental_date', rental_date FROM {common.COMPLETE_RENTALS}
UNION ALL SELECT batch_date, 'return_date', return_date FROM {common.COMPLETE_RENTALS}"""

DISTINCT_DATES = f"SELECT DISTINCT batch_date, moment::DATE AS date FROM ({UNION_DATES}) WHERE moment IS NOT NULL"

DATE_KEY = f"""
SELECT payment_id, payment_date, {common.date_key("payment_date")} AS payment_datekey,
       {common.date_key("rental_date")} AS rental_datekey, {common.date_key("return_date")} AS return_datekey
FROM stored_sale"""

CALENDAR_ATTRIBUTES = f"SELECT payment_id, payment_date, {common.calendar_columns('payment_date')} FROM stored_sale"

DIM_FILM = f"SELECT * FROM {common.FLAT_FILMS}"

DIM_STORE = f"SELECT * FROM {common.FLAT_STORES}"

DIM_CUSTOMER = f"SELECT * FROM {common.FLAT_CUSTOMERS}"

CACHED_LOOKUP = f"""
SELECT 'store' AS entity, store_id AS entity_id, city, country, insert_date FROM {common.FLAT_STORES}
UNION ALL SELECT 'customer', customer_id, city, country, insert_date FROM {common.FLAT_CUSTOMERS}"""

FACT_SALE = f"SELECT * FROM {common.matched_sales()}"
