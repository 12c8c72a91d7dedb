"""DuckDB reference queries for the entry points in ``storage``."""

from starloom.queries import common_sql as common

_CUSTOMER_TEXT_COLUMNS = [
    "first_name",
    "last_name",
    "address",
    "district",
    "city",
    "country",
]

BATCH_SCAN = "SELECT * FROM payment_drop WHERE batch_date = DATE '2007-12-26'"

LAKE_RETENTION = """
SELECT table_name, batch_date, count(*) AS rows_before, batch_date < DATE '2007-12-24' AS expired,
       count(*) FILTER (batch_date >= DATE '2007-12-24') AS rows_after
FROM (SELECT 'payment_drop' AS table_name, batch_date FROM payment_drop
      UNION ALL SELECT 'rental_drop', batch_date FROM rental_drop)
GROUP BY table_name, batch_date"""

WAREHOUSE_RESET = """
SELECT 'fact_sale' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after,
       'payment_id,customer_id,film_id,store_id,payment_date,sale_amount,rental_date,return_date,insert_date'
       AS column_names
FROM stored_sale
UNION ALL
SELECT 'dim_customer', count(*), 0, 'customer_id,first_name,last_name,active,address,district,city,country,insert_date'
FROM stored_customer
UNION ALL
SELECT 'dim_film', NULL, 0, 'film_id,title,description,release_year,rental_duration,rental_rate,length,'
                            || 'replacement_cost,rating,language,category,insert_date'
UNION ALL SELECT 'dim_store', NULL, 0, 'store_id,address,district,postal_code,city,country,insert_date'
UNION ALL SELECT 'dim_date', NULL, 0, 'date,datekey,year,month,day,quarter,dayofweek'"""

RANGE_PARTITIONED_SINK = f"""
WITH routed AS (
    SELECT *, CASE WHEN payment_date >= '2007-01-01' AND payment_date < '2007-06-01' THEN 'fact_sale_2007h1'
                   WHEN payment_date >= '2007-06-02' AND payment_date < '2007-12-30' THEN 'fact_sale_2007h2'
                   ELSE 'unrouted' END AS range_name
    FROM stored_sale)
SELECT range_name, count(payment_id) AS row_count, {common.total("sale_amount")} AS total_amount,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment
FROM (SELECT unnest(['fact_sale_2007h1', 'fact_sale_2007h2', 'unrouted']) AS range_name) AS r
LEFT JOIN routed USING (range_name) GROUP BY ALL"""

APPEND_IF_NONEMPTY = """
SELECT batch_date, count(*) AS row_count, 1 AS writes
FROM (SELECT min(batch_date) AS batch_date FROM payment_drop WHERE payment_id IS NOT NULL GROUP BY payment_id)
GROUP BY batch_date"""

PREVIEW_ROWS = """
SELECT (row_number() OVER (ORDER BY payment_date, payment_id))::INT AS row_no, *
FROM stored_sale QUALIFY row_no <= 20"""

SQL_OVER_VIEWS = """
SELECT p.batch_date, s.store_id, count(*) AS joined_rows, count(DISTINCT payment_id) AS payments,
       count(DISTINCT film_id) AS films, count(*) FILTER (return_date IS NULL) AS unreturned_rows
FROM payment_drop AS p
JOIN rental_drop AS r ON r.rental_id = p.rental_id AND r.batch_date = p.batch_date
JOIN inventory AS i ON i.inventory_id = r.inventory_id
JOIN staff AS s ON s.staff_id = p.staff_id
GROUP BY ALL"""

JDBC_SCAN = f"""
SELECT insert_date, count(*) AS row_count, min(customer_id) AS lowest_id, max(customer_id) AS highest_id,
       sum({" + ".join(f"({name} IS NULL)::INT" for name in _CUSTOMER_TEXT_COLUMNS)})::BIGINT AS null_cells,
       sum({" + ".join(f"coalesce(length({name}), 0)" for name in _CUSTOMER_TEXT_COLUMNS)})::BIGINT AS text_length
FROM stored_customer GROUP BY ALL"""

JDBC_APPEND = f"""
SELECT insert_date, count(*) AS row_count, count(*) FILTER (return_date IS NULL) AS null_returns,
       {common.total("sale_amount")} AS total_amount, max(payment_date) AS last_payment
FROM stored_sale
WHERE insert_date < DATE '2007-12-01'
   OR payment_id NOT IN (SELECT payment_id FROM stored_sale WHERE insert_date < DATE '2007-12-01')
GROUP BY ALL"""

PUBLISH_MART = f"""
WITH audit AS (
    SELECT batch_date, count(payment_id) AS row_count, count(payment_id) - count(DISTINCT payment_id) AS repeated_rows,
           count(*) FILTER (
               (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM stored_customer))
               OR (film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film_snapshot))
               OR (store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store_snapshot))) AS orphan_rows
    FROM (SELECT {common.date_series("min(insert_date)", "max(insert_date)")} AS batch_date FROM stored_sale) AS d
    LEFT JOIN stored_sale ON insert_date = batch_date GROUP BY batch_date),
judged AS (SELECT *, row_count > 0 AND repeated_rows = 0 AND orphan_rows = 0 AS published FROM audit)
SELECT *, (sum(if(published, row_count, 0)) OVER (ORDER BY batch_date))::BIGINT AS mart_rows FROM judged"""

REFRESH_SALES_SUMMARY = f"""
SELECT store_id, payment_date::DATE AS sale_date, {common.SALE_MEASURES}, max(insert_date) AS last_batch,
       CASE WHEN bool_and(insert_date >= DATE '2007-12-01') THEN 'inserted'
            WHEN bool_or(insert_date >= DATE '2007-12-01') THEN 'updated'
            ELSE 'untouched' END AS refresh_action
FROM stored_sale GROUP BY ALL"""

BUILD_WIDE_MART = f"""
SELECT payment_id, payment_date, sale_amount, {common.date_key("payment_date")} AS datekey,
       {common.normalize_columns("f.title", "f.rating")}, c.city AS customer_city, c.country AS customer_country,
       p.city AS store_city, p.country AS store_country
FROM stored_sale AS s
LEFT JOIN {common.LATEST_FILMS} AS f ON f.film_id = s.film_id
LEFT JOIN {common.LATEST_STORE_LOCATIONS} AS p ON p.store_id = s.store_id
LEFT JOIN {common.with_validity_range(common.NORMALIZED_STORED_CUSTOMERS, "customer_id")} AS c
    ON c.customer_id = s.customer_id AND {common.is_valid_at("c", "payment_date")}"""
