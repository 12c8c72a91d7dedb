"""DuckDB SQL equivalents of the entry points in ``reports``."""

from starloom.queries import common_sql as common

_MEASURES = common.SALE_MEASURES
_REVENUE = common.total("sale_amount")

STAR_SLICE = f"""
SELECT {common.PAYMENT_MONTH}, st.country AS store_country, f.rating AS film_rating, {_MEASURES}
FROM (SELECT * FROM stored_sale UNION ALL SELECT * FROM {common.NEW_SALES}) AS s
LEFT JOIN {common.with_validity_range(common.FLAT_STORES, "store_id")} AS st
    ON st.store_id = s.store_id AND {common.is_valid_at("st", "payment_date")}
LEFT JOIN {common.with_validity_range(common.drop_conflicting(common.FLAT_FILMS, "film_id", "insert_date"), "film_id")} AS f
    ON f.film_id = s.film_id AND {common.is_valid_at("f", "payment_date")}
GROUP BY ALL"""

GEOGRAPHY_LOOKUP = f"""
SELECT batch_date, city_id, city, country, count(DISTINCT address_id) AS addresses,
       count(DISTINCT s.store_id) AS stores, count(DISTINCT c.customer_id) AS customers
FROM {common.GEOGRAPHY} AS g
LEFT JOIN store_snapshot AS s USING (batch_date, address_id)
LEFT JOIN customer_snapshot AS c USING (batch_date, address_id)
GROUP BY ALL"""

SALES_BY_RATING_MONTH = f"""
SELECT {common.PAYMENT_MONTH}, {common.normalize_columns("f.rating")}, {_MEASURES}, count(DISTINCT film_id) AS films
FROM stored_sale LEFT JOIN {common.LATEST_FILMS} AS f USING (film_id) GROUP BY ALL"""

SALES_BY_STORE_GEOGRAPHY = f"""
SELECT {common.PAYMENT_MONTH}, country, city, {_MEASURES}, count(DISTINCT store_id) AS stores
FROM stored_sale LEFT JOIN {common.LATEST_STORE_LOCATIONS} AS p USING (store_id) GROUP BY ALL"""

SALES_BY_CUSTOMER_GEOGRAPHY = f"""
WITH v AS {common.with_validity_range("stored_customer", "customer_id")},
placed AS (
    SELECT true AS back_then, country, city, sale_amount
    FROM stored_sale AS s LEFT JOIN v ON v.customer_id = s.customer_id AND {common.is_valid_at("v", "payment_date")}
    UNION ALL
    SELECT false, country, city, sale_amount
    FROM stored_sale AS s LEFT JOIN v ON v.customer_id = s.customer_id AND v.covers_to = DATE 'infinity')
SELECT country, city,
       count(*) FILTER (back_then) AS sales_then, {common.total("if(back_then, sale_amount, NULL)")} AS revenue_then,
       count(*) FILTER (NOT back_then) AS sales_now, {common.total("if(back_then, NULL, sale_amount)")} AS revenue_now
FROM placed GROUP BY ALL"""

SALES_CALENDAR_TOTALS = f"""
SELECT ['day', 'month', 'quarter', 'year', 'all'][1 + bit_count(grouping(year, quarter, month, day))] AS grain,
       year, quarter, month, day, {_MEASURES}, count(DISTINCT customer_id) AS customers
FROM (SELECT *, {common.calendar_columns("payment_date")} FROM stored_sale)
GROUP BY ROLLUP (year, quarter, month, day) HAVING count(*) > 0"""

SALES_BY_WEEKDAY_HOUR = f"""
SELECT *, sale_count / sum(sale_count) OVER (PARTITION BY store_id) AS store_share
FROM (SELECT store_id, dayofweek(payment_date)::INT + 1 AS dayofweek, hour(payment_date)::INT AS hour, {_MEASURES}
      FROM stored_sale GROUP BY ALL)"""

TOP_FILMS_BY_CATEGORY = f"""
WITH earned AS (
    SELECT year(payment_date)::INT AS year, quarter(payment_date)::INT AS quarter, category_id,
           {common.normalize_string("lookup_name")} AS category, film_id, {common.normalize_columns("f.title")}, {_MEASURES}
    FROM stored_sale JOIN {common.LATEST_FILMS} AS f USING (film_id)
    JOIN (SELECT DISTINCT * FROM lookup_snapshot WHERE kind = 'category') AS c
        ON c.batch_date = f.batch_date AND c.lookup_id = f.category_id
    GROUP BY ALL)
SELECT year, quarter, category_id,
       (row_number() OVER (PARTITION BY year, quarter, category_id ORDER BY revenue DESC, film_id))::INT AS film_rank,
       category, film_id, title, sale_count, revenue
FROM earned QUALIFY film_rank <= 10"""

STORE_DAILY_TREND = f"""
WITH sale AS (
    SELECT store_id, payment_date::DATE AS sale_date, sale_amount FROM stored_sale WHERE store_id IS NOT NULL),
daily AS (
    SELECT store_id, sale_date, {_REVENUE} AS revenue
    FROM (SELECT store_id, {common.date_series("min(sale_date)", "max(sale_date)")} AS sale_date
          FROM sale GROUP BY store_id) AS d
    LEFT JOIN sale USING (store_id, sale_date) GROUP BY ALL),
running AS (
    SELECT *,
           (sum(revenue) OVER (PARTITION BY store_id ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING))
               ::DECIMAL(20, 2) AS revenue_7d,
           (sum(revenue) OVER (PARTITION BY store_id, last_day(sale_date) ORDER BY sale_date))::DECIMAL(20, 2)
               AS month_to_date
    FROM daily)
SELECT r.*, if(e.revenue_7d > 0, r.revenue_7d::DOUBLE / e.revenue_7d::DOUBLE, NULL) AS week_ratio
FROM running AS r LEFT JOIN running AS e ON e.store_id = r.store_id AND e.sale_date = r.sale_date - 7"""

FILM_REVENUE_CLASSES = f"""
SELECT film_id, row_number() OVER w AS film_rank, revenue, (sum(revenue) OVER w)::DECIMAL(20, 2) AS cumulative_revenue,
       CASE WHEN sum(revenue) OVER w - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN sum(revenue) OVER w - revenue < 0.95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS revenue_class
FROM (SELECT film_id, {_REVENUE} AS revenue FROM stored_sale WHERE film_id IS NOT NULL GROUP BY ALL)
WHERE revenue > 0 WINDOW w AS (ORDER BY revenue DESC, film_id)"""

CUSTOMER_VALUE = f"""
SELECT customer_id, ((SELECT max(payment_date)::DATE FROM stored_sale) - max(payment_date)::DATE)::INT AS recency_days,
       count(*) AS frequency, {_REVENUE} AS spend
FROM stored_sale WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CUSTOMER_RFM = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM ({CUSTOMER_VALUE})"""

COHORT_RETENTION = f"""
WITH sale AS (
    SELECT *, date_trunc('month', min(payment_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM stored_sale WHERE customer_id IS NOT NULL),
cohort AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sale GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, payment_date::DATE)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, {_REVENUE} AS revenue
FROM sale JOIN cohort USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

CUSTOMER_VISITS = f"""
WITH paused AS (
    SELECT *, payment_date > INTERVAL 30 MINUTES
                  + lag(payment_date) OVER (PARTITION BY customer_id, store_id ORDER BY payment_date) AS after_pause
    FROM stored_sale WHERE customer_id IS NOT NULL AND store_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id, store_id ORDER BY payment_date) AS visit_no
    FROM paused)
SELECT customer_id, store_id, min(payment_date) AS visit_start, max(payment_date) AS visit_end, {_MEASURES},
       count(DISTINCT film_id) AS films
FROM numbered GROUP BY customer_id, store_id, visit_no"""

NEXT_FILM_TRANSITIONS = """
WITH step AS (
    SELECT customer_id, film_id,
           lead(film_id) OVER (PARTITION BY customer_id ORDER BY rental_date, payment_id, payment_date) AS next_film_id
    FROM stored_sale WHERE customer_id IS NOT NULL AND film_id IS NOT NULL AND rental_date IS NOT NULL)
SELECT film_id, next_film_id, count(*) AS transitions, count(DISTINCT customer_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY film_id) AS share
FROM step WHERE film_id <> next_film_id GROUP BY film_id, next_film_id QUALIFY customers >= 2"""

FREQUENT_FILM_SETS = """
WITH RECURSIVE item AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, rental_date) AS basket, film_id
    FROM stored_sale
    WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND rental_date IS NOT NULL AND film_id IS NOT NULL),
subset AS (
    SELECT basket, [film_id] AS film_ids FROM item
    UNION ALL
    SELECT * FROM (SELECT basket, list_append(film_ids, film_id) AS longer
                   FROM subset JOIN item USING (basket) WHERE film_id > film_ids[-1])
    QUALIFY count(*) OVER (PARTITION BY longer) >= 3)
SELECT film_ids, len(film_ids)::INT AS set_size, count(*) AS baskets,
       count(*) / (SELECT max(basket) FROM item) AS support
FROM subset WHERE len(film_ids) > 1 GROUP BY film_ids"""

DUPLICATE_CUSTOMER_CLUSTERS = """
WITH RECURSIVE account AS (
    SELECT DISTINCT customer_id, address_id, email FROM customer_snapshot
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY customer_id)),
trait AS (
    SELECT customer_id, address_id::VARCHAR AS value FROM account WHERE address_id IS NOT NULL
    UNION ALL
    SELECT customer_id, translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM account WHERE contains(email, '@')),
spoke AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY value) AS b FROM trait QUALIFY a <> b),
link AS (SELECT a, b FROM spoke UNION SELECT b, a FROM spoke),
reach AS (
    SELECT customer_id, customer_id AS origin FROM account WHERE customer_id NOT IN (SELECT a FROM spoke)
    UNION
    SELECT b, origin FROM reach JOIN link ON a = customer_id WHERE origin < b)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY customer_id"""

CROSS_STORE_REVENUE = f"""
WITH payment AS (
    SELECT * FROM {common.VALID_PAYMENTS} QUALIFY row_number() OVER (
        PARTITION BY payment_id ORDER BY batch_date, payment_date, amount, staff_id, rental_id) = 1)
SELECT i.store_id AS owner_store_id, s.store_id AS credited_store_id, count(*) AS payments,
       {common.total("amount")} AS revenue
FROM payment AS p JOIN {common.LATEST_RENTALS} AS r USING (rental_id)
JOIN inventory AS i USING (inventory_id) JOIN staff AS s ON s.staff_id = p.staff_id
GROUP BY ALL"""

LATE_RETURNS_BY_STORE = f"""
WITH loan AS (
    SELECT store_id, return_date,
           epoch_us(return_date) - epoch_us(rental_date) - rental_duration::HUGEINT * 86400000000 AS micros_late
    FROM stored_sale JOIN {common.LATEST_FILMS} AS f USING (film_id)
    WHERE rental_duration IS NOT NULL AND return_date >= rental_date)
SELECT store_id, year(return_date)::INT AS year, month(return_date)::INT AS month, count(*) AS return_count,
       count(*) FILTER (micros_late > 0) AS late_count,
       sum(if(micros_late > 0, ceil(micros_late / 86400000000), 0))::BIGINT AS late_days,
       count(*) FILTER (micros_late > 0) / count(*) AS late_share
FROM loan GROUP BY ALL"""

DISCS_ON_LOAN_DAILY = f"""
WITH loan AS (
    SELECT store_id, rental_date::DATE AS out_on, return_date::DATE AS back_on
    FROM stored_sale WHERE store_id IS NOT NULL AND return_date >= rental_date)
SELECT store_id, loan_date, count(*) FILTER (out_on = loan_date) AS checkouts,
       count(*) FILTER (back_on = loan_date) AS checkins,
       count(*) FILTER (out_on <= loan_date AND back_on > loan_date) AS on_loan
FROM (SELECT store_id, {common.date_series("min(out_on)", "max(back_on)")} AS loan_date
      FROM loan GROUP BY store_id) AS d
JOIN loan USING (store_id) GROUP BY ALL"""

INVENTORY_UTILIZATION = f"""
WITH period AS (
    SELECT epoch_us(min(batch_date)::TIMESTAMP) AS opens, epoch_us((max(batch_date) + 1)::TIMESTAMP) AS closes
    FROM rental_drop),
loan AS (
    SELECT inventory_id, greatest(epoch_us(rental_date), opens) AS out_at,
           least(coalesce(epoch_us(return_date), closes), closes) AS back_at
    FROM {common.LATEST_RENTALS} AS r, period WHERE rental_date IS NOT NULL),
change AS (
    SELECT inventory_id, moment, sum(step) AS step
    FROM (SELECT inventory_id, unnest([out_at, back_at]) AS moment, unnest([1, -1]) AS step
          FROM loan WHERE out_at < back_at)
    GROUP BY ALL),
occupied AS (
    SELECT inventory_id, sum(micros) / 3600e6 AS hours FROM (
        SELECT inventory_id, lead(moment) OVER w - moment AS micros FROM change
        WINDOW w AS (PARTITION BY inventory_id ORDER BY moment) QUALIFY sum(step) OVER w > 0)
    GROUP BY ALL)
SELECT store_id, film_id, count(*) AS copies, count(*) - count(hours) AS idle_copies,
       coalesce(sum(hours), 0) AS hours_out,
       coalesce(sum(hours), 0) / count(*) / (SELECT (closes - opens) / 3600e6 FROM period) AS utilization
FROM inventory LEFT JOIN occupied USING (inventory_id) GROUP BY store_id, film_id"""

OVERDUE_RENTALS = f"""
WITH loan AS (
    SELECT rental_id, customer_id, film_id, store_id, rental_date + to_days(rental_duration) AS due_at,
           replacement_cost, (SELECT (max(batch_date) + 1)::TIMESTAMP FROM rental_drop) AS checked_at
    FROM {common.LATEST_RENTALS} AS r JOIN inventory USING (inventory_id)
    JOIN {common.LATEST_FILMS} AS f USING (film_id)
    WHERE return_date IS NULL)
SELECT rental_id, customer_id, film_id, store_id, due_at,
       ceil((epoch_us(checked_at) - epoch_us(due_at)) / 86400e6)::INT AS days_overdue,
       {common.to_money("replacement_cost")} AS replacement_cost
FROM loan WHERE due_at < checked_at"""
