"""DuckDB reference queries for the entry points in ``history``."""

from starloom.queries import common_sql as common

_ATTRIBUTES = common.CUSTOMER_ATTRIBUTES
_ATTRIBUTE_NAMES = _ATTRIBUTES.split(", ")
_VERSION_WINDOW = "WINDOW w AS (PARTITION BY customer_id ORDER BY insert_date)"
_FINGERPRINT = f"sha256(to_json(struct_pack({_ATTRIBUTES}))::VARCHAR)"
_LATEST_CUSTOMERS = f"""(
    SELECT * EXCLUDE (insert_date) FROM {common.FLAT_CUSTOMERS}
    WHERE insert_date = (SELECT max(batch_date) FROM customer_snapshot))"""


def _link_states(source: str, key: str, foreign_key: str, *tracked_columns: str) -> str:
    state = ", ".join(
        common.normalize_string(f"{column}::VARCHAR")
        for column in (foreign_key, *tracked_columns)
    )
    return f"SELECT DISTINCT batch_date, {key} AS id, {foreign_key} AS target, row({state}) AS state FROM {source}"


def _removals(entity: str) -> str:
    return f"""(
    WITH listed AS (SELECT DISTINCT {entity}_id AS id, batch_date FROM {entity}_snapshot),
    step AS (
        SELECT batch_date AS last_seen, lead(batch_date) OVER (ORDER BY batch_date) AS removed_on
        FROM (SELECT DISTINCT batch_date FROM listed) QUALIFY removed_on IS NOT NULL)
    SELECT '{entity}' AS entity, id AS entity_id, removed_on, last_seen,
           (SELECT min(batch_date) FROM listed AS l WHERE l.id = listed.id AND l.batch_date > removed_on) AS returned_on
    FROM listed JOIN step ON last_seen = batch_date
    WHERE NOT EXISTS (SELECT 1 FROM listed AS l WHERE l.id = listed.id AND l.batch_date = removed_on))"""


def _column_changes(column: str) -> str:
    return f"""
    SELECT customer_id, insert_date, '{column}' AS column_name, lag({column}::VARCHAR) OVER w AS old_value,
           {column}::VARCHAR AS new_value, lag(insert_date) OVER w AS previous_date
    FROM {common.NORMALIZED_STORED_CUSTOMERS} {_VERSION_WINDOW}
    QUALIFY previous_date IS NOT NULL AND old_value IS DISTINCT FROM new_value"""


CHANGED_ROWS = f"""
SELECT *, if(customer_id IN (SELECT customer_id FROM stored_customer), 'updated', 'new') AS change_type
FROM (SELECT * FROM {_LATEST_CUSTOMERS} EXCEPT SELECT customer_id, {_ATTRIBUTES} FROM {common.NORMALIZED_STORED_CUSTOMERS})"""

CHANGED_ROWS_HASHED = f"""
SELECT customer_id, fingerprint, stored_fingerprint,
       fingerprint IS DISTINCT FROM stored_fingerprint AS differs_from_current,
       customer_id IN (SELECT customer_id FROM ({CHANGED_ROWS})) AS unseen
FROM (SELECT customer_id, {_FINGERPRINT} AS fingerprint FROM {_LATEST_CUSTOMERS}) AS latest
LEFT JOIN (
    SELECT customer_id, arg_max({_FINGERPRINT}, insert_date) AS stored_fingerprint
    FROM {common.NORMALIZED_STORED_CUSTOMERS} GROUP BY customer_id) AS stored USING (customer_id)"""

CHANGED_ENTITIES = f"""
WITH step AS (
    SELECT batch_date AS today, lag(batch_date) OVER (ORDER BY batch_date) AS before
    FROM (SELECT DISTINCT batch_date FROM customer_snapshot) QUALIFY before IS NOT NULL),
person AS ({_link_states("customer_snapshot", "customer_id", "address_id", "first_name", "last_name", "active")}),
home AS ({_link_states("address_snapshot", "address_id", "city_id", "address", "district")}),
town AS ({_link_states("lookup_snapshot WHERE kind = 'city'", "lookup_id", "country_id", "lookup_name")}),
land AS ({_link_states("lookup_snapshot WHERE kind = 'country'", "lookup_id", "0", "lookup_name")})
SELECT today AS batch_date, p.id AS customer_id,
       CASE WHEN p0.id IS NULL THEN 'new'
            WHEN p.state IS DISTINCT FROM p0.state THEN 'customer'
            WHEN h.state IS DISTINCT FROM h0.state THEN 'address'
            WHEN t.state IS DISTINCT FROM t0.state THEN 'city'
            WHEN l.state IS DISTINCT FROM l0.state THEN 'country' END AS cause
FROM step JOIN person AS p ON p.batch_date = today
LEFT JOIN person AS p0 ON p0.batch_date = before AND p0.id = p.id
LEFT JOIN home AS h ON h.batch_date = today AND h.id = p.target
LEFT JOIN home AS h0 ON h0.batch_date = before AND h0.id = p.target
LEFT JOIN town AS t ON t.batch_date = today AND t.id = h.target
LEFT JOIN town AS t0 ON t0.batch_date = before AND t0.id = h.target
LEFT JOIN land AS l ON l.batch_date = today AND l.id = t.target
LEFT JOIN land AS l0 ON l0.batch_date = before AND l0.id = t.target
WHERE cause IS NOT NULL"""

SNAPSHOT_REMOVALS = " UNION ALL ".join(
    _removals(entity) for entity in ("customer", "film", "store")
)

SCD2_CURRENT = """
SELECT *, count(*) OVER (PARTITION BY customer_id) AS version_count FROM stored_customer
QUALIFY insert_date = max(insert_date) OVER (PARTITION BY customer_id)"""

SCD2_INTERVALS = f"""
SELECT customer_id, {_ATTRIBUTES}, (row_number() OVER w)::INT AS version_no, insert_date AS valid_from,
       lead(insert_date) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM stored_customer {_VERSION_WINDOW}"""

SCD2_ASOF_JOIN = f"""
SELECT payment_id, payment_date, s.customer_id, sale_amount, v.insert_date AS version_date, active, city, country
FROM stored_sale AS s LEFT JOIN {common.with_validity_range("stored_customer", "customer_id")} AS v
    ON v.customer_id = s.customer_id AND {common.is_valid_at("v", "payment_date")}"""

SCD2_CHANGE_LOG = " UNION ALL ".join(
    f"SELECT * FROM ({_column_changes(name)})" for name in _ATTRIBUTE_NAMES
)

SCD2_COMPACTION = f"""
WITH judged AS (
    SELECT customer_id, insert_date,
           row_number() OVER w = 1 OR row({_ATTRIBUTES}) IS DISTINCT FROM lag(row({_ATTRIBUTES})) OVER w AS stays
    FROM {common.NORMALIZED_STORED_CUSTOMERS} {_VERSION_WINDOW}),
run AS (
    SELECT customer_id, kept_date AS insert_date, count(*) - 1 AS absorbed
    FROM (SELECT customer_id, max(if(stays, insert_date, NULL)) OVER w AS kept_date FROM judged {_VERSION_WINDOW})
    GROUP BY ALL)
SELECT * FROM stored_customer JOIN run USING (customer_id, insert_date)"""

SCD2_MONTH_END_CENSUS = f"""
WITH month AS (
    SELECT DISTINCT last_day(day) AS month_end
    FROM (SELECT {common.date_series("min(insert_date)", "max(insert_date)")} AS day FROM stored_customer)),
described AS (
    SELECT *, min(insert_date) OVER (PARTITION BY customer_id) AS joined_on
    FROM month JOIN stored_customer ON insert_date <= month_end
    QUALIFY insert_date = max(insert_date) OVER (PARTITION BY customer_id, month_end))
SELECT month_end, country, count(*) AS customers, count(*) FILTER (active = 1) AS active_customers,
       count(*) FILTER (last_day(joined_on) = month_end) AS new_customers
FROM described GROUP BY ALL"""
