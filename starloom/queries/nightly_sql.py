"""DuckDB reference queries for the entry points in ``nightly``."""

from starloom.queries import common_sql as common
from starloom.queries import drops_sql, loads_sql

_TEXT_COLUMNS = {
    "film": ["title", "description", "rating", "language", "category"],
    "store": ["address", "district", "postal_code", "city", "country"],
    "customer": ["first_name", "last_name", "address", "district", "city", "country"],
}
_ATTRIBUTES = {
    "film": loads_sql.FILM_ATTRIBUTES,
    "store": ", ".join(_TEXT_COLUMNS["store"]),
    "customer": common.CUSTOMER_ATTRIBUTES,
}
_FLAT_SNAPSHOTS = {
    "film": loads_sql.VALID_FILMS,
    "store": common.FLAT_STORES,
    "customer": common.FLAT_CUSTOMERS,
}


def _dimension_history(name: str) -> str:
    """Build SQL for a dimension's full history after all batches; ``added_by`` is null for pre-existing versions."""
    stored_versions = f"(SELECT * REPLACE ({common.normalize_columns(*_TEXT_COLUMNS[name])}) FROM stored_{name})"
    new_versions = common.new_versions(
        _FLAT_SNAPSHOTS[name], f"{name}_id", _ATTRIBUTES[name], stored_versions
    )
    return f"(SELECT *, insert_date AS added_by FROM {new_versions} UNION ALL BY NAME SELECT * FROM {stored_versions})"


_DAILY_BATCH_FROM_FILES = loads_sql.RUN_DAILY_BATCH.replace(
    " payment_drop", " payment_rows"
).replace(" rental_drop", " rental_rows")

RUN_DAILY_FROM_RAW = f"""
WITH sound AS (SELECT file_id, batch_date, file_name FROM ({drops_sql.CSV_HEADER_DRIFT}) WHERE status = 'match'),
delivered AS (
    SELECT *, line_no <> 1 AND line_text <> '' AS is_data, is_sound IS NULL AS is_quarantined
    FROM csv_drop LEFT JOIN (SELECT *, true AS is_sound FROM sound) AS s USING (file_id, batch_date, file_name)
    WHERE file_name IN ('payment.csv', 'rental.csv')),
sound_line AS (SELECT * FROM {common.CSV_CELLS} AS c SEMI JOIN sound USING (file_id, batch_date, file_name)),
payment_rows AS (
    SELECT * EXCLUDE (file_id, line_no) FROM {common.parsed_lines("payment.csv", lines="sound_line")} WHERE accepted),
rental_rows AS (
    SELECT * EXCLUDE (file_id, line_no) FROM {common.parsed_lines("rental.csv", lines="sound_line")} WHERE accepted),
outcome AS (
    SELECT batch_date, count(DISTINCT (file_id, file_name)) FILTER (is_quarantined) AS files,
           count(*) FILTER (is_data AND is_quarantined) AS quarantined,
           count(*) FILTER (is_data AND NOT is_quarantined) AS validated
    FROM delivered GROUP BY ALL
    UNION ALL BY NAME SELECT batch_date, 1 AS accepted FROM payment_rows
    UNION ALL BY NAME SELECT batch_date, 1 AS accepted FROM rental_rows
    UNION ALL BY NAME SELECT * FROM ({_DAILY_BATCH_FROM_FILES}))
SELECT batch_date, coalesce(sum(files), 0)::BIGINT AS files_quarantined,
       coalesce(sum(quarantined), 0)::BIGINT AS lines_quarantined,
       (coalesce(sum(validated), 0) - count(accepted))::BIGINT AS lines_rejected, count(accepted) AS lines_accepted,
       sum(if(table_name = 'dim_date', rows_added, 0))::BIGINT AS dates_added,
       sum(if(table_name = 'dim_film', rows_added, 0))::BIGINT AS films_added,
       sum(if(table_name = 'dim_store', rows_added, 0))::BIGINT AS stores_added,
       sum(if(table_name = 'dim_customer', rows_added, 0))::BIGINT AS customers_added,
       sum(if(table_name = 'fact_sale', rows_added, 0))::BIGINT AS sales_added,
       {common.total("amount_added")} AS amount_added
FROM outcome GROUP BY batch_date"""


def _join_first_version_date(name: str) -> str:
    return f"""LEFT JOIN (
        SELECT {name}_id, min(coalesce(added_by, DATE '-infinity')) AS {name}_from FROM {_dimension_history(name)} GROUP BY ALL
    ) AS known_{name} USING ({name}_id)"""


def _resolution_date(name: str) -> str:
    return f"if({name}_id IS NULL, DATE '-infinity', coalesce({name}_from, DATE 'infinity')) AS {name}_on"


RUN_CHECKED_RELEASE = f"""
WITH batch AS (
    SELECT batch_date, lag(batch_date) OVER (ORDER BY batch_date) AS previous
    FROM ({" UNION ".join(f"SELECT batch_date FROM {name}" for name in common.DATED_TABLES)})),
sale AS (
    SELECT sale_amount, loaded_on, {", ".join(map(_resolution_date, _FLAT_SNAPSHOTS))}
    FROM (SELECT *, DATE '-infinity' AS loaded_on FROM stored_sale
          UNION ALL SELECT *, insert_date FROM {common.NEW_SALES}) AS every_sale
    {" ".join(map(_join_first_version_date, _FLAT_SNAPSHOTS))}),
state AS (
    SELECT *, greatest(customer_on, film_on, store_on) AS resolved_on
    FROM batch LEFT JOIN sale ON loaded_on <= batch_date)
SELECT batch_date, count(*) FILTER (resolved_on <= batch_date) AS mart_rows,
       {common.total("if(resolved_on <= batch_date, sale_amount, NULL)")} AS mart_amount,
       count(*) FILTER (resolved_on > batch_date) AS held_rows,
       count(*) FILTER (customer_on > batch_date) AS no_customer,
       count(*) FILTER (film_on > batch_date) AS no_film, count(*) FILTER (store_on > batch_date) AS no_store,
       count(*) FILTER (loaded_on <= previous AND resolved_on = batch_date) AS recovered_rows
FROM state GROUP BY batch_date"""


def _versions_with_changed_columns(name: str) -> str:
    columns = [column.strip() for column in _ATTRIBUTES[name].split(",")]
    change_exprs = ", ".join(
        f"if({column} IS DISTINCT FROM lag({column}) OVER w, '{column}', NULL)"
        for column in columns
    )
    return f"""
    SELECT 'dim_{name}' AS dimension, {name}_id AS entity_id, *,
           if(row_number() OVER w > 1, concat_ws(',', {change_exprs}), NULL) AS changed_columns
    FROM {_dimension_history(name)} WINDOW w AS (PARTITION BY {name}_id ORDER BY insert_date)"""


LOAD_CHANGED_ENTITIES = f"""
SELECT dimension, entity_id, insert_date, changed_columns, rental_rate, rating, category, address, city, country
FROM ({" UNION ALL BY NAME ".join(map(_versions_with_changed_columns, _FLAT_SNAPSHOTS))}) WHERE added_by IS NOT NULL"""

LOAD_STOCK_MOVEMENTS = """
WITH batch AS (
    SELECT batch_date, lead(batch_date) OVER (ORDER BY batch_date) AS next_date
    FROM (SELECT DISTINCT batch_date FROM inventory_snapshot)),
disc AS (
    SELECT DISTINCT batch_date, inventory_id, {'store_id': store_id, 'film_id': film_id} AS shelf
    FROM inventory_snapshot),
step AS (
    SELECT batch_date, was, shelf AS now
    FROM (SELECT next_date AS batch_date, inventory_id, shelf AS was FROM disc JOIN batch USING (batch_date)
          WHERE next_date IS NOT NULL) AS earlier
    FULL JOIN disc USING (batch_date, inventory_id)),
side AS (
    SELECT batch_date, was AS shelf, now AS other, true AS is_before FROM step WHERE was IS NOT NULL
    UNION ALL SELECT batch_date, now, was, false FROM step WHERE now IS NOT NULL)
SELECT batch_date, shelf.store_id AS store_id, shelf.film_id AS film_id, count(*) FILTER (is_before) AS opening,
       count(*) FILTER (NOT is_before AND other IS NULL) AS listed,
       count(other) FILTER (NOT is_before AND other IS DISTINCT FROM shelf) AS moved_in,
       count(other) FILTER (is_before AND other IS DISTINCT FROM shelf) AS moved_out,
       count(*) FILTER (is_before AND other IS NULL) AS delisted, count(*) FILTER (NOT is_before) AS closing
FROM side GROUP BY 1, 2, 3 HAVING listed + moved_in + moved_out + delisted > 0"""


def _text_length(name: str) -> str:
    return " + ".join(
        f"coalesce(length(rtrim({column}, ' ')), 0)" for column in _TEXT_COLUMNS[name]
    )


MIRROR_STAR = f"""
WITH correction AS (
    SELECT payment_id, amount FROM {common.VALID_PAYMENTS}
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY batch_date DESC, amount DESC) = 1),
sale AS (SELECT *, NULL::DATE AS added_by FROM stored_sale UNION ALL SELECT *, insert_date FROM {common.NEW_SALES}),
star AS (
    SELECT 'fact_sale' AS name, added_by, 0 AS letters, sale_amount, coalesce(amount, sale_amount) AS corrected,
           insert_date = DATE '2007-04-30' AS withdrawn
    FROM sale LEFT JOIN correction USING (payment_id)
    UNION ALL SELECT 'dim_date', added_by, 0, NULL, NULL, false FROM ({loads_sql.LOAD_DIM_DATE})
    UNION ALL SELECT 'dim_film', insert_date, {_text_length("film")}, NULL, NULL, false FROM ({loads_sql.LOAD_DIM_FILM})
    UNION ALL SELECT 'dim_store', insert_date, {_text_length("store")}, NULL, NULL, false FROM {loads_sql.NEW_STORES}
    UNION ALL SELECT 'dim_customer', NULL, {_text_length("customer")}, NULL, NULL, false FROM stored_customer
    UNION ALL
    SELECT 'dim_customer', insert_date, {_text_length("customer")}, NULL, NULL, false FROM {loads_sql.NEW_CUSTOMERS}),
synced AS (
    SELECT *, sync_no = 3 AND withdrawn AS is_gone
    FROM (SELECT * FROM (SELECT unnest([1, 2, 3]) AS sync_no) AS n, {loads_sql.STAR_TABLES} AS t) AS expected
    LEFT JOIN (SELECT *, if(added_by >= DATE '2007-12-27', 2, 1) AS first_sync FROM star) AS copied
        ON name = table_name AND first_sync <= sync_no)
SELECT sync_no, table_name, count(*) FILTER (first_sync = sync_no) AS rows_inserted,
       count(*) FILTER (sync_no = 3 AND NOT is_gone AND corrected IS DISTINCT FROM sale_amount) AS rows_updated,
       count(*) FILTER (is_gone) AS rows_deleted, count(name) FILTER (NOT is_gone) AS row_count,
       if(table_name = 'fact_sale',
          {common.total("if(is_gone, NULL, if(sync_no = 3, corrected, sale_amount))")}, NULL) AS total_amount,
       coalesce(sum(letters), 0)::BIGINT AS text_length
FROM synced GROUP BY sync_no, table_name"""

MART_PERIOD_QUERY = f"""
WITH asked (period, starts, ends) AS (VALUES
    ('april', '2007-04-01', '2007-05-01'), ('summer', '2007-05-15', '2007-08-15'),
    ('recent', '2007-12-15 12:00:00', 'infinity'), ('year_2006', '2006-01-01', '2007-01-01'))
SELECT period, store_id, {common.SALE_MEASURES}, count(DISTINCT customer_id) AS customers,
       min(payment_date) AS first_payment, max(payment_date) AS last_payment
FROM asked JOIN (FROM stored_sale UNION ALL FROM {common.NEW_SALES}) AS sale
    ON payment_date >= starts::TIMESTAMP AND payment_date < ends::TIMESTAMP
GROUP BY 1, 2"""
