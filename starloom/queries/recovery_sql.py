"""DuckDB SQL equivalents of the entry points in ``recovery``."""

from starloom.queries import common_sql as common
from starloom.queries import loads_sql

_STAR_TOTALS = f"""
count(id) AS row_count, count(DISTINCT id) AS id_count,
if(table_name = 'fact_sale', {common.total("sale_amount")}, NULL) AS total_amount
FROM {loads_sql.STAR_TABLES} AS t LEFT JOIN {loads_sql.STAR_ROWS} AS stored USING (table_name) GROUP BY table_name"""


def _without_faulty_export(query: str) -> str:
    """Rewrite the query to exclude the 2007-12-27 batch from every dated source table."""
    for name in common.DATED_TABLES:
        query = query.replace(f" {name}", f" sound_{name}")
    ctes = [
        f"sound_{name} AS (FROM {name} WHERE batch_date <> DATE '2007-12-27')"
        for name in common.DATED_TABLES
    ]
    return f"WITH {', '.join(ctes)} SELECT * FROM ({query})"


RESUME_FAILED_BATCH = f"""
SELECT table_name, count(id) FILTER (added_by IS NULL OR added_by < DATE '2007-12-27') AS mart_rows_at_stop,
{_STAR_TOTALS}"""

REPLAY_BATCH = _without_faulty_export(f"SELECT table_name, {_STAR_TOTALS}")

REPLAY_FACT_BATCH = f"""
WITH judged AS (
    SELECT *, CASE insert_date
        WHEN DATE '2007-04-30' THEN row_number() OVER (PARTITION BY insert_date, payment_id ORDER BY payment_date) = 1
        WHEN DATE '2007-05-01' THEN false
        ELSE true END AS stays
    FROM stored_sale)
SELECT insert_date, count(*) AS rows_before, count(*) FILTER (stays) AS rows_after,
       {common.total("if(stays, sale_amount, NULL)")} AS amount_after
FROM judged GROUP BY ALL"""

REPLAY_DIMENSION_BATCH = f"""
SELECT film_id, insert_date,
       CASE WHEN a.film_id IS NULL THEN 'removed' WHEN b.film_id IS NULL THEN 'added' ELSE 'kept' END AS outcome,
       coalesce(a.rating, b.rating) AS rating, coalesce(a.rental_rate, b.rental_rate) AS rental_rate,
       coalesce(a.category, b.category) AS category
FROM ({loads_sql.LOAD_DIM_FILM}) AS b
FULL JOIN ({_without_faulty_export(loads_sql.LOAD_DIM_FILM)}) AS a USING (film_id, insert_date)"""

MERGE_PAYMENT_CORRECTIONS = f"""
WITH correction AS (
    SELECT payment_id, amount, batch_date FROM {common.VALID_PAYMENTS}
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY batch_date DESC, amount DESC) = 1)
SELECT payment_id, payment_date, insert_date, sale_amount AS old_amount, amount AS new_amount,
       batch_date AS corrected_on
FROM stored_sale JOIN correction USING (payment_id) WHERE sale_amount IS DISTINCT FROM amount"""
