"""DuckDB reference queries for the entry points in ``drops``."""

from starloom.queries import common_sql as common

_DECLARED_COLUMNS = f"""(
    SELECT 'payment.csv' AS file_name, {common.PAYMENT_COLUMNS} AS declared
    UNION ALL SELECT 'rental.csv', {common.RENTAL_COLUMNS})"""

VALIDATE_PAYMENT_DROP = f"SELECT * FROM {common.parsed_lines('payment.csv')}"

VALIDATE_RENTAL_DROP = f"SELECT * FROM {common.parsed_lines('rental.csv')}"

CSV_CLEANED_SINK = f"SELECT {', '.join(common.RENTAL_COLUMNS)}, batch_date FROM ({VALIDATE_RENTAL_DROP}) WHERE accepted"

# Spark's CSV reader honours a quote only at the start of a field.
_EXPORTED_PAYMENTS = common.parsed_lines(
    "payment.csv", id_digits=19, lines=common.split_lines('"[^"]*"|[^,]*')
)

CSV_SCAN_TYPED = f"SELECT {', '.join(common.PAYMENT_COLUMNS)} FROM {_EXPORTED_PAYMENTS}"

VALIDATE_BATCH = f"""
WITH judged AS (
    SELECT 'payment_drop' AS table_name, batch_date, 0 AS optional,
           {" + ".join(f"({name} IS NULL)::INT" for name in common.PAYMENT_COLUMNS)}
           + if({common.is_nan("amount")}, 1, 0) AS missing
    FROM payment_drop
    UNION ALL
    SELECT 'rental_drop', batch_date, (return_date IS NULL)::INT,
           {" + ".join(f"({name} IS NULL)::INT" for name in common.RENTAL_COLUMNS)}
    FROM rental_drop)
SELECT table_name, batch_date, count(*) FILTER (missing = optional) AS accepted_rows,
       count(*) FILTER (missing > optional) AS rejected_rows, sum(missing)::BIGINT AS missing_cells
FROM judged GROUP BY ALL"""

CSV_SCAN_INFERRED = rf"""
WITH cell AS (
    SELECT file_id, line_no, unnest(cells) AS text, generate_subscripts(cells, 1)::INT AS column_no
    FROM {common.CSV_CELLS} WHERE line_text <> '')
SELECT h.file_id, h.column_no, h.text AS column_name,
       CASE WHEN count(c.text) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(c.text, '-?\d{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(c.text, '-?\d+(\.\d+)?([eE][-+]?\d+)?|NaN')) THEN 'double'
            WHEN bool_and(
                regexp_full_match(c.text, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?')
                AND TRY_CAST(c.text AS TIMESTAMP) IS NOT NULL) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(c.text) AS filled_cells
FROM (SELECT * FROM cell WHERE line_no = 1) AS h
LEFT JOIN (SELECT * FROM cell WHERE line_no <> 1 AND text <> '') AS c USING (file_id, column_no)
GROUP BY h.file_id, h.column_no, h.text"""

CSV_HEADER_DRIFT = f"""
WITH line AS {common.CSV_CELLS},
header AS (
    SELECT *, list_transform(cells, lambda cell: lower(cell)) AS names
    FROM line JOIN {_DECLARED_COLUMNS} AS d USING (file_name) WHERE line_no = 1)
SELECT file_id, file_name, batch_date,
       CASE WHEN names = declared THEN 'match'
            WHEN list_sort(names) = list_sort(declared) THEN 'reordered'
            ELSE 'different' END AS status,
       coalesce(array_to_string(list_filter(declared, lambda x: NOT list_contains(names, x)), ','), '')
           AS missing_columns,
       len(cells)::INT AS header_cells,
       (SELECT count(*) FROM line AS l
        WHERE l.file_id = header.file_id AND l.line_no <> 1 AND l.line_text <> ''
          AND len(l.cells) <> len(header.cells)) AS ragged_lines
FROM header"""

MISSING_PROFILE = f"""
WITH cell AS (
    SELECT batch_date, file_name, cells, unnest(declared) AS column_name, generate_subscripts(declared, 1) AS column_no
    FROM {common.CSV_CELLS} AS l JOIN {_DECLARED_COLUMNS} AS d USING (file_name) WHERE line_no <> 1 AND line_text <> '')
SELECT batch_date, file_name, column_name, count(*) AS line_count,
       count(*) FILTER (regexp_matches(coalesce(cells[column_no], ''), '^$|^NaN$|None|NULL')) AS missing_count
FROM cell GROUP BY ALL"""
