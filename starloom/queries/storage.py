"""Read and write queries for the data lake, warehouse, data marts and relational databases."""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.money import total
from starloom.operators.changes import filter_new_keys
from starloom.operators.rows import filter_not_null, union_with_labels, preview
from starloom.plans.daily import reset_warehouse
from starloom.plans.marts import SalesMart, dimension_keys, wide_sales
from starloom.plans.star import get_latest_store_locations
from starloom.queries.staging import (
    create_lake,
    create_warehouse,
    open_staging_database,
)
from starloom.schemas import DIM_CUSTOMER, FACT_SALE, TEXT
from starloom.session import materialize, create_scratch_folder
from starloom.sources.inputs import read_input, read_inputs
from starloom.sources.ranges import UNROUTED, DateRange, range_partitioned_table
from starloom.sources.views import run_sql

log = logging.getLogger(__name__)

SCANNED_BATCH = date(2007, 12, 26)
RETENTION_DAY = date(2008, 1, 7)
SECOND_DELIVERY_START_DATE = date(2007, 12, 1)

# Payment date partitions of the relational fact table. They exclude 2007-06-01 and all dates from 2007-12-30 onward.
DECLARED_RANGES = (
    DateRange("fact_sale_2007h1", date(2007, 1, 1), date(2007, 6, 1)),
    DateRange("fact_sale_2007h2", date(2007, 6, 2), date(2007, 12, 30)),
)

# Row counts for the raw, uncleaned sales join. Duplicate counts are multiplied to avoid join fan-out.
# The REBALANCE hint adds a separate shuffle for the rental totals, which AQE needs to split a skewed rental key.
RAW_SALES_JOIN = """
WITH rental_counts AS (
    SELECT batch_date, rental_id, inventory_id, count(*) AS states, count_if(return_date IS NULL) AS unreturned
    FROM rental_drop GROUP BY batch_date, rental_id, inventory_id
), payment_counts AS (
    SELECT batch_date, rental_id, staff_id, payment_id, count(*) AS deliveries
    FROM payment_drop GROUP BY batch_date, rental_id, staff_id, payment_id
), rented AS (
    SELECT batch_date, rental_id, film_id, sum(states) AS states, sum(unreturned) AS unreturned
    FROM rental_counts JOIN inventory USING (inventory_id) GROUP BY batch_date, rental_id, film_id
), paid AS (
    SELECT batch_date, rental_id, store_id, payment_id, deliveries FROM payment_counts JOIN staff USING (staff_id)
), rentals AS (
    SELECT /*+ REBALANCE */ batch_date, rental_id, sum(states) AS states, sum(unreturned) AS unreturned
    FROM rented GROUP BY batch_date, rental_id
), joined AS (
    SELECT batch_date, store_id, payment_id, NULL AS film_id,
           deliveries * states AS pairs, deliveries * unreturned AS unreturned_pairs
    FROM paid JOIN rentals USING (batch_date, rental_id)
    UNION ALL
    SELECT batch_date, store_id, NULL, film_id, 0, 0
    FROM (SELECT DISTINCT batch_date, rental_id, store_id FROM paid) JOIN rented USING (batch_date, rental_id)
)
SELECT batch_date, store_id, sum(pairs) AS joined_rows, count(DISTINCT payment_id) AS payments,
       count(DISTINCT film_id) AS films, sum(unreturned_pairs) AS unreturned_rows
FROM joined GROUP BY batch_date, store_id
"""


def _create_mart(spark: SparkSession) -> SalesMart:
    return SalesMart(spark, create_scratch_folder(spark, "mart").path)


def batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one daily payment batch from the lake without scanning the other partitions."""
    return create_lake(spark, data_dir, "payment_drop").read(
        "payment_drop", [SCANNED_BATCH]
    )


def lake_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire old batches from a copy of the lake and return each batch's row count before and after."""
    table_names = ("payment_drop", "rental_drop")
    lake = create_lake(spark, data_dir, *table_names)
    lake.expire(RETENTION_DAY)
    states = {
        "before": union_with_labels(
            {name: read_input(spark, data_dir, name) for name in table_names},
            "table_name",
        ),
        "after": union_with_labels(
            {name: lake.read(name) for name in table_names}, "table_name"
        ),
    }
    return (
        union_with_labels(states, "state")
        .groupBy("table_name", "batch_date")
        .agg(
            F.expr("count_if(state = 'before') AS rows_before"),
            F.expr("count_if(state = 'after') = 0 AS expired"),
            F.expr("count_if(state = 'after') AS rows_after"),
        )
    )


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a warehouse seeded with sales and customers, and return each table's row counts and new columns."""
    warehouse = create_warehouse(spark, data_dir, "fact_sale", "dim_customer")
    tables_before = {
        name: table.read() for name, table in warehouse.star.items() if table.exists()
    }
    reset_warehouse(warehouse)

    def summarize(name: str, after_df: DataFrame) -> DataFrame:
        rows_before = (
            tables_before[name].agg(F.count("*")).scalar()
            if name in tables_before
            else F.lit(None).cast("long")
        )
        return after_df.agg(F.count("*").alias("rows_after")).select(
            rows_before.alias("rows_before"),
            "rows_after",
            F.lit(",".join(after_df.columns)).alias("column_names"),
        )

    return union_with_labels(
        {name: summarize(name, df) for name, df in warehouse.read_star().items()},
        "table_name",
    )


def range_partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table partitioned by payment date range, and summarize each partition and the unrouted rows."""
    path = create_scratch_folder(spark, "ranges").path
    table = range_partitioned_table(
        spark, path, FACT_SALE, "payment_date", DECLARED_RANGES
    )
    table.append(read_input(spark, data_dir, "stored_sale"))
    aggregates = [
        F.count("*").alias("row_count"),
        total("sale_amount").alias("total_amount"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"),
    ]
    names = [*(date_range.name for date_range in DECLARED_RANGES), UNROUTED]
    return union_with_labels(
        {name: table.read(only=[(name,)]).agg(*aggregates) for name in names},
        "range_name",
    )


def append_if_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payment IDs incrementally twice; ``writes`` shows that the empty second delta was not written."""
    payments = filter_not_null(
        read_input(spark, data_dir, "payment_drop"), "payment_id"
    )
    first_seen = payments.groupBy("payment_id").agg(
        F.min("batch_date").alias("batch_date")
    )
    table = create_warehouse(spark, data_dir).table("seen_payment", first_seen.schema)
    for _ in range(2):
        table.append(filter_new_keys(first_seen, table.read(), ["payment_id"]))
    batch_counts = (
        table.read().groupBy("batch_date").agg(F.count("*").alias("row_count"))
    )
    return batch_counts.withColumn("writes", F.lit(table.version()))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the fact table's schema and return its first 20 rows in a deterministic order."""
    sales = read_input(spark, data_dir, "stored_sale")
    log.info("Columns of the fact:\n%s", sales.schema.treeString())
    return preview(sales, ["payment_date", "payment_id"])


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cardinality of the raw sales join per batch and store, using Spark SQL over named views."""
    names = ("payment_drop", "rental_drop", "inventory", "staff")
    return run_sql(
        spark,
        {name: read_input(spark, data_dir, name) for name in names},
        RAW_SALES_JOIN,
    )


def jdbc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension to a new JDBC table, read it back in parallel and summarize it by insert date."""
    text_columns = [field.name for field in DIM_CUSTOMER if field.dataType == TEXT]
    table = f"dim_customer_{uuid.uuid4().hex[:12]}"
    with open_staging_database(spark) as database:
        database.append(table, read_input(spark, data_dir, "stored_customer"))
        by_date = database.read(table, split_by="customer_id").groupBy("insert_date")
        return materialize(
            by_date.agg(
                F.count("*").alias("row_count"),
                F.min("customer_id").alias("lowest_id"),
                F.max("customer_id").alias("highest_id"),
                sum(F.count_if(F.isnull(name)) for name in text_columns).alias(
                    "null_cells"
                ),
                F.sum(F.length(F.concat_ws("", *text_columns))).alias("text_length"),
            )
        )


def jdbc_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a JDBC table with pre-December sales, append the rest idempotently twice and summarize by insert date."""
    sales = read_input(spark, data_dir, "stored_sale")
    is_incremental = F.col("insert_date") >= SECOND_DELIVERY_START_DATE
    table = f"fact_sale_{uuid.uuid4().hex[:12]}"
    with open_staging_database(spark) as database:
        database.append(table, sales.where(~is_incremental))
        for _ in range(2):
            database.append_unseen(table, sales.where(is_incremental), ["payment_id"])
        by_date = database.read(table, split_by="payment_id").groupBy("insert_date")
        return materialize(
            by_date.agg(
                F.count("*").alias("row_count"),
                F.count_if(F.isnull("return_date")).alias("null_returns"),
                total("sale_amount").alias("total_amount"),
                F.max("payment_date").alias("last_payment"),
            )
        )


def publish_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact batches that pass the audit; return daily audit results and cumulative mart row counts."""
    sales = read_input(spark, data_dir, "stored_sale")
    dimensions = read_inputs(
        spark, data_dir, "stored_customer", "film_snapshot", "store_snapshot"
    )
    mart = _create_mart(spark)
    mart.publish(sales, dimension_keys(*dimensions))
    audit = mart.audit.read().drop("withheld_for")
    counts = (
        mart.sales.read()
        .groupBy(F.col("insert_date").alias("batch_date"))
        .agg(F.count("*").alias("received"))
    )
    # The unpartitioned window is safe because there is only one row per calendar day.
    mart_rows = F.coalesce(
        F.sum("received").over(Window.orderBy("batch_date")), F.lit(0)
    )
    return audit.join(counts, "batch_date", "left").select(
        *audit.columns, mart_rows.alias("mart_rows")
    )


def refresh_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily store totals from pre-December sales, upsert the rest and label each row's refresh action."""
    sales = read_input(spark, data_dir, "stored_sale")
    mart = _create_mart(spark)
    mart.refresh_summary(sales.where(F.col("insert_date") < SECOND_DELIVERY_START_DATE))
    mart.refresh_summary(
        sales.where(F.col("insert_date") >= SECOND_DELIVERY_START_DATE)
    )
    action = (
        F.when(F.col("first_batch") >= SECOND_DELIVERY_START_DATE, "inserted")
        .when(F.col("last_batch") >= SECOND_DELIVERY_START_DATE, "updated")
        .otherwise("untouched")
    )
    return mart.summary.read().withColumn("refresh_action", action).drop("first_batch")


def build_wide_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the denormalized reporting table of all sales with their film, customer and store attributes."""
    sales, customers, films = read_inputs(
        spark, data_dir, "stored_sale", "stored_customer", "film_snapshot"
    )
    locations = get_latest_store_locations(
        *read_inputs(
            spark, data_dir, "store_snapshot", "address_snapshot", "lookup_snapshot"
        )
    )
    mart = _create_mart(spark)
    mart.wide.overwrite(wide_sales(sales, customers, films, locations))
    return mart.wide.read()
