"""Customer behavior reports.

``customer_id`` is skewed: a shared walk-in account may hold a third of all sales, so these reports avoid
collecting one customer's rows in a single partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import MICROS_PER_MINUTE, month_from_number, month_number
from starloom.functions.money import total
from starloom.functions.text import ascii_lower
from starloom.operators.components import connected_components, edges_by_shared_value
from starloom.operators.dedup import max_row_per_key
from starloom.operators.intervals import with_sessions
from starloom.operators.itemsets import frequent_sets
from starloom.operators.joins import lookup_join
from starloom.operators.ordered import OrderedRows, max_of
from starloom.operators.ranking import with_quantile_scores
from starloom.operators.rows import filter_not_null, union_all
from starloom.reports import measures
from starloom.session import materialize


def compute_customer_value(sales: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``spend`` per customer as of the latest payment date in ``sales``."""
    totals = materialize(
        sales.groupBy("customer_id").agg(
            F.to_date(F.max("payment_date")).alias("last_day"),
            F.count("*").alias("frequency"),
            total("sale_amount").alias("spend"),
        )
    )
    as_of_date = F.lit(totals.agg(F.max("last_day")).first()[0]).cast("date")
    recency = F.datediff(as_of_date, "last_day").alias("recency_days")
    return filter_not_null(totals, "customer_id").select(
        "customer_id", recency, "frequency", "spend"
    )


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each ``compute_customer_value`` metric from 1 to 5 by the exact share of customers ranked strictly worse."""
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("spend"),
    }
    return with_quantile_scores(compute_customer_value(sales), metrics, grades=5)


def compute_cohort_activity(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by month of first payment."""
    by_customer_month = filter_not_null(sales, "customer_id").groupBy(
        "customer_id", month_number("payment_date").alias("month")
    )
    activity = (
        by_customer_month.agg(total("sale_amount").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
        .groupBy("cohort", F.expr("month - cohort AS months_since"))
        .agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
    )
    return activity.select(
        month_from_number("cohort").alias("cohort_month"),
        "months_since",
        "active_customers",
        "cohort_size",
        F.expr("active_customers / cohort_size AS retention"),
        "revenue",
    )


def visits(sales: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize payments by customer and store, starting a new visit after a gap of more than ``gap_minutes``."""
    keys = ["customer_id", "store_id"]
    payments = filter_not_null(sales, *keys).select(
        *keys, "payment_date", "payment_id", "film_id", "sale_amount"
    )
    return (
        with_sessions(
            payments,
            keys,
            "payment_date",
            "payment_id",
            gap_minutes * MICROS_PER_MINUTE,
        )
        .groupBy(*keys, F.col("session_start").alias("visit_start"))
        .agg(
            F.max("payment_date").alias("visit_end"),
            *measures.sales_aggregates(),
            F.count_distinct("film_id").alias("films"),
        )
    )


def count_film_transitions(sales: DataFrame, min_customers: int = 2) -> DataFrame:
    """Count pairs of different films rented consecutively, keeping those with at least ``min_customers`` customers."""
    order_by = ["rental_date", "payment_id", "payment_date"]
    rentals = filter_not_null(sales, "customer_id", "film_id", "rental_date").select(
        "customer_id", *order_by, "film_id"
    )
    transitions = (
        OrderedRows.of(rentals, ["customer_id"], order_by)
        .with_preceding(previous=max_of(F.struct(*order_by, "film_id")))
        .rows.selectExpr(
            "customer_id", "previous.film_id AS film_id", "film_id AS next_film_id"
        )
    )
    pairs = materialize(
        transitions.where("film_id != next_film_id")
        .groupBy("film_id", "next_film_id")
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    outgoing_totals = pairs.groupBy("film_id").agg(
        F.sum("transitions").alias("leaving")
    )
    frequent_pairs = lookup_join(
        pairs.where(F.col("customers") >= min_customers),
        outgoing_totals,
        ["film_id"],
        "inner",
    )
    return frequent_pairs.selectExpr(*pairs.columns, "transitions / leaving AS share")


def find_frequent_film_sets(sales: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find the frequent film itemsets that appear in at least ``min_baskets`` checkouts."""
    basket_keys = ["customer_id", "store_id", "rental_date"]
    itemsets = frequent_sets(
        filter_not_null(sales, *basket_keys, "film_id"),
        basket_keys,
        "film_id",
        min_baskets,
    )
    return itemsets.selectExpr(
        "items AS film_ids", "size(items) AS set_size", "baskets", "support"
    )


def cluster_accounts(customers: DataFrame) -> DataFrame:
    """Find households and duplicates as connected components of accounts that share their latest address or email."""
    snapshots = customers.select("customer_id", "batch_date", "address_id", "email")
    email = F.when(F.col("email").contains("@"), ascii_lower(F.trim("email")))
    accounts = materialize(
        max_row_per_key(snapshots, ["customer_id"], ["batch_date"]).withColumn(
            "email", email
        )
    )
    edges = union_all(
        edges_by_shared_value(accounts, "customer_id", column)
        for column in ("address_id", "email")
    )
    components = connected_components(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    members = accounts.join(components, "customer_id", "left").selectExpr(
        "customer_id", "coalesce(cluster_id, customer_id) AS cluster_id"
    )
    return lookup_join(members, cluster_sizes, ["cluster_id"]).selectExpr(
        "customer_id", "cluster_id", "coalesce(cluster_size, 1) AS cluster_size"
    )
