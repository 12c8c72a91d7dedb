"""Sales reports by film, location and time period.

Single-dimension reports pre-aggregate the fact table by the dimension key before joining. This shrinks the join and
avoids skew from hot film, store or customer keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import MAXYEAR, MINYEAR, date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import calendar_attributes, month_start
from starloom.functions.money import total
from starloom.operators.calendar import fill_missing_days
from starloom.operators.history import as_of_join, current_versions
from starloom.operators.joins import lookup_join
from starloom.operators.ordered import OrderedRows, sum_of
from starloom.operators.rows import (
    filter_not_null,
    union_with_labels,
    normalize_strings,
)
from starloom.plans.star import get_latest_film_attributes, get_lookup
from starloom.reports import measures
from starloom.schemas import TOTAL
from starloom.session import materialize
from starloom.sources.warehouse import PAYMENT_HALF, half_year

# A film gets the first class whose threshold exceeds the revenue percentage of all higher-ranked films, otherwise C.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}


def _payment_period_columns(*periods: str) -> list[Column]:
    calendar_cols = calendar_attributes("payment_date")
    return [calendar_cols[name].alias(name) for name in periods]


def sales_by_dimensions(
    sales: DataFrame,
    dimensions: Mapping[str, DataFrame],
    by: Sequence[str],
    where: Mapping[str, Sequence[object]] | None = None,
) -> DataFrame:
    """Aggregate sales by any star schema attributes, using their values as of the payment date.

    ``dimensions`` maps ``film``, ``customer`` or ``store`` to its version history. An attribute is a calendar attribute
    (``year``) or ``<dimension>_<column>`` (``store_country``). ``where`` lists the allowed values per attribute.
    Only the requested dimensions are read, and sales are pre-aggregated by day and dimension key before the joins.
    Calendar filters are pushed down to the scan, and prune half-year partitions if ``sales`` has the partition column.
    """
    where = where or {}
    requested = list(dict.fromkeys([*by, *where]))
    calendar_cols = calendar_attributes("payment_date")
    histories = {}
    for name, versions in dimensions.items():
        available = {
            f"{name}_{column}": column
            for column in versions.columns
            if column != f"{name}_id"
        }
        if selected_cols := [
            F.col(available[attr]).alias(attr)
            for attr in requested
            if attr in available
        ]:
            histories[f"{name}_id"] = normalize_strings(
                versions.select(f"{name}_id", "insert_date", *selected_cols)
            )
    known = {
        *sales.columns,
        *calendar_cols,
        *(column for history in histories.values() for column in history.columns),
    }
    if unknown := [attr for attr in requested if attr not in known]:
        raise ValueError(f"The star has no attributes {unknown}.")

    def apply_filters(df: DataFrame) -> DataFrame:
        for attr in where.keys() & df.columns:
            df = df.where(F.col(attr).isin(list(where[attr])))
        return df

    filtered_sales = apply_filters(
        _apply_period_filters(sales, where).withColumns(calendar_cols)
    )
    grain = dict.fromkeys(
        [*histories, *(attr for attr in by if attr in filtered_sales.columns)]
    )
    df = filtered_sales.groupBy(
        *grain, F.to_date("payment_date").alias("_paid_on")
    ).agg(*measures.sales_aggregates())
    for key, history in histories.items():
        df = as_of_join(df, history, key, "_paid_on", like=filtered_sales).drop(
            "version_date"
        )
    return apply_filters(df).groupBy(*by).agg(*measures.subtotal_aggregates())


def _apply_period_filters(
    sales: DataFrame, where: Mapping[str, Sequence[object]]
) -> DataFrame:
    """Apply the data skipping and partition pruning predicates implied by year, quarter and month filters."""
    months = [month for month in range(1, 13) if month in where.get("month", [month])]
    months = [
        month
        for month in months
        if (month + 2) // 3 in where.get("quarter", range(1, 5))
    ]
    if not months:
        return sales
    years = [
        year for year in where.get("year", []) if year in range(MINYEAR, MAXYEAR + 1)
    ]
    if years:
        interval = f"INTERVAL {months[-1] - months[0] + 1} MONTHS"
        starts = [f"TIMESTAMP_NTZ '{date(year, months[0], 1)}'" for year in years]
        predicates = [
            f"payment_date >= {start} AND payment_date < {start} + {interval}"
            for start in starts
        ]
        sales = sales.where(" OR ".join(predicates))
    if PAYMENT_HALF.name not in sales.columns:
        return sales
    if years:
        partitions = {
            half_year(date(year, month, 1)) for year in years for month in months
        }
        return sales.where(F.col(PAYMENT_HALF.name).isin(sorted(partitions)))
    partition_suffixes = {half_year(date(MINYEAR, month, 1))[-2:] for month in months}
    return sales.where(
        F.right(PAYMENT_HALF.name, F.lit(2)).isin(sorted(partition_suffixes))
    )


def monthly_by_rating(sales: DataFrame, films: DataFrame) -> DataFrame:
    per_film = sales.groupBy(*_payment_period_columns("year", "month"), "film_id").agg(
        *measures.sales_aggregates()
    )
    return (
        per_film.join(
            normalize_strings(get_latest_film_attributes(films, "rating")),
            "film_id",
            "left",
        )
        .groupBy("year", "month", "rating")
        .agg(*measures.subtotal_aggregates(), F.count("film_id").alias("films"))
    )


def monthly_by_store_location(
    sales: DataFrame, store_locations: DataFrame
) -> DataFrame:
    per_store = sales.groupBy(
        *_payment_period_columns("year", "month"), "store_id"
    ).agg(*measures.sales_aggregates())
    return (
        per_store.join(store_locations, "store_id", "left")
        .groupBy("year", "month", "country", "city")
        .agg(*measures.subtotal_aggregates(), F.count("store_id").alias("stores"))
    )


def by_customer_location(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate sales by the customer's location at payment time (``_then``) and current location (``_now``)."""
    locations = customers.select("customer_id", "insert_date", "country", "city")
    per_day = sales.groupBy("customer_id", F.to_date("payment_date").alias("day")).agg(
        *measures.sales_aggregates()
    )
    per_customer = sales.groupBy("customer_id").agg(*measures.sales_aggregates())
    views = {
        "then": as_of_join(per_day, locations, "customer_id", "day"),
        "now": per_customer.join(
            current_versions(locations, "customer_id"), "customer_id", "left"
        ),
    }
    aggregates = []
    for view in views:
        aggregates.append(
            F.expr(f"sum(if(view = '{view}', sale_count, 0)) AS sales_{view}")
        )
        aggregates.append(
            total(F.expr(f"if(view = '{view}', revenue, NULL)")).alias(
                f"revenue_{view}"
            )
        )
    return union_with_labels(views, "view").groupBy("country", "city").agg(*aggregates)


def calendar_totals(sales: DataFrame) -> DataFrame:
    """Roll up sales and exact distinct customers by day, month, quarter, year and overall, labelled by ``grain``.

    Each customer is counted on their first purchase day in a period. This makes distinct counts additive across days,
    so the rollup runs on daily totals instead of expanding every customer-day row five times.
    """
    periods = ["year", "quarter", "month", "day"]
    prev_date = F.lag("date").over(Window.partitionBy("customer_id").orderBy("date"))
    is_first_in = {
        "day": F.lit(True),
        **{
            unit: ~F.trunc(prev_date, unit).eqNullSafe(F.trunc("date", unit))
            for unit in ("month", "quarter", "year")
        },
        "all": prev_date.isNull(),
    }
    flags = {
        f"first_in_{grain}": is_first & F.isnotnull("customer_id")
        for grain, is_first in is_first_in.items()
    }
    daily = (
        sales.groupBy("customer_id", F.to_date("payment_date").alias("date"))
        .agg(*measures.sales_aggregates())
        .withColumns(flags)
        .groupBy("date")
        .agg(
            *measures.subtotal_aggregates(),
            *[F.count_if(name).alias(name) for name in flags],
        )
    )
    rollup_level = F.bit_count(F.grouping_id())
    totals = (
        daily.withColumns(calendar_attributes("date"))
        .rollup(*periods)
        .agg(
            F.lit(list(is_first_in))[rollup_level].alias("grain"),
            *measures.subtotal_aggregates(),
            F.array(*map(F.sum, flags))[rollup_level].alias("customers"),
        )
    )
    return totals.select("grain", *periods, "sale_count", "revenue", "customers")


def by_weekday_and_hour(sales: DataFrame) -> DataFrame:
    """Aggregate sales by store, weekday and hour. ``store_share`` is the fraction of the store's total sale count."""
    hourly = sales.groupBy(
        "store_id",
        *_payment_period_columns("dayofweek"),
        F.hour("payment_date").alias("hour"),
    )
    store_total = F.sum("sale_count").over(Window.partitionBy("store_id"))
    return hourly.agg(*measures.sales_aggregates()).withColumn(
        "store_share", F.col("sale_count") / store_total
    )


def top_films(
    sales: DataFrame, films: DataFrame, lookups: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top films by revenue per category and quarter. Each task keeps its local top N before the shuffle."""
    film_attrs = normalize_strings(
        get_latest_film_attributes(films, "batch_date", "category_id", "title")
    )
    categorised = lookup_join(
        film_attrs,
        get_lookup(lookups, "category"),
        ["batch_date", "category_id"],
        "inner",
    )
    per_film = sales.groupBy(
        *_payment_period_columns("year", "quarter"), "film_id"
    ).agg(*measures.sales_aggregates())
    rank_window = Window.partitionBy("year", "quarter", "category_id").orderBy(
        F.desc("revenue"), "film_id"
    )
    return (
        per_film.join(categorised, "film_id")
        .withColumn("film_rank", F.row_number().over(rank_window))
        .where(F.col("film_rank") <= top_n)
        .select(
            "year",
            "quarter",
            "category_id",
            "film_rank",
            "category",
            "film_id",
            "title",
            "sale_count",
            "revenue",
        )
    )


def daily_store_revenue(sales: DataFrame) -> DataFrame:
    """Return ``revenue`` per store and ``sale_date``, omitting days without sales."""
    grouped = filter_not_null(sales, "store_id").groupBy(
        "store_id", F.to_date("payment_date").alias("sale_date")
    )
    return grouped.agg(total("sale_amount").alias("revenue"))


def store_trend(sales: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per store with rolling 7-day, month-to-date and week-over-week metrics."""
    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    month_window = Window.partitionBy("store_id", month_start("sale_date")).orderBy(
        "sale_date"
    )
    running_totals = {
        "revenue_7d": F.sum("revenue")
        .over(store_window.rowsBetween(-6, 0))
        .cast(TOTAL),
        "month_to_date": F.sum("revenue").over(month_window).cast(TOTAL),
    }
    prev_week_revenue = F.lag("revenue_7d", 7).over(store_window).cast("double")
    return (
        fill_missing_days(daily_store_revenue(sales), "sale_date", ["store_id"])
        .withColumns(running_totals)
        .withColumn(
            "week_ratio",
            F.when(
                prev_week_revenue > 0,
                F.col("revenue_7d").cast("double") / prev_week_revenue,
            ),
        )
    )


def revenue_classes(sales: DataFrame) -> DataFrame:
    """Run an ABC analysis of films with positive revenue, returning rank, cumulative revenue and class."""
    per_film = (
        filter_not_null(sales, "film_id")
        .groupBy("film_id")
        .agg(total("sale_amount").alias("revenue"))
    )
    films_with_revenue = materialize(
        per_film.where("revenue > 0").withColumn("_descending", -F.col("revenue"))
    )
    ranked = OrderedRows.of(
        films_with_revenue, [], ["_descending", "film_id"]
    ).with_preceding(_films_before=sum_of(F.lit(1)), _revenue_before=sum_of("revenue"))
    total_revenue = films_with_revenue.agg(total("revenue")).scalar()
    preceding_sum = F.coalesce("_revenue_before", F.lit(0)).cast(TOTAL)
    classes = [
        F.when(preceding_sum * 100 < total_revenue * pct, name)
        for name, pct in ABC_CLASS_THRESHOLDS.items()
    ]
    return ranked.rows.select(
        "film_id",
        F.expr("coalesce(_films_before, 0) + 1 AS film_rank"),
        "revenue",
        (preceding_sum + F.col("revenue")).cast(TOTAL).alias("cumulative_revenue"),
        F.coalesce(*classes, F.lit("C")).alias("revenue_class"),
    )
