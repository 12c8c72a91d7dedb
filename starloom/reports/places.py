"""Geographic distribution of addresses, stores and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.rows import union_all


def count_entities_by_city(
    geography: DataFrame, stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count addresses, stores and customers per batch and city.

    Stores and customers are unioned first so that the geography lookup is joined only once.
    """
    join_keys = ["batch_date", "address_id"]
    entities = [
        stores.select(*join_keys, "store_id"),
        customers.select(*join_keys, "customer_id"),
    ]
    counts_by_address = (
        union_all(entities, fill_missing=True)
        .distinct()
        .groupBy(*join_keys)
        .agg(
            F.count("store_id").alias("stores"),
            F.count("customer_id").alias("customers"),
        )
    )
    return (
        geography.join(counts_by_address, join_keys, "left")
        .fillna(0, ["stores", "customers"])
        .groupBy("batch_date", "city_id", "city", "country")
        .agg(
            F.count("*").alias("addresses"),
            F.sum("stores").alias("stores"),
            F.sum("customers").alias("customers"),
        )
    )
