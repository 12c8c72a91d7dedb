"""Film recommendations based on rental history.

Scoring every film for every customer would need a cross join, and co-occurrence counting would be quadratic in the
films of the heavily skewed walk-in account. Instead, customers are embedded by randomised power iteration over the
rental matrix, which needs only joins and sums, and clustered into taste groups. Films are ranked by popularity within
each group. A customer's candidates come from their group's ranking and the global ranking, each truncated to the depth
that guarantees enough unseen films.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup_join
from starloom.operators.ordered import OrderedRows, sum_of
from starloom.operators.rows import filter_not_null, in_deterministic_order, union_all
from starloom.schemas import DOUBLE, ID, INT, columns
from starloom.session import materialize, shuffle_partitions
from starloom.sources.inputs import empty_dataframe

_AXES = [f"axis{index}" for index in range(16)]

# Smoothing strength: a group's film scores are shrunk towards global popularity by this many average pseudo-members.
_PRIOR_MEMBERS = 20

# ID of the ranking over all customers, which supplies candidates alongside each customer's group ranking.
_GLOBAL_RANKING_ID = -1

_RANKS_PER_BLOCK = 256

_RECOMMENDATION_SCHEMA = columns(
    customer_id=ID, film_rank=INT, film_id=ID, score=DOUBLE
)


def recommend_films(
    sales: DataFrame, as_of: date, top_k: int = 10, taste_groups: int = 16
) -> DataFrame:
    """Recommend ``top_k`` unseen films per customer, using only customers and films with payments before ``as_of``.

    ``score`` estimates the fraction of customers in the same taste group who rented the film.
    """
    history = filter_not_null(sales, "customer_id", "film_id").where(
        F.to_date("payment_date") < as_of
    )
    interactions = materialize(history.select("customer_id", "film_id").distinct())
    if interactions.isEmpty():
        return empty_dataframe(sales.sparkSession, _RECOMMENDATION_SCHEMA)
    films = _film_vectors(interactions)
    embeddings = _customer_vectors(
        lookup_join(interactions, films, ["film_id"], "inner")
    )
    ordered_embeddings = materialize(in_deterministic_order(embeddings, "customer_id"))
    features_df = ordered_embeddings.withColumn(
        "features", array_to_vector(F.array(*_AXES))
    )
    model = KMeans(k=taste_groups, seed=0, maxIter=8, predictionCol="taste").fit(
        features_df
    )
    customers = model.transform(features_df).select(
        "customer_id", "films_seen", "taste"
    )
    cluster_sizes = model.summary.clusterSizes

    rank_window = Window.partitionBy("customer_id").orderBy(F.desc("liking"), "film_id")
    return (
        _candidates(
            customers,
            _rank_films(interactions, customers, films, sum(cluster_sizes)),
            top_k,
        )
        .join(interactions, ["customer_id", "film_id"], "left_anti")
        .withColumn("film_rank", F.row_number().over(rank_window))
        .where(F.col("film_rank") <= top_k)
        .withColumn(
            "score",
            F.col("liking") / (F.lit(cluster_sizes)[F.col("taste")] + _PRIOR_MEMBERS),
        )
        .select(*_RECOMMENDATION_SCHEMA.names)
    )


def _customer_vectors(rental_vectors: DataFrame) -> DataFrame:
    """Compute each customer's embedding as the L2-normalized sum of their film vectors."""
    sums = rental_vectors.groupBy("customer_id").agg(
        F.count("*").alias("films_seen"),
        *[F.expr(f"sum({axis}) AS {axis}") for axis in _AXES],
    )
    norm = F.expr(f"sqrt({' + '.join(f'{axis} * {axis}' for axis in _AXES)}) + 1e-12")
    return sums.withColumn("length", norm).selectExpr(
        "customer_id", "films_seen", *[f"{axis} / length AS {axis}" for axis in _AXES]
    )


def _film_vectors(interactions: DataFrame) -> DataFrame:
    """Compute each film's ``renters`` count and their centred, smoothed mean embedding, seeded by random film signs."""
    random_signs = [
        f"2d * getbit(xxhash64(film_id), {bit}) - 1 AS {axis}"
        for bit, axis in enumerate(_AXES)
    ]
    customer_embeddings = _customer_vectors(
        interactions.selectExpr("customer_id", *random_signs)
    )
    sums = materialize(
        lookup_join(interactions, customer_embeddings, ["customer_id"], "inner")
        .groupBy("film_id")
        .agg(
            F.count("*").alias("renters"),
            *[F.expr(f"sum({axis}) AS {axis}") for axis in _AXES],
        )
    )
    global_mean = sums.selectExpr(
        *[f"sum({axis}) / sum(renters) AS {axis}" for axis in _AXES]
    ).first()
    centred = [
        f"({axis} - renters * {global_mean[axis]:e}) / (renters + {_PRIOR_MEMBERS}) AS {axis}"
        for axis in _AXES
    ]
    return sums.selectExpr("film_id", "renters", *centred)


def _rank_films(
    interactions: DataFrame, customers: DataFrame, films: DataFrame, customer_count: int
) -> DataFrame:
    """Return each film's score (``liking``) and 1-based rank (``place``) per ``ranking``: a taste group or global."""
    priors = films.select(
        "film_id", (F.col("renters") * _PRIOR_MEMBERS / customer_count).alias("prior")
    )
    group_counts = (
        lookup_join(interactions, customers, ["customer_id"], "inner")
        .groupBy("taste", "film_id")
        .count()
    )
    scores = union_all(
        [
            group_counts.join(priors, "film_id").selectExpr(
                "taste AS ranking", "film_id", "count + prior AS liking"
            ),
            priors.selectExpr(
                f"{_GLOBAL_RANKING_ID} AS ranking", "film_id", "prior AS liking"
            ),
        ]
    )
    with_sort_key = materialize(scores.withColumn("_down", -F.col("liking")))
    ordered = OrderedRows.of(with_sort_key, ["ranking"], ["_down", "film_id"])
    ranked = ordered.with_preceding(_above=sum_of(F.lit(1))).rows
    return materialize(
        ranked.selectExpr(
            "ranking", "coalesce(_above, 0) + 1 AS place", "film_id", "liking"
        )
    )


def candidate_ranks(customers: DataFrame, top_k: int) -> DataFrame:
    """Return a row per customer and ``place`` from 1 to ``films_seen + top_k``. Output size is linear in the rentals.

    Blocks of ranks are repartitioned before being exploded, so a shared account does not skew a single task.
    """
    max_rank = f"films_seen + {top_k}"
    block_size = _RANKS_PER_BLOCK
    blocks = customers.withColumn(
        "_first", F.expr(f"explode(sequence(1L, {max_rank}, {block_size}))")
    )
    repartitioned = blocks.repartition(
        shuffle_partitions(customers.sparkSession), "customer_id", "_first"
    )
    rank_expr = f"explode(sequence(_first, least(_first + {block_size - 1}, {max_rank}))) AS place"
    return repartitioned.selectExpr(*customers.columns, rank_expr)


def _candidates(customers: DataFrame, rankings: DataFrame, top_k: int) -> DataFrame:
    """Return each customer's deduplicated candidate films from the top of the group and global rankings."""
    ranks = candidate_ranks(customers, top_k).withColumn(
        "ranking", F.expr(f"explode(array(taste, {_GLOBAL_RANKING_ID}))")
    )
    films = lookup_join(ranks, rankings, ["ranking", "place"], "inner")
    return films.groupBy("customer_id", "film_id").agg(
        F.max("liking").alias("liking"), F.max("taste").alias("taste")
    )
