"""Exact quantile scores without a global sort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordered import OrderedRows, sum_of
from starloom.session import materialize


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], grades: int
) -> DataFrame:
    """Add one score column per metric: 1 + floor(``grades`` * fraction of rows with a strictly lower value).

    Metrics must be non-null exact numerics. Scores are monotonic in the metric, so it is enough to find each
    score's lower bound from a histogram; the rows themselves are then scored without a shuffle.
    """
    values = df.select(
        *[metric.alias(name) for name, metric in metrics.items()]
    ).unpivot([], None, "name", "merit")
    histogram = materialize(values.groupBy("name", "merit").count())
    thresholds = (
        OrderedRows.of(histogram, ["name"], ["merit"])
        .with_preceding(worse=sum_of("count"))
        .rows.groupBy(
            "name",
            F.expr(
                f"1 + {grades} * coalesce(worse, 0) DIV {max(df.count(), 1)} AS grade"
            ),
        )
        .agg(F.min("merit").alias("least"))
        .collect()
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, lower_bound in sorted(thresholds):
        scores[name] = F.when(metrics[name] >= lower_bound, score).otherwise(
            scores[name]
        )
    return df.withColumns(scores)
