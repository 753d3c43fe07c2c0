"""Feature drift monitoring for the hourly classifier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.periods import month_start, timestamp_ntz_literal
from gridtide.operators.ranks import rank_distinct_values
from gridtide.plans.movement.classifying import SCORING_START
from gridtide.plans.movement.examples import FEATURES, hourly_examples
from gridtide.sources.catalog import Catalog
from gridtide.sources.scratch import materialize

_DECIMALS = 6


def movement_feature_drift(
    spark: SparkSession, data_dir: str, *, start: str = SCORING_START
) -> DataFrame:
    """Measure monthly feature drift from ``start`` onward against the training data before it.

    ``n_below`` and ``n_above`` count the values outside the scaling bounds, and ``distance`` is the
    exact Kolmogorov-Smirnov distance. All three are null if there is no training data.

    The largest difference between the two CDFs occurs at or just below a value observed in the
    month, so training values are ranked once, together with the later values, instead of per month.
    """
    period = F.col("period")
    feature_values = materialize(
        hourly_examples(Catalog(spark, data_dir))
        .unpivot("period", list(FEATURES), "feature", "value")
        .select(
            "feature",
            F.round("value", _DECIMALS).alias("value"),
            F.when(period >= timestamp_ntz_literal(start), month_start(period)).alias(
                "month"
            ),
        )
    )
    is_training = F.col("month").isNull()
    training_ranks = rank_distinct_values(
        feature_values, ["feature"], "value", is_training.cast("long")
    ).selectExpr(
        "feature",
        "value",
        "n AS n_train",
        "n_below AS train_below",
        "n_through AS train_through",
    )
    monthly_ranks = rank_distinct_values(
        feature_values.filter(~is_training), ["feature", "month"], "value"
    )
    cdf_differences = [
        F.abs(
            F.col(f"n_{suffix}") / F.col("n")
            - F.try_divide(f"train_{suffix}", "n_train")
        )
        for suffix in ("below", "through")
    ]
    has_bounds = F.col("n_train") > 0
    return (
        monthly_ranks.join(training_ranks, ["feature", "value"])
        .withColumn("count", F.col("n_through") - F.col("n_below"))
        .groupBy("feature", "month", "n_train", "n")
        .agg(
            F.when(has_bounds, F.expr("sum(if(train_through = 0, count, 0))")).alias(
                "n_below"
            ),
            F.when(
                has_bounds, F.expr("sum(if(train_below = n_train, count, 0))")
            ).alias("n_above"),
            F.max(F.greatest(*cdf_differences)).alias("distance"),
        )
    )
