"""Naive baselines and transition statistics for price movements."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.frames import ROWS_PER_DAY
from gridtide.functions.metrics import movement_metrics
from gridtide.functions.movement import FLAT, LABELS, ensemble_vote
from gridtide.functions.periods import GRAINS
from gridtide.plans.movement.examples import basket_periods, labelled_series
from gridtide.sources.catalog import Catalog
from gridtide.sources.outputs import from_records


def baseline_movement_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the previous-hour and previous-day persistence baselines per area.

    A trained model should outperform both baselines and their ensemble.
    """
    lags = {"previous_hour": 1, "previous_day": ROWS_PER_DAY}

    def predict_baselines(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag("label", offset, FLAT).over(window)
            for name, offset in lags.items()
        }

    return (
        labelled_series(basket_periods(Catalog(spark, data_dir), ["hour"]))
        .framed(ROWS_PER_DAY, predict_baselines)
        .rows()
        .withColumn("ensemble", ensemble_vote([F.col(name) for name in lags]))
        .unpivot(["area_id", "label"], [*lags, "ensemble"], "predictor", "prediction")
        .groupBy("area_id", "predictor")
        .agg(*movement_metrics(F.col("label"), F.col("prediction")))
    )


def movement_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label transition counts and probabilities per grain across all areas."""
    keys = ["grain", "from_label", "to_label"]
    labels = labelled_series(basket_periods(Catalog(spark, data_dir)))
    lagged = labels.framed(
        1, lambda window: {"from_label": F.lag("label").over(window)}
    ).rows()
    transitions = lagged.select("grain", "from_label", "label", F.lit(1)).toDF(
        *keys, "n"
    )
    zero_counts = [
        {"grain": grain, "from_label": from_label, "to_label": to_label, "n": 0}
        for grain in GRAINS
        for from_label in LABELS
        for to_label in LABELS
    ]
    from_label_total = F.sum("n").over(Window.partitionBy("grain", "from_label"))
    return (
        transitions.dropna(subset="from_label")
        .union(
            from_records(
                spark, zero_counts, "grain STRING, from_label INT, to_label INT, n INT"
            )
        )
        .groupBy(*keys)
        .agg(F.sum("n").alias("n"))
        .withColumn("share", F.try_divide("n", from_label_total))
    )
