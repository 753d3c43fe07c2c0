"""Labelling and feature engineering for the price movement classifiers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import (
    select_by_key,
    finite_or_null,
    percent_change,
    row_mean,
    snap_to_zero,
)
from gridtide.functions.draws import DEFAULT_SEED
from gridtide.functions.frames import full_rolling_mean
from gridtide.functions.movement import BASKET_ZONES, MOVE_THRESHOLD, movement_label
from gridtide.functions.periods import GRAINS
from gridtide.models.scaling import Scaler
from gridtide.operators.resampling import mean_aggregates, resample
from gridtide.operators.sampling import split_stratified
from gridtide.operators.series import Series
from gridtide.sources.catalog import Catalog
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.scratch import materialize

FEATURES = ("rolling_mean", "price_change", "lag_1")
SERIES_KEY = ("area_id", "grain")
PERIOD_KEY = (*SERIES_KEY, "period")
# Identifies an example within its grain.
EXAMPLE_KEY = ("area_id", "period")

# Per grain: the rolling window size in periods, and the model's features with their bin counts.
# Price change gets the most bins because it determines the class.
ROLLING_PERIODS = {"hour": 24, "day": 7, "week": 4}
FEATURE_BINS = {
    "hour": {"rolling_mean": 255, "price_change": 1024, "lag_1": 255},
    "day": {"rolling_mean": 255},
    "week": {"rolling_mean": 255},
}


def movement_labels(
    spark: SparkSession, data_dir: str, *, threshold: float = MOVE_THRESHOLD
) -> DataFrame:
    """Label each area's hours, days and weeks as flat (0), up (1) or down (2).

    Labels are based on ``basket``, the mean price of three zones.
    """
    labelled = labelled_series(
        basket_periods(Catalog(spark, data_dir)), threshold=threshold
    )
    return labelled.rows().select(*PERIOD_KEY, "basket", "label")


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build classifier examples at all three grains, with no missing values."""
    return build_examples(basket_periods(Catalog(spark, data_dir)))


def scale_model_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale each grain's model features to [0, 1] and set unused features to null.

    Writes the ``bounds`` table, from which `build_scalers` restores the scalers.
    """
    examples = materialize(model_features(spark, data_dir))
    bounds = OutputFolder(spark, output_dir).store("bounds", feature_bounds(examples))
    return examples.withColumns(scale_features_by_grain(build_scalers(bounds)))


def stratified_split(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out a random 20% of each grain's examples, stratified by class."""
    labels = materialize(movement_labels(spark, data_dir).drop("basket"))
    return split_stratified(labels, ["grain"], EXAMPLE_KEY, seed=seed)


def basket_periods(catalog: Catalog, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return each basket zone's mean price per area and period on a gap-free time grid."""
    prices = catalog.typed("day_ahead_prices", BASKET_ZONES)
    means = mean_aggregates(BASKET_ZONES)
    hourly_only = list(grains) == ["hour"]
    return resample(
        prices,
        ["area_id"],
        "start_ts",
        means,
        grains,
        store_holes=True,
        gather=hourly_only,
    )


def hourly_examples(catalog: Catalog) -> DataFrame:
    """Build hourly examples from the price dataset."""
    return build_examples(basket_periods(catalog, ["hour"]), ["hour"]).drop("grain")


def build_examples(periods: DataFrame, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Return the key, `FEATURES` and ``label`` for each period of resampled basket zone prices."""
    return (
        featured_series(periods, grains=grains)
        .rows()
        .select(*PERIOD_KEY, *FEATURES, "label")
    )


def labelled_series(
    periods: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    threshold: float = MOVE_THRESHOLD,
) -> Series:
    """Return the periods as a time series with ``basket`` and ``label`` columns.

    Labels use forward-filled prices, so an empty period is flat and the movement is attributed
    to the period in which prices resume.
    """
    return (
        Series.of(
            periods.withColumn("basket", row_mean(BASKET_ZONES)), keys, ["period"]
        )
        .carried("known", F.col("basket"))
        .framed(1, lambda window: {"previous": F.lag("known").over(window)})
        .with_columns(
            label=movement_label(F.col("known"), F.col("previous"), threshold)
        )
    )


def featured_series(
    periods: DataFrame, keys: Sequence[str] = SERIES_KEY, grains: Sequence[str] = GRAINS
) -> Series:
    """Return `labelled_series` with `FEATURES` added, filling undefined features with 0.

    ``grains`` lists the grains in ``periods``; each adds a rolling window evaluated on every row.
    """

    def build_features(window: WindowSpec) -> dict[str, Column]:
        basket = F.col("basket")
        rolling_means = {
            grain: full_rolling_mean(basket, window, ROLLING_PERIODS[grain])
            for grain in grains
        }
        return {
            "rolling_mean": select_by_key(F.col("grain"), rolling_means),
            "price_change": percent_change(
                F.col("known"), snap_to_zero(F.col("previous"))
            ),
            "lag_1": F.lag(basket).over(window),
        }

    return (
        labelled_series(periods, keys)
        .framed(max(ROLLING_PERIODS.values()), build_features)
        .with_columns(
            **{
                name: F.coalesce(finite_or_null(F.col(name)), F.lit(0.0))
                for name in FEATURES
            }
        )
    )


def feature_bounds(examples: DataFrame) -> DataFrame:
    """Compute ``min`` and ``max`` per ``grain`` for each ``feature`` its model uses."""
    used_features = select_by_key(
        F.col("grain"),
        {grain: F.lit(list(bins)) for grain, bins in FEATURE_BINS.items()},
    )
    return (
        examples.unpivot("grain", list(FEATURES), "feature", "value")
        .filter(F.array_contains(used_features, F.col("feature")))
        .groupBy("grain", "feature")
        .agg(F.min("value").alias("min"), F.max("value").alias("max"))
    )


def build_scalers(bounds: DataFrame) -> dict[str, Scaler]:
    """Collect the small `feature_bounds` result and build a scaler for each grain."""
    bounds_by_key = {
        (row.grain, row.feature): (row.min, row.max) for row in bounds.collect()
    }
    return {
        grain: Scaler(
            {name: bounds_by_key.get((grain, name), (None, None)) for name in features}
        )
        for grain, features in FEATURE_BINS.items()
    }


def scale_features_by_grain(scalers: Mapping[str, Scaler]) -> dict[str, Column]:
    """Scale each feature by the bounds of the row's grain; features it does not use are null."""

    def scale_feature(feature: str) -> Column:
        feature_scalers = {
            grain: scaler
            for grain, scaler in scalers.items()
            if feature in scaler.bounds
        }
        return select_by_key(
            F.col("grain"),
            {
                grain: feature_scalers[grain].scaled(feature)
                for grain in feature_scalers
            },
        )

    return {feature: scale_feature(feature) for feature in FEATURES}
