"""Day-ahead hourly price forecasting from load forecasts and price history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import finite_or_null, total
from gridtide.functions.periods import DAY, WEEK, day_start, add_seconds, to_seconds
from gridtide.operators.columns import require_columns
from gridtide.operators.series import with_time_range_windows
from gridtide.plans.movement.forecasting import is_in_holdout
from gridtide.sources.catalog import HOME_ZONE, INTERVAL_KEY, Catalog
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.scratch import materialize

_LOAD_MEASURES = ("grid_load", "residual_load")
# Baselines for each hour: the same hour yesterday, that hour's mean over the past week, and
# yesterday's daily mean.
_LOOKBACKS = ("yesterday", "past_week", "day_before")
FEATURES = (
    *(f"{load}_over_{lookback}" for load in _LOAD_MEASURES for lookback in _LOOKBACKS),
    *(f"price_of_{lookback}" for lookback in _LOOKBACKS[1:]),
)

# Just enough regularization to give a unique solution with few examples or collinear features.
_RIDGE_PENALTY = 1e-3
# Floating-point sums across partitions vary between runs; rounding keeps the saved model stable.
_DECIMALS = 4


@dataclass(frozen=True)
class PriceModel:
    """A linear model of the price change from the same hour on the previous day.

    All areas share one model. Loads are normalized by each area's mean load, so the model also
    applies to areas not seen in training.
    """

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> PriceModel:
        """Fit least squares in one pass, falling back to yesterday's price if no feature varies."""
        train_df = examples.withColumn(
            "label", finite_or_null(F.col("price") - F.col("naive"))
        ).dropna()
        variance_flags = train_df.agg(
            *[F.min(name) < F.max(name) for name in FEATURES]
        ).first()
        used_features = [
            name for name, has_variance in zip(FEATURES, variance_flags) if has_variance
        ]
        if not used_features:
            return cls(0.0, {})
        assembled_df = VectorAssembler(
            inputCols=used_features, outputCol="features"
        ).transform(train_df)
        model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(
            assembled_df
        )
        coefficients = model.coefficients.toArray().round(_DECIMALS).tolist()
        return cls(
            round(model.intercept, _DECIMALS), dict(zip(used_features, coefficients))
        )

    @classmethod
    def load(cls, output: OutputFolder) -> PriceModel:
        """Load the model that `forecast_day_ahead_prices` saved in its output folder."""
        model_params = output.read_note("model")
        if model_params is None:
            raise FileNotFoundError(f"There is no saved model in {output.folder}")
        return cls(**model_params)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to rows from `price_examples`."""
        require_columns(examples, self.coefficients, "the rows to forecast")
        terms = [
            coefficient * F.col(name) for name, coefficient in self.coefficients.items()
        ]
        predicted_price = finite_or_null(
            total([F.col("naive") + self.intercept, *terms])
        )
        return examples.withColumn("prediction", F.coalesce(predicted_price, "naive"))


def forecast_day_ahead_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zone: str = HOME_ZONE,
) -> DataFrame:
    """Forecast each area's prices a day ahead and evaluate on the latest 20% of days.

    A forecast uses only load forecasts through the target day and prices from earlier days.
    ``naive`` is the price 24 hours earlier. Writes ``model.json``, ``predictions`` and ``metrics``,
    which covers the model and the naive baseline per area and overall (null ``area_id``).
    """
    output = OutputFolder(spark, output_dir)
    examples = materialize(
        price_examples(Catalog(spark, data_dir), zone).dropna(subset="price")
    )
    examples = examples.withColumn("is_test", is_in_holdout(examples))
    output.write_note(
        "model", asdict(PriceModel.fit(examples.filter(~F.col("is_test"))))
    )

    test_prediction = F.when(F.col("is_test"), F.col("prediction")).alias("prediction")
    scored_df = PriceModel.load(output).predict(examples)
    predictions = output.store(
        "predictions",
        scored_df.select(*INTERVAL_KEY, "price", "naive", "is_test", test_prediction),
    )
    metrics = [F.count("*").alias("n")]
    for forecast_column in ("prediction", "naive"):
        error = F.col(forecast_column) - F.col("price")
        metrics += [F.avg(F.abs(error)).alias(f"{forecast_column}_mae")]
        metrics += [F.sqrt(F.avg(error * error)).alias(f"{forecast_column}_rmse")]
    output.store(
        "metrics", predictions.filter("is_test").rollup("area_id").agg(*metrics)
    )
    return predictions


def price_examples(catalog: Catalog, zone: str = HOME_ZONE) -> DataFrame:
    """Build `FEATURES` for intervals that have both load forecasts and the previous day's price.

    ``period`` is the day the interval starts, and ``price`` is null if it is not yet known.
    Features with no history default to 0.
    """
    prices = catalog.values("day_ahead_prices", [zone]).withColumnRenamed(zone, "price")
    intervals = prices.join(
        catalog.values("forecast_consumption", _LOAD_MEASURES),
        list(INTERVAL_KEY),
        "full",
    )
    intervals = materialize(
        intervals.withColumn("period", day_start(F.col("start_ts")))
    )

    load_scale = F.avg(F.abs("grid_load"))
    means = {"price": F.avg("price")} | {
        load: F.try_divide(F.avg(load), load_scale) for load in _LOAD_MEASURES
    }
    day_key = ["area_id", "period"]
    daily_stats = intervals.groupBy(day_key).agg(
        load_scale.alias("size"),
        *[mean.alias(f"{name}_day_before") for name, mean in means.items()],
    )
    previous_day_stats = daily_stats.drop("size").withColumn(
        "period", add_seconds(F.col("period"), DAY)
    )
    normalized_df = (
        intervals.join(
            daily_stats.select(*day_key, "size").join(
                previous_day_stats, day_key, "left"
            ),
            day_key,
        )
        .withColumn(
            "has_loads",
            F.expr(" AND ".join(f"isnotnull({load})" for load in _LOAD_MEASURES)),
        )
        .withColumns({load: F.try_divide(load, "size") for load in _LOAD_MEASURES})
        .withColumn("time_of_day", F.pmod(to_seconds(F.col("start_ts")), DAY))
    )

    def build_lookback_means(window: WindowSpec) -> dict[str, Column]:
        return {
            f"{name}_{lookback}": F.avg(name).over(
                window.rangeBetween(-lookback_seconds, -DAY)
            )
            for name in means
            for lookback, lookback_seconds in (("yesterday", DAY), ("past_week", WEEK))
        }

    lookback_df = with_time_range_windows(
        normalized_df,
        ["area_id", "time_of_day"],
        "start_ts",
        WEEK,
        build_lookback_means,
    ).withColumnRenamed("price_yesterday", "naive")
    differences = [
        F.col(load) - F.col(f"{load}_{lookback}")
        for load in _LOAD_MEASURES
        for lookback in _LOOKBACKS
    ]
    differences += [
        F.col(f"price_{lookback}") - F.col("naive") for lookback in _LOOKBACKS[1:]
    ]
    features = [
        F.round(F.coalesce(finite_or_null(difference), F.lit(0.0)), 9).alias(name)
        for name, difference in zip(FEATURES, differences)
    ]
    valid_df = lookback_df.filter(F.col("has_loads") & F.col("naive").isNotNull())
    return valid_df.select(*INTERVAL_KEY, "period", "price", "naive", *features)
