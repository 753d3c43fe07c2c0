"""Time series analysis of each area's price history."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import percent_change, row_mean
from gridtide.functions.frames import (
    ROWS_PER_DAY,
    ROWS_PER_WEEK,
    full_rolling_mean,
    price_history_features,
)
from gridtide.functions.moments import correlation, paired_moments
from gridtide.functions.periods import HOUR, add_seconds
from gridtide.operators.rolling import rolling_moments
from gridtide.operators.series import Series, with_time_range_windows
from gridtide.sources.catalog import HOME_ZONE, INTERVAL_KEY, Catalog, Measures
from gridtide.sources.scratch import materialize

AUTOCORRELATION_LAGS = (*range(1, 25), 48, 168)


def load_price_series(catalog: Catalog, zones: Measures, **columns: Column) -> Series:
    """Load the given price columns as a series per area, including duplicates and corrections."""
    aliased_columns = [column.alias(name) for name, column in columns.items()]
    prices = catalog.timed("day_ahead_prices", zones).select(
        "row_id", *INTERVAL_KEY, *aliased_columns
    )
    return Series.of(
        prices, ["area_id"], ["start_ts", "row_id"], catalog.raw("day_ahead_prices")
    )


def forward_fill_prices(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Forward-fill each area's prices across gaps of any length and compute percent changes.

    ``rows_carried`` is the number of rows since the last non-null price.
    """
    price, filled = F.col("price"), F.col("filled")

    def build_percent_changes(window: WindowSpec) -> dict[str, Column]:
        return {
            f"change_{lag}": percent_change(filled, F.lag(filled, lag).over(window))
            for lag in (1, ROWS_PER_DAY)
        }

    return (
        load_price_series(Catalog(spark, data_dir), [zone], price=F.col(zone))
        .numbered("row_no")
        .carried("known", F.when(price.isNotNull(), F.struct(price, "row_no")))
        .with_columns(
            filled=F.col("known.price"),
            rows_carried=F.col("row_no") - F.col("known.row_no"),
        )
        .framed(ROWS_PER_DAY, build_percent_changes)
        .rows()
        .drop("row_no", "known")
    )


def price_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive rolling means, volatility, lags and differences of each area's all-zone mean price."""
    catalog = Catalog(spark, data_dir)
    zones = catalog.measures("day_ahead_prices")
    price = F.col("avg_price")

    def build_features(window: WindowSpec) -> dict[str, Column]:
        full_mean = full_rolling_mean(price, window, ROWS_PER_DAY)
        return price_history_features(price, window) | {"full_mean_24": full_mean}

    return (
        load_price_series(catalog, zones, avg_price=row_mean(zones))
        .framed(ROWS_PER_WEEK, build_features)
        .rows()
        .select(
            "row_id",
            *INTERVAL_KEY,
            "avg_price",
            "mean_24",
            "mean_168",
            "full_mean_24",
            "volatility_24",
            "lag_1",
            "lag_24",
            (price - F.col("lag_1")).alias("price_diff"),
        )
    )


def price_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = HOME_ZONE,
    deviations: float = 4.0,
) -> DataFrame:
    """Return prices whose absolute z-score against the preceding week exceeds ``deviations``.

    The baseline needs at least a day of prices with nonzero variance and never looks ahead.
    """
    catalog = Catalog(spark, data_dir)
    prices = (
        catalog.values("day_ahead_prices", [zone])
        .withColumnRenamed(zone, "price")
        .dropna()
    )
    series = Series.of(
        prices, ["area_id"], ["start_ts"], catalog.raw("day_ahead_prices")
    )
    n = F.col("n")
    return (
        rolling_moments(series, ["price"], ROWS_PER_WEEK, skip=1)
        .filter((n >= ROWS_PER_DAY) & (F.col("cov_price_price") > 0))
        .select(
            *prices.columns,
            n.alias("baseline_n"),
            F.col("mean_price").alias("baseline_mean"),
            F.sqrt(F.try_divide(F.col("cov_price_price") * n, n - 1)).alias(
                "baseline_sd"
            ),
        )
        .withColumn(
            "z_score",
            F.try_divide(F.col("price") - F.col("baseline_mean"), "baseline_sd"),
        )
        .filter(F.abs("z_score") > deviations)
    )


def negative_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours with negative prices in each area and zone."""
    catalog = Catalog(spark, data_dir)
    zones = catalog.measures("day_ahead_prices")
    negative_prices = materialize(
        catalog.values("day_ahead_prices", zones)
        .unpivot(list(INTERVAL_KEY), zones, "zone", "price")
        .filter(F.col("price") < 0)
    )
    start_ts = F.col("start_ts")

    def flag_consecutive_hours(window: WindowSpec) -> dict[str, Column]:
        return {
            "continues": add_seconds(F.lag(start_ts).over(window), HOUR).eqNullSafe(
                start_ts
            )
        }

    return (
        Series.of(negative_prices, ["area_id", "zone"], ["start_ts"])
        .framed(1, flag_consecutive_hours)
        .carried("first_start", F.when(~F.col("continues"), start_ts))
        .rows()
        .groupBy("area_id", "zone", "first_start")
        .agg(
            F.max(start_ts).alias("last_start"),
            F.count("*").alias("n_hours"),
            F.min("price").alias("min_price"),
            F.avg("price").alias("mean_price"),
        )
    )


def price_autocorrelation(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Compute each market's price autocorrelation at lags of 1 to 24, 48 and 168 clock hours.

    All lags are looked up in one sorted pass rather than by a self-join per lag.
    """
    prices = Catalog(spark, data_dir).latest("day_ahead_prices", [zone])

    def build_lagged_prices(window: WindowSpec) -> dict[str, Column]:
        lag_windows = [
            window.rangeBetween(-lag * HOUR, -lag * HOUR)
            for lag in AUTOCORRELATION_LAGS
        ]
        return {
            "earlier": F.array(
                *[F.max(zone).over(lag_window) for lag_window in lag_windows]
            )
        }

    lookback_seconds = max(AUTOCORRELATION_LAGS) * HOUR
    lag_hours = F.lit(list(AUTOCORRELATION_LAGS))[F.col("lag_no")]
    return (
        with_time_range_windows(
            prices, ["area_id"], "start_ts", lookback_seconds, build_lagged_prices
        )
        .select(
            "market_id", zone, F.posexplode("earlier").alias("lag_no", "earlier_price")
        )
        .groupBy("market_id", "lag_no")
        .agg(*paired_moments(F.col("earlier_price"), F.col(zone)))
        .select(
            "market_id", lag_hours.alias("lag_hours"), "n", correlation().alias("corr")
        )
    )
