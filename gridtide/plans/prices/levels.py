"""Price levels and spreads per market, aggregated across its areas."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.frames import (
    ROWS_PER_DAY,
    ROWS_PER_WEEK,
    rolling_stddev,
    rolling_mean,
)
from gridtide.functions.periods import HOUR, hour_start, month_start
from gridtide.operators.ranks import group_medians, median_name, rank_distinct_values
from gridtide.operators.resampling import fill_missing_periods
from gridtide.operators.series import Series
from gridtide.sources.catalog import HOME_ZONE, Catalog
from gridtide.sources.scratch import materialize

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000


def market_price_index(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Build an hourly price index per market and for the whole system, with rolling features.

    The index has a row for every hour, so its row-based windows span a fixed duration even when
    prices are missing. The system-wide series has ``market_id`` 0.
    """
    keys = ["scope", "market_id"]
    scopes = F.create_map(F.lit("market"), "market_id", F.lit("system"), F.lit(0))
    hourly_prices = (
        Catalog(spark, data_dir)
        .latest("day_ahead_prices", [zone])
        .select(F.explode(scopes).alias(*keys), "start_ts", zone)
        .groupBy(*keys, hour_start(F.col("start_ts")).alias("hour_ts"))
        .agg(F.count(zone).alias("n"), F.avg(zone).alias("price"))
    )

    def build_rolling_features(window: WindowSpec) -> dict[str, Column]:
        price = F.col("price")
        return {
            "mean_24h": rolling_mean(price, window, ROWS_PER_DAY),
            "mean_168h": rolling_mean(price, window, ROWS_PER_WEEK),
            "volatility_24h": rolling_stddev(price, window, ROWS_PER_DAY),
            "lag_24h": F.lag(price, ROWS_PER_DAY).over(window),
        }

    hourly_grid = fill_missing_periods(
        materialize(hourly_prices), keys, "hour_ts", HOUR
    ).fillna(0, "n")
    return (
        Series.of(hourly_grid, keys, ["hour_ts"])
        .framed(ROWS_PER_WEEK, build_rolling_features)
        .rows()
    )


def zone_price_spreads(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Summarize price spreads between ``zone`` and every other zone, per market and month.

    ``equal_share`` is the fraction of hours in which the two prices are equal, as they are in
    coupled markets.
    """
    catalog = Catalog(spark, data_dir)
    other_zones = [
        name for name in catalog.measures("day_ahead_prices") if name != zone
    ]
    spreads = materialize(
        catalog.latest("day_ahead_prices").select(
            "market_id",
            month_start(F.col("start_ts")).alias("month"),
            *[(F.col(name) - F.col(zone)).alias(name) for name in other_zones],
        )
    )
    summaries = [
        F.struct(
            F.count(name).alias("n"),
            F.avg(name).alias("mean_spread"),
            F.lit(None).cast("double").alias("median_spread"),
            F.stddev_samp(name).alias("sd_spread"),
            F.max(F.abs(name)).alias("max_abs_spread"),
            F.avg((F.col(name) == 0).cast("double")).alias("equal_share"),
        ).alias(name)
        for name in other_zones
    ]
    keys = ["market_id", "month"]
    return (
        group_medians(spreads, keys, other_zones, beside=summaries)
        .withColumns(
            {
                name: F.col(name).withField("median_spread", F.col(median_name(name)))
                for name in other_zones
            }
        )
        .unpivot(keys, other_zones, "zone", "summary")
        .select(*keys, "zone", "summary.*")
        .filter(F.col("n") > 0)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tails of every zone's price per market.

    Uses a single pass with bounded-size mergeable sketches, for when exact medians are too costly.
    """
    catalog = Catalog(spark, data_dir)
    zones = catalog.measures("day_ahead_prices")
    summaries = [
        F.struct(
            F.count(zone).alias("n"),
            F.min(zone).alias("min_price"),
            F.max(zone).alias("max_price"),
            F.percentile_approx(
                zone, list(QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("cuts"),
        ).alias(zone)
        for zone in zones
    ]
    return (
        catalog.typed("day_ahead_prices")
        .groupBy("market_id")
        .agg(*summaries)
        .unpivot("market_id", zones, "zone", "summary")
        .select("market_id", "zone", "summary.*")
        .filter(F.col("n") > 0)
        .withColumns(
            {name: F.col("cuts")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("cuts")
    )


def price_duration_curve(
    spark: SparkSession, data_dir: str, *, zone: str = HOME_ZONE
) -> DataFrame:
    """Return the price met or exceeded in 1, 2, ... 100 percent of hours, per market and year.

    The curve shows how many hours a plant with a given marginal cost would have been in the
    money. Its points are exact prices, not estimates.
    """
    keys = ["market_id", "year"]
    prices = Catalog(spark, data_dir).latest("day_ahead_prices", [zone])
    prices = prices.select(
        "market_id", F.year("start_ts").alias("year"), F.col(zone).alias("price")
    )
    min_percent = F.expr("int(100 * (n - n_through) DIV n) + 1")
    max_percent = F.expr("int(100 * (n - n_below) DIV n)")
    percents = F.explode(
        F.when(min_percent <= max_percent, F.sequence(min_percent, max_percent))
    ).alias("percent_of_hours")
    return rank_distinct_values(prices, keys, "price").select(
        *keys, percents, "n", "price"
    )
