"""Streaming jobs for price features, movement alerts and zone correlations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import percent_change, row_mean, snap_to_zero
from gridtide.functions.frames import ROWS_PER_WEEK, price_history_features
from gridtide.functions.moments import correlation, intercept, slope
from gridtide.functions.movement import (
    BASKET_ZONES,
    FLAT,
    MOVE_THRESHOLD,
    movement_label,
)
from gridtide.functions.periods import HOUR, add_seconds
from gridtide.operators.correlation import compute_target_moments
from gridtide.operators.series import Series
from gridtide.sources.catalog import (
    DELIVERY_ORDER,
    HOME_ZONE,
    INTERVAL_KEY,
    ZONES,
    has_start,
    keep_latest_delivery,
    type_cells,
)
from gridtide.sources.keyed_table import TOMBSTONE, KeyedTable
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.scratch import materialize
from gridtide.streaming.reach import BLOCK_KEY, BlockIndex, block_start
from gridtide.streaming.runner import (
    DEFAULT_BATCHES,
    process_available_batches,
    upsert_available_batches,
    stream_dataset,
)

_DELIVERY_SCHEMA = (
    "area_id LONG, start_ts TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, row_id LONG"
)
_FEATURE_SCHEMA = (
    f"{_DELIVERY_SCHEMA}, block TIMESTAMP_NTZ, price DOUBLE, "
    "mean_24 DOUBLE, mean_168 DOUBLE, volatility_24 DOUBLE, lag_1 DOUBLE, lag_24 DOUBLE"
)
_ALERT_SCHEMA = (
    "area_id LONG, start_ts TIMESTAMP_NTZ, "
    "basket DOUBLE, previous DOUBLE, change_pct DOUBLE, label INT"
)
_RELATION_SCHEMA = (
    "market_id LONG, zone STRING, n LONG, corr DOUBLE, slope DOUBLE, intercept DOUBLE"
)


def stream_price_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zone: str = HOME_ZONE,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert rolling features of each area's latest prices into the ``features`` table.

    A late or corrected price updates every row whose window frame includes it. Only those
    segments of the history are read and rewritten.
    """
    out = OutputFolder(spark, output_dir)
    features = KeyedTable(out, "features", _FEATURE_SCHEMA, INTERVAL_KEY, "block")
    index = BlockIndex(out)

    def update_features(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        blocks_df = index.around(batch_df, ROWS_PER_WEEK, batch_id)
        existing_df = features.lookup(
            blocks_df.select(*BLOCK_KEY), before=batch_id
        ).select(*batch_df.columns)
        latest_df = materialize(
            keep_latest_delivery(batch_df.union(existing_df)).join(blocks_df, BLOCK_KEY)
        )
        recomputed_df = (
            Series.of(latest_df, ["area_id", "stretch"], ["start_ts"])
            .framed(
                ROWS_PER_WEEK,
                lambda window: price_history_features(F.col("price"), window),
            )
            .rows()
        )
        index.record(batch_id, latest_df, counts=F.lit(True))
        features.upsert(batch_id, recomputed_df.filter("is_affected"))

    prices_df = price_stream(out, data_dir, [zone], batches).select(
        *INTERVAL_KEY,
        *DELIVERY_ORDER,
        block_start(F.col("start_ts")).alias("block"),
        F.col(zone).alias("price"),
    )
    process_available_batches(prices_df, features, update_features)
    return features.read().drop(*DELIVERY_ORDER, "block")


def stream_movement_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = MOVE_THRESHOLD,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert sharp hour-over-hour basket price movements into the ``alerts`` table.

    A correction updates or deletes the alerts for its own hour and the following hour.
    """
    out = OutputFolder(spark, output_dir)
    baskets = KeyedTable(
        out, "baskets", f"{_DELIVERY_SCHEMA}, basket DOUBLE", INTERVAL_KEY, "start_ts"
    )
    alerts = KeyedTable(out, "alerts", _ALERT_SCHEMA, INTERVAL_KEY, "start_ts")
    start = F.col("start_ts")
    basket = F.col("basket")
    prev_basket = F.col("previous")

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        lookup_ts = F.explode(
            F.array(add_seconds(start, -HOUR), start, add_seconds(start, HOUR))
        )
        existing_df = baskets.lookup(
            batch_df.select("area_id", lookup_ts.alias("start_ts")), before=batch_id
        )
        batch_df = batch_df.withColumn("is_new", F.lit(True))
        existing_df = existing_df.withColumn("is_new", F.lit(False))
        latest_df = materialize(keep_latest_delivery(batch_df.unionByName(existing_df)))
        baskets.upsert(batch_id, latest_df.filter("is_new"))

        prev_hour_df = latest_df.select(
            "area_id", add_seconds(start, HOUR), basket, "is_new"
        )
        prev_hour_df = prev_hour_df.toDF(*INTERVAL_KEY, "previous", "follows_new")
        movements_df = (
            latest_df.join(prev_hour_df, list(INTERVAL_KEY))
            .filter(F.col("is_new") | F.col("follows_new"))
            .withColumn("change_pct", percent_change(basket, prev_basket))
            .withColumn("label", movement_label(basket, prev_basket, threshold))
        )
        is_flat = F.col("label") == FLAT
        active_alerts_df = alerts.lookup(
            latest_df.select(*INTERVAL_KEY), before=batch_id
        )
        retracted_df = movements_df.filter(is_flat).join(
            active_alerts_df, list(INTERVAL_KEY), "semi"
        )
        changes_df = movements_df.filter(~is_flat).unionByName(retracted_df)
        alerts.upsert(batch_id, changes_df.withColumn(TOMBSTONE, is_flat))

    prices_df = price_stream(out, data_dir, BASKET_ZONES, batches).select(
        *INTERVAL_KEY,
        *DELIVERY_ORDER,
        snap_to_zero(row_mean(BASKET_ZONES)).alias("basket"),
    )
    process_available_batches(prices_df, alerts, update_alerts)
    return alerts.read()


def stream_zone_correlation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    zone: str = HOME_ZONE,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Compute each other zone's correlation and linear regression against ``zone``, per market.

    Results are upserted into ``relations``. The streaming state holds only a few running moments
    per market and zone, so each row is read once.
    """
    out = OutputFolder(spark, output_dir)
    correlations = KeyedTable(out, "relations", _RELATION_SCHEMA, ["market_id", "zone"])
    prices_df = type_cells(stream_dataset(out, data_dir, "day_ahead_prices", batches))
    updates_df = (
        compute_target_moments(
            prices_df, ["market_id"], zone, [name for name in ZONES if name != zone]
        )
        .withColumns(
            {
                "zone": F.col("name"),
                "corr": correlation(),
                "slope": slope(),
                "intercept": intercept(),
            }
        )
        .select(*correlations.columns)
    )
    upsert_available_batches(updates_df, correlations, "update")
    return correlations.read()


def price_stream(
    out: OutputFolder, data_dir: str, zones: Sequence[str], batches: int
) -> DataFrame:
    """Return a stream of typed price rows that have a valid start timestamp."""
    raw_df = stream_dataset(out, data_dir, "day_ahead_prices", batches)
    return type_cells(raw_df, zones).filter(has_start())
