"""Streaming job that classifies hourly price movements as prices arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import row_non_null_count
from gridtide.functions.movement import BASKET_ZONES
from gridtide.functions.names import double_columns_ddl
from gridtide.functions.periods import (
    HOUR,
    hour_start,
    add_seconds,
    timestamp_ntz_literal,
)
from gridtide.models.classifier import SINGLE, Classifier, lasting
from gridtide.operators.resampling import fill_missing_periods, mean_aggregates
from gridtide.plans.movement.classifying import SCORING_START
from gridtide.plans.movement.examples import (
    EXAMPLE_KEY,
    FEATURE_BINS,
    FEATURES,
    ROLLING_PERIODS,
    basket_periods,
    build_examples,
    featured_series,
)
from gridtide.sources.catalog import Catalog
from gridtide.sources.keyed_table import KeyedTable
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.scratch import materialize
from gridtide.streaming.prices import price_stream
from gridtide.streaming.reach import BLOCK_KEY, BlockIndex, block_start
from gridtide.streaming.runner import DEFAULT_BATCHES, process_available_batches

_HOUR_KEY_SCHEMA = "area_id LONG, period TIMESTAMP_NTZ"
_MEAN_SCHEMA = (
    f"{_HOUR_KEY_SCHEMA}, block TIMESTAMP_NTZ, {double_columns_ddl(BASKET_ZONES)}"
)
_PREDICTION_SCHEMA = (
    f"{_HOUR_KEY_SCHEMA}, {double_columns_ddl(FEATURES)}, label INT, prediction INT"
)


def stream_score_movements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    start: str = SCORING_START,
    rounds: int = 100,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Score every hour from ``start`` onward with a saved model and upsert into ``predictions``.

    Hours whose features are changed by late or duplicate prices are rescored. Without a
    ``model_dir``, the first run trains a model on the earlier hours and saves it as ``model``.
    """
    out = OutputFolder(spark, output_dir)
    in_scoring_range = F.col("period") >= timestamp_ntz_literal(start)
    if model_dir is None and not Classifier.is_saved(spark, out.path("model")):
        # Features are backward-looking, so the scoring range can be filtered out first.
        history_df = basket_periods(Catalog(spark, data_dir), ["hour"]).filter(
            ~in_scoring_range
        )
        train_df = materialize(build_examples(history_df, ["hour"]))
        settings = lasting(SINGLE, rounds)
        trained_model = Classifier.train(
            train_df, EXAMPLE_KEY, FEATURE_BINS["hour"], settings=settings
        )
        trained_model.save(spark, out.path("model"))
    model = Classifier.load(spark, model_dir or out.path("model"))

    hourly_means = KeyedTable(out, "hourly_means", _MEAN_SCHEMA, EXAMPLE_KEY, "block")
    predictions = KeyedTable(
        out, "predictions", _PREDICTION_SCHEMA, EXAMPLE_KEY, "period"
    )
    index = BlockIndex(out)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        blocks_df = index.around(
            hourly_means.upsert(batch_id, batch_df), ROLLING_PERIODS["hour"], batch_id
        )
        means_df = hourly_means.lookup(
            blocks_df.select(*BLOCK_KEY), before=batch_id + 1
        )
        hourly_df = materialize(means_df.join(blocks_df, BLOCK_KEY))
        # Count only hours with a price toward the affected range; the rest are forward-filled.
        index.record(batch_id, hourly_df, counts=row_non_null_count(BASKET_ZONES) > 0)
        predictions.upsert(
            batch_id,
            model.predict(_recompute_examples(hourly_df, timestamp_ntz_literal(start))),
        )

    updates_df = (
        price_stream(out, data_dir, BASKET_ZONES, batches)
        .groupBy("area_id", hour_start(F.col("start_ts")).alias("period"))
        .agg(*mean_aggregates(BASKET_ZONES))
        .withColumn("block", block_start(F.col("period")))
    )
    process_available_batches(updates_df, predictions, score_batch, "update")
    return predictions.read()


def _recompute_examples(hours: DataFrame, start: Column) -> DataFrame:
    """Rebuild each segment's examples from ``start`` onward, excluding lookback-only hours.

    The earliest input needed is the last price before the window frame that ends at ``start``.
    """
    keys = ["area_id", "stretch"]
    period = F.col("period")
    is_before_frame = period <= add_seconds(start, -ROLLING_PERIODS["hour"] * HOUR)
    bounds_df = materialize(
        hours.groupBy(keys).agg(
            F.max(F.when(~F.col("is_affected"), period)).alias("lead_in"),
            F.max(
                F.when(is_before_frame & (row_non_null_count(BASKET_ZONES) > 0), period)
            ).alias("first_needed"),
            F.max(period >= start).alias("is_needed"),
        )
    ).filter("is_needed")
    input_df = hours.join(bounds_df, keys).filter(
        period >= F.coalesce("first_needed", period)
    )
    input_df = materialize(input_df.select(*keys, "period", *BASKET_ZONES))
    grid_df = fill_missing_periods(input_df, keys, "period", HOUR).withColumn(
        "grain", F.lit("hour")
    )
    examples_df = featured_series(grid_df, keys, ["hour"]).rows().join(bounds_df, keys)
    return examples_df.filter(
        (period >= start) & F.coalesce(period > F.col("lead_in"), F.lit(True))
    )
