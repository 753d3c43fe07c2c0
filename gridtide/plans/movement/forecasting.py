"""Next-hour price movement forecasts, always evaluated on data after the training period."""

from collections.abc import Sequence
from dataclasses import asdict
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.periods import HOUR, add_seconds, timestamp_ntz_literal
from gridtide.models.boosting import BOOSTER_A, BoosterSettings, EarlyStopping
from gridtide.models.classifier import Classifier
from gridtide.operators.columns import union_all
from gridtide.operators.ranks import rank_distinct_values
from gridtide.operators.sampling import TEST_SHARE
from gridtide.plans.movement.evaluation import (
    predict_test_rows,
    store_metrics,
    store_predictions,
)
from gridtide.plans.movement.examples import (
    EXAMPLE_KEY,
    FEATURES,
    basket_periods,
    featured_series,
)
from gridtide.session import run_concurrently
from gridtide.sources.catalog import Catalog
from gridtide.sources.outputs import OutputFolder
from gridtide.sources.scratch import materialize

FOLD_STARTS = ("2024-01-01", "2024-07-01", "2025-01-01")

FORECAST_BINS = dict.fromkeys(FEATURES, 255)


def forecast_next_movement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    depth: int = BOOSTER_A.depth,
    rate: float = BOOSTER_A.rate,
    rounds: int = BOOSTER_A.rounds,
    patience: int | None = None,
) -> DataFrame:
    """Forecast the next hour's price movement and evaluate on the latest 20% of examples.

    If ``patience`` is set, boosting stops early after that many consecutive rounds without
    improvement. Writes ``model``, ``predictions`` and ``metrics``.
    """
    output = OutputFolder(spark, output_dir)
    examples = next_hour_examples(Catalog(spark, data_dir))
    examples = examples.withColumn("is_test", is_in_holdout(examples))
    settings = BoosterSettings(depth, rate, rounds)
    early_stopping = EarlyStopping(patience) if patience else None
    model = _train(examples.filter(~F.col("is_test")), settings, early_stopping)
    model.save(spark, output.path("model"))
    predictions = predict_test_rows(model, examples).select(
        *EXAMPLE_KEY, "target", "is_test", "prediction"
    )
    return store_predictions(output, predictions, "target")


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fold_starts: Sequence[str] = FOLD_STARTS,
    depth: int = BOOSTER_A.depth,
    rate: float = BOOSTER_A.rate,
    rounds: int = BOOSTER_A.rounds,
) -> DataFrame:
    """Backtest the forecast, retraining on all data available at the start of each fold.

    Writes ``fold-<n>`` as each fold finishes, then per-fold ``metrics``. A restart with the same
    dates and settings reuses completed folds.
    """
    output = OutputFolder(spark, output_dir)
    settings = BoosterSettings(depth, rate, rounds)
    fold_configs = {
        fold: {"start": start, "end": end, "settings": asdict(settings)}
        for fold, (start, end) in enumerate(
            zip(fold_starts, [*fold_starts[1:], None]), start=1
        )
    }
    pending_folds = [
        fold
        for fold, config in fold_configs.items()
        if output.read_note(f"fold-{fold}") != config
    ]
    examples = next_hour_examples(Catalog(spark, data_dir)) if pending_folds else None

    def run_fold(fold: int) -> None:
        period = F.col("period")
        start = fold_configs[fold]["start"]
        end = fold_configs[fold]["end"]
        train_df = examples.filter(
            period < add_seconds(timestamp_ntz_literal(start), -HOUR)
        )
        test_df = examples.filter(period >= timestamp_ntz_literal(start))
        if end:
            test_df = test_df.filter(period < timestamp_ntz_literal(end))
        model = _train(train_df, settings)
        metadata_columns = [
            F.lit(fold).alias("fold"),
            F.lit(model.n_fitted).cast("long").alias("n_train"),
        ]
        predictions = model.predict(test_df)
        output.write_note(f"fold-{fold}", {})
        output.store(
            f"fold-{fold}",
            predictions.select(*EXAMPLE_KEY, *metadata_columns, "target", "prediction"),
        )
        output.write_note(f"fold-{fold}", fold_configs[fold])

    run_concurrently(spark, run_fold, pending_folds)
    all_predictions = union_all(output.load(f"fold-{fold}") for fold in fold_configs)
    store_metrics(output, all_predictions, "target", ["fold"])
    return all_predictions


def next_hour_examples(catalog: Catalog) -> DataFrame:
    """Materialize hourly examples that have a next hour, using its label as their ``target``."""
    columns_to_lag = ["period", *FEATURES]

    def lag_features(window: WindowSpec) -> dict[str, Column]:
        return {"before": F.lag(F.struct(*columns_to_lag)).over(window)}

    series = featured_series(basket_periods(catalog, ["hour"]), grains=["hour"])
    lagged_df = series.framed(1, lag_features).rows()
    examples = lagged_df.selectExpr("area_id", "before.*", "label AS target")
    return materialize(examples.dropna(subset="period"))


def period_quantiles(
    examples: DataFrame, quantiles: Sequence[Fraction]
) -> list[Column]:
    """Return the first period at which the cumulative share of examples reaches each quantile."""
    conditions = [
        F.col("n_through") * q.denominator >= F.col("n") * q.numerator
        for q in quantiles
    ]
    cutoff_exprs = [
        F.min(F.when(condition, F.col("period"))).cast("string")
        for condition in conditions
    ]
    return [
        timestamp_ntz_literal(cutoff)
        for cutoff in rank_distinct_values(examples, [], "period")
        .agg(*cutoff_exprs)
        .first()
    ]


def is_in_holdout(examples: DataFrame) -> Column:
    """Return a predicate matching examples after the 80th percentile of ``period``."""
    (cutoff,) = period_quantiles(examples, [1 - TEST_SHARE])
    return F.col("period") > cutoff


def _train(
    examples: DataFrame,
    settings: BoosterSettings,
    early_stopping: EarlyStopping | None = None,
) -> Classifier:
    return Classifier.train(
        examples,
        EXAMPLE_KEY,
        FORECAST_BINS,
        "target",
        {"a": settings},
        stopping=early_stopping,
    )
