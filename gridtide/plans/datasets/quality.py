"""Data quality checks for the interval datasets: invalid timestamps, invalid numbers and gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import select_by_key
from gridtide.functions.cells import (
    MISSING_VALUE_MARKER,
    is_non_finite_text,
    parse_number,
    parse_time,
)
from gridtide.functions.periods import DAY, HOUR, QUARTER_HOUR, to_seconds
from gridtide.operators.columns import union_all
from gridtide.operators.series import Series
from gridtide.sources.catalog import DATASETS, Catalog
from gridtide.sources.outputs import OutputFolder

# Seconds between consecutive start times in a series with no gaps.
EXPECTED_STEPS = {
    "day_ahead_prices": HOUR,
    "actual_consumption": QUARTER_HOUR,
    "actual_generation": QUARTER_HOUR,
    "physical_flows": QUARTER_HOUR,
}


class UnreadableTimeError(ValueError):
    """Raised in strict mode when a timestamp cannot be parsed."""


def strict_time_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    datasets: Sequence[str] = tuple(DATASETS),
    strict: bool = False,
) -> DataFrame:
    """Write all non-null start and end times that cannot be parsed to ``unreadable_times``.

    If ``strict`` is set and any are found, the job fails after writing the report.
    """
    output = OutputFolder(spark, output_dir)
    return quarantine_times(
        Catalog(spark, data_dir), output, datasets, strict, ["start_date", "end_date"]
    )


def quarantine_times(
    catalog: Catalog,
    output: OutputFolder,
    datasets: Sequence[str],
    strict: bool,
    time_cols: Sequence[str] = ("start_date",),
) -> DataFrame:
    """Write unparseable timestamps to a quarantine table; in ``strict`` mode, fail if any exist."""
    raw_times = union_all(
        catalog.raw(name)
        .unpivot(["row_id", "area_id"], list(time_cols), "column_name", "raw_text")
        .withColumn("dataset", F.lit(name))
        for name in datasets
    )
    invalid_df = raw_times.filter(
        F.col("raw_text").isNotNull() & parse_time("raw_text").isNull()
    )
    report = invalid_df.select(
        "dataset", "row_id", "column_name", "area_id", "raw_text"
    )
    quarantined = output.store("unreadable_times", report)
    sample = quarantined.first() if strict else None
    if sample:
        raise UnreadableTimeError(
            f"{sample.dataset}.{sample.column_name} holds {sample.raw_text!r} in row {sample.row_id}; "
            f"all such cells are in {output.path('unreadable_times')}"
        )
    return quarantined


def measure_quality_audit(
    spark: SparkSession, data_dir: str, *, datasets: Sequence[str] = tuple(DATASETS)
) -> DataFrame:
    """Count null, missing-marker, numeric, non-finite and invalid values per market and measure."""
    catalog = Catalog(spark, data_dir)
    raw_values = union_all(
        catalog.cells(name)
        .unpivot("market_id", catalog.measures(name), "measure", "cell")
        .withColumn("dataset", F.lit(name))
        for name in datasets
    )
    raw_text, parsed = F.col("cell"), F.col("number")
    category_counts = {
        "n_null": F.count_if(raw_text.isNull()),
        "n_dash": F.count_if(
            parsed.isNull() & (F.trim(raw_text) == MISSING_VALUE_MARKER)
        ),
        "n_number": F.count(parsed),
        "n_non_finite": F.count_if(parsed.isNull() & is_non_finite_text(raw_text)),
    }
    return (
        raw_values.withColumn("number", parse_number("cell"))
        .groupBy("dataset", "market_id", "measure")
        .agg(
            *[count.alias(name) for name, count in category_counts.items()],
            (F.count("*") - sum(category_counts.values())).alias("n_junk"),
            F.min(parsed).alias("min_value"),
            F.max(parsed).alias("max_value"),
        )
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each area's price, load, generation and flow time series."""
    catalog = Catalog(spark, data_dir)
    keys = ["dataset", "area_id"]
    start_times = union_all(
        catalog.timed(name, []).select(
            F.lit(name).alias("dataset"), "area_id", "start_ts"
        )
        for name in EXPECTED_STEPS
    )
    raw_keys = union_all(
        catalog.raw(name).select(F.lit(name).alias("dataset"), "area_id")
        for name in EXPECTED_STEPS
    )
    step_seconds = select_by_key(F.col("dataset"), EXPECTED_STEPS)
    elapsed_seconds = to_seconds(F.col("start_ts")) - to_seconds(F.col("gap_after"))
    return (
        Series.of(start_times.distinct(), keys, ["start_ts"], sized_by=raw_keys)
        .framed(1, lambda window: {"gap_after": F.lag("start_ts").over(window)})
        .rows()
        .withColumn("missing_steps", F.ceil(elapsed_seconds / step_seconds) - 1)
        .filter(F.col("missing_steps") > 0)
        .select(
            *keys, "gap_after", F.col("start_ts").alias("resumes_at"), "missing_steps"
        )
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay from interval start to first and last delivery, per dataset and market.

    This shows how long a result must be treated as provisional. Delays are in hours and are
    negative for data published before the interval starts.
    """
    catalog = Catalog(spark, data_dir)
    delay = to_seconds(F.col("received_at")) - to_seconds(F.col("start_ts"))
    deliveries = union_all(
        catalog.timed(name, []).withColumn("dataset", F.lit(name))
        for name in EXPECTED_STEPS
    )
    return (
        deliveries.groupBy("dataset", "market_id", "area_id", "start_ts")
        .agg(
            F.count("*").alias("n"),
            F.min(delay).alias("first"),
            F.max(delay).alias("last"),
        )
        .groupBy("dataset", "market_id")
        .agg(
            F.count("*").alias("n_intervals"),
            F.count_if(F.col("first") > DAY).alias("n_over_a_day_late"),
            F.count_if(F.col("n") > 1).alias("n_redelivered"),
            (F.avg("first") / HOUR).alias("mean_first_delay"),
            (F.max("last") / HOUR).alias("max_last_delay"),
        )
    )
