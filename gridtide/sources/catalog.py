"""Catalog of a market's ten interval datasets.

A dataset is a table of string values with one row per export line. `Catalog` looks it up by name
in a data folder and exposes progressively cleaner views: `raw`, `typed`, `timed` and `latest`.
"""

import threading
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.cells import parse_number, parse_number_columns, parse_time
from gridtide.functions.names import PRICE_UNIT, measure_name, quoted
from gridtide.operators.cleaning import evaluate_once, keep_latest
from gridtide.operators.columns import require_non_empty, require_columns
from gridtide.sources import export_folders, filesystem
from gridtide.sources.csv_tables import SOURCE_COLUMNS, read_columns
from gridtide.sources.outputs import from_records
from gridtide.sources.scratch import materialize

HOME_ZONE = "germany"
ZONES = (
    "germany",
    "belgium",
    "france",
    "netherlands",
    "switzerland",
    "austria",
    "denmark",
    "norway",
    "sweden",
    "poland",
    "czechia",
    "hungary",
)
SOURCES = (
    "biomass",
    "hydropower",
    "wind_offshore",
    "wind_onshore",
    "photovoltaics",
    "other_renewable",
    "nuclear",
    "lignite",
    "hard_coal",
    "fossil_gas",
    "pumped_storage",
    "other_conventional",
)
WEATHER_SOURCES = ("wind_offshore", "wind_onshore", "photovoltaics")
BORDERS = ("netherlands", "france", "switzerland", "austria")
DIRECTIONS = ("export", "import")
FLOWS = (
    "net_export",
    *(f"{border}_{direction}" for border in BORDERS for direction in DIRECTIONS),
)

# Deduplication key (one interval of one area), and the ordering that picks its latest delivery.
INTERVAL_KEY = ("area_id", "start_ts")
DELIVERY_ORDER = ("received_at", "row_id")

_METADATA_COLUMNS = ("row_id", "market_id", "area_id", "received_at")
_TIME_COLUMNS = ("start_date", "end_date", "start_ts", "end_ts")

# Below this file size, repartitioning costs more than it saves.
_REPARTITION_MIN_BYTES = 512 << 10
# Above this number of measures, parsing uses `parse_number_columns`.
_FEW_MEASURES = 3

Measures = Sequence[str] | None


@dataclass(frozen=True)
class Dataset:
    """A dataset definition: the substrings that identify its export files, and its usual measures.

    In an export, the measures are the columns whose header contains ``unit_mark``.
    """

    file_marks: tuple[str, ...]
    measures: tuple[str, ...]
    unit_mark: str = "["

    @property
    def schema(self) -> str:
        """The raw schema as a DDL string, as required for streaming reads."""
        string_fields = ", ".join(
            f"{name} STRING" for name in ("start_date", "end_date", *self.measures)
        )
        return f"row_id LONG, market_id LONG, area_id LONG, {string_fields}, received_at TIMESTAMP_NTZ"


DATASETS = {
    "day_ahead_prices": Dataset(("Day-ahead_prices",), ZONES, PRICE_UNIT),
    "actual_consumption": Dataset(
        ("Actual_consumption",), ("grid_load", "residual_load", "pumped_storage")
    ),
    "forecast_consumption": Dataset(
        ("Forecasted_consumption",), ("grid_load", "residual_load")
    ),
    "actual_generation": Dataset(("Actual_generation",), ("total", *SOURCES)),
    "forecast_generation": Dataset(
        ("Forecasted_generation",),
        (*WEATHER_SOURCES, "other_renewable", "other_conventional"),
    ),
    "physical_flows": Dataset(("physical_flows",), FLOWS),
    "scheduled_exchanges": Dataset(("Scheduled_commercial_exchanges",), FLOWS),
    "balancing_energy": Dataset(
        ("Balancing_energy",),
        ("volume_up", "volume_down", "balancing_price", "net_income"),
    ),
    "operator_costs": Dataset(
        ("Operator_costs", "Costs_of"),
        ("balancing_services", "network_security", "countertrading"),
    ),
    "installed_capacity": Dataset(("Installed_",), SOURCES),
}


class Catalog:
    """Provides access to the datasets in a data folder.

    A dataset is read from the Parquet table ``<name>.parquet``, falling back to the CSV exports
    whose names contain one of its ``file_marks``. Exports are treated as one market, with one area
    per numbered subfolder; see `gridtide.sources.export_folders`. Their headers may differ.

    Views take the measures that a job needs, so that only those are scanned and parsed. The
    default is every measure in the table.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, absent_is_empty: bool = False
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._absent_is_empty = absent_is_empty
        self._listing = threading.Lock()
        self._tables: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        """Return the dataset as delivered, with its values as unparsed strings."""
        if name not in DATASETS:
            raise KeyError(
                f"Unknown dataset {name!r}; choose from {', '.join(DATASETS)}"
            )
        if name not in self._tables:
            path = table_path(self.data_dir, name)
            table_exists = filesystem.exists(self.spark, path)
            self._tables[name] = (
                self.spark.read.parquet(path) if table_exists else self._csv(name)
            )
        return self._tables[name]

    def measures(self, name: str) -> list[str]:
        """Return the dataset's measure column names, in table order."""
        return get_measure_columns(self.raw(name))

    def cells(self, name: str) -> DataFrame:
        """Return `raw`, repartitioned if needed to parallelize expensive per-row work."""
        return repartition_single_file(
            self.raw(name), table_path(self.data_dir, name), "row_id"
        )

    def typed(
        self, name: str, measures: Measures = None, **derived: Column
    ) -> DataFrame:
        """Return all rows with ``start_ts`` and the measures parsed. See `type_cells`."""
        require_columns(self.raw(name), ["start_date", *(measures or [])], name)
        return type_cells(self.cells(name), measures, **derived)

    def timed(
        self, name: str, measures: Measures = None, **derived: Column
    ) -> DataFrame:
        """Return the `typed` rows with a valid start time, including duplicates and corrections."""
        return self.typed(name, measures, **derived).filter(has_start())

    def latest(
        self, name: str, measures: Measures = None, **derived: Column
    ) -> DataFrame:
        """Deduplicate `timed`, keeping the latest delivery per area and start time."""
        return keep_latest_delivery(self.timed(name, measures, **derived))

    def values(self, name: str, measures: Sequence[str]) -> DataFrame:
        """Select the join key (area and start time) and the measures from `latest`."""
        return self.latest(name, measures).select(*INTERVAL_KEY, *measures)

    def _csv(self, name: str) -> DataFrame:
        dataset = DATASETS[name]
        with self._listing:
            csv_files = filter(export_folders.is_csv, self._exports)
        exports = [
            file
            for file in csv_files
            if any(marker in file.name for marker in dataset.file_marks)
        ]
        if not exports and self._absent_is_empty:
            return from_records(self.spark, [], dataset.schema)
        if not exports:
            raise FileNotFoundError(f"No table or export of {name} in {self.data_dir}")
        if hidden := next(filter(export_folders.is_hidden, exports), None):
            raise ValueError(
                f"Spark skips names like {hidden.path}; refine or rename it first"
            )

        def map_header(header: str) -> str | None:
            is_time = measure_name(header) in ("start_date", "end_date")
            is_measure = (
                dataset.unit_mark in header
                and measure_name(header) not in _METADATA_COLUMNS
            )
            return measure_name(header) if is_time or is_measure else None

        csv_df = read_columns(self.spark, [entry.path for entry in exports], map_header)
        data_df = csv_df.drop(*SOURCE_COLUMNS)
        require_non_empty(
            get_measure_columns(data_df), f"{name} measure ({dataset.unit_mark!r})"
        )
        segments = export_folders.relative_path_segments(
            self.spark, self.data_dir, F.col("_path")
        )
        raw_df = csv_df.select(
            F.col("_serial").alias("row_id"),
            F.lit(1).cast("long").alias("market_id"),
            export_folders.area_from_segments(segments).alias("area_id"),
            *map(quoted, data_df.columns),
            F.col("_modified").alias("received_at"),
        )
        # Materialize so that lines are split only once and row IDs stay stable.
        return materialize(raw_df)

    @cached_property
    def _exports(self) -> list[filesystem.FileStatus]:
        return export_folders.list_exports(self.spark, self.data_dir)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` in a data folder."""
    return filesystem.join_path(data_dir, f"{name}.parquet")


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the measure column names of a raw or typed dataset."""
    return [
        name for name in df.columns if name not in (*_METADATA_COLUMNS, *_TIME_COLUMNS)
    ]


def type_cells(
    raw: DataFrame, measures: Measures = None, **derived: Column
) -> DataFrame:
    """Parse the start time and measures of a raw batch or streaming DataFrame.

    ``derived`` defines additional columns computed from the raw strings, such as `end_time`.
    """
    measures = get_measure_columns(raw) if measures is None else measures
    # Parse the start time first, so that rows filtered out on it skip the remaining parsing.
    df = raw.select("*", evaluate_once({"start_ts": parse_time("start_date")}))
    if len(measures) > _FEW_MEASURES:
        df = df.select(
            "*", evaluate_once(derived | {"_numbers": parse_number_columns(measures)})
        )
        measure_exprs = [
            f"get(_numbers, {i}) AS {quoted(name)}" for i, name in enumerate(measures)
        ]
        return df.selectExpr(*_METADATA_COLUMNS, "start_ts", *derived, *measure_exprs)
    parsed = derived | {name: parse_number(name) for name in measures}
    return df.select(
        *_METADATA_COLUMNS, "start_ts", *([evaluate_once(parsed)] if parsed else [])
    )


def end_time() -> Column:
    """Parse the ``end_date`` of a raw row as a timestamp."""
    return parse_time("end_date")


def has_start() -> Column:
    """Return whether a typed row has a non-null start time."""
    return F.col("start_ts").isNotNull()


def keep_latest_delivery(timed_df: DataFrame) -> DataFrame:
    """Keep the latest received row per area and start time, breaking ties by highest ``row_id``."""
    return keep_latest(timed_df, INTERVAL_KEY, DELIVERY_ORDER)


def repartition_single_file(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition by ``key`` if the table is one large file with too few row groups for the cores."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    is_large_file = filesystem.file_size(spark, path) > _REPARTITION_MIN_BYTES
    if is_large_file and filesystem.count_row_groups(spark, path) <= cores // 2:
        return df.repartition(cores, key)
    return df
