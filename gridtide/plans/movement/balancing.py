"""Class balancing for the hourly price movement examples."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.functions.draws import DEFAULT_SEED
from gridtide.models.scaling import Scaler
from gridtide.operators.neighbours import nearest_in_class, neighbour_name
from gridtide.operators.oversampling import oversample
from gridtide.plans.movement.examples import EXAMPLE_KEY, FEATURES, hourly_examples
from gridtide.sources.catalog import Catalog
from gridtide.sources.scratch import materialize


def same_class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours in the same class for each scaled hourly example."""
    neighbours = nearest_in_class(
        _load_scaled_hourly_examples(spark, data_dir), EXAMPLE_KEY, FEATURES
    )
    return neighbours.select(
        *EXAMPLE_KEY,
        "neighbour_no",
        "label",
        *map(neighbour_name, EXAMPLE_KEY),
        "distance"
    )


def oversample_movement_classes(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Oversample the minority classes of the scaled hourly examples using SMOTE interpolation."""
    return oversample(
        _load_scaled_hourly_examples(spark, data_dir), EXAMPLE_KEY, FEATURES, seed=seed
    )


def _load_scaled_hourly_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = materialize(hourly_examples(Catalog(spark, data_dir)))
    return Scaler.fit(examples, FEATURES).apply(examples)
