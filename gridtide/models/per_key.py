"""Train a separate classifier for each of a large number of keys in one Spark job.

MLlib distributes a single model's training and would need hundreds of jobs per key. This module
parallelises across keys instead. Duplicate examples, such as those from a long gap in a series,
are aggregated into one weighted row before training. All keys are handled alike, regardless of size.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.models import small_trees
from gridtide.models.binning import WEIGHT
from gridtide.models.boosting import BOOSTER_A, BoosterSettings
from gridtide.operators.columns import extend_schema
from gridtide.operators.groups import join_lookup
from gridtide.session import max_group_rows, shuffle_partitions

_MODEL_SCHEMA = (
    "classes ARRAY<INT>, "
    "trees ARRAY<STRUCT<features: ARRAY<INT>, thresholds: ARRAY<DOUBLE>, leaves: ARRAY<DOUBLE>>>"
)

# Serialize the tree code with the task closure so executors do not need this package installed.
cloudpickle.register_pickle_by_value(small_trees)


def fit_per_key(
    examples: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    settings: BoosterSettings = BOOSTER_A,
    label: str = "label",
) -> DataFrame:
    """Fit a model per key and return one row for each, with its observed ``classes`` and ``trees``."""
    keys, features = list(keys), list(features)
    params = {"depth": settings.depth, "rate": settings.rate, "rounds": settings.rounds}

    def fit(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        # Sort the rows so that training is deterministic across runs.
        group = group.sort_values([*features, label])
        arrays = (group[name].to_numpy() for name in (features, label, WEIGHT))
        return pd.DataFrame([dict(zip(keys, key)) | small_trees.fit(*arrays, **params)])

    weighted_examples = examples.groupBy(*keys, *features, label).agg(
        F.count("*").alias(WEIGHT)
    )
    # These partitions are small but compute-heavy, so adaptive execution must not coalesce them.
    n_partitions = shuffle_partitions(examples.sparkSession)
    return (
        weighted_examples.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInPandas(fit, extend_schema(examples.select(*keys), _MODEL_SCHEMA))
    )


def predict_per_key(
    df: DataFrame, models: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Add a ``prediction`` from the model for each row's key, or null if the key has no model.

    Large keys are salted, and the model is replicated to each salt bucket.
    """
    keys, features = list(keys), list(features)

    def predict(group: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        if model.empty or group.empty:
            return group.assign(prediction=None)
        classes = model["classes"].iloc[0]
        trees = model["trees"].iloc[0]
        return group.assign(
            prediction=small_trees.predict(classes, trees, group[features].to_numpy())
        )

    n_salts = F.ceil(F.count("*") / max_group_rows(df.sparkSession)).alias("_parts")
    salt_counts = df.groupBy(*keys).agg(n_salts)
    salt = F.pmod(F.xxhash64(*df.columns), "_parts").alias("_part")
    salted_df = join_lookup(df, salt_counts, keys).select(*df.columns, salt)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    replicated_models = models.join(salt_counts, keys).withColumn("_part", all_salts)
    cogrouped = salted_df.groupBy(*keys, "_part").cogroup(
        replicated_models.groupBy(*keys, "_part")
    )
    return cogrouped.applyInPandas(
        predict, extend_schema(salted_df, "prediction INT")
    ).drop("_part")
