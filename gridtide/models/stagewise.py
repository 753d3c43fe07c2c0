"""Stagewise boosting that checkpoints every round, so training can be stopped and resumed.

MLlib cannot resume training a boosted model. Here each round fits one regression tree per class to
the residuals, then writes the trees, the cells' updated scores and finally the loss metrics. Writing
the scores truncates the lineage, and a restart resumes after the last round with saved metrics.
"""

import logging

from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import total
from gridtide.functions.movement import LABELS
from gridtide.models.binning import BIN_NUMBERS, CLASS, WEIGHT, Binning
from gridtide.models.boosting import (
    IS_VALIDATION,
    BoosterSettings,
    EarlyStopping,
    best_class,
    indicator,
    leaf_share,
    score_name,
)
from gridtide.models.growing import ScoredCells, TreeLimits
from gridtide.models.saved_trees import saved_tree
from gridtide.session import run_concurrently
from gridtide.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

CURVE_SCHEMA = "round_no INT, train_loss DOUBLE, validation_loss DOUBLE, validation_accuracy DOUBLE"

_STEP = "_step"


class StagewiseBooster:
    """A booster that starts from uniform class scores and checkpoints its rounds in one folder."""

    def __init__(self, out: OutputFolder):
        self.out = out
        self.curve: list[dict] = []
        while metrics := out.read_note(f"{_round_folder(len(self.curve))}/losses"):
            self.curve.append(metrics)

    @property
    def best_round(self) -> int:
        """The round with the lowest validation loss; ties go to the earliest round."""
        return min(self.curve, key=lambda metrics: metrics["validation_loss"] or 0.0)[
            "round_no"
        ]

    def start(
        self, examples: DataFrame, binning: Binning, target: str, is_validation: Column
    ) -> None:
        """Bin the examples into cells and checkpoint them as round 0."""
        self.out.write_note("bins", binning.edges)
        with binning.cells(examples, target, **{IS_VALIDATION: is_validation}) as cells:
            self._record(_with_uniform_scores(cells.drop(BIN_NUMBERS)), rate=0.0)

    def has_stalled(self, early_stopping: EarlyStopping) -> bool:
        """Return whether to stop early. Always true if the training or validation set is empty."""
        if None in self.curve[0].values():
            return True
        return early_stopping.has_stalled(
            [metrics["validation_loss"] for metrics in self.curve]
        )

    def add_round(self, settings: BoosterSettings) -> None:
        """Fit, checkpoint and evaluate the next round."""
        cells = self.out.load(f"{_round_folder(len(self.curve) - 1)}/cells")
        train_cells = cells.filter(~F.col(IS_VALIDATION))
        limits = TreeLimits(
            settings.depth, leaf_share(settings, self.curve[0]["n_train"])
        )
        limits_by_tree = {(0, label): limits for label in LABELS}
        n_bins = self._binning().max_bins
        with ScoredCells.of(
            train_cells, n_bins, _score_columns(), [F.lit(True)], gather=False
        ) as scored_cells:
            fitted_trees = scored_cells.grow(
                lambda target, scores: target - scores, limits_by_tree
            )

        def save_class_tree(label: int) -> DecisionTreeRegressionModel:
            folder = OutputFolder(
                self.out.spark, self._tree_path(len(self.curve), label)
            )
            params = {"predictionCol": _STEP, "maxDepth": settings.depth}
            return saved_tree(folder, fitted_trees[0, label], params)

        trees = run_concurrently(self.out.spark, save_class_tree, LABELS)
        self._record(_apply_boosting_round(cells, trees, settings.rate), settings.rate)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column using the rounds up to and including `best_round`."""
        scored_df = _with_uniform_scores(self._binning().encode(rows))
        for metrics in self.curve[1 : self.best_round + 1]:
            paths = [self._tree_path(metrics["round_no"], label) for label in LABELS]
            trees = run_concurrently(
                self.out.spark, DecisionTreeRegressionModel.load, paths
            )
            scored_df = _apply_boosting_round(scored_df, trees, metrics["rate"])
        return scored_df.select(
            *rows.columns, best_class(_score_columns()).alias("prediction")
        )

    def _record(self, cells: DataFrame, rate: float) -> None:
        round_no = len(self.curve)
        is_validation = F.col(IS_VALIDATION)
        loss = total(
            (indicator(label) - score) ** 2 for label, score in _score_columns().items()
        )
        is_correct = (best_class(_score_columns()) == F.col(CLASS)).cast("double")

        def weighted_mean(value: Column, condition: Column) -> Column:
            weight = F.when(condition, F.col(WEIGHT))
            return F.sum(weight * value) / F.sum(weight)

        metrics_df = self.out.store(f"{_round_folder(round_no)}/cells", cells).agg(
            F.sum(F.when(~is_validation, F.col(WEIGHT))).alias("n_train"),
            weighted_mean(loss, ~is_validation).alias("train_loss"),
            weighted_mean(loss, is_validation).alias("validation_loss"),
            weighted_mean(is_correct, is_validation).alias("validation_accuracy"),
        )
        metrics = {"round_no": round_no, "rate": rate, **metrics_df.first().asDict()}
        self.out.write_note(f"{_round_folder(round_no)}/losses", metrics)
        self.curve.append(metrics)
        log.info("Boosting: %s", metrics)

    def _binning(self) -> Binning:
        return Binning(self.out.read_note("bins"))

    def _tree_path(self, round_no: int, label: int) -> str:
        return self.out.path(_round_folder(round_no), f"class-{label}")


def _round_folder(round_no: int) -> str:
    return f"round-{round_no:03d}"


def _score_columns() -> dict[int, Column]:
    return {label: F.col(score_name(label)) for label in LABELS}


def _with_uniform_scores(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {score_name(label): F.lit(1 / len(LABELS)) for label in LABELS}
    )


def _apply_boosting_round(
    scored_df: DataFrame, trees: list[DecisionTreeRegressionModel], rate: float
) -> DataFrame:
    for label, tree in zip(LABELS, trees):
        updated_score = F.col(score_name(label)) + rate * F.col(_STEP)
        scored_df = (
            tree.transform(scored_df)
            .withColumn(score_name(label), updated_score)
            .drop(_STEP)
        )
    return scored_df
