"""Document quality scoring using kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, NIPS 2007) approximate a Gaussian kernel with a
fixed-size linear model. Each partition computes partial sums of the ridge normal equations, so the
fit covers all labelled rows in one pass and only the summed equations are collected. Isotonic
regression then calibrates the ridge scores to probabilities. It is fitted on leave-one-out scores,
which have a closed form for ridge regression, so no holdout set is needed.
"""

import math
import operator
import string
from collections.abc import Iterator
from dataclasses import asdict, astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.draws import DEFAULT_SEED
from gridtide.llm.batches import iter_text_bytes
from gridtide.llm.expressions import text
from gridtide.llm.tables import materialize, with_computed
from gridtide.sources import filesystem

THRESHOLD = 0.3

_SENTENCE_PUNCTUATION = ".,;:?"
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "sentence_mark_share": _SENTENCE_PUNCTUATION,
    "symbol_share": set(string.punctuation) - set(_SENTENCE_PUNCTUATION),
}
STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "vocabulary_growth",
    "stutter_share",
    "repeated_line_share",
    "finished_line_share",
    *_BYTE_CLASSES,
)

_IN_CLASS = np.array(
    [[chr(code) in chars for code in range(256)] for chars in _BYTE_CLASSES.values()]
)
# For calibration, ridge scores are clipped to [0, 1] and quantized into this many steps.
_CALIBRATION_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model. Input standardization is built into the frequencies and phases."""

    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1 for a column of `document_statistics`."""
        frequencies, phases, weights, ridge_scores, probabilities = astuple(self)

        @F.arrow_udf("double")
        def calibrated_score(batch: pa.Array) -> pa.Array:
            raw_scores = _fourier_features(batch, frequencies, phases) @ weights
            return pa.array(np.interp(raw_scores, ridge_scores, probabilities).round(9))

        return calibrated_score(statistics)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        arrays = {name: values.tolist() for name, values in asdict(self).items()}
        filesystem.write_note(spark, path, arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by `save`."""
        arrays = filesystem.read_note(spark, path)
        if arrays is None:
            raise FileNotFoundError(f"No quality model at {path}")
        return cls(**{name: np.array(values) for name, values in arrays.items()})


def classify_quality(
    docs: DataFrame, labels: DataFrame, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Fit a model on ``labels`` and return ``doc_id``, ``score`` and ``predicted`` for every row.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1; pass only the training rows. A score
    depends only on the text, and ``predicted`` is 1 if the score is at least ``threshold``.

    Null text is treated as empty. Null labels and labels with no matching document are ignored,
    and multiple labels for one id are averaged. Duplicate rows get identical scores; rows with a
    null id are scored but excluded from training. Without labels every score is 0.5, and empty
    input gives empty output. Texts are never truncated, and other columns are ignored.
    """
    doc_stats = materialize(
        docs.select("doc_id", document_statistics(text()).alias("statistics"))
    )
    mean_labels = materialize(
        labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    )
    model = fit_quality_model(doc_stats.join(mean_labels, "doc_id"))
    scored = with_computed(doc_stats, {"score": model.score(F.col("statistics"))})
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select("doc_id", "score", predicted.alias("predicted"))


def document_statistics(texts: Column) -> Column:
    """Compute the `STATISTICS` of each full text as an array. Texts must be non-null."""

    def compute_statistics(content: bytes) -> list[float]:
        words = content.split()
        lines = list(filter(None, map(bytes.strip, content.split(b"\n"))))
        n_bytes, n_words, n_lines = (
            max(1, len(parts)) for parts in (content, words, lines)
        )
        byte_counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
        return [
            math.log1p(len(words)),
            math.log(n_bytes / n_words),
            math.log(n_words / n_lines),
            math.log1p(len(set(words))) / math.log1p(n_words),
            sum(map(operator.eq, words, words[1:])) / n_words,
            (len(lines) - len(set(lines))) / n_lines,
            sum(line.endswith((b".", b"?")) for line in lines) / n_lines,
            *(_IN_CLASS @ byte_counts / n_bytes).tolist(),
        ]

    @F.arrow_udf("ARRAY<DOUBLE>")
    def text_statistics(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(compute_statistics, iter_text_bytes(batch)), pa.list_(pa.float64())
        )

    return text_statistics(texts)


def fit_quality_model(
    examples: DataFrame,
    *,
    n_features: int = 256,
    bandwidth: float = math.sqrt(len(STATISTICS)),
    penalty: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a model on every row that has ``statistics`` and a non-null ``label`` in [0, 1].

    ``bandwidth`` is the kernel width in standard deviations of the statistics.
    """
    examples = materialize(
        examples.selectExpr("statistics", "double(label) AS label").dropna()
    )
    frequencies, phases = _sample_fourier_parameters(
        examples, n_features, bandwidth, seed
    )
    equations = _normal_equations(examples, frequencies, phases)
    # The last feature is the intercept, which is effectively unregularized.
    penalties = np.diag([penalty] * n_features + [1e-6])
    # Use eigendecomposition: OpenBLAS's threaded LU can hang in a process that has forked the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1] + penalties)
    inverse = eigenvectors / eigenvalues @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    @F.arrow_udf("double")
    def leave_one_out_score(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        features = _fourier_features(statistics, frequencies, phases)
        leverage = ((features @ inverse) * features).sum(axis=1)
        scores = (features @ weights - leverage * labels.to_numpy()) / (1 - leverage)
        return pa.array(scores.clip(0, 1))

    score_bin = (
        F.round(leave_one_out_score("statistics", "label") * _CALIBRATION_STEPS)
        / _CALIBRATION_STEPS
    )
    bins = examples.select(score_bin.alias("step"), "label").groupBy("step")
    bin_stats = sorted(bins.agg(F.avg("label"), F.count("*")).collect()) or [
        (0.5, 0.5, 1)
    ]
    return QualityModel(
        frequencies, phases, weights, *fit_isotonic(*np.array(bin_stats).T)
    )


def fit_isotonic(
    scores: np.ndarray, means: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over ascending scores and return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for pool in np.array([scores * counts, means * counts, counts]).T:
        while pools and pools[-1][1] * pool[2] > pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, sizes = np.array(pools).T
    return score_sums / sizes, label_sums / sizes


def _sample_fourier_parameters(
    examples: DataFrame, n_features: int, bandwidth: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    stat_cols = [F.col("statistics")[index] for index in range(len(STATISTICS))]
    moments = examples.agg(
        F.array(*map(F.avg, stat_cols)), F.array(*map(F.stddev_pop, stat_cols))
    )
    mean, stddev = np.nan_to_num(np.array(tuple(moments.first()), float))
    scale = bandwidth * np.where(stddev > 1e-9, stddev, 1.0)
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(size=(len(STATISTICS), n_features)) / scale[:, None]
    return frequencies, rng.uniform(0, 2 * math.pi, n_features) - mean @ frequencies


def _fourier_features(
    batch: pa.Array, frequencies: np.ndarray, phases: np.ndarray
) -> np.ndarray:
    """Compute features whose dot products approximate the kernel, plus a final intercept column."""
    statistics = batch.flatten().to_numpy().reshape(len(batch), len(frequencies))
    features = np.cos(statistics @ frequencies + phases) * math.sqrt(2 / len(phases))
    return np.column_stack([features, np.ones(len(batch))])


def _normal_equations(
    examples: DataFrame, frequencies: np.ndarray, phases: np.ndarray
) -> np.ndarray:
    """Compute the Gram matrix ``X.T @ X`` with ``X.T @ y`` appended as the last column."""
    shape = (len(phases) + 1, len(phases) + 2)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            features = _fourier_features(batch["statistics"], frequencies, phases)
            sums += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        flat_indices = np.flatnonzero(np.triu(sums))
        yield pa.record_batch(
            {"cell": flat_indices, "value": sums.ravel()[flat_indices]}
        )

    partial_sums = examples.mapInArrow(sum_partition, "cell LONG, value DOUBLE")
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    equations = np.zeros(shape)
    equations.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    equations[:, :-1] += np.triu(equations[:, :-1], 1).T
    return equations
