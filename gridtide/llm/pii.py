"""PII detection using weak supervision.

Broad patterns generate candidate spans, and three families of labeling functions vote on each:
regular expressions on its format, gazetteers on its parts, and cue words on its context.
Expectation-maximisation estimates each labeler's accuracy from their agreement. The resulting
labels train the span classifier, which also uses the span's kind and context as features.

Fitting is a single aggregation and detection a single projection, using only built-in functions.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import constant_array
from gridtide.llm.expressions import let, extract_matches, prefix_scan, text
from gridtide.llm.pii_kinds import (
    IMPERSONAL_CUES,
    PII_KINDS,
    PiiKind,
    preceding_cue_pattern,
)
from gridtide.llm.tables import with_computed
from gridtide.llm.weak_supervision import (
    BASE_RATE,
    estimate_accuracies,
    fit_classifier,
    log_odds,
)

# Number of context characters on each side of a span.
_CONTEXT_LENGTH = 48


def _dispatch_by_kind(
    span: Column, attr_name: str, predicate: Callable[..., Column]
) -> Column:
    """Apply ``predicate`` to the named attribute of the span's `PiiKind`; null if it is unset."""
    result = F.when(F.lit(False), False)
    for index, kind in enumerate(PII_KINDS):
        if (attr_value := getattr(kind, attr_name)) is not None:
            result = result.when(span["kind"] == index, predicate(attr_value))
    return result


def _pattern_labeler(
    pattern_attr: str, field: str, vote: int
) -> Callable[[Column], Column]:
    """Build a labeler that casts ``vote`` if the kind's ``pattern_attr`` matches a span field."""
    return lambda span: F.when(
        _dispatch_by_kind(span, pattern_attr, span[field].rlike), vote
    ).otherwise(0)


def _vote_check_digits(span: Column) -> Column:
    is_valid = _dispatch_by_kind(span, "check", lambda check: check(span["value"]))
    return F.coalesce(2 * is_valid.cast("int") - 1, F.lit(0))


def _vote_impersonal_context(span: Column) -> Column:
    in_url = span["before"].rlike(r"://\S*/$")
    return -(
        in_url | span["before"].rlike(preceding_cue_pattern(*IMPERSONAL_CUES))
    ).cast("int")


LABELERS = {
    "regex_usual_form": _pattern_labeler("usual_form", "value", 1),
    "regex_check_digits": _vote_check_digits,
    "gazetteer_start": _pattern_labeler("known_start", "value", 1),
    "gazetteer_end": _pattern_labeler("known_end", "value", 1),
    "gazetteer_ruled_out": _pattern_labeler("ruled_out", "value", -1),
    "context_cue": _pattern_labeler("cue", "before", 1),
    "context_impersonal": _vote_impersonal_context,
}
# Classifier features in addition to the votes, as (span field, pattern) pairs.
PATTERN_FEATURES = {
    "assigned": ("before", r"""[:=] ?["']?$"""),
    "quoted": ("after", "^[\"']"),
    "opens_sentence": ("before", r"(?:^|[.!?] |\n)\z"),
    "closes_clause": ("after", r"^(?:[.,;\n]|$)"),
}


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler accuracies and classifier weights.

    ``weights`` is ordered as `LABELERS` followed by `PATTERN_FEATURES`; ``offsets`` holds one
    intercept per entry in `PII_KINDS`.
    """

    accuracies: dict[str, float]
    weights: list[float]
    offsets: list[float]


def find_personal_data(
    docs: DataFrame, model: PiiModel | None = None, *, threshold: float = 0.5
) -> DataFrame:
    """Add ``spans`` to every row: ``kind``, ``start``, ``end``, ``is_base`` and ``probability``.

    Base spans are e-mail addresses, IPv4 addresses, Luhn-valid card numbers and international
    phone numbers, leftmost and non-overlapping per kind; they are always returned. Other spans are
    included if their probability is at least ``threshold`` under ``model``, which is fitted on
    ``docs`` if omitted. Spans are sorted in `PII_KINDS` order, then by start. Offsets are
    zero-based code points with an exclusive end, and spans of different kinds may overlap.

    Null and empty texts have no spans. Each row is scanned independently and in full, so duplicate
    rows get identical spans, ids may be null, and empty input gives empty output. An existing
    ``spans`` column is overwritten.
    """
    candidates = _candidates_with_votes()
    model = model or _fit(docs, candidates)
    weights = constant_array(model.weights, "double")
    intercepts = constant_array(model.offsets, "double")
    kind_names = F.array(*[F.lit(kind.name) for kind in PII_KINDS])
    base_flags = constant_array([kind.is_base for kind in PII_KINDS], "boolean")

    def classify(span: Column) -> Column:
        terms = F.zip_with(
            span["features"], weights, lambda value, weight: value * weight
        )
        logit = F.aggregate(
            terms, F.get(intercepts, span["kind"]), lambda acc, term: acc + term
        )
        is_base = F.get(base_flags, span["kind"])
        return F.struct(
            F.get(kind_names, span["kind"]).alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            is_base.alias("is_base"),
            F.when(is_base, 1.0)
            .otherwise(1 / (1 + F.exp(-logit)))
            .alias("probability"),
        )

    classified = F.transform(candidates, classify)
    detected = F.filter(classified, lambda span: span["probability"] >= threshold)
    return with_computed(docs, {"spans": detected})


def fit_pii_model(docs: DataFrame) -> PiiModel:
    """Fit a model on the votes for all candidate spans in ``docs``, for reuse on other tables."""
    return _fit(docs, _candidates_with_votes())


def redact_spans(texts: Column, spans: Column) -> Column:
    """Replace each span with a ``[KIND]`` placeholder; overlapping spans share one placeholder."""

    def replace_spans(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def render_segment(span: Column, index: Column) -> Column:
            gap = span["start"] - F.get(max_ends, index)
            prefix = F.array_join(F.slice(chars, F.get(max_ends, index) + 1, gap), "")
            return F.when(
                gap >= 0,
                F.concat(prefix, F.lit("["), F.upper(span["kind"]), F.lit("]")),
            )

        tail = F.slice(chars, F.element_at(max_ends, -1) + 1, F.size(chars))
        return F.concat_ws("", F.transform(sorted_spans, render_segment), tail)

    def redact_sorted(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(prefix_scan(sorted_spans["end"], F.greatest), 0)
        inputs = F.struct(
            extract_matches(texts, "(?s).").alias("letters"), max_ends.alias("covered")
        )
        return let(
            inputs,
            lambda args: replace_spans(args["letters"], sorted_spans, args["covered"]),
        )

    spans_by_start = F.array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )
    return F.when(F.size(spans) > 0, let(spans_by_start, redact_sorted)).otherwise(
        texts
    )


def _fit(docs: DataFrame, candidates: Column) -> PiiModel:
    """Fit the model, collecting at most one row per distinct kind and feature vector."""
    spans = docs.select(F.inline(candidates))
    groups = sorted(spans.groupBy("kind", "features").count().collect())
    kinds = np.array([row["kind"] for row in groups], int)
    counts = np.array([row["count"] for row in groups], float)
    n_features = len(LABELERS) + len(PATTERN_FEATURES)
    features = np.array([row["features"] for row in groups], float).reshape(
        -1, n_features
    )

    is_base = np.array([kind.is_base for kind in PII_KINDS])[kinds]
    accuracies, soft_labels = estimate_accuracies(
        features[:, : len(LABELERS)], counts, is_base
    )
    prior_weights = np.concatenate(
        [
            log_odds(accuracies),
            np.zeros(len(PATTERN_FEATURES)),
            np.full(len(PII_KINDS), log_odds(BASE_RATE)),
        ]
    )
    design_matrix = np.hstack([features, np.eye(len(PII_KINDS))[kinds]])
    weights = fit_classifier(
        design_matrix, soft_labels, counts * ~is_base, prior_weights
    ).tolist()
    accuracy_by_labeler = dict(zip(LABELERS, accuracies.tolist()))
    return PiiModel(accuracy_by_labeler, weights[:n_features], weights[n_features:])


def _candidates_with_votes() -> Column:
    """Return the text's candidate spans, each with its kind index, offsets and features."""

    def with_features(span: Column) -> Column:
        votes = [labeler(span) for labeler in LABELERS.values()]
        flags = [
            span[field].rlike(pattern).cast("int")
            for field, pattern in PATTERN_FEATURES.values()
        ]
        span_fields = [span[name].alias(name) for name in ("kind", "start", "end")]
        return F.struct(*span_fields, F.array(*votes, *flags).alias("features"))

    def is_valid_candidate(span: Column) -> Column:
        return _dispatch_by_kind(
            span, "admits", lambda is_valid: is_valid(span["value"])
        ).otherwise(True)

    candidates = F.flatten(
        F.transform(F.array_compact(let(text(), _scan_patterns)), _locate_matches)
    )
    return F.transform(F.filter(candidates, is_valid_candidate), with_features)


def _scan_patterns(content: Column) -> Column:
    """Return each kind's matches and the text between them, or null for a kind with no matches."""
    prefilters = sorted({kind.needs for kind in PII_KINDS if kind.needs})

    def scan_kind(index: int, kind: PiiKind, hits: Column) -> Column:
        def with_gaps(matches: Column) -> Column:
            gaps = F.split(content, kind.pattern).alias("gaps")
            result = F.struct(F.lit(index).alias("kind"), matches.alias("values"), gaps)
            return F.when(F.size(matches) > 0, result)

        scanned = let(extract_matches(content, kind.pattern), with_gaps)
        return (
            F.when(hits[prefilters.index(kind.needs)], scanned)
            if kind.needs
            else scanned
        )

    return let(
        F.array(*map(content.rlike, prefilters)),
        lambda hits: F.array(
            *[scan_kind(index, kind, hits) for index, kind in enumerate(PII_KINDS)]
        ),
    )


def _locate_matches(scan: Column) -> Column:
    """Convert matches to spans with offsets and context.

    Spark's regex extraction returns no offsets, so they are computed as a cumulative sum of gap
    and match lengths.
    """
    matches, gaps = scan["values"], scan["gaps"]
    lengths = F.transform(
        matches, lambda value, index: F.length(F.get(gaps, index)) + F.length(value)
    )
    return F.transform(
        prefix_scan(lengths, operator.add),
        lambda end, index: F.struct(
            scan["kind"].alias("kind"),
            (end - F.length(F.get(matches, index))).alias("start"),
            end.alias("end"),
            F.get(matches, index).alias("value"),
            F.right(F.get(gaps, index), F.lit(_CONTEXT_LENGTH)).alias("before"),
            F.left(F.get(gaps, index + 1), F.lit(_CONTEXT_LENGTH)).alias("after"),
        ),
    )
