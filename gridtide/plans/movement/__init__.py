"""Jobs that label price movements and train, evaluate and apply movement classifiers."""

from gridtide.plans.movement.balancing import (
    oversample_movement_classes,
    same_class_neighbours,
)
from gridtide.plans.movement.baselines import (
    baseline_movement_metrics,
    movement_transitions,
)
from gridtide.plans.movement.drift import movement_feature_drift
from gridtide.plans.movement.examples import (
    model_features,
    movement_labels,
    scale_model_features,
    stratified_split,
)
from gridtide.plans.movement.forecasting import (
    forecast_next_movement,
    walk_forward_backtest,
)

__all__ = [
    "baseline_movement_metrics",
    "forecast_next_movement",
    "model_features",
    "movement_feature_drift",
    "movement_labels",
    "movement_transitions",
    "oversample_movement_classes",
    "same_class_neighbours",
    "scale_model_features",
    "stratified_split",
    "walk_forward_backtest",
]
