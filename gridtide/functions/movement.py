"""Class labels for price movement: flat, up and down."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.functions.arithmetic import snap_to_zero, total

FLAT, UP, DOWN = 0, 1, 2
LABELS = (FLAT, UP, DOWN)

# The zones whose mean price is classified, and the relative change that counts as a move.
BASKET_ZONES = ("germany", "belgium", "france")
MOVE_THRESHOLD = 0.05


def movement_label(
    price: Column, prev_price: Column, threshold: float = MOVE_THRESHOLD
) -> Column:
    """Return `UP` or `DOWN` if ``price / prev_price - 1`` is beyond +/- the threshold, else `FLAT`.

    If the previous price is zero, the sign of the current price determines the label. If it is
    null, the label is `FLAT`.
    """
    price = snap_to_zero(price)
    prev_price = snap_to_zero(prev_price)
    change = F.try_divide(price, prev_price) - 1
    sign_label = F.when(price > 0, UP).when(price < 0, DOWN).otherwise(FLAT)
    return (
        F.when(prev_price == 0, sign_label)
        .when(change > threshold, UP)
        .when(change < -threshold, DOWN)
        .otherwise(FLAT)
    )


def ensemble_vote(predictions: Sequence[Column]) -> Column:
    """Average the predicted class labels, rounding half to even.

    Labels are treated as numbers, so combining `FLAT` and `DOWN` gives `UP`, which neither model
    predicted.
    """
    return F.bround(total(predictions) / len(predictions)).cast("int")
