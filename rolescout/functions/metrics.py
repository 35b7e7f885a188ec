"""Classification metrics from the confusion counts ``tp``, ``fp``, ``fn`` and ``tn``. Win is the positive class."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

WIN_THRESHOLD = 0.5

# Maps each confusion matrix cell to its (actual, predicted) outcome.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def predicted_outcome() -> Column:
    return (col("probability") > WIN_THRESHOLD).cast("int")


def confusion_counts() -> list[Column]:
    """Return aggregates that count the four confusion matrix cells from ``win`` and ``prediction``."""
    return [
        count_if((col("win") == actual) & (col("prediction") == predicted)).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_total() -> Column:
    return col("tp") + col("fp") + col("fn") + col("tn")


def accuracy() -> Column:
    return try_divide(col("tp") + col("tn"), confusion_total())


def win_class_f1() -> Column:
    """Return the F1 score of the win class (not averaged over both classes), or 0 where it is undefined."""
    twice_tp = 2 * col("tp")
    return coalesce(try_divide(twice_tp, twice_tp + col("fp") + col("fn")), lit(0.0))
