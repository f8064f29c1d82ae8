"""Expressions that compute classification metrics from scores and 0/1 labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurelab.functions.sqltext import sql_literal, quoted

THRESHOLD = 0.5
COUNT_COLUMNS = ("n", "tp", "fp", "tn", "fn")
RATIO_EXPRESSIONS = {
    "accuracy": "try_divide(tp + tn, n)",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
}
METRICS = (*COUNT_COLUMNS, *RATIO_EXPRESSIONS)


def predict_label(score_col: str = "score", threshold: float = THRESHOLD) -> Column:
    """Return 1 if the score is strictly above the threshold, 0 if it is not, and null for a null score."""
    return F.expr(f"int({quoted(score_col)} > {sql_literal(float(threshold))})")


def confusion_counts(
    score_col: str, label_col: str, threshold: float = THRESHOLD
) -> list[Column]:
    """Return aggregate expressions for n, tp, fp, tn and fn, with label 1 as the positive class."""
    predicted_positive = f"({quoted(score_col)} > {sql_literal(float(threshold))})"
    actual_positive = f"({quoted(label_col)} = 1)"
    conditions = {
        "n": f"{predicted_positive} IS NOT NULL AND {actual_positive} IS NOT NULL",
        "tp": f"{predicted_positive} AND {actual_positive}",
        "fp": f"{predicted_positive} AND NOT {actual_positive}",
        "tn": f"NOT {predicted_positive} AND NOT {actual_positive}",
        "fn": f"NOT {predicted_positive} AND {actual_positive}",
    }
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def ratio_metrics() -> list[Column]:
    """Compute accuracy, precision, recall and F1 from the count columns; null if the denominator is zero."""
    return [F.expr(f"{ratio} AS {name}") for name, ratio in RATIO_EXPRESSIONS.items()]


def log_loss(logit_col: str, label_col: str) -> Column:
    """Compute binary cross-entropy from logits, so the loss stays finite for confidently wrong predictions."""
    z, y = quoted(logit_col), quoted(label_col)
    return F.expr(f"greatest({z}, 0D) - {z} * {y} + log1p(exp(-abs({z})))")
