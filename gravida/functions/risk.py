"""Rule-based risk scoring and the banding rules used by reports and worklists.

Each report keeps its own threshold, as the programme defines them: triage, display colour,
the analytics bands and the training labels differ on purpose and are not shared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import nan_to_null

# Rule points, in hundredths: (points, column, comparison, threshold).  Each condition that
# holds adds its points; a missing value adds nothing.
RULE_POINTS = [
    (30, "chronic_hypertension", "==", 1),
    (25, "preeclampsia_history", "==", 1),
    (20, "blood_pressure", ">", 140),
    (20, "diabetes", "==", 1),
    (20, "multiple_pregnancy", "==", 1),
    (20, "urine_protein", ">", 0),
    (15, "gestational_diabetes", "==", 1),
    (15, "blood_glucose", ">", 140),
    (10, "age", ">", 35),
    (10, "age", "<", 20),
    (10, "bmi", ">", 30),
    (10, "smoking", "==", 1),
    (10, "alcohol_use", "==", 1),
    (10, "hb_level", "<", 11),
    (5, "bmi", "<", 18.5),
]

_COMPARE = {
    "==": lambda c, v: c == v,
    ">": lambda c, v: c > v,
    "<": lambda c, v: c < v,
}


def rule_points(prefix: str = "", present=None) -> Column:
    """Integer sum of the rule points that hold for a row (at most 215).

    ``present`` lists the columns a frame has; a condition on an absent column adds nothing.
    """
    terms = [
        F.when(_COMPARE[op](nan_to_null(F.col(prefix + name).cast("double")), F.lit(value)), points)
        .otherwise(0)
        for points, name, op, value in RULE_POINTS
        if present is None or prefix + name in present
    ] or [F.lit(0)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total.cast("int")


def level_from_points(points) -> Column:
    """Training label from rule points: right-closed bins at 30, 60 and 80 hundredths."""
    p = F.col(points) if isinstance(points, str) else points
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p <= 30, "Low").when(p <= 60, "Medium").when(p <= 80, "High")
            .otherwise("Critical"))


def risk_label(score) -> Column:
    """Level of a stored score with right-closed bins: <= 0.3 Low, <= 0.6 Medium, <= 0.8 High."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s <= 0.3, "Low").when(s <= 0.6, "Medium").when(s <= 0.8, "High")
            .otherwise("Critical"))


def triage_level(score) -> Column:
    """Worker triage: > 0.8 Critical, > 0.6 High, otherwise Medium (never Low)."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > 0.8, "Critical").when(s > 0.6, "High").otherwise("Medium")


def risk_color(score) -> Column:
    """Watchlist colour: > 0.7 red, > 0.4 orange, otherwise green."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > 0.7, "red").when(s > 0.4, "orange").otherwise("green")


def risk_band(score) -> Column:
    """Analytics band: >= 0.8 Critical, >= 0.6 High, >= 0.4 Medium, otherwise Low."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s >= 0.8, "Critical").when(s >= 0.6, "High").when(s >= 0.4, "Medium")
            .otherwise("Low"))
