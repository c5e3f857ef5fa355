"""The stored form of a risk prediction.

A mother's record keeps her prediction as one text column.  New records hold JSON; older
ones hold a single-quoted, Python-literal style that may wrap numbers as ``np.float64(x)``.
:func:`parse_breakdown` reads both with Spark's JSON reader.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BREAKDOWN_SCHEMA = T.StructType([
    T.StructField("risk_level", T.StringType()),
    T.StructField("risk_score", T.DoubleType()),
    T.StructField("all_probabilities", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("feature_importance", T.MapType(T.StringType(), T.DoubleType())),
])

# Number wrappers such as np.float64(0.47) found in the older, single-quoted style.
_WRAPPED_NUMBER = r"np\.[a-z0-9_]+\(([^()]*)\)"


def breakdown_json(risk_level, risk_score, all_probabilities, feature_importance) -> Column:
    """JSON text with keys risk_level, risk_score, all_probabilities, feature_importance."""
    return F.to_json(F.struct(
        F.col(risk_level).alias("risk_level") if isinstance(risk_level, str) else risk_level.alias("risk_level"),
        F.col(risk_score).alias("risk_score") if isinstance(risk_score, str) else risk_score.alias("risk_score"),
        (F.col(all_probabilities) if isinstance(all_probabilities, str) else all_probabilities)
        .alias("all_probabilities"),
        (F.col(feature_importance) if isinstance(feature_importance, str) else feature_importance)
        .alias("feature_importance"),
    ))


def parse_breakdown(c) -> Column:
    """Struct of the stored prediction; NULL fields when the text is NULL or unreadable."""
    text = F.col(c) if isinstance(c, str) else c
    cleaned = F.regexp_replace(text, _WRAPPED_NUMBER, "$1")
    return F.from_json(cleaned, BREAKDOWN_SCHEMA, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
