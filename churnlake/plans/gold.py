"""Decoding predictions into the readable GOLD reporting table.

GOLD is one projection of the prediction table: flags and the predicted
class become labels, indicator groups collapse to their category, scaled
features are restored to units with the saved statistics, and probabilities
become percentages.  No shuffle and no Python: the decode of a whole table is
a single map stage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake import spec
from churnlake.functions import decoding as dec
from churnlake.functions import encoding as enc
from churnlake.functions import text as tx
from churnlake.operators.state import FeatureState

# Label of each code, derived from the encoder so that decoding inverts it.
FLAG_LABELS = {name: {1: spec.FLAG_POSITIVE[name], 0: spec.FLAG_NEGATIVE[name]} for name in spec.FLAGS}
PREDICTION_LABELS = {1: "Yes", 0: "No"}

# The legacy decoder's labels: gender and internet service differ from the encoder.
LEGACY_FLAG_LABELS = {name: {0: "No", 1: "Yes"} for name in spec.FLAGS}
LEGACY_FLAG_LABELS["gender"] = {0: "Male", 1: "Female"}
LEGACY_FLAG_LABELS["internet_service"] = {0: "DSL", 1: "Fiber Optic"}

# The legacy decoder's fixed (mean, deviation) of each logged amount.
LEGACY_SCALER = {
    "monthly_charge": (3.9748, 0.7779),
    "total_charges": (6.9417, 1.5460),
    "total_refunds": (0.2318, 0.8403),
    "total_extra_data_charges": (0.4009, 1.2160),
    "total_long_distance_charges": (5.3417, 2.2878),
    "total_revenue": (7.2924, 1.4860),
    "avg_monthly_long_distance_charges": (2.7608, 1.1530),
    "avg_monthly_gb_download": (2.3787, 1.4243),
}

GOLD_COLUMNS = (
    ["event_id", "event_timestamp", "uploaded_date", "row_id"]
    + spec.FLAGS
    + ["number_of_dependents"]
    + spec.CATEGORIES
    + spec.AMOUNTS
    + spec.PLAIN_NUMERICS
    + ["churn_prediction", "churn_probability_class_0", "churn_probability_class_1", "churn_probability"]
)


def _present(df: DataFrame) -> set[str]:
    return set(df.columns)


def category_exprs(df: DataFrame, state: FeatureState, on_empty: str = "null") -> dict[str, Column]:
    """Each category as the level of its largest indicator (absent groups give NULL)."""
    cols = _present(df)
    out = {}
    for c in spec.CATEGORIES:
        group = [(enc.col(lv.indicator) if lv.indicator in cols else None, lv.level) for lv in state.levels_of(c)]
        out[c] = dec.decode_group(group, on_empty=on_empty)
    return out


def restored_exprs(df: DataFrame, state: FeatureState, rounded: bool = True) -> dict[str, Column]:
    """Amounts, age, referrals and tenure in their units; absent features skipped."""
    cols = _present(df)
    out = {}
    for s in state.ordered_stats():
        if s.output_column not in cols:
            continue
        v = dec.inverse_value(enc.col(s.output_column), s.mean, s.std, s.transform)
        out[s.feature] = dec.round_half_even(v, 2) if rounded else v
    return out


def flag_label_exprs(df: DataFrame, labels: dict[str, dict[int, str]] = FLAG_LABELS) -> dict[str, Column]:
    cols = _present(df)
    return {name: dec.label(enc.col(name), m) for name, m in labels.items() if name in cols}


def percent_exprs() -> dict[str, Column]:
    p1 = dec.percent(F.col("churn_probability_class_1"))
    return {
        "churn_probability_class_0": dec.percent(F.col("churn_probability_class_0")),
        "churn_probability_class_1": p1,
        "churn_probability": p1,
    }


def build_gold(predictions: DataFrame, state: FeatureState, run_time: datetime) -> DataFrame:
    """The typed GOLD table: one readable row per scored event."""
    flags = flag_label_exprs(predictions)
    cats = category_exprs(predictions, state)
    restored = restored_exprs(predictions, state)
    pct = percent_exprs()
    exprs = {
        "event_id": enc.col("event_id"),
        "event_timestamp": enc.col("uploaded_date"),
        "uploaded_date": F.lit(run_time).cast("timestamp"),
        "row_id": enc.col("row_id"),
        **flags,
        "number_of_dependents": enc.col("number_of_dependents").cast("int"),
        **cats,
        **restored,
        "churn_prediction": dec.label(enc.col("churn_prediction"), PREDICTION_LABELS),
        **pct,
    }
    typed = {c: ("double" if c in spec.AMOUNTS or c in spec.PLAIN_NUMERICS else None) for c in GOLD_COLUMNS}
    out = []
    for c in GOLD_COLUMNS:
        e = exprs.get(c, F.lit(None))
        out.append((e.cast(typed[c]) if typed[c] else e).alias(c))
    return predictions.select(*out)


def gold_text(gold: DataFrame) -> DataFrame:
    """GOLD with every value as text: integers plainly, decoded numbers with
    exactly two decimals, timestamps in UTC; NULL stays NULL."""
    two_decimals = set(spec.AMOUNTS + spec.PLAIN_NUMERICS +
                       ["churn_probability_class_0", "churn_probability_class_1", "churn_probability"])
    out = []
    for field in gold.schema.fields:
        c = enc.col(field.name)
        t = field.dataType.simpleString()
        if field.name in two_decimals:
            e = tx.two_decimal_text(c + F.lit(0.0))
        elif t.startswith("timestamp"):
            e = tx.timestamp_text(c)
        elif t in ("int", "bigint", "smallint", "tinyint"):
            e = tx.integer_text(c)
        else:
            e = c.cast("string")
        out.append(e.alias(field.name))
    return gold.select(*out)


LEGACY_COLUMNS = (
    ["row_id", "uploaded_date", "gender", "married", "number_of_dependents"]
    + [f for f in spec.FLAGS if f not in ("gender", "married")]
    + ["churn_prediction", "churn_probability_class_0", "churn_probability_class_1"]
    + spec.CATEGORIES
    + spec.AMOUNTS
    + ["churn_probability"]
)


def _nan_text(c: Column) -> Column:
    return F.coalesce(c, F.lit("nan"))


def _number_text(v: Column) -> Column:
    """Shortest decimal text of a double, 'nan' for NULL or NaN."""
    return F.when(v.isNull() | F.isnan(v), F.lit("nan")).otherwise(tx.shortest_double_text(v))


def legacy_gold(predictions: DataFrame, state: FeatureState, run_time: datetime) -> DataFrame:
    """The legacy all-text GOLD: fixed scaler constants, exp instead of expm1,
    its gender and internet-service labels, first level for an empty group."""
    cols = _present(predictions)
    exprs: dict[str, Column] = {
        "row_id": tx.integer_text(enc.col("row_id")),
        "uploaded_date": tx.timestamp_text(F.lit(run_time).cast("timestamp")),
        "number_of_dependents": _nan_text(tx.integer_text(enc.col("number_of_dependents"))),
        "churn_prediction": _nan_text(dec.label(enc.col("churn_prediction"), PREDICTION_LABELS)),
    }
    for name, m in LEGACY_FLAG_LABELS.items():
        exprs[name] = _nan_text(dec.label(enc.col(name), m))
    for c, e in category_exprs(predictions, state, on_empty="first").items():
        exprs[c] = _nan_text(e)
    for amount, (m, s) in LEGACY_SCALER.items():
        z = f"{amount}_log_scaled"
        if z in cols:
            v = dec.round_half_even(dec.inverse_value(enc.col(z), m, s, "exp"), 2)
            exprs[amount] = _number_text(v)
    for name, e in percent_exprs().items():
        exprs[name] = _number_text(e)
    return predictions.select(*[exprs[c].alias(c) for c in LEGACY_COLUMNS if c in exprs])
