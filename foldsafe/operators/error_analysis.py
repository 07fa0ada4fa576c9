"""Error analysis of classifier predictions by passenger segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, isnotnull

from foldsafe.functions.passengers import age_band
from foldsafe.operators.categories import rates_by_segment, top_n_per_group
from foldsafe.settings import LABEL


def is_error() -> Column:
    """Return whether `prediction` differs from the label."""
    return col("prediction") != col(LABEL)


def compute_error_rates(predictions: DataFrame, n_worst: int = 3) -> DataFrame:
    """Compute error rates by class, sex, age band and port, flagging each segment's highest."""
    segments = {name: col(name) for name in ("pclass", "sex", "embarked")}
    rates = rates_by_segment(
        predictions, segments | {"age_band": age_band(col("age"))}, is_error()
    )
    worst = top_n_per_group(rates, ["segment"], [desc("rate"), "category"], n_worst)
    join_keys = ["segment", "category"]
    return rates.join(
        broadcast(worst.select(*join_keys, "rank_no")), join_keys, "left"
    ).select(
        *join_keys,
        "n_rows",
        col("n_hits").alias("n_errors"),
        col("rate").alias("error_rate"),
        isnotnull("rank_no").alias("among_worst"),
    )
