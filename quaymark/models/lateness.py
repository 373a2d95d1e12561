"""Predict the probability that a line ships late, using features known at order time.

The base rate is the historical late rate for the line's ``promise``: its shipping mode and
scheduled shipping days. The odds are then adjusted for region, month and weekday by one Newton step
of a ridge logistic regression. With little history, predictions shrink to the mode's raw rate.

Lines in the same order with identical features usually have the same outcome. They are treated as
a single observation, a *shipment*, so that the model does not overfit to one large order.

A model is a table of ``factor``, ``factor_value`` and ``coefficient``, so it can be queried in SQL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    zeroifnull,
)

from quaymark.functions import alias_columns
from quaymark.functions.dates import CALENDAR_ATTRIBUTES
from quaymark.layers.star import Star
from quaymark.operators.joins import lookup_join
from quaymark.operators.least_squares import fit_additive_effects
from quaymark.operators.reshape import union_by_name
from quaymark.sources.storage import checkpoint

CONTEXT_FEATURES = ("order_region", "month_num", "day_of_week")
# Prior weight, in shipments, used to smooth each promise's rate towards its shipping mode's rate.
PRIOR_SHIPMENTS = 10
# Inverse prior variance of an effect, equivalent to a standard deviation of 0.2 in log-odds.
RIDGE_PENALTY = 25.0
# Fallback prediction when there is no training data.
DEFAULT_LATE_PROBABILITY = 0.5


def features(star: Star) -> DataFrame:
    """Return the label and string-typed features of lines that were not returned or cancelled.

    An invalid date key, such as 20180231, has a month but no weekday.
    """
    date_key = col("order_date_key")
    date_cols = {
        name: func(date_key)
        for name, func in CALENDAR_ATTRIBUTES.items()
        if name in CONTEXT_FEATURES
    }
    lines = (
        star.kept()
        .lines(*set(CONTEXT_FEATURES) - set(date_cols))
        .withColumns(date_cols)
    )
    promise = concat_ws(" ", "shipping_mode_key", lit("in"), "days_shipping_scheduled")
    return lines.select(
        "order_item_id",
        "order_id",
        "is_late_delivery",
        lines.shipping_mode_key.cast("string").alias("mode"),
        promise.alias("promise"),
        *(
            coalesce(lines[name].cast("string"), lit("")).alias(name)
            for name in CONTEXT_FEATURES
        ),
    )


def train(lines: DataFrame) -> DataFrame:
    """Fit a model to the output of ``features``, counting each feature combination in one scan."""
    counts = checkpoint(_count_by_features(lines))
    rates = checkpoint(_compute_historical_late_rates(counts))
    base_rate = col("of_promise")
    residuals = (
        _with_coefficient(counts, rates, "promise")
        .withColumn("weight", col("shipments") * base_rate * (1 - base_rate))
        .withColumn("excess", col("late_shipments") - col("shipments") * base_rate)
        .filter(col("weight") > 0)
    )
    effects = fit_additive_effects(residuals, CONTEXT_FEATURES, RIDGE_PENALTY)
    return union_by_name(rates, effects.withColumnRenamed("effect", "coefficient"))


def score(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Predict ``late_probability`` for ``features`` output, with the mode's rate as ``baseline``."""
    for factor in ("mode", "promise", *CONTEXT_FEATURES):
        lines = _with_coefficient(lines, model, factor, spread_by="order_item_id")
    overall_rate = (
        model.filter(col("factor") == "overall").select("coefficient").scalar()
    )
    base_rate = coalesce("of_promise", "of_mode", "overall")
    adjusted = base_rate * exp(
        sum(zeroifnull(f"of_{factor}") for factor in CONTEXT_FEATURES)
    )
    return lines.withColumn("overall", overall_rate).select(
        "order_item_id",
        "is_late_delivery",
        (adjusted / (adjusted + (1 - base_rate))).alias("late_probability"),
        coalesce("of_mode", "overall").alias("baseline"),
    )


def compute_mean_squared_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean squared errors of the model and the baseline."""
    label = predictions.is_late_delivery.cast("int")
    return predictions.agg(
        count("*").alias("scored_lines"),
        avg((predictions.late_probability - label) ** 2).alias("model_error"),
        avg((predictions.baseline - label) ** 2).alias("baseline_error"),
    )


def _count_by_features(lines: DataFrame) -> DataFrame:
    """Count total and late lines and shipments for each feature combination."""
    feature_cols = ("mode", "promise", *CONTEXT_FEATURES)
    # Cast to decimal so that the sum does not depend on row order.
    late_fraction = (col("late_lines") / col("lines")).cast("decimal(8,7)")
    return (
        lines.groupBy("order_id", *feature_cols)
        .agg(*alias_columns(lines=count("*"), late_lines=count_if("is_late_delivery")))
        .groupBy(*feature_cols)
        .agg(
            *alias_columns(lines=F.sum("lines"), late_lines=F.sum("late_lines")),
            *alias_columns(shipments=count("*"), late_shipments=F.sum(late_fraction)),
        )
    )


def _compute_historical_late_rates(counts: DataFrame) -> DataFrame:
    """Compute the overall, per-mode and smoothed per-promise late rates."""
    raw_rate = F.sum("late_lines") / F.sum("lines")
    overall_rate = counts.agg(
        coalesce(raw_rate, lit(DEFAULT_LATE_PROBABILITY)).alias("rate")
    )
    mode_rates = (
        counts.filter(isnotnull("mode")).groupBy("mode").agg(raw_rate.alias("rate"))
    )
    promise_counts = counts.groupBy("mode", "promise").agg(
        *alias_columns(shipments=F.sum("shipments"), late=F.sum("late_shipments"))
    )
    prior = coalesce("rate", overall_rate.scalar())
    smoothed_rate = (col("late") + PRIOR_SHIPMENTS * prior) / (
        col("shipments") + PRIOR_SHIPMENTS
    )
    return union_by_name(
        promise_counts.join(mode_rates, "mode", "left").select(
            *alias_columns(
                factor=lit("promise"), factor_value="promise", coefficient=smoothed_rate
            )
        ),
        mode_rates.select(
            *alias_columns(factor=lit("mode"), factor_value="mode", coefficient="rate")
        ),
        overall_rate.select(*alias_columns(factor=lit("overall"), coefficient="rate")),
    )


def _with_coefficient(
    df: DataFrame, model: DataFrame, factor: str, spread_by: str | None = None
) -> DataFrame:
    """Add the factor's coefficient as ``of_<factor>``, or null for values not seen in training."""
    coefficients = model.filter(col("factor") == factor).select(
        col("factor_value").alias(factor), col("coefficient").alias(f"of_{factor}")
    )
    return lookup_join(df, coefficients, [factor], spread_by=spread_by)
