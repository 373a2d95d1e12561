"""Estimate each factor's effect on the late delivery rate, controlling for the other factors.

Raw late rates are misleading when factors are correlated: a region can look slow just because it
often uses a slow shipping mode.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, zeroifnull

from quaymark.functions import alias_columns
from quaymark.layers.star import Star
from quaymark.operators.joins import left_join_null_safe
from quaymark.operators.least_squares import fit_additive_effects
from quaymark.sources.storage import checkpoint

FACTORS = ("shipping_mode", "order_region", "customer_segment")


def estimate_lateness_effects(
    star: Star, factors: Sequence[str] = FACTORS
) -> DataFrame:
    """Return the raw late rate and adjusted effect for each level of each string-typed factor.

    Returned and cancelled lines are excluded. A line's fitted probability of being late is the
    overall rate plus the effects of its factor levels. Each factor's effects are centred to a
    line-weighted mean of 0. The fact table is scanned once.
    """
    count_aggs = alias_columns(weight=count("*"), late=count_if("is_late_delivery"))
    counts = checkpoint(star.kept().lines(*factors).groupBy(*factors).agg(*count_aggs))
    late_rate = F.sum("late") / F.sum("weight")
    overall_rate = counts.agg(zeroifnull(late_rate)).first()[0]

    keys = ["factor", "factor_value"]
    rates = (
        counts.unpivot(["weight", "late"], list(factors), *keys)
        .groupBy(*keys)
        .agg(
            *alias_columns(
                line_count=F.sum("weight"),
                late_rate=late_rate,
                overall_rate=lit(overall_rate),
            )
        )
    )
    residuals = counts.withColumn("excess", counts.late - overall_rate * counts.weight)
    fitted = left_join_null_safe(rates, fit_additive_effects(residuals, factors), keys)

    factor_window = Window.partitionBy("factor")
    weighted_sum = F.sum(fitted.effect * fitted.line_count).over(factor_window)
    mean_effect = weighted_sum / F.sum(fitted.line_count).over(factor_window)
    return fitted.withColumn("effect", fitted.effect - mean_effect)
