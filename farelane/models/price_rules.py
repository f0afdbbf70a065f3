"""Price rules: a base fare and a rate per mile for each car class.

Live rides have no price, so the rule-based price is used as a proxy for revenue and as the ground
truth for evaluating the fare model's predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, regr_slope, when

from farelane.functions.numbers import round_cents, to_cents
from farelane.operators.joins import lookup_join

# Fallback values for car classes without a price rule.
DEFAULT_BASE_FARE = 10.34
DEFAULT_RATE_PER_MILE = 2.83


def filter_paid_trips(history: DataFrame) -> DataFrame:
    """Return rides with a positive price and a positive distance."""
    return history.where((col("price") > 0) & (col("distance") > 0))


def fit_price_rules(history: DataFrame) -> DataFrame:
    """Regress price on distance per car class; coefficients are null if distance is constant."""
    has_variance = F.min("distance") < F.max("distance")
    slope = when(has_variance, regr_slope("price", "distance"))
    coefficients_df = (
        filter_paid_trips(history)
        .groupBy("name")
        .agg(
            slope.alias("slope"),
            (avg("price") - slope * avg("distance")).alias("intercept"),
            count("*").alias("rides"),
        )
    )
    return coefficients_df.select(
        "name",
        round_cents(col("slope")).alias("rate_per_mile"),
        round_cents(col("intercept")).alias("base_fare"),
        "rides",
    )


def with_rule(rides: DataFrame, rules: DataFrame) -> DataFrame:
    """Left join `rate_per_mile` and `base_fare` by car class; both are null if no rule matches."""
    return lookup_join(
        rides, rules.select("name", "rate_per_mile", "base_fare"), "name", "left"
    )


def with_rule_price(rides: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the price rule and the resulting fare, as `actual_price` and integer `fare_cents`."""
    priced = with_rule(rides, rules).withColumn(
        "fare_cents", fare_cents(col("surge_multiplier"))
    )
    return priced.withColumn("actual_price", col("fare_cents") / 100)


def fare_cents(surge: Column) -> Column:
    """Compute the fare in cents from `with_rule` columns, applying surge to the mileage only.

    The fare is null if distance or surge is null, or if distance is zero.
    """
    miles = when(col("distance") != 0, col("distance"))
    rate = coalesce("rate_per_mile", lit(DEFAULT_RATE_PER_MILE))
    base_fare = coalesce("base_fare", lit(DEFAULT_BASE_FARE))
    return to_cents(base_fare + miles * rate * surge)
