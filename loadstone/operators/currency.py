"""Conversion of amounts between currencies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.rows import single_row_df
from loadstone.common.scratch import materialize

HUB_CURRENCY = "USD"
# Conversion routes, from highest to lowest priority.
ROUTES = ["same", "direct", "inverse", "via_usd"]


def _select_best_routes(routes: DataFrame) -> DataFrame:
    best_route = F.min_by(
        F.struct("route", "rate"), F.array_position(F.lit(ROUTES), F.col("route"))
    )
    return (
        routes.groupBy("source", "target")
        .agg(best_route.alias("best"))
        .select("source", "target", "best.*")
    )


def build_conversion_routes(rates: DataFrame, target: str) -> DataFrame:
    """Return ``source``, ``route`` and ``rate`` for every currency convertible to ``target``.

    Direct rates take precedence, then inverse rates, then cross rates via USD with direct or inverse legs.
    """
    direct_rates = rates.select(
        "source", "target", F.lit("direct").alias("route"), "rate"
    )
    inverse_rates = rates.select(
        "target", "source", F.lit("inverse"), 1 / F.col("rate")
    )
    single_leg_rates = materialize(
        _select_best_routes(direct_rates.union(inverse_rates))
    )
    hub_to_target = single_leg_rates.where(
        (F.col("source") == HUB_CURRENCY) & (F.col("target") == target)
    )
    second_leg = hub_to_target.select(
        F.col("source").alias("target"), F.col("rate").alias("last_rate")
    )
    cross_rates = single_leg_rates.join(second_leg, "target").select(
        "source", F.lit(target), F.lit("via_usd"), F.col("rate") * F.col("last_rate")
    )
    identity_rate = single_row_df(rates.sparkSession).select(
        F.lit(target), F.lit(target), F.lit("same"), F.lit(1.0)
    )
    return _select_best_routes(
        single_leg_rates.where(F.col("target") == target)
        .union(cross_rates)
        .union(identity_rate)
    ).drop("target")


def convert_currency(
    df: DataFrame,
    amount_col: str,
    currency_col: str,
    rates: DataFrame,
    target: str,
    output_col: str,
) -> DataFrame:
    """Add the amount converted to ``target`` as ``output_col``, and the ``route`` used (``none`` if no rate exists)."""
    routes = build_conversion_routes(rates, target).withColumnsRenamed(
        {"source": currency_col, "rate": "_rate"}
    )
    return lookup(df, routes, [currency_col]).select(
        *df.columns,
        F.coalesce("route", F.lit("none")).alias("route"),
        (F.col(amount_col) * F.col("_rate")).alias(output_col)
    )
