"""Subscription plan price list and importance rule."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F

from stratalake.contract import HIGH_IMPORTANCE_PLANS, NORMAL_IMPORTANCE_PLANS, PLAN_PRICES


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plan_price(c: Column | str, prices: dict[str, str] | None = None) -> Column:
    """Monthly price as decimal(4,2); exact-case match, anything else (NULL too) is 0.00."""
    prices = PLAN_PRICES if prices is None else prices
    col = _c(c)
    expr = None
    for plan, price in prices.items():
        value = F.lit(price).cast("decimal(4,2)")
        expr = F.when(col == plan, value) if expr is None else expr.when(col == plan, value)
    zero = F.lit("0.00").cast("decimal(4,2)")
    return zero if expr is None else expr.otherwise(zero)


def plan_importance(c: Column | str,
                    high: tuple[str, ...] = HIGH_IMPORTANCE_PLANS,
                    normal: tuple[str, ...] = NORMAL_IMPORTANCE_PLANS) -> Column:
    """'High', 'Normal' or 'Low' (the latter also for NULL and unknown plans)."""
    col = _c(c)
    return F.when(col.isin(*high), "High").when(col.isin(*normal), "Normal").otherwise("Low")


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def register_plan_functions(spark: SparkSession) -> None:
    """Make the importance rule and the price list callable from SQL.

    ``fn_subscription_importance(plan)`` and ``fn_subscription_price(plan)`` are
    SQL functions, so they run as native expressions (no Python worker).
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fn_subscription_importance(plan STRING) "
        "RETURNS STRING RETURN CASE "
        f"WHEN plan IN ({_sql_list(HIGH_IMPORTANCE_PLANS)}) THEN 'High' "
        f"WHEN plan IN ({_sql_list(NORMAL_IMPORTANCE_PLANS)}) THEN 'Normal' "
        "ELSE 'Low' END"
    )
    whens = " ".join(
        f"WHEN plan = '{p}' THEN CAST('{v}' AS DECIMAL(4,2))" for p, v in PLAN_PRICES.items()
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION fn_subscription_price(plan STRING) "
        f"RETURNS DECIMAL(4,2) RETURN CASE {whens} ELSE CAST('0.00' AS DECIMAL(4,2)) END"
    )
