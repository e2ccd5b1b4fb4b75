"""The ad KPI measures: funnel counts, bidding counts and spend.

Every report that shows KPIs builds them from ``kpi_measures()`` so the
predicates, the NULL rules and the per-row flooring are defined once.
A comparison with NULL is false, so a row with a NULL flag adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the eleven aggregate measures, in report order.
COUNT_MEASURES = [
    "orginal_req_cnt",
    "valid_req_cnt",
    "ad_req_cnt",
    "join_rtx_cnt",
    "success_rtx_cnt",
    "ad_show_cnt",
    "ad_click_cnt",
    "media_show_cnt",
    "media_click_cnt",
]
MONEY_MEASURES = ["dsp_pay_money", "dsp_cost_money"]
MEASURES = COUNT_MEASURES + MONEY_MEASURES
RATES = ["success_rtx_rate", "ad_click_rate"]

# Thresholds of the KPI predicates.
RTB_PROVIDER_MIN = 100000  # provider ids from here up are real-time bidding
PAID_ORDER_ABOVE = 20000  # a paid event's order id is strictly above this
PAID_CREATIVE_ABOVE = 200000  # and its creative id strictly above this
PRICE_UNIT = 1000  # prices are per thousand impressions

# Columns the measures read.
KPI_INPUT_COLUMNS = [
    "requestmode",
    "processnode",
    "adplatformproviderid",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adorderid",
    "adcreativeid",
    "winprice",
    "adpayment",
]


# The shared predicates, as SQL text over the ODS columns.
BILLED_SQL = "iseffective = 1 AND isbilling = 1"
RTB_SQL = f"adplatformproviderid >= {RTB_PROVIDER_MIN} AND {BILLED_SQL}"
PAID_SQL = f"{RTB_SQL} AND iswin = 1 AND adorderid > {PAID_ORDER_ABOVE} AND adcreativeid > {PAID_CREATIVE_ABOVE}"

# Row predicate of each count measure.
MEASURE_PREDICATE_SQL = {
    "orginal_req_cnt": "requestmode = 1 AND processnode >= 1",
    "valid_req_cnt": "requestmode = 1 AND processnode >= 2",
    "ad_req_cnt": "requestmode = 1 AND processnode = 3",
    "join_rtx_cnt": f"{RTB_SQL} AND isbid = 1 AND adorderid != 0",
    "success_rtx_cnt": f"{RTB_SQL} AND iswin = 1",
    "ad_show_cnt": "requestmode = 2 AND iseffective = 1",
    "ad_click_cnt": "requestmode = 3 AND iseffective = 1",
    "media_show_cnt": f"requestmode = 2 AND {BILLED_SQL}",
    "media_click_cnt": f"requestmode = 3 AND {BILLED_SQL}",
}


def _holds(sql: str) -> str:
    """NULL-safe predicate text: a comparison with NULL counts as false."""
    return f"coalesce(({sql}), false)"


def billed() -> Column:
    return F.expr(_holds(BILLED_SQL))


def rtb() -> Column:
    return F.expr(_holds(RTB_SQL))


def paid() -> Column:
    return F.expr(_holds(PAID_SQL))


def price_units(price: str | Column) -> Column:
    """A price in whole thousands, floored toward minus infinity (per row)."""
    p = F.col(price) if isinstance(price, str) else price
    return F.floor(p / PRICE_UNIT).cast("bigint")


def measure_predicates() -> dict[str, Column]:
    """Row predicates of the nine count measures (NULL-safe)."""
    return {name: F.expr(_holds(sql)) for name, sql in MEASURE_PREDICATE_SQL.items()}


def paid_amount_sql(price: str) -> str:
    """Per-row spend contribution: floored units for a PAID row, else 0.

    A PAID row with a NULL price gives NULL, which ``sum`` skips, so a group's
    total is NULL only when all its rows are PAID with a NULL price.
    """
    return (
        f"CASE WHEN {_holds(PAID_SQL)} THEN CAST(floor({price} / {PRICE_UNIT}) AS BIGINT) "
        "ELSE CAST(0 AS BIGINT) END"
    )


def paid_amount(price: str) -> Column:
    return F.expr(paid_amount_sql(price))


def kpi_measures() -> list[Column]:
    """The eleven aggregate expressions, aliased with their report names.

    Each measure is one SQL expression, so building them costs one call into
    the JVM per measure.
    """
    aggs = [F.expr(f"count_if({_holds(sql)})").alias(name) for name, sql in MEASURE_PREDICATE_SQL.items()]
    aggs.append(F.expr(f"sum({paid_amount_sql('winprice')})").alias("dsp_pay_money"))
    aggs.append(F.expr(f"sum({paid_amount_sql('adpayment')})").alias("dsp_cost_money"))
    return aggs


def kpi_rates() -> list[Column]:
    """Win rate and billed share of valid clicks, NULL when the divisor is 0."""
    return [
        F.try_divide(F.col("success_rtx_cnt"), F.col("join_rtx_cnt")).cast("double").alias("success_rtx_rate"),
        F.try_divide(F.col("media_click_cnt"), F.col("ad_click_cnt")).cast("double").alias("ad_click_rate"),
    ]


def kpi_nonzero() -> Column:
    """Group filter of the KPI report: bids, wins, valid and billed clicks all non-zero."""
    return (
        (F.col("join_rtx_cnt") != 0)
        & (F.col("success_rtx_cnt") != 0)
        & (F.col("ad_click_cnt") != 0)
        & (F.col("media_click_cnt") != 0)
    )
