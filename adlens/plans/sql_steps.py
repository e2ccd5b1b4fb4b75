"""The ad KPI report written as SQL text steps over named views.

The first step counts and sums per region and city by the rules in ``functions.kpi``; the
second works out the rates of the places with activity in every stage. A step reads the one
before it through a DataFrame parameter of ``spark.sql``, so no view is registered and Catalyst
plans both steps as one query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.functions.kpi import MEASURE_PREDICATE_SQL, paid_amount_sql

_COUNTS = [f"count_if({rule}) AS {name}" for name, rule in MEASURE_PREDICATE_SQL.items()]
_SUMS = [f"sum({paid_amount_sql('winprice')}) AS dsp_pay_money", f"sum({paid_amount_sql('adpayment')}) AS dsp_cost_money"]

PLACE_TOTALS_SQL = f"""
SELECT ifnull(region, 'unknown') AS region, ifnull(city, 'unknown') AS city, {", ".join(_COUNTS + _SUMS)}
FROM {{ods_rows}}
GROUP BY 1, 2
"""

ACTIVE_PLACES_SQL = """
SELECT *,
       try_divide(success_rtx_cnt, join_rtx_cnt) AS success_rtx_rate,
       try_divide(media_click_cnt, ad_click_cnt) AS ad_click_rate
FROM {place_totals}
WHERE least(join_rtx_cnt, success_rtx_cnt, ad_click_cnt, media_click_cnt) > 0
"""


def run_kpi_sql_steps(spark: SparkSession, ods: DataFrame) -> DataFrame:
    """Run the SQL steps over the given ODS rows."""
    totals = spark.sql(PLACE_TOTALS_SQL, ods_rows=ods)
    return spark.sql(ACTIVE_PLACES_SQL, place_totals=totals)
