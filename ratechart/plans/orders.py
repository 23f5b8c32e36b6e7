"""The multi-level p-chart applied to order fulfilment rates over a customer hierarchy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratechart.operators.dashboard import OVERALL_LINES, PHASE_LINES, POINT_COLUMNS
from ratechart.operators.p_charts import phased_p_chart
from ratechart.operators.rates import Level, roll_up, with_rate
from ratechart.sources import schemas
from ratechart.sources.inputs import Inputs
from ratechart.spec import ChartSpec

ORDERS_SPEC = ChartSpec(cutover=date(1998, 3, 31))


def order_fulfilment_chart(
    spark: SparkSession, data_dir: str, spec: ChartSpec = ORDERS_SPEC
) -> DataFrame:
    """Chart the monthly order fulfilment rate by market segment, nation, region and overall.

    Orders are pre-aggregated by customer and month so high-volume customers cannot skew the join.
    Orders with no matching nation are included only in the total.
    """
    inputs = Inputs(spark, data_dir)
    counts = (
        inputs.table("orders", schemas.ORDERS)
        .groupBy("o_custkey", F.last_day("o_orderdate").alias("snapshot_date"))
        .agg(
            F.count("*").alias("denominator"),
            F.count_if(F.col("o_orderstatus") == "F").alias("numerator"),
        )
    )
    nations = inputs.table("nation", schemas.NATION).join(
        inputs.table("region", schemas.REGION),
        F.col("n_regionkey") == F.col("r_regionkey"),
        "left",
    )
    customers = inputs.table("customer", schemas.CUSTOMER).join(
        nations, F.col("c_nationkey") == F.col("n_nationkey")
    )
    enriched = counts.join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")

    has_nation = F.col("n_nationkey").isNotNull()
    region_key = {"region_name": "r_name"}
    nation_key = {**region_key, "nation_name": "n_name"}
    segment_key = {**nation_key, "segment": "c_mktsegment"}
    levels = [
        Level("leaf", segment_key, has_nation),
        Level("mid", nation_key, has_nation),
        Level("top", region_key, has_nation),
        Level("total", {}),
    ]
    series_key = ["level", *segment_key]
    chart = phased_p_chart(with_rate(roll_up(enriched, levels)), series_key, spec)
    return chart.select(*series_key, *POINT_COLUMNS, *PHASE_LINES, *OVERALL_LINES)
