"""Streaming jobs that update the dashboard and its alerts as feed rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS, UNIT_KEY
from ratechart.functions.dates import is_after
from ratechart.functions.proportions import has_positive_variance, limit_direction
from ratechart.operators import rates
from ratechart.operators.dashboard import PHASE_LINES
from ratechart.operators.feeds import all_not_null, union_by_name, unit_reports
from ratechart.operators.incremental import IncrementalTable
from ratechart.operators.live_dashboard import LiveDashboard
from ratechart.operators.p_charts import centre_lines, with_limits
from ratechart.operators.restatement import (
    scale_by_copies,
    crosswalk_links,
    restate,
    unit_lookup,
)
from ratechart.sources import schemas
from ratechart.sources.folders import output_folder
from ratechart.sources.inputs import FEED_TABLES, Inputs
from ratechart.sources.ledger import Ledger
from ratechart.sources.partitioned import quarter_slice_partition, slice_count
from ratechart.sources.tables import get_or_create_table
from ratechart.spec import DEFAULT_SPEC, ChartSpec
from ratechart.streaming.batches import catch_up

_UNIT_POINT_KEY = (*UNIT_KEY, "snapshot_date")


def stream_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ChartSpec = DEFAULT_SPEC,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the published chart table from both feeds.

    The first batch publishes the table using a snapshot of the lookups. Later batches apply their
    deltas to the stored sums. Use `LiveDashboard.reorganise` to migrate the table to new lookups.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{output_folder(spark, output_dir)}/live_dashboard"
    lookup = unit_lookup(inputs.crosswalk(), inputs.hierarchy(), spec)
    feed = union_by_name(
        *(
            inputs.stream(name, schemas.FEED, files_per_batch)
            for name in FEED_TABLES.values()
        )
    )
    dashboard = LiveDashboard(spark, path, spec)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id:
            dashboard.add_rows(batch)
        else:
            dashboard.publish(batch, lookup)

    catch_up(feed, path, process_batch)
    return dashboard.read()


def stream_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ChartSpec = DEFAULT_SPEC,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Alert when new submissions put a unit outside its fixed baseline control limits.

    Each unit's centre line is its post-cutover rate in the legacy feed. The first run persists the
    centre lines and the crosswalk. An alert is retracted if later rows invalidate it.
    """
    inputs = Inputs(spark, data_dir)
    path = f"{output_folder(spark, output_dir)}/limit_alerts"
    crosswalk = get_or_create_table(inputs.crosswalk(), f"{path}_crosswalk")
    baseline = rates.unit_points(inputs.feed("legacy"), crosswalk, spec)
    lines = centre_lines(
        baseline.filter(is_after("snapshot_date", spec.cutover)), UNIT_KEY
    )
    lines = get_or_create_table(
        lines.filter(has_positive_variance("pbar")).select(*UNIT_KEY, "pbar"),
        f"{path}_lines",
    )

    def restate_reports(df: DataFrame) -> DataFrame:
        links = crosswalk_links(crosswalk, spec.match)
        restated = restate(unit_reports(df, spec), links, spec, how="inner")
        return restated.filter(all_not_null(*_UNIT_POINT_KEY))

    def compute_alerts(reports: DataFrame) -> DataFrame:
        sums = rates.sum_figures(scale_by_copies(reports), _UNIT_POINT_KEY)
        chart = with_limits(
            rates.with_rate(rates.filter_valid_points(sums)).join(
                lines, list(UNIT_KEY)
            ),
            spec,
        )
        return chart.select(
            *_UNIT_POINT_KEY, "rate", *PHASE_LINES, limit_direction().alias("direction")
        ).filter(F.col("direction").isNotNull())

    feed = inputs.stream(FEED_TABLES["current"], schemas.FEED, files_per_batch)
    partition_expr = quarter_slice_partition(slice_count(spark, path), *UNIT_KEY)
    agg_exprs = {name: F.max(name) for name in MEASURE_COLUMNS}
    ledger = Ledger(f"{path}_ledger", restate_reports(feed), partition_expr, agg_exprs)
    alerts = IncrementalTable(
        path, ledger, _UNIT_POINT_KEY, compute_alerts, spec.on_invalid
    )
    catch_up(
        feed,
        path,
        lambda batch, batch_id: alerts.apply(restate_reports(batch), batch_id),
    )
    return alerts.read()
