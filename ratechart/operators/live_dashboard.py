"""A published dashboard, updated incrementally for new rows, corrections and reorganisations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratechart.columns import CELL_SORT_KEY, REPORT_KEY, SERIES_KEY, SERIES_SORT_KEY
from ratechart.operators import running_sums
from ratechart.operators.corrections import (
    correction_cell_versions,
    latest_version_aggregates,
    reported_cells,
    feed_cell_versions,
)
from ratechart.operators.dashboard import chart_rates
from ratechart.operators.feeds import filter_by_org_type, pivot_measures, union_by_name
from ratechart.operators.incremental import IncrementalTable
from ratechart.operators.joins import join_null_safe
from ratechart.operators.running_sums import (
    ADDITIVE_COLUMNS,
    apply_sign,
    with_source_key,
    drop_zero_deltas,
)
from ratechart.operators.sieve import bloom_prefilter
from ratechart.operators.spreading import estimate_task_count
from ratechart.sources import schemas
from ratechart.sources.folders import create_marker_file, glob_paths
from ratechart.sources.ledger import Ledger
from ratechart.sources.partitioned import (
    TASK_COLUMN,
    code_partition,
    repartition_by_code,
    quarter_slice_partition,
    slice_count,
)
from ratechart.sources.tables import (
    empty_table,
    materialize,
    read_table,
    replace_table,
    table_is_complete,
)
from ratechart.spec import DEFAULT_SPEC, ChartSpec

# A chart partition holds the full history of its series, so there are more partitions than slices.
_CHART_PARTS_PER_SLICE = 8

# Sum rows repeat their series names, which compress well on disk but use a lot of memory.
_SUM_TASKS_PER_FEED_TASK = 3


class LiveDashboard:
    """An incremental chart table, backed by ledgers of cell values and exact per-point sums.

    Feeds are never reread after `publish`. Each batch looks up only the reports it affects and
    applies its deltas to the stored sums. Only partitions whose sums change are recomputed. They
    are rebuilt in full from those sums, because one point affects the control limits of its whole
    series. Values are stored to four decimal places so that deltas cancel exactly.

    Every operation is idempotent, even after a partial run, and returns once the table is up to
    date.
    """

    def __init__(
        self, spark: SparkSession, path: str, spec: ChartSpec = DEFAULT_SPEC
    ) -> None:
        self._spark = spark
        self._spec = spec
        self._links_path = f"{path}_links"
        num_slices = slice_count(spark, path)
        num_partitions = num_slices * _CHART_PARTS_PER_SLICE

        def repartition_sums(sums: DataFrame) -> DataFrame:
            num_tasks = estimate_task_count(sums) * _SUM_TASKS_PER_FEED_TASK
            return repartition_by_code(sums, num_partitions, "org_code", num_tasks)

        self._cells = Ledger(
            f"{path}_cells",
            empty_table(spark, schemas.CELLS),
            quarter_slice_partition(num_slices, "org_code"),
            latest_version_aggregates(),
            order=CELL_SORT_KEY,
        )
        self._sums = Ledger(
            f"{path}_sums",
            empty_table(spark, schemas.RUNNING_SUMS),
            code_partition(num_partitions, "org_code"),
            {name: F.sum(name) for name in ADDITIVE_COLUMNS},
            repartition_sums,
            order=[*SERIES_SORT_KEY, "snapshot_date"],
        )
        self._chart = IncrementalTable(
            path,
            self._sums,
            SERIES_SORT_KEY,
            lambda sums: chart_rates(
                running_sums.sums_to_points(sums, spec), spec, [TASK_COLUMN]
            ),
            spec.on_invalid,
        )

    def publish(self, feed: DataFrame, lookup: DataFrame) -> None:
        """Run a full refresh, discarding previously ingested rows and corrections."""
        self._cells.restart(feed_cell_versions(self._charted(feed)), as_given=True)
        replace_table(running_sums.series_links(lookup, self._spec), self._links_path)
        self._post_open_sums()
        self._chart.catch_up()

    def add_rows(self, feed: DataFrame) -> None:
        """Ingest new feed rows. Existing corrections take precedence over them."""
        self._take_in(reported_cells(self._charted(feed)))

    def correct(self, corrections: DataFrame) -> None:
        """Ingest corrections, which may arrive out of order or more than once."""
        self._take_in(correction_cell_versions(self._charted(corrections)))

    def reorganise(self, lookup: DataFrame) -> DataFrame:
        """Restate all history under a new lookup and return the keys of the recomputed series.

        A series is recomputed if the number of times any reported code maps to it has changed.
        After an interrupted reorganisation, every series is recomputed.
        """
        links = materialize(running_sums.series_links(lookup, self._spec))
        cells = with_source_key(self._cells.entries(), self._spec)
        if self._has_links():
            self._post_open_sums()
            retracted_links = self._links().withColumn("copies", -F.col("copies"))
            link_deltas = (
                union_by_name(links, retracted_links)
                .groupBy("source_key", *SERIES_KEY)
                .sum("copies")
            )
            changed_links = link_deltas.filter(F.col("sum(copies)") != 0)
            affected_series = _filter_by_keys(
                changed_links, cells.select("source_key").distinct()
            ).select(*SERIES_KEY)
        else:
            affected_series = union_by_name(
                links.select(*SERIES_KEY), self._sums.entries().select(*SERIES_KEY)
            )
        affected_series = materialize(affected_series.distinct())

        affected_links = _filter_by_keys(links, affected_series)
        cells = bloom_prefilter(cells, affected_links.select("source_key"))
        # With only feed rows, each cell resolves to its maximum, which the pivot already computes.
        if self._cells.last_batch() > 0:
            cells = self._cells.combine(cells)
        new_sums = self._sums_of(cells.withColumn("sign", F.lit(1)), affected_links)
        retracted_sums = apply_sign(
            _filter_by_keys(
                bloom_prefilter(self._sums.entries(), affected_series), affected_series
            ),
            -1,
        )
        create_marker_file(self._spark, f"{self._links_path}/_superseded")
        self._chart.apply(
            drop_zero_deltas(
                self._sums.combine(union_by_name(new_sums, retracted_sums))
            )
        )
        replace_table(links, self._links_path)
        return affected_series

    def read(self) -> DataFrame:
        """Read the published chart table."""
        return self._chart.read()

    def _take_in(self, cells: DataFrame) -> None:
        if self._cells.last_batch() < 0 or not self._has_links():
            raise RuntimeError(
                "the dashboard has to be published, or its reorganisation finished"
            )
        self._post_open_sums()
        self._cells.post(cells)
        self._chart.apply(self._differences(), name=self._cells.last_batch())
        self._cells.settle()

    def _post_open_sums(self) -> None:
        """Apply the latest batch of cells to the sums ledger if it is still pending."""
        if self._cells.is_settled():
            return
        if batch_id := self._cells.last_batch():
            self._sums.post(self._differences(), name=batch_id)
        else:
            cells = self._cells.read().withColumn("sign", F.lit(1))
            self._sums.restart(self._sums_of(cells, self._links()))
        self._cells.settle()

    def _differences(self) -> DataFrame:
        """Compute the latest batch's deltas to the sums: new report values minus previous ones."""
        new_cells, partitions = self._cells.latest()
        old_cells = self._cells.entries(partitions, until=self._cells.last_batch() - 1)
        report_keys = new_cells.select(*REPORT_KEY)
        old_cells = _filter_by_keys(
            bloom_prefilter(old_cells, report_keys), report_keys
        )
        versions = union_by_name(
            old_cells.withColumn("is_new", F.lit(False)),
            new_cells.withColumn("is_new", F.lit(True)),
        )
        sign = F.explode(F.when(F.col("is_new"), F.lit([1])).otherwise(F.lit([1, -1])))
        cells = self._cells.combine(
            versions.repartition(*REPORT_KEY).withColumn("sign", sign), "sign"
        )
        return drop_zero_deltas(self._sums.combine(self._sums_of(cells, self._links())))

    def _sums_of(self, cells: DataFrame, links: DataFrame) -> DataFrame:
        active_cells = cells.filter(~F.col("deleted"))
        reports = pivot_measures(
            active_cells, self._spec.measures, [*REPORT_KEY, "sign"]
        )
        signed_reports = apply_sign(running_sums.with_counts(reports), F.col("sign"))
        return running_sums.partial_sums_per_series(signed_reports, links, self._spec)

    def _charted(self, df: DataFrame) -> DataFrame:
        return filter_by_org_type(df, *self._spec.charted_types)

    def _links(self) -> DataFrame:
        return read_table(self._spark, self._links_path, schemas.SERIES_LINKS)

    def _has_links(self) -> bool:
        superseded_markers = glob_paths(self._spark, f"{self._links_path}/_superseded")
        return (
            table_is_complete(self._spark, self._links_path) and not superseded_markers
        )


def _filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return join_null_safe(df, keys_df, keys_df.columns, "left_semi")
