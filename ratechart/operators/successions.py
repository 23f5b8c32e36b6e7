"""Resolve organisation codes from the succession register instead of a manual crosswalk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS
from ratechart.functions.codes import normalize_code
from ratechart.functions.proportions import as_double, ratio
from ratechart.operators.feeds import all_not_null, union_by_name
from ratechart.operators.graphs import (
    connected_components,
    min_hops_to_sinks,
    propagate_shares_to_sinks,
)
from ratechart.operators.joins import join_next_event, join_salted, join_splittable
from ratechart.operators.rates import sum_figures, with_rate
from ratechart.sources.tables import materialize
from ratechart.spec import Match


def final_successors(successions: DataFrame, match: Match = "fold") -> DataFrame:
    """Map each source_code to every reachable final_code, with the minimum hop count.

    A code with no successor is final and maps to itself with 0 hops. A code in a cycle with no
    path to a final code gets a single row with null final_code and hops.
    """
    pairs = _code_pairs(successions, match)
    is_edge = F.coalesce(F.col("source") != F.col("target"), F.lit(False))
    endpoints = F.array(
        F.struct("source", is_edge.alias("is_succeeded")),
        F.struct(F.col("target").alias("source"), F.lit(False).alias("is_succeeded")),
    )
    codes = (
        pairs.select(F.inline(endpoints))
        .filter(all_not_null("source"))
        .groupBy("source")
        .agg(F.bool_or("is_succeeded").alias("is_succeeded"))
    )
    is_final = ~F.col("is_succeeded")
    paths = min_hops_to_sinks(
        _links(successions, match).select("source", "target").distinct()
    )
    codes_without_path = codes.join(
        paths.select("source").distinct(), "source", "left_anti"
    ).select("source", F.when(is_final, F.col("source")), F.when(is_final, 0))
    return paths.union(codes_without_path).toDF("source_code", "final_code", "hops")


def crosswalk_disagreements(
    crosswalk: DataFrame, successions: DataFrame, match: Match = "fold"
) -> DataFrame:
    """Return mappings that differ between a manual crosswalk and the register, for codes in both.

    listed_in is "crosswalk" for a mapping that cannot be derived from the register, and "register"
    for a final successor missing from the crosswalk. The register is traversed in date order, so a
    change that was later reversed resolves to the original code.

    status is "disagrees" unless the register is ambiguous: "undated" if a code on the path has an
    outgoing edge with no date, or "unresolved" if a code on the path was reorganised again on the
    same day it was reached.
    """
    mapping_cols = ["source_code", "current_code"]
    crosswalk_mappings = crosswalk.select(
        *(normalize_code(name, match).alias(name) for name in mapping_cols)
    )
    resolved = _resolve_successors(successions, match)
    register_mappings = resolved.select(*mapping_cols)
    ambiguities = resolved.groupBy("source_code").agg(F.min("doubt").alias("doubt"))
    mappings = union_by_name(
        crosswalk_mappings.withColumn("side", F.lit("crosswalk")),
        register_mappings.withColumn("side", F.lit("register")),
    ).filter(all_not_null(*mapping_cols))
    mappings = materialize(mappings.distinct())
    common_codes = (
        mappings.groupBy("source_code")
        .agg((F.min("side") != F.max("side")).alias("in_both"))
        .filter("in_both")
    )
    differences = (
        join_splittable(mappings, common_codes, ["source_code"], "left_semi")
        .groupBy(*mapping_cols)
        .agg(F.min("side").alias("listed_in"), F.max("side").alias("also_in"))
        .filter(F.col("listed_in") == F.col("also_in"))
    )
    return join_splittable(differences, ambiguities, ["source_code"]).select(
        *mapping_cols,
        "listed_in",
        F.coalesce("doubt", F.lit("disagrees")).alias("status"),
    )


def stable_area_rates(
    reports: DataFrame, successions: DataFrame, match: Match = "fold"
) -> DataFrame:
    """Compute rates per area: a connected component of codes linked by mergers or splits.

    Area boundaries are constant over time, and each report is counted once. area_code is the
    area's smallest code, and code_count is its number of codes, including those with no reports.
    """
    components = connected_components(_links(successions, match)).toDF(
        "code", "area_code"
    )
    code_counts = components.groupBy("area_code").agg(F.count("*").alias("code_count"))
    reports_with_area = (
        _sum_by_code(reports, match)
        .join(components, "code", "left")
        .withColumn("area_code", F.coalesce("area_code", "code"))
    )
    return with_rate(
        sum_figures(reports_with_area, ["area_code", "snapshot_date"])
        .join(code_counts, "area_code", "left")
        .fillna(1, ["code_count"])
        .select("area_code", "snapshot_date", "code_count", *MEASURE_COLUMNS)
    )


def apportion_history(
    reports: DataFrame, successions: DataFrame, match: Match = "fold"
) -> DataFrame:
    """Apply all later reorganisations to complete reports, apportioning them at each split.

    Totals per date are preserved. Final shares are computed from the register alone, so the
    reports are joined once regardless of chain length.
    """
    transfers = materialize(_transfer_shares(successions, match))
    events = transfers.select("code", "day").distinct()
    final_shares = _resolve_final_shares(transfers, events)

    code_totals = _sum_by_code(reports.filter(all_not_null(*MEASURE_COLUMNS)), match)
    dated_events = events.withColumnRenamed("day", "snapshot_date")
    share = F.coalesce("share", F.lit(1.0))
    with_next_event = join_next_event(
        code_totals, dated_events, "code", "snapshot_date", name="day"
    )
    apportioned = join_salted(
        with_next_event, final_shares, ["code", "day"], "left"
    ).select(
        F.coalesce("final_code", "code").alias("final_code"),
        "snapshot_date",
        *((as_double(name) * share).alias(name) for name in MEASURE_COLUMNS),
    )
    return with_rate(sum_figures(apportioned, ["final_code", "snapshot_date"]))


def _code_pairs(successions: DataFrame, match: Match) -> DataFrame:
    return successions.withColumns(
        {
            "source": normalize_code("predecessor_code", match),
            "target": normalize_code("successor_code", match),
        }
    )


def _links(successions: DataFrame, match: Match) -> DataFrame:
    """Return the edges between different codes, excluding closures and self-loops."""
    return _code_pairs(successions, match).filter(F.col("source") != F.col("target"))


def _resolve_successors(successions: DataFrame, match: Match) -> DataFrame:
    """Map each source_code in the register to every reachable current_code and ambiguity.

    As in `_resolve_final_shares`, the nodes are reorganisation events. An ambiguity is modelled as
    an extra sink node and reported in the doubt column.
    """

    def make_node(
        code: Column | None, day: Column | None, ambiguity: Column | None = None
    ) -> Column:
        fields = F.struct(*(F.lit(value) for value in (code, day, ambiguity)))
        return fields.cast("struct<code: string, day: date, doubt: string>")

    code, day = F.col("code"), F.col("day")
    links = (
        _links(successions, match)
        .select("source", "target", "effective_date")
        .distinct()
    )
    links = materialize(links.toDF("giver", "code", "day"))
    events = links.select(F.col("giver").alias("code"), "day").distinct()
    dated_events = events.filter(all_not_null("day"))
    undated_events = events.filter(day.isNull()).select(
        "code", F.lit("undated").alias("undated")
    )
    incoming_events = links.filter(all_not_null("day")).select("code", "day").distinct()
    next_events = (
        join_next_event(incoming_events, dated_events, "code", "day", name="next_day")
        .join(undated_events, "code", "left")
        .join(
            dated_events.withColumn("same_day", F.lit("unresolved")),
            ["code", "day"],
            "left",
        )
    )
    ambiguity = F.coalesce("undated", "same_day")
    ambiguity_sink = F.when(ambiguity.isNotNull(), make_node(None, None, ambiguity))
    targets = F.array_compact(
        F.array(make_node(code, F.col("next_day")), ambiguity_sink)
    )
    edges = join_splittable(links, next_events, ["code", "day"]).select(
        make_node(F.col("giver"), day).alias("source"),
        F.explode(targets).alias("target"),
    )
    resolved = min_hops_to_sinks(edges.distinct()).select(
        "source.code", "target.code", "target.doubt"
    )

    codes = _code_pairs(successions, match).select(
        F.explode(F.array("source", "target"))
    )
    unchanged = codes.toDF("code").distinct().join(dated_events, "code", "left_anti")
    unchanged = unchanged.join(undated_events, "code", "left").select(
        "code", "code", "undated"
    )
    return resolved.toDF("source_code", "current_code", "doubt").union(unchanged)


def _sum_by_code(reports: DataFrame, match: Match) -> DataFrame:
    valid_reports = reports.filter(all_not_null("org_code", "snapshot_date"))
    return sum_figures(
        valid_reports,
        [normalize_code("org_code", match).alias("code"), "snapshot_date"],
    )


def _transfer_shares(successions: DataFrame, match: Match) -> DataFrame:
    """Compute each successor's share, normalised to sum to 1 per code and day."""
    raw_shares = (
        _links(successions, match)
        .withColumn("stated", F.coalesce("split_share", F.lit(1)))
        .filter(all_not_null("effective_date") & (F.col("stated") > 0))
        .groupBy("source", "effective_date", "target")
        .agg(F.max("stated"))
        .toDF("code", "day", "successor", "stated")
    )
    totals = raw_shares.groupBy("code", "day").agg(F.sum("stated").alias("total"))
    return join_splittable(raw_shares, totals, ["code", "day"]).select(
        "code", "day", "successor", ratio("stated", "total").alias("share")
    )


def _resolve_final_shares(transfers: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the share of each (code, day) transfer that reaches each final_code.

    The nodes are reorganisation events rather than codes. Edges only point to later events, so
    the graph is acyclic even when the codes themselves form a cycle.
    """

    def make_node(code_col: str, day_col: str) -> Column:
        return F.struct(F.col(code_col).alias("code"), F.col(day_col).alias("day"))

    incoming_events = transfers.select(
        F.col("successor").alias("code"), "day"
    ).distinct()
    next_events = join_next_event(
        incoming_events, events, "code", "day", name="next_day"
    )
    next_events = next_events.withColumnRenamed("code", "successor")
    edges = transfers.join(next_events, ["successor", "day"]).select(
        make_node("code", "day").alias("source"),
        make_node("successor", "next_day").alias("target"),
        F.col("next_day").isNull().alias("settled"),
        "share",
    )
    return propagate_shares_to_sinks(edges).select(
        "source.code", "source.day", F.col("target.code").alias("final_code"), "share"
    )
