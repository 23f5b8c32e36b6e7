"""Suggest current units for reported codes that are missing from the crosswalk.

A code and its unit tend to share a board and part of a name. Their volumes are also related: when a
code stops reporting, its unit's restated series increases by about the code's size. A logistic
regression trained on the known links weights these features.

The top k units are found exactly, without scoring every pair. All match features except size_fit
are binary, and none has a negative coefficient. Each combination of features defines blocking keys,
and within each block a code is paired with the k nearest units on either side by size. Any more
distant unit in the block for its own features already has k candidates with the same features and
an equal or better size fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratechart.functions.codes import normalize_code
from ratechart.functions.dates import month_index
from ratechart.functions.proportions import as_double
from ratechart.models.logistic import (
    binomial_regression,
    coefficients_of,
    fit_converged,
    logistic,
    with_neutral_example,
    with_relative_weights,
)
from ratechart.operators.feeds import (
    all_not_null,
    largest_value,
    filter_by_org_type,
    union_by_name,
)
from ratechart.operators.joins import join_splittable
from ratechart.operators.ordering import with_ranks
from ratechart.operators.restatement import current_versions
from ratechart.sources.tables import materialize
from ratechart.spec import DEFAULT_SPEC, ChartSpec

# Features that support a match. still_current counts against linking a current code to another unit.
_MATCH_FEATURES = ("same_code", "same_board", "same_region", "shares_word", "size_fit")
EVIDENCE_COLUMNS = (*_MATCH_FEATURES, "still_current")

_EDGE_REPORTS = 3
_RIDGE_PENALTY = 1e-3

# Words found in more than this fraction of all names, such as "Group", are treated as stop words.
_COMMON_WORD_SHARE = 0.03
_RARE_WORD_COUNT = 4
_MAX_UNITS_PER_NORMALIZED_CODE = 100


def suggest_links(
    feed: DataFrame,
    crosswalk: DataFrame,
    hierarchy: DataFrame,
    spec: ChartSpec = DEFAULT_SPEC,
    max_suggestions: int = 3,
) -> DataFrame:
    """Return the most likely units for each unmapped code, with match probability and features.

    A code with no supporting evidence gets one row of nulls, so it still appears in the output.
    """
    codes = materialize(_build_code_profiles(feed, crosswalk, hierarchy, spec))
    units = codes.filter(all_not_null("current_code"))
    known_links = materialize(_known_links(crosswalk, units, spec))
    links = union_by_name(
        known_links, units.select("code", F.col("code").alias("unit"))
    ).distinct()
    size_changes = materialize(_unexplained_size_changes(codes, links))

    reported = codes.filter("reported")
    pairs = union_by_name(
        _match_by_normalized_code(reported, links).withColumn(
            "route", F.lit("spelling")
        ),
        _match_by_nearest_size(
            reported, units, size_changes, max_suggestions
        ).withColumn("route", F.lit("size")),
        known_links.withColumn("route", F.lit("known")),
    )
    # Nearly all pairs belong to linked codes. They are only counted, so they are not materialized.
    linked = reported.join(known_links, "code", "left_semi")
    probability = _fit_link_probability(
        _build_pair_features(pairs, linked, units, size_changes)
    )

    unmapped = reported.filter(~F.col("in_crosswalk"))
    candidates = pairs.join(unmapped.select("code"), "code", "left_semi")
    features = _build_pair_features(candidates, unmapped, units, size_changes)
    rank_window = Window.partitionBy("code").orderBy(
        F.round("probability", 9).desc(), "unit"
    )
    ranked = (
        features.filter(F.greatest(*_MATCH_FEATURES) > 0)
        .withColumn("probability", probability)
        .withColumn("link_rank", F.row_number().over(rank_window))
        .filter(F.col("link_rank") <= max_suggestions)
    )
    suggestions = unmapped.select("code").join(ranked, "code", "left")
    return suggestions.select(
        F.col("code").alias("source_code"),
        "link_rank",
        "current_code",
        "unit_name",
        "probability",
        *EVIDENCE_COLUMNS,
    )


def _build_code_profiles(
    feed: DataFrame, crosswalk: DataFrame, hierarchy: DataFrame, spec: ChartSpec
) -> DataFrame:
    """Build one row per code in the feeds or the hierarchy. Current units have a current_code."""
    code = normalize_code("leaf_code", spec.match).alias("code")
    latest = F.max(F.struct("effective_from", "leaf_name", "mid_code", "top_code"))
    versions = (
        hierarchy.filter(all_not_null("leaf_code"))
        .groupBy(code)
        .agg(latest.alias("latest"))
        .select("code", "latest.leaf_name", "latest.mid_code", "latest.top_code")
    )
    current_codes = (
        current_versions(hierarchy, spec).groupBy(code).agg(F.min("leaf_code"))
    )
    mapped_codes = crosswalk.select(
        normalize_code("source_code", spec.match), F.lit(True)
    ).distinct()
    return (
        _reporting_spans(feed, spec)
        .join(_with_distinctive_words(versions), "code", "full")
        .join(current_codes.toDF("code", "current_code"), "code", "left")
        .join(mapped_codes.toDF("code", "in_crosswalk"), "code", "left")
        .fillna(False, ["reported", "in_crosswalk"])
    )


def _reporting_spans(feed: DataFrame, spec: ChartSpec) -> DataFrame:
    """Return the quarters when each code started and stopped reporting, and its size at each end."""

    def nearest_quarter(month: Column) -> Column:
        return F.round(month / 3).cast("int")

    def median_edge_size(rank_col: str) -> Column:
        return F.median(F.when(F.col(rank_col) <= _EDGE_REPORTS, F.col("size")))

    by_code = Window.partitionBy("code")
    day = F.col("snapshot_date")
    month = month_index("snapshot_date")
    return (
        filter_by_org_type(feed, *spec.unit_types)
        .filter(all_not_null("org_code"))
        .groupBy(normalize_code("org_code", spec.match).alias("code"), "snapshot_date")
        .agg(
            largest_value(spec.denominator_measure, F.col("measure_value") > 0).alias(
                "size"
            )
        )
        .withColumn(
            "from_first", F.row_number().over(by_code.orderBy(day.asc_nulls_last()))
        )
        .withColumn(
            "from_last", F.row_number().over(by_code.orderBy(day.desc_nulls_last()))
        )
        .groupBy("code")
        .agg(
            F.lit(True).alias("reported"),
            # Round to quarters to tolerate a missing first or last month.
            nearest_quarter(F.min(month)).alias("opened"),
            nearest_quarter(F.max(month) + 1).alias("closed"),
            median_edge_size("from_first").alias("opening_size"),
            median_edge_size("from_last").alias("closing_size"),
        )
    )


def _with_distinctive_words(versions: DataFrame) -> DataFrame:
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("leaf_name"), F.lit(r"(\p{L}{3,})"))
    )
    # Few words can exceed the frequency threshold, so the stop words fit in one small array.
    name_count = versions.agg(F.count("*")).scalar()
    stop_words = (
        versions.select(F.explode(words).alias("word"))
        .groupBy("word")
        .count()
        .filter(
            F.col("count")
            > F.greatest(F.lit(_RARE_WORD_COUNT), _COMMON_WORD_SHARE * name_count)
        )
        .agg(F.collect_list("word"))
        .scalar()
    )
    return versions.withColumn("words", F.array_except(words, stop_words))


def _known_links(crosswalk: DataFrame, units: DataFrame, spec: ChartSpec) -> DataFrame:
    links = crosswalk.select(
        normalize_code("source_code", spec.match).alias("code"),
        normalize_code("current_code", spec.match).alias("unit"),
    )
    targets = units.select(F.col("code").alias("unit"))
    return (
        links.filter(all_not_null("code")).distinct().join(targets, "unit", "left_semi")
    )


def _unexplained_size_changes(codes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the net size change per unit and quarter: opening sizes minus closing sizes."""
    events = F.array(
        F.struct(F.col("opened").alias("quarter"), F.col("opening_size").alias("step")),
        F.struct(
            F.col("closed").alias("quarter"), (-F.col("closing_size")).alias("step")
        ),
    )
    return (
        links.join(codes, "code")
        .select("unit", F.inline(events))
        .groupBy("unit", "quarter")
        .agg(F.round(F.sum("step"), 4).alias("step"))
    )


def _match_by_normalized_code(reported: DataFrame, links: DataFrame) -> DataFrame:
    """Pair a code with the units of codes that differ from it only in spaces or punctuation.

    Normalized codes that map to too many units are ambiguous and are ignored.
    """
    normalized_code = F.regexp_replace("code", r"[^\p{L}\p{N}]", "").alias("bare")
    normalized_links = links.groupBy(normalized_code, "unit").agg(
        F.when(F.min("code") == F.max("code"), F.min("code")).alias("only_code")
    )
    selective_keys = (
        normalized_links.groupBy("bare")
        .count()
        .filter(F.col("count") <= _MAX_UNITS_PER_NORMALIZED_CODE)
    )
    # Avoid label leakage: a code's own link must not count as evidence for that link.
    code = F.col("code")
    is_independent_match = ~code.eqNullSafe(F.col("only_code")) | (
        code == F.col("unit")
    )
    return (
        reported.select("code", normalized_code)
        .filter(F.col("bare") != "")
        .join(
            join_splittable(normalized_links, selective_keys, ["bare"], "left_semi"),
            "bare",
        )
        .filter(is_independent_match)
        .select("code", "unit")
    )


def _match_by_nearest_size(
    reported: DataFrame, units: DataFrame, size_changes: DataFrame, k: int
) -> DataFrame:
    """Pair each code with the k nearest units on either side by size, in each of its blocks."""
    closing_codes = reported.withColumn("quarter", F.col("closed"))
    growing_units = units.join(
        size_changes.filter(F.col("step") > 0), F.col("code") == F.col("unit")
    )
    static_keys = _blocking_keys(by_quarter=False)
    quarterly_keys = _blocking_keys(by_quarter=True)
    entries = union_by_name(
        _block_entries(
            closing_codes,
            F.concat(static_keys, quarterly_keys),
            "closing_size",
            is_unit=False,
        ),
        _block_entries(units, static_keys, "opening_size", is_unit=True),
        _block_entries(growing_units, quarterly_keys, "step", is_unit=True),
    )
    is_unit, rank = F.col("is_unit"), F.col("rank")
    ranked = with_ranks(entries, ["block"], "log_size", weight=is_unit.cast("int"))
    neighbour_ranks = F.explode(F.sequence(rank - k, rank + k - 1))
    queries = ranked.filter(~is_unit).select(
        "code", "block", neighbour_ranks.alias("rank")
    )
    candidates = ranked.filter(is_unit).select(
        "block", "rank", F.col("code").alias("unit")
    )
    return (
        queries.filter(rank > 0)
        .join(candidates, ["block", "rank"])
        .select("code", "unit")
    )


def _blocking_keys(by_quarter: bool) -> Column:
    """Build a row's blocking keys at global, region and board scope, with or without a name word."""
    scopes = ([], ["top_code"], ["top_code", "mid_code"])
    time_cols = ["quarter"] if by_quarter else []

    def build_scope_keys(scope_cols: list[str]) -> Column:
        words = F.coalesce("words", F.array())
        # Skip the catch-all block, which would not correspond to any match feature.
        tokens = F.array_append(words, "") if scope_cols or time_cols else words
        parts = [
            part
            for name in (*scope_cols, *time_cols)
            for part in (F.lit(name), F.col(name))
        ]
        return F.transform(tokens, lambda word: F.xxhash64(*parts, F.lit("word"), word))

    return F.concat(*map(build_scope_keys, scopes))


def _block_entries(
    df: DataFrame, block_keys: Column, size_col: str, is_unit: bool
) -> DataFrame:
    # A tiny offset derived from the code's hash breaks rank ties between units of equal size.
    tiebreaker = F.pmod(F.xxhash64("code"), F.lit(2**30)) / 2**48
    return df.select(
        "code",
        F.explode(block_keys).alias("block"),
        (F.log1p(F.zeroifnull(size_col)) + tiebreaker).alias("log_size"),
        F.lit(is_unit).alias("is_unit"),
    )


def _fit_link_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression on labelled pairs and return the link probability expression."""
    grouped = examples.groupBy(*EVIDENCE_COLUMNS, "label").agg(
        as_double(F.count("*")).alias("weight")
    )
    examples = with_neutral_example(grouped, EVIDENCE_COLUMNS)
    estimator = binomial_regression(EVIDENCE_COLUMNS, "p", _RIDGE_PENALTY)
    model = fit_converged(estimator, with_relative_weights(examples))
    coefficients = coefficients_of(model)
    coefficients |= {
        feature: max(coefficients[feature], 0.0) for feature in _MATCH_FEATURES
    }
    return logistic(model.stages[-1].intercept, coefficients)


def _build_pair_features(
    pairs: DataFrame, reported: DataFrame, units: DataFrame, size_changes: DataFrame
) -> DataFrame:
    """Compute the features of each distinct pair, labelled by whether it is a known link."""
    label = F.col("label")
    size = F.col("closing_size")
    # A known link's closing size is already subtracted from the step. Add it back so that the pair
    # is evaluated as if it were not yet linked.
    explained_size = F.when(F.col("code") != F.col("unit"), label * size)
    step = F.try_element_at("steps", "closed") + explained_size
    same_region = F.col("top_code") == F.col("of_unit.top_code")
    features = {
        "same_code": F.col("same_code"),
        "same_board": same_region & (F.col("mid_code") == F.col("of_unit.mid_code")),
        "same_region": same_region,
        "shares_word": F.arrays_overlap("words", "of_unit.words"),
        "size_fit": F.when(
            (step > 0) & (size > 0), F.least(step, size) / F.greatest(step, size)
        ),
        "still_current": all_not_null("current_code")
        & (F.col("code") != F.col("unit")),
    }
    unit_attributes = F.struct(
        "current_code", "leaf_name", "mid_code", "top_code", "words"
    )
    # Attach each unit's size changes as a map to avoid another shuffle of the pairs. The map is
    # bounded by the number of quarters.
    by_quarter = F.map_from_entries(F.collect_list(F.struct("quarter", "step"))).alias(
        "steps"
    )
    enriched_units = units.select(
        F.col("code").alias("unit"), unit_attributes.alias("of_unit")
    ).join(
        size_changes.filter(all_not_null("quarter")).groupBy("unit").agg(by_quarter),
        "unit",
        "left",
    )
    distinct_pairs = (
        pairs.groupBy("code", "unit")
        .agg(
            as_double(F.bool_or(F.col("route") == "known")).alias("label"),
            F.bool_or(F.col("route") == "spelling").alias("same_code"),
        )
        .join(reported, "code")
    )
    return join_splittable(distinct_pairs, enriched_units, ["unit"]).select(
        "code",
        "unit",
        "label",
        "of_unit.current_code",
        F.col("of_unit.leaf_name").alias("unit_name"),
        *(
            F.zeroifnull(as_double(feature)).alias(name)
            for name, feature in features.items()
        ),
    )
