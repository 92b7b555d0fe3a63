"""Top-k retrieval for sorted pages that narrows the sort field's range to avoid ranking all matches.

Each condition first gets an extra range filter: a prefix of its first sort field's order that is expected to contain
several pages of matches. Every match inside that range sorts before every match outside it, so if the range fills the
page, the result is exact, including ties. Otherwise a much wider range is tried, and finally the whole field.

The ranges are narrow, so ``matching`` joins them by cell, and the number of candidate documents per condition scales
with its page size rather than its match count. All estimates here affect only performance, not results.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.rows import compute_once
from loadstone.common.scratch import materialize, materialize_observing
from loadstone.operators import matching

# Size the initial range for this many pages, since filters may reject most of its documents.
_INITIAL_PAGES = 16
_GROWTH_FACTOR = 32
# Only try a narrowed range if it excludes most of a condition's matches.
_MAX_RANGE_FRACTION = 0.25


def _estimate_match_count(size: int) -> Column:
    """Estimate how many of ``size`` documents match a condition's keys, assuming the keys are independent."""

    def estimate_selectivity(key: Column) -> Column:
        return F.get(F.filter("weights", lambda entry: entry["key"] == key), 0)[
            "doc_freq"
        ] / max(size, 1)

    all_of_probability = F.aggregate(
        F.transform("all_of", estimate_selectivity), F.lit(1.0), operator.mul
    )
    miss_probability = F.aggregate(
        F.transform("any_of", lambda key: 1 - estimate_selectivity(key)),
        F.lit(1.0),
        operator.mul,
    )
    return (
        size
        * all_of_probability
        * F.when(F.size("any_of") > 0, 1 - miss_probability).otherwise(1.0)
    )


def _first_sort_key() -> Column:
    return F.get("sort_keys", 0)


def _is_sorted_by(fields: Sequence[str]) -> Column:
    """Check whether a condition's first sort key is one of the ``fields`` that support range filters."""
    return _first_sort_key()["field"].isin(
        list(matching.build_comparable_values(fields))
    )


def _interpolate_cdf(value: Column, quantiles: Column) -> Column:
    """Interpolate the fraction of a field's values below ``value`` from its evenly spaced ``quantiles``."""
    num_below = F.size(F.filter(quantiles, lambda quantile: quantile < value))
    last_index = F.size(quantiles) - 1
    left = F.get(quantiles, num_below - 1)
    right = F.get(quantiles, num_below)
    interpolated = F.try_divide(
        num_below - 1 + F.try_divide(value - left, right - left), last_index
    )
    return (
        F.when(num_below == 0, 0.0)
        .when(num_below > last_index, 1.0)
        .otherwise(interpolated)
    )


def _interpolate_inverse_cdf(fraction: Column, quantiles: Column) -> Column:
    """Interpolate the value at a cumulative ``fraction``; the inverse of ``_interpolate_cdf``."""
    position = F.least(fraction, F.lit(1.0)) * (F.size(quantiles) - 1)
    left, right = (
        F.get(quantiles, index.cast("int"))
        for index in (F.floor(position), F.ceil(position))
    )
    return left + (position - F.floor(position)) * (right - left)


def _with_sort_quantiles(
    conditions: DataFrame, quantiles: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Add the quantiles of each condition's first sort field as ``_marks``, negated if the order is descending."""
    quantile_arrays = {
        field: F.from_json(F.lit(str(list(values))), "array<double>")
        for field, values in quantiles.items()
    }
    sort_quantiles = matching.get_value_by_name(
        _first_sort_key()["field"], quantile_arrays
    )
    negated = F.reverse(F.transform(sort_quantiles, operator.neg))
    return compute_once(
        conditions,
        _marks=F.when(_first_sort_key()["descending"], negated).otherwise(
            sort_quantiles
        ),
    )


def _with_range_estimates(
    conditions: DataFrame, quantiles: Mapping[str, Sequence[int]], size: int
) -> DataFrame:
    """Add the estimated ``_matches`` over the whole sort field, and the CDF at the condition's bounds on that field."""
    sort_key = _first_sort_key()
    sort_quantiles = F.col("_marks")
    lo, hi = (
        endpoint.cast("double")
        for endpoint in matching.get_field_bounds(sort_key["field"])
    )
    range_start = F.when(sort_key["descending"], -hi).otherwise(lo)
    range_end = F.when(sort_key["descending"], -lo).otherwise(hi)
    with_endpoints = compute_once(
        _with_sort_quantiles(conditions, quantiles), _lead=range_start, _tail=range_end
    )
    cdf_columns = (
        _interpolate_cdf(F.col(name), sort_quantiles).alias(name)
        for name in ("_lead", "_tail")
    )
    return with_endpoints.select(
        *conditions.columns, _estimate_match_count(size).alias("_matches"), *cdf_columns
    )


def _narrow_sort_ranges(
    conditions: DataFrame, quantiles: Mapping[str, Sequence[int]], target_matches: int
) -> DataFrame:
    """Restrict each condition to the prefix of its sort range that is expected to contain ``target_matches``."""
    sort_key = _first_sort_key()
    cutoff = _interpolate_inverse_cdf(
        F.col("_lead") + F.try_divide(F.lit(target_matches), "_matches"),
        F.col("_marks"),
    )
    desc_bound = matching.bound(sort_key["field"], lo=F.floor(-cutoff))
    asc_bound = matching.bound(sort_key["field"], hi=F.ceil(cutoff))
    range_bound = F.when(sort_key["descending"], desc_bound).otherwise(asc_bound)
    return _with_sort_quantiles(conditions, quantiles).withColumn(
        "bounds", F.array_append("bounds", range_bound)
    )


def fill_pages(
    conditions: DataFrame,
    documents: DataFrame,
    fields: Sequence[str],
    rank_matches: Callable[[DataFrame], DataFrame],
    *,
    depth: int,
    size: int,
    worthwhile: int,
) -> tuple[list[DataFrame], DataFrame]:
    """Return the top matches of conditions whose pages a narrowed range fills, and the remaining ``conditions``.

    ``rank_matches`` keeps the top ``depth`` matches per ``condition_id``, numbered as ``part_rank``. ``fields`` are the
    filter and sort fields of the keyed ``documents``, and ``size`` is the document count. A pass runs only if its
    eligible conditions have at least ``worthwhile`` estimated matches in total.
    """
    has_range_sort = _is_sorted_by(fields)
    matches_in_range = F.col("_matches") * (F.col("_tail") - F.col("_lead"))

    def can_narrow(target_matches: int) -> Column:
        return has_range_sort & (
            _MAX_RANGE_FRACTION * matches_in_range >= target_matches
        )

    def materialize_and_check_threshold(
        df: DataFrame, is_eligible: Column, match_count: Column
    ) -> tuple[DataFrame, bool]:
        df, estimated_total = materialize_observing(
            df, F.sum(F.when(is_eligible, match_count))
        )
        return df, bool(estimated_total) and estimated_total >= worthwhile

    conditions, should_narrow = materialize_and_check_threshold(
        conditions, has_range_sort, _estimate_match_count(size)
    )
    if not should_narrow:
        return [], conditions

    quantiles = matching.estimate_field_quantiles(
        documents, matching.build_comparable_values(fields)
    )
    results, target_matches = [], _INITIAL_PAGES * max(depth, 1)
    pending, should_narrow = materialize_and_check_threshold(
        _with_range_estimates(conditions, quantiles, size),
        can_narrow(target_matches),
        matches_in_range,
    )
    while should_narrow:
        narrowed = _narrow_sort_ranges(
            pending.where(can_narrow(target_matches)), quantiles, target_matches
        ).select(conditions.columns)
        top_matches = materialize(
            rank_matches(matching.match_conditions(narrowed, documents, fields))
        )
        completed_ids = top_matches.where(F.col("part_rank") == depth).select(
            "condition_id"
        )
        results.append(top_matches.join(completed_ids, "condition_id", "semi"))
        target_matches *= _GROWTH_FACTOR
        pending, should_narrow = materialize_and_check_threshold(
            pending.join(completed_ids, "condition_id", "anti"),
            can_narrow(target_matches),
            matches_in_range,
        )
    return results, pending.select(conditions.columns)
