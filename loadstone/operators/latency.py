"""Request latency analysis: exact timer statistics, approximate quantiles and a regression model."""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common import limits
from loadstone.common.joins import lookup, materialize_with_size
from loadstone.common.ordering import running_total
from loadstone.common.rows import explode_variants
from loadstone.functions.numbers import finite_or_null, is_finite

QUANTILES = {
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p98": 0.98,
    "p99": 0.99,
    "p999": 0.999,
}
# Request array columns whose lengths are the latency model's features.
MODEL_FEATURES = ("clauses", "filters", "facet_fields", "sort_keys")

# A task buffers the values of about this many groups at once, so they share its ``rows_per_task`` budget.
_GROUPS_AT_ONCE = 128


def _interpolate_quantiles(
    quantiles: Mapping[str, float], size: Column, value_at: Callable[[Column], Column]
) -> list[Column]:
    def interpolate(probability: float) -> Column:
        position = probability * (size - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (position - F.floor(position)) * (upper - lower)

    return [
        interpolate(probability).alias(name) for name, probability in quantiles.items()
    ]


def _compute_quantiles_by_rank(
    rows: DataFrame, group: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    cumulative_counts = running_total(
        rows.groupBy(*group, value).count(), group, [value], "count", "up_to"
    )

    def value_at(position: Column) -> Column:
        return F.max(
            F.when(
                position.between(F.col("up_to") - F.col("count"), F.col("up_to") - 1),
                F.col(value),
            )
        )

    quantile_cols = _interpolate_quantiles(quantiles, F.col("group_total"), value_at)
    return (
        cumulative_counts.groupBy(*group, "group_total")
        .agg(*quantile_cols)
        .drop("group_total")
    )


def _compute_quantiles_by_array(
    rows: DataFrame, group: Sequence[str], value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    sorted_values = rows.groupBy(*group).agg(
        F.sort_array(F.collect_list(value)).alias("_values")
    )
    quantile_cols = _interpolate_quantiles(
        quantiles,
        F.size("_values"),
        lambda position: F.get("_values", position.cast("int")),
    )
    return sorted_values.select(*group, *quantile_cols)


def compute_exact_quantiles(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    quantiles: Mapping[str, float],
    many_groups: bool = False,
) -> DataFrame:
    """Return each group's linearly interpolated quantiles of the non-null ``value``, one column per quantile.

    Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This instead counts
    each value, runs a distributed sort on the values and selects those at the target ranks.
    With ``many_groups``, group sizes are computed first so that small groups need only a single shuffle.
    """
    rows = rows.where(F.col(value).isNotNull())
    if not many_groups:
        return _compute_quantiles_by_rank(rows, group, value, quantiles)
    # Group sizes are counted by key hash; at worst, a collision classifies a small group as large.
    hashed_rows = rows.select(*group, value, F.xxhash64(*group).alias("_key"))
    size_threshold = limits.rows_per_task(rows.sparkSession) // _GROUPS_AT_ONCE
    large_group_keys = materialize_with_size(
        hashed_rows.groupBy("_key")
        .count()
        .where(F.col("count") > size_threshold)
        .select("_key")
    )
    small_groups, large_groups = (
        lookup(hashed_rows, large_group_keys, ["_key"], how) for how in ("anti", "semi")
    )
    return _compute_quantiles_by_array(small_groups, group, value, quantiles).union(
        _compute_quantiles_by_rank(large_groups, group, value, quantiles)
    )


def compute_timer_stats(timings: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return the exact count, min, max, mean, standard deviation and quantiles of each group's ``ms``."""
    timings = timings.where(F.col("ms").isNotNull())
    summary_stats = timings.groupBy(*group).agg(
        F.count("*").alias("samples"),
        F.min("ms").alias("min_ms"),
        F.max("ms").alias("max_ms"),
        F.avg("ms").alias("mean_ms"),
        F.coalesce(F.stddev_samp("ms"), F.lit(0.0)).alias("stddev_ms"),
    )
    quantiles = compute_exact_quantiles(
        timings,
        group,
        "ms",
        {f"{name}_ms": probability for name, probability in QUANTILES.items()},
    )
    return summary_stats.join(quantiles, list(group))


def extract_timer_values(
    samples: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Unpivot samples into ``timer`` and ``ms`` rows: ``round_trip`` if finite, and ``qtime`` if the request succeeded."""
    timers = {
        "round_trip": {"ms": finite_or_null(F.col("round_trip_ms"))},
        "qtime": {"ms": F.when(~F.col("failed"), F.col("qtime_ms").cast("double"))},
    }
    return samples.select(*passthrough_cols, explode_variants("timer", timers)).dropna(
        subset="ms"
    )


def compute_query_timer_stats(samples: DataFrame) -> DataFrame:
    """Return the statistics of ``extract_timer_values`` per run and ``timer``."""
    return compute_timer_stats(
        extract_timer_values(samples, "run_id"), ["run_id", "timer"]
    )


def estimate_server_quantiles(
    samples: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each server's round-trip quantiles in one pass, each within ``rank_error`` of its rank."""
    valid_samples = samples.where(
        F.col("server_node").isNotNull() & is_finite("round_trip_ms")
    )
    # Merging the per-task summaries can increase the error, so each gets only a fraction of the error budget.
    estimates = F.percentile_approx(
        "round_trip_ms", list(QUANTILES.values()), round(4 / rank_error)
    )
    per_server = valid_samples.groupBy("server_node").agg(
        F.count("*").alias("samples"), estimates.alias("estimates")
    )
    quantile_rows = {
        name: {"samples": F.col("samples"), "estimate_ms": F.col("estimates")[i]}
        for i, name in enumerate(QUANTILES)
    }
    return per_server.select(
        "server_node", explode_variants("quantile_name", quantile_rows)
    )


def _build_feature_columns() -> list[Column]:
    return [F.lit(1), *(F.size(F.coalesce(name, F.array())) for name in MODEL_FEATURES)]


def build_latency_training_data(samples: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's ``features``, its number of valid ``samples`` and their summed ``log_ms``."""
    valid_samples = samples.where(
        ~F.col("failed") & is_finite("round_trip_ms") & (F.col("round_trip_ms") > 0)
    )
    sample_totals = valid_samples.groupBy("query_id").agg(
        F.count("*").alias("samples"), F.sum(F.log("round_trip_ms")).alias("log_ms")
    )
    request_features = requests.select(
        "query_id", F.array(*_build_feature_columns()).alias("features")
    )
    return request_features.join(sample_totals, "query_id", "left").fillna(
        {"samples": 0, "log_ms": 0.0}
    )


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[float] | None:
    """Solve the normal equations, or return None if singular. Exact arithmetic makes that check reliable."""
    for pivot_index in range(len(equations)):
        pivot_row = equations[pivot_index]
        if pivot_row[pivot_index] == 0:
            return None
        pivot_row = [entry / pivot_row[pivot_index] for entry in pivot_row]
        equations = [
            (
                pivot_row
                if i == pivot_index
                else [
                    entry - row[pivot_index] * pivot_entry
                    for entry, pivot_entry in zip(row, pivot_row)
                ]
            )
            for i, row in enumerate(equations)
        ]
    return [float(row[-1]) for row in equations]


def fit_latency_model(training_data: DataFrame) -> list[float] | None:
    """Fit ``ln(round_trip_ms)`` by least squares on ``build_latency_training_data`` output, weighting samples equally.

    Returns the intercept and one coefficient per feature, or None if there is no unique solution.
    """
    features = [F.col("features")[i] for i in range(len(MODEL_FEATURES) + 1)]
    weight = F.col("samples").cast("decimal(19, 0)")
    gram, moments = training_data.agg(
        F.array(
            *(
                F.array(*(F.sum(weight * x_i * x_j) for x_j in features))
                for x_i in features
            )
        ),
        F.array(*(F.sum(F.col("log_ms") * x_i) for x_i in features)),
    ).first()
    return _solve_normal_equations(
        [
            [Fraction(entry or 0) for entry in (*row, moment)]
            for row, moment in zip(gram, moments)
        ]
    )


def predict_latency(
    request_features: DataFrame, coefficients: Sequence[float] | None
) -> DataFrame:
    """Return ``query_id``, ``samples`` and the predicted typical latency ``predicted_ms``, null if there is no model."""
    predicted_log_ms = F.lit(None).cast("double")
    if coefficients is not None:
        predicted_log_ms = sum(
            F.col("features")[i] * coefficient
            for i, coefficient in enumerate(coefficients)
        )
    return request_features.select(
        "query_id", "samples", F.exp(predicted_log_ms).alias("predicted_ms")
    )
