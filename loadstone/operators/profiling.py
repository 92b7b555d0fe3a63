"""Profile a collection's fields: value ranges, cardinalities, frequent terms and conformance to field specs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.ordering import add_group_row_number
from loadstone.common.rows import (
    single_row_df,
    explode_variants,
    get_shuffle_partitions,
)
from loadstone.functions.numbers import finite_or_null
from loadstone.functions.text import terms
from loadstone.operators.term_index import explode_terms
from loadstone.schema import (
    ARRAY_SUFFIX,
    FLOAT_SUFFIXES,
    TIMESTAMP_SUFFIX,
    is_text_field,
)
from loadstone.sources.field_specs import FieldSpec

NULL_PCT_TOLERANCE = 2
# 2^15 registers give a standard error of 0.6 percent.
_HLL_LG_REGISTERS = 15
# The error of Spark's frequent-items sketch is at most this factor times total occurrences / tracked terms.
_SKETCH_ERROR_FACTOR = 3.5


def field_stats(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute null and non-null counts and the finite min and max of each numeric or timestamp field in one pass."""

    def build_aggregates(field: str) -> dict[str, Column]:
        is_timestamp = field.endswith(TIMESTAMP_SUFFIX)
        number = (
            F.lit(None).cast("double")
            if is_timestamp
            else finite_or_null(F.col(field).cast("double"))
        )
        timestamp = F.col(field) if is_timestamp else F.lit(None).cast("timestamp_ntz")
        return {
            "documents": F.count("*"),
            "present": F.count(field),
            "missing": F.count("*") - F.count(field),
            "min_number": F.min(number),
            "max_number": F.max(number),
            "min_time": F.min(timestamp),
            "max_time": F.max(timestamp),
        }

    return documents.agg(
        explode_variants("field", {field: build_aggregates(field) for field in fields})
    )


def estimate_cardinalities(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Estimate each field's distinct count per shard and, by merging the HLL sketches, for the collection."""

    def build_aggregates(field: str) -> dict[str, Column]:
        # Hash the values, because the sketch supports few types and ignores empty strings.
        value_hash = F.when(F.col(field).isNotNull(), F.xxhash64(field))
        return {
            "present": F.count(field),
            "sketch": F.hll_sketch_agg(value_hash, _HLL_LG_REGISTERS),
        }

    per_field = explode_variants(
        "field", {field: build_aggregates(field) for field in fields}
    )
    per_shard = documents.groupBy("shard").agg(per_field)
    # Zero-count rows ensure that every field is reported even for an empty collection.
    placeholders = documents.limit(0).agg(
        F.lit(None).cast("string").alias("shard"), per_field
    )
    scopes = {"collection": {"shard": F.lit("")}, "shard": {"shard": F.col("shard")}}
    scoped = per_shard.union(placeholders).select(
        explode_variants("scope", scopes), "field", "present", "sketch"
    )
    return (
        scoped.where(F.col("shard").isNotNull())
        .groupBy("scope", "shard", "field")
        .agg(
            F.sum("present").alias("present"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def find_frequent_terms(
    documents: DataFrame, fields: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Find each field's frequent terms with fixed-size sketches, without shuffling the vocabulary.

    Every term whose fraction of the field's tokens exceeds ``min_support`` is reported, and none below half of that.
    The error of ``occurrences_estimate`` is at most ``min_support * total_tokens / 4``.
    """
    max_tracked = F.lit(round(_SKETCH_ERROR_FACTOR / (min_support / 4)))
    # Merge the per-partition sketches in two stages so that no single task reads them all.
    bucketed = explode_terms(documents, fields).withColumn(
        "slice", F.spark_partition_id() % get_shuffle_partitions(documents)
    )
    partial_sketches = bucketed.groupBy("field", "slice").agg(
        F.call_function("approx_top_k_accumulate", F.col("term"), max_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("tokens"),
    )
    merged = partial_sketches.groupBy("field").agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("tokens").alias("total_tokens"),
    )
    top_terms = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(round(2 / min_support))
    )
    estimates = merged.select(
        "field",
        F.inline(top_terms).alias("term", "occurrences_estimate"),
        "total_tokens",
    )
    return estimates.where(
        F.col("occurrences_estimate") >= 0.75 * min_support * F.col("total_tokens")
    )


def _build_field_table(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    names = F.lit(list(fields)).cast("array<string>")
    return single_row_df(documents.sparkSession).select(
        F.posexplode(names).alias("field_no", "field")
    )


def fit_zipf(
    documents: DataFrame, fields: Sequence[str], min_count: int = 5
) -> DataFrame:
    """Fit ``ln(count) = intercept - exponent * ln(rank)`` per field, to terms occurring at least ``min_count`` times.

    The fit is null for fields with fewer than two distinct counts.
    """
    counts = (
        explode_terms(documents, fields)
        .groupBy("field", "term")
        .count()
        .where(F.col("count") >= min_count)
    )
    ranked = add_group_row_number(
        counts, ["field"], [F.desc("count"), "term"], "rank", "size"
    )
    regression_args = F.log("count"), F.log("rank")
    has_variance = F.min("count") < F.max("count")
    fits = ranked.groupBy("field").agg(
        F.count("*").alias("terms"),
        F.when(has_variance, -F.regr_slope(*regression_args)).alias("exponent"),
        F.when(has_variance, F.regr_intercept(*regression_args)).alias("intercept"),
        F.when(has_variance, F.regr_r2(*regression_args)).alias("r_squared"),
    )
    return (
        _build_field_table(documents, fields)
        .drop("field_no")
        .join(fits, "field", "left")
        .fillna({"terms": 0})
    )


def _count_nulls_and_distinct(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``nulls`` and ``distinct_values`` per ``field_no``. Text and array fields count distinct terms."""

    def extract_values(field: str) -> Column:
        if is_text_field(field) or field.endswith(ARRAY_SUFFIX):
            return F.when(F.col(field).isNotNull(), terms(field)).otherwise(
                F.array(F.lit(None))
            )
        # Adding zero normalises -0.0 to 0.0; they would otherwise be distinct as strings.
        value = F.col(field) + 0.0 if field.endswith(FLOAT_SUFFIXES) else F.col(field)
        return F.array(value.cast("string"))

    per_field = F.posexplode(
        F.array(*map(extract_values, fields)).cast("array<array<string>>")
    ).alias("field_no", "values")
    field_values = documents.select(per_field).select(
        "field_no", F.explode("values").alias("value")
    )
    counts = field_values.groupBy("field_no", "value").count()
    return counts.groupBy("field_no").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )


def check_against_specs(documents: DataFrame, specs: Sequence[FieldSpec]) -> DataFrame:
    """Validate each field's null percentage and exact distinct count against its spec."""
    fields = [spec.name for spec in specs]
    field_counts = (
        _build_field_table(documents, fields)
        .join(_count_nulls_and_distinct(documents, fields), "field_no", "left")
        .fillna(0)
    )
    max_distinct = F.lit([spec.allowed_values for spec in specs]).cast("array<bigint>")[
        F.col("field_no")
    ]
    expected_null_pct = F.lit([spec.null_pct for spec in specs]).cast("array<bigint>")[
        F.col("field_no")
    ]
    row_count = max(documents.count(), 1)
    null_count = F.col("nulls")
    return field_counts.select(
        "field",
        (100 * null_count / row_count).alias("null_pct"),
        "distinct_values",
        max_distinct.alias("allowed_values"),
        (
            F.abs(100 * null_count - expected_null_pct * row_count)
            <= NULL_PCT_TOLERANCE * row_count
        ).alias("nulls_ok"),
        (F.col("distinct_values") <= max_distinct).alias("values_ok"),
    )
