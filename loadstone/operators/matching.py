"""Match a table of conditions against keyed documents (see ``keying``) in one scan.

Each condition is indexed by its *anchor*, one key that a matching document must have. A document's keys are joined
to the anchors, and the rest of the condition is evaluated on the joined row. As long as the conditions are small
enough to broadcast, the documents are not shuffled.

When many conditions with narrow ranges share an anchor, each is indexed by the anchor and the cells that cover its
narrowest range (see ``functions.intervals``). A document is then compared only with those whose cells contain its value.

A conditions table has the following columns; any others are passed through:

* ``all_of``: keys that must all be present. The first is the anchor and should ideally be the most selective.
* ``any_of``: keys of which at least one must be present, unless the array is empty.
* ``none_of``: keys that must all be absent.
* ``bounds``: constraints on the document's fields, built with ``bound``.
* ``keying.BLOCK`` (optional): restricts matching to a single block of documents.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common import limits
from loadstone.common.joins import (
    can_broadcast,
    lookup,
    salted_join,
    materialize_with_size,
    total_bytes,
)
from loadstone.common.rows import compute_once, explode_variants
from loadstone.common.scratch import materialize, materialize_observing
from loadstone.functions.intervals import (
    MAX_POSITION,
    cell_at_level,
    covering_cells,
    finest_level,
    quantile_position,
)
from loadstone.functions.times import epoch_micros
from loadstone.operators.keying import BLOCK, EVERY_DOCUMENT
from loadstone.schema import TIMESTAMP_SUFFIX, INTEGER_SUFFIXES, get_key_columns

CONDITION = ("all_of", "any_of", "none_of", "bounds")
LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Cell indexing thresholds: minimum range conditions to enable it, and minimum narrow ranges to apply it to an anchor.
RANGES_WORTH_CELLS = 512
NARROW_RANGES_PER_ANCHOR = 32

# A range is narrow if it covers less than this fraction of a field's values, estimated from _QUANTILES quantiles.
_NARROW_SHARE = 0.25
_QUANTILES = 128
_GRID = ["_field_no", "_level"]


def is_field_of_type(
    field: Column, suffixes: str | tuple[str, ...], columns: Sequence[str]
) -> Column:
    """Check whether ``field`` names one of the ``columns`` with a given type suffix."""
    return field.isin([name for name in columns if name.endswith(suffixes)])


def all_names(names: Column | str) -> Column:
    """Aggregate arrays of field names into one sorted array of the distinct names."""
    row_names = F.sort_array(F.array_distinct(names))
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(row_names))))


def get_value_by_name(name: Column, values: dict[str, Column]) -> Column:
    """Look up ``name`` in ``values``, returning null if it is not found."""
    return F.coalesce(
        *(F.when(name == key, value) for key, value in values.items()), F.lit(None)
    )


def bound(
    field: Column,
    present: Column | bool = True,
    lo: Column | None = None,
    hi: Column | None = None,
) -> Column:
    """Require a field to be present or absent, with optional limits for integers and timestamps (in microseconds)."""
    return F.struct(
        field.alias("field"),
        F.lit(present).alias("present"),
        F.lit(lo).cast("bigint").alias("lo"),
        F.lit(hi).cast("bigint").alias("hi"),
    )


def has_limits(item: Column) -> Column:
    """Check whether a ``bound`` has a lower or upper limit."""
    return item["lo"].isNotNull() | item["hi"].isNotNull()


def get_field_bounds(field: Column) -> tuple[Column, Column]:
    """Return the minimum and maximum values of ``field`` allowed by a condition's ``bounds``."""
    field_bounds = F.filter("bounds", lambda item: item["field"] == field)
    return F.nvl(F.array_max(field_bounds["lo"]), F.lit(LOWEST)), F.nvl(
        F.array_min(field_bounds["hi"]), F.lit(HIGHEST)
    )


def build_comparable_values(columns: Sequence[str]) -> dict[str, Column]:
    """Map each timestamp or integer column to the bigint expression used in range comparisons."""
    timestamps = {
        name: epoch_micros(F.col(name))
        for name in columns
        if name.endswith(TIMESTAMP_SUFFIX)
    }
    return timestamps | {
        name: F.col(name).cast("bigint")
        for name in columns
        if name.endswith(INTEGER_SUFFIXES)
    }


def split_most_common_choice(searches: DataFrame) -> DataFrame:
    """Split each search into a ``lead`` part requiring its most common ``any_of`` key and a ``rest`` part excluding it.

    Most matches come from a few common terms in many different combinations. Isolating them yields identical conditions.
    """
    most_common = F.slice("any_of", 1, 1)
    remaining = F.slice("any_of", 2, F.size("any_of"))
    empty_array = F.slice("any_of", 1, 0)
    parts = {
        "lead": {
            "all_of": F.array_union("all_of", most_common),
            "any_of": empty_array,
            "none_of": empty_array,
        },
        "rest": {
            "all_of": F.col("all_of"),
            "any_of": remaining,
            "none_of": most_common,
        },
    }
    search_parts = searches.select(
        *searches.drop("all_of", "any_of").columns, explode_variants("part", parts)
    )
    return search_parts.where((F.col("part") == "lead") | (F.size("any_of") > 0))


def with_condition_id(parts: DataFrame, same: Sequence[str]) -> DataFrame:
    """Add ``condition_id``, a 128-bit hash of the columns in ``same``, so rows with equal values share an id."""
    return parts.withColumn("condition_id", F.unhex(F.md5(F.to_json(F.struct(*same)))))


def _explode_anchors(conditions: DataFrame) -> DataFrame:
    """Explode ``any_of`` into one row per key, each excluding the preceding keys to prevent duplicate matches."""
    exploded = conditions.select(
        "*", F.posexplode_outer("any_of").alias("_earlier", "_choice")
    )
    all_of = F.array_union("all_of", F.array_compact(F.array("_choice")))
    none_of = F.concat("none_of", F.slice("any_of", 1, F.zeroifnull("_earlier")))
    anchor = F.coalesce(F.get(all_of, 0), F.lit(EVERY_DOCUMENT))
    return exploded.withColumns(
        {"all_of": all_of, "none_of": none_of, "_anchor": anchor}
    ).drop("_earlier", "_choice")


def bounds_to_ranges(fields: Sequence[str]) -> list[tuple[Column, str, str]]:
    """Convert the bounds on ``fields`` to tuples of (document value, lower limit SQL, upper limit SQL), all non-null.

    The join can then evaluate them as simple comparisons in generated code. Presence is encoded as 1.
    """
    ranges = []
    values = build_comparable_values(fields)

    def build_limits_sql(field: str, lower: str, upper: str) -> tuple[str, str]:
        field_bounds = f"filter(bounds, item -> item.field = {json.dumps(field, ensure_ascii=False)})"
        lo = f"bigint(array_max({field_bounds}.{lower}))"
        hi = f"bigint(array_min({field_bounds}.{upper}))"
        return f"coalesce({lo}, {LOWEST}L)", f"coalesce({hi}, {HIGHEST}L)"

    for field in fields:
        ranges.append(
            (
                F.isnotnull(field).cast("bigint"),
                *build_limits_sql(field, "present", "present"),
            )
        )
        if field in values:
            ranges.append(
                (
                    F.coalesce(values[field], F.lit(0)),
                    *build_limits_sql(field, "lo", "hi"),
                )
            )
    return ranges


def _matches_remaining_keys() -> Column:
    """Check the non-anchor keys; a cheap check on the second key short-circuits most conditions."""
    keys = F.col("keys")
    all_of = F.col("all_of")
    none_of = F.col("none_of")
    return (
        ((F.size(all_of) < 2) | F.array_contains(keys, F.get(all_of, 1)))
        & (
            (F.size(all_of) < 3)
            | (F.size(F.array_intersect(keys, all_of)) == F.size(all_of))
        )
        & ((F.size(none_of) == 0) | ~F.arrays_overlap(keys, none_of))
    )


def estimate_field_quantiles(
    documents: DataFrame, values: dict[str, Column]
) -> dict[str, list[int]]:
    """Estimate evenly spaced quantiles of each field. They set the cell boundaries, so they affect only performance."""
    probabilities = F.lit([i / _QUANTILES for i in range(_QUANTILES + 1)])
    estimates = documents.agg(
        *(F.percentile_approx(value, probabilities) for value in values.values())
    ).first()
    return {field: quantiles or [] for field, quantiles in zip(values, estimates)}


def _find_narrowest_range(quantiles: dict[str, list[int]]) -> Column:
    """Return ``width``, ``field_no`` and ``lo`` of a condition's narrowest range, measured in quantile positions."""

    def measure_field_range(field_no: int, field: str) -> Column:
        def to_range_struct(endpoints: Column) -> Column:
            return F.struct(
                (endpoints[1] - endpoints[0]).alias("width"),
                F.lit(field_no).alias("field_no"),
                endpoints[0].alias("lo"),
            )

        field_bounds = F.filter(
            "bounds", lambda item: (item["field"] == field) & has_limits(item)
        )
        endpoints = F.array(
            F.nvl(F.array_max(field_bounds["lo"]), F.lit(LOWEST)),
            F.nvl(F.array_min(field_bounds["hi"]), F.lit(HIGHEST)),
        )
        positions = F.transform(
            endpoints, lambda endpoint: quantile_position(endpoint, quantiles[field])
        )
        return F.when(
            F.size(field_bounds) > 0,
            F.transform(F.array(positions), to_range_struct)[0],
        )

    return F.array_min(
        F.array(
            *(
                measure_field_range(*indexed_field)
                for indexed_field in enumerate(quantiles)
            )
        )
    )


def _assign_conditions_to_cells(
    anchored_conditions: DataFrame, quantiles: dict[str, list[int]]
) -> DataFrame:
    """Explode each narrow condition on a hot anchor into one row per covering ``_cell``, with ``_field_no`` and ``_level``.

    The last two identify a *grid*. All other conditions go to a single-cell fallback grid that is not tied to a field.
    """
    with_range = materialize(
        anchored_conditions.withColumn("_range", _find_narrowest_range(quantiles))
    )
    lo = F.col("_range.lo")
    width = F.col("_range.width")
    is_narrow = width < _NARROW_SHARE * MAX_POSITION
    narrow_counts = (
        with_range.where(is_narrow)
        .groupBy("_anchor")
        .agg(F.count("*").alias("_narrow"))
    )
    flagged = lookup(
        with_range,
        materialize_with_size(
            narrow_counts.where(F.col("_narrow") >= NARROW_RANGES_PER_ANCHOR)
        ),
        ["_anchor"],
    )
    flagged = compute_once(
        flagged,
        _is_cut=is_narrow & F.isnotnull("_narrow"),
        _finest=finest_level(lo, lo + width),
    )

    fallback_cells = F.array(
        F.struct(F.lit(0).alias("level"), F.lit(0).cast("bigint").alias("cell"))
    )
    cells = F.when(
        F.col("_is_cut"),
        F.when(width >= 0, covering_cells(lo, lo + width, F.col("_finest"))),
    )
    field_no = (
        F.when(F.col("_is_cut"), F.col("_range.field_no"))
        .otherwise(len(quantiles))
        .alias("_field_no")
    )
    return flagged.select(
        *anchored_conditions.columns,
        field_no,
        F.inline(cells.otherwise(fallback_cells)).alias("_level", "_cell"),
    )


def _assign_documents_to_cells(
    probes: DataFrame, indexed_conditions: DataFrame
) -> DataFrame:
    """Explode each document row into one row per grid used by its anchor's conditions, with its ``_cell`` in that grid."""
    grids = materialize_with_size(
        indexed_conditions.groupBy("_anchor").agg(
            F.collect_set(F.struct(*_GRID)).alias("_grids")
        )
    )
    grid_probes = lookup(probes, grids, ["_anchor"], "inner").select(
        *probes.columns, F.inline("_grids")
    )
    return grid_probes.withColumn(
        "_cell", cell_at_level(F.get("_positions", "_field_no"), F.col("_level"))
    )


def candidate_pairs(
    conditions: DataFrame, documents: DataFrame, bounded: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Join each condition to its candidate documents and return the pairs and the match predicate."""
    key_columns = get_key_columns(documents.columns)
    join_keys = ["_anchor", BLOCK] if BLOCK in conditions.columns else ["_anchor"]
    range_count_expr = F.count(F.when(F.exists("bounds", has_limits), True))
    indexed_conditions, size_bytes, range_count = materialize_observing(
        _explode_anchors(conditions).drop("any_of"), total_bytes(), range_count_expr
    )
    use_broadcast = size_bytes <= limits.get_broadcast_threshold(documents.sparkSession)
    use_cells = bounded and BLOCK not in join_keys and range_count >= RANGES_WORTH_CELLS
    if use_cells:
        values = build_comparable_values(bounded)
        quantiles = estimate_field_quantiles(documents, values)
        positions = (
            quantile_position(value, quantiles[field])
            for field, value in values.items()
        )
        documents = compute_once(documents, _positions=F.array(*positions, F.lit(0)))
        indexed_conditions = materialize_with_size(
            _assign_conditions_to_cells(indexed_conditions, quantiles)
        )
        use_broadcast = can_broadcast(indexed_conditions)

    ranges = {
        f"_range{i}": range_spec
        for i, range_spec in enumerate(bounds_to_ranges(bounded))
    }
    docs_with_values = documents.withColumns(
        {name: value for name, (value, _, _) in ranges.items()}
    )
    limit_exprs = (
        expr
        for name, (_, lo, hi) in ranges.items()
        for expr in (f"{lo} AS {name}_lo", f"{hi} AS {name}_hi")
    )
    conditions_with_limits = indexed_conditions.selectExpr(
        "* EXCEPT (bounds)", *limit_exprs
    )
    in_bounds = " AND ".join(
        ["true", *(f"{name}_lo <= {name} AND {name} <= {name}_hi" for name in ranges)]
    )

    # For a shuffle join, select only the columns the join needs and join the full documents back afterwards.
    probe_columns = (
        ["*"]
        if use_broadcast
        else [*key_columns, *join_keys[1:], *(["_positions"] if use_cells else [])]
    )
    probes = docs_with_values.select(*probe_columns, F.explode("keys").alias("_anchor"))
    if use_cells:
        probes = _assign_documents_to_cells(probes, indexed_conditions)
        join_keys = [*join_keys, *_GRID, "_cell"]
    if use_broadcast:
        pairs = probes.join(F.broadcast(conditions_with_limits), join_keys)
    else:
        pairs = (
            salted_join(
                probes.select(*key_columns, *join_keys),
                conditions_with_limits,
                join_keys,
                "inner",
            )
            .drop(*join_keys)
            .join(docs_with_values, key_columns)
        )
    return pairs, F.expr(in_bounds) & _matches_remaining_keys()


def match_conditions(
    conditions: DataFrame, documents: DataFrame, bounded: Sequence[str]
) -> DataFrame:
    """Return one row per condition and matching document, with the other columns of both.

    ``bounded`` lists the fields whose bounds are checked. This call eagerly evaluates the conditions once.
    """
    pairs, is_match = candidate_pairs(conditions, documents, bounded)
    return pairs.where(is_match).select(
        *conditions.drop(*CONDITION, BLOCK).columns, *documents.columns
    )
