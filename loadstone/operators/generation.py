"""Generate synthetic keys and documents. Output is deterministic for a given seed, regardless of partitioning."""

from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.rows import compute_once, repeat_rows
from loadstone.functions.draws import RandomDraws
from loadstone.functions.times import add_seconds, timestamp_literal
from loadstone.functions.word_draws import sample_zipf_rank, sample_words
from loadstone.operators.documents import random_bucket
from loadstone.schema import (
    DEFAULT_SEED,
    ARRAY_SUFFIX,
    FLOAT_SUFFIXES,
    is_text_field,
    get_type_suffix,
    get_field_type,
)
from loadstone.sources.field_specs import FieldSpec

# Synthetic timestamps are positive or negative offsets from this time.
BASE_TIME = datetime(2013, 5, 8, 20, 36, 38)
KEY_BUCKETS = 100
MAX_LIST_DRAWS = 20


def _generate_scalar_value(spec: FieldSpec, draws: RandomDraws, seed: int) -> Column:
    """Generate a number, timestamp or boolean. With skew, the first value is the mode; booleans are never skewed."""
    suffix = get_type_suffix(spec.name)
    num_values = spec.possible_values
    if suffix == "_b":
        return draws.below(num_values, spec.name) == 1
    value_index = (
        sample_zipf_rank(num_values, draws.uniform(spec.name))
        if spec.skewed
        else draws.below(num_values, spec.name)
    )
    if suffix == "_i":
        return value_index.cast("int")
    if suffix in FLOAT_SUFFIXES:
        # Derive the value from the sampled index rather than the row, so all rows share one pool of values.
        return (
            (RandomDraws(seed, value_index).uniform(spec.name) - 0.5) * 2**32
        ).cast(get_field_type(spec.name))
    offset = value_index if spec.skewed else value_index - (spec.cardinality - 1)
    return (
        offset if suffix == "_l" else add_seconds(timestamp_literal(BASE_TIME), offset)
    )


def _generate_text_value(
    spec: FieldSpec, draws: RandomDraws, vocabulary: Broadcast, vocab_size: int
) -> Column:
    """Generate a single word, space-separated text or an array of words."""
    if not vocab_size:
        raise ValueError(f"{spec.name} needs a vocabulary")

    def generate_words(count: Column) -> Column:
        return sample_words(
            vocabulary,
            min(spec.possible_values, vocab_size),
            spec.skewed,
            draws.bits(spec.name),
            count,
        )

    if is_text_field(spec.name):
        return F.array_join(
            generate_words(draws.below(spec.max_words, f"{spec.name} length") + 1), " "
        )
    if spec.name.endswith(ARRAY_SUFFIX):
        num_draws = draws.below(MAX_LIST_DRAWS, f"{spec.name} length") + 1
        keep_mask = (
            (num_draws > i)
            & ~draws.chance(spec.null_pct / 100, f"{spec.name} null {i}")
            for i in range(MAX_LIST_DRAWS)
        )
        return generate_words(F.size(F.array_remove(F.array(*keep_mask), False)))
    return generate_words(F.lit(1))[0]


def with_synthetic_fields(
    df: DataFrame,
    key_cols: Sequence[str],
    specs: Sequence[FieldSpec],
    vocabulary: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add one synthetic column per spec. Its values depend only on the seed and ``key_cols``.

    Arrays are never null; for them, the spec's ``null_pct`` is the percentage of elements dropped.
    """
    draws = RandomDraws(seed, *key_cols)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary, pa.string())
    )

    def generate_field(spec: FieldSpec) -> Column:
        if spec.draws_words:
            value = _generate_text_value(spec, draws, broadcast_vocab, len(vocabulary))
        else:
            value = _generate_scalar_value(spec, draws, seed)
        if not spec.null_pct or spec.name.endswith(ARRAY_SUFFIX):
            return value
        return F.when(~draws.chance(spec.null_pct / 100, f"{spec.name} null"), value)

    # Computing all fields in one projection would make the generated code too large for the JVM to compile.
    with_scalars = compute_once(
        df,
        **{spec.name: generate_field(spec) for spec in specs if not spec.draws_words},
    )
    with_all_fields = with_scalars.withColumns(
        {spec.name: generate_field(spec) for spec in specs if spec.draws_words}
    )
    return with_all_fields.select(
        *dict.fromkeys([*df.columns, *(spec.name for spec in specs)])
    )


def generate_keys(
    key_bases: DataFrame, keys_per_base: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate keys from each non-null ``key_base`` by appending 0, 1, 2 and so on.

    Returns ``key``, a random ``key_bucket`` in 0..99 and ``key_seed``, which differs even between
    duplicates of a base, so that their documents are generated independently.
    """
    base_counts = (
        key_bases.where(F.col("key_base").isNotNull()).groupBy("key_base").count()
    )
    numbered = repeat_rows(base_counts, F.col("count") * keys_per_base, "key_no")
    draws = RandomDraws(seed, "key_base", "key_no")
    return numbered.select(
        F.concat("key_base", (F.col("key_no") % keys_per_base).cast("string")).alias(
            "key"
        ),
        draws.below(KEY_BUCKETS, "bucket").cast("int").alias("key_bucket"),
        draws.bits("documents").alias("key_seed"),
    )


def generate_documents(
    keys: DataFrame,
    docs_per_key: int,
    specs: Sequence[FieldSpec],
    vocabulary: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate documents ``<key>_0``, ``<key>_1`` and so on, with synthetic fields and a ``random_bucket``."""
    key_cols = ["key_seed", "doc_no"]
    documents = with_synthetic_fields(
        repeat_rows(keys, docs_per_key, "doc_no"), key_cols, specs, vocabulary, seed
    )
    return documents.select(
        F.concat_ws("_", "key", "doc_no").alias("id"),
        *(spec.name for spec in specs),
        random_bucket(RandomDraws(seed, *key_cols)).alias("random_bucket"),
    )
