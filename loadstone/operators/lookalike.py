"""Generate any number of synthetic documents that follow a real collection's value, length and word distributions.

All samples are independent, including across fields. The frequencies are exact and stay distributed, so even the rarest
value can be sampled.
"""

from collections.abc import Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.rows import single_row_df, explode_variants, repeat_rows
from loadstone.functions.text import tokens
from loadstone.functions.word_draws import join_runs
from loadstone.operators.sampling import Sampler
from loadstone.schema import DEFAULT_SEED, is_text_field

ID_PREFIX = "like-"

_WORDS_SUFFIX = " words"
# Approximate number of rows sampled per document; determines how many documents each task generates.
_DRAWS_PER_DOCUMENT = 100


def compute_value_frequencies(documents: DataFrame) -> DataFrame:
    """Compute the frequency (``weight``) of each ``value`` per ``distribution`` in one scan, as strings and including nulls.

    Each field has one distribution. For a text field it holds the token counts, and ``<field> words`` holds the tokens.
    """

    def build_field_columns(field: str) -> dict[str, Column]:
        if is_text_field(field):
            return {"value": F.lit(None).cast("string"), "words": tokens(field)}
        return {
            "value": F.col(field).cast("string"),
            "words": F.lit(None).cast("array<string>"),
        }

    fields = documents.select(
        explode_variants(
            "field", {field: build_field_columns(field) for field in documents.columns}
        )
    )
    value_or_length = F.coalesce("value", F.array_size("words").cast("string"))
    values = fields.select(
        "field",
        F.posexplode(F.array_prepend(F.coalesce("words", F.array()), value_or_length)),
    )
    distribution = F.when(F.col("pos") == 0, F.col("field")).otherwise(
        F.concat("field", F.lit(_WORDS_SUFFIX))
    )
    return (
        values.groupBy(distribution, "col")
        .count()
        .toDF("distribution", "value", "weight")
    )


def generate_lookalike_documents(
    sampler: Sampler,
    field_types: Mapping[str, str],
    count: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``count`` documents with the fields in ``field_types`` from the output of ``compute_value_frequencies``.

    Ids start at ``like-0``. The same seed produces the same documents on any cluster.
    """
    doc_numbers = repeat_rows(
        single_row_df(sampler.sizes.sparkSession), count, "number", _DRAWS_PER_DOCUMENT
    )
    distribution = F.col("distribution")
    value = F.col("value")
    field_samplers = list(sampler.by_size(list(field_types)))
    text_fields = [field for field in field_types if is_text_field(field)]

    def sample_fields(group_sampler: Sampler, names: list[str]) -> DataFrame:
        exploded_names = F.explode(F.lit(names)).alias("distribution")
        return group_sampler.draw(
            doc_numbers.select("number", F.lit(0).alias("place"), exploded_names), seed
        ).drop("place")

    def sample_texts(group_sampler: Sampler, names: list[str]) -> DataFrame:
        length_samplers = (
            (
                length_sampler,
                [field for field in fields if field + _WORDS_SUFFIX in names],
            )
            for fields, length_sampler in field_samplers
        )
        lengths = reduce(
            DataFrame.union,
            (
                sample_fields(length_sampler, fields)
                for length_sampler, fields in length_samplers
                if fields
            ),
        )
        length = value.try_cast("int")
        positions = F.explode(F.when(length > 0, F.sequence(F.lit(1), length))).alias(
            "place"
        )
        vocabulary = F.concat(distribution, F.lit(_WORDS_SUFFIX)).alias("distribution")
        words = group_sampler.draw(
            lengths.select("number", positions, vocabulary), seed
        )
        # When the vocabulary is broadcast, a text's words stay in order and are combined into one row before the shuffle.
        runs = words.mapInArrow(join_runs, words.schema)
        sorted_runs = F.sort_array(F.collect_list(F.struct("place", "value")))
        return runs.groupBy("number", "distribution").agg(
            F.array_join(sorted_runs["value"], " ").alias("value")
        )

    def build_output_column(field: str, data_type: str) -> Column:
        field_value = F.col("values")[field]
        text = F.coalesce(F.col("values")[field + _WORDS_SUFFIX], F.lit(""))
        return (
            F.when(field_value.isNotNull(), text)
            if is_text_field(field)
            else field_value.cast(data_type)
        ).alias(field)

    samples = [
        sample_fields(group_sampler, names) for names, group_sampler in field_samplers
    ]
    if text_fields:
        samples += [
            sample_texts(group_sampler, names)
            for names, group_sampler in sampler.by_size(
                [field + _WORDS_SUFFIX for field in text_fields]
            )
        ]
    values = F.map_from_entries(
        F.collect_list(F.struct("distribution", "value"))
    ).alias("values")
    documents = reduce(DataFrame.union, samples).groupBy("number").agg(values)
    return documents.select(
        F.concat(F.lit(ID_PREFIX), "number").alias("id"),
        *starmap(build_output_column, field_types.items())
    )
