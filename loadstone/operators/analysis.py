"""Text analysis on a DataFrame of tokens with columns ``id``, ``lang``, ``pos`` and ``token``.

Each step is a lookup join against a word list from ``sources.config``, which avoids shuffling the tokens.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.rows import explode_variants, get_shuffle_partitions
from loadstone.functions.text import TOKEN_PATTERN, tokens
from loadstone.schema import get_key_columns
from loadstone.sources import config

APOSTROPHES = "'’"


def select_texts(
    documents: DataFrame, text_col: str = "body_txt", lang_col: str = "lang_s"
) -> DataFrame:
    """Return ``id``, ``lang`` and ``text`` for documents with non-null text."""
    return documents.where(F.col(text_col).isNotNull()).select(
        "id", F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    )


def tokenize(texts: DataFrame) -> DataFrame:
    """Split texts into tokens with zero-based positions."""
    return texts.select(
        "id", "lang", F.posexplode(tokens("text")).alias("pos", "token")
    )


def tokenize_with_elision(texts: DataFrame, articles: DataFrame) -> DataFrame:
    """Tokenize texts, removing each language's elided articles without leaving position gaps."""
    elided_forms = F.explode(
        F.array(*(F.concat("token", F.lit(apostrophe)) for apostrophe in APOSTROPHES))
    ).alias("form")
    elisions_by_lang = (
        articles.select("lang", elided_forms)
        .groupBy("lang")
        .agg(F.collect_set("form").alias("elided"))
    )

    def is_not_elided(token: Column) -> Column:
        return ~F.array_contains("elided", token).eqNullSafe(True)

    raw_tokens = F.regexp_extract_all(
        F.lower("text"), F.lit(f"{TOKEN_PATTERN}[{APOSTROPHES}]?"), 0
    )
    exploded_tokens = F.posexplode(F.filter(raw_tokens, is_not_elided)).alias(
        "pos", "token"
    )
    token_rows = lookup(texts, elisions_by_lang, ["lang"]).select(
        "id", "lang", exploded_tokens
    )
    return token_rows.withColumn("token", F.rtrim("token", F.lit(APOSTROPHES)))


def remove_stop_words(token_rows: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove language-specific stop words, preserving the positions of the remaining tokens."""
    return lookup(token_rows, stop_words, ["lang", "token"], "anti").select(
        *token_rows.columns
    )


def expand_synonyms(token_rows: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Replace each token with its synonyms, if any, and keep the original as ``source_token``."""
    with_synonyms = lookup(token_rows, synonyms, ["token"]).withColumnRenamed(
        "token", "source_token"
    )
    expanded_token = F.explode(F.coalesce("synonyms", F.array("source_token")))
    return with_synonyms.withColumn("token", expanded_token).select(
        *token_rows.columns, "source_token"
    )


def override_stems(
    token_rows: DataFrame, dictionary: DataFrame, protected: DataFrame
) -> DataFrame:
    """Add each token's ``stem`` and the ``rule`` applied: ``protected``, ``dictionary`` or ``none``."""
    with_stems = lookup(
        token_rows, dictionary.withColumnRenamed("stem", "_stem"), ["lang", "token"]
    )
    flagged_tokens = lookup(
        with_stems, protected.withColumn("_protected", F.lit(True)), ["token"]
    )
    rule = (
        F.when(F.col("_protected"), "protected")
        .when(F.col("_stem").isNotNull(), "dictionary")
        .otherwise("none")
    )
    stem = F.when(rule == "dictionary", F.col("_stem")).otherwise(F.col("token"))
    return flagged_tokens.select(
        *token_rows.columns, stem.alias("stem"), rule.alias("rule")
    )


class WordLists(NamedTuple):
    """Word lists for the analysis chain. Reuse an instance to avoid measuring the lists' sizes repeatedly."""

    articles: DataFrame
    stop_words: DataFrame
    synonyms: DataFrame
    stems: DataFrame
    protected: DataFrame

    @classmethod
    def read(cls, config_lines: DataFrame) -> Self:
        """Parse the word lists from the lines of a configuration directory's files."""
        readers = (
            config.elided_articles,
            config.stop_words,
            config.synonyms,
            config.stem_dictionary,
        )
        return cls(
            *(reader(config_lines) for reader in readers),
            config.read_protected_words(config_lines),
        )


def analyze(texts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Run the full analysis chain: elision, stop word removal, synonym expansion and stem overrides."""
    return (
        tokenize_with_elision(texts, word_lists.articles)
        .transform(remove_stop_words, word_lists.stop_words)
        .transform(expand_synonyms, word_lists.synonyms)
        .transform(override_stems, word_lists.stems, word_lists.protected)
    )


def analyzed_term_counts(
    documents: DataFrame, fields: Sequence[str], lang: str, word_lists: WordLists
) -> DataFrame:
    """Count terms like ``term_index.compute_term_counts``, after running ``analyze`` with language ``lang``.

    ``tf`` counts the source tokens that produced a term, and ``field_len`` counts tokens excluding stop words.
    """
    key_columns = get_key_columns(documents.columns)
    texts = documents.select(
        *key_columns,
        explode_variants("field", {field: {"text": F.col(field)} for field in fields}),
    )
    texts = texts.select(
        F.struct(*key_columns, "field").alias("id"), F.lit(lang).alias("lang"), "text"
    ).dropna()
    analyzed = analyze(
        texts.repartition(get_shuffle_partitions(texts), "id"), word_lists
    )
    term_positions = analyzed.groupBy("id", F.col("stem").alias("term")).agg(
        F.collect_set("pos").alias("positions")
    )
    field_stats = term_positions.groupBy("id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).alias(
            "field_len"
        ),
        F.sort_array(
            F.collect_list(F.struct("term", F.size("positions").alias("tf")))
        ).alias("counts"),
    )
    return field_stats.select("id.*", "field_len", "counts")


def build_term_dictionary(texts: DataFrame, config_lines: DataFrame) -> DataFrame:
    """Compute document frequency and source token occurrences per ``lang`` and analyzed ``term``."""
    # Repartition the texts by id up front so the per-document aggregation doesn't shuffle the tokens.
    analyzed = analyze(
        texts.repartition(get_shuffle_partitions(texts), "id"),
        WordLists.read(config_lines),
    ).fillna({"lang": ""})
    term_freqs = analyzed.groupBy("id", "lang", F.col("stem").alias("term")).agg(
        F.count_distinct("pos").alias("tf")
    )
    return term_freqs.groupBy("lang", "term").agg(
        F.count("*").alias("doc_freq"), F.sum("tf").alias("occurrences")
    )
