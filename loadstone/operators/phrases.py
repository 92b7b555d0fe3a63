"""Match a table of phrase queries against documents in one scan.

A phrase is written ``"some words"`` or ``"some words"~slop``. Each matching token implies a *start* for the phrase:
its position in the text minus its offset in the phrase. The text matches if every word of the phrase maps to a
distinct position and their starts differ by at most the slop. So an intervening word requires a slop of 1, and two
transposed adjacent words require 2.

Common words co-occur in most texts but are rarely adjacent. So each token is paired with its neighbours and joined to
the first two words of all phrases, which costs the same for any number of phrases and fully resolves two-word phrases.
Longer phrases are then verified against word positions. So are single words and phrases with a large slop, in the
documents that contain their rarest word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup, materialize_with_size
from loadstone.common.rows import compute_once, explode_variants
from loadstone.common.scratch import materialize, materialize_observing
from loadstone.functions.text import tokens
from loadstone.schema import get_key_columns

_PHRASE_PATTERN = r'(?s)\A"(.*)"(?:~([0-9]{1,9}))?\z'
_WORD_KEY = ["field", "word"]
# Maximum slop for matching by word pairs; each token is paired with about twice this many neighbours.
_NEAR_SLOP = 8


def is_phrase(term: Column) -> Column:
    """Return whether a term uses phrase syntax."""
    return term.rlike(_PHRASE_PATTERN)


def extract_phrase_text(phrase: Column) -> Column:
    """Return the text between a phrase's quotes."""
    return F.regexp_extract(phrase, _PHRASE_PATTERN, 1)


def _tokenize_fields(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the ``tokens`` of each document and ``field``."""
    per_field = explode_variants(
        "field", {field: {"text": F.col(field)} for field in fields}
    )
    return compute_once(
        documents.select(*get_key_columns(documents.columns), per_field),
        tokens=tokens("text"),
    )


def _find_phrase_candidates(
    phrases: DataFrame, documents: DataFrame, fields: Sequence[str], max_slop: int
) -> DataFrame:
    """Return each phrase's ``key`` and ``size`` with every document matching its first two words within the slop."""
    key_columns = get_key_columns(documents.columns)
    position = F.col("position")
    doc_tokens = _tokenize_fields(documents, fields).select(
        "*", F.posexplode("tokens").alias("position", "word")
    )
    neighbours = (
        F.struct(
            F.get("tokens", position + offset).alias("second"),
            F.lit(abs(offset - 1)).alias("needed"),
        )
        for offset in range(1 - max_slop, max_slop + 2)
        if offset
    )
    pairs = doc_tokens.select(*key_columns, *_WORD_KEY, F.inline(F.array(*neighbours)))
    first = F.get("words", 0).alias("word")
    second = F.get("words", 1).alias("second")
    prefixes = materialize_with_size(
        phrases.select(
            "key", "field", first, second, "slop", F.size("words").alias("size")
        )
    )
    matches = lookup(pairs, prefixes, [*_WORD_KEY, "second"], "inner").where(
        F.col("needed") <= F.col("slop")
    )
    return matches.select("key", "size", *key_columns).distinct()


def _positions(
    words: DataFrame, documents: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Materialize a positional index: the ``positions`` of the given ``words`` in each document."""
    key_columns = get_key_columns(documents.columns)
    doc_tokens = _tokenize_fields(documents, fields).select(
        *key_columns, "field", F.posexplode("tokens").alias("position", "word")
    )
    matched_tokens = lookup(
        doc_tokens, words.select(_WORD_KEY).distinct(), _WORD_KEY, "semi"
    )
    return materialize(
        matched_tokens.groupBy(*key_columns, *_WORD_KEY).agg(
            F.collect_list("position").alias("positions")
        )
    )


def _is_within_slop(hits: Column, size: Column, slop: Column) -> Column:
    """Return whether ``hits``, sorted by ``start``, map each phrase word to a distinct position within ``slop``."""
    max_window_hits = F.least(size * (slop + 1), F.size(hits)).cast("int")

    def matches_from(index: Column) -> Column:
        max_start = F.element_at(hits, index)["start"] + slop
        window_hits = F.slice(hits, index, max_window_hits)

        def assign_earliest_position(assigned: Column, offset: Column) -> Column:
            word_hits = F.filter(
                window_hits,
                lambda hit: (hit["place"] == offset) & (hit["start"] <= max_start),
            )
            return F.concat(
                assigned, F.slice(F.array_except(word_hits["position"], assigned), 1, 1)
            )

        return (
            F.size(
                F.aggregate(
                    F.sequence(F.lit(0), size - 1),
                    F.array().cast("array<int>"),
                    assign_earliest_position,
                )
            )
            == size
        )

    return F.exists(F.sequence(F.lit(1), F.size(hits)), matches_from)


def match_phrases(
    terms: DataFrame, documents: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the ``key`` of each phrase in ``terms`` with the key columns of every matching document.

    ``terms`` has columns ``key``, ``field`` and ``term``; rows that are not phrases on one of the text ``fields`` are
    ignored. Phrases are tokenized the same way as documents, and a phrase without tokens matches nothing.
    """
    key_columns = get_key_columns(documents.columns)
    term = F.col("term")
    slop = F.zeroifnull(F.regexp_extract(term, _PHRASE_PATTERN, 2).try_cast("bigint"))
    phrases = terms.where(is_phrase(term) & F.col("field").isin(list(fields)))
    phrases = phrases.select(
        "key",
        "field",
        tokens(extract_phrase_text(term)).alias("words"),
        slop.alias("slop"),
    )
    size = F.size("words")
    is_near = (size > 1) & (F.col("slop") <= _NEAR_SLOP)
    needs_positions = ~is_near | (size > 2)
    metrics = F.coalesce(F.max(F.when(is_near, F.col("slop"))), F.lit(0)), F.count(
        F.when(needs_positions, True)
    )
    phrases, max_slop, num_to_verify = materialize_observing(phrases, *metrics)
    prefix_matches = _find_phrase_candidates(
        phrases.where(is_near), documents, fields, max_slop
    )
    if not num_to_verify:
        return prefix_matches.drop("size")

    prefix_matches = materialize(prefix_matches)
    words = phrases.where(needs_positions).withColumn("word", F.explode("words"))
    positions = _positions(words, documents, fields)
    doc_freqs = words.where(~is_near).join(
        positions.groupBy(_WORD_KEY).count(), _WORD_KEY, "left"
    )
    rarest_words = doc_freqs.groupBy(phrases.columns).agg(
        F.min(F.struct("count", "word"))["word"].alias("word")
    )
    candidates = lookup(
        positions.drop("positions"), rarest_words, _WORD_KEY, "inner"
    ).drop("word")
    candidates = candidates.unionByName(
        lookup(prefix_matches.where("size > 2").drop("size"), phrases, ["key"], "inner")
    )
    word_positions = candidates.select(
        "*", F.posexplode("words").alias("place", "word")
    ).join(positions, [*key_columns, *_WORD_KEY])

    def build_hit(position: Column) -> Column:
        return F.struct(
            (position - F.col("place")).alias("start"),
            "place",
            position.alias("position"),
        )

    hits = F.sort_array(
        F.flatten(F.collect_list(F.transform("positions", build_hit)))
    ).alias("hits")
    candidate_hits = word_positions.groupBy(candidates.columns).agg(
        hits, F.count("*").alias("places")
    )
    is_match = (F.col("places") == size) & _is_within_slop(
        F.col("hits"), size, F.col("slop")
    )
    return (
        candidate_hits.where(is_match)
        .select("key", *key_columns)
        .union(prefix_matches.where("size = 2").drop("size"))
    )
