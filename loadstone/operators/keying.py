"""Reduce a collection to the data that a table of searches needs, scanning its text only once.

A *clause* is an array of terms, each a ``field`` and a ``term``, and matches a document that contains any of them.
Every distinct clause gets a numeric *key*. Every document is materialized with the keys of its matching clauses
and their BM25 impacts, so matching, counting and ranking never read the text. Adjacent documents share a
*block*, which lets ``pruning`` skip them as a unit.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import can_broadcast, salted_join, materialize_with_size
from loadstone.common.rows import (
    compute_once,
    count_elements,
    single_row_df,
    get_shuffle_partitions,
)
from loadstone.common.scratch import materialize, materialize_observing
from loadstone.functions.numbers import floor_div
from loadstone.functions.text import terms
from loadstone.operators.relevance import compute_tf_saturation, compute_term_weight
from loadstone.schema import get_key_columns, is_text_field

# Sentinel used as both the match-all field and its only term, present in every document.
EVERYTHING = "*"
EVERY_DOCUMENT = -1
BLOCK = "_block"

# A block holds 32 documents.
_BLOCK_BITS = 5
_WEIGHTS_WRITTEN_OUT = 8


def build_term_clause(field: Column, values: Column, fields: Sequence[str]) -> Column:
    """Build a clause matching any of ``values`` in ``field``; it matches nothing unless ``field`` is in ``fields``."""
    known_field = F.when(field.isin(list(fields)), field)
    is_text = field.isin([name for name in fields if is_text_field(name)])

    def build_term(value: Column) -> Column:
        token = F.when(is_text, F.lower(F.coalesce(value, F.lit("")))).otherwise(value)
        return F.struct(known_field.alias("field"), token.alias("term"))

    return F.transform(values, build_term)


def assign_clause_keys(searches: DataFrame) -> DataFrame:
    """Assign a ``key`` to each distinct ``clause`` in the searches' ``clauses`` and materialize the result."""
    distinct_clauses = searches.select(
        F.explode("clauses.clause").alias("clause")
    ).distinct()
    return materialize_with_size(
        distinct_clauses.withColumn("key", F.monotonically_increasing_id())
    )


def compute_keyed_score(max_weight_count: int | None = None) -> Column:
    """Return the dot product of a search's ``weights`` and a keyed document's impacts; 1 for a search without clauses.

    If ``max_weight_count``, the maximum number of weights per search, is small, the sum is unrolled for Spark codegen.
    """

    def add_clause_score(acc: Column, entry: Column) -> Column:
        impact = F.get(
            "impacts", (F.array_position("keys", entry["key"]) - 1).cast("int")
        )
        return acc + F.coalesce(entry["weight"] * impact, F.lit(0.0))

    if max_weight_count is None or max_weight_count > _WEIGHTS_WRITTEN_OUT:
        score = F.aggregate("weights", F.lit(0.0), add_clause_score)
    else:
        score = reduce(
            add_clause_score,
            (F.get("weights", i) for i in range(max_weight_count)),
            F.lit(0.0),
        )
    return F.when(F.size("weights") == 0, 1.0).otherwise(score)


class KeyedDocuments(NamedTuple):
    """``documents`` with their ``keys`` and ``impacts``, and ``clauses`` with ``key``, ``doc_freq`` and ``weight``.

    A clause adds its weight times its impact to a document's score. ``size`` is the number of documents.
    """

    documents: DataFrame
    clauses: DataFrame
    size: int

    def with_matches(self, matches: DataFrame) -> "KeyedDocuments":
        """Add extra matches, given as a clause ``key`` and the document key columns. They don't affect scores."""
        key_cols = get_key_columns(self.documents.columns)
        extra_keys = matches.groupBy(key_cols).agg(
            F.collect_set("key").alias("further")
        )
        keys = F.array_union("keys", F.coalesce("further", F.array()))
        documents = materialize(
            self.documents.join(extra_keys, key_cols, "left")
            .withColumn("keys", keys)
            .drop("further")
        )
        return KeyedDocuments(
            documents,
            _with_doc_freqs(self.clauses.drop("doc_freq"), documents),
            self.size,
        )

    def translate(self, searches: DataFrame) -> DataFrame:
        """Replace each search's ``clauses`` with keys and materialize the result. ``query_id`` must be unique.

        Each entry has a ``clause``, a ``boost`` and a ``required`` flag. The result has the required keys in
        ``all_of`` (rarest first), the optional keys in ``any_of`` (most frequent first), and all entries' ``weights``.
        Clauses missing from ``self.clauses`` are dropped, as is any search that loses all its clauses.
        """

        def collect_keys(predicate: Column, rarest_first: bool) -> Column:
            entry = F.when(predicate & F.isnotnull("key"), F.struct("doc_freq", "key"))
            return F.sort_array(F.collect_set(entry), rarest_first)["key"]

        boosted_weight = (F.col("boost") * F.col("weight")).alias("weight")
        weight_entry = F.when(
            F.isnotnull("key"), F.struct("key", boosted_weight, "doc_freq")
        )
        entries = (
            searches.select("*", F.inline_outer("clauses"))
            .drop("clauses")
            .join(self.clauses, "clause", "left")
        )
        translated = entries.groupBy(searches.drop("clauses").columns).agg(
            collect_keys(F.col("required"), True).alias("all_of"),
            collect_keys(~F.col("required"), False).alias("any_of"),
            F.sort_array(F.collect_list(weight_entry)).alias("weights"),
            ((F.count("key") > 0) | (F.count("clause") == 0)).alias("answerable"),
        )
        return materialize(translated.where("answerable").drop("answerable"))


def _with_doc_freqs(clauses: DataFrame, documents: DataFrame) -> DataFrame:
    doc_freqs = (
        documents.select(F.explode("keys").alias("key"))
        .groupBy("key")
        .agg(F.count("*").alias("doc_freq"))
    )
    return clauses.join(doc_freqs, "key", "left").fillna({"doc_freq": 0})


def _materialize_blocks(documents: DataFrame, *aggregates: Column) -> tuple:
    """Materialize documents with block ids; return the DataFrame, its row count and the values of ``aggregates``."""
    with_block_id = documents.withColumn(
        BLOCK, F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)
    )
    return materialize_observing(with_block_id, F.count("*"), *aggregates)


def key_by_scan(
    clauses: DataFrame, documents: DataFrame, kept: Sequence[str], fields: Sequence[str]
) -> KeyedDocuments:
    """Tokenize ``fields`` and materialize each document's ``kept`` columns with the keys of its matching ``clauses``.

    If the clauses can be broadcast, keys are aggregated map-side and only one row per document is shuffled.
    """
    key_cols = get_key_columns(documents.columns)
    field_names = [*fields, EVERYTHING]
    kept = [name for name in dict.fromkeys(kept) if name not in key_cols]

    def get_field_index(field: Column) -> Column:
        return (F.array_position(F.lit(field_names), field) - 1).cast("int")

    # A clause is scored on the field of its first term. That field's index and the clause key are packed into ``hit``.
    scored_field = F.greatest(get_field_index(F.get("clause", 0)["field"]), F.lit(0))
    query_terms = clauses.select(
        (F.col("key") * len(field_names) + scored_field).alias("hit"),
        F.inline("clause"),
    )
    match_all = single_row_df(documents.sparkSession).select(
        *map(F.lit, (EVERY_DOCUMENT * len(field_names), EVERYTHING, EVERYTHING))
    )
    query_terms = query_terms.union(match_all).select(
        "hit", get_field_index(F.col("field")).alias("field_no"), "term"
    )

    tokenized = compute_once(
        documents, field_terms=F.array(*map(terms, fields), F.lit([EVERYTHING]))
    )
    lengths = F.array(*(F.size(F.col("field_terms")[i]) for i in range(len(fields))))
    # Attach the document's columns only to the match-all term, to avoid duplicating them for every token.
    payload = F.when(F.col("field_no") == len(fields), F.col("own")).alias("own")
    by_field = tokenized.withColumn("own", F.struct(*kept, lengths.alias("lengths")))
    by_field = by_field.select(
        *key_cols, "own", F.posexplode("field_terms").alias("field_no", "terms")
    )
    tokens = by_field.select(
        *key_cols, payload, "field_no", F.explode("terms").alias("term")
    )
    join_keys = ["field_no", "term"]
    # The query terms are about the same size as their clauses, so the clauses decide whether to broadcast.
    hits = (
        tokens.join(F.broadcast(query_terms), join_keys)
        if can_broadcast(clauses)
        else salted_join(tokens, query_terms, join_keys, "inner")
    )
    doc_hits = hits.groupBy(key_cols).agg(
        F.first("own", True).alias("own"), F.collect_list("hit").alias("hits")
    )
    keys = F.transform("hits.hit", lambda hit: floor_div(hit, len(field_names))).alias(
        "keys"
    )
    doc_hits = count_elements(doc_hits, "hits", "hit", "tf").select(
        *key_cols, "own.*", "hits", keys
    )

    nonzero_lengths = [
        F.nullif(F.col("lengths")[i], F.lit(0)) for i in range(len(fields))
    ]
    mean_exprs = (F.coalesce(F.avg(length), F.lit(1.0)) for length in nonzero_lengths)
    materialized, num_docs, field_doc_counts, mean_lengths = _materialize_blocks(
        doc_hits, F.array(*map(F.count, nonzero_lengths)), F.array(*mean_exprs)
    )

    def compute_impact(hit: Column) -> Column:
        field_index = F.pmod(hit["hit"], F.lit(len(field_names))).cast("int")
        return compute_tf_saturation(
            hit["tf"],
            F.get("lengths", field_index) / F.get(F.lit(mean_lengths), field_index),
        )

    keyed_docs = materialized.select(
        *key_cols,
        *kept,
        BLOCK,
        "keys",
        F.transform("hits", compute_impact).alias("impacts")
    )
    weight = compute_term_weight(
        F.get(F.lit(field_doc_counts), scored_field), F.col("doc_freq")
    )
    return KeyedDocuments(
        keyed_docs,
        _with_doc_freqs(clauses, keyed_docs).withColumn("weight", F.zeroifnull(weight)),
        num_docs,
    )


def key_by_scores(
    clauses: DataFrame, documents: DataFrame, kept: Sequence[str], scores: DataFrame
) -> KeyedDocuments:
    """Like ``key_by_scan``, but from precomputed term scores, using the maximum ``score`` per document and ``key``."""
    key_cols = get_key_columns(documents.columns)
    repartitioned = scores.repartition(get_shuffle_partitions(scores), *key_cols)
    max_scores = repartitioned.groupBy(*key_cols, "key").agg(
        F.max("score").alias("score")
    )
    hits = max_scores.groupBy(*key_cols).agg(
        F.collect_list(F.struct("key", "score")).alias("hits")
    )
    keys = F.array_append(
        F.coalesce("hits.key", F.array()), F.lit(EVERY_DOCUMENT).cast("bigint")
    )
    doc_cols = list(dict.fromkeys([*key_cols, *kept]))
    joined = documents.select(doc_cols).join(hits, key_cols, "left")
    keyed_docs, num_docs = _materialize_blocks(
        joined.select(
            *doc_cols,
            keys.alias("keys"),
            F.coalesce("hits.score", F.array()).alias("impacts")
        )
    )
    return KeyedDocuments(
        keyed_docs,
        _with_doc_freqs(clauses, keyed_docs).withColumn("weight", F.lit(1.0)),
        num_docs,
    )
