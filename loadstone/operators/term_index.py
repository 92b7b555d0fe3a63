"""Inverted index operations: document frequencies, top terms, postings and signed posting deltas."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.ordering import top_n_per_group
from loadstone.common.rows import count_elements, explode_variants
from loadstone.functions.text import terms
from loadstone.schema import TERM_FIELDS, get_key_columns

TOP_TERMS = 3000
TERM = ["field", "term"]

# Hash buckets for documents with deleted postings; few enough to always broadcast. Collisions only affect performance.
_MARKS = 2**22


def field_terms(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``id``, ``field`` and the array ``terms`` for every document and field."""
    per_field = explode_variants(
        "field", {field: {"terms": terms(field)} for field in fields}
    )
    return documents.select(*get_key_columns(documents.columns), per_field)


def explode_terms(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row of ``field`` and ``term`` per term occurrence."""
    return field_terms(documents, fields).select(
        "field", F.explode("terms").alias("term")
    )


def compute_document_frequencies(
    documents: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return ``field``, ``term`` and ``doc_freq``. Only partial counts are shuffled, never ids."""
    distinct_terms = field_terms(documents, fields).select(
        "field", F.explode(F.array_distinct("terms")).alias("term")
    )
    return distinct_terms.groupBy("field", "term").agg(F.count("*").alias("doc_freq"))


def get_top_terms(
    documents: DataFrame, fields: Sequence[str] = TERM_FIELDS, limit: int = TOP_TERMS
) -> DataFrame:
    """Return the top ``limit`` terms per field by ``doc_freq``, numbered as ``term_rank``."""
    frequencies = compute_document_frequencies(documents, fields)
    return top_n_per_group(
        frequencies, ["field"], [F.desc("doc_freq"), "term"], limit, "term_rank"
    )


def compute_term_counts(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``field_len`` and ``counts``, an array of ``term`` and ``tf``, per document and non-empty ``field``.

    Terms are counted within their document's row, so nothing is shuffled.
    """
    non_empty = (
        field_terms(documents, fields)
        .withColumn("field_len", F.size("terms"))
        .where(F.col("field_len") > 0)
    )
    return count_elements(non_empty, "terms", "term", "tf").withColumnRenamed(
        "terms", "counts"
    )


def postings(counts: DataFrame) -> DataFrame:
    """Explode the output of ``compute_term_counts`` into one row per ``term`` with its ``tf``."""
    return counts.select("*", F.inline("counts")).drop("counts")


def sort_postings(signed: DataFrame) -> DataFrame:
    """Range-partition and sort postings by field, ``sign``, term and document.

    A rare term falls in one partition, while a frequent one spans as many as it needs. Inserts are clustered
    separately from deletes, so a scan for one kind skips the other.
    """
    key_columns = get_key_columns(signed.columns)
    sort_columns = ["field", "sign", "term", *key_columns]
    projected = signed.select(*TERM, *key_columns, "tf", "field_len", "sign")
    return projected.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )


def net_changes(signed: DataFrame) -> DataFrame:
    """Sum ``sign`` over identical postings and drop those whose inserts (+1) and deletes (-1) cancel out."""
    summed = signed.groupBy(signed.drop("sign").columns).agg(
        F.sum("sign").cast("int").alias("sign")
    )
    return summed.where(F.col("sign") != 0)


def _mark(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(_MARKS)).alias("_mark")


def compute_net_postings(signed: DataFrame) -> DataFrame:
    """Explode signed term counts into postings and return their ``net_changes``.

    Postings can only cancel out between counts with the same document, field and length. All others skip the shuffle.
    """
    bucketed = signed.select(
        "*", _mark(*get_key_columns(signed.columns), "field", "field_len")
    )
    delete_buckets = F.broadcast(
        bucketed.where(F.col("sign") < 0).select("_mark").distinct()
    )
    affected, unaffected = (
        postings(bucketed.join(delete_buckets, "_mark", how).drop("_mark"))
        for how in ("semi", "anti")
    )
    return unaffected.unionByName(net_changes(affected))


def apply_posting_changes(
    parts: Sequence[DataFrame], base_counts: DataFrame | None = None
) -> DataFrame:
    """Merge signed ``parts``, given oldest first, and return the inserted postings that no later part deletes.

    Only postings of documents that may have later deletes are shuffled. ``base_counts`` optionally gives the term
    counts that the first part was built from; those documents are then read from it to avoid rescanning that part.
    """
    key_columns = get_key_columns(parts[0].columns)
    columns = [*TERM, *key_columns, "tf", "field_len"]
    may_be_deleted = (F.col("_last_loss") > F.col("_part")).eqNullSafe(True)

    def union_parts(dfs: Sequence[DataFrame], start: int) -> DataFrame:
        numbered_parts = (
            df.withColumn("_part", F.lit(index)) for index, df in enumerate(dfs, start)
        )
        return reduce(DataFrame.unionByName, numbered_parts).select(
            "*", _mark(*key_columns)
        )

    deletes = union_parts(parts[1:], 1).where(F.col("sign") < 0)
    latest_deletes = F.broadcast(
        deletes.groupBy("_mark").agg(F.max("_part").alias("_last_loss"))
    )

    def get_inserts(dfs: Sequence[DataFrame]) -> DataFrame:
        return (
            union_parts(dfs, 0)
            .where(F.col("sign") > 0)
            .join(latest_deletes, "_mark", "left")
        )

    inserts = get_inserts(parts[:-1])
    candidates = inserts.where(may_be_deleted)
    if base_counts is not None:
        candidates = candidates.where(F.col("_part") > 0).unionByName(
            postings(get_inserts([base_counts]).where(may_be_deleted))
        )

    # With a hash as the first join key, the join sorts numbers instead of strings that mostly share a prefix.
    candidates, deletes = (
        df.withColumn("_hash", F.xxhash64(*TERM, *key_columns))
        for df in (candidates, deletes)
    )
    key_conditions = [
        F.col(f"came.{name}") == F.col(f"went.{name}")
        for name in ("_hash", *TERM, *key_columns)
    ]
    is_later_delete = F.col("went._part") > F.col("came._part")
    # An anti join would be pushed down into each side of the union and shuffle the deletes once per side.
    joined = candidates.alias("came").join(
        deletes.alias("went"), [*key_conditions, is_later_delete], "left"
    )
    retained = joined.where(F.isnull("went._part")).select("came.*")
    live_postings = (
        inserts.where(~may_be_deleted),
        retained,
        parts[-1].where(F.col("sign") > 0),
    )
    return reduce(DataFrame.union, (df.select(columns) for df in live_postings))


def aggregate_field_lengths(signed: DataFrame) -> DataFrame:
    """Return the net ``documents`` count and ``total_length`` per ``field``, weighting each row by its ``sign``."""
    total_length = F.sum(F.col("sign") * F.col("field_len")).alias("total_length")
    return signed.groupBy("field").agg(F.sum("sign").alias("documents"), total_length)
