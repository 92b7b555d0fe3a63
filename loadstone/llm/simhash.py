"""Group documents whose SimHash fingerprints (Charikar, 2002) are within a small Hamming distance.

Identical fingerprints are deduplicated first. Near matches are found by multi-index hashing (Norouzi, Punjani and
Fleet, 2012): if two fingerprints differ in at most r bits, then either their low halves differ in at most r // 2 bits
or their high halves in at most (r - 1) // 2. Each fingerprint is therefore indexed in one table per half and probes
those tables with the small Hamming balls around its own halves. Candidates are then verified on the full distance.

To handle skew, a bucket with too many entries or probes is not joined directly but searched recursively on the halves
of its remaining bits. No match is lost, and the work per fingerprint is bounded however densely near-duplicates cluster.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup, materialize_with_size
from loadstone.common.scratch import materialize
from loadstone.llm.components import connected_components
from loadstone.llm.tasks import column, map_texts

BITS = 64
MAX_RADIUS = 7

_SHINGLES_PER_BATCH = 2**15
_BUCKET_KEYS = ["offset", "key"]


class Settings(NamedTuple):
    """SimHash parameters: the shingle size in ``words``, the maximum Hamming distance ``radius`` and the hash ``seed``.

    Buckets with more than ``bucket_rows`` entries and probes combined are split, which doesn't affect results.
    """

    words: int = 3
    radius: int = 2
    seed: int = 42
    bucket_rows: int = 64


def fingerprint(text: bytes, settings: Settings = Settings()) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. Repeated shingles count once per occurrence.
    A text shorter than the shingle size forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            itertools.islice(words, start, None)
            for start in range(min(settings.words, len(words)))
        )
    )
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, shingles),
        itertools.repeat(settings.seed),
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), "<u8")
    ):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def compute_fingerprints(
    docs: DataFrame,
    settings: Settings = Settings(),
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``fingerprint`` of each full text. Null texts are treated as empty."""

    def fingerprint_batch(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, settings)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    return map_texts(docs, fingerprint_batch, "fingerprint long", keep)


def _at(bits: Column | int, offset: Column) -> Column:
    return F.call_function("shiftleft", F.lit(bits).cast("long"), offset)


def _key(col_name: str, width: int) -> Column:
    """Build a bucket key by masking out the ``width`` free (not yet matched) bits starting at ``offset``."""
    return F.col(col_name).bitwiseAND(F.bitwise_not(_at(2**width - 1, F.col("offset"))))


def _index_entries(entries: DataFrame, width: int) -> DataFrame:
    """Index each ``entry`` under both halves of its free bits, leaving the ``width`` bits of the other half free."""
    exploded = entries.withColumn(
        "offset", F.explode(F.array("offset", F.col("offset") + width))
    )
    return exploded.select("offset", _key("entry", width).alias("key"), "entry")


def _expand_probes(
    probes: DataFrame, width: int, radius: int, mutual: bool
) -> DataFrame:
    """Enumerate the Hamming balls in both halves of each probe's free bits, within its remaining distance budget.

    A probe consists of the query fingerprint (``asks``) and that fingerprint with the bit flips so far applied
    (``target``). ``mutual`` indicates a self-join, in which every indexed fingerprint is also a query.
    """
    flip_structs = [
        f"named_struct('half', {half}, 'needs', {2 * num_flips + half}, 'flips', {sum(1 << bit for bit in bits)}L)"
        for half in (0, 1)
        for num_flips in range((radius - half) // 2 + 1)
        for bits in itertools.combinations(range(width), num_flips)
    ]
    query, target, offset, half = map(F.col, ("asks", "target", "offset", "half"))
    flipped = target.bitwiseXOR(_at(F.col("flips"), offset + half * width))
    within_budget = F.col("needs") <= radius - F.bit_count(query.bitwiseXOR(target))
    # Flips are symmetric, so in a self-join only the fingerprint that the first flip decreases needs to probe.
    should_probe = (target != query) | (flipped <= query) if mutual else F.lit(True)
    expanded = probes.select(
        "*", F.expr(f"inline(array({', '.join(flip_structs)}))")
    ).where(within_budget & should_probe)
    expanded = expanded.select(
        "asks", flipped.alias("target"), (offset + (1 - half) * width).alias("offset")
    )
    return expanded.withColumn("key", _key("target", width))


def candidate_pairs(
    fingerprints: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return candidate pairs (``a``, ``b``) from a self-join on ``fingerprint``, whose values must be distinct.

    The result includes every pair within the radius and may contain duplicates.
    """
    is_canonical = (F.col("target") != F.col("asks")) | (F.col("entry") < F.col("asks"))
    candidates = _search(fingerprints, fingerprints, settings, mutual=True).where(
        is_canonical
    )
    return candidates.select(F.col("asks").alias("a"), F.col("entry").alias("b"))


def _search(
    queries: DataFrame, indexed: DataFrame, settings: Settings, mutual: bool
) -> DataFrame:
    """Return each candidate ``entry`` for each query (``asks``). Both inputs must be unique on ``fingerprint``."""
    if not 0 <= settings.radius <= MAX_RADIUS or settings.bucket_rows < 2:
        raise ValueError(f"unusable settings: {settings}")
    fingerprint_col = F.col("fingerprint")
    offset = F.lit(0).alias("offset")
    probes = queries.select(
        fingerprint_col.alias("asks"), fingerprint_col.alias("target"), offset
    )
    return _join_probes(
        probes,
        indexed.select(fingerprint_col.alias("entry"), offset),
        BITS // 2,
        settings,
        mutual,
    )


def _join_probes(
    probes: DataFrame, entries: DataFrame, width: int, settings: Settings, mutual: bool
) -> DataFrame:
    """Join probes to entries on ``width``-bit segments, recursively splitting skewed buckets on additional bits."""
    probes, entries = _expand_probes(
        probes, width, settings.radius, mutual
    ), _index_entries(entries, width)
    if not mutual:
        # A small probe set hits only a fraction of a large index, so prune the rest before counting and joining.
        entries = materialize(
            lookup(
                entries,
                materialize_with_size(probes.select(_BUCKET_KEYS).distinct()),
                _BUCKET_KEYS,
                "semi",
            )
        )
    if 2**width > settings.bucket_rows:
        bucket_sizes = (
            probes.select(_BUCKET_KEYS)
            .union(entries.select(_BUCKET_KEYS))
            .groupBy(_BUCKET_KEYS)
            .count()
        )
        skewed_keys = materialize(
            bucket_sizes.where(F.col("count") > settings.bucket_rows).select(
                _BUCKET_KEYS
            )
        )
        if not skewed_keys.isEmpty():
            skewed_sides = (
                materialize(lookup(side, skewed_keys, _BUCKET_KEYS, "semi"))
                for side in (probes, entries)
            )
            skewed_matches = _join_probes(*skewed_sides, width // 2, settings, mutual)
            probes, entries = (
                lookup(side, skewed_keys, _BUCKET_KEYS, "anti")
                for side in (probes, entries)
            )
            return probes.join(entries, _BUCKET_KEYS).unionByName(skewed_matches)
    return probes.join(entries, _BUCKET_KEYS)


def find_near_pairs(
    fingerprints: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the ``candidate_pairs`` whose full Hamming distance is at most ``radius``."""
    return candidate_pairs(fingerprints, settings).where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= settings.radius
    )


def _materialize_fingerprints(docs: DataFrame, settings: Settings) -> DataFrame:
    if settings.words < 1:
        raise ValueError(f"unusable settings: {settings}")
    return materialize(
        compute_fingerprints(
            docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), settings
        )
    )


def fingerprint_groups(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the connected component of matching fingerprints, and rows with that id are
    kept. Null texts and texts with no words have fingerprint 0, which matches like any other. Each row is grouped by
    its own text, even if ids are duplicated. ``component_id`` is null only if all ids in the component are null. Other
    columns are ignored.
    """
    doc_fingerprints = _materialize_fingerprints(docs, settings)
    groups = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("rows")
        )
    )
    components = connected_components(find_near_pairs(groups, settings)).toDF(
        "fingerprint", "label"
    )

    duplicates = groups.join(components, "fingerprint", "left").where(
        (F.col("rows") > 1) | F.isnotnull("label")
    )
    duplicates = materialize(
        duplicates.withColumn("label", F.coalesce("label", "fingerprint"))
    )
    min_ids = materialize(
        duplicates.groupBy("label").agg(F.min("first").alias("component_id"))
    )
    assignments = materialize(
        lookup(duplicates, min_ids, ["label"]).select("fingerprint", "component_id")
    )
    component_id = F.coalesce("component_id", "doc_id")
    is_kept = component_id.eqNullSafe(F.col("doc_id")).alias("kept")
    return lookup(doc_fingerprints, assignments, ["fingerprint"]).select(
        "doc_id", "fingerprint", component_id.alias("component_id"), is_kept
    )


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return the rows that ``fingerprint_groups`` keeps, unchanged and with all their columns.

    Filtering is by id: rows that share an id are all retained if any of them is kept, and rows with a null id are
    always retained.
    """
    keep_flags = (
        fingerprint_groups(docs, settings)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
    )
    dropped_ids = materialize_with_size(
        keep_flags.where(~F.col("kept")).select("doc_id")
    )
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.struct(*map(column, docs.columns)).alias("row"),
    )
    return lookup(keyed_docs, dropped_ids, ["doc_id"], "anti").select("row.*")


def find_nearest_fingerprints(
    queries: DataFrame, corpus: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return each distinct ``fingerprint`` in ``queries`` that has a match in ``corpus`` within the radius.

    Each row includes the minimum ``distance`` and ``known_id``, the smallest ``doc_id`` at that distance. Corpus rows
    with a null id or fingerprint are ignored.
    """
    by_fingerprint = corpus.dropna(subset=["doc_id", "fingerprint"]).groupBy(
        "fingerprint"
    )
    min_ids = materialize(by_fingerprint.agg(F.min("doc_id").alias("known_id")))
    distinct_queries = materialize(queries.select("fingerprint").dropna().distinct())
    distance = F.bit_count(F.col("asks").bitwiseXOR(F.col("entry")))
    matches = _search(distinct_queries, min_ids, settings, mutual=False).where(
        distance <= settings.radius
    )
    by_query = matches.join(min_ids.toDF("entry", "known_id"), "entry").groupBy(
        F.col("asks").alias("fingerprint")
    )
    best_match = F.min(F.struct(distance.alias("distance"), "known_id")).alias("best")
    return by_query.agg(best_match).select("fingerprint", "best.*")


def match_against_corpus(
    docs: DataFrame, corpus: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Match new documents against a corpus's stored ``compute_fingerprints`` output, without needing its texts.

    Returns ``doc_id`` and ``fingerprint`` for every row, plus ``distance`` and ``known_id`` from
    ``find_nearest_fingerprints`` (null if there is no match). Edge cases are handled as in ``fingerprint_groups``.
    """
    doc_fingerprints = _materialize_fingerprints(docs, settings)
    joined = lookup(
        doc_fingerprints,
        materialize_with_size(
            find_nearest_fingerprints(doc_fingerprints, corpus, settings)
        ),
        ["fingerprint"],
    )
    return joined.select("doc_id", "fingerprint", "distance", "known_id")
