"""Find near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a similarity signature for each text, truncated to one byte per position. Texts whose normalized words
   have the same SHA-256 digest are deduplicated to one representative.
2. Generate candidates with LSH banding: signatures must match on a whole band and in enough positions overall.
   Candidates are grouped into clusters.
3. Shuffle each text to its single cluster and verify matches on the full shingle sets. Earlier steps move no text.

Steps 2 and 3 both cluster through ``linking``, which handles buckets and clusters of any size without capping them.
When many documents collide only because they share a passage, a shingle-count filter avoids comparing them pairwise.
"""

import hashlib
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.common.joins import lookup
from loadstone.common.scratch import materialize
from loadstone.llm.arrays import (
    strings_to_buffers,
    list_sums,
    lengths_to_offsets,
    ranges,
    sorted_distinct,
    strings_from_buffers,
)
from loadstone.llm.components import connected_components
from loadstone.llm.linking import CandidateFilter, Test, cluster_similar_nodes
from loadstone.llm.sketches import Banding, Shingles, sketch
from loadstone.llm.tasks import column, map_texts


class Settings(NamedTuple):
    """Near-duplicate detection settings.

    Documents match if their shingles of ``words`` words have a Jaccard similarity of at least ``percent``.
    ``miss`` is the probability that a pair exactly at this threshold shares no band, and also bounds the probability
    that its signatures match in too few positions. ``tile_rows`` and ``tile_bytes`` control the work per task and
    don't affect results.
    """

    words: int = 5
    percent: int = 80
    miss: float = 1e-5
    tile_rows: int = 256
    tile_bytes: int = 2**20

    @property
    def banding(self) -> Banding:
        """The LSH banding parameters derived from the similarity threshold."""
        return Banding.choose(self.percent / 100, self.miss)


def _compute_signatures(docs: DataFrame, settings: Settings) -> DataFrame:
    signature_size = settings.banding.bands * settings.banding.rows

    def fingerprint_texts(texts: pa.Array) -> list:
        shingles = Shingles(texts, settings.words)
        digests = [
            hashlib.sha256(b" ".join(bytes(text.as_buffer()).lower().split())).digest()
            for text in texts
        ]
        signatures = sketch(shingles.hashes(), shingles.offsets, signature_size).astype(
            np.uint8
        )
        _, offsets = shingles.sets(np.zeros(len(texts), np.int64))
        return [
            np.diff(offsets),
            digests,
            strings_from_buffers(
                signatures.ravel(), signature_size * np.arange(len(texts) + 1)
            ),
        ]

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return map_texts(
        source,
        fingerprint_texts,
        "n_shingles long, digest binary, signature binary",
        ["doc_id"],
    )


def linkable(
    docs: DataFrame, labels: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return each ``node`` in ``labels`` whose document could match a document with a different ``label``.

    A match requires at least ``percent`` of the document's shingles to occur under other labels, which can be checked
    without generating pairs.
    """

    def hash_shingle_sets(texts: pa.Array) -> list:
        shingles = Shingles(texts, settings.words)
        return [
            [
                sorted_distinct(hashes)
                for hashes in np.split(
                    shingles.hashes().view(np.int64), shingles.offsets[1:-1]
                )
            ]
        ]

    texts = lookup(
        docs.select(F.col("doc_id").cast("long").alias("node"), "text"),
        labels,
        ["node"],
        "inner",
    )
    shingle_sets = map_texts(
        texts, hash_shingle_sets, "shingles array<long>", ["node", "label"]
    )
    shingle_sets = materialize(
        shingle_sets.withColumn("size", F.size("shingles").cast("long"))
    )
    exploded = shingle_sets.select(
        "node", "label", "size", F.explode("shingles").alias("shingle")
    )
    shingle_flags = exploded.groupBy("shingle").agg(
        (F.min("label") != F.max("label")).alias("several")
    )
    shared = lookup(
        exploded,
        materialize(shingle_flags.where("several").select("shingle")),
        ["shingle"],
        "semi",
    )
    shared_counts = shared.groupBy("node", "size").count()
    return shared_counts.where(
        100 * F.col("count") >= settings.percent * F.col("size")
    ).select("node")


def _find_candidate_clusters(
    representatives: DataFrame, candidate_filter: CandidateFilter, settings: Settings
) -> DataFrame:
    bands, band_size, min_matches = settings.banding

    def make_signature_test(signatures: pa.Array, _: np.ndarray) -> Test:
        matrix = strings_to_buffers(signatures)[0].reshape(-1, bands * band_size)
        return (
            lambda left, right: (matrix[left] == matrix[right]).sum(
                axis=1, dtype=np.uint16
            )
            >= min_matches
        )

    banded = representatives.select(
        "node",
        "signature",
        F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"),
    )
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_size + 1, band_size)
    )
    members = banded.select(
        bucket.alias("group"), "node", F.lit(1 / settings.tile_rows).alias("share")
    )
    signatures = representatives.select("node", F.col("signature").alias("content"))
    return cluster_similar_nodes(
        members, signatures, make_signature_test, candidate_filter
    )


def _verify_candidate_clusters(
    docs: DataFrame,
    clusters: DataFrame,
    candidate_filter: CandidateFilter,
    settings: Settings,
) -> DataFrame:
    def make_jaccard_test(texts: pa.Array, tiles: np.ndarray) -> Test:
        shingles, offsets = Shingles(texts, settings.words).sets(tiles)
        sizes = np.diff(offsets)
        in_pivot = np.zeros(len(shingles), np.int32)

        def meets_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pivots = np.unique(left)
            pivot_shingles = shingles[ranges(offsets[pivots], sizes[pivots])]
            in_pivot[pivot_shingles] = 1
            overlap = list_sums(
                in_pivot[shingles[ranges(offsets[right], sizes[right])]],
                lengths_to_offsets(sizes[right]),
            )
            in_pivot[pivot_shingles] = 0
            return 100 * overlap.astype(np.int64) >= settings.percent * (
                sizes[left] + sizes[right] - overlap
            )

        return meets_threshold

    texts = docs.select(
        F.col("doc_id").cast("long").alias("node"),
        F.make_valid_utf8("text").alias("content"),
    )
    tile_fraction = F.greatest(
        F.octet_length("content") / settings.tile_bytes, F.lit(1 / settings.tile_rows)
    )
    candidates = lookup(
        texts.dropna(), clusters.toDF("node", "group"), ["node"], "inner"
    )
    candidates = materialize(
        candidates.withColumn("share", F.least(tile_fraction, F.lit(0.25)))
    )
    return cluster_similar_nodes(
        candidates.drop("content"),
        candidates.select("node", "content"),
        make_jaccard_test,
        candidate_filter,
    )


def _merge_components_by_id(rows: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Merge components that contain rows with the same ``doc_id``."""
    edges = (
        lookup(rows, duplicate_ids, ["doc_id"], "semi")
        .select("doc_id", "component_id")
        .toDF("a", "b")
    )
    merged = lookup(
        rows,
        connected_components(edges).toDF("component_id", "merged"),
        ["component_id"],
    )
    return merged.withColumn(
        "component_id", F.coalesce("merged", "component_id")
    ).select(rows.columns)


def near_duplicate_groups(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is kept. Texts that
    are null or have no words match nothing. Rows with a null id also match nothing, and are kept with a null
    component. Rows that share an id are treated as one document with the matches of all their texts. Other columns
    are ignored.
    """
    if not 0 < settings.percent <= 100 or settings.words < 1 or settings.tile_rows < 4:
        raise ValueError(f"unusable settings: {settings}")
    signatures = materialize(_compute_signatures(docs, settings))
    is_eligible = (F.col("n_shingles") > 0) & F.isnotnull("doc_id")
    by_digest = signatures.where(is_eligible).groupBy("digest", "signature")
    representatives = materialize(
        by_digest.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    candidate_filter = partial(linkable, docs, settings=settings)
    components = _verify_candidate_clusters(
        docs,
        _find_candidate_clusters(representatives, candidate_filter, settings),
        candidate_filter,
        settings,
    )

    duplicates = representatives.join(components, "node", "left").where(
        (F.col("copies") > 1) | F.isnotnull("component")
    )
    duplicates = materialize(
        duplicates.select("digest", F.coalesce("component", "node").alias("component"))
    )
    rows = lookup(signatures.drop("signature"), duplicates, ["digest"])
    component = F.coalesce(F.when(is_eligible, F.col("component")), "doc_id")
    rows = rows.select("doc_id", "n_shingles", component.alias("component_id"))
    duplicate_ids = (
        signatures.select("doc_id")
        .dropna()
        .groupBy("doc_id")
        .count()
        .where(F.col("count") > 1)
    )
    if not duplicate_ids.isEmpty():
        rows = _merge_components_by_id(rows, materialize(duplicate_ids.drop("count")))
    return rows.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, unchanged and with all their columns."""
    dropped_ids = materialize(
        near_duplicate_groups(docs, settings).where(~F.col("kept")).select("doc_id")
    )
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.struct(*map(column, docs.columns)).alias("row"),
    )
    return lookup(rows, dropped_ids, ["doc_id"], "anti").select("row.*")
