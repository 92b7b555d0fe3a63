"""Merkle manifests for datasets: a single root hash over all rows, and a short inclusion proof for each row.

The rows of each group, such as a language, are the leaves of one binary tree, and the groups' subroots are the leaves
of a top tree. A parent is the SHA-256 of its children's concatenated hex digests; a last child with no sibling is
hashed alone. Nodes are stored in a log, each tree in postorder, the order in which appending leaves completes them.

Trees are built in tiers. Each tier splits its input nodes into aligned blocks, computes a few levels above each block
with a stack, and passes the block roots to the next tier. A node's position is derived from the sizes of the preceding
subtrees, so blocks are built independently and proofs locate siblings arithmetically. Proofs are propagated top-down,
tier by tier, which bounds the rows per join key by the block size and avoids skew on large groups.

Appending rows never moves a completed node, so extending a manifest only rebuilds the blocks on its right edge, and one
consistency proof per group shows that the existing rows are unchanged.
"""

import hashlib
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadstone.common import files
from loadstone.common.joins import lookup, materialize_with_size
from loadstone.common.ordering import add_group_row_number
from loadstone.common.rows import compute_once
from loadstone.common.scratch import materialize
from loadstone.llm.tasks import Batches, column, unique_column_name, columns_except

# Key of the top tree. An encoded group value is never empty, so it can't collide with this.
TOP_TREE = ""

_NODE_SCHEMA = "tree string, size long, level int, index long, digest string"
_BLOCK_KEYS = ["tree", "block"]


class Settings(NamedTuple):
    """Each leaf hashes the ``fields`` columns, and each value of ``group`` gets its own tree, sorted by ``doc_id``.

    ``block_levels`` is the number of levels built per tier; it doesn't affect the contents of the log.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    block_levels: int = 9


class Manifest(NamedTuple):
    """A dataset's Merkle ``root`` and the tables needed to build its proofs.

    ``entries`` holds each row's ``doc_id``, ``leaf``, ``tree`` and ``index``. ``groups`` holds each ``tree``'s
    ``group``, ``subroot`` and ``index`` in the top tree. ``log`` holds each node's ``tree``, that tree's leaf count
    ``size``, and the node's ``level``, ``index`` within the level, ``digest`` and ``position``.
    """

    entries: DataFrame
    groups: DataFrame
    log: DataFrame
    root: str | None
    settings: Settings

    def write(self, path: str) -> None:
        """Write the manifest to a new directory. The root is written last, so a partial write can't be read."""
        for name, table in zip(self._fields, self[:3]):
            table.write.parquet(f"{path}/{name}")
        metadata = {"root": self.root, "settings": self.settings._asdict()}
        files.write_json_atomic(self.log.sparkSession, f"{path}/root.json", metadata)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a manifest from a directory."""
        metadata = files.read_json(spark, f"{path}/root.json")
        tables = (spark.read.parquet(f"{path}/{name}") for name in cls._fields[:3])
        return cls(*tables, metadata["root"], Settings(**metadata["settings"]))


def _length_prefix_encode(value: Column) -> Column:
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf_digest(values: Sequence[Column]) -> Column:
    """Return the SHA-256 of the concatenated values, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    return F.sha2(F.concat(*map(_length_prefix_encode, values)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root by hashing ``leaf`` with each step of its ``proof``."""

    def hash_parent(node: Column, step: Column) -> Column:
        return F.sha2(F.concat_ws("", step["left"], node, step["right"]), 256)

    return F.aggregate(proof, leaf, hash_parent)


def _shift_left(value: Column, n_bits: Column | int) -> Column:
    return F.call_function("shiftleft", value, F.lit(n_bits))


def postorder_position(level: Column | int, index: Column, size: Column) -> Column:
    """Return the position of a node in the log of a tree with ``size`` leaves.

    The leaves preceding the node's last leaf form one perfect subtree per set bit of their count, and a perfect subtree
    with k leaves has 2k - 1 nodes. These are followed by the last leaf and its ancestors, one per level.
    """
    last_leaf_index = F.least(_shift_left(index + 1, level), size) - 1
    return 2 * last_leaf_index - F.bit_count(last_leaf_index) + level


def _tree_height(size: Column) -> Column:
    return F.when(size > 1, F.length(F.bin(size - 1))).otherwise(0)


def _tier_base_levels(nodes: DataFrame, block_levels: int) -> range:
    """Return the base level of each tier needed for the largest tree in ``nodes``."""
    return range(
        0, nodes.agg(F.max(_tree_height(F.col("size")))).first()[0] or 1, block_levels
    )


def _append_tier(nodes: DataFrame, base_level: int, block_levels: int) -> DataFrame:
    """Compute the ancestors of the nodes at ``base_level`` within each aligned block. Leaves are also returned."""
    schema = to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA))

    def build_blocks(batches: Batches) -> Batches:
        left_siblings = []
        for batch in batches:
            completed = []
            for tree, size, index, digest in zip(
                *(values.to_pylist() for values in batch.columns)
            ):
                level = base_level
                top_level = min(base_level + block_levels, (size - 1).bit_length())
                is_last = index == (size - 1) >> base_level
                if level == 0:
                    completed.append((tree, size, level, index, digest))
                while level < top_level and (index % 2 or is_last):
                    children = left_siblings.pop() + digest if index % 2 else digest
                    level = level + 1
                    index = index // 2
                    digest = hashlib.sha256(children.encode()).hexdigest()
                    completed.append((tree, size, level, index, digest))
                if level < top_level:
                    left_siblings.append(digest)
            if completed:
                yield pa.record_batch(list(zip(*completed)), schema=schema)

    blocks = nodes.select("tree", "size", "index", "digest").repartition(
        "tree", F.shiftright("index", block_levels)
    )
    tier_nodes = blocks.sortWithinPartitions("tree", "index").mapInArrow(
        build_blocks, _NODE_SCHEMA
    )
    return tier_nodes.withColumn(
        "position", postorder_position(F.col("level"), F.col("index"), F.col("size"))
    )


def _append_log(
    leaves: DataFrame, block_levels: int, completed_nodes: DataFrame | None = None
) -> DataFrame:
    """Materialize ``leaves`` (with ``tree``, ``size``, ``index`` and ``digest``) and all their ancestors as a log.

    When extending trees that already had ``known`` leaves, ``completed_nodes`` holds the nodes covering only those.
    Each tier then resumes from its trailing incomplete block and reuses the nodes of the preceding blocks.
    """
    tiers, nodes = [], leaves
    for base_level in _tier_base_levels(leaves, block_levels):
        if completed_nodes is not None:
            top_level = base_level + block_levels
            in_open_block = F.shiftright(
                _shift_left(F.col("index"), F.col("level")), top_level
            ) == F.shiftright("known", top_level)
            nodes = nodes.unionByName(
                completed_nodes.where(in_open_block & (F.col("level") == base_level)),
                allowMissingColumns=True,
            )
            tiers.append(
                completed_nodes.where(
                    ~in_open_block
                    & F.col("level").between(base_level and base_level + 1, top_level)
                ).drop("known")
            )
        tiers.append(materialize(_append_tier(nodes, base_level, block_levels)))
        nodes = tiers[-1].where(F.col("level") == base_level + block_levels)
    return reduce(DataFrame.unionByName, tiers)


def _select_roots(log: DataFrame) -> DataFrame:
    return log.where(
        (F.col("index") == 0) & (F.col("level") == _tree_height(F.col("size")))
    )


def _index_leaves(leaves: DataFrame, order_by: Sequence[str]) -> DataFrame:
    numbered = add_group_row_number(leaves, ["tree"], order_by, "index", "size")
    return materialize(numbered.withColumn("index", F.col("index") - 1))


def _entries(docs: DataFrame, settings: Settings, keep: Sequence[str]) -> DataFrame:
    """Hash each row into a leaf and assign its index within its tree."""
    group = column(settings.group)
    leaf = leaf_digest([column(name) for name in settings.fields])
    passthrough_cols = columns_except(
        keep, "doc_id", "leaf", "subroot", "root", "proof"
    )
    payload = F.struct(F.col("doc_id").alias("doc_id"), *map(column, passthrough_cols))
    leaves = materialize(
        docs.select(_length_prefix_encode(group), group, payload, leaf).toDF(
            "tree", "group", "kept", "digest"
        )
    )
    return _index_leaves(
        leaves.withColumn("doc_id", F.col("kept.doc_id")), ["doc_id", "digest"]
    )


def _select_entry_columns(entries: DataFrame) -> DataFrame:
    return entries.select(
        "doc_id", F.col("digest").alias("leaf"), "tree", "index", "kept"
    )


def _select_trees(entries: DataFrame) -> DataFrame:
    return entries.where(F.col("index") == 0).select("tree", "group")


def _finalize_manifest(
    entries: DataFrame, trees: DataFrame, log: DataFrame, settings: Settings
) -> Manifest:
    """Build the top tree over the subroots in ``log``, ordered by each tree's ``group``, and return the manifest."""
    subroots = _select_roots(log).join(trees, "tree")
    subroots = subroots.select(
        F.lit(TOP_TREE).alias("tree"), F.col("tree").alias("below"), "group", "digest"
    )
    groups = _index_leaves(subroots, ["group"])
    top_log = _append_log(groups, settings.block_levels)
    root_row = _select_roots(top_log).select("digest").first()
    groups = groups.select(
        F.col("below").alias("tree"), "group", F.col("digest").alias("subroot"), "index"
    )
    return Manifest(
        entries,
        groups,
        log.unionByName(top_log),
        root_row and root_row.digest,
        settings,
    )


def build(
    docs: DataFrame, settings: Settings = Settings(), keep: Sequence[str] = ()
) -> Manifest:
    """Build a manifest with one leaf per row, reading texts once and shuffling only digests and ``keep`` columns.

    Null hashes differently from every value, including the empty string. Null groups and ids sort first, ties on id are
    broken by leaf digest, and each duplicate row gets its own leaf. The root of an empty table is ``None``.
    """
    if settings.block_levels < 1:
        raise ValueError("a builder must append at least one level")
    entries = _entries(docs, settings, keep)
    return _finalize_manifest(
        _select_entry_columns(entries),
        _select_trees(entries),
        _append_log(entries, settings.block_levels),
        settings,
    )


def _get_tree_sizes(manifest: Manifest) -> DataFrame:
    """Return each group's ``tree`` and its leaf count as ``known``."""
    return _select_roots(manifest.log.where(F.col("tree") != TOP_TREE)).select(
        "tree", F.col("size").alias("known")
    )


def _get_last_known_entries(entries: DataFrame, tree_sizes: DataFrame) -> DataFrame:
    return tree_sizes.withColumn("index", F.col("known") - 1).join(
        entries, ["tree", "index"]
    )


def extend(manifest: Manifest, docs: DataFrame) -> Manifest:
    """Append ``docs`` to a manifest. The result matches a full ``build`` but doesn't need the original rows.

    Nulls and duplicates are handled as in ``build``, and new groups are allowed. Raises ``ValueError`` if a row sorts
    before the last existing row of its group.
    """
    settings = manifest.settings
    tree_sizes = materialize_with_size(_get_tree_sizes(manifest))
    new_entries = _entries(
        docs, settings, manifest.entries.schema["kept"].dataType.names
    )
    last_entries = _get_last_known_entries(manifest.entries, tree_sizes).select(
        "tree", "known", F.struct("doc_id", "leaf").alias("last")
    )
    is_out_of_order = F.struct("doc_id", F.col("digest").alias("leaf")) < F.col("last")
    updated_trees = (
        new_entries.where(F.col("index") == 0)
        .join(last_entries, "tree", "left")
        .fillna({"known": 0})
    )
    new_size = (F.col("known") + F.col("size")).alias("size")
    updated_trees = materialize_with_size(
        updated_trees.select("tree", "known", new_size, is_out_of_order.alias("early"))
    )
    if violation := updated_trees.where("early").first():
        raise ValueError(
            f"rows can only be appended, but one sorts before the last of the tree {violation.tree}"
        )

    new_entries = lookup(
        new_entries.drop("size"), updated_trees, ["tree"], "inner"
    ).withColumn("index", F.col("index") + F.col("known"))
    group_log = manifest.log.where(F.col("tree") != TOP_TREE)
    resized_nodes = lookup(
        group_log.drop("size"), updated_trees, ["tree"], "inner"
    ).drop("early")
    completed_nodes = resized_nodes.where(
        _shift_left(F.col("index") + 1, F.col("level")) <= F.col("known")
    )
    log = lookup(group_log, updated_trees, ["tree"], "anti").unionByName(
        _append_log(new_entries, settings.block_levels, completed_nodes)
    )
    trees = manifest.groups.select("tree", "group").union(_select_trees(new_entries))
    return _finalize_manifest(
        manifest.entries.union(_select_entry_columns(new_entries)),
        trees,
        materialize(log),
        settings,
    )


def _build_segments(log: DataFrame, base_level: int, block_levels: int) -> DataFrame:
    """Return one row per block of a tier, with its ``width`` (nodes at ``base_level``), ``levels`` and ``digests``.

    The digests are sorted by log position, so they form the postorder log of a tree with ``width`` leaves.
    """
    top_level = base_level + block_levels
    size = F.col("size")
    nodes = log.where(F.col("level").between(base_level, top_level - 1))
    block = F.shiftright(_shift_left(F.col("index"), F.col("level")), top_level).alias(
        "block"
    )
    digests = F.sort_array(F.collect_list(F.struct("position", "digest")))["digest"]
    width = F.least(
        F.shiftright(size - 1, base_level) + 1 - F.shiftleft("block", block_levels),
        F.lit(2**block_levels),
    )
    shape_cols = {
        "width": width,
        "levels": F.least(_tree_height(size), F.lit(top_level)) - base_level,
    }
    return (
        nodes.groupBy("tree", "size", block)
        .agg(digests.alias("digests"))
        .withColumns(shape_cols)
    )


def _extend_proof(block_levels: int) -> Column:
    """Prepend the steps from the node at ``index`` up to its segment's root to the segment's own ``proof``."""

    def build_step(level: int) -> Column:
        sibling = F.shiftright(F.col("index") % 2**block_levels, level).bitwiseXOR(1)
        width = F.col("width")
        position = postorder_position(level, sibling, width).cast("int")
        digest = F.when(F.shiftleft(sibling, level) < width, F.get("digests", position))
        return F.struct(
            F.when(sibling % 2 == 0, digest).alias("left"),
            F.when(sibling % 2 == 1, digest).alias("right"),
        )

    return F.concat(
        F.slice(F.array(*map(build_step, range(block_levels))), 1, F.col("levels")),
        "proof",
    )


def _build_leaf_proofs(
    leaves: DataFrame, log: DataFrame, roots: DataFrame, block_levels: int
) -> DataFrame:
    """Add the tree's ``subroot`` and an inclusion ``proof`` to ``leaves``, which are keyed by ``tree`` and ``index``.

    ``roots`` holds each tree's ``tree``, ``size`` and ``subroot``, and the remaining ``proof`` above that subroot.
    """
    height = _tree_height(F.col("size"))
    root_block = F.lit(0).cast("long").alias("block")
    proofs = None
    for base_level in reversed(_tier_base_levels(roots, block_levels)):
        is_root_tier = F.greatest(height, F.lit(1)).between(
            base_level + 1, base_level + block_levels
        )
        block_roots = roots.where(is_root_tier).select(
            "tree", root_block, "subroot", "proof"
        )
        if proofs is not None:
            block_roots = block_roots.union(
                proofs.select("tree", "index", "subroot", "proof")
            )
        nodes = (
            log.where(F.col("level") == base_level).select("tree", "index")
            if base_level
            else leaves
        )
        segments = _build_segments(log, base_level, block_levels).join(
            block_roots, _BLOCK_KEYS
        )
        joined = nodes.withColumn("block", F.shiftright("index", block_levels)).join(
            segments.hint("merge"), _BLOCK_KEYS
        )
        proofs = compute_once(joined, proof=_extend_proof(block_levels))
    return proofs.select(*leaves.columns, "subroot", "proof")


def _with_proofs(leaves: DataFrame, manifest: Manifest) -> DataFrame:
    """Add ``subroot``, ``proof`` and ``root`` to rows that reference entries by ``tree`` and ``index``."""
    block_levels = manifest.settings.block_levels
    is_top_tree = F.col("tree") == TOP_TREE
    top_log = manifest.log.where(is_top_tree)
    group_log = manifest.log.where(~is_top_tree)
    empty_proof = F.array().cast("array<struct<left: string, right: string>>")
    top_root = _select_roots(top_log).select(
        "tree", "size", F.col("digest").alias("subroot"), empty_proof.alias("proof")
    )
    groups = manifest.groups.select(
        F.lit(TOP_TREE).alias("tree"), "index", F.col("tree").alias("below")
    )
    subroot_proofs = _build_leaf_proofs(groups, top_log, top_root, block_levels).select(
        F.col("below").alias("tree"), "proof"
    )
    subroots = (
        _select_roots(group_log)
        .select("tree", "size", F.col("digest").alias("subroot"))
        .join(subroot_proofs, "tree")
    )
    proofs = _build_leaf_proofs(leaves, group_log, materialize(subroots), block_levels)
    return proofs.withColumn("root", F.lit(manifest.root).cast("string"))


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return each entry's ``doc_id``, passthrough columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

    A proof has one step per level, with the sibling digest in ``left`` or ``right``; both are null if there is none.
    """
    proofs = _with_proofs(manifest.entries.drop("doc_id"), manifest)
    return proofs.select("kept.*", "leaf", "subroot", "root", "proof")


def build_proof_report(
    docs: DataFrame,
    claims: Mapping[str, str] | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Build a manifest and verify each row against its proof. ``claims`` maps fields to columns to verify instead.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (a hash of the sibling digests),
    ``folded_root`` (the root recomputed from the claimed values) and ``verified`` (whether it equals ``root``).
    """
    actual_cols = [column(name) for name in settings.fields]
    claimed_cols = [column((claims or {}).get(name, name)) for name in settings.fields]
    all_match = reduce(
        operator.and_,
        (
            _length_prefix_encode(actual) == _length_prefix_encode(claimed)
            for actual, claimed in zip(actual_cols, claimed_cols)
        ),
    )
    tampered_leaf_col = unique_column_name(docs, "forged")
    manifest = build(
        docs.withColumn(
            tampered_leaf_col, F.when(~all_match, leaf_digest(claimed_cols))
        ),
        settings,
        keep=[tampered_leaf_col],
    )
    siblings = F.transform(
        "proof", lambda step: F.coalesce(step["left"], step["right"])
    )
    computed_root = compute_root_from_proof(
        F.coalesce(tampered_leaf_col, "leaf"), F.col("proof")
    )
    report = compute_once(
        build_inclusion_proofs(manifest),
        proof_sha256=F.sha2(F.array_join(siblings, ""), 256),
        folded_root=computed_root,
    )
    return report.drop(tampered_leaf_col, "proof").withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )


def verify_dataset(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify a full or partial copy of a dataset, returning each row's ``doc_id``, ``leaf`` and ``verified`` flag.

    A row is verified if its leaf and proof hash to the manifest's root, so the stored tables needn't be trusted.
    """
    leaf = leaf_digest([column(name) for name in manifest.settings.fields])
    doc_leaves = materialize(
        docs.select(F.col("doc_id").alias("doc_id"), leaf.alias("leaf"))
    )
    leaf_locations = manifest.entries.groupBy("leaf").agg(
        F.min(F.struct("tree", "index")).alias("place")
    )
    matched_leaves = leaf_locations.join(
        doc_leaves.select("leaf").distinct(), "leaf"
    ).select("leaf", "place.*")
    valid_proofs = _with_proofs(matched_leaves, manifest).where(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) == F.col("root")
    )
    results = lookup(
        doc_leaves,
        materialize(valid_proofs.select("leaf", F.lit(True).alias("verified"))),
        ["leaf"],
    )
    return results.select("doc_id", "leaf", F.isnotnull("verified").alias("verified"))


def verify_append_only(older: Manifest, newer: Manifest) -> DataFrame:
    """Return each ``group`` of ``older``, its count of ``rows``, and whether they are an ``intact`` prefix in ``newer``.

    Uses one proof from ``newer`` per group, for the group's previous last leaf. The full proof must hash to the new
    root, and its left siblings alone to the old subroot, so the tables of ``newer`` needn't be trusted.
    """
    old_subroots = older.groups.select("tree", "group", F.col("subroot").alias("was"))
    old_trees = materialize(old_subroots.join(_get_tree_sizes(older), "tree"))
    proofs = _with_proofs(
        _get_last_known_entries(newer.entries, old_trees).select(
            "tree", "index", "leaf", "known", "was"
        ),
        newer,
    )
    leaf = F.col("leaf")
    steps = F.slice("proof", 1, _tree_height(F.col("known")))
    prefix_root = compute_root_from_proof(
        leaf,
        F.transform(
            steps, lambda step: step.withField("right", F.lit(None).cast("string"))
        ),
    )
    valid_proofs = proofs.where(
        (prefix_root == F.col("was"))
        & (compute_root_from_proof(leaf, F.col("proof")) == F.col("root"))
    )
    results = old_trees.join(
        valid_proofs.select("tree", F.lit(True).alias("intact")).distinct(),
        "tree",
        "left",
    )
    return results.select(
        "group", F.col("known").alias("rows"), F.isnotnull("intact").alias("intact")
    )


def find_changed_blocks(older: Manifest, newer: Manifest) -> DataFrame:
    """Return the ``tree`` and ``block`` of each aligned block of leaves whose root differs between the manifests."""
    is_block_root = F.col("level") == F.least(
        _tree_height(F.col("size")), F.lit(newer.settings.block_levels)
    )
    block_roots = older.log.unionByName(newer.log).where(
        is_block_root & (F.col("tree") != TOP_TREE)
    )
    digest_counts = block_roots.groupBy(
        "tree", F.col("index").alias("block"), "level", "digest"
    ).count()
    return digest_counts.where(F.col("count") == 1).select(_BLOCK_KEYS).distinct()


def diff_manifests(older: Manifest, newer: Manifest) -> DataFrame:
    """Diff two versions of a dataset using only their manifests, returning each ``doc_id`` whose rows changed.

    ``removed`` and ``added`` are row counts; an updated row counts as both. Duplicates are counted individually, and
    null is treated as a regular id. Only leaves in the blocks from ``find_changed_blocks`` are compared: one block for
    an update, and the rest of the tree for an insert or delete.
    """
    if (
        len(
            {
                (tuple(manifest.settings.fields), manifest.settings.group)
                for manifest in (older, newer)
            }
        )
        > 1
    ):
        raise ValueError(
            "manifests can be compared only if they have the same fields and groups"
        )
    changed_blocks = materialize_with_size(find_changed_blocks(older, newer))

    def get_signed_leaves(manifest: Manifest, sign: int) -> DataFrame:
        entries = manifest.entries.withColumn(
            "block", F.shiftright("index", newer.settings.block_levels)
        )
        return lookup(entries, changed_blocks, _BLOCK_KEYS, "semi").select(
            "doc_id", "tree", "leaf", F.lit(sign).alias("sign")
        )

    signed_leaves = get_signed_leaves(older, -1).union(get_signed_leaves(newer, 1))
    net_changes = (
        signed_leaves.groupBy("doc_id", "tree", "leaf")
        .agg(F.sum("sign").alias("net"))
        .where(F.col("net") != 0)
    )
    removed, added = (
        F.sum(F.greatest(sign * F.col("net"), F.lit(0))) for sign in (-1, 1)
    )
    return net_changes.groupBy("doc_id").agg(
        removed.alias("removed"), added.alias("added")
    )
