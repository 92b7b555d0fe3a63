import hashlib
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loadstone.llm import manifest, queries
from loadstone.llm.manifest import Manifest, Settings
from tests.llm.corpora import sort_rows, generate_text, collect_sorted_rows

ROW_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row):
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_levels(nodes):
    parents = [sha256(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return [nodes] + (build_merkle_levels(parents) if len(nodes) > 1 else [])


def iter_proof_steps(levels, index):
    for nodes in levels[:-1]:
        sibling = nodes[index ^ 1] if index ^ 1 < len(nodes) else None
        yield (sibling, None) if index % 2 else (None, sibling)
        index //= 2


def reference_proofs(rows):
    """Yield each row with its leaf hash, subtree root, Merkle root and inclusion proof steps."""
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in languages]
    trees = [build_merkle_levels([hash_leaf(row) for row in group]) for group in groups]
    top_tree = build_merkle_levels([levels[-1][0] for levels in trees])
    for group_index, (group, levels) in enumerate(zip(groups, trees)):
        for index, row in enumerate(group):
            yield row, hash_leaf(row), levels[-1][0], top_tree[-1][0], [
                *iter_proof_steps(levels, index),
                *iter_proof_steps(top_tree, group_index),
            ]


def assert_proofs(actual_manifest, rows):
    actual = [
        (*row[:-1], [tuple(step) for step in row.proof])
        for row in manifest.build_inclusion_proofs(actual_manifest).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((row[0], *rest) for row, *rest in reference_proofs(rows)), key=repr
    )


def reference_report(rows, get_claimed_length=lambda doc_id, n_chars: n_chars):
    for (
        (doc_id, source, lang, n_chars, text),
        leaf,
        subroot,
        root,
        steps,
    ) in reference_proofs(rows):
        node = hash_leaf(
            (doc_id, source, lang, get_claimed_length(doc_id, n_chars), text)
        )
        for left, right in steps:
            node = sha256(left or "", node, right or "")
        yield doc_id, leaf, subroot, root, sha256(
            *(left or right or "" for left, right in steps)
        ), node, node == root


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    group_sizes = {
        None: 5,
        "": 1,
        "-": 2,
        "de": 16,
        "en": 67,
        "z": 17,
        "é": 4,
        "￿": 3,
        "😀": 8,
    }
    languages = rng.sample(
        list(group_sizes), sum(group_sizes.values()), counts=group_sizes.values()
    )
    rows = [
        (7 * i - 50, "web", lang, i, generate_text(rng, 5, "cc"))
        for i, lang in enumerate(languages)
    ]
    edge_cases = [
        (1, None, "en", None, None),
        (2, "", "en", 2**63 - 1, ""),
        (3, "-", "en", -1, generate_text(rng, 50_000)),
    ]
    return (
        rows
        + edge_cases
        + [
            (None, "web", "en", 1, "x"),
            (3, "web", "en", 1, "the same id"),
            edge_cases[0],
        ]
    )


@pytest.fixture(scope="module")
def built(frame, rows):
    conflicting_columns = {
        name: F.lit("clash")
        for name in ("tree", "group", "index", "digest", "leaf", "kept", "root")
    }
    return manifest.build(
        frame(rows, ROW_SCHEMA).withColumns(conflicting_columns),
        Settings(block_levels=2),
        keep=["leaf", "root"],
    )


def test_proofs_match_reference_merkle_trees(built, rows):
    assert_proofs(built, rows)


def test_proofs_match_reference_on_large_table_code_paths(frame, rows, as_if_huge):
    assert_proofs(
        manifest.build(frame(rows, ROW_SCHEMA), Settings(block_levels=4)), rows
    )


def test_log_is_in_postorder_with_contiguous_positions(built, rows):
    def iter_postorder(levels, level, index):
        if index < len(levels[level]):
            for child in (2 * index, 2 * index + 1) if level else ():
                yield from iter_postorder(levels, level - 1, child)
            yield levels[level][index]

    for lang in ("en", "de", "z", ""):
        levels = build_merkle_levels(
            [leaf for row, leaf, *_ in reference_proofs(rows) if row[2] == lang]
        )
        log_df = built.log.where(F.col("tree") == f"{len(lang)}:{lang}").select(
            "position", "digest"
        )
        assert collect_sorted_rows(log_df) == list(
            enumerate(iter_postorder(levels, len(levels) - 1, 0))
        )


def test_stored_manifest_detects_modified_and_added_rows(
    spark, frame, built, rows, tmp_path
):
    built.write(str(tmp_path))
    stored = Manifest.read(spark, str(tmp_path))
    valid_rows = rows[:9] + rows[-6:]
    tampered_rows = [(*rows[20][:4], "rewritten"), (9999, "web", "en", 1, "new")]
    result_df = manifest.verify_dataset(
        frame(valid_rows + tampered_rows, ROW_SCHEMA), stored
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (row[0], hash_leaf(row), row in valid_rows)
        for row in valid_rows + tampered_rows
    )
    assert (
        manifest.verify_dataset(
            frame(valid_rows, ROW_SCHEMA), stored._replace(root=sha256("another"))
        )
        .where("verified")
        .isEmpty()
    )


@pytest.mark.parametrize("count", [0, 1, None], ids=["empty", "lone leaf", "odd rows"])
def test_proof_report_verifies_only_correct_claimed_values(frame, rows, count):
    docs = frame(rows[:count], ROW_SCHEMA).withColumn(
        "forged", F.when(F.col("doc_id") % 2 == 0, F.col("n_chars"))
    )
    expected = reference_report(
        rows[:count],
        lambda doc_id, n_chars: None if doc_id is None or doc_id % 2 else n_chars,
    )
    assert collect_sorted_rows(
        manifest.build_proof_report(docs, {"n_chars": "forged"})
    ) == sort_rows(expected)


def up_to(rows, max_doc_id):
    return [row for row in rows if row[0] is None or row[0] <= max_doc_id]


def test_extending_stored_manifest_matches_full_build(
    spark, frame, built, rows, tmp_path
):
    initial_rows = [row for row in up_to(rows, 500) if row[2] != "z"] + [
        row for row in rows if row[2] == "é" and row[0] > 500
    ]
    manifest.build(frame(initial_rows, ROW_SCHEMA), built.settings).write(str(tmp_path))
    stored = Manifest.read(spark, str(tmp_path))
    extended = manifest.extend(
        stored,
        frame([row for row in rows if row not in initial_rows], ROW_SCHEMA).withColumn(
            "known", F.lit(1)
        ),
    )
    assert collect_sorted_rows(
        extended.log.select(built.log.columns)
    ) == collect_sorted_rows(built.log)
    assert_proofs(extended, rows)
    group_sizes = Counter(row[2] for row in initial_rows)
    assert collect_sorted_rows(
        manifest.verify_append_only(stored, extended)
    ) == sort_rows((*item, True) for item in group_sizes.items())


def test_extend_matches_full_build_across_tree_sizes(frame):
    size_pairs = [
        (old_size, new_size)
        for new_size in range(1, 20)
        for old_size in range(new_size + 1)
    ] + [(64, 65), (63, 64), (16, 70)]
    rows = [
        (i - old_size, "web", f"{old_size} of {new_size}", 0, "")
        for old_size, new_size in size_pairs
        for i in range(new_size)
    ]
    docs = frame(rows, ROW_SCHEMA)
    settings = Settings(block_levels=2)
    initial = manifest.build(docs.where("doc_id < 0"), settings)
    rebuilt = manifest.build(docs)
    extended = manifest.extend(initial, docs.where("doc_id >= 0"))
    assert extended.root == rebuilt.root and collect_sorted_rows(
        extended.log.select(rebuilt.log.columns)
    ) == collect_sorted_rows(rebuilt.log)
    assert manifest.verify_append_only(initial, rebuilt).where("NOT intact").isEmpty()


def test_extend_handles_empty_inputs_and_rejects_out_of_order_rows(frame, built, rows):
    empty_df = frame([], ROW_SCHEMA)
    extended = manifest.extend(manifest.build(empty_df), frame(rows, ROW_SCHEMA))
    assert extended.root == manifest.extend(extended, empty_df).root == built.root
    with pytest.raises(ValueError, match="only be appended"):
        manifest.extend(extended, frame([(4, "web", "en", 1, "too early")], ROW_SCHEMA))


def test_append_only_check_detects_updates_deletes_and_inserts(frame):
    groups = ("grown", "changed", "shortened", "inserted", "gone")
    old_rows = [(2 * i, "web", lang, 0, "") for lang in groups for i in range(11)]
    new_rows = [
        row
        for row in old_rows
        if row[2] != "gone"
        and (row[0], row[2]) not in [(6, "changed"), (20, "shortened")]
    ]
    new_rows += [
        (99, "web", "grown", 0, ""),
        (6, "web", "changed", 0, "x"),
        (3, "web", "inserted", 0, ""),
    ]
    old_manifest, new_manifest = (
        manifest.build(frame(rows, ROW_SCHEMA)) for rows in (old_rows, new_rows)
    )
    assert collect_sorted_rows(
        manifest.verify_append_only(old_manifest, new_manifest)
    ) == sort_rows((lang, 11, lang == "grown") for lang in groups)
    assert (
        manifest.verify_append_only(
            old_manifest, old_manifest._replace(root=new_manifest.root)
        )
        .where("intact")
        .isEmpty()
    )


def read_rows(data_dir):
    table = pq.read_table(
        f"{data_dir}/documents.parquet", columns=list(Settings().fields)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def test_query_matches_reference_report(spark, data_dir):
    assert collect_sorted_rows(queries.manifest_proofs(spark, data_dir)) == sort_rows(
        reference_report(read_rows(data_dir))
    )


def reference_diff(old_rows, new_rows):
    differences = (
        Counter(old_rows) - Counter(new_rows),
        Counter(new_rows) - Counter(old_rows),
    )
    removed, added = (
        Counter(row[0] for row in rows.elements()) for rows in differences
    )
    return sort_rows(
        (doc_id, removed[doc_id], added[doc_id]) for doc_id in removed | added
    )


def test_manifest_diff_matches_row_level_diff(frame, rows):
    edited_rows = [
        (*row[:4], "altered") if i % 20 == 0 else row
        for i, row in enumerate(rows[:-1])
        if row[2] != "é"
    ]
    edited_rows += [
        (None, None, None, None, None),
        rows[1],
        rows[1],
        (-99, "web", "de", 1, "first"),
        (5, "", "new", 0, ""),
    ]
    versions = [
        (rows, Settings(block_levels=9)),
        (edited_rows, Settings(block_levels=4)),
        ([], Settings()),
    ]
    snapshots = [
        (table, manifest.build(frame(table, ROW_SCHEMA), settings))
        for table, settings in versions
    ]
    for old_index, new_index in [(0, 1), (1, 0), (1, 1), (2, 1)]:
        (old_rows, old_manifest), (new_rows, new_manifest) = (
            snapshots[old_index],
            snapshots[new_index],
        )
        assert collect_sorted_rows(
            manifest.diff_manifests(old_manifest, new_manifest)
        ) == reference_diff(old_rows, new_rows)
    with pytest.raises(ValueError, match="same fields"):
        manifest.diff_manifests(
            new_manifest, new_manifest._replace(settings=Settings(group="source"))
        )


def test_diff_localizes_changed_rows_to_their_blocks(frame):
    old_rows = [(doc_id, "web", "en", 4, "text") for doc_id in range(1000)]
    new_rows = [
        *old_rows[:700],
        (700, "web", "en", 4, None),
        *old_rows[701:],
        (1000, "web", "en", 4, "more"),
    ]
    old_manifest, new_manifest = (
        manifest.build(frame(table, ROW_SCHEMA), Settings(block_levels=5))
        for table in (old_rows, new_rows)
    )
    assert collect_sorted_rows(
        manifest.find_changed_blocks(old_manifest, new_manifest).select("block")
    ) == [(700 // 32,), (1000 // 32,)]
    assert collect_sorted_rows(manifest.diff_manifests(old_manifest, new_manifest)) == [
        (700, 1, 1),
        (1000, 0, 1),
    ]
