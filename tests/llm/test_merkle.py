"""Tests for manifests and proofs against reference Merkle trees built bottom-up in pure Python."""

import hashlib
import random
from collections import defaultdict
from itertools import batched

import pytest

from griya.llm.merkle import Manifest, build_manifest, root_from_proof, proof_siblings
from griya.operators.frames import project
from tests.llm.corpora import create_corpus_df, generate_text, collect_sorted_rows
from tests.support import get_physical_plan

FIELDS = ("doc_id", "text", "lang")
LANG_COLUMN_DDL = ", lang string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(values):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def reference_merkle_tree(nodes, fan_out):
    """Return the Merkle root of ``nodes`` and each node's proof path, as (left, right) siblings from leaf to root."""
    positions, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        groups = list(batched(nodes, fan_out))
        for path, position in zip(paths, positions):
            group, offset = groups[position // fan_out], position % fan_out
            path.append((group[:offset], group[offset + 1 :]))
        nodes, positions = [digest(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], paths


def reference_merkle_proofs(leaves, fan_out=2):
    """Yield (id, leaf, subroot, root, proof path) for each (id, shard, leaf) in ``leaves``."""
    shards = defaultdict(list)
    for doc_id, shard, leaf in leaves:
        shards[shard is not None, (shard or "").encode()].append(
            (doc_id is not None, doc_id or 0, leaf, doc_id)
        )
    sorted_shards = [sorted(shards[key]) for key in sorted(shards)]
    trees = [
        reference_merkle_tree([entry[2] for entry in entries], fan_out)
        for entries in sorted_shards
    ]
    root, upper_paths = reference_merkle_tree(
        [subroot for subroot, _ in trees], fan_out
    )
    for entries, (subroot, paths), upper_path in zip(sorted_shards, trees, upper_paths):
        yield from (
            (entry[3], entry[2], subroot, root, path + upper_path)
            for entry, path in zip(entries, paths)
        )


def flatten_proof_path(path):
    return [sibling for left, right in path for sibling in (*left, *right)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    shard_sizes = {
        "hot": 129,
        None: 5,
        "": 64,
        "lone": 1,
        "é": 2,
        "z": 65,
        "\uffff": 3,
        "😀": 4,
        "Z": 7,
    }
    langs = [lang for lang, size in shard_sizes.items() for _ in range(size)]
    generated_rows = [
        (doc_id, generate_text(rng, 3, "cc"), lang)
        for doc_id, lang in zip(rng.sample(range(-999, 999), 280), langs)
    ]
    edge_case_rows = [
        (1000, None, "z"),
        (1001, "", "z"),
        (1002, generate_text(rng, 50_000), "z"),
        (None, "no id", "é"),
    ]
    return [
        *generated_rows,
        *edge_case_rows,
        (1003, "one text", "Z"),
        (1003, "another", "Z"),
        *[(1004, "repeated", "same")] * 40,
    ]


@pytest.fixture(scope="module")
def manifest(spark, rows):
    return build_manifest(
        create_corpus_df(spark, rows, LANG_COLUMN_DDL), FIELDS, shard_by="lang"
    )


def assert_manifest_matches_reference(manifest, rows, fan_out):
    reference_proofs = reference_merkle_proofs(
        [(row[0], row[2], compute_leaf_hash(row)) for row in rows], fan_out
    )
    expected = sorted(
        (
            (*proof[:4], flatten_proof_path(proof[4]), proof[3])
            for proof in reference_proofs
        ),
        key=repr,
    )
    proofs_df = manifest.prove(manifest.leaves)
    actual_df = project(
        proofs_df,
        "id",
        "leaf",
        "subroot",
        "root",
        flat=proof_siblings("proof"),
        top=root_from_proof("leaf", "proof"),
    )
    assert collect_sorted_rows(actual_df) == expected
    assert "Python" not in get_physical_plan(
        actual_df
    ) and "Arrow" not in get_physical_plan(actual_df)


def test_proofs_match_reference(manifest, rows):
    assert_manifest_matches_reference(manifest, rows, 2)


def test_proofs_match_reference_with_larger_fan_out_and_single_level_packs(spark, rows):
    subset = rows[190:]
    assert_manifest_matches_reference(
        build_manifest(
            create_corpus_df(spark, subset, LANG_COLUMN_DDL),
            FIELDS,
            "lang",
            fan_out=5,
            pack_width=2,
        ),
        subset,
        5,
    )


def test_records_are_content_addressed(manifest):
    records = dict(manifest.records.collect())
    assert all(key == digest(*children) for key, children in records.items())
    child_hashes = {child for children in records.values() for child in children}
    assert set(records) - child_hashes == {manifest.root}
    assert child_hashes - set(records) == {
        row.leaf for row in manifest.leaves.collect()
    }


def test_saved_manifest_rejects_only_modified_and_unknown_rows(
    spark, manifest, rows, tmp_path
):
    manifest.save(str(tmp_path))
    # Deliberate tampering: changed text, a null replaced with an empty string, a changed shard, and an unknown ID.
    tampered_rows = [
        (rows[0][0], "changed", "hot"),
        (1000, "", "z"),
        (*rows[1][:2], "z"),
        (7777, "new", "hot"),
    ]
    results = (
        Manifest.load(spark, str(tmp_path))
        .verify(create_corpus_df(spark, [*rows[2:], *tampered_rows], LANG_COLUMN_DDL))
        .collect()
    )
    assert len(results) == len(rows) + 2
    assert {row.received_leaf for row in results if not row.verified} == set(
        map(compute_leaf_hash, tampered_rows)
    )
    assert all(row.verified == (row.leaf == row.received_leaf) for row in results)
    assert [row.doc_id for row in results if row.proof is None] == [7777]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_table(spark):
    single_row_manifest = build_manifest(
        create_corpus_df(spark, [(1, "a", None)], LANG_COLUMN_DDL), FIELDS, "lang"
    )
    assert single_row_manifest.root == digest("1:1", "1:a", "-")
    assert single_row_manifest.prove(single_row_manifest.leaves).first().proof == []
    empty_manifest = build_manifest(
        create_corpus_df(spark, [], LANG_COLUMN_DDL), FIELDS, "lang"
    )
    assert empty_manifest.root is None
    assert [
        row.verified
        for row in empty_manifest.verify(
            create_corpus_df(spark, [(1, "a", None)], LANG_COLUMN_DDL)
        ).collect()
    ] == [False]
