"""Tests for Merkle manifests against in-memory reference trees. Tampered texts are synthetic."""

import hashlib
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from roadledger.llm import merkle, queries
from tests.compare import assert_rows_equal, rows_of, fetch_sql_rows
from tests.llm.samples import frame, edge_case_texts, with_conflicting_columns


def sha256_hex(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(digests, fan_out):
    """Return the root and each digest's proof: its (left, right) siblings at every level."""
    positions, proofs = range(len(digests)), [[] for _ in digests]
    while len(digests) > 1:
        groups = [
            digests[start : start + fan_out]
            for start in range(0, len(digests), fan_out)
        ]
        for proof, pos in zip(proofs, positions):
            group, child_index = groups[pos // fan_out], pos % fan_out
            proof.append(
                ("".join(group[:child_index]), "".join(group[child_index + 1 :]))
            )
        digests, positions = [sha256_hex(*group) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return digests[0], proofs


def expected_verification(rows, transform=lambda row: row, fan_out=8):
    """Yield the expected result of verifying each `transform(row)`. Leaf hashes must be distinct."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [build_merkle_tree(list(map(leaf_of, group)), fan_out) for group in groups]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for row, proof in zip(group, proofs):
            digest = leaf_of(transform(row))
            for left, right in proof + subroot_proof:
                digest = sha256_hex(left, digest, right)
            proof_digest = sha256_hex(
                *(left + right for left, right in proof + subroot_proof)
            )
            yield row[0], leaf_of(
                row
            ), subroot, root, proof_digest, digest, digest == root


def verified(spark, rows, manifest):
    result_df = merkle.verify_documents(
        with_conflicting_columns(frame(spark, rows)), manifest
    )
    return result_df.withColumn("proof", merkle.proof_digest(col("proof")))


def test_manifest_audit_matches_reference_on_sample_documents(spark, small_dir):
    rows = fetch_sql_rows(
        small_dir, "SELECT doc_id, text, lang, source, n_chars FROM documents"
    )
    assert_rows_equal(
        queries.manifest_audit(spark, small_dir), expected_verification(rows)
    )


@pytest.mark.usefixtures("tiny_slices")
def test_detects_tampered_rows_across_tree_shapes(spark, tmp_path):
    sizes = {None: 1, "": 2, "en": 28, "EN": 3, "é": 4, "😀": 9, "￿": 10}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    texts = edge_case_texts()
    rows = [
        (
            40 - 3 * i,
            texts[i % len(texts)],
            lang,
            [None, "", "ž"][i % 3],
            [None, -i][i % 2],
        )
        for i, lang in enumerate(langs)
    ]

    def tamper(row):
        return (row[0], row[1] and row[1].lower(), *row[2:]) if row[0] % 2 else row

    merkle.write_manifest(
        with_conflicting_columns(frame(spark, rows)), str(tmp_path), fan_out=3
    )
    manifest = merkle.read_manifest(spark, str(tmp_path))
    expected = list(expected_verification(rows, tamper, fan_out=3))
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(verified(spark, map(tamper, rows), manifest), expected)
    assert all(
        digest == sha256_hex(*children)
        for digest, children, _ in rows_of(manifest.nodes)
    )

    expected_unlisted = (1000, None, None, manifest.root, None, None, False)
    expected_listed = next(row for row in expected if row[0] == rows[20][0])
    assert_rows_equal(
        verified(spark, [rows[20], (1000, "never listed")], manifest),
        [expected_listed, expected_unlisted],
    )
    with pytest.raises(FileExistsError):
        merkle.write_manifest(frame(spark, rows), str(tmp_path))


def test_single_leaf_is_the_root(spark, tmp_path):
    rows = [(None,) * 5]
    manifest = merkle.write_manifest(frame(spark, rows), str(tmp_path))
    assert manifest.root == sha256_hex("-----")
    assert_rows_equal(verified(spark, rows, manifest), expected_verification(rows))


def test_duplicate_rows_are_separate_leaves_with_deduplicated_nodes(spark, tmp_path):
    rows = [(1, "same", "en", "a", 4)] * 32 + [
        (1, "other", "de", "a", 5),
        (None, "", "de", "a", 0),
    ]
    manifest = merkle.write_manifest(frame(spark, rows), str(tmp_path))
    assert manifest.root == next(expected_verification(rows))[3]
    assert manifest.nodes.where("level = 1").count() == 2
    result_df = verified(spark, rows, manifest).select("doc_id", "verified")
    assert_rows_equal(result_df, [(row[0], True) for row in rows])


def expected_diff(old_rows, new_rows):
    for doc_id in {row[0] for row in old_rows + new_rows}:
        before, after = (
            Counter(row for row in rows if row[0] == doc_id)
            for rows in (old_rows, new_rows)
        )
        if before != after:
            change = "changed" if before and after else "removed" if before else "added"
            yield doc_id, change, (before - after).total(), (after - before).total()


def test_diff_distinguishes_removed_duplicated_edited_and_added_rows(spark, tmp_path):
    old_rows = [
        (i, text, [None, "en"][i % 2], "a", None)
        for i, text in enumerate(edge_case_texts())
    ]
    old_rows += [(None, "no id", "de", None, 5), *[(50, "same", "en", "a", 4)] * 3]
    edited_rows = [(0, "", None, "a", None), (None, "", "de", None, 0)]
    new_rows = [*old_rows[2:-2], *edited_rows, old_rows[5], (60, *old_rows[3][1:])]
    old_manifest, new_manifest = (
        merkle.write_manifest(frame(spark, rows), str(tmp_path / name))
        for name, rows in (("old", old_rows), ("new", new_rows))
    )
    expected = list(expected_diff(old_rows, new_rows))
    assert {row[1] for row in expected} == {"added", "removed", "changed"}
    assert_rows_equal(merkle.compare_manifests(old_manifest, new_manifest), expected)
    for rows in (old_rows, new_rows, []):
        docs = with_conflicting_columns(frame(spark, rows))
        assert_rows_equal(
            merkle.compare_documents(docs, old_manifest), expected_diff(old_rows, rows)
        )

    self_diff_df = merkle.compare_manifests(old_manifest, old_manifest)
    assert self_diff_df.isEmpty() and not self_diff_df.inputFiles()
    assert (
        self_diff_df.dtypes
        == merkle.compare_manifests(old_manifest, new_manifest).dtypes
    )


def test_diff_against_empty_manifest_reports_all_rows_as_added(spark, tmp_path):
    manifest = merkle.write_manifest(frame(spark, []), str(tmp_path))
    docs = frame(spark, [(1, "a"), (1, "a")])
    assert_rows_equal(merkle.compare_documents(docs, manifest), [(1, "added", 0, 2)])
