from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, concat, when

from pricelens.llm.merkle import (
    Manifest,
    PublishedManifest,
    compute_root_from_proof,
    leaf_digest,
)
from pricelens.llm.queries import DOCUMENT_FIELDS, manifest_audit, read_table
from tests.llm.corpus import sort_rows

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (5, "", None, 0, ""),
    (-2, "-", "", 1, "é😀"),
    (7, "a", "￿", 3, "long " * 100_000),
    (8, "a", "😀", 3, "x"),
    (9, "a", "Z", 3, "twice"),
    (9, "a", "Z", 3, "twice"),
    (9, "a", "Z", 3, "same id"),
    *((10 * number, "b", "en", number, f"text {number}") for number in range(1, 38)),
]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(nodes, fan_out):
    """Return the Merkle root of the digests and each digest's proof as a list of (left siblings, right siblings)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*siblings) for siblings in sibling_groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def build_reference_entries(rows, fan_out=2):
    """Yield (row, leaf, subroot, root, proof) for each row."""
    rows = sorted(
        rows,
        key=lambda r: (
            r[2] is not None,
            (r[2] or "").encode(),
            r[0] is not None,
            r[0],
            compute_leaf_hash(r),
        ),
    )
    groups = [list(members) for _, members in groupby(rows, lambda row: row[2])]
    subtrees = [
        build_reference_tree([compute_leaf_hash(row) for row in members], fan_out)
        for members in groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    for members, (subroot, proofs), subroot_proof in zip(
        groups, subtrees, subroot_proofs
    ):
        yield from (
            (row, compute_leaf_hash(row), subroot, root, proof + subroot_proof)
            for row, proof in zip(members, proofs)
        )


def compute_reference_audit(rows, modify_row):
    for row, leaf, subroot, root, proof in build_reference_entries(rows):
        computed_hash = compute_leaf_hash(modify_row(row))
        for left_siblings, right_siblings in proof:
            computed_hash = digest(left_siblings, computed_hash, right_siblings)
        yield row[0], leaf, subroot, root, digest(
            *map("".join, proof)
        ), computed_hash, computed_hash == root


def build_manifest(df, fan_out=2):
    return Manifest(df, DOCUMENT_FIELDS, key="doc_id", group="lang", fan_out=fan_out)


@pytest.mark.parametrize(
    ("rows", "fan_out"),
    [
        (EDGE_CASE_ROWS, 2),
        (EDGE_CASE_ROWS, 3),
        (EDGE_CASE_ROWS, 5),
        (EDGE_CASE_ROWS[:1], 2),
    ],
)
def test_entries_match_reference_tree(table, rows, fan_out):
    manifest = build_manifest(table(rows[::-1], DOCUMENT_SCHEMA), fan_out)
    expected = [
        (row[0], row[2], *digests)
        for row, *digests in build_reference_entries(rows, fan_out)
    ]
    actual = [
        (*entry[:-1], list(map(tuple, entry.proof)))
        for entry in manifest.entries().collect()
    ]
    assert sort_rows(actual) == sort_rows(expected) and manifest.root == expected[0][4]


def test_corpus_audit_matches_reference(spark, corpus_folder):
    def modify_row(row):
        return (
            (*row[:4], f"{row[4]}!") if row[0] % 9 == 0 and row[4] is not None else row
        )

    documents_df = read_table(spark, corpus_folder, "documents")
    # Deliberately altered for the test.
    modified_df = documents_df.withColumn(
        "text", concat("text", when(col("doc_id") % 9 == 0, "!").otherwise(""))
    )
    expected = compute_reference_audit(
        list(map(tuple, documents_df.select(*DOCUMENT_FIELDS).collect())), modify_row
    )
    assert sort_rows(manifest_audit(documents_df, modified_df).collect()) == sort_rows(
        expected
    )


def test_only_changed_and_missing_rows_fail_verification(table):
    modified_rows = [
        (5, None, None, 0, ""),
        *(row for row in EDGE_CASE_ROWS[:9] if row[0] not in (5, 8)),
    ]
    actual = (
        build_manifest(table(EDGE_CASE_ROWS[:9], DOCUMENT_SCHEMA))
        .verify(table(modified_rows, DOCUMENT_SCHEMA))
        .collect()
    )
    assert len(actual) == 9
    assert {row.key: row.folded_root is None for row in actual if not row.verified} == {
        5: False,
        8: True,
    }


def test_published_entries_are_self_contained_inclusion_proofs(spark, table, output):
    documents_df = table(EDGE_CASE_ROWS[-5:], DOCUMENT_SCHEMA).select(*DOCUMENT_FIELDS)
    manifest = build_manifest(documents_df, fan_out=4)
    manifest.entries().write.parquet(output)
    joined_df = documents_df.join(
        spark.read.parquet(output), col("doc_id") == col("key")
    )
    assert (
        joined_df.select(
            compute_root_from_proof(leaf_digest(DOCUMENT_FIELDS), "proof")
        ).collect()
        == [(manifest.root,)] * 5
    )


def test_published_manifest_detects_all_differences_without_source_data(
    spark, table, output
):
    rows = [EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[1], *EDGE_CASE_ROWS[5:10]]
    build_manifest(table(rows, DOCUMENT_SCHEMA), fan_out=4).publish(output)
    published = PublishedManifest(
        spark, output, root=next(build_reference_entries(rows, 4))[3]
    )
    # Deliberately altered for the test.
    modified_rows = [
        (5, "", None, 0, None),
        *rows[3:],
        rows[-1],
        (6, "a", "en", 3, "new"),
    ]
    assert sort_rows(
        published.differences(table(modified_rows, DOCUMENT_SCHEMA)).collect()
    ) == sort_rows(
        [
            (None, "lost", 1, 0),
            (5, "changed", 1, 1),
            (6, "added", 0, 1),
            (9, "lost", 1, 0),
            (20, "added", 0, 1),
        ]
    )
    assert published.differences(table(rows[::-1], DOCUMENT_SCHEMA)).isEmpty()
    assert {
        row.key
        for row in published.verify(table(modified_rows, DOCUMENT_SCHEMA)).collect()
        if not row.verified
    } == {None, 5}


def test_rejects_published_manifest_with_missing_row(spark, table, output):
    build_manifest(table(EDGE_CASE_ROWS[-1:], DOCUMENT_SCHEMA)).publish(output)
    with pytest.raises(ValueError, match="have the root"):
        PublishedManifest(
            spark, output, root=next(build_reference_entries(EDGE_CASE_ROWS[-2:]))[3]
        )


def test_each_duplicate_row_gets_its_own_leaf(table):
    rows = [EDGE_CASE_ROWS[5]] * 2500 + EDGE_CASE_ROWS[-3:]
    assert (
        build_manifest(table(rows, DOCUMENT_SCHEMA), fan_out=8).root
        == next(build_reference_entries(rows, 8))[3]
    )


def test_empty_table_has_no_root_or_entries(table):
    manifest = build_manifest(table([], DOCUMENT_SCHEMA))
    assert (
        manifest.root is None
        and not manifest.verify(table(EDGE_CASE_ROWS[:2], DOCUMENT_SCHEMA)).collect()
    )
