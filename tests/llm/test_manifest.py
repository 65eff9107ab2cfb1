import hashlib
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import manifest, queries, recipe
from shelfwatch.llm.manifest import Shape, build_manifest
from shelfwatch.operators import relational
from shelfwatch.sources.staging import stage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    run_duckdb_query,
    create_df,
    to_sorted_tuples,
)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(fields):
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_merkle_tree(nodes, fanout):
    """Return the Merkle root and each node's inclusion proof as a list of (left, right) sibling hashes."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append(
                (
                    "".join(nodes[start:position]),
                    "".join(nodes[position + 1 : start + fanout]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def reference_manifest(entries, fanout):
    """Build (doc_id, lang, position, leaf, subroot, root, proof) rows in memory from (doc_id, lang, leaf) entries."""
    leaves_by_lang = {}
    for doc_id, lang, leaf in sorted(
        entries, key=lambda row: (row[0] is not None, row[0] or 0, row[2])
    ):
        leaves_by_lang.setdefault(lang, []).append((doc_id, leaf))
    langs = sorted(
        leaves_by_lang, key=lambda lang: (lang is not None, (lang or "").encode())
    )
    subtrees = [
        build_merkle_tree([leaf for _, leaf in leaves_by_lang[lang]], fanout)
        for lang in langs
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (doc_id, lang, position, leaf, subroot, root, proofs[position] + subroot_proof)
        for lang, (subroot, proofs), subroot_proof in zip(
            langs, subtrees, subroot_proofs
        )
        for position, (doc_id, leaf) in enumerate(leaves_by_lang[lang])
    ]


def assert_manifest_matches_reference(spark, rows, shape):
    actual = build_manifest(
        create_df(spark, rows), DOCUMENT_SCHEMA.names, "lang", shape=shape
    ).collect()
    expected = reference_manifest(
        [(row[0], row[2], hash_leaf(row)) for row in rows], shape.fanout
    )
    assert to_sorted_tuples(
        [(*row[:-1], [*map(tuple, row.proof)]) for row in actual]
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    "shape", [Shape(2, 0), Shape(3, 1), Shape(8, 1), Shape(2, 3)], ids=str
)
def test_manifest_matches_reference_across_tree_sizes(spark, shape):
    sizes = [*range(1, 20), 27, 28, 64, 65, 82, 513]
    rows = [
        (1000 * i - size, f"Text {i}", f"l{size}", "a")
        for size in sizes
        for i in range(size)
    ]
    assert_manifest_matches_reference(spark, rows, shape)


@pytest.mark.parametrize(
    "broadcast_limit", [relational.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "salted"]
)
def test_manifest_matches_reference_for_edge_case_and_duplicate_rows(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", broadcast_limit)
    lang_rows = [
        (9, "x", lang, None) for lang in ("", "Z", "\N{FULLWIDTH TILDE}", "😀")
    ]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *lang_rows,
        (5, "Same id", "north", "a"),
        (None, None, None, None),
        *[(8, "-", "b", "")] * 70,
    ]
    assert_manifest_matches_reference(spark, rows, Shape(4, 1))


def test_single_leaf_is_root_and_empty_input_returns_no_entries(spark):
    (entry,) = build_manifest(
        create_df(spark, [(7, "É")]), ["doc_id", "lang", "text"], "lang"
    ).collect()
    assert (entry.leaf, entry.subroot, entry.root, entry.proof) == (
        *[digest("1:7-2:É")] * 3,
        [],
    )
    assert (
        build_manifest(create_df(spark, []), DOCUMENT_SCHEMA.names, "lang").collect()
        == []
    )


def test_exchange_rounds_propagate_root_to_every_partition(spark):
    nodes = [digest(str(i)) for i in range(10)]
    nodes_df = spark.createDataFrame(
        [(0, part, 10, node, []) for part, node in enumerate(nodes)],
        "tree long, part long, parts long, node string, proof array<struct<left string, right string>>",
    )
    row_counts = []
    for stride in (1, 3, 9):
        nodes_df = stage(manifest._exchange_round(nodes_df, stride, 3))
        row_counts.append(nodes_df.count())
    root, proofs = build_merkle_tree(nodes, 3)
    assert row_counts == [12, 18, 10]
    assert [
        (row.node, [*map(tuple, row.proof)]) for row in sorted(nodes_df.collect())
    ] == [(root, p) for p in proofs]


def test_audit_reports_verdict_for_each_key(spark):
    rows = [
        (doc_id, f"Text {doc_id}", "ab"[doc_id % 2], None)
        for doc_id in (0, 1, 2, 3, 4, 5, 5)
    ] + [(None, "x")]
    manifest_df = stage(
        build_manifest(
            create_df(spark, rows), DOCUMENT_SCHEMA.names, "lang", shape=Shape(2, 1)
        )
    )
    # Simulate tampering. Row 4 is modified together with its leaf hash, so its proof fails verification.
    modified_row = (4, "Other", "a", None)
    modified_df = create_df(
        spark,
        [
            rows[0],
            (1, "text 1", "b"),
            rows[3],
            rows[3],
            modified_row,
            *rows[5:],
            (6, "New"),
        ],
    )
    tampered_manifest_df = manifest_df.withColumn(
        "leaf", F.expr(f"IF(doc_id = 4, '{hash_leaf(modified_row)}', leaf)")
    )
    verdicts = dict(
        manifest.audit(
            modified_df,
            tampered_manifest_df,
            manifest_df.first().root,
            DOCUMENT_SCHEMA.names,
        ).collect()
    )
    expected = [
        "intact",
        "changed",
        "missing",
        "changed",
        "forged",
        "intact",
        "unlisted",
    ]
    assert verdicts == dict(enumerate(expected)) | {None: "intact"}


def test_completeness_check_detects_dropped_duplicated_and_corrupted_entries(spark):
    rows = [
        (doc_id, f"Text {doc_id}", "aaab"[doc_id % 4], None)
        for doc_id in (*range(13), 12)
    ] + [(13, "x", "c", "")]
    manifest_df = stage(
        build_manifest(
            create_df(spark, rows), DOCUMENT_SCHEMA.names, "lang", shape=Shape(3, 1)
        )
    )
    root = manifest_df.first().root
    incomplete_df = manifest_df.filter("doc_id <> 1")
    verdicts_df = manifest.audit(
        create_df(spark, rows[:1] + rows[2:]),
        incomplete_df,
        root,
        DOCUMENT_SCHEMA.names,
    )
    assert {row.verdict for row in verdicts_df.collect()} == {"intact"}
    # Simulate tampering. Rows 0 and 1 are siblings, so they cover equal fractions of the tree.
    tampered_manifests = {
        "a row": incomplete_df,
        "a row for its sibling": incomplete_df.union(manifest_df.filter("doc_id = 0")),
        "a copy": manifest_df.dropDuplicates(["leaf"]),
        "a group": manifest_df.filter("lang <> 'c'"),
        "a leaf": manifest_df.withColumn("leaf", F.expr("IF(doc_id = 1, root, leaf)")),
        "a proof": manifest_df.withColumn(
            "proof", F.expr("IF(doc_id = 1, NULL, proof)")
        ),
        "all": manifest_df.limit(0),
    }
    assert manifest.is_complete(manifest_df, root)
    assert [
        name
        for name, df in tampered_manifests.items()
        if manifest.is_complete(df, root)
    ] == []


def test_rejects_fanout_of_one():
    with pytest.raises(ValueError, match="shape"):
        Shape(fanout=1)


def test_query_matches_reference_sql_and_in_memory_tree(spark, corpus_dir, tmp_path):
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    edge_case_rows = [
        dict(doc_id=-i, text=text)
        for i, text in enumerate([None, "", "ÉCOLE", "lower"] * 6, 1)
    ]
    table = pa.concat_tables(
        [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    fields_by_id = {
        row["doc_id"]: [row[name] for name in recipe.MANIFEST_FIELDS]
        for row in table.to_pylist()
    }

    expected = []
    entries = reference_manifest(
        [(doc_id, row[2], hash_leaf(row)) for doc_id, row in fields_by_id.items()], 8
    )
    for doc_id, _, _, leaf, subroot, root, proof in entries:
        *other_fields, text = fields_by_id[doc_id]
        if text and zlib.crc32(b"%d" % doc_id) % 3 == 0:
            text = re.sub("[A-Z]", lambda match: match[0].lower(), text)
        node = hash_leaf([*other_fields, text])
        for left, right in proof:
            node = digest(left, node, right)
        expected.append(
            (
                doc_id,
                leaf,
                subroot,
                root,
                digest(*map("".join, proof)),
                node,
                node == root,
            )
        )
    assert 0.25 < sum(not verified for *_, verified in expected) / len(expected) < 0.4
    assert to_sorted_tuples(
        queries.dataset_manifest(spark, str(tmp_path))
    ) == to_sorted_tuples(expected)
    assert run_duckdb_query(queries.DATASET_MANIFEST_SQL, tmp_path) == to_sorted_tuples(
        expected
    )
