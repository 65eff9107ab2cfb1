"""Build and verify a Merkle manifest: one root hash for the whole dataset, and an inclusion proof for each row.

The rows of a group are the leaves of one tree, and the groups' subroots are the leaves of a top tree. A node is the
SHA-256 of its children's hexadecimal digests. A proof has one step per level, holding the sibling digests ``left`` and
``right`` of the row's ancestor, so any single row can be verified against a trusted root.

Trees are split into aligned partitions, each a subtree hashed by one task. The upper levels are computed with a
butterfly exchange: in each round, partitions whose numbers differ in one digit exchange their current roots, and each
computes the parent hash independently. After the last round every partition has its tree's root and its own upper
proof, with no top-down pass. The first partitions of all trees then repeat the exchange for the top tree, and each
shares the resulting proof suffix with the rest of its tree. No shuffle group is larger than one partition or
``fanout`` roots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.workers import distribute_library
from shelfwatch.operators.relational import (
    aggregate,
    lookup_join,
    salted_join,
    with_position,
)
from shelfwatch.sources.staging import stage

_DIGEST_CHARS = 64
_PARTITION_KEYS = ["tree", "part"]
_PROOF_TYPE = "ARRAY<STRUCT<left: STRING, right: STRING>>"
_PROOF_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})


@dataclass(frozen=True)
class Shape:
    """Tree layout: up to ``fanout`` children per node. ``partition_levels`` sizes partitions and affects no digest."""

    fanout: int = 8
    partition_levels: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.partition_levels < 0:
            raise ValueError(f"no tree has this shape: {self}")

    @property
    def partition_leaves(self) -> int:
        return self.fanout**self.partition_levels

    def height(self, num_leaves: int) -> int:
        """Return the number of levels above ``num_leaves`` leaves. A single leaf is its own root."""
        return 0 if num_leaves <= 1 else 1 + self.height(-(-num_leaves // self.fanout))

    def runs(self, nodes: list[str]) -> list[list[str]]:
        return [
            nodes[start : start + self.fanout]
            for start in range(0, len(nodes), self.fanout)
        ]


def _length_prefix(field: Column | str) -> Column:
    text = (F.col(field) if isinstance(field, str) else field).cast("string")
    return F.nvl(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")
    )


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """Return the SHA-256 of a row's fields, each encoded as ``<bytes>:<text>`` (``-`` if null) to avoid ambiguity."""
    return F.sha2(F.concat(*map(_length_prefix, fields)), 256)


def folded_root(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root hash from a leaf and its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _levels(leaves: pa.Table, shape: Shape) -> list[list[str]]:
    """Hash a partition's levels bottom-up from its sorted leaves. In a taller tree, even a single node is rehashed."""
    levels = [leaves["leaf"].to_pylist()]
    for _ in range(
        min(shape.partition_levels, shape.height(leaves["size"][0].as_py()))
    ):
        levels.append(
            [
                hashlib.sha256("".join(children).encode()).hexdigest()
                for children in shape.runs(levels[-1])
            ]
        )
    return levels


def _exchange_round(partition_roots: DataFrame, stride: int, fanout: int) -> DataFrame:
    """Run one exchange round among partitions that are ``stride`` apart. Completed trees pass through unchanged.

    A tree's last subtree may be incomplete. It is padded with placeholder partitions, which have no leaves but still
    receive that subtree's root, so that every partition has all of its peers in later rounds.
    """
    groups = aggregate(
        partition_roots.selectExpr(
            "*", f"part - part DIV {stride} % {fanout} * {stride} AS lowest"
        ),
        ["tree", "parts", "lowest"],
        met="array_sort(collect_list(struct(part, node, proof)))",
    )
    members = groups.selectExpr("*", f"explode(sequence(0, {fanout - 1})) AS digit")
    left = "array_join(slice(met.node, 1, digit), '')"
    right = f"array_join(slice(met.node, digit + 2, {fanout}), '')"
    return (
        members.selectExpr("*", f"lowest + digit * {stride}L AS part")
        .filter(f"part < parts OR parts > {stride * fanout}")
        .selectExpr(
            *_PARTITION_KEYS,
            "parts",
            f"IF(parts > {stride}, sha2(array_join(met.node, ''), 256), met[0].node) AS node",
            f"""CASE WHEN parts <= {stride} THEN met[0].proof WHEN part < parts
                     THEN array_append(met[digit].proof, struct({left} AS left, {right} AS right)) END AS proof""",
        )
    )


def _butterfly_exchange(
    leaves: DataFrame, max_tree_size: int, shape: Shape
) -> DataFrame:
    """Return (tree, part, node, proof) with each partition's tree root and the proof from its subtree to that root."""

    def compute_subtree_root(partition: pa.Table) -> pa.Table:
        (node,) = _levels(partition.sort_by("position"), shape)[-1]
        return partition.select([*_PARTITION_KEYS, "size"])[:1].append_column(
            "node", pa.array([node])
        )

    grouped = leaves.select(*_PARTITION_KEYS, "size", "position", "leaf").groupBy(
        *_PARTITION_KEYS
    )
    roots = grouped.applyInArrow(
        compute_subtree_root, "tree long, part long, size long, node string"
    ).selectExpr(
        *_PARTITION_KEYS,
        f"(size - 1) DIV {shape.partition_leaves} + 1 AS parts",
        "node",
        f"array()::{_PROOF_TYPE} AS proof",
    )
    for round_index in range(shape.height(max_tree_size) - shape.partition_levels):
        roots = _exchange_round(roots, shape.fanout**round_index, shape.fanout)
    return stage(roots.drop("parts"))


def _build_leaf_proofs(
    levels: list[list[str]], upper_proof: pa.Array, shape: Shape
) -> pa.Array:
    """Build each leaf's proof: its steps within the partition, followed by the steps of ``upper_proof``."""
    steps = []
    leaf_indices = np.arange(len(levels[0]))
    step_indices = np.empty(
        (len(leaf_indices), len(levels) - 1 + len(upper_proof)), np.int64
    )
    for height, nodes in enumerate(levels[:-1]):
        step_indices[:, height] = len(steps) + leaf_indices // shape.fanout**height
        steps += [
            ("".join(group[:i]), "".join(group[i + 1 :]))
            for group in shape.runs(nodes)
            for i in range(len(group))
        ]
    step_indices[:, len(levels) - 1 :] = len(steps) + np.arange(len(upper_proof))
    all_steps = pa.concat_arrays(
        [pa.array(steps, _PROOF_STEP_TYPE), upper_proof.cast(_PROOF_STEP_TYPE)]
    )
    offsets = pa.array(
        np.arange(len(leaf_indices) + 1) * step_indices.shape[1], pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, all_steps.take(step_indices.ravel()))


def _attach_proofs(leaves: DataFrame, partitions: DataFrame, shape: Shape) -> DataFrame:
    """Add each partition's columns to its leaves, extending the partition's ``proof`` to start at the leaf."""
    shared_schema = partitions.drop(*_PARTITION_KEYS, "proof").schema

    def add_proofs(partition: pa.Table, upper: pa.Table) -> pa.Table:
        partition = partition.sort_by("position")
        for name in shared_schema.names:
            partition = partition.append_column(
                name, pa.repeat(upper[name][0], len(partition))
            )
        return partition.append_column(
            "proof",
            _build_leaf_proofs(
                _levels(partition, shape), upper["proof"][0].values, shape
            ),
        )

    cogrouped = leaves.groupBy(*_PARTITION_KEYS).cogroup(
        partitions.groupBy(*_PARTITION_KEYS)
    )
    return cogrouped.applyInArrow(
        add_proofs,
        f"{leaves.schema.toNullable().toDDL()}, {shared_schema.toDDL()}, proof {_PROOF_TYPE}",
    )


def _build_top_proofs(subroots: DataFrame, count: int, shape: Shape) -> DataFrame:
    """Return (tree, root, top_proof) for ``count`` rows of (tree, node), using a butterfly exchange among them."""
    leaves = with_position(subroots, "tree").selectExpr(
        "0L AS tree",
        f"position DIV {shape.partition_leaves} AS part",
        f"{count}L AS size",
        "position",
        "node AS leaf",
        "tree AS below",
    )
    with_proofs = _attach_proofs(
        leaves, _butterfly_exchange(leaves, count, shape), shape
    )
    return with_proofs.selectExpr("below AS tree", "node AS root", "proof AS top_proof")


def build_manifest(
    df: DataFrame,
    fields: Sequence[str],
    group: str,
    key: str = "doc_id",
    shape: Shape = Shape(),
    extra_columns: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return (key, group, extra_columns..., position, leaf, subroot, root, proof) per row, hashing ``fields`` as its leaf.

    Leaves are sorted by ``key`` within their ``group``, and groups by their value; in both cases strings compare
    bytewise and nulls sort first. Rows with the same key are ordered by leaf digest, and each duplicate row gets its
    own leaf. Nulls and empty strings hash differently, and strings are hashed in full. A single-row input has that
    leaf as its root and an empty proof; an empty input returns no rows. Other columns are ignored, and only keys,
    digests and ``extra_columns`` are shuffled.
    """
    distribute_library(df.sparkSession)
    payload = F.struct(
        key,
        group,
        *(column.alias(name) for name, column in (extra_columns or {}).items()),
    )
    # Wrapping the group in a struct makes the join null-safe. The serial number lets the sort split many equal rows.
    sort_keys = {
        "section": F.struct(group),
        "key": F.col(key),
        "leaf": leaf_digest(fields),
    }
    sort_keys["serial"] = F.monotonically_increasing_id()
    hashed = stage(
        df.select(
            *(column.alias(name) for name, column in sort_keys.items()),
            payload.alias("shown"),
        )
    )
    ranked = with_position(hashed, *sort_keys)

    trees = stage(aggregate(ranked, ["section"], tree="min(position)", size="count(*)"))
    num_trees, max_tree_size = trees.selectExpr("count(*)", "nvl(max(size), 0)").first()
    leaves = (
        lookup_join(ranked, trees, num_trees, ["section"], "position")
        .selectExpr("tree", "size", "position - tree AS position", "leaf", "shown")
        .selectExpr("*", f"position DIV {shape.partition_leaves} AS part")
    )
    partitions = _butterfly_exchange(leaves, max_tree_size, shape)
    top_proofs = _build_top_proofs(
        partitions.filter("part = 0").select("tree", "node"), num_trees, shape
    )
    partition_proofs = salted_join(partitions, top_proofs, ["tree"], "part").selectExpr(
        *_PARTITION_KEYS, "node AS subroot", "root", "concat(proof, top_proof) AS proof"
    )
    return _attach_proofs(leaves, partition_proofs, shape).select(
        "shown.*", "position", "leaf", "subroot", "root", "proof"
    )


def audit(
    df: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str],
    key: str = "doc_id",
) -> DataFrame:
    """Return (key, verdict) for every key in a copy of the dataset or in its ``manifest``, trusting only ``root``.

    The verdict is ``forged`` if any of the key's proofs fails to verify against the root. Otherwise it is ``intact``
    if the copy has exactly the listed rows with the listed counts, or else ``missing``, ``unlisted`` or ``changed``.
    Null is treated as a regular key. An entry removed from both the copy and the manifest is not detected here; use
    ``is_complete`` for that. Proofs are verified map-side, so only digests are shuffled.
    """
    is_forged = ~folded_root("leaf").eqNullSafe(root)
    expected = manifest.select(
        F.col(key).alias("key"),
        "leaf",
        F.lit(True).alias("listed"),
        is_forged.alias("forged"),
    )
    combined = expected.union(
        df.select(key, leaf_digest(fields), F.lit(False), F.lit(False))
    )
    leaves = aggregate(
        combined,
        ["key", "leaf"],
        due="count_if(listed)",
        held="count_if(NOT listed)",
        forged="max(forged)",
    )
    verdict = """CASE WHEN max(forged) THEN 'forged' WHEN every(due = held) THEN 'intact'
                      WHEN sum(held) = 0 THEN 'missing' WHEN sum(due) = 0 THEN 'unlisted' ELSE 'changed' END"""
    return aggregate(leaves, ["key"], verdict=verdict).toDF(key, "verdict")


def is_complete(manifest: DataFrame, root: str) -> bool:
    """Check that a manifest lists every leaf under ``root`` exactly once, and nothing else. False if it is empty.

    A proof encodes the path from the root to its leaf, and the number of children of each node on that path. If the
    root has weight 1 and every node splits its weight evenly among its children, the weights of distinct leaves sum
    to 1 only when none is missing. The tree is not rebuilt: only the paths are shuffled, and the driver collects one
    count per distinct weight, the number of which is bounded by the fanout and the height. If a copy also passes
    ``audit``, it is identical to the original dataset.
    """
    num_children = f"length(concat(step.left, step.right)) DIV {_DIGEST_CHARS} + 1"
    entries = manifest.select(
        folded_root("leaf").eqNullSafe(root).alias("proven"),
        F.expr(
            f"transform(proof, step -> int(length(step.left) DIV {_DIGEST_CHARS})) AS way"
        ),
        F.expr(
            f"aggregate(proof, 1L, (parts, step) -> try_multiply(parts, {num_children})) AS one_in"
        ),
    )
    paths = aggregate(
        entries, ["way"], one_in="IF(count(*) = 1 AND every(proven), max(one_in), NULL)"
    )
    counts = dict(paths.groupBy("one_in").count().collect())
    return (
        None not in counts
        and sum(Fraction(count, denominator) for denominator, count in counts.items())
        == 1
    )
