"""Small test datasets and helpers for the corpus operators. All texts are synthetic."""

import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use for their own intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row score label fold features margin size draw run key position taken spans fingerprint component_id place found "
    "piece start length ids offset shard sequence_id n_tokens vector cell area digest dimension Target "
    "leaf proof root tree part section serial shown n form cuts output starts ends encoded decoded"
).split()

SYLLABLES = {
    "north": "skar vik holm fjell by ul ren tor".split(),
    "south": "ma ri lo ne ta chi bel zza".split(),
    "east": "при ко да жи вет но ст ра".split(),
}


def generate_text(seed, num_words=80, language="north"):
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
            for _ in range(num_words)
        )
        + "."
    )


LONG_TEXT = generate_text("long", 150_000)

# Covers null, empty, whitespace-only and very long texts, a duplicate row, and nulls in each remaining column.
EDGE_CASE_DOCUMENTS = [
    (1, None, "north", "a"),
    (2, "", "north", "a"),
    (3, " \t\n\v\f\r", None, "b"),
    (4, "One", "north", None),
    (5, generate_text(5), "north", "a"),
    (5, generate_text(5), "north", "a"),
    (None, generate_text(6), None, None),
    (
        -7,
        "日本語 😀 É e\N{COMBINING ACUTE ACCENT}\N{NO-BREAK SPACE}x\0y <|endoftext|> 12,345",
        "east",
        "É",
    ),
    (2**62, LONG_TEXT, "north", "b"),
]


def create_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from null-padded rows, adding columns whose names collide with the operators' own."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    )


def create_label_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def create_embedding_df(spark, rows):
    rows = [
        (vec_id, None if vector is None else list(vector)) for vec_id, vector in rows
    ]
    return create_df(
        spark,
        rows,
        pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}),
    )


def make_invalid_vectors(dimension):
    padding = [1.0] * (dimension - 1)
    return [
        None,
        [],
        [0.0] * dimension,
        [None, *padding],
        [float("nan"), *padding],
        [float("-inf"), *padding],
        padding,
    ]


def stored(location, table):
    return pq.read_table(f"{location}/{table}.parquet").to_pandas()


def copy_with_modified_holdout(location, output_dir, holdout):
    """Copy a corpus, flipping the labels and setting a dummy language for every held-out document."""
    documents = stored(location, "documents")
    labels = stored(location, "labels")
    holdout_ids = [
        doc_id
        for doc_id in documents.doc_id
        if zlib.crc32(b"%d" % doc_id) % holdout.folds == holdout.fold
    ]
    documents.loc[documents.doc_id.isin(holdout_ids), "lang"] = "changed"
    labels.loc[labels.doc_id.isin(holdout_ids), ["quality", "toxic"]] ^= 1
    documents.to_parquet(output_dir / "documents.parquet")
    labels.to_parquet(output_dir / "labels.parquet")
    return str(output_dir)


def to_sorted_tuples(rows):
    """Return the rows of a DataFrame or list as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def run_duckdb_query(query, location):
    """Run a DuckDB query over the documents table in ``location`` and return the rows as sorted tuples."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{location}/documents.parquet')"
        )
        return to_sorted_tuples(connection.sql(query).fetchall())


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its component by propagating labels until convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels


def reference_mixture_targets(sizes, weights, budget_ratio=1.5, max_epochs=2):
    capped = set()
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        scale = remaining_budget / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source
            for source in sizes
            if scale * weights[source] > max_epochs * sizes[source]
        } - capped
        if not over_cap:
            return {
                source: (
                    max_epochs * sizes[source]
                    if source in capped
                    else scale * weights[source]
                )
                for source in sizes
            }
        capped |= over_cap
