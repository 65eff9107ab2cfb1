"""Record linkage between the Play and Apple listings of the same product when their package ids differ.

Listings with matching ids provide the positive labels. Candidate pairs are generated without using ids, a logistic
regression is trained on the candidates of id-matched Apple listings, and every other Apple listing is linked to its
most probable Play listing. As with id matching, several Apple listings may map to one Play app.

The full set of candidate pairs is never materialized. Each Apple listing is compared with one tile of candidates at a
time, keeping only the best pairs per tile: hard negatives for training, then the most probable match for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import sql
from shelfwatch.models.splits import IS_HELD_OUT
from shelfwatch.operators.documents import select_valid
from shelfwatch.operators.relational import (
    aggregate,
    with_columns_once,
    latest,
    union,
    with_group_totals,
)
from shelfwatch.settings import STORES
from shelfwatch.sources.staging import stage

_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]++"
_HOST_PATTERN = r"\A\s*+(?:[a-z]++://)?(?:www\.)?([^/?#\s]*+)"
_DEVELOPER_FIELDS = ("developer", "host")
_TEXT_FIELDS = ("title", *_DEVELOPER_FIELDS)
_TRIGRAMS = sql.transform(
    "sequence(1, length(title) + 1)",
    lambda pos: f"substr(concat(' ', title, ' '), {pos}, 3)",
)

# Blocking uses a locality-sensitive hashing (LSH) forest (Bawa, Condie and Ganesan, 2005).
BLOCK_SIZE = 12
_TREE_ROOTS = ("developer",) * 4 + ("host",) * 2 + ("'*'",) * 8
_TREE_DEPTH = 6

# Within a developer or host, titles with at least this trigram Jaccard similarity are candidates regardless of hashes.
GUARANTEED_MATCH_SIMILARITY = 0.5

# Large blocks are split into tiles of about this many listings per store, to spread the pairing across tasks.
_TILE_SIZE = 256
# Tiles are shuffled in bands, and each listing is replicated once per band of the other store. The number of bands per
# block is capped so that replication does not grow with the number of pairs; larger blocks get wider bands instead.
_TILES_PER_BAND = 4
_MAX_BANDS = 32

# The block id is a hash of its listings, so the many blocks with identical members are paired only once.
_BLOCK_AGGREGATES = {
    **{f"{store}_size": f"count_if(store = '{store}')" for store in STORES},
    "block": "bit_xor(xxhash64(listing_no))",
}
_HAS_BOTH_STORES = "play_size > 0 AND apple_size > 0"
# Sort key that puts the smallest block first and orders shared blocks consistently across listings.
_SIZED_BLOCK = "struct(play_size, apple_size, block)"

# Hard negatives have a similar title (another developer's app of the same name) or developer (its other apps).
_HARD_NEGATIVE_ORDERINGS = (
    ("title_similarity", "developer_similarity"),
    ("developer_similarity", "title_similarity"),
    ("same_website", "word_overlap"),
)


def _levenshtein_similarity(field: str) -> str:
    max_length = f"greatest(length(play.{field}), length(apple.{field}))"
    return f"coalesce(1 - try_divide(levenshtein(play.{field}, apple.{field}), {max_length}), 0)"


_TITLE_WORD_ARRAYS = "split(play.title, ' '), split(apple.title, ' ')"
FEATURES = {
    "title_similarity": _levenshtein_similarity("title"),
    "word_overlap": f"array_size(array_remove(array_intersect({_TITLE_WORD_ARRAYS}), '')) / array_size(array_union({_TITLE_WORD_ARRAYS}))",
    "developer_similarity": _levenshtein_similarity("developer"),
    "same_developer": "double(play.developer <> '' AND play.developer = apple.developer)",
    "same_website": "double(play.host <> '' AND play.host = apple.host)",
}


@dataclass(frozen=True)
class Linkage:
    """Linkage result: ``links`` holds the new pairs, ``quality`` one row of precision, recall and false link rate."""

    links: DataFrame
    quality: DataFrame


def _normalize_listings(scraped: DataFrame, store: str) -> DataFrame:
    package_column, extra_columns = (
        ("app_id", []) if store == "play" else ("bundle_id", ["bundle_id"])
    )

    def normalize_text(column: str) -> str:
        return f"coalesce(trim(regexp_replace(lower({column}), {sql.literal(_SEPARATOR_PATTERN)}, ' ')), '') AS {column}"

    return select_valid(
        scraped, store, "title", "developer", "developer_website", *extra_columns
    ).selectExpr(
        f"'{store}' AS store",
        "string(app_id) AS app_id",
        f"coalesce(lower({package_column}), concat(' ', app_id)) AS package",
        f"{IS_HELD_OUT} AS held_out",
        normalize_text("title"),
        normalize_text("developer"),
        f"coalesce(regexp_extract(lower(developer_website), {sql.literal(_HOST_PATTERN)}, 1), '') AS host",
    )


def _repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit count, since Spark's size-based coalescing leaves CPU-heavy work to too few tasks."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _sized_block_expr(keys: Sequence[str]) -> str:
    """Return SQL for the ``_SIZED_BLOCK`` of each ``keys`` window, which holds at most one narrow row per listing."""
    return sql.struct(
        {
            name: f"{agg_expr} OVER (PARTITION BY {', '.join(keys)})"
            for name, agg_expr in _BLOCK_AGGREGATES.items()
        }
    )


def _build_hash_blocks(listings: DataFrame) -> DataFrame:
    """Assign each listing to its first small enough block in every LSH tree, or else to its leaf block of any size.

    Each tree is rooted at a developer, a host or the whole store. Blocks with more than ``BLOCK_SIZE`` Play listings
    are recursively split by another MinHash of the title trigrams, so similar titles stay together longest. A root
    counts its listings once per tree. The blocks below it are nested, so each listing is shuffled once per tree and a
    single sort yields the block sizes at all depths.
    """
    roots = sql.array(_TREE_ROOTS)
    trees = sql.keep(
        f"sequence(0, {len(_TREE_ROOTS) - 1})", lambda tree: f"{roots}[{tree}] = root"
    )
    root_blocks = listings.selectExpr(
        "*", f"explode(array_remove(array_distinct({roots}), '')) AS root"
    )
    root_blocks = root_blocks.selectExpr(
        "listing_no", "store", "title", "root", f"{trees} AS trees"
    ).hint("merge")
    load = "sum(IF(store = 'play', size(trees), 0))"
    root_blocks = with_group_totals(
        root_blocks, "root", "listing_no", load=load, **_BLOCK_AGGREGATES
    ).filter(_HAS_BOTH_STORES)

    def min_hash(depth: int) -> str:
        seed = f"tree * {_TREE_DEPTH} + {depth}"
        return f"array_min({sql.transform('trigrams', lambda trigram: f'xxhash64({seed}, {trigram})')})"

    split_keys = {"turn_1": f"xxhash64(root, {min_hash(1)})"}
    split_keys |= {
        f"turn_{depth}": min_hash(depth) for depth in range(2, _TREE_DEPTH + 1)
    }
    oversized = with_columns_once(
        _repartition_by_keys(root_blocks.filter(f"load > {BLOCK_SIZE}"), "listing_no"),
        trigrams=_TRIGRAMS,
    )
    paths = oversized.selectExpr("*", "explode(trees) AS tree").selectExpr(
        "listing_no", "store", *sql.aliased(split_keys)
    )
    paths = paths.repartition("turn_1")
    for depth in range(_TREE_DEPTH, 0, -1):
        paths = paths.selectExpr(
            "*", f"{_sized_block_expr(list(split_keys)[:depth])} AS depth_{depth}"
        )
    when_clauses = (
        f"WHEN depth_{depth}.play_size <= {BLOCK_SIZE} THEN depth_{depth}"
        for depth in range(1, _TREE_DEPTH)
    )
    sub_blocks = paths.selectExpr(
        "listing_no",
        f"inline(array(CASE {' '.join(when_clauses)} ELSE depth_{_TREE_DEPTH} END))",
    )
    return union(
        [
            sub_blocks.filter(_HAS_BOTH_STORES),
            root_blocks.filter(f"load <= {BLOCK_SIZE}").select(*sub_blocks.columns),
        ]
    )


def _build_trigram_blocks(listings: DataFrame) -> DataFrame:
    """Assign each listing to one block for each of its rarest title trigrams, within its developer and its host.

    Similar titles share at least ``GUARANTEED_MATCH_SIMILARITY`` of each title's trigrams, so both are assigned to the
    block of their rarest shared trigram. This is the prefix filter of Chaudhuri, Ganti and Kaushik (2006). Trigrams
    that occur in only one store rank as the rarest and need no block.
    """
    developer_keys = sql.array(
        f"IF({field} = '', NULL, xxhash64('{field}', {field}))"
        for field in _DEVELOPER_FIELDS
    )
    by_developer = listings.selectExpr(
        "listing_no",
        "store",
        "title",
        f"posexplode({developer_keys}) AS (maker_no, maker)",
    )
    is_shared = "bool_or(store = 'play') AND bool_or(store = 'apple')"
    by_developer = with_group_totals(
        by_developer.hint("merge"), "maker", "listing_no", is_shared=is_shared
    )
    trigrams = sql.distinct(
        sql.transform(_TRIGRAMS, lambda trigram: f"xxhash64(maker, {trigram})")
    )
    exploded = with_columns_once(
        _repartition_by_keys(by_developer.filter("is_shared"), "listing_no"),
        trigrams=trigrams,
    ).selectExpr(
        "*",
        f"int(ceil({GUARANTEED_MATCH_SIMILARITY} * size(trigrams))) AS needed",
        "explode(trigrams) AS trigram",
    )
    group_keys = ["listing_no", "maker_no", "needed"]
    blocks = exploded.selectExpr(
        *group_keys, f"{_sized_block_expr(['trigram'])} AS sized"
    ).select(*group_keys, "sized.*")
    shared_blocks = blocks.filter(_HAS_BOTH_STORES).repartition("listing_no")
    ranked = aggregate(
        shared_blocks, group_keys, sized=f"sort_array(collect_list({_SIZED_BLOCK}))"
    )
    prefix = "slice(sized, 1, greatest(size(sized) - needed + 1, 0))"
    return ranked.selectExpr("listing_no", f"inline(array_distinct({prefix}))")


def _build_block_members(listings: DataFrame) -> DataFrame:
    """Return one row per ``listing`` and block, for the blocks that contain both stores.

    Play listings are deduplicated on their text fields, keeping the highest app id. Each listing is staged once and
    then exploded; ``earlier`` holds its preceding blocks, with the LSH forest blocks ordered first.
    """
    deduplicated = union(
        [
            latest(listings.filter("store = 'play'"), _TEXT_FIELDS, ["app_id"]),
            listings.filter("store = 'apple'"),
        ]
    )
    deduplicated = stage(
        deduplicated.selectExpr("*", "monotonically_increasing_id() AS listing_no")
    )
    blocks = union(
        [
            _build_hash_blocks(deduplicated).selectExpr("*", "true AS in_forest"),
            _build_trigram_blocks(deduplicated),
        ]
    )
    blocks_by_listing = aggregate(
        blocks.repartition("listing_no"),
        ["listing_no"],
        forest=f"sort_array(collect_set({_SIZED_BLOCK}) FILTER (WHERE in_forest))",
        others=f"sort_array(collect_set({_SIZED_BLOCK}) FILTER (WHERE in_forest IS NULL))",
    ).selectExpr(
        "listing_no",
        "size(forest) AS forest_size",
        "array_union(forest, others) AS sized",
    )
    members = stage(
        blocks_by_listing.join(deduplicated.hint("merge"), "listing_no")
    ).selectExpr("*", "posexplode(sized) AS (place, own)")
    fields = {
        "earlier": "slice(sized.block, 1, place)",
        "least_similarity": f"IF(place < forest_size, 0D, {GUARANTEED_MATCH_SIMILARITY}D)",
        **{column: column for column in listings.columns},
    }
    return members.selectExpr("store", "own.*", f"{sql.struct(fields)} AS listing")


def _generate_candidates(members: DataFrame, apple_filter: str = "true") -> DataFrame:
    """Return (apple, plays) rows: an Apple listing matching ``apple_filter`` and its candidates in one tile of a block.

    Candidates are the Play listings in the same LSH forest block, plus all those with a similar title and the same
    developer or host. Listings that share several blocks are paired only in the first.
    """
    join_keys = ["block", "play_band", "apple_band"]
    trigrams = sql.distinct(
        sql.transform(_TRIGRAMS, lambda trigram: f"xxhash64({trigram})")
    )

    def band_count(store: str) -> str:
        return (
            f"least(ceil({store}_size / {_TILE_SIZE * _TILES_PER_BAND}), {_MAX_BANDS})"
        )

    def replicate_across_bands(
        store: str, other_store: str, condition: str
    ) -> DataFrame:
        tile = (
            f"pmod(xxhash64(listing.app_id), ceil({store}_size / {_TILE_SIZE})) AS tile"
        )
        store_members = (
            members.filter(f"store = '{store}'")
            .selectExpr("*", f"listing AS {store}", tile)
            .filter(condition)
        )
        replicated = store_members.selectExpr(
            "block",
            "tile",
            f"tile % {band_count(store)} AS {store}_band",
            f"explode(sequence(0L, {band_count(other_store)} - 1)) AS {other_store}_band",
            "listing.*",
        )
        fields = {name: name for name in members.schema["listing"].dataType.names}
        listing = sql.struct(
            fields | {"trigrams": f"IF(least_similarity > 0, {trigrams}, NULL)"}
        )
        return _repartition_by_keys(replicated, *join_keys).selectExpr(
            *join_keys, "tile", f"{listing} AS {store}"
        )

    def meets_jaccard_threshold(overlap: str) -> str:
        return f"{overlap} >= apple.least_similarity * (size(play.trigrams) + size(apple.trigrams) - {overlap})"

    play_tiles = aggregate(
        replicate_across_bands("play", "apple", "true"),
        [*join_keys, "tile"],
        plays="collect_list(play)",
    )
    joined = play_tiles.join(
        replicate_across_bands("apple", "play", apple_filter).hint("merge"), join_keys
    )
    is_similar = sql.let(
        "size(array_intersect(play.trigrams, apple.trigrams))", meets_jaccard_threshold
    )
    condition = f"NOT arrays_overlap(play.earlier, apple.earlier) AND (apple.least_similarity = 0 OR {is_similar})"
    return joined.selectExpr("apple", f"filter(plays, play -> {condition}) AS plays")


def _select_best_pairs(
    candidates: DataFrame, orderings: Sequence[Sequence[str]], probability: str = "0D"
) -> DataFrame:
    """Return the top-ranked pair for each Apple listing, ``label`` and ordering."""
    label = "IF(apple.matched, double(play.package = apple.package), NULL)"
    pair_features = sql.struct(
        {"play_app_id": "play.app_id", "label": label, **FEATURES}
    )
    fields = {name: f"pair.{name}" for name in ("play_app_id", "label", *FEATURES)} | {
        "probability": probability
    }
    pairs = f"transform(transform(plays, play -> {pair_features}), pair -> {sql.struct(fields)})"
    scored = with_columns_once(candidates, pairs=pairs)

    def best_pair_expr(ordering: Sequence[str], condition: str) -> str:
        sort_key = f"struct({sql.array(f'pair.{name}' for name in ordering)} AS measures, pair.play_app_id) AS standing"
        keyed_pairs = f"transform(filter(pairs, pair -> {condition}), pair -> struct({sort_key}, pair AS pair))"
        return f"array_max({keyed_pairs})"

    best_pairs = sql.array(
        best_pair_expr(ordering, label_filter)
        for ordering in orderings
        for label_filter in ("pair.label <=> 1", "NOT pair.label <=> 1")
    )
    best_per_tile = scored.selectExpr(
        "bigint(apple.app_id) AS apple_app_id",
        f"posexplode({best_pairs}) AS (pick_no, pick)",
    )
    best_per_tile = best_per_tile.filter("pick IS NOT NULL").select(
        "apple_app_id", "pick_no", "pick.*"
    )
    return latest(best_per_tile, ["apple_app_id", "pick_no"], ["standing"]).select(
        "apple_app_id", "pick_no", "pair.*"
    )


def _fit_match_probability(members: DataFrame) -> str:
    """Train on known matches and their hard negatives, and return SQL for the match probability of a ``pair``.

    Hard negatives are the closest candidates once the true match is excluded.
    """
    best_pairs = _select_best_pairs(
        _generate_candidates(members, "apple.matched AND NOT apple.held_out"),
        _HARD_NEGATIVE_ORDERINGS,
    )
    examples = stage(best_pairs.filter("label = 0 OR pick_no = 0").drop("probability"))
    if not examples.selectExpr("min(label) < max(label)").first()[0]:
        # Training needs both classes. Fall back to a heuristic that requires near-identical titles and developers.
        return "pow(pair.title_similarity * pair.developer_similarity, 4)"
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(
        assembler.transform(examples)
    )
    terms = (
        f"{weight}D * pair.{name}" for name, weight in zip(FEATURES, model.coefficients)
    )
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"


def _evaluate_linkage(predicted_links: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute precision, recall and false link rate on the held-out listings.

    Each listing is evaluated twice: as is, and with its true match removed, where any link is a false positive.
    """
    outcomes = aggregate(
        predicted_links.filter("label IS NOT NULL"),
        ["apple_app_id"],
        found="max_by(label, struct(probability, play_app_id))",
        misled="1 - min(label)",
    )
    held_out_count = (
        listings.filter("store = 'apple' AND matched AND held_out")
        .selectExpr("count(*)")
        .scalar()
    )
    totals = aggregate(
        outcomes,
        [],
        linked="count(*)",
        found="nvl(sum(found), 0)",
        misled="nvl(sum(misled), 0)",
    )
    return totals.select(
        F.expr("try_divide(found, linked + misled) AS precision"),
        F.try_divide("found", held_out_count).alias("recall"),
        F.try_divide("misled", held_out_count).alias("false_link_rate"),
    )


def link(
    play_scraped: DataFrame, apple_scraped: DataFrame, threshold: float = 0.5
) -> Linkage:
    """Link listings where the model's probability is at least ``threshold``."""
    normalized = stage(
        union(
            [
                _normalize_listings(play_scraped, "play"),
                _normalize_listings(apple_scraped, "apple"),
            ]
        )
    )
    with_stores = with_group_totals(
        normalized,
        "package",
        "app_id",
        first_store="min(store)",
        last_store="max(store)",
    )
    listings = stage(
        with_stores.selectExpr(
            *normalized.columns, "first_store <> last_store AS matched"
        )
    )
    members = _build_block_members(listings)
    candidates = _generate_candidates(members, "NOT apple.matched OR apple.held_out")
    best_pairs = _select_best_pairs(
        candidates, [["probability"]], _fit_match_probability(members)
    )
    predicted_links = stage(best_pairs.filter(F.col("probability") >= threshold))
    output_columns = (
        "play_app_id",
        "apple_app_id",
        "probability",
        "title_similarity",
        "developer_similarity",
    )
    return Linkage(
        predicted_links.filter("label IS NULL").select(*output_columns),
        _evaluate_linkage(predicted_links, listings),
    )
