"""Mix sources to target weights with Sainte-Laguë apportionment, using only Spark SQL.

The mix is a sequence of equal-sized blocks of words. Each block is allocated to the source with the highest quotient,
``target / (2 * allocated_blocks + 1)``. Consecutive blocks form shards, so every shard has an integer quota for every
source, and any prefix of the shards is itself a proportional mix. A source fills its blocks from its documents in a
seeded order, and starts a new epoch when they are exhausted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import sql
from shelfwatch.operators.relational import aggregate, lookup_join, union, with_position
from shelfwatch.sources.staging import stage

WORD_COUNT = r"bigint(regexp_count(nvl(text, ''), '[^\\x20\\x09-\\x0D]+'))"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``total_share`` times the corpus word count, using no word more than ``max_epochs`` times.

    A source misses its target by about half a block, which can be the entire target of a small source in a large
    corpus. Setting ``min_source_blocks`` gives the shards more, smaller blocks, so that the smallest target spans at
    least that many.
    """

    total_share: float = 1.0
    max_epochs: int = 1
    shards: int = 64
    blocks_per_shard: int = 1024
    seed: int = 0
    min_source_blocks: int | None = None

    @property
    def blocks(self) -> int:
        return self.shards * self.blocks_per_shard

    def block_words(self, total: float, smallest_target: float) -> int:
        words = math.ceil(round(total) / self.blocks)
        if self.min_source_blocks:
            words = min(words, int(smallest_target / self.min_source_blocks))
        return max(words, 1)


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute (source, source_size, target) from rows of (source, size) and of (source, weight).

    Targets are proportional to the weights but capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. Each iteration raises the words per unit of weight to what the sources still below their
    cap must supply.
    """
    combined = union(
        [
            sizes.select("source", "size"),
            weights.selectExpr("source", "double(weight) AS weight"),
        ]
    )
    sources = stage(
        aggregate(
            combined,
            ["source"],
            source_size="nvl(sum(size), 0)",
            weight="greatest(max(weight), 0)",
        )
    )
    cap = f"{config.max_epochs} * source_size"
    scale = 0.0
    while True:
        is_capped = f"weight * {scale!r}D >= {cap}"
        remaining_words = f"{config.total_share!r}D * sum(source_size) - sum(IF({is_capped}, {cap}, 0))"
        (next_scale,) = sources.selectExpr(
            f"try_divide({remaining_words}, sum(IF({is_capped}, 0, weight)))"
        ).first()
        if next_scale is None or next_scale <= scale * (1 + 1e-12):
            return sources.selectExpr(
                "source", "source_size", f"least(weight * {scale!r}D, {cap}) AS target"
            )
        scale = next_scale


def _apportion_blocks(
    shard_targets: DataFrame, sources: int, total: float
) -> DataFrame:
    """Return (source, shard, held): each source's allocation of a shard's ``house`` blocks, based on its ``target``.

    For any house size, rounding each source's proportional share selects all quotients above some threshold, and
    misses the house size by at most half a block per source. A slightly smaller house therefore gives a lower bound on
    each allocation and a slightly larger one an upper bound. Only the quotients between the bounds are ranked: a few
    per source, regardless of the number of blocks.
    """
    lower, upper = (
        f"greatest(floor((house + {shift}) * target / {total!r}D + 0.5), 0)"
        for shift in (-sources, sources)
    )
    candidates = shard_targets.selectExpr(
        "*", f"{lower} AS safe", f"explode(sequence({lower}, {upper})) AS held"
    )
    quotients = candidates.selectExpr(
        "*", "-target / (2 * held + 1) AS priority", "source IS NULL AS unnamed"
    )
    ranked = with_position(quotients, "shard", "priority", "unnamed", "source")
    # One row per shard, so this is small enough to broadcast.
    cutoffs = aggregate(
        ranked,
        ["shard"],
        first_loser="min(position) + max(house) - sum(IF(held = safe, safe, 0))",
    )
    with_cutoffs = ranked.join(F.broadcast(cutoffs), "shard")
    return aggregate(
        with_cutoffs,
        ["source", "shard"],
        held="min(safe) + count_if(position < first_loser)",
    )


def compute_shard_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return (source, shard, blocks, first_word, end_word): each quota as a range of the source's repeating word stream.

    Ties between quotients are broken by source name in code point order, with the null source last.
    """
    targets = targets.filter("target > 0").select("source", "target")
    # Sum as decimals so that the total does not depend on row order.
    num_sources, total, smallest_target = targets.selectExpr(
        "count(*)",
        "double(nvl(sum(CAST(target AS DECIMAL(28, 9))), 1))",
        "nvl(min(target), 1)",
    ).first()
    block_words = config.block_words(total, smallest_target)
    num_blocks = max(round(total / block_words), 1)
    blocks_per_shard = max(
        config.blocks_per_shard, math.ceil(num_blocks / config.shards)
    )
    # Allocations never shrink as the house size grows, so a shard's quotas are its increment over the preceding shards.
    shard_targets = targets.selectExpr(
        "*", f"explode(sequence(0, {(num_blocks - 1) // blocks_per_shard})) AS shard"
    )
    shard_targets = shard_targets.selectExpr(
        "*", f"least((shard + 1) * {blocks_per_shard}L, {num_blocks}) AS house"
    )
    return (
        _apportion_blocks(shard_targets, num_sources, total)
        .selectExpr(
            "*",
            "lag(held, 1, 0) OVER (PARTITION BY source ORDER BY shard) AS held_before",
        )
        .filter("held > held_before")
        .selectExpr(
            "source",
            "shard",
            "held - held_before AS blocks",
            f"held_before * {block_words} AS first_word",
            f"held * {block_words} AS end_word",
        )
    )


def _spans_expr(config: MixConfig) -> str:
    """Build the SQL expression that intersects a document's word range, in each epoch, with its source's quotas."""

    def build_epoch_spans(epoch: str) -> str:
        offset = f"({epoch} * source_size + position)"

        def build_span(quota: str) -> str:
            start = f"greatest({quota}.first_word - {offset}, 0)"
            end = f"least({quota}.end_word - {offset}, size)"
            return sql.struct(
                {
                    "shard": f"{quota}.shard",
                    "epoch": epoch,
                    "start": start,
                    "length": f"{end} - {start}",
                }
            )

        overlapping = sql.keep(
            "quotas",
            lambda quota: f"{quota}.first_word < {offset} + size AND {quota}.end_word > {offset}",
        )
        return sql.transform(overlapping, build_span)

    return f"IF(size > 0, {sql.flat_map(f'sequence(0, {config.max_epochs - 1})', build_epoch_spans)}, array())"


def run_bits(num_documents: int) -> int:
    """Return the number of hash bits that split a source's seeded order into runs, which are summed independently.

    Any value produces the same mix. One task holds all the texts of a run, and one holds all the run totals of a
    source. Both grow only with the square root of the corpus size: ten billion documents give two million totals, and
    runs of about five thousand texts.
    """
    return num_documents.bit_length() // 2 + 4


def _assign_spans(rows: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Add the source's size and target, the selected spans and their word count to ``rows`` (doc_id, source, size, ...)."""
    hashed = rows.selectExpr("*", f"xxhash64({config.seed}, doc_id, size) AS draw")
    # Wrapping the source in a struct makes the join key null-safe.
    hashed = hashed.selectExpr(
        "*", "struct(source) AS key", f"draw >> {64 - run_bits(rows.count())} AS run"
    )
    run_sizes = stage(aggregate(hashed, ["source", "run"], size="sum(size)"))
    targets = compute_source_targets(run_sizes, weights, config)
    quotas = stage(
        compute_shard_quotas(targets, config).selectExpr("*", "struct(source) AS key")
    )
    source_quotas = aggregate(
        quotas,
        ["key"],
        quotas="array_sort(collect_list(struct(shard, first_word, end_word)))",
    )
    run_offsets = (
        run_sizes.selectExpr("struct(source) AS key", "run", "size")
        .join(
            targets.selectExpr("struct(source) AS key", "source_size", "target"), "key"
        )
        .selectExpr(
            "* EXCEPT (size)",
            "sum(size) OVER (PARTITION BY key ORDER BY run) - size AS run_start",
        )
    )
    run_window = "PARTITION BY key, run ORDER BY draw, doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    position_expr = f"run_start + sum(size) OVER ({run_window}) - size AS position"
    positioned = hashed.join(run_offsets, ["key", "run"]).selectExpr("*", position_expr)
    return (
        lookup_join(positioned, source_quotas, quotas.count(), ["key"], "run", "left")
        .selectExpr(
            *rows.columns, "source_size", "target", f"{_spans_expr(config)} AS spans"
        )
        .selectExpr(
            "*",
            "aggregate(spans.length, 0L, (total, length) -> total + length) AS taken",
        )
    )


def plan_mix(sizes: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Return (doc_id, source, size, source_size, target, spans, taken) for every row of (doc_id, source, size).

    ``spans`` lists the (shard, epoch, start, length) word ranges selected from the document, and ``taken`` is their
    total length. ``weights`` has rows of (source, weight). Null is treated as a regular source, and a source without a
    positive weight contributes nothing. A null size counts as 0. Every row is a separate document, including
    duplicates and rows with a null id. The result is deterministic for the same rows and seed. Other columns are
    ignored.
    """
    return _assign_spans(
        sizes.selectExpr("doc_id", "source", "nvl(bigint(size), 0) AS size"),
        weights,
        config,
    )


def mix_documents(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return the rows of ``documents`` with all their columns, repeated as often as ``plan_mix`` selects their ``text``.

    Texts are never truncated: the document in which a source's last block ends is included if at least half of it is
    selected. Documents with no words contribute nothing to the mix and are dropped.
    """
    rows = documents.selectExpr(
        "doc_id", "source", f"{WORD_COUNT} AS size", "struct(*) AS row"
    )
    repeat_expr = "explode(array_repeat(1, int(round(try_divide(taken, size)))))"
    return (
        _assign_spans(rows, weights, config)
        .selectExpr("row", repeat_expr)
        .select("row.*")
    )
