"""Mix sources to target weights by sampling fixed-size blocks of words.

Each source's documents are concatenated and split into blocks. A multinomial draw decides how many
blocks each output shard takes from each source. The draws are mapped through a pseudorandom
permutation per source and epoch, then joined to their blocks by index, so each epoch samples
without replacement. Only numeric metadata is shuffled until `Mixture.texts` is called.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from playmart.llm.corpus import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from playmart.llm.offsets import STRIPES, exclusive_running_sum, with_offsets
from playmart.operators.joins import hot_keys_from_counts, fits_broadcast, lookup
from playmart.operators.repeats import digest
from playmart.sources.scratch import (
    MaterializationScope,
    materialize,
    materialize_and_measure,
)

_SHUFFLE_ROUNDS = 24
_DRAWS_PER_ROW = 4096
_DRAWS_PER_TASK = 16_384
_SHARDS_PER_STRIPE = 4096


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Build a weight column for `mix_sources` by source name, using `default` for unlisted ones."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights for `mix_sources` round-robin to the sources, sorted by name with nulls last."""
    return get(lit(list(weights)), col("source_no") % len(weights))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a pseudorandom permutation of [0, `size`), seeded by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012), which works for any size
    and needs no lookup table or sort.
    """

    def swap_or_not(value: Column, round_index: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_index), size) - value, size)
        should_swap = xxhash64(key, round_index, greatest(value, partner)) < 0
        return when(should_swap, partner).otherwise(value)

    return aggregate(
        lit(list(range(_SHUFFLE_ROUNDS))), index.cast("bigint"), swap_or_not
    )


@dataclass(frozen=True)
class Mixture:
    """A sampling plan. A document's `key` is its `id` plus a hash of its id, source and text."""

    docs: DataFrame
    key: Column
    id_col: str
    text_col: str
    # One row per source: source, source_no, weight, source_size, target and draws.
    sources: DataFrame
    # One row per input row: key, size, source statistics and its offset in the source (first_word).
    placed: DataFrame
    # Document segments per shard and slot: key, epoch, and start and length in words.
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's id, `size`, `source_size`, `target` and words sampled (`taken`)."""
        join_keys = ["source_no", "first_word", "size"]
        sampled_counts = self.pieces.groupBy(join_keys).agg(
            F.sum("length").alias("taken")
        )
        return self.placed.join(sampled_counts, join_keys, "left").select(
            col("key.id").alias(self.id_col),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
        )

    def texts(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per sampled document and epoch.

        A fully sampled document keeps its original text. Otherwise the text contains only the
        sampled words, each with its trailing whitespace.
        """
        span = expr("struct(int(start) AS start, int(length) AS length)")
        epoch_spans = self.pieces.groupBy("key", "first_word", "size", "epoch").agg(
            when(F.sum("length") < col("size"), sort_array(collect_list(span))).alias(
                "cut"
            )
        )
        # Deduplicate using the join's partitioning, so that texts are shuffled only once.
        rows = self.docs.select(self.key.alias("key"), struct("*").alias("row"))
        rows = rows.select("key.*", "row").repartition("content")
        row_number = F.row_number().over(
            Window.partitionBy("content", "id").orderBy("id")
        )
        deduplicated = rows.withColumn("copy", row_number).filter("copy = 1")
        join_condition = expr("content = key.content AND coalesce(id = key.id, true)")
        sampled = deduplicated.join(epoch_spans, join_condition)

        text = col("row")[self.text_col]
        words = regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)

        def extract_spans(words: Column) -> Column:
            parts = transform(
                "cut", lambda span: F.slice(words, span.start + 1, span.length)
            )
            return array_join(flatten(parts), "")

        # Bind the words to a lambda argument so the text is split once instead of once per span.
        partial_text = transform(array(words), extract_spans)[0]
        sampled_text = when(col("cut").isNull(), text).otherwise(partial_text)
        return sampled.withColumn(
            "row", col("row").withField(self.text_col, sampled_text)
        ).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Column,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Plan a mixture of `budget` times the total word count, allocated to sources by `weights`.

    Each source's target is capped at `max_epochs` times its size, and the excess is redistributed
    by weight. Exactly floor(target) words are sampled per source, regardless of partitioning.

    Null is treated as a regular source. Null or empty texts have size 0 and are never sampled. Long
    texts span multiple blocks. Rows with a null id and duplicate rows each count as a separate
    document. Other columns are passed through, and empty input gives an empty mixture.
    """
    if min(budget, max_epochs) < 0 or min(block_words, shard_blocks) < 1:
        raise ValueError(
            "budget and epochs must not be negative, and sizes must be positive"
        )
    content_hash = digest([id_col, source_col, text_col])
    key = struct(col(id_col).alias("id"), content_hash.alias("content"))
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col(source_col).alias("name"))
    with MaterializationScope() as scope:
        doc_sizes = scope.store(
            docs.select(
                key.alias("key"),
                source_key.alias("origin"),
                word_count(text_col).alias("size"),
            )
        )
        targets = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
        sources, (total_draws,) = materialize_and_measure(
            _with_draw_counts(targets, block_words), F.sum("draws")
        )
        doc_offsets = materialize(_with_word_offsets(doc_sizes, sources, seed))
        # A few count rows explode into many slots, which the planner cannot estimate. Set the task
        # count explicitly and materialize the slots before joining them.
        shuffle_partitions = int(
            docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_tasks = max(
            1, min(shuffle_partitions, math.ceil((total_draws or 0) / _DRAWS_PER_TASK))
        )
        shard_counts = scope.store(
            _sample_shard_counts(
                sources, total_draws or 1, shard_blocks, seed, num_tasks
            )
        )
        slots = materialize(
            _assign_blocks_to_slots(shard_counts, block_words, seed, num_tasks)
        )
    segments = _split_into_segments(doc_offsets, slots, block_words)
    return Mixture(docs, key, id_col, text_col, sources, doc_offsets, segments)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's `target` word count by water-filling over per-source totals."""
    by_name = Window.orderBy(col("source").asc_nulls_last())
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .withColumn("source", col("origin.name"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", weights.cast("double"))
    )
    # For each source, assume all earlier sources are capped and the rest share the remaining budget.
    # This gives a candidate level in words per unit of weight, and the true level is the maximum.
    cap = col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    by_saturation = Window.orderBy(
        try_divide(cap, "weight").asc_nulls_last(), "source_no"
    )
    remaining_budget = float(budget) * F.sum("source_size").over(
        global_window
    ) - exclusive_running_sum(cap, by_saturation)
    remaining_weight = F.sum("weight").over(global_window) - exclusive_running_sum(
        col("weight"), by_saturation
    )
    with_levels = sources.withColumn(
        "level", when(col("weight") > 0, try_divide(remaining_budget, remaining_weight))
    )
    level = coalesce(F.max("level").over(global_window), lit(0.0))
    return with_levels.withColumn("target", least(cap, level * col("weight"))).drop(
        "level"
    )


def _with_draw_counts(targets: DataFrame, block_words: int) -> DataFrame:
    """Add the number of blocks to sample per source (`draws`) and its exclusive running sum."""
    quota = "floor(target)"
    blocks_per_epoch = _block_count_sql("source_size", block_words)
    last_epoch_blocks = _block_count_sql(f"{quota} % source_size", block_words)
    draws = expr(
        f"IF(source_size = 0, 0, ({quota} DIV source_size) * {blocks_per_epoch} + {last_epoch_blocks})"
    )
    draw_offset = exclusive_running_sum(col("draws"), Window.orderBy("source_no"))
    return targets.withColumn("draws", draws).withColumn("earlier_draws", draw_offset)


def _block_count_sql(word_count_sql: str, block_words: int) -> str:
    return f"(({word_count_sql} + {block_words - 1}) DIV {block_words})"


def _with_word_offsets(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's word offset (`first_word`) in a pseudorandom ordering of its source."""
    source_stats = sources.select("origin", "source_no", "source_size", "target")
    doc_count = col("documents")
    hot_keys = (
        {}
        if fits_broadcast(source_stats)
        else hot_keys_from_counts(sources, ["origin"], doc_count)
    )
    enriched = lookup(doc_sizes, source_stats, ["origin"], hot=hot_keys).drop("origin")
    stripe = pmod(xxhash64("key", lit(seed)), lit(STRIPES))
    return with_offsets(
        enriched, "source_no", stripe, ["key"], col("size"), "first_word"
    )


def _sample_shard_counts(
    sources: DataFrame, total_draws: int, shard_blocks: int, seed: int, num_tasks: int
) -> DataFrame:
    """Sample the number of `blocks` each `shard` takes from each source.

    The counts are multinomial, conditioned on every source meeting its target: all draws are
    permuted together, then split into consecutive shards of `shard_blocks` draws.
    """
    batches = sources.filter("draws > 0").withColumn(
        "batch", expr(f"explode(sequence(0, draws - 1, {_DRAWS_PER_ROW}))")
    )
    draws = batches.repartition(num_tasks, "source_no", "batch").withColumn(
        "ticket",
        expr(f"explode(sequence(batch, least(batch + {_DRAWS_PER_ROW}, draws) - 1))"),
    )
    position = permute_index(
        col("earlier_draws") + col("ticket"), lit(total_draws), lit(seed)
    )
    shard = floor(position / shard_blocks).alias("shard")
    by_shard = draws.groupBy("source_no", "source_size", "target", shard)
    return by_shard.agg(count("*").alias("blocks"))


def _assign_blocks_to_slots(
    shard_counts: DataFrame, block_words: int, seed: int, num_tasks: int
) -> DataFrame:
    """Assign a `block` to each `slot` of each shard, with its end offset in the source (`ends`).

    A source's partial block comes last in every epoch, and its final draw is truncated to the target.
    """
    blocks_per_epoch = _block_count_sql("source_size", block_words)
    full_blocks = f"source_size DIV {block_words}"
    stripe = floor(col("shard") / _SHARDS_PER_STRIPE)
    draws = (
        with_offsets(
            shard_counts, "source_no", stripe, ["shard"], col("blocks"), "first_draw"
        )
        .repartition(num_tasks, "shard")
        .selectExpr(
            "*", "explode(sequence(first_draw, first_draw + blocks - 1)) AS draw"
        )
        .selectExpr(
            "*",
            f"draw DIV {blocks_per_epoch} AS epoch",
            f"draw % {blocks_per_epoch} AS turn",
        )
    )
    slot_window = Window.partitionBy("shard").orderBy(
        xxhash64("source_no", "draw", lit(seed)), "source_no", "draw"
    )
    permuted_block = permute_index(
        col("turn"), expr(full_blocks), xxhash64("source_no", "epoch", lit(seed))
    )
    block = when(expr(f"turn < {full_blocks}"), permuted_block).otherwise(col("turn"))
    remaining_words = f"floor(target) - epoch * source_size - turn * {block_words}"
    end_offset = (
        f"block * {block_words} + least({block_words}, {remaining_words}) AS ends"
    )
    slots = draws.withColumns(
        {"slot": F.row_number().over(slot_window) - 1, "block": block}
    )
    return slots.selectExpr("shard", "slot", "source_no", "epoch", "block", end_offset)


def _split_into_segments(
    doc_offsets: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    block_range = f"sequence(first_word DIV {block_words}, (first_word + size - 1) DIV {block_words})"
    doc_blocks = doc_offsets.filter("size > 0").withColumn(
        "block", explode(expr(block_range))
    )
    start_offset = f"greatest(first_word, block * {block_words})"
    segments = doc_blocks.join(slots, ["source_no", "block"]).selectExpr(
        *("shard", "slot", "source_no", "epoch", "key", "first_word", "size"),
        f"{start_offset} - first_word AS start",
        f"least(first_word + size, ends) - {start_offset} AS length",
    )
    return segments.filter("length > 0")
