"""Detect license texts and notices in documents using only built-in Spark functions.

Each document is split into overlapping windows of word shingles, and each window's MinHash bands
are looked up in an LSH index of template windows. The number of bands is derived from the minimum
similarity of a true match, which bounds the false negative rate. Each collision identifies a
candidate region, which is verified by exact containment of the template's shingles.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from playmart.llm.corpus import text_or_empty
from playmart.llm.license_templates import TEMPLATES, LicenseTemplate
from playmart.llm.sparse_joins import sparse_join
from playmart.sources.scratch import materialize

# Bounds the size of the broadcast index, which has one row per template word and band.
MAX_TEMPLATE_WORDS = 200_000

_TEMPLATES_DDL = """array<struct<template: int, license: string, text: string, may_lack: int,
    least_shared: int, bands: array<int>>>"""
_SEPARATOR = r"[^\p{L}\p{N}]+"
# At or above this similarity, two-hash bands are cheap enough and give far fewer false positives.
_TWO_ROW_BAND_THRESHOLD = 0.5


@dataclass(frozen=True)
class LicenseScanConfig:
    """Match thresholds and recall settings for license detection. Lengths are in shingles.

    A template matches when at least a `containment` fraction of its shingles is present. Notices
    shorter than `notice_length` must match in full, because they can differ by a single word.
    """

    containment: float = 0.8
    notice_length: int = 24
    miss_probability: float = 1e-4
    shingle_words: int = 2
    window: int = 8
    stride: int = 6

    def __post_init__(self) -> None:
        if not (0 < self.stride < self.window and 0.5 < self.containment <= 1):
            raise ValueError(
                "windows must overlap, and containment must lie above a half"
            )

    def may_lack(self, length: int) -> int:
        """Return the maximum number of template shingles that can be missing from a match."""
        return (
            0
            if length < self.notice_length
            else length - math.ceil(self.containment * length)
        )

    def least_shared(self, length: int) -> int:
        """Return a lower bound on the shingles a match's best window shares with a template window.

        Missing shingles are spread over the disjoint windows fully inside a match. If the template
        is too short to guarantee such a window, the overlap at the worst-case alignment is used.
        """
        spacing = self.stride * math.ceil(self.window / self.stride)
        num_disjoint_windows = (length - self.stride + 1 - self.window) // spacing + 1
        if num_disjoint_windows > 0:
            shared = self.window - self.may_lack(length) // num_disjoint_windows
        else:
            overlap = min(length, math.ceil((length + self.window - self.stride) / 2))
            shared = overlap - self.may_lack(length)
        if shared < 1:
            raise ValueError(
                f"a match of {length} shingles need not share any with a window"
            )
        return shared

    def least_similarity(self, length: int) -> float:
        """Return the Jaccard similarity of two windows with `least_shared` shingles in common."""
        shared = self.least_shared(length)
        return shared / (self.window + min(length, self.window) - shared)

    def bands(self, length: int) -> list[int]:
        """Return the band ids used to index a template. Even ids use one hash, odd ids use two."""
        similarity = self.least_similarity(length)
        band_rows = 2 if similarity >= _TWO_ROW_BAND_THRESHOLD else 1
        band_miss_probability = max(1 - similarity**band_rows, self.miss_probability)
        num_bands = math.ceil(
            math.log(self.miss_probability) / math.log(band_miss_probability)
        )
        return [2 * band + band_rows - 1 for band in range(num_bands)]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    config: LicenseScanConfig = LicenseScanConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id with its sorted `licenses` and their `matches`.

    Each match has a `license`, the template's `containment`, and `start` and `end` offsets in
    alphanumeric tokens. Each template is reported at its best-scoring position, with ties going to
    the earliest. When several templates match the same passage, only the highest-scoring ones are
    kept.

    Null or empty texts have no licenses, and long texts are not truncated. There is one output row
    per input row, even for null or duplicate ids. Other columns are ignored, and empty input gives
    an empty result. Only candidate passages that collide with a template are shuffled.
    """
    spark = docs.sparkSession
    templates_df, bands = _build_template_table(spark, templates, config)
    key = struct(col(id_col).alias("id"), xxhash64(text_col).alias("content")).alias(
        "key"
    )
    texts = docs.select(key, _words(text_or_empty(text_col)).alias("words"))

    probes = _explode_window_bands(texts, config, config.stride, lit(bands))
    # A single common shingle can determine a whole band, so filter out those collisions early.
    shared_count = sum(
        array_contains("shingles", col(name)).cast("int")
        for name in _shingle_hash_columns(config)
    )
    collisions = probes.join(
        broadcast(_build_template_index(templates_df, config)), "bucket"
    )
    collisions = collisions.filter(shared_count >= col("least_shared"))
    # Round the start so that nearby collisions deduplicate to one region, which is verified once.
    region_start = "greatest(0, int(floor((position - place) / slack) - 2) * slack)"
    regions = collisions.selectExpr(
        "key",
        "template",
        f"{region_start} AS first",
        f"slice(words, {region_start} + 1, reach) AS words",
    ).distinct()
    template_shingles = templates_df.select(
        "template", "license", "may_lack", _shingles(config).alias("wanted")
    )
    best_matches = materialize(
        _select_best_matches(
            regions.join(broadcast(template_shingles), "template"), config
        )
    )

    matches = coalesce("matches", array().cast(best_matches.schema["matches"].dataType))
    return sparse_join(docs.select(key), best_matches, ["key"], "left").select(
        col("key.id").alias(id_col),
        array_sort(array_distinct(matches["license"])).alias("licenses"),
        matches.alias("matches"),
    )


def _words(text: Column) -> Column:
    return array_remove(split(lower(text), _SEPARATOR), "")


def _shingles(config: LicenseScanConfig) -> Column:
    """Return the shingles of the `words` column as strings, in order of position."""
    num_shingles = greatest(size("words") - config.shingle_words + 1, lit(0))
    return transform(
        F.slice("words", 1, num_shingles),
        lambda _, index: array_join(
            F.slice("words", index + 1, config.shingle_words), " "
        ),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], config: LicenseScanConfig
) -> tuple[DataFrame, list[int]]:
    """Return a DataFrame of templates with their `words` and `bands`, and the distinct band ids."""
    word_counts = [len(re.findall(r"[^\W_]+", template.text)) for template in templates]
    if (
        min(word_counts, default=0) < config.shingle_words
        or sum(word_counts) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need a shingle each, and {MAX_TEMPLATE_WORDS} words at most"
        )
    lengths = [count - config.shingle_words + 1 for count in word_counts]
    rows = [
        {
            "template": template_id,
            **template._asdict(),
            "may_lack": config.may_lack(length),
            "least_shared": config.least_shared(length),
            "bands": config.bands(length),
        }
        for template_id, (template, length) in enumerate(zip(templates, lengths))
    ]
    template_array = from_json(lit(json.dumps(rows)), _TEMPLATES_DDL)
    templates_df = spark.range(1, numPartitions=1).select(inline(template_array))
    tokenized = templates_df.withColumn("words", _words(col("text"))).drop("text")
    return tokenized, sorted({band for row in rows for band in row["bands"]})


def _shingle_hash_columns(config: LicenseScanConfig) -> list[str]:
    """Return the names of the columns that hold a window's shingle hashes."""
    return [f"shingle_{offset}" for offset in range(config.window)]


def _explode_window_bands(
    texts: DataFrame, config: LicenseScanConfig, stride: int, bands: Column
) -> DataFrame:
    """Explode `words` into one row per window and band, with its `position` and LSH `bucket`.

    Codegen compiles both explodes to plain loops, so these rows are never materialized.
    """
    last_shingle_start = size("words") - config.shingle_words
    max_window_start = greatest(last_shingle_start - config.window + stride, lit(0))
    windows = texts.withColumn(
        "position", explode(sequence(lit(0), max_window_start, lit(stride)))
    )

    def hash_shingle(offset: int) -> Column:
        start = least(col("position") + offset, last_shingle_start)
        return F.hash(*(get("words", start + i) for i in range(config.shingle_words)))

    shingle_hashes = {
        name: hash_shingle(offset)
        for offset, name in enumerate(_shingle_hash_columns(config))
    }
    banded = windows.withColumns(shingle_hashes).withColumn("band", explode(bands))

    def minhash(seed: Column) -> Column:
        return least(*(F.hash(col(name).bitwiseXOR(seed)) for name in shingle_hashes))

    seeded = banded.withColumn("seed", F.hash("band"))
    second_hash = when(col("band").bitwiseAND(1) == 1, minhash(bitwise_not("seed")))
    bucket = xxhash64("band", minhash(col("seed")), second_hash)
    return seeded.withColumn("bucket", bucket).drop("band", "seed")


def _build_template_index(
    templates_df: DataFrame, config: LicenseScanConfig
) -> DataFrame:
    """Index template windows by LSH `bucket`, with their `shingles` and rounded offset (`place`).

    A region of `reach` words covers the template plus a margin of `slack` on both sides, regardless
    of how the offset and the region start were rounded.
    """
    with_slack = templates_df.withColumn("slack", col("may_lack") + 2)
    rounded_offset = expr(f"position - position % slack + {config.window} AS place")
    region_length = expr(f"size(words) + 4 * slack + {2 * config.window} AS reach")
    return (
        _explode_window_bands(with_slack, config, 1, col("bands"))
        .groupBy(
            "bucket", "template", "least_shared", "slack", rounded_offset, region_length
        )
        .agg(
            array_distinct(
                flatten(collect_list(array(_shingle_hash_columns(config))))
            ).alias("shingles")
        )
    )


def _select_best_matches(regions: DataFrame, config: LicenseScanConfig) -> DataFrame:
    """Verify candidate regions and return the best `matches` for each document that has any."""
    shingled = regions.withColumns(
        {"seen": _shingles(config), "wanted": array_distinct("wanted")}
    )
    verified = shingled.withColumn("shared", array_intersect("wanted", "seen")).filter(
        f"size(shared) >= IF(may_lack = 0, 1, {config.containment}) * size(wanted)"
    )
    start = "first + array_position(seen, shared[0]) - 1"
    end = f"least({start} + size(wanted), first + size(seen)) + {config.shingle_words - 1}"
    # The score is the number of matched template shingles minus the number of missing ones.
    score = "2 * size(shared) - size(wanted)"
    scored = verified.selectExpr(
        *("key", "template", "license", "size(shared) / size(wanted) AS containment"),
        *(f"{score} AS fit", f"int({start}) AS start", f"int({end}) AS end"),
    )
    best_per_template = scored.groupBy("key", "template").agg(
        expr(
            "max_by(struct(start, end, license, containment, fit), (fit, -start)) AS match"
        )
    )
    overlaps = "2 * (least(m.end, other.end) - greatest(m.start, other.start)) > m.end - m.start"
    filtered = f"filter(found, m -> NOT exists(found, other -> other.fit > m.fit AND {overlaps}))"
    projected = (
        f"transform({filtered}, m -> struct(m.license, m.containment, m.start, m.end))"
    )
    per_document = best_per_template.groupBy("key").agg(
        sort_array(collect_list("match")).alias("found")
    )
    return per_document.selectExpr("key", f"{projected} AS matches")
