"""Exact deduplication by exchanging compressed fingerprints.

Based on Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data
Problems" (2013). Each partition sorts short fingerprints of its texts, partitions them by owner and
sends them Golomb-coded. Each owner replies with a bitmap of the fingerprints it also received from
other senders. Only the flagged documents are duplicate candidates, and only their texts are
shuffled and compared byte by byte.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    conv,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    shiftright,
    struct,
    substring,
    unhex,
)

from playmart.llm import golomb
from playmart.llm.batches import rebatch_by_min_rows, to_lists
from playmart.llm.corpus import WHITESPACE_PATTERN, text_or_empty
from playmart.llm.sparse_joins import repeated, sparse_join
from playmart.sources.scratch import MaterializationScope, materialize

ROWS_PER_SENDER = 1 << 20
ROWS_PER_RECEIVER = 1 << 21

_HASH_BITS = 60
_LOCAL_DUPLICATE_MARKER = -1
_MESSAGE_SCHEMA = "owner int, code binary, ids array<bigint>, places array<int>"
_REPLY_SCHEMA = "message bigint, bitmap binary"


def normalized(text_col: str) -> Column:
    """Collapse each run of whitespace to one space, leaving single spaces untouched."""
    return regexp_replace(
        text_or_empty(text_col),
        rf"{WHITESPACE_PATTERN}(?:{WHITESPACE_PATTERN}+|(?<!\x20))",
        " ",
    )


def find_exact_duplicates(
    docs: DataFrame,
    false_positive_rate: float = 1e-3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `keep_id`, `group_size`, `kept` and the compared text's `text_sha256`.

    Texts of any length are compared after applying `normalized`, with null treated as empty. The
    smallest id in each duplicate group is kept. `false_positive_rate` is the approximate fraction
    of unique texts that become candidates, which affects runtime but never the result.

    Duplicate rows each count toward `group_size` and get the same result. Rows with a null id
    cannot be referenced, so they are kept without being compared. Other columns are ignored, and
    empty input produces an empty result.
    """
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"), col(text_col).alias("text")
    )
    digest = unhex(sha2(normalized("text"), 256)).alias("digest")
    digests = materialize(texts.select("id", digest))
    with MaterializationScope() as scope:
        candidate_ids = scope.store(
            _find_duplicate_candidates(scope, digests, false_positive_rate)
        )
        candidate_texts = sparse_join(texts, candidate_ids, ["id"], "left_semi")
        normalized_texts = scope.store(
            candidate_texts.select(
                "id", normalized("text").cast("binary").alias("text")
            )
        )
        matches = repeated(
            scope, normalized_texts, ["text"], F.min("id").alias("keep_id")
        )
        digest = unhex(sha2("text", 256)).alias("digest")
        duplicates = materialize(
            matches.select("id", digest, "keep_id", "group_size").distinct()
        )
    keep_id = coalesce("keep_id", "id")
    return sparse_join(digests, duplicates, ["id", "digest"], "left").select(
        col("id").alias(id_col),
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, preserving all columns regardless of name.

    If a retained id has several rows, one of them is kept. All rows with a null id are kept.
    """
    duplicates = find_exact_duplicates(docs, id_col=id_col, text_col=text_col).filter(
        "group_size > 1"
    )
    duplicates_by_id = duplicates.groupBy(col(id_col).alias("id")).agg(
        bool_or("kept").alias("kept"), count("*").alias("repeats")
    )
    affected_ids = materialize(duplicates_by_id.filter("NOT kept OR repeats > 1"))
    rows = docs.select(col(id_col).cast("bigint").alias("id"), struct("*").alias("row"))
    deduped = sparse_join(rows, affected_ids, ["id"], "left_anti")
    if not (repeated_ids := affected_ids.filter("kept")).isEmpty():
        deduped = deduped.union(
            sparse_join(rows, repeated_ids, ["id"], "left_semi").dropDuplicates(["id"])
        )
    return deduped.select("row.*")


def _find_duplicate_candidates(
    scope: MaterializationScope, digests: DataFrame, false_positive_rate: float
) -> DataFrame:
    """Return the `id` of each document whose fingerprint occurs more than once."""
    num_rows = max(1, digests.count())
    num_partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    owners = max(num_partitions, math.ceil(num_rows / ROWS_PER_RECEIVER))
    fingerprint_bits = min(
        _HASH_BITS, max(1, math.ceil(math.log2(num_rows / false_positive_rate)))
    )
    digest_prefix = conv(substring(F.hex("digest"), 1, _HASH_BITS // 4), 16, 10).cast(
        "bigint"
    )
    fingerprints = digests.filter("id IS NOT NULL").select(
        "id",
        shiftright(digest_prefix, _HASH_BITS - fingerprint_bits).alias("fingerprint"),
    )

    # Materialize the messages so that replies still match their message ids after executor loss.
    outgoing = fingerprints.mapInArrow(
        partial(_build_fingerprint_messages, owners=owners), _MESSAGE_SCHEMA
    )
    messages = scope.store(
        outgoing.withColumn("message", monotonically_increasing_id())
    )
    messages_by_owner = messages.select("owner", "message", "code").groupBy("owner")
    replies = messages_by_owner.applyInArrow(_build_duplicate_bitmaps, _REPLY_SCHEMA)

    with_replies = messages.join(replies, "message", "left")
    entries = with_replies.selectExpr(
        "bitmap", "inline(arrays_zip(ids, places)) AS (id, place)"
    )
    byte_expr = "int(conv(hex(substring(bitmap, int(place DIV 8) + 1, 1)), 16, 10))"
    is_candidate = f"IF(place = {_LOCAL_DUPLICATE_MARKER}, true, getbit({byte_expr}, place % 8) = 1)"
    return entries.filter(is_candidate).select("id")


def _build_fingerprint_messages(
    batches: Iterable[pa.RecordBatch], owners: int
) -> Iterator[pa.RecordBatch]:
    """Yield one message per owner: encoded fingerprints (`code`), `ids` and positions (`places`).

    Each sender deduplicates its fingerprints first, so a hot key cannot overload an owner.
    """
    for batch in rebatch_by_min_rows(batches, ROWS_PER_SENDER):
        value, owner = np.divmod(batch["fingerprint"].to_numpy(), owners)
        order = np.lexsort((value, owner))
        value, owner = value[order], owner[order]
        is_first = np.r_[True, (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])]
        rank = np.cumsum(is_first) - 1
        owner_ids, starts, counts = np.unique(
            owner, return_index=True, return_counts=True
        )
        positions = (rank - np.repeat(rank[starts], counts)).astype(np.int32)
        positions[np.bincount(rank)[rank] > 1] = _LOCAL_DUPLICATE_MARKER
        values_by_owner = np.split(value[is_first], rank[starts[1:]])
        yield pa.record_batch(
            {
                "owner": owner_ids.astype(np.int32),
                "code": [
                    golomb.encode(owner_values) for owner_values in values_by_owner
                ],
                "ids": to_lists(batch["id"].to_numpy()[order], counts),
                "places": to_lists(positions, counts),
            }
        )


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    """Return a `bitmap` of shared fingerprint positions for each message that overlaps another."""
    decoded = [golomb.decode(code) for code in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    masks = np.split(
        counts[inverse] > 1, np.cumsum([len(values) for values in decoded])[:-1]
    )
    bitmaps = [np.packbits(mask, bitorder="little").tobytes() for mask in masks]
    replies = pa.table({"message": messages["message"], "bitmap": bitmaps})
    return replies.filter([bool(mask.any()) for mask in masks])
