from __future__ import annotations

import pyarrow as pa

from playmart.llm.batches import BATCH_BYTES, configure_arrow_batch_size
from tests.support import collect_sorted_rows

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_without_truncating_texts(spark):
    session = spark.newSession()
    text_length = BATCH_BYTES // 8
    configure_arrow_batch_size(session)

    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"bytes": [sum(map(len, batch["text"].to_pylist()))]})

    texts_df = session.range(40, numPartitions=1).selectExpr(
        f"repeat(id % 10, {text_length}) AS text"
    )
    batch_sizes = [
        size
        for (size,) in collect_sorted_rows(
            texts_df.mapInArrow(measure_batches, "bytes bigint")
        )
    ]
    assert (
        max(batch_sizes) <= BATCH_BYTES + text_length
        and sum(batch_sizes) == 40 * text_length
    )


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "123456789")
    configure_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "123456789"
