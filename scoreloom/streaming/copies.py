"""Deduplication for streams with at-least-once delivery."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per ID, no matter how late duplicates arrive. The state store holds only the IDs.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a retry storm would overload one
    task. To limit that skew, each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch.column(id_column).to_numpy(zero_copy_only=False),
                return_index=True,
            )
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
