"""Key distribution sampling, used to split skewed keys across tasks.

The sample only affects partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.draws import KeyedRandom
from scoreloom.session import get_shuffle_partitions

# Rows sampled per bucket. A bucket is a set of rows large enough to be worth moving to another task.
SAMPLES_PER_BUCKET = 32
MIN_SHARE_ROWS = 16_384
BUCKETS_PER_TASK = 4
MAX_BUCKETS = 32_768


def sample_for_partitioning(df: DataFrame, by: Sequence[str] = ()) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_BUCKET`` rows per equal-sized bucket, or return None if ``df`` is too small to split.

    The bucket count scales with the session's shuffle partitions and is capped at ``MAX_BUCKETS``, which bounds the
    sample size. The sampling rate is based on an approximate distinct count, so duplicate rows count once. Rows are
    selected by a hash of the ``by`` columns (all columns by default), a filter that Catalyst can push down to the scan.
    """
    draw = KeyedRandom(F.struct(*(by or df.columns))).uniform("layout")
    pilot_rate = SAMPLES_PER_BUCKET / MIN_SHARE_ROWS
    (pilot_count,) = (
        df.where(draw < pilot_rate)
        .agg(F.approx_count_distinct(F.xxhash64(*df.columns)))
        .first()
    )
    estimated_buckets = pilot_count // SAMPLES_PER_BUCKET
    if estimated_buckets < 2:
        return None
    target_buckets = min(
        estimated_buckets,
        BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession),
        MAX_BUCKETS,
    )
    return df.where(draw < pilot_rate * target_buckets / estimated_buckets).distinct()
