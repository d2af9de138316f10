"""Hot key detection and partial deduplication, so only hot keys incur skew-handling overhead."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, when, xxhash64

# A key with more rows than this is hot. A single task can easily process any other key.
HOT_ROWS = 20_000

# Maximum number of hot keys to list by hash, in descending order of row count.
MAX_LISTED_KEYS = 10_000

_MAX_DOUBLINGS = 16


@dataclass(frozen=True)
class SaltBuckets:
    """The number of salt buckets for a row's key, and whether non-hot keys are also salted."""

    count: Column
    cuts_all_keys: bool


def _collect_hot_key_counts(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> dict[int, int]:
    """Return the row counts of up to `limit` of the largest hot keys, by key hash.

    This runs one job that reads only the key columns and shuffles two numbers per key and task.
    """
    key_counts = rows.groupBy(xxhash64(*keys)).count().filter(col("count") > HOT_ROWS)
    return dict(key_counts.orderBy(desc("count")).take(limit))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches hot keys, or None if there are none.

    If there are more than `MAX_LISTED_KEYS` hot keys, the predicate matches every key.
    """
    hot_keys = _collect_hot_key_counts(rows, keys, MAX_LISTED_KEYS + 1)
    if len(hot_keys) > MAX_LISTED_KEYS:
        return lit(True)
    return xxhash64(*keys).isin(list(hot_keys)) if hot_keys else None


def compute_salt_buckets(rows: DataFrame, keys: Sequence[str]) -> SaltBuckets | None:
    """Compute the salt bucket counts needed to remove skew, or return None if no key is hot.

    If there are too many hot keys to list, every unlisted key gets the bucket count of the largest
    unlisted key.
    """

    def get_bucket_count(size: int) -> int:
        return 2 ** min(math.ceil(math.log2(size / HOT_ROWS)), _MAX_DOUBLINGS)

    hot_keys = list(_collect_hot_key_counts(rows, keys, MAX_LISTED_KEYS + 1).items())
    if not hot_keys:
        return None
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, size in hot_keys[:MAX_LISTED_KEYS]:
        hashes_by_bucket_count[get_bucket_count(size)].append(key_hash)
    default_count = max(
        (get_bucket_count(size) for _, size in hot_keys[MAX_LISTED_KEYS:]), default=1
    )
    cases = [
        when(xxhash64(*keys).isin(hashes), count)
        for count, hashes in hashes_by_bucket_count.items()
    ]
    return SaltBuckets(
        coalesce(*cases, lit(default_count)), cuts_all_keys=default_count > 1
    )


def thin_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, without a shuffle.

    Streaming deduplication shuffles every row, sending all duplicates of a row to the same task.
    Running this first acts like a partial aggregation, leaving one copy per 10,000-row batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema.toNullable())
