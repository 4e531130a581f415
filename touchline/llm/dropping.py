"""Remove rejected rows from a document table with an anti join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

# Tens of megabytes of keys. Spark's auto-broadcast threshold is far lower, as it ignores the other side's shuffle cost.
MAX_BROADCAST_KEYS = 1 << 20


def anti_join_keys(
    documents: DataFrame, keys: DataFrame, on: str | Sequence[Column]
) -> DataFrame:
    """Return the ``documents`` with no match in ``keys``, which should be a narrow, materialized table.

    Up to :data:`MAX_BROADCAST_KEYS` keys are broadcast. Above that, both sides are shuffled; the result is the same.
    """
    return documents.join(
        broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys, on, "left_anti"
    )
