"""Joining per-customer attributes onto transaction rows.

Transactions are large and skewed by customer; the customer side has one row
per key.  The customer table is broadcast only when its row count is known to
be under a limit; beyond it the join shuffles on the key and adaptive
execution splits the partitions of hot customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 2_000_000


def join_customer_attributes(rows: DataFrame, customers: DataFrame, key: str = "CustomerId",
                             how: str = "inner", max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    n = customers.limit(max_broadcast_rows + 1).count()
    side = F.broadcast(customers) if n <= max_broadcast_rows else customers
    return rows.join(side, key, how)
