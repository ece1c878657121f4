"""Business rules of the marketplace data, each defined once.

- An order is valid unless its lower-cased status is canceled or unavailable;
  a NULL status leaves validity NULL, so such orders are neither kept nor
  counted as excluded.
- Only 'delivered' (exactly, after lower-casing) is realized revenue; the
  other valid statuses are in progress.
- Revenue is item price only: freight stays apart and payments are never
  revenue.
- People are counted by customer_unique_id, never by the per-order
  customer_id.
- Categories are translated once; a missing translation is 'unknown'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that exclude an order from every downstream table.
INVALID_STATUSES = ("canceled", "unavailable")

# The one realized status.
REALIZED_STATUS = "delivered"

# Category of products without a translated category.
UNKNOWN_CATEGORY = "unknown"


def is_realized(status: Column | str = "order_status") -> Column:
    """True when the cleaned status is exactly 'delivered'."""
    c = F.col(status) if isinstance(status, str) else status
    return c == F.lit(REALIZED_STATUS)


def realized_price(price: str = "price", status: str = "order_status") -> Column:
    """Price of a realized row, NULL otherwise (so sums skip it)."""
    return F.when(is_realized(status), F.col(price))
