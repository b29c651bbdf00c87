"""Product statuses. The initial status is 'ordered'; 'stopped' is terminal and should never change."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronoloom.operators.changes import is_delete

ORDERED = "ordered"
IN_STOCK = "in stock"
RESERVED = "reserved"
OUT_OF_STOCK = "out of stock"
EXPIRED = "expired"
STOPPED = "stopped"
STATUSES = [ORDERED, IN_STOCK, RESERVED, OUT_OF_STOCK, EXPIRED, STOPPED]


def has_status(status: str) -> Column:
    """Check whether `status_nm` equals `status`, using null-safe equality."""
    return F.col("status_nm").eqNullSafe(status)


def results_in_status(status: str) -> Column:
    """Check whether a change leaves the product in `status`. Deletes are excluded, as they carry the old status."""
    return has_status(status) & ~is_delete()
