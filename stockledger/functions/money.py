"""Money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def normalize_price(col: Column, scale: int = 2) -> Column:
    """A price at ``scale`` decimal places (halves away from zero), held as decimal(10,2).

    ``scale=0`` shows what an input type without a scale would keep: whole units.
    """
    return F.round(col.cast(DecimalType(20, 6)), scale).cast(DecimalType(10, 2))
