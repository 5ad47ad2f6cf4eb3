"""Join keys between numeric trip zone ids and the text ids of the zone lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripledger.functions._cols import as_col

# An id is an optionally signed run of decimal digits, with surrounding
# white space ignored: ' 6' -> 6, '008' -> 8; '12.0', 'x', 'N/A', '' -> NULL.
ZONE_ID_PATTERN = r"^\s*([+-]?[0-9]+)\s*$"


def zone_id(text) -> Column:
    """Numeric zone id of a lookup ``LocationID``, NULL when it is not a plain integer.

    ``try_cast`` keeps values too large for BIGINT as NULL instead of failing
    under ANSI mode.
    """
    digits = F.regexp_extract(as_col(text), ZONE_ID_PATTERN, 1)
    return F.when(digits != "", digits).try_cast("bigint")
