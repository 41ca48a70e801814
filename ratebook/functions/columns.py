"""Column expressions shared by the operators; all are JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratebook import schemas

# Conversion module whose elements keep their price in slot 1; every other
# module, NULL included, keeps it in slot 4.
SLOT_ONE_MODULE = 3
PRICE_SLOT_FOR_MODULE = 1
PRICE_SLOT_OTHERWISE = 4

# Line and file status codes.
OPEN = 2            # validated; a line at 2 (or NULL) is still open
UNMAPPED = 10
LATER_VERSION = 20
DRAFT_MISMATCH = 30
SEVERAL_TARIFFS = 40
NO_DRAFT = 50
NOTHING_TO_APPLY = 60
PUBLISHED = 100
PENDING = 0


def price_slot(module_id: Column | str = "module_id") -> Column:
    """Slot holding an element's price: 1 for module 3, else 4 (NULL module included)."""
    module = F.col(module_id) if isinstance(module_id, str) else module_id
    return (F.when(module == SLOT_ONE_MODULE, F.lit(PRICE_SLOT_FOR_MODULE))
            .otherwise(F.lit(PRICE_SLOT_OTHERWISE)).cast("int"))


def tier_matches(mapping_tier: Column, cell_tier: Column) -> Column:
    """A mapping tier of 0 or NULL selects every cell tier; any other selects itself."""
    return (F.coalesce(mapping_tier, F.lit(0)) == 0) | (mapping_tier == cell_tier)


def is_open(status: Column | str = "status") -> Column:
    """A line is open while its status is NULL or 2."""
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s, F.lit(OPEN)) == OPEN


def effective_rate(tariff: Column, value: Column) -> Column:
    """The staged tariff when there is one, else the cell's present value."""
    return F.coalesce(tariff.cast(schemas.VALUE), value).cast(schemas.VALUE)


def pack_action(valid_from: Column, effective_at: Column) -> Column:
    """'ERR' when the latest version starts after the file's date, else 'ADD'.

    Equal dates and NULL on either side give 'ADD'.
    """
    return F.when(valid_from > effective_at, F.lit("ERR")).otherwise(F.lit("ADD"))


def null_safe_join(left_cols: list[Column], right_cols: list[Column]) -> Column:
    """Conjunction of NULL-safe equalities, for joins where NULL must equal NULL."""
    cond = None
    for a, b in zip(left_cols, right_cols):
        part = a.eqNullSafe(b)
        cond = part if cond is None else cond & part
    return cond
