"""Key normalisation shared by joins to the dimension tables."""

from __future__ import annotations

from pyspark.sql import Column


def location_key(counter: Column) -> Column:
    """A counter number as decimal text without leading zeros, the form location keys are joined on.

    ``7`` becomes ``'7'``, so it never equals a zero-padded dimension key such as ``'007'``.
    """
    return counter.cast("string")
