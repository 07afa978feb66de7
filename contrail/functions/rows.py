"""Short stand-ins for whole rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_digest(columns: Iterable[str]) -> dict[str, Column]:
    """Two 64-bit hashes, by name, that are equal for rows equal in ``columns``, null equal to null.

    Other rows share both with a chance of one in 2**128, so 16 bytes can be moved and compared in
    place of a wide row.
    """
    columns = list(columns)
    # The hash function passes over nulls, so where they stand is hashed as well.
    values = [*[F.col(c) for c in columns], *[F.col(c).isNull() for c in columns]]
    return {"__digest_1": F.xxhash64(*values), "__digest_2": F.xxhash64(F.lit(1), *values)}
