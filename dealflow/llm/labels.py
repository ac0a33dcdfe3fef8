"""The split between rows that models learn from and rows held out."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for a fifth of all ids, by their checksum; models never learn from
    these rows. A null id is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))
