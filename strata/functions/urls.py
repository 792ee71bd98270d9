"""Entity URLs: the id is the second-to-last '/' segment and the trailing slash matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_from_url(url: Column | str) -> Column:
    """Second-to-last path segment as a 64-bit integer.

    NULL when the URL is NULL, lacks its trailing slash (the segment is then
    not an integer) or the segment overflows.
    """
    url = url if isinstance(url, Column) else F.col(url)
    segment = F.try_element_at(F.split(url, "/"), F.lit(-2))
    return F.when(segment.rlike(r"^-?[0-9]+$"), segment.try_cast("bigint"))


def url_from_id(prefix: str, id_col: Column | str, suffix: str = "/") -> Column:
    """``prefix`` + id in decimal + ``suffix``; NULL for a NULL id."""
    id_col = id_col if isinstance(id_col, Column) else F.col(id_col)
    return F.concat(F.lit(prefix), id_col.cast("string"), F.lit(suffix))
