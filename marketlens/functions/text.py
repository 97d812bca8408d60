"""Text helpers that keep Python's notion of white space inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Python's str.strip with no argument).
_EDGE_WS = r"(?U)^\s+|\s+$"


def ustrip(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(c, _EDGE_WS, "")


def rtrim_spaces(c: Column) -> Column:
    """Remove trailing U+0020 only, as a padded-text comparison does."""
    return F.regexp_replace(c, r" +$", "")


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def slug(c: Column) -> Column:
    """File-safe name: lower-case, runs outside a-z0-9 become '_', edges stripped, '' -> 'na'."""
    s = F.regexp_replace(F.lower(ustrip(c)), r"[^a-z0-9]+", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s == "", F.lit("na")).otherwise(s)
