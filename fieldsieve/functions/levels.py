"""Security levels, from L1 (public) to L4 (most sensitive)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldsieve.functions.arrays import array_literal

# Level codes and their display names, in ascending order of sensitivity.
LEVEL_NAMES = {
    "L1": "公开或低敏数据",
    "L2": "内部一般数据",
    "L3": "敏感数据",
    "L4": "高敏感或重要数据",
}
LEVELS = list(LEVEL_NAMES)
HIGH_LEVELS = ["L3", "L4"]
DEFAULT_LEVEL = "L2"


def level_rank(level: Column) -> Column:
    """Return 1 to 4 for a valid level, or 0 for an invalid code or null."""
    return F.coalesce(
        F.array_position(array_literal(LEVELS, "string"), level), F.lit(0)
    ).cast("int")


def valid_level(level: Column) -> Column:
    """Return `level` if valid, else null. Valid codes sort lexicographically by sensitivity."""
    return F.when(level.isin(LEVELS), level)


def level_name(level: Column) -> Column:
    """Return the display name of `level`, falling back to the code itself if it is unknown."""
    names = array_literal(list(LEVEL_NAMES.values()), "string")
    return F.coalesce(F.get(names, level_rank(level) - 1), level)


def apply_level_floors(level: Column, *floors: Column) -> Column:
    """Return the highest valid level among `level` and `floors`, or `level` if none is valid."""
    return F.coalesce(
        F.array_max(F.transform(F.array(level, *floors), valid_level)), level
    )


def is_below(level: Column, other: Column) -> Column:
    """Check whether `level` is less sensitive than `other`. Never returns null."""
    return level_rank(level) < level_rank(other)
