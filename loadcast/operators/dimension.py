"""The customer-group dimension: valid ids and the six label attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.parsing import parse_integral_id, strip_space

ATTRIBUTES = ["region", "province", "city", "customer_type", "pricing_type", "pricing_level"]
RESIDUAL_SUFFIX = "_Others"


def split_label(label: F.Column, names: list[str] = ATTRIBUTES, sep: str = "|") -> dict[str, F.Column]:
    """Split a separated label into trimmed parts; a missing or empty part is NULL."""
    parts = F.split(label, "[" + sep + "]")
    out = {}
    for i, name in enumerate(names):
        part = strip_space(F.get(parts, i))
        out[name] = F.when(part != "", part)
    return out


def normalize_key(col: F.Column, token: str = RESIDUAL_SUFFIX) -> F.Column:
    """Remove every literal occurrence of ``token`` (a residual area joins its province)."""
    return F.replace(col, F.lit(token), F.lit(""))


def group_dimension(groups: DataFrame) -> DataFrame:
    """One row per valid integral group id with its six attributes and ``city_key``.

    An id repeated with different labels keeps the smallest label text. The
    table has one row per group, so it is small next to the panel it enriches.
    """
    valid = groups.select(parse_integral_id(F.col("group_id")).alias("group_id"), "group_label").filter(
        F.col("group_id").isNotNull()
    )
    one = valid.groupBy("group_id").agg(F.min("group_label").alias("group_label"))
    parts = split_label(F.col("group_label"))
    return one.select(
        "group_id",
        *[parts[n].alias(n) for n in ATTRIBUTES],
        normalize_key(parts["city"]).alias("city_key"),
    )


def dropped_group_lines(groups: DataFrame) -> DataFrame:
    """The sheet lines rejected for an invalid id, kept for reporting."""
    return groups.filter(parse_integral_id(F.col("group_id")).isNull())
