"""Column expressions over profile bags and tag lists.

A profile row carries its interests as a bag (array of structs) per facet
family. The expressions here trim and reshape that bag without flattening it,
so a filter runs before any join and only the fields a report needs are read
from Parquet (``arrays_zip`` over single fields keeps nested-column pruning).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Profile facets the segment reports use: category, subcategory, channel id,
# keyword, gender and age.
DEFAULT_FACETS = ("cs_ct", "cs_sct", "cs_fromid", "cs_keyword", "ens_gender", "xiaomi_age")

OFFLINE_BAG = "user_headfea_off"

# Prefix of the device-tier tags in ``dims``.
DEVICE_TIER_PREFIX = "demo:dlevel"


def interest_triples(bag: str = OFFLINE_BAG) -> Column:
    """The bag as ``array<struct<facet, interest, mean>>``, reading only those fields."""
    return F.arrays_zip(
        F.col(f"{bag}.facet").alias("facet"),
        F.col(f"{bag}.interest").alias("interest"),
        F.col(f"{bag}.mean").alias("mean"),
    )


def keep_facets(bag: Column, facets: Iterable[str]) -> Column:
    """Elements whose facet is one of ``facets``; a null facet never matches."""
    allowed = list(facets)
    return F.filter(bag, lambda e: e["facet"].isin(allowed))


def nonempty(bag: Column) -> Column:
    """True when the bag is neither null nor empty."""
    return F.coalesce(F.size(bag) > 0, F.lit(False))


def tags_with_prefix(tags: Column, prefix: str) -> Column:
    """Non-null tags starting with ``prefix`` (case-sensitive)."""
    return F.filter(tags, lambda t: t.startswith(prefix))


def split_interest_list(csv: str) -> list[str]:
    """A comma-separated allow-list: empty items dropped, nothing trimmed."""
    return [item for item in csv.split(",") if item != ""]
