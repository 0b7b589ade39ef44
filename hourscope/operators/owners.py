"""Ownership: who answers for each cost center and site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourscope.config import ReportConfig
from hourscope.functions.expressions import (
    is_overridden,
    kept_program,
    relabelled_program,
    resolved_director,
    resolved_manager,
)


def _map(owner_map: DataFrame) -> DataFrame:
    return owner_map.select(
        "cost_center", "site", F.col("director").alias("map_director"), F.col("manager").alias("map_manager")
    )


def assign_owners(detail: DataFrame, owner_map: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Drop excluded programs and resolve director and manager per detail row.

    The exclusion applies after the program relabel, and NULL programs are
    dropped too.  The ownership map is left-joined on (cost_center, site) by
    exact equality, so every matching map row yields a row and an unmapped row
    keeps NULL owners.  Override rules come first and set both owners; else
    the map's director, and its manager or the director when the manager is
    NULL (an empty manager stays empty).
    """
    kept = detail.where(kept_program(cfg))
    joined = kept.join(_map(owner_map), ["cost_center", "site"], "left")
    return joined.select(
        *detail.columns,
        resolved_director(cfg).alias("director"),
        resolved_manager(cfg).alias("manager"),
    )


def owner_hierarchy(cost_centers: DataFrame, units: DataFrame, owner_map: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Resolved owners of every distinct (cost center code, site) of the units.

    Each pair appears once per matching map row, or once with NULL owners when
    none matches; ``source`` says whether an override, the map or nothing
    decided the owners.
    """
    pairs = (
        units.join(cost_centers.select("cost_center_id", "cost_center"), "cost_center_id", "inner")
        .select("cost_center", "site")
        .distinct()
    )
    joined = pairs.join(_map(owner_map).withColumn("_mapped", F.lit(True)), ["cost_center", "site"], "left")
    source = (
        F.when(is_overridden(cfg), F.lit("override"))
        .when(F.col("_mapped").isNotNull(), F.lit("map"))
        .otherwise(F.lit("unmapped"))
    )
    return joined.select(
        "cost_center",
        "site",
        resolved_director(cfg).alias("director"),
        resolved_manager(cfg).alias("manager"),
        source.alias("source"),
    )


def unit_dimension(cost_centers: DataFrame, units: DataFrame, org_programs: DataFrame, owner_map: DataFrame,
                   cfg: ReportConfig) -> DataFrame:
    """Flat unit dimension: unit bridge, cost center, program hierarchy, owners.

    One row per units row, its cost center (NULL code if missing), each of its
    org rows (NULL hierarchy if none) and each owner_map row for its code and
    site (NULL owners if none).  The program is relabelled.
    """
    org = org_programs.select(
        "unit_id", "entity", "entity_program", relabelled_program(cfg).alias("program"), "sub_program",
        F.col("site").alias("org_site"),
    )
    base = units.select("unit_id", "cost_center_id", "site").join(
        cost_centers.select("cost_center_id", "cost_center"), "cost_center_id", "left"
    )
    owners = owner_map.select("cost_center", "site", "director", "manager")
    return (
        base.join(org, "unit_id", "left")
        .join(owners, ["cost_center", "site"], "left")
        .select("unit_id", "cost_center_id", "cost_center", "site", "entity", "entity_program", "program",
                "sub_program", "org_site", "director", "manager")
    )
