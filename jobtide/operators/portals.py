"""The portal registry and per-portal keys.

Each portal is keyed by the column its registry entry names (``job_url``
or ``job_id``) and updates only the columns its entry lists.  The
registry is a small configuration table, read once on the driver to
build the key and update expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.cleaning import nullify
from jobtide.sources.tables import POSTING_COLUMNS, read_table

MERGE_COLUMNS = [c for c in POSTING_COLUMNS if c not in ("source", "scraped_at")]


@dataclass(frozen=True)
class Portal:
    name: str
    layout: str
    key_column: str
    update_columns: tuple[str, ...] | None
    base_url: str
    default_country: str | None
    pages_per_cycle: int
    row_cap: int
    batch_size: int
    enabled: bool


def load_registry(spark: SparkSession, base_dir: str) -> list[Portal]:
    """The portal registry (a handful of configuration rows)."""
    rows = read_table(spark, base_dir, "portal_registry").collect()
    return [Portal(r.portal, r.layout, r.key_column,
                   tuple(r.update_columns) if r.update_columns is not None else None,
                   r.base_url, r.default_country, r.pages_per_cycle, r.row_cap,
                   r.batch_size, bool(r.enabled)) for r in rows]


def portal_key(df: DataFrame, registry: list[Portal], profile: str = "upsert",
               source_col: str = "source") -> Column:
    """The trimmed key of each row under its portal's key column.

    Raises when a portal's key column is absent from the table.
    """
    src = F.lower(F.btrim(F.col(source_col)))
    out = F.lit(None).cast("string")
    for p in registry:
        if p.key_column not in df.columns:
            raise ValueError(f"portal {p.name}: key column {p.key_column!r} is absent")
        out = F.when(src == F.lit(p.name), nullify(p.key_column, profile)).otherwise(out)
    return out


def update_predicates(registry: list[Portal], cols: list[str]) -> dict[str, Column]:
    """Per column, the portals for which it is an update column."""
    preds = {}
    for c in cols:
        names = [p.name for p in registry
                 if (p.update_columns is None and c != p.key_column)
                 or (p.update_columns is not None and c in p.update_columns)]
        preds[c] = F.col("source").isin(*names) if names else F.lit(False)
    return preds


def keyed(df: DataFrame, registry: list[Portal], cols: list[str],
          extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned cells, normalised source and the portal key; keyless rows dropped."""
    key = portal_key(df, registry)
    cleaned = [nullify(c, "upsert").alias(c) for c in cols]
    return (df.select(F.lower(F.btrim("source")).alias("source"), key.alias("key"),
                      *cleaned, F.col("scraped_at"), *[F.col(e) for e in extra])
            .where(F.col("key").isNotNull()))
