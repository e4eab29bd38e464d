"""Cross-table identity of an advert (the global key)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def global_key(job_url: Column, source: Column, job_id: Column,
               title: Column, company: Column, location: Column) -> Column:
    """Three-tier key over already-cleaned columns (NULL = missing).

    1. the trimmed URL, case kept;
    2. ``source:job_id``;
    3. lower-cased ``source:title:company:location`` with missing parts
       empty and leading/trailing colons stripped.
    """
    parts = [F.coalesce(c, F.lit("")) for c in (source, title, company, location)]
    fallback = F.btrim(F.lower(F.concat_ws(":", *parts)), F.lit(":"))
    by_id = F.when(job_id.isNotNull(), F.concat(F.coalesce(source, F.lit("")), F.lit(":"), job_id))
    return F.coalesce(job_url, by_id, fallback)


def key_tier(job_url: Column, job_id: Column) -> Column:
    return (F.when(job_url.isNotNull(), F.lit("url"))
            .when(job_id.isNotNull(), F.lit("id"))
            .otherwise(F.lit("fallback")))
