"""The master kept current while observations stream in.

After every micro-batch only the adverts that it touched are classified and
deduplicated anew.  A portal row can get another global key when its URL
becomes known, so all source rows are kept in buckets by global key, and the
buckets of the old and the new keys are rebuilt.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobtide.operators import classify as cls
from jobtide.operators import events as ev
from jobtide.operators import master as mo
from jobtide.operators import quality as qo
from jobtide.operators.portals import MERGE_COLUMNS, Portal
from jobtide.plans.refresh import as_portal_rows
from jobtide.sources import sinks
from jobtide.streaming.buckets import BucketTable
from jobtide.streaming.upserts import start_portal_upsert


def _source_rows(state: DataFrame) -> DataFrame:
    """Rows of merged portal state, missing labels filled, as the master takes them; ``key`` is their portal key."""
    rows = as_portal_rows(ev.values(state), "key")
    filled = cls.backfill_taxonomy(rows).drop("changed", "differing", "conflicting", "_l3_missing_before")
    return mo.keyed_master_input(mo.union_portal_tables(filled))


def start_master_refresh(spark: SparkSession, landing: str, schema: T.StructType, stored: DataFrame,
                         legacy: DataFrame | None, registry: list[Portal], root: str,
                         as_of: datetime.datetime | str | None = None, trigger: dict | None = None,
                         files_per_trigger: int = 1) -> StreamingQuery:
    """Merge a stream of observations into the portal tables and refresh master and audit after each batch."""
    sources = BucketTable(spark, f"{root}/sources", ["global_key"])
    master = BucketTable(spark, f"{root}/master", ["global_key"])

    def refresh(version: int, buckets: list[int] | None) -> None:
        rows = sources.read(version + 1, buckets).drop("key")
        master.write(mo.master_rows(rows, as_of), version, buckets)

    def after(state: BucketTable, arrived: DataFrame, version: int) -> None:
        if not sources.versions():
            rows = _source_rows(state.read(1))
            if legacy is not None:
                rows = rows.unionByName(mo.keyed_master_input(mo.union_portal_tables(legacy)), allowMissingColumns=True)
            sources.write(rows, 0)
            refresh(0, None)
        buckets = state.buckets_of(arrived)
        keys = arrived.select(*ev.KEYS)
        old = ev.values(state.read(version, buckets).join(keys, ev.KEYS, "left_semi"))
        new = _source_rows(state.read(version + 1, buckets).join(keys, ev.KEYS, "left_semi"))
        old_keys = mo.keyed_master_input(mo.union_portal_tables(as_portal_rows(old))).select("global_key")
        touched = sources.buckets_of(old_keys.union(new.select("global_key")))
        kept = sources.read(version, touched).join(keys, ev.KEYS, "left_anti")
        sources.write(kept.unionByName(new, allowMissingColumns=True).select(kept.columns), version, touched)
        refresh(version, touched)
        portal_rows = sources.read().where("key is not null").select("source", *MERGE_COLUMNS, "scraped_at")
        text = master.read().select(*(F.col(c).cast("string") for c in master.read().columns))
        sinks.write_snapshot(qo.summarize(qo.audit_long(portal_rows, text)), f"{root}/audit", version)

    return start_portal_upsert(spark, landing, schema, stored, registry, root, trigger, files_per_trigger, after)


def refreshed_master(spark: SparkSession, root: str) -> DataFrame:
    """The master after the last complete batch."""
    return BucketTable(spark, f"{root}/master", []).read()


def refreshed_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit summary after the last complete batch."""
    return spark.read.parquet(sinks.latest_snapshot(spark, f"{root}/audit"))
