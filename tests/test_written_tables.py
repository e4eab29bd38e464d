"""Jobs that write tables: what lies in the work folder afterwards equals what they return."""

from jobtide.plans import master, quality, taxonomy
from jobtide.sources import sinks
from jobtide.sources.workspace import work_root


def _same(left, right):
    assert left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_master_is_published_and_replaced(spark, sf001):
    root = f"{work_root(spark)}/master"
    rows = master.master_build(spark, sf001)
    first = sinks.current_version(spark, root)
    _same(rows.select("global_key", "title"),
          sinks.read_master_csv(spark, f"{first}/csv", rows.columns).select("global_key", "title"))
    assert rows.count() == master.master_table(spark, sf001).count() > 0
    master.master_build(spark, sf001)
    assert sinks.current_version(spark, root) != first


def test_backfill_keeps_every_column_and_runs_twice(spark, sf001):
    taxonomy.taxonomy_backfill(spark, sf001)
    written = spark.read.parquet(sinks.latest_snapshot(spark, f"{work_root(spark)}/taxonomy_backfill"))
    stored = spark.read.parquet(f"{sf001}/portal_rows.parquet")
    kept = [c for c in stored.columns if c not in ("category_primary", "domain_l1", "domain_l2", "domain_l3",
                                                   "tax_confidence")]
    _same(stored.select(kept), written.select(kept))
    assert taxonomy.taxonomy_backfill_rows(written.drop("changed")).where("changed").isEmpty()


def test_audit_report_holds_its_summary(spark, sf001):
    root = quality.write_quality_report(spark, sf001)
    summary = spark.read.parquet(f"{root}/summary")
    missing = spark.read.parquet(f"{root}/missing_by_column")
    assert summary.where("generated_at is null").isEmpty()
    sparse = missing.where("missing_pct > 70").groupBy("dataset").count()
    got = {r.dataset: r.sparse_columns for r in quality.quality_audit(spark, sf001).collect()}
    assert {d: n for d, n in got.items() if n} == {r.dataset: r["count"] for r in sparse.collect()}
    assert summary.count() == len(got)
