"""The command line: consecutive nights build on each other; failed checks fail the job."""

import pytest

from tests.compare import rows_match
from vellum import jobs
from vellum.__main__ import main
from vellum.operators import merge
from vellum.plans.nightly import continued_state
from vellum.session import new_run_dir
from vellum.sources.tables import Tables


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_second_night_continues_from_the_first(spark, small):
    runs = new_run_dir(spark, "test-nights")
    base = jobs.initial_state(Tables(spark, small))
    night = lambda ts: main(["nightly", small, "--batch-ts", ts, "--runs-dir", runs])
    night("2026-01-01 06:00:00")
    first = continued_state(spark, base, runs, "2026-01-02 06:00:00")
    assert first.facts.count() > base.facts.count()
    night("2026-01-02 06:00:00")
    assert spark.read.parquet(f"{runs}/2026-01-02T06-00-00/files").count() == 0
    second = continued_state(spark, base, runs, "2026-01-03 06:00:00")
    for table in ("load_history", "dimension", "facts"):
        assert rows_match(rows(getattr(second, table)), rows(getattr(first, table))) is None, table
    # A run that stopped before its last step does not count.
    spark.range(1).write.parquet(f"{runs}/2026-01-03T06-00-00/facts_added")
    assert continued_state(spark, base, runs, "2026-01-04 06:00:00").facts.count() == second.facts.count()


def test_quality_job_fails_after_its_report(spark, small, capfd):
    failed = {r.check_name for r in jobs.quality_gate(spark, small).collect() if not r.passed}
    output = f"{new_run_dir(spark, 'test-gate')}/checks"
    assert main(["run", "quality_gate", small, "--output", output]) == (1 if failed else 0)
    assert spark.read.parquet(output).count() == 3
    errors = capfd.readouterr().err
    assert all(name in errors for name in failed)


def test_customer_summary_merge_fails_or_merges_whole(spark, small):
    conflicts = jobs.customer_summary_conflicts(spark, small).select("customer_id").distinct()
    if conflicts.count():
        with pytest.raises(merge.MergeConflictError, match=str(conflicts.count())):
            jobs.gold_customer_summary(spark, small)
    clean, t = new_run_dir(spark, "test-summary"), Tables(spark, small)
    for name in ("order_facts", "customer_versions"):
        t.read(name).write.parquet(f"{clean}/{name}.parquet")
    stored = t.customer_summary_prior.join(conflicts, "customer_id", "left_anti")
    stored.write.parquet(f"{clean}/customer_summary_prior.parquet")
    source = jobs.customer_summary(spark, small)
    updated = stored.select("customer_id").join(source, "customer_id")
    added = source.join(stored, "customer_id", "left_anti")
    kept = stored.select(source.columns).join(source, "customer_id", "left_anti")
    expected = updated.unionByName(added).unionByName(kept)
    assert rows_match(rows(jobs.gold_customer_summary(spark, clean)), rows(expected)) is None
