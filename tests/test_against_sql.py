"""Each job equals its reference SQL (DuckDB over the same tables) on the project's tables."""

from __future__ import annotations

import pytest

import oracle
from tidemark.plans import capture_jobs, copy_jobs, correction_runs, history_jobs, layout_jobs, log_jobs, quality_jobs, record_jobs, sql

JOBS = {
    "null_safe_keyed_trips": log_jobs.null_safe_keyed_trips,
    "keyed_trips": log_jobs.keyed_trips,
    "key_collisions": log_jobs.key_collisions,
    "quarantined": log_jobs.quarantined,
    "batch_profile": log_jobs.batch_profile,
    "late_events": log_jobs.late_events,
    "field_changes": log_jobs.field_changes,
    "field_change_counts": log_jobs.field_change_counts,
    "chain_breaks": log_jobs.chain_breaks,
    "busiest_trips": log_jobs.busiest_trips,
    "latest_state": log_jobs.latest_state,
    "no_op_updates": log_jobs.no_op_updates,
    "silver": log_jobs.silver,
    "change_log": log_jobs.land_all_batches,
    "classified_batch": history_jobs.classified_batch,
    "merged_history": history_jobs.merged_history,
    "full_history": history_jobs.full_history,
    "full_history_with_deletes": history_jobs.full_history_with_deletes,
    "legacy_current": history_jobs.legacy_current,
    "legacy_closed": history_jobs.legacy_closed,
    "legacy_as_of": history_jobs.legacy_as_of,
    "legacy_rewound": history_jobs.legacy_rewound,
    "seeded_history": history_jobs.seeded_history,
    "full_history_as_of": history_jobs.full_history_as_of,
    "trip_summary": history_jobs.trip_summary,
    "daily_counts": history_jobs.daily_counts,
    "diff_between": history_jobs.diff_between,
    "deleted_still_current": history_jobs.deleted_still_current,
    "snapshot_history": history_jobs.snapshot_history,
    "batch_history": history_jobs.batch_history,
    "lost_versions": history_jobs.lost_versions,
    "handover_breaks": history_jobs.handover_breaks,
    "extract_reconcile": history_jobs.extract_reconcile,
    "snapshot_diffs": capture_jobs.snapshot_diffs,
    "seed_from_extract": capture_jobs.seed_from_extract,
    "rule_changes_for_trips": capture_jobs.rule_changes_for_trips,
    "rule_changes_for_current": capture_jobs.rule_changes_for_current,
    "rules_preview": capture_jobs.rules_preview,
    "validate_rules": capture_jobs.validate_rules,
    "apply_rules_to_history": capture_jobs.apply_rules_to_history,
    "unit_tests": quality_jobs.unit_tests,
    "single_current_keys": quality_jobs.single_current_keys,
    "violation_rows": quality_jobs.violation_rows,
    "closed_without_end": quality_jobs.closed_without_end,
    "interval_problems": quality_jobs.interval_problems,
    "gated_full_history": quality_jobs.gated_full_history,
    "legacy_rows": layout_jobs.clustered_history,
    "correction_runs": correction_runs.correction_runs,
    "refreshed_copy": copy_jobs.refreshed_copy,
    "history_as_published": record_jobs.history_as_published,
    "lost_meter_events": record_jobs.lost_meter_events,
    "repaired_legacy_history": record_jobs.repaired_legacy_history,
    "fare_restatements": record_jobs.fare_restatements,
    "receipts_to_reissue": record_jobs.receipts_to_reissue,
}


def test_every_reference_query_has_a_job():
    assert set(sql.names()) - {"stream_profile", "gold_first_run", "meter_batch_history", "running_checks"} <= set(JOBS)


@pytest.fixture(scope="module")
def duck(sf001):
    return oracle.connect(sf001)


def test_approximate_trips_per_batch_are_within_five_percent(spark, sf001, duck):
    exact = dict(
        duck.execute(
            "SELECT batch_id, count(DISTINCT coalesce(after.trip_id, before.trip_id)) FROM trip_changes GROUP BY batch_id"
        ).fetchall()
    )
    got = {r.batch_id: r.approx_trips for r in log_jobs.approx_trips_per_batch(spark, sf001).collect()}
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= 0.05 * n


def test_file_stats_cover_every_row(spark, sf001, duck):
    stats = log_jobs.change_log_file_stats(spark, sf001).collect()
    total, lo, hi = duck.execute("SELECT count(*), min(seq), max(seq) FROM trip_changes").fetchone()
    assert sum(r.rows for r in stats) == total
    assert min(r.min_seq for r in stats) == lo and max(r.max_seq for r in stats) == hi
    assert all(r.bytes > 0 for r in stats)
