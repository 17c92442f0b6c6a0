"""Table-level queries against their reference SQL (DuckDB) on the test tables."""

from __future__ import annotations

import pytest

from spokeline.operators import audit as AU
from spokeline.operators import events as SE
from spokeline.operators import feed as FD
from spokeline.operators import ledger as LG
from spokeline.operators import lines as LN
from spokeline.operators import maturity as MA
from spokeline.operators import projections as PJ
from spokeline.operators import quality as QA
from spokeline.operators import reports as RP
from spokeline.operators import versions as VS
from spokeline.plans import ingest as IN
from spokeline.plans import migrate as MI
from spokeline.plans import nightly as NI
from spokeline.plans import promote as PR
from spokeline.plans import refine as RF
from spokeline.plans import runs as RU
from tests.compare import assert_same

CASES = {
    "stamp_partitions": (PJ.run_stamp_partitions, PJ.STAMP_PARTITIONS_SQL),
    "initial_projection": (PJ.run_initial_projection, PJ.INITIAL_PROJECTION_SQL),
    "final_projection": (PJ.run_final_projection, PJ.FINAL_PROJECTION_SQL),
    "occurred_between": (PJ.run_occurred_between, PJ.OCCURRED_BETWEEN_SQL),
    "format_epoch": (PJ.run_format_epoch, PJ.FORMAT_EPOCH_SQL),
    "report_maturity": (MA.run_report_maturity, MA.REPORT_MATURITY_SQL),
    "count_by_type": (RP.run_count_by_type, RP.COUNT_BY_TYPE_SQL),
    "type_share": (RP.run_type_share, RP.TYPE_SHARE_SQL),
    "report_day_over_day": (RP.run_report_day_over_day, RP.REPORT_DAY_OVER_DAY_SQL),
    "rolling_report_7d": (RP.run_rolling_report_7d, RP.ROLLING_REPORT_7D_SQL),
    "report_rollup": (RP.run_report_rollup, RP.REPORT_ROLLUP_SQL),
    "media_coverage": (RP.run_media_coverage, RP.MEDIA_COVERAGE_SQL),
    "null_profile": (RP.run_null_profile, RP.NULL_PROFILE_SQL),
    "late_arrivals": (RP.run_late_arrivals, RP.LATE_ARRIVALS_SQL),
    "type_normalized_report": (RP.run_type_normalized_report, RP.TYPE_NORMALIZED_REPORT_SQL),
    "latest_as_of": (VS.run_latest_as_of, VS.LATEST_AS_OF_SQL),
    "rank_versions": (VS.run_rank_versions, VS.RANK_VERSIONS_SQL),
    "superseded_versions": (VS.run_superseded_versions, VS.SUPERSEDED_VERSIONS_SQL),
    "version_history": (VS.run_version_history, VS.VERSION_HISTORY_SQL),
    "latest_ties": (VS.run_latest_ties, VS.LATEST_TIES_SQL),
    "latest_changes": (VS.run_latest_changes, VS.LATEST_CHANGES_SQL),
    "shared_events": (SE.run_shared_events, SE.SHARED_EVENTS_SQL),
    "landing_audit": (AU.run_landing_audit, AU.LANDING_AUDIT_SQL),
    "migrate_history": (RU.run_migrate_history, MI.MIGRATE_HISTORY_SQL),
    "hot_incidents": (VS.run_hot_incidents, VS.HOT_INCIDENTS_SQL),
    "hourly_profile": (VS.run_hourly_profile, VS.HOURLY_PROFILE_SQL),
    "update_lag_stats": (VS.run_update_lag_stats, VS.UPDATE_LAG_STATS_SQL),
    "exact_duplicates": (QA.run_exact_duplicates, QA.EXACT_DUPLICATES_SQL),
    "dedupe_exact": (QA.run_dedupe_exact, QA.DEDUPE_EXACT_SQL),
    "top_locations": (QA.run_top_locations, QA.TOP_LOCATIONS_SQL),
    "pending_batches": (LG.run_pending_batches, LG.PENDING_BATCHES_SQL),
    "eligible_rows": (LG.run_eligible_rows, LG.ELIGIBLE_ROWS_SQL),
    "register_batches": (LG.run_register_batches, LG.REGISTER_BATCHES_SQL),
    "ledger_export": (LG.run_ledger_export, LG.LEDGER_EXPORT_SQL),
    "ledger_validation": (LG.run_ledger_validation, LG.LEDGER_VALIDATION_SQL),
    "ledger_gaps": (LG.run_ledger_gaps, LG.LEDGER_GAPS_SQL),
    "day_windows": (LG.run_day_windows, LG.DAY_WINDOWS_SQL),
    "backfill_range": (LG.run_backfill_range, LG.BACKFILL_RANGE_SQL),
    "ledger_import": (LG.run_ledger_import, LG.LEDGER_IMPORT_SQL),
    "split_responses": (FD.run_split_responses, FD.SPLIT_RESPONSES_SQL),
    "fetch_completeness": (FD.run_fetch_completeness, FD.FETCH_COMPLETENESS_SQL),
    "report_by_area": (FD.run_report_by_area, FD.REPORT_BY_AREA_SQL),
    "schema_drift_report": (LN.run_schema_drift_report, LN.SCHEMA_DRIFT_REPORT_SQL),
    "daily_report": (RU.run_daily_report, RP.DAILY_REPORT_SQL),
    "latest_records": (RU.run_latest_records, VS.LATEST_RECORDS_SQL),
    "refine_pending": (RU.run_refine_pending, RF.REFINE_PENDING_SQL),
    "mark_stage": (RU.run_mark_stage, LG.MARK_STAGE_SQL),
    "promote_batches": (RU.run_promote_batches, PR.PROMOTE_BATCHES_SQL),
    "drain_backlog": (RU.run_drain_backlog, NI.DRAIN_BACKLOG_SQL),
    "quarantine_bad_lines": (RU.run_quarantine_bad_lines, LN.QUARANTINE_BAD_LINES_SQL),
}

# Queries whose text output is JSON: compared as parsed JSON.
JSON_CASES = {
    "unnest_envelope": (FD.run_unnest_envelope, FD.UNNEST_ENVELOPE_SQL, ("record",)),
    "json_scan": (LN.run_json_scan, LN.JSON_SCAN_SQL, ("type_properties",)),
    "ingest_pending": (RU.run_ingest_pending, IN.INGEST_PENDING_SQL, ("line",)),
    "encode_json": (RU.run_encode_json, RU.ENCODE_JSON_SQL, ("json",)),
    "land_json_lines": (RU.run_land_json_lines, RU.LAND_JSON_LINES_SQL, ("line",)),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf01, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd), odd, sql)


@pytest.mark.parametrize("name", sorted(JSON_CASES))
def test_json_outputs(spark, sf01, name):
    fn, sql, json_cols = JSON_CASES[name]
    assert_same(fn(spark, sf01), sf01, sql, json_cols)


@pytest.mark.parametrize("name", sorted(JSON_CASES))
def test_json_outputs_on_odd_tables(spark, odd, name):
    fn, sql, json_cols = JSON_CASES[name]
    assert_same(fn(spark, odd), odd, sql, json_cols)
