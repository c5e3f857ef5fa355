"""Report and worklist jobs against their SQL statements, on the smallest and the odd tables."""

import os

import pytest

from gravida.operators import cleaning, messaging, registry, reports, sync
from gravida.plans import cohort as cohort_jobs
from gravida.plans import registry as registry_jobs
from gravida.plans import reports as jobs

from .sqlcheck import duck, ordered_prefix, same_rows

CASES = [
    (jobs.dashboard_kpis, reports.DASHBOARD_KPIS_SQL, False),
    (jobs.table_counts, reports.TABLE_COUNTS_SQL, False),
    (jobs.recent_mothers, reports.RECENT_MOTHERS_SQL, True),
    (jobs.high_risk_worklist, reports.HIGH_RISK_WORKLIST_SQL, True),
    (jobs.risk_watchlist, reports.RISK_WATCHLIST_SQL, True),
    (jobs.mother_directory, reports.MOTHER_DIRECTORY_SQL, False),
    (jobs.risk_distribution, reports.RISK_DISTRIBUTION_SQL, False),
    (jobs.risk_label, reports.RISK_LABEL_SQL, False),
    (jobs.triage_level, reports.TRIAGE_LEVEL_SQL, False),
    (jobs.risk_color, reports.RISK_COLOR_SQL, False),
    (jobs.rule_risk_score, reports.RULE_RISK_SCORE_SQL, False),
    (jobs.attendance_summary, reports.ATTENDANCE_SUMMARY_SQL, False),
    (jobs.village_risk, reports.VILLAGE_RISK_SQL, True),
    (jobs.vhw_caseload, reports.VHW_CASELOAD_SQL, False),
    (jobs.village_attendance, reports.VILLAGE_ATTENDANCE_SQL, False),
    (jobs.verify_registration, reports.VERIFY_REGISTRATION_SQL, False),
    (jobs.registry_orphans, reports.REGISTRY_ORPHANS_SQL, False),
    (jobs.appointment_reminders, messaging.APPOINTMENT_REMINDERS_SQL, False),
    (jobs.risk_alerts, messaging.RISK_ALERTS_SQL, False),
    (jobs.probability_breakdown, messaging.PROBABILITY_BREAKDOWN_SQL, False),
    (cohort_jobs.parse_systolic, cleaning.PARSE_SYSTOLIC_SQL, False),
    (cohort_jobs.clean_cohort, cleaning.CLEAN_COHORT_SQL, False),
    (cohort_jobs.coerce_vitals, cleaning.COERCE_VITALS_SQL, False),
    (cohort_jobs.impute_median, cleaning.IMPUTE_MEDIAN_SQL, False),
    (cohort_jobs.standardize, cleaning.STANDARDIZE_SQL, False),
    (cohort_jobs.label_cohort, cleaning.LABEL_COHORT_SQL, False),
    (cohort_jobs.label_distribution, cleaning.LABEL_DISTRIBUTION_SQL, False),
    (cohort_jobs.encode_labels, cleaning.ENCODE_LABELS_SQL, False),
    (cohort_jobs.first_rows, cleaning.FIRST_ROWS_SQL, True),
    (cohort_jobs.placeholder_identity, cleaning.PLACEHOLDER_IDENTITY_SQL, False),
    (cohort_jobs.top_up_classes, cleaning.TOP_UP_CLASSES_SQL, False),
    (cohort_jobs.align_features, cleaning.ALIGN_FEATURES_SQL, False),
    (cohort_jobs.validate_intake, cleaning.VALIDATE_INTAKE_SQL, False),
    (registry_jobs.apply_defaults, registry.APPLY_DEFAULTS_SQL, False),
    (registry_jobs.check_constraints, registry.CHECK_CONSTRAINTS_SQL, False),
    (registry_jobs.schedule_appointments, registry.SCHEDULE_APPOINTMENTS_SQL, False),
    (registry_jobs.assign_ids, registry.ASSIGN_IDS_SQL, False),
    (registry_jobs.create_follow_ups, registry.CREATE_FOLLOW_UPS_SQL, False),
    (registry_jobs.complete_follow_ups, registry.COMPLETE_FOLLOW_UPS_SQL, False),
    (registry_jobs.insert_or_ignore, registry.INSERT_OR_IGNORE_SQL, False),
    (registry_jobs.pull_from_cloud, sync.PULL_FROM_CLOUD_SQL, False),
    (jobs.village_coverage, reports.VILLAGE_COVERAGE_SQL, False),
    (jobs.expected_deliveries, reports.EXPECTED_DELIVERIES_SQL, False),
    (jobs.worker_backlog, reports.WORKER_BACKLOG_SQL, False),
    (jobs.reminder_coverage, reports.REMINDER_COVERAGE_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql, ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql, ordered):
    root = os.path.normpath(os.path.join(data_root, folder))
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    got = job(spark, root).collect()
    want = duck(root).sql(sql).fetchall()
    ok, why = same_rows(got, want)
    assert ok, why
    if ordered:
        assert ordered_prefix(got, want)
