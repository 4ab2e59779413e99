"""Queries whose result SQL can state, against DuckDB over the same tables."""

import pytest

from cohortline.plans import audit, describe, features, linkage, models, readings, recalls, screening, survival, tracking
from cohortline.streaming import jobs as streaming
from tests.duck import assert_same_rows

CASES = [
    (audit.vitals_unit_audit, audit.UNIT_AUDIT_SQL),
    (audit.top_patients_by_readings, audit.TOP_PATIENTS_BY_READINGS_SQL),
    (audit.one_side_key_check, audit.KEY_CHECK_SQL),
    (audit.capped_body_comp_read, audit.CAPPED_BODY_COMP_READ_SQL),
    (linkage.latest_vital_status, linkage.LATEST_VITAL_STATUS_SQL),
    (recalls.ch_call_changes, recalls.CALL_CHANGES_SQL),
    (linkage.latest_ch_calls, linkage.CURRENT_CALLS_SQL),
    (linkage.latest_body_comp_slice, linkage.LATEST_BODY_COMP_SLICE_SQL),
    (linkage.explode_requested_samples, linkage.EXPLODED_REQUESTS_SQL),
    (linkage.requested_samples_two_way_split, linkage.TWO_WAY_SPLIT_SQL),
    (screening.qualifying_tumours, screening.QUALIFYING_TUMOURS_SQL),
    (screening.pretreatment_body_size, screening.PRETREATMENT_BODY_SIZE_SQL),
    (screening.germline_sample_choice, screening.GERMLINE_CHOICE_SQL),
    (linkage.study_samples, linkage.STUDY_SAMPLES_SQL),
    (features.patient_ch_profile, linkage.PATIENT_CH_PROFILE_SQL),
    (linkage.vitals_at_scan, linkage.VITALS_AT_SCAN_SQL),
    (linkage.link_cohort, linkage.LINK_COHORT_SQL),
    (survival.kaplan_meier_by_ch_status, survival.KAPLAN_MEIER_BY_CH_STATUS_SQL),
    (screening.screen_cohort, screening.SCREEN_COHORT_SQL),
    (screening.masked_pretreatment_vitals, screening.MASKED_VITALS_SQL),
    (screening.screen_petct_cohort, screening.PETCT_COHORT_SQL),
    (describe.gap_histograms, screening.GAP_HISTOGRAM_SQL),
    (features.body_composition_features, features.BODY_FEATURES_SQL),
    (features.mutations_per_patient_distribution, features.MUTATIONS_PER_PATIENT_SQL),
    (features.gene_prevalence, features.GENE_PREVALENCE_SQL),
    (features.white_subgroup_cohort, features.WHITE_SUBGROUP_SQL),
    (screening.screen_contrast_cohort, screening.CONTRAST_COHORT_SQL),
    (screening.scans_relative_to_treatment, screening.PETCT_SCANS_RELATIVE_SQL),
    (screening.scan_cohort_bmi_counts, screening.SCAN_COHORT_BMI_COUNTS_SQL),
    (screening.screening_attrition, screening.ATTRITION_SQL),
    (linkage.linkage_coverage, linkage.LINKAGE_COVERAGE_SQL),
    (features.feature_tertiles, features.TERTILES_SQL),
    (features.feature_sd_scaling, features.SD_SCALING_SQL),
    (features.gene_indicator_matrix, features.GENE_MATRIX_SQL),
    (features.carrier_listing, features.CARRIER_LISTING_SQL),
    (describe.box_stats_by_ch, describe.BOX_STATS_SQL),
    (describe.summarize_continuous_by_ch, describe.CONTINUOUS_SUMMARY_SQL),
    (describe.summarize_categorical_by_ch, describe.CATEGORICAL_SUMMARY_SQL),
    (survival.kaplan_meier_by_bmi_class, survival.KAPLAN_MEIER_BY_BMI_CLASS_SQL),
    (survival.survival_at_landmarks, survival.LANDMARKS_SQL),
    (survival.median_survival_by_group, survival.MEDIANS_SQL),
    (models.model_level_counts, models.LEVEL_COUNTS_SQL),
    (streaming.stream_vitals_dedup_sink, streaming.DEDUP_READINGS_SQL),
    (streaming.stream_daily_vitals_counts, streaming.DAILY_COUNTS_SQL),
    (streaming.stream_pretreatment_body_size, streaming.PRETREATMENT_STREAM_SQL),
    (streaming.stream_current_ch_calls, streaming.CURRENT_CALLS_STREAM_SQL),
    (audit.null_sentinel_profile, audit.SENTINEL_PROFILE_SQL),
    (audit.ingest_extracts, audit.INGEST_REPORT_SQL),
    (features.build_features, features.BUILD_FEATURES_SQL),
    (describe.infer_variable_kinds, describe.KINDS_SQL),
    (survival.log_rank_tests, survival.LOG_RANK_SQL),
    (describe.compare_groups_by_ch, describe.GROUP_TESTS_SQL),
    (readings.clean_body_size_readings, readings.METRIC_READINGS_SQL),
    (readings.registry_anchored_body_size, readings.REGISTRY_ANCHORED_SQL),
    (tracking.sample_tracking, tracking.SAMPLE_TRACKING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
