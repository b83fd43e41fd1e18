"""Compare each job with an exact result to its DuckDB reference SQL on sample, edge-case, minimal and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.plans import (
    decisions,
    decisions_sql,
    distributions,
    distributions_sql,
    evaluation,
    evaluation_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    preprocessing,
    preprocessing_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    segments,
    segments_sql,
)
from riskloom.streaming import jobs as streams
from riskloom.streaming import jobs_sql as streams_sql
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_table,
    get_executed_plan,
    run_sql,
)

SQL_BY_JOB = {
    ingestion.ingest_applicant_csv: ingestion_sql.DELIVERED_APPLICANTS,
    ingestion.load_csv_deliveries: ingestion_sql.LINE_RECONCILIATION,
    ingestion.rejected_csv_lines: ingestion_sql.REJECTED_LINES,
    ingestion.infer_csv_schema: ingestion_sql.INFERRED_TYPES,
    quality.validate_value_ranges: quality_sql.VALUE_RANGE_COUNTS,
    quality.key_coverage_audit: quality_sql.KEY_COVERAGE,
    quality.normalize_dates: quality_sql.PARSED_DATES,
    quality.date_audit: quality_sql.DATE_AUDIT,
    quality.normalize_categories: quality_sql.CATEGORY_SPELLINGS,
    quality.latest_submission: quality_sql.LATEST_SUBMISSIONS,
    quality.quick_clean_applicants: quality_sql.BASIC_CLEANED_APPLICANTS,
    history.prior_credit_summary: history_sql.PRIOR_CREDIT_SUMMARY,
    history.point_in_time_history: history_sql.HISTORY_AT_OWN_DATE,
    history.sorted_prior_credits: history_sql.SORTED_PRIOR_CREDITS,
    history.lifetime_credit_totals: history_sql.LIFETIME_TOTALS,
    history.last_credit_status: history_sql.LAST_STATUS,
    history.applicant_credit_join: history_sql.SUBMISSIONS_WITH_CREDITS,
    history.applicant_credit_lender_join: history_sql.SUBMISSIONS_WITH_CREDITS_AND_LENDERS,
    history.request_features: history_sql.REQUEST_FEATURES,
    history.credit_cutoff_audit: history_sql.CUTOFF_AUDIT,
    history.upsert_credit_history: history_sql.CURRENT_CREDITS,
    history.refresh_feature_table: history_sql.REFRESHED_FEATURES,
    profiles.profile_columns: profiles_sql.COLUMN_OVERVIEW,
    profiles.profile_describe: profiles_sql.SUMMARY_STATISTICS,
    profiles.profile_cardinality: profiles_sql.DISTINCT_COUNTS,
    profiles.profile_duplicates: profiles_sql.DUPLICATE_COUNTS,
    profiles.missing_patterns: profiles_sql.MISSING_PATTERNS,
    distributions.income_box_statistics: distributions_sql.INCOME_BOX,
    distributions.debt_ratio_histogram: distributions_sql.DEBT_RATIO_HISTOGRAM,
    distributions.debt_ratio_density: distributions_sql.DEBT_RATIO_DENSITY,
    distributions.numeric_histograms: distributions_sql.NUMERIC_HISTOGRAMS,
    distributions.spearman_matrix: distributions_sql.RANK_CORRELATIONS,
    distributions.bivariate_risk_grid: distributions_sql.RISK_GRID,
    distributions.mobile_flow_outliers: distributions_sql.MOBILE_FLOW_OUTLIERS,
    segments.default_rate_by_country: segments_sql.DEFAULT_RATE_BY_COUNTRY,
    segments.default_rate_first_time: segments_sql.DEFAULT_RATE_FIRST_TIME,
    segments.default_share_by_sector: segments_sql.DEFAULT_SHARE_BY_SECTOR,
    segments.default_share_by_last_status: segments_sql.DEFAULT_SHARE_BY_LAST_STATUS,
    segments.class_balance: segments_sql.CLASS_BALANCE,
    segments.category_counts: segments_sql.CATEGORY_COUNTS,
    segments.monthly_default_rate: segments_sql.MONTHLY_DEFAULT_RATE,
    segments.lender_portfolio: segments_sql.LENDER_PORTFOLIO,
    preprocessing.impute_numeric: preprocessing_sql.IMPUTED_NUMBERS,
    preprocessing.impute_categories: preprocessing_sql.IMPUTED_CATEGORIES,
    preprocessing.robust_scale: preprocessing_sql.ROBUST_SCALED,
    preprocessing.standard_minmax_scale: preprocessing_sql.STANDARD_AND_MINMAX_SCALED,
    preprocessing.one_hot_encode: preprocessing_sql.ONE_HOT_INDICATORS,
    preprocessing.label_encode: preprocessing_sql.CATEGORY_CODES,
    preprocessing.dummy_encode: preprocessing_sql.ACTIVE_DUMMIES,
    preprocessing.quick_feature_matrix: preprocessing_sql.FORM_VECTORS,
    preprocessing.fit_preprocessor: preprocessing_sql.VECTOR_SLOTS,
    evaluation.roc_auc: evaluation_sql.ROC_AREAS,
    evaluation.average_precision: evaluation_sql.AVERAGE_PRECISIONS,
    evaluation.threshold_curve: evaluation_sql.THRESHOLD_CURVES,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_CELLS,
    evaluation.classification_report: evaluation_sql.CLASS_REPORT,
    evaluation.feature_auc_ranking: evaluation_sql.FEATURE_RANKING,
    decisions.eligibility_decisions: decisions_sql.ELIGIBILITY,
    decisions.lender_threshold_backtest: decisions_sql.THRESHOLD_BACKTEST,
    decisions.refusal_rate_by_segment: decisions_sql.REFUSALS_BY_SEGMENT,
    monitoring.monthly_input_drift: monitoring_sql.INPUT_DRIFT,
    streams.stream_ingest_credit_csv: streams_sql.DELIVERED_CREDITS,
    streams.stream_latest_submission: quality_sql.LATEST_SUBMISSIONS,
    streams.stream_monthly_default_rate: streams_sql.MONTHLY_RATES_BY_COUNTRY,
    streams.stream_credit_totals: streams_sql.CURRENT_CREDIT_TOTALS,
    streams.stream_lender_daily_decisions: streams_sql.DAILY_DECISIONS,
}

# Maps each scenario to its data directory fixture and Spark session settings.
SCENARIOS = {
    "ordinary": ("sample_dir", {}),
    "awkward": ("awkward_dir", {}),
    "skewed": ("awkward_dir", LARGE_DATA_SETTINGS),
    "foreign_session": (
        "awkward_dir",
        {
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.ansi.enabled": "false",
        },
    ),
    "bare": ("bare_dir", {}),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def outcomes(request, spark):
    """Map each selected job to a future of its Spark and reference SQL results. Jobs run concurrently to save time."""
    fixture_name, session_settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)

    def run_job_and_sql(job):
        session = spark.newSession()
        for key, value in session_settings.items():
            session.conf.set(key, value)
        result = job(session, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_executed_plan(result)
        )
        return result.toArrow(), run_sql(SQL_BY_JOB[job], data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_matches_sql"
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            case["job"]: pool.submit(run_job_and_sql, case["job"])
            for case in cases
            if case["outcomes"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_sql(outcomes, job):
    assert_same_table(*outcomes[job].result())
