"""Every job equals its DuckDB statement, as a bag of rows, on landed tables."""

import pytest

from optionlake.plans import duckdb_sql as sql
from optionlake.plans import jobs, model_jobs, option_prices

from .oracle import assert_same_bag, duck

CASES = [
    (jobs.occ_parts, sql.OCC_PARTS_SQL),
    (jobs.occ_strike, sql.OCC_STRIKE_SQL),
    (jobs.occ_expiration, sql.OCC_EXPIRATION_SQL),
    (jobs.occ_is_call, sql.OCC_IS_CALL_SQL),
    (jobs.epoch_seconds, sql.EPOCH_SECONDS_SQL),
    (jobs.trade_date, sql.TRADE_DATE_SQL),
    (jobs.file_date, sql.FILE_DATE_SQL),
    (jobs.scan_day_bars, sql.SCAN_DAY_BARS_SQL),
    (jobs.project_bars, sql.PROJECT_BARS_SQL),
    (jobs.decode_bars, sql.DECODED_BARS_SQL),
    (jobs.filter_underlying, sql.HOT_UNDERLYING_BARS_SQL),
    (jobs.time_to_expiry, sql.TIME_TO_EXPIRY_SQL),
    (jobs.first_contracts, sql.FIRST_CONTRACTS_SQL),
    (jobs.scan_underlying_closes, sql.UNDERLYING_CLOSES_SQL),
    (jobs.scan_prev_close, sql.PREV_CLOSE_SQL),
    (jobs.require_rows, sql.UNDERLYING_CLOSES_SQL),
    (jobs.join_trade_close, sql.TRADE_CLOSE_SQL),
    (jobs.moneyness, sql.MONEYNESS_SQL),
    (jobs.join_expiry_close, sql.EXPIRY_CLOSE_SQL),
    (jobs.build_features, sql.FEATURES_SQL),
    (jobs.build_labelled, sql.LABELLED_SQL),
    (jobs.filter_labelable, sql.LABELABLE_SQL),
    (jobs.filter_positive_prices, sql.POSITIVE_PRICES_SQL),
    (jobs.label_expire_itm, sql.LABEL_SQL),
    (jobs.label_spot_checks, sql.SPOT_CHECKS_SQL),
    (jobs.drop_incomplete, sql.COMPLETE_ROWS_SQL),
    (jobs.stage_row_counts, sql.STAGE_ROW_COUNTS_SQL),
    (jobs.distinct_trade_dates, sql.DISTINCT_TRADE_DATES_SQL),
    (jobs.count_by_trade_date, sql.ROWS_PER_TRADE_DATE_SQL),
    (jobs.count_by_expiration, sql.ROWS_PER_EXPIRATION_SQL),
    (jobs.count_by_underlying, sql.ROWS_PER_UNDERLYING_SQL),
    (jobs.trade_date_span, sql.TRADE_DATE_SPAN_SQL),
    (jobs.count_parse_failures, sql.PARSE_FAILURES_SQL),
    (jobs.count_negative_expiry, sql.NEGATIVE_EXPIRY_SQL),
    (jobs.decode_quality_report, sql.DECODE_QUALITY_SQL),
    (jobs.labelled_quality_report, sql.LABELLED_QUALITY_SQL),
    (jobs.class_balance, sql.CLASS_BALANCE_SQL),
    (jobs.null_counts, sql.NULL_COUNTS_SQL),
    (jobs.itm_rate_by_moneyness_bucket, sql.ITM_RATE_BY_MONEYNESS_BUCKET_SQL),
    (jobs.itm_rate_by_days_to_expiry, sql.ITM_RATE_BY_DAYS_TO_EXPIRY_SQL),
    (jobs.daily_volume_by_root, sql.DAILY_VOLUME_BY_ROOT_SQL),
    (jobs.active_contracts_by_day, sql.ACTIVE_CONTRACTS_BY_DAY_SQL),
    (jobs.close_coverage_by_root, sql.CLOSE_COVERAGE_BY_ROOT_SQL),
    (jobs.duplicate_bar_rows, sql.DUPLICATE_BAR_ROWS_SQL),
    (jobs.late_bars_by_file, sql.LATE_BARS_BY_FILE_SQL),
    (jobs.epoch_unit_mix, sql.EPOCH_UNIT_MIX_SQL),
    (jobs.contract_summary, sql.CONTRACT_SUMMARY_SQL),
    (jobs.scan_option_snapshot, sql.SCAN_OPTION_SNAPSHOT_SQL),
    (jobs.coerce_numeric, sql.COERCED_SNAPSHOT_SQL),
    (jobs.fill_counts, sql.FILLED_COUNTS_SQL),
    (jobs.backfill_underlying_price, sql.BACKFILLED_PRICE_SQL),
    (jobs.option_type, sql.OPTION_TYPE_SQL),
    (jobs.clean_snapshot, sql.CLEAN_SNAPSHOT_SQL),
    (jobs.write_snapshot_csv, sql.CLEAN_SNAPSHOT_SQL),
    (jobs.snapshot_spread_by_root, sql.SNAPSHOT_SPREAD_BY_ROOT_SQL),
    (jobs.scan_file_manifest, sql.FILE_MANIFEST_SQL),
    (jobs.pending_files, sql.PENDING_FILES_SQL),
    (jobs.reconcile_trade_days, sql.RECONCILE_TRADE_DAYS_SQL),
    (jobs.label_split_exposure, sql.LABEL_SPLIT_EXPOSURE_SQL),
    (option_prices.infer_missing_closes, sql.INFERRED_CLOSES_SQL),
    (jobs.export_training_set, sql.LABELLED_SQL),
    (jobs.union_parts, sql.LABELLED_SQL),
    (model_jobs.assemble_features, sql.MODEL_FEATURES_SQL),
    (model_jobs.chronological_split, sql.CHRONOLOGICAL_SPLIT_SQL),
    (model_jobs.purged_split, sql.PURGED_SPLIT_SQL),
    (model_jobs.standardize, sql.STANDARDIZE_SQL),
    (model_jobs.class_weights, sql.CLASS_WEIGHTS_SQL),
    (model_jobs.roc_auc, sql.ROC_AUC_SQL),
    (model_jobs.classification_report, sql.CLASSIFICATION_REPORT_SQL),
]


# Moneyness is rounded to 6 places, and the two engines may round a tie one
# unit apart; z-scoring divides that unit by moneyness's small deviation.
TOLERANCE = {model_jobs.standardize: 1e-4}


@pytest.fixture(scope="module")
def mid_duck(mid_dir):
    return duck(mid_dir)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("job,statement", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql(spark, mid_dir, mid_duck, job, statement):
    assert_same_bag(job(spark, mid_dir), mid_duck, statement, TOLERANCE.get(job, 2e-6))


@pytest.mark.parametrize("job,statement", CASES, ids=[j.__name__ for j, _ in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, job, statement):
    assert_same_bag(job(spark, odd_dir), odd_duck, statement, TOLERANCE.get(job, 2e-6))
