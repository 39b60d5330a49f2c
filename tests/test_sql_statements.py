"""Every job that has a SQL statement beside it returns what DuckDB returns over the same tables,
on the regular tables and on the odd copy (nulls, repeated rows, repeated keys)."""

import pytest
from oracle import assert_same

from tessera.plans import baskets, cars, evaluation, names, notes, specimens, streams, students, wine

CASES = {
    "outcome_labels": (students.outcome_labels, students.OUTCOME_LABELS_SQL),
    "outcome_class_counts": (students.outcome_class_counts, students.OUTCOME_CLASS_COUNTS_SQL),
    "dense_rank_codes": (students.dense_rank_codes, students.DENSE_RANK_CODES_SQL),
    "course_one_hot": (students.course_one_hot, students.COURSE_ONE_HOT_SQL),
    "column_profile": (students.column_profile, students.COLUMN_PROFILE_SQL),
    "correlation_matrix": (students.correlation_matrix, students.CORRELATION_MATRIX_SQL),
    "histograms": (students.histograms, students.HISTOGRAMS_SQL),
    "programme_outcome_rates": (students.programme_outcome_rates, students.PROGRAMME_OUTCOME_RATES_SQL),
    "admission_box_stats": (students.admission_box_stats, students.ADMISSION_BOX_STATS_SQL),
    "outcome_rule_confusion": (students.outcome_rule_confusion, students.OUTCOME_RULE_CONFUSION_SQL),
    "grade_error_by_year": (students.grade_error_by_year, students.GRADE_ERROR_BY_YEAR_SQL),
    "ingest_enrollments": (students.ingest_enrollments, students.INGEST_ENROLLMENTS_SQL),
    "admission_roc_curve": (evaluation.admission_roc_curve, evaluation.ADMISSION_ROC_CURVE_SQL),
    "admission_roc_auc": (evaluation.admission_roc_auc, evaluation.ADMISSION_ROC_AUC_SQL),
    "clean_car_listings": (cars.clean_car_listings, cars.CLEAN_CAR_LISTINGS_SQL),
    "car_missing_profile": (cars.car_missing_profile, cars.CAR_MISSING_PROFILE_SQL),
    "car_complete_rows": (cars.car_complete_rows, cars.CAR_COMPLETE_ROWS_SQL),
    "car_impute_median": (cars.car_impute_median, cars.CAR_IMPUTE_MEDIAN_SQL),
    "wine_range_filter": (wine.wine_range_filter, wine.WINE_RANGE_FILTER_SQL),
    "wine_median_binarize": (wine.wine_median_binarize, wine.WINE_MEDIAN_BINARIZE_SQL),
    "wine_median_items": (wine.wine_median_items, wine.WINE_MEDIAN_ITEMS_SQL),
    "wine_class_moments": (wine.wine_class_moments, wine.WINE_CLASS_MOMENTS_SQL),
    "wine_covariance": (wine.wine_covariance, wine.WINE_COVARIANCE_SQL),
    "alcohol_density_vs_normal": (wine.alcohol_density_vs_normal, wine.ALCOHOL_DENSITY_VS_NORMAL_SQL),
    "alcohol_kde": (wine.alcohol_kde, wine.ALCOHOL_KDE_SQL),
    "specimen_sample_summary": (specimens.specimen_sample_summary, specimens.SPECIMEN_SAMPLE_SUMMARY_SQL),
    "specimen_histogram_2d": (specimens.specimen_histogram_2d, specimens.SPECIMEN_HISTOGRAM_2D_SQL),
    "name_letter_features": (names.name_letter_features, names.NAME_LETTER_FEATURES_SQL),
    "basket_indicators": (baskets.basket_indicators, baskets.BASKET_INDICATORS_SQL),
    "clean_stop_words": (notes.clean_stop_words, notes.CLEAN_STOP_WORDS_SQL),
    "stream_enrollment_upserts": (streams.stream_enrollment_upserts, streams.STREAM_ENROLLMENT_UPSERTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_equals_sql(spark, data_root, name, folder):
    import os

    base = os.path.join(data_root, folder)
    job, sql = CASES[name]
    assert_same(job(spark, base), sql, base)
