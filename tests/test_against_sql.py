"""Each job with a SQL statement of its result gives the same rows as the SQL."""

import pytest

from textlens.plans import classifier, classifier_sql, evaluation, evaluation_sql, term_ranking, term_ranking_sql
from textlens.plans import feature_selection, feature_selection_sql
from textlens.plans import naive_bayes, trends, trends_sql, trial_analysis, trial_analysis_sql

from sql_check import assert_same_rows

CASES = [
    (term_ranking.corpus_documents, term_ranking_sql.CORPUS_DOCUMENTS_SQL),
    (term_ranking.stop_word_list, term_ranking_sql.STOP_WORD_LIST_SQL),
    (term_ranking.review_tokens, term_ranking_sql.REVIEW_TOKENS_SQL),
    (term_ranking.review_terms, term_ranking_sql.REVIEW_TERMS_SQL),
    (term_ranking.term_occurrences, term_ranking_sql.TERM_OCCURRENCES_SQL),
    (term_ranking.corpus_size, term_ranking_sql.CORPUS_SIZE_SQL),
    (term_ranking.category_sizes, term_ranking_sql.CATEGORY_SIZES_SQL),
    (term_ranking.term_totals, term_ranking_sql.TERM_TOTALS_SQL),
    (term_ranking.term_category_counts, term_ranking_sql.TERM_CATEGORY_COUNTS_SQL),
    (term_ranking.term_category_contingency, term_ranking_sql.TERM_CATEGORY_CONTINGENCY_SQL),
    (term_ranking.term_category_chi_square, term_ranking_sql.TERM_CATEGORY_CHI_SQUARE_SQL),
    (term_ranking.rank_category_terms, term_ranking_sql.RANK_CATEGORY_TERMS_SQL),
    (term_ranking.rank_category_terms_as_coded, term_ranking_sql.RANK_CATEGORY_TERMS_AS_CODED_SQL),
    (term_ranking.rank_category_terms_line_split, term_ranking_sql.RANK_CATEGORY_TERMS_LINE_SPLIT_SQL),
    (term_ranking.category_term_report, term_ranking_sql.CATEGORY_TERM_REPORT_SQL),
    (term_ranking.merged_term_dictionary, term_ranking_sql.MERGED_TERM_DICTIONARY_SQL),
    (evaluation.confusion_counts_product_baseline, evaluation_sql.CONFUSION_COUNTS_PRODUCT_BASELINE_SQL),
    (evaluation.per_class_scores_product_baseline, evaluation_sql.PER_CLASS_SCORES_PRODUCT_BASELINE_SQL),
    (evaluation.weighted_f1_product_baseline, evaluation_sql.WEIGHTED_F1_PRODUCT_BASELINE_SQL),
    (trial_analysis.trial_log_csv_round_trip, trial_analysis_sql.TRIAL_LOG_CSV_ROUND_TRIP_SQL),
    (trial_analysis.best_trial_per_run, trial_analysis_sql.BEST_TRIAL_PER_RUN_SQL),
    (trial_analysis.trial_curves, trial_analysis_sql.TRIAL_CURVES_SQL),
    (trial_analysis.trial_summary, trial_analysis_sql.TRIAL_SUMMARY_SQL),
    (trial_analysis.trials_to_resume, trial_analysis_sql.TRIALS_TO_RESUME_SQL),
    (feature_selection.fit_review_featurizer, feature_selection_sql.FIT_REVIEW_FEATURIZER_SQL),
    (feature_selection.category_label_index, feature_selection_sql.CATEGORY_LABEL_INDEX_SQL),
    (feature_selection.document_term_frequencies, feature_selection_sql.DOCUMENT_TERM_FREQUENCIES_SQL),
    (feature_selection.document_tfidf, feature_selection_sql.DOCUMENT_TFIDF_SQL),
    (feature_selection.normalized_tfidf, feature_selection_sql.NORMALIZED_TFIDF_SQL),
    (feature_selection.select_vocabulary_terms_by_statistic,
     feature_selection_sql.SELECT_VOCABULARY_TERMS_BY_STATISTIC_SQL),
    (classifier.nonempty_documents, classifier_sql.NONEMPTY_DOCUMENTS_SQL),
    (classifier.split_assignment, classifier_sql.SPLIT_ASSIGNMENT_SQL),
    (classifier.split_sizes, classifier_sql.SPLIT_SIZES_SQL),
    (classifier.split_category_sizes, classifier_sql.SPLIT_CATEGORY_SIZES_SQL),
    (classifier.duplicate_review_texts, classifier_sql.DUPLICATE_REVIEW_TEXTS_SQL),
    (feature_selection.vocabulary_coverage, feature_selection_sql.VOCABULARY_COVERAGE_SQL),
    (classifier.split_leakage, classifier_sql.SPLIT_LEAKAGE_SQL),
    (naive_bayes.naive_bayes_baseline, classifier_sql.NAIVE_BAYES_BASELINE_SQL),
    (trends.emerging_category_terms, trends_sql.EMERGING_CATEGORY_TERMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    tables = f"{data_root}/{scale}"
    assert_same_rows(job(spark, tables), tables, sql)
