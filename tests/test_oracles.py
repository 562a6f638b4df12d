"""Each deterministic query against the same question asked of DuckDB over the raw tables."""

import math
import os

import duckdb
import pytest

from filingframe.plans import datasets, evaluate, explore, growth, ingest, panel, text

CASES = {
    "index_scan": (ingest.index_scan, ingest.INDEX_SCAN_SQL),
    "index_form_filter": (ingest.index_form_filter, ingest.INDEX_FORM_FILTER_SQL),
    "index_year_counts": (ingest.index_year_counts, ingest.INDEX_YEAR_COUNTS_SQL),
    "attach_documents": (ingest.attach_documents, ingest.ATTACH_DOCUMENTS_SQL),
    "reconcile_counts": (ingest.reconcile_counts, ingest.RECONCILE_COUNTS_SQL),
    "audit_unnamed": (panel.audit_unnamed, panel.AUDIT_UNNAMED_SQL),
    "duplicate_filings_report": (panel.duplicate_filings_report, panel.DUPLICATE_FILINGS_REPORT_SQL),
    "placeholder_rate_by_year": (panel.placeholder_rate_by_year, panel.PLACEHOLDER_RATE_BY_YEAR_SQL),
    "select_by_role": (panel.select_by_role, panel.SELECT_BY_ROLE_SQL),
    "category_ratios": (panel.category_ratios, panel.CATEGORY_RATIOS_SQL),
    "signed_log": (panel.signed_log, panel.SIGNED_LOG_SQL),
    "consensus_founded_year": (panel.consensus_founded_year, panel.CONSENSUS_FOUNDED_YEAR_SQL),
    "baseline_ratios": (panel.baseline_ratios, panel.BASELINE_RATIOS_SQL),
    "highest_comp": (panel.highest_comp, panel.HIGHEST_COMP_SQL),
    "log_employees": (panel.log_employees, panel.LOG_EMPLOYEES_SQL),
    "categorize_flags": (panel.categorize_flags, panel.CATEGORIZE_FLAGS_SQL),
    "category_counts": (panel.category_counts, panel.CATEGORY_COUNTS_SQL),
    "segment_counts": (panel.segment_counts, panel.SEGMENT_COUNTS_SQL),
    "board_size_histogram": (explore.board_size_histogram, explore.BOARD_SIZE_HISTOGRAM_SQL),
    "pay_histogram": (explore.pay_histogram, explore.PAY_HISTOGRAM_SQL),
    "founded_year_histogram": (explore.founded_year_histogram, explore.FOUNDED_YEAR_HISTOGRAM_SQL),
    "log_pay_histogram": (explore.log_pay_histogram, explore.LOG_PAY_HISTOGRAM_SQL),
    "segment_pay_histogram": (explore.segment_pay_histogram, explore.SEGMENT_PAY_HISTOGRAM_SQL),
    "top_pay_after_outlier": (explore.top_pay_after_outlier, explore.TOP_PAY_AFTER_OUTLIER_SQL),
    "pay_endowment_pairs": (explore.pay_endowment_pairs, explore.PAY_ENDOWMENT_PAIRS_SQL),
    "scatter_sample": (explore.scatter_sample, explore.SCATTER_SAMPLE_SQL),
    "category_scatter_sample": (explore.category_scatter_sample, explore.CATEGORY_SCATTER_SAMPLE_SQL),
    "sample_missions": (explore.sample_missions, explore.SAMPLE_MISSIONS_SQL),
    "mission_vocabulary": (text.mission_vocabulary, text.MISSION_VOCABULARY_SQL),
    "encode_missions": (text.encode_missions, text.ENCODE_MISSIONS_SQL),
    "decode_missions": (text.decode_missions, text.DECODE_MISSIONS_SQL),
    "transition_probabilities": (text.transition_probabilities, text.TRANSITION_PROBABILITIES_SQL),
    "next_token_table": (text.next_token_table, text.NEXT_TOKEN_TABLE_SQL),
    "shifted_pairs": (text.shifted_pairs, text.SHIFTED_PAIRS_SQL),
    "training_batches": (text.training_batches, text.TRAINING_BATCHES_SQL),
    "popularity_change": (text.popularity_change, text.POPULARITY_CHANGE_SQL),
    "train_test_split": (datasets.train_test_split, datasets.TRAIN_TEST_SPLIT_SQL),
    "oversample_positives": (datasets.oversample_positives, datasets.OVERSAMPLE_POSITIVES_SQL),
    "tokenize_missions": (text.tokenize_missions, text.TOKENIZE_MISSIONS_SQL),
    "word_popularity": (text.word_popularity, text.WORD_POPULARITY_SQL),
    "word_trends": (text.word_trends, text.WORD_TRENDS_SQL),
    "classification_metrics": (evaluate.classification_metrics, evaluate.CLASSIFICATION_METRICS_SQL),
    "roc_auc": (evaluate.roc_auc, evaluate.ROC_AUC_SQL),
    "roc_curve": (evaluate.roc_curve, evaluate.ROC_CURVE_SQL),
    "label_disagreement": (evaluate.label_disagreement, evaluate.LABEL_DISAGREEMENT_SQL),
    "top_misclassified": (evaluate.top_misclassified, evaluate.TOP_MISCLASSIFIED_SQL),
    "most_ambiguous": (evaluate.most_ambiguous, evaluate.MOST_AMBIGUOUS_SQL),
    "longest_mission_per_org": (datasets.longest_mission_per_org, datasets.LONGEST_MISSION_PER_ORG_SQL),
    "class_balance": (datasets.class_balance, datasets.CLASS_BALANCE_SQL),
    "class_weights": (datasets.class_weights, datasets.CLASS_WEIGHTS_SQL),
    "scale_panel": (datasets.scale_panel, datasets.SCALE_PANEL_SQL),
    "growth_dataset": (lambda spark, data_dir: growth.growth_dataset(spark, data_dir).drop(
        "founded_year", "flags", "percents", "officers"), growth.GROWTH_SQL),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return "|".join(str(_norm(x)) for x in v)
    return v


def _rows(pdf):
    rows = [tuple(_norm(x) for x in r) for r in pdf.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def duck(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return data_dir, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, duck, name):
    data_dir, con = duck
    fn, sql = CASES[name]
    got = fn(spark, data_dir).toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    a, b = _rows(got), _rows(want)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            if isinstance(p, float) or isinstance(q, float):
                assert p is not None and q is not None and math.isclose(p, q, rel_tol=1e-6, abs_tol=1e-9), (x, y)
            else:
                assert p == q, (x, y)
