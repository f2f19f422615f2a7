"""Each query with SQL beside it must return what its DuckDB SQL returns at sf0.01."""

import math
import os

import duckdb
import pytest

from foldstack.oracles import load_oracle_sql
from foldstack.plans import cars, curves, links, logs_io, predictions, profiling, rides, text

QUERIES = {
    "blend_mean": predictions.blend_mean,
    "blend_combination_search": predictions.blend_combination_search,
    "contiguous_folds": cars.contiguous_folds,
    "top_words_by_tag": text.top_words_by_tag,
    "hard_vote": predictions.hard_vote,
    "soft_vote": predictions.soft_vote,
    "score_weights": predictions.score_weights,
    "blend_inverse_error": predictions.blend_inverse_error,
    "rank_average": predictions.rank_average,
    "rank_over_distinct": predictions.rank_over_distinct_run,
    "prediction_correlation": predictions.prediction_correlation,
    "prediction_row_stats": predictions.prediction_row_stats,
    "pairwise_prediction_features": predictions.pairwise_prediction_features,
    "probability_normalize": predictions.probability_normalize,
    "fold_bagging": predictions.fold_bagging,
    "best_fold_predictions": predictions.best_fold_predictions,
    "relationship_check": links.relationship_check,
    "prediction_scan": predictions.prediction_scan,
    "submission_merge": predictions.submission_merge,
    "pseudo_label_append": predictions.pseudo_label_append,
    "regression_metrics": predictions.regression_metrics,
    "classification_report": predictions.classification_report,
    "roc_auc_ovr": predictions.roc_auc_ovr,
    "auc_mu": predictions.auc_mu,
    "log_loss": predictions.log_loss,
    "best_iteration": curves.best_iteration,
    "run_log_append": logs_io.fold_scores,
    "car_rule_flag": cars.car_rule_flag,
    "car_rule_score": cars.car_rule_score,
    "driver_age_bucket": cars.driver_age_bucket,
    "lookalike_model_match": cars.lookalike_model_match,
    "median_impute": cars.median_impute,
    "numeric_scaling": cars.numeric_scaling,
    "label_index": cars.label_index,
    "class_profile_encode": cars.class_profile_encode,
    "anova_feature_select": cars.anova_feature_select,
    "feature_roles": cars.feature_roles,
    "car_fix_summary": rides.car_fix_summary,
    "car_work_type_pivot": rides.car_work_type_pivot,
    "driver_ride_summary": rides.driver_ride_summary,
    "date_text_normalize": rides.date_text_normalize,
    "ride_date_parts": rides.ride_date_parts,
    "ride_load_validate": rides.ride_load_validate,
    "feature_describe": profiling.feature_describe,
    "column_cardinality": profiling.column_cardinality,
    "missing_value_report": profiling.missing_value_report,
    "feature_histograms": profiling.feature_histograms,
    "host_count_merge": profiling.host_count_merge,
    "host_device_shares": profiling.host_device_shares,
    "token_frequencies": text.token_frequencies,
    "top_word_of_top_tag": text.top_word_of_top_tag,
    "build_vocabulary": text.build_vocabulary,
    "majority_tagger": text.majority_tagger,
    "sentence_length_histogram": text.sentence_length_histogram,
    "column_name_cleanup": logs_io.column_name_cleanup,
    "labelled_image_index": logs_io.labelled_image_index,
}

SQL = load_oracle_sql()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return str(v) if not isinstance(v, (int, bool, str)) else v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf001}/{f}')")
    return con


@pytest.mark.parametrize("name", sorted(n for n in QUERIES if n in SQL))
def test_query_matches_sql(spark, sf001, duck, name):
    df = QUERIES[name](spark, sf001)
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)
    res = duck.execute(SQL[name])
    names = [d[0] for d in res.description]
    assert names == cols, f"{name}: columns {names} != {cols}"
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_key)
    assert len(got) == len(want), f"{name}: {len(got)} rows != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(a, b) for a, b in zip(g, w))]
    assert not bad, f"{name}: {len(bad)} rows differ, first {bad[:2]}"
