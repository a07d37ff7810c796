import math

import pytest
from pyspark.sql import functions as F

from lakemart.plans import models, retail
from lakemart.sources.tables import Tables


@pytest.fixture(scope="module")
def feats(spark, sf01):
    return retail.customer_features(retail.sold_lines(Tables(spark, sf01))).cache()


def test_scalers_invert(spark, feats):
    stats = models.minmax_stats(feats, models.MODEL_FEATURES)
    scaled = models.minmax_scale(feats, models.MODEL_FEATURES, stats)
    for c in models.MODEL_FEATURES:
        lo, hi = scaled.agg(F.min(c), F.max(c)).first()
        assert lo == 0.0 and hi == 1.0
    back = {r.customer_id: r for r in models.minmax_inverse(scaled, models.MODEL_FEATURES, stats).collect()}
    for r in feats.collect():
        for c in models.MODEL_FEATURES:
            a, b = r[c], back[r.customer_id][c]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_standard_scale_constant_and_unit(spark):
    # made-up columns for the test
    df = spark.createDataFrame([("a", 1.0, 7.0), ("b", 3.0, 7.0)], "customer_id string, x double, y double")
    got = {r.customer_id: (r.x, r.y) for r in models.standard_scale(df, ["x", "y"]).collect()}
    assert got == {"a": (-1.0, 0.0), "b": (1.0, 0.0)}


def test_encode_labels_alphabetical(spark):
    df = spark.createDataFrame([("1", "low"), ("2", "high"), ("3", "medium"), ("4", "low")],
                               "customer_id string, value_tier string")
    got = {r.value_tier: r.label_code for r in models.encode_labels(df, "value_tier").collect()}
    assert got == {"high": 0, "low": 1, "medium": 2}


def test_report_matches_hand_counts(spark):
    # made-up pairs for the test
    pairs = spark.createDataFrame([("low", "low"), ("low", "medium"), ("high", "high"),
                                   ("medium", "medium")], "a string, p string")
    cm = {(r.actual, r.predicted): r.n for r in models.confusion_matrix(pairs, "a", "p").collect()}
    assert len(cm) == 9 and cm[("low", "medium")] == 1 and cm[("high", "low")] == 0
    rep = {r["class"]: r for r in models.classification_report(pairs, "a", "p").collect()}
    assert rep["low"].precision == 1.0 and rep["low"].recall == 0.5
    assert rep["medium"].precision == 0.5 and rep["medium"].support == 1
    assert rep["accuracy"].f1 == 0.75 and rep["accuracy"].support == 4


def test_churn_beats_chance(spark, feats):
    trained = models.churn_train_predict(feats)
    (m,) = trained.metrics.collect()
    assert m.balanced_accuracy > 0.5
    p = trained.predictions
    assert p.where((F.col("prob_1") > 0.5) != (F.col("predicted_label") == 1)).count() == 0
    assert p.count() == feats.count()


def test_tier_classifier_beats_chance(spark, feats):
    trained = models.tier_classifier(feats)
    (m,) = trained.metrics.collect()
    assert m.balanced_accuracy > 1 / 3
    assert trained.predictions.where("in_training").count() > 0


def test_labels_and_scalers_match_sql(spark, sf01, feats):
    from lakemart.plans import models_sql
    from lakemart.sources.tables import RETAIL_TABLES
    from tests.oracle import assert_same, duck
    con = duck(sf01, RETAIL_TABLES)
    assert_same(models.with_value_tier(feats), con, models_sql.VALUE_TIER_SQL)
    assert_same(models.with_churn_label(feats), con, models_sql.CHURN_LABEL_SQL)
    tiers = models.with_value_tier(feats).select("customer_id", "value_tier")
    assert_same(models.encode_labels(tiers, "value_tier").select("customer_id", "value_tier", "label_code"),
                con, models_sql.ENCODE_LABELS_SQL)
    assert_same(models.standard_scale(feats, models.MODEL_FEATURES), con, models_sql.STANDARD_SCALE_SQL)
    stats = models.minmax_stats(feats, models.MODEL_FEATURES)
    scaled = models.minmax_scale(feats, models.MODEL_FEATURES, stats)
    assert_same(scaled, con, models_sql.MINMAX_SCALE_SQL)
    assert_same(models.minmax_inverse(scaled, models.MODEL_FEATURES, stats), con,
                models_sql.MINMAX_INVERSE_SQL)


def test_report_of_the_trained_tier_model(spark, sf01):
    rows = {r["class"]: r for r in models.tier_model_report_job(spark, sf01).collect()}
    tiers = [rows[c] for c in ("low", "medium", "high")]
    total = sum(r.support for r in tiers)
    assert total == sum(r.predicted for r in tiers) == rows["accuracy"].support == rows["macro avg"].predicted
    assert rows["accuracy"].f1 == sum(r.correct for r in tiers) / total
