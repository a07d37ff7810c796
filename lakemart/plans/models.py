"""Customer models: labels, feature scaling, churn and value-tier classifiers, metrics.

Training never collects the rows: statistics are global aggregations attached
back as one broadcast row, the classifiers are MLlib estimators, and splits
hash the customer id, so they do not depend on partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier
from pyspark.ml.feature import Imputer, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakemart.functions.rules import TIERS, churn_label, value_tier
from lakemart.operators.reconcile import union_all
from lakemart.operators.scalars import with_scalars
from lakemart.plans import retail
from lakemart.plans.layers import Lake
from lakemart.plans.operations import record_metrics

MODEL_FEATURES = ["total_orders", "unique_stores_visited", "avg_order_value",
                  "days_since_last_order", "median_order_value"]
CHURN_FEATURES = ["total_orders", "unique_stores_visited", "avg_order_value",
                  "median_order_value"]


def holdout_flag(key: str, folds: int = 5, seed: int = 42):
    """True for about 1/folds of rows, chosen by a hash of ``key`` (stable on retry)."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(folds)) == 0


# -- labels ------------------------------------------------------------------------------
def with_value_tier(features: DataFrame, bounds=(500.0, 1500.0)) -> DataFrame:
    return features.select("customer_id", "lifetime_value",
                           value_tier(F.col("lifetime_value"), bounds).alias("value_tier"))


def with_churn_label(features: DataFrame, days: int = 60) -> DataFrame:
    return features.select("customer_id", "days_since_last_order",
                           churn_label(F.col("days_since_last_order"), days).alias("label"))


def encode_labels(df: DataFrame, column: str, out: str = "label_code") -> DataFrame:
    """Codes 0.. in ascending byte order of the distinct values present.

    The dictionary is built from the distinct values only (bounded by the
    number of labels) and broadcast back.
    """
    codes = (df.select(column).distinct().where(F.col(column).isNotNull())
             .withColumn(out, (F.dense_rank().over(Window.orderBy(column)) - 1).cast("int")))
    return df.join(F.broadcast(codes), column, "left")


# -- scaling -----------------------------------------------------------------------------
def standard_scale(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """(x - mean) / population sd per column; constant columns become 0; NULL stays NULL."""
    stats = df.agg(*[F.avg(c).alias(f"__mean_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"__sd_{c}") for c in columns])
    j = with_scalars(df, stats)
    scaled = []
    for c in columns:
        x, m, sd = F.col(c).cast("double"), F.col(f"__mean_{c}"), F.col(f"__sd_{c}")
        scaled.append(F.when(x.isNull(), None).when(sd == 0, 0.0).otherwise((x - m) / sd).alias(c))
    return j.select(*keep, *scaled)


def minmax_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: ``<c>_min`` and ``<c>_max`` per column (NULLs skipped)."""
    return df.agg(*[F.min(c).cast("double").alias(f"{c}_min") for c in columns],
                  *[F.max(c).cast("double").alias(f"{c}_max") for c in columns])


def minmax_scale(df: DataFrame, columns: Sequence[str], stats: DataFrame,
                 keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """(x - min) / (max - min); constant columns become 0; NULL stays NULL."""
    j = with_scalars(df, stats)
    out = []
    for c in columns:
        x, lo, hi = F.col(c).cast("double"), F.col(f"{c}_min"), F.col(f"{c}_max")
        out.append(F.when(x.isNull(), None).when(hi == lo, 0.0)
                   .otherwise((x - lo) / (hi - lo)).alias(c))
    return j.select(*keep, *out)


def minmax_inverse(df: DataFrame, columns: Sequence[str], stats: DataFrame,
                   keep: Sequence[str] = ("customer_id",)) -> DataFrame:
    """x = s * (max - min) + min, not clipped."""
    j = with_scalars(df, stats)
    return j.select(*keep, *[(F.col(c) * (F.col(f"{c}_max") - F.col(f"{c}_min"))
                              + F.col(f"{c}_min")).alias(c) for c in columns])


# -- metrics -------------------------------------------------------------------------------
def _class_grid(spark: SparkSession, classes: Sequence[str]) -> DataFrame:
    arr = F.array(*[F.lit(c) for c in classes])
    return (spark.range(1).select(F.explode(arr).alias("actual"))
            .select("actual", F.explode(arr).alias("predicted")))


def confusion_matrix(pairs: DataFrame, actual: str, predicted: str,
                     classes: Sequence[str] = TIERS) -> DataFrame:
    """Count per (actual, predicted) class pair, zero cells included."""
    counts = pairs.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("n"))
    grid = _class_grid(pairs.sparkSession, classes)
    return grid.join(counts, ["actual", "predicted"], "left") \
        .select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def _safe_div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def classification_report(pairs: DataFrame, actual: str, predicted: str,
                          classes: Sequence[str] = TIERS) -> DataFrame:
    """Precision, recall, F1 and support per class, plus accuracy and averages."""
    return counted_report(pairs, actual, predicted, classes).drop("predicted", "correct")


def counted_report(pairs: DataFrame, actual: str, predicted: str,
                   classes: Sequence[str] = TIERS) -> DataFrame:
    """The classification report with the numbers of rows predicted as each class, and predicted rightly."""
    cm = confusion_matrix(pairs, actual, predicted, classes)
    per_actual = cm.groupBy(F.col("actual").alias("class")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"))
    per_pred = cm.groupBy(F.col("predicted").alias("class")).agg(F.sum("n").alias("predicted_n"))
    per = per_actual.join(per_pred, "class")
    p = _safe_div(F.col("tp"), F.col("predicted_n"))
    r = _safe_div(F.col("tp"), F.col("support"))
    per = per.select("class", p.alias("precision"), r.alias("recall"), "support", "tp", "predicted_n")
    per = per.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall")))
    tot = per.agg(F.sum("support").alias("total"), F.sum("tp").alias("correct"),
                  F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                  F.sum(F.col("precision") * F.col("support")).alias("wp"),
                  F.sum(F.col("recall") * F.col("support")).alias("wr"),
                  F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = _safe_div(F.col("correct"), F.col("total"))
    counts = [F.col(c).cast("bigint").alias(n) for c, n in
              (("total", "support"), ("total", "predicted"), ("correct", "correct"))]
    rows = [
        per.select("class", "precision", "recall", "f1", F.col("support").cast("bigint"),
                   F.col("predicted_n").cast("bigint").alias("predicted"), F.col("tp").cast("bigint").alias("correct")),
        tot.select(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                   acc.alias("f1"), *counts),
        tot.select(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                   F.col("mr").alias("recall"), F.col("mf").alias("f1"), *counts),
        tot.select(F.lit("weighted avg").alias("class"),
                   _safe_div(F.col("wp"), F.col("total")).alias("precision"),
                   _safe_div(F.col("wr"), F.col("total")).alias("recall"),
                   _safe_div(F.col("wf"), F.col("total")).alias("f1"), *counts),
    ]
    return union_all(rows)


def balanced_accuracy(pairs: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: mean per-class recall over the classes present in ``actual``."""
    per = pairs.groupBy(actual).agg(
        F.avg((F.col(actual) == F.col(predicted)).cast("double")).alias("recall"))
    return per.agg(F.avg("recall").alias("balanced_accuracy"))


# -- churn ----------------------------------------------------------------------------------
@dataclass
class Trained:
    model: PipelineModel
    predictions: DataFrame
    metrics: DataFrame


def churn_train_predict(features: DataFrame, feature_cols: Sequence[str] = CHURN_FEATURES,
                        days: int = 60, seed: int = 42) -> Trained:
    """Logistic regression on the churn label; held-out fifth scored for metrics.

    NULL features are imputed with the training mean; classes are weighted
    inversely to their frequency so a rare class is not ignored.
    """
    df = features.select("customer_id", *[F.col(c).cast("double") for c in feature_cols],
                         churn_label(F.col("days_since_last_order"), days).alias("label"),
                         holdout_flag("customer_id", seed=seed).alias("__holdout"))
    train = df.where(~F.col("__holdout"))
    bal = train.agg(F.count(F.lit(1)).alias("__n"), F.sum("label").alias("__pos"))
    n, pos = F.col("__n"), F.col("__pos")
    train = with_scalars(train, bal).withColumn(
        "__w", F.when((pos == 0) | (pos == n), F.lit(1.0))
        .when(F.col("label") == 1, n / (2.0 * pos))
        .otherwise(n / (2.0 * (n - pos))))
    imputed = [f"{c}__imp" for c in feature_cols]
    pipe = Pipeline(stages=[
        Imputer(inputCols=list(feature_cols), outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="__features", labelCol="label", weightCol="__w",
                           maxIter=100, regParam=0.0),
    ])
    model = pipe.fit(train)
    prob = vector_to_array(F.col("probability"))
    scored = model.transform(df).select(
        "customer_id", "label", "__holdout",
        prob[0].alias("prob_0"), prob[1].alias("prob_1"))
    scored = scored.withColumn("predicted_label", (F.col("prob_1") > 0.5).cast("int"))
    held = scored.where(F.col("__holdout"))
    metrics = balanced_accuracy(held, "label", "predicted_label").select(
        F.lit("churn_holdout").alias("split"), "balanced_accuracy")
    preds = scored.select("customer_id", "predicted_label", "prob_0", "prob_1")
    return Trained(model, preds, metrics)


# -- value tier ------------------------------------------------------------------------------
def tier_classifier(features: DataFrame, bounds=(500.0, 1500.0), seed: int = 42,
                    layers: Sequence[int] = (64, 32), max_iter: int = 200) -> Trained:
    """Feed-forward network (5 -> 64 -> 32 -> 3) predicting value tier from standardised features.

    Trained with MLlib's multilayer perceptron (L-BFGS, sigmoid hidden units)
    on a hashed four fifths of customers; the rest are scored for metrics.
    """
    # the tier comes from a column of the same row, so no pass over the customers needs a join
    scaled = standard_scale(features, MODEL_FEATURES, keep=("customer_id", "lifetime_value"))
    labelled = scaled.where(F.col("customer_id").isNotNull()).select(
        "customer_id", *MODEL_FEATURES, value_tier(F.col("lifetime_value"), bounds).alias("value_tier"))
    filled = labelled.na.fill(0.0, subset=MODEL_FEATURES) \
        .withColumn("in_training", ~holdout_flag("customer_id", seed=seed))
    indexer = StringIndexer(inputCol="value_tier", outputCol="__label",
                            stringOrderType="alphabetAsc").fit(filled)
    n_classes = len(indexer.labelsArray[0])
    pipe = Pipeline(stages=[
        indexer,
        VectorAssembler(inputCols=MODEL_FEATURES, outputCol="__features"),
        MultilayerPerceptronClassifier(featuresCol="__features", labelCol="__label",
                                       layers=[len(MODEL_FEATURES), *layers, max(n_classes, 2)],
                                       seed=seed, maxIter=max_iter),
        IndexToString(inputCol="prediction", outputCol="predicted_tier",
                      labels=indexer.labelsArray[0]),
    ])
    # each round of the optimiser waits for its largest task: even parts, one for each core
    cores = features.sparkSession.sparkContext.defaultParallelism
    model = pipe.fit(filled.where(F.col("in_training")).repartition(cores, "customer_id"))
    scored = model.transform(filled).select(
        "customer_id", F.col("value_tier").alias("actual_tier"), "predicted_tier", "in_training")
    held = scored.where(~F.col("in_training"))
    metrics = balanced_accuracy(held, "actual_tier", "predicted_tier").select(
        F.lit("tier_holdout").alias("split"), "balanced_accuracy")
    return Trained(model, scored, metrics)


def training_losses(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Loss per optimiser round of the network in a fitted tier pipeline."""
    mlp = [s for s in model.stages if hasattr(s, "summary")][-1]
    hist = mlp.summary().objectiveHistory
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(hist)],
                                 "round int, loss double")


# -- jobs --------------------------------------------------------------------------------------
def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored customer features, so that fitting and scoring never build them again."""
    return retail.customer_features_job(spark, source_dir)


def value_tier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_value_tier(_features(spark, source_dir))


def churn_label_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return with_churn_label(_features(spark, source_dir))


def encode_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tiers = with_value_tier(_features(spark, source_dir)).select("customer_id", "value_tier")
    return encode_labels(tiers, "value_tier").select("customer_id", "value_tier", "label_code")


def standard_scale_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return standard_scale(_features(spark, source_dir), MODEL_FEATURES)


def minmax_scale_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scale the five features; the min/max statistics are stored for inversion."""
    feats = _features(spark, source_dir)
    lake = Lake.fresh(spark, "minmax")
    stats = lake.replace(minmax_stats(feats, MODEL_FEATURES), "gold", "feature_minmax")
    return minmax_scale(feats, MODEL_FEATURES, stats)


def minmax_inverse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scale with stored statistics, then map back to original units."""
    feats = _features(spark, source_dir)
    lake = Lake.fresh(spark, "minmax_inverse")
    stats = lake.replace(minmax_stats(feats, MODEL_FEATURES), "gold", "feature_minmax")
    scaled = lake.replace(minmax_scale(feats, MODEL_FEATURES, stats), "gold", "features_scaled")
    return minmax_inverse(scaled, MODEL_FEATURES, lake.read("gold", "feature_minmax"))


def churn_train_predict_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, save the model, record held-out metrics, return every customer's score."""
    trained = churn_train_predict(_features(spark, source_dir))
    lake = Lake.fresh(spark, "churn")
    trained.model.write().overwrite().save(f"{lake.root}/models/churn")
    record_metrics(lake, "churn_train_predict", trained.metrics)
    return lake.replace(trained.predictions, "gold", "churn_predictions")


def retail_churn_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label churn, train the classifier, score all customers with their label."""
    feats = _features(spark, source_dir)
    trained = churn_train_predict(feats)
    lake = Lake.fresh(spark, "retail_churn")
    trained.model.write().overwrite().save(f"{lake.root}/models/churn")
    record_metrics(lake, "retail_churn", trained.metrics)
    scored = trained.predictions.join(with_churn_label(feats), "customer_id")
    return lake.replace(scored, "gold", "churn_scores")


def tier_classifier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the tier network, save it, record per-round loss and held-out metrics."""
    trained = tier_classifier(_features(spark, source_dir))
    lake = Lake.fresh(spark, "tier_classifier")
    trained.model.write().overwrite().save(f"{lake.root}/models/tier")
    lake.replace(training_losses(spark, trained.model), "gold", "tier_training_loss")
    record_metrics(lake, "tier_classifier", trained.metrics)
    return lake.replace(trained.predictions, "gold", "tier_predictions")


def tier_model_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the tier network and report on the customers it was not trained on."""
    held = tier_classifier_job(spark, source_dir).where(~F.col("in_training"))
    return counted_report(held, "actual_tier", "predicted_tier")
