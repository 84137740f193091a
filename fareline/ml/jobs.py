"""Tip-model jobs over a folder of input tables.

The model is trained on the labelled feature rows of ``yellow_tripdata`` outside the
evaluation split. Within one Spark application a model is reused by the jobs that apply it
until the input files change.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.ml.features import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    labelled,
    tip_features,
    with_eval_flag,
)
from fareline.ml.monitoring import backtest, feature_drift
from fareline.ml.requests import instances, parse_requests, quarantined, score_requests
from fareline.ml.tip_model import (
    evaluate,
    explain_predictions,
    fit_tip_model,
    load_version,
    model_terms,
    predict,
    read_version_weights,
    save_version,
    terms_frame,
    trials_frame,
    tune,
)
from fareline.sources.tables import read_table, replace_table
from fareline.storage import application_key, input_version, lasting_folder, next_copy, table_path

_MODELS: dict[tuple[str, str, str], tuple[PipelineModel, str]] = {}


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_features(read_table(spark, tables_dir, "yellow_tripdata"))


def split_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_eval_flag(labelled(feature_rows(spark, tables_dir)))


def train_rows(spark, tables_dir):
    return split_rows(spark, tables_dir).where(~F.col("is_eval")).drop("is_eval")


def eval_rows(spark, tables_dir):
    return split_rows(spark, tables_dir).where(F.col("is_eval")).drop("is_eval")


def _save_named(spark: SparkSession, model: PipelineModel, name: str, tables_dir: str) -> str:
    """Save a model under its lasting name, replacing an older one; returns the location."""
    folder = lasting_folder(spark, f"models/{name}", tables_dir)
    path = next_copy(spark, folder)
    model.write().overwrite().save(f"{path}/model")
    spark.range(1).coalesce(1).write.mode("append").parquet(path)       # marks it complete
    return f"{path}/model"


def trained_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, str]:
    """The tip model for a folder of tables, trained again when its input files change and saved
    under the lasting name ``tip_model``; returns the model and where it is saved."""
    key = (application_key(spark), tables_dir,
           input_version(spark, table_path(tables_dir, "yellow_tripdata")))
    if key not in _MODELS:
        model = fit_tip_model(train_rows(spark, tables_dir))
        path = _save_named(spark, model, "tip_model", tables_dir)
        _MODELS[key] = (model, path)
    return _MODELS[key]


def run_ml_tip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table, stored (replacing any earlier one) and read back."""
    return replace_table(feature_rows(spark, tables_dir),
                         next_copy(spark, lasting_folder(spark, "ml_tip_features", tables_dir)),
                         "ml_tip_features")


def run_split_train_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_rows(spark, tables_dir)


def run_train_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model terms with the sizes of the training and evaluation sides."""
    model, _ = trained_model(spark, tables_dir)
    sides = split_rows(spark, tables_dir).agg(
        F.count(F.when(~F.col("is_eval"), 1)).alias("training_rows"),
        F.count(F.when(F.col("is_eval"), 1)).alias("eval_rows")).collect()[0]
    return terms_frame(spark, model_terms(model)).select(
        "*", F.lit(sides["training_rows"]).cast("bigint").alias("training_rows"),
        F.lit(sides["eval_rows"]).cast("bigint").alias("eval_rows"))


def tip_model_feature_info(rows: DataFrame) -> DataFrame:
    """Per feature over ``rows``: range, mean and deviation of numbers, number of levels of
    text features, and NULLs. One aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in NUMERIC_FEATURES:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max"),
                 F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd"),
                 F.count(c).alias(f"{c}__nn")]
    for c in CATEGORICAL_FEATURES:
        aggs += [F.count_distinct(c).alias(f"{c}__levels"), F.count(c).alias(f"{c}__nn")]
    stats = rows.agg(*aggs)
    entries = []
    for c in FEATURES:
        numeric = c in NUMERIC_FEATURES
        nothing = F.lit(None).cast("double")
        entries.append(F.struct(
            F.lit(c).alias("input_name"),
            (F.col(f"{c}__min") if numeric else nothing).alias("min"),
            (F.col(f"{c}__max") if numeric else nothing).alias("max"),
            (F.col(f"{c}__mean") if numeric else nothing).alias("mean"),
            (F.col(f"{c}__sd") if numeric else nothing).alias("stddev"),
            (F.lit(None).cast("bigint") if numeric else F.col(f"{c}__levels")).alias("category_count"),
            (F.col("__n") - F.col(f"{c}__nn")).alias("null_count")))
    return stats.select(F.inline(F.array(*entries)))


def run_tip_model_feature_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_model_feature_info(labelled(feature_rows(spark, tables_dir)))


def run_evaluate_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics over all labelled feature rows."""
    model, _ = trained_model(spark, tables_dir)
    return evaluate(model, labelled(feature_rows(spark, tables_dir)))


def run_predict_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = trained_model(spark, tables_dir)
    return predict(model, labelled(feature_rows(spark, tables_dir)))


def run_explain_tip_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = trained_model(spark, tables_dir)
    return explain_predictions(model, labelled(feature_rows(spark, tables_dir)),
                               train_rows(spark, tables_dir))


def run_tune_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five penalty trials, two at a time; the best model is saved as ``tip_model_tuned``."""
    results = tune(train_rows(spark, tables_dir), eval_rows(spark, tables_dir))
    best = max(results, key=lambda t: (t.r2_score, -t.trial_id))
    _save_named(spark, best.model, "tip_model_tuned", tables_dir)
    return trials_frame(spark, results)


def run_export_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the model as the next version of ``tip_model`` in the registry of its input folder,
    reload it and return the stored weights."""
    model, _ = trained_model(spark, tables_dir)
    root = lasting_folder(spark, "model-registry", tables_dir)
    version = save_version(model, root, "tip_model")
    load_version(root, "tip_model", version)
    return read_version_weights(spark, root, "tip_model", version)


def run_score_tip_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = trained_model(spark, tables_dir)
    return score_requests(model, read_table(spark, tables_dir, "tip_score_requests"))


def run_quarantine_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantined(parse_requests(read_table(spark, tables_dir, "tip_score_requests")))


def run_tip_request_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of all scoring requests against all labelled feature rows."""
    requests = parse_requests(read_table(spark, tables_dir, "tip_score_requests"))
    return feature_drift(labelled(feature_rows(spark, tables_dir)), instances(requests))


def run_backtest_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The error on each pickup month from 2021 on of a model trained on the trips before."""
    return backtest(read_table(spark, tables_dir, "yellow_tripdata"), "2021-01-01 00:00:00")
