"""Linear regression of the tip on seven trip features, with MLlib.

Numeric features are imputed with their training mean and standardized inside the solver;
text features are one-hot encoded with a NULL level of their own. A value unseen in training
is scored as the most frequent training level, and the least frequent level is the dropped
reference, so the design matrix has full rank and unseen values never score wildly. The
fitted ``PipelineModel`` is self-contained: it can be saved, reloaded and applied to batches
or streams.

Training statistics are aggregated on the executors; only category labels, the normal
equations and the coefficients reach the driver.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.ml.features import CATEGORICAL_FEATURES, FEATURES, LABEL, NUMERIC_FEATURES
from fareline.storage import child_names

PREDICTION = "predicted_tip_amount"
NULL_LEVEL = "__NULL__"
_WORK = "__"


def _num(c: str) -> str:
    return f"{_WORK}n_{c}"


def _imputed(c: str) -> str:
    return f"{_WORK}m_{c}"


def _level(c: str) -> str:
    return f"{_WORK}c_{c}"


def _known(c: str) -> str:
    return f"{_WORK}k_{c}"


def _index(c: str) -> str:
    return f"{_WORK}i_{c}"


def _onehot(c: str) -> str:
    return f"{_WORK}v_{c}"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _prep_stage() -> SQLTransformer:
    cols = [f"CAST({c} AS DOUBLE) AS {_num(c)}" for c in NUMERIC_FEATURES]
    cols += [f"coalesce(CAST({c} AS STRING), '{NULL_LEVEL}') AS {_level(c)}"
             for c in CATEGORICAL_FEATURES]
    return SQLTransformer(statement="SELECT *, " + ", ".join(cols) + " FROM __THIS__")


def _known_level_stage(labels: list[list[str]]) -> SQLTransformer:
    """Maps each text feature onto a training level: unseen values become the most frequent."""
    cols = []
    for c, levels in zip(CATEGORICAL_FEATURES, labels):
        allowed = ", ".join(_sql_text(v) for v in levels)
        cols.append(f"CASE WHEN {_level(c)} IN ({allowed}) THEN {_level(c)} "
                    f"ELSE {_sql_text(levels[0])} END AS {_known(c)}")
    return SQLTransformer(statement="SELECT *, " + ", ".join(cols) + " FROM __THIS__")


def fit_tip_model(train: DataFrame, reg_param: float = 0.0,
                  elastic_net: float = 0.0) -> PipelineModel:
    """Fit the tip model on labelled feature rows.

    The rows are read three times (levels, means, normal equations), so they are kept in
    executor memory, spilling to disk, while fitting.
    """
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(train, reg_param, elastic_net)
    finally:
        train.unpersist()


def _fit(train: DataFrame, reg_param: float, elastic_net: float) -> PipelineModel:
    prep = _prep_stage()
    prepped = prep.transform(train)
    found = StringIndexer(inputCols=[_level(c) for c in CATEGORICAL_FEATURES],
                          outputCols=[_index(c) for c in CATEGORICAL_FEATURES],
                          stringOrderType="frequencyDesc").fit(prepped)
    labels = [list(x) for x in found.labelsArray]
    indexers = [StringIndexerModel.from_labels(levels, inputCol=_known(c), outputCol=_index(c),
                                               handleInvalid="error")
                for c, levels in zip(CATEGORICAL_FEATURES, labels)]
    stages = [
        prep,
        _known_level_stage(labels),
        *indexers,
        OneHotEncoder(inputCols=[_index(c) for c in CATEGORICAL_FEATURES],
                      outputCols=[_onehot(c) for c in CATEGORICAL_FEATURES], dropLast=True),
        Imputer(inputCols=[_num(c) for c in NUMERIC_FEATURES],
                outputCols=[_imputed(c) for c in NUMERIC_FEATURES], strategy="mean"),
        VectorAssembler(inputCols=[_imputed(c) for c in NUMERIC_FEATURES]
                        + [_onehot(c) for c in CATEGORICAL_FEATURES],
                        outputCol=f"{_WORK}features"),
        LinearRegression(featuresCol=f"{_WORK}features", labelCol=LABEL,
                         predictionCol=PREDICTION, standardization=True,
                         regParam=reg_param, elasticNetParam=elastic_net, maxIter=200),
    ]
    return Pipeline(stages=stages).fit(train)


def predict(model: PipelineModel, rows: DataFrame, keep_work_columns: bool = False) -> DataFrame:
    """Every input column plus ``predicted_tip_amount`` in dollars."""
    out = model.transform(rows)
    if keep_work_columns:
        return out
    return out.select(*rows.columns, PREDICTION)


@dataclass(frozen=True)
class ModelTerms:
    intercept: float
    numeric: dict[str, float]               # feature -> weight per unit
    categorical: dict[str, dict[str, float]]  # feature -> level -> weight (dropped level 0)
    means: dict[str, float]                 # numeric feature -> training mean
    labels: dict[str, list[str]]            # feature -> training levels, most frequent first


def model_terms(model: PipelineModel) -> ModelTerms:
    """The fitted weights by source feature, in dollars per raw unit."""
    indexers = [s for s in model.stages if isinstance(s, StringIndexerModel)]
    imputer = next(s for s in model.stages if type(s).__name__ == "ImputerModel")
    lr = model.stages[-1]
    coef = lr.coefficients.toArray()
    means_row = imputer.surrogateDF.collect()[0]
    means = {c: float(means_row[_num(c)]) for c in NUMERIC_FEATURES}
    pos = 0
    numeric = {}
    for c in NUMERIC_FEATURES:
        numeric[c] = float(coef[pos])
        pos += 1
    categorical, labels = {}, {}
    for c, indexer in zip(CATEGORICAL_FEATURES, indexers):
        levels = indexer.labels
        levels = list(levels)
        labels[c] = levels
        weights = {}
        for lvl in levels[:-1]:
            weights[lvl] = float(coef[pos])
            pos += 1
        weights[levels[-1]] = 0.0
        categorical[c] = weights
    return ModelTerms(float(lr.intercept), numeric, categorical, means, labels)


def terms_frame(spark: SparkSession, terms: ModelTerms) -> DataFrame:
    """One row per model term: intercept, numeric features, retained category levels."""
    rows = [("intercept", None, terms.intercept)]
    rows += [(c, None, w) for c, w in terms.numeric.items()]
    for c, weights in terms.categorical.items():
        rows += [(c, lvl, w) for lvl, w in weights.items() if lvl != terms.labels[c][-1]]
    return spark.createDataFrame(rows, "feature string, category string, weight double")


def evaluate(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """MAE, MSE, RMSE, R² and explained variance of the model on ``rows`` (one pass)."""
    scored = predict(model, rows.where(F.col(LABEL).isNotNull()))
    e = F.col(LABEL) - F.col(PREDICTION)
    agg = scored.agg(F.count(F.lit(1)).alias("rows"),
                     F.avg(F.abs(e)).alias("mean_absolute_error"),
                     F.avg(e * e).alias("mean_squared_error"),
                     F.var_pop(e).alias("__var_e"), F.var_pop(LABEL).alias("__var_y"))
    return agg.select(
        "rows", "mean_absolute_error", "mean_squared_error",
        F.sqrt("mean_squared_error").alias("root_mean_squared_error"),
        (1 - F.col("mean_squared_error") / F.col("__var_y")).alias("r2_score"),
        (1 - F.col("__var_e") / F.col("__var_y")).alias("explained_variance"))


def _weight_of(feature: str, terms: ModelTerms) -> Column:
    """Weight of each row's level of a text feature, looked up by the level's index in a
    literal array (constant time per row)."""
    by_index = F.array(*[F.lit(float(terms.categorical[feature][lvl]))
                         for lvl in terms.labels[feature]])
    return F.element_at(by_index, F.col(_index(feature)).cast("int") + 1)


def explain_predictions(model: PipelineModel, rows: DataFrame, train: DataFrame,
                        top_k: int = 3) -> DataFrame:
    """Prediction, baseline and the ``top_k`` features with the largest attributions.

    For a linear model the exact Shapley value of a feature relative to the training mean
    is its weight times the feature's deviation from its training mean; a text feature's
    value is its level's weight minus the level weight expected over the training rows. The
    baseline is the mean training prediction, so baseline plus all attributions equals the
    prediction. ``approximation_error`` reports that difference.
    """
    terms = model_terms(model)
    scored = predict(model, rows, keep_work_columns=True)
    # The expected level weights need only each training row's level index, so the training
    # rows go through the stages up to the indexers, not the encoder and the regression.
    last_indexer = max(i for i, s in enumerate(model.stages) if isinstance(s, StringIndexerModel))
    train_levels = PipelineModel(stages=model.stages[:last_indexer + 1]).transform(train)
    expected = train_levels.agg(*[F.avg(_weight_of(c, terms)).alias(c)
                                  for c in CATEGORICAL_FEATURES]).collect()[0]
    baseline = (terms.intercept + sum(terms.numeric[c] * terms.means[c] for c in NUMERIC_FEATURES)
                + sum(float(expected[c]) for c in CATEGORICAL_FEATURES))
    attr = {}
    for c in NUMERIC_FEATURES:
        attr[c] = F.lit(terms.numeric[c]) * (F.col(_imputed(c)) - F.lit(terms.means[c]))
    for c in CATEGORICAL_FEATURES:
        attr[c] = _weight_of(c, terms) - F.lit(float(expected[c]))
    ranked = F.sort_array(F.array(*[
        F.struct(F.abs(a).alias("k"), F.lit(c).alias("feature"), a.alias("attribution"))
        for c, a in attr.items()]), asc=False)
    top = F.transform(F.slice(ranked, 1, top_k),
                      lambda s: F.struct(s["feature"].alias("feature"),
                                         s["attribution"].alias("attribution")))
    total = F.lit(baseline)
    for a in attr.values():
        total = total + a
    return scored.select(
        *FEATURES, F.col(PREDICTION).alias("prediction_value"),
        F.lit(baseline).alias("baseline_prediction_value"),
        top.alias("top_feature_attributions"),
        F.abs(F.col(PREDICTION) - total).alias("approximation_error"))


@dataclass(frozen=True)
class Trial:
    trial_id: int
    l1_reg: float
    l2_reg: float
    r2_score: float
    model: PipelineModel


L2_CHOICES = (0.0, 0.1, 1.0, 10.0)


def penalty_params(l1: float, l2: float, n: int) -> tuple[float, float]:
    """MLlib's (regParam, elasticNetParam) for absolute L1 and L2 penalties over n rows."""
    total = l1 + l2
    if total == 0:
        return 0.0, 0.0
    return total / n, l1 / total


def tune(train: DataFrame, holdout: DataFrame, trials: int = 5, parallel: int = 2,
         seed: int = 7, l1_range: tuple[float, float] = (0.0, 20.0),
         l2_choices: tuple[float, ...] = L2_CHOICES) -> list[Trial]:
    """Fit ``trials`` models with seeded random penalties, at most ``parallel`` at once
    (each trial is a Spark job submitted from its own thread), scored by R² on ``holdout``.

    All trials share one copy of the rows in executor memory, released after the last of them.
    """
    rng = random.Random(seed)
    draws = [(i + 1, rng.uniform(*l1_range), rng.choice(l2_choices)) for i in range(trials)]
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    n = train.count()

    def run(draw):
        trial_id, l1, l2 = draw
        reg, mix = penalty_params(l1, l2, n)
        model = _fit(train, reg, mix)
        r2 = evaluate(model, holdout).collect()[0]["r2_score"]
        return Trial(trial_id, l1, l2, float(r2), model)

    try:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            return list(pool.map(run, draws))
    finally:
        train.unpersist()


def trials_frame(spark: SparkSession, results: list[Trial]) -> DataFrame:
    best = max(results, key=lambda t: (t.r2_score, -t.trial_id))
    rows = [(t.trial_id, t.l1_reg, t.l2_reg, t.r2_score, t.trial_id == best.trial_id)
            for t in results]
    return spark.createDataFrame(
        rows, "trial_id bigint, l1_reg double, l2_reg double, r2_score double, is_optimal boolean")


def save_version(model: PipelineModel, root: str, name: str) -> int:
    """Save ``model`` as the next numbered version under ``root/name`` and return it.

    The number follows the highest version folder, complete or not, so a save that stopped
    midway is skipped and nothing is ever overwritten. The weights are stored beside the model
    as a small table carrying the version number.
    """
    spark = SparkSession.getActiveSession()
    numbers = [int(x) for x in child_names(spark, f"{root}/{name}") if x.isdigit()]
    version = max(numbers, default=0) + 1
    model.write().save(f"{root}/{name}/{version}/model")
    terms_frame(spark, model_terms(model)).withColumn("version", F.lit(version).cast("bigint")) \
        .coalesce(1).write.parquet(f"{root}/{name}/{version}/weights")
    return version


def load_version(root: str, name: str, version: int) -> PipelineModel:
    return PipelineModel.load(f"{root}/{name}/{version}/model")


def read_version_weights(spark: SparkSession, root: str, name: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}/{version}/weights").select(
        "version", "feature", "category", "weight")
