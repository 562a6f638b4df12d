"""MLlib models: the headcount regression and its ablation, the school classifier, and the
jobs that train, save, score and audit them.

Jobs write what they produce (the scaled table, training rows, models, scored rows, reports)
below a new folder inside the session's shared checkpoint directory, so a lost executor or a
rerun never depends on local disk, and reading the written rows back cuts the lineage that
iterative training would otherwise recompute.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingframe.catalog import OFFICER_COLUMNS
from filingframe.functions.text import tokenize
from filingframe.operators import scale
from filingframe.operators.sampling import DEFAULT_SEED
from filingframe.operators.vocabulary import build_vocabulary
from filingframe.plans import datasets, evaluate
from filingframe.plans.panel import catalog, panel
from filingframe.session import run_folder, stage

CLASSIFIER_VOCAB = 3000
CLASSIFIER_TOKENS = 100
REGRESSION_VOCAB = 5000
REGRESSION_TOKENS = 100
CLASSIFIER_REG = (0.003, 0.03)
TEXT_REG = (10.0, 100.0)
MAX_ITER = 50
TOLERANCE = 1e-4


# ---------------------------------------------------------------- regression


def feature_columns(spark: SparkSession, data_dir: str) -> list[str]:
    """The 73 numeric features: founding year, 50 signed-log amounts, 14 flags, 3 percents, 5 pays."""
    cat = catalog(spark, data_dir)
    logs = [k for k in cat.numeric_keys() if k != "n_employees"]
    return ["founded_year", *logs, *cat.flag_keys(), *cat.keys_of("float"), *OFFICER_COLUMNS]


def regression_split(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ceil(0.2 N) 'test' rows; 20% of the rest 'validation' for tuning, the rest 'train'."""
    return datasets.assign_split(rows, datasets.TEST_SHARE, datasets.REGRESSION_VALIDATION, "ein", seed)


def fit_linear(train: DataFrame, features: list[str], label: str = "n_employees") -> PipelineModel:
    """Ordinary least squares with intercept and no penalty, solved from the normal equations."""
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=True, predictionCol="predicted")
    return Pipeline(stages=[assembler, lr]).fit(train)


def linear_predictions(split_rows: DataFrame, features: list[str]) -> tuple[PipelineModel, DataFrame]:
    """Fit on every non-test row and predict all rows: (model, ein, split, actual, predicted)."""
    labelled = split_rows.withColumn("split", F.when(F.col("split") == "test", "test").otherwise("train"))
    model = fit_linear(labelled.where(F.col("split") == "train"), features)
    out = model.transform(labelled).select("ein", "split", F.col("n_employees").alias("actual"), "predicted")
    return model, out


def headcount_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return regression_split(datasets.regression_dataset(spark, data_dir, seed), seed)


def headcount_linear_regression(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """OLS of log headcount on the 73 numeric features; predictions for train and test rows."""
    rows = stage(headcount_rows(spark, data_dir, seed), f"{run_folder(spark, 'headcount_linear_regression')}/rows")
    _, out = linear_predictions(rows, feature_columns(spark, data_dir))
    return out


def standardize(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The 73 numeric features of the headcount rows on one scale, by the training rows' statistics."""
    features = feature_columns(spark, data_dir)
    dated = datasets.scale_panel(spark, data_dir).withColumn("year", F.col("tax_year"))
    rows = regression_split(datasets.regression_rows(dated, seed=seed), seed).withColumnRenamed("year", "tax_year")
    rows = stage(rows, f"{run_folder(spark, 'standardize')}/rows")
    rows = rows.withColumn("split", F.when(F.col("split") == "test", "test").otherwise("train"))
    scaled = scale.standardize(rows, features, rows.where(F.col("split") == "train"))
    return scaled.select("ein", "tax_year", "split", F.array(*features).alias("features"))


def regression_metrics(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test-set R squared, MSE, MAE and MAPE of the linear headcount model."""
    pred = headcount_linear_regression(spark, data_dir, seed)
    return evaluate.regression_summary(pred.where(F.col("split") == "test"))


def _tokens(df: DataFrame, n: int) -> DataFrame:
    return df.withColumn("tokens", F.slice(tokenize(F.col("mission")), 1, n))


def _word_counts(train: DataFrame, size: int, output: str) -> CountVectorizerModel:
    """Counts of the ranked vocabulary of the whole training missions, less its two special ids."""
    vocabulary = build_vocabulary(train.select(tokenize(F.col("mission")).alias("words")), "words", size)
    words = [r.token for r in vocabulary.where("token_id > 1").orderBy("token_id").collect()]
    return CountVectorizerModel.from_vocabulary(words, inputCol="tokens", outputCol=output)


def _numeric_stages(features: list[str], reg: float) -> list:
    return [VectorAssembler(inputCols=features, outputCol="raw_numeric", handleInvalid="error"),
            StandardScaler(inputCol="raw_numeric", outputCol="numeric", withMean=True, withStd=True),
            LinearRegression(featuresCol="numeric", labelCol="n_employees", predictionCol="predicted",
                             regParam=reg, elasticNetParam=0.0, solver="normal")]


def _text_regression(label: str, reg: float) -> LinearRegression:
    return LinearRegression(featuresCol="text", labelCol=label, predictionCol="__text",
                            regParam=reg, elasticNetParam=0.0, solver="l-bfgs", maxIter=MAX_ITER, tol=TOLERANCE)


def _best_by_validation(fits, validation: DataFrame, predicted) -> PipelineModel:
    """Fit each candidate and keep the one with the smallest validation error."""
    best, best_mse = None, None
    for fit in fits:
        model = fit()
        scored = model.transform(validation).withColumn("__p", predicted)
        mse = evaluate.regression_summary(scored, "n_employees", "__p").first()["mse"]
        if best is None or (mse is not None and (best_mse is None or mse < best_mse)):
            best, best_mse = model, mse
    return best


@dataclass
class Regressor:
    """A fitted ablation variant; 'both' adds a text model fitted on the numeric residuals."""
    numeric: PipelineModel | None
    text: PipelineModel | None

    def predict(self, rows: DataFrame) -> DataFrame:
        out, parts = rows, []
        if self.numeric is not None:
            out = self.numeric.transform(out).withColumnRenamed("predicted", "__numeric")
            parts.append(F.col("__numeric"))
        if self.text is not None:
            out = self.text.transform(out)
            parts.append(F.col("__text"))
        return out.withColumn("predicted", sum(parts[1:], parts[0]))

    def save(self, path: str) -> None:
        if self.numeric is not None:
            self.numeric.write().save(f"{path}/numeric")
        if self.text is not None:
            self.text.write().save(f"{path}/text")


def fit_variant(train: DataFrame, validation: DataFrame, variant: str, features: list[str], counts: CountVectorizerModel,
                numeric: PipelineModel | None = None) -> Regressor:
    """Fit one ablation variant, choosing ridge penalties by validation error. 'both' reuses a
    numeric model when one is given. The rows have their word counts in ``text`` already."""
    if variant in ("numeric", "both") and numeric is None:
        numeric = _best_by_validation(
            [lambda r=r: Pipeline(stages=_numeric_stages(features, r)).fit(train) for r in (0.0, 0.01, 0.1)],
            validation, F.col("predicted"))
    if variant == "numeric":
        return Regressor(numeric, None)
    if variant == "text":
        text = _best_by_validation([lambda r=r: _text_regression("n_employees", r).fit(train) for r in TEXT_REG],
                                   validation, F.col("__text"))
        return Regressor(None, PipelineModel([counts, text]))
    resid_train = numeric.transform(train).withColumn("__resid", F.col("n_employees") - F.col("predicted")).drop("predicted")
    val_base = numeric.transform(validation).withColumnRenamed("predicted", "__numeric")
    text = _best_by_validation([lambda r=r: _text_regression("__resid", r).fit(resid_train) for r in TEXT_REG],
                               val_base, F.col("__numeric") + F.col("__text"))
    return Regressor(numeric, PipelineModel([counts, text]))


def ablation(split_rows: DataFrame, features: list[str]) -> dict[str, tuple[Regressor, DataFrame]]:
    """Numeric-only, text-only and combined regressors on one split: variant -> (model, test predictions).

    The vocabulary is built once, and the words of the training and validation rows are counted once for all fits.
    """
    rows = _tokens(split_rows, REGRESSION_TOKENS)
    test = rows.where(F.col("split") == "test")
    counts = _word_counts(rows.where(F.col("split") == "train"), REGRESSION_VOCAB, "text")
    counted = counts.transform(rows.where(F.col("split") != "test")).drop("mission", "tokens").persist()
    train, val = (counted.where(F.col("split") == s) for s in ("train", "validation"))
    out = {}
    for variant in ("numeric", "text", "both"):
        base = out["numeric"][0].numeric if variant == "both" else None
        model = fit_variant(train, val, variant, features, counts, base)
        pred = model.predict(test).select("ein", F.col("n_employees").alias("actual"), "predicted")
        out[variant] = (model, pred)
    counted.unpersist()
    return out


def regression_ablation(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test metrics of the numeric, text and combined headcount regressors."""
    rows = stage(headcount_rows(spark, data_dir, seed), f"{run_folder(spark, 'regression_ablation')}/rows")
    results = ablation(rows, feature_columns(spark, data_dir))
    parts = [evaluate.regression_summary(pred).select(F.lit(v).alias("variant"), "*") for v, (_, pred) in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def headcount_regression_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Write the scaled table, build the headcount rows from it, split once, fit the linear model
    and the three ablation variants, save every model and report test metrics per model."""
    folder = run_folder(spark, "headcount_regression")
    scaled = stage(datasets.scale_panel(spark, data_dir), f"{folder}/scaled")
    rows = stage(regression_split(datasets.regression_rows(scaled, seed=seed), seed), f"{folder}/rows")
    features = feature_columns(spark, data_dir)
    linear, pred = linear_predictions(rows, features)
    linear.write().save(f"{folder}/models/linear")
    parts = [evaluate.regression_summary(pred.where(F.col("split") == "test")).select(F.lit("linear").alias("model"), "*")]
    for variant, (model, test_pred) in ablation(rows, features).items():
        model.save(f"{folder}/models/{variant}")
        parts.append(evaluate.regression_summary(test_pred).select(F.lit(variant).alias("model"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return stage(out, f"{folder}/metrics")


# ---------------------------------------------------------------- classifier


@dataclass
class ClassifierRun:
    folder: str
    model_path: str
    rows: DataFrame      # ein, tax_year, mission, label, split
    scores: DataFrame    # ein, tax_year, mission, split, actual, pred


def _classifier_pipeline(counts: CountVectorizerModel, reg: float) -> Pipeline:
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=reg,
                            elasticNetParam=0.0, maxIter=MAX_ITER, tol=TOLERANCE, probabilityCol="probability")
    return Pipeline(stages=[counts, lr])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``pred``, the model's probability of label 1, from the mission text."""
    scored = model.transform(_tokens(rows, CLASSIFIER_TOKENS))
    return scored.withColumn("pred", vector_to_array("probability")[1]).drop("tokens", "features", "rawPrediction",
                                                                              "probability", "prediction")


def train_classifier(spark: SparkSession, data_dir: str, flag: str = "is_school", seed: int = DEFAULT_SEED,
                     oversample_train: bool = False, folder: str | None = None) -> ClassifierRun:
    """Split the per-organization rows, fit a class-weighted logistic regression on term
    counts of the first 100 mission tokens (vocabulary of 3000 fitted on 'train'), choose the
    penalty by validation AUC, save the model as ``model`` in ``folder`` and score every row."""
    folder = folder or run_folder(spark, "mission_classifier")
    rows = datasets.assign_split(datasets.longest_mission_per_org(spark, data_dir), datasets.TEST_SHARE,
                                 datasets.CLASSIFIER_VALIDATION, "ein", seed)
    rows = stage(rows.select("ein", "tax_year", "mission", F.col(flag).alias("label"), "split"), f"{folder}/rows")
    train = rows.where(F.col("split") == "train")
    if oversample_train:
        train = datasets.oversample(train.select("ein", "mission", "label"), "label", "ein", seed).withColumn("weight", F.lit(1.0))
    else:
        w = datasets.weights(train).first()
        if w["weight_0"] is None:
            raise ValueError("the training part lacks a class")
        train = train.withColumn("weight", F.when(F.col("label") == 1, w["weight_1"]).otherwise(w["weight_0"]))
    counts = _word_counts(rows.where(F.col("split") == "train"), CLASSIFIER_VOCAB, "features")
    train = _tokens(train, CLASSIFIER_TOKENS)
    validation = rows.where(F.col("split") == "validation")
    best, best_auc = None, None
    for reg in CLASSIFIER_REG:
        model = _classifier_pipeline(counts, reg).fit(train)
        val = score(model, validation).select(F.lit("v").alias("run_id"), F.lit("validation").alias("split"),
                                              F.col("label").alias("actual"), "pred")
        a = evaluate.auc(val).first()["auc"]
        if best is None or (a is not None and (best_auc is None or a > best_auc)):
            best, best_auc = model, a
    model_path = f"{folder}/model"
    best.write().save(model_path)
    scores = score(PipelineModel.load(model_path), rows).select(
        "ein", "tax_year", "mission", "split", F.col("label").alias("actual"), "pred")
    return ClassifierRun(folder, model_path, rows, scores)


def mission_classifier(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                       folder: str | None = None) -> DataFrame:
    """Train, save and apply the school classifier: one scored row per organization.

    The model is saved as ``model`` in ``folder``, where ``score_missions`` can find it.
    """
    run = train_classifier(spark, data_dir, seed=seed, folder=folder)
    scores = stage(run.scores, f"{run.folder}/scores")
    metrics = evaluate.confusion(scores.withColumn("run_id", F.lit(run.folder)), ("split",))
    metrics.write.parquet(f"{run.folder}/metrics")
    return scores.select("ein", "split", "actual", "pred")


def score_missions(spark: SparkSession, data_dir: str, model_path: str | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Score every per-organization row with a saved classifier (trained first when no path is given)."""
    path = model_path or train_classifier(spark, data_dir, seed=seed).model_path
    model = PipelineModel.load(path)
    return score(model, datasets.longest_mission_per_org(spark, data_dir).select("ein", "mission")).select("ein", "mission", "pred")


def mission_model_audit(spark: SparkSession, data_dir: str, flag: str = "is_school", seed: int = DEFAULT_SEED) -> DataFrame:
    """Train the classifier and audit it: metrics and AUC per split (returned), and the ROC
    points, worst errors and most ambiguous rows with label disagreement (written)."""
    run = train_classifier(spark, data_dir, flag, seed)
    run_id = run.folder.rsplit("/", 1)[-1]
    scores = stage(run.scores.withColumn("run_id", F.lit(run_id)), f"{run.folder}/scores")
    datasets.balance(run.rows.select(F.col("label").alias(flag)), flag).write.parquet(f"{run.folder}/class_balance")
    metrics = evaluate.confusion(scores, ("run_id", "split"))
    aucs = evaluate.auc(scores, ("run_id", "split"))
    history = panel(spark, data_dir)
    test = scores.where(F.col("split") == "test")
    evaluate.roc_points(test).write.parquet(f"{run.folder}/roc")
    evaluate.disagreement(evaluate.top_errors(test), history).write.parquet(f"{run.folder}/top_misclassified")
    evaluate.disagreement(evaluate.ambiguous(test), history).write.parquet(f"{run.folder}/most_ambiguous")
    out = metrics.join(aucs, ["run_id", "split"], "left").drop("run_id")
    return out.select("split", "n", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "log_loss", "auc")
