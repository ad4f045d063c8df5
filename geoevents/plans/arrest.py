"""Arrest prediction: a text classifier over offence type and description.

Pipeline: each text column is lower-cased and split on white space
(``Tokenizer``), hashed into term counts (``HashingTF``, no IDF), the two
vectors are concatenated and a logistic regression predicts the label.  The
label index gives 0.0 to the more frequent training value (ties
alphabetical), so 1.0 does not always mean ``true``.

Tuning picks the best of 16 settings by area under the ROC curve on a
seeded 80/20 split of the training rows, then refits on all training rows.
Rows are split 80/20 into training and test with a seed.  Metrics come
from one confusion matrix of the test rows, so accuracy, weighted precision
and weighted recall take a single pass.

Reports have few distinct texts, so models are fitted to distinct (type,
description, label) cases that weigh as much as they have reports.  Only
counting the cases passes over the reports, once for all settings.  The tuned model is fitted once per
session and input folder, and shared by every job below.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import product

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, StringIndexer, StringIndexerModel, Tokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoevents.functions.columns import is_valid_label
from geoevents.operators.components import saved
from geoevents.plans.common import ZIP_TAG, tagged_incidents
from geoevents.session import work_path
from geoevents.sources import tables as T

SEED = 42
TRAIN_SHARE = 0.8
# Hashed feature buckets of each text column, and the model defaults.
DEFAULT_FEATURES = 1000
DEFAULT_MAX_ITER = 10
DEFAULT_REG_PARAM = 0.1
# The tuning grid: buckets per column, iterations and regularisation.
GRID_FEATURES = (1000, 2048)
GRID_MAX_ITER = (10, 15)
GRID_REG_PARAM = (0.1, 0.01)
PREVIEW_ROWS = 5


@dataclass
class ArrestStages:
    type_tokens: Tokenizer
    desc_tokens: Tokenizer
    type_tf: HashingTF
    desc_tf: HashingTF
    indexer: StringIndexer
    assembler: VectorAssembler
    lr: LogisticRegression
    pipeline: Pipeline


def build_pipeline(
    features: int = DEFAULT_FEATURES, max_iter: int = DEFAULT_MAX_ITER, reg_param: float = DEFAULT_REG_PARAM
) -> ArrestStages:
    type_tokens = Tokenizer(inputCol="primary_type", outputCol="type_tokens")
    desc_tokens = Tokenizer(inputCol="description", outputCol="desc_tokens")
    type_tf = HashingTF(inputCol="type_tokens", outputCol="type_features", numFeatures=features)
    desc_tf = HashingTF(inputCol="desc_tokens", outputCol="desc_features", numFeatures=features)
    indexer = StringIndexer(inputCol="arrest", outputCol="label")
    assembler = VectorAssembler(
        inputCols=["type_features", "desc_features"], outputCol="features", handleInvalid="skip"
    )
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=max_iter, regParam=reg_param)
    pipeline = Pipeline(stages=[type_tokens, desc_tokens, type_tf, desc_tf, indexer, assembler, lr])
    return ArrestStages(type_tokens, desc_tokens, type_tf, desc_tf, indexer, assembler, lr, pipeline)


def usable_rows(
    tagged: DataFrame, primary_type: str = "primary_type", description: str = "description", arrest: str = "arrest", key: str = "id", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Rows labelled exactly ``true`` or ``false`` with both texts present.

    The label is cast to text first, so a boolean column works as well.
    Rows with NULL text are dropped here because the tokenizer cannot read them.
    The other arguments name the input's columns; the result always has ``id``,
    ``primary_type``, ``description`` and ``arrest``, and the columns named in ``keep``.
    """
    return tagged.where(
        is_valid_label(arrest) & F.col(primary_type).isNotNull() & F.col(description).isNotNull()
    ).select(
        F.col(key).alias("id"),
        F.col(primary_type).alias("primary_type"),
        F.col(description).alias("description"),
        F.col(arrest).cast("string").alias("arrest"),
        *keep,
    )


def split_rows(rows: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    train, test = rows.randomSplit([TRAIN_SHARE, 1.0 - TRAIN_SHARE], seed=seed)
    return train, test


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Rows per (label, prediction) pair."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("rows"))


def weighted_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy, weighted precision and weighted recall from a confusion matrix.

    Classes are the true labels present; a class never predicted has
    precision 0.  Weighted recall always equals accuracy.
    """
    actual = confusion.groupBy("label").agg(
        F.sum("rows").alias("actual"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)).alias("tp"),
    )
    predicted = confusion.groupBy(F.col("prediction").alias("label")).agg(F.sum("rows").alias("predicted"))
    per_class = actual.join(predicted, "label", "left")
    total = F.sum("actual")
    precision = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    return per_class.agg(
        (F.sum("tp") / total).cast("double").alias("accuracy"),
        (F.sum(F.col("actual") * precision) / total).cast("double").alias("weighted_precision"),
        (F.sum("tp") / total).cast("double").alias("weighted_recall"),
    )


def label_index(rows: DataFrame) -> DataFrame:
    """``arrest, rows, label``: 0.0 for the most frequent value, ties alphabetical."""
    counts = rows.groupBy("arrest").agg(F.count(F.lit(1)).alias("rows"))
    # One row per distinct label text (two at most), so a global window is tiny.
    w = Window.orderBy(F.col("rows").desc(), F.col("arrest").asc())
    return counts.select("arrest", "rows", (F.row_number().over(w) - 1).cast("double").alias("label"))


@dataclass
class ArrestRun:
    """A tuned arrest model with the rows it may use and those held out for tests."""

    usable: DataFrame
    test: DataFrame
    best: PipelineModel
    settings: list[tuple[int, int, int, float]]
    validation_auc: list[float]

    @property
    def label_mapping(self) -> list[str]:
        """Label texts in index order: position 0 has label 0.0."""
        return list(self.best.stages[4].labels)

    def test_predictions(self) -> DataFrame:
        return self.best.transform(self.test)


def weighted_cases(rows: DataFrame) -> DataFrame:
    """The distinct texts and labels of usable rows, and how many rows have them as ``weight``."""
    return saved(rows.groupBy("primary_type", "description", "arrest").agg(F.count("*").cast("double").alias("weight")), "cases")


def fit_cases(
    cases: DataFrame,
    type_features: int = DEFAULT_FEATURES,
    desc_features: int = DEFAULT_FEATURES,
    max_iter: int = DEFAULT_MAX_ITER,
    reg_param: float = DEFAULT_REG_PARAM,
) -> PipelineModel:
    """The model that ``build_pipeline`` would fit to all rows behind the cases."""
    sums = cases.agg(F.sum("weight").alias("rows"), F.sum(F.col("weight") * F.col("weight")).alias("squares")).first()
    rows = sums["rows"] or 0.0
    # Spark's variance of weighted rows has a smaller divisor than that of single rows, which would regularise more.
    share = (rows - sums["squares"] / rows) / (rows - 1) if rows > 1 else 1.0
    st = build_pipeline(max_iter=max_iter, reg_param=reg_param * share)
    st.type_tf.setNumFeatures(type_features)
    st.desc_tf.setNumFeatures(desc_features)
    st.lr.setWeightCol("weight")
    totals = cases.groupBy("arrest").agg(F.sum("weight").alias("rows")).orderBy(F.col("rows").desc(), "arrest")
    labels = [r["arrest"] for r in totals.collect()]  # two at most
    indexer = StringIndexerModel.from_labels(labels, inputCol="arrest", outputCol="label")
    return Pipeline(stages=[indexer if stage is st.indexer else stage for stage in st.pipeline.getStages()]).fit(cases)


def tune(usable: DataFrame, seed: int = SEED) -> ArrestRun:
    """Split, tune over the 16-setting grid (two fits at a time) and refit the best."""
    train, test = split_rows(usable, seed)
    fitting, validation = map(weighted_cases, split_rows(train, seed))
    settings = list(product(GRID_FEATURES, GRID_FEATURES, GRID_MAX_ITER, GRID_REG_PARAM))
    evaluator = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC", weightCol="weight", numBins=0
    )
    with ThreadPoolExecutor(2) as pool:
        scores = list(pool.map(lambda setting: evaluator.evaluate(fit_cases(fitting, *setting).transform(validation)), settings))
    best = settings[scores.index(max(scores))]
    both = fitting.union(validation).groupBy("primary_type", "description", "arrest").agg(F.sum("weight").alias("weight"))
    return ArrestRun(usable, test.persist(StorageLevel.MEMORY_AND_DISK), fit_cases(saved(both, "cases"), *best), settings, scores)


_RUNS: dict[tuple, ArrestRun] = {}


def tuned_run(spark: SparkSession, folder: str, seed: int = SEED) -> ArrestRun:
    """The tuned model of a table folder, fitted once per session and state of its report files."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    state = T.crime_reports(spark, folder).select(file.alias("file")).distinct().agg(F.bit_xor("file")).first()[0]
    key = (spark.sparkContext.applicationId, folder, state, seed)
    run = _RUNS.get(key)
    if run is None:
        usable = usable_rows(tagged_incidents(spark, folder), keep=(ZIP_TAG,)).persist(StorageLevel.MEMORY_AND_DISK)
        run = tune(usable, seed)
        _RUNS[key] = run
    return run


def arrest_prediction(spark: SparkSession, folder: str, preview_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Test-set accuracy, weighted precision and weighted recall of the tuned model.

    Also prints the label mapping and a few scored rows.
    """
    run = tuned_run(spark, folder)
    metrics = weighted_metrics(confusion_matrix(run.test_predictions()))
    print("Label mapping (index order):", run.label_mapping)
    if preview_rows:
        run.best.transform(run.usable).select(
            "primary_type", "description", "arrest", "label", "prediction"
        ).show(preview_rows)
    return metrics


def arrest_prediction_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """How often the tuned model is right on the test rows of each ZIP area."""
    scored = tuned_run(spark, folder).test_predictions()
    right = F.sum((F.col("label") == F.col("prediction")).cast("long"))
    found = scored.groupBy(ZIP_TAG).agg(F.count("*").alias("test_rows"), right.alias("correct"))
    return found.withColumn("accuracy", F.col("correct") / F.col("test_rows"))


def arrest_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows per (true label, predicted label) of the tuned model."""
    return confusion_matrix(tuned_run(spark, folder).test_predictions())


def arrest_test_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact area under the ROC curve of the tuned model on the test rows."""
    run = tuned_run(spark, folder)
    scored = run.test_predictions().persist(StorageLevel.MEMORY_AND_DISK)
    evaluator = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC", numBins=0
    )
    auc = float(evaluator.evaluate(scored))
    n = scored.count()
    scored.unpersist()
    return spark.createDataFrame([(auc, n)], "auc double, test_rows bigint")


def arrest_predictions_all(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable labelled row scored by the tuned model, training rows included."""
    run = tuned_run(spark, folder)
    scored = run.best.transform(run.usable)
    return scored.select(
        "id",
        "primary_type",
        "description",
        "arrest",
        "label",
        "prediction",
        vector_to_array("probability")[1].alias("probability"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Store a fitted arrest model; fails if the path exists."""
    model.write().save(path)


def score_reports(reports: DataFrame, model: PipelineModel) -> DataFrame:
    """The reports with ``predicted``, the likelier outcome, and ``probability``, that of ``true``.

    Needs ``primary_type`` and ``description``, which may not be NULL.  The label column is not read, so it may hold anything.
    """
    labels = next(list(s.labels) for s in model.stages if isinstance(s, StringIndexerModel))
    features = PipelineModel([s for s in model.stages if not isinstance(s, StringIndexerModel)])
    true = vector_to_array("probability")[labels.index("true")] if "true" in labels else F.lit(0.0)
    scored = features.transform(reports).withColumn("_ge_true", true)
    predicted = F.when(F.col("_ge_true") > 0.5, "true").otherwise("false")
    return scored.select(*reports.columns, predicted.alias("predicted"), F.col("_ge_true").alias("probability"))


def without_outcome(reports: DataFrame) -> DataFrame:
    """Reports with both texts whose arrest label is missing or is not exactly ``true`` or ``false``."""
    return reports.where(~is_valid_label("arrest") & F.col("primary_type").isNotNull() & F.col("description").isNotNull()).select(
        "id", "primary_type", "description", "arrest")


def predict_missing_arrests(spark: SparkSession, folder: str) -> DataFrame:
    """Likely outcomes of the reports without a usable arrest label, by the tuned model as saved and loaded again."""
    path = work_path(spark, "arrest_model")
    save_model(tuned_run(spark, folder).best, path)
    return score_reports(without_outcome(T.crime_reports(spark, folder)), PipelineModel.load(path))


def arrest_tuning_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Validation area under the ROC curve of each of the 16 settings."""
    run = tuned_run(spark, folder)
    rows = [(int(a), int(b), int(c), float(d), float(m)) for (a, b, c, d), m in zip(run.settings, run.validation_auc)]
    return spark.createDataFrame(
        rows, "type_features int, desc_features int, max_iter int, reg_param double, validation_auc double"
    )


def arrest_model_single_fit(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    """One fit with the default settings, scored on the held-out rows."""
    # Both parts of the split read the rows; without this each would tag them anew.
    usable = saved(usable_rows(tagged_incidents(spark, folder)), "labelled-reports")
    train, test = split_rows(usable, seed)
    model = fit_cases(weighted_cases(train))
    return weighted_metrics(confusion_matrix(model.transform(test)))


def arrest_label_index(spark: SparkSession, folder: str) -> DataFrame:
    """Arrest label texts with their row counts and class indices by frequency."""
    t = tagged_incidents(spark, folder)
    return label_index(t.where(is_valid_label("arrest")).select(F.col("arrest").cast("string").alias("arrest")))


def term_features(values: DataFrame, column: str, features: int = DEFAULT_FEATURES) -> DataFrame:
    """Hashed term counts of each text as ascending ``buckets`` and matching ``counts``."""
    tok = Tokenizer(inputCol=column, outputCol="_ge_tokens")
    tf = HashingTF(inputCol="_ge_tokens", outputCol="_ge_tf", numFeatures=features)
    hashed = tf.transform(tok.transform(values))
    pairs = F.filter(
        F.transform(vector_to_array("_ge_tf"), lambda v, i: F.struct(i.alias("b"), v.alias("c"))),
        lambda s: s["c"] != 0,
    )
    return hashed.select(
        column,
        F.transform(pairs, lambda s: s["b"]).alias("buckets"),
        F.transform(pairs, lambda s: s["c"]).alias("counts"),
    )


def arrest_term_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed term counts of every distinct offence type and description text."""
    r = T.crime_reports(spark, folder)
    types = r.select(F.col("primary_type").alias("value")).where(F.col("value").isNotNull()).distinct()
    descs = r.select(F.col("description").alias("value")).where(F.col("value").isNotNull()).distinct()
    return term_features(types, "value").select(F.lit("type").alias("field"), "*").unionByName(
        term_features(descs, "value").select(F.lit("description").alias("field"), "*")
    )


def type_majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics of predicting each offence type's majority arrest value ('false' on ties)."""
    rows = tagged_incidents(spark, folder).where(is_valid_label("arrest"))
    per_type = rows.groupBy("primary_type").agg(
        F.sum((F.col("arrest") == "true").cast("long")).alias("n_true"),
        F.sum((F.col("arrest") == "false").cast("long")).alias("n_false"),
    )
    guess = F.when(F.col("n_true") > F.col("n_false"), F.lit(1.0)).otherwise(F.lit(0.0))
    confusion = per_type.select(
        F.explode(
            F.array(
                F.struct(F.lit(1.0).alias("label"), guess.alias("prediction"), F.col("n_true").alias("rows")),
                F.struct(F.lit(0.0).alias("label"), guess.alias("prediction"), F.col("n_false").alias("rows")),
            )
        ).alias("c")
    ).select("c.*").where(F.col("rows") > 0)
    grouped = confusion.groupBy("label", "prediction").agg(F.sum("rows").alias("rows"))
    return weighted_metrics(grouped)
