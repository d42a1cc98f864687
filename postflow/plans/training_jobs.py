"""Training, comparison, persistence and decoding of the post models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.flags import normalize_flag
from postflow.operators import metrics
from postflow.operators.features import CHANNEL, FLAG, drop_unseen, frequency_index, split_store, usable_rows
from postflow.operators.models import FittedModel, ModelSpec, feature_stages, fit_indexers, fit_model
from postflow.operators.sampling import class_balance, with_split
from postflow.plans.store_jobs import summarize
from postflow.sources.tables import read_table
from postflow.workspace import new_run_dir, workspace_root

CLASSIFIERS = ("logistic", "tree", "forest")
RESULT_SCHEMA = "task string, model string, metric string, value double, train_rows bigint, test_rows bigint"
RESULT_BY_FEATURES_SCHEMA = (
    "task string, features string, model string, metric string, value double, train_rows bigint, test_rows bigint"
)


@dataclass
class Corpus:
    """A persisted split: training rows, usable test rows and their counts."""

    train: DataFrame
    test: DataFrame
    train_rows: int
    test_rows: int
    index_rows: DataFrame
    indexers: dict


class Fits:
    """The corpora and models of one job over one store, each prepared at most once.

    ``store`` replaces the landed post store where a job changes it first.

    A job makes its own, so it always sees the store as it is now, and
    releases the cached splits when it is done; what it returned is then read
    from the checkpoint.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, store: DataFrame | None = None):
        self.spark = spark
        self.store = store if store is not None else read_table(spark, tables_dir, "post_store")
        self._corpora: dict[str, Corpus] = {}
        self._models: dict[ModelSpec, FittedModel] = {}

    def __enter__(self) -> Fits:
        return self

    def __exit__(self, *_) -> None:
        for corpus in self._corpora.values():
            corpus.train.unpersist()
            corpus.test.unpersist()

    def corpus(self, features: str) -> Corpus:
        if features not in self._corpora:
            self._corpora[features] = prepare_corpus(self.store, features)
        return self._corpora[features]

    def model(self, spec: ModelSpec) -> tuple[FittedModel, Corpus]:
        corpus = self.corpus(spec.features)
        if spec not in self._models:
            self._models[spec] = fit_model(spec, corpus.train, indexers=corpus.indexers)
        return self._models[spec], corpus


def prepare_corpus(posts: DataFrame, features: str = "tabular") -> Corpus:
    """Normalise, split and filter the store once, checkpoint it, and cache both sides.

    The checkpoint (in the session's shared checkpoint folder) cuts the
    lineage, so every later fit reads the same split and a lost executor
    recomputes from the checkpoint, not from the raw store. Without text
    features the stored vectors are not read.
    """
    workspace_root(posts.sparkSession)
    store = split_store(posts)
    if features == "tabular":
        store = store.drop("post_text_embedding")
    base = store.checkpoint(eager=True)
    index_rows = base.where(F.col("split") == "train").select(CHANNEL, FLAG)
    corpus = usable_rows(base, features)
    train = corpus.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    test = drop_unseen(corpus.where(F.col("split") == "test"), index_rows, [CHANNEL, FLAG]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    return Corpus(train, test, train.count(), test.count(), index_rows, fit_indexers(index_rows))


def fitted_model(spark: SparkSession, tables_dir: str, spec: ModelSpec) -> tuple[FittedModel, Corpus]:
    """One model fitted on the store as it is now, with its corpus."""
    with Fits(spark, tables_dir) as fits:
        return fits.model(spec)


def score_value(model: FittedModel, corpus: Corpus) -> float:
    """Test RMSE (length) or test weighted F1 (classifiers)."""
    from postflow.operators.models import with_label

    scored = model.transform(with_label(corpus.test, model.spec, model.label_indexer))
    if model.spec.task == "length":
        return float(metrics.rmse(scored).first()["value"])
    return metrics.weighted_f1_of(metrics.confusion_counts(scored))


def evaluate(fits: Fits, spec: ModelSpec) -> tuple:
    model, corpus = fits.model(spec)
    return (spec.task, spec.kind, spec.metric, score_value(model, corpus), corpus.train_rows, corpus.test_rows)


def _single(spark: SparkSession, tables_dir: str, spec: ModelSpec) -> DataFrame:
    with Fits(spark, tables_dir) as fits:
        return spark.createDataFrame([evaluate(fits, spec)], RESULT_SCHEMA)


def length_regression_tabular(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear least squares of post length on channel index, flag and counters; test RMSE."""
    return _single(spark, tables_dir, ModelSpec("length", "tabular", "linear"))


def length_regression_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear least squares of post length on indexes, counters and the text vector; test RMSE."""
    return _single(spark, tables_dir, ModelSpec("length", "text", "linear"))


def flag_classifier_tabular(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression of the flag on channel, length and counters; test weighted F1."""
    return _single(spark, tables_dir, ModelSpec("flag", "tabular", "logistic"))


def flag_classifier_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression of the flag index on channel, length, counters and text vector."""
    return _single(spark, tables_dir, ModelSpec("flag", "text", "logistic"))


def channel_classifier_tabular(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial logistic regression of the channel on flag, length and counters."""
    return _single(spark, tables_dir, ModelSpec("channel", "tabular", "logistic"))


def channel_classifier_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial logistic regression of the channel on flag index, length, counters and text vector."""
    return _single(spark, tables_dir, ModelSpec("channel", "text", "logistic"))


def _by_features(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    rows = []
    with Fits(spark, tables_dir) as fits:
        for features in ("tabular", "text"):
            for task in ("flag", "channel"):
                t, m, metric, value, ntr, nte = evaluate(fits, ModelSpec(task, features, kind))
                rows.append((t, features, m, metric, value, ntr, nte))
    return spark.createDataFrame(rows, RESULT_BY_FEATURES_SCHEMA)


def decision_tree_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag and channel decision trees (depth 5, 32 bins, Gini) on both feature sets."""
    return _by_features(spark, tables_dir, "tree")


def random_forest_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag and channel random forests (20 trees, depth 5) on both feature sets."""
    return _by_features(spark, tables_dir, "forest")


def comparison_specs(features: str) -> list[ModelSpec]:
    specs = [ModelSpec("length", features, "linear")]
    specs += [ModelSpec(task, features, kind) for task in ("flag", "channel") for kind in CLASSIFIERS]
    return specs


def model_comparison(spark: SparkSession, tables_dir: str, features: str = "tabular") -> DataFrame:
    """Seven fits on one persisted split: a metrics table."""
    with Fits(spark, tables_dir) as fits:
        return _comparison(fits, features)


def _comparison(fits: Fits, features: str) -> DataFrame:
    return fits.spark.createDataFrame([evaluate(fits, s) for s in comparison_specs(features)], RESULT_SCHEMA)


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 of always predicting the most frequent training label, per task.

    The floor every classifier is held to. Rows with a null flag are left out.
    """
    split = with_split(read_table(spark, tables_dir, "post_store").select("post_id", CHANNEL, normalize_flag(FLAG).alias(FLAG)))
    split = split.where(F.col(FLAG).isNotNull())
    out = None
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    for task, column in (("flag", FLAG), ("channel", CHANNEL)):
        # Scalar subqueries: the majority label and the test size, each one value.
        majority = frequency_index(train, column).where(F.col("idx") == 0).select("label").scalar()
        scored = test.select(F.col(column).alias("label"), majority.alias("prediction"))
        part = metrics.weighted_f1(scored).select(
            F.lit(task).alias("task"),
            majority.alias("majority_label"),
            test.select(F.count(F.lit(1))).scalar().alias("test_rows"),
            "value",
        )
        out = part if out is None else out.unionByName(part)
    return out


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel and flag values numbered by descending frequency in the training split."""
    split = with_split(read_table(spark, tables_dir, "post_store").select("post_id", CHANNEL, normalize_flag(FLAG).alias(FLAG)))
    train = split.where(F.col("split") == "train")
    parts = [
        frequency_index(train, c).select(F.lit(c).alias("column"), "label", "frequency", "idx") for c in (CHANNEL, FLAG)
    ]
    return parts[0].unionByName(parts[1])


def feature_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 55-wide feature vector of the text length model for every training row, exploded; no model is fitted."""
    with Fits(spark, tables_dir) as fits:
        corpus = fits.corpus("text")
    stages = feature_stages(TEXT_MODELS["length"], corpus.indexers)
    assembled = PipelineModel(stages=stages).transform(corpus.train)
    return assembled.select("_id", F.posexplode(vector_to_array("features")).alias("position", "value")).select(
        "_id", F.col("position").cast("int").alias("position"), "value"
    )


TEXT_MODELS = {
    "length": ModelSpec("length", "text", "linear"),
    "flag": ModelSpec("flag", "text", "logistic"),
    "channel": ModelSpec("channel", "text", "logistic"),
}


def save_text_models(fits: Fits, path: str, overwrite: bool = False) -> dict[str, str]:
    """Save the job's three text models, each under ``path/<name>``."""
    out = {}
    for name, spec in TEXT_MODELS.items():
        model, _ = fits.model(spec)
        model.save(f"{path}/{name}", overwrite=overwrite)
        out[name] = f"{path}/{name}"
    return out


def load_text_models(path: str) -> dict[str, FittedModel]:
    """Load the three saved text models from ``path``; a job does this once."""
    return {name: FittedModel.load(f"{path}/{name}", spec) for name, spec in TEXT_MODELS.items()}


def saved_text_models(spark: SparkSession, tables_dir: str) -> str:
    """A fresh folder with the three text models fitted on the store as it is now."""
    path = f"{new_run_dir(spark, 'text_models')}/models"
    with Fits(spark, tables_dir) as fits:
        save_text_models(fits, path)
    return path


def text_model_training_run(spark: SparkSession, tables_dir: str, models_dir: str | None = None, overwrite: bool = False) -> DataFrame:
    """The whole training run on text features.

    Records the store's schema and row count, writes the class balance per
    split, fits the seven models on one persisted split, saves the linear
    length and logistic flag and channel models (refusing to overwrite an
    existing folder unless asked), and returns the metrics table.
    """
    run = new_run_dir(spark, "text_model_training_run")
    store = read_table(spark, tables_dir, "post_store")
    summarize(store).write.parquet(f"{run}/store_summary")
    class_balance(with_split(store)).write.parquet(f"{run}/class_balance")
    with Fits(spark, tables_dir) as fits:
        result = _comparison(fits, "text")
        save_text_models(fits, models_dir or f"{run}/models", overwrite=overwrite)
    result.write.parquet(f"{run}/metrics")
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{run}/metrics")


def _prediction_string(task: str) -> F.Column:
    return F.col("prediction").cast("string") if task == "length" else F.col("predicted_label")


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the three text models, load them back, and score the test split with both copies."""
    run = new_run_dir(spark, "model_save_load")
    fits = Fits(spark, tables_dir)
    with fits:
        save_text_models(fits, f"{run}/models")
    loaded = load_text_models(f"{run}/models")
    out = None
    for name, spec in TEXT_MODELS.items():
        model, corpus = fits.model(spec)
        test = corpus.test.drop("split")
        a = model.predict(test).select("_id", _prediction_string(spec.task).alias("prediction"))
        b = loaded[name].predict(test).select("_id", _prediction_string(spec.task).alias("reloaded"))
        part = a.join(b, "_id").select(F.lit(name).alias("model"), "_id", "prediction", "reloaded")
        out = part if out is None else out.unionByName(part)
    return out


def label_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class indexes of the text flag and channel models with their decoded labels."""
    out = None
    with Fits(spark, tables_dir) as fits:
        fitted = {name: fits.model(TEXT_MODELS[name]) for name in ("flag", "channel")}
    for name, (model, corpus) in fitted.items():
        part = model.predict(corpus.test).select(
            F.lit(name).alias("task"), "_id", F.col("prediction").cast("int").alias("predicted_index"), "predicted_label"
        )
        out = part if out is None else out.unionByName(part)
    return out


def weighted_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority-label baseline weighted F1 per classification task."""
    return majority_baseline(spark, tables_dir)


# Reference SQL (DuckDB, over the tables registered as views under their
# names) for the jobs above whose result SQL can state exactly.

_CORPUS_SQL = """
WITH s AS (
  SELECT post_id, subreddit_name,
         CASE WHEN is_nsfw IN ('N', 'false') THEN 'False' WHEN is_nsfw IN ('Y', 'true') THEN 'True' ELSE is_nsfw END
           AS is_nsfw,
         CASE WHEN CAST(concat('0x', substr(md5(concat('1234:', post_id)), 1, 8)) AS BIGINT) < 3221225472
              THEN 'train' ELSE 'test' END AS split
  FROM post_store)
"""

CATEGORY_INDEX_SQL = _CORPUS_SQL + """,
f AS (SELECT 'subreddit_name' AS "column", subreddit_name AS label, count(*) AS frequency
      FROM s WHERE split = 'train' AND subreddit_name IS NOT NULL GROUP BY 2
      UNION ALL
      SELECT 'is_nsfw', is_nsfw, count(*) FROM s WHERE split = 'train' AND is_nsfw IS NOT NULL GROUP BY 2)
SELECT "column", label, CAST(frequency AS BIGINT) AS frequency,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY frequency DESC, label) - 1 AS INTEGER) AS idx
FROM f
"""

WEIGHTED_F1_SQL = _CORPUS_SQL + """,
c AS (SELECT * FROM s WHERE is_nsfw IS NOT NULL),
lab AS (SELECT 'flag' AS task, is_nsfw AS label, split FROM c
        UNION ALL SELECT 'channel', subreddit_name, split FROM c),
maj AS (SELECT task, label AS majority_label FROM (
          SELECT task, label, row_number() OVER (PARTITION BY task ORDER BY count(*) DESC, label) AS r
          FROM lab WHERE split = 'train' GROUP BY task, label) WHERE r = 1),
t AS (SELECT task, count(*) AS n, count(*) FILTER (WHERE label = majority_label) AS s
      FROM lab JOIN maj USING (task) WHERE split = 'test' GROUP BY task)
SELECT maj.task, maj.majority_label, CAST(t.n AS BIGINT) AS test_rows,
       (t.s * 1.0 / t.n) * 2.0 * t.s / (t.s + t.n) AS value
FROM maj JOIN t USING (task)
"""
