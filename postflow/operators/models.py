"""Pipelines that predict a post's length, content flag and channel.

Each fitted model is a :class:`FittedModel`: a Spark ``PipelineModel`` of
feature stages (frequency indexers for channel and flag, one SQL stage that
turns columns into plain numeric features, a ``VectorAssembler``) and the
estimator, plus -- for categorical labels -- the label indexer used to
decode predicted indexes back to labels. Labels are built outside the
pipeline, so a saved model scores rows that have no label column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.embedding import EMBEDDING_DIM
from postflow.operators.features import CHANNEL, FLAG, feature_names, feature_sql

SEED = 1234
TASKS = ("length", "flag", "channel")
MODEL_KINDS = ("linear", "logistic", "tree", "forest")


@dataclass(frozen=True)
class ModelSpec:
    """Which model to fit: task, feature set and model kind."""

    task: str
    features: str = "tabular"
    kind: str = "logistic"
    dim: int = EMBEDDING_DIM

    def __post_init__(self):
        if self.task not in TASKS or self.kind not in MODEL_KINDS:
            raise ValueError(f"unknown model {self}")
        if (self.task == "length") != (self.kind == "linear"):
            raise ValueError("length is fitted by the linear model, flag and channel by classifiers")

    @property
    def feature_columns(self) -> list[str]:
        return feature_names(self.task, self.features, self.dim)

    @property
    def label_source(self) -> str | None:
        """The column whose index is the label (None for numeric labels)."""
        if self.task == "channel":
            return CHANNEL
        if self.task == "flag" and self.features == "text":
            return FLAG
        return None

    @property
    def metric(self) -> str:
        return "rmse" if self.task == "length" else "weighted_f1"


def _estimator(spec: ModelSpec):
    common = dict(featuresCol="features", labelCol="label", predictionCol="prediction")
    if spec.kind == "linear":
        return LinearRegression(solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True, **common)
    if spec.kind == "logistic":
        family = "multinomial" if spec.task == "channel" else "auto"
        return LogisticRegression(regParam=0.0, elasticNetParam=0.0, maxIter=100, fitIntercept=True, family=family, **common)
    if spec.kind == "tree":
        return DecisionTreeClassifier(maxDepth=5, maxBins=32, impurity="gini", seed=SEED, **common)
    return RandomForestClassifier(numTrees=20, maxDepth=5, maxBins=32, impurity="gini", seed=SEED, **common)


def fit_indexer(train: DataFrame, column: str, output: str) -> StringIndexerModel:
    """Index a column by descending training frequency, ties alphabetical (binary for ASCII)."""
    return StringIndexer(inputCol=column, outputCol=output, stringOrderType="frequencyDesc").fit(train)


def feature_stages(spec: ModelSpec, indexers: dict[str, StringIndexerModel]) -> list:
    """Indexers the features need, the SQL feature stage and the assembler."""
    cols = spec.feature_columns
    stages = []
    if "f_channel" in cols:
        stages.append(indexers["channel_index"])
    if "f_flag" in cols:
        stages.append(indexers["flag_index"])
    select = ", ".join(f"{feature_sql(c)} AS {c}" for c in cols)
    stages.append(SQLTransformer(statement=f"SELECT *, {select} FROM __THIS__"))
    stages.append(VectorAssembler(inputCols=cols, outputCol="features"))
    return stages


def with_label(df: DataFrame, spec: ModelSpec, label_indexer: StringIndexerModel | None) -> DataFrame:
    if spec.task == "length":
        return df.withColumn("label", F.col("post_length").cast("double"))
    if label_indexer is not None:
        return label_indexer.transform(df)
    return df.withColumn("label", F.when(F.col(FLAG) == "True", 1.0).otherwise(0.0))


@dataclass
class FittedModel:
    spec: ModelSpec
    pipeline: PipelineModel
    label_indexer: StringIndexerModel | None

    @property
    def labels(self) -> list[str] | None:
        return list(self.label_indexer.labels) if self.label_indexer is not None else None

    def indexer_labels(self, column: str) -> list[str] | None:
        """Values a feature indexer knows (None when the model does not index ``column``)."""
        for stage in self.pipeline.stages:
            if isinstance(stage, StringIndexerModel) and stage.getInputCol() == column:
                return list(stage.labels)
        return None

    def transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df)

    def predict(self, df: DataFrame) -> DataFrame:
        """Predictions with ``predicted_label`` decoded (the number itself for length)."""
        out = self.transform(df)
        if self.labels is not None:
            return IndexToString(inputCol="prediction", outputCol="predicted_label", labels=self.labels).transform(out)
        if self.spec.task == "flag":
            return out.withColumn("predicted_label", F.when(F.col("prediction") == 1.0, "True").otherwise("False"))
        return out.withColumn("predicted_label", F.col("prediction").cast("string"))

    def save(self, path: str, overwrite: bool = False) -> None:
        """Save the pipeline (and label indexer); refuses an existing folder unless ``overwrite``."""
        w = self.pipeline.write()
        (w.overwrite() if overwrite else w).save(f"{path}/pipeline")
        if self.label_indexer is not None:
            lw = self.label_indexer.write()
            (lw.overwrite() if overwrite else lw).save(f"{path}/label_index")

    @staticmethod
    def load(path: str, spec: ModelSpec) -> FittedModel:
        pipeline = PipelineModel.load(f"{path}/pipeline")
        label = StringIndexerModel.load(f"{path}/label_index") if spec.label_source else None
        return FittedModel(spec, pipeline, label)


def fit_indexers(index_rows: DataFrame) -> dict[str, StringIndexerModel]:
    """The channel and flag indexers, fitted once: one pass per column over ``index_rows``."""
    channel = fit_indexer(index_rows, CHANNEL, "channel_index")
    flag = fit_indexer(index_rows, FLAG, "flag_index")
    return {
        "channel_index": channel,
        "flag_index": flag,
        "channel_label": channel.copy().setOutputCol("label"),
        "flag_label": flag.copy().setOutputCol("label"),
    }


def fit_model(
    spec: ModelSpec,
    train: DataFrame,
    index_rows: DataFrame | None = None,
    indexers: dict[str, StringIndexerModel] | None = None,
) -> FittedModel:
    """Fit (or reuse) the indexers of ``index_rows`` (default: the training rows), then the pipeline."""
    if indexers is None:
        indexers = fit_indexers(index_rows if index_rows is not None else train)
    label_indexer = None
    if spec.label_source == CHANNEL:
        label_indexer = indexers["channel_label"]
    elif spec.label_source == FLAG:
        label_indexer = indexers["flag_label"]
    stages = feature_stages(spec, indexers) + [_estimator(spec)]
    pipeline = Pipeline(stages=stages).fit(with_label(train, spec, label_indexer))
    return FittedModel(spec, pipeline, label_indexer)
