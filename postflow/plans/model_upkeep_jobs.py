"""Keeping saved models right: promotion, checks on new posts, and changes of the word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.flags import normalize_flag
from postflow.functions.text import full_text
from postflow.operators import metrics
from postflow.operators.embedding import EMBEDDING_DIM, embed
from postflow.operators.features import CHANNEL, EMBEDDING, FLAG
from postflow.operators.feed import latest_records
from postflow.operators.models import FittedModel, ModelSpec
from postflow.operators.records import post_record_columns
from postflow.plans.training_jobs import (
    CLASSIFIERS,
    TEXT_MODELS,
    Fits,
    evaluate,
    load_text_models,
    save_text_models,
    saved_text_models,
    score_value,
)
from postflow.sources.stores import write_version
from postflow.sources.tables import read_table
from postflow.workspace import new_run_dir, workspace_root

_DAY = 86400


def classifier_promotion(
    spark: SparkSession, tables_dir: str, keep: str = "best", models_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Compare the text classifiers of each task, save one, and score the saved one again.

    ``keep`` names the kind to save (``logistic``, ``tree`` or ``forest``);
    ``best`` saves the one with the greatest test F1, the first in that order
    on a tie. Saved models are only replaced with ``overwrite``.
    """
    if keep not in ("best", *CLASSIFIERS):
        raise ValueError(f"keep must be 'best' or one of {CLASSIFIERS}")
    models_dir = models_dir or f"{new_run_dir(spark, 'classifier_promotion')}/models"
    rows = []
    with Fits(spark, tables_dir) as fits:
        for task in ("flag", "channel"):
            specs = {kind: ModelSpec(task, "text", kind) for kind in CLASSIFIERS}
            values = {kind: score_value(*fits.model(spec)) for kind, spec in specs.items()}
            chosen = max(CLASSIFIERS, key=values.get) if keep == "best" else keep
            model, corpus = fits.model(specs[chosen])
            model.save(f"{models_dir}/{task}", overwrite=overwrite)
            reloaded = score_value(FittedModel.load(f"{models_dir}/{task}", specs[chosen]), corpus)
            rows += [(task, k, v, k == chosen, reloaded if k == chosen else None) for k, v in values.items()]
    return spark.createDataFrame(rows, "task string, model string, value double, saved boolean, reloaded_value double")


def _landed_posts(feed: DataFrame, vocab: DataFrame) -> DataFrame:
    """The latest record of every landed post as model input, with its vector and the week it was created in."""
    embedded = embed(latest_records(feed), ["id"], full_text("title", "selftext"), vocab, out="_vector")
    days = F.floor(F.col("post_timestamp") / _DAY).cast("int")
    monday = F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))  # day 0 was a Thursday
    return embedded.select(*post_record_columns(F.col("_vector"), flag_as_string=True)).select(
        monday.alias("week_start"), CHANNEL, normalize_flag(FLAG).alias(FLAG), "post_length",
        "num_votes", "num_comments", "num_shares", EMBEDDING,
    )


def feed_model_monitoring(spark: SparkSession, tables_dir: str, models_dir: str | None = None) -> DataFrame:
    """Score of the saved text models on landed posts, week by week (Monday to Sunday, UTC).

    Posts whose channel or flag the models have not seen, or without a
    vector, are skipped and counted. Without ``models_dir`` the models are
    fitted on the post store and saved first.
    """
    models = load_text_models(models_dir or saved_text_models(spark, tables_dir))
    workspace_root(spark)
    posts = _landed_posts(read_table(spark, tables_dir, "submission_feed"), read_table(spark, tables_dir, "word_vectors"))
    known = [F.col(c).isin(*models["length"].indexer_labels(c)) for c in (CHANNEL, FLAG)]
    usable = F.coalesce(known[0] & known[1] & F.col(EMBEDDING).isNotNull(), F.lit(False))
    posts = posts.withColumn("usable", usable).checkpoint()
    weeks = posts.groupBy("week_start").agg(F.count_if("usable").alias("posts"), F.count_if(~F.col("usable")).alias("skipped"))
    truth = {"length": "post_length", "flag": FLAG, "channel": CHANNEL}
    out = None
    for task, model in models.items():
        scored = model.predict(posts.where("usable"))
        if task == "length":
            values = metrics.rmse(scored, truth[task], "prediction", by=("week_start",))
        else:
            values = metrics.weighted_f1(scored, truth[task], "predicted_label", by=("week_start",))
        part = weeks.join(values, "week_start", "left").select(
            "week_start", F.lit(task).alias("task"), F.lit(model.spec.metric).alias("metric"), "value", "posts", "skipped"
        )
        out = part if out is None else out.unionByName(part)
    return out


def vector_set_migration(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, models_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Move the post store to the current word vectors and compare the text models on old and new vectors.

    Every document is embedded anew and the store written to ``store_dir`` as
    a new version. The three text models are fitted on each set of vectors,
    over the documents that have both; those on current vectors are saved.
    """
    run = new_run_dir(spark, "vector_set_migration")
    store = read_table(spark, tables_dir, "post_store")
    text = full_text("post_title", "post_text")
    keyed = store.withColumn("_text_key", F.unhex(F.sha2(text, 256)))
    both = embed(keyed, ["_text_key"], text, read_table(spark, tables_dir, "word_vectors"), out="_current").drop("_text_key").checkpoint()
    write_version(both.withColumn(EMBEDDING, F.col("_current")).select(*store.columns), store_dir or f"{run}/post_store")

    has_both = (F.size(EMBEDDING) == EMBEDDING_DIM) & F.col("_current").isNotNull()
    rows = []
    for vectors, column in (("stored", EMBEDDING), ("current", "_current")):
        with Fits(spark, tables_dir, both.withColumn(EMBEDDING, F.when(has_both, F.col(column)))) as fits:
            for spec in TEXT_MODELS.values():
                task, _, metric, value, train_rows, test_rows = evaluate(fits, spec)
                rows.append((vectors, task, metric, value, train_rows, test_rows))
            if vectors == "current":
                save_text_models(fits, models_dir or f"{run}/models", overwrite=overwrite)
    return spark.createDataFrame(
        rows, "vectors string, task string, metric string, value double, train_rows bigint, test_rows bigint"
    )
