"""How far the error of the length model varies from fold to fold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.operators.cross_validation import fold_products, held_out_error
from postflow.operators.embedding import EMBEDDING_DIM
from postflow.operators.features import CHANNEL, EMBEDDING, FLAG, feature_names, feature_sql, frequency_index, split_store, usable_rows
from postflow.operators.sampling import SPLIT_SEED
from postflow.sources.tables import read_table

FOLDS = 5


def fold_rows(store: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``fold, values``: an intercept, the features of the length model with text vectors, and the length of each usable post.

    The fold depends on the post id alone, so all copies of a post share it.
    """
    posts = usable_rows(split_store(store), "text")
    for column, index in ((CHANNEL, "channel_index"), (FLAG, "flag_index")):
        places = frequency_index(posts, column).select(F.col("label").alias(column), F.col("idx").alias(index))
        posts = posts.join(places, column)
    head = F.conv(F.substring(F.md5(F.concat(F.lit(f"{SPLIT_SEED}:"), "post_id")), 1, 8), 16, 10).cast("long")
    plain = [F.expr(feature_sql(name)) for name in feature_names("length", "text", dim=0)]
    values = F.concat(F.array(F.lit(1.0), *plain), EMBEDDING, F.array(F.col("post_length").cast("double")))
    return posts.select((head % folds).cast("int").alias("fold"), values.alias("values"))


def grouped_cross_validation(spark: SparkSession, tables_dir: str, folds: int = FOLDS) -> DataFrame:
    """RMSE of the length model on each fold when fitted on the others, with text vectors and without."""
    products = fold_products(fold_rows(read_table(spark, tables_dir, "post_store"), folds), len(feature_names("length", "text")) + 2)
    sizes = {"text": len(feature_names("length", "text")), "tabular": len(feature_names("length", "text")) - EMBEDDING_DIM}
    results = [(name, fold, *held_out_error(products, fold, size)) for name, size in sizes.items() for fold in sorted(products)]
    return spark.createDataFrame(results, "features string, fold int, rmse double, train_rows bigint, test_rows bigint")
