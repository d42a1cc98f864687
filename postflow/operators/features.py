"""The model corpus, frequency indexes and feature definitions.

The corpus is the post store with the flag normalised, split by the MD5
rule on post id, and rows unusable for a feature set left out. Channel and
flag are numbered by descending frequency over the training split of the
store (ties in binary order, 0 the most frequent) -- the same numbering for
every model and for the category index report, so a predicted index always
decodes to the label the report shows. Test rows whose channel or flag
never occurs in the training split are left out, since no index exists for
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.functions.flags import normalize_flag
from postflow.operators.embedding import EMBEDDING_DIM
from postflow.operators.sampling import with_split

CHANNEL = "subreddit_name"
FLAG = "is_nsfw"
EMBEDDING = "post_text_embedding"
COUNTERS = ["num_votes", "num_comments", "num_shares"]
FEATURE_SETS = ("tabular", "text")

# SQL for each named feature, evaluated by the pipeline's SQL stage.
# Indexes enter as plain numbers (adding 0.0 drops the nominal metadata, so
# trees treat them like any other number).
FEATURE_SQL = {
    "f_channel": "channel_index + 0.0",
    "f_flag": "flag_index + 0.0",
    "f_flag_true": "CASE WHEN is_nsfw = 'True' THEN 1.0 ELSE 0.0 END",
    "f_post_length": "CAST(post_length AS DOUBLE)",
    "f_num_votes": "CAST(num_votes AS DOUBLE)",
    "f_num_comments": "CAST(num_comments AS DOUBLE)",
    "f_num_shares": "CAST(num_shares AS DOUBLE)",
}


def embedding_features(dim: int = EMBEDDING_DIM) -> list[str]:
    return [f"f_e{i}" for i in range(dim)]


def feature_sql(name: str) -> str:
    if name.startswith("f_e"):
        return f"{EMBEDDING}[{int(name[3:])}]"
    return FEATURE_SQL[name]


# Features of every (task, feature set), in assembly order.
_BASE = {
    ("length", "tabular"): ["f_channel", "f_flag_true", "f_num_votes", "f_num_comments", "f_num_shares"],
    ("length", "text"): ["f_channel", "f_num_votes", "f_flag", "f_num_comments", "f_num_shares"],
    ("flag", "tabular"): ["f_channel", "f_post_length", "f_num_votes", "f_num_comments", "f_num_shares"],
    ("flag", "text"): ["f_channel", "f_post_length", "f_num_votes", "f_num_comments", "f_num_shares"],
    ("channel", "tabular"): ["f_flag_true", "f_post_length", "f_num_votes", "f_num_comments", "f_num_shares"],
    ("channel", "text"): ["f_flag", "f_post_length", "f_num_votes", "f_num_comments", "f_num_shares"],
}


def feature_names(task: str, features: str, dim: int = EMBEDDING_DIM) -> list[str]:
    names = list(_BASE[(task, features)])
    if features == "text":
        names += embedding_features(dim)
    return names


def split_store(store: DataFrame) -> DataFrame:
    """All store rows with the flag normalised and the split attached."""
    return with_split(
        store.select(
            "_id", "post_id", CHANNEL, normalize_flag(FLAG).alias(FLAG), "post_length", *COUNTERS, EMBEDDING
        )
    )


def usable_rows(rows: DataFrame, features: str = "tabular", dim: int = EMBEDDING_DIM) -> DataFrame:
    """Rows a feature set can learn from: a flag, and for text a full-width vector."""
    if features not in FEATURE_SETS:
        raise ValueError(f"features must be one of {FEATURE_SETS}")
    rows = rows.where(F.col(FLAG).isNotNull())
    if features == "text":
        rows = rows.where(F.col(EMBEDDING).isNotNull() & (F.size(EMBEDDING) == dim))
    return rows


def model_corpus(store: DataFrame, features: str = "tabular", dim: int = EMBEDDING_DIM) -> DataFrame:
    """Store rows usable by a feature set, with the normalised flag and the split."""
    return usable_rows(split_store(store), features, dim)


def frequency_index(train: DataFrame, column: str) -> DataFrame:
    """``label, frequency, idx``: values by descending training frequency, ties by value.

    The ranking window runs over the distinct values only.
    """
    counts = train.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("label")).agg(
        F.count(F.lit(1)).alias("frequency")
    )
    idx = F.row_number().over(Window.orderBy(F.desc("frequency"), F.asc("label"))) - 1
    return counts.select("label", "frequency", idx.cast("int").alias("idx"))


def drop_unseen(test: DataFrame, train: DataFrame, columns: list[str]) -> DataFrame:
    """Test rows whose values in ``columns`` all occur among the training rows."""
    for c in columns:
        test = test.join(train.select(c).distinct(), c, "left_semi")
    return test
