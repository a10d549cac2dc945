"""Count duplicates so that heavily duplicated texts are not overweighted in training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from roadflow.llm.neardup.simhash import find_near_duplicate_groups
from roadflow.operators.joins import broadcast_if_small, skew_safe_join, salted_join
from roadflow.runtime import checkpoint


def with_labels_and_duplicate_counts(
    texts_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Add ``toxic`` from ``labels_df``, which has one row per ``doc_id``, and a ``copies`` column.

    ``copies`` is the number of rows in the text's group of exact and near duplicates, including
    the row itself. Labelled and unlabelled rows are counted separately, so that unlabelled
    duplicates do not dilute a label's weight.
    """
    is_labelled = col("toxic").isNotNull().alias("labelled")
    groups_df = find_near_duplicate_groups(texts_df).join(labels_df, "doc_id", "left")
    text_counts_df = checkpoint(
        groups_df.groupBy("label", is_labelled, "text_hash").count()
    )
    group_sizes_df = text_counts_df.groupBy("label", "labelled").agg(
        count("*").alias("members"), F.sum("count").alias("copies")
    )
    duplicates_df = salted_join(
        text_counts_df,
        group_sizes_df.filter(col("copies") > 1),
        ["label", "labelled"],
        "members",
    )

    join_keys = ["text_hash", "labelled"]
    result_df = texts_df.join(labels_df, "doc_id", "left")
    result_df = result_df.select("*", xxhash64("text").alias("text_hash"), is_labelled)
    result_df = skew_safe_join(
        result_df,
        broadcast_if_small(duplicates_df.select(*join_keys, "copies")),
        join_keys,
        "left",
    )
    return result_df.drop(*join_keys).fillna({"copies": 1})
