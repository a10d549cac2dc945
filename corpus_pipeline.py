"""Convert raw documents into packed training sequences in five stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage is a function of ``(spark, docs_df, sf_dir)``. All but the last preserve their input
columns. Each result is written as Parquet to the shared directory before the next stage reads it.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from roadflow.llm.neardup.simhash import drop_near_duplicates
from roadflow.llm.quality import drop_low_quality
from roadflow.llm.queries import BYTE_TOKENIZER, training_labels
from roadflow.llm.repeats.removal import remove_repeats
from roadflow.llm.storage import ScratchTable, read_corpus_table
from roadflow.llm.tokens.bpe import Codec
from roadflow.llm.tokens.packing import assemble_sequences, pack_pieces, tokenize_pieces
from roadflow.llm.tokens.vocabulary import tokenizer_path
from roadflow.llm.toxicity.classifier import drop_toxic, train_toxicity_model
from roadflow.session import build_session


def filter_quality(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs_df)


def filter_toxicity(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and drop toxic ones. Null and empty texts are kept."""
    return drop_toxic(
        docs_df, train_toxicity_model(docs_df, training_labels(spark, sf_dir))
    )


def deduplicate_documents(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs_df)


def deduplicate_passages(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur under a lower id and update ``n_chars``. Keeps all rows."""
    deduplicated_df = remove_repeats(docs_df)
    if "n_chars" not in docs_df.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs_df.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    A null text yields only the end-of-text token.
    """
    pieces_df = tokenize_pieces(docs_df, Codec.load(tokenizer_path(BYTE_TOKENIZER)))
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, discarding intermediate tables."""
    docs_df = read_corpus_table(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        table = ScratchTable(stage(spark, docs_df, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs_df, previous_table = table.rows, table
    return docs_df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    packed_df = run(build_session("corpus-pipeline"), args.data_dir)
    assemble_sequences(packed_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
