"""Predefined corpus reports, each a function of ``(spark, data_dir)``.

Each report runs an operator over a full table and reduces its output to counts and digests that
are small enough to store and compare between runs. Tokenizer files are loaded from TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from roadflow.llm.columns import to_hex64, utf8_bytes
from roadflow.llm.neardup.simhash import find_near_duplicate_groups
from roadflow.llm.quality import BASE_RULES, evaluate_quality
from roadflow.llm.repeats.removal import find_repeats
from roadflow.llm.sharding import assign_shards, shard_for_key
from roadflow.llm.storage import read_corpus_table
from roadflow.llm.tokens.bpe import (
    ID_BYTES,
    Codec,
    compile_lexicon,
    round_trip_documents,
)
from roadflow.llm.tokens.counts import count_tokens
from roadflow.llm.tokens.packing import SEQUENCE_TOKENS, pack_pieces, tokenize_pieces
from roadflow.llm.tokens.vocabulary import tokenizer_path
from roadflow.llm.toxicity.classifier import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from roadflow.llm.warc.archive import read_archive, write_archive
from roadflow.runtime import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
NUM_SHARDS = 24
_ID_SIZE = 8


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _n_bytes() -> Column:
    return octet_length(utf8_bytes()).cast("long")


def _is_held_out() -> Column:
    """Flag the holdout set: about one third of the ids, plus all rows with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(True))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels; the rest are held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    pieces = tokenize_pieces(
        _read_documents(spark, data_dir), Codec.load(tokenizer_path(BYTE_TOKENIZER))
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    return count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select(
        "doc_id", to_hex64(col("fingerprint")).alias("fingerprint"), "component_id"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the decoded text."""
    docs = _read_documents(spark, data_dir)
    codec = compile_lexicon(docs, Codec.load(tokenizer_path(BYTE_TOKENIZER)))
    return round_trip_documents(docs, codec).select(
        "doc_id",
        (length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    sized_docs = _read_documents(spark, data_dir).select(
        "doc_id",
        (_n_bytes() + _ID_SIZE).alias("size"),
        crc32(utf8_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(sized_docs, NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a new WARC archive and read back the record for each page."""
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(spark, archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_id
            THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN last_id END AS refers_to
FROM payloads
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(docs, training_labels(spark, data_dir))
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it passes, and the quality rules it fails."""
    base_rule_names = array(*[lit(rule.name) for rule in BASE_RULES])
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a digest of the rest."""
    return find_repeats(_read_documents(spark, data_dir)).select(
        "doc_id",
        _n_bytes().alias("n_bytes"),
        (_n_bytes() - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
