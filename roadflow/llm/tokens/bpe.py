"""Byte-level BPE encoding and decoding that produces the same ids as the ``tokenizers`` library.

Frequent words in the corpus are compiled into a lexicon (see ``lexicon``), and all other words go
through exact BPE merging. A document's ids are stored as one binary value of little-endian
unsigned 32-bit integers, the format that a training data loader reads.
"""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, length, lit

from roadflow.functions.columns import unique_column_name
from roadflow.llm.batches import (
    take_and_concatenate,
    flatten,
    limit_batch_bytes,
    split_at_offsets,
)
from roadflow.llm.columns import to_valid_utf8
from roadflow.llm.storage import ScratchTable, qualified_uri, write_new_file
from roadflow.llm.tokens.lexicon import Lexicon
from roadflow.llm.tokens.vocabulary import Vocabulary, read_tokenizer_definition
from roadflow.llm.tokens.words import split_into_batches, pretokenize_byte_level
from roadflow.runtime import new_scratch_path

ID_BYTES = 4
_MAX_LEXICON_WORD_LENGTH = 64


@dataclass(frozen=True)
class Codec:
    """A BPE vocabulary and an optional lexicon file name, which ``compile_lexicon`` sets."""

    vocabulary: Vocabulary
    lexicon_file: str | None = None

    @classmethod
    def load(cls, tokenizer_file: str) -> "Codec":
        """Load a tokenizer file. Raises ValueError unless it matches ``pretokenize_byte_level``."""
        definition = read_tokenizer_definition(tokenizer_file)
        pre_tokenizer = {"use_regex": True, **(definition["pre_tokenizer"] or {})}
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        end_of_word_suffix = definition["model"].get("end_of_word_suffix")
        if (
            definition["normalizer"]
            or end_of_word_suffix
            or pre_tokenizer | expected != pre_tokenizer
        ):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer."
            )
        return cls(Vocabulary.from_definition(definition))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        batches, part_offsets = split_into_batches(texts)
        ids, offsets = flatten(
            pa.concat_arrays([self._encode_batch(batch) for batch in batches])
        )
        return split_at_offsets(ids, offsets[part_offsets])

    def _encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts, tokenizing each distinct word only once."""
        words, text_offsets = pretokenize_byte_level(texts, self.vocabulary.special_ids)
        dict_encoded = words.dictionary_encode()
        return take_and_concatenate(
            self._word_ids(dict_encoded.dictionary), dict_encoded.indices, text_offsets
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        ids = pa.repeat(b"", len(words))
        if self.lexicon_file:
            lexicon = Lexicon.map_file(SparkFiles.get(self.lexicon_file))
            ids = split_at_offsets(*lexicon.look_up(*flatten(words)))
        is_missing = pc.equal(ids, b"")
        merged_ids = split_at_offsets(
            *self.vocabulary.merge_words(*flatten(words.filter(is_missing)))
        )
        ids = pc.replace_with_mask(ids, is_missing, merged_ids)
        for special_token, id_ in self.vocabulary.special_ids.items():
            ids = pc.if_else(
                pc.equal(words, special_token), id_.to_bytes(ID_BYTES, "little"), ids
            )
        return ids

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode token ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        data, offsets = flatten(encoded)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"Token ids must take {ID_BYTES} bytes each.")
        token_bytes = pa.concat_arrays([self.vocabulary.token_bytes, pa.array([b""])])
        ids = np.minimum(data.view("<u4"), len(token_bytes) - 1)
        texts = take_and_concatenate(token_bytes, ids, offsets // ID_BYTES)
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def count_words(docs: DataFrame, codec: Codec) -> DataFrame:
    """Return each distinct ``word`` from the codec's pre-tokenizer with its frequency, ``uses``."""
    limit_batch_bytes(docs.sparkSession)
    special_tokens = list(codec.vocabulary.special_ids)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in split_into_batches(batch["text"])[0]:
                words, _ = pretokenize_byte_level(texts, special_tokens)
                yield pa.record_batch(words.value_counts().flatten(), ["word", "uses"])

    partial_counts = docs.select(to_valid_utf8().alias("text")).mapInArrow(
        count_partition, "word binary, uses long"
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def _collect_frequent_words(word_counts: DataFrame, max_words: int) -> list[bytes]:
    """Collect up to ``max_words`` of the most frequent words, keeping all or none of any tie."""
    candidates = word_counts.filter(
        (col("uses") > 1) & (length("word") <= _MAX_LEXICON_WORD_LENGTH)
    )
    with ScratchTable(candidates, "word-counts") as words:
        # The unpartitioned window has one row per distinct frequency: under sqrt(2 * total words).
        cumulative_words = F.sum("count").over(Window.orderBy(desc("uses")))
        histogram = words.groupBy("uses").count().withColumn("words", cumulative_words)
        min_frequency = (
            histogram.filter(col("words") <= max_words).agg(F.min("uses")).first()[0]
        )
        frequent_words = words.filter(col("uses") >= lit(min_frequency))
        return frequent_words.select("word").toArrow()["word"].to_pylist()


def compile_lexicon(docs: DataFrame, codec: Codec, max_words: int = 100_000) -> Codec:
    """Return the codec with a lexicon of up to ``max_words`` of the corpus's most frequent words.

    The file is written to the shared scratch directory. Every executor, including any added later,
    fetches a copy for its workers to memory-map. The choice of words affects only performance,
    never the ids.
    """
    spark = docs.sparkSession
    words = _collect_frequent_words(count_words(docs, codec), max_words)
    ids, offsets = codec.vocabulary.merge_words(*flatten(pa.array(words, pa.binary())))
    ids, offsets = tuple(ids.tolist()), offsets.tolist()
    ids_by_word = {
        word: ids[start:stop] for word, start, stop in zip(words, offsets, offsets[1:])
    }

    path = new_scratch_path(spark, "lexicon")
    write_new_file(spark, path, Lexicon.compile(ids_by_word).to_bytes())
    spark.sparkContext.addFile(qualified_uri(spark, path))
    return replace(codec, lexicon_file=posixpath.basename(path))


def encode_documents(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add ``ids``, the token ids of the full text. Null or empty text produces no tokens.

    Special tokens are not added, but any that appear in the text are encoded as their ids. Rows
    are encoded independently, so document ids may be null or duplicated. Very long texts are
    processed in parts.
    """
    limit_batch_bytes(docs.sparkSession)

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return codec.encode(texts)

    return docs.withColumn("ids", encode(to_valid_utf8()))


def decode_documents(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Add ``decoded``, the text of ``ids`` including special tokens. Null decodes to empty text."""
    limit_batch_bytes(encoded_df.sparkSession)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return encoded_df.withColumn("decoded", decode(coalesce("ids", lit(b""))))


def round_trip_documents(docs: DataFrame, codec: Codec) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents`` in a single Python worker per task."""
    limit_batch_bytes(docs.sparkSession)

    @arrow_udf("ids binary, decoded string")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "decoded"])

    result_col = unique_column_name(docs, "round_trip")
    fields = {name: col(result_col)[name] for name in ("ids", "decoded")}
    return (
        docs.withColumn(result_col, round_trip(to_valid_utf8()))
        .withColumns(fields)
        .drop(result_col)
    )
