"""Extract terms from texts and select those that indicate toxicity.

A word is a lowercased run of letters. Its terms are the word itself and its prefix stems, such as
``idio*``, which match inflected forms in any language.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, xxhash64

from roadflow.llm.batches import flatten, run_start_mask, split_at_offsets
from roadflow.llm.tokens.words import LETTER, classify_bytes
from roadflow.operators.joins import skew_safe_join

_STEM_LENGTHS = (3, 4, 5, 7)

# Cap the per-text term frequency so that one repetitive text cannot make a term look toxic.
_MAX_TERM_COUNT = 4
# Pseudo-count of non-toxic occurrences, which shrinks the toxic share of rare terms.
_PRIOR_COUNT = 8
_MIN_TOXIC_SHARE = 0.5
# A term supported only by duplicates must have nearly all its occurrences in toxic texts.
_HIGH_TOXIC_SHARE = 0.9


class WordBatch:
    """The words in a batch of texts. Terms are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten(texts)
        is_letter = classify_bytes(data) == LETTER
        starts = np.append(run_start_mask(is_letter), True)
        starts[offsets] = True
        bounds = np.flatnonzero(starts)
        is_word = is_letter[bounds[:-1]]
        encoded = split_at_offsets(data, bounds).filter(is_word).dictionary_encode()
        self._distinct = pc.utf8_lower(encoded.dictionary.view(pa.string()))
        self._spelling = encoded.indices.to_numpy()
        self.per_text = np.diff(np.searchsorted(bounds[:-1][is_word], offsets))
        self.text_of = np.repeat(np.arange(len(texts)), self.per_text)

    def _terms(self) -> Iterator[pa.Array]:
        yield self._distinct
        lengths = pc.utf8_length(self._distinct)
        for length in _STEM_LENGTHS:
            stems = pc.utf8_replace_slice(self._distinct, length, 2**31, "*")
            yield pc.if_else(pc.greater_equal(lengths, length), stems, None)

    def find(self, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each match, the word's index in the batch and the term's index in ``terms``."""
        matches = [
            pc.index_in(word_terms, terms).fill_null(-1).to_numpy()
            for word_terms in self._terms()
        ]
        by_distinct_word = np.column_stack(matches)
        word_idx = np.flatnonzero((by_distinct_word >= 0).any(axis=1)[self._spelling])
        by_word = by_distinct_word[self._spelling[word_idx]]
        return word_idx[np.nonzero(by_word >= 0)[0]], by_word[by_word >= 0]

    def uses(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (terms, term indices, text indices, capped counts) for words and each stem length."""
        for word_terms in self._terms():
            encoded = word_terms.dictionary_encode(null_encoding="encode")
            term_idx = encoded.indices.to_numpy().astype(np.int64)[self._spelling]
            pairs, counts = np.unique(term_idx << 32 | self.text_of, return_counts=True)
            yield encoded.dictionary, pairs >> 32, pairs & 2**32 - 1, np.minimum(
                counts, _MAX_TERM_COUNT
            )

    def tally(self, **weights: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield a ``term`` column and one weighted count column per named array of text weights."""
        for terms, term_idx, text_idx, counts in self.uses():
            totals = {
                name: pa.array(
                    np.bincount(term_idx, counts * text_weights[text_idx]), pa.float64()
                )
                for name, text_weights in weights.items()
            }
            yield pa.record_batch({"term": terms, **totals}).drop_null()


def rounded_sum(weights: Column | str) -> Column:
    """Sum and round the weights so that floating-point summation order does not affect ties."""
    return F.round(F.sum(weights), 6)


def find_candidate_terms(labelled_df: DataFrame) -> DataFrame:
    """Return each ``term`` that occurs mostly in toxic texts, with its toxic ``share``.

    The input has ``text``, ``toxic`` and ``copies`` columns, and each duplicate group counts as
    one text. A single text cannot give a term a high share. Terms specific to a heavily duplicated
    toxic text are therefore included too, so that it can be detected even if it shares no toxic
    terms with other texts.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            weight = 1 / batch["copies"].to_numpy()
            words = WordBatch(batch["text"])
            yield from words.tally(
                uses=weight, toxic_uses=weight * toxic, copied_uses=toxic
            )

    total_count = rounded_sum("uses")
    toxic_count = rounded_sum("toxic_uses")
    is_toxic_specific = (F.sum("copied_uses") > _PRIOR_COUNT) & (
        toxic_count > _HIGH_TOXIC_SHARE * total_count
    )
    return (
        labelled_df.select("text", "toxic", "copies")
        .mapInArrow(
            count_terms,
            "term string, uses double, toxic_uses double, copied_uses double",
        )
        .groupBy("term")
        .agg(
            (toxic_count / (total_count + _PRIOR_COUNT)).alias("share"),
            is_toxic_specific.alias("peculiar"),
        )
        .filter((col("share") > _MIN_TOXIC_SHARE) | col("peculiar"))
        .drop("peculiar")
    )


def _confidence_sort_key() -> Column:
    """Return a sort key that orders candidate terms by descending confidence."""
    # On ties, prefer the most specific term, which is least likely to cause false positives.
    return struct(-col("share"), col("term").endswith("*"), -F.length("term"), "term")


def select_top_terms(candidates_df: DataFrame, max_terms: int) -> list[str]:
    """Return up to ``max_terms`` candidates with a high toxic share, highest confidence first."""
    confident_df = candidates_df.filter(col("share") > _MIN_TOXIC_SHARE)
    return [
        row.term for row in confident_df.orderBy(_confidence_sort_key()).take(max_terms)
    ]


def select_decisive_terms(
    labelled_df: DataFrame, candidates_df: DataFrame
) -> list[str]:
    """Return the candidates that rank first in at least one toxic text, highest confidence first.

    This filters out rare words that look toxic only because they co-occur with toxic terms.
    """

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, term_idx, text_idx, _ in WordBatch(batch["text"]).uses():
                columns = {
                    "text_hash": batch["text_hash"].take(text_idx),
                    "term": terms.take(term_idx),
                }
                yield pa.record_batch(columns).drop_null()

    text_terms_df = (
        labelled_df.filter(col("toxic") == 1)
        .select("text", xxhash64("text").alias("text_hash"))
        .mapInArrow(extract_terms, "text_hash long, term string")
    )
    best_term = min_by(struct("term", "share"), _confidence_sort_key()).alias("surest")
    best_terms_df = (
        skew_safe_join(text_terms_df, candidates_df, ["term"])
        .groupBy("text_hash")
        .agg(best_term)
    )
    return [
        row.term
        for row in best_terms_df.select("surest.*")
        .distinct()
        .orderBy(_confidence_sort_key())
        .collect()
    ]
