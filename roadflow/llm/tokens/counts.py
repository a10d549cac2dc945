"""Token counts for BPE with word ends, from a finite-state transducer; no ids are ever made.

Texts are cut into chunks of equal size, regardless of words. Each chunk is summed up as a map
from the state that the transducer enters it in to the state it leaves in and the tokens it emits.
Maps compose associatively, so a parallel prefix scan gives the count at the end of every chunk.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import normalizers

from roadflow.llm.batches import (
    concatenate_ranges,
    limit_batch_bytes,
    lengths_to_offsets,
)
from roadflow.llm.columns import to_valid_utf8
from roadflow.llm.tokens.transducer import START_STATE, CountTransducer, TokenAutomaton
from roadflow.llm.tokens.vocabulary import (
    WORD_END,
    Vocabulary,
    read_tokenizer_definition,
)
from roadflow.llm.tokens.words import (
    CONTRACTIONS,
    pretokenize_word_level,
    split_into_batches,
)

# The tokenizer configuration that ``_normalize`` and ``pretokenize_word_level`` assume.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])

# A word end resets every state to START_STATE. So only a chunk's head, up to its first word end,
# depends on the entry state, and it is evaluated once that state is known. ``count`` and ``exit``
# describe the rest of the chunk. Without a word end, the head is the whole chunk and has no exit.
_STATE_MAP_DTYPE = np.dtype(
    [(name, np.int64) for name in ("head_start", "head_stop", "count", "exit")]
)
_NO_EXIT = 0


def _build_state_maps(
    transducer: CountTransducer,
    symbols: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> np.ndarray:
    word_ends = np.flatnonzero(symbols >= WORD_END)
    first_word_end = word_ends[np.searchsorted(word_ends, starts)]
    state_maps = np.zeros(len(starts), _STATE_MAP_DTYPE)
    state_maps["head_start"], state_maps["head_stop"] = starts, np.minimum(
        first_word_end + 1, stops
    )
    entry_states = np.full(len(starts), START_STATE)
    exit_states, state_maps["count"] = transducer.run(
        symbols, entry_states, state_maps["head_stop"], stops
    )
    state_maps["exit"] = np.where(first_word_end < stops, exit_states, _NO_EXIT)
    return state_maps


def _compose_state_maps(
    transducer: CountTransducer,
    symbols: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compose the state maps of adjacent symbol ranges, pair by pair."""
    composed = right.copy()
    has_exit = left["exit"] != _NO_EXIT
    composed["head_start"] = left["head_start"]
    left, right = left[has_exit], right[has_exit]
    states, head_counts = transducer.run(
        symbols, left["exit"], right["head_start"], right["head_stop"]
    )
    composed["head_stop"][has_exit] = left["head_stop"]
    composed["count"][has_exit] += left["count"] + head_counts
    composed["exit"][has_exit] = np.where(
        right["exit"] == _NO_EXIT, states, right["exit"]
    )
    return composed


def prefix_scan(items: np.ndarray, compose: Callable) -> np.ndarray:
    """Compute an inclusive prefix scan in 2 log n parallel steps (Ladner and Fischer)."""
    scanned = items.copy()
    if len(items) > 1:
        scanned[1::2] = prefix_scan(compose(items[:-1:2], items[1::2]), compose)
        scanned[2::2] = compose(scanned[1:-1:2], items[2::2])
    return scanned


def _count_tokens_per_text(
    transducer: CountTransducer, texts: pa.Array, chunk_size: int
) -> np.ndarray:
    data, is_word_end, offsets = pretokenize_word_level(texts)
    symbols = data + is_word_end * np.uint16(WORD_END)
    n_chunks = -(-np.diff(offsets) // chunk_size)
    relative_starts = chunk_size * concatenate_ranges(np.zeros_like(n_chunks), n_chunks)
    bounds = np.append(
        np.repeat(offsets[:-1], n_chunks) + relative_starts, len(symbols)
    )

    initial_map = np.array([(0, 0, 0, START_STATE)], _STATE_MAP_DTYPE)
    state_maps = np.append(
        initial_map, _build_state_maps(transducer, symbols, bounds[:-1], bounds[1:])
    )
    cumulative_counts = prefix_scan(
        state_maps, partial(_compose_state_maps, transducer, symbols)
    )["count"]
    return np.diff(cumulative_counts[lengths_to_offsets(n_chunks)])


def _normalize(texts: pa.Array) -> pa.Array:
    """Apply NFC normalization and lowercasing.

    Below U+0300 nothing composes and all Unicode versions agree, so ``str.lower`` is sufficient.
    """
    normalize_unicode = normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str
    non_latin_mask = pc.match_substring_regex(texts, r"[^\x00-\x{2FF}]").to_pylist()
    pairs = zip(texts.to_pylist(), non_latin_mask)
    return pa.array(
        [
            normalize_unicode(text) if has_non_latin else text.lower()
            for text, has_non_latin in pairs
        ],
        pa.string(),
    )


def _load_vocabulary(tokenizer_file: str) -> Vocabulary:
    definition = read_tokenizer_definition(tokenizer_file)
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    if (
        (definition["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or [step.get("pattern") for step in pre_tokenizers]
        != [{"Regex": _SPLIT_PATTERN}, None]
        or not definition["model"].get("end_of_word_suffix")
    ):
        raise ValueError(
            f"{tokenizer_file} is not a lower-casing BPE tokenizer with word ends."
        )
    return Vocabulary.from_definition(definition)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    chunk_size: int = 120,
    max_states: int = 30_000,
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens the ``tokenizers`` library produces for the full text.

    Special tokens are not added, but any that appear in the text count as one token each. Null or
    empty text has 0 tokens. Rows are counted independently, so document ids may be null or
    duplicated and there is no shuffle. Very long texts are processed in parts. Each compiled state
    takes 2 kB, and a task resets its transducer once it exceeds ``max_states``. Neither
    ``max_states`` nor ``chunk_size`` affects the counts.
    """
    limit_batch_bytes(docs.sparkSession)
    vocabulary = _load_vocabulary(tokenizer_file)
    automaton = TokenAutomaton.compile(vocabulary)
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = b"|".join(map(re.escape, special_tokens)).decode()

    def count_batch(transducer: CountTransducer, texts: pa.Array) -> np.ndarray:
        n_special_tokens = 0
        if special_pattern:
            n_special_tokens = pc.count_substring_regex(
                texts, special_pattern
            ).to_numpy()
            texts = pc.replace_substring_regex(texts, special_pattern, " ")
        return n_special_tokens + _count_tokens_per_text(
            transducer, _normalize(texts), chunk_size
        )

    @arrow_udf("long")
    def count_tokens_udf(input_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = CountTransducer(automaton)
        for batches, part_offsets in map(split_into_batches, input_batches):
            counts = []
            for batch in batches:
                if transducer.n_states > max_states:
                    transducer = CountTransducer(automaton)
                counts.append(count_batch(transducer, batch))
            yield pa.array(
                np.diff(lengths_to_offsets(np.concatenate(counts))[part_offsets])
            )

    return docs.withColumn("n_tokens", count_tokens_udf(to_valid_utf8()))
