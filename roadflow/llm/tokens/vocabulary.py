"""Load a BPE vocabulary from a ``tokenizers`` JSON file and apply its merges."""

import heapq
import json
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from roadflow.llm.batches import lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# A symbol is a byte value, plus this offset if it ends a word and the vocabulary marks word ends.
WORD_END = 256

_NO_MERGE = np.iinfo(np.uint32).max
# Longer words are rare, and batched merging would take time quadratic in their length.
_MAX_BATCHED_WORD_LENGTH = 48


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def read_tokenizer_definition(path: str) -> dict:
    """Parse a tokenizer JSON file. The file only needs to be accessible from the driver."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def _bytes_to_unicode() -> list[str]:
    """Return the character that represents each byte in vocabulary files.

    Visible characters map to themselves; the rest map to code points starting at U+0100.
    """
    placeholders = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(placeholders) for c in characters
    ]


@dataclass
class Vocabulary:
    """A BPE vocabulary.

    ``merges`` holds one row of (left, right, merged) ids per rank; lower ranks merge first.
    """

    symbol_ids: np.ndarray
    merges: np.ndarray
    token_bytes: pa.Array
    special_ids: dict[bytes, int]

    @classmethod
    def from_definition(cls, definition: dict) -> "Vocabulary":
        """Build a vocabulary from a parsed tokenizer definition.

        Raises ValueError unless the tokenizer is plain, deterministic byte-level BPE.
        """
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        for token in added_tokens:
            unsupported_options += [
                token[name]
                for name in ("single_word", "lstrip", "rstrip", "normalized")
            ]
            unsupported_options.append(" " in token["content"])
        if model["type"] != "BPE" or any(unsupported_options):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")

        ids = model["vocab"]
        characters = _bytes_to_unicode()
        suffixes = dict.fromkeys(["", model.get("end_of_word_suffix") or ""])
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        special_ids = {token["content"].encode(): token["id"] for token in added_tokens}

        byte_decoder = {
            ord(character): byte for byte, character in enumerate(characters)
        }
        bytes_by_id = {
            id_: token.translate(byte_decoder).encode("latin-1")
            for token, id_ in ids.items()
        }
        bytes_by_id |= {id_: content for content, id_ in special_ids.items()}
        return cls(
            np.array(
                [ids[c + suffix] for suffix in suffixes for c in characters], np.int64
            ),
            np.array(merges, np.int32).reshape(-1, 3),
            pa.array(
                [bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 1)],
                pa.binary(),
            ),
            special_ids,
        )

    def __post_init__(self) -> None:
        self._pairs = pd.Index(self._pair_keys(*self.merges.T[:2].astype(np.int64)))

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * len(self.token_bytes) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. A missing pair gives -1, which wraps to ``_NO_MERGE``."""
        keys = self._pair_keys(left, right)
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def merge_words(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE to non-empty words and return the token ids and their per-word offsets.

        Each word's lowest-ranked pair is merged, leftmost first on ties, until no merge applies.
        """
        ids = self.symbol_ids[symbols]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        merged_ids = np.full(len(ids), -1, np.int32)
        for word_idx in np.flatnonzero(lengths > _MAX_BATCHED_WORD_LENGTH):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            merged_ids[span] = self._merge_long_word(ids[span])

        # Batch words of equal length into a matrix. Each merge shortens a word by one token, so it
        # carries over to the next iteration.
        carryover = None
        for width in range(
            min(lengths.max(initial=0), _MAX_BATCHED_WORD_LENGTH), 0, -1
        ):
            positions = starts[lengths == width]
            words = ids[positions[:, None] + np.arange(width)]
            ranks = np.full(words.shape, _NO_MERGE, np.uint32)
            ranks[:, :-1] = self._ranks(words[:, :-1], words[:, 1:])
            if carryover:
                positions, words, ranks = map(
                    np.concatenate, zip((positions, words, ranks), carryover)
                )
            merge_columns = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_columns)), merge_columns] == _NO_MERGE
            merged_ids[positions[done, None] + np.arange(width)] = words[done]
            carryover = None
            if not done.all():
                shortened = self._merge_at(
                    words[~done], ranks[~done], merge_columns[~done]
                )
                carryover = positions[~done], *shortened
        is_token = merged_ids >= 0
        return merged_ids[is_token].astype("<u4"), lengths_to_offsets(is_token)[offsets]

    def _merge_at(
        self, words: np.ndarray, ranks: np.ndarray, columns: np.ndarray
    ) -> tuple:
        """Merge one pair in each row and update the ranks of the two adjacent pairs."""
        rows = np.arange(len(columns))
        width = words.shape[1] - 1
        merged_ids = self.merges[ranks[rows, columns], 2].astype(np.int64)
        before_merge = np.arange(width) < columns[:, None]
        words = np.where(before_merge, words[:, :-1], words[:, 1:])
        ranks = np.where(before_merge, ranks[:, :-1], ranks[:, 1:])
        words[rows, columns] = merged_ids
        for left in (columns - 1, columns):
            in_bounds = (left >= 0) & (left < width - 1)
            row, left = rows[in_bounds], left[in_bounds]
            ranks[row, left] = self._ranks(words[row, left], words[row, left + 1])
        return words, ranks

    def _merge_long_word(self, word: np.ndarray) -> list[int]:
        """Apply BPE to one word in O(n log n).

        Returns each token id at its start position, and -1 at all other positions.
        """
        ranks = self._ranks(word[:-1], word[1:]).tolist()
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE]
        heapq.heapify(heap)
        ids, pairs = [*word.tolist(), -1], self._pairs
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        while heap:
            rank, pos = heapq.heappop(heap)
            left, right, merged_id = self.merges[rank].tolist()
            if ids[pos] != left or ids[next_pos[pos]] != right:
                continue
            ids[pos], ids[next_pos[pos]] = merged_id, -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for start in (prev_pos[pos], pos):
                if start >= 0 and next_pos[start] < len(word):
                    key = self._pair_keys(ids[start], ids[next_pos[start]])
                    if key in pairs:
                        heapq.heappush(heap, (pairs.get_loc(key), start))
        return ids[:-1]
