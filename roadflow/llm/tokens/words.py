"""Vectorized pre-tokenization: split a batch of UTF-8 texts into words for BPE.

The tokenizers' split patterns depend only on the class of a character and its neighbours, so word
boundaries can be found by comparing shifted arrays.
"""

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from roadflow.llm.batches import BATCH_BYTES, flatten, run_start_mask, split_at_offsets

OTHER, LETTER, NUMBER, SPACE = range(4)
_CHAR_CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\s+"}

# English contractions that both split patterns treat as separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# A space after an ASCII letter, digit or punctuation mark ends a word under both split patterns.
_SAFE_SPLIT_PATTERN = re.compile(rb"(?<=[!-~]) ")


def split_into_batches(
    texts: pa.Array, limit: int = BATCH_BYTES
) -> tuple[list[pa.Array], np.ndarray]:
    """Return batches of about ``limit`` bytes, and the offsets of each text's chunks in them.

    A text that spans batches is split only where this leaves its words unchanged. Memory use
    therefore depends on the longest span without a safe split point, not on the longest text.
    """
    data, offsets = flatten(texts)
    split_points = [0]
    while split_points[-1] + 1.25 * limit < len(data):
        text_end = offsets[np.searchsorted(offsets, split_points[-1] + limit)]
        boundary = _SAFE_SPLIT_PATTERN.search(data, split_points[-1] + limit, text_end)
        split_points.append(boundary.start() if boundary else int(text_end))
    bounds = np.union1d(offsets, split_points)
    chunks = split_at_offsets(data, bounds).view(pa.string())
    batch_starts = np.searchsorted(bounds, split_points).tolist()
    batches = [
        chunks[start:stop]
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(chunks)])
    ]
    return batches, np.searchsorted(bounds, offsets)


def _build_char_class_table(code_points: np.ndarray) -> np.ndarray:
    """Build a lookup table from the given code points to their character classes.

    Uses the tokenizers library's regex engine, as its Unicode version may differ from Python's.
    """
    table = np.zeros(code_points.max() + 1, np.uint8)
    characters = "".join(map(chr, code_points.tolist()))
    for char_class, pattern in _CHAR_CLASS_PATTERNS.items():
        matcher = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, stop) in matcher.pre_tokenize_str(characters):
            table[code_points[start:stop]] = char_class
    return table


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte of valid UTF-8, the class of the character it belongs to."""
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    table = _build_char_class_table(np.union1d(np.arange(0x80), code_points))
    char_classes = np.frombuffer(
        bytearray(data).translate(table[:0x80].tobytes() * 2), np.uint8
    )
    char_classes[non_ascii] = np.repeat(
        table[code_points], 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
    )
    return char_classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _positions_to_mask(size: int, positions: Iterable[int]) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[positions] = True
    return mask


def _mark_contraction_boundaries(
    data: np.ndarray, starts: np.ndarray, hard_boundaries: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(data == ord("'"))
    apostrophes = apostrophes[starts[apostrophes]]
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == ord(letter)]
        starts[matches + 1] = False
        starts[matches + len(contraction)] = True


def _find_string_spans(
    data: np.ndarray, offsets: np.ndarray, strings: Iterable[bytes]
) -> list[tuple]:
    """Return the spans of ``strings`` within each text, using leftmost-longest matching."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(strings, key=len, reverse=True)))
    )
    if not pattern.pattern or not pattern.search(data):
        return []
    text_spans = zip(offsets.tolist(), offsets[1:].tolist())
    return [
        match.span()
        for start, stop in text_spans
        for match in pattern.finditer(data, start, stop)
    ]


def pretokenize_byte_level(
    texts: pa.Array, special_tokens: Iterable[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts for byte-level BPE and return the words and their per-text offsets.

    A word is a special token, a contraction, a run of letters, numbers or other characters with
    its leading space, or any remaining whitespace. No bytes are dropped.
    """
    data, offsets = flatten(texts)
    special_spans = _find_string_spans(data, offsets, special_tokens)
    hard_boundaries = _positions_to_mask(
        len(data) + 1, np.append(offsets, special_spans).astype(np.int64)
    )
    char_classes = classify_bytes(data)
    starts = np.append(run_start_mask(char_classes), True)

    last_spaces = np.flatnonzero(
        (char_classes == SPACE) & starts[1:] & ~hard_boundaries[1:]
    )
    starts |= hard_boundaries
    starts[last_spaces + 1] = data[last_spaces] != ord(" ")
    while (is_continuation := _is_continuation_byte(data[last_spaces])).any():
        last_spaces -= is_continuation
    starts[last_spaces] = True

    _mark_contraction_boundaries(data, starts, hard_boundaries)
    for start, stop in special_spans:
        starts[start + 1 : stop] = False
    bounds = np.flatnonzero(starts)
    return split_at_offsets(data, bounds), np.searchsorted(bounds, offsets)


def pretokenize_word_level(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of BPE with word ends: their bytes, which bytes end one, and offsets by text.

    A word is a contraction, a run of letters, one digit or a run of other characters. White space
    is dropped.
    """
    data, offsets = flatten(texts)
    hard_boundaries = _positions_to_mask(len(data) + 1, offsets)
    char_classes = classify_bytes(data)
    digit_starts = (char_classes == NUMBER) & ~_is_continuation_byte(data)
    starts = (
        np.append(run_start_mask(char_classes) | digit_starts, True) | hard_boundaries
    )
    _mark_contraction_boundaries(data, starts, hard_boundaries)
    non_space = char_classes != SPACE
    return (
        data[non_space],
        starts[1:][non_space],
        offsets - np.searchsorted(np.flatnonzero(~non_space), offsets),
    )
