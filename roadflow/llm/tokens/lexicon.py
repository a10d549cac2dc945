"""A minimal acyclic transducer from words to their token ids (Mihov and Maurel, 2001).

Each arc consumes one byte and emits the ids common to all words reachable through it. Once a word's
ids are emitted, its remaining arcs have empty output, so words with a common suffix share those
states. The transducer is stored as flat arrays in one file, which the workers on a machine share
through memory mapping.
"""

import io
import os
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

from roadflow.llm.batches import concatenate_ranges, lengths_to_offsets

_SILENT, _NOT_FINAL = 0, -1


class Lexicon(NamedTuple):
    """Array representation of a transducer, with the start state stored last.

    Each state has four 64-bit ``labels``, a bitmap of the bytes that it has arcs for. Arcs are
    sorted by state and byte, so a byte's arc is ``first_arcs`` plus the popcount of the lower bits.
    Output k is ``output_ids[output_offsets[k]:output_offsets[k + 1]]``.
    """

    labels: np.ndarray
    first_arcs: np.ndarray
    arc_targets: np.ndarray
    arc_outputs: np.ndarray
    final_outputs: np.ndarray
    output_offsets: np.ndarray
    output_ids: np.ndarray

    @classmethod
    def compile(cls, ids_by_word: Mapping[bytes, tuple[int, ...]]) -> "Lexicon":
        """Build the transducer bottom-up, deduplicating equivalent states."""
        states: dict[tuple, int] = {}
        outputs: dict[tuple, int] = {(): _SILENT}

        def intern_output(ids: tuple) -> int:
            return outputs.setdefault(ids, len(outputs))

        def build_state(words: list[bytes], depth: int, n_emitted: int) -> int:
            final_output, arcs = _NOT_FINAL, []
            if words and len(words[0]) == depth:
                final_output = intern_output(ids_by_word[words[0]][n_emitted:])
                words = words[1:]
            for byte, branch in groupby(words, lambda word: word[depth]):
                branch = list(branch)
                prefix = os.path.commonprefix([ids_by_word[word] for word in branch])
                arcs.append(
                    (
                        byte,
                        build_state(branch, depth + 1, len(prefix)),
                        intern_output(prefix[n_emitted:]),
                    )
                )
            return states.setdefault((final_output, *arcs), len(states))

        build_state(sorted(ids_by_word), 0, 0)
        arcs = [
            (source, *arc)
            for source, (_, *out_arcs) in enumerate(states)
            for arc in out_arcs
        ]
        sources, input_bytes, targets, arc_outputs = (
            np.array(arcs, np.int32).reshape(-1, 4).T
        )
        labels = np.zeros(4 * len(states), np.uint64)
        np.bitwise_or.at(
            labels,
            4 * sources + (input_bytes >> 6),
            1 << (input_bytes & 63).astype(np.uint64),
        )
        return cls(
            labels,
            lengths_to_offsets(np.bitwise_count(labels)).astype(np.int32),
            targets,
            arc_outputs,
            np.array([final_output for final_output, *_ in states], np.int32),
            lengths_to_offsets([len(ids) for ids in outputs]).astype(np.int32),
            np.array([id_ for ids in outputs for id_ in ids], "<u4"),
        )

    def to_bytes(self) -> bytes:
        """Serialize the arrays consecutively in NumPy's ``.npy`` format."""
        buffer = io.BytesIO()
        for array in self:
            np.lib.format.write_array(buffer, array, version=(1, 0))
        return buffer.getvalue()

    @classmethod
    def map_file(cls, path: str) -> "Lexicon":
        """Memory-map a local file holding ``to_bytes`` output, without loading the arrays."""
        buffer = np.asarray(np.memmap(path, np.uint8, "r"))
        arrays = []
        with open(path, "rb") as file:
            for _ in cls._fields:
                np.lib.format.read_magic(file)
                (size,), _, dtype = np.lib.format.read_array_header_1_0(file)
                start, stop = file.tell(), file.seek(size * dtype.itemsize, os.SEEK_CUR)
                arrays.append(buffer[start:stop].view(dtype))
        return cls(*arrays)

    def look_up(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' token ids and per-word offsets. Words not in the lexicon get no ids.

        The traversal is vectorized across words and consumes one byte per step.
        """
        word_idx = np.arange(len(offsets) - 1)
        positions = offsets[:-1]
        states = np.full(len(word_idx), len(self.final_outputs) - 1)
        is_found = np.zeros(len(word_idx), bool)
        emissions = [(word_idx[:0], word_idx[:0])]
        while len(word_idx):
            at_end = positions == offsets[word_idx + 1]
            final_outputs = self.final_outputs[states[at_end]]
            is_found[word_idx[at_end]] = final_outputs != _NOT_FINAL
            emissions.append((word_idx[at_end], final_outputs))

            input_bytes = data.take(positions, mode="clip")
            label_idx = 4 * states + (input_bytes >> 6)
            bit_masks = 1 << (input_bytes & 63).astype(np.uint64)
            labels = self.labels[label_idx]
            active = np.flatnonzero(((labels & bit_masks) != 0) & ~at_end)
            arc_idx = (
                self.first_arcs[label_idx] + np.bitwise_count(labels & (bit_masks - 1))
            )[active]
            word_idx = word_idx[active]
            positions = positions[active] + 1
            states = self.arc_targets[arc_idx]
            emissions.append((word_idx, self.arc_outputs[arc_idx]))

        word_idx, outputs = map(np.concatenate, zip(*emissions))
        valid_idx = np.flatnonzero(is_found[word_idx] & (outputs != _SILENT))
        valid_idx = valid_idx[np.argsort(word_idx[valid_idx], kind="stable")]
        starts = self.output_offsets[outputs[valid_idx]]
        lengths = self.output_offsets[outputs[valid_idx] + 1] - starts
        token_counts = np.bincount(word_idx[valid_idx], lengths, len(is_found)).astype(
            np.int64
        )
        return self.output_ids[concatenate_ranges(starts, lengths)], lengths_to_offsets(
            token_counts
        )
