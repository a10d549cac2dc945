"""BPE compiled into a deterministic transducer whose transitions emit token counts.

A token sequence is the BPE encoding of its text if and only if no merge would have crossed the
boundary between any two adjacent tokens (Berglund, Martens and van der Merwe, 2024). BPE is
therefore a finite automaton: it traverses the vocabulary trie and, after each token, restarts with
only the tokens that may follow it. Subset construction with residual counts (Mohri, 1997) makes it
deterministic. The full transducer would be huge and real text visits only a small part of it, so
transitions are compiled lazily on first use.
"""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

from roadflow.llm.batches import lengths_to_offsets
from roadflow.llm.tokens.vocabulary import WORD_END, Vocabulary

START_STATE = 1
_NUM_SYMBOLS = 2 * WORD_END
_COUNT_BITS = 8
_COUNT_MASK = 2**_COUNT_BITS - 1
_ROOT = 0
# With fewer active segments than this, a scalar loop is faster than vectorized stepping.
_MIN_VECTORIZED_LANES = 24


@dataclass(frozen=True)
class _Trie:
    """A trie over tokens sorted by symbol sequence.

    Each node's subtree covers ``size`` consecutive tokens, starting at index ``first``.
    """

    tokens: np.ndarray
    children: dict[int, int]
    first: list[int]
    size: list[int]
    token_at: dict[int, int]

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "_Trie":
        sequences = _token_symbol_sequences(vocabulary)
        tokens = sorted(sequences, key=sequences.get)
        children = {}
        first = [0]
        size = [len(tokens)]
        token_at = {}
        for index, token in enumerate(tokens):
            node = _ROOT
            for symbol in sequences[token]:
                node = children.setdefault(node * _NUM_SYMBOLS + symbol, len(first))
                if node == len(first):
                    first.append(index)
                    size.append(0)
                size[node] += 1
            token_at[node] = token
        return cls(np.array(tokens), children, first, size, token_at)


def _token_symbol_sequences(vocabulary: Vocabulary) -> dict[int, tuple]:
    """Map each reachable token to its symbols.

    A token is reachable if applying BPE to its own symbols produces that token.
    """
    sequences = {
        id_: (symbol,) for symbol, id_ in enumerate(vocabulary.symbol_ids.tolist())
    }
    for left, right, merged in vocabulary.merges.tolist():
        if (
            merged in sequences
            or len(sequences[left] + sequences[right]) >= _COUNT_MASK
        ):
            raise ValueError(
                "Each token must come from one merge and have under 255 bytes."
            )
        sequences[merged] = sequences[left] + sequences[right]
    symbols = np.array(
        [symbol for sequence in sequences.values() for symbol in sequence]
    )
    ids, offsets = vocabulary.merge_words(
        symbols, lengths_to_offsets([*map(len, sequences.values())])
    )
    first_ids = ids[offsets[:-1]].tolist()
    return {
        token: sequences[token]
        for token, first_id in zip(sequences, first_ids)
        if token == first_id
    }


@dataclass(frozen=True)
class _Seams:
    """An index of the tokens that each merge forbids after a token ending in its left operand.

    A token is forbidden if its leftmost subtoken is the merge's right operand at least until the
    merge's rank. Sorting tokens by the merge history of their prefix makes the forbidden tokens a
    contiguous range, stored in ``ruled_out[rank]``.
    """

    merges: np.ndarray
    rank_of: dict[int, int]
    ranks_by_left: dict[int, np.ndarray]
    ruled_out: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "_Seams":
        merges = vocabulary.merges.tolist()
        ranks_by_left = {}
        histories = {id_: (id_,) for id_ in vocabulary.symbol_ids.tolist()}
        for rank, (left, _, merged) in enumerate(merges):
            histories[merged] = (*histories[left], -rank)
            ranks_by_left.setdefault(left, []).append(rank)
        sorted_histories = sorted(histories.values())
        positions = np.zeros(len(vocabulary.token_bytes), np.int32)
        positions[sorted(histories, key=histories.get)] = np.arange(len(histories))
        forbidden_ranges = [
            (
                positions[right],
                bisect_left(sorted_histories, (*histories[right], 1 - rank)),
            )
            for rank, (_, right, _) in enumerate(merges)
        ]
        rank_of = {merged: rank for rank, (_, _, merged) in enumerate(merges)}
        return cls(
            vocabulary.merges,
            rank_of,
            ranks_by_left,
            np.array(forbidden_ranges, np.int32),
            positions,
        )

    def may_follow(self, token: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates that can directly follow ``token`` within a word."""
        allowed = np.ones(len(self.place), bool)
        rank_limit = len(self.merges)
        while True:
            ranks = self.ranks_by_left.get(token, [])
            for start, stop in self.ruled_out[
                ranks[: bisect_left(ranks, rank_limit)]
            ].tolist():
                allowed[start:stop] = False
            if token not in self.rank_of:
                return allowed[self.place[candidates]]
            rank_limit = self.rank_of[token]
            token = int(self.merges[rank_limit, 1])


@dataclass(frozen=True)
class TokenAutomaton:
    """The nondeterministic automaton of a vocabulary with word ends; a few megabytes."""

    trie: _Trie
    seams: _Seams

    @classmethod
    def compile(cls, vocabulary: Vocabulary) -> "TokenAutomaton":
        return cls(_Trie.of(vocabulary), _Seams.of(vocabulary))


class CountTransducer:
    """The determinized form of a ``TokenAutomaton``.

    A state is the set of active NFA paths. Each path consists of a trie node, a bitmap of the
    tokens in its subtree that may complete the current token, and the number of tokens completed
    but not yet emitted. A transition emits the number of tokens that all paths have completed.
    """

    def __init__(self, automaton: TokenAutomaton):
        self._trie = automaton.trie
        self._seams = automaton.seams
        self._followers: dict[int, int] = {}
        start_paths = ((_ROOT, 2 ** self._trie.size[_ROOT] - 1, 0),)
        self._readings = [(), start_paths]
        self._state_of = {start_paths: START_STATE}
        # Transition table indexed by state and symbol. Each entry packs the next state in the high
        # bits and the emitted count in the low bits; 0 means not compiled yet.
        self._table = np.zeros(1024 * _NUM_SYMBOLS, np.int32)

    @property
    def n_states(self) -> int:
        return len(self._state_of)

    def run(
        self,
        symbols: np.ndarray,
        states: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process symbol segments in lockstep and return each one's final state and token count."""
        order = np.argsort(stops - starts)
        lane_states = states[order].astype(np.int64)
        offsets = starts[order]
        lengths = (stops - starts)[order]
        counts, step = np.zeros(len(order), np.int64), 0
        while (
            len(order) - (n_done := np.searchsorted(lengths, step, "right"))
            >= _MIN_VECTORIZED_LANES
        ):
            table_indices = (
                lane_states[n_done:] * _NUM_SYMBOLS + symbols[offsets[n_done:] + step]
            )
            entries = self._table[table_indices]
            for lane in np.flatnonzero(entries == 0).tolist():
                entries[lane] = self._transition(int(table_indices[lane]))
            lane_states[n_done:] = entries >> _COUNT_BITS
            counts[n_done:] += entries & _COUNT_MASK
            step += 1
        for lane in range(n_done, len(order)):
            remaining = symbols[offsets[lane] + step : offsets[lane] + lengths[lane]]
            lane_states[lane], counts[lane] = self._run_alone(
                remaining, int(lane_states[lane]), int(counts[lane])
            )
        inverse_order = np.argsort(order)
        return lane_states[inverse_order], counts[inverse_order]

    def _run_alone(
        self, symbols: np.ndarray, state: int, count: int
    ) -> tuple[int, int]:
        for symbol in symbols.tolist():
            entry = self._transition(state * _NUM_SYMBOLS + symbol)
            state = entry >> _COUNT_BITS
            count = count + (entry & _COUNT_MASK)
        return state, count

    def _transition(self, table_index: int) -> int:
        entry = self._table.item(table_index)
        if not entry:
            next_state, emitted = self._determinize(*divmod(table_index, _NUM_SYMBOLS))
            entry = self._table[table_index] = next_state << _COUNT_BITS | emitted
        return entry

    def _determinize(self, state: int, symbol: int) -> tuple[int, int]:
        """Advance all paths by one symbol and return the next state and the emitted count.

        BPE is unambiguous, so exactly one path completes a token.
        """
        trie, paths = self._trie, []
        for node, allowed, pending in self._readings[state]:
            if child := trie.children.get(node * _NUM_SYMBOLS + symbol):
                allowed >>= trie.first[child] - trie.first[node]
                allowed &= (1 << trie.size[child]) - 1
                if allowed & 1 and child in trie.token_at:
                    token, total, allowed = (
                        trie.token_at[child],
                        pending + 1,
                        allowed - 1,
                    )
                if allowed:
                    paths.append((child, allowed, pending))
        if symbol >= WORD_END:
            return START_STATE, total
        paths.append((_ROOT, self._followers_of(token), total))
        emitted = min(pending for _, _, pending in paths)
        residual_paths = tuple(
            (node, allowed, pending - emitted) for node, allowed, pending in paths
        )
        return self._state(residual_paths), emitted

    def _followers_of(self, token: int) -> int:
        if token not in self._followers:
            bits = np.packbits(
                self._seams.may_follow(token, self._trie.tokens), bitorder="little"
            )
            self._followers[token] = int.from_bytes(bits.tobytes(), "little")
        return self._followers[token]

    def _state(self, paths: tuple) -> int:
        state = self._state_of.setdefault(paths, len(self._readings))
        if state == len(self._readings):
            self._readings.append(paths)
            if state * _NUM_SYMBOLS == len(self._table):
                self._table = np.pad(self._table, (0, len(self._table)))
        return state
