"""Lexicon and regex labeling functions, and feature extraction for the classifier.

Each labeling function either abstains or votes for one fixed label. None needs to be reliable, as
the label model estimates the accuracy of each.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadflow.llm.toxicity.terms import WordBatch

# Common abusive words in English, German, French and Spanish.
LEXICONS = {
    "insults": "idiot idiots moron morons imbecile loser losers clown jerk dumbass cretin".split(),
    "belittling": "stupid dumb pathetic worthless useless brainless idiotic ugly".split(),
    "dehumanising": "scum trash vermin filth parasite subhuman disgusting vile".split(),
    "profanity": "fuck* shit bullshit asshole bitch bastard".split(),
    "german_abuse": "arschloch vollidiot dummkopf trottel abschaum mistkerl scheiße".split(),
    "french_abuse": "connard connasse salaud abruti crétin imbécile ordure merde".split(),
    "spanish_abuse": "idiota imbécil estúpido gilipollas cabrón escoria mierda".split(),
}
# RE2 patterns for hostile phrases and styles.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a complete|a total)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|nobody likes you|drop dead)\b",
    "threat": r"(?i)\b(?:kill yourself|(?:will|gonna|going to) (?:kill|hurt|destroy) you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
    "shouting": r"[A-Z]{4}!!",
}
# Labeling functions over the matches from all lexicons combined. Only the last votes non-toxic.
_AGGREGATE_LABELING_FUNCTIONS = ("repeated_abuse", "dense_abuse", "no_abuse")
_DENSE_ABUSE_SHARE = 0.005
_NUM_MINED_LEXICONS = 4
_NUM_AGGREGATE_FEATURES = 3


class FeatureBatch(NamedTuple):
    """A batch's vote matrix, and its features as a sparse COO matrix sorted by text index."""

    votes: np.ndarray
    texts: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Panel:
    """The full set of labeling functions. ``listed[i, j]`` is true if lexicon j has ``terms[i]``."""

    lexicon_names: tuple[str, ...]
    patterns: Mapping[str, str]
    terms: pa.Array
    listed: np.ndarray

    @classmethod
    def of(
        cls,
        lexicons: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str],
        mined_terms: Sequence[str] = (),
        feature_terms: Sequence[str] = (),
    ) -> "Panel":
        """Build the labeling functions, splitting ``mined_terms`` round-robin into extra lexicons.

        Any ``feature_terms`` that are not in a lexicon are used only as features.
        """
        mined_lexicons = {
            f"mined_{k}": mined_terms[k::_NUM_MINED_LEXICONS]
            for k in range(_NUM_MINED_LEXICONS)
        }
        term_sets = {
            name: set(lexicon)
            for name, lexicon in {**lexicons, **mined_lexicons}.items()
        }
        terms = sorted(set(feature_terms).union(*term_sets.values()))
        membership = np.array(
            [[term in term_set for term in terms] for term_set in term_sets.values()],
            bool,
        ).T
        return cls(
            tuple(term_sets), dict(patterns), pa.array(terms, pa.string()), membership
        )

    @property
    def voters(self) -> tuple[str, ...]:
        return (*self.lexicon_names, *self.patterns, *_AGGREGATE_LABELING_FUNCTIONS)

    @property
    def votes_toxic(self) -> np.ndarray:
        return np.array(self.voters) != _AGGREGATE_LABELING_FUNCTIONS[-1]

    @property
    def n_features(self) -> int:
        return _NUM_AGGREGATE_FEATURES + len(self.patterns) + len(self.terms)

    def examine(self, texts: pa.Array) -> FeatureBatch:
        """Apply the labeling functions and extract features from a batch of complete texts."""
        words = WordBatch(texts)
        matched_words, matched_terms = words.find(self.terms)
        pairs, counts = np.unique(
            words.text_of[matched_words] << 32 | matched_terms, return_counts=True
        )
        text_idx = pairs >> 32
        term_idx = pairs & 2**32 - 1

        lexicon_votes = np.zeros((len(texts), len(self.lexicon_names)), bool)
        np.logical_or.at(lexicon_votes, text_idx, self.listed[term_idx])
        pattern_votes = [
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in self.patterns.values()
        ]
        abusive_words = np.unique(matched_words[self.listed.any(axis=1)[matched_terms]])
        hits = np.bincount(words.text_of[abusive_words], minlength=len(texts))
        hit_rate = hits / np.maximum(words.per_text, 1)
        aggregate_votes = [hits >= 2, hit_rate >= _DENSE_ABUSE_SHARE, hits == 0]

        aggregate_features = [
            np.log1p(hits),
            np.log1p(hit_rate / _DENSE_ABUSE_SHARE),
            hits >= 2,
        ]
        dense = np.column_stack([*aggregate_features, *pattern_votes])
        rows, columns = np.nonzero(dense)
        # Normalize so that a text matching hundreds of terms does not outweigh one matching a few.
        weights = np.log1p(counts) / np.sqrt(np.bincount(text_idx)[text_idx])
        entries = [
            (rows, text_idx),
            (columns, dense.shape[1] + term_idx),
            (dense[rows, columns], weights),
        ]
        order = np.argsort(np.concatenate(entries[0]), kind="stable")
        sparse = (np.concatenate(parts)[order] for parts in entries)
        return FeatureBatch(
            np.column_stack([lexicon_votes, *pattern_votes, *aggregate_votes]), *sparse
        )
