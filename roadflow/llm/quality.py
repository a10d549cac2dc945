"""Threshold-based quality rules, compiled into a single projection of built-in functions.

The rules follow the published Gopher filters (Rae et al., 2021). A word is a run of characters
other than ASCII whitespace, and lines end at a line feed.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from roadflow.functions.columns import unique_column_name
from roadflow.llm.columns import let, text_or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by are this at from have not or an
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en des un du une que est pour qui dans par avec pas sur au
    de la que el en y los del se las por un para con no una su al es lo
""".split()

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_stop_words",
    "n_repeat_words",
    "n_echo_words",
    "n_exclaimed_words",
    "n_lines",
    "n_dup_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on one of ``COUNT_COLUMNS``, or on its ratio to the count ``per``.

    The rule passes if the denominator is zero or the text has fewer than ``from_words`` words.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if unknown := {self.count, self.per} - {*COUNT_COLUMNS, None}:
            raise ValueError(
                f"Rule {self.name} names unknown counts: {sorted(unknown)}"
            )

    def fails(self, counts: Column) -> Column:
        """Return a boolean column that is true where the ``counts`` struct violates this rule."""
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        out_of_bounds = (value < lit(self.at_least)) | (value > lit(self.at_most))
        return coalesce(out_of_bounds, lit(False)) & (
            counts["n_words"] >= self.from_words
        )


BASE_RULES = (
    Rule("too_short", "n_words", at_least=20),
    Rule("repeated_words", "n_repeat_words", per="n_words", at_most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", at_least=2.5, at_most=12),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.2),
    Rule("stop_words", "n_stop_words", per="n_words", at_least=0.05, from_words=50),
    Rule("echoes", "n_echo_words", per="n_words", at_most=0.4),
    Rule("exclamations", "n_exclaimed_words", per="n_words", at_most=0.3),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


def _count_matching(values: Column, predicate: Callable[..., Column]) -> Column:
    return size(F.filter(values, predicate))


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _window_hashes(ngrams: Column, width: int = 1) -> Column:
    """Hash each sliding window of ``REPEAT_WINDOW`` words by combining ``width``-word n-grams."""
    if width == REPEAT_WINDOW:
        return ngrams
    shift = min(width, REPEAT_WINDOW - width)

    def combine_ngrams(values: Column) -> Column:
        length = greatest(size(values) - shift, lit(0))
        slices = F.slice(values, 1, length), F.slice(values, 1 + shift, length)
        return zip_with(*slices, lambda left, right: xxhash64(left, right))

    return _window_hashes(let(ngrams, combine_ngrams), width + shift)


def _duplicate_key_positions(
    keys: Column, get_position: Callable[[Column], Column]
) -> Column:
    """The sorted places of the keys that occur more than once."""

    def select_duplicate_positions(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["key"].isin(
                *[get(sorted_entries, i + offset)["key"] for offset in (-1, 1)]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["place"])

    def with_position(key: Column, i: Column) -> Column:
        return struct(key.alias("key"), get_position(i).alias("place"))

    return let(sort_array(transform(keys, with_position)), select_duplicate_positions)


def _count_covered_words(positions: Column) -> Column:
    """Count the words covered by at least one window, given the sorted window start positions."""
    non_overlapping_lengths = transform(
        positions,
        lambda position, i: least(get(positions, i + 1) - position, lit(REPEAT_WINDOW)),
    )
    return aggregate(non_overlapping_lengths, lit(0), lambda acc, length: acc + length)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, finding candidates by hash and verifying their text."""

    def find_candidates(hashes: Column) -> Column:
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates, _duplicate_key_positions(hashes, lambda i: i)
        ).otherwise(array())

    def verify_candidates(positions: Column) -> Column:
        def window_text(position: Column) -> Column:
            return concat_ws(
                " ", *[words[position + offset] for offset in range(REPEAT_WINDOW)]
            )

        return _duplicate_key_positions(
            transform(positions, window_text), lambda i: positions[i]
        )

    return let(
        let(let(_window_hashes(words), find_candidates), verify_candidates),
        _count_covered_words,
    )


def compute_text_counts(text: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Return a struct of all ``COUNT_COLUMNS`` for a non-null text, in O(n log n) for n words."""
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_stop_words": _count_matching(
                words, lambda word: word.isin(stop_word_forms)
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_echo_words": _count_matching(
                words, lambda word, i: word == get(words, i - 1)
            ),
            "n_exclaimed_words": _count_matching(
                words, lambda word: word.endswith("!")
            ),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(r"^\s*[-*•]\s")
            ),
            "n_ellipsis_lines": _count_matching(lines, _ends_with_ellipsis),
        }
        return struct(
            *[counts[name].cast("long").alias(name) for name in COUNT_COLUMNS]
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def failed_rules(counts: Column, rules: Sequence[Rule]) -> Column:
    """Return the names of the rules that the ``counts`` struct fails, in the order of ``rules``."""
    failures = array(*[when(rule.fails(counts), rule.name) for rule in rules])
    return array_compact(failures.cast("array<string>"))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add all ``COUNT_COLUMNS``, ``failed_rules`` and ``kept``, which is true if no rule fails.

    Each row is evaluated independently on its full text, so ids may be null or duplicated and no
    shuffle is needed. A null or empty text has all-zero counts and fails ``too_short`` by default.
    """
    counts_col = unique_column_name(docs, "counts")
    return (
        docs.withColumn(counts_col, compute_text_counts(text_or_empty(), stop_words))
        .withColumns({name: col(counts_col)[name] for name in COUNT_COLUMNS})
        .withColumn("failed_rules", failed_rules(col(counts_col), rules))
        .withColumn("kept", size("failed_rules") == 0)
        .drop(counts_col)
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, unchanged."""
    counts = compute_text_counts(text_or_empty(), stop_words)
    return docs.filter(
        let(counts, lambda row_counts: size(failed_rules(row_counts, rules)) == 0)
    )
