"""Text statistics as Column expressions over a text and its word array."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.llm.words import WORD_PATTERN

PHRASE_WORDS = 5


def count_repeated_words(words: Column, length: int = PHRASE_WORDS) -> Column:
    """Count the words covered by n-grams of `length` words that occur more than once in the text.

    A cheap hash check rules out most texts. For the rest, n-grams are sorted to make duplicates adjacent.
    """
    ngram_count = F.size(words) - length + 1
    starts = F.sequence(F.lit(1), ngram_count)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, length))
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, length)).alias("run"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["run"] == F.get(sorted_ngrams, i - 1)["run"]) | (
                ngram["run"] == F.get(sorted_ngrams, i + 1)["run"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        new_word_counts = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(length)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    exact_count = _bind_once(
        _bind_once(
            F.sort_array(F.transform(starts, build_ngram)), find_duplicate_starts
        ),
        count_covered_words,
    )
    return (
        F.when(ngram_count < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == ngram_count, 0)
        .otherwise(exact_count)
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is referenced inside a lambda."""
    return F.transform(F.array(value), func)[0]


def _matching_lines(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(pattern))


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_characters(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda _, words: F.size(words),
    "word_chars": lambda _, words: F.length(F.concat_ws("", words)),
    "n_letterless_words": lambda _, words: F.size(
        F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
    ),
    "n_repeat_words": lambda _, words: count_repeated_words(words),
    "n_symbols": lambda text, _: _count_characters(text, "#*$%&|<>"),
    "n_capitals": lambda text, _: _count_characters(text, r"\p{Lu}"),
    "n_lines": lambda text, _: F.size(_matching_lines(text)),
    "n_dup_lines": lambda text, _: _bind_once(_matching_lines(text), _count_duplicates),
    "n_bullet_lines": lambda text, _: F.size(
        _matching_lines(text, r"^[ \t]*[-*•‣◦▪][ \t]")
    ),
    "n_ellipsis_lines": lambda text, _: F.size(
        _matching_lines(text, r"(\.\.\.|…)[ \t\r]*\z")
    ),
}
