"""Quality filtering with a short-circuiting rule cascade, using only DataFrame operations.

Each rule is profiled on a sample. The rules are then ordered by rejections per unit of time and
combined into one `CASE` expression, so evaluation stops at the first rule that rejects a document.
The order affects the cost and the reported rejection reason, but never which documents are kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.frames import passthrough_struct, column
from orderlens.llm.text_measures import MEASURES
from orderlens.llm.words import split_words
from orderlens.session import cached

SAMPLE_ROWS = 1000
SEED = 42

Measure = Callable[[str], Column]

_MIN_COST_SECONDS = 1e-3
# With one task per input split, scheduler overhead would dominate the rule timings.
_SAMPLE_TASKS = 4


@dataclass(frozen=True)
class QualityRule:
    """A named rejection rule. `rejects` takes a function that looks up any of the `MEASURES` by name."""

    name: str
    rejects: Callable[[Measure], Column]


TOO_SHORT = QualityRule("too_short", lambda measure: measure("n_words") < 10)
REPEATED_PHRASES = QualityRule(
    "repeated_phrases",
    lambda measure: 100 * measure("n_repeat_words") > 20 * measure("n_words"),
)

# Thresholds modelled on the Gopher and C4 filters, excluding the English-specific ones.
RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    QualityRule(
        "repeated_lines",
        lambda measure: 100 * measure("n_dup_lines") > 30 * measure("n_lines"),
    ),
    QualityRule(
        "symbols", lambda measure: 100 * measure("n_symbols") > 10 * measure("n_words")
    ),
    QualityRule(
        "odd_word_length",
        lambda measure: ~F.try_divide(
            measure("word_chars"), measure("n_words")
        ).between(2.5, 12),
    ),
    QualityRule(
        "few_letters",
        lambda measure: 100 * measure("n_letterless_words") > 30 * measure("n_words"),
    ),
    QualityRule(
        "shouting",
        lambda measure: 100 * measure("n_capitals") > 50 * measure("word_chars"),
    ),
    QualityRule(
        "bullet_lines",
        lambda measure: 100 * measure("n_bullet_lines") > 90 * measure("n_lines"),
    ),
    QualityRule(
        "cut_off_lines",
        lambda measure: 100 * measure("n_ellipsis_lines") > 30 * measure("n_lines"),
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
    text: str = "text",
) -> DataFrame:
    """Add a `kept` flag and `rejected_by`, the first rule in the cascade that rejects the full text.

    The measures listed in `report` are added to every row and reused by the rules at no extra cost.
    Rule order is based on timings from about `sample_rows` rows, so `rejected_by` can differ between
    runs for a text that fails several rules.

    A null text is treated as empty, and therefore too short. A rule that evaluates to null does not
    reject the row. `kept` depends only on the text, so it is the same for duplicate rows. Empty input
    returns no rows. Existing columns with an output name are overwritten.
    """
    text_col = F.coalesce(column(text), F.lit("")).alias("text")
    rows = docs.select(
        passthrough_struct(docs, [*report, "rejected_by", "kept"]), text_col
    )
    sample_fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = (
        docs.select(text_col).sample(sample_fraction, SEED).repartition(_SAMPLE_TASKS)
    )

    def resolve_measure(name: str) -> Column:
        return F.col(name) if name in report else _measure_column(name)

    with cached(_with_measures(sample, report)) as cached_sample:
        cascade = order_rules(
            rules, *_profile_rules(cached_sample, rules, resolve_measure)
        )
    rejected_by = F.when(F.lit(False), F.lit(""))
    for rule in cascade:
        rejected_by = rejected_by.when(rule.rejects(resolve_measure), rule.name)
    evaluated = _with_columns_no_inline(
        _with_measures(rows, report), {"rejected_by": rejected_by}
    )
    return evaluated.select(
        "row.*", *report, "rejected_by", F.isnull("rejected_by").alias("kept")
    )


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[QualityRule]:
    """Order rules greedily by remaining rows rejected per unit cost, breaking ties by lowest cost.

    `outcome_counts` maps each combination of rule outcomes to its row count.
    """
    pending, remaining, cascade = list(range(len(rules))), Counter(outcome_counts), []
    while pending:
        rejection_counts = [
            sum(count for outcome, count in remaining.items() if outcome[i])
            for i in range(len(rules))
        ]
        best = max(pending, key=lambda i: (rejection_counts[i] / costs[i], -costs[i]))
        pending.remove(best)
        cascade.append(rules[best])
        remaining = Counter(
            {
                outcome: count
                for outcome, count in remaining.items()
                if not outcome[best]
            }
        )
    return cascade


def _profile_rules(
    sample: DataFrame, rules: Sequence[QualityRule], measure: Measure
) -> tuple[list[float], dict[tuple[bool, ...], int]]:
    """Return each rule's cost in seconds above a baseline scan, and the row count per combination of outcomes."""
    predicates = [F.coalesce(rule.rejects(measure), F.lit(False)) for rule in rules]
    outcome_counts = {
        tuple(outcome): count
        for outcome, count in sample.groupBy(F.array(*predicates)).count().collect()
    }

    def time_predicate(predicate: Column) -> float:
        writer = sample.select(predicate).write.format("noop").mode("append")
        start = time.perf_counter()
        writer.save()
        return time.perf_counter() - start

    timings = [
        time_predicate(predicate) for predicate in [*predicates, F.isnull("text")]
    ]
    return [
        max(timing - min(timings), _MIN_COST_SECONDS) for timing in timings[:-1]
    ], outcome_counts


def _measure_column(name: str) -> Column:
    return MEASURES[name](F.col("text"), F.col("words")).cast("bigint")


def _with_measures(rows: DataFrame, report: Sequence[str]) -> DataFrame:
    with_words = _with_columns_no_inline(rows, {"words": split_words(F.col("text"))})
    return (
        _with_columns_no_inline(
            with_words, {name: _measure_column(name) for name in report}
        )
        if report
        else with_words
    )


def _with_columns_no_inline(
    rows: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns through a generator so that Catalyst does not inline their expressions at each use."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )
