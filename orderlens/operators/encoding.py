"""Label frequency counts, top-N label selection, and ordinal and one-hot encoding."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderlens.errors import DataError, SchemaError
from orderlens.functions.sql import is_in, literal, quote_identifier
from orderlens.functions.text import OTHER
from orderlens.operators.frames import (
    identity_exprs,
    with_columns,
    name_series,
    project,
    stack_series,
    summarise,
)
from orderlens.operators.joins import join_lookup
from orderlens.operators.ordering import assign_range_partitions, add_running_totals
from orderlens.sources.workspace import checkpointed

TOP_LABELS = 10

FREQUENCY_WINDOW = "PARTITION BY column_name ORDER BY lines DESC, label"


@dataclass(frozen=True)
class Vocabulary:
    """The labels used to encode a column, with the row count of each.

    A `grouped` vocabulary maps every unlisted label to `Other`.
    """

    source: str
    grouped: bool
    lines: dict[str, int]

    @property
    def column(self) -> str:
        """The name of the column that holds the encoded labels."""
        return f"{self.source}_grouped" if self.grouped else self.source

    @property
    def labels(self) -> list[str]:
        """The labels in indicator order (ascending by code point)."""
        return sorted(self.lines)

    @property
    def commonest(self) -> str:
        """The most frequent label. Ties go to the label that sorts first."""
        return max(self.labels, key=self.lines.get)

    def indicator_name(self, label: str) -> str:
        return f"{self.column}_{label}"

    def label(self) -> str:
        """Return a SQL expression for a row's label after grouping."""
        source = quote_identifier(self.source)
        return (
            f"IF({is_in(source, self.labels)}, {source}, {literal(OTHER)})"
            if self.grouped
            else source
        )

    def code(self) -> str:
        """Return a SQL expression for the 1-based index of a row's label after grouping, or 0 if unseen.

        Searching 64-bit hashes is many times faster than comparing the strings one by one.
        """
        hashes = ", ".join(f"xxhash64({literal(label)})" for label in self.labels)
        index_expr = (
            f"int(array_position(array({hashes}), xxhash64({quote_identifier(self.source)})))"
            if self.lines
            else "0"
        )
        if self.grouped and OTHER in self.lines:
            return f"int({literal([self.labels.index(OTHER) + 1, *range(1, len(self.lines) + 1)])}[{index_expr}])"
        return index_expr


def label_counts(
    df: DataFrame, columns: Sequence[str], carry: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Count rows (`lines`) and aggregate any `carry` columns per `column_name` and `label`, in one pass."""
    labels_df = stack_series(
        df, ["label"], [[quote_identifier(name)] for name in columns], keep=carry
    )
    return name_series(
        summarise(labels_df, ["series", "label"], lines="count(*)", **aggregates),
        column_name=columns,
    )


def fit_vocabularies(
    df: DataFrame,
    ungrouped_columns: Sequence[str],
    grouped_columns: Sequence[str] = (),
    top: int = TOP_LABELS,
    max_labels: int | None = None,
) -> list[Vocabulary]:
    """Fit vocabularies with all labels of `ungrouped_columns` and the `top` labels of `grouped_columns`.

    The columns must not contain nulls. Each label becomes a column or a coefficient, so all are
    collected to the driver unless `max_labels` is set to reject high-cardinality columns. If ordinal
    codes are enough, use `with_label_codes`, which collects no labels.
    """
    columns = [*ungrouped_columns, *grouped_columns]
    if not columns:
        return []
    # A constant column gives the total row count in the same pass.
    counts_df = label_counts(with_columns(df, _any_line="''"), [*columns, "_any_line"])
    ranked_df = with_columns(counts_df, place=f"row_number() OVER ({FREQUENCY_WINDOW})")
    ranked_df = ranked_df.filter(
        f"place <= {top} OR {is_in('column_name', ungrouped_columns)}"
    )
    if max_labels is not None:
        ranked_df = ranked_df.filter(f"place <= {max(top, max_labels + 1)}")
    ranked_labels = {name: [] for name in [*columns, "_any_line"]}
    for row in sorted(ranked_df.collect(), key=lambda row: row.place):
        ranked_labels[row.column_name].append((row.label, row.lines))

    if high_cardinality := [
        name
        for name in ungrouped_columns
        if max_labels is not None and len(ranked_labels[name]) > max_labels
    ]:
        raise DataError(
            f"more than {max_labels} labels to encode in {', '.join(high_cardinality)}; group them first"
        )
    vocabularies = [
        Vocabulary(name, False, dict(ranked_labels[name])) for name in ungrouped_columns
    ]
    total_rows = sum(count for _, count in ranked_labels["_any_line"])
    for name in grouped_columns:
        top_counts = Counter(dict(ranked_labels[name][:top]))
        vocabularies.append(
            Vocabulary(
                name,
                True,
                dict(top_counts + Counter({OTHER: total_rows - top_counts.total()})),
            )
        )
    return vocabularies


def with_label_codes(
    df: DataFrame, columns: Sequence[str], reference_df: DataFrame, spread_by: str
) -> tuple[DataFrame, dict[str, int]]:
    """Replace each label with its 1-based index among the labels of `reference_df`, or 0 if unseen.

    Labels are indexed in code point order. The codes stay in a lookup table that is joined to the
    input, regardless of cardinality. Also returns the number of codes for each column.
    """
    labels_df = assign_range_partitions(
        with_columns(label_counts(reference_df, columns), one="1L"),
        ["column_name"],
        "label",
    )
    indexed_df = add_running_totals(labels_df, ["column_name"], "label", ["one"])
    codes_df = checkpointed(
        project(indexed_df, "column_name", "label", code="int(one_through)")
    )
    for name in columns:
        lookup_df = project(
            codes_df.filter(f"column_name = {literal(name)}"),
            _code="code",
            **{name: "label"},
        )
        joined_df = join_lookup(df, lookup_df, [name], spread_by, how="left")
        df = project(
            joined_df, **identity_exprs(df.columns) | {name: "coalesce(_code, 0)"}
        )
    cardinalities = dict(
        summarise(codes_df, ["column_name"], labels="count(*)").collect()
    )
    return df, {name: cardinalities.get(name, 0) + 1 for name in columns}


def indicator_names(
    vocabularies: Iterable[Vocabulary], beside: Iterable[str] = ()
) -> list[str]:
    """Return all indicator names in order. Raise if they collide with each other or a column in `beside`."""
    indicators = [
        vocabulary.indicator_name(label)
        for vocabulary in vocabularies
        for label in vocabulary.labels
    ]
    if collisions := [
        name for name, count in Counter([*beside, *indicators]).items() if count > 1
    ]:
        raise SchemaError(
            f"indicator names collide with other columns: {', '.join(collisions)}"
        )
    return indicators


def one_hot(
    df: DataFrame,
    vocabularies: Sequence[Vocabulary],
    leading_columns: Sequence[str],
    trailing_columns: Sequence[str] = (),
) -> DataFrame:
    """Select `leading_columns`, one 0/1 indicator column per label, then `trailing_columns`."""
    columns = [
        *leading_columns,
        *indicator_names(vocabularies, df.columns),
        *trailing_columns,
    ]
    code_exprs, indicator_exprs = {}, []
    for index, vocabulary in enumerate(vocabularies):
        code_exprs[f"_code_{index}"] = vocabulary.code()
        indicator_exprs += [
            f"int(_code_{index} = {code})"
            for code in range(1, len(vocabulary.labels) + 1)
        ]
    return (
        with_columns(df, **code_exprs)
        .selectExpr(
            *map(quote_identifier, leading_columns),
            *indicator_exprs,
            *map(quote_identifier, trailing_columns),
        )
        .toDF(*columns)
    )


def one_hot_array(
    df: DataFrame, vocabularies: Sequence[Vocabulary], keep: Sequence[str]
) -> DataFrame:
    """Select the `keep` columns and one `indicators` array. The job fails if a one-hot vector does not sum to 1.

    Each vector is a slice of a constant array with a single 1, so its cost does not grow with the label count.
    """
    vector_exprs = {}
    for index, vocabulary in enumerate(vocabularies):
        size = len(vocabulary.labels)
        template_array = literal([0] * (size - 1) + [1] + [0] * size)
        vector_exprs[f"_group_{index}"] = (
            f"slice({template_array}, {size + 1} - {vocabulary.code()}, {size})"
        )
    is_valid = " AND ".join(f"array_contains({name}, 1L)" for name in vector_exprs)
    indicators_expr = f"IF({is_valid}, concat({', '.join(vector_exprs)}), raise_error('an indicator group does not sum to 1'))"
    return project(with_columns(df, **vector_exprs), *keep, indicators=indicators_expr)


def encoding_summary(
    df: DataFrame,
    ungrouped_columns: Sequence[str],
    grouped_columns: Sequence[str],
    top: int = TOP_LABELS,
) -> DataFrame:
    """Report each encoded column's cardinality before and after grouping, and the row coverage of retained labels."""
    ranked_df = with_columns(
        label_counts(df, [*ungrouped_columns, *grouped_columns]),
        place=f"row_number() OVER ({FREQUENCY_WINDOW})",
    )
    is_ungrouped = is_in("column_name", ungrouped_columns)
    is_other = f"label = {literal(OTHER)}"
    return summarise(
        with_columns(ranked_df, kept=f"{is_ungrouped} OR place <= {top}"),
        ["column_name"],
        method=f"IF({is_ungrouped}, 'all', 'top{top}')",
        distinct_labels="count(*)",
        levels=f"count_if(kept) + int(bool_or(NOT kept) AND NOT bool_or(kept AND {is_other}))",
        kept_labels="sort_array(collect_list(IF(kept, struct(place, label), NULL))).label",
        covered_lines="sum(IF(kept, lines, 0))",
        coverage_pct="100D * sum(IF(kept, lines, 0)) / sum(lines)",
        other_collision=f"bool_or(NOT kept) AND bool_or({is_other})",
    )
