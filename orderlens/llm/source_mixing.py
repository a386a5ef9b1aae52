"""Mix sources to target weights with capped water-filling, using only DataFrame operations.

A word budget is allocated to sources by weight. A source that would be repeated more than
`max_epochs` times is capped, and its excess is redistributed by weight until none exceeds its cap.
Each document is included once per full epoch of its source, and the fractional epoch is sampled in
seeded hash order. No step moves an entire source, or all sources, into a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.sql import literal, map_lookup
from orderlens.llm.frames import passthrough_struct, column, checkpoint_and_cleanup
from orderlens.llm.words import split_words
from orderlens.operators.frames import with_columns, project, summarise
from orderlens.operators.joins import join_lookup
from orderlens.operators.ordering import assign_range_partitions, add_running_totals

MAX_EPOCHS = 3.0
SEED = 42

Weights = Mapping[str | None, float] | Sequence[float]

_RESULT_COLUMNS = ("size", "source_size", "target", "copies")


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and the `copies` to include.

    `weights` maps sources to weights, defaulting to 0. A sequence is assigned round-robin to the
    sources in code point order, nulls last. The targets sum to `budget` times the corpus size, unless
    every source is capped. Each source's sampled word count is within half a document of its target,
    and the result is deterministic for the same rows and seed.

    Null is treated as a separate source. A text that is null or has no words has size 0, and a source
    without words gets no copies. Rows with the same id and text, including nulls, are sampled together
    as one document. Texts are never truncated. Empty input returns no rows. Existing columns with an
    output name are overwritten.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "a mixture needs weights, and no weight, budget or number of epochs can be negative"
        )
    rows = docs.select(
        passthrough_struct(docs, _RESULT_COLUMNS),
        F.struct(
            column(source).isNull().alias("unnamed"),
            column(source).cast("string").alias("name"),
        ).alias("source"),
        F.xxhash64(F.lit(seed), column(doc_id), column(text)).alias("draw"),
        F.size(split_words(column(text))).cast("bigint").alias("size"),
    )
    doc_sizes = checkpoint_and_cleanup(
        summarise(rows, ["source", "draw"], size="sum(size)")
    )
    sources = _with_weights(
        summarise(doc_sizes, ["source"], source_size="sum(size)"), weights
    )
    quotas = checkpoint_and_cleanup(
        _with_epochs(_with_targets(checkpoint_and_cleanup(sources), budget, max_epochs))
    )
    quotas = checkpoint_and_cleanup(
        quotas.join(_find_sampling_cutoffs(doc_sizes, quotas), "source", "left")
    )

    joined = join_lookup(rows, quotas, ["source"], "draw")
    return with_columns(joined, copies="epochs + IF(draw <= last_draw, 1, 0)").select(
        "row.*", *_RESULT_COLUMNS
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged as planned by `plan_mixture` with these options."""
    col_names = {
        alias: options.pop(alias, alias) for alias in ("doc_id", "text", "source")
    }
    rows = docs.select(
        passthrough_struct(docs, ()).alias("original"),
        *(column(name).alias(alias) for alias, name in col_names.items()),
    )
    sampled = plan_mixture(rows, weights, **options).filter("copies > 0")
    return sampled.selectExpr("original", "explode(sequence(1, copies))").select(
        "original.*"
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_lookup = map_lookup(
            "source.name",
            {
                name: float(weight)
                for name, weight in weights.items()
                if name is not None
            },
        )
        null_source_weight = literal(float(weights.get(None, 0)))
        return with_columns(
            sources,
            weight=f"IF(source.unnamed, {null_source_weight}, coalesce({weight_lookup}, 0D))",
        )
    numbered = add_running_totals(
        assign_range_partitions(with_columns(sources, one="1L"), [], "source"),
        [],
        "source",
        ["one"],
    )
    round_robin_weight = (
        f"{literal(list(map(float, weights)))}[int((one_through - 1) % {len(weights)})]"
    )
    return project(numbered, "source", "source_size", weight=round_robin_weight)


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` word count, solving the capped water-filling without iterating.

    Sources reach their caps in order of cap / weight. For each source, capping all earlier ones and
    dividing the remaining budget by the remaining weight gives a candidate level, in words per unit
    weight. Capping a source that exceeds its cap raises the level and capping any other lowers it,
    so the maximum candidate is the final level.
    """
    capped = with_columns(sources, cap=f"source_size * {literal(float(max_epochs))}")
    word_budget = float(
        budget * (sources.selectExpr("sum(source_size)").first()[0] or 0)
    )
    ordered = assign_range_partitions(
        with_columns(
            capped.filter("weight > 0"), turn="struct(cap / weight AS brim, source)"
        ),
        [],
        "turn",
    )
    level_sql = f"({literal(word_budget)} - (cap_through - cap)) / greatest(weight_total - weight_through + weight, weight)"
    level = (
        add_running_totals(ordered, [], "turn", ["cap", "weight"])
        .selectExpr(f"max({level_sql})")
        .first()[0]
    )
    return with_columns(capped, target=f"least(cap, weight * {literal(level or 0.0)})")


def _with_epochs(sources: DataFrame) -> DataFrame:
    full_epochs = "coalesce(floor(try_divide(target, source_size)), 0)"
    return project(
        sources,
        "source",
        "source_size",
        "target",
        epochs=full_epochs,
        fraction="target - epochs * source_size",
    )


def _find_sampling_cutoffs(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return each source's cutoff: the hash of the last document whose midpoint is within the fractional epoch."""
    running_totals = add_running_totals(
        assign_range_partitions(doc_sizes, ["source"], "draw"),
        ["source"],
        "draw",
        ["size"],
    )
    within_quota = join_lookup(running_totals, quotas, ["source"], "draw").filter(
        "size_through - size / 2 < fraction"
    )
    return summarise(within_quota, ["source"], last_draw="max(draw)")
