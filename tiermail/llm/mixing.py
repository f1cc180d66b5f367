"""Mix data sources to target weights with exact token budgets.

Each document gets a hash-based random key that orders it within its source. A source whose budget
exceeds its size is upsampled by repeating it in full, once per epoch. The remaining budget is
filled in key order, and the document that crosses the budget is truncated.

No task processes an entire source. The keys are uniform, so their leading bits split a source into
balanced ranges. Sizes are summed per range, and only those totals are needed to offset later ones.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_extract_all,
    shiftright,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tiermail.errors import InputError
from tiermail.functions.columns import named
from tiermail.functions.constants import value_at
from tiermail.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    null_safe_key,
    index_range,
    text_or_empty,
    pack_row,
    split_words,
)
from tiermail.operators.joins import lookup_join, get_shuffle_partitions
from tiermail.operators.ordering import with_row_number
from tiermail.sources.scratch import materialize

RANGES_PER_TASK = 4


@dataclass(frozen=True)
class MixConfig:
    """Settings that control how much of each source is sampled.

    Attributes:
        weights: Either a mapping from source to weight (0 for unlisted sources), or a sequence
            assigned round-robin to the sources in code point order, nulls last.
        total_ratio: The output size, as a multiple of the corpus size.
        max_epochs: Caps a source's target at this multiple of its size. The excess is
            redistributed to the other sources by weight, or dropped once all are capped.
        seed: Random seed for the document order within each source.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_ratio: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_ratio, self.max_epochs) < 0:
            raise InputError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, ``size``, ``source_size``, source's ``target`` and ``taken`` tokens.

    ``size`` is a row's token count, in any unit. Per source, ``taken`` sums to the target, rounded
    to a whole token and never above the cap. The plan depends only on the rows and the config,
    not on row order or partitioning. Only ids and sizes are shuffled.

    A null or negative size is treated as 0, and null is a valid source. Returns one row per input
    row, including null or duplicate ids; empty input gives empty output. Other columns are ignored.
    """
    doc_id = named(id_column)
    source = named(source_column)
    sampling_columns = _build_sampling_columns(config, source, size, doc_id)
    sizes = materialize(docs.select(*sampling_columns, doc_id.alias("id")), "sizes")
    plan = _allocate_tokens(sizes, config).select(
        "id", "size", "source_size", "target", "taken"
    )
    return plan.withColumnRenamed("id", id_column)


def mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return the mixed corpus, budgeted in words, with one row per sampled document and ``epoch``.

    ``epoch`` is 0-based and replaces any existing column of that name. The document that crosses a
    source's budget is truncated at a word boundary. Documents without words are dropped. Null is
    a valid source, and duplicate rows are treated as separate documents.
    """
    text = text_or_empty(text_column)
    source = named(source_column)
    sampling_columns = _build_sampling_columns(
        config, source, word_count(text), named(id_column), text
    )
    sampled = _allocate_tokens(
        docs.select(pack_row(docs), *sampling_columns), config
    ).filter("taken > 0")
    epochs = index_range(ceil(col("taken") / col("size")).cast("int"))
    remaining = col("taken") - col("epoch") * col("size")
    full_text = col("row")[text_column]
    spaced_words = regexp_extract_all(
        full_text, lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
    )
    truncated = array_join(F.slice(spaced_words, 1, remaining.cast("int")), "")
    overrides = {
        text_column: when(remaining < col("size"), truncated).otherwise(full_text)
    }
    columns = {
        name: col("row")[name] for name in docs.columns if name.lower() != "epoch"
    }
    return sampled.withColumn("epoch", explode(epochs)).select(
        *[column.alias(name) for name, column in (columns | overrides).items()], "epoch"
    )


def word_count(text: Column) -> Column:
    """Return the number of words in a text, or null if the text is null."""
    return array_size(split_words(text)).cast("bigint")


def _build_sampling_columns(
    config: MixConfig, source: Column, size: Column, *hash_columns: Column
) -> list[Column]:
    return [
        null_safe_key(source.cast("string")).alias("source"),
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        xxhash64(lit(config.seed), *hash_columns).alias("key"),
    ]


def _allocate_tokens(df: DataFrame, config: MixConfig) -> DataFrame:
    range_bits = (RANGES_PER_TASK * get_shuffle_partitions(df)).bit_length()
    bucketed = df.withColumn("range", shiftright("key", 64 - range_bits))
    range_totals = bucketed.groupBy("source", "range").agg(
        F.sum("size").alias("range_size")
    )
    ranges = materialize(range_totals, "ranges")
    budgets = materialize(_compute_token_budgets(ranges, config), "budgets")

    offsets = ranges.withColumn(
        "offset", _exclusive_running_sum("range_size", ["source"], ["range"])
    )
    offsets = lookup_join(offsets, budgets, "source", counted_in="ranges")
    preceding_tokens = col("offset") + _exclusive_running_sum(
        "size", ["source", "range"], ["key", "size"]
    )
    partial_epoch_tokens = least(
        "size", greatest(col("remainder") - preceding_tokens, lit(0))
    )
    allocated_tokens = col("epochs") * col("size") + partial_epoch_tokens
    return bucketed.join(offsets, ["source", "range"]).withColumn(
        "taken", allocated_tokens
    )


def _exclusive_running_sum(
    column: str, partition_by: list[str], order_by: list[str]
) -> Column:
    window = (
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(column).over(window))


def _compute_token_budgets(ranges: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a token ``remainder``."""
    totals = ranges.groupBy("source").agg(
        F.sum("range_size").alias("source_size"), count("*").alias("ranges")
    )
    sources = materialize(_with_weights(totals, config.weights), "sources")
    cap = col("source_size") * float(config.max_epochs)
    target = least(
        cap, col("weight") * _solve_share_per_weight(sources, cap, config.total_ratio)
    )
    budget = least(floor(target + 0.5), floor(cap))
    size = greatest("source_size", lit(1))
    budget_columns = {
        "epochs": call_function("div", budget, size),
        "remainder": budget % size,
    }
    return sources.withColumns({"target": target, **budget_columns}).drop("weight")


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    name = col("source.value")
    if isinstance(weights, Mapping):
        entries = [
            (key, float(weight)) for key, weight in weights.items() if key is not None
        ]
        weight_map = create_map(*map(lit, chain(*entries))).cast("map<string,double>")
        null_weight = when(name.isNull(), float(weights.get(None, 0)))
        return sources.withColumn(
            "weight", coalesce(weight_map[name], null_weight, lit(0.0))
        )
    weight_index = (col("position") - 1) % len(weights)
    ordered = with_row_number(sources, "position", name.asc_nulls_last())
    weight = value_at(map(float, weights), weight_index.cast("int"), "double")
    return ordered.withColumn("weight", weight).drop("position")


def _solve_share_per_weight(
    sources: DataFrame, cap: Column, total_ratio: float
) -> float:
    """Return tokens per unit weight, redistributing excess until no more sources hit their cap."""
    share = 0.0
    while True:
        is_capped = cap <= col("weight") * share
        remaining = F.sum(
            col("source_size") * float(total_ratio) - when(is_capped, cap).otherwise(0)
        )
        (next_share,) = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if next_share is None or next_share <= share * (1 + 1e-12):
            return share
        share = next_share
