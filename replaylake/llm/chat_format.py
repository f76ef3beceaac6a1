"""Rendering logged conversations for training, after collapsing their snapshots.

A service that logs the whole history with every request stores one conversation many times, each a prefix of the
next. Training on all of them would weigh the first turns many times over. Only built-in functions are used. The
comparison runs on hashes, and the texts are shuffled once, to be rendered.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    replace,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.ordering import (
    with_preceding_aggregates,
    number_rows,
    split_by_group_size,
)
from replaylake.session import materialize_as_table

UNKNOWN_ROLE = "unknown"

_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `opening`, role, `after_role`, text, `closing` and `after_turn`. The default is ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 4096,
) -> DataFrame:
    """Render the conversations in `conv_id`, `turn`, `role` and `text` that are no prefix of a longer one.

    Conversations are compared by their sequence of roles and texts, whatever their turn numbers. Of equal ones, the
    lowest id stays. Each gives one row, or one per `turns_per_part` turns, numbered in `part` from 0:

    - `text` and its `n_turns`. A marker of the template inside a message is broken by a space, so it forges no turn.
    - `trained_spans`: the trained roles' messages with their closing marker, in code points, the end left out.
    - `n_snapshots`: the logged conversations that equal this one or are a prefix of it.

    Rows without a `conv_id` are left out. A null role is `unknown`, a null text is empty, and no text is shortened.
    Turns without a number come last, turns with the same number go by their hash, and repeated rows count once.
    No rows give no rows, and other columns are ignored.
    """
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turns = turns.withColumns(
        {half: xxhash64(lit(half), "role", "text") for half in _HASH_HALVES}
    )
    prefixes = materialize_as_table(
        _compute_prefix_hashes(
            *_number_turns(turns.drop("role", "text"), turns_per_part)
        )
    )
    maximal = materialize_as_table(_find_maximal_conversations(prefixes))
    short, long = _number_turns(turns, turns_per_part)
    kept = [
        short.join(maximal, "conv_id"),
        *([] if long is None else [skew_join(long, maximal, "conv_id")]),
    ]
    return union_by_name(
        _render_conversations(rows, template, turns_per_part) for rows in kept
    )


def _number_turns(
    turns: DataFrame, turns_per_task: int
) -> tuple[DataFrame, DataFrame | None]:
    """The distinct turns with their `ordinal`: of the conversations that fit in a task, and of any longer ones."""
    order = [asc_nulls_last("turn"), *_HASH_HALVES]
    short, long = split_by_group_size(turns, "conv_id", turns_per_task)
    ordinal = (
        row_number().over(Window.partitionBy("conv_id").orderBy(*order)).cast("long")
    )
    long = (
        None
        if long is None
        else number_rows(long.distinct(), ["conv_id"], order, "ordinal")
    )
    return short.distinct().withColumn("ordinal", ordinal), long


def _compute_prefix_hashes(short: DataFrame, long: DataFrame | None) -> DataFrame:
    """For each turn, the rolling hashes of the turns `before` it and of the `prefix` that it ends.

    The rolling hash is a running sum of each turn's hash with its ordinal, so it can be carried across tasks.
    """
    terms = {
        f"sum_{half}": xxhash64(half, "ordinal").cast("decimal(20,0)")
        for half in _HASH_HALVES
    }
    earlier = (
        Window.partitionBy("conv_id")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = short.withColumns(
        {name: zeroifnull(F.sum(term).over(earlier)) for name, term in terms.items()}
    )
    if long is not None:
        summed = summed.unionByName(
            with_preceding_aggregates(long, ["conv_id"], ["ordinal"], sums=terms)
        )

    def digest(length: Column, sums: list[Column]) -> Column:
        halves = (
            xxhash64(total.cast("decimal(38,0)")).alias(half)
            for half, total in zip(_HASH_HALVES, sums)
        )
        return struct(length.alias("length"), *halves)

    return summed.select(
        "conv_id",
        digest(col("ordinal") - 1, [col(name) for name in terms]).alias("before"),
        digest(
            col("ordinal"), [col(name) + term for name, term in terms.items()]
        ).alias("prefix"),
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    whole = prefixes.groupBy("conv_id").agg(F.max("prefix").alias("prefix"))
    distinct = whole.groupBy("prefix").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n")
    )
    continued = prefixes.select(col("before").alias("prefix")).distinct()
    maximal = distinct.join(continued, "prefix", "left_anti").select("conv_id")

    logged = skew_join(
        prefixes.select("conv_id", "prefix"), distinct.drop("conv_id"), "prefix"
    )
    return (
        logged.groupBy("conv_id")
        .agg(F.sum("n").alias("n_snapshots"))
        .join(maximal, "conv_id")
    )


def _sanitize_template_markers(value: str, template: ChatTemplate) -> Column:
    text = col(value)
    for marker in (template.opening, template.closing):
        if len(marker) > 1:
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
    return text


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    header = concat(
        lit(template.opening),
        _sanitize_template_markers("role", template),
        lit(template.after_role),
    )
    pieces = turns.select(
        "conv_id",
        floor((col("ordinal") - 1) / turns_per_part).alias("part"),
        "ordinal",
        "n_snapshots",
        concat(
            header,
            _sanitize_template_markers("text", template),
            lit(template.closing + template.after_turn),
        ).alias("piece"),
        when(col("role").isin(*template.trained_roles), F.length(header)).alias(
            "trained_from"
        ),
    )
    in_order = (
        Window.partitionBy("conv_id", "part")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    pieces = pieces.withColumn("end", F.sum(F.length("piece")).over(in_order))
    start = col("end") - F.length("piece") + col("trained_from")
    span = struct(
        start.alias("start"), (col("end") - len(template.after_turn)).alias("end")
    )
    return pieces.groupBy("conv_id", "part").agg(
        array_join(
            sort_array(collect_list(struct("ordinal", "piece")))["piece"], ""
        ).alias("text"),
        count("*").alias("n_turns"),
        sort_array(collect_list(when(start.isNotNull(), span))).alias("trained_spans"),
        F.max("n_snapshots").alias("n_snapshots"),
    )
