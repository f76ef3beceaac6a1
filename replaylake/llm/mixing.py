"""Mix sources to target weights using Pareto order sampling (Rosén, "On sampling with probability proportional
to size", 1997).

For a source with 1.4 epochs, every document gets one guaranteed copy, and a sample covering 0.4 of its words gets a
second. All sizes are in words. No step gathers all documents of a source, or all sources, into a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    map_from_arrays,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from replaylake.llm.documents import unique_column_name
from replaylake.llm.texts import WORD_PATTERN
from replaylake.operators.joins import skew_join
from replaylake.operators.ordering import with_preceding_aggregates, number_rows
from replaylake.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_epochs: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of `copies` and words that each (`doc_id`, `source`, `text`) row contributes to the mix.

    `weights` is either a mapping by source, where missing sources get weight 0, or a list cycled over the sources in
    code point order, nulls last. A budget of `total_share` times the corpus word count is allocated by weight. Each
    `target` is capped at `max_epochs` times its `source_size`, and the excess is redistributed by weight.

    A document's `inclusion` probability is proportional to `preference`, an expression on `docs` that defaults to the
    log of its size. Documents are ranked by random odds divided by inclusion odds, then selected until the sample
    reaches its word budget, so a source misses its target by at most half a document.

    The random value depends only on `seed` and the row, so reruns are deterministic. Null sources and ids are treated
    as regular values. Null or empty text has size 0 and gets only the guaranteed copies. Rows that match on all three
    columns are sampled together. Empty input returns an empty result, and other columns are ignored.
    """
    plan = _plan_distinct_rows(docs, weights, total_share, max_epochs, preference, seed)
    return _replicate_rows(plan, col("n_rows")).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "copies",
        "inclusion",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_epochs: int = 2,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return each row of `docs`, with all its columns, replicated as many times as `plan_mix` specifies."""
    key_col = unique_column_name(docs, "row")
    copies_col = unique_column_name(docs, "copies")
    plan = _plan_distinct_rows(docs, weights, total_share, max_epochs, preference, seed)
    selected = (
        plan.filter(col("copies") > 0).select("row", "copies").toDF(key_col, copies_col)
    )
    return _replicate_rows(
        skew_join(docs.withColumn(key_col, _row_key()), selected, key_col),
        col(copies_col),
    ).drop(key_col, copies_col)


def _row_key() -> Column:
    return struct(
        col("doc_id").alias("doc_id"),
        col("source").alias("source"),
        xxhash64("text").alias("text"),
    )


def _replicate_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Emit each row `n_copies` times (must be at least 1). Exploding in two stages keeps the arrays small."""
    start_col = unique_column_name(df, "first_copy")
    copy_col = unique_column_name(df, "copy")
    chunk_size = 1 << 16
    return (
        df.withColumn(start_col, explode(sequence(lit(1), n_copies, lit(chunk_size))))
        .withColumn(
            copy_col,
            explode(
                sequence(start_col, least(n_copies, col(start_col) + chunk_size - 1))
            ),
        )
        .drop(start_col, copy_col)
    )


def _plan_distinct_rows(
    docs: DataFrame,
    weights: Weights,
    total_share: float,
    max_epochs: int,
    preference: Column | None,
    seed: int,
) -> DataFrame:
    size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    preference_score = greatest(
        log1p(size) if preference is None else preference.cast("double"), lit(0.0)
    )
    distinct_rows = materialize(
        docs.select(
            _row_key().alias("row"),
            size.alias("size"),
            preference_score.alias("preference"),
        )
        .groupBy("row", "size")
        .agg(count("*").alias("n_rows"), F.max("preference").alias("preference"))
        .withColumns(
            {"source": col("row.source"), "words": col("size") * col("n_rows")}
        )
    )
    # Sum as decimals because a sum of doubles depends on row order.
    preferred_words = F.sum(
        (col("preference") * col("words")).cast("decimal(38,9)")
    ).cast("double")
    sources = distinct_rows.groupBy("source").agg(
        F.sum("words").alias("source_size"), preferred_words.alias("preferred_words")
    )
    targets = _with_targets(_with_weights(sources, weights), total_share, max_epochs)

    uniform = (shiftrightunsigned(xxhash64("row", lit(seed)), 12) + 0.5) / 2**52
    inclusion_prob = zeroifnull(
        try_divide(col("sample_size") * col("preference"), col("preferred_words"))
    )
    pareto_rank = try_divide(
        uniform * (1 - col("inclusion")), (1 - uniform) * col("inclusion")
    )
    ranked = (
        skew_join(distinct_rows, targets, "source", nulls_match=True)
        .withColumn("certain", floor(zeroifnull(try_divide("target", "source_size"))))
        .withColumn("sample_size", col("target") - col("certain") * col("source_size"))
        .withColumn("inclusion", least(inclusion_prob, lit(1.0)))
        .withColumn("pareto_rank", pareto_rank)
    )
    ranked = with_preceding_aggregates(
        ranked,
        ["source"],
        [asc_nulls_last("pareto_rank"), "row"],
        sums={"ahead": col("words")},
    )
    is_sampled = (col("inclusion") > 0) & (
        col("ahead") + col("words") / 2 <= col("sample_size")
    )
    return ranked.withColumn("copies", col("certain") + is_sampled.cast("long"))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        named_weights = {
            source: float(weight)
            for source, weight in weights.items()
            if source is not None
        }
        weight_map = map_from_arrays(
            lit(list(named_weights)), lit(list(named_weights.values()))
        ).cast("map<string,double>")
        weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
            weight_map[col("source")]
        )
        return sources.withColumn("weight", zeroifnull(weight))
    cyclic_weight = get(
        lit([float(weight) for weight in weights]),
        ((col("place") - 1) % len(weights)).cast("int"),
    )
    return (
        number_rows(sources, [], [asc_nulls_last("source")], "place")
        .withColumn("weight", cyclic_weight)
        .drop("place")
    )


def _with_targets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` by water-filling: its weight times a shared scale factor, capped at its ceiling.

    With sources sorted by when they reach their cap, each gives a candidate of (remaining words) / (remaining weight).
    Candidates increase while all preceding sources are capped and decrease afterwards, so the maximum is the factor.
    """
    sources = materialize(
        sources.withColumn("ceiling", col("source_size") * max_epochs)
    )
    weight = col("weight").cast("decimal(28,12)")
    weighted_sources = sources.filter(weight > 0)
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum(when(weight > 0, weight))
    ).first()
    scale = 0.0
    if total_weight:
        sums = {"words_before": col("ceiling"), "weight_before": weight}
        running_totals = with_preceding_aggregates(
            weighted_sources, [], [col("ceiling") / col("weight"), "source"], sums=sums
        )
        remaining_words = float(total_share * total_size) - col("words_before")
        remaining_weight = (lit(total_weight) - col("weight_before")).cast("double")
        (scale,) = running_totals.agg(
            F.max(try_divide(remaining_words, remaining_weight))
        ).first()
    target = least(
        col("ceiling").cast("double"), greatest(col("weight") * scale, lit(0.0))
    )
    return sources.select(
        "source", "source_size", "preferred_words", target.alias("target")
    )
