"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles, run as a T-occurrence search.

Documents with enough shared shingles to have a match are partitioned into blocks of bounded size, each with its own
inverted index. A query is routed to the blocks containing one of its short lists, where DivideSkip finds its matches.

Two passes avoid enumerating all pairs in a near-duplicate group. The first queries only the lowest document ID of each
short list, which connects most of a group in linear time. The second queries every document that shares a short list
with a group larger than its own. Any remaining edge lies within a group and cannot change the connected components.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from replaylake.llm.arrays import flatten_lists
from replaylake.llm.divide_skip import BlockIndex
from replaylake.llm.documents import document_key, unique_column_name
from replaylake.llm.inverted_lists import build_list_profiles
from replaylake.llm.texts import MEGABYTE
from replaylake.operators.components import connected_components
from replaylake.operators.joins import skew_join
from replaylake.operators.ordering import top_per_group
from replaylake.session import materialize_as_table, get_shuffle_partitions

# Per-document overhead, measured in postings, used when sizing blocks.
_POSTINGS_PER_DOCUMENT = 100
_BLOCKS_PER_ROW = 1024
_QUERIES_PER_TASK = 1000


def near_duplicate_components(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 75,
    count_links: bool = False,
    batch_bytes: int = 6 * MEGABYTE,
    block_postings: int = 200_000,
) -> DataFrame:
    """Return `n_shingles` and `component_id` (the connected component's lowest ID) for each (`doc_id`, `text`) row.

    Each text becomes a set of 64-bit hashes of its `shingle_words`-word shingles, with A-Z lowercased. Shorter texts
    produce a single shingle. Two documents match if their Jaccard similarity is at least `min_percent` percent,
    inclusive. `batch_bytes` and `block_postings` control task size and do not affect the result.

    `count_links` adds `n_links`, the number of other rows that each row matches. This finds all matches of every
    distinct set, so the cost is quadratic in the size of a near-duplicate group, but not of an exact-duplicate group.

    Texts that are null or contain no words have an empty set and match nothing. Long texts are not truncated. Rows
    with a null ID are dropped. Rows with the same ID have separate sets but share a component. Empty input produces
    empty output, and other columns are ignored.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100.")
    docs_with_id = docs.select(
        col("doc_id").cast("long").alias("doc_id"), "text"
    ).filter(col("doc_id").isNotNull())
    profiles = materialize_as_table(
        build_list_profiles(docs_with_id, shingle_words, min_percent, batch_bytes)
    )
    indexed = materialize_as_table(
        _assign_blocks(profiles.filter(col("n_short") > 0), block_postings)
    )

    singletons = indexed.withColumn("group", col("doc_id"))
    representatives = (
        _explode_short_lists(singletons)
        .groupBy("list")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n"))
    )
    find_edges = partial(
        _search_blocks,
        visit=partial(_link_groups, min_percent),
        schema="first long, second long",
    )
    first_pass_groups = _find_group_components(
        find_edges(singletons, representatives.filter(col("n") > 1))
    )

    grouped = materialize_as_table(_relabel_groups(singletons, first_pass_groups))
    second_pass_groups = _find_group_components(
        find_edges(grouped, _exclude_largest_group(_explode_short_lists(grouped)))
    )

    columns = ["doc_id", col("size").alias("n_shingles"), col("doc_id").alias("group")]
    if count_links:
        all_docs = _with_link_counts(profiles, min_percent, block_postings).select(
            *columns, "n_links"
        )
    else:
        all_docs = profiles.select(*columns)
    return _relabel_groups(
        _relabel_groups(all_docs, first_pass_groups), second_pass_groups
    ).withColumnRenamed("group", "component_id")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep the row with the lowest ID in each component from `near_duplicate_components`, preserving all columns.

    Ties on ID are broken by the lowest text hash. Rows with a null ID are deduplicated only against each other,
    by exact text match.
    """
    components = near_duplicate_components(
        docs, shingle_words=shingle_words, min_percent=min_percent
    )
    duplicate_ids = (
        components.filter(col("doc_id") != col("component_id"))
        .select("doc_id")
        .distinct()
    )
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "place")
    keyed_docs = docs.withColumn(key_col, document_key())
    deduplicated = top_per_group(keyed_docs, [key_col], [xxhash64("text")], 1, rank_col)
    return deduplicated.join(duplicate_ids.toDF(key_col), key_col, "left_anti").drop(
        key_col, rank_col
    )


def _assign_blocks(profiles: DataFrame, block_postings: int) -> DataFrame:
    """Add a `block` column that co-locates documents by `min_shingle`, salting oversized groups across blocks."""
    n_postings = F.sum(size("lists") + _POSTINGS_PER_DOCUMENT)
    (total_postings,) = profiles.agg(n_postings).first()
    salt_counts = profiles.groupBy("min_shingle").agg(
        ceil(n_postings / block_postings).alias("n_parts")
    )
    salt = pmod(xxhash64("doc_id", "lists"), col("n_parts"))
    block = pmod(
        xxhash64("min_shingle", salt), lit((total_postings or 0) // block_postings + 1)
    )
    assigned = skew_join(profiles.distinct(), salt_counts, "min_shingle").withColumn(
        "block", block
    )
    return assigned.drop("min_shingle", "n_parts")


def _explode_short_lists(indexed: DataFrame) -> DataFrame:
    return indexed.select(
        "doc_id",
        "group",
        "block",
        explode(F.slice("lists", 1, col("n_short"))).alias("list"),
    )


def _exclude_largest_group(short_lists: DataFrame) -> DataFrame:
    """Return each list's documents, excluding those in the most frequent group on that list."""
    group_counts = short_lists.groupBy("list", "group").agg(count("*").alias("n"))
    largest_group = F.max(struct("n", "group"))["group"].alias("largest")
    multi_group_lists = (
        group_counts.groupBy("list")
        .agg(largest_group, count("*").alias("n_groups"))
        .filter(col("n_groups") > 1)
    )
    minority_docs = skew_join(short_lists, multi_group_lists, "list").filter(
        col("group") != col("largest")
    )
    # Materialize, or the next join on the same key would prevent Spark from splitting skewed partitions in this one.
    return materialize_as_table(minority_docs.select("list", "doc_id"))


def _find_group_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).select(col("id").alias("group"), "component")


def _relabel_groups(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(rows, components, "group", "left")
    return joined.withColumn("group", coalesce("component", "group")).drop("component")


def _with_link_counts(
    profiles: DataFrame, min_percent: int, block_postings: int
) -> DataFrame:
    """Add `n_links`. Identical profiles have the same matches, so each is queried once and weighted by row count."""
    profiles = profiles.withColumn(
        "profile", sha2(to_json(struct("size", "lists", "weights")), 256)
    )
    distinct = profiles.filter(col("n_short") > 0).groupBy(
        "profile", "size", "lists", "weights", "n_short"
    )
    distinct = distinct.agg(
        *(F.min(name).alias(name) for name in ("doc_id", "min_shingle")),
        count("*").alias("n"),
    )
    indexed = materialize_as_table(_assign_blocks(distinct, block_postings)).withColumn(
        "group", col("doc_id")
    )

    match_counts = _search_blocks(
        indexed,
        _explode_short_lists(indexed),
        partial(_count_matches, min_percent),
        "profile string, n long",
    )
    totals = match_counts.groupBy("profile").agg(F.sum("n").alias("n_links"))
    return skew_join(profiles, totals, "profile", "left").fillna(0, ["n_links"])


def _search_blocks(
    indexed: DataFrame,
    queries: DataFrame,
    visit: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Route each query to the blocks where its `list` is a short list, then call `visit(block, block_queries)`."""
    short_lists = _explode_short_lists(indexed)
    list_blocks = short_lists.groupBy(
        "list", floor(col("block") / _BLOCKS_PER_ROW).alias("block_range")
    )
    list_blocks = list_blocks.agg(sort_array(collect_set("block")).alias("blocks"))
    query_blocks = (
        skew_join(queries.select("list", "doc_id"), list_blocks, "list")
        .select("doc_id", "blocks")
        .distinct()
    )
    routes = materialize_as_table(
        query_blocks.select("doc_id", explode("blocks").alias("block")).distinct()
    )

    # Salt hot blocks: split their queries by `lane` and replicate the block for each salt value.
    salt_counts = routes.groupBy("block").agg(
        ceil(count("*") / _QUERIES_PER_TASK).alias("n_lanes")
    )
    query_docs = skew_join(
        skew_join(routes, salt_counts, "block"), indexed.drop("block"), "doc_id"
    )
    query_docs = query_docs.withColumn("lane", pmod(xxhash64("doc_id"), col("n_lanes")))
    all_salts = explode(sequence(lit(0).cast("long"), col("n_lanes") - 1))
    block_docs = skew_join(indexed, salt_counts, "block").withColumn("lane", all_salts)

    def search_block(rows: pa.Table) -> pa.Table:
        is_query = rows["is_query"].to_numpy()
        return visit(rows.filter(~is_query), rows.filter(is_query).sort_by("doc_id"))

    combined = block_docs.withColumn("is_query", lit(False)).unionByName(
        query_docs.withColumn("is_query", lit(True))
    )
    partitioned = combined.repartition(
        get_shuffle_partitions(indexed.sparkSession), "block", "lane"
    )
    return partitioned.groupBy("block", "lane").applyInArrow(search_block, schema)


def _find_matches(
    block: pa.Table,
    queries: pa.Table,
    min_percent: int,
    get_candidate_mask: Callable[[int], np.ndarray | bool],
) -> Iterator[np.ndarray]:
    """Yield the matching block row indices for each query, evaluating its candidate mask just before the search."""
    (list_ids, n_lists), (weights, _) = flatten_lists(block["lists"]), flatten_lists(
        block["weights"]
    )
    index = BlockIndex(list_ids, n_lists)
    doc_sizes = block["size"].to_numpy()
    n_shared = np.add.reduceat(weights, np.cumsum(n_lists) - n_lists, dtype=np.int64)

    (list_ids, n_lists), (weights, _) = flatten_lists(queries["lists"]), flatten_lists(
        queries["weights"]
    )
    for query_idx, (query_size, end, n) in enumerate(
        zip(queries["size"].to_numpy(), np.cumsum(n_lists), n_lists)
    ):
        query_slice = slice(end - n, end)
        min_overlaps = -(-min_percent * (query_size + doc_sizes) // (100 + min_percent))
        is_feasible = min_overlaps <= np.minimum(n_shared, weights[query_slice].sum())
        yield index.search(
            list_ids[query_slice],
            weights[query_slice],
            min_overlaps,
            is_feasible & get_candidate_mask(query_idx),
        )


def _link_groups(min_percent: int, block: pa.Table, queries: pa.Table) -> pa.Table:
    """Return edges between matching groups. Each query skips documents already merged into its group."""
    groups = np.concatenate([block["group"].to_numpy(), queries["group"].to_numpy()])
    edges = []
    block_groups = groups[: len(block)]
    query_groups = groups[len(block) :]
    for query_idx, matches in enumerate(
        _find_matches(
            block, queries, min_percent, lambda i: block_groups != query_groups[i]
        )
    ):
        if len(matches):
            matched_groups = np.unique(block_groups[matches])
            edges += [(query_groups[query_idx], group) for group in matched_groups]
            groups[np.isin(groups, matched_groups)] = query_groups[query_idx]
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), ["first", "second"]
    )


def _count_matches(min_percent: int, block: pa.Table, queries: pa.Table) -> pa.Table:
    n_rows = block["n"].to_numpy()
    row_by_profile = {
        profile: row for row, profile in enumerate(block["profile"].to_pylist())
    }
    results = zip(
        queries["profile"].to_pylist(),
        _find_matches(block, queries, min_percent, lambda _: True),
    )
    counts = [
        n_rows[matches].sum() - (row_by_profile.get(profile, -1) in matches)
        for profile, matches in results
    ]
    return pa.table({"profile": queries["profile"], "n": pa.array(counts, pa.int64())})
