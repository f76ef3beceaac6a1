"""Filtering pages by URL rules, which also reach the aliases of a blocked URL.

Redirects and canonical links join URLs into classes that serve the same content. A mirror or a short link is thus
blocked along with what it leads to, over any number of hops. Only built-in functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from replaylake.llm.urls import (
    normalize_url,
    extract_alias_urls,
    extract_host,
    lower_ascii,
    path_of,
    resolve_url,
)
from replaylake.operators.components import connected_components
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.session import materialize, materialize_as_table

ALLOW, BLOCK = "allow", "block"


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Judge each row of `page_id`, `url` and `html` by `rules`, which has `host`, `path` and `verdict`.

    A rule fits its host and all subdomains, if the URL's path starts with the rule's. The longest rule wins, and
    `allow` on a tie. Aliases come from canonical links and refresh redirects in the HTML, from `redirects` (`url` and
    `target`, as a crawler logs them), and from spellings of one address. Link targets are judged too, crawled or not.

    Gives `page_id`, `host`, `path`, the fitting `rule` or null, `verdict`, `alias_class` (its lowest address) and
    `blocked_by`. A page that a rule fits gets that rule's verdict, so an explicit allow beats any alias. Another page
    is blocked if a rule blocks some URL of its class, and `blocked_by` names the first such rule. An allow is never
    inherited, or a page could clear itself by linking to an allowed one.

    A URL that is null or lacks `://` has an empty host and path, no class, and is allowed. Null or empty HTML has no
    links, and long HTML is read whole. Rules without a host or a known verdict are ignored, and a null path is empty.
    Each row gives one row, also if it is repeated or has no id, and other columns are ignored.
    """
    url = col("url")
    pages = materialize_as_table(
        pages.select(
            "page_id", "url", extract_alias_urls(url, col("html")).alias("links")
        )
    )
    links = pages.select("url", explode("links").alias("target"))
    if redirects is not None:
        links = union_by_name(
            [
                links,
                redirects.select(
                    "url", resolve_url(url, col("target")).alias("target")
                ),
            ]
        )
    links = materialize(links.distinct())

    known = union_by_name(
        [
            pages.select("url"),
            links.select(explode(array("url", "target")).alias("url")),
        ]
    ).distinct()
    known = materialize(known.withColumn("address", normalize_url(url)))
    edges = links.select(
        normalize_url(url).alias("first"), normalize_url(col("target")).alias("second")
    ).dropna()
    classes = connected_components(edges).select(
        col("id").alias("address"), "component"
    )
    judged = materialize(
        skew_join(
            known.join(_match_url_rules(known, rules), "url", "left"),
            classes,
            "address",
            "left",
        ).select(
            "url",
            "rule",
            "verdict",
            coalesce("component", "address").alias("alias_class"),
        )
    )

    blocks = (
        judged.filter(col("verdict") == BLOCK)
        .groupBy("alias_class")
        .agg(F.min("rule").alias("inherited"))
    )
    judged = skew_join(judged, blocks, "alias_class", "left")
    verdict = coalesce(
        "verdict", when(col("inherited").isNotNull(), BLOCK).otherwise(ALLOW)
    )
    return skew_join(pages.drop("links"), judged, "url", "left").select(
        "page_id",
        extract_host(url).alias("host"),
        path_of(url).alias("path"),
        "rule",
        verdict.alias("verdict"),
        "alias_class",
        when(verdict == BLOCK, coalesce("rule", "inherited")).alias("blocked_by"),
    )


def _match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The winning `rule` and its `verdict` for each `url` that has one.

    A URL is looked up under each of its parent domains, with its path cut to each length that a rule there has. It
    thus meets only the rules that fit it, however many its host has.
    """
    rules = (
        rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            lower_ascii(col("host")).alias("domain"),
            coalesce("path", lit("")).alias("prefix"),
        )
        .agg(
            when(bool_or(col("verdict") == ALLOW), ALLOW)
            .otherwise(BLOCK)
            .alias("verdict")
        )
    )
    (most_labels,) = rules.agg(F.max(size(split("domain", r"\.")))).first()
    domains = array(
        *(substring_index("host", ".", -n) for n in range(1, (most_labels or 1) + 1))
    )
    parts = urls.select(
        "url", extract_host(col("url")).alias("host"), path_of(col("url")).alias("path")
    )
    lengths = rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    listed = skew_join(
        parts.withColumn("domain", explode(array_distinct(domains))), lengths, "domain"
    )

    prefixes = transform(
        F.filter("lengths", lambda n: n <= length("path")), lambda n: left("path", n)
    )
    fitting = skew_join(
        listed.withColumn("prefix", explode(prefixes)), rules, ["domain", "prefix"]
    )
    rule = concat("domain", "prefix")
    precedence = struct(
        (-length(rule)).alias("shortness"), "verdict", rule.alias("rule")
    )
    return (
        fitting.groupBy("url")
        .agg(F.min(precedence).alias("winner"))
        .select("url", "winner.rule", "winner.verdict")
    )
