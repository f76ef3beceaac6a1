"""URL filter tests. All hosts and pages are synthetic."""

import random
import time
from urllib.parse import urljoin

import pyarrow.parquet as pq
from pyspark.sql.functions import col, concat, format_string, lit, transform

from replaylake.llm.queries import URL_RULES, url_filters
from replaylake.llm.url_filter import filter_urls
from replaylake.llm.urls import extract_alias_links, extract_alias_urls, resolve_url
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, with_passthrough_columns
from tests.support.compare import collect_column, to_sorted_tuples

PAGES = "page_id long, url string, html string"
RULES = "verdict string, host string, path string"


def compute_expected_verdict(url: str | None, rules) -> tuple:
    """Return the URL's host and path, plus the longest matching rule and its verdict."""
    host, slash, path = (
        (url or "").partition("://")[2].split("#")[0].split("?")[0].partition("/")
    )
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (h + p, verdict)
        for verdict, h, p in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *min(
            matching_rules,
            key=lambda rule: (-len(rule[0]), rule[1]),
            default=(None, None),
        ),
    )


def make_canonical_link_html(url: str) -> str:
    return f'<html><head><link rel="canonical" href="{url}"></head></html>'


def test_longest_matching_rule_takes_precedence(spark):
    hosts = [
        "example.org",
        "A.B.Example.ORG",
        "notexample.org",
        "org",
        "x.com",
        "x.com:80",
        "É.com",
        "com.net",
        "",
    ]
    suffixes = [
        "",
        "/",
        "/es/1",
        "/ES/1",
        "/en/12?q=/es/",
        "/en/2#/es/",
        "/de/a\nb",
        "/fr/",
        "?/de/",
        "#x",
        "/a://b.org/",
    ]
    urls = [f"https://{host}{suffix}" for host in hosts for suffix in suffixes] + [
        *EDGE_CASE_TEXTS,
        "example.org/es/",
    ]
    pages_df = create_df(spark, [(n, url, None) for n, url in enumerate(urls)], PAGES)
    results = to_sorted_tuples(
        filter_urls(pages_df, create_df(spark, URL_RULES, RULES)),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    for url, (_, *actual) in zip(urls, results, strict=True):
        *expected_fields, verdict = compute_expected_verdict(url, URL_RULES)
        assert actual == [*expected_fields, verdict or "allow"]


def test_handles_skewed_host_with_thousands_of_rules_and_pages(spark, as_on_a_cluster):
    ids_df = spark.range(30_000)
    path = format_string("/🎬%d", "id")
    rules_df = (
        ids_df.filter("id % 3 > 0")
        .select(lit("block"), lit("busy.test"), path)
        .toDF("verdict", "host", "path")
    )
    pages_df = ids_df.select(
        "id", concat(lit("https://a.busy.test"), path), lit("")
    ).toDF("page_id", "url", "html")

    def find_longest_rule(page_id: int) -> str | None:
        return (
            None
            if page_id == 0
            else (
                f"busy.test/🎬{page_id}"
                if page_id % 3
                else find_longest_rule(page_id // 10)
            )
        )

    assert collect_column(filter_urls(pages_df, rules_df), "rule", by="page_id") == [
        *map(find_longest_rule, range(30_000))
    ]


def test_block_propagation_through_aliases_matches_reference(spark, as_on_a_cluster):
    rng = random.Random(1)
    rules = [("block", "bad.test", ""), ("allow", "good.test", "/")]
    hosts = rng.choices(["bad", "good", "any"], [1, 2, 12], k=300)
    urls = [f"https://{host}.test/{n}" for n, host in enumerate(hosts)]
    links = [(rng.choice(urls), rng.choice(urls)) for _ in range(120)] + list(
        zip(urls[:40], urls[1:])
    )
    canonical_links = {url: target for url, target in links[::2] if url in urls[:250]}
    pages = [
        (
            n,
            url,
            (
                make_canonical_link_html(canonical_links[url])
                if url in canonical_links
                else ""
            ),
        )
        for n, url in enumerate(urls[:250])
    ]

    reachable_urls = {url for url in urls if "//bad." in url}
    for _ in urls:
        reachable_urls |= {
            url
            for link in [*canonical_links.items(), *links[1::2]]
            if reachable_urls & set(link)
            for url in link
        }
    expected = [
        compute_expected_verdict(url, rules)[3]
        or ("block" if url in reachable_urls else "allow")
        for url in urls[:250]
    ]
    redirects_df = create_df(spark, links[1::2], "url string, target string")
    result_df = filter_urls(
        create_df(spark, pages, PAGES), create_df(spark, rules, RULES), redirects_df
    )
    assert collect_column(result_df, "verdict", by="page_id") == expected


def test_handles_url_variants_ties_edge_case_rows_and_column_name_collisions(spark):
    rules = [
        ("block", "BAD.test", None),
        ("block", "tie.test", "/"),
        ("allow", "tie.test", "/"),
    ] * 2
    rules += [
        ("block", None, "/"),
        ("block", "", ""),
        ("maybe", "test", "/"),
        (None, "test", "/"),
    ]
    pages = [
        (None, "http://www.mirror.test:80/a/?utm_source=x#top", None),
        *[
            (
                1,
                "https://mirror.test/a",
                EDGE_CASE_TEXTS[-1] + make_canonical_link_html("//bad.test/uncrawled"),
            )
        ]
        * 2,
        (2, "https://mirror.test/a?page=2", ""),
        (
            3,
            "https://tie.test/",
            make_canonical_link_html("https://bad.test/uncrawled"),
        ),
        (4, None, make_canonical_link_html("https://bad.test/")),
    ]
    pages = with_passthrough_columns(
        create_df(spark, pages, PAGES),
        "host",
        "verdict",
        "links",
        "address",
        "joined_url",
    )
    rules = with_passthrough_columns(create_df(spark, rules, RULES), "url", "rule")
    redirects_df = create_df(
        spark, [(None, "x"), ("https://bad.test/", None)], "url string, target string"
    )
    result_df = filter_urls(pages, rules, redirects_df)
    assert to_sorted_tuples(result_df, "page_id", "rule", "verdict", "blocked_by") == [
        (None, None, "block", "bad.test"),
        *[(1, None, "block", "bad.test")] * 2,
        (2, None, "allow", None),
        (3, "tie.test/", "allow", None),
        (4, None, "allow", None),
    ]


def test_extracts_and_resolves_html_links_like_a_browser(spark):
    links_by_html = {
        "<LINK HREF='../up?a=1&amp;b=2' REL='alternate canonical'/>": ["../up?a=1&b=2"],
        "<link rel=canonical href=/root>": ["/root"],
        '<meta content="5; URL=\'./here#part\'" http-equiv="Refresh">': ["./here#part"],
        '<meta http-equiv=refresh content="0;url=?q=1"><link rel=canonical href="../../../x">': [
            "?q=1",
            "../../../x",
        ],
        '<meta http-equiv="refresh" content="30"><link rel="stylesheet" href="a.css"><link rel="canonical">': [],
        f"<!-- {make_canonical_link_html('old')} --><script>'{make_canonical_link_html('code')}'</script>{make_canonical_link_html('//b.test/c')}": [
            "//b.test/c"
        ],
    }
    base_url = "https://a.test/one/two/page?x=1"
    pages_df = create_df(
        spark, list(enumerate(links_by_html)), "n int, html string"
    ).withColumn("links", extract_alias_links(col("html")))
    pages_df = pages_df.withColumn(
        "urls", transform("links", lambda link: resolve_url(lit(base_url), link))
    )
    assert collect_column(pages_df, "urls", by="n") == [
        [urljoin(base_url, link) for link in links] for links in links_by_html.values()
    ]


def test_dot_segment_resolution_matches_urljoin(spark):
    rng = random.Random(2)
    base_url = "https://a.test/one/two/page?x=1"
    paths = [
        "/".join(rng.choices(["a", "b.", "...", ".", "..", ".."], k=rng.randint(1, 7)))
        for _ in range(300)
    ]
    links = [
        "",
        *(
            f"{rng.choice(['', '/'])}{path}{rng.choice(['', '/', '?q=/../', '#/./'])}"
            for path in paths
        ),
    ]
    links_df = create_df(spark, list(enumerate(links)), "n int, link string")
    resolved_df = links_df.withColumn("url", resolve_url(lit(base_url), col("link")))
    assert collect_column(resolved_df, "url", by="n") == [
        urljoin(base_url, link) for link in links
    ]


def test_obfuscated_links_cannot_hide_or_spoof_aliases(spark):
    expected_verdicts = {
        make_canonical_link_html("https://bad.test/open/../closed/1"): "block",
        make_canonical_link_html("//bad.test/closed/1/.."): "block",
        make_canonical_link_html("\n https://bad.\ttest/closed/1\r\n"): "block",
        f'<base target=_top><BASE href="//bad.test/closed/"><base href="/">{make_canonical_link_html("1")}': "block",
        '<link title="a > b" rel=canonical href="https://bad.test/closed/1">': "block",
        "<link title=it's rel='canonical'href='https://bad.test/closed/1' href=/second>": "block",
        '<link title="x href=https://bad.test/closed/1 y" rel=canonical href="/own">': "allow",
        '<link title=" rel=canonical " href="https://bad.test/closed/1">': "allow",
        f'<!-- <base href="//bad.test/closed/"> -->{make_canonical_link_html("1")}': "allow",
        "<link rel=canonical href=https://bad.test/closed/cut-of": "allow",
    }
    pages_df = create_df(
        spark,
        [
            (n, f"https://site{n}.test/", html)
            for n, html in enumerate(expected_verdicts)
        ],
        PAGES,
    )
    result_df = filter_urls(
        pages_df, create_df(spark, [("block", "bad.test", "/closed/")], RULES)
    )
    assert (
        dict(zip(expected_verdicts, collect_column(result_df, "verdict", by="page_id")))
        == expected_verdicts
    )


def test_pathological_html_is_parsed_within_time_limit(spark):
    n = 50_000
    urls_by_html = {
        make_canonical_link_html("/a" * n + "/.." * (n - 1) + "/b"): [
            "https://a.test/a/b"
        ],
        f'<meta http-equiv=refresh content="{" " * 4 * n}">': None,
        "<link " + 'a="<link " ' * n: None,
        f"<link {'a=b ' * n}rel=canonical href=last>": ["https://a.test/last"],
    }
    pages_df = create_df(spark, list(enumerate(urls_by_html)), "n int, html string")
    start_time = time.monotonic()
    urls = collect_column(
        pages_df.withColumn(
            "urls", extract_alias_urls(lit("https://a.test/"), col("html"))
        ),
        "urls",
        by="n",
    )
    assert urls == list(urls_by_html.values())
    assert time.monotonic() - start_time < 60


def test_handles_empty_pages_and_rules(spark):
    empty_rules_df = create_df(spark, [], RULES)
    assert filter_urls(create_df(spark, [], PAGES), empty_rules_df).isEmpty()
    assert to_sorted_tuples(
        filter_urls(
            create_df(spark, [(1, "https://a.test/", "")], PAGES), empty_rules_df
        ),
        "verdict",
    ) == [("allow",)]


def test_sample_pages_match_reference_without_python_udfs(
    spark, sample_site, python_steps
):
    result_df = url_filters(spark, sample_site)
    assert python_steps(result_df) == []
    rows_by_page_id = {row.page_id: row for row in result_df.collect()}
    for page in pq.read_table(f"{sample_site}/pages.parquet").to_pylist():
        row, (*expected_fields, verdict) = rows_by_page_id.pop(
            page["page_id"]
        ), compute_expected_verdict(page["url"], URL_RULES)
        assert [row.host, row.path, row.rule] == expected_fields and verdict in (
            None,
            row.verdict,
        )
    assert not rows_by_page_id
