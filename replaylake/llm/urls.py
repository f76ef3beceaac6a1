"""Column expressions for parsing URLs, resolving links and extracting a page's aliases from its HTML."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
)

from replaylake.operators.folds import bind_once

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script\s*>|\z)"
_PATH_SPLIT_PATTERN = r"(?s)^([^:/?#]*://[^/?#]*+)([^?#]*)(.*)"
_DOT_SEGMENT_PATTERN = r"^[^:/?#]*://[^/?#]*+[^?#]*?/\.\.?(?:[/?#]|\z)"

# These patterns use possessive quantifiers so that no page can trigger catastrophic backtracking.
_QUOTED_VALUE_PATTERN = r"""(?:"[^"]*+"|'[^']*+')"""
_TAG_BODY_PATTERN = rf"\s(?:[^>=]++|=\s*+{_QUOTED_VALUE_PATTERN}?+)*+>?"
_ATTRIBUTE_PATTERN = rf"([^\s/=>]++)(?:\s*+=\s*+({_QUOTED_VALUE_PATTERN}|[^\s>]*+))?+"
_REFRESH_TARGET_PATTERN = (
    r"""(?is)^\s*+[\d.]*+\s*+[;,]\s*+(?:url\s*+=\s*+)?['"]?([^'"]*)"""
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no `://`."""
    return lower_ascii(_extract_url_part(url, 1))


def path_of(url: Column) -> Column:
    """Return the URL path, from the end of the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal. Return null if there is no host.

    Strips the scheme, `www.`, default port, trailing slash, tracking parameters and fragment.
    """
    strip_pattern = when(url.ilike("https:%"), r"^www\.|:443\z").otherwise(
        r"^www\.|:80\z"
    )
    host = regexp_replace(extract_host(url), strip_pattern, lit(""))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(parameters, "&"), lit(""))
    return when(
        host != "",
        concat_ws("?", concat(host, regexp_replace(path_of(url), r"/\z", "")), query),
    )


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve `link` against `base` to an absolute URL, removing `.` and `..` path segments."""
    scheme, origin = (
        regexp_extract(base, pattern, 0)
        for pattern in (r"^[^:/?#]*:", r"^[^:/?#]*://[^/?#]*")
    )
    base_dir = concat(lit("/"), regexp_extract(path_of(base), r"(?s)^/(.*/)?", 1))
    absolute_url = (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(scheme, link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, path_of(base), link))
        .when(link.startswith("#") | (link == ""), base)
        .otherwise(concat(origin, base_dir, link))
    )
    return bind_once(
        absolute_url,
        lambda url: when(
            url.rlike(_DOT_SEGMENT_PATTERN), _remove_dot_segments(url)
        ).otherwise(url),
    )


def extract_alias_links(html: Column) -> Column:
    """Extract the unresolved targets of canonical links and meta refresh redirects, ignoring comments and scripts."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.ilike("<link%") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.ilike("<meta%") & (
            lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_target = regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        )
        return _clean_link(
            when(is_canonical, _extract_attribute(tag, "href")).when(
                is_refresh, refresh_target
            )
        )

    return array_distinct(
        F.filter(
            transform(_extract_tags(html, "link|meta"), extract_target),
            lambda link: link != "",
        )
    )


def extract_alias_urls(url: Column, html: Column) -> Column:
    """Return the links from `extract_alias_links` as absolute URLs, or null if there are none.

    Links are resolved against the page's first `<base href>` if it has one, otherwise against `url`.
    """
    hrefs = array_compact(
        transform(
            _extract_tags(html, "base"),
            lambda tag: _clean_link(_extract_attribute(tag, "href")),
        )
    )
    base = bind_once(
        coalesce(get(hrefs, 0), lit("")), lambda href: resolve_url(url, href)
    )

    def resolve_links(links: Column) -> Column:
        return bind_once(
            base,
            lambda base_url: transform(links, lambda link: resolve_url(base_url, link)),
        )

    return bind_once(
        extract_alias_links(html),
        lambda links: when(size(links) > 0, resolve_links(links)),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _extract_tags(html: Column, names: str) -> Column:
    """Extract the opening tags that match `names`, skipping any tag truncated by the end of the page."""
    tags = regexp_extract_all(
        regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, ""),
        lit(f"(?i)<(?:{names}){_TAG_BODY_PATTERN}"),
        0,
    )
    return F.filter(tags, lambda tag: tag.endswith(">"))


def _extract_attribute(tag: Column, name: str) -> Column:
    """Return the value of the tag's first `name` attribute, or null. Matches inside attribute values are ignored."""
    position = array_position(
        regexp_extract_all(lower_ascii(tag), lit(_ATTRIBUTE_PATTERN), 1), name
    ).cast("int")
    value = get(regexp_extract_all(tag, lit(_ATTRIBUTE_PATTERN), 2), position - 1)
    return regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def _clean_link(value: Column) -> Column:
    """Strip tabs, line breaks and surrounding spaces from a link and unescape `&amp;`, as browsers do."""
    return replace(trim(translate(value, "\t\n\r", "")), lit("&amp;"), lit("&"))


def _remove_dot_segments(url: Column) -> Column:
    """Remove `.` and `..` path segments. Folding right to left needs only a count of pending `..`, not a stack."""

    def make_state(suffix: Column, n_to_skip: Column) -> Column:
        return struct(suffix.alias("kept"), n_to_skip.alias("n_cancelled"))

    def process_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", make_state(acc.kept, acc.n_cancelled + 1))
            .when(acc.n_cancelled > 0, make_state(acc.kept, acc.n_cancelled - 1))
            .otherwise(make_state(concat(lit("/"), segment, acc.kept), acc.n_cancelled))
        )

    origin, path, query_and_fragment = (
        regexp_extract(url, _PATH_SPLIT_PATTERN, group) for group in (1, 2, 3)
    )
    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/([^/]*)"), 1
    )
    return concat(
        origin,
        aggregate(reverse(segments), make_state(lit(""), lit(0)), process_segment).kept,
        query_and_fragment,
    )
