"""Apply URL allow/block rules and propagate blocks to each page's aliases.

URLs connected by redirects or canonical links form an alias group that represents a single page.
The groups are the connected components of the link graph, computed on the cluster. Blocking any URL
in a group blocks all the others, except those that match an explicit allow rule.
"""

import html
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.texts import sanitise_text
from wardlens.operators.components import compute_star_edges
from wardlens.operators.frames import materialize
from wardlens.operators.joins import MAX_DICTIONARY_BYTES, skew_aware_join

ALLOW, BLOCK = "allow", "block"
RULE_BYTES = 64

# Captures the host, path and query after the first "://".
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# Captures tags that may contain a link. Comments and scripts are matched only to skip them.
LINK_TAGS_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta|base)\s[^<>]*>)"
)


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """A frame of rules from pairs such as ``("block", "example.com/en/")``."""
    rows = []
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {verdict!r}")
        host, slash, path = rule.partition("/")
        rows.append({"host": host, "path": slash + path, "verdict": verdict})
    schema = pa.schema({name: pa.string() for name in ("host", "path", "verdict")})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refreshes from ``html`` as ``source`` and ``target`` URLs.

    Relative targets are resolved against the page's base URL. Malformed targets become null.
    """
    tags = F.array_remove(
        F.regexp_extract_all(sanitise_text("html"), F.lit(LINK_TAGS_PATTERN), 1), ""
    )
    base_tags = F.filter("tags", lambda tag: tag.ilike("<base%"))
    raw_links = (
        pages.filter(F.col("url").isNotNull())
        .select(sanitise_text("url").alias("source"), tags.alias("tags"))
        .withColumn(
            "base",
            F.coalesce(_extract_attribute(F.get(base_tags, 0), "href"), F.lit("")),
        )
        .select("source", "base", F.explode_outer("tags").alias("tag"))
        .withColumn("reference", _extract_target_url(F.col("tag")))
        .filter(F.col("reference") != "")
    )
    resolve_udf = F.arrow_udf(_resolve_urls, "string")
    return raw_links.select(
        "source", resolve_udf("source", "base", "reference").alias("target")
    )


def classify_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``host``, ``path`` and ``verdict`` for each distinct ``page_id`` and ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest match is returned as ``rule`` and
    sets the verdict; allow wins ties. A page with no match is blocked if any alias is blocked, and
    ``blocked_by`` holds the lexicographically first blocking rule. Everything else is allowed,
    including URLs that are null or lack "://", which get an empty host and path.

    ``links`` has ``source`` and ``target`` URLs, from ``extract_alias_links`` or a crawler's
    redirect log. They need not appear in ``pages`` and may form chains and cycles. URLs that differ
    only in scheme, fragment or host case are treated as equal. Aliases share an ``alias_group``.
    """
    links = links.select(
        _parse_url("source").alias("source"), _parse_url("target").alias("target")
    )
    links = materialize(links).filter("source.host != '' AND target.host != ''")
    components = compute_star_edges(links.select("source.node", "target.node")).toDF(
        "node", "root"
    )
    page_urls = pages.select(
        "page_id", "url", F.lit(True).alias("is_page"), _parse_url("url").alias("at")
    )
    link_urls = links.select(F.explode(F.array("source", "target")).alias("at"))
    urls = (
        page_urls.unionByName(link_urls, allowMissingColumns=True)
        .select("*", "at.*")
        .drop("at")
    )

    with_verdicts = materialize(_apply_rules(urls, rules))
    with_groups = skew_aware_join(with_verdicts, components, "node", "left").withColumn(
        "alias_group", F.coalesce("root", "node")
    )
    with_groups = materialize(with_groups)
    blocked_groups = with_groups.filter(F.col("verdict") == BLOCK).groupBy(
        "alias_group"
    )
    with_group_blocks = skew_aware_join(
        with_groups.filter("is_page"),
        blocked_groups.agg(F.min("rule").alias("block")),
        "alias_group",
        "left",
    )
    inherited_block = F.when(F.col("rule").isNull(), F.col("block"))
    verdict = F.coalesce(
        "verdict", F.when(inherited_block.isNull(), ALLOW).otherwise(BLOCK)
    )
    return with_group_blocks.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        inherited_block.alias("blocked_by"),
        "alias_group",
        "url",
    )


def _parse_url(url_col: str) -> Column:
    """Parse a URL into ``host``, ``path`` and ``node``, its hashed ID in the link graph."""
    host, path, query = (
        F.regexp_extract(sanitise_text(url_col), URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = _lower_ascii(host)
    node = F.xxhash64(F.concat(host, F.when(path == "", "/").otherwise(path), query))
    return F.struct(host.alias("host"), path.alias("path"), node.alias("node"))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict`` by joining on each host's domain suffixes.

    The rules are broadcast if their estimated size is small enough. Otherwise hot domains are salted.
    """
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "verdict",
    )
    rule = F.concat("domain", "prefix")
    max_labels, size_bytes = valid_rules.agg(
        F.max(F.size(F.split("domain", r"\."))),
        F.sum(F.octet_length(rule) + RULE_BYTES),
    ).first()
    suffixes = [
        F.substring_index("host", ".", -n_labels)
        for n_labels in range(1, (max_labels or 1) + 1)
    ]
    url_domains = urls.withColumn(
        "domain", F.explode(F.array_distinct(F.array(*suffixes)))
    )
    if (size_bytes or 0) <= MAX_DICTIONARY_BYTES:
        candidates = url_domains.join(F.broadcast(valid_rules), "domain", "left")
    else:
        candidates = skew_aware_join(url_domains, valid_rules, "domain", "left")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_match = F.max(F.when(F.startswith("path", "prefix"), priority))
    grouped = candidates.groupBy(urls.columns)
    return grouped.agg(
        best_match["rule"].alias("rule"), best_match["verdict"].alias("verdict")
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    """Extract a quoted or unquoted attribute value, or an empty string if it is absent."""
    value = F.regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s>]+)""", 1)
    return F.regexp_replace(value, """^["']""", "")


def _extract_target_url(tag: Column) -> Column:
    """Extract the target URL from a canonical link or meta refresh tag."""
    is_canonical = tag.ilike("<link%") & _extract_attribute(tag, "rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = tag.ilike("<meta%") & _extract_attribute(tag, "http-equiv").ilike(
        "refresh"
    )
    refresh_url = F.regexp_extract(
        _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*["']?([^"']*)""", 1
    )
    return F.trim(
        F.when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
    )


def _resolve_urls(sources, bases, references):
    def resolve(source: str, base: str, reference: str) -> str | None:
        try:
            return urljoin(
                urljoin(source, html.unescape(base)), reference.replace("&amp;", "&")
            )
        except ValueError:
            return None

    columns = (column.to_pylist() for column in (sources, bases, references))
    return pa.array(map(resolve, *columns), pa.string())
