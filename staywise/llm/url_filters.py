"""URL filtering that propagates blocks to every alias of a blocked URL, using only Spark SQL functions.

Redirects and canonical links group URLs into connected components of aliases. A URL that matches a rule
gets that rule's verdict. Any other is blocked if one of its aliases is, unless one is explicitly allowed.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from staywise.llm.corpus import materialize_rows, read_corpus
from staywise.operators.rows import literal_table
from staywise.sources.scratch import materialize


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, matching paths that start with ``path``."""

    action: str
    host: str
    path: str


EXAMPLE_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

_URL_PATTERN = r"(?s)\A(.*?://)([^/?#]*)([^?#]*)([^#]*)"
_SCHEME, _HOST, _PATH, _QUERY = 1, 2, 3, 4
_LOCATION_KEYS = ["host", "path"]

# Comments and scripts are matched only so that tags inside them are skipped.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame from a short list of rules."""
    return literal_table(spark, rules, "action string, host string, path string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, reason`` for every row of ``pages`` (``page_id, url, html``).

    ``rules`` (``action, host, path``) may be of any size. The longest matching rule applies, with ties going
    to allow; it is returned as host and path, like ``com/de/``. Aliases come from the pages' canonical links
    and meta refresh tags, and from a crawler's ``redirects`` (``source, target``). ``reason`` is ``rule``,
    ``allowed alias``, ``blocked alias`` or ``default``. The default verdict is allow.

    A null URL or one without ``://`` has an empty host and path, no rule and no alias. Null or empty HTML
    has no links, and very long HTML is not truncated. Rules and redirects containing a null are ignored.
    Duplicate rows each get a verdict. Other columns are ignored, and empty input gives empty output.
    """
    links = (
        extract_page_links(pages)
        if redirects is None
        else extract_page_links(pages).union(redirects.select("source", "target"))
    )
    aliases = find_alias_components(
        links.select(_normalize_url(F.col("source")), _normalize_url(F.col("target")))
    )
    parsed_pages = _with_host_and_path(pages.select("page_id", "url"), "url")
    parsed_aliases = _with_host_and_path(aliases, "address")
    locations = parsed_pages.select(*_LOCATION_KEYS).union(
        parsed_aliases.select(*_LOCATION_KEYS)
    )
    alias_count = aliases.count()
    rule_matches = materialize_rows(
        _match_longest_rules(locations, rules), pages.count() + alias_count
    )
    component_verdicts = (
        parsed_aliases.join(rule_matches, _LOCATION_KEYS)
        .groupBy("root")
        .agg(F.bool_or("allows").alias("alias_allows"))
    )
    alias_verdicts = aliases.join(
        materialize_rows(component_verdicts, alias_count), "root"
    )

    normalized_pages = parsed_pages.withColumn("address", _normalize_url(F.col("url")))
    joined = normalized_pages.join(rule_matches, _LOCATION_KEYS, "left").join(
        alias_verdicts, "address", "left"
    )
    reason = (
        F.when(F.col("rule").isNotNull(), "rule")
        .when(F.col("alias_allows"), "allowed alias")
        .when(~F.col("alias_allows"), "blocked alias")
        .otherwise("default")
    )
    verdict = F.when(
        F.coalesce("allows", "alias_allows", F.lit(True)), "allow"
    ).otherwise("block")
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        reason.alias("reason"),
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``source, target`` for each canonical link and meta refresh in ``html``, resolved against ``url``."""
    tag_matches = F.array_remove(
        F.regexp_extract_all("html", F.lit(_LINK_TAG_PATTERN)), ""
    )
    tags = pages.select(
        F.col("url").alias("source"), F.explode_outer(tag_matches).alias("tag")
    )
    refresh_url = F.regexp_extract(
        _extract_attribute("content"), r"""(?i)url\s*=\s*["']?([^"']*)""", 1
    )
    reference = F.when(
        _extract_attribute("rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
        _extract_attribute("href"),
    ).when(_extract_attribute("http-equiv").rlike("(?i)^refresh$"), refresh_url)
    references = tags.select(
        "source",
        F.trim(F.replace(reference, F.lit("&amp;"), F.lit("&"))).alias("target"),
    )
    return references.filter("target != ''").withColumn(
        "target", _resolve_url(F.col("source"), F.col("target"))
    )


def find_alias_components(links: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list.

    Returns ``address, root`` for each address linked to another; the root is the smallest in its component.

    A node's *parent* is its smallest neighbour that is less than itself. In each iteration the edge to a parent
    jumps to the grandparent, and any other edge moves to the parents of its endpoints (after Liu and Tarjan,
    "Simple concurrent labeling algorithms for connected components", 2019). The edge count never grows, no
    adjacency lists are collected, and the number of iterations is logarithmic in the length of a chain.
    """
    edges = materialize(_orient_edges(links.toDF("a", "b")))
    edge_count = edges.count()
    while True:
        parents = materialize_rows(
            edges.groupBy("a").agg(F.min("b").alias("parent_a")), edge_count
        )
        edges_with_parents = edges.join(parents, "a").join(
            parents.toDF("b", "parent_b"), "b", "left"
        )
        is_parent_edge = F.col("b") == F.col("parent_a")
        change_metrics = Observation()
        updated_edges = edges_with_parents.observe(
            change_metrics,
            F.count_if(~is_parent_edge | F.col("parent_b").isNotNull()).alias("edges"),
        ).select(
            F.when(is_parent_edge, F.col("a")).otherwise(F.col("parent_a")).alias("a"),
            F.coalesce("parent_b", "b").alias("b"),
        )
        edges = materialize_rows(_orient_edges(updated_edges), edge_count)
        if not edge_count or not change_metrics.get["edges"]:
            members = parents.select(
                F.explode(F.array("a", "parent_a")), "parent_a"
            ).toDF("address", "root")
            return materialize_rows(members.distinct(), edge_count)


def _orient_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )


def _with_host_and_path(df: DataFrame, url_col: str) -> DataFrame:
    return df.withColumns(
        {
            "host": _ascii_lower(_extract_url_part(F.col(url_col), _HOST)),
            "path": _extract_url_part(F.col(url_col), _PATH),
        }
    )


def _match_longest_rules(locations: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched ``host, path`` with its longest matching ``rule`` and that rule's ``allows`` flag.

    Each location is looked up by every suffix of its host and every rule prefix length for that domain, so
    the work does not grow with the number of rules.
    """
    valid_rules = rules.filter(
        F.col("action").isin("allow", "block")
        & (F.col("host") != "")
        & F.col("path").isNotNull()
    )
    rule_lookup = valid_rules.select(
        _ascii_lower(F.col("host")), "path", F.col("action") == "allow"
    ).toDF("domain", "prefix", "allows")
    max_depth = rule_lookup.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    prefix_lengths = rule_lookup.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()

    host_suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -depth)
                for depth in range(1, max_depth + 1)
            )
        )
    )
    rule_name = F.concat("domain", "prefix")
    best_matches = (
        locations.withColumn("domain", F.explode(host_suffixes))
        .join(prefix_lengths, "domain")
        .withColumn("prefix", F.left("path", "length"))
        .join(rule_lookup, ["domain", "prefix"])
        .groupBy(*_LOCATION_KEYS)
        .agg(
            F.max(
                F.struct(F.length(rule_name), "allows", rule_name.alias("rule"))
            ).alias("best")
        )
    )
    return best_matches.select(*_LOCATION_KEYS, "best.rule", "best.allows")


def _extract_url_part(url: Column, part: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, part)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    """Drop the fragment, lowercase the scheme and host, and default the path to ``/``. Null if there is no host."""
    origin = _ascii_lower(
        F.concat(_extract_url_part(url, _SCHEME), _extract_url_part(url, _HOST))
    )
    path = F.coalesce(F.nullif(_extract_url_part(url, _PATH), F.lit("")), F.lit("/"))
    return F.when(
        _extract_url_part(url, _HOST) != "",
        F.concat(origin, path, _extract_url_part(url, _QUERY)),
    )


def _extract_attribute(name: str) -> Column:
    value = F.regexp_extract(
        "tag", rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", 1
    )
    return F.regexp_replace(value, r"""\A["']|["']\z""", "")


def _resolve_url(base: Column, reference: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    ref_path, query_and_fragment = (
        F.regexp_extract(reference, r"(?s)\A([^?#]*)(.*)", part) for part in (1, 2)
    )
    base_dir = F.coalesce(
        F.regexp_substr(_extract_url_part(base, _PATH), F.lit(r"(?s)\A.*/")), F.lit("/")
    )
    path = F.when(ref_path.startswith("/"), ref_path).when(
        ref_path != "", F.concat(base_dir, ref_path)
    )
    segments = F.split(
        F.regexp_replace(
            path.otherwise(_extract_url_part(base, _PATH)), r"(/\.\.?)\z", "$1/"
        ),
        "/",
    )
    normalized_path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return (
        F.when(reference.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("#"), base)
        .when(
            reference.startswith("//"),
            F.concat(_extract_url_part(base, _SCHEME), F.substr(reference, F.lit(3))),
        )
        .otherwise(
            F.concat(
                _extract_url_part(base, _SCHEME),
                _extract_url_part(base, _HOST),
                normalized_path,
                query_and_fragment,
            )
        )
    )


def run_url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules_table: str | None = None,
    redirects_table: str | None = None,
) -> DataFrame:
    """Allow or block every page based on its URL and aliases. Rules and redirects are Parquet tables."""
    rules = (
        spark.read.parquet(rules_table)
        if rules_table
        else create_rule_table(spark, EXAMPLE_RULES)
    )
    redirects = spark.read.parquet(redirects_table) if redirects_table else None
    return apply_url_rules(read_corpus(spark, data_dir, "pages"), rules, redirects)
