"""Allow or block pages by URL, and propagate blocks to the aliases of blocked URLs.

Redirects and canonical links indicate that two URLs serve the same content. They form an alias
graph, in which one blocked URL blocks its entire connected component. An explicit allow rule
takes precedence: the URL it matches neither inherits nor propagates a block.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.llm.components import connected_components
from weirhouse.operators.lookup import fits_broadcast
from weirhouse.operators.skew import salted_lookup, with_group_values
from weirhouse.sources.scratch import materialize

RULE_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}
_HOST_PATH_QUERY_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script>|\z))"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` per page.

    A rule matches URLs on its host or any subdomain by path prefix. The longest rule wins, and ties
    resolve to "allow". A page with no matching rule is allowed unless a rule blocks one of its
    aliases; ``blocked_alias`` is then the lexicographically smallest blocked alias. Aliases need not
    appear in ``pages``, and are compared without scheme and fragment.

    A URL that is null or lacks ``://`` has an empty host and path, no aliases, and is allowed. Null
    HTML has no links, and rules or redirects containing a null are ignored. Each row of ``pages``
    produces one output row, including duplicates. Extra columns are ignored.

    Args:
        pages: ``page_id``, ``url`` and ``html``, whose canonical links and meta refresh tags are followed.
        rules: ``host``, ``path`` and ``verdict`` ("allow" or "block"). The table may be of any size.
        redirects: ``url`` and ``location`` of the redirects received by the crawler.
    """
    matcher = _RuleMatcher(rules)
    url = F.col("url")
    parsed_pages = materialize(
        pages.select(
            "page_id",
            _parse_url(url).alias("address"),
            _extract_alias_targets(F.col("html")).alias("references"),
        ),
        "pages",
    )
    links = parsed_pages.select("address", F.explode("references").alias("reference"))
    if redirects is not None:
        links = links.union(redirects.select(_parse_url(url), "location"))
    inherited_blocks = _propagate_blocks(_resolve_alias_edges(links), matcher)

    page_nodes = parsed_pages.select(
        "page_id", "address", _to_node_key(F.col("address")).alias("node")
    )
    decisions = (
        page_nodes.select("address", "node")
        .distinct()
        .join(
            matcher.winners(page_nodes.select("address").distinct()), "address", "left"
        )
        .join(inherited_blocks, "node", "left")
        .drop("node")
    )
    blocked_alias = F.when(F.col("rule").isNull(), F.col("blocked_alias"))
    return salted_lookup(page_nodes, decisions, ["address"], "page_id").select(
        "page_id",
        "address.host",
        "address.path",
        "rule",
        F.coalesce(
            "verdict", F.when(blocked_alias.isNull(), "allow").otherwise("block")
        ).alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _parse_url(url: Column) -> Column:
    host, path, query = (
        F.coalesce(F.regexp_extract(url, _HOST_PATH_QUERY_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    return F.struct(
        _ascii_lower(host).alias("host"), path.alias("path"), query.alias("query")
    )


def _to_node_key(address: Column) -> Column:
    """Build the alias graph node key for a parsed URL, normalizing an empty path to ``/``."""
    return F.concat(
        address.host,
        F.when(address.path == "", "/").otherwise(address.path),
        address.query,
    )


def _extract_alias_targets(html: Column) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh tags."""

    def get_attribute(tag: Column, name: str) -> Column:
        value = F.regexp_extract(
            tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", 1
        )
        return F.btrim(value, F.lit("\"' \t\r\n"))

    def get_target(tag: Column) -> Column:
        refresh_url = F.regexp_extract(
            get_attribute(tag, "content"), r"""(?i)[;,]\s*(?:url\s*=\s*)?['"]?(.*)""", 1
        )
        return F.when(
            get_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
            get_attribute(tag, "href"),
        ).when(F.lower(get_attribute(tag, "http-equiv")) == "refresh", refresh_url)

    cleaned_html = F.regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")
    tags = F.regexp_extract_all(cleaned_html, F.lit(r"(?i)<(?:link|meta)\s[^<>]*+>"), 0)
    return F.filter(F.transform(tags, get_target), lambda reference: reference != "")


def _resolve_alias_edges(links: DataFrame) -> DataFrame:
    """Build alias graph edges by resolving each reference against its base URL."""
    base = F.col("address")
    reference = F.replace(F.col("reference"), F.lit("&amp;"), F.lit("&"))
    origin = F.concat(F.lit("://"), base.host)
    base_dir = F.concat(
        origin, F.regexp_replace(base.path, r"/[^/]*+\z", ""), F.lit("/")
    )
    prefix = (
        F.when(reference.rlike(f"{_SCHEME_PATTERN}//"), F.lit(""))
        .when(reference.startswith("//"), F.lit(":"))
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), F.concat(origin, base.path))
        .when(~reference.rlike(f"{_SCHEME_PATTERN}|^#|^$"), base_dir)
    )
    resolved = links.select(
        "address", _parse_url(F.concat(prefix, reference)).alias("target")
    )
    target = F.col("target")
    return resolved.filter("address.host <> '' AND target.host <> ''").select(
        _to_node_key(base).alias("node"),
        _to_node_key(target.withField("path", _remove_dot_segments(target.path))).alias(
            "other"
        ),
    )


def _remove_dot_segments(path: Column) -> Column:
    """Normalize a path by resolving its ``.`` and ``..`` segments."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*+\z", "")
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    normalized = F.aggregate(
        F.split(F.substr(terminated_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
    return F.when(path.contains("/."), normalized).otherwise(path)


class _RuleMatcher:
    """Matches URLs to rules using equi-joins, regardless of how many rules or URLs a domain has.

    The first join looks up the rule path lengths for a URL's host and each parent domain. The URL's
    path is truncated to those lengths, and the second join matches these prefixes against the rules.
    """

    def __init__(self, rules: DataFrame):
        domain = _ascii_lower(F.col("host")).alias("domain")
        valid_rules = rules.select(*RULE_SCHEMA).dropna().filter("host <> ''")
        # "allow" sorts before "block", so it wins when duplicate rules conflict.
        self.rules = materialize(
            valid_rules.groupBy(domain, "path").agg(F.min("verdict").alias("verdict")),
            "rules",
        )
        self.most_labels = (
            self.rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
        )
        self.is_small = fits_broadcast(self.rules)

    def winners(self, addresses: DataFrame) -> DataFrame:
        """Return the best matching ``rule`` and its ``verdict`` for each ``address`` that has a match."""
        address = F.col("address")
        rule = F.concat("domain", "path")
        domains = F.array(
            *(
                F.substring_index(address.host, ".", -n - 1)
                for n in range(self.most_labels)
            )
        )
        path_lengths = self.rules.groupBy("domain").agg(
            F.collect_set(F.length("path")).alias("lengths")
        )
        domain_matches = self._joined(
            addresses.withColumn("domain", F.explode(F.array_distinct(domains))),
            path_lengths,
            ["domain"],
        )
        prefixes = F.array_distinct(
            F.transform("lengths", lambda length: F.left(address.path, length))
        )
        candidates = domain_matches.select(
            "address", "domain", F.explode(prefixes).alias("path")
        )
        priority = F.struct(
            F.length(rule), F.col("verdict") == "allow", rule.alias("rule"), "verdict"
        )
        best_matches = (
            self._joined(candidates, self.rules, ["domain", "path"])
            .groupBy("address")
            .agg(F.max(priority).alias("best"))
        )
        return best_matches.select("address", "best.rule", "best.verdict")

    def _joined(
        self, df: DataFrame, lookup_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        return (
            df.join(F.broadcast(lookup_df), keys)
            if self.is_small
            else salted_lookup(df, lookup_df, keys, "address")
        )


def _propagate_blocks(edges: DataFrame, matcher: _RuleMatcher) -> DataFrame:
    """Return each ``node`` whose component has a blocked URL, with the smallest one as ``blocked_alias``."""
    edges = materialize(edges.filter("node <> other").distinct(), "aliases")
    nodes = edges.select(F.explode(F.array("node", "other")).alias("node")).distinct()
    addresses = nodes.select(
        _parse_url(F.concat(F.lit("://"), "node")).alias("address")
    )
    verdicts = matcher.winners(addresses).select(
        _to_node_key(F.col("address")).alias("node"), "verdict"
    )
    verdicts = materialize(verdicts, "ruled")
    allowed = verdicts.filter("verdict = 'allow'")
    candidate_edges = edges.join(allowed, "node", "anti")
    flagged_edges = salted_lookup(
        candidate_edges,
        allowed.withColumnRenamed("node", "other"),
        ["other"],
        "node",
        "left",
    )
    components = connected_components(
        flagged_edges.filter("verdict IS NULL").select("node", "other")
    )

    roots = components.selectExpr("component AS node", "component").distinct()
    members = components.union(roots).join(verdicts, "node", "left")
    min_blocked_node = F.min(F.when(F.col("verdict") == "block", F.col("node")))
    blocked = with_group_values(
        members,
        ["component"],
        "node",
        having="blocked_alias IS NOT NULL",
        blocked_alias=min_blocked_node,
    )
    return blocked.select("node", "blocked_alias")
