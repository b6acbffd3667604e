"""URL allowlist and blocklist matching using a broadcast trie.

A rule consists of a host and a path prefix, and matches that host and all its subdomains. When several rules match,
the longest host takes precedence, then the longest path. Ties resolve to the block rule.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from linkloom.errors import InputError
from linkloom.operators.frames import create_local_df, total
from linkloom.operators.skew import semi_join, skew_join

ALLOW, BLOCK = "allow", "block"
MAX_TRIE_BYTES = 4 << 20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Trie nodes are dicts. Host nodes key their children by label and store their path trie under _PATHS. Path nodes
# key their children by full segment and store terminal rules under _RULES, keyed by the prefix of the next segment.
# Neither sentinel key can collide with a label or a segment.
_PATHS, _RULES = ".", "/"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame | Iterable[tuple[str, str]],
    default: str = ALLOW,
    bare_hosts: bool = True,
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` (or null) and the `verdict` to rows with a `url`.

    `rules` are (verdict, rule) pairs such as `("block", "example.com/ads/")`; a host-only rule matches all paths.
    Rule sets up to `max_trie_bytes` are broadcast to avoid shuffling pages. Larger sets use an equivalent join.

    Host matching ignores ASCII case; path matching is case-sensitive. With `bare_hosts`, the user info, port and
    trailing dot are stripped so they cannot bypass a rule. A null URL, or one without `://`, has an empty host and
    path. Unmatched URLs get the `default` verdict. Each row is evaluated independently, including duplicates.
    """
    if not isinstance(rules, DataFrame):
        rules = create_local_df(
            pages.sparkSession, rules, "verdict string, rule string"
        )
    is_valid = col("verdict").isin(ALLOW, BLOCK) & col("rule").rlike("^[^/]")
    invalid_rule_col = when(~is_valid.eqNullSafe(True), struct("verdict", "rule"))
    rule_bytes, invalid_rule = rules.select(
        total(octet_length("rule")), F.min(invalid_rule_col)
    ).first()
    if invalid_rule or default not in (ALLOW, BLOCK):
        raise InputError(f"not a URL rule or verdict: {invalid_rule or default}")

    parsed_rules = rules.select(
        _lower_case(substring_index("rule", "/", 1)).alias("domain"),
        regexp_extract("rule", "(?s)/.*", 0).alias("start"),
        struct((col("verdict") == BLOCK).alias("blocks"), "rule").alias("match"),
    )
    parsed_pages = pages.withColumns({"host": _host(bare_hosts), "path": _url_part(2)})
    urls = parsed_pages.select(struct("*").alias("page"), "host", "path")
    matched = (
        _match_in_trie(urls, parsed_rules)
        if rule_bytes <= max_trie_bytes
        else _match_by_join(urls, parsed_rules)
    )
    is_blocked = col("match.blocks")
    verdict = when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default)
    page_columns = (
        col("page")[name].alias(name)
        for name in parsed_pages.drop("rule", "verdict").columns
    )
    return matched.select(*page_columns, "match.rule", verdict.alias("verdict"))


def _match_in_trie(urls: DataFrame, rules: DataFrame) -> DataFrame:
    root = {}
    for domain, path_prefix, match in rules.collect():
        *segments, segment_prefix = path_prefix.split("/")
        node = root
        for edge in (*reversed(domain.split(".")), _PATHS, *segments, _RULES):
            node = node.setdefault(edge, {})
        node[segment_prefix] = max(node.get(segment_prefix, ()), tuple(match))
    trie = urls.sparkSession.sparkContext.broadcast(root)

    @arrow_udf("blocks boolean, rule string")
    def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = [
            _longest_match(trie.value, *url)
            for url in zip(hosts.to_pylist(), paths.to_pylist(), strict=True)
        ]
        return pa.array(matches, pa.struct({"blocks": pa.bool_(), "rule": pa.string()}))

    return urls.withColumn("match", find_best_rule("host", "path"))


def _match_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Match rules with joins. The join key, `domain` and `folder` (full path segments), corresponds to a trie node."""
    domains = "transform(labels, (label, n) -> array_join(slice(labels, n + 1, size(labels)), '.'))"
    sites = (
        urls.selectExpr("host", "path")
        .distinct()
        .withColumn("labels", split("host", r"\."))
    )
    sites = semi_join(
        sites.selectExpr("host", "path", f"explode({domains}) AS domain"),
        rules.select("domain"),
    )
    folders = "transform(segments, (segment, n) -> slice(segments, 1, n))"
    url_nodes = sites.withColumn("segments", split("path", "/")).withColumn(
        "folder", explode(expr(folders))
    )
    rule_nodes = rules.withColumn(
        "folder", expr("slice(split(start, '/'), 1, size(split(start, '/')) - 1)")
    )
    matches = skew_join(
        url_nodes.drop("segments"), rule_nodes, ["domain", "folder"]
    ).where("startswith(path, start)")
    best_matches = matches.groupBy("host", "path").agg(
        expr("max(struct(length(domain), length(start), match)).match AS match")
    )
    return skew_join(urls, best_matches, ["host", "path"], "left")


def _lower_case(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)


def _host(hostname_only: bool) -> Column:
    host = _lower_case(_url_part(1))
    return regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "") if hostname_only else host


def _longest_match(trie: dict, host: str, path: str) -> tuple[bool | None, str | None]:
    segments = path.split("/")
    for host_node in reversed(list(_walk_trie(trie, reversed(host.split("."))))):
        for path_node, segment in reversed(
            list(zip(_walk_trie(host_node.get(_PATHS, {}), segments), segments))
        ):
            if rules := path_node.get(_RULES):
                for length in range(len(segment), -1, -1):
                    if match := rules.get(segment[:length]):
                        return match
    return None, None


def _walk_trie(node: dict, edges: Iterable[str]) -> Iterator[dict]:
    """Yield `node` and its descendants along `edges`, stopping at the first missing edge."""
    yield node
    for edge in edges:
        if (node := node.get(edge)) is None:
            return
        yield node
