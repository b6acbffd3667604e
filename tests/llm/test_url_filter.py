from itertools import product

import pytest

from linkloom.errors import InputError
from linkloom.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from linkloom.operators.frames import create_local_df
from tests.llm.support import get_physical_plan, with_conflicting_columns

RULES = [
    (ALLOW, "test/"),
    (BLOCK, "a.test/x/"),
    (ALLOW, "a.test/x/y"),
    (BLOCK, "a.test/x/yy/"),
    (ALLOW, "b.a.test"),
    (BLOCK, "b.a.test//"),
    (ALLOW, "invalid/x"),
    (BLOCK, "invalid/x"),
]


def collect_url_verdicts(spark, urls, *args, **kwargs):
    pages = with_conflicting_columns(
        create_local_df(spark, [(url,) for url in urls], "url string")
    )
    return [
        (row.host, row.path, row.rule, row.verdict)
        for row in apply_url_rules(pages, *args, **kwargs).collect()
    ]


def brute_force_verdict(host, path):
    matches = []
    for verdict, rule in RULES:
        domain, slash, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix):
            matches.append((len(domain), len(rule), verdict == BLOCK, rule, verdict))
    return max(matches)[3:] if matches else (None, BLOCK)


@pytest.mark.parametrize("max_trie_bytes", [1000, 0], ids=["trie", "join"])
def test_longest_matching_rule_takes_precedence(spark, max_trie_bytes):
    hosts = [
        "test",
        "a.test",
        "aa.test",
        "b.a.test",
        "c.b.a.test",
        ".test",
        "test.",
        "a.invalid",
        "test.example",
        "",
    ]
    paths = [
        "",
        "/",
        "//",
        "/x",
        "/xx",
        "/x/",
        "/x/y",
        "/x/yy",
        "/x/yy/",
        "/x/yy/z",
        "/X/",
        "/z/x/",
    ]
    urls = sorted(product(hosts, paths))
    raw_urls = [f"http://{host.upper()}{path}?q=/x/#y" for host, path in urls]
    actual = sorted(
        collect_url_verdicts(
            spark,
            raw_urls,
            RULES,
            BLOCK,
            bare_hosts=False,
            max_trie_bytes=max_trie_bytes,
        )
    )
    assert actual == [(*url, *brute_force_verdict(*url)) for url in urls]


def test_ports_userinfo_and_trailing_dots_do_not_bypass_rules(spark):
    # The username and password are dummy test values.
    urls = [
        "http://a.test:8080/x/",
        "http://b.a.test:pw@a.test/x/",
        "http://A.test./x/",
        "http://a.test.:/x/",
    ]
    assert (
        collect_url_verdicts(spark, urls, RULES)
        == [("a.test", "/x/", "a.test/x/", BLOCK)] * 4
    )


def test_handles_edge_case_urls(spark):
    long_path = "/x/" + "z" * 200_000
    urls = [
        None,
        None,
        "",
        "a.test/x/",
        "://",
        "x://É.TEST#://a.test/x/",
        f"x://a.test{long_path}",
        "x://a.test/\n",
    ]
    assert collect_url_verdicts(spark, urls, RULES) == [
        *[("", "", None, ALLOW)] * 5,
        ("É.test", "", None, ALLOW),
        ("a.test", long_path, "a.test/x/", BLOCK),
        ("a.test", "/\n", "test/", ALLOW),
    ]
    assert collect_url_verdicts(spark, [], RULES) == []
    assert collect_url_verdicts(spark, ["x://a.test/"], []) == [
        ("a.test", "/", None, ALLOW)
    ]


def test_urls_are_matched_once_and_not_shuffled(spark):
    plan = get_physical_plan(
        apply_url_rules(spark.range(1).selectExpr("string(id) AS url"), RULES)
    )
    assert plan.count("winning_rule(") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "rule",
    [("deny", "test/"), (None, "test/"), (BLOCK, "/x/"), (BLOCK, ""), (BLOCK, None)],
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(InputError, match="not a URL rule"):
        collect_url_verdicts(spark, [], [*RULES, rule])
