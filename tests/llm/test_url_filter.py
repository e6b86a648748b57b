import random
import re
from collections import Counter

from playmill.llm.queries import URL_RULES
from playmill.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tests.llm.support import count_row_occurrences, with_conflicting_columns
from tests.support import make_dataframe, get_physical_plan

PAGES_SCHEMA = "page_id bigint, url string, rule string"
RULES_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    rows = [(i % 7 or None, url, "old") for i, url in enumerate(urls)]
    return with_conflicting_columns(make_dataframe(spark, rows, PAGES_SCHEMA))


def brute_force_url_verdict(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(BLOCK, None))
    return url, rule, verdict


def test_nested_rules_across_many_ranges(spark, as_if_large):
    rng = random.Random(0)

    def generate_host_and_path(max_labels, max_path_chars):
        labels = rng.choices(["a", "ab", "a-b", "b"], k=rng.randint(1, max_labels))
        return ".".join(labels), "/" + "".join(
            rng.choices("x/é", k=rng.randint(0, max_path_chars))
        )

    rules = [
        (*generate_host_and_path(3, 3), rng.choice([ALLOW, BLOCK])) for _ in range(300)
    ]
    urls = ["https://" + "".join(generate_host_and_path(4, 5)) for _ in range(2000)] + [
        "http://b.a/x"
    ] * 1000
    verdicts_df = apply_url_rules(
        pages(spark, urls), make_dataframe(spark, rules, RULES_SCHEMA), default=BLOCK
    )
    expected = Counter(brute_force_url_verdict(url, rules) for url in urls)
    assert count_row_occurrences(verdicts_df, "url", "rule", "verdict") == expected
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(verdicts_df))


def test_handles_edge_case_urls_and_rules(spark):
    cases = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        ("http://", "", "", None, ALLOW),
        ("http://example.org", "example.org", "", None, ALLOW),
        (
            "HTTP://WWW.Example.ORG/es/x?a#b",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
        ("http://É.com/de/\n", "É.com", "/de/\n", "com/de/", BLOCK),
        ("http://a.net?to=http://example.org/es/", "a.net", "", None, ALLOW),
        ("x://org/" + "y" * 100_000, "org", "/" + "y" * 100_000, "org/", ALLOW),
    ] * 2
    rules_df = create_rule_table(
        spark, [*URL_RULES, *URL_RULES, (None, "/", BLOCK), ("net", None, None)]
    )
    verdicts_df = apply_url_rules(pages(spark, [case[0] for case in cases]), rules_df)
    actual = count_row_occurrences(
        verdicts_df, "url", "host", "path", "rule", "verdict", "place"
    )
    assert actual == Counter((*case, "place") for case in cases)


def test_uses_default_verdict_without_rules(spark):
    verdicts_df = apply_url_rules(
        pages(spark, ["http://a.org/"]), create_rule_table(spark, [])
    )
    assert count_row_occurrences(verdicts_df, "rule", "verdict") == {(None, ALLOW): 1}
