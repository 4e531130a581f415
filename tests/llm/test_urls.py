"""Test URL classification. All hosts and URLs are fictitious."""

import pytest
from pyspark.sql.functions import col

from tests.comparison import UNSCALABLE_OPERATORS, physical_plan, collect_sorted_rows
from touchline.llm.jobs import URL_RULES
from touchline.llm.urls import Rule, TemplateTreeConfig, classify_urls, label_by_content

PAGES_SCHEMA = "page_id bigint, url string, bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(table):
    long_path = "/a" * 50_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "HTTP://WWW.Example.NET/en/A?b/c#d": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=http://x.net/": ("example.net", "", None, "allow"),
        "http://example.net:80/de/": ("example.net:80", "/de/", None, "allow"),
        "x://ÉI.example.com/de/\n#": (
            "Éi.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "://net/": ("net", "/", "net/", "block"),
        "http://ab.org/fr/x": ("ab.org", "/fr/x", "org/fr/", "allow"),
        f"http://deep.test{long_path}": ("deep.test", long_path, None, "allow"),
    }
    records = [(page_id, url, None) for page_id, url in enumerate(cases)] + [
        (None, "://net/", None)
    ] * 2
    pages = table(PAGES_SCHEMA, records).selectExpr(
        "*", "'mine' AS host", "1 AS purity"
    )
    same_length_rule = Rule("block", "ab.org", "/")
    classified = classify_urls(
        pages, col("bad"), [*URL_RULES, same_length_rule], TemplateTreeConfig(depth=2)
    )
    assert collect_sorted_rows(
        classified, "page_id", "host", "path", "rule", "verdict"
    ) == [
        *[(None, *cases["://net/"])] * 2,
        *((page_id, *expected) for page_id, expected in enumerate(cases.values())),
    ]
    assert not UNSCALABLE_OPERATORS.search(physical_plan(classified))


def test_templates_propagate_labels_to_unlabelled_urls(table):
    def make_section_urls(pattern, count, bad_per_ten):
        """Generate (url, label) pairs, leaving every second URL unlabelled."""
        urls = [pattern.format(n=n, word="x" * (n + 1)) for n in range(count)]
        return [
            (url, None if n % 2 else n // 2 % 10 < bad_per_ten)
            for n, url in enumerate(urls)
        ]

    url_labels = [
        *make_section_urls("http://a.test/news/{n}.html", 400, 1),
        *make_section_urls("http://a.test/blog/{n}.html", 20, 3),
        *make_section_urls("http://a.test/help/{n}.html", 20, 2),
        *make_section_urls("http://a.test/tag/{word}", 100, 9),
        *make_section_urls("http://b.test/tag/{word}", 100, 0),
        *make_section_urls("http://c.test/0123abcd-0000-4000-8000-{n:012x}/", 2, 10),
        *make_section_urls("http://d.test/0123abcd-0000-4000-8000-{n:012x}/", 60, 10),
    ]
    pages = table(
        PAGES_SCHEMA, [(page_id, *page) for page_id, page in enumerate(url_labels)]
    )
    classified = classify_urls(pages, col("bad"))
    assert collect_sorted_rows(
        classified.groupBy("host", "template", "verdict").count()
    ) == [
        ("a.test", "/*/{n}.html", "allow", 40),
        ("a.test", "/news/{n}.html", "allow", 400),
        ("a.test", "/tag/*", "block", 100),
        ("b.test", "/tag/*", "allow", 100),
        ("c.test", "/*", "allow", 2),
        ("d.test", "/{id}", "block", 60),
    ]
    host_purity = (70 + 4 * 0.1) / (270 + 4)
    purity = classified.filter("host = 'a.test' AND template = '/tag/*'").first()[
        "purity"
    ]
    assert purity == pytest.approx((45 + 4 * host_purity) / (50 + 4))


def test_content_labels_require_whole_word_match(table):
    pages = table("html string", [(None,), ("alphabets",), ("free-BETS.test",)])
    assert collect_sorted_rows(pages.select("html", label_by_content(col("html")))) == [
        (None, None),
        ("alphabets", False),
        ("free-BETS.test", True),
    ]


def test_empty_input_returns_no_verdicts(table):
    assert classify_urls(table(PAGES_SCHEMA, []), col("bad"), URL_RULES).isEmpty()
