"""Tests for URL rules and the trained URL classifier. All URLs are synthetic."""

import random

import pytest

from platbook.llm.queries import URL_RULES, url_verdicts
from platbook.llm.url_filter import (
    UrlModel,
    UrlRule,
    fit_url_model,
    classify_urls,
    label_by_keywords,
)
from tests.llm.support import generate_text
from tests.support import create_dataframe, get_physical_plan, collect_sorted_rows

BLOCK_ALL_MODEL = UrlModel((0.0,), 5.0)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?q=/es/": ("example.org", "", None, "block"),
        "x://com/fr/a://b": ("com", "/fr/a://b", "com/fr/", "allow"),
        "http://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/", "block"),
        "http://a.org:80/": ("a.org:80", "/", None, "block"),
        "example.org/es/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages = create_dataframe(
        spark,
        "url string, host int, VERDICT int",
        [(url, 1, 2) for url in [*expected, None]],
    )
    classified = classify_urls(pages, BLOCK_ALL_MODEL, URL_RULES).collect()
    assert len(classified) == len(expected) + 1
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified
    } == expected


def test_model_classifies_held_out_hosts_and_paths(spark):
    rng = random.Random(1)

    def generate_example(i):
        name, page = generate_text(rng, 2).split()
        host, folder = [
            (f"{name}casino", "en"),
            (name, "freespins"),
            (name, "news"),
            (name, "en"),
        ][i % 4]
        return f"https://{host}.com/{folder}/{page}", i % 4 < 2

    rows = [generate_example(i) for i in range(600)]
    training = create_dataframe(
        spark,
        "url string, blocked boolean",
        [*rows[:400], rows[0], (None, True), ("http://a/", None)],
    )
    held_out = create_dataframe(
        spark,
        "url string, blocked boolean",
        [*rows[400:], ("https://a.com" + "/news" * 20_000, False)],
    )
    classified = classify_urls(held_out, fit_url_model(training)).collect()
    assert sum(
        (row.verdict == "block") == row.blocked for row in classified
    ) >= 0.98 * len(classified)


@pytest.mark.parametrize(
    "labels, verdict", [([], "allow"), ([False], "allow"), ([True], "block")]
)
def test_model_trained_without_both_classes_is_constant(spark, labels, verdict):
    model = fit_url_model(
        create_dataframe(
            spark,
            "url string, blocked boolean",
            [("http://a.com/", label) for label in labels],
        )
    )
    assert collect_sorted_rows(
        classify_urls(
            create_dataframe(spark, "url string", [("http://b.com/",)]), model
        ),
        "verdict",
    ) == [(verdict,)]
    assert classify_urls(create_dataframe(spark, "url string", []), model).count() == 0


def test_keyword_labeling_matches_only_whole_words_in_host(spark):
    urls = {
        "http://m.Free-Bets.com/": True,
        "http://alphabets.com/": False,
        "http://a.com/casino": False,
    }
    assert (
        dict(
            label_by_keywords(
                create_dataframe(spark, "url string", [(url,) for url in urls])
            ).collect()
        )
        == urls
    )


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError):
        UrlRule("maybe", "org")


def test_classifies_sample_pages_without_shuffle_or_python_udfs(spark, small_data):
    verdicts = url_verdicts(spark, small_data)
    unmatched_rows = [row for row in verdicts.collect() if row.rule is None]
    spam_keywords = ("casino", "bets", "pills", "adult", "ads-", "spam")
    assert all(
        (row.verdict == "block") == any(word in row.host for word in spam_keywords)
        for row in unmatched_rows
    )
    assert not any(
        node in get_physical_plan(verdicts) for node in ("Exchange", "Python", "Arrow")
    )
