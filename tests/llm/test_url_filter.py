"""Tests for URL rules and path templates. All URLs are synthetic."""

from random import Random

import pytest
from reelrank.llm.url_filter import TreeSettings, UrlRules, classify_urls
from tests.helpers import create_df
from tests.llm.samples import collect_by_key, words


def test_templates_generalise_to_unlabelled_urls(spark):
    rng, languages = Random(1), ("de", "en", "fr")
    labelled_urls = [
        *(
            (f"shop.test/{language}/item/{n}", False)
            for language in languages
            for n in range(20)
        ),
        *(
            (f"shop.test/{language}/ad/{n}", True)
            for language in languages
            for n in range(6)
        ),
        *((f"shop.test/tag/{word}", True) for word in words(rng, 12)),
        *((f"blog.test/tag/{word}", False) for word in words(rng, 40)),
        ("tiny.test/page/1", True),
    ]
    expected_by_url = {
        "shop.test/fr/item/777": ("/{de..fr}/item/{n}", 60, "allow"),
        "shop.test/de/ad/777": ("/{de..fr}/ad/{n}", 18, "block"),
        "shop.test/tag/unseen": ("/tag/*", 12, "block"),
        "blog.test/tag/unseen": ("/tag/*", 40, "allow"),
        "shop.test/new/0123456789abcdef/a/7": ("/new/{id}/a/{n}", 0, "allow"),
        "tiny.test/page/2": ("/page/{n}", 1, "allow"),
    }
    urls = [*((url, None) for url in expected_by_url), *labelled_urls]
    rows = [
        (page_id, f"https://{url}", is_bad)
        for page_id, (url, is_bad) in enumerate(urls)
    ]
    pages = create_df(spark, rows, "page_id long, url string, is_bad boolean")
    actual = collect_by_key(
        classify_urls(pages, settings=TreeSettings(max_depth=3)), "page_id"
    )
    for page_id, expected in enumerate(expected_by_url.values()):
        assert (
            actual[page_id]["template"],
            actual[page_id]["n_labelled"],
            actual[page_id]["verdict"],
        ) == expected
    assert actual[1]["purity"] == pytest.approx(
        (18 + 4 * 31 / len(labelled_urls)) / (18 + 4)
    )


def test_rule_requires_host_and_path():
    with pytest.raises(ValueError, match="example.com"):
        UrlRules(block=["example.com"])
