"""Test how text, HTML markup and URL signals affect language identification."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, regexp_replace, trim

from footfall.llm import web
from footfall.llm.language import LanguageModel
from footfall.session import create_literal_df
from tests.llm import corpus
from tests.support import assert_same_rows

# Synthetic language vocabularies that share the word "taxi".
WORDS = {
    "de": "und nicht schön über zwischen taxi".split(),
    "en": "the with through would thing taxi".split(),
    "fr": "eaux quelque très voilà bijoux taxi".split(),
}


def random_text_in_language(language, num_words=30):
    return " ".join(random.Random(num_words).choices(WORDS[language], k=num_words))


def make_documents_df(spark, rows):
    return create_literal_df(
        spark, rows, "id string, text string, url string, declared string"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, random_text_in_language(language, 3000)) for language in WORDS
    ] + [(None, "x"), ("en", None)]
    return LanguageModel.fit(create_literal_df(spark, rows, "lang string, text string"))


def test_falls_back_to_weaker_signals_when_stronger_ones_are_uninformative(
    spark, model
):
    background_rows = [
        ("crowd", random_text_in_language("en"), f"http://site{n}.com/", "en")
        for n in range(200)
    ]
    background_rows += [
        ("crowd", random_text_in_language("de"), "https://www.laden.com/", "de")
    ] * 40
    background_rows += [
        ("crowd", random_text_in_language("fr"), "https://paris.laden.com/", "fr")
    ] * 20
    cases = {
        "corpus": (None, None, None, "en"),
        "suffix": ("taxi", "http://unseen.fr/", None, "fr"),
        "domain": ("taxi", "http://new.laden.com/", None, "de"),
        "host": ("12 + 3", "http://PARIS.laden.com:80/x", None, "fr"),
        "markup": ("taxi", "http://unseen.com/", "de", "de"),
        "unknown markup": ("", "http://other.com/", "xx", "en"),
        "text": (random_text_in_language("fr"), "https://www.laden.com/", "de", "fr"),
        "whole text": (
            f"{random_text_in_language('en', 50_000)} {random_text_in_language('de', 200_000)}",
            None,
            "en",
            "de",
        ),
    }
    docs_df = make_documents_df(
        spark, [*background_rows, *[(name, *case[:3]) for name, case in cases.items()]]
    )
    predictions_df = model.identify(
        corpus.with_conflicting_columns(docs_df), ["id", "doc", "key"]
    )
    assert (
        predictions_df.filter("doc = 'doc' AND confidence BETWEEN 0.33 AND 1").count()
        == docs_df.count()
    )
    expected = [(name, case[3]) for name, case in cases.items()]
    assert_same_rows(
        predictions_df.filter("id != 'crowd'").select("id", "language"), expected
    )


def test_handles_ties_empty_input_and_empty_training_set(spark, model):
    null_df = make_documents_df(spark, [(None, None, None, None)])
    assert_same_rows(model.identify(null_df, ["id"]), [(None, "de", 1 / 3, None)])
    assert model.identify(null_df.limit(0), ["id"]).collect() == []
    empty_model = LanguageModel.fit(
        create_literal_df(spark, [], "lang string, text string")
    )
    assert_same_rows(empty_model.identify(null_df, ["id"]), [(None, None, None, None)])


def test_extracts_visible_text_and_declared_language_from_html(spark):
    expected_by_html = {
        '<HTML dir=ltr LANG="de-AT"><script>a="</p>"</script><nav>x</nav><p>1 < 2&amp;3': (
            "de",
            "1 < 2 3",
        ),
        "<html><meta http-equiv='Content-Language' content='fr'><!-- no -->oui<style>x": (
            "fr",
            "oui",
        ),
        '<html data-lang="en"><p lang="es">sí': (None, "sí"),
        None: (None, None),
    }
    html = col("html")
    text = trim(regexp_replace(web.visible_text(html), " +", " "))
    pages_df = create_literal_df(
        spark, [(page,) for page in expected_by_html], "html string"
    )
    assert_same_rows(
        pages_df.select(web.declared_language(html), text), expected_by_html.values()
    )


def test_extracts_host_domain_and_suffix_from_url(spark):
    expected_by_url = {
        "HTTPS://me@News.Example.co.uk:8/a@b": (
            "news.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "example.org?x=1": ("example.org", "example.org", "org"),
        "http://10.0.0.1/": ("10.0.0.1", None, None),
        "books": ("books", None, None),
        "": (None, None, None),
    }
    host = web.host_of(col("url"))
    urls_df = create_literal_df(
        spark, [(url,) for url in expected_by_url], "url string"
    )
    assert_same_rows(
        urls_df.select(host, web.domain_of(host), web.suffix_of(host)),
        expected_by_url.values(),
    )
