import pytest
from pyspark.sql.functions import col

from tallygrid.llm.defaults import URL_RULES
from tallygrid.llm.queries import url_template_filter
from tallygrid.llm.url_filter import classify_urls, lacks_prose
from tests.llm.corpus import (
    collect_sorted,
    documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)


def pages(spark, urls, ids=None, **columns):
    return documents(spark, urls, ids, **columns).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.org/es/1?x=/en/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
        "http://badexample.org/es/1": ("badexample.org", "/es/1", "org/", "allow"),
        "x://com/de/a://b\nc": ("com", "/de/a://b\nc", "com/de/", "block"),
        "https://a.com/fr/": ("a.com", "/fr/", "com/fr/", "allow"),
        "https://É.org?/": ("É.org", "", None, "allow"),
        "https://a.org:80/": ("a.org:80", "/", None, "allow"),
        "a.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified = classify_urls(
        with_conflicting_columns(pages(spark, list(expected))), URL_RULES
    )
    assert [
        tuple(row.values())[1:5] for row in collect_sorted(classified, "page_id")
    ] == list(expected.values())
    assert not uses_python_udf(classified)


@pytest.fixture(scope="module")
def learned(spark):
    """Return the template and verdict for each URL of synthetic sites where half the pages are labelled."""
    labels = {}
    for i in range(40):
        bad, good = ("bad", "good") if i % 2 else (None, None)
        labels[f"http://shop.test/ads/{i}.html"] = bad
        labels[f"http://shop.test/news/{i}"] = good
        labels[f"http://other.test/ads/{i}.html"] = good
        labels[
            f"http://blog.test/post/{'abcdefgh'[i % 8]}-{'vwxyz'[i // 8]}/0123abcd{i}"
        ] = good
        for username in ("ann", "bo", "cy"):
            labels[f"http://forum.test/{username}/login/{i}"] = bad
            labels[f"http://forum.test/{username}/posts/{i}"] = good
    labels["http://tiny.test/only"], labels["http://tiny.test/next"] = "bad", None
    classified = classify_urls(
        pages(spark, list(labels), mark=list(labels.values())),
        label=col("mark") == "bad",
    )
    return {
        url: (row["template"], row["verdict"])
        for url, row in zip(labels, collect_sorted(classified, "page_id"))
    }


def test_unlabelled_pages_are_classified_by_host_templates(learned):
    assert learned["http://shop.test/ads/2.html"] == ("/ads/{n}.html", "block")
    assert learned["http://shop.test/news/2"] == ("/news/{n}", "allow")
    assert learned["http://other.test/ads/2.html"] == ("/ads/{n}.html", "allow")


def test_rare_segments_and_ids_become_wildcards(learned):
    assert learned["http://blog.test/post/a-v/0123abcd0"] == ("/post/*/{id}", "allow")


def test_similar_branches_are_merged_with_their_children(learned):
    assert learned["http://forum.test/ann/login/2"] == ("/*/login/{n}", "block")
    assert learned["http://forum.test/bo/posts/2"] == ("/*/posts/{n}", "allow")


def test_single_bad_label_does_not_block_template(learned):
    assert learned["http://tiny.test/next"] == ("/*", "allow")


def test_handles_long_urls_duplicate_and_null_ids_and_empty_input(spark):
    classified = collect_sorted(
        classify_urls(
            pages(spark, ["http://a.net" + "/x" * 100_000] * 3, ids=[1, 1, None])
        ),
        "page_id",
    )
    assert [(row["template"], row["verdict"]) for row in classified] == [
        ("/x/x/x/x/x/x/**", "allow")
    ] * 3
    assert classify_urls(pages(spark, []), URL_RULES).count() == 0


def test_lacks_prose_ignores_markup_boilerplate_and_symbols(spark):
    text = generate_text(1, 60)
    expected = {
        f"<p>{text}</p>": False,
        f"<p>1 < 2 {text}": False,
        f"<NAV>{text}</NAV><script>'<p>{text}'</script><!-- > {text} --><a title='{text}'>Sign in</a>": True,
        f"<p>{text} {'$!' * 500}</p>": True,
        "&nbsp;" * 100: True,
        "<script " * 100_000: True,
        "": True,
        None: None,
    }
    labelled = documents(spark, list(expected)).withColumn(
        "label", lacks_prose(col("text"))
    )
    assert [row["label"] for row in collect_sorted(labelled)] == list(expected.values())


def test_templates_without_prose_are_blocked_unless_allowed_by_rule(spark, tmp_path):
    story = f"<p>{generate_text(1, 60)}</p>"
    form = "<form>Sign in</form>"
    sections = {
        "a.net/story": (story, "allow"),
        "a.net/login": (form, "block"),
        "a.org/login": (form, "allow"),
    }
    rows = [
        (f"http://{section}/{i}", *page)
        for section, page in sections.items()
        for i in range(30)
    ]
    rows += [
        ("http://a.net/story/31", form, "allow"),
        ("http://a.net/login/31", None, "block"),
    ]
    urls, html, expected_verdicts = map(list, zip(*rows))
    pages(spark, urls, html=html).write.parquet(str(tmp_path / "pages.parquet"))
    classified = url_template_filter(spark, str(tmp_path))
    assert [
        row["verdict"] for row in collect_sorted(classified, "page_id")
    ] == expected_verdicts
