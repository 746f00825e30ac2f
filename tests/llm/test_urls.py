"""Tests for URL filtering: explicit rules override learned templates. All URLs are synthetic."""

from pyspark.sql import functions as F

from skyledger.llm import jobs
from skyledger.llm.urls import Rule, TreeSettings, is_junk_page, classify_urls
from tests.llm import corpus


def collect_url_filter_results(spark, rows, rules=(), **settings):
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    results = classify_urls(
        pages, F.col("bad"), rules, TreeSettings(**settings)
    ).collect()
    assert len(results) == len(rows)
    return {row.url: row for row in results}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.NET/en/A?/#": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/a": ("example.net", "/EN/a", "net/", "block"),
        "http://badexample.net/en/a": ("badexample.net", "/en/a", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net:80/a": ("example.net:80", "/a", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x\n://É.org/fr/a://b\n#": ("É.org", "/fr/a://b\n", "org/fr/", "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    results = collect_url_filter_results(
        spark, [(url, None) for url in expected] * 2, jobs.URL_RULES, depth=1
    )
    assert {
        url: (r.host, r.path, r.rule, r.verdict) for url, r in results.items()
    } == expected


def test_templates_generalise_merge_and_cover_unlabelled_pages(spark):
    slugs = [first + second for first in "abcdefgh" for second in "stuvw"]
    rows = [
        (f"http://a.test/{section}/{slug}", False)
        for section in ("news", "blog")
        for slug in slugs
    ]
    rows += [
        (f"http://a.test/{section}/page-{n}", True)
        for section in ("tag", "find")
        for n in range(20)
    ]
    for suffix in ("ad", "ok"):
        rows += [
            (f"http://a.test/shop/{n:032x}/{suffix}", suffix == "ad") for n in range(20)
        ]
    rows += [(f"http://b.test/tag/page-{n}", False) for n in range(20)]
    rows += [("http://b.test/once", True), ("http://a.test/tag/page-777", None)]
    results = collect_url_filter_results(
        spark, rows, [Rule("allow", "a.test", "/find/page-1")]
    )

    def get_outcome(url):
        return results[f"http://{url}"].template, results[f"http://{url}"].verdict

    assert (
        get_outcome("a.test/news/as")
        == get_outcome("a.test/blog/hw")
        == ("/blog|.../*", "allow")
    )
    assert get_outcome("a.test/tag/page-777") == ("/find|.../page-{n}", "block")
    assert get_outcome("a.test/find/page-12") == ("/find|.../page-{n}", "allow")
    assert get_outcome(f"a.test/shop/{11:032x}/ad") == ("/shop/{id}/ad", "block")
    assert get_outcome(f"a.test/shop/{11:032x}/ok") == ("/shop/{id}/ok", "allow")
    assert (
        get_outcome("b.test/tag/page-3")[1] == get_outcome("b.test/once")[1] == "allow"
    )


def test_purity_is_smoothed_hierarchically_from_corpus_to_template(spark):
    rows = [("http://a.test/x", True)] * 5 + [("http://b.test/x", False)] * 15
    results = collect_url_filter_results(spark, rows)
    # The corpus prior is 1/4 bad pages. Host purity is (5 + 5 / 4) / 10; /x halves the gap to 1.
    assert results["http://a.test/x"].purity == 0.8125
    assert results["http://a.test/x"].verdict == "block"


def test_handles_deep_paths_conflicting_columns_and_empty_input(spark):
    pages = corpus.create_corpus_df(
        spark, "pages", [(None, "http://a.test" + "/x" * 100_000, None)] * 5
    )
    result = classify_urls(
        corpus.with_conflicting_columns(pages), F.lit(True), (), TreeSettings(depth=1)
    )
    assert {(row.template, len(row.path)) for row in result.collect()} == {
        ("/x/**", 200_000)
    }
    corpus.assert_preserves_conflicting_columns(result, replaced=["host"])
    assert collect_url_filter_results(spark, []) == {}


def test_detects_junk_branch_at_any_depth(spark):
    slugs = [first + second for first in "abcd" for second in "stuvw"]
    templates_by_prefix = {
        "a.test/en/blog/2020/05/17/%s": "/en/blog/{n}/{n}/{n}/*",
        "b.test" + "/%s" * 300: "/*" * 300,
        "c.test/%s" + "/x" * 100_000: "/*" + "/x" * 100_000,
    }
    expected = {
        f"http://{prefix.replace('%s', slug)}{suffix}": (template + suffix, verdict)
        for prefix, template in templates_by_prefix.items()
        for suffix, verdict in [("/", "allow"), ("/feed", "block")]
        for slug in slugs
    }
    results = collect_url_filter_results(
        spark, [(url, url.endswith("/feed")) for url in expected]
    )
    assert [results[url].verdict for url in expected] == [
        verdict for _, verdict in expected.values()
    ]
    assert all(
        results[url].template == template for url, (template, _) in expected.items()
    )


def test_handles_path_that_branches_at_many_levels(spark):
    ad_paths = ["/x" * level + "/ad" for level in range(10)]
    article_path = "/x" * 10 + "/ok"
    rows = [
        (f"http://a.test{path}", path != article_path)
        for path in ad_paths * 20 + [article_path] * 200
    ]
    verdicts = {
        row.template: row.verdict
        for row in collect_url_filter_results(spark, rows).values()
    }
    assert verdicts == {**dict.fromkeys(ad_paths, "block"), article_path: "allow"}


def test_classifies_junk_pages_by_visible_text(spark):
    script = "<script>var a = '</p>';" + " x += 1;" * 500 + "</script><!-- $$ ## -->"
    pages = [
        f"{script}<p class='a'>{corpus.generate_text(1)}</p>",
        f"{corpus.generate_text(2, 50_000)}<style>{{}}",
    ]
    pages += [f"<p>{corpus.junk(seed)}</p>" for seed in range(4)] + [
        None,
        "",
        "<" * 100_000,
    ]
    pages_df = spark.createDataFrame([(page,) for page in pages], "html string")
    labels = [label for [label] in pages_df.select(is_junk_page("html")).collect()]
    assert labels == [False] * 2 + [True] * 4 + [None] * 3


def test_filter_urls_job_classifies_every_page(spark, sample_dir):
    rows = corpus.collect_by_id(jobs.filter_urls(spark, sample_dir), "page_id").values()
    verdicts = {rule.host + rule.path: rule.verdict for rule in jobs.URL_RULES}
    assert len(rows) == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    for row in rows:
        assert row.verdict == verdicts.get(
            row.rule, "block" if row.purity >= 0.7 else "allow"
        )
