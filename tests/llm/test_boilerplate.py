"""Test per-site line deduplication against a pure Python reference implementation."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_native_plan,
    make_documents_df,
    stored,
)
from tests.support import assert_rows_equal, frame, rows
from tiermail.llm import jobs, web
from tiermail.llm.boilerplate import MAX_RATIO, MIN_PAGES, drop_boilerplate


def reference_line_dedup(pages, max_ratio=MAX_RATIO, min_pages=MIN_PAGES):
    def split_lines(text):
        return text.split("\n") if text else []

    def trim(line):
        return line.strip(" \t\x0b\x0c\r")

    page_counts = Counter(site for _, site, _ in pages)
    doc_freq = Counter(
        (site, line)
        for _, site, text in pages
        for line in {*map(trim, split_lines(text))}
    )
    boilerplate = {
        key
        for key, n in doc_freq.items()
        if n >= min_pages and n / page_counts[key[0]] > max_ratio
    }
    for page_id, site, text in pages:
        lines = split_lines(text)
        content_lines = [
            line
            for line in lines
            if not trim(line) or (site, trim(line)) not in boilerplate
        ]
        yield page_id, site, text and "\n".join(content_lines), len(lines), len(
            lines
        ) - len(content_lines)


def test_drops_line_only_from_sites_where_it_exceeds_max_ratio(large_spark):
    pages = [
        (n, "big", f"own {n}\n menu\r\n\nmenu" if n < 101 else f"own {n}")
        for n in range(400)
    ]
    pages += [(n, "even", "menu" if n < 3 else None) for n in range(12)]
    pages += [(n, "tiny", "menu\nmenu\nmenu") for n in range(2)] + [
        (1, None, "footer")
    ] * 3
    df = frame(large_spark, "id INT, host STRING, text STRING", pages)

    result = rows(drop_boilerplate(df, col("host"), max_ratio=0.25, min_pages=3))

    assert_rows_equal(result, reference_line_dedup(pages, 0.25, 3))
    assert {site for _, site, *_, n_dropped in result if n_dropped} == {"big", None}
    assert (0, "big", "own 0\n", 4, 2) in result


def test_removes_per_host_boilerplate_from_sample_pages(spark, sample_dir):
    pages = jobs.read_table(spark, sample_dir, "pages")
    texts = rows(
        pages.select(
            "page_id", web.extract_host(pages.url), web.extract_visible_text(pages.html)
        )
    )
    result = jobs.pages_without_boilerplate(spark, sample_dir)
    expected = list(reference_line_dedup(texts))
    assert_native_plan(result)
    assert_rows_equal(result, expected)
    assert len(expected) == len(stored(sample_dir, "pages")) and any(
        row[-1] for row in expected
    )


def test_preserves_all_edge_case_rows(odd_docs):
    result = drop_boilerplate(odd_docs, col("source"), max_ratio=0.1, min_pages=2)
    assert {*result.columns} == {*odd_docs.columns, "n_dropped"}
    pages = [
        (doc_id, source, text) for doc_id, text, _, source, _ in EDGE_CASE_DOCUMENTS
    ]
    actual = rows(result, "doc_id", "source", "text", "n_lines", "n_dropped", "site")
    assert_rows_equal(
        actual, [(*row, "extra") for row in reference_line_dedup(pages, 0.1, 2)]
    )


@pytest.mark.parametrize("count_copies, left_of_copy", [(True, ""), (False, "copied")])
def test_count_copies_controls_whether_duplicates_count_separately(
    spark, count_copies, left_of_copy
):
    docs = make_documents_df(
        spark, ["menu\ncopied"] * 10 + [f"menu\n{n}" for n in range(10)]
    )
    result = drop_boilerplate(docs, col("source"), count_copies=count_copies)
    assert_rows_equal(
        result.select("text"), [(left_of_copy,)] * 10 + [(str(n),) for n in range(10)]
    )


def test_extracts_hosts_and_visible_text(spark):
    host_cases = {
        "HTTPS://user:pw@WWW.Example.org:8080/a@b?c": "www.example.org",
        "//a.example#x": "a.example",
        "http://[::1]:80/": "[::1]",
        "not a url": None,
        None: None,
    }
    text_cases = {
        '<!DOCTYPE html><title>T</title><SCRIPT>a="</p>"</SCRIPT><!-- <p>c --><p>x': "T\nx",
        '<ul><li><a href="/">one</a></li><li>t<b>w</b>o<BR/>1 < 2': "one\ntwo\n1 < 2",
        "&amp;lt; &lt;p&gt; <style>never closed": "&lt; <p> ",
        "<" * 50_000: "<" * 50_000,
        None: None,
    }
    for extract, cases in (
        (web.extract_host, host_cases),
        (web.extract_visible_text, text_cases),
    ):
        df = frame(spark, "value STRING", zip(cases))
        assert dict(rows(df.select("value", extract(col("value"))))) == cases


def test_empty_input_returns_no_rows(no_docs):
    assert rows(drop_boilerplate(no_docs, col("source"))) == []
