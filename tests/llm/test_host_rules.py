import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starloom.llm.host_rules import HostRules, compute_text_metrics
from starloom.llm.shrinkage import fit_prior
from starloom.llm.urls import url_host, url_section
from tests.helpers import get_executed_plan
from tests.llm.texts import (
    collect_by_id,
    documents,
    generate_text,
    split_on_whitespace,
    with_conflicting_columns,
)


def brute_force(text):
    words = split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "b ", "\n", "😀\v", "<#\r\n", " ", " "]
    texts = [
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        generate_text(60_000, 1) + " " + generate_text(9, 1),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 70))) for _ in range(300)]
    metrics_df = documents(spark, texts).select(
        "doc_id", compute_text_metrics(F.col("text")).alias("measures")
    )
    rows_by_id = collect_by_id(metrics_df)
    assert [tuple(rows_by_id[doc_id].measures) for doc_id in range(len(texts))] == list(
        map(brute_force, texts)
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(metrics_df))


def test_drops_content_farm_but_keeps_valid_pages_of_small_host(spark):
    page_counts = {f"site{i}": (40, 2 + i % 5) for i in range(30)} | {
        "farm": (100, 90),
        "small": (3, 2),
    }
    rows = [
        (host, "bad" if page < n_bad else generate_text(30, page))
        for host, (n_pages, n_bad) in page_counts.items()
        for page in range(n_pages)
    ]
    docs_df = documents(
        spark,
        [text for _, text in rows],
        url=[f"https://www.{host}/a" for host, _ in rows],
    )
    result_df, hosts_df = HostRules().judge(docs_df, url_host(F.col("url")))
    retained_counts = Counter(row.host for row in result_df.collect() if row.kept)
    assert retained_counts == {
        host: n_pages - n_bad
        for host, (n_pages, n_bad) in page_counts.items()
        if host != "farm"
    }
    assert [
        (row.host, row.failures["too_short"])
        for row in hosts_df.where("host_failed").collect()
    ] == [("farm", 90)]


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4000)
    totals = rng.binomial(sizes, rng.beta(2, 8, 4000)).astype(float)
    groups_df = spark.createDataFrame(
        pa.table({"n": sizes, "total": totals, "squares": totals})
    )
    assert fit_prior(groups_df) == pytest.approx((0.2, 10), rel=0.15)


def test_handles_edge_case_rows(spark):
    valid_text = generate_text(30, 1)
    docs_df = documents(
        spark,
        [None, "", valid_text, valid_text, valid_text],
        doc_id=[1, 2, 3, 3, None],
        site=["a", "a", None, None, None],
    )
    result_df, _ = HostRules().judge(
        with_conflicting_columns(docs_df, "host", "kept", "n_words"), F.col("site")
    )
    actual = [
        (row.doc_id, row.n_words, row.kept)
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (None, 30, True),
        (1, 0, False),
        (2, 0, False),
        (3, 30, True),
        (3, 30, True),
    ]
    assert HostRules().judge(docs_df.limit(0), F.col("site"))[0].collect() == []


def test_extracts_url_host_and_section(spark):
    expected = {
        "https://WWW.Example.com:8080/en/a/b?x=/y/": ("example.com", "en"),
        "http://user@blog.example.org./page.html": ("blog.example.org", ""),
        "http://[::1]#top": ("[::1]", ""),
        "not a url": (None, None),
        None: (None, None),
    }
    urls_df = documents(spark, list(expected)).select(
        "text", url_host(F.col("text")), url_section(F.col("text"))
    )
    assert {
        url: (host, section) for url, host, section in urls_df.collect()
    } == expected
