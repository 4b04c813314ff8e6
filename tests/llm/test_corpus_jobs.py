"""Corpus operators on small tables with NULLs, repeated rows and ids, and clashing column names."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from callsight.llm import near_duplicates, quality, secrets, substring_dedup, url_filter

WORDS = [f"w{i}" for i in range(200)]


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(WORDS)
    rows = [(1, long), (2, long.upper()), (3, long.replace("w50 ", "other ")), (4, " ".join(WORDS[100:140] + ["end"] * 9)),
            (5, None), (6, ""), (7, "few words"), (7, "few words"), (None, long), (8, "same line\nsame line\nsame line")]
    # The extra columns have names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"n_words": F.lit("mine"), "node": F.lit(1), "kept": F.lit(0)})


def test_near_duplicates(docs):
    found = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect())
    assert found == Counter([(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True), (6, 6, True),
                             (7, 7, True), (7, 7, True), (None, None, True), (8, 8, True)])


def test_pipeline_drops_copies_from_four_fifths(spark):
    # One changed word in the middle changes five shingles of 50: 45 of 55 are shared, 82 percent.
    words = WORDS[:54]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:25] + ["other"] + words[26:]))],
                                 "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]
    assert near_duplicates.near_duplicates(docs).where("kept").count() == 2


def test_pipeline_keeps_different_texts_that_share_an_id(spark):
    texts = [" ".join(WORDS[:60]), " ".join(WORDS[60:120]), " ".join(WORDS[60:119] + ["end"])]
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[2]), (1, texts[0]), (2, texts[0]), (3, None)],
                                 "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 3 and (1, texts[0]) in kept and (3, None) in kept and ((1, texts[1]) in kept) != ((1, texts[2]) in kept)


def test_repeated_passages(docs):
    found = Counter((r.doc_id, r.n_words, r.n_removed) for r in
                    substring_dedup.remove_repeats(docs.select("doc_id", "text")).collect())
    assert found == Counter([(1, 200, 0), (2, 200, 0), (3, 200, 199), (4, 49, 40), (5, 0, 0), (6, 0, 0), (7, 2, 0),
                             (7, 2, 0), (None, 200, 200), (8, 6, 0)])


@pytest.mark.parametrize("texts", [["two words", "others"], [" ".join(WORDS[:40]), " ".join(WORDS[40:80])]])
def test_tables_without_repeated_passages_stay(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_removed) for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == {i: (text, 0) for i, text in enumerate(texts)}


def test_short_repeated_line_keeps_a_long_text(spark):
    long = " ".join(WORDS[:60])
    docs = spark.createDataFrame([(1, f"Thank you\n{long}\nThank you"), (2, "w0 w1 w2 w3\nw0 w1 w2 w3\nw4 w5")],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in quality.apply_policy(quality.ledger(docs)).collect()}
    assert (rows[1].dup_line_chars, rows[1].kept) == (8, True)
    assert (rows[2].dup_line_chars, rows[2].kept) == (8, False)


def test_quality_ledger_and_ablation(docs):
    ledger = quality.ledger(docs)
    rows = {r.doc_id: r for r in ledger.collect()}
    assert (rows[5].n_words, rows[8].n_dup_lines, rows[8].n_repeat_words, rows[4].n_repeat_words) == (0, 2, 0, 9)
    report = {r.rule: (r.n_failed, r.n_only_this_rule) for r in quality.ablation(ledger, 1).collect()}
    assert report["too_few_words"] == (5, 5)


def test_url_rules_reach_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    pages = spark.createDataFrame([
        (1, "https://A.net/es/x", None), (2, "https://b.org/1", link.format("https://a.net/es/x")),
        (3, "https://b.org/2", ""), (4, None, None), (5, "no url", None), (6, "https://c.net/es/ok", None),
        (7, "https://b.org/3", link.format("https://b.org/1")),
    ], "page_id long, url string, html string")
    rules = url_filter.rules_table(spark, [("block", "net/es/"), ("allow", "c.net/es/")])
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {1: ("net/es/", "block"), 2: (None, "block"), 3: (None, "allow"), 4: (None, "allow"),
                     5: (None, "allow"), 6: ("c.net/es/", "allow"), 7: (None, "block")}


def test_relative_links_reach_aliases(spark):
    targets = {"//b.net/x": "http://b.net/x", "next.html": "http://a.org/d/e/next.html", "?id=3": "http://a.org/d/e/p?id=3",
               "../x": "http://a.org/d/x", "../../../x?u=/../y#z": "http://a.org/x?u=/../y", "/./x/..": "http://a.org/",
               "HTTPS://B.net/X": "https://b.net/X", "./": "http://a.org/d/e/", "mailto:x": None, "#top": None}
    pages = spark.createDataFrame([(f"HTTP://A.org/d/e/p?q={i}", f'<link rel="canonical" href="{target}">')
                                   for i, target in enumerate(targets)], "url string, html string")
    found = {r.src: r.dst for r in url_filter.alias_edges(pages).collect()}
    assert found == {f"http://a.org/d/e/p?q={i}": url for i, url in enumerate(targets.values()) if url}

    pages = spark.createDataFrame([(1, "http://A.org/es/x", None), (2, "http://a.ORG/1", '<link rel="canonical" href="es/x">'),
                                   (3, "http://a.org", '<link rel="canonical" href="es/x">')], "page_id long, url string, html string")
    judged = url_filter.judge_urls(pages, url_filter.rules_table(spark, [("block", "org/es/")]))
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "block", 3: "block"}


def test_candidates_for_credentials(spark):
    # All credentials are made up for this test.
    texts = {"my password: Tr0ub4dor&3 ok": {"Tr0ub4dor&3"}, "see QwErTyUiOpAsDfGhJk here": {"QwErTyUiOpAsDfGhJk"},
             '{"api_key":"abcDEF,12","pin":4711,"secret":"zz;y!"}': {"abcDEF,12", "4711", "zz;y!"},
             "token=abc&pwd=x,y": {"abc", "x,y"}, "a1b2c3d4e5f6a7b8,b1b2c3d4e5f6a7b8": {"a1b2c3d4e5f6a7b8", "b1b2c3d4e5f6a7b8"},
             'passphrase = "correct horse battery"': {"correct horse battery"}, "nothing to see": set(), None: set()}
    docs = spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "doc_id long, text string, source string")
    rows = secrets.candidates(docs).collect()
    for i, (text, expected) in enumerate(texts.items()):
        assert expected <= {r.finding for r in rows if r.doc_id == i}, text
    assert not [r for r in rows if r.doc_id in (6, 7)]


def test_stages_keep_the_columns_of_documents(spark, docs):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.columns == docs.columns
        assert {r.n_words for r in result.select("n_words").collect()} == {"mine"}
        assert stage(spark, docs.limit(0), "").count() == 0
