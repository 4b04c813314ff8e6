"""Corpus operators through Spark, against plain versions over small rows with odd ones among them."""

import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from callsight.llm import byte_bpe, near_duplicates, packing, private_data, substring_dedup, toxicity, url_filter

LARGE_ID = 2**53 + 1
WORD = re.compile("[^\x20\x09-\x0d]+")


def passages(seed, n):
    """Texts that share passages of several lengths, with line breaks and repeated rows."""
    rng = random.Random(seed)
    shared = [[f"s{p}_{i}" for i in range(rng.randint(5, 40))] for p in range(12)]
    texts = []
    for d in range(n):
        words = [f"d{d}_{i}" for i in range(rng.randint(0, 30))]
        for passage in rng.sample(shared, rng.randint(0, 4)):
            words += passage[rng.randint(0, 4):] + [f"d{d}_x"]
        texts.append("".join(word + rng.choice([" ", " ", "\n", "\n\t"]) for word in words))
    return texts + [None, "", "  \n"]


def test_removed_passages_equal_windows_compared_one_by_one(spark):
    texts = passages(1, 60)
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        covered = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at:at + 13]), i) < i:
                covered.update(range(at, at + 13))
        expected[i] = (len(words), len(covered), [word for at, word in enumerate(words) if at not in covered])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in substring_dedup.remove_repeats(docs).collect()}
    assert found == expected and sum(removed for _, removed, _ in expected.values()) > 100


def test_removal_keeps_line_breaks_between_the_other_words(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, passage), (2, f"intro line\n\tcode:\n{passage}\nnext\n\tline\n")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in substring_dedup.remove_repeats(docs).collect()}[2] == "intro line\n\tcode:\nnext\n\tline\n"


def test_near_duplicates_equal_sets_compared_pair_by_pair(spark):
    rng = random.Random(5)
    texts = [None, "", "Two Words", "two words"]
    for d in range(25):
        words = [f"t{d}_{i}" for i in range(rng.randint(20, 120))]
        for _ in range(rng.randint(1, 4)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"new{len(texts)}"
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]))[::-1]
            component = [new if c == old else c for c in component]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), component[i], component[i] == i) for i in range(len(texts))}


def test_sets_at_the_threshold_are_linked(spark):
    texts = []
    for pair in range(400):
        words = [f"p{pair}_{i}" for i in range(104)]
        texts += [" ".join(words[:96]), " ".join(words[8:])]  # 84 of 100 shingles are shared
        texts += [" ".join(f"q{word}" for word in words[:89]), " ".join(f"q{word}" for word in words[:75])]  # 71 of 85
        texts += [" ".join(f"r{word}" for word in words[:104]), " ".join(f"r{word}" for word in words[:89])]  # 85 of 100
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = near_duplicates.near_duplicates(docs).where("kept").select((F.col("doc_id") % 6).alias("kind")).groupBy("kind").count().collect()
    assert {r.kind: r["count"] for r in kept} == {0: 400, 1: 400, 2: 400, 3: 400, 4: 400}


@pytest.mark.parametrize("job", ["private", "bpe digests", "bpe ids", "packing"])
def test_large_ids_stay_exact_beside_missing_ones(spark, job):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = os.path.join(folder, "byte_bpe_multi_50k.tiktoken")
    run = {"private": private_data.find_private_data, "bpe digests": lambda df: byte_bpe.token_digests(df, ranks),
           "bpe ids": lambda df: byte_bpe.decode_ids(byte_bpe.encode_texts(df, ranks), ranks),
           "packing": lambda df: packing.pack_documents(df, os.path.join(folder, "word_bpe_49k.json"))}[job]
    docs = spark.createDataFrame([(LARGE_ID, "a text"), (None, "another"), (3, None), (3, None)], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in run(docs).collect()} == {LARGE_ID, None, 3}
    assert run(docs.limit(0)).count() == 0


def test_an_address_part_with_very_many_zeros(spark):
    docs = spark.createDataFrame([(1, "0" * 5_000 + "1.2.3.4"), (2, "0" * 5_000 + "300.2.3.4")], "doc_id long, text string")
    assert {r.doc_id: r.n_ip for r in private_data.find_private_data(docs).collect()} == {1: 1, 2: 0}


def test_entities_in_alias_links(spark):
    link = '<link rel="canonical" href="https://a.net/es/?a=1&amp;b=2">'
    pages = spark.createDataFrame([(1, "https://a.net/es/?a=1&b=2", None), (2, "https://b.org/", link)], "page_id long, url string, html string")
    rules = url_filter.rules_table(spark, [("block", "net/es/")])
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, rules).collect()} == {1: "block", 2: "block"}


def scores(spark, model, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select("id", toxicity.toxicity("text", model).alias("score"))
    return [r.score for r in rows.orderBy("id").collect()]


# Insults made up for this test: aimed at somebody, plain, negated and reported.
CLAUSES = ["You are an idiot.", "What an idiot.", "You are not an idiot.", "He said idiot."]


def test_toxicity_depends_on_the_clause(spark, monkeypatch):
    rng = random.Random(8)
    # Toxic texts aim their insults; clean ones negate or report the same words.
    texts = [(f"{rng.choice(['Well.', 'So.', 'Then.'])} {CLAUSES[0] if toxic else rng.choice(CLAUSES[2:])} number {i}", toxic)
             for i in range(400) for toxic in [i % 2]]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts[:300])], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    aimed, plain, negated, reported = scores(spark, model, CLAUSES)
    assert aimed > plain > max(negated, reported) and aimed >= 0.5

    held_out = texts[300:]
    right = sum((score >= 0.5) == toxic for score, (_, toxic) in zip(scores(spark, model, [t for t, _ in held_out]), held_out))
    monkeypatch.setattr(toxicity, "GRAMMAR", [])
    blind = toxicity.ClauseScorer(set(model.cues))
    assert right == 100 and blind.matches(CLAUSES[0]) == blind.matches(CLAUSES[2])


def test_without_labels_only_aimed_insults_are_toxic(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = toxicity.learn(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [score >= 0.5 for score in scores(spark, model, [*CLAUSES, "A clean text.", "", None])] == [True] + [False] * 6
