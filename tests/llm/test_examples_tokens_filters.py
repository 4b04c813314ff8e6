"""Fill-in-the-middle examples, the token automaton and the filter audit against plain versions of themselves."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callsight.llm import fill_in_middle, filter_audit, token_automaton

LARGE_ID = 2**53 + 1
ODD = " \n\t\r  'stlrST\x1c\x85\xa0 aÉé½²5٣!?,.%😀#_काßΣİ<|"


def odd_texts(n: int) -> list[str]:
    random.seed(9)
    return ["".join(random.choices(ODD, k=random.randint(0, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, also a very long one, with repeated rows, a missing id, a large id and clashing columns."""
    long = "".join(random.Random(3).choices("abcXYZ  .é", k=900_000)) + "x" * 300_000
    texts = [None, "", "<P>marked", "a<|endoftext|>b", long, *odd_texts(300)]
    rows = [*enumerate(texts, 1), (1, None), (7, texts[6]), (None, "no id at all"), (LARGE_ID, "large id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"ids": F.lit("mine"), "form": F.lit(1)})


def plain_example(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, form, order = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or form % 100 >= 90 or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    start, end = sorted([a % (len(units) + 1), b % (len(units) + 1)])
    prefix, middle, suffix = "".join(units[:start]), "".join(units[start:end]), "".join(units[end:])
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if order % 100 < 20 else "psm", len(prefix), len(middle), output


def test_examples_equal_cuts_found_unit_by_unit(docs):
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    made = fill_in_middle.fill_in_middle(docs)
    rows = made.withColumn("restored", fill_in_middle.restored_text(F.col("output"), F.col("form"))).collect()
    assert Counter((r.doc_id, r.restored) for r in rows) == texts
    for row in rows:
        assert tuple(row)[1:6] == plain_example(row.doc_id, row.restored)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_automaton_equals_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    rows = token_automaton.decode_ids(token_automaton.encode_texts(docs, path), path).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == texts
    for row in rows:
        assert row.ids == library.encode(row.text, add_special_tokens=False).ids
    library.encode_special_tokens = True
    as_text = token_automaton.encode_texts(docs.where("doc_id = 4"), path, special_as_text=True).first()
    assert as_text.ids == library.encode("a<|endoftext|>b", add_special_tokens=False).ids


def test_automaton_knows_every_token_and_no_second_way_to_write_it():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        automaton = token_automaton.TextEncoder(file.read(), special_as_text=True).automaton
    for token, label in enumerate(automaton.labels[:50_256]):
        assert automaton.encode_word(label) == [token]


def plain_audit(docs, labels):
    def fails(row, name):
        text = row.text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                "E": any((other.text or "") == text and other.doc_id < row.doc_id for other in docs)}[name]

    failed = {row.doc_id: "".join(name for name in "ABCDE" if fails(row, name)) for row in docs}
    good = {row.doc_id for row in labels if row.quality == 1}
    toxic = {row.doc_id for row in labels if row.toxic == 1}
    result, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {row.lang or "" for row in docs}:
            left = [row.doc_id for row in docs if (row.lang or "") == part]
            everything = left
            for step, name in enumerate(order, 1):
                removed = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                shapley[part, name] += len(removed)
                result[part, order, step] = [
                    len(left), len(removed), sum(name in failed[i] for i in everything) - len(removed),
                    sum(failed[i] == name for i in everything), len(good & {*removed}), len(toxic & {*removed})]
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in result.items()}


def test_audit_equals_filters_applied_one_by_one(spark):
    rng = random.Random(2)
    texts = [None, "", "same text", "same text", "A B C D"]
    for _ in range(60):
        text = " ".join(rng.choices([f"w{i}" for i in range(rng.choice([40, 900]))], k=rng.choice([30, 99, 100, 150])))
        texts += [text + rng.choice(["", "", " #", " " + "Q" * 80])] * rng.choice([1, 1, 2, 4])
    rng.shuffle(texts)
    rows = [(i, text, rng.choice(["en", "de", None, ""]), "mine") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, mask string").repartition(5)
    labels = spark.createDataFrame([(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, len(texts), 2)],
                                   "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.audit(docs, labels).collect()}
    assert found == plain_audit(docs.collect(), labels.collect())
    assert filter_audit.audit(docs.limit(0), labels).count() == 0


def test_audit_of_repeated_rows_and_missing_ids(spark):
    rows = [(1, "x", "en"), (1, "x", "en"), (None, "x", "en"), (None, "alone", "en"), (2, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    counts = filter_audit.failure_counts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert {(r.part, r.mask): r.n for r in counts.where("n != 0").collect()} == {("en", 1): 2, ("en", 17): 2, ("", 1): 1}


def test_counters_tell_unique_texts_from_repeats(spark):
    texts = spark.createDataFrame([(str(i % 900),) for i in range(1_000)], "text string")
    size = 1 << 16
    bits = filter_audit.repeated_counters(texts, size)
    rows = texts.select("text", filter_audit._counters(F.col("text"), size).alias("at")).distinct().collect()
    flagged = {r.text for r in rows if all(bits[at >> 3] >> (at & 7) & 1 for at in r.at)}
    assert {str(i) for i in range(100)} <= flagged and len(flagged) < 110
