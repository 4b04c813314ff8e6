"""Edge cases of the default text operators on small hand-built rows."""

import pytest
from pyspark.sql import functions as F

from callsight.functions.wordlists import TextResources
from callsight.operators import prepare, text
from callsight.operators.enrich import enrich


@pytest.fixture(scope="module")
def res(spark):
    stop = spark.createDataFrame(
        [("en", "the"), ("en", "and"), ("en", "is"), ("en", "a"), ("de", "der"), ("de", "und"),
         ("de", "Und "), ("fr", "le"), ("fr", "et"), ("es", "el"), ("es", "de"), ("fr", "de")],
        "lang string, word string")
    glossary = spark.createDataFrame(
        [("de", "rechnung", "invoice"), ("de", "Rechnung", "invoice"), ("fr", "facture", "invoice"),
         ("de", "paket", "parcel"), ("fr", "colis", "parcel"), ("de", "gut", "good"), ("de", "gut", "fine"),
         ("es", "cuenta", "account"), ("de", "konto", "account")],
        "src_lang string, src_word string, en_word string")
    words = spark.createDataFrame(
        [("helpful", "positive"), ("Helpful", "positive"), ("excellent", "positive"), ("awful", "negative"),
         ("useless", "negative"), ("cheap", "positive"), ("cheap", "negative"), ("not", "negator")],
        "word string, kind string")
    taxonomy = spark.createDataFrame(
        [("Invoice problems", "Duplicate charge"), ("Invoice problems", "Refund request"),
         ("Invoice problems", "N/A"), ("invoice problems", "Lost receipt"),
         ("Parcel problems", "Missing item"), ("Parcel problems", "Missing item"), ("Parcel problems", None),
         ("Account problems", "Locked profile")],
        "topic string, subtopic string")
    return TextResources(stop, glossary, words, taxonomy)


def one(df, col):
    return [r[col] for r in df.collect()]


def test_drop_short_counts_code_points(spark):
    rows = [(None,), ("",), ("abcde",), ("éèêëē",), ("abcdef",), ("      ",)]
    df = spark.createDataFrame(rows, "transcript string")
    assert sorted(one(prepare.drop_short(df), "transcript")) == sorted(["abcdef", "      "])


def test_language_detection(spark, res):
    df = spark.createDataFrame([("Der Kunde und der Agent",), ("12345 678",), ("THE cat AND the dog",),
                                ("de chat perro",)], "transcript string")
    got = one(text.detect_language(df, res), "original_language")
    # 'de' is listed for es and fr, so the tie between es and fr goes to es.
    assert got == ["de", "unknown", "en", "es"]


def test_translation_keeps_structure_and_english(spark, res):
    df = spark.createDataFrame(
        [("Kunde: Die RECHNUNG, bitte!\r\nAgent: gut.", "de"), ("The invoice is fine", "en"),
         ("colis cuenta", "unknown"), ("12345 678", "unknown")],
        "transcript string, original_language string")
    got = one(text.translate_non_english(df, res), "translated_transcript")
    assert got == ["Kunde: Die invoice, bitte!\r\nAgent: fine.", "The invoice is fine", "parcel account",
                   "12345 678"]


def test_sentiment_negation_and_rounding(spark, res):
    df = spark.createDataFrame(
        [("not helpful",), ("nothing here",), ("excellent helpful awful",), ("Helpful cheap",), (None,)],
        "translated_transcript string")
    assert one(text.score_sentiment(df, res), "sentiment") == [-1.0, 0.0, 0.33, 1.0, None]


def test_classification_ties_and_fallbacks(spark, res):
    df = spark.createDataFrame(
        [("the invoice and the parcel",), ("parcel problems missing",), ("invoice duplicate",),
         ("invoice nothing",), ("nothing at all",)],
        "translated_transcript string")
    out = text.classify_topics(df, res).collect()
    assert [(r.primary_topic, r.secondary_topic) for r in out] == [
        # 'problems' is shared by all topics; with 'invoice' and 'parcel' both present the tie goes to
        # the smallest label in code-point order.
        ("Invoice problems", "N/A"),
        ("Parcel problems", "Missing item"),
        ("Invoice problems", "Duplicate charge"),
        ("Invoice problems", "N/A"),
        (None, None),
    ]
    tie = text.classify_topics(spark.createDataFrame([("problems only",)], "translated_transcript string"), res)
    # All topics share 'problems'; the smallest label wins and offers no N/A child.
    assert [(r.primary_topic, r.secondary_topic) for r in tie.collect()] == [("Account problems", None)]


def test_subtopic_candidates_merge_case_variants(spark, res):
    df = spark.createDataFrame([("Invoice problems",), ("INVOICE PROBLEMS",), (None,), ("Unlisted",)],
                               "primary_topic string")
    got = one(text.with_subtopic_labels(df, res), "subtopic_labels")
    merged = ["Duplicate charge", "Lost receipt", "N/A", "Refund request"]
    assert got == [merged, merged, [], []]


def test_topic_candidates_are_sorted_and_exact(spark, res):
    df = spark.createDataFrame([("x",)], "transcript string")
    assert one(text.with_topic_labels(df, res), "topic_labels") == [
        ["Account problems", "Invoice problems", "Parcel problems", "invoice problems"]]


def test_enrich_keeps_repeated_rows(spark, res):
    df = spark.createDataFrame([("the invoice is awful",), ("the invoice is awful",), ("tiny",)],
                               "transcript string")
    out = enrich(df, res).collect()
    assert len(out) == 2
    assert {(r.original_language, r.sentiment, r.primary_topic) for r in out} == {("en", -1.0, "Invoice problems")}


def test_enrich_is_a_single_narrow_stage(spark, small_dir):
    from callsight.plans.batch import enriched_transcripts
    plan = enriched_transcripts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    main = "\n".join(line for line in plan.splitlines() if not line.lstrip().startswith(":"))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # The only exchange is the round-robin spread of a narrow scan, never a hash shuffle of text.
    assert "hashpartitioning" not in main
    # Each text is tokenised once for detection and once for the English tokens.
    assert main.count(r"\p{L}+, 0)") <= 3


def test_size_check_on_lookup_lists(spark, res):
    tight = TextResources(res.stop_words, res.glossary, res.sentiment_words, res.taxonomy, max_entries=2)
    df = spark.createDataFrame([("the cat and the dog",)], "transcript string")
    with pytest.raises(Exception, match="more than 2 entries"):
        text.detect_language(df, tight).collect()


def test_keep_where_computed_filters_above_the_projection(spark):
    df = spark.createDataFrame([("a b",), ("c",), (None,)], "t string")
    computed = df.withColumn("n", F.size(F.regexp_extract_all("t", F.lit(r"\w+"), 0)))
    kept = prepare.keep_where_computed(computed, F.col("n") > 1)
    assert [(r["t"], r["n"]) for r in kept.collect()] == [("a b", 2)]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert not any("regexp_extract_all" in line for line in filters)


def test_translation_round_trips_gaps(spark, res):
    # A decomposed accent (e + combining acute) is a non-letter between letter runs.
    rows = [("", "de"), ("...", "de"), (",colis,", "fr"), ("  facture  ", "fr"), ("Pake\u0301t paket!", "de"),
            (None, "de")]
    df = spark.createDataFrame(rows, "transcript string, original_language string")
    got = one(text.translate_non_english(df, res), "translated_transcript")
    assert got == ["", "...", ",parcel,", "  invoice  ", "Pake\u0301t parcel!", None]
