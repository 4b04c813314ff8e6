"""Finding credentials in texts, with a random forest that sorts out false alarms.

Any long word may be a key, a checksum or an order number, and what follows a name such
as ``password`` or an assignment may be a credential whatever its length. What tells them
apart is how they look and where they stand. Candidates are described by their length,
their changes between kinds of characters, the share of them that reads like words, the
path of their document and the words before them. A random forest learned from labelled
findings turns that into a probability.

All steps are DataFrame operations inside the JVM.

Odd input: NULL and empty texts have no findings. Repeated rows give repeated findings.
A NULL path counts as an ordinary one. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[\x20\x09-\x0D]+"
# Texts are cut into words at blanks, and where names and values stand side by side without any.
NAME = r"[A-Za-z_][\w.-]{0,60}"
BREAKS = "|".join([
    GAP,
    r"(?<=[,;&|?{(\[])(?=[\"'`])",
    rf"(?<=[,;&|?])(?={NAME}[=:])",
    # Elsewhere separators may belong to a password.
    r"(?<=[,;|])(?<=[A-Za-z0-9+/=_-]{16}[,;|])",
    rf"(?<=[=:])(?=[^\s=:])(?!//)(?<=(?:^|[\s,;&|?{{(\[\"'`]){NAME}[\"'`]?[=:])"])
LONG = "[!-~]{16}"
ASSIGNED = "[=:]>?$"
# The longest customary passphrases have this many words.
PHRASE = 24
# Labelled findings used for learning: at most about this many.
TRAINING_FINDINGS = 20_000
EDGES = "\"'`,.;:()[]{}<>#$%&*|!?="
KEY_WORDS = r"(?i)key|token|secret|passw|passphrase|passcode|pwd|auth|credential|bearer"
HASH_WORDS = r"(?i)commit|sha|md5|checksum|digest|etag|revision|hash|uuid|order|card|id$"
TRIAL_PATHS = r"(?i)test|example|sample|fixture|mock"
FEATURES = ["length", "transitions", "digits", "uppers", "hexadecimal", "distinct", "readable",
            "after_key_word", "after_hash_word", "assigned", "quoted", "trial_path"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """(doc_id, word, finding, before, quoted, path): long words and possible values, and the two words before each."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(path_col).alias("path"),
                       F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), BREAKS), "").alias("words"))

    def before(i: Column) -> Column:
        return F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1))

    # One look at each word finds the few places where the closer tests are worth their time.
    signs = F.filter(F.sequence(F.lit(0), F.size("words")), lambda i: F.get("words", i).rlike(f"{KEY_WORDS}|{ASSIGNED}|{LONG}"))
    rows = rows.withColumn("places", F.array_distinct(F.flatten(F.transform(signs, lambda i: F.array(i, i + 1, i + 2)))))
    at = F.filter("places", lambda i: F.get("words", i).isNotNull() & (
        F.get("words", i).rlike(LONG) | before(i).rlike(f"{KEY_WORDS}|{ASSIGNED}")))
    # Each row gets the few words it needs, not a copy of its whole text.
    near = F.transform(at, lambda i: F.struct(
        i.alias("word"), F.get("words", i).alias("whole"), before(i).alias("before"),
        F.when(F.get("words", i).rlike("^[\"'`]") & F.get("words", i - 1).rlike(ASSIGNED),
               F.array_join(F.slice("words", i + 1, F.lit(PHRASE)), " ")).alias("value")))
    rows = rows.select("doc_id", "path", F.inline(near))
    # A quoted value is taken up to its closing quote, blanks included.
    phrase = F.coalesce(F.regexp_extract("value", r"^([\"'`])(.*?)\1", 2), F.lit(""))
    finding = F.when(phrase != "", phrase).otherwise(F.btrim("whole", F.lit(EDGES)))
    return rows.select("doc_id", "word", finding.alias("finding"), "before",
                       F.col("whole").rlike("[\"'`]").alias("quoted"), "path").where("finding != ''")


def describe(found: DataFrame) -> DataFrame:
    """Add the numbers in ``FEATURES`` to candidates."""
    word, length = F.col("finding"), F.length("finding")

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(word, pattern, "")) / length

    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    values = {
        "length": length, "transitions": F.regexp_count(word, F.lit(changes)) / length,
        "digits": share("[^0-9]"), "uppers": share("[^A-Z]"), "hexadecimal": share("[^0-9a-fA-F]"),
        "distinct": F.size(F.array_distinct(F.split(word, ""))) / length,
        "readable": 1 - share(r"(?<![a-z])[A-Z]?[b-df-hj-np-tv-z]*+[aeiou][a-z]{3,}"),
        "after_key_word": F.col("before").rlike(KEY_WORDS), "after_hash_word": F.col("before").rlike(HASH_WORDS),
        "assigned": F.col("before").rlike(ASSIGNED), "quoted": F.col("quoted"),
        "trial_path": F.coalesce(F.col("path").rlike(TRIAL_PATHS), F.lit(False))}
    return found.withColumns({f"f_{name}": values[name].cast("double") for name in FEATURES})


def learn(labelled: DataFrame) -> PipelineModel:
    """Fit the forest on candidates with ``is_secret`` (0 or 1), of which at most about ``TRAINING_FINDINGS`` are used."""
    labelled = labelled.where("is_secret IS NOT NULL")
    share = min(1.0, TRAINING_FINDINGS / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id", "word"), F.lit(1_000_000)) < int(share * 1_000_000))
    forest = RandomForestClassifier(featuresCol="features", labelCol="is_secret", numTrees=30, maxDepth=6, seed=3)
    return Pipeline(stages=[VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="features"), forest]).fit(
        describe(chosen))


def scan(docs: DataFrame, model: PipelineModel, **columns: str) -> DataFrame:
    """(doc_id, word, finding, probability, is_secret) for every candidate in every whole text.

    ``word`` is the number of words before the finding.
    """
    scored = model.transform(describe(candidates(docs, **columns)))
    return scored.select("doc_id", "word", "finding", vector_to_array("probability")[1].alias("probability")).withColumn(
        "is_secret", F.col("probability") >= 0.5)
