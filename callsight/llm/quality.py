"""Document quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores the raw measurements
and one bit per failed rule, so a new policy (a choice of rules that reject) or an
ablation (what would one rule less keep?) is a bitwise operation on stored numbers
and never reads the texts again.

Odd input: a NULL or empty text has no words and fails ``too_few_words``. Each input
row gives one ledger row, also for repeated or NULL ids. Columns other than the id
and the text are ignored, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space between words: space and the control characters tab to carriage return.
GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Rule:
    """A named test on the measurements; ``fails`` is SQL that is true for a failing document."""
    name: str
    fails: str


# The position in this list is the rule's bit: append new rules, never reorder.
RULES = [
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("symbol_heavy", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("shouting", "2 * n_upper > word_chars"),
    # By characters, so that one short line said twice doesn't condemn a text of few lines.
    Rule("repeated_line_text", "10 * dup_line_chars > 3 * word_chars"),
]

# Rules that reject a document, by policy version. A published version never changes.
POLICIES = {
    1: ["too_few_words", "repeated_passages"],
    2: ["too_few_words", "repeated_passages", "symbol_heavy", "repeated_lines", "odd_word_length", "shouting"],
    3: ["too_few_words", "repeated_passages", "symbol_heavy", "repeated_line_text", "odd_word_length", "shouting"],
}
LATEST_POLICY = 3


def policy_mask(rule_names: list[str]) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << i for i, rule in enumerate(RULES)}
    return sum(bits[name] for name in set(rule_names))


def _repeated_positions(pairs: str) -> Column:
    """Where windows start that occur at least twice, in text order.

    ``pairs`` holds (hash, position) in order of hash, so equal windows are neighbours.
    """
    def repeated(pair: Column, i: Column) -> Column:
        before, after = F.get(F.col(pairs), i - 1)["h"], F.get(F.col(pairs), i + 1)["h"]
        return F.coalesce(before == pair["h"], F.lit(False)) | F.coalesce(after == pair["h"], F.lit(False))

    return F.sort_array(F.transform(F.filter(pairs, repeated), lambda pair: pair["i"]))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every whole text: one row per document, no shuffle.

    ``n_repeat_words`` counts the words inside five-word windows that the text holds
    more than once; ``n_dup_lines`` the lines with a word that equal an earlier line, and
    ``dup_line_chars`` the characters of their words.
    Windows are compared by 64-bit hashes within one text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    df = docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"))
    df = df.withColumn("_words", F.array_remove(F.split("_text", GAP), ""))
    df = df.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]")))
    distinct_lines = F.array_distinct("_lines")
    word_chars = F.length(F.array_join("_words", ""))
    dup_line_chars = F.when(F.size(distinct_lines) < F.size("_lines"), word_chars - F.length(
        F.regexp_replace(F.array_join(distinct_lines, ""), GAP, ""))).otherwise(F.lit(0))
    df = df.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        F.length(F.regexp_replace("_text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(distinct_lines)).cast("long").alias("n_dup_lines"),
        dup_line_chars.cast("long").alias("dup_line_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        F.length(F.regexp_replace("_text", r"[^A-Z]+", "")).cast("long").alias("n_upper"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    last = F.size("_hashes") - WINDOW
    df = df.withColumn("_windows", F.when(last >= 1, F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.xxhash64(*[F.get(F.col("_hashes"), i + k) for k in range(WINDOW)]))))
    # Few texts repeat a window, and only those pay for sorting pairs.
    df = df.withColumn("_pairs", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
            F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("_at", _repeated_positions("_pairs"))
    # Each start covers the words up to the next one, five at most.
    covered = F.aggregate(
        F.transform("_at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_at"), i + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda total, n: total + n)
    return df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                     F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"), "n_lines", "n_upper",
                     "dup_line_chars")


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements plus ``failed_rules``: bit i is set where ``RULES[i]`` fails."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(RULES):
        bits = bits.bitwiseOR(F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)).cast("long"))
    return measure(docs, id_col, text_col).withColumn("failed_rules", bits)


def apply_policy(ledger_rows: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """Add ``kept``: no rule of the policy failed. Works on a stored ledger."""
    mask = F.lit(policy_mask(POLICIES[version])).cast("long")
    return ledger_rows.withColumn("kept", F.col("failed_rules").bitwiseAND(mask) == 0)


def ablation(ledger_rows: DataFrame, version: int = LATEST_POLICY) -> DataFrame:
    """For each rule of a policy: documents failing it, and those that only it rejects.

    The ledger is first counted by failure pattern, so what follows handles at most
    one row per pattern however many documents there are.
    """
    mask = policy_mask(POLICIES[version])
    patterns = ledger_rows.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")).alias("failed")).agg(
        F.count("*").alias("n"))
    rules = [F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
             for i, rule in enumerate(RULES) if mask >> i & 1]
    return (patterns.select("failed", "n", F.explode(F.array(*rules)).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this_rule")))
