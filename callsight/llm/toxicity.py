"""Toxicity scores from a weighted grammar of clauses instead of isolated words.

Words become symbols: insult, threat, target (who it is aimed at), negation, reported
speech. Finite-state transducers run one after the other over each clause and rewrite
the insults and threats in it: as reported, as negated, or as aimed at somebody. The
weights of what they leave are learned from labelled documents, and so are insults in
any language: word beginnings found in toxic documents and hardly ever in others.

Odd input: NULL and empty texts have no matches and get the score of such texts, near
the share of toxic documents without any. Labels that are NULL or belong to no document
are ignored. Repeated rows get equal scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents used for learning: at most about this many, chosen by a hash of their ids.
TRAINING_DOCS = 20_000
# An insult cue is a word beginning in at least this many toxic documents, and this share of its documents is toxic.
LEAST_TOXIC_DOCS = 5
LEAST_TOXIC_SHARE = 0.8
CUE_LENGTHS = range(4, 13)

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, END = "ITYNRo."
WORDS = {
    INSULT: "idiot idiots moron morons stupid worthless pathetic disgusting loser losers scum trash clown dumb imbecile",
    THREAT: "kill hurt destroy beat burn shoot stab attack punish töten umbringen tuer frapper matar golpear",
    TARGET: "you your you're u he she they him her them these those du dich ihr sie tu toi vous ils tú te usted ellos",
    NEGATION: "not no never isn't aren't don't nicht kein keine nie pas jamais aucun nunca ningún",
    REPORT: "said says called wrote claimed quoted sagte schrieb dit écrit dijo escribió",
}
PUNCTUATION = ".,;:!?\"'()|#$%&*"
ENDS = tuple(".;:!?|")


@dataclass(frozen=True)
class Transducer:
    """Rewrites insults and threats for ``reach`` words after a trigger symbol in a clause."""
    trigger: str
    reach: int
    rewrite: dict[str, str]

    def run(self, clause: str) -> str:
        state, out = 0, []
        for symbol in clause:
            out.append(self.rewrite.get(symbol, symbol) if state else symbol)
            state = self.reach if symbol == self.trigger else max(0, state - 1)
        return "".join(out)


# In order: what an earlier one has rewritten, a later one leaves alone.
GRAMMAR = [
    Transducer(REPORT, 12, {INSULT: "r", THREAT: "r"}),
    Transducer(NEGATION, 3, {INSULT: "n", THREAT: "n"}),
    Transducer(TARGET, 6, {INSULT: "a", THREAT: "t"}),
]
# Matches that count: plain and aimed insults, aimed threats, negated and reported ones. A threat aimed at nobody is none.
MATCHES = "Iatnr"
# Weights without any label: one aimed insult or threat makes a text toxic, a plain insult alone does not.
UNTRAINED = (-3.0, 2.0, 1.5, 1.0, 0.5, 0.5, 0.5)
LEAST_WEIGHT = 0.1


class ClauseScorer:
    """Counts grammar matches in texts, given the learned insult cues."""

    def __init__(self, cues: set[str]):
        self.cues = cues
        self.symbols = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
        self.known: dict[str, str] = {}

    def _symbol(self, token: str) -> str:
        word = token.strip(PUNCTUATION)
        symbol = self.symbols.get(word) or (
            INSULT if any(word[:n] in self.cues for n in CUE_LENGTHS if n <= len(word)) else OTHER)
        if len(self.known) > 500_000:
            self.known.clear()
        self.known[token] = found = symbol + END * token.endswith(ENDS)
        return found

    def matches(self, text: str) -> list[int]:
        """How often each kind in ``MATCHES`` occurs in the whole text."""
        known, total = self.known, Counter()
        symbols = "".join([known.get(token) or self._symbol(token) for token in text.lower().split()])
        if INSULT in symbols or THREAT in symbols:
            for clause in symbols.split(END):
                if INSULT in clause or THREAT in clause:
                    for transducer in GRAMMAR:
                        clause = transducer.run(clause)
                    total.update(clause)
        return [total[kind] for kind in MATCHES]


def features(matches: np.ndarray) -> np.ndarray:
    """A constant, then the presence and the logarithm of the number of three nested kinds of match.

    These are all insults and threats that count, the aimed ones among them, and threats. Negated
    and reported ones are no evidence.
    """
    plain, aimed, threats = (matches[:, MATCHES.index(kind)] for kind in "Iat")
    nested = np.column_stack([plain + aimed + threats, aimed + threats, threats])
    return np.hstack([np.ones((len(matches), 1)), nested > 0, np.log1p(nested)])


def fit_weights(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 100) -> np.ndarray:
    """Logistic regression by Newton's method, with weights kept near those of ``UNTRAINED``.

    No weight of a match falls below ``LEAST_WEIGHT``. As the kinds are nested, an aimed insult
    always counts more than a plain one, and that more than none.
    """
    weights = np.array(UNTRAINED)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        weights += np.linalg.solve(hessian, x.T @ (y - p) - penalty * (weights - UNTRAINED)) / 2
        weights[1:] = np.maximum(weights[1:], LEAST_WEIGHT)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """Insult cues and the weights of grammar matches."""
    cues: frozenset[str]
    weights: tuple[float, ...]


def _cue_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            words = {token.strip(PUNCTUATION) for token in (text or "").lower().split()}
            (toxic if label else clean).update({word[:n] for word in words for n in CUE_LENGTHS if n <= len(word)})
    yield pd.DataFrame([(cue, n, clean[cue]) for cue, n in toxic.items()], columns=["cue", "toxic", "clean"])
    rest = [(cue, 0, n) for cue, n in clean.items() if cue not in toxic]
    yield pd.DataFrame(rest, columns=["cue", "toxic", "clean"])


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn cues and weights from ``labels`` (doc_id, toxic), of which at most about ``TRAINING_DOCS`` are used."""
    labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, TRAINING_DOCS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample is bounded, so it can be broadcast and the texts stay where they are.
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = rows.select("text", "toxic", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)).alias("half")).checkpoint()

    def cues_of(part: DataFrame) -> set[str]:
        counted = part.select("text", "toxic").mapInPandas(_cue_counts, "cue string, toxic long, clean long")
        found = counted.groupBy("cue").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(
            (F.col("toxic") >= LEAST_TOXIC_DOCS) & (F.col("toxic") >= LEAST_TOXIC_SHARE * (F.col("toxic") + F.col("clean"))))
        return {row.cue for row in found.select("cue").toLocalIterator()}

    # Weights are fitted on documents that had no part in choosing the cues.
    matched = []
    for half in (0, 1):
        part = rows.where(F.col("half") != half).select(match_counts("text", cues_of(rows.where(F.col("half") == half))).alias("m"), "toxic")
        matched += part.toLocalIterator()
    if not matched:
        return ToxicityModel(frozenset(), UNTRAINED)
    weights = fit_weights(features(np.array([row.m for row in matched])), np.array([row.toxic for row in matched], float))
    return ToxicityModel(frozenset(cues_of(rows)), tuple(weights.tolist()))


def match_counts(text: str | Column, cues: set[str]) -> Column:
    """The number of grammar matches of each kind in a text."""
    @F.pandas_udf("array<long>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ClauseScorer(cues)
        for batch in batches:
            yield pd.Series([scorer.matches(value or "") for value in batch])

    return count(text)


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer, weights = ClauseScorer(set(model.cues)), np.array(model.weights)
        for batch in batches:
            matches = np.array([scorer.matches(value or "") for value in batch]).reshape(len(batch), len(MATCHES))
            yield pd.Series(1 / (1 + np.exp(-features(matches) @ weights)))

    return score(text)
