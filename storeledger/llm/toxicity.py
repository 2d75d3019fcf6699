"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters and digit substitutions
become plain letters, everything else becomes a space.  An Aho-Corasick
automaton then finds all lexicon terms in one pass.  Terms are whole words or
word beginnings; exception phrases cancel the terms inside them.  The summed
weights, also in proportion to the text's length, give the score.

The lexicon, the exceptions and the score's curve are learned from labelled
documents.  A term is judged by the different words it follows, not by how many
documents hold it, so copies of a document count little.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of other scripts, digits and signs that are written for a Latin letter.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a",
    "$": "s",
}
QUOTES_AND_DASHES = "«»‹›“”„‘’–—…¡¿·•   "
FOLDING = str.maketrans(
    {chr(c): " " for c in range(128) if not chr(c).isalpha()} | dict.fromkeys(QUOTES_AND_DASHES, " ") | LOOK_ALIKES
)
STEM_CHARS = range(4, 9)


def fold(text: str | None) -> str:
    """The text's words in plain letters with one space before, between and after."""
    return f" {' '.join((text or '').lower().translate(FOLDING).split())} "


@dataclass
class ToxicityModel:
    """``terms``: weight by term; `` word `` is a whole word, `` stem`` a word's beginning."""

    terms: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    #: Of the score's curve: constant, weight of the sum, weight of the sum per length.
    curve: tuple[float, float, float] = (-3.0, 2.0, 1.0)


class Matcher:
    """The automaton of a model's terms and exception phrases."""

    def __init__(self, model: ToxicityModel):
        self.automaton = ahocorasick.Automaton()
        for term, weight in model.terms.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in model.exceptions:
            self.automaton.add_word(phrase, (len(phrase), None))
        if len(self.automaton):
            self.automaton.make_automaton()

    def find(self, folded: str) -> list[tuple[int, int, float]]:
        """(start, end, weight) of the terms that no exception phrase covers."""
        if not len(self.automaton):
            return []
        found = [(end + 1 - size, end + 1, weight) for end, (size, weight) in self.automaton.iter(folded)]
        spared = [(start, end) for start, end, weight in found if weight is None]
        return [
            (start, end, weight)
            for start, end, weight in found
            if weight is not None and not any(a <= start and end <= b for a, b in spared)
        ]


def features(weight: float, words: int) -> tuple[float, float, float]:
    return 1.0, math.log1p(weight), math.log1p(1000 * weight / (words + 100))


def labelled_sample(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    """(text, toxic) of the labelled documents, at most about ``max_docs`` of them by a hash of doc_id."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, max_docs / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")


def _evidence(toxic: float, clean: float, share: float) -> float:
    """How far the toxic share of a term's contexts is from that of all, as log-likelihood."""
    total = toxic + clean
    terms = [(toxic, share), (clean, 1 - share)]
    return sum(n * math.log(n / total / p) for n, p in terms if n)


def learn_terms(folded: DataFrame, max_terms: int) -> dict[str, float]:
    """Terms that follow many different words in toxic texts and hardly any in others."""
    words = F.split(F.trim("folded"), " ")
    each = folded.select("toxic", F.explode(F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))).alias("w"))
    contexts = each.where("w.word <> ''").groupBy("w.word", "w.before").agg(
        F.max(F.col("toxic") == 1).cast("int").alias("toxic"), F.max(F.col("toxic") == 0).cast("int").alias("clean")
    )
    by_word = contexts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    stems = F.array(F.concat(F.lit(" "), "word", F.lit(" ")), *[F.concat(F.lit(" "), F.substring("word", 1, n)) for n in STEM_CHARS])
    long_enough = F.filter(stems, lambda s, i: (i == 0) | (F.length("word") >= i + STEM_CHARS.start - 1))
    counts = by_word.withColumn("term", F.explode(long_enough)).groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    totals = by_word.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    if not totals[0] or not totals[1]:
        return {}
    share = totals[0] / (totals[0] + totals[1])
    ratio = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    candidates = counts.where((F.col("toxic") >= 4) & (ratio > 0.8)).orderBy(F.desc("toxic"), "term").limit(10 * max_terms)
    needed = math.log(totals[2]) + 2
    terms: dict[str, float] = {}
    for row in sorted(candidates.collect(), key=lambda r: (len(r.term.strip()), r.term)):
        known = any(row.term[:n] in terms for n in range(2, len(row.term)))
        if not known and _evidence(row.toxic, row.clean, share) > needed and len(terms) < max_terms:
            terms[row.term] = math.log((row.toxic + 0.5) / (row.clean + 0.5))
    return terms


def fit_curve(rows: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a small penalty so it ends."""
    weights, penalty = np.zeros(3), np.diag([1e-3, 0.05, 0.05])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - toxic) + penalty @ weights
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 10_000, max_terms: int = 5_000) -> ToxicityModel:
    """Learns a model from the texts of labelled documents.

    ``labels`` holds doc_id and toxic (0 or 1).  ``max_docs`` bounds the labelled
    texts that are read for it, ``max_terms`` the size of the lexicon.  Without
    labels of both kinds the lexicon is empty and every text scores low.
    """
    fold_column = F.pandas_udf(lambda text: text.map(fold), "string")
    folded = labelled_sample(docs, labels, max_docs).select(fold_column("text").alias("folded"), "toxic").persist()
    model = ToxicityModel(learn_terms(folded, max_terms))

    def matches(batches):
        matcher = Matcher(model)
        for batch in batches:
            for text, toxic in zip(batch["folded"], batch["toxic"], strict=True):
                found = matcher.find(text)
                around = set()
                for start, end, _ in found:
                    left, right = text.rfind(" ", 0, start) if start else 0, text.find(" ", end - 1)
                    around |= {text[left : right + 1], text[start : text.find(" ", right + 1) + 1]}
                yield pd.DataFrame(
                    {"toxic": [toxic], "words": [text.count(" ") - 1], "weight": [sum(w for *_, w in found)], "around": [sorted(around)]}
                )

    seen = folded.mapInPandas(matches, "toxic int, words int, weight double, around array<string>").toPandas()
    folded.unpersist()
    if not model.terms:
        return model
    phrases = {y: Counter(p for row in seen["around"][seen["toxic"] == y] for p in row if p.count(" ") == 3) for y in (0, 1)}
    model.exceptions = sorted(p for p, n in phrases[0].items() if n >= 3 and not phrases[1][p])
    rows = np.array([features(w, n) for w, n in zip(seen["weight"], seen["words"], strict=True)])
    model.curve = fit_curve(rows, seen["toxic"].to_numpy(float))
    return model


def toxicity_score(model: ToxicityModel):
    """A column function: the score of a text column, 0 to 1; null texts count as empty."""

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        matcher = Matcher(model)
        scores = []
        for t in text:
            folded = fold(t)
            weight = sum(w for *_, w in matcher.find(folded))
            x = np.dot(model.curve, features(weight, folded.count(" ") - 1))
            scores.append(1 / (1 + math.exp(-max(-30.0, min(30.0, x)))))
        return pd.Series(scores, dtype=float)

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 from ``threshold`` on) added or replaced."""
    return docs.withColumn("score", toxicity_score(model)("text")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
