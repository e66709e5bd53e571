"""Toxicity scores from a grammar of abusive clauses.

Words are read as a few symbols: insult, threat, target, negation, reported
speech. Small weighted transducers, one for each way in which context changes
what an abusive word means, are composed into one automaton. It runs over each
clause and gives every matched word a weight: "you idiot" weighs more than
"idiot", "not an idiot" and "he said: idiot" less. The matched clauses of a
document add up to its score.

Insults beyond the seed words are learned from labelled documents, as word
beginnings; so is the scale that turns the sum into a probability.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsight.llm.texts import id_and_text, map_texts

# Labelled documents that the insults and the scale are learned from, at most.
LEARN_FROM = 20_000

INSULT, THREAT, TARGET, NEGATION, REPORT = "insult", "threat", "target", "negation", "report"

# Seed words of each symbol, in English, German, French and Spanish: everyday words of these languages, not taken from any corpus.
SEEDS = {
    INSULT: """idiot idiots imbecile fool fools moron morons stupid liar coward jerk bastard
        idioten dummkopf trottel lügner feigling bastard idiote crétin menteur lâche salaud tonto estúpido mentiroso cobarde""",
    THREAT: """kill hurt destroy beat stab strangle töten umbringen verletzen schlagen tuer blesser frapper matar herir golpear""",
    TARGET: """you your yourself he she they them these those du dich ihr euch sie tu toi vous ils elles tú usted ustedes ellos ellas""",
    NEGATION: """not no never isn't aren't don't nicht kein keine nie pas jamais aucun nunca jamás ningún""",
    REPORT: """said says called wrote claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó""",
}

_CLAUSE = re.compile(r"[.!?;:\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'\w+)?")
STEM_LENGTHS = range(4, 9)

# A transducer: (state, symbol) -> (next state, factor). Other symbols keep the state, with factor 1. It starts in state 0.
Transducer = dict[tuple[int, str], tuple[int, float]]
INSULTS: Transducer = {(0, INSULT): (1, 1.0), (1, INSULT): (1, 1.2)}
THREATS: Transducer = {(0, TARGET): (1, 1.0), (0, THREAT): (0, 0.0), (1, THREAT): (1, 0.1)}
TARGETS: Transducer = {(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.5), (1, THREAT): (1, 1.5)}
NEGATIONS: Transducer = {(0, NEGATION): (1, 1.0), (1, INSULT): (0, 0.5), (1, THREAT): (0, 0.2), (1, NEGATION): (0, 1.0)}
REPORTS: Transducer = {(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.6), (1, THREAT): (1, 0.3)}


def compose(*parts: Transducer) -> dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """One transducer that runs all ``parts`` side by side and multiplies their factors."""
    states = [sorted({0} | {s for s, _ in p} | {s for s, _ in p.values()}) for p in parts]
    table = {}
    for state in product(*states):
        for symbol in SEEDS:
            moves = [p.get((s, symbol), (s, 1.0)) for p, s in zip(parts, state)]
            table[state, symbol] = tuple(m[0] for m in moves), math.prod(m[1] for m in moves)
    return table


GRAMMAR = compose(INSULTS, THREATS, TARGETS, NEGATIONS, REPORTS)
START = (0, 0, 0, 0, 0)


@dataclass
class ToxicityModel:
    """Learned insult beginnings, and the logistic scale of a document's summed clause weight."""

    stems: list[str] = field(default_factory=list)
    offset: float = -2.0
    slope: float = 4.0

    def __post_init__(self):
        self._symbols = {w: s for s, words in SEEDS.items() for w in words.split()}
        self._stems = set(self.stems)
        self._openings = {w[:4] for w in self._stems}

    def symbol(self, word: str) -> str | None:
        if found := self._symbols.get(word):
            return found
        if word[:4] in self._openings and any(word[:n] in self._stems for n in STEM_LENGTHS):
            return INSULT
        return None

    def clause_weights(self, text: str | None) -> list[float]:
        """The weight of every clause in which the grammar matches something."""
        text = (text or "").lower()
        symbols = {w: s for w in set(_WORD.findall(text)) if (s := self.symbol(w))}
        if not {INSULT, THREAT} & set(symbols.values()):
            return []
        weights = []
        for clause in _CLAUSE.split(text):
            state, weight = START, 0.0
            for symbol in filter(None, map(symbols.get, _WORD.findall(clause))):
                state, factor = GRAMMAR[state, symbol]
                weight += factor if symbol in (INSULT, THREAT) else 0.0
            if weight:
                weights.append(weight)
        return weights

    def score(self, text: str | None) -> float:
        """0 to 1; the more and the plainer the abusive clauses, the higher."""
        return 1 / (1 + math.exp(-(self.offset + self.slope * math.log1p(sum(self.clause_weights(text))))))


def _stems_of(text: str | None) -> set[str]:
    return {w[:n] for w in set(_WORD.findall((text or "").lower())) for n in STEM_LENGTHS if len(w) >= n}


def _learn_stems(sample: DataFrame, least_documents: int, least_precision: float) -> list[str]:
    """Word beginnings that mark toxic documents; each must explain toxic documents that the others don't.

    That keeps out the ordinary words of a toxic document with many copies.
    """

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                (toxic if label else clean).update(_stems_of(text))
        yield {"stem": list(toxic), "toxic": list(toxic.values()), "clean": [clean[s] for s in toxic]}
        rest = [s for s in clean if s not in toxic]
        yield {"stem": rest, "toxic": [0] * len(rest), "clean": [clean[s] for s in rest]}

    counted = map_texts(sample, rows, "stem string, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    telling = counted.where((F.col("toxic") >= least_documents) & (F.col("toxic") >= least_precision * (F.col("toxic") + F.col("clean"))))
    # The sample bounds both: its toxic documents, and the beginnings that many of them share.
    wanted = {r["stem"] for r in telling.select("stem").collect()}

    def holders(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            hits = [(d, s) for d, t in zip(batch["doc_id"], batch["text"]) for s in _stems_of(t) & wanted]
            yield {"doc_id": [h[0] for h in hits], "stem": [h[1] for h in hits]}

    held: dict[str, set[int]] = {}
    for row in map_texts(sample.where("label = 1"), holders, "doc_id long, stem string").toLocalIterator():
        held.setdefault(row["stem"], set()).add(row["doc_id"])
    chosen, explained = [], set()
    for stem in sorted(held, key=lambda s: (-len(held[s]), -len(s), s)):
        if len(held[stem] - explained) >= max(least_documents, len(held[stem]) // 4):
            chosen.append(stem)
            explained |= held[stem]
    return chosen


def fit_toxicity(labelled: DataFrame, most: int = LEARN_FROM, least_documents: int = 3, least_precision: float = 0.95) -> ToxicityModel:
    """Learn from documents with a 0/1 ``label`` (doc_id, text, label), at most ``most`` of them, picked by a hash of the id.

    Rows without id, text or label are left out. Without both labels the seed
    words and a fixed scale are used.
    """
    usable = labelled.where("doc_id IS NOT NULL AND text IS NOT NULL AND label IS NOT NULL")
    ids = usable.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = usable.join(F.broadcast(ids), "doc_id").select("doc_id", "text", F.col("label").cast("long").alias("label"))
    model = ToxicityModel(_learn_stems(sample, least_documents, least_precision))

    def rows(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            yield {"x": [math.log1p(sum(model.clause_weights(t))) for t in batch["text"]], "y": batch["label"]}

    points = map_texts(sample, rows, "x double, y long").collect()
    x, y = np.array([p["x"] for p in points]), np.array([p["y"] for p in points], float)
    if not 0 < y.sum() < len(y):
        return model
    design, weights = np.column_stack([np.ones_like(x), x]), np.array([model.offset, model.slope])
    prior, trust = weights.copy(), np.diag([0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - trust @ (weights - prior)
        bend = (design * (p * (1 - p))[:, None]).T @ design + trust
        step = np.linalg.solve(bend, slope)
        weights = weights + np.clip(step, -2, 2)
        if abs(step).max() < 1e-6:
            break
    return ToxicityModel(model.stems, float(weights[0]), max(0.1, float(weights[1])))


def toxicity_of(model: ToxicityModel):
    """A column function of a text: its score, and the number of its abusive clauses."""
    settings = json.dumps([model.stems, model.offset, model.slope])

    @F.pandas_udf("score double, n_clauses long")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = ToxicityModel(*json.loads(settings))
        for texts in batches:
            weights = [scorer.clause_weights(t) for t in texts]
            totals = np.log1p(np.array([sum(w) for w in weights], float))
            yield pd.DataFrame({"score": 1 / (1 + np.exp(-(scorer.offset + scorer.slope * totals))), "n_clauses": [len(w) for w in weights]})

    return scored


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, score and n_clauses, its abusive clauses. Null and empty texts have the lowest score."""
    scored = id_and_text(docs, id_col, text_col).select("doc_id", toxicity_of(model)("text").alias("found"))
    return scored.select("doc_id", "found.score", "found.n_clauses")
