"""Toxicity by a weighted finite-state grammar of insulting and threatening clauses.

Words are first rewritten to symbols: insult, threat, target, negation or reported speech. Insult stems are
learned from labelled texts; the function words are fixed lists. Three small machines then read a clause side
by side: has it been negated, is it somebody else's speech, is it aimed at somebody. An insult's weight is
booked under the state it is met in. A logistic curve over the booked weights gives the score.
"""

from __future__ import annotations

import heapq
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.labelled import labelled_sample
from salesflow.llm.staging import map_rows

SAMPLE_ROWS = 2000
STEM_LETTERS = range(3, 10)
#: Hashes by which near copies among the labelled texts are told.
COPY_HASHES = 8
#: Least log odds of a stem, and least log-likelihood ratio: chance reaches it about once in a million stems.
LEAST_ODDS, LEAST_RATIO = 1.0, 24.0

#: Words that steer a clause, in English, German, French and Spanish.
THREATS = "kill hurt destroy beat töten schlagen tuer frapper matar golpear".split()
TARGETS = "you your he she they du dich ihr tu vous toi usted ustedes".split()
NEGATIONS = "not never no isn't aren't nicht kein keine jamais pas nunca".split()
REPORTS = "said says called quoted wrote sagte schrieb dit écrit dijo escribió".split()

#: (state, symbol) -> state, for the machines that read a clause together; other symbols change nothing.
POLARITY = {("plain", "negation"): "negated", ("negated", "negation"): "plain"}
VOICE = {("own", "report"): "reported"}
AIM = {("open", "target"): "aimed"}
#: Booked weights and what each is worth before any label is seen.
BOOKED = {"plain": 1.2, "negated": 0.6, "reported": 0.6, "aimed": 0.3, "threat": 1.0}
BIAS = -3.0


class Grammar:
    """Insult stems with weights, and the curve that turns booked weights into a score."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        words = sorted([*map(re.escape, stems), *(f"{w}(?!\\w)" for w in THREATS)], key=len, reverse=True)
        self.trigger = re.compile(rf"(?<!\w)(?:{'|'.join(words)})")
        self.symbol = {w: s for s, ws in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS),
                                          ("report", REPORTS)) for w in ws}
        self.curve = np.array([*BOOKED.values(), BIAS])

    def weight(self, word: str) -> float:
        return max((self.stems.get(word[:k], 0.0) for k in range(min(STEM_LETTERS), len(word) + 1)), default=0.0)

    def clause(self, words: list[str], booked: dict[str, float]) -> None:
        """Run the composed machines over a clause and book the weights they meet."""
        polarity, voice, aim, insults, threats = "plain", "own", "open", 0.0, 0
        for word in words:
            symbol = self.symbol.get(word, "")
            polarity = POLARITY.get((polarity, symbol), polarity)
            voice = VOICE.get((voice, symbol), voice)
            aim = AIM.get((aim, symbol), aim)
            threats += symbol == "threat"
            if weight := self.weight(word):
                booked["reported" if voice == "reported" else polarity] += weight
                insults += weight
        if aim == "aimed":
            booked["aimed"] += insults
            if voice == "own" and polarity == "plain":
                booked["threat"] += threats

    def features(self, text: str) -> np.ndarray:
        booked = dict.fromkeys(BOOKED, 0.0)
        text, end = text.lower(), -1
        for match in self.trigger.finditer(text):
            if match.start() < end:
                continue
            start = max(text.rfind(c, 0, match.start()) for c in ".!?;\n") + 1
            stops = [i for c in ".!?;\n" if (i := text.find(c, match.end())) >= 0]
            end = min(stops, default=len(text))
            self.clause(re.findall(r"\w+(?:'\w+)?", text[start:end]), booked)
        return np.array([*(math.log1p(v) for v in booked.values()), 1.0])

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.features(text) @ self.curve)))

    def fit_curve(self, texts: list[str], labels: np.ndarray, steps: int = 25) -> None:
        """Newton steps on the labels, held near the prior worth of each weight."""
        x, prior = np.array([self.features(t) for t in texts]), self.curve.copy()
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ self.curve, -30, 30)))
            gradient = x.T @ (labels - p) - 0.5 * (self.curve - prior)
            self.curve += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(prior)), gradient)


def evidence(toxic: int, clean: int, n_toxic: int, n_clean: int) -> tuple[float, float]:
    """Log-likelihood ratio and smoothed log odds of a stem in so many of the toxic and of the clean texts."""
    odds = math.log((toxic + 0.5) * (n_clean + 1) / (clean + 0.5) / (n_toxic + 1))
    share, ratio = (toxic + clean) / (n_toxic + n_clean), 0.0
    for found, n in ((toxic, n_toxic), (clean, n_clean)):
        for part, expected in ((found, n * share), (n - found, n * (1 - share))):
            ratio += 2 * part * math.log(part / expected) if part else 0.0
    return ratio, odds


def families(texts: list[str]) -> list[int]:
    """For each text the number of the first one it is a near copy of, directly or through others.

    Near copies share one of the smallest hashes of their five-word runs.
    """
    root, holder = list(range(len(texts))), {}

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, text in enumerate(texts):
        words = text.lower().split()
        runs = {zlib.crc32(" ".join(words[k:k + 5]).encode()) for k in range(max(1, len(words) - 4))}
        for run in heapq.nsmallest(COPY_HASHES, runs):
            a, b = top(holder.setdefault(run, i)), top(i)
            root[max(a, b)] = min(a, b)
    return [top(i) for i in range(len(texts))]


def learn_stems(toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Word beginnings that are significantly more frequent in toxic than in clean texts, with their log odds.

    The most significant one comes first, the longer one on a tie. Each is judged by the words that no
    earlier one covers. Clean texts may hold a stem too: the curve weighs negated and quoted uses. Near
    copies are no further evidence, so those of one class count as one text.
    """
    if not toxic or not clean:
        return {}
    insulting, harmless = families(toxic), [len(toxic) + i for i in families(clean)]
    n_toxic, n_clean = len(set(insulting)), len(set(harmless))
    holders: dict[str, set[int]] = {}
    for i, text in zip([*insulting, *harmless], [*toxic, *clean]):
        for word in set(re.findall(r"\w+", text.lower())):
            holders.setdefault(word, set()).add(i)
    words: dict[str, list[str]] = {}
    for word in holders:
        for k in STEM_LETTERS:
            if len(word) >= k:
                words.setdefault(word[:k], []).append(word)

    def judged(stem: str) -> tuple[float, float]:
        texts = set().union(*(holders[w] for w in words[stem] if not any(w.startswith(s) for s in stems)))
        found = sum(i < len(toxic) for i in texts)
        return evidence(found, len(texts) - found, n_toxic, n_clean)

    def significant(ratio: float, odds: float) -> bool:
        return ratio >= LEAST_RATIO and odds >= LEAST_ODDS

    stems: dict[str, float] = {}
    # A stem in fewer texts than this is not significant even if all of them are toxic.
    least = next((n for n in range(1, n_toxic + 1) if evidence(n, 0, n_toxic, n_clean)[0] >= LEAST_RATIO), n_toxic + 1)
    first = {stem: judged(stem) for stem, own in words.items() if sum(len(holders[w]) for w in own) >= least}
    for stem in sorted((s for s in first if significant(*first[s])), key=lambda s: (-first[s][0], -len(s), s)):
        ratio, odds = judged(stem)
        if significant(ratio, odds):
            stems[stem] = odds
    return stems


def fit_grammar(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Grammar:
    """A grammar learned from up to ``rows`` labelled texts of each class outside the held-out fifth.

    Without labels, only threats at somebody score.
    """
    sample = labelled_sample(docs, labels, "toxic", rows, ~held_out())
    grammar = Grammar(learn_stems([t for t, y in sample if y], [t for t, y in sample if not y]))
    if len({y for _, y in sample}) == 2:
        grammar.fit_curve([t for t, _ in sample], np.array([y for _, y in sample], float))
    return grammar


def held_out():
    """Whether a row belongs to the fifth of the ids that is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs(doc_id, text)``.

    Null texts count as empty and get the score of a text without matches. Repeated rows and null ids are
    kept as they come.
    """

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            value = grammar.score(text or "")
            yield doc_id, value, int(value >= 0.5)

    scored = map_rows(docs.select("doc_id", "text"), score, "doc_id long, score double, predicted int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
