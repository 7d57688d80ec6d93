"""Quality rules: base counts, then a conditional random field that marks each line content or boilerplate.

The field is a linear chain over the lines of a document with two labels. It is fitted on a bounded sample
of documents with a quality label, whose lines all carry the document's label. Viterbi decoding labels the
lines of every document; the share of its words in content lines decides whether it is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from salesflow.llm.labelled import labelled_sample
from salesflow.llm.staging import map_rows

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
SAMPLE_ROWS = 1500
SAMPLE_LINES = 64
MIN_WORDS = 10
MAX_REPEATED_SHARE = 0.2
MIN_CONTENT_SHARE = 0.5
WINDOW = 5


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.uint64, len(words))
    codes = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(29)
    keys = np.zeros(n, np.uint64)
    for i in range(window):
        keys = keys * np.uint64(0xD6E8FEB86659FD93) + codes[i:i + n]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    change = np.zeros(len(words) + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return int((np.cumsum(change) > 0).sum())


def line_features(line: str) -> tuple[int, list[float]]:
    """Number of words of a line, and what the field sees of it."""
    words = re.findall(r"[^\x20\x09-\x0D]+", line)
    n = len(words)
    if not n:
        return 0, [1.0, 1.0] + [0.0] * 6
    symbols = sum(line.count(c) for c in SYMBOLS) / n
    repeats = sum(a == b for a, b in zip(words, words[1:])) / n
    letters = sum(map(len, words)) / n
    return n, [1.0, 0.0, min(symbols, 1.0), float(symbols > 0.1), min(1.0, 2 * repeats), float(repeats > 0.25),
               min(n, 50) / 50, min(letters, 20) / 20]


class LineField:
    """A linear chain over lines with labels 0 (boilerplate) and 1 (content)."""

    def __init__(self, features: int):
        self.emit, self.move = np.zeros((features, 2)), np.zeros((2, 2))

    def fit(self, docs: list[np.ndarray], labels: list[int], steps: int = 150, rate: float = 0.2) -> LineField:
        """Climb the conditional likelihood; documents of either class weigh the same in total."""
        longest = max(map(len, docs))
        x = np.zeros((len(docs), longest, len(self.emit)))
        for i, doc in enumerate(docs):
            x[i, :len(doc)] = doc
        there = np.arange(longest) < np.array([len(d) for d in docs])[:, None]
        y = np.array(labels)
        weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) / there.sum(1)
        gold = np.eye(2)[y]
        m, v = [np.zeros_like(p) for p in (self.emit, self.move)], [np.zeros_like(p) for p in (self.emit, self.move)]
        for step in range(1, steps + 1):
            score = x @ self.emit
            forward, backward = score.copy(), np.zeros_like(score)
            for t in range(1, longest):
                forward[:, t] += np.logaddexp.reduce(forward[:, t - 1, :, None] + self.move, axis=1)
            for t in range(longest - 2, -1, -1):
                ahead = np.logaddexp.reduce(self.move + (score + backward)[:, t + 1, None, :], axis=2)
                backward[:, t] = np.where(there[:, t + 1, None], ahead, 0)
            both = forward + backward
            total = np.logaddexp.reduce(both, axis=2, keepdims=True)
            unary = np.exp(both - total) * there[:, :, None]
            pair = np.exp(forward[:, :-1, :, None] + self.move + (score + backward)[:, 1:, None, :] - total[:, :-1, :, None])
            pairs = there[:, 1:].sum(1)
            wanted = np.zeros((2, 2))
            wanted[0, 0], wanted[1, 1] = (weight * pairs * (y == 0)).sum(), (weight * pairs * (y == 1)).sum()
            gradients = (
                np.einsum("b,blf,blk->fk", weight, x, gold[:, None] * there[:, :, None] - unary) - 1e-3 * self.emit,
                wanted - np.einsum("b,bljk->jk", weight, pair * there[:, 1:, None, None]) - 1e-3 * self.move)
            for k, (value, g) in enumerate(zip((self.emit, self.move), gradients)):
                m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                value += rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)
        return self

    def decode(self, features: np.ndarray) -> list[int]:
        """The likeliest label sequence (Viterbi)."""
        (m00, m01), (m10, m11) = self.move.tolist()
        scores = (features @ self.emit).tolist()
        zero, one = scores[0]
        back = []
        for s0, s1 in scores[1:]:
            from0, from1 = (zero + m00 < one + m10), (zero + m01 < one + m11)
            back.append((from0, from1))
            zero, one = s0 + (one + m10 if from0 else zero + m00), s1 + (one + m11 if from1 else zero + m01)
        labels = [int(one > zero)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def lines_of(text: str) -> tuple[list[int], np.ndarray]:
    found = [line_features(line) for line in text.split("\n")]
    return [n for n, _ in found], np.array([f for _, f in found])


def base_counts(text: str) -> tuple[int, int, int, int, int, bool]:
    """Words, code points in words, symbols, repeated lines, repeated words, and whether the base rules fail."""
    words = text.encode().split()
    seen, copies = set(), 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            copies += line in seen
            seen.add(line)
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or repeats > MAX_REPEATED_SHARE * len(words)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), copies, repeats, failed)


def fit_line_field(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> LineField | None:
    """The field fitted on up to ``rows`` documents of either quality; None if a class is missing."""
    sample = [(lines_of(text)[1], label) for text, label in labelled_sample(docs, labels, "quality", rows)
              if text.count("\n") < SAMPLE_LINES and not base_counts(text)[-1]]
    if len({label for _, label in sample}) < 2:
        return None
    return LineField(sample[0][0].shape[1]).fit([x for x, _ in sample], [y for _, y in sample])


def judge_quality(docs: DataFrame, field: LineField | None) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for each row of ``docs(doc_id, text)``, with the ``content_share``.

    Null texts have no words and fail. Without a field, the base rules decide alone. Repeated rows and
    null ids are kept as they come.
    """

    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            text = text or ""
            *counts, failed = base_counts(text)
            share = 1.0
            if field is not None and counts[0]:
                sizes, features = lines_of(text)
                share = sum(n for n, label in zip(sizes, field.decode(features)) if label) / counts[0]
            yield doc_id, *counts, failed, not failed and share >= MIN_CONTENT_SHARE, share

    return map_rows(docs.select("doc_id", "text"), judge,
                    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                    "n_repeat_words long, base_failed boolean, kept boolean, content_share double")
