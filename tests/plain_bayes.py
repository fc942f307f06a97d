"""The word-presence classifier in plain Python, to compare the Spark jobs with."""

from __future__ import annotations

import math
import re
from collections import Counter


def tokens(text: str) -> list[str]:
    return re.findall(r"[a-z0-9_]+", "".join(c for c in text if ord(c) < 128).lower())


class PlainModel:
    """Trained on (text, votes) pairs: threshold, 50 words, add-one smoothing."""

    def __init__(self, rows: list[tuple[str, int]], stop_words: set[str]):
        voted = [(text, score) for text, score in rows if score]
        scores = [score for _, score in voted]
        self.threshold = min(scores) + 0.75 * (max(scores) - min(scores))
        labelled = [(tokens(text), self.label(score)) for text, score in voted]
        counts = Counter(t for words, label in labelled if label for t in words if t not in stop_words)
        self.words = [w for w, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:50]]
        n = Counter(label for _, label in labelled)
        holds = Counter((label, w) for words, label in labelled for w in set(words))
        p = lambda c, w: (holds[c, w] + 1) / (n[c] + 2)
        self.prior = math.log(n[1] / n[0])
        self.hit = {w: math.log(p(1, w) / p(0, w)) for w in self.words}
        self.miss = {w: math.log((1 - p(1, w)) / (1 - p(0, w))) for w in self.words}

    def label(self, score: int) -> int:
        return int(score >= self.threshold)

    def margin(self, text: str) -> float:
        found = set(tokens(text))
        return self.prior + sum(self.hit[w] if w in found else self.miss[w] for w in self.words)
