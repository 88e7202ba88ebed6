"""A linear-chain conditional random field that labels a document's lines content or boilerplate."""

from __future__ import annotations

from dataclasses import dataclass, field
from math import exp

SYMBOLS = [bytes([c]) for c in b"#*$%&|<>"]
DIGITS = [bytes([c]) for c in b"0123456789"]
FEATURES = (
    "always",
    "symbols per word",
    "share of upper-case words",
    "share of repeated words",
    "exclamation marks per word",
    "digits per word",
    "under four words",
    "ends like a sentence",
    "repeats an earlier line",
)
#: Repeated words are counted within stretches of this many words, about a usual line: any prose
#: repeats more of its words the longer it is.
STRETCH_WORDS = 25


def _repeated_share(words: list[bytes]) -> float:
    """Share of words that stand earlier in their stretch of the line."""
    distinct = sum(len(set(words[i : i + STRETCH_WORDS])) for i in range(0, len(words), STRETCH_WORDS))
    return 1 - distinct / (len(words) or 1)


def line_features(line: bytes, words: list[bytes], repeats: bool) -> tuple[float, ...]:
    """What the labels depend on, each value from 0 to 1; ``words`` are those of the line."""
    n = len(words) or 1
    return (
        1.0,
        min(1.0, sum(map(line.count, SYMBOLS)) / n),
        sum(map(bytes.isupper, words)) / n,
        _repeated_share(words),
        min(1.0, line.count(b"!") / n),
        min(1.0, sum(map(line.count, DIGITS)) / n),
        float(len(words) < 4),
        float(line.rstrip()[-1:] in (b".", b"?", b"!", b":", b'"')),
        float(repeats),
    )


@dataclass
class LineModel:
    """Scores of a line being content, by feature, and of two neighbouring lines' labels."""

    weights: list[float] = field(default_factory=lambda: [1.0] + [0.0] * (len(FEATURES) - 1))
    #: moves[a][b]: label a followed by b; 1 is content, 0 is boilerplate.
    moves: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])

    def scores(self, lines: list[tuple[float, ...]]) -> list[float]:
        return [sum(w * x for w, x in zip(self.weights, line)) for line in lines]

    def labels(self, lines: list[tuple[float, ...]]) -> list[int]:
        """The most likely sequence of labels, by the Viterbi algorithm."""
        (stay0, to1), (to0, stay1) = self.moves
        out, content, back = 0.0, 0.0, []
        for i, score in enumerate(self.scores(lines)):
            if i:
                from_content0, from_content1 = content + to0 > out + stay0, content + stay1 >= out + to1
                back.append((int(from_content0), int(from_content1)))
                out, content = (
                    content + to0 if from_content0 else out + stay0,
                    content + stay1 if from_content1 else out + to1,
                )
            content += score
        labels = [int(content >= out)] if lines else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]

    def _expected(self, lines: list[tuple[float, ...]]) -> tuple[list[float], list[list[float]]]:
        """Probability that each line is content, and expected label pairs (forward-backward)."""
        moves = [[exp(m) for m in row] for row in self.moves]
        emit = [exp(max(-30.0, min(30.0, s))) for s in self.scores(lines)]
        ahead = [(1.0, 1.0)] * len(lines)
        for i in range(len(lines) - 2, -1, -1):
            a, b = ahead[i + 1][0], ahead[i + 1][1] * emit[i + 1]
            x, y = moves[0][0] * a + moves[0][1] * b, moves[1][0] * a + moves[1][1] * b
            ahead[i] = (x / (x + y), y / (x + y))
        content, pairs = [], [[0.0, 0.0], [0.0, 0.0]]
        for i, e in enumerate(emit):
            if i:
                joint = [[before[a] * moves[a][b] * (e if b else 1.0) * ahead[i][b] for b in (0, 1)] for a in (0, 1)]
                total = sum(map(sum, joint))
                for a in (0, 1):
                    for b in (0, 1):
                        pairs[a][b] += joint[a][b] / total
                now = (before[0] * moves[0][0] + before[1] * moves[1][0], (before[0] * moves[0][1] + before[1] * moves[1][1]) * e)
            else:
                now = (1.0, e)
            before = (now[0] / sum(now), now[1] / sum(now))
            p, q = before[1] * ahead[i][1], before[0] * ahead[i][0]
            content.append(p / (p + q))
        return content, pairs


def fit_line_model(documents: list[tuple[int, list[tuple[float, ...]]]], passes: int = 12, rate: float = 0.5) -> LineModel:
    """Fit by gradient ascent on the likelihood of the labels, document by document.

    Each document is (label, features of its lines); all its lines bear its label.  Steps are
    scaled by the gradients seen so far (AdaGrad).  Without documents of both labels, every
    line counts as content.
    """
    model = LineModel()
    if len({label for label, lines in documents if lines}) < 2:
        return model
    seen, seen_moves = [1e-6] * len(FEATURES), [[1e-6, 1e-6], [1e-6, 1e-6]]
    for _ in range(passes):
        for label, lines in documents:
            if not lines:
                continue
            content, pairs = model._expected(lines)
            size = len(lines)
            for k in range(len(FEATURES)):
                slope = sum((label - p) * x[k] for p, x in zip(content, lines)) / size - 1e-4 * model.weights[k]
                seen[k] += slope * slope
                model.weights[k] += rate * slope / seen[k] ** 0.5
            for a in (0, 1):
                for b in (0, 1):
                    slope = ((size - 1) * (a == b == label) - pairs[a][b]) / size - 1e-3 * model.moves[a][b]
                    seen_moves[a][b] += slope * slope
                    model.moves[a][b] += rate * slope / seen_moves[a][b] ** 0.5
    return model
