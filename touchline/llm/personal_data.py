"""Find personal data by patterns, and by a conditional random field where patterns fail.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers
that stand alone. Where two of them touch, as a phone number before a card
number, a pattern takes both for one and rejects it. A linear-chain conditional
random field over the shapes of words tells where one ends and the next begins.
It is learned from a small labelled table and decoded by Viterbi for many
passages at once; what it marks is kept if it is valid by itself.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.common import hash_fraction, read_documents

KINDS = ("email", "ip", "card", "phone")

# About so many texts with digits or @ are labelled to learn from.
LABELLED_TEXTS = 2_000

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"[^\x20\x09-\x0D]+")

Span = tuple[int, int]


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[-1::-2]) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses found from each @ outwards, which equals a search from the left but never rescans a word."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _MAILBOX.fullmatch(text, start - 1, start):
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _valid(pattern: re.Pattern, holds: Callable[[str], bool]) -> Callable[[str], Iterator[Span]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if holds(m.group()))


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = {
    "email": _emails,
    "ip": _valid(_IP, lambda t: all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in t.split("."))),
    "card": _valid(_CARD, lambda t: 16 <= len(d := _digits(t)) <= 19 and passes_luhn(d)),
    "phone": _valid(_PHONE, lambda t: 8 <= len(_digits(t)) <= 15),
}


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of what the patterns find, ordered by kind and start."""
    if not _MARK.search(text):
        return []
    return [(k, *span) for k, kind in enumerate(KINDS) for span in FINDERS[kind](text)]


def passages(text: str) -> list[list[Span]]:
    """Runs of neighbouring words that hold a digit or an @.

    All other words are outside of personal data by definition, so a chain
    falls apart into these runs, and decoding them decodes the whole text.
    """
    runs: list[list[Span]] = []
    at, last = 0, -2
    while found := _MARK.search(text, at):
        start = found.start()
        while start > at and not _is_blank(text[start - 1]):
            start -= 1
        end = _TOKEN.match(text, start).end()
        if last >= 0 and not text[last:start].strip(" \t\n\r\x0b\x0c"):
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
        at = last = end
    return runs


def _is_blank(letter: str) -> bool:
    return letter == " " or "\t" <= letter <= "\r"


def shape(word: str) -> str:
    """Letters and digits by kind, runs of one kind cut short; runs of digits keep their length up to 20."""
    word = re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub(r"[^\x00-\x7F]+", "u", word[:64])))
    return re.sub("[0-9]+", lambda m: f"<{min(len(m.group()), 20)}>", word)[:40]


def _loose(word: str) -> str:
    return re.sub("[0-9]+", "9", word[:64]).translate(_LETTERS)[:12]


_LETTERS = str.maketrans({c: "a" for c in "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"})

# Labels of words: outside, and first and further word of each kind.
STATES = 1 + 2 * len(KINDS)


def features(words: list[str]) -> list[list[str]]:
    shapes, loose = [shape(w) for w in words], [_loose(w) for w in words]
    return [[f"0{s}", f"1{x}", f"-{a}", f"+{b}"] for s, x, a, b in
            zip(shapes, loose, ["^", *loose[:-1]], [*loose[1:], "$"], strict=True)]


@dataclass
class WordField:
    """A linear-chain conditional random field: weights of features by label, and of neighbouring labels."""

    names: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1, STATES)))
    moves: np.ndarray = field(default_factory=lambda: np.zeros((STATES, STATES)))

    def scores(self, words: list[str]) -> np.ndarray:
        return np.array([sum(self.weights[self.names.get(f, 0)] for f in fs) for fs in features(words)])

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of every sequence, by Viterbi over all sequences at once."""
        if not sequences:
            return []
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        scores = [self.scores(sequences[i]) for i in order]
        sizes = np.array([len(s) for s in scores])
        best = np.stack([s[0] for s in scores]) + _START
        back = []
        for step in range(1, sizes[0]):
            n = int((sizes > step).sum())  # longer sequences come first
            paths = best[:n, :, None] + self.moves + _ALLOWED
            back.append(paths.argmax(axis=1))
            best[:n] = paths.max(axis=1) + np.stack([s[step] for s in scores[:n]])
        found: list[np.ndarray] = [np.zeros(0, int)] * len(sequences)
        for row, i in enumerate(order.tolist()):
            labels = [int(best[row].argmax())]
            for step in range(sizes[row] - 2, -1, -1):
                labels.append(int(back[step][row, labels[-1]]))
            found[i] = np.array(labels[::-1])
        return found


# A further word follows only a word of its own kind.
_ALLOWED = np.where([[b % 2 == 1 or b == 0 or a in (b, b - 1) for b in range(STATES)] for a in range(STATES)], 0.0, -1e9)
_START = np.where([b % 2 == 1 or b == 0 for b in range(STATES)], 0.0, -1e9)


def fit_field(sequences: list[list[str]], labels: list[list[int]], steps: int = 300) -> WordField:
    """Maximum likelihood with a small penalty, by adaptive gradient steps over all sequences at once."""
    names: dict[str, int] = {"": 0}
    rows: dict[tuple, int] = {}
    for words, states in zip(sequences, labels, strict=True):
        found = tuple(tuple(names.setdefault(f, len(names)) for f in fs) for fs in features(words))
        rows[(found, tuple(states))] = rows.get((found, tuple(states)), 0) + 1
    model = WordField(names, np.zeros((len(names), STATES)), np.zeros((STATES, STATES)))
    if not rows:
        return model
    n, longest = len(rows), max(len(f) for f, _ in rows)
    ids, truth, there = np.zeros((n, longest, 4), int), np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (found, states) in enumerate(rows):
        ids[i, :len(found)], truth[i, :len(found)], there[i, :len(found)] = found, states, True
    weight = np.array(list(rows.values()), float)
    weight /= weight.sum()
    one = np.eye(STATES)
    squares = [np.full_like(model.weights, 1e-8), np.full_like(model.moves, 1e-8)]
    for _ in range(steps):
        scores = model.weights[ids].sum(axis=2)
        moves = model.moves + _ALLOWED
        ahead = np.zeros((n, longest, STATES))
        behind = np.zeros((n, longest, STATES))
        ahead[:, 0] = scores[:, 0] + _START
        for t in range(1, longest):
            ahead[:, t] = np.where(there[:, t, None], _log_sum(ahead[:, t - 1, :, None] + moves) + scores[:, t], ahead[:, t - 1])
        total = _log_sum(ahead[:, -1, :, None])[:, 0]
        for t in range(longest - 2, -1, -1):
            after = _log_sum((moves + (scores[:, t + 1] + behind[:, t + 1])[:, None, :]).transpose(0, 2, 1))
            behind[:, t] = np.where(there[:, t + 1, None], after, 0.0)
        likely = np.exp(ahead + behind - total[:, None, None])
        of_words = (likely - one[truth]) * (there * weight[:, None])[:, :, None]
        slope = np.zeros_like(model.weights)
        np.add.at(slope, ids, of_words[:, :, None, :])
        of_moves = np.zeros_like(model.moves)
        for t in range(1, longest):
            pair = np.exp(ahead[:, t - 1, :, None] + moves + (scores[:, t] + behind[:, t])[:, None, :] - total[:, None, None])
            pair -= one[truth[:, t - 1]][:, :, None] * one[truth[:, t]][:, None, :]
            of_moves += np.einsum("nij,n->ij", pair, weight * there[:, t])
        of_moves[:, 1::2] = of_moves[:, 1::2].sum(axis=0)  # a finding may begin after any other as after plain words
        for values, grown, square in zip((model.weights, model.moves), (slope, of_moves), squares, strict=True):
            grown = grown + 1e-5 * values
            square += grown ** 2
            values -= 0.5 * grown / np.sqrt(square)
    model.weights[0] = 0.0
    return model


def _log_sum(x: np.ndarray) -> np.ndarray:
    """Logarithm of summed exponentials over the second axis."""
    top = x.max(axis=1)
    return top + np.log(np.exp(x - top[:, None]).sum(axis=1))


def labelled_passages(text: str) -> list[tuple[list[str], list[int]]]:
    """Words and labels of a text's passages, as far as patterns explain them.

    Digits and @ that no pattern takes count as outside, unless a pattern
    matches there but the match is invalid: what that holds is unclear.
    """
    spans = pattern_spans(text)
    taken = [(s, e) for _, s, e in spans]
    unclear = [m.span() for p in (_CARD, _PHONE) for m in p.finditer(text)
               if len(_digits(m.group())) > 15 and not any(s < m.end() and m.start() < e for s, e in taken)]
    unclear += [(a, b) for i, (a, b) in enumerate(taken) for c, d in taken[i + 1:] if a < d and c < b]
    found = []
    for run in passages(text):
        if any(s < run[-1][1] and run[0][0] < e for s, e in unclear):
            continue
        labels = []
        for start, end in run:
            kind = next(((k, s) for k, s, e in spans if s < end and start < e), None)
            labels.append(0 if kind is None else 1 + 2 * kind[0] + (kind[1] < start))
        found.append(([text[s:e] for s, e in run], labels))
    return found


def learn_field(documents: DataFrame, text_col: str = "text") -> WordField:
    """Learn from the passages of about LABELLED_TEXTS texts, drawn by a hash of the text."""
    marked = documents.select(F.col(text_col).alias("text")).filter(F.col("text").rlike("[0-9@]"))
    draw = hash_fraction("text")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for text in batch.column("text") for row in labelled_passages(text.as_py())
                    if len(row[0]) <= 12]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in rows], pa.list_(pa.string())),
                                              pa.array([x for _, x in rows], pa.list_(pa.int32()))], names=["words", "labels"])

    n = marked.count()
    table = (marked.filter(draw < LABELLED_TEXTS / max(1, n))
             .mapInArrow(label, "words array<string>, labels array<int>")).toArrow()
    return fit_field(table.column("words").to_pylist(), table.column("labels").to_pylist())


def more_spans(texts: list[str], found: list[list[tuple[int, int, int]]], model: WordField) -> list[list[tuple[int, int, int]]]:
    """What the field marks and patterns missed, for every text."""
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    runs = [(i, run) for i, text in enumerate(texts) for run in passages(text)]
    decoded = model.decode([[texts[i][s:e] for s, e in run] for i, run in runs])
    for (i, run), labels in zip(runs, decoded, strict=True):
        for first in np.flatnonzero(labels % 2 == 1).tolist():
            last = first
            while last + 1 < len(run) and labels[last + 1] == labels[first] + 1:
                last += 1
            kind, start = int(labels[first]) // 2, run[first][0]
            part = texts[i][start:run[last][1]]
            for a, b in FINDERS[KINDS[kind]](part):
                span = (kind, start + a, start + b)
                if not any(s < span[2] and span[1] < e for _, s, e in found[i]):
                    added[i].append(span)
    return added


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in sorted(spans))


def personal_data(documents: DataFrame, model: WordField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` (found
    by patterns), ``base_sha256`` (of the patterns' spans), ``spans`` (all
    spans as kind:start:end in code points, by kind and start) and ``n_added``
    (found by the field alone). Null texts count as empty; ids may repeat or
    be null.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[tuple[int, int, int]]] = []
            marked: list[tuple[int, str]] = []
            for i, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                found.append(pattern_spans(text))
                if _MARK.search(text):
                    marked.append((i, text))
            added: list[list[tuple[int, int, int]]] = [[] for _ in found]
            for (i, _), spans in zip(marked, more_spans([t for _, t in marked], [found[i] for i, _ in marked], model), strict=True):
                added[i] = spans
            counts = [pa.array([sum(s[0] == k for s in spans) for spans in found], pa.int64()) for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts,
                 pa.array([hashlib.sha256(_joined(s).encode()).hexdigest() for s in found], pa.string()),
                 pa.array([_joined(a + b) for a, b in zip(found, added, strict=True)], pa.string()),
                 pa.array([len(s) for s in added], pa.int64())],
                names=["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans", "n_added"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                                 "spans string, n_added long")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    documents = read_documents(spark, folder)
    return personal_data(documents, learn_field(documents))
