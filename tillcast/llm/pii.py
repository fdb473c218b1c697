"""Finding personal data: patterns first, then a linear-chain conditional random field.

The patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their usual forms.
The field reads word shapes in context and adds what the patterns miss: numbers without a country code,
spelled-out at signs, or two numbers side by side that one pattern swallows and rejects.  It is trained
when a job starts, from a small table of labelled lines, and decoded by Viterbi for many stretches of
text at once.  A stretch holds all words near a digit or an at sign; plain words beyond it cannot belong
to any of these kinds.  An added span must pass the kind's own test and touch no span of the patterns.

Null and empty texts hold nothing.  Positions count code points, ends are exclusive.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillcast.llm.tables import mapped, slices, texts_of

KINDS = ("email", "ip", "card", "phone")
LABELS = ("O", *(f"{part}-{kind}" for kind in KINDS for part in "BI"))
START_OF_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# the look-behind only spares retries inside a run of digits that has failed already
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MARKED = re.compile(r"[0-9@]+|[\[(]at[\])]")
NEAR = 24  # characters around a marked word that belong to its stretch
Span = tuple[int, int, int]  # start, number of the kind, end


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(number: str) -> bool:
    odd, even = number[-1::-2], number[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def valid(kind: str, text: str) -> bool:
    """The test that a match of each kind must pass."""
    if kind == "ip":
        return all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in text.split("."))
    number = digits_of(text) if kind != "email" else ""
    return {"card": 12 <= len(number) <= 19 and luhn(number or "0"), "phone": 9 <= len(number) <= 15}.get(kind, True)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local@domain.domain, found from their at signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            free = found.end()
        else:
            free = max(free, at + 1)
        at = text.find("@", max(free, at + 1))


def pattern_spans(text: str) -> list[Span]:
    spans = [(a, 0, b) for a, b in emails(text)]
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(KINDS[kind], m[0])]
    return sorted(spans)


# --- the conditional random field -------------------------------------------------------------


@functools.lru_cache(100_000)
def features(word: str) -> tuple[str, ...]:
    """What the field sees of a word: its shape, how many digits it has, and short words themselves."""
    shape = re.sub(r"[^\W\d_]+", "x", re.sub("[0-9]+", "d", word.strip(".,;:!?\"'|*#$%&")))
    n = len(digits_of(word))
    size = next(str(limit) for limit in (0, 2, 3, 4, 6, 8, 11, 19, 10**9) if n <= limit)
    seen = ["shape " + shape[:12], "digits " + size]
    if word[:1] in "+(":
        seen.append("opens " + word[0])
    if n == 0:
        seen.append("word " + word.lower()[:12])
    return tuple(seen)


def labelled_lines(text: str) -> list[tuple[list[str], list[str]]]:
    """Words and labels of lines such as `call [phone:555 0100] now`."""
    out = []
    for line in filter(None, text.splitlines()):
        words, labels = [], []
        for kind, inside, plain in re.findall(r"\[(\w+):((?:[^\[\]]|\[at\])+)\]|([^\[]+)", line):
            new = (inside or plain).split()
            if kind or words and not plain.startswith(" ") and new:
                if not kind:  # punctuation that touches the span
                    words[-1] += new.pop(0)
            words += new
            labels += [f"{'I' if i else 'B'}-{kind}" if kind else "O" for i in range(len(new))]
        out.append((words, labels))
    return out


class Field:
    """Weights of the features of the previous, the same and the next word, and of label pairs."""

    def __init__(self, names: dict[str, int], emit: np.ndarray, move: np.ndarray):
        self.names, self.emit, self.move = names, emit, move

    def scores(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(LABELS)))
        for i, word in enumerate(words):
            known = [self.names[f] for f in features(word) if f in self.names]
            for offset in (-1, 0, 1):  # this word seen from the next, itself, and the one before
                if 0 <= i - offset < len(words):
                    out[i - offset] += self.emit[offset + 1, known].sum(0)
        return out

    def decode(self, stretches: list[list[str]]) -> list[np.ndarray]:
        """The best labels of each stretch, by Viterbi over stretches of like length at once."""
        out: list[np.ndarray] = [np.empty(0, int)] * len(stretches)
        order = sorted(range(len(stretches)), key=lambda i: len(stretches[i]))
        for at in range(0, len(order), 512):
            group = order[at : at + 512]
            lengths = np.array([len(stretches[i]) for i in group])
            steps = lengths.max()
            score = np.zeros((steps, len(group), len(LABELS)))
            for column, i in enumerate(group):
                score[: lengths[column], column] = self.scores(stretches[i])
            score[0, :, 2::2] = -1e4  # no stretch starts with an inner label
            best, back = score[0], np.zeros(score.shape, np.int8)
            for t in range(1, steps):
                paths = best[:, :, None] + self.move
                back[t] = np.where((t < lengths)[:, None], paths.argmax(1), np.arange(len(LABELS)))
                best = np.where((t < lengths)[:, None], paths.max(1) + score[t], best)
            label = best.argmax(1)
            labels = np.empty((steps, len(group)), int)
            for t in range(steps - 1, -1, -1):
                labels[t] = label
                label = back[t, np.arange(len(group)), label]
            for column, i in enumerate(group):
                out[i] = labels[: lengths[column], column]
        return out


def train(lines: list[tuple[list[str], list[str]]], steps: int = 300, rate: float = 0.1, decay: float = 0.003) -> Field:
    """Maximise the labels' likelihood by gradient ascent (Adam) over all lines at once."""
    names = {f: i for i, f in enumerate(dict.fromkeys(f for words, _ in lines for w in words for f in features(w)))}
    s, n, longest = len(LABELS), len(lines), max(len(w) for w, _ in lines)
    seen, gold, real = np.zeros((3, n, longest, len(names))), np.zeros((n, longest, s)), np.zeros((n, longest, 1))
    for row, (words, labels) in enumerate(lines):
        for i, (word, label) in enumerate(zip(words, labels)):
            gold[row, i, LABELS.index(label)] = real[row, i] = 1
            for offset in (-1, 0, 1):
                if 0 <= i - offset < len(words):
                    seen[offset + 1, row, i - offset, [names[f] for f in features(word)]] = 1
    # an inner label follows only the first or an inner label of its kind
    banned = np.array([[b[0] == "I" and a[2:] != b[2:] for b in LABELS] for a in LABELS])
    pairs = real[:, 1:, :, None]
    gold_moves = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
    weights = [np.zeros((3, len(names), s)), np.zeros((s, s))]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        emit, move = weights
        move = np.where(banned, -1e4, move)
        score = np.einsum("ontf,ofs->nts", seen, emit, optimize=True)
        score[:, 0, 2::2] = -1e4
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            ahead[:, t] = np.where(real[:, t] > 0, np.logaddexp.reduce(ahead[:, t - 1, :, None] + move, 1) + score[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(real[:, t + 1] > 0, np.logaddexp.reduce(move + (score[:, t + 1] + behind[:, t + 1])[:, None], 2), 0)
        total = np.logaddexp.reduce(ahead[:, -1], 1)[:, None, None]
        each = np.exp(ahead + behind - total) * real
        both = np.exp(ahead[:, :-1, :, None] + move + (score + behind)[:, 1:, None] - total[..., None]) * pairs
        slopes = [np.einsum("ontf,nts->ofs", seen, gold - each, optimize=True) / n - decay * emit, (gold_moves - both.sum((0, 1))) / n - decay * weights[1]]
        for w, (first, second), slope in zip(weights, moments, slopes):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            w += rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return Field(names, weights[0], np.where(banned, -1e4, weights[1]))


def default_field() -> Field:
    """The field trained on the labelled lines that come with this package."""
    return train(labelled_lines(files(__package__).joinpath("pii_examples.txt").read_text(encoding="utf-8")))


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of the text near digits and at signs, cut at white space."""
    start = end = -1
    for mark in MARKED.finditer(text):
        if end >= 0 and mark.start() - end > 2 * NEAR:
            yield start, end
            end = -1
        if end < 0:
            start = mark.start()
        end = mark.end()
    if end >= 0:
        yield start, end


WORDS = re.compile(r"\S+")


def field_spans(texts: list[str], field: Field, taken: list[list[Span]]) -> list[list[Span]]:
    """Spans that the field finds beside those already `taken`."""
    owners, words = [], []
    for i, text in enumerate(texts):
        for a, b in _stretches(text):
            before, after = text.rfind(" ", 0, max(0, a - NEAR)) + 1, text.find(" ", b + NEAR)
            found = [(m.start(), m.end()) for m in WORDS.finditer(text, max(before, a - 200), min(after if after >= 0 else len(text), b + 200))]
            owners.append((i, found))
            words.append([text[x:y] for x, y in found])
    out: list[list[Span]] = [[] for _ in texts]
    for (i, places), labels in zip(owners, field.decode(words)):
        hits = np.flatnonzero(labels)
        at = 0
        while at < len(hits):
            first = last = hits[at]
            kind = (labels[first] - 1) // 2
            while at + 1 < len(hits) and hits[at + 1] == last + 1 and labels[last + 1] == 2 * kind + 2:
                at, last = at + 1, last + 1
            at += 1
            start, end = places[first][0], places[last][1]
            inner = texts[i][start:end]
            core = inner.strip(".,;:!?\"'|*#$%&<>=") if kind == 0 else re.sub(r"^[^0-9+(]+|[^0-9]+$", "", inner)
            start += inner.find(core)
            span = (int(start), int(kind), int(start) + len(core))
            if core and valid(KINDS[kind], core) and _well_formed(KINDS[kind], core) and not any(span[0] < b and a < span[2] for a, _, b in taken[i] + out[i]):
                out[i].append(span)
    return out


def _well_formed(kind: str, text: str) -> bool:
    if kind == "email":
        return re.fullmatch(r"[\w.%+-]+\s*(@|[\[(]at[\])])\s*[\w-]+(\.[\w-]+)+", text) is not None
    if kind == "ip":
        return re.fullmatch(r"[0-9]+(\.[0-9]+){3}", text) is not None
    return re.fullmatch(r"[0-9 -]+" if kind == "card" else r"\+?[0-9 ().-]+", text) is not None


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """One row per document: counts and digest of the patterns' spans, and all spans with the field's."""
    field = field or default_field()
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = texts_of(batch.column("text"))
            base = [pattern_spans(t) for t in texts]
            added = field_spans(texts, field, base)
            counts = [pa.array([sum(s[1] == k for s in spans) for spans in base], pa.int64()) for k in range(len(KINDS))]
            columns = [batch.column("doc_id").cast(pa.int64()), *counts,
                       pa.array([hashlib.sha256(listed(b).encode()).hexdigest() for b in base]),
                       pa.array([listed(b + a) for b, a in zip(base, added)]), pa.array([len(a) for a in added], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return mapped(docs.select("doc_id", "text"), run, schema)


def redact(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """Replace every span by its kind in angle brackets; other columns stay, null texts stay null."""
    field = field or default_field()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            base = [pattern_spans(t or "") for t in texts]
            added = field_spans([t or "" for t in texts], field, base)
            for i, spans in enumerate(zip(base, added)):
                free, parts = 0, []
                for start, kind, end in sorted(spans[0] + spans[1]):
                    if end > free:  # patterns of two kinds may overlap
                        parts += [texts[i][free:start] if start > free else "", f"<{KINDS[kind]}>" if start >= free else ""]
                        free = end
                if parts:
                    texts[i] = "".join(parts) + texts[i][free:]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return mapped(docs, run, T.StructType(docs.schema.fields))
