"""Personal data and credentials in texts: exact patterns, and a model for what patterns miss.

Patterns find e-mail and IP addresses, payment cards and phone numbers. A semi-Markov conditional
random field then reads the words around every digit: features of a whole span score it as each
kind, and dynamic programming over spans of bounded length picks the best set of spans and kinds.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minequake.llm import text as T

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")
SPANS = "array<struct<kind:string,start:long,end:long>>"
MAX_ATOMS = 12
MARGIN = 80
_WEIGHTS = 1 << 14

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_ATOM = re.compile(r"\w+|[^\w\s]")
#: Assignments that surely hold a credential; they label the model's training rows.
_ASSIGNED = re.compile(r"""(?i)\b(?:token|secret|password|api_?key)\s{0,3}[=:]\s{0,3}["']?(\w{16,})""")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every pattern match, leftmost first and without overlap within a kind."""
    out = [("email", *span) for span in _emails(text)]
    if not _DIGITS.search(text):
        return out
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group())
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            out.append(("phone", *m.span()))
    return out


def windows(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of each stretch around digits; stretches nearer than the margin are one."""
    start = end = None
    for m in _DIGITS.finditer(text):
        if end is not None and m.start() > end + 2 * MARGIN:
            yield max(0, start - MARGIN), text[max(0, start - MARGIN):end + MARGIN]
            start = None
        start = m.start() if start is None else start
        end = m.end()
    if end is not None:
        yield max(0, start - MARGIN), text[max(0, start - MARGIN):end + MARGIN]


class Segments:
    """Candidate spans of a window and the hashed features of each.

    A candidate has at most ``MAX_ATOMS`` words and signs, one of them with a digit; blanks may only
    part atoms that are signs or have digits themselves.
    """

    def __init__(self, window: str):
        atoms = [(m.start(), m.end()) for m in _ATOM.finditer(window)]
        names = [window[a:b] for a, b in atoms]
        digit = [bool(_DIGITS.search(n)) for n in names]
        firm = [d or not n[0].isalnum() for d, n in zip(digit, names)]
        self.length, self.atoms = len(atoms), atoms
        self.start, self.end, features = [], [], []
        for i in range(len(atoms)):
            some = False
            for j in range(i, min(i + MAX_ATOMS, len(atoms))):
                if j > i and atoms[j][0] > atoms[j - 1][1] and not (firm[j - 1] and firm[j]):
                    break
                some = some or digit[j]
                if some:
                    self.start.append(i)
                    self.end.append(j + 1)
                    features.append(self._features(window[atoms[i][0]:atoms[j][1]], names[i - 1] if i else "",
                                                   names[i - 2] if i > 1 else "", names[j + 1] if j + 1 < len(atoms) else ""))
        self.features = np.array(features, np.int64).reshape(len(features), -1)

    @staticmethod
    def _features(span: str, before: str, earlier: str, after: str) -> list[int]:
        shape = re.sub(r"[a-zA-Z]+", "a", re.sub(r"[0-9]+", "9", span))
        mixed = re.sub(r"(?:9a|a9)+[9a]?", "x", shape)
        digits = _NOT_DIGIT.sub("", span)
        named = ("bias", f"shape {mixed}", f"signs {''.join(sorted(set(_ATOM.sub(lambda m: '' if m.group()[0].isalnum() else m.group(), span))))}",
                 f"digits {min(len(digits), 20)}", f"length {len(span).bit_length()} {mixed}",
                 f"check {13 <= len(digits) <= 19 and luhn(digits)}", f"before {before.lower()[:12]}",
                 f"earlier {earlier.lower()[:12]} {before[:1]}", f"after {after[:1]}", f"ends {span[0].isalnum()} {span[-1].isalnum()}")
        return [zlib.crc32(n.encode("utf-8", "replace")) % _WEIGHTS for n in named]


class SpanModel:
    """Weights by feature and kind. Words outside spans score 0, so windows are independent."""

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((_WEIGHTS, len(KINDS))) if weights is None else weights

    def scores(self, segments: Segments) -> np.ndarray:
        return self.weights[segments.features].sum(axis=1)

    def decode(self, window: str) -> list[tuple[str, int, int]]:
        """The best-scoring set of spans of a window."""
        segments = Segments(window)
        if not segments.start:
            return []
        scores = self.scores(segments)
        kind, value = scores.argmax(axis=1), scores.max(axis=1)
        by_end: dict[int, list[int]] = {}
        for i in np.flatnonzero(value > 0):
            by_end.setdefault(segments.end[i], []).append(i)
        best, back = [0.0], [None]
        for at in range(1, segments.length + 1):
            best.append(best[-1])
            back.append(None)
            for i in by_end.get(at, ()):
                total = best[segments.start[i]] + value[i]
                if total > best[at]:
                    best[at], back[at] = total, i
        out, at = [], segments.length
        while at:
            i = back[at]
            if i is None:
                at -= 1
            else:
                at = segments.start[i]
                out.append((KINDS[kind[i]], segments.atoms[at][0], segments.atoms[segments.end[i] - 1][1]))
        return out[::-1]

    def step(self, segments: Segments, gold: dict[tuple[int, int], int], rate: float) -> None:
        """One gradient step on the log-likelihood of the window's true spans."""
        scores = self.scores(segments)
        n = segments.length
        value = np.logaddexp.reduce(scores, axis=1)
        forward, backward = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        forward[0] = backward[n] = 0.0
        order = sorted(range(len(value)), key=segments.end.__getitem__)
        k = 0
        for at in range(1, n + 1):
            forward[at] = forward[at - 1]
            while k < len(order) and segments.end[order[k]] == at:
                forward[at] = np.logaddexp(forward[at], forward[segments.start[order[k]]] + value[order[k]])
                k += 1
        k = len(value) - 1
        for at in range(n - 1, -1, -1):  # segments lie in order of their start
            backward[at] = backward[at + 1]
            while k >= 0 and segments.start[k] == at:
                backward[at] = np.logaddexp(backward[at], value[k] + backward[segments.end[k]])
                k -= 1
        change = -np.exp(np.minimum(forward[segments.start, None] + scores + backward[segments.end, None] - forward[n], 0))
        for i, ends in enumerate(zip(segments.start, segments.end)):
            if ends in gold:
                change[i, gold[ends]] += 1
        np.add.at(self.weights, segments.features, rate * change[:, None, :])


def learn_spans(docs: DataFrame, max_windows: int = 600, epochs: int = 6) -> SpanModel:
    """Fit the model on at most ``max_windows`` stretches with digits, picked by a hash of their text.

    Pattern matches and assignments to names like ``token`` are the true spans; the features also see what
    surrounds and makes up a span, so the model finds credentials that stand elsewhere.
    """
    def cut(batches):
        for batch in batches:
            found = [w[:4 * MARGIN] for text in batch.column("text").to_pylist() for _, w in windows(text or "")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["window"])

    rows = docs.select("text").mapInArrow(cut, "window string").distinct()
    rows = rows.orderBy(F.xxhash64("window"), "window").limit(max_windows).collect()
    examples = []
    for row in rows:
        window = row["window"]
        segments = Segments(window)
        if not segments.start:
            continue
        true = pattern_spans(window) + [("secret", *m.span(1)) for m in _ASSIGNED.finditer(window)]
        starts = {a: i for i, (a, _) in enumerate(segments.atoms)}
        ends = {b: i + 1 for i, (_, b) in enumerate(segments.atoms)}
        gold, used = {}, set()
        for kind, a, b in true:
            if a in starts and b in ends and not used & set(range(a, b)):
                gold[starts[a], ends[b]] = KINDS.index(kind)
                used |= set(range(a, b))
        examples.append((segments, gold))
    model = SpanModel()
    for epoch in range(epochs):
        for segments, gold in examples:
            model.step(segments, gold, 0.2 / (1 + epoch))
        model.weights *= 0.999
    return model


def all_spans(text: str, model: SpanModel) -> tuple[list, list]:
    """Pattern matches, and these with the spans of other kinds that the model adds, by kind and start."""
    base = pattern_spans(text)
    taken = sorted((a, b) for _, a, b in base)
    added = []
    for start, window in windows(text):
        for kind, a, b in model.decode(window):
            a, b = a + start, b + start
            if kind not in PATTERN_KINDS and not any(x < b and a < y for x, y in taken):
                added.append((kind, a, b))
    return base, base + added


def _find(docs: DataFrame, model: SpanModel, ddl: str, results) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.extended(docs, ddl)
    names, new = docs.columns, schema.names[len(docs.columns):]

    def find(batches):
        for batch in batches:
            for part in T.slices(batch):
                rows = [results(text, *all_spans(text or "", shared.value)) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(n) for n in names), *(pa.array(list(c), k) for c, k in zip(zip(*rows), kinds))],
                    [*names, *new])

    from pyspark.sql.pandas.types import to_arrow_type
    kinds = [to_arrow_type(f.dataType) for f in schema.fields[len(names):]]
    return docs.mapInArrow(find, schema)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``base`` (pattern matches) and ``spans`` (these and the model's) to every row of ``docs``.

    Both are arrays of kind, start and end, in code points of the whole ``text``, by kind and then start. The model
    only adds credentials (kind ``secret``) that overlap no pattern match. Null and empty texts have empty arrays. Columns
    of these names are replaced; all others, and repeated rows, stay.
    """
    def results(_, base, spans):
        return [[dict(zip(("kind", "start", "end"), s)) for s in found] for found in (base, spans)]

    return _find(docs.drop("base", "spans"), model, f"base {SPANS}, spans {SPANS}", results)


def mask_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``masked``: ``text`` with each stretch of personal data replaced by its kind, as in ``[email]``.

    Overlapping spans are one stretch, named after the first. A null text stays null.
    """
    def results(text, _, spans):
        if not spans:
            return [text]
        out, end = [], 0
        for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
            if a >= end:
                out += [text[end:a], f"[{kind}]"]
            end = max(end, b)
        return ["".join(out) + text[end:]]

    return _find(docs.drop("masked"), model, "masked string", results)
