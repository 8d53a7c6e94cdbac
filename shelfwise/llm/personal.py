"""Personal data in texts: fixed rules, and a model that finds more.

Four kinds are defined by patterns (``rule_spans``).  What people write less
regularly (a phone number without its plus sign, an address spelled with "at",
a card number in groups, an access key) is found by a semi-Markov conditional
random field.  It looks at stretches of words that hold digits or other signs
of such data, scores every run of up to ``MOST_WORDS`` words as a whole, and
dynamic programming picks the boundaries and kinds that fit best together.
The model is trained here, on sentences made up from number formats.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "secret")
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Numbers are read from their first digit and never in part, so long ones take linear time.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")


def passes_luhn(digits: str) -> bool:
    """The check sum that card numbers carry."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _is_octet(digits: str) -> bool:
    """True for 0 to 255, however many zeros stand in front."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or "0") <= 255


def _emails(text: str) -> list[Span]:
    """Matches of EMAIL; the search only stops at @ signs."""
    found, after, sign = [], 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > after and text[start - 1] in LOCAL:
            start -= 1
        match = EMAIL.match(text, start) if start < sign else None
        if match:
            found.append(("email", match.start(), match.end()))
            after = match.end()
        sign = text.find("@", max(after, sign + 1))
    return found


def rule_spans(text: str) -> list[Span]:
    """Spans of the four fixed kinds, by kind, then by place."""
    spans = _emails(text)
    if not DIGIT.search(text):
        return spans
    spans += [("ip", m.start(), m.end()) for m in IP.finditer(text)
              if all(map(_is_octet, m.group().split(".")))]
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", match.start(), match.end()))
    spans += [("phone", m.start(), m.end()) for m in PHONE.finditer(text)
              if 8 <= sum(c.isdecimal() for c in m.group()) <= 15]
    return spans


# -- the model ----------------------------------------------------------------

MOST_WORDS = 5
LABELS = ("none", *KINDS)
WORD = re.compile(r"\S+")
SIGN = re.compile(r"[0-9@]|\((?:at|dot)\)|\[(?:at|dot)\]", re.I)
HOST_DOT = re.compile(r"\.|\(dot\)|\[dot\]", re.I)
NEAR = re.compile(r"[^\S\n]*(?:\S+[^\S\n]+)?")
EDGES = "\"'()[]{}<>,;:.!?=*#$%&|"
CUES = {cue: kind for kind, cues in {
    "email": "mail email e-mail contact write", "ip": "ip host server address",
    "card": "card visa mastercard amex iban", "phone": "phone tel call mobile fax",
    "secret": "token key secret password passwd api_key",
    "count": "order no version page year years room item total invoice at from until opens",
    "revision": "commit revision build hash merge changeset"}.items() for cue in cues.split()}


def _segment_features(words: list[str], i: int, j: int) -> list[str]:
    """What the words i to j - 1 look like as one piece of data."""
    span = " ".join(words[i:j]).strip(EDGES.replace("(", ""))
    digits = sum(c.isdecimal() for c in span)
    letters = sum(c.isalpha() for c in span)
    groups = [len(g) for g in re.findall("[0-9]+", span)]
    before = next((CUES[w] for w in (words[k].strip(EDGES).lower() for k in range(i - 1, max(-1, i - 4), -1))
                   if w in CUES), "other")
    compact = re.sub("[ -]", "", span)
    whole = ("digits" if compact.isdecimal() else "hex" if letters and re.fullmatch("[0-9A-Fa-f]+", span)
             else "word" if re.fullmatch("[A-Za-z0-9_-]+", span) else "mixed")
    size = 0 if digits < 5 else 1 if digits < 8 else 2 if digits < 12 else 3 if digits < 16 else 4
    at = bool(re.search(r"@|[(\[]at[)\]]", span, re.I))
    feature = [f"words={j - i}", f"size={size}", f"kind={whole},{size}", f"before={before},{whole}",
               f"at={at}", f"first={any(c.isdecimal() for c in words[i])}",
               f"last={any(c.isdecimal() for c in words[j - 1])}", f"groups={min(len(groups), 6)},{size}",
               f"long={len(span) >= 20},{letters > 3},{digits > 3}",
               f"letters={min(letters, 4)},{size}",
               f"dated={':' in span},{bool(re.match('(?:19|20)[0-9]{2}(?![0-9])', span))},{size}",
               f"lengths={groups[:6]},{letters > 0}"]
    if digits >= 12 and compact.isdecimal():
        feature.append(f"luhn={passes_luhn(compact)},{len(compact) in range(15, 20)}")
    if groups and max(groups) <= 3 and span.count(".") == 3:
        feature.append("dotted")
    if at:
        feature.append(f"host={bool(HOST_DOT.search(span))}")
    return feature


class SpanModel:
    """Weights of whole-span features for each kind, and of neighbouring kinds.

    A word outside all spans is a span of one word labelled ``none``, whose
    score is 0.
    """

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self.follows = np.zeros((len(LABELS), len(LABELS)))

    def _scores(self, words: list[str]) -> dict[tuple[int, int], tuple[list[str], np.ndarray]]:
        table = {}
        for i in range(len(words)):
            for j in range(i + 1, min(len(words), i + MOST_WORDS) + 1):
                features = _segment_features(words, i, j)
                score = sum((self.weights[f] for f in features if f in self.weights), np.zeros(len(LABELS)))
                score = score.copy()
                score[0] = 0 if j == i + 1 else -np.inf
                table[i, j] = features, score
        return table

    def _forward(self, n: int, table: dict) -> np.ndarray:
        """Log-sum of the scores of all labelled cuts of the first words."""
        alpha = np.full((n + 1, len(LABELS)), -np.inf)
        alpha[0, 0] = 0
        for j in range(1, n + 1):
            ways = [np.logaddexp.reduce(alpha[i][:, None] + self.follows, 0) + table[i, j][1]
                    for i in range(max(0, j - MOST_WORDS), j)]
            alpha[j] = np.logaddexp.reduce(np.array(ways), 0)
        return alpha

    def learn(self, words: list[str], truth: dict[tuple[int, int], int], rate: float) -> None:
        """One step up the log-likelihood of the true spans of a sentence."""
        n, table = len(words), self._scores(words)
        alpha = self._forward(n, table)
        beta = np.full((n + 1, len(LABELS)), -np.inf)
        beta[n] = 0
        for i in range(n - 1, -1, -1):
            ways = [np.logaddexp.reduce(self.follows + (table[i, j][1] + beta[j])[None], 1)
                    for j in range(i + 1, min(n, i + MOST_WORDS) + 1)]
            beta[i] = np.logaddexp.reduce(np.array(ways), 0)
        total = np.logaddexp.reduce(alpha[n])
        previous = {}
        last = 0
        for (_, j), label in sorted(truth.items()):
            previous[j] = last
            last = label
        change = np.zeros_like(self.follows)
        for (i, j), (features, score) in table.items():
            with np.errstate(under="ignore"):
                pairs = np.exp(alpha[i][:, None] + self.follows + (score + beta[j])[None] - total)
            gradient = -pairs.sum(0)
            change -= pairs
            if (i, j) in truth:
                gradient[truth[i, j]] += 1
                change[previous[j], truth[i, j]] += 1
            gradient[0] = 0
            if np.abs(gradient).max() > 1e-4:
                for f in features:
                    self.weights[f] = self.weights.get(f, 0) * (1 - rate * 0.001) + rate * gradient
        self.follows += rate * change

    def best(self, words: list[str]) -> list[tuple[int, int, str]]:
        """The most likely spans: first word, word after the last, kind."""
        n, table = len(words), self._scores(words)
        score = np.full((n + 1, len(LABELS)), -np.inf)
        score[0, 0] = 0
        came: dict[tuple[int, int], tuple[int, int]] = {}
        for j in range(1, n + 1):
            for i in range(max(0, j - MOST_WORDS), j):
                ways = score[i][:, None] + self.follows + table[i, j][1][None]
                origin = ways.argmax(0)
                top = ways[origin, np.arange(len(LABELS))]
                for label in np.flatnonzero(top > score[j]):
                    score[j, label] = top[label]
                    came[j, int(label)] = i, int(origin[label])
        j, label, found = n, int(score[n].argmax()), []
        while j:
            i, earlier = came[j, label]
            if label:
                found.append((i, j, LABELS[label]))
            j, label = i, earlier
        return found[::-1]


def _examples(count: int, seed: int = 11) -> Iterator[tuple[list[str], dict[tuple[int, int], int]]]:
    """Made-up sentences with labelled spans, and with numbers that are no
    personal data (dates, times, amounts, versions, revisions, counts)."""
    rng = random.Random(seed)

    def d(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    def card() -> str:
        body = d(15)
        return next(body + str(c) for c in range(10) if passes_luhn(body + str(c)))

    def no_card() -> str:
        number = d(16)
        return d(7) if passes_luhn(number) else number

    def grouped(number: str, sep: str) -> str:
        return sep.join(number[i:i + 4] for i in range(0, len(number), 4))

    def times() -> str:
        return rng.choice(" -").join(f"{rng.randint(0, 23):02}:{rng.randint(0, 59):02}" for _ in range(rng.randint(2, 5)))

    def years() -> str:
        first = rng.randint(1900, 2040)
        return " ".join(str(first + k * rng.choice([1, 1, 5])) for k in range(rng.randint(2, 6)))

    def revision() -> str:
        return "".join(rng.choices("0123456789abcdef", k=rng.choice([7, 8, 10, 12, 40])))

    def name() -> str:
        return "".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(2, 9)))

    cues: dict[str, list[str]] = {}
    for cue, kind in CUES.items():
        cues.setdefault(kind, []).append(cue)
    data = {
        "email": [lambda: f"{name()}.{d(2)}@{name()}.com", lambda: f"{name()}@{name()}.org",
                  lambda: f"{name()} (at) {name()} (dot) com", lambda: f"{name()}[at]{name()}.net"],
        "ip": [lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4))],
        "card": [card, lambda: grouped(card(), " "), lambda: grouped(card(), "-")],
        "phone": [lambda: f"+{d(1)} ({d(3)}) {d(3)}-{d(4)}", lambda: f"({d(3)}) {d(3)}-{d(4)}",
                  lambda: f"{d(3)}-{d(3)}-{d(4)}", lambda: f"+{d(2)} {d(3)} {d(3)} {d(3)}",
                  lambda: f"00{d(2)} {d(3)} {d(7)}"],
        "secret": [lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40]))),
                   lambda: "sk_" + "".join(rng.choices("0123456789abcdefghijkmnpqrstuvwxyzABCDEFGHKLMN", k=28)),
                   lambda: "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16)),
                   lambda: f"{rng.choice(cues['secret'])}={''.join(rng.choices('0123456789abcdef', k=rng.randint(14, 24)))}"],
        "none": [lambda: f"20{d(2)}-0{rng.randint(1, 9)}-1{d(1)}", lambda: d(rng.randint(1, 7)),
                 lambda: f"{d(2)}.{d(2)}", lambda: f"v{d(1)}.{d(2)}.{d(1)}", lambda: f"{d(1)},{d(3)},{d(3)}",
                 lambda: f"{d(2)}:{d(2)}", lambda: f"{d(2)} {d(3)}", lambda: f"{name()}{d(2)}", name,
                 lambda: f"19{d(2)}-20{d(2)}", lambda: f"{d(2)} {name()} {d(4)}", lambda: f"{d(3)} {d(3)} {d(3)}", no_card, no_card,
                 lambda: grouped(no_card(), " "), times, times, years, years],
        "revision": [revision],
    }
    for _ in range(count):
        words: list[str] = []
        truth: dict[tuple[int, int], int] = {}
        for _ in range(rng.randint(1, 2)):
            kind = rng.choice([*KINDS, "none", "none", "none", "revision"])
            lead = [name() for _ in range(rng.randint(0, 2))]
            if rng.random() < 0.4 or kind == "revision":
                lead.append(rng.choice(cues["count" if kind == "none" else kind]))
                lead += ["="] * (kind == "secret" and rng.random() < 0.6)
            item = rng.choice(data[kind])().split(" ")
            at = len(words) + len(lead)
            words += lead + item
            if kind in KINDS:
                truth[at, at + len(item)] = LABELS.index(kind)
        words += [name() for _ in range(rng.randint(0, 2))]
        inside = {k for i, j in truth for k in range(i, j)}
        truth |= {(k, k + 1): 0 for k in range(len(words)) if k not in inside}
        yield words, truth


@lru_cache(maxsize=1)
def trained_model(count: int = 700, rounds: int = 3) -> SpanModel:
    """The model, trained once per process in a few seconds."""
    model = SpanModel()
    for k in range(rounds):
        for words, truth in _examples(count):
            model.learn(words, truth, 0.2 / (k + 1))
    return model


def model_spans(text: str, model: SpanModel) -> list[Span]:
    """Spans the model finds around words with digits or similar signs.  Three
    words before such a stretch are shown to it, and one after."""
    stretches: list[list[int]] = []
    after = 0
    for sign in SIGN.finditer(text):
        if sign.start() < after:
            continue
        start = sign.start()
        while start and not text[start - 1].isspace():
            start -= 1
        word = WORD.match(text, start)
        after = word.end()
        if stretches and NEAR.fullmatch(text, stretches[-1][1], start):
            stretches[-1][1] = after
        else:
            stretches.append([start, after])
    found = []
    for start, end in stretches:
        if end - start < 7 and DIGIT.search(text, start, end):
            continue
        lead = [m.span() for m in WORD.finditer(text[max(0, start - 60):start])][-3:]
        shift = max(0, start - 60)
        places = [(a + shift, b + shift) for a, b in lead]
        places += [(m.start(), m.end()) for m in WORD.finditer(text, start, end)]
        follow = WORD.search(text, end, end + 40)
        places += [follow.span()] if follow else []
        for at in range(0, len(places), 64):
            part = places[at:at + 64 + MOST_WORDS]
            for i, j, kind in model.best([text[a:b] for a, b in part]):
                a, b = part[i][0], part[j - 1][1]
                while a < b and text[a] in EDGES.replace("(", ""):
                    a += 1
                while b > a and text[b - 1] in EDGES:
                    b -= 1
                if b > a:
                    found.append((kind, a, b))
    return found


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Spans by rule, and these with the model's that touch none of them."""
    rules = rule_spans(text)
    taken = sorted((a, b) for _, a, b in rules)
    starts, reach = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)]
    added: list[Span] = []
    for kind, a, b in model_spans(text, model) if SIGN.search(text) else []:
        after_last = not added or a >= added[-1][2]
        if after_last and reach[bisect_left(starts, b)] <= a:
            added.append((kind, a, b))
    return rules, sorted([*rules, *added], key=lambda s: (KINDS.index(s[0]), s[1]))


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; where spans
    overlap, all of them go and the first one's kind is named."""
    parts, after = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= after:
            parts += [text[after:a], f"[{kind}]"]
        after = max(after, b)
    return "".join([*parts, text[after:]])


SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"


def find_personal(docs: DataFrame, carry: list[str], mask: bool = False) -> DataFrame:
    """``row`` (the columns named in ``carry``), ``rules`` and ``spans``: personal
    data by rule, and all of it; places count characters, ends are exclusive.
    With ``mask`` also ``masked``, the text without them (null stays null).  A
    null text has no spans."""
    model = trained_model()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def listed(spans: list[Span]) -> list[dict]:
        return [{"kind": k, "start": a, "end": b} for k, a, b in spans]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                texts = batch.column("text").to_pylist()
                found = [all_spans(t or "", model) for t in texts]
                columns = [batch.column("row"), pa.array([listed(r) for r, _ in found], span),
                           pa.array([listed(s) for _, s in found], span)]
                if mask:
                    columns.append(pa.array([None if t is None else masked(t, s) for t, (_, s) in
                                             zip(texts, found, strict=True)], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=["row", "rules", "spans", "masked"][:len(columns)])

    rows = docs.select(F.struct(*carry).alias("row"), "text")
    return rows.mapInArrow(search, f"row {rows.schema['row'].dataType.simpleString()}, rules {SPAN_TYPE}, "
                                   f"spans {SPAN_TYPE}" + ", masked string" * mask)
