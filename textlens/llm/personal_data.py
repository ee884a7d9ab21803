"""Personal data in texts: exact base rules, and a semi-Markov conditional
random field that adds the spellings which the rules don't know."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) << (i & 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield "email", start, done
        at = text.find("@", done)


def base_spans(text: str) -> list[Span]:
    """Spans ``(kind, start, end)`` of the exact rules, by kind, then start.

    Emails; dotted quads with parts up to 255; card numbers of 13 to 19 digits
    with a right check digit; phone numbers of 9 to 15 digits after a plus.
    """
    found = list(_emails(text))
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append(("card", m.start(), m.end()))
    found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


# --- the conditional random field -------------------------------------------

MAX_ATOMS, MAX_CHARS = 24, 60
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
# four short numbers with a disguised dot between them
_QUAD = r"(?<![0-9])[0-9]{1,3}(?:(?: \. | ?[(\[] ?(?:\.|(?i:dot)) ?[)\]] ?| (?i:dot) )[0-9]{1,3}){3}(?![0-9])"
_DISGUISED_IP = re.compile(_QUAD)
# seven digits with small gaps, such a quad, or an at sign in words: nothing else can be an entity
_TRIGGER = re.compile(rf"{_QUAD}|(?<![0-9])[0-9](?:[^0-9\n]{{0,3}}[0-9]){{6,}}|[(\[] ?(?i:at) ?[)\]]")
_AT_WORD = re.compile(r"[(\[] ?at ?[)\]]", re.IGNORECASE)
_DOMAIN_WORDS = re.compile(r"[A-Za-z0-9-]+(?: ?(?:\.|[(\[] ?(?i:dot) ?[)\]]) ?[A-Za-z0-9-]+)+")
Segment = tuple[int, int, tuple[str, ...]]


def _side(text: str, at: int) -> str:
    c = text[at] if 0 <= at < len(text) else " "
    return "digit" if c.isdigit() else "letter" if c.isalpha() else "space" if c.isspace() else c


def _span_features(text: str, start: int, end: int) -> tuple[str, ...]:
    """What a whole candidate span looks like; empty if it can't be an entity."""
    span = text[start:end]
    at = _AT_WORD.search(span)
    digits = _digits(span)
    quad = not at and 4 <= len(digits) <= 12 and bool(_DISGUISED_IP.fullmatch(span))
    if not at and not quad and not 7 <= len(digits) <= 19:
        return ()
    groups = re.findall(r"[0-9]+", span)
    marks = sorted({c for c in span if not c.isalnum()})
    out = ["any", f"before {_side(text, start - 1)}", f"after {_side(text, end)}", f"letters {any(map(str.isalpha, span))}"]
    if at:
        domain = span[at.end():].strip()
        return (*out, "at", f"local {bool(span[:at.start()].strip())}", f"spaced {' ' in span[:at.start()].strip()}",
                f"domain {bool(_DOMAIN_WORDS.fullmatch(domain))}")
    out += ["quad"] if quad else []
    out += [f"digits {len(digits)}", f"groups {min(len(groups), 7)}", f"longest {max(map(len, groups))}",
            f"shortest {min(map(len, groups))}", f"first {span[0] if not span[0].isalnum() else 'word'}", *(f"mark {c}" for c in marks)]
    out += [f"shape {'-'.join(str(len(g)) for g in groups)}"] if len(groups) < 7 else []
    if 13 <= len(digits):
        out.append(f"check digit {passes_luhn(digits)}")
    if len(groups) == 4:
        out.append(f"octets {all(len(g) < 4 and int(g) < 256 for g in groups)}")
    return tuple(out)


def _segments(text: str, start: int, end: int, taken: list[tuple[int, int]]) -> tuple[list[int], list[Segment]]:
    """Atom borders of a zone, and its candidate segments as atom numbers with features."""
    borders = [start, *(m.end() for m in _ATOM.finditer(text, start, end))]
    out = []
    for i, a in enumerate(borders[:-1]):
        if not (text[a].isalnum() or text[a] in "+("):
            continue
        for j in range(i + 1, min(i + MAX_ATOMS, len(borders) - 1) + 1):
            b = borders[j]
            if b - a > MAX_CHARS or text[b - 1] == "\n" or any(a < y and x < b for x, y in taken):
                break
            if text[b - 1].isalnum() and (seen := _span_features(text, a, b)):
                out.append((i, j, seen))
    return borders, out


Weights = dict[str, np.ndarray]


def _scores(weights: Weights, segments: list[Segment]) -> np.ndarray:
    zero = np.zeros(len(KINDS))
    return np.array([sum((weights.get(f, zero) for f in seen), zero) for *_, seen in segments]).reshape(-1, len(KINDS))


def best_segments(count: int, segments: list[Segment], scores: np.ndarray) -> list[tuple[int, int, int]]:
    """The best way to cut ``count`` atoms into typed entities and single other
    atoms (score 0): ``(first atom, end atom, kind)``. Entities have a bounded length."""
    ending: dict[int, list[int]] = {}
    for n, (_, j, _) in enumerate(segments):
        ending.setdefault(j, []).append(n)
    best, back = [0.0] * (count + 1), [-1] * (count + 1)
    for j in range(1, count + 1):
        best[j] = best[j - 1]
        for n in ending.get(j, ()):
            if (total := best[segments[n][0]] + scores[n].max()) > best[j]:
                best[j], back[j] = total, n
    out, j = [], count
    while j:
        if back[j] < 0:
            j -= 1
        else:
            out.append((segments[back[j]][0], j, int(scores[back[j]].argmax())))
            j = segments[back[j]][0]
    return out[::-1]


def _gradient(count: int, segments: list[Segment], scores: np.ndarray, gold: set[tuple[int, int, int]]) -> np.ndarray:
    """Gold minus expected use of each (segment, kind), by the forward-backward recursion over segments."""
    each = np.logaddexp.reduce(scores, axis=1)
    forward, backward = np.full(count + 1, -np.inf), np.full(count + 1, -np.inf)
    forward[0] = backward[count] = 0
    starts, ends = np.array([s[0] for s in segments]), np.array([s[1] for s in segments])
    for j in range(1, count + 1):
        here = ends == j
        forward[j] = np.logaddexp.reduce(np.append(forward[starts[here]] + each[here], forward[j - 1]))
    for i in range(count - 1, -1, -1):
        here = starts == i
        backward[i] = np.logaddexp.reduce(np.append(backward[ends[here]] + each[here], backward[i + 1]))
    expected = np.exp(forward[starts, None] + scores + backward[ends, None] - forward[count])
    real = np.array([[(i, j, k) in gold for k in range(len(KINDS))] for i, j, _ in segments])
    return real - expected


def _check_digit(digits: str) -> str:
    return next(digits + c for c in "0123456789" if passes_luhn(digits + c))


def written_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Made-up snippets with the spans to find: entities in spellings that the
    base rules miss, and numbers that are none."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(2, 9)))
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    some = lambda *forms: rng.choice(forms)

    def entity() -> tuple[str, str]:
        kind = rng.choice(KINDS)
        if kind == "email":
            at, dot = some(" [at] ", "(at)", " (at) ", "[at]"), some(".", " [dot] ", " (dot) ", ".")
            case = some(str, str.upper)
            return kind, f"{word()}{some('.', '_', '')}{word()}{case(at)}{word()}{case(dot)}{some('com', 'org', 'net', 'de')}"
        if kind == "ip":
            gap, most = some(" . ", "[.]", "(.)", "[dot]", " [DOT] ", " (dot) ", " dot "), some(9, 255, 255)
            return kind, gap.join(str(rng.randint(0, most)) for _ in range(4))
        if kind == "card":
            gap = some(".", "  ", "/", " - ")
            d = _check_digit(some("4", "5") + number(14))
            return kind, gap.join(d[i:i + 4] for i in range(0, 16, 4))
        area, gap = number(3), some("-", ".", " ")
        return kind, some(f"({area}) {number(3)}-{number(4)}", f"{area}{gap}{number(3)}{gap}{number(4)}",
                          f"00{number(2)} {number(3)} {number(3)} {number(4)}", f"+{number(2)}/{number(3)}/{number(7)}")

    def other() -> str:
        years = " ".join(str(rng.randint(1900, 2030)) for _ in range(rng.randint(2, 5)))
        return some(number(rng.randint(7, 22)), f"{number(4)}-{number(2)}-{number(2)} {number(2)}:{number(2)}:{number(2)}", years,
                    "".join(rng.choices("0123456789abcdef", k=rng.choice([24, 32, 40]))), f"{number(3)},{number(3)},{number(3)}",
                    f"{number(4)} {number(4)} {number(4)} {number(4)}", f"{number(1)}.{number(2)}.{number(3)}.{number(4)}",
                    ", ".join(number(rng.randint(1, 4)) for _ in range(rng.randint(4, 8))), f"{number(3)}-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
                    f"{word()} {some('[at]', '[AT]')} {word()} {word()}",
                    some(" . ", "[.]", " dot ").join(str(rng.randint(256, 999)) for _ in range(4)))

    out = []
    for _ in range(count):
        text, spans = " ".join(word() for _ in range(rng.randint(0, 3))) + some(" ", ": ", ", ", "\n"), []
        if rng.random() < 0.5:
            kind, written = entity()
            spans.append((kind, len(text), len(text) + len(written)))
            text += written
        else:
            text += other()
        out.append((text + some("", some(" ", ". ", "! ", "\n", ", ") + word()), spans))
    return out


@lru_cache(maxsize=2)
def train(examples: int = 800, passes: int = 6, seed: int = 1) -> Weights:
    """Fit the field on made-up snippets by adaptive gradient steps on their likelihood."""
    prepared = []
    for text, spans in written_examples(examples, seed):
        borders, segments = _segments(text, 0, len(text), [])
        if segments:
            place = {b: i for i, b in enumerate(borders)}
            prepared.append((len(borders) - 1, segments, {(place[s], place[e], KINDS.index(k)) for k, s, e in spans}))
    weights: Weights = {}
    squares: Weights = {}
    for _ in range(passes):
        for count, segments, gold in prepared:
            slope: Weights = {}
            for (*_, seen), step in zip(segments, _gradient(count, segments, _scores(weights, segments), gold)):
                if np.abs(step).max() > 1e-4:
                    for f in seen:
                        slope[f] = slope.get(f, 0) + step
            for f, g in slope.items():
                g = g - 1e-3 * weights.get(f, 0)
                squares[f] = squares.get(f, 1e-6) + g * g
                weights[f] = weights.get(f, 0) + 0.3 * g / np.sqrt(squares[f])
    return weights


def added_spans(text: str, base: list[Span], weights: Weights, margin: float = 1.5) -> list[Span]:
    """Spans that the field finds apart from ``base``, if they beat "nothing here" by ``margin``."""
    taken = sorted((s, e) for _, s, e in base)
    out, done, first = [], 0, 0
    for m in _TRIGGER.finditer(text):
        while first < len(taken) and taken[first][1] <= m.start() - MAX_CHARS:
            first += 1
        near = []
        for span in taken[first:]:
            if span[0] >= m.end() + MAX_CHARS:
                break
            near.append(span)
        if m.start() < done or any(s <= m.start() and m.end() <= e for s, e in near):
            continue
        start, end = max(done, m.start() - MAX_CHARS // 2), min(len(text), m.end() + MAX_CHARS // 2)
        borders, segments = _segments(text, start, end, near)
        found = best_segments(len(borders) - 1, segments, _scores(weights, segments) - margin) if segments else []
        out += [(KINDS[k], borders[i], borders[j]) for i, j, k in found]
        done = max([m.end(), *(borders[j] for _, j, _ in found)])
    return out


def all_spans(text: str | None, weights: Weights) -> tuple[list[Span], list[Span]]:
    """Base spans and all spans of a text, each by kind, then start."""
    base = base_spans(text) if text else []
    added = added_spans(text, base, weights) if text else []
    return base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1])) if added else base


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def personal_data(text: Column) -> Column:
    """Struct ``(base, spans)`` of a text column: spans of the exact rules and
    all spans, in code points with the end exclusive. Null texts have none."""
    weights = train()

    @F.pandas_udf(f"base {_SPANS}, spans {_SPANS}")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [all_spans(t, weights) for t in texts]
        as_rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]
        return pd.DataFrame({"base": [as_rows(b) for b, _ in found], "spans": [as_rows(s) for _, s in found]})

    return find(text)


def redacted(text: Column) -> Column:
    """The text with every span replaced by its kind, as in ``<email>``; overlapping spans become one."""
    weights = train()

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def one(t: str | None) -> str | None:
            parts, done = [], 0
            for kind, start, end in sorted(all_spans(t, weights)[1], key=lambda s: (s[1], -s[2])):
                if start >= done:
                    parts += [t[done:start], f"<{kind}>"]
                done = max(done, end)
            return "".join(parts) + t[done:] if parts else t

        return texts.map(one, na_action="ignore")

    return redact(text)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def kind_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
