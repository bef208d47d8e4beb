"""Plain Python statements of what the document operators return, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def benchmark_leaks(docs: list[tuple], items: list[tuple], size: int = 10) -> dict:
    windows = defaultdict(set)
    for item, text in items:
        words = LETTERS.findall((text or "").translate(FOLD))
        for k in range(max(1, len(words) - size + 1) if words and item is not None else 0):
            windows[tuple(words[k : k + size])].add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in docs:
        words = LETTERS.findall((text or "").translate(FOLD))
        hit, found = set(), set()
        for k in range(len(words)):
            for n in lengths:
                if k + n <= len(words) and (ids := windows.get(tuple(words[k : k + n]))):
                    hit.update(range(k, k + n))
                    found |= ids
        out[doc] = (len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit))
    return out


def licences(docs: list[tuple]) -> dict:
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    out = {}
    for doc, text in docs:
        words = LETTERS.findall((text or "").translate(FOLD))
        places = [(k, label) for phrase, label in phrases.items() for n in [len(phrase.split())] for k in range(len(words)) if words[k : k + n] == phrase.split()]
        starts = [k for k, _ in places]
        out[doc] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    return out


def quality(docs: list[tuple]) -> dict:
    out = {}
    for doc, text in docs:
        text = text or ""
        words = SPACED.findall(text)
        lines, seen, repeated = [line for line in text.split("\n") if SPACED.search(line)], defaultdict(list), set()
        for k in range(len(words) - 4):
            seen[tuple(words[k : k + 5])].append(k)
        for starts in seen.values():
            if len(starts) > 1:
                repeated |= {k + j for k in starts for j in range(5)}
        n = len(words)
        out[doc] = (
            n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            n < 10 or 100 * len(repeated) > 20 * n,
        )
    return out


ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def secrets(docs: list[tuple]) -> dict:
    out = {}
    for doc, text in docs:
        text, spans = text or "", []
        for rank, kind, pattern, group, least in (
            (0, "assign", ASSIGN, 2, 6), (1, "access", re.compile("AKIA[A-Z0-9]+"), 0, 20), (2, "hex", re.compile("[0-9a-f]+"), 0, 24)
        ):
            spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in pattern.finditer(text) if len(m[group]) >= least]
        listed = [s for *_, s in sorted(spans)]
        out[doc] = (*[sum(s.startswith(kind) for s in listed) for kind in ("assign", "access", "hex")], sha(",".join(listed)))
    return out


def near_groups(docs: list[tuple], size: int, percent: int) -> dict:
    sets = {}
    for doc, text in docs:
        words = SPACED.findall((text or "").translate(FOLD))
        sets[doc] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {doc: doc for doc in sets}

    def find(doc):
        while group[doc] != doc:
            doc = group[doc]
        return doc

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                first, last = sorted((find(a), find(b)))
                group[last] = first
    return {doc: (len(sets[doc]), find(doc)) for doc in ids}


def without_repeats(docs: list[tuple], length: int) -> dict:
    seen, spans = defaultdict(int), {}
    texts = {doc: (text or "").encode() for doc, text in docs}
    for body in texts.values():
        for k in range(len(body) - length + 1):
            seen[body[k : k + length]] += 1
    out = {}
    for doc, body in texts.items():
        gone = bytearray(len(body))
        for k in range(len(body) - length + 1):
            if seen[body[k : k + length]] > 1:
                gone[k : k + length] = b"\x01" * length
        spans = len(re.findall(rb"\x01+", gone))
        left = bytes(b for b, g in zip(body, gone) if not g)
        out[doc] = (len(body), sum(gone), spans, sha(left))
    return out


def ranked(docs: list[tuple], items: list[tuple], k: int = 10) -> list[tuple]:
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counted = [(doc, Counter(split.findall((text or "").translate(FOLD)))) for doc, text in docs]
    n = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counted:
            damp = 100 - 75 + (75 * c.total() * n) // max(1, length)
            score = 0
            for term in split.findall((text or "").translate(FOLD)):
                if c[term]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1)))
                    score += weight * ((1_000_000_000 * c[term]) // (1000 * c[term] + 8 * damp))
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return out


def divergences(docs: list[tuple], min_docs: int = 3, top: int = 200) -> list[tuple]:
    """``docs`` are (text, lang, source)."""
    split = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [tuple(v or "" for v in d) for d in docs]
    out = []
    for lang in {d[1] for d in docs}:
        counts, holding = defaultdict(Counter), Counter()
        for text, _, source in (d for d in docs if d[1] == lang):
            found = Counter(split.findall(text.translate(FOLD)))
            counts[source].update(found)
            holding.update(found.keys())
        kept = [t for t, n in holding.items() if n >= min_docs]

        def share(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 1) // (total + len(kept)) for t in kept}

        shares, overall = {s: share(c) for s, c in counts.items()}, share(sum(counts.values(), Counter()))
        for source, p in shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other) for other, q in shares.items() if other != source]
            terms = [(-((p[t] - overall[t]) ** 2 // overall[t]), t.encode(), t) for t in kept if counts[source][t] and p[t] > overall[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return out
