"""Plain single-machine versions of the text operators, to compare results with."""

from __future__ import annotations

import re
from collections import Counter

import xxhash

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
NOTICE = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def fingerprint(text, shingle=3):
    words = SPACED.findall(lower_ascii(text))
    runs = [" ".join(words[i:i + shingle]) for i in range(len(words) - shingle + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, links):
    """Smallest id reachable from each id."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def overlap(text, items, window=10):
    """Word count, hit words and items of a text."""
    words, hit, found = NOTICE.findall(lower_ascii(text)), set(), set()
    for item, other in items:
        wanted = NOTICE.findall(lower_ascii(other))
        size = min(window, len(wanted))
        for k in range(len(wanted) - size + 1) if size else []:
            for i in range(len(words) - size + 1):
                if words[i:i + size] == wanted[k:k + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def counts(text):
    """Words, their characters, signs, repeated lines, words in repeated runs of three."""
    words = SPACED.findall(text or "")
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if SPACED.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def repeated_lines(rows, similarity=0.8, shingle=5):
    """Line numbers to remove per id, for distinct ids."""
    seen, out = [], {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        out[key] = []
        for i, line in enumerate((text or "").split("\n")):
            words = SPACED.findall(line)
            if words:
                runs = {tuple(words[k:k + shingle]) for k in range(len(words) - shingle + 1)} or {tuple(words)}
                if any(len(runs & s) >= similarity * len(runs | s) - 1e-9 for s in seen):
                    out[key].append(i)
                seen.append(runs)
    return out


def line_links(rows, similarity=0.8, shingle=5):
    """Links of its lines to different lines, and the smallest linked id, per distinct id."""
    held = {}
    for key, text in rows:
        held[key] = []
        for words in map(SPACED.findall, (text or "").split("\n")):
            if words:
                held[key].append(frozenset(tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))))
    owners = {}
    for key, sets in held.items():
        for s in sets:
            owners.setdefault(s, []).append(key)
    near = {s: [o for o in owners if o != s and len(o & s) >= similarity * len(o | s) - 1e-9] for s in owners}
    found = groups(held, [(owners[s][0], k) for s in owners for o in [s, *near[s]] for k in owners[o]])
    return {key: (sum(len(near[s]) for s in sets), found[key]) for key, sets in held.items()}


def quoted_share(text, notice, slack=8, run=4):
    """Share of a notice's word runs that stand in order in a text, with at most ``slack`` words put in or left out."""
    words, wanted = NOTICE.findall(lower_ascii(text)), NOTICE.findall(lower_ascii(notice))
    size, best = len(wanted) - run + 1, 0
    met = [(i, o) for i in range(len(words) - run + 1) for o in range(size) if words[i:i + run] == wanted[o:o + run]]
    for first in {i - o for i, o in met}:
        series = []
        for i, o in sorted(m for m in met if first <= m[0] - m[1] <= first + slack):
            series.append((i, o, 1 + max((n for j, p, n in series if j < i and p < o), default=0)))
        best = max(best, *(n for _, _, n in series))
    return best / size
