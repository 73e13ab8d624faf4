"""Plain Python versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import heapq
import re

import xxhash

WS = " \t\n\x0b\f\r"


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def simhash(text, size=3):
    w = words(lower(text))
    grams = [" ".join(w[i:i + size]) for i in range(len(w) - size + 1)] or ([" ".join(w)] if w else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, most=2):
    """Smallest id reachable over links of at most ``most`` bits; prints: [(id, fingerprint)]."""
    root = {i: i for i, _ in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for n, (i, a) in enumerate(prints):
        for j, b in prints[:n]:
            if (a ^ b).bit_count() <= most and find(i) != find(j):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: find(i) for i, _ in prints}


def dedup_lines(docs, min_chars=10):
    """{id: (lines, dropped, kept text)} for [(id, text)]."""
    key = lambda line: lower(line.strip(WS))
    first, seen = {}, {}
    for i, text in docs:
        for line in (text or "").split("\n"):
            k = key(line)
            if len(k) >= min_chars:
                first[k] = min(first.get(k, i), i)
                seen.setdefault(k, set()).add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(seen.get(key(x), ())) < 2 or first[key(x)] == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def luhn(digits):
    odd = [int(c) for c in digits[::-1][::2]]
    even = [sum(divmod(2 * int(c), 10)) for c in digits[::-1][1::2]]
    return (sum(odd) + sum(even)) % 10 == 0


def base_spans(text):
    """Base spans of personal data, by the plain patterns."""
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+",
         lambda m: 12 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    found = [(m.start(), k, m.end(), name) for k, (name, p, ok) in enumerate(patterns)
             for m in re.finditer(p, text or "") if ok(m[0])]
    return [(name, start, end) for start, _, end, name in sorted(found)]


def digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def repair_conversation(rows):
    """Faults, cost, edits and digest of one conversation's (turn, role, text) rows, by best-first search."""
    following = {0: 2, 1: 2, 2: 3, 3: 2}
    keeps = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
    names = {2: "user", 3: "assistant"}
    rows = [(t, r or "", x or "") for t, r, x in rows]
    faults = []
    for i, (_, role, text) in enumerate(rows):
        seen = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not seen else "duplicate" if (role, text) in [r[1:] for r in rows[:i]]
                      else "truncated" if seen[-1] not in ".!?" else None)
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            break
        if (i, state) in done:
            continue
        done.add((i, state))
        heapq.heappush(heap, (cost + 5, audit + "I", i, following[state]))
        if i < len(rows):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state))
            if faults[i] not in ("blank", "duplicate"):
                stay = cost + (5 if faults[i] else 0)
                heapq.heappush(heap, (stay + 1, audit + "R", i + 1, following[state]))
                if (state, rows[i][1][:1]) in keeps:
                    heapq.heappush(heap, (stay, audit + "K", i + 1, keeps[state, rows[i][1][:1]]))
    lines, i, state = [], 0, 0
    for letter in audit:
        role, text = ("", "") if letter == "I" else rows[i][1:]
        i += letter != "I"
        if letter != "D":
            state = keeps[state, role[:1]] if letter == "K" else following[state]
            lines.append(f"{role if letter == 'K' else names[state]}:{text}")
    turns = {t for t, *_ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())
