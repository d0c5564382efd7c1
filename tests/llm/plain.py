"""Plain single-process versions of what the operators return, to compare with."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WHITE = " \t\n\x0b\x0c\r"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    phrases = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    counts = Counter(phrases)
    repeated = {k + j for k, p in enumerate(phrases) if counts[p] > 1 for j in range(3)}
    seen, again = set(), 0
    for line in text.split("\n"):
        again += line in seen and bool(WORD.search(line))
        seen.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(repeated), failed


def without_repeated_lines(docs, min_docs=5, min_chars=40):
    """doc_id -> (lines, dropped, checksum)."""
    def key(line):
        return lower(line.strip(WHITE))

    holders = defaultdict(set)
    for doc_id, text in docs.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = {}
    for doc_id, text in docs.items():
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or doc_id == max(holders[key(x)])]
        out[doc_id] = (len(lines), len(lines) - len(left), sha("\n".join(left)))
    return out


def shingles(text, size=5):
    words = WORD.findall(lower(text))
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def near_groups(docs):
    """doc_id -> (shingles, smallest id reached), comparing all documents that share a shingle."""
    sets = {doc_id: shingles(text) for doc_id, text in docs.items()}
    firsts, same = {}, {}
    for doc_id in sorted(sets):
        same[doc_id] = firsts.setdefault(frozenset(sets[doc_id]), doc_id) if sets[doc_id] else doc_id
    holders = defaultdict(list)
    for doc_id in set(same.values()):
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    shared = Counter(pair for ids in holders.values() for pair in combinations(sorted(ids), 2))
    root = {doc_id: doc_id for doc_id in sets}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for (a, b), common in shared.items():
        if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
            one, two = sorted((top(a), top(b)))
            root[two] = one
    return {doc_id: (len(sets[doc_id]), top(same[doc_id])) for doc_id in sets}


def strong_secrets(text):
    """(counts by kind, checksum of the places)."""
    text = text or ""
    name = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word) + tail
                    for word, tail in (("password", ""), ("passwd", ""), ("secret", ""), ("token", ""), ("api", "_?[kK][eE][yY]")))
    found = [(m.start(), 0, m.end()) for m in re.finditer(rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    kinds = ("assign", "access", "hex")
    counts = Counter(kind for _, kind, _ in found)
    return tuple(counts[k] for k in range(3)), sha(",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in sorted(found)))


def leaks(docs, items, size=10):
    """doc_id -> (words, words hit, sorted item ids as text)."""
    windows = defaultdict(set)
    for item_id, text in items:
        words = ITEM_WORD.findall(lower(text))
        for k in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[k:k + size])].add(item_id)
    lengths = {len(w) for w in windows}
    out = {}
    for doc_id, text in docs.items():
        words = ITEM_WORD.findall(lower(text))
        hit, found = set(), set()
        for n in lengths:
            for k in range(len(words) - n + 1):
                if (w := tuple(words[k:k + n])) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[w]
        out[doc_id] = (len(words), len(hit), sorted(map(str, found)))
    return out


def resampled(docs, target, percent=25, seed=7):
    """doc_id -> (features, weight, score, rank) with 10,000 buckets, runs of one and two words, and 20 words at least."""
    def buckets(text):
        words = ITEM_WORD.findall(lower(text))
        return [zlib.crc32(" ".join(run).encode()) % 10_000 for n in (1, 2) for run in zip(*(words[k:] for k in range(n)))], len(words)

    source, wanted = Counter(), Counter()
    found = {doc_id: buckets(text) for doc_id, text in docs.items()}
    for runs, _ in found.values():
        source.update(runs)
    for text in target:
        wanted.update(buckets(text)[0])
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((source[b] + 1) * t_all)))

    out = {}
    for doc_id, (runs, n_words) in found.items():
        weight = sum(map(gain, runs)) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = (len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((d for d in docs if found[d][1] >= 20), key=lambda d: (-out[d][2], d))
    ranks = {d: k + 1 for k, d in enumerate(able[:percent * len(able) // 100])}
    return {d: (*x, ranks.get(d)) for d, x in out.items()}


def clustered(vectors, clusters, rounds, seed=2):
    """id -> (cluster, squared distance), and the centroids, comparing every vector with every centroid."""
    points = {k: [math.floor(256 * x) for x in v] for k, v in vectors.items()}
    first = sorted(points, key=lambda k: sha(f"{seed}:{k}"))[:clusters]
    centroids = [points[k] for k in first]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for p in points.values():
            members[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(members[k]) for x in zip(*members[k])] if k in members else c for k, c in enumerate(centroids)]
    return {k: nearest(p)[::-1] for k, p in points.items()}, centroids


def best_cosine(text, texts, templates):
    """(licence, cosine) of the template closest to the text; words that no template has weigh 1."""
    def cut(s):
        return re.findall(r"[^\W_]+", s.lower())

    known = {word for _, t in templates for word in cut(t)}

    def vector(s):
        return {word: n * (1 + math.log((1 + len(texts)) / (1 + sum(word in cut(t) for t in texts))) if word in known else 1.0)
                for word, n in Counter(cut(s)).items()}

    def cosine(a, b):
        return sum(w * b.get(word, 0) for word, w in a.items()) / (math.hypot(*a.values()) * math.hypot(*b.values()))

    return max(((name, cosine(vector(text), vector(t))) for name, t in templates), key=lambda found: found[1])
