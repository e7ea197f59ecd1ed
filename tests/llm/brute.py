"""Plain versions of the corpus operators' exact results, for small tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def secret_spans(text):
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text or "") if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return sorted(spans)


def kept_words(documents, window):
    """Words left per id when windows that start in a document with a smaller id go."""
    first = {}
    tokens = {i: WORD.findall(text or "") for i, text in documents}
    for i in sorted(tokens):
        for at in range(len(tokens[i]) - window + 1):
            first.setdefault(tuple(tokens[i][at:at + window]), i)
    out = {}
    for i, found in tokens.items():
        gone = set()
        for at in range(len(found) - window + 1):
            if first[tuple(found[at:at + window])] < i:
                gone.update(range(at, at + window))
        out[i] = (len(found), [word for at, word in enumerate(found) if at not in gone])
    return out


def fingerprint(text, shingle=4):
    tokens = WORD.findall(lower(text))
    if not tokens:
        return 0
    runs = [" ".join(tokens[i:i + shingle]) for i in range(max(len(tokens) - shingle + 1, 1))]
    ones = [0] * 64
    for run in runs:
        value = xxhash.xxh64_intdigest(run.encode(), 42)
        for bit in range(64):
            ones[bit] += value >> bit & 1
    return sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(runs))


def components(prints, distance=4):
    """Smallest linked id for each id of ``prints`` (id: fingerprint)."""
    groups = defaultdict(list)
    for i, value in prints.items():
        groups[value].append(i)
    values = np.array(list(groups), np.uint64)
    root, seen = {}, set()
    for start in range(len(values)):
        if start in seen:
            continue
        seen.add(start)
        group, open_ = [start], [start]
        while open_:
            near = np.flatnonzero(np.bitwise_count(values ^ values[open_.pop()]) <= distance)
            new = [x for x in near.tolist() if x not in seen]
            seen.update(new)
            group += new
            open_ += new
        ids = [i for x in group for i in groups[int(values[x])]]
        root.update(dict.fromkeys(ids, min(ids)))
    return root


def counts(text):
    text = text or ""
    tokens = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(tokens[i:i + 3]) for i in range(len(tokens) - 2))
    repeated = {j for i in range(len(tokens) - 2) if windows[tuple(tokens[i:i + 3])] > 1 for j in range(i, i + 3)}
    return (len(tokens), sum(map(len, tokens)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def url_parts(url):
    _, mark, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0]
    return (lower(host), re.match(r"[^?#]*", rest[len(host):])[0]) if mark else ("", "")


def unigram_scores(documents):
    """held_out, n_tokens, n_known, train_tokens and base_score per id."""
    tokens = {i: [*WORD.findall(lower(text)), None] for i, text in documents}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in tokens}
    seen = Counter(word for i, found in tokens.items() if not held_out[i] for word in found)
    total, kinds = sum(seen.values()), len(seen)
    return {i: (held_out[i], len(found), sum(word in seen for word in found), total,
                float(sum(np.log10((seen[word] + 1) / (total + kinds + 1)) for word in found)))
            for i, found in tokens.items()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def mix_targets(sizes, repeats=3):
    """Words to take per source: weights 1, 2, 3 in turn by code point, null last, none above ``repeats`` times its size."""
    order = sorted(sizes, key=lambda name: (name is None, [ord(letter) for letter in name or ""]))
    weights = {name: i % 3 + 1 for i, name in enumerate(order)}
    targets, left, free = {}, sum(sizes.values()), set(order)
    while free:
        weight = sum(weights[name] for name in free)
        shares = {name: left * weights[name] / weight for name in free}
        above = {name for name in free if shares[name] > repeats * sizes[name]}
        if not above:
            return targets | shares
        targets |= {name: repeats * sizes[name] for name in above}
        left -= sum(targets[name] for name in above)
        free -= above
    return targets
