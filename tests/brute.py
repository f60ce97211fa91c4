"""Plain-Python statements of the analysis and ranking rules, for comparison.

Written from the rules directly: every pair of positions is visited and the
weight formula is evaluated up to distance 100, with no shortcut.
"""

from __future__ import annotations

import math
import re

from marquee.functions.stemmer import stem
from marquee.functions.text import STOP_WORDS

_WORD = re.compile(r"[^\W_]+(?:-[^\W_]+)*")
_STOP = set(STOP_WORDS)


def vector(text):
    if text is None:
        return None
    out: dict[str, list[int]] = {}
    pos = 0
    for group in _WORD.findall(text.lower()):
        tokens = [group] + (group.split("-") if "-" in group else [])
        for tok in tokens:
            pos += 1
            if tok in _STOP:
                continue
            out.setdefault(stem(tok), []).append(pos)
    return dict(sorted(out.items(), key=lambda kv: kv[0].encode()))


def score(query_text, doc_vector):
    """(score, rank_key) of one document for one query text."""
    if query_text is None:
        return None, -2
    q = set(vector(query_text))
    if not q or not doc_vector:
        return 0.0, -2
    if len(q) == 1:
        (lex,) = q
        n = len(doc_vector.get(lex, []))
        if n == 0:
            return 0.0, -2
        s = 0.0
        for j in range(1, n + 1):
            s += 0.1 / (j * j)
        s /= 1.64493406685
        return s, int(math.floor(s * 1e12 + 0.5))
    found = [lex for lex in q if lex in doc_vector]
    if len(found) < 2:
        return 1e-20, -1
    key = 0
    for i, a in enumerate(found):
        for b in found[i + 1:]:
            for p in doc_vector[a]:
                for r in doc_vector[b]:
                    d = abs(p - r)
                    w = 1.0 / (1.005 + 0.05 * math.exp(d / 1.5 - 2)) if d <= 100 else 1e-30
                    c = 0.1 * math.sqrt(w)
                    key += int(math.floor(1e12 * -math.log(1.0 - c) + 0.5))
    return max(1 - math.exp(-key / 1e12), 1e-20), key
