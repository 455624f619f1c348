"""Modified Kneser-Ney model over the characters of words, held in sorted hash arrays.

A word is read with blanks before it and one blank after it, so its log probability depends on the word alone
and is computed once for each distinct word.
"""

from __future__ import annotations

import numpy as np

ORDER = 5
GAP = " " * ORDER
BASE = np.uint64(0x9E3779B97F4A7C15)
CHARACTERS = 150_000  # assigned code points that share the mass of unseen characters


def character_positions(words: list[str], gap: str = GAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the padded words, positions of the characters to predict, and the word of each position."""
    chars = np.frombuffer((gap + gap.join(words) + gap).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = chars != 32
    predicted = np.flatnonzero(inside | np.concatenate([[False], inside[:-1]]))
    ends = np.cumsum(~inside[predicted])
    return chars, predicted, ends - ~inside[predicted]


def gram_hashes(chars: np.ndarray, order: int = ORDER) -> list[np.ndarray]:
    """For n from 1 to ``order``: the hash of the n characters that end at each position."""
    value = chars.astype(np.uint64) + np.uint64(1)
    out = [value * BASE]
    for n in range(1, order):
        earlier = np.concatenate([np.ones(n, np.uint64), value[:-n]])[: len(value)]
        out.append((out[-1] + earlier) * BASE)
    return out


def count_grams(words: list[str], counts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Distinct ORDER-grams of the words, with their weighted counts."""
    if not words:
        return [], np.array([], np.int64)
    chars, at, word = character_positions(words)
    _, first, which = np.unique(gram_hashes(chars)[-1][at], return_index=True, return_inverse=True)
    total = np.bincount(which, counts[word]).astype(np.int64)
    grams = np.lib.stride_tricks.sliding_window_view(chars, ORDER)[at[first] - ORDER + 1]
    text = np.ascontiguousarray(grams).tobytes().decode("utf-32-le", "surrogatepass")
    return [text[i : i + ORDER] for i in range(0, len(text), ORDER)], total


class CharModel:
    """Log probabilities and back-off weights by n-gram hash, sorted, for each order."""

    def __init__(self, grams: list[str], counts: np.ndarray):
        chars = np.frombuffer("".join(grams).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, ORDER)
        self.keys, self.log_p, self.back_off = [], [], []
        tables = []
        count = np.asarray(counts, float)
        for n in range(ORDER, 0, -1):
            key = gram_hashes(chars.reshape(-1))[n - 1].reshape(-1, ORDER)[:, -1]
            if n < ORDER:  # lower orders count how many characters precede an n-gram; word starts keep their counts
                key, first, which = np.unique(key, return_index=True, return_inverse=True)
                start = chars[first, ORDER - n] == 32
                count = np.where(start, np.bincount(which, count), np.bincount(which))
                chars = chars[first]
            tables.append((n, chars, key, count))
        lower = None
        for n, chars, key, count in reversed(tables):
            lower = self._add(n, chars, key, count, lower)

    def _add(self, n, chars, key, count, lower):
        seen = np.array([(count == c).sum() for c in range(1, 5)], float)
        share = seen[0] / (seen[0] + 2 * seen[1]) if seen[0] and seen[1] else 0.5
        discounts = [max(0.1, min(c, c - (c + 1) * share * seen[c] / seen[c - 1])) if seen[c - 1] else 0.5 * c for c in (1, 2, 3)]
        off = np.minimum(np.select([count <= 1, count <= 2], discounts[:2], discounts[2]), count)
        if n > 1:
            context = gram_hashes(chars.reshape(-1))[n - 2].reshape(-1, ORDER)[:, -2]
        else:
            context = np.zeros(len(key), np.uint64)
        contexts, which = np.unique(context, return_inverse=True)
        total, left = np.bincount(which, count), np.bincount(which, off)
        gamma = left / total
        if n > 1:
            keys, probabilities = lower
            shorter = gram_hashes(chars.reshape(-1))[n - 2].reshape(-1, ORDER)[:, -1]
            below = probabilities[np.searchsorted(keys, shorter)]
            weights = np.zeros(len(self.keys[-1]), np.float32)
            place = np.searchsorted(self.keys[-1], contexts)
            hit = self.keys[-1][np.minimum(place, len(weights) - 1)] == contexts
            weights[place[hit]] = np.log(gamma[hit])
            self.back_off.append(weights)
        else:
            below, self.unseen = 1 / CHARACTERS, float(np.log(gamma[0] / CHARACTERS)) if len(gamma) else -12.0
        p = (count - off) / total[which] + gamma[which] * below
        order = np.argsort(key)
        self.keys.append(key[order])
        self.log_p.append(np.log(p[order]).astype(np.float32))
        return key[order], p[order]

    def score(self, words: list[str]) -> np.ndarray:
        """The natural log probability of each word with its end."""
        if not words:
            return np.array([])
        chars, at, word = character_positions(words)
        hashes = gram_hashes(chars)
        value, open_ = np.zeros(len(at)), np.arange(len(at))
        for n in range(ORDER, 0, -1):
            keys = self.keys[n - 1]
            wanted = hashes[n - 1][at[open_]]
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[place] == wanted if len(keys) else np.zeros(len(wanted), bool)
            value[open_[hit]] += self.log_p[n - 1][place[hit]]
            open_ = open_[~hit]
            if n > 1 and len(open_):
                before = hashes[n - 2][at[open_] - 1]
                keys = self.keys[n - 2]
                place = np.minimum(np.searchsorted(keys, before), len(keys) - 1)
                value[open_] += np.where(keys[place] == before, self.back_off[n - 2][place], 0) if len(keys) else 0
        value[open_] += self.unseen
        return np.bincount(word, value, len(words))
