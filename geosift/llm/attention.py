"""A small causal self-attention language model over subword ids, in numpy.

The next subword is predicted in two steps: attention over a window of subwords
tells its class, and the subword before it tells which one of the class it is.
Both steps are proper distributions, so the sum of their logarithms is the
log-probability of a text.  What depends on two neighbours alone comes from counts
over the corpus; the attention layer learns what the window adds to that.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

NEG = np.float32(-1e9)


class Vocabulary:
    """The subwords that the model tells apart, their classes, and what corpus counts say about neighbours.

    ``symbol`` numbers subwords from the most frequent on; all from ``symbols`` - 1 on share the last number, in
    proportion to their counts (``rare``).  Classes have about equal shares of the corpus, and keep subwords that
    begin a word apart from others.  ``inner[a, b]`` is the log-chance of b within its class after a, and
    ``outer[a, c]`` that of class c after a.
    """

    def __init__(self, counts: np.ndarray, spaced: np.ndarray, symbols: int = 1024, classes: int = 64):
        order = np.argsort(-counts, kind="stable")
        self.symbol = np.full(len(counts), symbols - 1, np.int16)
        self.symbol[order[:symbols - 1]] = np.arange(symbols - 1)
        share = counts + 1.0
        self.rare = np.zeros(len(counts), np.float32)
        self.rare[order[symbols - 1:]] = np.log(share[order[symbols - 1:]] / share[order[symbols - 1:]].sum())
        mass = np.bincount(self.symbol, share, symbols)
        begins = np.append(spaced[order[:symbols - 1]], 0).astype(bool)
        self.of = np.empty(symbols, np.int64)
        for side in (0, 1):
            at = np.flatnonzero(begins == side)
            below = np.cumsum(mass[at]) - mass[at]
            self.of[at] = side * (classes // 2) + np.minimum(below / max(mass[at].sum(), 1) * (classes // 2), classes // 2 - 1)
        self.mass, self.classes = mass / mass.sum(), classes

    def with_pairs(self, pairs: np.ndarray, prior: float = 100.0) -> Vocabulary:
        """Take in counts of neighbouring symbols, each row smoothed by ``prior`` draws from the whole corpus."""
        chance = (pairs + prior * self.mass) / (pairs.sum(1, keepdims=True) + prior)
        by_class = chance @ np.eye(self.classes)[self.of]
        self.outer = np.log(np.maximum(by_class, 1e-30)).astype(np.float32)
        self.inner = (np.log(chance) - np.log(np.maximum(by_class, 1e-30))[:, self.of]).astype(np.float32)
        return self


def new_model(vocabulary: Vocabulary, width: int = 16, window: int = 32, seed: int = 0) -> dict[str, np.ndarray]:
    """Starting weights: the attention layer adds nothing yet to what the last subword tells."""
    rng, symbols = np.random.default_rng(seed), len(vocabulary.mass)
    small = lambda *shape: (0.1 * rng.standard_normal(shape)).astype(np.float32)
    return {"query": small(symbols, width), "key": small(symbols, width), "value": small(symbols, width),
            "near": np.zeros(window, np.float32), "out": np.zeros((width, vocabulary.classes), np.float32)}


def attend(m: dict[str, np.ndarray], seen: np.ndarray, skip: int = 0) -> tuple[np.ndarray, ...]:
    """Attention of the places from ``skip`` on over windows of symbols (windows x places).

    Gives queries, keys, values with a one behind each, raw weights, their sums, and hidden states.  No place sees
    later ones.  The weights of a place are its raw weights divided by their sum.
    """
    n = seen.shape[1]
    back = np.arange(skip, n)[:, None] - np.arange(n)
    query, key = m["query"].take(seen[:, skip:], 0), m["key"].take(seen, 0)
    value = np.concatenate([m["value"], np.ones((len(m["value"]), 1), np.float32)], axis=1).take(seen, 0)
    weights = query @ key.transpose(0, 2, 1)
    weights += np.where(back >= 0, m["near"][np.maximum(back, 0)], NEG)
    np.exp(weights, out=weights)
    found = weights @ value
    return query, key, value, weights, found[..., -1:], found[..., :-1] / found[..., -1:]


def bounded(m: dict[str, np.ndarray], most: float = 40.0) -> dict[str, np.ndarray]:
    """The model with queries and keys short enough that no attention weight overflows."""
    longest = lambda w: float(np.sqrt((w * w).sum(1).max()))
    shrink = min(1.0, (most / max(longest(m["query"]) * longest(m["key"]), 1e-9)) ** 0.5)
    return m | {"query": m["query"] * np.float32(shrink), "key": m["key"] * np.float32(shrink), "near": np.clip(m["near"], -most, most)}


def log_chances(m: dict[str, np.ndarray], v: Vocabulary, seen: np.ndarray, following: np.ndarray, skip: int) -> np.ndarray:
    """Log-probability of each place's following symbol, from place ``skip`` of the windows on."""
    hidden = attend(m, seen, skip)[-1].reshape(-1, m["out"].shape[0])
    last, following = seen[:, skip:].ravel(), following[:, skip:].ravel()
    logits = hidden @ m["out"]
    logits += v.outer.take(last, 0)
    chosen = logits[np.arange(len(logits)), v.of[following]]
    return (chosen - np.log(np.exp(logits, out=logits) @ np.ones(v.classes, np.float32)) + v.inner[last, following]).reshape(len(seen), -1)


def gradients(m: dict[str, np.ndarray], v: Vocabulary, seen: np.ndarray, following: np.ndarray,
              real: np.ndarray, skip: int = 0) -> dict[str, np.ndarray]:
    """Slopes of the mean negative log-probability over the places that are ``real``, none of them before ``skip``.

    Chances and weights stay unnormalised; their sums divide the narrow arrays that come of them.
    """
    query, key, value, weights, sums, hidden = attend(m, seen, skip)
    (size, width), flat = m["query"].shape, hidden.reshape(-1, m["query"].shape[1])
    chances = flat @ m["out"]
    if max(chances.max(initial=0), -chances.min(initial=0)) > 60:  # exp would overflow
        chances -= chances.max(1, keepdims=True)
    chances += v.outer.take(seen[:, skip:].ravel(), 0)
    np.exp(chances, out=chances)
    total = chances @ np.ones(v.classes, np.float32)
    chances[np.arange(len(total)), v.of.take(following[:, skip:].ravel())] -= total
    share = (real[:, skip:].ravel() / (total * max(1, real.sum()))).astype(np.float32)[:, None]
    to_found = np.empty((*hidden.shape[:2], width + 1), np.float32)
    np.divide((chances @ m["out"].T * share).reshape(hidden.shape), sums, out=to_found[..., :-1])
    np.negative(np.einsum("ijk,ijk->ij", to_found[..., :-1], hidden), out=to_found[..., -1])
    to_scores = to_found @ value.transpose(0, 2, 1)
    to_scores *= weights
    places = np.arange(size * width).reshape(size, width).take(seen, 0)
    spread = lambda at, x: np.bincount(at.ravel(), x.ravel(), size * width).reshape(size, width)
    back = np.maximum(np.arange(skip, seen.shape[1])[:, None] - np.arange(seen.shape[1]), 0)  # later places weigh nothing
    return {"query": spread(places[:, skip:], to_scores @ key), "key": spread(places, to_scores.transpose(0, 2, 1) @ query),
            "value": spread(places, weights.transpose(0, 2, 1) @ to_found[..., :-1]),
            "near": np.bincount(back.ravel(), to_scores.sum(0).ravel(), len(m["near"])),
            "out": (flat * share).T @ chances}


def windows(symbols: np.ndarray, start: int, window: int, overlap: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over a text: the symbol each place sees last, and the one that follows.

    The first ``overlap`` places of a window only give context.  ``start`` marks stand before the text and
    behind it, so that every symbol of the text is scored in exactly one window.
    """
    step = window - overlap
    n = -(-len(symbols) // step)
    line = np.full(overlap + n * step + 1, start, np.int64)
    line[overlap + 1:overlap + 1 + len(symbols)] = symbols
    at = np.arange(n)[:, None] * step + np.arange(window)
    return line[at], line[at + 1]


def shaped(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The arrays of a model, as views of all its weights in one row."""
    ends = np.cumsum([w.size for w in like.values()])
    return {k: part.reshape(w.shape) for (k, w), part in zip(like.items(), np.split(flat, ends[:-1]))}


def train(m: dict[str, np.ndarray], v: Vocabulary, parts: Iterable[list[np.ndarray]], overlap: int = 8, batch: int = 64,
          rate: float = 0.01, seed: int = 0) -> dict[str, np.ndarray]:
    """One pass of Adam over the windows of texts, given as subword ids that end with the end mark.

    The texts come in ``parts``, of which one at a time is held; windows are shuffled within a part.
    """
    stride, rng, step = len(m["near"]) - overlap, np.random.default_rng(seed), 0
    flat = np.concatenate([w.ravel() for w in m.values()])
    m, first, second, change = shaped(flat, m), np.zeros_like(flat), np.zeros_like(flat), np.empty_like(flat)
    for texts in parts:
        cut = [windows(v.symbol[t], v.symbol[t[-1]], len(m["near"]), overlap) for t in texts]
        seen, following = (np.concatenate(x) for x in zip(*cut))
        real = np.concatenate([np.arange(len(c[0]))[:, None] * stride + np.arange(-overlap, stride) < len(t) for t, c in zip(texts, cut)])
        real[:, :overlap] = False
        order = rng.permutation(len(seen))
        for step, at in enumerate(range(0, len(order), batch), step + 1):
            chosen = order[at:at + batch]
            found = gradients(m, v, seen[chosen], following[chosen], real[chosen], overlap)
            slope = np.concatenate([found[k].ravel() for k in m], dtype=np.float32, casting="same_kind")
            first *= 0.9
            first += np.multiply(slope, 0.1, out=change)
            second *= 0.99
            slope *= slope
            second += np.multiply(slope, 0.01, out=change)
            even = (1 - 0.99**step) ** 0.5
            np.sqrt(second, out=change)
            change += 1e-8 * even
            np.divide(first, change, out=change)
            change *= rate * even / (1 - 0.9**step)
            flat -= change
    return bounded(m)


def score(m: dict[str, np.ndarray], v: Vocabulary, texts: list[np.ndarray], overlap: int = 8, rows: int = 512) -> np.ndarray:
    """The natural log-probability of each text, given as subword ids that end with the end mark.

    Windows of all texts are scored together, about ``rows`` at a time.
    """
    step, out, held = len(m["near"]) - overlap, np.array([v.rare[t].sum(dtype=np.float64) for t in texts]), []

    def flush() -> None:
        owner, left, seen, following = (np.concatenate(x) for x in zip(*held))
        chances = log_chances(m, v, seen, following, overlap) * (np.arange(step) < left[:, None])
        out[:] += np.bincount(owner, chances.sum(1, dtype=np.float64), len(out))
        held.clear()

    for i, text in enumerate(texts):
        seen, following = windows(v.symbol[text], v.symbol[text[-1]], step + overlap, overlap)
        left = len(text) - np.arange(len(seen)) * step
        for a in range(0, len(seen), rows):
            part = slice(a, a + rows)
            held.append((np.full(len(seen[part]), i), left[part], seen[part], following[part]))
            if sum(len(h[0]) for h in held) >= rows:
                flush()
    if held:
        flush()
    return out
