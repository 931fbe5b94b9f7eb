"""A small convolutional text classifier, trained and applied in numpy.

Symbols (bytes or word hashes) are embedded, filters of several widths slide
over them, each filter's highest response in a text is kept, and a softmax
layer turns those maxima into class probabilities.

Many texts are handled at once as one long row of symbols, each followed by
``pad`` symbols so that no filter sees two texts.  A symbol may hash into
several embedding tables whose rows add up; two symbols that collide in one
table then still differ in the other.
"""

from __future__ import annotations

import numpy as np


class ConvNet:
    def __init__(self, vocabulary: int, classes: int, widths=(1, 2, 3), filters: int = 8, dim: int = 8,
                 tables: int = 1, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.widths, self.filters, self.pad = widths, filters, max(widths) - 1
        taps = sum(widths) * filters
        self.p = {
            "embed": draw.normal(0, 0.1, (tables, vocabulary, dim)).astype(np.float32),
            "conv": draw.normal(0, 0.5, (dim, taps)).astype(np.float32),
            "bias": np.zeros(len(widths) * filters, np.float32),
            "out": draw.normal(0, 0.3, (len(widths) * filters, classes)).astype(np.float32),
            "out_bias": np.zeros(classes, np.float32),
        }
        self.projected: np.ndarray | None = None

    def responses(self, taps: np.ndarray) -> np.ndarray:
        """Filter responses at each position, from each symbol's part in each filter's taps."""
        f, n, at, out = self.filters, len(taps) - self.pad, 0, []
        for w in self.widths:
            part = taps[:n, at:at + f].copy()
            for k in range(1, w):
                part += taps[k:n + k, at + k * f:at + (k + 1) * f]
            out.append(part)
            at += w * f
        return np.concatenate(out, axis=1)

    def finish(self) -> None:
        """Prepare for scoring: a symbol's part in every tap becomes a table row."""
        self.projected = np.stack([e @ self.p["conv"] for e in self.p["embed"]])

    def features(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each text's highest response per filter.  ``symbols`` has a row per table."""
        taps = self.projected[0][symbols[0]]
        for table, s in zip(self.projected[1:], symbols[1:]):
            taps += table[s]
        r = self.responses(taps)
        borders = np.column_stack([starts, self.ends(starts, len(r))]).ravel()[:-1]
        return np.maximum.reduceat(r, borders, axis=0)[::2]

    def ends(self, starts: np.ndarray, n: int) -> np.ndarray:
        """Where each text's own positions end and its padding begins."""
        return np.append(starts[1:] - self.pad, n)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = np.maximum(features + self.p["bias"], 0) @ self.p["out"] + self.p["out_bias"]
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def join(self, texts: list[np.ndarray], pad_symbol: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """One row of symbols (per table) from (tables, length) arrays, and where each text starts.

        Every text needs one symbol at least.
        """
        tail = np.full((len(self.p["embed"]), self.pad), pad_symbol, np.int64)
        parts = [x for t in texts for x in (t, tail)]
        starts = np.cumsum([0] + [t.shape[1] + self.pad for t in texts[:-1]])
        return np.concatenate(parts, axis=1), starts

    def train(self, texts: list[np.ndarray], labels: np.ndarray, epochs: int, batch: int = 64,
              rate: float = 0.01, drop: float = 0.0, pad_symbol: int = 0, seed: int = 11) -> None:
        """Adam on the cross entropy; ``drop`` is the share of symbols blanked out in each step."""
        draw = np.random.default_rng(seed)
        p, f = self.p, self.filters
        first = {k: np.zeros_like(v) for k, v in p.items()}
        second = {k: np.zeros_like(v) for k, v in p.items()}
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(texts))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                symbols, starts = self.join([texts[i] for i in chosen], pad_symbol)
                if drop:
                    symbols = np.where(draw.random(symbols.shape[1]) < drop, pad_symbol, symbols)
                embedded = sum(p["embed"][t][s] for t, s in enumerate(symbols))
                r = self.responses(embedded @ p["conv"])
                best = np.stack([a + r[a:z].argmax(axis=0) for a, z in zip(starts, self.ends(starts, len(r)))])
                pre = np.take_along_axis(r, best, axis=0) + p["bias"]
                hidden = np.maximum(pre, 0)
                z = hidden @ p["out"] + p["out_bias"]
                e = np.exp(z - z.max(axis=1, keepdims=True))
                dz = e / e.sum(axis=1, keepdims=True)
                dz[np.arange(len(chosen)), labels[chosen]] -= 1
                dz = (dz / len(chosen)).astype(np.float32)
                dpre = (dz @ p["out"].T) * (pre > 0)
                grads = {"out": hidden.T @ dz, "out_bias": dz.sum(0), "bias": dpre.sum(0),
                         "conv": np.zeros_like(p["conv"])}
                rows, moves, tap = [], [], 0
                for w, width in enumerate(self.widths):
                    mine = slice(w * f, (w + 1) * f)
                    for k in range(width):
                        where, cols = best[:, mine] + k, slice(tap, tap + f)
                        grads["conv"][:, cols] += np.einsum("bfd,bf->df", embedded[where], dpre[:, mine])
                        rows.append(where.ravel())
                        moves.append((dpre[:, mine, None] * p["conv"][:, cols].T[None]).reshape(-1, p["conv"].shape[0]))
                        tap += f
                rows, moves = np.concatenate(rows), np.concatenate(moves)
                step += 1
                scale = rate * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                for k, g in grads.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    p[k] -= scale * first[k] / (np.sqrt(second[k]) + 1e-8)
                for t, s in enumerate(symbols):
                    touched, inverse = np.unique(s[rows], return_inverse=True)
                    g = np.zeros((len(touched), moves.shape[1]), np.float32)
                    np.add.at(g, inverse, moves)
                    m, v = first["embed"][t], second["embed"][t]
                    m[touched] += 0.1 * (g - m[touched])
                    v[touched] += 0.001 * (g * g - v[touched])
                    p["embed"][t][touched] -= scale * m[touched] / (np.sqrt(v[touched]) + 1e-8)
        self.finish()
