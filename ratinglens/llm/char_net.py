"""A small character convolutional network in NumPy that rates whether a string is a secret.

A window shows a stretch of the string and its surroundings.  Each character is
embedded together with a flag for lying inside the string.  The greatest output of each
filter, and its mean over the string, feed a logistic output.  Outputs are calibrated
to probabilities on held-out findings.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BEFORE, INSIDE, AFTER = 24, 48, 8
LENGTH = BEFORE + INSIDE + AFTER
WIDTH, FILTERS, EMBEDDING = 5, 24, 10
OTHER_CHAR = 1


def windows_of(text: str, start: int, end: int) -> list[tuple[str, int, int]]:
    """Windows (characters, where the string begins, where it ends) that together cover the whole string."""
    return [(text[max(0, at - BEFORE):min(end, at + INSIDE) + AFTER], min(at, BEFORE),
             min(at, BEFORE) + min(end - at, INSIDE)) for at in range(start, end, INSIDE)]


def encode(windows: list[tuple[str, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes (0 pads, 1 is any character beyond ASCII) and the flag for being inside the string."""
    chars, inside = np.zeros((len(windows), LENGTH), np.int64), np.zeros((len(windows), LENGTH), np.float32)
    for row, (window, start, end) in enumerate(windows):
        codes = np.frombuffer(window.encode("utf-32-le", "replace"), "<u4")
        chars[row, :len(codes)] = np.where(codes < 128, np.maximum(codes, 2), OTHER_CHAR)
        inside[row, start:end] = 1
    return chars, inside


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class CharNet:
    """Weights, and the calibration ``probability = sigmoid(slope * output + shift)``."""

    embedding: np.ndarray
    kernel: np.ndarray
    kernel_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = field(default=1.0)

    @classmethod
    def new(cls, rng: np.random.Generator) -> CharNet:
        fan_in = WIDTH * (EMBEDDING + 1)
        return cls(*(weights.astype(np.float32) for weights in (
            rng.normal(0, 0.5, (128, EMBEDDING)), rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, FILTERS)),
            np.zeros(FILTERS), rng.normal(0, FILTERS ** -0.5, 2 * FILTERS), np.zeros(1))))

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.kernel, self.kernel_bias, self.output, self.output_bias]

    def _forward(self, chars: np.ndarray, inside: np.ndarray) -> tuple:
        seen = np.concatenate([self.embedding[chars], inside[:, :, None]], 2)
        patches = np.concatenate([seen[:, k:LENGTH - WIDTH + 1 + k] for k in range(WIDTH)], 2)
        maps = patches.reshape(-1, len(self.kernel)) @ self.kernel + self.kernel_bias
        maps = np.maximum(maps, 0).reshape(len(chars), -1, FILTERS)
        share = inside[:, WIDTH // 2:LENGTH - WIDTH // 2]
        share = share / np.maximum(share.sum(1, keepdims=True), 1)
        pooled = np.concatenate([maps.max(1), (share[:, None] @ maps)[:, 0]], 1)
        return patches, maps, share, pooled, pooled @ self.output + self.output_bias[0]

    def gradients(self, chars: np.ndarray, inside: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        patches, maps, share, pooled, out = self._forward(chars, inside)
        error = ((_sigmoid(out) - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.output
        map_error = share[:, :, None] * back[:, None, FILTERS:]
        rows, filters = np.arange(len(labels))[:, None], np.arange(FILTERS)
        map_error[rows, maps.argmax(1), filters] += back[:, :FILTERS]
        map_error = (map_error * (maps > 0)).reshape(-1, FILTERS)
        kernel = patches.reshape(len(map_error), -1).T @ map_error
        patch_error = (map_error @ self.kernel.T).reshape(*maps.shape[:2], WIDTH, EMBEDDING + 1)
        char_error = np.zeros((*chars.shape, EMBEDDING), np.float32)
        for k in range(WIDTH):
            char_error[:, k:LENGTH - WIDTH + 1 + k] += patch_error[:, :, k, :EMBEDDING]
        embedding = np.eye(len(self.embedding), dtype=np.float32)[chars.ravel()].T @ char_error.reshape(-1, EMBEDDING)
        return [embedding, kernel, map_error.sum(0), pooled.T @ error, error.sum(keepdims=True)]

    def outputs(self, windows: list[tuple[str, int, int]]) -> np.ndarray:
        parts = [self._forward(*encode(windows[i:i + 512]))[-1] for i in range(0, len(windows), 512)]
        return np.concatenate(parts) if parts else np.empty(0)

    def probabilities(self, windows: list[tuple[str, int, int]]) -> np.ndarray:
        return _sigmoid(self.slope * self.outputs(windows) + self.shift)


def fit(net: CharNet, windows: list, labels: np.ndarray, rng: np.random.Generator,
        steps: int = 400, batch: int = 128, rate: float = 0.01) -> None:
    """Adam on batches that hold as many positive as negative windows."""
    chars, inside = encode(windows)
    groups = np.flatnonzero(labels == 1), np.flatnonzero(labels == 0)
    mean, square = ([np.zeros_like(w) for w in net.weights()] for _ in range(2))
    for step in range(1, steps + 1):
        at = np.concatenate([rng.choice(g, batch // 2) for g in groups])
        for w, g, m, s in zip(net.weights(), net.gradients(chars[at], inside[at], labels[at]), mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)


def calibrate(net: CharNet, windows: list, labels: np.ndarray, min_recall: float) -> None:
    """Fit slope and shift to held-out labels, then set the highest threshold that keeps ``min_recall``.

    Labels are smoothed, so perfectly separated outputs still give finite
    weights; every step uses an upper bound of the curvature and so never overshoots.
    """
    out = net.outputs(windows)
    features = np.stack([out, np.ones_like(out)], 1)
    n_secrets, n_others = labels.sum(), (1 - labels).sum()
    target = np.where(labels == 1, (n_secrets + 1) / (n_secrets + 2), 1 / (n_others + 2))
    weights = np.zeros(2)
    bound = features.T @ features / 4 + 1e-6 * np.eye(2)
    for _ in range(1000):
        weights -= np.linalg.solve(bound, features.T @ (_sigmoid(features @ weights) - target))
    net.slope, net.shift = map(float, weights)
    kept = np.sort(net.probabilities([w for w, y in zip(windows, labels, strict=True) if y == 1]))
    net.threshold = float(kept[int((1 - min_recall) * len(kept))])
