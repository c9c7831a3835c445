"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix upper bidiagonal. Its squared singular
values come from the differential quotient-difference algorithm with shifts
(dqds), which only adds, multiplies and divides positive numbers and so keeps
small values as accurate as large ones. Each vector comes from a twisted
factorisation: one sweep from the top, one from the bottom, joined where they
fit best.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny
#: Vectors whose squared values lie closer than this, relatively, are made orthogonal explicitly.
CLUSTER = 1e-3


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector v for which x - 2 v (v.x) has zeros below its first entry."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size > 0 else v


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and V, where matrix = U B V' with U and V orthogonal."""
    a = matrix.astype(float).copy()
    n = len(a)
    v = np.eye(n)
    for k in range(n):
        h = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(h, h @ a[k:, k:])
        if k + 2 < n:
            h = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ h, h)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ h, h)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _lower_bound(q: np.ndarray, e: np.ndarray) -> float:
    """A shift that does not exceed the smallest squared singular value."""
    if not q.all():
        return 0.0
    total, column = 0.0, 1.0
    for i in range(len(q)):
        total += column / q[i]
        if i < len(e):
            column = 1 + e[i] / q[i] * column
    return (1 - 8 * EPS) / total if np.isfinite(total) else 0.0


def _shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds transformation, or None if the shift was too large."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def squared_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values, largest first, from the squares of the two diagonals."""
    found, parts = [], [(q, e, 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS * EPS * (moved + np.minimum(q[:-1], q[1:])) + TINY)
            if len(small):
                cut = small[-1] + 1
                parts.append((q[:cut], e[: cut - 1], moved))
                q, e = q[cut:], e[cut:]
                continue
            shift = _lower_bound(q, e)
            while (step := _shifted(q, e, shift)) is None:
                shift = 0.0 if shift < EPS * moved else shift / 2
            q, e = step
            moved += shift
        found.append(q[0] + moved)
    return np.sort(found)[::-1]


def _twisted(q: np.ndarray, low: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers of both sweeps over L diag(q) L' - value, and the misfit at each joint."""
    n = len(q)
    safe = lambda x: x if abs(x) > TINY / EPS else TINY / EPS
    down, up, s, p = np.empty(n - 1), np.empty(n - 1), np.empty(n), np.empty(n)
    s[0], p[-1] = -value, q[-1] - value
    for i in range(n - 1):
        down[i] = q[i] * low[i] / safe(s[i] + q[i])
        s[i + 1] = down[i] * low[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        ratio = q[i] / safe(q[i] * low[i] ** 2 + p[i + 1])
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    return down, up, np.abs(s + p + value)


def _vector(q: np.ndarray, low: np.ndarray, value: float, near: list[np.ndarray]) -> np.ndarray:
    """Unit vector for one squared value, orthogonal to those of values ``near`` it."""
    down, up, misfit = _twisted(q, low, value)
    best, most = np.zeros(len(q)), -1.0
    for joint in np.argsort(misfit, kind="stable"):
        z = np.zeros(len(q))
        z[joint] = 1.0
        for i in range(joint - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(joint, len(q) - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in near:
                z -= (other @ z) * other
        size = np.linalg.norm(z)
        if size > most:
            best, most = z / max(size, TINY), size
        if size > 0.5:
            break
    return best


def right_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(values, vectors): squared singular values, largest first, and the first ``most`` right vectors as columns.

    Vectors are unit and orthogonal. A value of zero has no vector: its column is zero.
    """
    n = len(matrix)
    scale = np.abs(matrix).max(initial=0.0)
    if not scale:
        return np.zeros(n), np.zeros((n, min(n, most)))
    a, b, v = bidiagonal(matrix / scale)
    b[np.abs(b) <= EPS * np.abs([*a, *b]).max()] = 0.0  # as small as the reflections' own rounding
    ends = [0, *(np.flatnonzero(b == 0) + 1), n]
    found = []  # (squared value, first row of its block, vector within the block)
    for start, end in zip(ends, ends[1:]):
        part_a, part_b = a[start:end], b[start : end - 1]
        part_a = np.where(np.abs(part_a) < EPS * EPS, EPS * EPS, part_a)
        q, e = part_a**2, part_b**2
        vectors: list[tuple[float, np.ndarray | None]] = []
        for k, value in enumerate(squared_values(q, e)):
            near = [z for other, z in vectors if other - value <= CLUSTER * other] if k < most else []
            vectors.append((value, _vector(q, part_b / part_a[:-1], value, near) if k < most else None))
        found += [(value, start, z) for value, z in vectors]
    found.sort(key=lambda f: -f[0])
    values = np.array([f[0] for f in found])
    vectors = np.zeros((n, min(n, most)))
    for k, (value, start, z) in enumerate(found[:most]):
        if z is not None and value > (n * EPS) ** 2 * values[0]:
            vectors[start : start + len(z), k] = z
    return values * scale**2, v @ vectors
