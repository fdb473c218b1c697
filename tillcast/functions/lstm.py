"""A one-layer LSTM regressor in numpy, trained inside a Spark task for one series.

Architecture: LSTM (sigmoid gates, tanh cell, Keras gate order i, f, c, o) ->
dropout on the last hidden state -> one linear output; mean squared error
loss, Adam updates, mini-batches reshuffled every epoch.  Input weights start
Glorot-uniform, recurrent weights orthogonal, the forget-gate bias at 1.
Training runs in float32, as Keras does.  Everything is seeded, so a fit is
repeatable.

The time loop does only the recurrent work (``h @ U`` forward, ``dz @ U.T``
backward); the input projection of all steps and the weight gradients are
single matrix products over the whole mini-batch.
"""

from __future__ import annotations

import numpy as np

ADAM_B1, ADAM_B2, ADAM_EPS = 0.9, 0.999, 1e-7
PARAM_ORDER = ("W", "U", "b", "w", "c")


def _shapes(n_features: int, units: int) -> dict:
    return {"W": (n_features, 4 * units), "U": (units, 4 * units), "b": (4 * units,), "w": (units, 1), "c": (1,)}


def init_params(n_features: int, units: int, rng: np.random.Generator) -> dict:
    lim = np.sqrt(6.0 / (n_features + 4 * units))
    W = rng.uniform(-lim, lim, size=(n_features, 4 * units))
    a = rng.normal(size=(4 * units, units))
    q, r = np.linalg.qr(a)
    U = (q * np.sign(np.diag(r))).T[:units, :4 * units] if q.shape[1] >= units else q.T
    U = U.reshape(units, 4 * units)
    b = np.zeros(4 * units)
    b[units:2 * units] = 1.0
    lim_d = np.sqrt(6.0 / (units + 1))
    return {"W": W, "U": U, "b": b, "w": rng.uniform(-lim_d, lim_d, size=(units, 1)), "c": np.zeros(1)}


def _gate_affine(units: int, dtype):
    """sigmoid(z) = 0.5 * tanh(z / 2) + 0.5, so all four gates come from one tanh call."""
    half = np.full(4 * units, 0.5, dtype=dtype)
    half[2 * units:3 * units] = 1.0
    off = np.full(4 * units, 0.5, dtype=dtype)
    off[2 * units:3 * units] = 0.0
    return half, off


def forward(p: dict, X: np.ndarray, mask: np.ndarray | None = None, keep: bool = False):
    B, T, F = X.shape
    u = p["U"].shape[0]
    dt = p["U"].dtype
    XW = (X.reshape(B * T, F).astype(dt, copy=False) @ p["W"]).reshape(B, T, 4 * u) + p["b"]
    half, off = _gate_affine(u, dt)
    H = np.zeros((T + 1, B, u), dtype=dt)
    C = np.zeros((T + 1, B, u), dtype=dt)
    G = np.empty((T, B, 4 * u), dtype=dt) if keep else None
    TC = np.empty((T, B, u), dtype=dt) if keep else None
    for t in range(T):
        z = XW[:, t] + H[t] @ p["U"]
        a = np.tanh(z * half)
        a *= half
        a += off
        i, f, g, o = a[:, :u], a[:, u:2 * u], a[:, 2 * u:3 * u], a[:, 3 * u:]
        C[t + 1] = f * C[t] + i * g
        tc = np.tanh(C[t + 1])
        H[t + 1] = o * tc
        if keep:
            G[t] = a
            TC[t] = tc
    h = H[T]
    hd = h * mask if mask is not None else h
    yhat = hd @ p["w"] + p["c"]
    return yhat[:, 0], (H, C, G, TC, hd)


def loss_and_grads(p: dict, X: np.ndarray, y: np.ndarray, mask: np.ndarray | None = None):
    yhat, (H, C, G, TC, hd) = forward(p, X, mask, keep=True)
    B, T, F = X.shape
    u = p["U"].shape[0]
    err = yhat - y
    loss = float(np.mean(err.astype(np.float64) ** 2))
    dy = ((2.0 / B) * err[:, None]).astype(p["w"].dtype, copy=False)
    g = {"w": hd.T @ dy, "c": dy.sum(0)}
    dh = dy @ p["w"].T
    if mask is not None:
        dh = dh * mask
    # derivative of each activated gate with respect to its pre-activation
    D = G * (1 - G)
    D[:, :, 2 * u:3 * u] = 1 - G[:, :, 2 * u:3 * u] ** 2
    dZ = np.empty_like(G)
    dc_next = np.zeros((B, u), dtype=G.dtype)
    for t in range(T - 1, -1, -1):
        a, tc = G[t], TC[t]
        i, f, gg, o = a[:, :u], a[:, u:2 * u], a[:, 2 * u:3 * u], a[:, 3 * u:]
        dc = dc_next + dh * o * (1 - tc * tc)
        dz = dZ[t]
        dz[:, :u] = dc * gg
        dz[:, u:2 * u] = dc * C[t]
        dz[:, 2 * u:3 * u] = dc * i
        dz[:, 3 * u:] = dh * tc
        dz *= D[t]
        dh = dz @ p["U"].T
        dc_next = dc * f
    flat_dz = dZ.reshape(T * B, 4 * u)
    g["W"] = X.transpose(1, 0, 2).reshape(T * B, F).astype(G.dtype, copy=False).T @ flat_dz
    g["U"] = H[:T].reshape(T * B, u).T @ flat_dz
    g["b"] = flat_dz.sum(0)
    return loss, g


def train(X: np.ndarray, y: np.ndarray, units: int = 50, dropout: float = 0.2, batch_size: int = 32,
          epochs: int = 10, learning_rate: float = 0.001, seed: int = 0) -> tuple[dict, float]:
    """Fit on ``X[n, steps, features]``, ``y[n]``; returns parameters and the last epoch's mean loss."""
    rng = np.random.default_rng(seed)
    dt = np.float32
    X = np.ascontiguousarray(X, dtype=dt)
    y = np.asarray(y, dtype=dt)
    init = init_params(X.shape[2], units, rng)
    flat = np.concatenate([init[k].ravel() for k in PARAM_ORDER]).astype(dt)
    p = unflatten_view(flat, X.shape[2], units)
    m = np.zeros_like(flat)
    v = np.zeros_like(flat)
    step, last = 0, float("nan")
    n = len(y)
    for _ in range(epochs):
        order = rng.permutation(n)
        total = 0.0
        for s in range(0, n, batch_size):
            idx = order[s:s + batch_size]
            mask = ((rng.random((len(idx), units)) >= dropout) / (1.0 - dropout)).astype(dt) if dropout > 0 else None
            loss, g = loss_and_grads(p, X[idx], y[idx], mask)
            grad = np.concatenate([g[k].ravel() for k in PARAM_ORDER])
            total += loss * len(idx)
            step += 1
            m *= ADAM_B1
            m += (1 - ADAM_B1) * grad
            v *= ADAM_B2
            v += (1 - ADAM_B2) * grad * grad
            flat -= learning_rate * (m / (1 - ADAM_B1 ** step)) / (np.sqrt(v / (1 - ADAM_B2 ** step)) + ADAM_EPS)
        last = total / max(n, 1)
    return p, last


def predict(p: dict, X: np.ndarray) -> np.ndarray:
    return forward(p, X)[0].astype(np.float64) if len(X) else np.zeros(0)


def r2(y: np.ndarray, yhat: np.ndarray) -> float:
    ss = float(np.sum((y - y.mean()) ** 2))
    res = float(np.sum((y - yhat) ** 2))
    return 1.0 - res / ss if ss > 0 else (1.0 if res == 0 else 0.0)


def flatten(p: dict) -> list:
    return np.concatenate([np.asarray(p[k], dtype=np.float64).ravel() for k in PARAM_ORDER]).tolist()


def unflatten_view(a: np.ndarray, n_features: int, units: int) -> dict:
    """Parameter arrays as views into one flat vector (updating ``a`` updates them)."""
    out, i = {}, 0
    for k, s in _shapes(n_features, units).items():
        size = int(np.prod(s))
        out[k] = a[i:i + size].reshape(s)
        i += size
    return out


def unflatten(flat, n_features: int, units: int) -> dict:
    return unflatten_view(np.asarray(flat, dtype=np.float32), n_features, units)


def windows(features: np.ndarray, y: np.ndarray, steps: int):
    """Strided 30-step views: X[j] = features[j : j + steps], target y[j + steps]."""
    n = len(y)
    if n <= steps:
        return np.zeros((0, steps, features.shape[1])), np.zeros(0)
    view = np.lib.stride_tricks.sliding_window_view(features, (steps, features.shape[1]))[:, 0]
    return view[:n - steps], y[steps:]
