"""LSTM sequence autoencoder in NumPy: forward pass, backpropagation and Adam.

The network reads a window of T steps of C channels with an encoder LSTM of
H units; the encoder's last hidden state, repeated T times, feeds a decoder
LSTM of C units whose hidden state at each step is the reconstruction (there
is no output layer, so reconstructions lie in (-1, 1)).  Both layers are
standard cells with zero initial state: z = x W + h U + b split into the
gate blocks i, f, g, o; c = s(f) c + s(i) tanh(g); h = s(o) tanh(c).

These routines run inside Spark tasks on one batch or shard of windows; the
distribution lives in :mod:`segwatch.operators.model`.
"""

from __future__ import annotations

import numpy as np

# Parameter names, in the order the weights table lists them.
PARAM_NAMES = (
    "encoder/kernel",
    "encoder/recurrent_kernel",
    "encoder/bias",
    "decoder/kernel",
    "decoder/recurrent_kernel",
    "decoder/bias",
)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def param_shapes(units: int, channels: int) -> dict[str, tuple[int, ...]]:
    """Shapes of the six tensors for an encoder of ``units`` and ``channels`` inputs."""
    return {
        "encoder/kernel": (channels, 4 * units),
        "encoder/recurrent_kernel": (units, 4 * units),
        "encoder/bias": (4 * units,),
        "decoder/kernel": (units, 4 * channels),
        "decoder/recurrent_kernel": (channels, 4 * channels),
        "decoder/bias": (4 * channels,),
    }


def init_params(units: int, channels: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Glorot-uniform kernels, orthogonal recurrent kernels, zero biases with forget bias 1."""
    rng = np.random.default_rng(seed)
    params: dict[str, np.ndarray] = {}
    for layer, n_in, n_units in (("encoder", channels, units), ("decoder", units, channels)):
        limit = np.sqrt(6.0 / (n_in + 4 * n_units))
        params[f"{layer}/kernel"] = rng.uniform(-limit, limit, (n_in, 4 * n_units))
        a = rng.standard_normal((4 * n_units, n_units))
        q, r = np.linalg.qr(a)
        q = q * np.sign(np.diag(r))
        params[f"{layer}/recurrent_kernel"] = q.T.copy()
        bias = np.zeros(4 * n_units)
        bias[n_units : 2 * n_units] = 1.0
        params[f"{layer}/bias"] = bias
    return params


def _layer_forward(xw: np.ndarray, u: np.ndarray, keep: bool):
    """Run one LSTM layer given the input projections ``xw`` (B, T, 4H)."""
    b, t_len, four_h = xw.shape
    h_units = four_h // 4
    h = np.zeros((b, h_units), xw.dtype)
    c = np.zeros((b, h_units), xw.dtype)
    hs = np.empty((b, t_len, h_units), xw.dtype)
    cache = []
    for t in range(t_len):
        z = xw[:, t] + h @ u if t else xw[:, t]  # the first state is zero
        i = _sigmoid(z[:, :h_units])
        f = _sigmoid(z[:, h_units : 2 * h_units])
        g = np.tanh(z[:, 2 * h_units : 3 * h_units])
        o = _sigmoid(z[:, 3 * h_units :])
        c_new = f * c + i * g
        tc = np.tanh(c_new)
        h_new = o * tc
        if keep:
            cache.append((h, c, i, f, g, o, tc))
        h, c = h_new, c_new
        hs[:, t] = h
    return hs, cache


def _layer_backward(dhs: np.ndarray, u: np.ndarray, cache):
    """Gradients of one layer: returns (d input projections (B, T, 4H), dU)."""
    b, t_len, h_units = dhs.shape
    dxw = np.empty((b, t_len, 4 * h_units), u.dtype)
    dh_next = np.zeros((b, h_units), u.dtype)
    dc_next = np.zeros((b, h_units), u.dtype)
    for t in reversed(range(t_len)):
        _, c_prev, i, f, g, o, tc = cache[t]
        dh = dhs[:, t] + dh_next
        do = dh * tc
        dc = dh * o * (1.0 - tc * tc) + dc_next
        dz = np.concatenate(
            [
                dc * g * i * (1.0 - i),
                dc * c_prev * f * (1.0 - f),
                dc * i * (1.0 - g * g),
                do * o * (1.0 - o),
            ],
            axis=1,
        )
        dc_next = dc * f
        dh_next = dz @ u.T if t else None
        dxw[:, t] = dz
    states = np.stack([step[0] for step in cache], axis=1)
    return dxw, states.reshape(-1, h_units).T @ dxw.reshape(-1, 4 * h_units)


def reconstruct(params: dict[str, np.ndarray], x: np.ndarray, at_once: int = 256) -> np.ndarray:
    """Reconstruction of windows ``x`` of shape (B, T, C).

    The gates of one window take some 40 KB per step of work at 256 units, so
    only ``at_once`` windows are in work at a time.
    """
    out = np.empty(x.shape, x.dtype)
    for s in range(0, len(x), at_once):
        out[s : s + at_once], _ = _forward(params, x[s : s + at_once], keep=False)
    return out


def _forward(params, x, keep):
    t_len = x.shape[1]
    xw = x @ params["encoder/kernel"] + params["encoder/bias"]
    enc_hs, enc_cache = _layer_forward(xw, params["encoder/recurrent_kernel"], keep)
    code = enc_hs[:, -1]
    dec_in = code @ params["decoder/kernel"] + params["decoder/bias"]
    dec_xw = np.repeat(dec_in[:, None, :], t_len, axis=1)
    out, dec_cache = _layer_forward(dec_xw, params["decoder/recurrent_kernel"], keep)
    return out, (enc_cache, dec_cache, code)


def mae_loss_and_grads(params: dict[str, np.ndarray], x: np.ndarray):
    """Mean absolute reconstruction error of ``x`` and its gradient for every tensor."""
    out, (enc_cache, dec_cache, code) = _forward(params, x, keep=True)
    diff = out - x
    loss = float(np.mean(np.abs(diff)))
    d_out = np.sign(diff) / x.dtype.type(diff.size)
    dec_dxw, d_dec_u = _layer_backward(d_out, params["decoder/recurrent_kernel"], dec_cache)
    d_dec_in = dec_dxw.sum(axis=1)
    grads = {
        "decoder/recurrent_kernel": d_dec_u,
        "decoder/bias": d_dec_in.sum(axis=0),
        "decoder/kernel": code.T @ d_dec_in,
    }
    d_code = d_dec_in @ params["decoder/kernel"].T
    b, t_len, _ = x.shape
    d_enc_hs = np.zeros((b, t_len, code.shape[1]), x.dtype)
    d_enc_hs[:, -1] = d_code
    enc_dxw, d_enc_u = _layer_backward(d_enc_hs, params["encoder/recurrent_kernel"], enc_cache)
    grads["encoder/recurrent_kernel"] = d_enc_u
    grads["encoder/bias"] = enc_dxw.sum(axis=(0, 1))
    grads["encoder/kernel"] = np.einsum("btc,btk->ck", x, enc_dxw)
    return loss, grads


class Adam:
    """Adam with bias correction (beta1 0.9, beta2 0.999, epsilon 1e-7)."""

    def __init__(self, params, lr=0.01, beta1=0.9, beta2=0.999, eps=1e-7, state=None):
        self.lr, self.beta1, self.beta2, self.eps = lr, beta1, beta2, eps
        m, v, self.t = state or ({}, {}, 0)
        self.m, self.v = ({k: np.array(s[k], p.dtype) if s else np.zeros_like(p) for k, p in params.items()} for s in (m, v))

    def step(self, params, grads) -> None:
        self.t += 1
        b1, b2 = self.beta1, self.beta2
        lr_t = self.lr * float(np.sqrt(1.0 - b2**self.t)) / (1.0 - b1**self.t)
        for k, g in grads.items():
            m, v = self.m[k], self.v[k]
            m += (1.0 - b1) * (g - m)
            v += (1.0 - b2) * (g * g - v)
            step = np.sqrt(v)
            step += self.eps
            np.divide(m, step, out=step)
            step *= lr_t
            params[k] -= step

    def state(self):
        return self.m, self.v, self.t


def train_epochs(params, x, epochs, batch_size, lr, seed, state=None):
    """Mini-batch Adam in single precision on windows ``x`` for ``epochs`` passes, shuffled each pass.

    Returns the updated parameters, the optimiser state and the mean loss of
    the last pass.
    """
    params = {k: np.array(v, np.float32) for k, v in params.items()}
    x = x.astype(np.float32)
    opt = Adam(params, lr=lr, state=state)
    rng = np.random.default_rng(seed)
    last = float("nan")
    n = x.shape[0]
    for _ in range(epochs):
        order = rng.permutation(n)
        losses = []
        for s in range(0, n, batch_size):
            idx = order[s : s + batch_size]
            loss, grads = mae_loss_and_grads(params, x[idx])
            opt.step(params, grads)
            losses.append(loss * len(idx))
        if n:
            last = float(np.sum(losses) / n)
    return params, opt.state(), last
