"""A small bidirectional gated recurrent network over bytes, in numpy.

The network reads a text as byte sequences of ``SEQUENCE`` positions, runs one
gated recurrent unit from each end and labels every position. A byte selects a
row of the input table directly, so no separate embedding is kept. Training is
backpropagation through time with Adam.

Arrays are laid out (gate, sequence, unit), which keeps every element-wise step
on contiguous memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SEQUENCE = 64
PADDING = 0
_DIRECTIONS = ("forward", "backward")


@dataclass(frozen=True)
class Network:
    """Trained weights; ``labels`` are the values the output columns stand for."""

    labels: list[str]
    weights: dict[str, np.ndarray]


def to_sequences(data: bytes) -> np.ndarray:
    """Rows of ``SEQUENCE`` bytes that cover ``data``, the last one padded."""
    rows = -(-len(data) // SEQUENCE)
    return np.frombuffer(data.ljust(rows * SEQUENCE, b"\0"), np.uint8).reshape(rows, SEQUENCE)


def _start(n_labels: int, units: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    weights = {"out": rng.normal(0, 0.1, (2 * units, n_labels)), "out_bias": np.zeros(n_labels)}
    for side in _DIRECTIONS:
        weights[f"{side}_input"] = rng.normal(0, 0.3, (3, 256, units))
        weights[f"{side}_state"] = rng.normal(0, units ** -0.5, (3, units, units))
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _run(weights: dict[str, np.ndarray], side: str, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each step, (step, sequence, unit), for bytes (step, sequence).

    Gates are update, reset and candidate; the logistic function is written
    through tanh, which numpy vectorises.
    """
    table, recurrent = weights[f"{side}_input"], weights[f"{side}_state"]
    length, count = steps.shape
    states = np.empty((length, count, recurrent.shape[-1]), np.float32)
    state = np.zeros((count, recurrent.shape[-1]), np.float32)
    for t in range(length) if side == "forward" else range(length - 1, -1, -1):
        drive = table.take(steps[t], axis=1)
        memory = np.matmul(state, recurrent)
        gates = drive[:2]
        gates += memory[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        candidate = memory[2] * gates[1]
        candidate += drive[2]
        np.tanh(candidate, out=candidate)
        if trace is not None:
            trace.append((t, state, gates, candidate, memory[2]))
        new = states[t]
        np.subtract(state, candidate, out=new)
        new *= gates[0]
        new += candidate
        state = new
    return states


def _softmax(logits: np.ndarray) -> np.ndarray:
    """In place. States lie within -1 and 1, so the logits are small and need
    no shift; the product with ones sums the few labels of each position."""
    np.exp(logits, out=logits)
    logits /= logits @ np.ones((logits.shape[-1],) * 2, logits.dtype)
    return logits


def label_positions(network: Network, sequences: np.ndarray) -> np.ndarray:
    """Label probabilities of every position, (step, sequence, label)."""
    steps = np.ascontiguousarray(sequences.T)
    units = network.weights["out"].shape[0] // 2
    logits = _run(network.weights, "forward", steps) @ network.weights["out"][:units]
    logits += _run(network.weights, "backward", steps) @ network.weights["out"][units:]
    logits += network.weights["out_bias"]
    return _softmax(logits)


def gradients(weights: dict[str, np.ndarray], sequences: np.ndarray,
              target: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over the unpadded positions and its gradient."""
    steps = np.ascontiguousarray(sequences.T)
    traces: dict[str, list] = {side: [] for side in _DIRECTIONS}
    states = np.concatenate([_run(weights, side, steps, traces[side]) for side in _DIRECTIONS], axis=-1)
    probs = _softmax(states @ weights["out"] + weights["out_bias"])
    real = (steps != PADDING).astype(np.float32)
    total = max(float(real.sum()), 1.0)
    rows = np.arange(len(target))
    loss = float(-(np.log(probs[:, rows, target] + 1e-9) * real).sum() / total)
    error = probs
    error[:, rows, target] -= 1
    error *= real[..., None] / total
    flat = error.reshape(-1, error.shape[-1])
    grads = {"out": states.reshape(len(flat), -1).T @ flat, "out_bias": flat.sum(axis=0)}
    back = error @ weights["out"].T
    units = back.shape[-1] // 2
    for k, side in enumerate(_DIRECTIONS):
        recurrent = weights[f"{side}_state"]
        into_state = np.zeros_like(recurrent)
        into_input = np.zeros_like(weights[f"{side}_input"])
        carried = np.zeros((len(target), units), np.float32)
        for t, before, gates, candidate, memory in reversed(traces[side]):
            carried = carried + back[t][:, k * units:(k + 1) * units]
            update, reset = gates
            d_candidate = carried * (1 - update) * (1 - candidate ** 2)
            d_update = carried * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * memory * reset * (1 - reset)
            drive = np.stack([d_update, d_reset, d_candidate])
            remembered = np.stack([d_update, d_reset, d_candidate * reset])
            into_state += np.matmul(before.T, remembered)
            one_hot = np.zeros((256, len(target)), np.float32)
            one_hot[steps[t], rows] = 1
            into_input += np.matmul(one_hot, drive)
            carried = carried * update + np.matmul(remembered, recurrent.transpose(0, 2, 1)).sum(axis=0)
        grads[f"{side}_state"], grads[f"{side}_input"] = into_state, into_input
    return loss, grads


def train(sequences: np.ndarray, target: np.ndarray, labels: list[str], units: int = 8, steps: int = 150,
          batch: int = 256, rate: float = 0.02, seed: int = 7) -> Network:
    """Fit a network on byte sequences and the label index of each.

    Batches draw every label equally often, so rare languages count as much as
    common ones.
    """
    rng = np.random.default_rng(seed)
    weights = _start(len(labels), units, rng)
    first = {name: np.zeros_like(w) for name, w in weights.items()}
    second = {name: np.zeros_like(w) for name, w in weights.items()}
    members = [np.flatnonzero(target == k) for k in range(len(labels))]
    for step in range(1, steps + 1):
        drawn = rng.integers(0, len(labels), batch)
        picked = np.array([members[k][rng.integers(len(members[k]))] for k in drawn])
        _, grads = gradients(weights, sequences[picked], target[picked])
        norm = np.sqrt(sum(float((g ** 2).sum()) for g in grads.values()))
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, grad in grads.items():
            grad = grad * min(1.0, 1.0 / (norm + 1e-9))
            first[name] += 0.1 * (grad - first[name])
            second[name] += 0.01 * (grad ** 2 - second[name])
            scale = np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8
            weights[name] -= (pace * first[name] / (1 - 0.9 ** step) / scale).astype(np.float32)
    return Network(labels, weights)
