"""A NumPy log-bilinear model that predicts the next token ID from the previous two.

Based on Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models" (2012). The context embeddings, weighted by position, give a predicted vector. Its dot
product with a token's target embedding, plus a bias, adjusts that token's unigram probability.
Training uses noise-contrastive estimation (NCE) to avoid normalising; scoring normalises exactly.
"""

from typing import NamedTuple

import numpy as np

# End-of-text token ID, also used to pad the context at the start of a text.
END_ID = 0

BATCH, GROUP, NOISE_SAMPLES = 2_048, 32, 8
LEARNING_RATE = 0.15
SCORING_BATCH = 1 << 15


class Parameters(NamedTuple):
    """Views into one flat array. A target's bias is the last of its ``dimension + 1`` values."""

    contexts: np.ndarray
    targets: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, flat_params: np.ndarray, vocab_size: int) -> "Parameters":
        dimension = (len(flat_params) - vocab_size) // (2 * vocab_size + 2)
        parts = np.split(flat_params, [vocab_size * dimension, -2 * dimension])
        return cls(
            *(
                part.reshape(n_rows, -1)
                for part, n_rows in zip(parts, (vocab_size, vocab_size, 2))
            )
        )

    def predict(self, contexts: np.ndarray) -> np.ndarray:
        """Predict vectors from context embeddings (2, n, dimension), appending a 1 for the bias."""
        predicted = np.ones((contexts.shape[1], contexts.shape[2] + 1), np.float32)
        predicted[:, :-1] = (
            contexts[0] * self.positions[0] + contexts[1] * self.positions[1]
        )
        return predicted


def initial_state(vocab_size: int, dimension: int, seed: int) -> np.ndarray:
    """Return flat parameters matching the unigram model (row 0) and Adagrad accumulators (row 1)."""
    state = np.zeros((2, vocab_size * (2 * dimension + 1) + 2 * dimension), np.float32)
    params = Parameters.of(state[0], vocab_size)
    params.contexts[:] = np.random.default_rng(seed).normal(
        0, 0.1, (vocab_size, dimension)
    )
    params.positions[:] = 0.5
    state[1] = 1
    return state


def build_contexts(token_ids: np.ndarray) -> np.ndarray:
    """Return the lag-1 and lag-2 IDs for ``token_ids``, a concatenation of complete texts."""
    padded = np.concatenate([np.full(2, END_ID, token_ids.dtype), token_ids])
    return np.stack(
        [padded[1:-1], np.where(padded[1:-1] == END_ID, END_ID, padded[:-2])]
    )


def train(
    state: np.ndarray,
    unigram: np.ndarray,
    token_ids: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Update ``state`` in place with one shuffled Adagrad epoch over the texts in ``token_ids``."""
    params = Parameters.of(state[0], len(unigram))
    flat_grad = np.empty_like(state[0])
    grads = Parameters.of(flat_grad, len(unigram))
    context_ids = build_contexts(token_ids)
    order = np.resize(
        rng.permutation(len(token_ids)), -(-len(token_ids) // GROUP) * GROUP
    )
    noise_ids = rng.choice(
        len(unigram), (len(order) // GROUP, NOISE_SAMPLES), p=unigram
    )
    for start in range(0, len(order), BATCH):
        batch_indices = order[start : start + BATCH]
        batch_noise_ids = noise_ids[start // GROUP : (start + BATCH) // GROUP]
        contrastive_gradient(
            params,
            context_ids[:, batch_indices],
            token_ids[batch_indices],
            batch_noise_ids,
            grads,
        )
        state[1] += flat_grad**2
        state[0] -= LEARNING_RATE * flat_grad / np.sqrt(state[1])


def contrastive_gradient(
    params: Parameters,
    context_ids: np.ndarray,
    token_ids: np.ndarray,
    noise_ids: np.ndarray,
    out: Parameters,
) -> None:
    """Write the NCE loss gradient to ``out``, contrasting each token with its group's noise.

    The unigram factor appears in both the model and the noise distribution, so it cancels from the
    log odds.
    """
    n_groups, n_samples = noise_ids.shape
    contexts = params.contexts.take(context_ids, axis=0)
    predicted = params.predict(contexts)
    grouped = predicted.reshape(n_groups, -1, predicted.shape[1])
    true_targets = params.targets.take(token_ids, axis=0)
    noise_targets = params.targets.take(noise_ids, axis=0)

    def compute_posterior(scores: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((scores - np.float32(np.log(n_samples))) / 2)

    true_errors = (
        compute_posterior(np.einsum("ij,ij->i", predicted, true_targets))[:, None] - 1
    )
    noise_errors = compute_posterior(grouped @ noise_targets.transpose(0, 2, 1))
    grad_noise = (noise_errors.transpose(0, 2, 1) @ grouped).reshape(noise_ids.size, -1)
    grad_predicted = (
        true_errors * true_targets
        + (noise_errors @ noise_targets).reshape(true_targets.shape)
    )[:, :-1]

    vocab_size = len(params.targets)
    out.targets[:] = _sum_rows(token_ids, true_errors * predicted, vocab_size)
    out.targets[:] += _sum_rows(noise_ids.ravel(), grad_noise, vocab_size)
    grad_by_position = np.stack(
        [_sum_rows(ids, grad_predicted, vocab_size) for ids in context_ids]
    )
    out.contexts[:] = np.einsum("puj,pj->uj", grad_by_position, params.positions)
    out.positions[:] = np.einsum("puj,uj->pj", grad_by_position, params.contexts)


class Scorer:
    """Compute normalised log-probabilities from trained parameters."""

    def __init__(self, flat_params: np.ndarray, unigram: np.ndarray):
        self._flat = flat_params
        self._log_unigram = np.log(unigram).astype(np.float32)
        params = Parameters.of(flat_params, len(unigram))
        # A token's weight is a product of one factor per context position, so a matrix product
        # gives the normalisers of all contexts at once and avoids a per-token softmax.
        factors, max_scores = [], []
        for weights, offset in zip(
            params.positions, (params.targets[:, -1] + self._log_unigram, 0)
        ):
            scores = (params.contexts * weights) @ params.targets[:, :-1].T + offset
            max_scores.append(scores.max(axis=1, keepdims=True))
            factors.append(np.exp(scores - max_scores[-1]))
        self._log_normalisers = (
            np.log(factors[0] @ factors[1].T) + max_scores[0] + max_scores[1].T
        )

    def log_probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return natural log-probabilities for ``token_ids``, a concatenation of complete texts."""
        params = Parameters.of(self._flat, len(self._log_unigram))
        context_ids = build_contexts(token_ids)
        log_probs = (
            self._log_unigram[token_ids]
            - self._log_normalisers[context_ids[0], context_ids[1]]
        )
        for start in range(0, len(token_ids), SCORING_BATCH):
            batch = slice(start, start + SCORING_BATCH)
            predicted = params.predict(
                params.contexts.take(context_ids[:, batch], axis=0)
            )
            log_probs[batch] += np.einsum(
                "ij,ij->i", predicted, params.targets.take(token_ids[batch], axis=0)
            )
        return log_probs


def _sum_rows(indices: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sum ``rows`` by index. Flatten first, because ``add.at`` is only fast on flat arrays."""
    sums = np.zeros((size, rows.shape[1]), rows.dtype)
    flat_indices = np.arange(sums.size).reshape(sums.shape).take(indices, axis=0)
    np.add.at(sums.reshape(-1), flat_indices.ravel(), rows.ravel())
    return sums
