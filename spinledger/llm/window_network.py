"""A small neural network that predicts a masked token's class from its left and right context."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_ADAM_DECAYS = (0.9, 0.99)


@dataclass(frozen=True)
class WindowNetwork:
    """Feed-forward network with context embeddings, one ReLU hidden layer and a softmax output.

    Parameters are stored in one flat vector so that models are easy to average across tasks.
    """

    shapes: tuple[tuple[int, ...], ...]
    parameters: np.ndarray

    @classmethod
    def initial(
        cls,
        vocab_size: int,
        context_size: int,
        embedding_dim: int,
        hidden_dim: int,
        priors: np.ndarray,
        seed: int,
    ) -> WindowNetwork:
        """Initialize a network that predicts the class `priors` for any input."""
        rng = np.random.default_rng(seed)
        input_dim = context_size * embedding_dim
        layers = [
            rng.normal(0, 0.3, (vocab_size, embedding_dim)),
            rng.normal(0, math.sqrt(2 / input_dim), (hidden_dim, input_dim)),
            np.zeros((hidden_dim, 1)),
            np.zeros((len(priors), hidden_dim)),
            np.log(priors)[:, None],
        ]
        parameters = np.concatenate([layer.ravel() for layer in layers]).astype(
            np.float32
        )
        return cls(tuple(layer.shape for layer in layers), parameters)

    def _layers(self) -> list[np.ndarray]:
        layers, start = [], 0
        for shape in self.shapes:
            layers.append(
                self.parameters[start : start + math.prod(shape)].reshape(shape)
            )
            start += math.prod(shape)
        return layers

    def _forward(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return inputs (one row per token), hidden activations and logits (one column per token)."""
        embeddings, w_hidden, b_hidden, w_output, b_output = self._layers()
        inputs = embeddings.take(contexts, axis=0).reshape(
            len(contexts), w_hidden.shape[1]
        )
        hidden = w_hidden @ inputs.T
        hidden += b_hidden
        np.maximum(hidden, 0, out=hidden)
        logits = w_output @ hidden
        logits += b_output
        logits -= logits.max(axis=0)
        return inputs, hidden, logits

    def log_probabilities(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log-probability of each label given its row of context token IDs."""
        *_, logits = self._forward(contexts)
        return logits[labels, np.arange(len(labels))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss, in the layout of `parameters`."""
        embeddings, w_hidden, _, w_output, _ = self._layers()
        inputs, hidden, logits = self._forward(contexts)
        grad_logits = np.exp(logits, out=logits)
        grad_logits /= grad_logits.sum(axis=0)
        grad_logits[labels, np.arange(len(labels))] -= 1
        grad_hidden = w_output.T @ grad_logits
        grad_hidden *= hidden > 0
        grad_inputs = (w_hidden.T @ grad_hidden).reshape(
            contexts.shape[1], embeddings.shape[1], -1
        )
        token_ids = contexts.T.ravel().astype(np.intp)
        grad_embeddings = np.column_stack(
            [
                np.bincount(token_ids, row.ravel(), len(embeddings))
                for row in grad_inputs.swapaxes(0, 1)
            ]
        )
        grads = [
            grad_embeddings,
            grad_hidden @ inputs,
            grad_hidden.sum(axis=1),
            grad_logits @ hidden.T,
            grad_logits.sum(axis=1),
        ]
        return np.concatenate(
            [grad.ravel() for grad in grads], dtype=logits.dtype
        ) / len(labels)

    def trained(
        self, minibatches: Iterable[tuple[np.ndarray, np.ndarray]], learning_rate: float
    ) -> tuple[WindowNetwork, int]:
        """Return a copy trained with one Adam step per minibatch, and the training token count."""
        network = WindowNetwork(self.shapes, self.parameters.copy())
        exp_avg = np.zeros_like(self.parameters)
        exp_avg_sq = np.zeros_like(self.parameters)
        num_tokens = 0
        beta1, beta2 = _ADAM_DECAYS
        for step, (contexts, labels) in enumerate(minibatches, 1):
            # The epsilon keeps the moments of unused embeddings from decaying into slow subnormals.
            gradient = network.gradient(contexts, labels) + 1e-15
            exp_avg += (1 - beta1) * (gradient - exp_avg)
            exp_avg_sq += (1 - beta2) * (gradient**2 - exp_avg_sq)
            step_size = learning_rate * math.sqrt(1 - beta2**step) / (1 - beta1**step)
            network.parameters[:] -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-7)
            num_tokens += len(labels)
        return network, num_tokens
