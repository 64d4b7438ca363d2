"""A linear-chain conditional random field (CRF) with binary labels."""

from dataclasses import dataclass

import numpy as np

from docferry.llm.fitting import minimize

_TRAINING_LENGTH = 16


@dataclass(frozen=True)
class ChainModel:
    """A CRF that scores ``weights . features`` per item labelled 1, plus transition scores."""

    weights: np.ndarray
    transitions: np.ndarray  # indexed by [previous label, next label]

    def decode(self, features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return the most likely labels for concatenated sequences using Viterbi decoding."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        best_0, best_1, backpointers = 0.0, 0.0, []
        for emission, is_start in zip(
            (features * self.weights).sum(axis=1).tolist(), start_mask.tolist()
        ):
            if is_start:
                backpointers.append((best_1 >= best_0,) * 2)
                best_0, best_1 = 0.0, emission
            else:
                to_0 = (best_0 + trans_00, best_1 + trans_10)
                to_1 = (best_0 + trans_01, best_1 + trans_11)
                backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
                best_0, best_1 = max(to_0), max(to_1) + emission
        labels = [best_1 >= best_0]
        for prev_labels in reversed(backpointers):
            labels.append(prev_labels[labels[-1]])
        return np.array(labels[-2::-1], bool)

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, l2_penalty: float
    ) -> "ChainModel":
        """Fit a new model by MAP estimation, with a Gaussian prior centred on this model.

        Items are split into equal-length sequences, the last of which wraps around. Self-transition
        scores are frozen; otherwise they would absorb a bias that short sequences would then lack.
        """
        num_sequences = -(-len(labels) // _TRAINING_LENGTH)
        indices = np.resize(np.arange(len(labels)), (num_sequences, _TRAINING_LENGTH)).T
        features, labels = features[indices], labels[indices].astype(int)
        prior = np.append(self.weights, self.transitions)

        def build_model(params: np.ndarray) -> ChainModel:
            return ChainModel(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = build_model(params).negative_log_likelihood(
                features, labels
            )
            gradient[[-4, -1]] = 0
            delta = params - prior
            return (
                loss + l2_penalty / 2 * (delta @ delta),
                gradient + l2_penalty * delta,
            )

        return build_model(minimize(objective, prior))

    def negative_log_likelihood(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the loss and its gradient with the forward-backward algorithm.

        Inputs are indexed by position, then sequence.
        """
        emissions = (features @ self.weights)[..., None] * [0, 1]
        forward = emissions.copy()
        backward = emissions.copy()
        for t in range(1, len(emissions)):
            forward[t] += np.logaddexp.reduce(
                forward[t - 1, :, :, None] + self.transitions, 1
            )
            backward[-1 - t] += np.logaddexp.reduce(
                backward[-t, :, None] + self.transitions, 2
            )
        log_z = np.logaddexp.reduce(forward[-1], 1)
        marginals = np.exp((forward + backward - emissions)[..., 1] - log_z)
        pair_scores = (
            forward[:-1, :, :, None] + self.transitions + backward[1:, :, None]
        )
        expected = np.exp(pair_scores - log_z[:, None, None]).sum(axis=(0, 1)).ravel()
        observed = np.bincount((2 * labels[:-1] + labels[1:]).ravel(), minlength=4)
        loss = (
            log_z.sum()
            - (emissions[..., 1] * labels).sum()
            - observed @ self.transitions.ravel()
        )
        return loss, np.append(
            np.tensordot(marginals - labels, features, 2), expected - observed
        )
