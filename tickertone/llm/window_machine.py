"""A support vector machine that learns to detect insulting text windows from sentence labels.

Every window of a clean sentence must score below the margin. A toxic sentence needs only one window
above it (the witness, in multiple-instance learning). Witnesses are augmented with virtual examples
that have a separator or a letter inserted (Schoelkopf et al., 1996).
"""

from collections import Counter, deque
from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np

from tickertone.llm.subsequence_kernel import Landmarks, Windows
from tickertone.llm.text_blocks import slices_by_size

LETTERS_PER_BATCH = 2**18

# Minimum batch size for hard negative mining. Mining continues until no clean window outside the
# working set violates the margin by more than the tolerance.
_MIN_NEW_NEGATIVES = 2000
_TOLERANCE = 0.01

# Number of refits, each of which replaces half of the landmarks with the hardest examples.
_N_REFITS = 2


def fit_window_svm(
    clean_sentences: Sequence[str],
    toxic_cues: Sequence[str],
    n_landmarks: int,
    cost: float,
) -> tuple[np.ndarray | None, float]:
    """Fit on clean sentences and each toxic sentence's cue; return the folded weights and bias."""
    sizes = np.fromiter(map(len, clean_sentences), np.int64, len(clean_sentences))
    batches = [
        Windows.of(clean_sentences[span])
        for span in slices_by_size(sizes, LETTERS_PER_BATCH)
    ]
    cue_windows = Windows.of(toxic_cues)
    witness_counts = Counter(cue_windows.spellings(np.arange(len(cue_windows.starts))))
    if not (witness_counts and any(len(batch.starts) for batch in batches)):
        return None, -1.0

    top_witnesses = [
        window for window, _ in witness_counts.most_common(n_landmarks // 2)
    ]
    seed_landmarks = Landmarks(top_witnesses)
    centroid_weights = seed_landmarks.folded(
        seed_landmarks.features(top_witnesses).mean(axis=0)
    )
    negatives = _mine_hard_negatives(
        batches, centroid_weights, -np.inf, {}, _MIN_NEW_NEGATIVES
    )
    positives = _augment_with_obfuscations(witness_counts)
    hard_examples = list(negatives)[:: max(1, 2 * len(negatives) // n_landmarks)]
    for iteration in range(_N_REFITS + 1):
        landmarks = Landmarks(
            list(dict.fromkeys(top_witnesses + hard_examples))[:n_landmarks]
        )
        fits = _fit_with_hard_negatives(landmarks, positives, negatives, batches, cost)
        ((folded_weights, bias, hard_examples),) = (
            islice(fits, 1) if iteration < _N_REFITS else deque(fits, 1)
        )
    return folded_weights, bias


def _fit_with_hard_negatives(
    landmarks: Landmarks,
    positives: dict[bytes, float],
    negatives: dict[bytes, int],
    batches: list[Windows],
    cost: float,
) -> Iterator[tuple[np.ndarray, float, list[bytes]]]:
    """Fit repeatedly, adding clean windows that violate the margin to `negatives` until none remain.

    Yields the folded weights, the bias and the examples (hardest first) of each fit.
    """
    features = landmarks.features(list(positives))
    warm_start = None
    new_negatives = negatives
    while new_negatives:
        features = np.concatenate([features, landmarks.features(list(new_negatives))])
        examples = [*positives, *negatives]
        labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        costs = cost * np.append(
            list(positives.values()), np.sqrt(list(negatives.values()))
        )
        weights, bias = warm_start = fit_linear_svm(features, labels, costs, warm_start)
        violations = costs * (
            1 - labels * (features @ weights.astype(np.float32) + bias)
        )
        folded_weights = landmarks.folded(weights)
        limit = max(_MIN_NEW_NEGATIVES, len(negatives) // 2)
        negatives |= (
            new_negatives := _mine_hard_negatives(
                batches, folded_weights, _TOLERANCE - 1 - bias, negatives, limit
            )
        )
        yield folded_weights, bias, [
            examples[index] for index in np.argsort(-violations)
        ]


def fit_linear_svm(
    features: np.ndarray,
    labels: np.ndarray,
    costs: np.ndarray,
    warm_start: tuple[np.ndarray, float] | None = None,
) -> tuple[np.ndarray, float]:
    """Minimize |w|^2 + sum(cost * hinge^2) with Newton's method; return the weights and bias."""

    def hinge_loss(params: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (features @ params[:-1].astype(features.dtype) + params[-1]), 0
        )

    def objective(params: np.ndarray) -> float:
        return params @ params + costs @ hinge_loss(params) ** 2

    params = np.append(*warm_start) if warm_start else np.zeros(features.shape[1] + 1)
    while True:
        slack = hinge_loss(params)
        gradient = params.copy()
        hessian = np.eye(len(params))
        for indices in np.array_split(np.flatnonzero(slack), 1 + len(slack) // 4096):
            support_vectors = np.pad(
                features[indices], [(0, 0), (0, 1)], constant_values=1
            )
            gradient -= (costs * labels * slack)[indices].astype(
                support_vectors.dtype
            ) @ support_vectors
            support_vectors *= np.sqrt(costs[indices, None]).astype(
                support_vectors.dtype
            )
            hessian += support_vectors.T @ support_vectors
        step = -np.linalg.solve(hessian, gradient)
        prev_loss = objective(params)
        while (new_loss := objective(params + step)) > prev_loss:
            step /= 2
        params = params + step
        if prev_loss - new_loss <= 1e-6 * prev_loss:
            return params[:-1], float(params[-1])


def _mine_hard_negatives(
    batches: list[Windows],
    folded_weights: np.ndarray,
    threshold: float,
    seen: dict[bytes, int],
    limit: int,
) -> dict[bytes, int]:
    """Return the top `limit` unseen windows that score above `threshold`, with their counts."""
    counts, scores = Counter(), {}
    for batch in batches:
        batch_scores = batch.evaluate(folded_weights)
        candidates = batch.spellings(
            indices := np.flatnonzero(batch_scores > threshold)
        )
        counts.update(candidates)
        scores.update(zip(candidates, batch_scores[indices].tolist()))
        ranked = sorted(
            scores.keys() - seen.keys(), key=lambda window: (-scores[window], window)
        )[:limit]
        scores = {window: scores[window] for window in ranked}
        if len(ranked) == limit:
            threshold = scores[ranked[-1]] - 1e-6
    return {window: counts[window] for window in scores}


def _augment_with_obfuscations(witness_counts: Counter[bytes]) -> dict[bytes, float]:
    """Weight each witness by sqrt(count) and add obfuscations that share up to twice that weight."""
    weights, rng = Counter(), np.random.default_rng(0)
    for window, count in sorted(witness_counts.items()):
        weights[window] += count**0.5
        obfuscations = list(_generate_obfuscations(window, rng))
        for index in rng.permutation(len(obfuscations))[: count - 1]:
            weights[obfuscations[index]] += 2 * count**0.5 / len(obfuscations)
    return weights


def _generate_obfuscations(window: bytes, rng: np.random.Generator) -> Iterator[bytes]:
    for position in range(2, len(window) - 1):
        for char_code in (0, rng.integers(1, 27)):
            yield window[:position] + bytes([char_code]) + window[position:]
