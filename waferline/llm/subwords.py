"""A text classifier over bags of character n-grams (Joulin et al. 2017; Bojanowski et al. 2017).

Each word is padded with boundary markers and split into n-grams. A text is represented by the mean
of its n-gram embeddings, which a linear softmax layer maps to class probabilities. Out-of-vocabulary
words, such as misspellings, are still represented by the n-grams they share with known words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from waferline.llm import ragged
from waferline.llm.words import HASH_MULTIPLIER, TokenizedTexts

_WORD_BATCH_SIZE = 50_000
# Embedding scale: a salient n-gram is averaged with thousands of others, so it needs larger updates.
_REACH = 100.0


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    An n-gram gets an embedding if its rates differ between classes by more than two standard errors.
    All others map to the zero vector. Candidates are counted in ``2 ** hash_bits`` hash buckets.
    """

    shortest: int = 3
    longest: int = 7
    hash_bits: int = 23
    dimensions: int = 16
    steps: int = 150
    learning_rate: float = 0.1
    weight_decay: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 2 <= self.shortest <= self.longest:
            raise ValueError("n-grams need at least two characters")


class SubwordClassifier:
    """A binary classifier whose embeddings and softmax layer are trained with full-batch Adam.

    ``sample_weights`` gives the number of texts each example represents. With no examples every
    text scores 0.5, and with a single class all predictions are biased towards that class.
    """

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        training: TrainingConfig,
    ) -> None:
        self._training = training
        words = TokenizedTexts(texts)
        self._hashes, salience = self._telling_ngrams(words, labels)
        self._slots = self._marked(self._bucket(self._hashes))
        self.embeddings, self.output, self.bias = _train(
            self._bags(words), labels, sample_weights, salience, training
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of class 1. Texts without words use the zero vector."""
        # Averaging and the output layer are both linear, so each embedding is projected just once.
        logits = (
            self._bags(TokenizedTexts(texts)).average(self.embeddings @ self.output)
            + self.bias
        )
        return _softmax(logits)[:, 1]

    def _ngrams(self, vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word id and hash of every n-gram, in batches."""
        for batch_start in range(0, len(vocabulary), _WORD_BATCH_SIZE):
            word_batch = vocabulary.slice(batch_start, _WORD_BATCH_SIZE).to_numpy(
                zero_copy_only=False
            )
            joined_text = (
                b" ".join([b"", *word_batch, b""]).decode(errors="replace").lower()
            )
            code_points = np.frombuffer(joined_text.encode("utf-32-le"), "<u4").astype(
                np.uint64
            )
            word_ids = np.cumsum(code_points == ord(" ")) + (batch_start - 1)
            hashes = np.zeros(len(code_points) + 1, np.uint64)
            for n in range(1, min(self._training.longest, len(code_points)) + 1):
                hashes = (hashes[:-1] + code_points[n - 1 :]) * HASH_MULTIPLIER
                if n >= self._training.shortest:
                    within_word = word_ids[: len(hashes)] == word_ids[n - 2 : -1]
                    yield word_ids[: len(hashes)][within_word], hashes[within_word]

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._training.hash_bits)).view(np.int64)

    def _marked(self, buckets: np.ndarray) -> np.ndarray:
        bucket_mask = np.zeros(1 << self._training.hash_bits, bool)
        bucket_mask[buckets] = True
        return bucket_mask

    def _telling_ngrams(
        self, words: TokenizedTexts, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select salient buckets, then n-grams within them; return sorted hashes and their salience."""
        text_word_pairs = ragged.sorted_unique(words.owners << 32 | words.codes)
        doc_freqs = np.zeros((2, len(words.vocabulary)), np.float32)
        np.add.at(
            doc_freqs,
            (labels[text_word_pairs >> 32], text_word_pairs & 0xFFFFFFFF),
            np.float32(1),
        )
        counts = np.zeros((2, 1 << self._training.hash_bits), np.float32)
        for word_ids, hashes in self._ngrams(words.vocabulary):
            for label in (0, 1):
                np.add.at(
                    counts[label], self._bucket(hashes), doc_freqs[label][word_ids]
                )
        class_totals = counts.sum(axis=1, keepdims=True) + 1
        candidates = np.flatnonzero(counts[0] + counts[1] > 1)
        bucket_mask = self._marked(
            candidates[_select_salient_features(counts[:, candidates], class_totals)[0]]
        )

        word_ids, hashes, _ = self._ngrams_in(bucket_mask, words.vocabulary)
        unique_indices, ngram_ids = ragged.distinct(hashes)
        counts = np.stack(
            [np.bincount(ngram_ids, doc_freqs[label][word_ids]) for label in (0, 1)]
        )
        selected, salience = _select_salient_features(counts, class_totals)
        return hashes[unique_indices[selected]], salience

    def _ngrams_in(
        self, bucket_mask: np.ndarray, vocabulary: pa.Array
    ) -> tuple[np.ndarray, ...]:
        """Return word ids and hashes of n-grams in selected buckets, and total n-grams per word."""
        ngram_counts = np.zeros(len(vocabulary))
        matched_word_ids = [np.empty(0, np.int64)]
        matched_hashes = [np.empty(0, np.uint64)]
        for word_ids, hashes in self._ngrams(vocabulary):
            ngram_counts += np.bincount(word_ids, minlength=len(ngram_counts))
            is_selected = bucket_mask[self._bucket(hashes)]
            matched_word_ids.append(word_ids[is_selected])
            matched_hashes.append(hashes[is_selected])
        return (
            np.concatenate(matched_word_ids),
            np.concatenate(matched_hashes),
            ngram_counts,
        )

    def _bags(self, words: TokenizedTexts) -> "_Bags":
        word_ids, hashes, ngram_counts = self._ngrams_in(self._slots, words.vocabulary)
        feature_ids = np.searchsorted(self._hashes, hashes)
        has_embedding = self._hashes.take(feature_ids, mode="clip") == hashes
        return _Bags(
            words, ngram_counts, word_ids[has_embedding], feature_ids[has_embedding]
        )


class _Bags:
    """A sparse matrix of relative n-gram frequencies, factored as text-by-word times word-by-feature."""

    def __init__(
        self,
        words: TokenizedTexts,
        ngram_counts: np.ndarray,
        word_ids: np.ndarray,
        feature_ids: np.ndarray,
    ) -> None:
        self._n_texts = len(words.counts)
        self._n_words = len(ngram_counts)
        self._owners, self._rows = word_ids, feature_ids
        ngrams_per_text = np.bincount(
            words.owners, ngram_counts[words.codes], self._n_texts
        )
        has_features = (np.bincount(word_ids, minlength=self._n_words) > 0)[words.codes]
        self._texts = words.owners[has_features]
        self._codes = words.codes[has_features].astype(np.int64)
        self._shares = 1 / ngrams_per_text[self._texts]

    def average(self, vectors: np.ndarray) -> np.ndarray:
        """Mean-pool the feature vectors into one vector per text."""
        averages = np.empty((self._n_texts, vectors.shape[1]))
        for dim, values in enumerate(vectors.T):
            word_sums = np.bincount(self._owners, values[self._rows], self._n_words)
            contributions = word_sums[self._codes] * self._shares
            averages[:, dim] = np.bincount(self._texts, contributions, self._n_texts)
        return averages

    def pull_back(self, text_grads: np.ndarray, n_features: int) -> np.ndarray:
        """Backpropagate gradients from the pooled text vectors to the feature vectors."""
        feature_grads = np.empty((n_features, text_grads.shape[1]))
        for dim, values in enumerate(text_grads.T):
            word_grads = np.bincount(
                self._codes, values[self._texts] * self._shares, self._n_words
            )
            feature_grads[:, dim] = np.bincount(
                self._rows, word_grads[self._owners], n_features
            )
        return feature_grads


def _select_salient_features(
    counts: np.ndarray, class_totals: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return indices and salience of features whose absolute log rate ratio exceeds two standard errors."""
    counts = counts + 2 * class_totals / class_totals.sum()
    log_rates = np.log(counts / class_totals)
    salience = np.abs(log_rates[1] - log_rates[0]) - 2 * np.sqrt(
        (1 / counts).sum(axis=0)
    )
    selected = np.flatnonzero(salience > 0)
    return selected, salience[selected]


def _train(
    bags: _Bags,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    salience: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Jointly fit the embeddings, output layer and bias by minimising weighted cross-entropy."""
    rng = np.random.default_rng(training.seed)
    scale = _REACH * salience[:, None]
    unscaled_embeddings = np.zeros((len(salience), training.dimensions))
    output_weights = rng.normal(0, 0.1, (training.dimensions, 2))
    bias = np.zeros(2)
    params = (unscaled_embeddings, output_weights, bias)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    targets = np.eye(2)[labels]
    loss_weights = (sample_weights / sample_weights.sum())[:, None]
    for step in range(1, training.steps + 1):
        embeddings = scale * unscaled_embeddings
        logit_grads = (
            _softmax(bags.average(embeddings @ output_weights) + bias) - targets
        ) * loss_weights
        feature_grads = bags.pull_back(logit_grads, len(salience))
        grads = (
            scale * (feature_grads @ output_weights.T)
            + training.weight_decay * unscaled_embeddings,
            embeddings.T @ feature_grads + training.weight_decay * output_weights,
            logit_grads.sum(axis=0),
        )
        step_size = training.learning_rate * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-12)
    return scale * unscaled_embeddings, output_weights, bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
