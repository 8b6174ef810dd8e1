"""A toxicity classifier that feeds mean-pooled subword embeddings to a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification", with the hashed
character n-grams of Bojanowski et al. (both 2017). An out-of-vocabulary misspelling shares most of
its n-grams, and therefore most of its embeddings, with the original word.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm import arrays
from tickloom.llm.words import split_words
from tickloom.session import register_pickle_by_value
from tickloom.sources.scratch import materialise

SAMPLE_ROWS = 40_000
SAMPLE_BYTES = 16 << 20
_SUBWORD_BITS = 21
_NGRAM_LENGTHS = range(3, 7)
_BATCH_BYTES = 4 << 20
_ENTRIES_PER_BATCH = 1 << 17
_STANDARD_ERRORS = 2.5


class _Counts(NamedTuple):
    """A sparse count matrix in coordinate (COO) format, with one entry per occurrence."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        product = np.zeros(self.shape[0])
        vector = vector.astype(float, copy=False)
        for start in range(0, len(self.rows), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            np.add.at(product, self.rows[batch], vector[self.columns[batch]])
        return product

    def transposed(self) -> "_Counts":
        return _Counts(self.columns, self.rows, self.shape[::-1])

    def distinct(self) -> "_Counts":
        entries = self.rows.astype(np.int64) << 32 | self.columns
        entries.sort()
        entries = entries[np.diff(entries, prepend=-1) > 0]
        return _Counts(
            (entries >> 32).astype(np.int32), entries.astype(np.int32), self.shape
        )

    def only_columns(self, column_mask: np.ndarray) -> "_Counts":
        entry_mask = column_mask[self.columns]
        return _Counts(self.rows[entry_mask], self.columns[entry_mask], self.shape)


class _Bags(NamedTuple):
    """Bags of subwords: text-by-word and word-by-subword matrices, plus subword counts per text."""

    words: _Counts
    subwords: _Counts
    sizes: np.ndarray

    def means(self, subword_values: np.ndarray) -> np.ndarray:
        return self.words.times(self.subwords.times(subword_values)) / self.sizes

    def gradient(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``means`` to backpropagate from texts to subwords."""
        word_gradient = self.words.transposed().times(text_values / self.sizes)
        return self.subwords.transposed().times(word_gradient)

    def only(self, subword_mask: np.ndarray) -> "_Bags":
        """Filter subwords by ``subword_mask`` and reindex them, preserving the original sizes."""
        rows, columns, (num_words, _) = self.subwords.only_columns(subword_mask)
        subwords = _Counts(
            rows, np.cumsum(subword_mask)[columns] - 1, (num_words, subword_mask.sum())
        )
        word_mask = np.bincount(rows, minlength=num_words) > 0
        return _Bags(self.words.only_columns(word_mask), subwords, self.sizes)


def _build_word_bags(texts: pa.Array) -> _Bags:
    """Build bags of subwords after lowercasing words and stripping surrounding punctuation."""
    text_indices, token_ids, raw_vocabulary = split_words(texts)
    normalised = pc.utf8_trim(pc.utf8_lower(raw_vocabulary), string.punctuation)
    word_ids, vocabulary = arrays.factorize(normalised)
    words = _Counts(
        text_indices.astype(np.int32),
        word_ids[token_ids],
        (len(texts), len(vocabulary)),
    )
    subwords = _count_subwords(vocabulary)
    sizes = words.times(np.bincount(subwords.rows, minlength=len(vocabulary)))
    return _Bags(words, subwords, np.maximum(sizes, 1))


def _count_subwords(words: pa.Array) -> _Counts:
    """Count each word's hashed subwords: the whole word and the character n-grams of ``<word>``."""
    rows = [np.zeros(0, np.int32)]
    columns = [np.zeros(0, np.int32)]
    for batch in arrays.chunk_slices(
        pc.binary_length(words).to_numpy(), _ENTRIES_PER_BATCH
    ):
        for word_indices, hashes in _hash_subwords(words[batch].to_pylist()):
            rows.append((word_indices + batch.start).astype(np.int32))
            columns.append((hashes >> (64 - _SUBWORD_BITS)).astype(np.int32))
    return _Counts(
        np.concatenate(rows), np.concatenate(columns), (len(words), 1 << _SUBWORD_BITS)
    )


def _hash_subwords(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    delimited = "".join(f"<{word}>" for word in words)
    char_hashes = arrays.mix64(
        np.frombuffer(delimited.encode("utf-32-le"), np.uint32) + 1
    )
    lengths = np.array([len(word) + 2 for word in words], np.int64)
    word_indices = arrays.parent_indices(lengths)
    positions = arrays.concat_ranges(0, lengths)

    word_hashes = np.zeros(len(words), np.uint64)
    np.add.at(
        word_hashes,
        word_indices,
        arrays.mix64(char_hashes + positions.astype(np.uint64)),
    )
    yield np.arange(len(words)), word_hashes
    ngram_hashes = char_hashes
    for length in range(2, _NGRAM_LENGTHS.stop):
        ngram_hashes = np.roll(ngram_hashes, 1) * arrays.GOLDEN_GAMMA + char_hashes
        if length in _NGRAM_LENGTHS:
            is_complete = positions >= length - 1
            yield word_indices[is_complete], ngram_hashes[is_complete]


@dataclass(frozen=True)
class ToxicityModel:
    """Subword embeddings and softmax parameters. Ids not in ``subwords`` have zero embeddings."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        # Mean pooling and the output layer are both linear, so the layer can be applied first.
        margins = np.zeros(1 << _SUBWORD_BITS)
        margins[self.subwords] = _margin(self.embeddings @ self.weights)
        scores = np.zeros(len(texts))
        for batch in arrays.chunk_slices(
            pc.binary_length(texts).to_numpy(), _BATCH_BYTES
        ):
            scores[batch] = _softmax(
                _build_word_bags(texts[batch]).means(margins) + _margin(self.bias)
            )
        return scores


def _margin(logits: np.ndarray) -> np.ndarray:
    return logits[..., 1] - logits[..., 0]


def _softmax(margin: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of a binary softmax from the logit difference."""
    return np.exp(-np.logaddexp(0, -margin))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, computed solely from the row's full ``text``.

    Every row is scored regardless of its id. Null or blank texts are scored on the bias alone.
    """
    return docs.withColumn("score", _score_toxicity(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(_score_toxicity(docs, model) < threshold)


def _score_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    register_pickle_by_value()
    # Safe to broadcast: the number of hash buckets bounds the model size for any training set.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(ToxicityModel(**broadcast_model.value).scores(texts))

    return F.arrow_udf(score, "double")(_valid_utf8_text())


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    dimensions: int = 8,
    steps: int = 100,
) -> ToxicityModel:
    """Train a model on the ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Training uses a stratified sample of untruncated texts, with each class limited to half of
    ``sample_rows`` and ``sample_bytes``. Texts are sampled by hash, so duplicate texts and rows
    count once, and a text with both labels is an example of each class. Null ids and labels are
    ignored. If either class is missing, all texts get the same score, which is below 0.5 unless
    the examples are toxic.
    """
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .filter("toxic in (0, 1)")
        .distinct()
    )
    texts = docs.select("doc_id", _valid_utf8_text().alias("text"))
    texts = texts.withColumns(
        {"draw": F.xxhash64("text"), "size": F.octet_length("text")}
    )
    examples = materialise(
        texts.join(valid_labels, "doc_id")
        .groupBy("toxic", "draw", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sampled_keys = pa.concat_tables(
        _sample_examples(
            examples.filter(F.col("toxic") == label),
            sample_rows // 2,
            sample_bytes // 2,
        )
        for label in (0, 1)
    )
    sample = (
        texts.join(
            F.broadcast(docs.sparkSession.createDataFrame(sampled_keys)),
            ["doc_id", "draw"],
        )
        .select("toxic", "text")
        .distinct()
        .toArrow()
        .sort_by([("toxic", "ascending"), ("text", "ascending")])
    )
    bags = _build_word_bags(sample["text"].combine_chunks())
    return _fit(bags, sample["toxic"].to_numpy(), dimensions, steps)


def _sample_examples(examples: DataFrame, max_rows: int, byte_budget: int) -> pa.Table:
    """Sample the examples with the lowest hashes, skipping any that exceed the remaining budget."""
    candidates = examples.orderBy("draw").limit(max_rows).toArrow()
    within_budget = []
    for size in candidates["size"].to_pylist():
        within_budget.append(size <= byte_budget)
        byte_budget -= size * within_budget[-1]
    return candidates.filter(pa.array(within_budget, pa.bool_()))


def _fit(bags: _Bags, labels: np.ndarray, dimensions: int, steps: int) -> ToxicityModel:
    """Minimise cross-entropy jointly over the embeddings, weights and bias using Adam."""
    log_ratios = _shrunk_log_ratios(bags, labels)
    subwords = np.flatnonzero(log_ratios)
    bags = bags.only(log_ratios > 0)

    embeddings = np.zeros((len(subwords), dimensions))
    weights = np.random.default_rng(0).normal(size=(dimensions, 2))
    bias = np.log([len(labels) - labels.sum() + 1.0, labels.sum() + 0.5])
    lr_scale = log_ratios[subwords, None] / log_ratios.max()
    optimisers = [
        _Adam(embeddings, 4 * lr_scale),
        _Adam(weights, 0.02),
        _Adam(bias, 0.05),
    ]
    signs = np.array([-1.0, 1.0])
    for _ in range(steps):
        errors = (
            _softmax(bags.means(_margin(embeddings @ weights)) + _margin(bias)) - labels
        )
        logit_grads = np.outer(bags.gradient(errors), signs)
        gradients = (
            logit_grads @ weights.T,
            embeddings.T @ logit_grads,
            errors.sum() * signs,
        )
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(gradient)
    return ToxicityModel(subwords, embeddings.astype(np.float32), weights, bias)


def _shrunk_log_ratios(bags: _Bags, labels: np.ndarray) -> np.ndarray:
    """Return each subword's absolute log ratio between classes, soft-thresholded to remove noise.

    A few words can make a long text toxic, and plain gradient descent tends to overfit to the
    other words. Each embedding's learning rate is therefore scaled by this value.
    """
    word_text_matrix = bags.words.distinct().transposed()
    counts = [
        bags.subwords.transposed().times(word_text_matrix.times(labels == label))
        for label in (0, 1)
    ]
    totals = np.array([count.sum() for count in counts])
    shrunk_ratios = np.zeros(1 << _SUBWORD_BITS)
    if totals.all():
        seen = np.logical_or(*counts)
        clean_counts, toxic_counts = (
            count[seen] + prior for count, prior in zip(counts, totals / totals.sum())
        )
        log_ratios = np.log(toxic_counts / totals[1] * totals[0] / clean_counts)
        noise_threshold = _STANDARD_ERRORS * np.sqrt(
            1 / clean_counts + 1 / toxic_counts
        )
        shrunk_ratios[seen] = np.maximum(np.abs(log_ratios) - noise_threshold, 0)
    return shrunk_ratios


class _Adam:
    """Adam optimiser (beta1=0.9, beta2=0.99) that updates one parameter array in place."""

    def __init__(self, params: np.ndarray, learning_rate: np.ndarray | float):
        self._values, self._rate = params, learning_rate
        self._mean = self._square = self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        self._values -= self._rate * self._mean / (1 - 0.9**self._steps) / rms
