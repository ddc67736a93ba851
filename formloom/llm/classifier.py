"""Score document quality using random-indexing word vectors.

In random indexing (Kanerva et al., 2000; Sahlgren, 2005) every word has a fixed, sparse index
vector, and its context vector is the sum of its neighbours' index vectors. The sums are computed in
a single pass over the corpus, with no training loop. Words are hashed into buckets, so the table
size is independent of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    list_array,
    mix64,
    lengths_to_offsets,
    find_runs,
)
from formloom.llm.corpus import read_corpus, sanitize_text
from formloom.llm.network import Network, fit_network
from formloom.llm.tasks import slice_by_size, apply_array_udf, aggregate_counts
from formloom.llm.words import split_words, word_buckets

N_BUCKETS, WIDTH, N_SPIKES = 1 << 15, 64, 4
N_FEATURES = 3 * WIDTH + 3
# Give each pooled vector the weight of one scalar feature so that the vectors do not dominate.
_FEATURE_SCALES = np.repeat([WIDTH**-0.5, 1.0], [3 * WIDTH, 3])
MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class QualityClassifier:
    """Broadcast context vectors and the network that scores the pooled features."""

    contexts: Broadcast
    network: Network

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1, based only on the full `text`.

        Every row is scored. Null text is treated as empty, and identical texts get the same score.
        An existing `score` column is replaced.
        """
        contexts, network = self.contexts, self.network

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(pool_word_vectors(texts, contexts.value)).round(9)
            )

        scores = apply_array_udf(
            documents.sparkSession, sanitize_text(), score_batch, "double"
        )
        return documents.withColumn("score", scores)


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityClassifier:
    """Fit word vectors on all documents and train the network on `labels` (`doc_id`, `label`).

    Training uses at most `max_examples` labelled documents, sampled by id hash. Labels other than
    0 and 1, labels for unknown documents and conflicting labels are ignored, and repeated labels
    are deduplicated. If no labels remain, every score is 0.5. See `read_corpus` for how ids are
    handled.
    """
    spark = documents.sparkSession
    texts = read_corpus(documents).texts.withColumn("text", sanitize_text())
    contexts = spark.sparkContext.broadcast(fit_context_vectors(texts))

    valid_labels = (
        labels.select("doc_id", F.col("label").cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    ordered_labels = valid_labels.join(texts, "doc_id", "left_semi").orderBy(
        F.xxhash64("doc_id")
    )
    examples = texts.join(F.broadcast(ordered_labels.limit(max_examples)), "doc_id")

    def extract_features(batch: pa.Array) -> pa.Array:
        return list_array(
            pool_word_vectors(batch, contexts.value).ravel(),
            np.full(len(batch), N_FEATURES),
        )

    features = apply_array_udf(
        spark, F.col("text"), extract_features, "array<float>"
    ).alias("features")
    table = examples.select("doc_id", "label", features).toArrow().sort_by("doc_id")
    matrix = flatten_lists(table["features"])[0].reshape(-1, N_FEATURES)
    return QualityClassifier(
        contexts, fit_network(matrix, table["label"].to_numpy(), _FEATURE_SCALES)
    )


def fit_context_vectors(texts: DataFrame) -> np.ndarray:
    """Return the L2-normalized sum of neighbouring index vectors for each word bucket."""
    sums = aggregate_counts(
        texts.select("text"), _accumulate_contexts, N_BUCKETS * WIDTH
    ).reshape(N_BUCKETS, WIDTH)
    return (sums / np.maximum(1, np.linalg.norm(sums, axis=1, keepdims=True))).astype(
        np.float32
    )


def pool_word_vectors(texts: pa.Array, contexts: np.ndarray) -> np.ndarray:
    """Return one feature vector per text, all zeros for a text with no words.

    The features are the mean context vector over all words and over distinct words, the mean index
    vector of the word shapes, the norm of the words' mean index vector (which increases with
    repetition), the fraction of distinct words, and the log of the total word count.
    """
    words = split_words(texts)
    buckets = word_buckets(words.distinct, N_BUCKETS)[words.codes]
    shapes = _shape_buckets(words.distinct)[words.codes]
    index_table = index_vectors()
    features = np.zeros((len(texts), N_FEATURES), np.float32)
    counts = words.counts()
    for row, start, n_words in zip(features, lengths_to_offsets(counts), counts):
        if n_words:
            bucket_ids, freqs = _bucket_frequencies(buckets[start : start + n_words])
            shape_ids, shape_freqs = _bucket_frequencies(
                shapes[start : start + n_words]
            )
            vectors = contexts.take(bucket_ids, axis=0)
            row[:WIDTH] = freqs @ vectors
            row[WIDTH : 2 * WIDTH] = np.full_like(freqs, 1 / len(bucket_ids)) @ vectors
            row[2 * WIDTH : -3] = shape_freqs @ index_table.take(shape_ids, axis=0)
            repetition_score = np.linalg.norm(
                freqs @ index_table.take(bucket_ids, axis=0)
            )
            row[-3:] = repetition_score, len(bucket_ids) / n_words, np.log1p(n_words)
    return features


def _bucket_frequencies(buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_buckets = np.sort(buckets)
    starts, lengths = find_runs(sorted_buckets)
    return sorted_buckets[starts], (lengths / len(buckets)).astype(np.float32)


def _accumulate_contexts(sums: np.ndarray, batch: pa.RecordBatch) -> None:
    """Add neighbours' index vectors to `sums`, reversing the left one to encode word order."""
    indices, signs = _sparse_index_entries()
    for chunk in slice_by_size(batch["text"]):
        words = split_words(batch["text"][chunk])
        buckets = word_buckets(words.distinct, N_BUCKETS)[words.codes]
        same_text = words.owners[1:] == words.owners[:-1]
        left = buckets[:-1][same_text]
        right = buckets[1:][same_text]
        for index, sign in zip(indices, signs):
            np.add.at(sums, left * WIDTH + index[right], sign[right])
            np.add.at(sums, right * WIDTH + (WIDTH - 1 - index)[left], sign[left])


def _shape_buckets(words: pa.Array) -> np.ndarray:
    """Bucket words by shape: case, approximate length, and first and last character class."""
    char_classes = np.arange(256)
    for char_class, first, last in ("aaz", "AAZ", "009", "a\x80\xff"):
        char_classes[ord(first) : ord(last) + 1] = ord(char_class)
    data, lengths = flatten_bytes(words)
    data = np.append(data, np.uint8(0))
    offsets = lengths_to_offsets(lengths)
    shapes = char_classes[data[offsets[:-1]]] << 8 | char_classes[data[offsets[1:] - 1]]
    shapes = shapes << 8 | np.frexp(lengths)[1]
    shapes = shapes << 1 | pc.utf8_is_upper(words).to_numpy(zero_copy_only=False)
    return (mix64(shapes) % N_BUCKETS).astype(np.int64)


def _sparse_index_entries() -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and signs of the non-zero entries in each bucket's index vector."""
    hashes = (
        mix64(np.arange(N_SPIKES * N_BUCKETS))
        .view(np.int64)
        .reshape(N_SPIKES, N_BUCKETS)
    )
    return hashes % WIDTH, np.where(hashes < 0, -1, 1)


@lru_cache(maxsize=1)
def index_vectors() -> np.ndarray:
    vectors = np.zeros((N_BUCKETS, WIDTH), np.float32)
    for index, sign in zip(*_sparse_index_entries()):
        vectors[np.arange(N_BUCKETS), index] += sign / np.sqrt(N_SPIKES)
    return vectors
