"""Score documents with a GRU language model trained on the same corpus.

Each text is tokenized into ASCII-lowercased words followed by one end token. The corpus is read in three passes:

1. Compute exact token counts in a distributed table.
2. Train the network for one epoch. Documents are hash-partitioned into shards, the shards of each round train in
   parallel from the same weights, and Spark averages the results. The weights do not depend on cluster size.
3. Score each document in full. The vocabulary holds the most frequent words plus one out-of-vocabulary token, whose
   probability is split among the remaining words by count, so scores are true probabilities over an open vocabulary.

Counts of frequent words are broadcast. The remaining words are joined, and are too rare to cause skew.

A null or empty text yields only the end token. Long texts are scored without truncation, carrying the hidden state
throughout. Every input row is counted and scored, even if its id is null or duplicated. With no training documents,
scores come from the untrained model. Empty input produces empty output.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.gru import END, RARE, RecurrentModel
from scoreloom.llm.text import (
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    split_batches_by_bytes,
    split_words,
)
from scoreloom.shipping import ship_library
from scoreloom.sources.tables import stored

# Words are never empty, so the empty string is a safe sentinel for the end token.
_END_TOKEN = ""

# Longer words are replaced by their SHA-256 digest to bound the broadcast size.
_MAX_WORD_BYTES = 64

_BATCH_BYTES = 12 << 20
_BANDS_PER_DOUBLING = 4

# Weights are quantized to multiples of this step before averaging, because integer sums are order-independent.
_WEIGHT_QUANTIZATION_STEP = 2.0**-24


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training hyperparameters. ``broadcast_words`` affects only the query plan."""

    vocabulary: int = 4096
    classes: int = 32
    hidden: int = 16
    window: int = 16
    waves: int = 4
    shard_tokens: int = 1 << 21
    updates_per_shard: int = 256
    rate: float = 0.03
    seed: int = 42
    broadcast_words: int = 1 << 18


@dataclass(frozen=True)
class TokenCounts:
    """Corpus token counts. ``table`` holds each training ``token`` with its count ``n``.

    ``frequent`` is a bounded subset of ``table``, plus frequent tokens seen only in held-out text, with a count of 0.
    Its first ``listed`` rows are the network's vocabulary, ordered by token id starting at ``END``.
    """

    table: DataFrame
    frequent: pa.Table
    listed: int
    total: int
    distinct: int

    def by_id(self) -> np.ndarray:
        """Return the training counts indexed by token id."""
        vocab_counts = self.frequent["n"][: self.listed].to_numpy()
        return np.concatenate(([self.total - vocab_counts.sum()], vocab_counts))


@dataclass(frozen=True)
class LanguageModel:
    """Token counts and a recurrent network fitted on a corpus."""

    counts: TokenCounts
    network: RecurrentModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        held_out: Column,
        config: LanguageModelConfig = LanguageModelConfig(),
    ) -> LanguageModel:
        """Fit the model on the ``doc_id`` and ``text`` of rows where ``held_out`` is false or null."""
        ship_library(documents.sparkSession)
        texts_df = _select_texts(documents, held_out)
        counts = _count_tokens(texts_df, config)
        return cls(counts, _train(texts_df.where(~F.col("held_out")), counts, config))

    def score(self, documents: DataFrame, held_out: Column) -> DataFrame:
        """Return each ``doc_id`` with its ``held_out`` flag, token counts, two scores and ``perplexity``.

        ``score`` is the text's log10 probability. ``base_score`` is its log10 probability under a unigram model with
        additive smoothing (alpha = 0.5), where all unseen words share one extra token.
        """
        counts = self.counts
        counts_by_id = self.counts.by_id()
        partial_df = self._scored(_select_texts(documents, held_out))
        partial_df = stored(
            partial_df.withColumn("row", F.monotonically_increasing_id()), "scores"
        )
        tail_tokens_df = partial_df.select(
            "row", F.explode("unlisted").alias("token")
        ).join(counts.table, "token")
        tail_scores_df = tail_tokens_df.groupBy("row").agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(2 * F.col("n") + 1)).alias("more_credit"),
        )
        scored_df = (
            partial_df.drop("unlisted")
            .join(tail_scores_df, "row", "left")
            .fillna(0, ["more_known", "more_credit"])
        )

        # A token's smoothed probability is (2n + 1), normalized over either all tokens or only out-of-vocabulary ones.
        log_norm_all = math.log10(2 * counts.total + counts.distinct + 1)
        log_norm_rare = math.log10(
            2 * counts_by_id[RARE]
            + counts.distinct
            - np.count_nonzero(counts_by_id[END:])
            + 1
        )
        rare_log_counts = F.col("rare_credit") + F.col("more_credit")
        score = (
            F.col("network_score") + rare_log_counts - F.col("n_rare") * log_norm_rare
        )
        return scored_df.select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.col("more_known")).alias("n_known"),
            F.lit(counts.total).cast("bigint").alias("train_tokens"),
            (
                F.col("listed_credit")
                + rare_log_counts
                - F.col("n_tokens") * log_norm_all
            ).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
        )

    def _scored(self, texts_df: DataFrame) -> DataFrame:
        """Compute partial scores from the broadcast counts, and list the long-tail words that still need a join."""
        network = self.network
        vocab_size = self.counts.listed
        broadcast_counts = texts_df.sparkSession.sparkContext.broadcast(
            self.counts.frequent
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            log_count_lookup = np.log10(
                2 * np.append(broadcast_counts.value["n"].to_numpy(), 0) + 1
            )
            for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
                words, word_offsets = _words(batch["text"])
                indices, offsets = _lookup_token_indices(
                    words, word_offsets, broadcast_counts.value["token"]
                )
                ids = _ids(indices, vocab_size)
                log_counts = log_count_lookup[indices]
                needs_join = np.delete(indices < 0, offsets[1:] - 1)
                columns = {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": np.diff(offsets),
                    "n_known": segment_sums(log_counts > 0, offsets),
                    "n_rare": segment_sums(ids == RARE, offsets),
                    "listed_credit": np.add.reduceat(
                        log_counts * (ids != RARE), offsets[:-1]
                    ),
                    "rare_credit": np.add.reduceat(
                        log_counts * (ids == RARE), offsets[:-1]
                    ),
                    "network_score": network.log_likelihoods(ids, offsets)
                    / math.log(10),
                    "unlisted": to_list_array(
                        words.filter(needs_join),
                        lengths_to_offsets(needs_join)[word_offsets],
                    ),
                }
                yield pa.record_batch(columns)

        return texts_df.mapInArrow(
            score_batches,
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, n_rare bigint, "
            "listed_credit double, rare_credit double, network_score double, unlisted array<string>",
        )


def _select_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), is_held_out
    )


def _count_tokens(texts_df: DataFrame, config: LanguageModelConfig) -> TokenCounts:
    partial_df = texts_df.select("text", "held_out").mapInArrow(
        _count_batches, "token string, n bigint, mentions bigint"
    )
    counts_df = stored(
        partial_df.groupBy("token").agg(
            F.sum("n").alias("n"), F.sum("mentions").alias("mentions")
        ),
        "counts",
    )
    train_counts_df = counts_df.where(F.col("n") > 0).select("token", "n")
    total, distinct = train_counts_df.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()

    # Derive the cutoffs from histograms so that only a bounded number of rows is sorted or collected.
    is_end = F.col("token") == _END_TOKEN
    candidates_df = train_counts_df.where(
        ~is_end
        & (_band("n") >= _find_cutoff_band(train_counts_df, "n", config.vocabulary))
    )
    top_words = (
        candidates_df.orderBy(F.desc("n"), "token")
        .limit(config.vocabulary - END - 1)
        .toArrow()
    )
    is_frequent = _band("mentions") > _find_cutoff_band(
        counts_df, "mentions", config.broadcast_words
    )
    frequent = counts_df.where(is_frequent | is_end).select("token", "n").toArrow()
    end_count = pc.sum(
        frequent.filter(pc.field("token") == _END_TOKEN)["n"], min_count=0
    ).as_py()
    vocab = pa.concat_tables(
        [pa.table({"token": [_END_TOKEN], "n": [end_count]}), top_words]
    )
    frequent_oov = frequent.filter(~pc.field("token").isin(vocab["token"]))
    return TokenCounts(
        train_counts_df,
        pa.concat_tables([vocab, frequent_oov]).combine_chunks(),
        vocab.num_rows,
        total,
        distinct,
    )


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-batch token counts: ``n`` over training text and ``mentions`` over all text."""
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        words, offsets = _words(batch["text"])
        is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)
        encoded = words.dictionary_encode()
        indices = encoded.indices.to_numpy()
        num_distinct = len(encoded.dictionary)
        counts = np.bincount(
            indices[np.repeat(is_training, np.diff(offsets))], minlength=num_distinct
        )
        yield pa.record_batch(
            {
                "token": encoded.dictionary,
                "n": counts,
                "mentions": np.bincount(indices, minlength=num_distinct),
            }
        )
        yield pa.record_batch(
            {
                "token": [_END_TOKEN],
                "n": [is_training.sum()],
                "mentions": [batch.num_rows],
            }
        )


def _band(count_col: str) -> Column:
    return F.floor(_BANDS_PER_DOUBLING * F.log2(count_col))


def _find_cutoff_band(counts_df: DataFrame, count_col: str, capacity: int) -> int:
    """Return the highest frequency band with more than ``capacity`` tokens in or above it, or -1 if there is none."""
    for band, num_tokens in sorted(
        counts_df.groupBy(_band(count_col)).count().collect(), reverse=True
    ):
        capacity -= num_tokens
        if capacity < 0:
            return band
    return -1


def _train(
    texts_df: DataFrame, counts: TokenCounts, config: LanguageModelConfig
) -> RecurrentModel:
    network = RecurrentModel.from_counts(
        counts.by_id(), config.classes, config.hidden, config.seed
    )
    vocab = pa.array(counts.frequent["token"][: counts.listed].to_pylist())
    num_shards = max(math.ceil(counts.total / (config.waves * config.shard_tokens)), 1)
    hashed_df = texts_df.select(
        "text", F.xxhash64(F.lit(config.seed), "doc_id", "text").alias("draw")
    )
    sharded_df = hashed_df.withColumn(
        "shard", F.pmod(F.shiftright("draw", 24), num_shards).cast("int")
    )
    for round_index in range(config.waves):
        round_df = sharded_df.where(
            F.pmod("draw", config.waves) == round_index
        ).repartitionById(num_shards, "shard")
        network = _train_round(
            round_df,
            network,
            vocab,
            config,
            config.rate * (1 - round_index / config.waves),
        )
    return network


def _train_round(
    texts_df: DataFrame,
    network: RecurrentModel,
    vocab: pa.Array,
    config: LanguageModelConfig,
    learning_rate: float,
) -> RecurrentModel:
    def train_shard(shard: pa.Table) -> pa.Table:
        indices, _ = _lookup_token_indices(
            *_words(shard.sort_by("draw")["text"].combine_chunks()), vocab
        )
        shard_network = network.trained(
            _ids(indices, len(vocab)),
            config.window,
            config.updates_per_shard,
            learning_rate,
        )
        return pa.table(
            {
                "grains": [
                    np.rint(shard_network.vector / _WEIGHT_QUANTIZATION_STEP).astype(
                        np.int64
                    )
                ]
            }
        )

    weights_df = (
        texts_df.groupBy("shard")
        .applyInArrow(train_shard, "grains array<bigint>")
        .select(F.posexplode("grains"))
    )
    mean_weights = (
        weights_df.groupBy("pos")
        .agg((F.sum("col") / F.count("*")).alias("grains"))
        .toArrow()
        .sort_by("pos")
    )
    if not mean_weights.num_rows:
        return network
    return network.with_vector(
        (mean_weights["grains"].to_numpy() * _WEIGHT_QUANTIZATION_STEP).astype(
            np.float32
        )
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    is_long = pc.greater(pc.binary_length(words), _MAX_WORD_BYTES)
    if is_long.true_count:
        digests = [
            f" {hashlib.sha256(word).hexdigest()}"
            for word in words.filter(is_long).cast(pa.binary()).to_pylist()
        ]
        words = pc.replace_with_mask(words, is_long, pa.array(digests, words.type))
    return words, offsets


def _lookup_token_indices(
    words: pa.Array, offsets: np.ndarray, tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's index in ``tokens`` (-1 if absent) and the document offsets.

    The end token is appended to each document and must be the first entry of ``tokens``.
    """
    indices = pc.index_in(words, value_set=tokens).fill_null(-1).to_numpy()
    return np.insert(indices, offsets[1:], 0), offsets + np.arange(len(offsets))


def _ids(indices: np.ndarray, vocab_size: int) -> np.ndarray:
    return np.where((indices >= 0) & (indices < vocab_size), indices + END, RARE)
