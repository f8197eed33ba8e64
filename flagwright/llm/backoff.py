"""Stupid-backoff language model scoring (Brants et al., 2007), implemented with joins and aggregations.

A word's score is the relative frequency of the longest known n-gram ending in that word, multiplied by a fixed
backoff factor for each longer unseen one. Every suffix of a known n-gram is also in the corpus, so the log score
decomposes into a sum of *gains*: the log-score difference between each known n-gram and backing off by one word.
Gains depend only on the count tables. Scoring is therefore a single join of the exploded n-grams with the gains,
followed by a sum per document, with no need to regroup the lookups by word.

Counting and scoring each shuffle nearly one row per word, and those rows consist mostly of keys. Small integers
compress better than hashes, so, as in the paper, words are counted first and frequent ones are encoded by rank.
Rarer words and longer n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwright.llm.batches import (
    TextBatch,
    is_run_start,
    iter_text_batches,
    records,
    broadcast_model,
)
from flagwright.llm.frames import join_lookup
from flagwright.llm.words import ALPHANUMERIC, WordBatch
from flagwright.scaling import get_shuffle_partitions
from flagwright.session import defaults
from flagwright.sources.tables import union_by_name
from flagwright.workspace import materialize, new_scratch_folder, scratch_scope

# Gains are quantized to integer multiples of this many nats, so their sums do not depend on row order.
_GAIN_RESOLUTION = 2.0**-24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNT_BATCH_BYTES = 8 << 20
# Maximum size of the broadcast vocabulary, regardless of corpus size.
_RANKED_WORDS = 250_000
# Target number of model n-grams that each join task holds in memory.
_NGRAMS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class BackoffModel:
    """A fitted model, holding the n-gram table (`gram` key, `count` and `gain`) and the corpus word count.

    Keys depend on `vocabulary`, which holds the hashes of the most frequent words in rank order.
    """

    grams: DataFrame
    n_words: int
    order: int
    backoff: float
    vocabulary: pd.Index


def fit_backoff(
    corpus: DataFrame, order: int = 2, backoff: float = 0.4, leave_one_out: bool = False
) -> BackoffModel:
    """Fit a model on n-grams of up to `order` words. N-grams never span texts, and duplicate rows are all counted.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. When scoring the training
    corpus, set `leave_one_out` to subtract 1 from every count so that no occurrence contributes to its own score.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    discount = int(leave_one_out)
    spark = corpus.sparkSession
    grams_dir = new_scratch_folder(corpus.sparkSession, "grams")
    with scratch_scope(spark):
        word_counts = materialize(_aggregate_counts(corpus, _count_batch_words, "word"))
        n_words = max((word_counts.agg(F.sum("count")).first()[0] or 0) - discount, 1)
        vocabulary = _build_vocabulary(word_counts)
        counts = union_by_name(
            _count_ngrams(
                corpus, word_counts, broadcast_model(spark, vocabulary), order
            )
        )
        counts = materialize(
            counts.withColumn("count", F.col("count") - discount).where("count > 0")
        )
        # AQE coalesces partitions by compressed size, which would give each task more of these narrow rows to sort.
        with defaults(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            grams = materialize(
                union_by_name(_with_gains(counts, n_words, order, backoff)), grams_dir
            )
    return BackoffModel(grams, n_words, order, backoff, vocabulary)


def score_texts(
    docs: DataFrame, model: BackoffModel, max_broadcast: int = 500_000
) -> DataFrame:
    """Add `n_words`, `log_score` (the sum of per-word natural log scores) and `perplexity` columns.

    The first words of a text are scored with the available context and no penalty. An out-of-vocabulary word backs off
    once more, to a count of 1. Scores are unnormalized, so perplexities are only comparable within one model. Up to
    `max_broadcast` of the most frequent n-grams are broadcast and looked up map-side to avoid shuffling hot keys.

    Null texts and texts with no words get a `log_score` of 0 and a null `perplexity`. Ids may be null or duplicated;
    each row is scored on its own text. Empty input produces empty output.
    """
    is_frequent = F.col("count") >= _frequency_threshold(model.grams, max_broadcast)
    gains = model.grams.select("gram", "gain")
    frequent = broadcast_model(
        docs.sparkSession, _FrequentNgrams(gains.where(is_frequent).toArrow(), model)
    )

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in iter_text_batches(batch["text"]):
                yield from frequent.value.explode(
                    batch.drop_columns("text").slice(offset, len(texts)), texts
                )
                offset += len(texts)

    doc_key = _document_key(docs)
    schema = "gram long, doc long, summary struct<gain:long, grams:long, n_words:long>"
    grams = docs.select(doc_key.alias("doc"), "text").mapInArrow(explode_ngrams, schema)
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession),
        model.grams.count() // _NGRAMS_PER_TASK + 1,
    )
    rare_gains = (
        gains.where(~is_frequent)
        .repartition(num_partitions, "gram")
        .hint("shuffle_hash")
    )
    sum_exprs = {
        "gain": "coalesce(summary.gain, gain)",
        "grams": "summary.grams",
        "n_words": "summary.n_words",
    }
    doc_totals = (
        grams.repartition(num_partitions, "gram")
        .join(rare_gains, "gram", "left")
        .where(F.col("gain").isNotNull() | F.col("summary").isNotNull())
        .groupBy("doc")
        .agg(
            *(
                F.expr(f"sum({expr}) div count(summary)").alias(name)
                for name, expr in sum_exprs.items()
            )
        )
    )

    oov_baseline = F.col("grams") * math.log(model.backoff) - F.col(
        "n_words"
    ) * math.log(model.n_words)
    scores = doc_totals.select(
        "doc",
        "n_words",
        (oov_baseline + F.col("gain") * _GAIN_RESOLUTION).alias("log_score"),
    )
    scored = join_lookup(docs, doc_key, materialize(scores))
    scored = scored.withColumns(
        {name: F.coalesce(name, F.lit(0)) for name in ("n_words", "log_score")}
    )
    return scored.withColumn("perplexity", F.exp(-F.try_divide("log_score", "n_words")))


def _document_key(docs: DataFrame) -> Column:
    """Return `doc_id` if it is a unique, non-null bigint, else a hash of id and text (which requires a text scan)."""
    ids = docs.select("doc_id")
    is_unique_key = (
        ids.dtypes[0][1] == "bigint"
        and ids.agg(F.count_distinct("doc_id") == F.count("*")).first()[0]
    )
    return F.col("doc_id") if is_unique_key else F.xxhash64("doc_id", "text")


class _FrequentNgrams:
    """Broadcast lookup table of gains for the most frequent n-grams."""

    def __init__(self, gains: pa.Table, model: BackoffModel):
        self.grams = pd.Index(gains["gram"].to_numpy())
        self.vocabulary = model.vocabulary
        self.order = model.order
        # A lookup miss returns index -1, which selects the appended sentinel gain of 0.
        self.gains = np.append(gains["gain"].to_numpy(), 0)

    def explode(
        self, docs: pa.RecordBatch, texts: TextBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield a `summary` row per text with its counts and matched gain, plus a row per unmatched n-gram."""
        gain = np.zeros(len(texts), np.int64)
        ngram_counts = []
        unmatched = []
        for doc_idx, context, ending in _extract_ngrams(
            texts, self.vocabulary, self.order
        ):
            grams = _hash_ngrams(context, ending)
            gram_idx = self.grams.get_indexer(grams)
            offsets = np.searchsorted(doc_idx, np.arange(len(texts) + 1))
            gain += np.diff(np.append(0, self.gains[gram_idx].cumsum())[offsets])
            ngram_counts.append(np.diff(offsets))
            unmatched.append(
                docs.take(doc_idx[gram_idx < 0]).add_column(
                    0, "gram", pa.array(grams[gram_idx < 0])
                )
            )
        summaries = records(gain=gain, grams=sum(ngram_counts), n_words=ngram_counts[0])
        # Use the document key as the n-gram key to distribute summary rows evenly across partitions.
        yield docs.add_column(0, "gram", docs["doc"]).append_column(
            "summary", summaries
        )
        yield from (
            batch.append_column("summary", pa.nulls(len(batch), summaries.type))
            for batch in unmatched
        )


def _word_keys(hashes: np.ndarray, vocabulary: pd.Index) -> np.ndarray:
    """Encode each word as its 1-based vocabulary rank, falling back to its hash if it is not in the vocabulary."""
    ranks = vocabulary.get_indexer(hashes) + 1
    return np.where(ranks > 0, ranks, hashes)


def _extract_ngrams(
    texts: TextBatch, vocabulary: pd.Index, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of document index, context (n-1 word prefix) and ending (n-1 word suffix) for each length n.

    A unigram has context 0 and is its own ending.
    """
    words = WordBatch.of(texts.lower(), ALPHANUMERIC)
    doc_idx = words.owners()
    ending = _word_keys(words.hashes().view(np.int64), vocabulary)
    context = np.zeros_like(ending)
    for length in range(1, order + 1):
        yield doc_idx, context, ending
        if length < order:
            grams = _hash_ngrams(context, ending)
            same_doc = doc_idx[:-1] == doc_idx[1:]
            doc_idx = doc_idx[1:][same_doc]
            context = grams[:-1][same_doc]
            ending = grams[1:][same_doc]


def _hash_ngrams(context: np.ndarray, ending: np.ndarray) -> np.ndarray:
    mixed = context.view(np.uint64) * _HASH_MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64) + ending


def _aggregate_counts(
    corpus: DataFrame,
    count: Callable[[TextBatch], Iterator[pa.RecordBatch]],
    *keys: str,
) -> DataFrame:
    """Apply `count` to each text batch in the corpus and sum the partial counts by `keys`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_batches(batch["text"], _COUNT_BATCH_BYTES):
                yield from count(texts)

    partial = corpus.select("text").mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in (*keys, "count"))
    )
    # Rows are already pre-aggregated. Repartition first to avoid a large map-side hash table that would merge few rows.
    return partial.repartition(*keys).groupBy(*keys).agg(F.sum("count").alias("count"))


def _build_vocabulary(word_counts: DataFrame) -> pd.Index:
    frequent = word_counts.where(
        F.col("count") >= _frequency_threshold(word_counts, _RANKED_WORDS)
    ).toArrow()
    return pd.Index(
        frequent.sort_by([("count", "descending"), ("word", "ascending")])[
            "word"
        ].to_numpy()
    )


def _count_ngrams(
    corpus: DataFrame, word_counts: DataFrame, vocabulary: Broadcast, order: int
) -> Iterator[DataFrame]:
    """Yield n-gram counts by `length`, `context` and `ending`, reusing `word_counts` for unigrams."""

    def encode_words(hashes: pa.Array) -> pa.Array:
        return pa.array(_word_keys(hashes.to_numpy(), vocabulary.value))

    unigrams = word_counts.withColumn(
        "ending", F.arrow_udf(encode_words, "long")("word")
    )
    yield unigrams.selectExpr("1L as length", "0L as context", "ending", "count")
    if order > 1:
        keys = ("length", "ending", "context")
        yield _aggregate_counts(
            corpus,
            lambda texts: _count_batch_ngrams(texts, vocabulary.value, order),
            *keys,
        )


def _count_batch_words(texts: TextBatch) -> Iterator[pa.RecordBatch]:
    hashes, counts = np.unique(
        WordBatch.of(texts.lower(), ALPHANUMERIC).hashes().view(np.int64),
        return_counts=True,
    )
    yield pa.record_batch({"word": hashes, "count": counts})


def _count_batch_ngrams(
    texts: TextBatch, vocabulary: pd.Index, order: int
) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of two or more words in a text batch."""
    for length, (_, context, ending) in enumerate(
        islice(_extract_ngrams(texts, vocabulary, order), 1, None), start=2
    ):
        # Sort to group equal n-grams. Ordering by count and rank keeps adjacent rows similar, so they compress well.
        sort_idx = np.argsort((context << 24) + ending)
        run_starts = np.flatnonzero(
            is_run_start(context[sort_idx]) | is_run_start(ending[sort_idx])
        )
        counts = np.diff(run_starts, append=len(ending))
        sort_idx = sort_idx[run_starts[np.argsort(counts, kind="stable")]]
        columns = {
            "ending": ending[sort_idx],
            "context": context[sort_idx],
            "count": np.sort(counts),
        }
        yield pa.record_batch({"length": np.full(len(run_starts), length), **columns})


def _with_gains(
    counts: DataFrame, n_words: int, order: int, backoff: float
) -> Iterator[DataFrame]:
    """Yield counts and gains for each n-gram order, joining the next lower order to compute relative frequencies."""

    def compute_keys(context: pa.Array, ending: pa.Array) -> pa.Array:
        return pa.array(_hash_ngrams(context.to_numpy(), ending.to_numpy()))

    gram = F.arrow_udf(compute_keys, "long")("context", "ending")
    context_count = F.lit(n_words)
    backoff_frequency = F.lit(1 / n_words)
    grams = counts.where(F.col("length") == 1)
    for length in range(1, order + 1):
        frequency = F.col("count") / context_count
        gain = F.rint(
            F.log(frequency / backoff_frequency / backoff) / _GAIN_RESOLUTION
        ).cast("long")
        grams = grams.select(
            gram.alias("gram"),
            "count",
            gain.alias("gain"),
            frequency.alias("frequency"),
        )
        grams = materialize(grams) if length < order else grams
        yield grams.drop("frequency")
        if length < order:
            contexts = grams.select(
                F.col("gram").alias("context"), F.col("count").alias("context_count")
            )
            endings = grams.select(
                F.col("gram").alias("ending"), F.col("frequency").alias("backed_off")
            )
            grams = (
                counts.where(F.col("length") == length + 1)
                .join(contexts, "context")
                .join(endings, "ending")
            )
            context_count = F.col("context_count")
            backoff_frequency = F.col("backed_off")


def _frequency_threshold(grams: DataFrame, max_rows: int) -> int:
    """Return a minimum count threshold that selects at most `max_rows` n-grams."""
    # Counts are bucketed on a log scale, so at most a few hundred rows are collected.
    histogram = grams.groupBy(F.floor(8 * F.log2("count"))).agg(
        F.max("count").alias("top"), F.count("*").alias("size")
    )
    cumulative_rows = 0
    for max_count, bucket_size in sorted(
        histogram.select("top", "size").collect(), reverse=True
    ):
        cumulative_rows += bucket_size
        if cumulative_rows > max_rows:
            return max_count + 1
    return 0
