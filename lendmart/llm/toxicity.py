"""A linear classifier over character n-grams whose features are scaled by naive Bayes log-count ratios.

Features are binary indicators of n-gram presence, so an insult has the same weight in a long text as in a short
one. The ratios are computed over all labelled rows. The most discriminative n-grams are selected as the
features of a logistic regression (Wang and Manning, "Baselines and Bigrams", 2012).
"""

from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendmart.llm.arrays import Ragged, unique_counts, lengths_to_offsets, is_run_start
from lendmart.llm.parcels import MESSAGE_SCHEMA, serialise_columns, deserialise_columns
from lendmart.llm.scratch import interim_tables
from lendmart.llm.tasks import select_id_and_text, map_partitions
from lendmart.operators.skew import broadcast_if_small

NGRAM_SIZES = range(3, 9)

# Each n-gram is identified by a 32-bit hash and bucketed by the hash's leading bits for counting.
BUCKET_BITS = 22
_BUCKET_SHIFT = 32 - BUCKET_BITS

# A task fills most buckets, so its counts are shuffled as this many dense arrays instead of one row per bucket.
_COUNT_PARTS = 128

# Each character produces several n-grams, so batches are smaller than usual and long texts are hashed in chunks.
_BATCH_BYTES = 256 * 1024
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _distinct_keys(parts: list[np.ndarray]) -> np.ndarray:
    keys = np.sort(np.concatenate(parts))
    return keys[is_run_start(keys)]


def _ngram_keys(
    code_points: np.ndarray, row_ids: np.ndarray, bucket_mask: np.ndarray | None
) -> np.ndarray:
    """Return the distinct (row index, n-gram hash) pairs in a chunk of code points, packed into 64-bit keys."""
    hashes = np.zeros(len(code_points), np.uint32)
    keys = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        last_chars = code_points[size - 1 :]
        hashes = hashes[: len(last_chars)]
        hashes = ((hashes ^ hashes >> 15) + last_chars) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            same_row = row_ids[size - 1 :] == row_ids[: len(last_chars)]
            indices = np.flatnonzero(
                same_row
                if bucket_mask is None
                else same_row & bucket_mask.take(hashes >> _BUCKET_SHIFT)
            )
            keys.append(row_ids[indices].astype(np.int64) << 32 | hashes[indices])
    return _distinct_keys(keys)


def ngram_hashes(
    texts: pa.ChunkedArray, bucket_mask: np.ndarray | None = None
) -> Ragged:
    """Return each text's distinct n-gram hashes in ascending order, optionally filtered by ``bucket_mask``.

    Texts are lowercased, whitespace is mapped to spaces, and both ends are padded with a space to mark word boundaries.
    """
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts).cast(pa.string()), " ", ""
    )
    utf32 = Ragged.from_binary(padded).values.tobytes().decode().encode("utf-32-le")
    code_points = np.maximum(np.frombuffer(utf32, "<u4"), ord(" "))
    row_ids = Ragged(
        code_points, lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    ).owners
    chunks = (
        slice(start, start + _BATCH_BYTES + max(NGRAM_SIZES))
        for start in range(0, len(code_points), _BATCH_BYTES)
    )
    keys = _distinct_keys(
        [
            _ngram_keys(code_points[chunk], row_ids[chunk], bucket_mask)
            for chunk in chunks
        ]
    )
    return Ragged(
        keys.astype(np.uint32), keys.searchsorted(np.arange(len(texts) + 1) << 32)
    )


def _bucket_mask(buckets: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << BUCKET_BITS, bool)
    mask[buckets] = True
    return mask


def _feature_indices(doc_hashes: Ragged, ngrams: np.ndarray) -> Ragged:
    """Map each text's hashes to indices into the sorted ``ngrams``, dropping unknown hashes."""
    known = doc_hashes.keep(np.isin(doc_hashes.values, ngrams))
    return Ragged(ngrams.searchsorted(known.values), known.offsets)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected n-grams, their log-count ratios, and the coefficients for the scaled features."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float


def _bucket_counts(examples: DataFrame) -> DataFrame:
    """Compute each bucket's document frequency in the toxic and clean classes."""

    def count_partition(tables):
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for table in tables:
            doc_hashes = ngram_hashes(table["text"])
            buckets = Ragged(doc_hashes.values >> _BUCKET_SHIFT, doc_hashes.offsets)
            buckets = buckets.keep(is_run_start(buckets.values, buckets.owners))
            flat_indices = (
                np.repeat(table["label"].to_numpy() << BUCKET_BITS, buckets.lengths)
                + buckets.values
            )
            np.add.at(counts.ravel(), flat_indices, np.int32(1))
        for shard, (clean, toxic) in enumerate(np.split(counts, _COUNT_PARTS, axis=1)):
            if clean.any() or toxic.any():
                yield {
                    "address": [shard],
                    "parcel": [serialise_columns({"clean": clean, "toxic": toxic})],
                }

    def merge_counts(tables):
        rows = chain.from_iterable(table.to_pylist() for table in tables)
        for shard, messages in groupby(rows, itemgetter("address")):
            payloads = (deserialise_columns(row["parcel"]) for row in messages)
            clean, toxic = sum(
                np.stack([payload["clean"], payload["toxic"]], dtype=np.int64)
                for payload in payloads
            )
            nonzero = np.flatnonzero(clean + toxic)
            yield {
                "bucket": shard * len(clean) + nonzero,
                "clean": clean[nonzero],
                "toxic": toxic[nonzero],
            }

    partials = map_partitions(
        examples, count_partition, MESSAGE_SCHEMA, limit=_BATCH_BYTES
    ).repartition("address")
    return map_partitions(
        partials.sortWithinPartitions("address"),
        merge_counts,
        "bucket int, clean long, toxic long",
        "parcel",
    )


def _select_buckets_by_chi_square(
    counts: DataFrame, num_toxic: int, num_clean: int, max_features: int
) -> pa.Table:
    """Return the buckets with the highest chi-square against the label, with their smoothed log-count ratios."""
    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean + 1) / (num_toxic + num_clean + 2)
    chi_square = (toxic / num_toxic - clean / num_clean) ** 2 / (
        pooled_rate * (1 - pooled_rate)
    )
    # Split one pseudocount between the classes in proportion to their size, so that rare n-grams favour neither.
    prior = 1 / (num_toxic + num_clean)
    ratio = F.log((toxic / num_toxic + prior) / (clean / num_clean + prior))
    top_buckets = counts.orderBy(chi_square.desc(), "bucket").limit(max_features)
    return (
        top_buckets.select("bucket", ratio.alias("ratio")).toArrow().sort_by("bucket")
    )


def _fit_logistic(
    features: Ragged, scales: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the summed log loss plus an L2 penalty with damped Newton steps. The last weight is the intercept."""
    design_matrix = np.zeros((len(features), len(scales) + 1), bool)
    design_matrix[features.owners, features.values] = True
    design_matrix[:, -1] = True
    scales = np.append(scales, 1.0)
    ridge = np.append(np.full(len(scales) - 1, penalty), 1e-6)
    row_ids = features.owners

    def compute_margins(weights):
        return (
            np.bincount(row_ids, (weights * scales)[features.values], len(features))
            + weights[-1]
        )

    def compute_loss(weights):
        return (
            np.logaddexp(0, (1 - 2 * labels) * compute_margins(weights)).sum()
            + ridge @ weights**2 / 2
        )

    weights = np.zeros(len(scales))
    for _ in range(100):
        probs = _sigmoid(compute_margins(weights))
        gradient = ridge * weights
        hessian = np.diag(ridge)
        for start in range(0, len(features), 2048):
            rows = slice(start, start + 2048)
            scaled = design_matrix[rows] * scales
            gradient += (probs[rows] - labels[rows]) @ scaled
            scaled *= np.sqrt(probs[rows] * (1 - probs[rows]))[:, None]
            hessian += scaled.T @ scaled
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(weights)
        if gradient @ step < 1e-6:
            break
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_features: int = 1024,
    max_fit_rows: int = 10_000,
    penalty: float = 2.0,
) -> ToxicityModel:
    """Train on ``docs`` joined to ``labels`` on ``doc_id``, using the ``toxic`` column (0 or 1) as the target.

    The regression is fitted on at most ``max_fit_rows`` rows, sampled by hash; counts and ratios use all rows.
    Rows with a null id or label are ignored, and conflicting labels resolve to toxic. If either class is missing,
    the model predicts the smoothed fraction of toxic rows for every text, which is 1/3 if there are no rows.
    """
    targets = labels.select(
        F.col("doc_id").cast("long"),
        (F.col("toxic").cast("int") > 0).cast("int").alias("label"),
    )
    with interim_tables(docs.sparkSession) as materialise:
        targets = materialise(
            targets.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
        )
        examples = materialise(
            select_id_and_text(docs).join(broadcast_if_small(targets), "doc_id")
        )
        num_toxic, num_clean = examples.agg(
            *(F.count_if(F.col("label") == label) for label in (1, 0))
        ).first()
        if not (num_toxic and num_clean):
            empty = np.empty(0)
            return ToxicityModel(
                empty.astype(np.uint32),
                empty,
                empty,
                float(np.log((num_toxic + 1) / (num_clean + 2))),
            )

        selected = _select_buckets_by_chi_square(
            _bucket_counts(examples), num_toxic, num_clean, max_features
        )
        buckets, ratios = selected["bucket"].to_numpy(), selected["ratio"].to_numpy()

        def featurise(tables):
            bucket_mask = _bucket_mask(buckets)
            for table in tables:
                doc_hashes = ngram_hashes(table["text"], bucket_mask)
                yield {
                    "draw": table["draw"],
                    "label": table["label"],
                    "ngrams": doc_hashes.to_binary(),
                }

        hashed = examples.select(
            F.xxhash64("doc_id", "text").alias("draw"), "label", "text"
        )
        max_hash = (
            hashed.select("draw")
            .orderBy("draw")
            .limit(max_fit_rows)
            .agg(F.max("draw"))
            .scalar()
        )
        schema = "draw long, label int, ngrams binary"
        featurised = map_partitions(
            hashed.filter(F.col("draw") <= max_hash),
            featurise,
            schema,
            limit=_BATCH_BYTES,
        )
        sample = featurised.orderBy("draw").limit(max_fit_rows).toArrow()

    # Keep only the most frequent n-gram per bucket. Collisions with rare n-grams would accumulate in long texts.
    doc_hashes = Ragged.from_binary(sample["ngrams"], np.uint32)
    hashes, counts = unique_counts(doc_hashes.values)
    hashes = hashes[np.lexsort((-counts, hashes >> _BUCKET_SHIFT))]
    ngrams = hashes[is_run_start(hashes >> _BUCKET_SHIFT)]
    ratios = ratios[buckets.searchsorted(ngrams >> _BUCKET_SHIFT)]
    weights = _fit_logistic(
        _feature_indices(doc_hashes, ngrams),
        ratios,
        sample["label"].to_numpy(),
        penalty,
    )
    return ToxicityModel(ngrams, ratios, weights[:-1], float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for each row, where the score is the probability that the text as a whole is toxic.

    Null and empty texts get the intercept-only probability. Scores depend only on the text, so null ids and
    duplicate rows are processed like any other row.
    """

    def score_partition(tables):
        bucket_mask = _bucket_mask(model.ngrams >> _BUCKET_SHIFT)
        scaled_weights = model.ratios * model.weights
        for table in tables:
            features = _feature_indices(
                ngram_hashes(table["text"], bucket_mask), model.ngrams
            )
            margins = np.bincount(
                features.owners, scaled_weights[features.values], len(features)
            )
            yield {
                "doc_id": table["doc_id"],
                "score": _sigmoid(margins + model.intercept),
            }

    return map_partitions(
        select_id_and_text(docs),
        score_partition,
        "doc_id long, score double",
        limit=_BATCH_BYTES,
    )
