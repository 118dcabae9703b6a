"""Quality classifier using a factorisation machine (Rendle, 2010) on words, structure and metadata.

Each feature has a linear weight and a latent vector, and pairwise interactions are the dot products
of those vectors. The sum over all pairs equals half the difference between the square of the sum
and the sum of the squares, so scoring is linear in the number of features and needs no shuffle.

Training uses iterative parameter mixing (McDonald et al., 2010): in each round, every shard of the
examples trains a copy of the model in its own task, and the resulting parameters are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, floor, lit, log2, xxhash64

from starhouse.llm.batches import chunked_udf, iter_chunks, lengths_to_offsets
from starhouse.llm.frames import bounded_sample
from starhouse.llm.quality_features import SLOTS, SparseFeatures
from starhouse.operators.joins import broadcast_if_small
from starhouse.operators.ordering import max_row_per_key
from starhouse.session import materialize


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``sample_size`` caps the number of labelled documents used."""

    sample_size: int = 12_000
    rank: int = 6
    shards: int = 4
    mixes: int = 3
    steps: int = 100
    batch_size: int = 32
    learning_rate: float = 0.1
    decay: float = 1e-3


@dataclass(frozen=True)
class FactorisationMachine:
    """Binary classifier. ``parameters`` holds linear weights in row 0, then the latent factors."""

    parameters: np.ndarray

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        return self._forward(features)[0]

    def gradient(self, features: SparseFeatures, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean logistic loss, one column per entry of ``features``."""
        probabilities, terms, sums = self._forward(features)
        lengths = np.diff(features.bounds)
        partials = np.repeat(sums, lengths, axis=1) - terms
        partials[0] = 1
        return partials * (
            features.values * np.repeat(probabilities - labels, lengths) / len(labels)
        )

    def _forward(
        self, features: SparseFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(features.slots, axis=1) * features.values
        sums = features.sum_rows(terms)
        sum_squares = features.sum_rows(terms[1:] ** 2)
        logits = sums[0].astype(float) + sum(sums[1:] ** 2 - sum_squares) / 2
        return (1 + np.tanh(logits / 2)) / 2, terms, sums


def log2_bucket(value: Column) -> Column:
    """Return ``floor(log2(value))`` for use as categorical metadata, or null if not positive."""
    return floor(log2(value))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    config: TrainingConfig = TrainingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> FactorisationMachine:
    """Train a classifier for 0/1 ``labels`` on the text and categorical ``metadata`` of ``docs``.

    The model does not depend on input partitioning. Null, unmatched and conflicting labels are
    dropped. Duplicate rows count once, and documents that share an id are deduplicated to the text
    that sorts last. Extra columns are ignored. With no training examples, every score is 0.5.
    """
    texts = docs.select(id_col, text_col, _hash_metadata(metadata)).toDF(
        "id", "text", "metadata"
    )
    valid_labels = materialize(
        labels.select(
            col(id_col).alias("id"), col(label_col).cast("int").alias("label")
        )
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
        .join(texts.select("id"), "id", "left_semi")
    )
    sample = bounded_sample(
        valid_labels, "id", config.sample_size, col("id").isNotNull()
    )
    sampled_labels = broadcast_if_small(
        valid_labels.join(sample.select("id", "place"), "id")
    )
    examples = materialize(
        max_row_per_key(
            texts.join(sampled_labels, "id"), ["place"], ["text"]
        ).mapInArrow(
            _featurise,
            "place long, label double, slots array<int>, values array<float>",
        )
    )
    return _train_with_parameter_mixing(examples, config)


def quality_score(
    text: Column, model: FactorisationMachine, metadata: Sequence[Column] = ()
) -> Column:
    """Return the predicted probability of label 1. Pass the same ``metadata`` as in training.

    Each row is scored independently on its full text. Null text is treated as empty, and null
    metadata as a separate category.
    """

    def score_batch(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(SparseFeatures.of(texts, metadata_hashes)))

    return chunked_udf(lambda: score_batch, "double")(text, _hash_metadata(metadata))


def _hash_metadata(metadata: Sequence[Column]) -> Column:
    hashes = (xxhash64(lit(index), value) for index, value in enumerate(metadata))
    return array(*hashes).cast("array<long>")


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[row_slice] for row_slice in iter_chunks(batch["text"])):
            features = SparseFeatures.of(chunk["text"], chunk["metadata"])
            offsets = pa.array(features.bounds, pa.int32())
            yield pa.record_batch(
                {
                    "place": chunk["place"],
                    "label": chunk["label"],
                    "slots": pa.ListArray.from_arrays(
                        offsets, features.slots.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(offsets, features.values),
                }
            )


def _train_with_parameter_mixing(
    examples: DataFrame, config: TrainingConfig
) -> FactorisationMachine:
    shape = (1 + config.rank, SLOTS)
    parameters = np.random.default_rng(0).normal(0, 0.01, shape).astype(np.float32)
    shards = (
        examples.withColumn("shard", col("place") % config.shards)
        .repartition(config.shards, "shard")
        .groupBy("shard")
    )
    for round_index in range(config.mixes):
        train_shard = _make_shard_trainer(parameters, config, seed=round_index)
        shard_results = sorted(
            shards.applyInArrow(train_shard, "shard long, parameters binary").collect()
        )
        if not shard_results:
            return FactorisationMachine(np.zeros(shape, np.float32))
        shard_parameters = [
            np.frombuffer(data, np.float32).reshape(shape) for _, data in shard_results
        ]
        parameters = np.mean(shard_parameters, axis=0)
    return FactorisationMachine(parameters)


def _make_shard_trainer(
    initial_parameters: np.ndarray, config: TrainingConfig, seed: int
):
    """Return a function that runs AdaGrad on one shard, starting from ``initial_parameters``."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("place")
        labels = shard["label"].to_numpy()
        features = SparseFeatures(
            lengths_to_offsets(pc.list_value_length(shard["slots"]).to_numpy()),
            pc.list_flatten(shard["slots"]).to_numpy(),
            pc.list_flatten(shard["values"]).to_numpy(),
        )
        model = FactorisationMachine(initial_parameters.copy())
        rng = np.random.default_rng(seed)
        squared_grad_sums = np.full_like(initial_parameters, 1e-3)
        for _ in range(config.steps):
            row_indices = rng.integers(len(labels), size=config.batch_size)
            batch = features.take(row_indices)
            slots, inverse_indices = np.unique(batch.slots, return_inverse=True)
            entry_gradients = model.gradient(batch, labels[row_indices])
            gradient = np.stack(
                [np.bincount(inverse_indices, entries) for entries in entry_gradients]
            )
            gradient += config.decay * model.parameters[:, slots]
            squared_grad_sums[:, slots] += gradient**2
            update = (
                config.learning_rate * gradient / np.sqrt(squared_grad_sums[:, slots])
            )
            model.parameters[:, slots] -= update
        return pa.table(
            {"shard": shard["shard"][:1], "parameters": [model.parameters.tobytes()]}
        )

    return train_shard
