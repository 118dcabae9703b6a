"""Two-stage language identification: first the family, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed byte
n-grams. An SVM within a family sees only two related languages, so its weights focus on the
features that distinguish them. Each SVM is trained in its own task; prediction needs no shuffle.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from starhouse.llm.batches import chunked_udf
from starhouse.llm.frames import bounded_sample, unique_column_name
from starhouse.session import materialize

UNDETERMINED = "und"
# ISO 639-1 codes by family. Any unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "finnic": ("et", "fi"),
    "malayic": ("id", "ms"),
}
SAMPLE_PER_LANGUAGE = 500
# A probability of 0.5 at both stages gives a score of 0.25.
MIN_SCORE = 0.3

_FEATURE_BITS = 13
# An odd hash multiplier for each n-gram length.
_NGRAM_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA6B, 4: 0xC2B2AE35}
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)
)
# A character's UTF-8 lead byte identifies its script. All ASCII letters map to one script.
_BYTE_TO_SCRIPT = bytes(max(byte, 0x7F) for byte in range(256))
_NON_SCRIPT_BYTES = b" " + bytes(range(0x80, 0xC0))
_EXCERPT_WORDS = (2, 5, 15)
_SVM_COST = 2.0
_EPOCHS = 12


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes. A positive margin favours the pair's first class."""

    classes: tuple[str, ...]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted class index and that class's lowest pairwise probability."""
        votes = np.zeros((len(self.classes), len(features)))
        min_prob = np.ones_like(votes)
        pairs = itertools.combinations(range(len(self.classes)), 2)
        for (first, second), margins in zip(pairs, self.weights @ features.T):
            # Under the squared hinge loss, the margin estimates 2 * probability - 1.
            first_prob = np.clip((1 + margins) / 2, 0, 1)
            for index, prob in ((first, first_prob), (second, 1 - first_prob)):
                votes[index] += prob > 0.5
                min_prob[index] = np.minimum(min_prob[index], prob)
        predictions = np.argmax(2 * votes + min_prob, axis=0)
        return predictions, min_prob[predictions, np.arange(len(features))]


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier, one language classifier per family, and the scripts seen in training."""

    families: OneVsOneClassifier
    languages: tuple[OneVsOneClassifier, ...]
    scripts: bytes

    def predict(self, texts: pa.Array) -> pa.StructArray:
        codes = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_indices = pc.indices_nonzero(texts.is_valid()).to_numpy()
        if self.languages and len(valid_indices):
            normalised = _normalise_texts(texts.drop_null())
            features = np.stack([_ngram_features(text) for text in normalised])
            family, family_prob = self.families.decide(features)
            family_prob *= [self._familiar_share(text) for text in normalised]
            for index in np.unique(family):
                mask = family == index
                classifier = self.languages[index]
                language, language_prob = classifier.decide(features[mask])
                codes[valid_indices[mask]] = np.array(classifier.classes, object)[
                    language
                ]
                scores[valid_indices[mask]] = family_prob[mask] * language_prob
        return pa.StructArray.from_arrays(
            [pa.array(codes, pa.string()), pa.array(scores.round(6))], ["lang", "score"]
        )

    def _familiar_share(self, text: bytes) -> float:
        """Return the fraction of letters written in a script seen during training.

        This is needed because the classifiers always pick a class, even for an unseen script.
        """
        letters = text.translate(_BYTE_TO_SCRIPT, _NON_SCRIPT_BYTES)
        return 1 - len(letters.translate(None, self.scripts)) / max(len(letters), 1)


def has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Train a model on at most ``sample_per_language`` distinct texts per language.

    Each full text is augmented with a few short excerpts to improve accuracy on short inputs.
    Rows with a null language or no letters are ignored, and duplicate texts count once. With no
    training data, the model predicts every text as undetermined.
    """
    texts = docs.select(
        col(text_col).alias("text"), col(lang_col).cast("string").alias("lang")
    )
    valid_texts = texts.filter(has_letter(col("text")))
    sample = materialize(
        bounded_sample(valid_texts, "text", sample_per_language, col("lang"))
    )

    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    codes_by_family = defaultdict(list)
    for (language,) in sorted(sample.select("stratum").distinct().collect()):
        codes_by_family[family_by_code.get(language, language)].append(language)
    # One class-to-languages mapping per classifier, starting with the family classifier.
    class_maps = [
        dict(codes_by_family),
        *({code: [code] for code in codes} for codes in codes_by_family.values()),
    ]
    class_pairs = [
        pair
        for class_map in class_maps
        for pair in itertools.combinations(class_map.values(), 2)
    ]

    weights = iter(_train_pairwise_svms(sample, class_pairs, sample_per_language))
    classifiers = []
    for class_map in class_maps:
        pair_weights = [next(weights) for _ in itertools.combinations(class_map, 2)]
        classifiers.append(
            OneVsOneClassifier(
                tuple(class_map), np.reshape(pair_weights, (-1, 1 << _FEATURE_BITS))
            )
        )
    return LanguageModel(
        classifiers[0], tuple(classifiers[1:]), _detect_scripts(sample)
    )


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Predict a struct of ``lang`` and ``score`` (0 to 1) for the whole text, from the text alone.

    The score is the product of both stages' probabilities and the fraction of letters in a known
    script. Null texts and texts without letters get ``und`` with score 0. Tied votes are broken by
    each class's lowest pairwise probability, then by language code order.
    """
    predict_udf = chunked_udf(
        lambda: model.predict, "lang string, score double", max_rows=64
    )
    return predict_udf(when(has_letter(text), text))


def filter_identified_documents(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows whose language scores at least ``min_score`` and is in ``languages``, if given.

    Rows are returned unchanged, and undetermined texts are dropped. A model with no trained
    languages cannot classify anything, so it keeps every text that contains a letter. Duplicate
    rows are kept or dropped together.
    """
    if not model.languages:
        return docs.filter(has_letter(col(text_col)))
    prediction_col = unique_column_name(docs, "language")
    language = col(prediction_col)["lang"]
    score = col(prediction_col)["score"]
    is_allowed = (
        language != UNDETERMINED if languages is None else language.isin(*languages)
    )
    predictions = docs.withColumn(
        prediction_col, predict_language(col(text_col), model)
    )
    return predictions.filter(is_allowed & (score >= min_score)).drop(prediction_col)


def _detect_scripts(sample: DataFrame) -> bytes:
    """Return the scripts that account for more than 1% of the letters in at least one text."""

    def find_partition_scripts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        is_used = np.zeros(256, bool)
        for text in (
            text for batch in batches for text in _normalise_texts(batch["text"])
        ):
            letters = np.frombuffer(
                text.translate(_BYTE_TO_SCRIPT, _NON_SCRIPT_BYTES), np.uint8
            )
            is_used |= 100 * np.bincount(letters, minlength=256) > len(letters)
        yield pa.record_batch({"script": np.flatnonzero(is_used)})

    scripts = (
        sample.select("text")
        .mapInArrow(find_partition_scripts, "script long")
        .distinct()
    )
    return bytes(sorted(row.script for row in scripts.collect()))


def _train_pairwise_svms(
    sample: DataFrame, class_pairs: Sequence[tuple], texts_per_class: int
) -> list[np.ndarray]:
    """Train one SVM per class pair and return the weight vectors.

    Each class is a list of languages and contributes about ``texts_per_class`` texts.
    """
    if not class_pairs:
        return []
    assignments = defaultdict(list)
    for pair_id, pair in enumerate(class_pairs):
        for label, codes in zip((1, -1), pair):
            for code in codes:
                assignments[code].append(
                    (pair_id, label, -(-texts_per_class // len(codes)))
                )

    def assign_to_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for code in batch["stratum"].unique().to_pylist():
                language_rows = batch.filter(pc.equal(batch["stratum"], code))
                for pair_id, label, quota in assignments[code]:
                    rows = language_rows.filter(
                        pc.less_equal(language_rows["place"], quota)
                    )
                    pair_ids = np.full(len(rows), pair_id)
                    labels = np.full(len(rows), label)
                    yield pa.record_batch(
                        {"duel": pair_ids, "sign": labels, "text": rows["text"]}
                    )

    def train_pair(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("sign", "ascending"), ("text", "ascending")])
        weights = _fit_svm(_normalise_texts(rows["text"]), rows["sign"].to_numpy())
        return pa.table({"duel": rows["duel"][:1], "weights": [weights.tobytes()]})

    svms = (
        sample.mapInArrow(assign_to_pairs, "duel long, sign long, text string")
        .repartition(len(class_pairs), "duel")
        .groupBy("duel")
        .applyInArrow(train_pair, "duel long, weights binary")
    )
    return [np.frombuffer(weights) for _, weights in sorted(svms.collect())]


def _normalise_texts(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Lowercase the texts and replace each non-letter ASCII character with a space."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [text.translate(_LETTERS_ONLY_TABLE) for text in lowercased]


def _ngram_features(text: bytes) -> np.ndarray:
    """Return the square roots of the hashed n-grams' relative frequencies, a unit-norm vector."""
    padded = b" " + text + b"   "
    four_grams = np.ndarray(len(text) + 1, "<u4", padded, strides=(1,)).copy()
    four_grams = four_grams[four_grams & 0xFFFF != 0x2020]
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    for length, multiplier in _NGRAM_HASH_MULTIPLIERS.items():
        ngrams = four_grams & np.uint32(256**length - 1)
        feature_indices = ngrams * np.uint32(multiplier) >> (32 - _FEATURE_BITS)
        counts += np.bincount(feature_indices, minlength=len(counts))
    return np.sqrt(counts / max(len(four_grams) * len(_NGRAM_HASH_MULTIPLIERS), 1))


def _fit_svm(texts: Sequence[bytes], labels: np.ndarray) -> np.ndarray:
    """Fit a class-balanced squared-hinge SVM by dual coordinate descent (Hsieh et al., 2008)."""
    rng = np.random.default_rng(0)
    examples = []
    for text, label in zip(texts, labels):
        words = text.split()
        starts = {
            n: rng.integers(len(words) - n) for n in _EXCERPT_WORDS if n < len(words)
        }
        diagonal_term = np.mean(labels == label) / _SVM_COST
        for variant in (
            text,
            *(b" ".join(words[start : start + n]) for n, start in starts.items()),
        ):
            features = _ngram_features(variant)
            feature_indices = np.flatnonzero(features)
            examples.append(
                (feature_indices, label * features[feature_indices], diagonal_term)
            )

    weights = np.zeros(1 << _FEATURE_BITS)
    duals = np.zeros(len(examples))
    for _ in range(_EPOCHS):
        for index in rng.permutation(len(examples)):
            feature_indices, values, diagonal_term = examples[index]
            gradient = (
                weights[feature_indices] @ values - 1 + diagonal_term * duals[index]
            )
            step = max(-gradient / (1 + diagonal_term), -duals[index])
            if step:
                duals[index] += step
                weights[feature_indices] += step * values
    return weights
