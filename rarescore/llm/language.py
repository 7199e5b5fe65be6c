"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed TF-IDF weights of 1- to 3-grams. The model is trained with FTRL-Proximal and
L1/L2 regularisation (McMahan et al., 2013) on shards whose states are averaged after each epoch.
Scores are then calibrated by temperature scaling on a held-out set (Guo et al., 2017).
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarescore.errors import InputError, SettingsError
from rarescore.llm.batches import (
    SPACE,
    as_objects,
    normalize_code_points,
    iter_sliced_batches,
    iter_slices,
    sum_over_tasks,
)
from rarescore.llm.documents import sanitize_text
from rarescore.session import checkpoint

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3

# Lengths, in words, of the excerpts that augment each training text so the model handles short input.
EXCERPT_WORDS = (1, 2, 4, 8)

TEMPERATURES = np.geomspace(0.05, 20, 121)


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language classifier.

    Attributes:
        max_examples: Maximum number of texts to sample, split evenly across languages. Document
            frequencies are still computed over all labelled texts.
        max_languages: Maximum number of distinct labels allowed, which bounds the model size.
        hash_bits: N-grams are hashed to ``2 ** hash_bits`` features.
        shards: Number of shards trained in parallel. One extra shard is held out for calibration.
        epochs: Number of passes over the training examples.
        learning_rate: FTRL's alpha.
        smoothing: FTRL's beta, which damps a feature's first updates.
        l1: L1 regularisation strength, which encourages sparse weights.
        l2: L2 regularisation strength, which keeps weights small.
    """

    max_examples: int = 10_000
    max_languages: int = 256
    hash_bits: int = 18
    shards: int = 4
    epochs: int = 2
    learning_rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01

    def __post_init__(self) -> None:
        if (
            min(self.max_examples, self.shards, self.epochs) < 1
            or not 1 <= self.hash_bits <= 24
        ):
            raise SettingsError(
                "examples, shards and epochs must be positive, hash bits 1 to 24"
            )
        if min(self.learning_rate, self.smoothing) <= 0 or min(self.l1, self.l2) < 0:
            raise SettingsError(
                "rates must be positive, and penalties must not be negative"
            )


@dataclass(frozen=True)
class NgramFeatures:
    """TF-IDF vectoriser over the hashed n-grams seen in training.

    Attributes:
        columns: Column index for each hash value. Unseen n-grams map to column 0, with zero weight.
        idf: Inverse document frequency of each column.
    """

    columns: np.ndarray
    idf: np.ndarray

    def of(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return L2-normalised TF-IDF vectors as COO (rows, columns, values), sorted by row."""
        rows, hashes, counts = count_ngrams(texts, len(self.columns).bit_length() - 1)
        columns = self.columns[hashes]
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf[columns]
        norms = np.sqrt(np.bincount(rows, values**2))
        return rows, columns, values / np.maximum(norms, 1)[rows]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier, with one row of ``weights`` per language."""

    languages: tuple[str, ...]
    features: NgramFeatures
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: Sequence[str]) -> np.ndarray:
        """Return uncalibrated logits, with one row per text and one column per language."""
        rows, columns, values = self.features.of(texts)
        return np.column_stack(
            [np.bincount(rows, coef[columns] * values) for coef in self.weights]
        )

    def predict(self, text: Column) -> Column:
        """Return a struct of the top language (``lang_pred``) and its probability (``score``)."""
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            logits = np.vstack(
                [self.logits(as_objects(texts[chunk])) for chunk in iter_slices(texts)]
            )
            probs = np.exp(_log_softmax(logits / self.temperature))
            has_letter = pc.match_substring_regex(texts, r"\pL")
            predictions = pa.array(self.languages).take(probs.argmax(axis=1))
            return pc.make_struct(
                pc.if_else(has_letter, predictions, UNDETERMINED),
                pc.if_else(has_letter, probs.max(axis=1), 0.0),
                field_names=["lang_pred", "score"],
            )

        return predict_language(text)


STANDARD_SETTINGS = LanguageSettings()


def fit_languages(
    docs: DataFrame, settings: LanguageSettings = STANDARD_SETTINGS
) -> LanguageModel:
    """Train a language classifier on only ``text`` and ``lang``, skipping rows with either null.

    Duplicate labelled texts count as one example. With no usable rows, the model has no languages.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    labelled = labelled.select("lang", sanitize_text().alias("text"))
    lang_counts = dict(
        labelled.groupBy("lang").count().take(settings.max_languages + 1)
    )
    if len(lang_counts) > min(settings.max_languages, settings.max_examples):
        raise InputError(
            "there are more languages than max_languages or max_examples allows"
        )
    features = _fit_features(labelled, sum(lang_counts.values()), settings.hash_bits)
    model = LanguageModel(
        tuple(sorted(lang_counts)), features, np.zeros((0, len(features.idf)))
    )
    if not lang_counts:
        return model
    examples = checkpoint(_sample_examples(labelled, lang_counts, settings))
    is_train = F.col("shard") < settings.shards
    model = replace(
        model, weights=_fit_weights(examples.filter(is_train), model, settings)
    )
    return replace(
        model, temperature=_fit_temperature(examples.filter(~is_train), model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, predicted from its full text.

    The result is "und" with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the language that sorts first. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input produces an empty result.
    """
    return docs.select("doc_id", model.predict(sanitize_text()).alias("it")).select(
        "doc_id", "it.*"
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return, unchanged, the rows with an identified language scoring at least ``min_score``.

    If the model has no languages, only texts without any letters are dropped.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    pred = model.predict(sanitize_text())
    return docs.filter(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
    )


def count_ngrams(
    texts: Sequence[str], hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed character n-grams per lowercased text, collapsing non-letters to one space."""
    codes = normalize_code_points("".join(f" {text} " for text in texts), "LM")
    starts = np.cumsum([0, *(len(text) + 2 for text in texts[:-1])])
    keep_mask = codes != SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[starts] = True
    codes = codes.compress(keep_mask)
    lengths = np.add.reduceat(keep_mask, starts, dtype=np.int32)
    key_type = np.promote_types(np.min_scalar_type(len(texts) << hash_bits), np.uint32)
    row_prefixes = (np.arange(len(texts), dtype=key_type) << hash_bits).repeat(lengths)
    # N-grams that cross a text boundary get a sentinel key, which sorts last and is not counted.
    sentinel = len(texts) << hash_bits
    keys = np.full((MAX_NGRAM_LENGTH, len(codes) + 1), sentinel, key_type)
    hashes = np.zeros(len(codes) + 1, np.uint32)
    ends = lengths.cumsum()
    for shift, ngram_keys in enumerate(keys):
        hashes = (hashes[:-1] ^ codes[shift:]) * np.uint32(0x9E3779B1)
        np.bitwise_or(
            row_prefixes[shift:],
            hashes >> (32 - hash_bits),
            out=ngram_keys[: len(hashes)],
        )
        ngram_keys[ends[:, None] - 1 - np.arange(shift)] = sentinel
    keys = keys.ravel()
    keys.sort()
    run_ends = np.flatnonzero(keys[:-1] != keys[1:])
    unique_keys = keys.take(run_ends).astype(np.intp)
    return (
        unique_keys >> hash_bits,
        unique_keys & 2**hash_bits - 1,
        np.diff(run_ends, prepend=-1),
    )


def _fit_features(labelled: DataFrame, n_texts: int, hash_bits: int) -> NgramFeatures:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        doc_freqs = np.zeros(2**hash_bits, np.int64)
        for batch in iter_sliced_batches(batches, "text"):
            np.add.at(
                doc_freqs, count_ngrams(as_objects(batch["text"]), hash_bits)[1], 1
            )
        return doc_freqs

    zero = np.zeros(2**hash_bits, np.int64)
    doc_freqs = sum_over_tasks(labelled.select("text"), count_doc_freqs, zero)
    seen = doc_freqs > 0
    idf = 1 + np.log((1 + n_texts) / (1 + doc_freqs[seen]))
    return NgramFeatures(
        np.cumsum(seen, dtype=np.int32) * seen, np.r_[0, idf].astype(np.float32)
    )


def _sample_examples(
    labelled: DataFrame, lang_counts: dict[str, int], settings: LanguageSettings
) -> DataFrame:
    """Sample distinct texts by hash, stratified by language, and assign them to shards."""
    quota = settings.max_examples // len(lang_counts)
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    count_map = F.create_map(
        *(F.lit(value) for pair in lang_counts.items() for value in pair)
    )
    # Downsample to about twice the quota first, so window partitions stay small for any language.
    sampled = (
        labelled.filter(sample_key < 2 * quota / count_map[F.col("lang")])
        .distinct()
        .withColumn("lot", sample_key)
    )
    lang_window = Window.partitionBy("lang").orderBy("lot")
    ranked = sampled.withColumn("rank", F.row_number().over(lang_window))
    return ranked.filter(F.col("rank") <= quota).select(
        ((F.col("rank") - 1) % (settings.shards + 1)).alias("shard"),
        F.xxhash64("lot", "lang").alias("turn"),
        (F.array_position(F.lit(sorted(lang_counts)), F.col("lang")) - 1).alias(
            "label"
        ),
        "text",
    )


def _fit_weights(
    examples: DataFrame, model: LanguageModel, settings: LanguageSettings
) -> np.ndarray:
    """Run FTRL on each shard from a shared state, averaging the shard states after each epoch."""
    shards = examples.repartitionById(settings.shards, F.col("shard"))
    shards = checkpoint(shards.sortWithinPartitions("turn"))
    state = np.zeros((2, len(model.features.idf), len(model.languages)), np.float32)

    def compute_state_delta(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_state = state.copy()
        for batch in iter_sliced_batches(batches, "text"):
            texts = [
                part
                for text in as_objects(batch["text"])
                for part in _with_excerpts(text)
            ]
            labels = batch["label"].to_numpy().repeat(1 + len(EXCERPT_WORDS))
            rows, columns, values = model.features.of(texts)
            offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            for label, start, stop in zip(labels, offsets, offsets[1:], strict=False):
                _ftrl_step(
                    local_state,
                    columns[start:stop],
                    values[start:stop],
                    label,
                    settings,
                )
        return local_state - state

    for _ in range(settings.epochs):
        state = (
            state
            + sum_over_tasks(shards, compute_state_delta, np.zeros_like(state))
            / settings.shards
        )
    return np.ascontiguousarray(_ftrl_weights(*state, settings).T)


def _with_excerpts(text: str) -> list[str]:
    words = text.split() or [""]
    starts = (
        zlib.crc32(text.encode(), length) % len(words) for length in EXCERPT_WORDS
    )
    spans = zip(starts, EXCERPT_WORDS, strict=True)
    return [text, *(" ".join(words[start : start + length]) for start, length in spans)]


def _ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Compute the weights from the accumulated adjusted (``z``) and squared (``n``) gradients."""
    curvature = (settings.smoothing + np.sqrt(n)) / settings.learning_rate + settings.l2
    return (z.clip(-settings.l1, settings.l1) - z) / curvature


def _ftrl_step(
    state: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    label: int,
    settings: LanguageSettings,
) -> None:
    """Update both FTRL accumulators in place with the log-loss gradient of one example."""
    z, n = state.take(columns, axis=1)
    weights = _ftrl_weights(z, n, settings)
    error = np.exp(_log_softmax(values @ weights))
    error[label] -= 1
    gradient = values[:, None] * error
    state[1, columns] = new_n = n + gradient**2
    sigma = (np.sqrt(new_n) - np.sqrt(n)) / settings.learning_rate
    state[0, columns] = z + gradient - sigma * weights


def _fit_temperature(examples: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss, or 1 if there is nothing to calibrate on.

    Labels are smoothed as in Platt scaling; otherwise a perfectly classified sample would drive the
    scores to 1.
    """
    label_smoothing = 1 / (examples.count() + 2)

    def compute_log_losses(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        losses = np.zeros(len(TEMPERATURES))
        for batch in iter_sliced_batches(batches, "text"):
            logits = model.logits(as_objects(batch["text"]))
            targets = np.full_like(logits, label_smoothing / len(model.languages))
            targets[np.arange(len(batch)), batch["label"].to_numpy()] += (
                1 - label_smoothing
            )
            losses -= [np.vdot(targets, _log_softmax(logits / t)) for t in TEMPERATURES]
        return losses

    losses = sum_over_tasks(examples, compute_log_losses, np.zeros(len(TEMPERATURES)))
    return float(TEMPERATURES[losses.argmin()]) if losses.any() else 1.0


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)
