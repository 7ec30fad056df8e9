"""Language identification by logistic regression on TF-IDF character n-grams.

Document frequencies are computed from all labelled texts. The weights are trained on a bounded sample: each shard runs
follow-the-regularised-leader (FTRL) in parallel, and the optimiser states are averaged. A fifth of the sample is held
out for temperature calibration. Prediction uses the full text and needs no shuffle.
"""

import math
import random
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    map_from_arrays,
    nullif,
    pandas_udf,
    pmod,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from skyledger.llm.arrays import log_softmax, iter_values
from skyledger.llm.ftrl import Example, FtrlOptimiser, fit_temperature
from skyledger.llm.workers import limit_arrow_batch_size, map_batches
from skyledger.sources.scratch import materialize

UNDETERMINED = "und"

_TEXTS_PER_SHARD = 1000
_CALIBRATION_INTERVAL = 5
# Each sampled text is augmented with excerpts of these word counts so that the model also handles short texts.
_EXCERPT_WORD_COUNTS = (2, 4, 12)


class CharNgramVectoriser:
    """Counts hashed character n-grams after lowercasing and collapsing each run of non-letters to one space."""

    _FACTOR = np.uint32(0x9E3779B1)
    _MARK, _LETTER = 1, 2

    def __init__(self, max_ngram_length: int = 4, bits: int = 18):
        self.longest = max_ngram_length
        self.bits = bits
        self.size = 1 << bits
        characters = (
            np.arange(0x110000, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._kinds = np.zeros(len(characters), np.uint8)
        for category, pattern in ((self._MARK, r"\p{M}+"), (self._LETTER, r"\p{L}+")):
            for match in regex.finditer(pattern, characters):
                self._kinds[match.start() : match.end()] = category

    def count(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features and their counts, or empty arrays if the text has no letters."""
        code_points = np.frombuffer(
            f" {text or ''} ".lower().encode("utf-32-le"), "<u4"
        )
        categories = self._kinds.take(code_points)
        if categories.max() < self._LETTER:
            return np.empty(0, np.intp), np.empty(0, np.intp)
        in_word = categories > 0
        keep_mask = in_word.copy()
        keep_mask[0] = True
        keep_mask[1:] |= in_word[:-1]
        code_points = np.where(in_word, code_points, np.uint32(ord(" ")))[keep_mask]
        hashes = [code_points * self._FACTOR]
        for offset in range(1, self.longest):
            hashes.append((hashes[-1][:-1] ^ code_points[offset:]) * self._FACTOR)
        features, counts = np.unique(
            np.concatenate(hashes) >> (32 - self.bits), return_counts=True
        )
        return features.astype(np.intp), counts


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Features with no weights all map to row 0 of ``weights``, which is all zeros."""

    languages: list[str]
    ngrams: CharNgramVectoriser
    idf: np.ndarray
    weight_rows: np.ndarray | None = None
    weights: np.ndarray | None = None
    temperature: float = 1.0

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's features and their L2-normalised TF-IDF values, using sublinear term frequency."""
        features, counts = self.ngrams.count(text)
        values = (1 + np.log(counts.astype(np.float32))) * self.idf.take(features)
        return features, values / (math.sqrt(values @ values) or 1)

    def logits(self, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return one logit per language, before temperature scaling."""
        return (values @ self.weights.take(self.weight_rows.take(features), 0)).astype(
            np.float64
        )

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability. Ties go to the first language by name."""
        features, values = self.vector(text)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0
        log_probs = log_softmax(self.logits(features, values) / self.temperature)
        return self.languages[log_probs.argmax()], math.exp(log_probs.max())


def train_language_model(
    docs: DataFrame,
    sample_per_language: int = 1500,
    optimiser: FtrlOptimiser = FtrlOptimiser(),
    max_languages: int = 1000,
) -> LanguageModel:
    """Train a model on the rows that have a non-null ``lang`` and at least one letter in ``text``.

    Weights are fitted on at most ``sample_per_language`` distinct texts per language, sampled by hash, so neither
    duplicate rows nor a majority language dominate training. With no usable rows, the model has no languages.
    """
    labelled = docs.select("lang", "text").where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    distinct_counts = labelled.groupBy("lang").agg(approx_count_distinct("text"))
    text_counts = dict(
        distinct_counts.orderBy("lang").limit(max_languages + 1).collect()
    )
    if len(text_counts) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")

    vectoriser = CharNgramVectoriser()
    model = LanguageModel(
        list(text_counts), vectoriser, _compute_idf(labelled, vectoriser)
    )
    if not text_counts:
        return model
    sample = materialize(
        _sample_by_language(labelled, text_counts, sample_per_language),
        "language-sample",
    )
    is_holdout = col("rank") % _CALIBRATION_INTERVAL == 0
    model = _fit_weights(model, sample.where(~is_holdout), optimiser)
    return _calibrate_temperature(model, sample.where(is_holdout))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct column of ``lang_pred`` and ``score`` (0 to 1) for a text of any length.

    The result is "und" with score 0 if the text is null or has no letters, or if the model has no languages.
    """

    @pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(model.predict, texts), columns=["lang_pred", "score"])

    return predict(text)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows in a known language with a score of at least ``min_score``. Rows are not modified or deduplicated."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.where(
        nullif(predict_language(col("text"), model)["score"], lit(0.0)) >= min_score
    )


def _compute_idf(labelled: DataFrame, vectoriser: CharNgramVectoriser) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(vectoriser.size, np.int64)
        for batch in batches:
            for text in iter_values(batch["text"]):
                doc_counts[vectoriser.count(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = map_batches(
        labelled.select("text"), count_doc_frequencies, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_frequency = np.zeros(vectoriser.size)
    doc_frequency[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    # Every padded text contains a space, so the maximum document frequency equals the number of texts.
    return (1 + np.log((1 + doc_frequency.max()) / (1 + doc_frequency))).astype(
        np.float32
    )


def _sample_by_language(
    labelled: DataFrame, text_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Select the ``sample_size`` lowest-hash distinct texts per language, after prefiltering to about twice as many."""
    fractions = map_from_arrays(
        lit(list(text_counts)),
        lit([2 * sample_size / max(count, 1) for count in text_counts.values()]),
    )
    uniform_hash = shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    candidates = (
        labelled.withColumn("lot", uniform_hash)
        .where(col("lot") < fractions[col("lang")])
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return candidates.select("lang", "text", rank.alias("rank")).where(
        col("rank") <= sample_size
    )


def _generate_examples(model: LanguageModel, sample: pd.DataFrame) -> Iterator[Example]:
    for lang, text, rank in sample.sort_values(["rank", "lang"])[
        ["lang", "text", "rank"]
    ].itertuples(index=False):
        words, rng = text.split(), random.Random(rank)
        excerpt_spans = (
            (rng.randrange(len(words) - length), length)
            for length in _EXCERPT_WORD_COUNTS
            if length < len(words)
        )
        for passage in (
            text,
            *(
                " ".join(words[start : start + length])
                for start, length in excerpt_spans
            ),
        ):
            features, values = model.vector(passage)
            if len(features):
                yield features, values, model.languages.index(lang)


def _fit_weights(
    model: LanguageModel, sample: DataFrame, optimiser: FtrlOptimiser
) -> LanguageModel:
    def fit_shard(shard: pd.DataFrame) -> pd.DataFrame:
        z, n = optimiser.fit(
            list(_generate_examples(model, shard)),
            model.ngrams.size,
            len(model.languages),
        )
        feature, label = np.nonzero(n)
        return pd.DataFrame(
            {
                "feature": feature,
                "label": label,
                "z": z[feature, label],
                "n": n[feature, label],
            }
        )

    num_shards = math.ceil(sample.count() / _TEXTS_PER_SHARD)
    averaged_state = (
        sample.groupBy(pmod(xxhash64("rank"), lit(num_shards)))
        .applyInPandas(fit_shard, "feature long, label long, z float, n float")
        .groupBy("feature", "label")
        .agg((F.sum("z") / num_shards).alias("z"), (F.sum("n") / num_shards).alias("n"))
        .where(F.abs("z") > optimiser.l1)
        .toArrow()
    )
    feature, label, z, n = (column.to_numpy() for column in averaged_state.columns)
    active_features = np.unique(feature)
    weight_rows = np.zeros(model.ngrams.size, np.int32)
    weight_rows[active_features] = np.arange(1, len(active_features) + 1)
    weights = np.zeros((len(active_features) + 1, len(model.languages)), np.float32)
    weights[weight_rows[feature], label] = optimiser.weights(z, n)
    return replace(model, weight_rows=weight_rows, weights=weights)


def _calibrate_temperature(model: LanguageModel, holdout: DataFrame) -> LanguageModel:
    def compute_logits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scored = [
                (model.logits(features, values), label)
                for features, values, label in _generate_examples(model, batch)
            ]
            yield pd.DataFrame(scored, columns=["logits", "label"])

    rows = holdout.mapInPandas(
        compute_logits, "logits array<double>, label long"
    ).collect()
    logits = np.array([row.logits for row in rows])
    labels = np.array([row.label for row in rows])
    return replace(model, temperature=fit_temperature(logits, labels))
