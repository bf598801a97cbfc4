"""Language identification using sparse multinomial logistic regression on character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained on a bounded
sample using FTRL-Proximal with elastic-net regularisation (McMahan et al., 2013), in shards whose
states are averaged after each epoch (McDonald et al., 2010). 10% of the sample is held out to
calibrate the probabilities by temperature scaling (Guo et al., 2017).
"""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    element_at,
    expr,
    get,
    lit,
    when,
)

from fundgauge.functions.sql import over
from fundgauge.llm.frames import (
    DOC_ID,
    TEXT,
    map_texts,
    to_list_array,
    materialize,
    uniform,
)
from fundgauge.llm.text import code_points, collapse_spaces

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
HASH_BITS = 18
SHARDS = 8

# The 32-bit Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CODE_POINTS = 0x40000


class FtrlOptimizer(NamedTuple):
    """FTRL hyperparameters: learning rate ``alpha / (beta + gradient norm)``, penalties and epochs."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.001
    passes: int = 3

    def weights(self, linear: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the accumulated adjusted gradients and squared gradients."""
        thresholded = np.sign(linear) * np.maximum(np.abs(linear) - self.l1, 0)
        return -thresholded / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )


class NgramFeatures(NamedTuple):
    """Lookup tables: code point to lowercase letter, hash to feature index, and feature to IDF."""

    letters: np.ndarray
    by_hash: np.ndarray
    idf: np.ndarray

    def of(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's feature indices and L2-normalised TF-IDF values, with the intercept last."""
        for hashes, counts in _count_ngrams(texts, self.letters):
            indices = self.by_hash[hashes]
            in_vocabulary = indices >= 0
            values = (1 + np.log(counts[in_vocabulary])) * self.idf[
                indices[in_vocabulary]
            ]
            values /= np.sqrt(values @ values) or 1
            yield np.append(indices[in_vocabulary], len(self.idf)), np.append(
                values, 0.1
            )


class LanguageModel(NamedTuple):
    """A trained language classifier.

    ``weights`` has one column per language, and one row per feature plus one for the intercept.
    """

    languages: list[str]
    features: NgramFeatures
    weights: np.ndarray
    temperature: float


DEFAULT_FTRL = FtrlOptimizer()


def fit_language_model(
    docs: DataFrame,
    rows_per_language: int = 2_000,
    max_features: int = 1 << 15,
    ftrl: FtrlOptimizer = DEFAULT_FTRL,
) -> LanguageModel:
    """Train a model to predict ``lang`` from full texts, ignoring rows with no label or no letters.

    Uses the ``max_features`` n-grams with the highest document frequency. Weights and temperature
    are fitted on at most ``rows_per_language`` distinct texts per language, sampled by hash.
    """
    labelled_docs = docs.selectExpr("string(lang) AS lang", TEXT).filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    doc_counts = dict(labelled_docs.groupBy("lang").count().collect())
    features = _fit_features(labelled_docs, sum(doc_counts.values()), max_features)
    if not doc_counts:
        return LanguageModel([], features, np.zeros((1, 0)), 1.0)
    languages = sorted(doc_counts)
    sample = _stratified_sample(
        labelled_docs,
        languages,
        [doc_counts[lang] for lang in languages],
        rows_per_language,
    )
    weights = _fit_weights(
        sample.filter("NOT calibrates"), features, len(languages), ftrl
    )
    model = LanguageModel(languages, features, weights, 1.0)
    return model._replace(
        temperature=_fit_temperature(sample.filter("calibrates"), model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score``: each full text's most likely language and its probability.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    has no languages. Ties are broken alphabetically. Rows are scored independently, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    input_df = docs.selectExpr(DOC_ID, TEXT).selectExpr(
        "*", r"text RLIKE r'\p{L}' AS lettered"
    )
    is_classifiable = col("lettered") & lit(bool(model.languages))
    languages = lit(model.languages).cast("array<string>")
    best_index = expr("int(array_position(logits, array_max(logits)))")
    sum_exp = expr(
        "aggregate(logits, 0D, (total, logit) -> total + exp(logit - array_max(logits)))"
    )
    return _with_logits(input_df, model).select(
        "doc_id",
        when(is_classifiable, element_at(languages, best_index))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        when(is_classifiable, 1 / sum_exp).otherwise(0.0).alias("score"),
    )


@cache
def _build_letter_table() -> np.ndarray:
    characters = map(chr, range(_CODE_POINTS))
    letters = (
        c.lower()[0] if unicodedata.category(c)[0] in "LM" else " " for c in characters
    )
    return np.fromiter(map(ord, letters), np.uint32)


def _count_ngrams(
    texts: Sequence[str], letter_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct n-gram hashes and counts. Runs of non-letters become one space."""
    raw_codes, offsets = code_points(texts)
    codes, offsets = collapse_spaces(letter_table.take(raw_codes, mode="clip"), offsets)
    hash_state = np.zeros(len(codes) + 1, np.uint32)
    hashes_by_length = []
    for shift in range(MAX_NGRAM_LENGTH):
        hash_state = (
            hash_state[:-1] ^ (hash_state[:-1] >> 15) ^ codes[shift:]
        ) * _HASH_MULTIPLIER
        hashes_by_length.append(hash_state >> (32 - HASH_BITS))
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        text_hashes = [
            hashes[start : max(start, end - n)]
            for n, hashes in enumerate(hashes_by_length)
        ]
        hashes = np.sort(np.concatenate(text_hashes))
        run_bounds = np.flatnonzero(
            np.concatenate(([True], hashes[1:] != hashes[:-1], [True]))
        )
        yield hashes[run_bounds[:-1]], run_bounds[1:] - run_bounds[:-1]


def _fit_features(
    labelled_docs: DataFrame, documents: int, max_features: int
) -> NgramFeatures:
    letters_broadcast = labelled_docs.sparkSession.sparkContext.broadcast(
        _build_letter_table()
    )

    def count_doc_freqs(batch: pa.RecordBatch) -> dict:
        ngram_counts = _count_ngrams(batch["text"].to_pylist(), letters_broadcast.value)
        doc_freqs = np.bincount(np.concatenate([hashes for hashes, _ in ngram_counts]))
        return {"hash": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}

    top_ngrams = (
        map_texts(
            labelled_docs.select("text"),
            lambda: count_doc_freqs,
            "hash long, holders long",
            1 << 20,
        )
        .groupBy("hash")
        .agg(F.sum("holders").alias("holders"))
        .orderBy(desc("holders"), "hash")
        .limit(max_features)
        .toArrow()
    )
    index_by_hash = np.full(1 << HASH_BITS, -1, np.int32)
    index_by_hash[top_ngrams["hash"].to_numpy()] = np.arange(len(top_ngrams))
    idf = 1 + np.log((1 + documents) / (1 + top_ngrams["holders"].to_numpy()))
    return NgramFeatures(letters_broadcast.value, index_by_hash, idf)


def _stratified_sample(
    labelled_docs: DataFrame, languages: list[str], doc_counts: list[int], max_rows: int
) -> DataFrame:
    """Downsample during the scan, cap each language at ``max_rows`` and assign shards round-robin."""
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_fraction = get(lit([max_rows / count for count in doc_counts]), "label")
    return materialize(
        labelled_docs.select(
            label.alias("label"), "text", expr(f"{uniform('text')} AS lot")
        )
        .filter(col("lot") < sample_fraction)
        .distinct()
        .selectExpr("*", f"row_number() {over(['label'], ['lot'])} AS place")
        .filter(f"place <= {max_rows}")
        .selectExpr("*", "place % 10 = 0 AS calibrates", f"place % {SHARDS} AS shard")
    )


def _fit_weights(
    sample: DataFrame, features: NgramFeatures, classes: int, ftrl: FtrlOptimizer
) -> np.ndarray:
    state = np.zeros((2, len(features.idf) + 1, classes), np.float32)
    for _ in range(ftrl.passes):
        state = _train_epoch(sample, features, state, ftrl)
    return ftrl.weights(*state)


def _train_epoch(
    sample: DataFrame, features: NgramFeatures, state: np.ndarray, ftrl: FtrlOptimizer
) -> np.ndarray:
    state_broadcast = sample.sparkSession.sparkContext.broadcast(
        (tuple(features), state)
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        feature_tables, initial_state = state_broadcast.value
        linear, squared_grads = shard_state = initial_state.copy()
        for batch in shard.sort_by(
            [("place", "ascending"), ("label", "ascending")]
        ).to_batches(64):
            examples = NgramFeatures(*feature_tables).of(batch["text"].to_pylist())
            for (indices, values), label in zip(examples, batch["label"].to_pylist()):
                old_squared = squared_grads[indices]
                weights = ftrl.weights(linear[indices], old_squared)
                errors = np.exp(_log_softmax(values @ weights))
                errors[label] -= 1
                gradient = np.outer(values, errors)
                squared_grads[indices] = new_squared = old_squared + gradient**2
                linear[indices] += (
                    gradient
                    - (np.sqrt(new_squared) - np.sqrt(old_squared))
                    / ftrl.alpha
                    * weights
                )
        return pa.table({"shard": shard["shard"][:1], "state": [shard_state.tobytes()]})

    shard_results = (
        sample.groupBy("shard")
        .applyInArrow(train_shard, "shard int, state binary")
        .collect()
    )
    states = [np.frombuffer(row.state, np.float32) for row in sorted(shard_results)]
    return np.mean(states, axis=0).reshape(state.shape) if states else state


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _with_logits(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace the ``text`` column with temperature-scaled ``logits``."""
    model_broadcast = rows.sparkSession.sparkContext.broadcast(
        (tuple(model.features), model.weights.astype(float) / model.temperature)
    )
    passthrough_schema = rows.drop("text").schema.toNullable()

    def score_batch(batch: pa.RecordBatch) -> dict:
        feature_tables, weights = model_broadcast.value
        examples = NgramFeatures(*feature_tables).of(batch["text"].to_pylist())
        logits = np.concatenate(
            [values @ weights.take(indices, axis=0) for indices, values in examples]
        )
        columns = {name: batch[name] for name in passthrough_schema.names}
        return columns | {
            "logits": to_list_array(logits, np.full(len(batch), weights.shape[1]))
        }

    return map_texts(
        rows, lambda: score_batch, f"{passthrough_schema.toDDL()}, logits array<double>"
    )


def _fit_temperature(sample: DataFrame, model: LanguageModel) -> float:
    """Grid-search for the temperature that minimises cross-entropy.

    Label smoothing stops it collapsing towards 0 when every prediction is correct.
    """
    scored = _with_logits(sample.select("label", "text"), model).toArrow()
    if not len(scored):
        return 1.0
    logits = np.array(scored["logits"].to_pylist())
    num_rows, num_classes = logits.shape
    targets = (np.eye(num_classes)[scored["label"].to_numpy()] * num_rows + 1) / (
        num_rows + num_classes
    )
    temperatures = np.geomspace(0.02, 50, 400)
    losses = [
        -(targets * _log_softmax(logits / temperature)).sum()
        for temperature in temperatures
    ]
    return float(temperatures[np.argmin(losses)])
