"""Weighted-lexicon toxicity scoring. Labels extend and reweight a small English seed lexicon."""

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, isnull, struct, xxhash64

from fundgauge.functions.sql import exprs, literal
from fundgauge.llm.frames import (
    DOC_ID,
    HOLDOUT_CONDITION,
    TEXT,
    BatchTransform,
    map_texts,
    materialize,
)
from fundgauge.llm.lexicon import (
    Lexicon,
    normalise_texts,
    normalise_terms,
    folding_table,
    length_norm,
    build_matcher,
    term_pattern,
    build_evidence_scorer,
)
from fundgauge.llm.text import sorted_unique

# Common English insults, context-dependent insults, and an allowlist of phrases containing them.
INSULTS = (
    "asshole bastard bitch cretin dimwit dumbass halfwit idiot idiots imbecile jackass loser "
    "losers moron morons nitwit scum scumbag stupid"
).split()
MILD_INSULTS = (
    "clown disgusting dumb fool garbage jerk pathetic trash ugly worthless".split()
)
HARMLESS_PHRASES = (
    "circus clown",
    "clown fish",
    "garbage can",
    "garbage collect*",
    "idiot proof",
    "knee jerk",
    "not an idiot",
    "not stupid",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag*",
    "trash bin*",
    "trash can",
)
ENGLISH_LEXICON = Lexicon(
    dict.fromkeys(INSULTS, 1.0) | dict.fromkeys(MILD_INSULTS, 0.5), HARMLESS_PHRASES
)

STEM_LENGTHS = range(3, 9)
MAX_TERM_LENGTH = 40
# A term is a candidate once its toxic-to-clean density ratio reaches MIN_RATIO, and gets full
# weight at FULL_RATIO. PRIOR_DENSITY is added to the clean density for smoothing.
MIN_RATIO = 12
FULL_RATIO = 100
PRIOR_DENSITY = 0.05
# The unexplained fraction of a toxic document is exp(-evidence / EXPLAINING_EVIDENCE). A term is
# selected only if it reduces the sum of these fractions by at least MIN_GAIN.
EXPLAINING_EVIDENCE, MIN_GAIN = 0.25, 0.3


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = ENGLISH_LEXICON,
    rows_per_class: int = 25_000,
    max_terms: int = 5_000,
) -> Lexicon:
    """Extend ``base`` with up to ``max_terms`` words and stems that predict ``labels.toxic``.

    Trains on the full text of at most ``rows_per_class`` documents per class, sampled by id hash
    and excluding the holdout set. Null ids and labels are ignored, and a text with conflicting
    labels counts once, as toxic. Returns ``base`` unchanged if either class has no examples.
    """
    folding_bc = docs.sparkSession.sparkContext.broadcast(folding_table())
    examples = _sample_normalised_examples(docs, labels, rows_per_class, folding_bc)
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return base

    term_stats = materialize(
        _term_densities(examples).selectExpr(
            "*",
            f"toxic / (clean + {PRIOR_DENSITY}) * {class_counts[False]} / {class_counts[True]} AS ratio",
            f"least(1, log({FULL_RATIO}, greatest(ratio, 1))) AS weight",
        )
    )

    weights = dict(
        zip(
            normalise_terms(list(base.weights), folding_bc.value), base.weights.values()
        )
    )
    for row in term_stats.filter(col("term").isin(list(weights))).collect():
        weights[row.term] = (
            row.weight if row.clean else max(row.weight, weights[row.term])
        )
    candidates = term_stats.filter(f"ratio >= {MIN_RATIO}").orderBy(
        desc("toxic"), "term"
    )
    candidates = dict(candidates.select("term", "weight").take(max_terms))
    weights = {term: weight for term, weight in weights.items() if weight > 0}
    lexicon = base._replace(
        weights=_select_terms_greedily(examples.filter("toxic"), weights, candidates)
    )
    return lexicon._replace(
        threshold=_find_best_threshold(examples, lexicon, folding_bc)
    )


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Score each row's full ``text`` from 0 to 1 and return ``doc_id, score``.

    A score of 0.5 or more is toxic, and null or empty text scores 0. Rows are scored
    independently, including duplicates and rows with a null id. Other columns are ignored, and
    empty input returns no rows.
    """
    return _with_scores(docs.selectExpr(DOC_ID, TEXT), lexicon).select(
        "doc_id", "score"
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Return the rows that score below 0.5, preserving all columns."""
    # Pass the text as a separate column; the struct's text field only records whether it was null.
    packed_row = struct("*").withField("text", isnull("text")).alias("row")
    scored = _with_scores(docs.select(packed_row, expr(TEXT)), lexicon, keep_text=True)
    restored_row = col("row").withField("text", expr("if(row.text, NULL, text)"))
    return (
        scored.filter("score < 0.5").select(restored_row.alias("row")).select("row.*")
    )


def _with_scores(df: DataFrame, lexicon: Lexicon, keep_text: bool = False) -> DataFrame:
    scorer_bc = df.sparkSession.sparkContext.broadcast(
        (lexicon._asdict(), folding_table())
    )
    passthrough_schema = (df if keep_text else df.drop("text")).schema

    def make_transform() -> BatchTransform:
        lexicon_fields, folding = scorer_bc.value
        scorer = build_evidence_scorer(Lexicon(**lexicon_fields), folding)
        return lambda batch: {
            name: batch[name] for name in passthrough_schema.names
        } | {
            "evidence": list(
                map(scorer, normalise_texts(batch["text"].to_pylist(), folding))
            )
        }

    evidence_df = map_texts(
        df,
        make_transform,
        f"{passthrough_schema.toNullable().toDDL()}, evidence double",
    )
    return evidence_df.selectExpr(
        "*", f"evidence / (evidence + {literal(lexicon.threshold)}) AS score"
    )


def _sample_normalised_examples(
    docs: DataFrame, labels: DataFrame, rows_per_class: int, folding_bc: Broadcast
) -> DataFrame:
    train_labels = (
        labels.filter(f"NOT ({HOLDOUT_CONDITION}) AND toxic IS NOT NULL")
        .groupBy(*exprs(DOC_ID))
        .agg(*exprs("max(int(toxic)) > 0 AS toxic"))
    )
    toxic, clean = (
        train_labels.filter(condition).orderBy(xxhash64("doc_id")).limit(rows_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    texts = docs.selectExpr(DOC_ID, TEXT).join(broadcast(toxic.union(clean)), "doc_id")

    def normalise_batch(batch: pa.RecordBatch) -> dict:
        return {
            "toxic": batch["toxic"],
            "text": normalise_texts(batch["text"].to_pylist(), folding_bc.value),
        }

    examples = map_texts(texts, lambda: normalise_batch, "toxic boolean, text string")
    return materialize(examples.groupBy("text").agg(*exprs("any(toxic) AS toxic")))


def _term_densities(examples: DataFrame) -> DataFrame:
    """Compute per-class densities of the words and stems that occur in at least three examples.

    Each example contributes its number of distinct matching words, normalised by text length.
    """

    def count_terms(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        vocabularies = pa.array(
            [list(set(text.split())) for text in texts], pa.list_(pa.string())
        )
        words = vocabularies.flatten().dictionary_encode()
        terms = pa.array(
            map(_candidate_terms, words.dictionary.to_pylist()), pa.list_(pa.string())
        )
        encoded_terms = terms.flatten().dictionary_encode()
        occurrences = pa.ListArray.from_arrays(
            terms.offsets, encoded_terms.indices
        ).take(words.indices)
        example_ids = (
            vocabularies.value_parent_indices()
            .take(occurrences.value_parent_indices())
            .to_numpy()
        )
        term_ids = occurrences.flatten().to_numpy().astype(np.int64)
        density = 1 / np.array([length_norm(text) for text in texts])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        return {
            "term": encoded_terms.dictionary,
            "examples": np.bincount(
                sorted_unique(term_ids * len(texts) + example_ids) // len(texts)
            ),
            "toxic": np.bincount(term_ids, (density * is_toxic)[example_ids]),
            "clean": np.bincount(term_ids, (density * ~is_toxic)[example_ids]),
        }

    schema = "term string, examples long, toxic double, clean double"
    return (
        map_texts(examples, lambda: count_terms, schema, slice_bytes=1 << 22)
        .groupBy("term")
        .agg(
            *exprs(
                "sum(examples) AS examples",
                "sum(toxic) AS toxic",
                "sum(clean) AS clean",
            )
        )
        .filter("examples >= 3")
    )


def _candidate_terms(word: str) -> list[str]:
    stems = [f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)]
    return [word, *stems] if len(word) <= MAX_TERM_LENGTH else stems


def _select_terms_greedily(
    toxic_examples: DataFrame,
    base_weights: Mapping[str, float],
    candidates: Mapping[str, float],
) -> dict[str, float]:
    """Greedily extend ``base_weights`` with the candidates that cover the most toxic examples.

    Ranking by marginal gain skips rare words that only occur in documents already covered by
    other terms.
    """
    weights = {**candidates, **base_weights}
    terms = sorted(weights, key=lambda term: (-len(term_pattern(term)), term))
    patterns = np.array([term_pattern(term) for term in terms], str)

    def make_transform() -> BatchTransform:
        matcher = build_matcher(terms)

        def compute_term_evidence(batch: pa.RecordBatch) -> dict:
            columns = {"terms": [], "evidence": []}
            for text in batch["text"].to_pylist():
                counts, norm = Counter(
                    term_id for *_, term_id in matcher(text)
                ), length_norm(text)
                evidence = [
                    weights[terms[term_id]] * n / norm for term_id, n in counts.items()
                ]
                columns["terms"].append(list(counts))
                columns["evidence"].append(evidence)
            return columns | {"order": batch["order"]}

        return compute_term_evidence

    schema = "order long, terms array<int>, evidence array<float>"
    matches = map_texts(
        toxic_examples.selectExpr("text", "xxhash64(text) AS order"),
        make_transform,
        schema,
    )
    matches = matches.toArrow().sort_by("order")
    term_lists = matches["terms"].combine_chunks()
    example_ids, term_ids = (
        term_lists.value_parent_indices().to_numpy(),
        term_lists.flatten().to_numpy(),
    )
    residuals = np.exp(
        -matches["evidence"].combine_chunks().flatten().to_numpy() / EXPLAINING_EVIDENCE
    )

    selected = dict(base_weights)
    unexplained = np.ones(len(matches))
    added_ids = [terms.index(term) for term in base_weights]
    while len(term_ids):
        excluded = np.zeros(len(terms), bool)
        for term_id in added_ids:
            unexplained[example_ids[term_ids == term_id]] *= residuals[
                term_ids == term_id
            ]
            pattern = patterns[term_id]
            excluded |= np.char.startswith(patterns, pattern) | np.char.startswith(
                pattern, patterns
            )
        example_ids, residuals, term_ids = (
            values[~excluded[term_ids]] for values in (example_ids, residuals, term_ids)
        )
        gains = np.bincount(
            term_ids, unexplained[example_ids] * (1 - residuals), len(terms)
        )
        if gains.max() < MIN_GAIN:
            break
        added_ids = [gains.argmax()]
        selected[terms[added_ids[0]]] = weights[terms[added_ids[0]]]
    return selected


def _find_best_threshold(
    examples: DataFrame, lexicon: Lexicon, folding_bc: Broadcast
) -> float:
    """Return the midpoint between adjacent evidence values that minimises misclassifications."""

    def make_transform() -> BatchTransform:
        scorer = build_evidence_scorer(lexicon, folding_bc.value)
        return lambda batch: {
            "toxic": batch["toxic"],
            "evidence": list(map(scorer, batch["text"].to_pylist())),
        }

    scored = map_texts(
        examples, make_transform, "toxic boolean, evidence double"
    ).toArrow()
    evidence = scored["evidence"].to_numpy()
    is_toxic = scored["toxic"].to_numpy()
    levels, level_ids = np.unique(np.r_[0, evidence], return_inverse=True)
    if len(levels) == 1:
        return lexicon.threshold
    extra_errors = np.cumsum(np.bincount(level_ids[1:], np.where(is_toxic, 1, -1)))
    best_index = extra_errors[:-1].argmin()
    return float(levels[best_index : best_index + 2].mean())
