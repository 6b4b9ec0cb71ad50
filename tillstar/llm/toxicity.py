"""Score text toxicity from abusive terms, their misspellings and their context.

Each lexicon hit gets a *context score* from features of the surrounding window: the probability that the term is used
abusively rather than quoted or discussed. Hits are weighted by this score and summed into a few text-level features,
which predict the probability that the text is toxic. Both stages are logistic models. Their priors treat exact and
misspelled insults as toxic and quoted ones as non-toxic, and the two stages are fitted jointly on labels.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    lit,
    log1p,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillstar.llm.lexicon import (
    CONTEXT_FEATURES,
    Lexicon,
    learn_lexicon,
    scan_for_terms,
)
from tillstar.llm.tasks import flat
from tillstar.session import map_concurrently
from tillstar.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.5

#: A hit's contribution to each feature, before weighting by its context score.
_HIT_FEATURES = {
    "plain": lambda hit: when(hit["edits"] == 0, hit["weight"]).otherwise(0.0),
    "misspelled": lambda hit: when(hit["edits"] > 0, hit["weight"]).otherwise(0.0),
    "aimed": lambda hit: hit["aimed"] * hit["weight"],
}
#: Prior means of the text-level and context coefficients.
_PRIOR = {"bias": -3.0, "length": 0.0, "plain": 6.0, "misspelled": 4.5, "aimed": 2.0}
_CONTEXT_PRIOR = {
    "bias": 4.0,
    "quoted": -8.0,
    "reported": -8.0,
    "own_speech": 7.0,
    "aimed": 1.5,
}
_PRIOR_PRECISION = 0.5
_CALIBRATION_FOLDS = 3
_MAX_STEPS, _SETTLED = 500, 1e-9


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    coefficients: Mapping[str, float] = field(default_factory=_PRIOR.copy)
    context: Mapping[str, float] = field(default_factory=_CONTEXT_PRIOR.copy)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    known_terms: Collection[str] = (),
) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), where toxic is 1 or 0.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id, and the lexicon is learned
    from that sample only. The coefficients are fitted on a held-out third, scanned with a lexicon learned from the
    other two thirds, so that they reflect performance on unseen text.

    Null ids and labels are ignored. Conflicting labels resolve to toxic, and duplicate ids keep the text that sorts
    first. With no examples, the model contains only ``known_terms`` and the prior coefficients.
    """
    spark = docs.sparkSession
    deduplicated_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).alias("toxic"))
    )
    sampled_labels = deduplicated_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labelled = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )

    def fit_lexicon(train_examples: DataFrame) -> Lexicon:
        with scratch_scope():
            return learn_lexicon(train_examples, known_terms)

    with scratch_scope():
        examples = materialize(
            labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        )
        is_holdout = pmod(xxhash64("text"), _CALIBRATION_FOLDS) == 0
        train_lexicon, full_lexicon = map_concurrently(
            spark, fit_lexicon, [examples.filter(~is_holdout), examples]
        )
        scanned = examples.filter(is_holdout).withColumn(
            "scan", scan_for_terms(spark, "text", train_lexicon)
        )
        return ToxicityModel(
            full_lexicon, *_fit_coefficients(materialize(scanned.drop("text")))
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability that ``text`` is toxic. No other column affects the score.

    Null text is scored as empty, texts are never truncated, and rows are scored independently. An existing
    ``toxicity`` column is replaced and all other columns are preserved. Empty input returns an empty DataFrame.
    """
    scan = col("toxicity")
    features = _build_text_features(scan) | {
        name: log1p(_sum_hit_scores(scan["hits"], name, model.context))
        for name in _HIT_FEATURES
    }
    scanned = docs.withColumn(
        "toxicity", scan_for_terms(docs.sparkSession, "text", model.lexicon)
    )
    return scanned.withColumn("toxicity", _logistic(features, model.coefficients))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring below ``threshold``, preserving all columns regardless of name. Empty input is allowed."""
    scored = with_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored.filter(col("toxicity") < threshold).select("row.*")


def context_score(hit: Column, context_coefs: Mapping[str, float]) -> Column:
    """Return the probability that a ``scan_for_terms`` hit is abusive rather than a quotation or a mention."""
    return _logistic(
        {"bias": lit(1.0)} | {name: hit[name] for name in CONTEXT_FEATURES},
        context_coefs,
    )


def _build_text_features(scan: Column) -> dict[str, Column]:
    # Control for length, since longer texts are more likely to match a term by chance.
    return {"bias": lit(1.0), "length": log1p(scan["words"] / 100)}


def _sum_hit_scores(
    hits: Column, feature: str, context_coefs: Mapping[str, float]
) -> Column:
    return aggregate(
        hits,
        lit(0.0),
        lambda acc, hit: acc
        + _HIT_FEATURES[feature](hit) * context_score(hit, context_coefs),
    )


def _logistic(
    features: Mapping[str, Column], coefficients: Mapping[str, float]
) -> Column:
    return 1 / (
        1
        + exp(
            -reduce(
                add, (value * coefficients[name] for name, value in features.items())
            )
        )
    )


def _fit_coefficients(scanned: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Compute MAP estimates of both stages' coefficients under a Gaussian prior, using damped Gauss-Newton."""
    features_col = array(*_build_text_features(col("scan")).values()).alias("features")
    texts = scanned.select("doc_id", "toxic", features_col).toArrow().sort_by("doc_id")
    # Context features have low cardinality, so each text aggregates to a few rows regardless of its hit count.
    hit = col("hit")
    hits = (
        scanned.select("doc_id", explode("scan.hits").alias("hit"))
        .groupBy(
            "doc_id",
            array(lit(1.0), *(hit[name] for name in CONTEXT_FEATURES)).alias("cues"),
        )
        .agg(
            array(
                *(F.sum(weight_fn(hit)) for weight_fn in _HIT_FEATURES.values())
            ).alias("weights")
        )
        .toArrow()
    )
    text_features, context_features, weights = (
        flat(lists)[0].reshape(-1, width)
        for lists, width in (
            (texts["features"], 2),
            (hits["cues"], 1 + len(CONTEXT_FEATURES)),
            (hits["weights"], len(_HIT_FEATURES)),
        )
    )
    text_indices = np.searchsorted(
        texts["doc_id"].to_numpy(), hits["doc_id"].to_numpy()
    )
    labels = texts["toxic"].to_numpy()

    def sum_by_text(hit_values: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [np.bincount(text_indices, column, len(texts)) for column in hit_values.T]
        )

    prior = np.array([*_PRIOR.values(), *_CONTEXT_PRIOR.values()])
    coefficients = prior.copy()
    text_coefs, context_coefs = np.split(coefficients, [len(_PRIOR)])
    for _ in range(_MAX_STEPS):
        abuse_probs = _sigmoid(context_features @ context_coefs)
        hit_totals = sum_by_text(weights * abuse_probs[:, None])
        features = np.hstack([text_features, np.log1p(hit_totals)])
        predicted = _sigmoid(features @ text_coefs)
        hit_gradients = (
            (weights / (1 + hit_totals[text_indices]))
            @ text_coefs[-len(_HIT_FEATURES) :]
            * abuse_probs
            * (1 - abuse_probs)
        )
        jacobian = np.hstack(
            [features, sum_by_text(context_features * hit_gradients[:, None])]
        )
        gradient = jacobian.T @ (predicted - labels) + _PRIOR_PRECISION * (
            coefficients - prior
        )
        hessian = (
            jacobian.T * predicted * (1 - predicted)
        ) @ jacobian + _PRIOR_PRECISION * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(2.0, np.abs(step).max())
        if np.abs(step).max() < _SETTLED:
            break
    return dict(zip(_PRIOR, text_coefs.tolist(), strict=True)), dict(
        zip(_CONTEXT_PRIOR, context_coefs.tolist(), strict=True)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
