"""Score toxicity using weak supervision.

Sixteen labelling functions (voters) flag documents: four fixed lexicons, four regex patterns, and
eight lexicons mined from the corpus, which extend coverage to its other languages. A label model
estimates each voter's accuracy from the votes on all documents, and a logistic regression is
trained on its posteriors.

Fitting reads each text once and reduces it to a hashed bag of words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
    when,
)

from waybill.llm.documents import (
    resolve_majority_labels,
    bounded_sample,
    encode_utf8,
    replace_invalid_utf8,
)
from waybill.llm.label_model import UNLABELLED, LabelModel
from waybill.llm.tasks import slice_batches
from waybill.llm.words import TokenizedTexts, count_pairs, hash_strings
from waybill.operators.joins import broadcast_if_small
from waybill.session import materialize, release

# Common abusive terms in English, by category.
LEXICONS = {
    "insults": "clown coward cretin fool idiot idiots imbecile jerk loser losers moron morons",
    "contempt": "brainless despicable disgusting dumb pathetic repulsive stupid useless worthless",
    "dehumanizing": "degenerate filth garbage lowlife parasites scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucked fucking shit wanker",
}
# Regexes for abuse that single-word lookups cannot detect.
PATTERNS = {
    "personal_attack": r"(?i)\byou('re| are) (such an?|nothing but|a waste of|a total)\b",
    "threat": r"(?i)\b(kill yourself|go to hell|shut up|i('ll| will) (kill|hurt|destroy) you)\b",
    "masked_profanity": r"(?i)\b(f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
    "shouting": r"([A-Z]{3,}[ !]+){3}[A-Z]{3,}!",
}
MINED_LEXICONS = 8
VOTERS = [*LEXICONS, *PATTERNS, *(f"mined_{n}" for n in range(MINED_LEXICONS))]

_FIXED_VOTERS = len(LEXICONS) + len(PATTERNS)
_BAG_SCHEMA = "words array<int>, votes int"
# Abuse tends to recur within a text, so repeated words are counted up to this cap.
_MAX_REPEATS = 3
# A word is mined if the fraction of its occurrences in toxic documents, smoothed towards the prior
# with _SMOOTHING_USES pseudo-counts, exceeds prior + _LIFT * (1 - prior).
_SMOOTHING_USES = 3
_LIFT = 0.55
_L1_PENALTY = 0.1
_GRADIENT_STEPS = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over the fixed voters and `mined` word hashes, with its label model."""

    mined: np.ndarray
    weights: np.ndarray
    intercept: float
    label_model: LabelModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a toxicity `score` between 0 and 1, computed from the full text alone.

        Null and empty texts score the same as any text with no toxic features. Rows are scored
        independently, and empty input produces an empty result.
        """
        mined_hashes = self.mined
        weights = self.weights
        intercept = self.intercept

        @arrow_udf("double")
        def score_udf(bags: pa.Array) -> pa.Array:
            rows, features = _BagBatch(bags).features(mined_hashes)
            return pa.array(
                _sigmoid(intercept + np.bincount(rows, weights[features], len(bags)))
            )

        return documents.withColumn(
            "score", score_udf(_bag_of_words(replace_invalid_utf8()))
        )

    def voter_accuracies(self) -> dict[str, float]:
        """Return each voter's precision, as estimated by the label model."""
        return dict(zip(VOTERS, self.label_model.accuracies().tolist(), strict=True))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    mining_passes: int = 2,
    max_training_rows: int = 100_000,
) -> ToxicityModel:
    """Fit a toxicity model to `documents`, using any `toxic` labels provided in `labels`.

    The first mining pass uses the labels, and later passes also use the posteriors. All qualifying
    words are kept. Documents are deduplicated by text, taking the majority label of the labelled
    duplicates. Mining and the label model use all texts; the classifier is trained on a hash-based
    sample of at most `max_training_rows`.
    Null and tied labels are ignored. With no documents, the model scores every text as 0.1.
    """
    digest = unhex(md5(encode_utf8())).alias("digest")
    document_bags = materialize(
        documents.select(
            "doc_id", digest, _bag_of_words(replace_invalid_utf8()).alias("bag")
        )
        .join(
            broadcast_if_small(resolve_majority_labels(labels, "toxic")),
            "doc_id",
            "left",
        )
        .withColumn("row", monotonically_increasing_id())
    )
    duplicates = materialize(_find_duplicate_texts(document_bags))
    bags = _deduplicate_texts(document_bags, duplicates).fillna({"label": UNLABELLED})
    mined_hashes = np.empty(0, np.int32)
    label_model = None
    for _ in range(max(1, mining_passes)):
        mined_hashes = _mine_toxic_words(bags, mined_hashes, label_model)
        label_model = _fit_label_model(bags, mined_hashes)
    examples = _build_training_examples(
        bags, mined_hashes, label_model, max_training_rows
    )
    release(document_bags, duplicates)
    weights = _fit_logistic_regression(
        examples, _FIXED_VOTERS + len(mined_hashes), label_model.prior
    )
    return ToxicityModel(mined_hashes, weights[:-1], float(weights[-1]), label_model)


class _BagBatch:
    """A batch of bags of words, holding each document's word hashes and fixed-voter votes."""

    def __init__(self, bags: pa.StructArray):
        words, votes = bags.flatten()
        self.words = words.flatten().to_numpy()
        self.rows = pc.list_parent_indices(words).to_numpy()
        self.fixed_votes = votes.to_numpy().astype(np.int64)

    def votes(self, mined_hashes: np.ndarray) -> np.ndarray:
        """Return each document's vote bitmask. Mined words are bucketed into lexicons by hash."""
        votes = self.fixed_votes.copy()
        is_mined = self._places(mined_hashes) >= 0
        voters = _FIXED_VOTERS + self.words[is_mined] % MINED_LEXICONS
        np.bitwise_or.at(votes, self.rows[is_mined], 1 << voters)
        return votes

    def features(self, mined_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse (row, feature) indices: fixed votes first, then mined words."""
        rows, voters = np.nonzero(
            self.fixed_votes[:, None] >> np.arange(_FIXED_VOTERS) & 1
        )
        indices = self._places(mined_hashes)
        is_mined = indices >= 0
        return (
            np.r_[rows, self.rows[is_mined]],
            np.r_[voters, _FIXED_VOTERS + indices[is_mined]],
        )

    def _places(self, mined_hashes: np.ndarray) -> np.ndarray:
        return pc.index_in(self.words, pa.array(mined_hashes)).fill_null(-1).to_numpy()


def _bag_of_words(text: Column) -> Column:
    @arrow_udf(_BAG_SCHEMA)
    def build_bags_udf(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays([_build_bags(batch["text"]) for batch in batches])

    return build_bags_udf(text)


def _build_bags(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.normalized(texts)
    hashes = (hash_strings(words.vocabulary) >> 33).astype(np.int32)
    *pairs, counts = count_pairs(words.rows, words.codes)
    rows, codes = np.repeat(pairs, np.minimum(counts, _MAX_REPEATS), axis=1)
    votes = np.zeros(len(texts), np.int32)
    for voter, terms in enumerate(LEXICONS.values()):
        in_lexicon = pc.is_in(words.vocabulary, pa.array(terms.split())).to_numpy(
            zero_copy_only=False
        )
        votes[rows[in_lexicon[codes]]] |= 1 << voter
    for voter, pattern in enumerate(PATTERNS.values(), len(LEXICONS)):
        votes[
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        ] |= (1 << voter)
    hash_lists = pa.ListArray.from_arrays(
        np.searchsorted(rows, range(len(texts) + 1)), hashes[codes]
    )
    return pa.StructArray.from_arrays([hash_lists, votes], ["words", "votes"])


def _find_duplicate_texts(document_bags: DataFrame) -> DataFrame:
    """Return the canonical row, id and majority label for each duplicated `digest`."""
    toxic_rate = avg("label")
    label = when(toxic_rate != 0.5, (toxic_rate > 0.5).cast("int")).alias("label")
    canonical = struct(
        F.min("row").alias("row"), F.min("doc_id").alias("doc_id"), label
    )
    return (
        document_bags.groupBy("digest")
        .agg(canonical.alias("chosen"), count("*").alias("copies"))
        .filter(col("copies") > 1)
        .drop("copies")
    )


def _deduplicate_texts(document_bags: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the `doc_id`, `label` and `bag` of each distinct text."""
    canonical = coalesce("chosen", struct("row", "doc_id", "label"))
    return (
        document_bags.join(broadcast_if_small(duplicates), "digest", "left")
        .withColumn("chosen", canonical)
        .filter(col("row") == col("chosen.row"))
        .select("chosen.doc_id", "chosen.label", "bag")
    )


def _map_bag_batches(
    bags: DataFrame, convert: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    def convert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(convert(batch)) for batch in batches)

    return bags.mapInArrow(convert_batches, schema)


def _mine_toxic_words(
    bags: DataFrame, mined_hashes: np.ndarray, label_model: LabelModel | None
) -> np.ndarray:
    """Return the sorted hashes of all words that occur mostly in toxic documents."""

    def count_words(batch: pa.RecordBatch) -> dict:
        bag_batch = _BagBatch(batch["bag"])
        labels = batch["label"].to_numpy()
        toxic_probs = labels[bag_batch.rows].astype(float)
        if label_model:
            # Leave out the vote of a word's own lexicon so the word cannot reinforce itself.
            votes = bag_batch.votes(mined_hashes)
            voters = range(_FIXED_VOTERS, len(VOTERS))
            leave_one_out = np.array(
                [label_model.posterior(votes, without=voter) for voter in voters]
            )
            posteriors = leave_one_out[bag_batch.words % MINED_LEXICONS, bag_batch.rows]
            toxic_probs = np.where(toxic_probs == UNLABELLED, posteriors, toxic_probs)
        has_label = toxic_probs != UNLABELLED
        words = pa.array(bag_batch.words[has_label]).dictionary_encode()
        codes = words.indices.to_numpy()
        toxic_counts = np.bincount(codes, toxic_probs[has_label]).astype(float)
        return {
            "word": words.dictionary,
            "toxic": toxic_counts,
            "uses": np.bincount(codes),
        }

    if label_model:
        prior = label_model.prior
    else:
        prior = (
            bags.filter(col("label") != UNLABELLED).agg(avg("label")).first()[0] or 0.0
        )
    smoothed_rate = (F.sum("toxic") + _SMOOTHING_USES * prior) / (
        F.sum("uses") + _SMOOTHING_USES
    )
    toxic_words = (
        _map_bag_batches(bags, count_words, "word int, toxic double, uses long")
        .groupBy("word")
        .agg(F.round(smoothed_rate, 6).alias("share"))
        .filter(col("share") > prior + _LIFT * (1 - prior))
        .select("word")
    )
    return np.sort(toxic_words.toArrow()["word"].to_numpy())


def _fit_label_model(bags: DataFrame, mined_hashes: np.ndarray) -> LabelModel:
    """Fit the label model to vote pattern counts (at most 3 * 2^16 rows for any corpus)."""

    def compute_votes(batch: pa.RecordBatch) -> dict:
        return {
            "votes": _BagBatch(batch["bag"]).votes(mined_hashes),
            "label": batch["label"],
        }

    pattern_counts = (
        _map_bag_batches(bags, compute_votes, "votes long, label int")
        .groupBy("votes", "label")
        .count()
    )
    table = np.array(sorted(pattern_counts.collect()), np.int64).reshape(-1, 3)
    return LabelModel.fit(*table.T, n_voters=len(VOTERS))


def _build_training_examples(
    bags: DataFrame, mined_hashes: np.ndarray, label_model: LabelModel, max_rows: int
) -> list[tuple[list[int], float, int]]:
    """Sample documents and return the target sum and document count for each feature set."""

    def featurize(batch: pa.RecordBatch) -> dict:
        bag_batch = _BagBatch(batch["bag"])
        labels = batch["label"].to_numpy()
        rows, features = bag_batch.features(mined_hashes)
        order = np.lexsort([features, rows])
        offsets = np.searchsorted(rows[order], range(len(batch) + 1))
        posterior = label_model.posterior(bag_batch.votes(mined_hashes))
        return {
            "doc_id": batch["doc_id"].cast(pa.int64()),
            "features": pa.ListArray.from_arrays(
                offsets, features[order].astype(np.int32)
            ),
            "target": np.where(labels == UNLABELLED, posterior, labels),
        }

    examples = _map_bag_batches(
        bags, featurize, "doc_id long, features array<int>, target double"
    )
    sample = bounded_sample(examples, max_rows, bags.count())
    return sorted(sample.groupBy("features").agg(F.sum("target"), count("*")).collect())


def _fit_logistic_regression(
    examples: list[tuple[list[int], float, int]], n_features: int, prior: float
) -> np.ndarray:
    """Fit an L1-regularized logistic regression by accelerated gradient descent.

    Return the non-negative weights followed by the intercept. One pseudo-document with no
    features keeps the intercept finite for any input.
    """
    feature_sets, target_sums, doc_counts = zip(*examples, ([], prior, 1), strict=True)
    sizes = np.array([len(indices) + 1 for indices in feature_sets])
    rows = np.repeat(np.arange(len(feature_sets)), sizes)
    features = np.array(
        [feature for indices in feature_sets for feature in (*indices, n_features)]
    )
    target_sums = np.array(target_sums)
    doc_counts = np.array(doc_counts)
    curvature = np.bincount(features, (doc_counts * sizes)[rows] / 4) + 1e-9
    is_weight = np.arange(n_features + 1) < n_features

    weights = lookahead = np.zeros(n_features + 1)
    for step in range(_GRADIENT_STEPS):
        errors = (
            doc_counts * _sigmoid(np.bincount(rows, lookahead[features])) - target_sums
        )
        new_weights = (
            lookahead
            - (np.bincount(features, errors[rows]) + _L1_PENALTY * is_weight)
            / curvature
        )
        new_weights = np.where(is_weight, np.maximum(new_weights, 0), new_weights)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
