"""Scoring toxicity on text whose disguised words have been restored.

A few words make a long document toxic, so an average over all its words would drown them. Instead,
training finds cues: words and word beginnings that are far more common in toxic documents than
chance allows. A document's evidence is the weight of the cues among its restored words,
and a small logistic regression turns that evidence into a probability.
No word list is built in; everything is learned from the labels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.deobfuscation import CharacterModel, train_character_model
from starmill.llm.ragged import RaggedArray, run_starts
from starmill.llm.tasks import map_slices, sliced_udf, sanitize_utf8
from starmill.scratch import materialize, scratch_scope

# A cue is a whole word with the space after it, or this many of its first characters.
_STEM_LENGTHS = (4, 5, 6, 7)

# A cue is at least this many times as common in toxic documents as in others.
_MIN_RATIO = 6

_N_FEATURES = 5
_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs.

    Attributes:
        characters: The model that restores text.
        cues, weights: The cues, and the log odds ratio of each.
        chance_rate: The share of the words of clean texts that are cues nonetheless.
        coefficients: Those of the regression.
    """

    characters: CharacterModel
    cues: pa.Array
    weights: np.ndarray
    chance_rate: float = 0.0
    coefficients: np.ndarray | None = None

    def score(self, text: Column | str = "text") -> Column:
        """The probability that each whole text is toxic.

        All texts without a cue score alike, be they null, empty or very long.
        """

        def probabilities(texts: pa.Array) -> pa.Array:
            features = _build_features(self.evidence(texts), self.chance_rate)
            return pa.array(_logistic((features * self.coefficients).sum(axis=1)))

        return sliced_udf(probabilities, "double")(sanitize_utf8(text))

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Five figures per text.

        They are the greatest and the total weight of its distinct cues, and the numbers of its
        distinct cues, of all its cues and of its words.
        """
        words, by_text = _deobfuscate_words(self.characters, texts)
        stems = [pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS]
        matches = pc.index_in(pa.concat_arrays([words, *stems]), self.cues).fill_null(
            -1
        )
        by_cue = np.append(self.weights, 0)[matches.to_numpy()].reshape(
            len(stems) + 1, len(words)
        )
        weights = by_cue.max(axis=0)
        hits = by_text.where(weights[by_text.values] > 0)
        distinct = _deduplicate_per_text(hits)
        strongest = np.zeros(len(texts))
        np.maximum.at(strongest, distinct.owners(), weights[distinct.values])
        total = np.bincount(distinct.owners(), weights[distinct.values], len(texts))
        return np.column_stack(
            [strongest, total, distinct.lengths, hits.lengths, by_text.lengths]
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 50_000,
    max_cues: int = 50_000,
) -> ToxicityModel:
    """Learn characters from all documents, and toxicity from those that have a label.

    Labels that are null, lack an id or match no document are ignored. An id with several labels is
    toxic if any says so, and a repeated document counts once. Without toxic examples, or without
    any rows, no text reaches a score of 0.5. Other columns are ignored.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``toxic``, 0 or 1.
        max_labelled: The most labelled documents to learn from. They are picked by a hash of their
            id, and this many short rows are broadcast and collected.
        max_cues: The most cues to keep, the most significant first.
    """
    characters = train_character_model(docs)
    with scratch_scope():
        sample = _sample_labels(labels, docs.select("doc_id"), max_labelled)
        examples = materialize(
            docs.select("doc_id", sanitize_utf8().alias("text"))
            .join(F.broadcast(sample), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
            .select("text", "toxic", "doc_id")
        )
        cues = _select_terms(examples, characters, max_cues)
        spellings = cues["cue"].combine_chunks().cast(pa.large_string())
        model = ToxicityModel(characters, spellings, cues["weight"].to_numpy())
        described = map_slices(
            examples,
            lambda texts, toxic, ids: [
                ids,
                toxic,
                pa.array(list(model.evidence(texts))),
            ],
            "doc_id bigint, toxic boolean, evidence array<double>",
        ).toArrow()
    _, toxic, listed = (
        column.combine_chunks() for column in described.sort_by("doc_id").columns
    )
    toxic, evidence = np.asarray(toxic), listed.flatten().to_numpy().reshape(
        -1, _N_FEATURES
    )
    *_, n_clean_cues, n_clean_words = evidence[~toxic].sum(axis=0)
    chance_rate = n_clean_cues / max(n_clean_words, 1)
    coefficients = _fit_logistic(_build_features(evidence, chance_rate), toxic)
    return replace(model, chance_rate=chance_rate, coefficients=coefficients)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """The rows, with all their columns, whose ``text`` scores below the threshold."""
    return docs.where(model.score() < threshold)


def _sample_labels(labels: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """One label each for the ``n`` of the ``ids`` with the least hashes."""
    judged = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    known = materialize(judged.dropna().join(ids, "doc_id", "left_semi"))
    # Thinning first keeps each task from offering its own n least.
    chance = F.xxhash64("doc_id") / 2.0**64 + 0.5
    thinned = known.where(chance * known.count() <= 2 * n + 100)
    return thinned.orderBy(chance, "doc_id").limit(n)


def _deobfuscate_words(
    characters: CharacterModel, texts: pa.Array
) -> tuple[pa.Array, RaggedArray]:
    """The different restored words of a slice, each with its space, and the texts in numbers."""
    restored = RaggedArray.of_bytes(characters.restore_slice(texts))
    words, offsets = restored.cut(np.roll(restored.values == ord(" "), 1))
    distinct, which = words.distinct()
    return distinct.cast(pa.large_string()), RaggedArray(which, offsets)


def _deduplicate_per_text(by_text: RaggedArray) -> RaggedArray:
    pairs = np.sort(by_text.owners() << 32 | by_text.values)
    return RaggedArray(pairs & 0xFFFFFFFF, by_text.offsets).where(run_starts(pairs))


def _select_terms(
    examples: DataFrame, characters: CharacterModel, max_cues: int
) -> pa.Table:
    """Each ``cue`` that passes a likelihood-ratio test, and its log odds ratio as ``weight``."""

    def count(texts: pa.Array, toxic: pa.Array) -> list:
        words, by_text = _deobfuscate_words(characters, texts)
        by_text = _deduplicate_per_text(by_text)
        in_toxic = np.repeat(np.asarray(toxic), by_text.lengths)
        sides = (by_text.values[in_toxic], by_text.values[~in_toxic])
        return [words, *(np.bincount(side, minlength=len(words)) for side in sides)]

    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    partial = map_slices(
        examples.drop("doc_id"), count, "word string, toxic bigint, clean bigint"
    )
    words = materialize(partial.groupBy("word").agg(*sums))
    n_toxic, n_clean, n_words = words.agg(*sums, F.count("*")).first()
    expected = ((n_toxic or 0) + 1) / ((n_toxic or 0) + (n_clean or 0) + 2)

    stems = [F.substring("word", 1, length) for length in _STEM_LENGTHS]
    candidates = words.withColumn(
        "cue", F.explode(F.array_distinct(F.array("word", *stems)))
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    # The log is null at 0, where its product with the count is 0.
    significance = sum(
        2 * n * F.coalesce(F.log(n / (toxic + clean) / share), F.lit(0))
        for n, share in ((toxic, expected), (clean, 1 - expected))
    )
    weight = F.log((toxic / expected + 1) / (clean / (1 - expected) + 1))
    return (
        candidates.groupBy("cue")
        .agg(*sums)
        .select("cue", weight.alias("weight"), significance.alias("significance"))
        # The more words are tested, the more significant one of them looks by luck.
        .where(F.col("significance") >= 1.5 * math.log(n_words + 100))
        .where(F.col("weight") >= math.log(_MIN_RATIO))
        .orderBy(F.desc("significance"), "cue")
        .limit(max_cues)
        .toArrow()
    )


def _build_features(evidence: np.ndarray, chance_rate: float) -> np.ndarray:
    """A text's length only counts as the number of cues that it could have by chance."""
    strongest, *amounts, n_words = evidence.T
    by_chance = (strongest > 0) * chance_rate * n_words
    return np.column_stack(
        [np.ones(len(evidence)), strongest, *np.log1p([*amounts, by_chance])]
    )


def _fit_logistic(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method, in steps of bounded length."""
    identity = np.eye(features.shape[1])
    # The empty text is always known to be clean.
    features = np.vstack([features, identity[0]])
    toxic = np.append(toxic, 0)
    coefficients = np.zeros(len(identity))
    for _ in range(_NEWTON_STEPS):
        predicted = _logistic(features @ coefficients)
        slope = features.T @ (predicted - toxic) + _RIDGE_PENALTY * coefficients
        curvature = (
            features.T * (predicted * (1 - predicted)) @ features
            + _RIDGE_PENALTY * identity
        )
        step = np.linalg.solve(curvature, slope)
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
