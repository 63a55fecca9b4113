"""Weakly supervised quality classifier: a linear model on hashed features, trained on heuristic labels.

Each labelling function votes good or bad, or abstains. Expectation-maximisation over the votes of the whole corpus
estimates each function's accuracy on good and on bad documents (Dawid and Skene, 1979), which gives every document a
posterior. Logistic regression on hashed words and word shapes is fitted to those posteriors, so inference does not
need the labelling functions.
"""

import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, size, when

from fareloom.llm import arrays
from fareloom.llm.corpus import sample_by_hash, stored, select_texts
from fareloom.llm.folding import NEWLINE, CharacterMap, join_texts
from fareloom.operators.sizes import broadcast_if_small

GOOD, BAD = 1, -1
MAX_LABELLING_FUNCTIONS = 12
# Character class bit flags. Whitespace is 0, and a word's shape is the bitwise OR of its characters' flags.
SMALL, CAPITAL, DIGIT, SYMBOL, EXCLAMATION, STOP, OTHER = (1 << bit for bit in range(7))
LETTER = SMALL | CAPITAL
TEXT_METRICS = (
    "words chars letters symbols exclamations vocabulary stutters non_words shouted short_words lines closed_lines"
).split()


class LabellingFunction(NamedTuple):
    """SQL predicates on the `TEXT_METRICS` of a text. The function abstains if neither is true."""

    bad: str
    good: str


LABELLING_FUNCTIONS = {
    "length": LabellingFunction("words < 3", "words >= 50"),
    "symbols": LabellingFunction("symbols > 0.1 * words + 2", "symbols < 0.02 * words"),
    "letters": LabellingFunction(
        "letters < 0.75 * chars - 20", "letters > 0.9 * chars"
    ),
    "non_words": LabellingFunction(
        "non_words > 0.2 * words + 2", "non_words < 0.05 * words"
    ),
    "capitals": LabellingFunction("shouted > 0.5 * words + 2", "shouted < 0.1 * words"),
    "exclamations": LabellingFunction(
        "exclamations > 0.2 * words + 2", "exclamations < 0.05 * words"
    ),
    "stutter": LabellingFunction(
        "stutters > 0.2 * words + 2", "stutters < 0.05 * words"
    ),
    "vocabulary": LabellingFunction(
        "vocabulary < pow(words, 0.7) - 2", "vocabulary > pow(words, 0.8)"
    ),
    "sentences": LabellingFunction(
        "words >= 50 AND closed_lines < 0.3 * lines", "closed_lines > 0.7 * lines"
    ),
    "function_words": LabellingFunction(
        "short_words < 0.05 * words - 2", "short_words > 0.15 * words"
    ),
}


def _classify_char(code: int) -> int:
    char = chr(code)
    for char_class, members in (
        (SYMBOL, "#*$%&|<>"),
        (EXCLAMATION, "!！"),
        (STOP, ".?。？"),
    ):
        if char in members:
            return char_class
    if char.isspace():
        return 0
    return (
        CAPITAL
        if char.isupper()
        else {"L": SMALL, "M": SMALL, "N": DIGIT}.get(
            unicodedata.category(char)[0], OTHER
        )
    )


_classify_chars = CharacterMap(_classify_char, np.uint8)


class _Words:
    """A batch of texts tokenized on whitespace, stored as arrays with one entry per word."""

    def __init__(self, texts: pa.Array):
        joined = join_texts(texts.to_pylist())
        char_classes = _classify_chars(joined.codes)
        starts, ends = (
            np.flatnonzero(np.diff(char_classes > 0, prepend=False)).reshape(-1, 2).T
        )
        self.texts = joined.text_at(starts)
        self.lengths = ends - starts
        self.hashes = arrays.hash_runs(
            joined.codes[char_classes > 0], self.lengths
        ).astype(np.uint32)
        self.shapes = np.bitwise_or.reduceat(char_classes, starts)
        self._in_text = self.texts << 32 | self.hashes
        self.stutters = ~arrays.run_start_mask(self._in_text)
        self._joined = joined
        self._char_kinds = char_classes
        self._starts = starts

    def count(self, mask: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.texts[mask], minlength=len(self._joined.starts))

    def measures(self) -> dict[str, np.ndarray]:
        """Compute the `TEXT_METRICS` of each text."""

        def count_chars(class_mask: int) -> np.ndarray:
            return np.add.reduceat(
                self._char_kinds & class_mask > 0, self._joined.starts, dtype=np.int64
            )

        line_ids = np.searchsorted(
            np.flatnonzero(self._joined.codes == NEWLINE), self._starts
        )
        is_line_end = arrays.run_start_mask(line_ids[::-1])[::-1]
        return {
            "words": self.count(),
            "chars": count_chars(0xFF),
            "letters": count_chars(LETTER),
            "symbols": count_chars(SYMBOL),
            "exclamations": count_chars(EXCLAMATION),
            "vocabulary": self.count(arrays.run_start_mask(np.sort(self._in_text))),
            "stutters": self.count(self.stutters),
            "non_words": self.count(self.shapes & LETTER == 0),
            "shouted": self.count(
                (self.shapes & LETTER == CAPITAL) & (self.lengths > 2)
            ),
            "short_words": self.count((self.shapes == SMALL) & (self.lengths <= 3)),
            "lines": self.count(is_line_end),
            "closed_lines": self.count(
                is_line_end & (self.shapes & (STOP | EXCLAMATION) > 0)
            ),
        }

    def tokens(self) -> pa.Array:
        """Return each text's tokens, two per word: its hash, and its shape (-1 if it repeats the previous word)."""
        pairs = np.stack(
            [
                self.hashes.view(np.int32),
                np.where(self.stutters, np.int32(-1), self.shapes),
            ],
            axis=1,
        )
        return arrays.to_list_array(pairs.ravel(), 2 * self.count())


def compute_text_metrics(texts_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the `TEXT_METRICS` used by the labelling functions."""

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_Words(batch["text"]).measures()}
            )

    return texts_df.mapInArrow(
        compute_batch_metrics,
        ", ".join(f"{name} long" for name in ["doc_id", *TEXT_METRICS]),
    )


def apply_labelling_functions(
    texts_df: DataFrame,
    labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
) -> DataFrame:
    """Return ``doc_id`` and a ``votes`` array holding `GOOD`, `BAD` or 0 (abstain) for each labelling function."""
    votes = (
        when(expr(bad), BAD).when(expr(good), GOOD).otherwise(0)
        for bad, good in labellers.values()
    )
    return compute_text_metrics(texts_df).select("doc_id", array(*votes).alias("votes"))


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labelling function's per-class accuracy when it votes."""

    prior: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def _evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log-odds of good, and each function's log-likelihood ratios (LLRs) for good and bad votes."""
        acc_good = self.accuracy_on_good
        acc_bad = self.accuracy_on_bad
        return (
            np.log(self.prior / (1 - self.prior)),
            np.log(acc_good / (1 - acc_bad)),
            np.log((1 - acc_good) / acc_bad),
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its votes."""
        prior_log_odds, good_llrs, bad_llrs = self._evidence()
        vote_llrs = (
            when(votes[i] == GOOD, good_llr)
            .when(votes[i] == BAD, bad_llr)
            .otherwise(0.0)
            for i, (good_llr, bad_llr) in enumerate(
                zip(good_llrs.tolist(), bad_llrs.tolist())
            )
        )
        return 1 / (1 + exp(-sum(vote_llrs, lit(float(prior_log_odds)))))

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        counts: np.ndarray,
        max_iterations: int = 500,
        tolerance: float = 1e-8,
    ):
        """Fit by expectation-maximisation on the distinct vote patterns and their document counts.

        Patterns with several bad votes are initialized as probably bad. Each accuracy is smoothed with pseudo-counts
        of two correct votes and one incorrect vote, which keeps it inside (0, 1) and treats a labelling function that
        never votes as better than chance.
        """
        voted_good = patterns == GOOD
        voted_bad = patterns == BAD
        p_good = 1 / (1 + 20.0 ** (voted_bad.sum(axis=1) - 1.5))
        for _ in range(max_iterations):
            good_counts = counts * p_good
            bad_counts = counts * (1 - p_good)
            model = cls(
                (good_counts.sum() + 1) / (counts.sum() + 2),
                (good_counts @ voted_good + 2)
                / (good_counts @ (voted_good | voted_bad) + 3),
                (bad_counts @ voted_bad + 2)
                / (bad_counts @ (voted_good | voted_bad) + 3),
            )
            prior_log_odds, good_llrs, bad_llrs = model._evidence()
            prev_p_good = p_good
            p_good = 1 / (
                1
                + np.exp(
                    -(prior_log_odds + voted_good @ good_llrs + voted_bad @ bad_llrs)
                )
            )
            if abs(p_good - prev_p_good).max(initial=0) < tolerance:
                break
        return model


def fit_label_model(votes_df: DataFrame, labellers: int) -> LabelModel:
    """Fit the label model on all documents, collecting only the distinct vote patterns (at most ``3 ** labellers``)."""
    if labellers > MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"at most {MAX_LABELLING_FUNCTIONS} labellers keep the table of vote patterns small"
        )
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, labellers
    )
    return LabelModel.fit(patterns, np.array([count for _, count in pattern_counts]))


def _with_tokens(texts_df: DataFrame) -> DataFrame:
    """Replace ``text`` with the ``tokens`` column used for feature hashing."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches, "text"):
            yield batch.drop_columns("text").append_column(
                "tokens", _Words(batch["text"]).tokens()
            )

    return texts_df.mapInArrow(
        tokenize, f"{texts_df.drop('text').schema.toDDL()}, tokens array<int>"
    )


def fit_scorer(training_df: DataFrame, num_features: int = 2**16) -> PipelineModel:
    """Fit logistic regression on ``text`` with ``posterior`` as a soft label.

    Each row becomes a good example weighted by the posterior and a bad example weighted by its complement.
    """
    feature_stages = [
        HashingTF(numFeatures=num_features, inputCol="tokens", outputCol="counts"),
        Normalizer(inputCol="counts", outputCol="features"),
    ]
    features_df = PipelineModel(feature_stages).transform(_with_tokens(training_df))
    weighted_df = features_df.selectExpr(
        "features", "stack(2, 1D, posterior, 0D, 1 - posterior) AS (label, weight)"
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.005, elasticNetParam=0.5, maxIter=25
    )
    model = regression.fit(
        weighted_df.coalesce(training_df.sparkSession.sparkContext.defaultParallelism)
    )
    return PipelineModel([*feature_stages, model])


def _score_documents(texts_df: DataFrame, scorer: PipelineModel) -> DataFrame:
    probability = when(size("tokens") > 0, vector_to_array("probability")[1]).otherwise(
        0.0
    )
    return scorer.transform(_with_tokens(texts_df)).select(
        "doc_id", probability.alias("score")
    )


def score(docs: DataFrame, scorer: PipelineModel) -> DataFrame:
    """Return ``doc_id`` and a fitted scorer's ``score`` from 0 to 1. The `corpus` module's conventions apply."""
    return _score_documents(select_texts(docs), scorer)


def classify(
    docs: DataFrame,
    labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    max_training_documents: int = 20_000,
) -> DataFrame:
    """Return each document's ``doc_id``, ``score``, ``kept`` (score >= 0.5), ``posterior`` and ``votes``.

    The label model is fitted on all documents, and all are scored. The scorer is fitted on at most
    ``max_training_documents``, sampled by a hash of the id. Null, empty and blank texts score 0. The `corpus` module's
    conventions apply.
    """
    texts_df = select_texts(docs)
    votes_df = stored(apply_labelling_functions(texts_df, labellers), "votes")
    labelled_df = votes_df.withColumn(
        "posterior", fit_label_model(votes_df, len(labellers)).posterior(col("votes"))
    )
    sample_df = sample_by_hash(labelled_df.drop("votes"), max_training_documents)
    if sample_df.isEmpty():
        scores_df = texts_df.select("doc_id", lit(0.0).alias("score"))
    else:
        scores_df = _score_documents(
            texts_df, fit_scorer(texts_df.join(broadcast_if_small(sample_df), "doc_id"))
        )
    return scores_df.join(labelled_df, "doc_id").selectExpr(
        "doc_id", "score", "score >= 0.5 AS kept", "posterior", "votes"
    )
