"""Toxicity scores by weak supervision: many weak voters, a model of how far to trust each, and a linear classifier.

A lexicon voter fires on a word, a pattern voter on words with a certain beginning. A generative model estimates how
often each voter fires in toxic and in clean text and how strongly voters repeat each other; its posterior labels
train the classifier that scores every text. Null texts count as empty. Without labels of both classes every score is
the share of toxic labels, or 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.llm.labelled import fit_logistic, sample_labelled, sigmoid
from creditspark.llm.words import fold, map_texts, slices, word_codes
from creditspark.session import stored
from creditspark.sources.tables import read_table

PER_CLASS = 10_000  # labelled documents of each class that the voters are learned from, at most
VOTERS = 400
LABEL_TRUST = 0.95
# A voter must fire this much more often in toxic text (log odds), and so surely (likelihood ratio).
LEAST_ODDS, LEAST_GAIN = 2.0, 8.0
BEGINNINGS = range(4, 9)
EDGES = ".,;:!?\"'()[]{}<>#*$%&|~-_/\\"


@dataclass
class ToxicityModel:
    voters: dict[str, int] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    intercept: float = -500.0


def signals(word: str) -> list[str]:
    """What can fire on a word: the word itself, and each beginning that something follows, marked by a star."""
    word = word.strip(EDGES).lower()
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)] if word else []


def _fired(texts: pa.Array, voters: dict[str, int] | None = None) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Distinct pairs of text and signal, as positions in the texts and in the list of signals; known voters only, if given."""
    doc, code, words = word_codes(texts)
    index = {} if voters is None else voters
    owner, signal = [], []
    for i, word in enumerate(words.to_pylist()):
        for name in signals(word):
            at = index.setdefault(name, len(index)) if voters is None else index.get(name)
            if at is not None:
                owner.append(i)
                signal.append(at)
    owner, signal = np.array(owner, np.int64), np.array(signal, np.int64)
    first, times = np.searchsorted(owner, code), np.bincount(owner, minlength=len(words))[code]
    hit = np.flatnonzero(times)
    run = np.repeat(first[hit] - (np.cumsum(times[hit]) - times[hit]), times[hit]) + np.arange(times[hit].sum())
    pairs = np.unique(np.repeat(doc[hit].astype(np.int64), times[hit]) * max(len(index), 1) + signal[run])
    return *np.divmod(pairs, max(len(index), 1)), list(index)


def find_voters(sample: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """The signals that tell toxic from clean documents most surely, by a likelihood-ratio test of their document counts."""

    def count(batches):
        for part in slices(batches, "text"):
            doc, signal, names = _fired(part.column(part.schema.get_field_index("text")))
            toxic = part.column(part.schema.get_field_index("label")).to_numpy()[doc]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array(np.bincount(signal[toxic == k], minlength=len(names)), pa.int64()) for k in (0, 1))], ["signal", "clean", "toxic"]
            )

    counts = sample.mapInArrow(count, "signal string, clean long, toxic long").groupBy("signal").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    both, total = F.col("toxic") + F.col("clean"), n_toxic + n_clean

    def part(seen, expected):
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    gain = F.lit(0.0)
    for name, size in (("toxic", n_toxic), ("clean", n_clean)):
        gain += part(F.col(name), both * size / total) + part(size - F.col(name), (total - both) * size / total)
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic - F.col("toxic") + 0.5)) - F.log((F.col("clean") + 0.5) / (n_clean - F.col("clean") + 0.5))
    sure = counts.withColumns({"gain": 2 * gain, "odds": odds}).where((F.col("odds") > LEAST_ODDS) & (F.col("gain") > LEAST_GAIN))
    return [r["signal"] for r in sure.orderBy(F.desc("gain"), "signal").limit(VOTERS).collect()]


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability of toxic text for each document, from votes of unequal and overlapping voters.

    Alternates between firing rates by class and posterior labels. Voters that fire on the same documents of a class
    share their weight, by the sum of their correlations. The given labels are one more voter, right in LABEL_TRUST
    of all cases. A voter that does not fire abstains.
    """
    given = np.where(labels == 1, 1, -1) * np.log(LABEL_TRUST / (1 - LABEL_TRUST))
    apart = votes - np.where(labels[:, None] == 1, votes[labels == 1].mean(axis=0), votes[labels == 0].mean(axis=0))
    scale = np.sqrt((apart**2).mean(axis=0)) + 1e-6
    overlap = (apart.T @ apart) / len(apart) / np.outer(scale, scale)
    trust = 1 / np.maximum(np.where(overlap > 0.3, overlap, 0).sum(axis=0), 1)
    label = sigmoid(given)
    for _ in range(rounds):
        share = label.mean()
        toxic, clean = (((w @ votes) + 0.1) / (w.sum() + 1.0) for w in (label, 1 - label))
        toxic = np.maximum(toxic, clean)
        label = sigmoid(given + np.log(share / (1 - share)) + votes @ (trust * np.log(toxic / clean)))
    return label


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> ToxicityModel:
    """Find the voters in a bounded sample of labelled documents, weigh them, and train the classifier."""
    sample = stored(sample_labelled(docs, labels, label, per_class), "toxicity_sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(intercept=500.0 if 1 in sizes else -500.0)
    voters = {name: i for i, name in enumerate(find_voters(sample, sizes[1], sizes[0]))}

    def vote(part):
        doc, signal, _ = _fired(part.column(part.schema.get_field_index("text")), voters)
        cuts = np.searchsorted(doc, np.arange(1, part.num_rows))
        return {"votes": [x.tolist() for x in np.split(signal, cuts)]}

    rows = map_texts(sample, "votes array<int>", vote, ["label"]).collect()
    votes = np.zeros((len(rows), len(voters)), np.float32)
    for i, r in enumerate(rows):
        votes[i, r["votes"]] = 1
    target = posterior_labels(votes, np.array([r["label"] for r in rows]))
    weights = fit_logistic(votes, target, ridge=0.1)
    return ToxicityModel(voters, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a whole text is toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(part):
        model = shared.value
        if not model.voters:
            return {"score": sigmoid(np.full(part.num_rows, model.intercept))}
        doc, signal, _ = _fired(part.column(part.schema.get_field_index(text)), model.voters)
        return {"score": sigmoid(model.intercept + np.bincount(doc, model.weights[signal], part.num_rows))}

    return map_texts(docs.withColumn(text, F.col(text).cast("string")), "score double", compute, keep, text)


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity score of every document, learned from the labels of three of four folds."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
    scored = score_toxicity(docs, learn_toxicity(docs, labels), ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
