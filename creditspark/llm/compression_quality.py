"""Quality classifier that compares how well dictionaries of good and of bad text compress a document.

Every text is compressed block by block with both dictionaries. The difference of the two sizes, divided by their
sum, the smaller of them per byte and the length give a calibrated probability of good text. Null texts count as
empty. With labels of one class only, or none, every score is the share of good labels, or one half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.llm.labelled import fit_logistic, sample_labelled, sigmoid
from creditspark.llm.words import fold, map_texts, slices
from creditspark.sources.tables import read_table

BLOCK = 512
DICTIONARY = 65536
LEVEL = 1
PER_CLASS = 8000  # labelled documents of each class that the classifier learns from, at most


@dataclass
class QualityModel:
    dictionaries: tuple[bytes, bytes] | None
    weights: np.ndarray
    constant: float = 0.5


def _features(texts: list[str], dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Size difference, size per byte, log length and products of these, for each text.

    The difference is cut off at a tenth, so that text known by heart counts no more than text much like it.
    """
    packers = []
    for content in dictionaries:
        data = zstandard.ZstdCompressionDict(content)
        data.precompute_compress(level=LEVEL)
        packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_checksum=False, write_content_size=False, write_dict_id=False))
    out = np.empty((len(texts), 3))
    for i, text in enumerate(texts):
        data = text.encode()
        blocks = [data[a : a + BLOCK] for a in range(0, max(len(data), 1), BLOCK)]
        bad, good = (sum(len(p.compress(b)) for b in blocks) for p in packers)
        out[i] = np.clip(10 * (bad - good) / (bad + good), -1, 1), min(bad, good) / max(len(data), 1), np.log1p(len(data)) / 5
    return np.column_stack([out, out[:, 1] ** 2, out[:, 2] ** 2, out[:, 0] * out[:, 2], out[:, 1] * out[:, 2]])


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"".join(samples)[:DICTIONARY]


def learn_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> QualityModel:
    """Build both dictionaries from half of the sampled documents and calibrate the score on the other half."""
    sample = sample_labelled(docs, labels, label, per_class).withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)))

    def blocks(batches):
        for part in slices(batches, "text"):
            label, text = part.column(part.schema.get_field_index("label")).to_pylist(), part.column(part.schema.get_field_index("text")).to_pylist()
            cut = [(k, b[a : a + BLOCK]) for k, t in zip(label, text, strict=True) for b in [t.encode()] for a in range(0, len(b), BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in cut], pa.int32()), pa.array([b for _, b in cut], pa.binary())], ["label", "block"])

    pieces = sample.where("half = 0").mapInArrow(blocks, "label int, block binary")
    chosen = [[bytes(r[0]) for r in pieces.where(F.col("label") == k).orderBy(F.xxhash64("block"), "block").limit(100 * DICTIONARY // BLOCK).select("block").collect()] for k in (0, 1)]
    if not all(chosen):
        share = sample.agg(F.avg("label")).first()[0]
        return QualityModel(None, np.zeros(0), 0.5 if share is None else float(share))
    dictionaries = (_dictionary(chosen[0]), _dictionary(chosen[1]))

    def measure(part):
        return {"features": list(_features(part.column(part.schema.get_field_index("text")).to_pylist(), dictionaries))}

    rows = map_texts(sample.where("half = 1"), "features array<double>", measure, ["label"]).collect()
    if not rows:
        return QualityModel(None, np.zeros(0))
    return QualityModel(dictionaries, fit_logistic(np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows], float), ridge=0.01))


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that a whole text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(part):
        model, texts = shared.value, part.column(part.schema.get_field_index(text)).to_pylist()
        if model.dictionaries is None:
            return {"score": np.full(len(texts), model.constant)}
        return {"score": sigmoid(_features(texts, model.dictionaries) @ model.weights[:-1] + model.weights[-1])}

    return map_texts(docs.withColumn(text, F.col(text).cast("string")), "score double", compute, keep, text)


def document_quality_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, learned from the labels of four of five folds."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 5) == 0)
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    scored = score_quality(docs, learn_quality(docs, labels), ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
