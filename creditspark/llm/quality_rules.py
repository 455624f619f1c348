"""Quality rules: simple counts and a language-specific band of perplexity decide which documents to keep.

A character model per language (modified Kneser-Ney, counted by Spark over every document that passes the simple
rules) gives each text its perplexity. Text far above the language's median is noise, far below it is repetition.
Nulls and texts without words fail the simple rules. A document without a known language takes the model that
finds it most likely. Repeated rows are judged alike, each on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.llm.char_model import CharModel, count_grams
from creditspark.llm.words import WHITE, map_texts, slices, word_codes
from creditspark.session import stored
from creditspark.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
# Perplexity may lie between the language's median divided by the first and multiplied by the second.
BAND = (1.2, 1.6)

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean"


def _repeated_words(doc: np.ndarray, code: np.ndarray, n: int) -> np.ndarray:
    """Per text: words that lie in a three-word window found twice or more in the text."""
    if len(code) < 3:
        return np.zeros(n, np.int64)
    whole = np.flatnonzero(doc[2:] == doc[:-2])
    mix = np.uint64(0x9E3779B97F4A7C15)
    key = doc[whole].astype(np.uint64)
    for step in range(3):
        key = (key ^ (key >> np.uint64(29))) * mix + code[whole + step].astype(np.uint64)
    order = np.argsort(key, kind="stable")
    same = np.diff(key[order]) == 0
    twice = whole[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(order) else whole
    covered = np.zeros(len(code), bool)
    for step in range(3):
        covered[twice + step] = True
    return np.bincount(doc[covered], minlength=n)


def text_counts(texts: pa.Array, doc: np.ndarray, code: np.ndarray) -> dict[str, np.ndarray]:
    """The counts that the simple rules use, and whether a text fails them."""
    listed = texts.to_pylist()
    n_words = np.bincount(doc, minlength=len(listed))
    word_chars = [len(t) - sum(map(t.count, WHITE)) for t in listed]
    lines = [[x for x in t.split("\n") if x.strip(WHITE)] for t in listed]
    repeated = _repeated_words(doc, code, len(listed))
    return {
        "n_words": n_words,
        "word_chars": np.array(word_chars, np.int64),
        "n_symbols": np.array([sum(map(t.count, SYMBOLS)) for t in listed], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": repeated,
        "base_failed": (n_words < 50) | (100 * repeated > 50 * n_words),
    }


def _exemplary(counts: dict[str, np.ndarray], doc: np.ndarray, code: np.ndarray, words: list[str]) -> np.ndarray:
    """Texts that a language is learned from: they pass the simple rules, with few symbols and few all-capital words."""
    shouted = np.fromiter((len(w) > 1 and w.isupper() for w in words), bool, len(words))
    capitals = np.bincount(doc[shouted[code]], minlength=len(counts["n_words"])) if len(code) else 0
    return ~counts["base_failed"] & (10 * counts["n_symbols"] <= counts["n_words"]) & (10 * capitals <= 3 * counts["n_words"])


def language_models(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, CharModel]:
    """Count the character n-grams of every exemplary text with Spark and estimate one model for each language.

    A model holds every n-gram, however rare; its size follows the number of distinct ones, not the number of texts.
    """

    def count(batches):
        for part in slices(batches, "text"):
            doc, code, words = word_codes(part.column(1))
            listed = words.to_pylist()
            good = _exemplary(text_counts(part.column(1), doc, code), doc, code, listed)
            langs = np.array(part.column(0).to_pylist(), object)
            for name in {x for x in langs if x is not None}:
                times = np.bincount(code[(good & (langs == name))[doc]], minlength=len(listed))
                used = np.flatnonzero(times)
                grams, n = count_grams([listed[i] for i in used], times[used])
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(n), pa.string()), pa.array(grams, pa.string()), pa.array(n, pa.int64())], ["lang", "gram", "n"])

    counted = docs.select(docs[lang].cast("string").alias("lang"), docs[text].alias("text")).mapInArrow(count, "lang string, gram string, n long")
    rows = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    return {name: CharModel(list(part["gram"]), part["n"].to_numpy()) for name, part in rows.groupby("lang")}


def assess(docs: DataFrame, keep: list[str] | None = None, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the counts, the language model used and the log perplexity per character of every text."""
    spark = docs.sparkSession
    models = spark.sparkContext.broadcast(language_models(docs, text, lang))

    def compute(part):
        texts = part.column(part.schema.get_field_index(text))
        doc, code, words = word_codes(texts)
        out = text_counts(texts, doc, code)
        listed = words.to_pylist()
        n = len(texts)
        out["exemplary"] = _exemplary(out, doc, code, listed)
        langs = np.array([str(x) if x is not None else None for x in part.column(part.schema.get_field_index(lang)).to_pylist()], object)
        length = np.fromiter(map(len, listed), np.int64, len(listed)) + 1
        chars = np.bincount(doc, length[code], n) if len(code) else np.zeros(n)
        known = np.array([x in models.value for x in langs], bool)
        best, used = np.full(n, np.inf), np.full(n, None, object)
        for name, model in models.value.items():
            rows = ~known | (langs == name)
            inside = rows[doc]
            seen = np.unique(code[inside])
            if len(seen):
                score = np.zeros(len(listed))
                score[seen] = model.score([listed[i] for i in seen])
                value = -np.bincount(doc[inside], score[code[inside]], n) / np.maximum(chars, 1)
                better = rows & (chars > 0) & (value < best)
                best[better], used[better] = value[better], name
        return out | {"model_lang": list(used), "log_perplexity": np.where(np.isfinite(best), best, np.nan)}

    docs = docs.withColumn(text, F.col(text).cast("string"))
    wanted = None if keep is None else [*dict.fromkeys([*keep, lang])]
    return map_texts(docs, COUNTS + ", exemplary boolean, model_lang string, log_perplexity double", compute, wanted, text)


def judge(assessed: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """Add ``kept``: false if the simple rules fail or the perplexity leaves the band of its language."""
    middle = {r[0]: r[1] for r in assessed.where("exemplary").groupBy("model_lang").agg(F.percentile_approx("log_perplexity", 0.5)).collect()}
    median = F.lit(None).cast("double")
    for name, value in middle.items():
        median = F.when(F.col("model_lang") == name, value).otherwise(median)
    inside = F.col("log_perplexity").between(median - float(np.log(band[0])), median + float(np.log(band[1])))
    return assessed.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))


def keep_good_text(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all quality rules, with their columns."""
    return judge(assess(docs)).where("kept").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts and the perplexity behind each verdict."""
    scored = stored(assess(read_table(spark, data_dir, "documents"), ["doc_id"]), "document_quality")
    return judge(scored).select("doc_id", *[c.split()[0] for c in COUNTS.split(", ")], "kept", "model_lang", "log_perplexity")
