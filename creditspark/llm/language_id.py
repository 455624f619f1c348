"""Language identification that looks up whole words first and backs off to ever shorter character n-grams.

A frequent word counts with its log frequency in each language. Any other word counts with the longest of its
character n-grams that some language knows. Texts that are null or have no letter get ``und`` with score 0; if
no row has both text and language there is nothing to learn, and every text gets ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.llm.char_model import ORDER, character_positions, gram_hashes
from creditspark.llm.words import fold, map_texts, slices, word_codes
from creditspark.session import stored
from creditspark.sources.tables import read_table

UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Words and n-grams enter the model from this share of their language on: at most 100,000 entries per language and length.
LEAST_SHARE = 1e-5


@dataclass
class LanguageModel:
    """Log frequencies by language: of words, and of n-grams by their sorted hashes, for each length."""

    languages: list[str]
    words: dict[str, int]
    word_scores: np.ndarray
    grams: list[tuple[np.ndarray, np.ndarray]]

    def score(self, words: list[str]) -> np.ndarray:
        """A row of log frequencies by language for each word."""
        at = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        out = np.zeros((len(words), len(self.languages)))
        out[at >= 0] = self.word_scores[at[at >= 0]]
        left = np.flatnonzero(at < 0)
        if not len(left):
            return out
        chars, position, word = character_positions([words[i] for i in left])
        hashes = gram_hashes(chars)
        for length in range(ORDER, 0, -1):
            keys, scores = self.grams[length - 1]
            if not len(keys) or not len(position):
                continue
            wanted = hashes[length - 1][position]
            place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            hit = keys[place] == wanted
            times = np.bincount(word[hit], minlength=len(left))
            found = times > 0
            for k in range(len(self.languages)):
                total = np.bincount(word[hit], scores[place[hit], k], len(left))
                out[left[found], k] = total[found] / times[found]
            open_ = ~found[word]
            position, word = position[open_], word[open_]
        return out


def _table(rows, languages: list[str], key: str) -> tuple[list, np.ndarray]:
    """Keys, and smoothed log shares with a column for each language."""
    wide = rows.pivot_table(index=key, columns="lang", values="share", aggfunc="sum").reindex(columns=languages)
    return list(wide.index), np.log(wide.fillna(0).to_numpy(float) + LEAST_SHARE / 10)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the words of every row that has a text and a language, and the n-grams of those words."""

    def count_words(batches):
        for part in slices(batches, "text"):
            doc, code, words = word_codes(part.column(1))
            langs = part.column(0).dictionary_encode()
            pair = langs.indices.to_numpy()[doc].astype(np.int64) * max(len(words), 1) + code
            pair, times = np.unique(pair, return_counts=True)
            which, word = np.divmod(pair, max(len(words), 1))
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(which), words.take(word), pa.array(times)], ["lang", "word", "n"])

    def rows_of(total):
        names, lengths, keys = zip(*total, strict=True) if total else ((), (), ())
        columns = zip((names, lengths, keys, [*total.values()]), (pa.string(), pa.int32(), pa.int64(), pa.int64()), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], ["lang", "length", "gram", "n"])

    def count_grams(batches):
        total: dict[tuple[str, int, int], int] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            times, words = batch.column(2).to_numpy(), batch.column(1).to_pylist()
            for name in set(langs):
                rows = np.flatnonzero(langs == name)
                chars, position, word = character_positions([words[i] for i in rows])
                for length, hashed in enumerate(gram_hashes(chars), 1):
                    keys, which = np.unique(hashed[position], return_inverse=True)
                    for key, n in zip(keys.view(np.int64).tolist(), np.bincount(which, times[rows][word]).tolist(), strict=True):
                        total[name, length, key] = total.get((name, length, key), 0) + int(n)
            if len(total) > 200_000:  # Spark adds up what a task emits more than once
                yield rows_of(total)
                total = {}
        yield rows_of(total)

    def shares(counts: DataFrame, by: list[str]) -> DataFrame:
        whole = F.broadcast(counts.groupBy(*by).agg(F.sum("n").alias("whole")))
        return counts.join(whole, by).withColumn("share", F.col("n") / F.col("whole")).where(F.col("share") >= LEAST_SHARE).drop("n", "whole")

    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).dropna()
    words = stored(rows.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "language_words")
    grams = stored(words.mapInArrow(count_grams, "lang string, length int, gram long, n long").groupBy("lang", "length", "gram").agg(F.sum("n").alias("n")), "language_grams")
    known, parts = shares(words, ["lang"]).toArrow().to_pandas(), shares(grams, ["lang", "length"]).toArrow().to_pandas()
    languages = sorted(known["lang"].unique())
    listed, word_scores = _table(known, languages, "word")
    tables = []
    for length in range(1, ORDER + 1):
        keys, scores = _table(parts[parts["length"] == length], languages, "gram")
        keys = np.array(keys, np.int64).view(np.uint64)
        order = np.argsort(keys)
        tables.append((keys[order], scores[order]))
    return LanguageModel(languages, {w: i for i, w in enumerate(listed)}, word_scores, tables)


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability among the learned languages, from the whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(part):
        texts = part.column(part.schema.get_field_index(text))
        doc, code, words = word_codes(texts)
        names = np.array([*shared.value.languages, UNKNOWN], object)
        lettered = np.fromiter((LETTER.search(t) is not None for t in texts.to_pylist()), bool, len(texts))
        if len(names) == 1:
            return {"lang_pred": [UNKNOWN] * len(texts), "score": np.zeros(len(texts))}
        scores = shared.value.score(words.to_pylist())
        total = np.stack([np.bincount(doc, scores[code, k], len(texts)) for k in range(len(names) - 1)], axis=1)
        best = total.argmax(axis=1)
        probability = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return {"lang_pred": list(names[np.where(lettered, best, len(names) - 1)]), "score": np.where(lettered, probability, 0.0)}

    return map_texts(docs.withColumn(text, F.col(text).cast("string")), "lang_pred string, score double", compute, keep, text)


def keep_known_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows whose language is clear, with the language found in their ``lang`` column."""
    found = identify(docs.withColumnRenamed("score", "_score"), learn_languages(docs))
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).drop("score").withColumnRenamed("_score", "score")
    return kept.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds and checked on the held-out one."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", fold("doc_id", 4) == 2)
    return identify(docs, learn_languages(docs.where("not held_out")), ["doc_id", "held_out"])
