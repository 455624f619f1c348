"""Best-fit packing of tokenised documents into sequences of fixed length.

Documents and gaps are sorted by length and matched in bulk: every length takes the smallest gap that holds it (its
successor), ranks settle which document gets which gap, the gaps shrink, and the sweep goes on with the next length.
Lengths are whole numbers up to the sequence length, so the sorted lists are kept as runs of equal length and a sweep
costs the same for any number of documents. Spark ranks the documents and turns ranks into places.
"""

from __future__ import annotations

import bisect
import functools
import json
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditspark.llm.word_bpe import byte_characters
from creditspark.llm.words import gather, slices
from creditspark.session import stored
from creditspark.sources.tables import read_table

SEQUENCE = 1024
SEPARATOR = 2
CACHED_WORDS = 150_000
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """Encoder for a byte-level vocabulary file that keeps the tokens of frequent words."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        real = byte_characters()
        self.whole = Tokenizer.from_str(vocabulary)
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {"".join(real[c] for c in t).encode("latin-1"): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.cache: dict[str, list[int]] = {}

    def encode_words(self, words: list[str]) -> list[list[int]]:
        out = []
        for word in words:
            if (tokens := self.cache.get(word)) is None:
                tokens = self.words.encode_ordinary(word)
                if len(self.cache) < CACHED_WORDS:
                    self.cache[word] = tokens
            out.append(tokens)
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and how many each text has.

        A single blank between two other characters always starts a word with its blank, so texts are cut there and
        each distinct word is encoded once. Texts with other white space at a cut, or with a special token, are
        encoded whole.
        """
        lists = pc.split_pattern(texts, " ")
        flat, sizes = lists.flatten(), pc.list_value_length(lists).to_numpy()
        coded = flat.dictionary_encode()
        code, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
        odd = np.fromiter((not w or w[0].isspace() or w[-1].isspace() or any(s in w for s in self.special) for w in words), bool, len(words))
        first = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        aside = np.zeros(len(sizes), bool)
        aside[owner[odd[code]]] = True
        heads = [words[i] for i in code[first]]
        code[first] = len(words) + np.arange(len(first))
        whole = self.whole.encode_batch([texts[int(i)].as_py() for i in np.flatnonzero(aside)], add_special_tokens=False)
        wholes = iter(whole)
        inner = [" " + w if not o else "" for w, o in zip(words, odd, strict=True)]
        tokens = self.encode_words(inner)
        tokens += [next(wholes).ids if a else self.words.encode_ordinary(h) for a, h in zip(aside, heads, strict=True)]
        runs = np.fromiter(map(len, tokens), np.int64, len(tokens))
        stream = np.fromiter((t for p in tokens for t in p), np.uint32, int(runs.sum()))
        used = ~aside[owner]
        used[first] = True
        return gather(stream, runs, code[used]), np.bincount(owner[used], runs[code[used]], len(sizes)).astype(np.int64)


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> ByteBpe:
    """One encoder per Python worker."""
    return ByteBpe(vocabulary)


def cut_documents(docs: DataFrame, vocabulary: str, sequence: int = SEQUENCE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every text with a separator after it and cut longer ones into pieces of ``sequence`` tokens.

    The first piece takes what is left over, so it may be shorter; all others are full.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches):
        for part in slices(batches, "text"):
            ids, counts = encoder(shared.value).encode(part.column(1))
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, SEPARATOR).astype("<u4")
            counts = counts + 1
            pieces = -(-counts // sequence)
            owner = np.repeat(np.arange(len(counts)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            after = (pieces[owner] - piece) * sequence  # tokens from the start of a full piece to the end of its document
            start = np.maximum(counts[owner] - after, 0)
            length = counts[owner] - after + sequence - start
            at = (np.cumsum(counts) - counts)[owner] + start
            data = memoryview(ids.tobytes())
            crc = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def match_lengths(counts: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Sweep the lengths from long to short over the gaps.

    Returns (length, first rank, number per sequence, first sequence, first offset): documents of this length from
    this rank on fill sequences in order, as many in each as stated, until the next entry of the same length.
    """
    gaps: list[int] = []
    runs: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of (first sequence, number of sequences)
    places, opened = [], 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in runs:
                bisect.insort(gaps, gap)
                runs[gap] = []
            runs[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = runs[gap].pop()
                if not runs[gap]:
                    del runs[gap], gaps[at]
            else:
                gap, first, number = sequence, opened, -(-left // (sequence // length))
                opened += number
            each = gap // length
            full = min(number, left // each)
            places.append((length, rank, each, first, sequence - gap))
            leave(gap - each * length, first, full)
            rank, left = rank + full * each, left - full * each
            if full < number and left:  # fewer documents than one more sequence takes
                leave(gap - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(gap, first + full, number - full)
    return places


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and its ``offset`` there, from its ``length``."""
    block = F.spark_partition_id()
    ranked = pieces.withColumns({"_block": block, "_row": F.monotonically_increasing_id()})
    ranked = stored(ranked, "packing_pieces")
    blocks = ranked.groupBy("length", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = F.row_number().over(Window.partitionBy("length", "_block").orderBy("_row")) - 1
    ranked = ranked.withColumn("_rank", inside).join(starts, ["length", "_block"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    counts = {r["length"]: r["n"] for r in blocks.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = np.array(match_lengths(counts, sequence), np.int64).reshape(-1, 5)
    order = np.lexsort((places[:, 1], places[:, 0]))
    shared = pieces.sparkSession.sparkContext.broadcast(places[order])

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        table = shared.value
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        keys = table[:, 0] << 48 | table[:, 1]
        _, first, each, sequence_id, offset = table[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
        turn, slot = np.divmod(rank - first, each)
        return pa.StructArray.from_arrays([pa.array(sequence_id + turn), pa.array(offset + slot * length)], ["sequence_id", "offset"])

    placed = ranked.withColumn("_place", place(F.col("length"), F.col("_rank").cast("long")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode, cut and pack documents; null texts count as empty and hold only their separator."""
    vocabulary = (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json").read_text(encoding="utf-8")
    return pack(cut_documents(docs, vocabulary))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))
