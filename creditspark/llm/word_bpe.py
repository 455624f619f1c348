"""Encoding and decoding with a byte-pair vocabulary that marks word ends, by speculation and verification.

Greedy longest match proposes the tokens of every distinct word. A proposal is the exact encoding if each pair of
neighbours is what merging their joined text gives; pairs are checked together as arrays. Only words with a pair that
fails are merged step by step. Null and empty texts encode to no tokens.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.llm.words import gather, map_texts, word_codes
from creditspark.sources.tables import read_table

END = "\u0100"  # follows the last byte of a word, where the vocabulary writes </w>
CACHE_BYTES = 64 << 20  # of words with their tokens, for each Python worker
CACHED_PAIRS = 100_000
# White space as Unicode lists it, since other definitions add the separators 1C to 1F.
SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")


def byte_characters() -> dict[str, str]:
    """The printable character that byte-level vocabularies write for each byte, mapped to that byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(rest)}


def token_strings(vocabulary: str) -> list[str]:
    """The text of each token by its id, as the vocabulary writes it."""
    spec = json.loads(vocabulary)
    written = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    strings = [""] * (max(written.values()) + 1)
    for token, i in written.items():
        strings[i] = token
    return strings


class WordBpe:
    """Encoder for one vocabulary file; keeps the tokens of words it has met while they fit in CACHE_BYTES."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        real = byte_characters()

        def plain(token: str) -> str:
            inner = token.removesuffix("</w>")
            return "".join(real.get(c, c) for c in inner) + END * (inner != token)

        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = special
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.strings = token_strings(vocabulary)
        self.ids = {plain(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.ranks = {(plain(a), plain(b)): i for i, (a, b) in enumerate(merges)}
        self.longest: dict[str, int] = {}  # of the tokens that begin with these three characters
        for token in self.ids:
            self.longest[token[:3]] = max(self.longest.get(token[:3], 0), len(token))
        self.parts = {i: t for t, i in self.ids.items()}
        # Merging in rank order, in native code: a zero byte stands for END, and joins the last byte before any merge.
        ranks = {t.replace(END, "\0").encode("latin-1"): i for t, i in self.ids.items()}
        self.merger = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.good_pairs: dict[int, bool] = {}
        self.cache: dict[str, bytes] = {}
        self.room = CACHE_BYTES

    def merge(self, symbols: list[str]) -> list[str]:
        """Apply the merges in order of rank until none fits."""
        while len(symbols) > 1:
            best = min(zip(symbols, symbols[1:], strict=False), key=lambda p: self.ranks.get(p, 1 << 30))
            if best not in self.ranks:
                break
            out, i = [], 0
            while i < len(symbols):
                if i + 1 < len(symbols) and (symbols[i], symbols[i + 1]) == best:
                    out.append(symbols[i] + symbols[i + 1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return symbols

    def exact(self, word: str) -> list[int]:
        """Tokens of a word, given as its bytes and END, by merging."""
        symbols = [*word[:-2], word[-2:]] if word.endswith(END) else [*word]
        return [self.ids[s] for s in self.merge(symbols)]

    def propose(self, word: str) -> list[int]:
        """Greedy longest match; empty if it leaves a rest that is no token."""
        out, at, end, ids = [], 0, len(word), self.ids
        while at < end:
            for stop in range(min(end, at + self.longest.get(word[at : at + 3], 2)), at, -1):
                if (token := ids.get(word[at:stop])) is not None:
                    out.append(token)
                    at = stop
                    break
            else:
                return []
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Tokens of many distinct words: propose, test all neighbours at once, merge only the words that fail."""
        proposed = [self.propose(w) for w in words]
        sizes = np.fromiter(map(len, proposed), np.int64, len(words))
        flat = np.fromiter((t for p in proposed for t in p), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = owner[1:] == owner[:-1]
        pairs = (flat[:-1] << 32 | flat[1:])[inner]
        distinct, which = np.unique(pairs, return_inverse=True)
        fits = np.fromiter(map(self.fits, distinct.tolist()), bool, len(distinct))
        failed = sizes == 0
        failed[owner[1:][inner][~fits[which]]] = True
        for i in np.flatnonzero(failed):
            word = words[i]
            if "\0" in word:
                proposed[i] = self.exact(word)
            else:
                inner = word[:-1] if word.isascii() else word[:-1].encode("latin-1").decode()
                proposed[i] = self.merger.encode_ordinary(inner + "\0")
        return proposed

    def fits(self, pair: int) -> bool:
        """Whether two neighbouring tokens are the encoding of their joined text."""
        if (known := self.good_pairs.get(pair)) is None:
            a, b = pair >> 32, pair & 0xFFFFFFFF
            known = self.exact(self.parts[a] + self.parts[b]) == [a, b]
            if len(self.good_pairs) < CACHED_PAIRS:
                self.good_pairs[pair] = known
        return known

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Tokens of stretches of text without white space, as 32-bit numbers."""
        out = [self.cache.get(c) for c in chunks]
        new = [i for i, tokens in enumerate(out) if tokens is None]
        pieces = [self.split(chunks[i]) for i in new]
        words = [*{w: None for found in pieces for w in found if isinstance(w, str)}]
        tokens = dict(zip(words, self.encode_words([w + END for w in words]), strict=True))
        for i, found in zip(new, pieces, strict=True):
            one = len(found) == 1 and isinstance(found[0], str)
            out[i] = array("i", tokens[found[0]] if one else [t for w in found for t in (tokens[w] if isinstance(w, str) else [w])]).tobytes()
            size = 200 + 4 * len(chunks[i]) + len(out[i])  # about what the objects take
            if size < self.room:
                self.cache[chunks[i]] = out[i]
                self.room -= size
        return out

    def split(self, chunk: str) -> list[str | int]:
        """The words of a chunk in lower case, as bytes, and the ids of special tokens between them."""
        if chunk.isascii() and chunk.isalpha():
            return [chunk.lower()]
        found: list[str | int] = []
        for part in self.special_split.split(chunk) if self.special_split and "<" in chunk else [chunk]:
            if part in self.special:
                found.append(self.special[part])
                continue
            if not part.isascii():  # lower case by character, so a final capital sigma is no exception
                part = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3")
            part = part.lower()
            found += [w if w.isascii() else w.encode().decode("latin-1") for w in ([part] if part.isalpha() else WORDS.findall(part))]
        return found


@functools.lru_cache(maxsize=1)
def encoder(vocabulary: str) -> WordBpe:
    """One encoder per Python worker."""
    return WordBpe(vocabulary)


def join_tokens(ids: pa.ListArray, strings: pa.Array) -> pa.Array:
    """The tokens' strings joined by blanks, since the vocabulary names no decoder."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, strings.take(ids.values)), " ")


def encode(docs: DataFrame, vocabulary: str, keep: list[str] | None = None, text: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``ids``, the tokens of each whole text; ``vocabulary`` is the content of the tokenizer's JSON file.

    With ``decoded``, the text that the tokens stand for is added in the same pass.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(part):
        texts = part.column(part.schema.get_field_index(text))
        doc, code, chunks = word_codes(texts)
        bpe = encoder(shared.value)
        tokens = bpe.encode_chunks(chunks.to_pylist())
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        flat = np.frombuffer(b"".join(tokens), np.int32)
        ends = np.cumsum(np.bincount(doc, sizes[code], len(texts)).astype(np.int64)) if len(code) else np.zeros(len(texts), np.int64)
        ids = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(gather(flat, sizes, code), pa.int32()))
        return {"ids": ids} | ({"decoded": join_tokens(ids, pa.array(bpe.strings))} if decoded else {})

    columns = "ids array<int>" + ", decoded string" * decoded
    return map_texts(docs.withColumn(text, F.col(text).cast("string")), columns, compute, keep, text)


def decode(docs: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``: the text that the tokens of ``ids`` stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(token_strings(vocabulary))

    @F.arrow_udf("string")
    def joined(tokens: pa.Array) -> pa.Array:
        return join_tokens(tokens, pa.array(shared.value))

    return docs.withColumn("decoded", joined(ids))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its tokens and of the text decoded from them."""
    vocabulary = (Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json").read_text(encoding="utf-8")
    coded = encode(read_table(spark, data_dir, "documents"), vocabulary, ["doc_id"], decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
