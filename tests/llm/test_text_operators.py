"""Text operators on small rows made up for these tests, against brute force, round trips and held-out labels."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from creditspark.llm import (
    compression_quality,
    language_id,
    main_text,
    near_duplicates,
    packing,
    quality_rules,
    toxicity,
    vector_search,
    word_bpe,
)
from creditspark.llm.words import word_codes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, word string"
WORD = "[^\x20\x09-\x0D]+"
SYLLABLES = {"en": "the er on an re he in ed nd ha", "de": "ein sch ung ver keit lich ge zu be ie"}


def make_text(rng: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.choice([1, 1, 2, 3]))) for _ in range(words))


def make_rows() -> list[tuple]:
    """Invented prose in two made-up languages, with copies, noise, nulls, an empty and a very long text."""
    rng = random.Random(5)
    texts = [(make_text(rng, lang, rng.randrange(60, 120)), lang) for lang in ("en", "de") for _ in range(60)]
    texts += [(texts[0][0], "en"), (texts[1][0] + " tail", "en"), (" ".join(w + "%%%" for w in texts[2][0].split()), "en"), ("su " * 90, "de")]
    texts += [(None, "en"), ("", "de"), (" \n\t", None), ("Ab Cd", None), (make_text(rng, "en", 30_000), "en"), ("123 456", "de")]
    return [(i, t, lang, "made up", 1, 0.5, "clash") for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(make_rows(), SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_quality_counts_and_verdicts(docs, empty):
    got = {r["doc_id"]: r for r in quality_rules.judge(quality_rules.assess(docs)).collect()}
    for i, text, *_ in make_rows():
        words = re.findall(WORD, text or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
    assert not got[122]["kept"] and not got[122]["base_failed"]  # symbols after every word
    assert sum(got[i]["kept"] for i in range(120)) >= 114
    assert quality_rules.keep_good_text(empty).columns == empty.columns and quality_rules.keep_good_text(empty).isEmpty()


def test_language_models_keep_n_grams_rarer_than_one_in_a_million(spark):
    rng = random.Random(8)
    texts = [make_text(rng, "en", 70_000) for _ in range(5)] + [make_text(rng, "en", 60) + " qxjzvk"]  # made-up words
    words = Counter(w for t in texts for w in t.split())
    grams, n = quality_rules.count_grams(list(words), np.array(list(words.values())))
    assert n.sum() > 1_000_000 and n.min() == 1
    model = quality_rules.language_models(spark.createDataFrame([(t, "en") for t in texts], "text string, lang string"))["en"]
    assert max(map(len, model.keys)) == len(grams)


def test_languages_of_held_out_text(docs, empty):
    model = language_id.learn_languages(docs.where("doc_id % 3 <> 0"))
    got = {r["doc_id"]: r for r in language_id.identify(docs.drop("score"), model).collect()}
    assert all(got[i]["lang_pred"] == ("en" if i < 60 else "de") for i in range(0, 120, 3))
    assert [got[i]["lang_pred"] for i in (124, 125, 126, 129)] == ["und"] * 4
    assert language_id.keep_known_languages(docs).columns == docs.columns
    assert language_id.keep_known_languages(empty).isEmpty()


def test_near_duplicates_match_all_pairs(docs, empty):
    for size in (4, 5):
        sets = {}
        for i, text, *_ in make_rows():
            w = re.findall(WORD, (text or "").lower())
            sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
        root = {i: i for i in sets}
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
        got = near_duplicates.near_duplicate_groups(docs, words=size).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(empty).isEmpty()
    assert near_duplicates.keep_one_of_each(docs.unionByName(docs)).count() == len(set(root.values()))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (5, 5)], "a long, b long")
    roots = {r["node"]: r["root"] for r in near_duplicates.connected_components(links).collect()}
    assert roots == {i: 1 for i in range(2, 41)} | {101: 100}


def test_packing_is_gapless_and_tight(docs, empty, tokenizers_dir):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(f"{tokenizers_dir}/byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, tokenizers_dir).toPandas()
    ids = {i: np.array([*whole.encode(t or "", add_special_tokens=False).ids, packing.SEPARATOR], "<u4") for i, t, *_ in make_rows()}
    for i, own in pieces.sort_values("piece").groupby("doc_id"):
        assert own["length"].sum() == len(ids[i]) and own["length"].max() <= 1024
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[i][a : a + n].tobytes()) for a, n in zip(own["start"], own["length"], strict=True)]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 1024
    assert pieces["sequence_id"].nunique() <= math.ceil(pieces["length"].sum() / 1024) + 2
    assert packing.pack_documents(empty, tokenizers_dir).isEmpty()


def test_only_the_first_piece_of_a_document_is_shorter(docs, tokenizers_dir):
    pieces = packing.pack_documents(docs, tokenizers_dir).toPandas()
    assert pieces["piece"].max() > 1
    for _, own in pieces.sort_values("piece").groupby("doc_id"):
        assert (own["length"].iloc[1:] == 1024).all() and own["length"].iloc[0] > 0
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]


def test_matching_fills_gaps_with_any_mix_of_lengths():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randrange(1, 65): rng.randrange(1, 40) for _ in range(rng.randrange(1, 12))}
        places = packing.match_lengths(counts, 64)
        used: dict[int, list[tuple[int, int]]] = {}
        for length, n in counts.items():
            own = sorted(p for p in places if p[0] == length)
            for rank in range(n):
                _, first, each, sequence, offset = [p for p in own if p[1] <= rank][-1]
                turn, slot = divmod(rank - first, each)
                used.setdefault(sequence + turn, []).append((offset + slot * length, length))
        for spans in used.values():
            at = 0
            for offset, length in sorted(spans):
                assert offset == at
                at += length
            assert at <= 64


def test_word_tokens_equal_the_library(docs, tokenizers_dir):
    from tokenizers import Tokenizer

    path = f"{tokenizers_dir}/word_bpe_49k.json"
    whole, own = Tokenizer.from_file(path), word_bpe.WordBpe(open(path, encoding="utf-8").read())
    rng = random.Random(1)
    letters = "abcdeéÉßΣςσİŁ漢é'st'll 12\t\n!?.-TheING\0\x1c "
    texts = ["".join(rng.choices([*letters, "<|endoftext|>", " the"], k=rng.randrange(50))) for _ in range(1500)]
    for text in texts:
        _, code, chunks = word_codes(pa.array([text]))
        tokens = [np.frombuffer(t, np.int32).tolist() for t in own.encode_chunks(chunks.to_pylist())]
        assert [t for c in code for t in tokens[c]] == whole.encode(text, add_special_tokens=False).ids
    vocabulary = open(path, encoding="utf-8").read()
    for r in word_bpe.decode(word_bpe.encode(docs, vocabulary), vocabulary).where("doc_id > 115").collect():
        assert r["ids"] == whole.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == whole.decode(r["ids"], skip_special_tokens=False)


def labelled(spark, docs):
    """Every third text gets an insult made up for this test; symbols mark the bad half."""
    noisy = F.when(F.col("doc_id") % 2 == 0, F.regexp_replace("text", " ", "%%% ")).otherwise(F.col("text"))
    rows = docs.where("doc_id < 120").withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.concat(noisy, F.lit(" Nitwit!"))).otherwise(noisy))
    return rows, rows.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"), (F.col("doc_id") % 2).cast("int").alias("quality"))


def test_classifiers_on_held_out_labels(spark, docs, empty):
    rows, labels = labelled(spark, docs)
    known = labels.where("doc_id % 5 <> 0")
    toxic = toxicity.score_toxicity(rows, toxicity.learn_toxicity(rows, known)).where("doc_id % 5 = 0").collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 3 == 0) for r in toxic)
    good = compression_quality.score_quality(rows, compression_quality.learn_quality(rows, known)).where("doc_id % 5 = 0").collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 2 == 1) for r in good)
    none = labels.where("false")
    assert {r["score"] for r in compression_quality.score_quality(docs, compression_quality.learn_quality(docs, none)).collect()} == {0.5}
    assert max(r["score"] for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, none)).collect()) < 1e-9
    assert toxicity.score_toxicity(empty, toxicity.ToxicityModel()).isEmpty()


def test_main_text_of_marked_and_unmarked_pages(spark):
    """Pages written for this test."""
    article = "<nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>one <b>two</b>\n three<p>four<div id=comments>me too</div></article><footer>f</footer>"
    plain = "<div>Our site</div><p>{}</p><script>var t='</p>'</script><div>All rights</div>"
    pages = [(1, "http://a/x/1", plain.format("first")), (2, "http://a/x/2", plain.format("second")), (3, "http://b/1", article), (4, None, None), (5, "http://c/", "")]
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert got == {1: "first", 2: "second", 3: "A & B\none two three\nfour", 4: "", 5: ""}


def test_shared_lines_are_a_longest_common_subsequence(monkeypatch):
    assert main_text.shared_lines([*"ABCpq"], [*"pqArBsC"]) == {0, 1, 2}  # the longest block, p q, is not part of it
    rng = random.Random(6)
    for most in (main_text.MOST_BITS, 8):
        monkeypatch.setattr(main_text, "MOST_BITS", most)
        for _ in range(300):
            a, b = (rng.choices("abcde", k=rng.randrange(12)) for _ in range(2))
            best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
            for i, j in itertools.product(range(len(a)), range(len(b))):
                best[i + 1][j + 1] = best[i][j] + 1 if a[i] == b[j] else max(best[i][j + 1], best[i + 1][j])
            found = sorted(main_text.shared_lines(a, b))
            rest = iter(b)
            assert len(found) == best[-1][-1] and all(a[i] in rest for i in found)


def test_copies_of_an_unmarked_page_keep_their_text(spark):
    """Pages written for this test; two differ only in the query string of their URL, and one row is repeated."""
    plain = "<div>Our site</div><p>{}</p><div>All rights</div>"
    pages = [(1, "http://a/x", "first"), (2, "http://a/x?utm_source=mail", "first"), (2, "http://a/x?utm_source=mail", "first"), (3, "http://a/y", "second"), (4, "http://b/z", "only"), (5, "http://b/z?p=1", "only")]
    rows = spark.createDataFrame([(i, u, plain.format(t)) for i, u, t in pages], "page_id long, url string, html string").coalesce(1)
    got = sorted((r["page_id"], r["text"]) for r in main_text.extract_main_text(rows).collect())
    whole = "Our site\nonly\nAll rights"
    assert got == [(1, "first"), (2, "first"), (2, "first"), (3, "second"), (4, whole), (5, whole)]


def test_vector_search_against_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 8))
    x[100:160] = x[100]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [None] * 8)]
    got = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 5).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    right = 0
    for q in range(0, 600, 20):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(600), -np.round(score, 9))) if i != q][:5]
        right += len({*best} & {*found[q]})
    assert right >= 0.95 * 150 and len(found) == 30
    assert vector_search.nearest(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).isEmpty()


def test_groups_of_texts_that_share_most_of_their_boilerplate(spark):
    rng = random.Random(8)
    notice = [make_text(rng, "en", 6) for _ in range(30)]
    rows = []
    for i in range(150):  # made-up texts in pairs: most of each text is the notice, and few words tell the pairs apart
        own = make_text(rng, "en", 45).split()
        other = own[:]
        other[rng.randrange(45)] = "changed"
        rows += [(2 * i + k, " ".join([*notice[:22], *words])) for k, words in enumerate((own, other))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(frame, words=4).collect()}
    sets = {i: {tuple(t.lower().split()[k : k + 4]) for k in range(len(t.split()) - 3)} for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    assert got == {i: find(i) for i in sets}
    assert len(set(got.values())) > 100


def test_a_bucket_yields_links_and_not_all_pairs(spark, monkeypatch):
    """Forty made-up texts that all resemble each other meet in one bucket: 780 pairs, but 39 links join them."""
    rng = random.Random(9)
    words = [f"w{rng.random()}" for _ in range(90)]
    texts = spark.createDataFrame([(i, " ".join([*words[: 2 * i], "changed", *words[2 * i + 1 :]])) for i in range(40)], "doc_id long, text string")
    signed = near_duplicates.sign(texts, 4).withColumns({"a": F.col("doc_id"), "group": F.col("doc_id"), "band": F.lit(7).cast("long")}).cache()
    signatures = signed.select("a", "sketch", F.array_repeat("band", 32).alias("bands"))
    for tile in (1000, 15):
        monkeypatch.setattr(near_duplicates, "TILE", tile)
        links = [(r["a"], r["b"]) for r in near_duplicates.missed_links(signed.select("band", "a", "n_shingles", "group"), signatures, texts, 4, 80).collect()]
        joined = {0}
        for _ in links:
            joined |= {x for link in links if joined & {*link} for x in link}
        assert joined == {*range(40)}
        assert len(links) == 39 if tile == 1000 else len(links) < 6 * 40
