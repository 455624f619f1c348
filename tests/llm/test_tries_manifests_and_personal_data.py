"""The conversation trie, the dataset manifest and the personal data finder against brute force, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from creditspark.llm import conversation_trie, dataset_manifest, personal_data


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("shard_rows", [20_000, 2])
def test_trie_equals_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(conversation_trie, "SHARD_ROWS", shard_rows)
    rng = random.Random(1)
    # Made-up turns: few different ones, so that openings and whole conversations repeat.
    talks = {i: [(rng.choice(["user", "bot"]), rng.choice(["hi", "a b", "", "x\ty z"])) for _ in range(rng.randrange(1, 5))] for i in range(120)}
    talks |= {i: [("user", "same again"), ("bot", "yes")] for i in range(200, 260)}
    rows = [(i, k, role or None, text or None, "clash") for i, turns in talks.items() for k, (role, text) in enumerate(turns)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, path string")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)  # copies then fill several rows
    try:
        got = sorted(tuple(-1 if v is None else v for v in r) for r in conversation_trie.prefix_nodes(conversation_trie.turn_sequences(frame)).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
        ends[tuple(turns)].append(str(i))
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += children[p] == 0
            saved[p[:d]] += (len(members[p]) - 1) * len(p[-1][1].split()) if p else 0
    want = [(min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p], sha(",".join(ends[p]))) for p, m in members.items()]
    assert got == sorted(want)


def test_trie_of_no_conversations_is_empty(spark):
    frame = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.prefix_nodes(conversation_trie.turn_sequences(frame)).isEmpty()


def test_manifest_equals_brute_force_and_finds_changes(spark, monkeypatch):
    monkeypatch.setattr(dataset_manifest, "LEVELS", 2)  # several rounds of blocks on few rows
    rows = [(i, ["en", "de", None, ""][i % 7 % 4], f"text {i}" if i % 5 else None) for i in range(75)] + [(3, "en", "text 3"), (None, "en", "no id")]
    frame = spark.createDataFrame(rows, "id long, lang string, text string").withColumn("leaf", dataset_manifest.leaf_hash(F.col("id"), F.col("text")))
    proved = dataset_manifest.manifest(frame, "leaf", "lang", "id")
    changed = F.when(F.col("id") == 9, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    got = proved.select("id", "lang", "leaf", "subroot", "root", dataset_manifest.fold(changed).alias("folded")).collect()

    def encode(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    def top(nodes):
        while len(nodes) > 1:
            nodes = [sha("".join(nodes[k : k + 2])) for k in range(0, len(nodes), 2)]
        return nodes[0]

    groups = defaultdict(list)
    for i, lang, text in rows:
        groups[lang].append((i is not None, i or 0, sha(encode(i) + encode(text))))
    subroots = {lang: top([leaf for *_, leaf in sorted(found)]) for lang, found in groups.items()}
    root = top([subroots[lang] for lang in (None, "", "de", "en")])
    assert len(got) == len(rows) and all(r.subroot == subroots[r.lang] and r.root == root for r in got)
    assert all((r.folded == r.root) == (r.id != 9) for r in got)
    assert dataset_manifest.manifest(frame.limit(0), "leaf", "lang", "id").isEmpty()


REFERENCE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + k % 2), 10)) for k, d in enumerate(digits[::-1])) % 10 == 0
    return {"email": True, "ip": all(int(x) <= 255 for x in found.split(".") if x.isdigit()), "phone": 9 <= len(digits) <= 15}[kind]


def test_patterns_equal_plain_search():
    rng = random.Random(2)
    for k in range(20_000):
        text = "".join(rng.choices("12 .-+@a" if k % 2 else "1234567890 .-+()@ab_%\n:é", k=rng.randrange(45)))
        want = [(kind, *m.span()) for kind, p in REFERENCE.items() for m in re.finditer(p, text) if is_valid(kind, m[0])]
        assert personal_data.pattern_spans(text) == want


def test_finds_of_patterns_and_of_the_field(spark):
    # All personal data here is made up.
    texts = ["Mail éa.b@mail.example.com, or ring (212) 555-0142 today.", "card 4111 1111 1111 1111 from 10.0.0.1", None, "", "In 2024 version 3.1 cost 20 dollars. " * 3000]
    texts += ["order 4111111111111112 is on its way", "1" * 200_000]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.by_pattern) for s in r.found] for r in personal_data.find_personal_data(frame).collect()}
    assert got[0] == [("email", "éa.b@mail.example.com"[1:], True), ("phone", "(212) 555-0142", False)]
    assert got[1] == [("ip", "10.0.0.1", True), ("card", "4111 1111 1111 1111", True)]
    assert all(not got[i] for i in range(2, 7))
    assert personal_data.find_personal_data(frame.limit(0)).isEmpty()
