"""Near-duplicate groups of documents: MinHash buckets propose pairs, full shingle sets confirm them.

Documents with equal sets form a class first, so copies cost nothing more. Signatures come from one permutation with
densification; classes that share a band of their signature meet in a bucket. A bucket proposes a star: each member
with the bucket's most typical document, the one that shares its other buckets with the most documents. That links
most groups at the price of one pair for each member.

Members of a bucket that are still in different groups are compared by small sketches, in tiles of bounded size. Every
pair whose sketches are similar is confirmed within its tile, the likeliest first, unless other links have joined its groups.
Only links leave a tile, so the rows between steps grow with the documents and not with the pairs. A pair with a similarity
of 0.8 falls below LEAST_ESTIMATE about once in a million times.
Null texts and texts without words belong to no group. Rows that repeat a document's id stand for one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditspark.llm.shingles import BANDS, BINS, band_keys, shingle_sets, similarity_at_least, sketch, sketch_similarity
from creditspark.llm.words import map_texts
from creditspark.session import stored
from creditspark.sources.tables import read_table

# Size of the filter that picks the texts to compare: 8 MB.
FILTER_BITS = 1 << 26
# Sketches less alike than this are not compared further. 160 bins estimate 0.8 with a standard error of 0.03.
LEAST_ESTIMATE = 0.65
# Most members of a part of a bucket, and most shingles of all its members together (16 MB), about.
TILE = 1000
TILE_HASHES = 1 << 21


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """For every node of ``links``: the smallest node it can reach, as (node, root). Roots themselves are left out.

    Alternates two steps that hang neighbours below the smallest one until nothing changes.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        edges = stored(smaller.where("node <> root").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state


def sign(docs: DataFrame, words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: the size of its shingle set, a digest and a sketch of it, and the keys of its signature's bands."""

    def compute(part):
        sizes, digests, keys, sketches = [], [], [], []
        for found in shingle_sets(part.column(part.schema.get_field_index("text")), words):
            sizes.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            keys.append(band_keys(found) if len(found) else np.zeros(0, np.int64))
            sketches.append(sketch(found) if len(found) else None)
        return {"n_shingles": np.array(sizes, np.int64), "digest": digests, "bands": keys, "sketch": sketches}

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    return map_texts(rows, "n_shingles long, digest binary, bands array<long>, sketch binary", compute, ["doc_id"])


def confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough. ``texts`` has ``doc_id`` and ``text``, never null."""
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.join(pairs.select(F.col("b").alias("doc_id")).distinct(), "doc_id").select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))

    def compare(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                b = part.column(1).dictionary_encode()
                firsts = np.unique(b.indices.to_numpy(), return_index=True)[1]
                centres = list(shingle_sets(part.column(3).take(pa.array(firsts)), words))
                members = shingle_sets(part.column(2), words)
                good = [similarity_at_least(x, centres[k], percent) for x, k in zip(members, b.indices.to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], ["a", "b"]).filter(pa.array(good, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {kind}, b {kind}")


def mostly_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and a few others whose hash falls on the same bit.

    The bits take 8 MB whatever the size of ``ids``, so they can be sent to every task. A join on the result moves few
    texts that it does not need. With billions of ids most bits are set, and the join does all of the work.
    """
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    group, bit = F.bitmap_bucket_number(spot), F.bitmap_bit_position(spot)
    placed = ids.select(group.alias("bit_group"), bit.alias("bit")).repartition("bit_group")
    bits = placed.groupBy("bit_group").agg(F.bitmap_construct_agg("bit").alias("bits"))
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    found = docs.withColumns({"bit_group": group, "bit": bit}).join(F.broadcast(bits), "bit_group")
    return found.where(F.call_function("getbit", byte, (F.col("bit") % 8).cast("int")) == 1).select(*docs.columns)


def likely_pairs(members: pa.StructArray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the members of one tile in different groups whose sketches are similar, the likeliest pair first.

    Members of a band's two parts are only paired across them. A pair that meets in several bands counts in the first of them.
    """
    group, part = (members.field(c).dictionary_encode().indices.to_numpy() for c in ("group", "part"))
    sketches = np.frombuffer(b"".join(members.field("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
    bands = members.field("bands").flatten().to_numpy().reshape(-1, BANDS)
    apart, found = part.any(), []
    for at in range(0, len(group), 64):
        alike = sketch_similarity(sketches[at : at + 64], sketches)
        alike[(group[at : at + 64, None] == group) | (apart & (part[at : at + 64, None] == part))] = 0
        a, b = np.nonzero(np.triu(alike, at + 1) >= LEAST_ESTIMATE)
        first = (bands[at + a] == bands[b]).argmax(axis=1)
        here = bands[b, first] == band
        found.append((at + a[here], b[here], alike[a[here], b[here]]))
    a, b, alike = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(-alike, kind="stable")
    return a[order], b[order]


def tiles_of(members: DataFrame) -> DataFrame:
    """One row for each tile, with a list of its members."""
    tile = ["band", "low", "high"]
    return members.groupBy(*tile).agg(F.collect_list(F.struct(*[c for c in members.columns if c not in tile])).alias("members"))


def missed_links(buckets: DataFrame, signatures: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all groups with similar members in one bucket. ``buckets`` has band, a, n_shingles and group.

    A crowded bucket is cut into parts, and every two parts meet in a tile of their own. Sketches tell which members of a tile
    may have a link to another group; only those return with their full sets. A tile yields fewer links than it has members.
    """
    sizes = buckets.groupBy("band").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("hashes"), F.min("group").alias("least"), F.max("group").alias("most"))
    parts = F.ceil(F.greatest(F.col("n") / TILE, F.col("hashes") / TILE_HASHES)).cast("int")
    open_ = buckets.join(sizes.where("least <> most").select("band", parts.alias("parts")), "band")
    part = F.pmod(F.xxhash64("a"), F.col("parts")).cast("int")
    placed = open_.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).join(signatures, "a")
    placed = placed.select("band", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "a", "group", "part", "sketch", "bands")

    names = placed.columns

    def suspect(batches):
        for batch in batches:
            for at, band in enumerate(batch.column(0).to_pylist()):
                members = batch.column(3).slice(at, 1).flatten()
                some = pa.array(np.unique(np.concatenate(likely_pairs(members, band))))
                if len(some):
                    tile = [batch.column(k).take(pa.array(np.full(len(some), at))) for k in range(3)]
                    yield pa.RecordBatch.from_arrays([*tile, *members.take(some).flatten()], names)

    def link(batches):
        for batch in batches:
            links = []
            for at, band in enumerate(batch.column(0).to_pylist()):
                members = batch.column(3).slice(at, 1).flatten()
                sets = [np.frombuffer(x, np.uint64) for x in members.field("hashes").to_pylist()]
                group = members.field("group").dictionary_encode().indices.to_numpy().copy()
                ids = members.field("a").to_pylist()
                for a, b in zip(*(x.tolist() for x in likely_pairs(members, band)), strict=True):
                    if group[a] != group[b] and similarity_at_least(sets[a], sets[b], percent):
                        group[group == group[b]] = group[a]
                        links.append((ids[a], ids[b]))
            a, b = zip(*links, strict=True) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, batch.column(3).type.value_type.field("a").type) for x in (a, b)], ["a", "b"])

    suspects = stored(tiles_of(placed).mapInArrow(suspect, placed.schema), "likely_members")
    wanted = texts.join(suspects.select(F.col("a").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = map_texts(wanted, "hashes binary", lambda part: {"hashes": [x.tobytes() for x in shingle_sets(part.column(1), words)]}, ["doc_id"])
    kind = buckets.schema["a"].dataType.simpleString()
    return tiles_of(suspects.join(sets.withColumnRenamed("doc_id", "a"), "a")).mapInArrow(link, f"a {kind}, b {kind}")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` (the smallest id it is linked with, over any number of links)
    and ``kept``, true for that smallest one. ``docs`` has the columns ``doc_id`` and ``text``."""
    signed = stored(sign(docs, words), "signatures")
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class"))
    members = stored(signed.join(classes, "digest", "left").withColumn("bands", F.when(F.col("doc_id") == F.col("class"), F.col("bands"))).drop("digest"), "text_classes")

    placed = members.where("bands is not null").select(F.col("doc_id").alias("a"), "n_shingles", F.explode("bands").alias("band")).dropDuplicates(["a", "band"])
    crowded = placed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(placed.join(crowded, "band"), "signature_buckets")
    typical = buckets.withColumn("met", F.sum("n").over(Window.partitionBy("a")))
    centres = typical.groupBy("band").agg(F.max(F.struct("met", (-F.col("a")).alias("a"))).alias("top"))
    buckets = stored(buckets.join(centres.select("band", (-F.col("top.a")).alias("b")), "band").select("band", "a", "b", "n_shingles"), "bucket_centres")

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    texts = stored(mostly_among(texts, buckets.select(F.col("a").alias("doc_id"))), "bucket_texts")
    tried = stored(buckets.where("a <> b").select("a", "b").distinct(), "candidate_pairs")
    links = stored(confirm(tried, texts, words, percent), "confirmed_pairs")
    groups = connected_components(links)
    root = groups.select(F.col("node").alias("a"), F.col("root").alias("group"))
    grouped = buckets.select("band", "a", "n_shingles").join(root, "a", "left").withColumn("group", F.coalesce("group", "a"))
    signatures = members.where("bands is not null").select(F.col("doc_id").alias("a"), "sketch", "bands").dropDuplicates(["a"])
    found = stored(missed_links(grouped, signatures, texts, words, percent), "missed_links")
    if not found.isEmpty():
        groups = connected_components(links.unionByName(found))
    grouped = members.join(groups.select(F.col("node").alias("class"), "root"), "class", "left")
    component = F.coalesce("root", "class", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, by five-word shingles at a similarity of 0.8."""
    kept = near_duplicate_groups(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by four-word shingles at a similarity of 0.8."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4)
