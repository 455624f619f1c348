"""Finds e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Patterns find the well-formed ones. A linear-chain conditional random field over the shapes of words adds those that
the patterns miss, such as phone numbers without a country code or card numbers with dots between their digits. It is
trained from a small table of labelled sentences. Only words with a digit or an at sign can be part of a find, so the chain falls
apart into short runs of such words, which are decoded together in NumPy batches.

Positions count code points from 0, the end excluded. Finds of the patterns stay as they are; what the field finds is
dropped where it touches one. Null and empty texts hold nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.llm.words import map_texts
from creditspark.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number starts where no digit precedes it, so that long runs of digits are read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")

# Sentences made up to train the field. Brackets mark what is to be found; every 0 stands for any digit. Card numbers get
# the last digit that their checksum asks for, other long numbers one that fails it.
LABELLED = """
call me on [phone 000-000-0000] after work
phone [phone (000) 000-0000] or write to [email lee00@mail.example.org]
my number is [phone 000 000 0000] thanks
tel. [phone 0000 000000], ask for the desk
fax [phone +00 00 0000 0000] and phone [phone 00 00 00 00 00]
ring [phone 000.000.0000] before noon
reach us at [phone +0 (000) 000-0000] any time
text [phone +00 000 0000000] or [phone (000) 000 0000]
write to [email first.last@site.example.com] today
mail [email info@example] for access
my address is [email a.b-c00@host0.example.net], please reply
[email user_00@localhost] has asked again
the server [ip 00.00.000.00] did not answer
blocked [ip 000.000.00.0] and [ip 00.0.000.000] last night
login from [ip 000.00.00.000]:0000 failed
ping [ip 00.000.0.00] first
paid with card [card 0000 0000 0000 0000] yesterday
card [card 0000-0000-0000-0000] was declined
charge [card 0000000000000000] for the order
number [card 0000000000000000] expires soon
two cards [card 0000000000000000] [card 0000000000000000] on file
credit card [card 0000.0000.0000.0000] was used
visa [card 0000 000000 00000] is valid
order 0000000000000000 is on its way
parcel 0000 0000 0000 0000 has left the depot
reference 0000000000000000 0000000000000000 in the file
found [card 0000000000000000] next to [ip 000.00.000.00] in the log
sent [email x.00@mail0.example.com] from [ip 00.000.00.000] by [phone +0 (000) 000-0000]
version 0.0 of the licence
released under version 0.0.0 in 0000
release 0.00.0 build 00000 fixes this
see section 0.0.0 and page 00
in 0000 there were 00 of them
about 0,000 people and 00.0 percent
it cost 00.00 or 0.000.000 in all
chapter 0, verse 00-00
from 00:00 to 00:00 on 00.00.0000
on 0000-00-00 at 00:00:00
order 000000 and invoice 0000-000
between 0000 and 0000 the rate was 0.00
token = "0a0b0c0d0e0f00aa00bb00cc00dd00ee00ff00aa" is secret
key 00ff00aa00cc and hash a0b0c0d0e0f0a0b0c0d0e0f0
rooms 000 and 000 on floor 0
they won 0-0 and 00:00
isbn 000-0-00-000000-0 in print
id 000000000000000000000000 in the table
follow @news00 and @team for more
a @ b and 0@ or @0
rated 0/00 by 000,000 readers
numbers 0 00 000 0000 00000 in a row
the sum of 00000000 and 000000000
""".strip().split("\n")
COPIES = 12  # of each sentence, with other digits

TAGS = ["", *(f"{part}{kind}" for kind in KINDS for part in ("first ", "next "))]
BLOCKED = -1e4
WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
EDGE = re.compile(r"[^\w+(]*(.*?)[^\w)]*", re.DOTALL)


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """A local part ends at its at sign, so the search goes from one at sign to the next."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        free = at + 1
        if start < at and (host := HOST.match(text, at)):
            yield start, host.end()
            free = host.end()
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed finds by kind, in the order of KINDS, then of the text."""
    out = [("email", a, b) for a, b in emails(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) < 4 for x in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and passes_luhn(digits):
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGITS.findall(m[0])) <= 15]
    return out


def shape(word: str) -> str:
    """Digits as 0, letters as a; longer runs of letters as aa."""
    return re.sub("a{2,}", "aa", re.sub(r"[^\W\d_]", "a", re.sub("[0-9]", "0", word)))


def runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring words that can be part of a find, without the punctuation around them."""
    run: list[tuple[int, int]] = []
    last = 0
    for m in WORD.finditer(text):
        if run and text[last : m.start()].strip():
            yield run
            run = []
        last = m.end()
        if m.end() - m.start() <= 100:
            inner = EDGE.fullmatch(text, *m.span())
            run.append(inner.span(1) if inner[1] else m.span())
    if run:
        yield run


def word_features(words: list[str]) -> list[list[str]]:
    """What the field knows about each word of a run: its shape, its digits, whether they are part of a number with a right checksum, and its neighbours."""
    shapes = [shape(w) for w in words]
    digits = [len(DIGITS.findall(w)) for w in words]
    checked = [False] * len(words)
    for i in range(len(words)):
        size = 0
        for stop in range(i, min(i + 5, len(words))):
            size += digits[stop]
            if 13 <= size <= 19 and passes_luhn("".join(DIGITS.findall("".join(words[i : stop + 1])))):
                checked[i : stop + 1] = [True] * (stop + 1 - i)
    out = []
    for i, (word, form) in enumerate(zip(words, shapes, strict=True)):
        before, after = shapes[i - 1] if i else "start", shapes[i + 1] if i + 1 < len(words) else "end"
        octets = word.split(".")
        address = len(octets) == 4 and all(x.isdigit() and len(x) < 4 for x in octets)
        mail = re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)*", word) is not None
        out.append([
            "any", f"shape {form}", f"kinds {''.join(sorted(set(form)))}", f"digits {min(digits[i], 20)}", f"address {address}", f"mail {mail}",
            f"before {before}", f"after {after}", f"pair {before} {form}", f"pair {form} {after}", f"checked {checked[i]} {min(digits[i], 20)}",
        ])
    return out


@dataclass
class Field:
    """Weights of the conditional random field: by feature and tag, and by pairs of neighbouring tags."""

    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def scores(self, chains: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Padded scores of every tag (chain, place, tag) and the length of each chain. Unknown features count nothing."""
        size = np.array([len(c) for c in chains])
        out = np.zeros((len(chains), size.max(), len(TAGS)))
        for i, chain in enumerate(chains):
            for k, found in enumerate(chain):
                out[i, k] = self.emit[[self.features[f] for f in found if f in self.features]].sum(axis=0)
        return out, size

    def decode(self, chains: list[list[list[str]]]) -> list[list[int]]:
        """The likeliest tags of each chain, by Viterbi over all chains at once."""
        score, size = self.scores(chains)
        best, back = score[:, 0] + START, []
        for k in range(1, score.shape[1]):
            options = best[:, :, None] + self.move[None]
            back.append(options.argmax(axis=1))
            best = np.where((k < size)[:, None], options.max(axis=1) + score[:, k], best)
        tag = best.argmax(axis=1)
        tags = [[int(t)] for t in tag]
        for k in reversed(range(1, score.shape[1])):
            inside = k < size
            tag = np.where(inside, back[k - 1][np.arange(len(tag)), tag], tag)
            for i in np.flatnonzero(inside).tolist():
                tags[i].append(int(tag[i]))
        return [t[::-1] for t in tags]


# A find begins with its first word, and its next words follow words of the same find.
START = np.array([BLOCKED if t.startswith("next") else 0.0 for t in TAGS])
ALLOWED = np.array([[0.0 if not b.startswith("next") or a.split()[-1:] == b.split()[-1:] else BLOCKED for b in TAGS] for a in TAGS])


def read_labelled(sentence: str) -> tuple[str, list[tuple[str, int, int]]]:
    """The text of a sentence with marks, and the spans that they mark."""
    text, spans = "", []
    for part in re.split(r"(\[\w+ [^\]]+\])", sentence):
        if part.startswith("["):
            kind, inner = part[1:-1].split(" ", 1)
            spans.append((kind, len(text), len(text) + len(inner)))
            part = inner
        text += part
    return text, spans


def train(labelled: list[tuple[str, list[tuple[str, int, int]]]], ridge: float = 0.02, steps: int = 300) -> Field:
    """Fit the field to labelled texts by gradient ascent on the penalised log likelihood."""
    seen: Counter = Counter()  # chains that look alike are fitted as one
    for text, spans in labelled:
        for run in runs(text):
            tags = []
            for a, b in run:
                inside = next(((k, s) for k, s, e in spans if s < b and a < e), None)
                tags.append(TAGS.index(f"{'next' if inside[1] < a and tags and tags[-1] else 'first'} {inside[0]}") if inside else 0)
            seen[tuple(map(tuple, word_features([text[a:b] for a, b in run]))), tuple(tags)] += 1
    chains, gold = zip(*seen, strict=True)
    times = np.array([*seen.values()], float)[:, None, None]
    names = {f: i for i, f in enumerate(dict.fromkeys(f for c in chains for w in c for f in w))}
    size = np.array([len(c) for c in chains])
    width = size.max()
    active = np.zeros((len(chains), width, len(names)))
    truth = np.zeros((len(chains), width, len(TAGS)))
    pairs = np.zeros((len(TAGS), len(TAGS)))
    for i, (chain, tags) in enumerate(zip(chains, gold, strict=True)):
        for k, found in enumerate(chain):
            active[i, k, [names[f] for f in found]] = 1
        truth[i, np.arange(len(tags)), tags] = 1
        np.add.at(pairs, (tags[:-1], tags[1:]), times[i, 0, 0])
    active = active.reshape(-1, len(names))
    emit, move = np.zeros((len(names), len(TAGS))), np.zeros_like(pairs)
    inside = np.arange(width) < size[:, None]
    moments = [np.zeros_like(x) for x in (emit, move, emit, move)]

    def total(x, axis):
        top = x.max(axis=axis, keepdims=True)
        return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

    for step in range(1, steps + 1):
        score, way = (active @ emit).reshape(truth.shape), move + ALLOWED
        ahead, behind = [score[:, 0] + START], [np.zeros((len(size), len(TAGS)))]
        for k in range(1, width):
            ahead.append(np.where(inside[:, k, None], total(ahead[-1][:, :, None] + way, 1) + score[:, k], ahead[-1]))
            after = width - k
            behind.append(np.where(inside[:, after, None], total(way + (score[:, after] + behind[-1])[:, None], 2), behind[-1]))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        whole = total(ahead[:, -1], 1)
        likely = np.exp(ahead + behind - whole[:, None, None]) * inside[:, :, None]
        joint = ahead[:, :-1, :, None] + way + (score + behind)[:, 1:, None] - whole[:, None, None, None]
        slope_emit = active.T @ (times * (truth - likely)).reshape(len(active), -1) - ridge * emit
        slope_move = pairs - (np.exp(joint) * (times * inside[:, 1:, None])[..., None]).sum(axis=(0, 1)) - ridge * move
        for at, (weights, slope) in enumerate(((emit, slope_emit), (move, slope_move))):
            moments[at] = 0.9 * moments[at] + 0.1 * slope
            moments[at + 2] = 0.99 * moments[at + 2] + 0.01 * slope**2
            weights += 0.1 * moments[at] / (1 - 0.9**step) / (np.sqrt(moments[at + 2] / (1 - 0.99**step)) + 1e-8)
    return Field(names, emit, move + ALLOWED)


def train_default(seed: int = 7) -> Field:
    """The field of the labelled sentences above, each repeated with digits drawn anew."""
    rng = np.random.default_rng(seed)
    labelled = []
    for sentence in np.repeat(LABELLED, COPIES).tolist():
        text, spans = read_labelled(re.sub("0", lambda _: str(rng.integers(10)), sentence))
        cards = [s[1:] for s in spans if s[0] == "card"]
        for a, b in cards or [m.span() for m in re.finditer("(?:[0-9]{4} ?){3}[0-9]{4}", text)]:
            digits = "".join(DIGITS.findall(text[a:b]))
            right = next(d for d in "0123456789" if passes_luhn(digits[:-1] + d))
            text = text[: b - 1] + (right if cards else str((int(right) + 1) % 10)) + text[b:]
        labelled.append((text, spans))
    return train(labelled)


def field_spans(texts: list[str], field: Field) -> list[list[tuple[str, int, int]]]:
    """What the field finds in each text."""
    found = [(i, run) for i, text in enumerate(texts) for run in runs(text)]
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    found.sort(key=lambda x: len(x[1]))
    for at in range(0, len(found), 2000):
        part = found[at : at + 2000]
        tags = field.decode([word_features([texts[i][a:b] for a, b in run]) for i, run in part])
        for (i, run), tagged in zip(part, tags, strict=True):
            for (a, b), tag in zip(run, tagged, strict=True):
                if TAGS[tag].startswith("first"):
                    out[i].append((TAGS[tag].split()[1], a, b))
                elif tag:
                    out[i][-1] = (*out[i][-1][:2], b)
    return out


def find_personal_data(docs: DataFrame, field: Field | None = None, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Add ``found``: kind, start and end of each find, and whether a pattern found it; by kind as in KINDS, then start."""
    shared = docs.sparkSession.sparkContext.broadcast(field or train_default())

    def compute(part):
        texts = part.column(part.schema.get_field_index(text))
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        rows = np.flatnonzero(pc.match_substring_regex(texts, "[0-9@]").to_numpy(zero_copy_only=False))
        listed = texts.take(pa.array(rows)).to_pylist()
        for i, words, more in zip(rows.tolist(), listed, field_spans(listed, shared.value), strict=True):
            sure = pattern_spans(words)
            more = [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in sure)]
            spans = [(*s, True) for s in sure] + [(*s, False) for s in more]
            spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
            found[i] = [dict(zip(("kind", "start", "end", "by_pattern"), s, strict=True)) for s in spans]
        return {"found": found}

    docs = docs.withColumn(text, F.col(text).cast("string"))
    return map_texts(docs, "found array<struct<kind string, start int, end int, by_pattern boolean>>", compute, keep, text)


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many well-formed finds of each kind a document holds, and where all finds lie."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    sure = F.filter("found", lambda s: s["by_pattern"])
    kinds = F.transform(sure, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(sure), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
