"""Main text of web pages: differencing against the page with the nearest URL, confirmed by page structure.

Pages of a host with equal lines count as one. Pages are sorted by host and path, and each is paired with its neighbour of
the same host, so a copy is never compared with its own text. Text lines of both are aligned by longest common
subsequence, and the lines they share are site furniture and deleted. The result is the same however the pages are
partitioned. Where a page marks its article, the lines outside go, and of the shared lines inside only those that consist
of links, such as menus: quoted passages repeat between pages, too.
Null and empty pages give an empty text; a page without a URL, or alone on its host, is judged by structure only.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from creditspark.llm.words import slices
from creditspark.session import stored
from creditspark.sources.tables import read_table

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.S)
WORD = re.compile(r"\w")
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements whose content is never text of the page.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
# Elements that hold menus, headers, footers, sidebars and forms.
FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
# Words in class, id and role that mark furniture, notices, adverts and reader comments.
MARKS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies consent footer "
    "masthead menu nav navbar navigation newsletter notice popup promo related respond share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# First parts of class names that only say what an element has or lacks, such as has-sidebar.
TRAITS = set("has have hide is no not show with without".split())
ARTICLE = {"article", "main"}
# Elements inside a line of text; any other tag ends the line.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())

# Kinds of lines: outside a marked article, inside, and inside with nothing but links.
OPEN_LINE, ARTICLE_LINE, LINK_LINE = 0, 1, 2
# Bits of alignment rows held at once, 32 MB; longer pages are aligned in halves.
MOST_BITS = 1 << 28


def _marked(attributes: str, last_only: bool = False) -> bool:
    """Whether a class, id or role names furniture: by its first or last part, numbers and modifiers (--x) aside."""
    for found in ROLE.findall(attributes):
        for name in "".join(found).lower().split():
            parts = [w for w in re.split(r"[_-]+", name.split("--")[0]) if w and not w.isdigit()]
            if parts and parts[0] not in TRAITS and (parts[-1] in MARKS or not last_only and parts[0] in MARKS):
                return True
    return False


def text_lines(page: str) -> list[tuple[int, str]]:
    """The lines of a page outside its furniture, each with its kind."""
    lines: list[tuple[int, str]] = []
    parts: list[str] = []
    article = 0
    linked, plain = False, False  # inside a link; the line has words outside of links
    skipped, depth = "", 0
    at = 0

    def end_line() -> None:
        nonlocal plain
        if parts and (line := " ".join(html.unescape("".join(parts)).split())):
            lines.append(((ARTICLE_LINE if plain else LINK_LINE) if article else OPEN_LINE, line))
        parts.clear()
        plain = False

    while True:
        tag = TAG.search(page, at)
        if not skipped:
            parts.append(page[at : tag.start() if tag else len(page)])
            plain = plain or not linked and WORD.search(html.unescape(parts[-1])) is not None
        if tag is None:
            break
        at = tag.end()
        if tag[2] is None:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if skipped:
            if name == skipped:
                depth += -1 if closing else 1
            if not depth:
                skipped = ""
                continue
            if not closing or name == skipped or name not in ("body", "article", "main"):
                continue
            skipped = ""
        elif name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            parts.append(" ")
            continue
        elif not closing and name not in VOID and name not in ("html", "body") and (
            (name in FURNITURE and not (article and name == "header")) or (name != "main" and _marked(tag[3], name == "article"))
        ):
            end_line()
            skipped, depth = name, 1
            continue
        if name in INLINE:
            parts.append(" " * (name == "br"))
            linked = not closing if name == "a" else linked
            continue
        end_line()
        linked = linked and not closing  # a link left open ends with its block
        if name in ARTICLE:
            article = max(0, article + (-1 if closing else 1))
    end_line()
    return lines


def alignment_rows(lines: list, other: list) -> Iterator[int]:
    """After each of ``lines``: a number with a 0 bit wherever the longest common subsequence with ``other`` grows."""
    places: dict[object, int] = {}
    for j, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(other)) - 1
    row = full
    for line in lines:
        met = row & places.get(line, 0)
        row = (row + met | row - met) & full
        yield row


def shared_lines(lines: list, other: list) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``."""
    both = set(lines) & set(other)
    at = [i for i, line in enumerate(lines) if line in both]
    own, other = [lines[i] for i in at], [line for line in other if line in both]
    n, m = len(own), len(other)
    if n > 1 and n * m > MOST_BITS:
        half = n // 2
        *_, head = alignment_rows(own[:half], other)
        *_, tail = alignment_rows(own[half:][::-1], other[::-1])
        heads, tails = ([*accumulate((bit == "0" for bit in reversed(f"{row:0{m}b}")), initial=0)] for row in (head, tail))
        split = max(range(m + 1), key=lambda j: heads[j] + tails[m - j])
        found = shared_lines(own[:half], other[:split]) | {half + i for i in shared_lines(own[half:], other[split:])}
        return {at[i] for i in found}
    rows = [(1 << m) - 1, *alignment_rows(own, other)]
    found, i, j = set(), n, m
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> j - 1 & 1:
                found.add(at[i])
                j -= 1
    return found


def main_text(lines: list[tuple[int, str]], shared: Collection[int] | None) -> str:
    """The lines that the neighbouring page doesn't share; where an article is marked, its running text and no line outside."""
    shared = set(shared or ())
    marked = any(kind != OPEN_LINE for kind, _ in lines)
    return "\n".join(line for i, (kind, line) in enumerate(lines) if kind == ARTICLE_LINE or i not in shared and (kind == LINK_LINE or not marked))


def extract_main_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per page with its id, URL, main text and ``n_shared``, how many of its lines the neighbouring page shares.

    Only hashes of lines are sorted and compared; the lines themselves then meet the places of the shared ones.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"), F.col(page).cast("string").alias("html"))
    line = T.ArrayType(T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("line", T.StringType())]))
    parsed = T.StructType([rows.schema["page_id"], rows.schema["url"], T.StructField("lines", line)])
    parsed_arrow = to_arrow_schema(parsed)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            lines = [[{"kind": k, "line": x} for k, x in text_lines(p)] for p in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1).cast(parsed_arrow.field(1).type), pa.array(lines, parsed_arrow.field(2).type)], schema=parsed_arrow)

    def difference(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pair each page with the one before it in order, and the first of a host with the one after it.

        The pages next to a range come along with it, to be compared with but not returned.
        """
        before: tuple[tuple, list] | None = None
        waiting = None
        for part in batches:
            found = []
            for host, digest, marks, number, inside in zip(*(part.column(i).to_pylist() for i in range(5)), strict=True):
                if waiting:
                    if (number, host) == before[0]:
                        found.append((*waiting[:2], sorted(shared_lines(waiting[2], marks))))
                    waiting = None
                if inside and before and before[0] == (number, host):
                    found.append((host, digest, sorted(shared_lines(marks, before[1]))))
                elif inside:
                    waiting = (host, digest, marks)
                before = ((number, host), marks)
            hosts, digests, shared = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(digests, pa.int64()), pa.array(shared, pa.list_(pa.int32()))], ["host", "digest", "shared"])

    address = F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)([^?#]*)", 1), F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)([^?#]*)", 2)
    # Parsed once for the hashes and once for the text, which takes less than storing all lines.
    lines = rows.mapInArrow(parse, parsed).withColumns({"host": F.nullif(F.lower(address[0]), F.lit("")), "path": address[1], "digest": F.xxhash64("lines")})
    place = F.struct("path", "page_id")
    marks = F.transform("lines", lambda x: F.xxhash64(x["line"]))
    compared = lines.where(F.col("host").isNotNull() & (F.size("lines") > 0)).select("host", "digest", place.alias("place"), marks.alias("marks"))
    different = compared.groupBy("host", "digest").agg(F.min("place").alias("place"), F.min_by("marks", "place").alias("marks"))
    ranges = stored(different.repartitionByRange("host", "place").withColumn("range", F.spark_partition_id()), "page_ranges")
    page, at = F.struct(*different.columns), F.struct("host", "place")
    ends = ranges.groupBy("range").agg(F.min_by(page, at).alias("first"), F.max_by(page, at).alias("last"))
    order = Window.orderBy("range")  # a row of two numbers for each range
    beside = F.broadcast(ranges.select("range").distinct().select("range", F.lag("range").over(order).alias("before"), F.lead("range").over(order).alias("after")))
    around = [ends.join(beside, "range").where(F.col(to).isNotNull()).select(f"{end}.*", F.col(to).alias("range")) for end, to in (("first", "before"), ("last", "after"))]
    ranges = ranges.withColumn("inside", F.lit(True)).unionByName(around[0].unionByName(around[1]).withColumn("inside", F.lit(False)))
    ranges = ranges.repartition("range").sortWithinPartitions("range", "host", "place").select("host", "digest", "marks", "range", "inside")
    found = ranges.mapInArrow(difference, "host string, digest long, shared array<int>").where(F.size("shared") > 0)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            shared = part.column(3).to_pylist()
            texts = [main_text([(x["kind"], x["line"]) for x in own], at) for own, at in zip(part.column(2).to_pylist(), shared, strict=True)]
            counts = pa.array([len(at or ()) for at in shared], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), counts], ["page_id", "url", "text", "n_shared"])

    out = T.StructType([rows.schema["page_id"], rows.schema["url"], T.StructField("text", T.StringType()), T.StructField("n_shared", T.LongType())])
    return lines.join(found, ["host", "digest"], "left").select("page_id", "url", "lines", "shared").mapInArrow(confirm, out)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in code points."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_shared")
