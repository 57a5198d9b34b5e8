"""The main text of web pages, found with the template that the pages of a host share.

Elements and texts are the tokens of a page. Tokens with the same occurrence vector, which is how
often each page of the host has them, form a class. The classes of the vector (1, 1, ...) and its
multiples, nested by their elements, are the host's template: the frame around the slots that each
page fills by itself. One slot holds the article: an ``article`` or ``main`` element of the template
or, without one, the deepest element on every page that holds most of the text.

Vectors are compared by two random sums over the pages, which Spark adds up in parts. So no host's
pages are gathered in one place, however many there are.
"""

from __future__ import annotations

import hashlib
import html as entities
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.hashing import small_slices
from orderlens.llm.staging import staged

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<hidden>script|style|title|textarea|noscript|template|iframe|select|button)\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[a-z/!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
WORDS = re.compile("[a-z]+")

#: Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
                   "time tt u var wbr".split())
#: Elements that hold blocks and need an end tag.
CONTAINERS = frozenset("article aside blockquote body details dialog div dl fieldset figure footer form header main menu nav ol search section svg "
                       "table ul".split())
#: Elements around an article, and words in the class, id or role of such elements.
SIDE_ELEMENTS = frozenset("aside dialog footer form menu nav search svg".split())
SIDE_NAMES = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
                       "disclaimer footer login menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies "
                       "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: A template needs this many pages at least, and not all alike.
FEWEST_PAGES = 3


class Block(NamedTuple):
    """A block of text, the elements around it, and how surely these hold the article (2: surely)."""

    path: str
    text: str
    place: int


def page_blocks(html: str) -> tuple[list[Block], list[tuple[str, int]]]:
    """The blocks of a page outside of side elements, and the paths and places of its elements."""
    blocks: list[Block] = []
    opened = [("", "", False, 0)]  # name, path, on the side, place
    elements, pieces, at = [("", 0)], [], 0

    def end_block() -> None:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text and not opened[-1][2]:
            blocks.append(Block(opened[-1][1], text, opened[-1][3]))

    for tag in MARKUP.finditer(html):
        if tag.start() > at:
            pieces.append(entities.unescape(html[at : tag.start()]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            pieces.append(" ")
        if not name or name in INLINE or name == "br":
            continue
        end_block()
        if name not in CONTAINERS:
            continue
        if tag["end"]:
            depth = next((d for d in range(len(opened) - 1, 0, -1) if opened[d][0] == name), len(opened))
            del opened[depth:]
            continue
        _, path, side, place = opened[-1]
        words = set(WORDS.findall(" ".join(NAMES.findall(tag["attributes"])).lower())) if tag["attributes"] else set()
        if name not in ("body", "article", "main") or not words.isdisjoint(("comment", "comments")):
            side = side or name in SIDE_ELEMENTS or not SIDE_NAMES.isdisjoint(words) or not place and (name == "header" or "header" in words)
        elif not side:
            place = max(place, ("body", "main", "article").index(name))
        path = f"{path}/{'.'.join([name, *sorted(words)])}"
        opened.append((name, path, side, place))
        if not side:
            elements.append((path, place))
    if at < len(html):
        pieces.append(entities.unescape(html[at:]))
    end_block()
    return blocks, elements


def _token(*parts: str) -> int:
    """A token's number: two checksums of its text and the elements around it."""
    text = "\n".join(parts).encode("utf-8", "replace")
    return zlib.crc32(text) << 31 | zlib.adler32(text) >> 1


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count tokens per host, with two random sums that tell their occurrence vectors apart."""
    names = ["host", "token", "path", "place", "n", "sum_1", "sum_2", "chars", "low", "high"]
    for batch in small_slices(batches, "html"):
        found: dict[tuple[str, int], list] = {}

        def count(token: int, path: str | None = None, place: int = 0) -> None:
            entry = found.setdefault((host, token), [path, place, 0, 0, 0, 0, draws[0], draws[0]])
            entry[2:5] = entry[2] + 1, entry[3] + draws[0], entry[4] + draws[1]
            entry[6:] = min(entry[6], draws[0]), max(entry[7], draws[0])

        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            blocks, elements = page_blocks(html or "")
            digest = hashlib.md5((html or "").encode("utf-8", "replace")).digest()
            draws = int.from_bytes(digest[:4]) >> 2, int.from_bytes(digest[4:8]) >> 2
            for path, place in elements:
                count(_token(path), path, place)
            for block in blocks:
                if not block.place:
                    count(_token(block.path, block.text))
                path = block.path
                while path:
                    found[host, _token(path)][5] += len(block.text)
                    path = path.rpartition("/")[0]
                found[host, _token("")][5] += len(block.text)
        columns = zip(*((*key, *entry) for key, entry in found.items())) if found else [[]] * len(names)
        yield pa.record_batch([pa.array(column, pa.string() if name in ("host", "path") else pa.int64()) for name, column in zip(names, columns)], names=names)


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, main, place, fixed)`` of each host in ``(host, html)`` rows.

    ``main`` is the path of the element that holds the article, and ``place`` how surely it does.
    ``fixed`` are the numbers of the texts outside of named articles that each page has equally
    often, which are fewer than one page has. Hosts with fewer than three pages, or with copies of
    one page only, have no template.
    """
    schema = "host string, token long, path string, place long, n long, sum_1 long, sum_2 long, chars long, low long, high long"
    tokens = pages.select("host", "html").mapInArrow(_occurrences, schema).groupBy("host", "token").agg(
        F.first("path").alias("path"), F.first("place").alias("place"), *(F.sum(c).alias(c) for c in ("n", "sum_1", "sum_2", "chars")),
        F.min("low").alias("low"), F.max("high").alias("high"))
    tokens = staged(tokens, "page-tokens")
    whole = tokens.where("path = ''").where((F.col("n") >= FEWEST_PAGES) & (F.col("low") < F.col("high"))).select(
        "host", F.col("n").alias("pages"), F.col("sum_1").alias("all_1"), F.col("sum_2").alias("all_2"), F.col("chars").alias("all_chars"))
    times = F.expr("n div pages")
    same_vector = (F.col("sum_1") == times * F.col("all_1")) & (F.col("sum_2") == times * F.col("all_2"))
    named, filled = F.col("place") > 0, (times == 1) & (2 * F.col("chars") > F.col("all_chars"))
    # a named article begins at its outermost element, another one at the deepest that is filled
    depth = F.size(F.split("path", "/")) * F.when(named, -1).otherwise(1)
    main = F.max(F.when(named | filled, F.struct("place", depth.alias("depth"), "path")))
    return tokens.join(whole, "host").where("n >= pages").where(same_vector).groupBy("host").agg(
        main.alias("main"), F.collect_list(F.when(F.col("path").isNull(), F.col("token"))).alias("fixed")).select("host", "main.path", "main.place", "fixed")


def main_text(html: str, main: str | None = None, place: int | None = None, fixed: frozenset[int] = frozenset()) -> str:
    """A page's main text, one line per block; the other arguments are its host's template.

    A page that lacks the template's article, or has a surer one, is judged by its own elements.
    """
    blocks, elements = page_blocks(html)
    surest = max(own for _, own in elements)
    if main is None or (main, place) not in elements or place < surest:
        main, place = "", surest
    return "\n".join(
        block.text for block in blocks
        if block.place >= place and f"{block.path}/".startswith(f"{main}/") and (place or _token(block.path, block.text) not in fixed))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)`` of every page: its article without what stands around it.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, markup,
    comments and, where no element is named as the article, the texts that the host repeats on each page.
    Character references are decoded, white space within a block becomes one space, and each block is
    a line. Null and empty pages give an empty text. Repeated rows stay repeated; pages whose URL is
    null or has no host share one template.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    rows = rows.withColumn("host", F.coalesce(F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1)), F.lit("")))
    # written, so that Spark knows its size: it is sent to all tasks where it is small, else joined by host
    templates = staged(host_templates(rows), "host-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, "html"):
            texts = [main_text(html or "", main, place, frozenset(fixed or ())) for html, main, place, fixed in
                     zip(*(batch.column(name).to_pylist() for name in ("html", "path", "place", "fixed")))]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return rows.join(templates, "host", "left").select("page_id", "url", "html", "path", "place", "fixed").mapInArrow(
        extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string")
