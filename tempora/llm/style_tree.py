"""Main text of web pages by a style tree of each site.

The pages of one host are merged into a tree of element paths. Elements that by
their tag, class or id present navigation, adverts, notices, forms or comments
have no importance. The importance of other paths is the entropy of their
content over the host's pages: a block that says the same on every page is part of
the site's frame. Branches of low importance are removed from each page.

Inside an article only its comments, adverts and forms are left out by their names. Other
telling names there make a block a candidate, for whose importance the entropy speaks; all
the rest of an article stays, also where pages repeat it.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.frames import kept_table, map_texts

#: A path is judged by its content once so many different pages of the host have it.
LEAST_PAGES = 10
#: Least entropy, relative to all pages differing, for which a path is kept.
LEAST_IMPORTANCE = 0.3

#: Elements whose content is no text.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "select"}
#: Elements that present something other than the article.
FRAME = {"nav", "footer", "aside", "form", "button", "head", "dialog", "menu", "header"}
#: Words of a class or id that mark comments, adverts and forms, in articles too.
CLEAR_WORDS = set("ads advert adverts advertisement sponsored comment comments disqus replies newsletter subscribe login signup".split())
#: Words of a class or id that mark other parts of a site's frame.
FRAME_WORDS = CLEAR_WORDS | set("ad sponsor promo banner cookie cookies consent notice popup modal nav navbar navigation menu breadcrumb"
                                " breadcrumbs sidebar footer header reply share sharing social related recommended toolbar widget".split())
ARTICLE = {"article", "main"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup"
             " time tt u var wbr img br math mi mn mo mrow ms msqrt mstyle msub msubsup msup mtext munder mover mfrac semantics".split())
#: An open element of the first kind ends where one of the second starts.
CLOSES = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
          "th": {"td", "th", "tr"}, "option": {"option"}}

TAG = re.compile(r"<(?:(!--)|([!?])|(/?)([A-Za-z][^\s/>]*))")
IN_TAG = re.compile(r"""[>"']""")
ROLE = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)


def tags(page: str):
    """Start, end, name and attributes of every tag; the name of a closing one begins with a slash, that of a comment is empty.

    A ``>`` in a quoted value does not end a tag, unless quotes on the page are left open.
    """
    at, last, quotes = 0, page.rfind(">"), True
    while m := TAG.search(page, at):
        if m[1]:
            end = page.find("-->", m.end())
            at = end + 3 if end >= 0 else len(page)
            yield m.start(), at, "", ""
            continue
        if m.start() > last:
            if m[2]:
                yield m.start(), len(page), "", ""
            return
        end = m.end()
        while quotes and not m[2]:
            sign = IN_TAG.search(page, end)
            if sign is None:
                quotes = False
            elif sign[0] == ">":
                end = sign.start()
                break
            else:
                closed = page.find(sign[0], sign.end())
                quotes = closed >= 0
                end = closed + 1
        if not quotes or m[2]:
            end = page.find(">", m.end())
        at = end + 1
        yield m.start(), at, (m[3] + m[4]).lower() if m[4] else "", page[m.end():end]


def blocks(page: str) -> list[tuple[int, bool, bool, str]]:
    """Each block of a page that is not part of its frame, in page order.

    A block has a hash of its path, whether it lies in an article, whether its content may be judged over the site's
    pages, and its text, with white space as one space. Tags that were never closed end with
    their parent, and a cut page ends where it stops.
    """
    out: list[tuple[int, bool, bool, str]] = []
    text: list[str] = []
    # name, hash of the path, in the frame, in an article, to be judged
    stack: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, True)]
    opened: dict[str, int] = {}

    def flush() -> None:
        joined = " ".join(html.unescape("".join(text)).split())
        _, path, frame, article, judged = stack[-1]
        if joined and not frame:
            out.append((path, article, judged, joined))
        text.clear()

    def close() -> None:
        opened[stack.pop()[0]] -= 1

    done, raw = 0, ""
    for start, end, name, attributes in tags(page):
        if raw:
            if name == "/" + raw:
                raw, done = "", end
            continue
        text.append(page[done:start])
        done = end
        closing, name = name.startswith("/"), name.lstrip("/")
        if not name:
            continue
        if name in RAW and not closing:
            raw = name
        elif name in VOID:
            text.append(" " if name in ("br", "hr") else "")
        elif name not in INLINE:
            flush()
            if closing:
                if opened.get(name):
                    while stack[-1][0] != name:
                        close()
                    close()
                continue
            while stack[-1][0] in CLOSES and (CLOSES[stack[-1][0]] is None or name in CLOSES[stack[-1][0]]):
                close()
            _, path, frame, article, judged = stack[-1]
            roles = [w for r in ROLE.findall(attributes) for w in re.findall(r"[a-z]+", "".join(r).lower())]
            if name in ARTICLE:
                article, judged = True, False
            elif article:
                frame = frame or (name in FRAME and name != "header") or not CLEAR_WORDS.isdisjoint(roles)
                judged = judged or not FRAME_WORDS.isdisjoint(roles)
            elif name not in ("html", "body"):
                frame = frame or name in FRAME or not FRAME_WORDS.isdisjoint(roles)
            step = xxhash.xxh64_intdigest(f"{path}/{name}.{'.'.join(roles)}") - (1 << 63)
            stack.append((name, step, frame, article, judged))
            opened[name] = opened.get(name, 0) + 1
    if not raw:
        text.append(page[done:])
    flush()
    return out


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` (blocks joined by newlines) and ``n_chars``.

    If a page marks its article, only that is read. A null or empty page has an
    empty text; pages without a host form one site.
    """
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for text in part.column(2).to_pylist():
            all_ = blocks(text or "")
            found.append([b for b in all_ if b[1]] or all_)
        kind = pa.list_(pa.struct([("path", pa.int64()), ("judged", pa.bool_()), ("text", pa.string())]))
        whole = [xxhash.xxh64_intdigest(repr(f)) - (1 << 63) for f in found]
        return pa.RecordBatch.from_arrays(
            [part.column(0), part.column(1), pa.array(whole, pa.int64()),
             pa.array([[{"path": p, "judged": j, "text": t} for p, _, j, t in f] for f in found], kind)],
            ["page_id", "url", "whole", "blocks"])

    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("t"))
    parsed = kept_table(map_texts(rows, "t", f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, whole long,"
                                  " blocks array<struct<path: long, judged: boolean, text: string>>", run), "page_blocks")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))
    judged = F.filter("blocks", lambda b: b["judged"])
    # copies of a page count once, else they would make an article look like a frame
    contents = parsed.select(host.alias("host"), "whole", F.explode(F.array_distinct(F.transform(
        judged, lambda b: F.struct(b["path"].alias("path"), F.xxhash64(b["text"]).alias("content"))))).alias("b")).select(
        "host", "whole", "b.*").distinct().groupBy("host", "path", "content").agg(F.count("*").alias("n"))
    merged = contents.groupBy("host", "path").agg(F.sum("n").alias("m"), F.sum(F.col("n") * F.log("n")).alias("s"))
    entropy = (F.log("m") - F.col("s") / F.col("m")) / F.nullif(F.log("m"), F.lit(0.0))
    frames = kept_table(merged.where((F.col("m") >= LEAST_PAGES) & (entropy < LEAST_IMPORTANCE)).groupBy(
        F.col("host").alias("site")).agg(F.collect_list("path").alias("frames")), "site_frames")
    kept = F.filter("blocks", lambda b: ~(b["judged"] & F.coalesce(F.array_contains("frames", b["path"]), F.lit(False))))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return parsed.join(frames, host == F.col("site"), "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
