"""Main text of web pages: page structure, and text that a host repeats from page to page.

A block of text stays if it lies in the page's article or, on a page that marks none, if nothing in its
markup says that it is a menu, notice, advert or the like. Of these blocks, those go that runs of words
repeated by the host cover. Suffix arrays over the words of a host's pages find such runs: they stand on a good
share of all its pages, next to different texts, as what only copies of one page share is their text, not
the host's. Blocks of an article take more evidence than others.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockledger.llm.stored import stored
from stockledger.llm.textarrays import WHITE_SPACE, hashes, mix, slices, utf8, words

#: Words of a run that counts as repeated, and the share of a block that such runs must cover.
RUN, COVERED = 5, 0.8
#: The share of a host's pages that have a repeated run, at least.
PAGES = 0.3
#: Text beside a block tells pages apart if it has at least this share of the block's length.
BESIDE = 0.05
#: Inside articles, a run counts as the host's own only on nearly all pages, and on this many at least: articles may
#: quote each other. Half of these pages or more must differ in their text.
ARTICLES, ARTICLE_PAGES = 0.8, 10
#: Pages of a host that share a suffix array, on average.
SLICE = 512

#: Elements without readable text, and elements around an article.
_SILENT = "head script style noscript template svg math iframe object canvas audio video select textarea button datalist".split()
_FRAME = "nav header footer aside form menu dialog".split()
_ARTICLE = ("article", "main")
_BLOCKS = frozenset(("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
                     "footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th "
                     "thead title tr ul").split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Classes, ids and roles that mark an element as no part of the article. All words of a name must
#: say so: "cookie-notice" does, "has-sidebar" and "related-work" do not.
_HINT = (r"(?:ads?|advert(?:s|isements?|ising)?|sponsor(?:s|ed)?|promos?|promotions?|banner|cookies?|consent|notice|newsletter|"
         r"subscribe|popup|modal|sidebar|side-bar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|respond|disqus|"
         r"replies|share|sharing|social|related|recommended|widget|complementary|contentinfo|search)")
_HINTS = re.compile(rf"(?:(?:site|page|main|top|bottom)-)?{_HINT}(?:-(?:{_HINT}|area|bar|box|buttons?|form|links?|list|posts?|slot|thread))*")
#: Ids of a section that holds what readers say about the article.
_COMMENTS = re.compile(r"(?:(?:reader|user)-)?(?:comments?|respond|disqus|replies)(?:-(?:area|box|form|list|section|thread))*")
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
_NAMES = re.compile(r"(?<![\w:-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_END_OF = {name: re.compile(rf"</{name}\s*>", re.I) for name in _SILENT}


def _tags(page: str) -> Iterator[tuple[str, int, str, bool, str]]:
    """The page's tags: text before it, place, name, whether it ends an element, and attributes.

    What silent elements hold is left out. The text after the last tag comes with an empty name.
    """
    parts, at, size = [], 0, len(page)
    while at < size:
        tag = _TAG.search(page, at)
        if not tag:
            parts.append(page[at:] if "<" not in page[at:] else re.sub(r"<[!/?a-zA-Z][^<]*\Z", "", page[at:]))
            break
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if not name:
            continue
        end, attributes = bool(tag[1] or tag[4]), tag[3] or tag[6] or ""
        if name in _END_OF and not end:
            if not attributes.endswith("/"):
                stop = _END_OF[name].search(page, at)
                at = stop.end() if stop else size
            continue
        yield "".join(parts), tag.start(), name, end, attributes
        parts.clear()
    yield "".join(parts), size, "", True, ""


def _hinted(name: str, attributes: str, article: bool) -> bool:
    """Whether a class, id or role says that the element is no part of the article.

    The id of a heading, or of a section inside an article, is an anchor that tells its topic; only a
    section of comments is told by its id.
    """
    if "=" not in attributes or name in _VOID or name in _ARTICLE or name in ("p", "html", "body"):
        return False
    section = article and name == "section"
    return any((_COMMENTS if section and kind.lower() == "id" else _HINTS).fullmatch(word)
               for kind, *value in _NAMES.findall(attributes) if not (name in _HEADINGS and kind.lower() == "id")
               for word in "".join(value).lower().replace("_", "-").split())


def _around(page: str, inner: str) -> set[int]:
    """Places of the frames that hold an `inner` element."""
    depth: dict[str, int] = defaultdict(int)
    opened: dict[str, list[tuple[int, int]]] = defaultdict(list)  # by name: depth and place
    found: set[int] = set()
    for _, at, name, end, attributes in _tags(page):
        if end:
            depth[name] = max(0, depth[name] - 1)
            while opened[name] and opened[name][-1][0] > depth[name]:
                opened[name].pop()
        elif name == inner:
            found.update(place for places in opened.values() for _, place in places)
            opened.clear()
        elif name not in _VOID:
            depth[name] += 1
            if name in _FRAME or _hinted(name, attributes, False):
                opened[name].append((depth[name], at))
    return found


def blocks(page: str) -> list[tuple[str, bool, bool]]:
    """The page's blocks of text in order: text, whether an article holds it, whether a frame does.

    A frame is an element that its name, class, id or role tells from the article, or an article
    that follows text of the one around it: a reader's comment. Inside an article, a header belongs
    to the article. No element is a frame that holds the page's <main>, or its <article> if that has more
    text than all else outside frames: a form may wrap the page, and a menu may lack its end.
    """
    found, hidden = _blocks(page, set())
    if "main" in hidden:
        found, hidden = _blocks(page, _around(page, "main"))
    if "article" in hidden and not any(article for _, article, _ in found):
        other, _ = _blocks(page, _around(page, "article") | _around(page, "main"))
        if sum(len(text) for text, article, _ in other if article) > sum(len(text) for text, _, frame in found if not frame):
            return other
    return found


def _blocks(page: str, spared: set[int]) -> tuple[list[tuple[str, bool, bool]], set[str]]:
    """The blocks when no frame begins at the places `spared`, and which of _ARTICLE stand in frames."""
    out, parts, hidden = [], [], set()
    article = 0
    frame: list[str] = []  # the outermost open frame and its namesakes inside
    held = 0  # open articles inside that frame
    told: list[bool] = []  # for each open <article>, whether it had text other than headings

    def close(heading: bool = False) -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append((text, article > 0, bool(frame)))
                if told and not frame and not heading:
                    told[-1] = True
            parts.clear()

    for text, at, name, end, attributes in _tags(page):
        parts.append(text)
        if name in _BLOCKS:
            close(end and name in _HEADINGS)
        elif name == "br":
            parts.append(" ")
        if frame and name in _ARTICLE and name != frame[0]:
            if not end:
                hidden.add(name)
            held += -1 if end else 1
            if held < 0 and article:  # the article around the frame ends, and the frame with it
                frame.clear()
            else:
                continue
        if frame:
            if name == frame[0]:
                frame.pop() if end else frame.append(name)
            continue
        if not end:
            frames = name in _FRAME and not (name == "header" and article) or name == "article" and any(told)
            if at not in spared and (frames or _hinted(name, attributes, article > 0)):
                close()
                frame.append(name)
                held = 0
                continue
        if name in _ARTICLE:
            article = max(0, article - 1) if end else article + 1
            if name == "article":
                told.append(False) if not end else told and told.pop()
    close()
    return out, hidden


def _beside(texts: list[str]) -> list[int]:
    """For each block, what tells its page from others: the least hash of three words in the longest other block.

    Edited copies of a page mostly share it. It is 0 if no other block has a fair length.
    """
    longest = sorted(set(texts), key=lambda text: (-len(text), text))[:2]
    least = {}
    for text in longest:
        data = text.encode("utf-8", "replace").split()
        least[text] = min(zlib.crc32(b" ".join(data[k : k + 3])) for k in range(max(1, len(data) - 2)))
    others = [next((x for x in longest if x != text), "") for text in texts]
    return [least[x] + 1 if len(x) > BESIDE * len(text) else 0 for text, x in zip(texts, others, strict=True)]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[list[tuple[str, bool]]]]]:
    """The pages of each batch with their blocks outside frames: text, and whether an article holds it."""
    for batch in batches:
        for part in slices(batch, "html", 16 << 20):
            yield part, [[(text, article) for text, article, frame in blocks(page or "") if not frame]
                         for page in part.column("html").to_pylist()]


def _words(pages: list[list[tuple[str, bool]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of 32 bits of all the pages' words, each word's block, and the number of words before each page."""
    data, bounds = utf8(pa.array([text for page in pages for text, _ in page], pa.string()))
    starts, ends, before = words(data, bounds, WHITE_SPACE)
    first = before[np.concatenate([[0], np.cumsum([len(page) for page in pages])]).astype(np.int64)]
    block = np.repeat(np.arange(len(before) - 1), np.diff(before))
    return hashes(data, starts, ends) & np.uint64(0xFFFFFFFF), block, first.astype(np.int64)


def _runs(word: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Hashes of the runs of RUN words that start at `begin`."""
    run = np.zeros(len(begin), np.uint64)
    for k in range(RUN):
        run = mix(run + word[begin + k].astype(np.uint64))
    return run.view(np.int64)


def _page_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's words as one string of hashes."""
    for part, pages in _texts(batches):
        word, _, first = _words(pages)
        word = word.astype("<u4")
        data = [word[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.record_batch([part.column("host"), part.column("page"), pa.array(data, pa.binary())], ["host", "page", "words"])


def shared_runs(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of RUN words in `pages`: all words in one array, a place of each run, and how many pages have it.

    A suffix array puts the places in the order of the words that follow, so that equal runs are neighbours. It
    is sorted by doubling: the order by the first words gives the order by up to twice as many.
    """
    page = np.repeat(np.arange(len(pages)), [len(p) + 1 for p in pages])
    stream = np.concatenate([x for k, p in enumerate(pages) for x in (p.astype(np.int64), [-1 - k])])  # ends differ, so no run spans two pages
    rank, depth = np.unique(stream, return_inverse=True)[1], 1
    while depth < RUN:
        step = min(depth, RUN - depth)
        after = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)])
        rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
        depth += step
    suffixes = np.lexsort((page, rank))
    last = np.cumsum([len(p) + 1 for p in pages]) - 1
    suffixes = suffixes[suffixes + RUN <= last[page[suffixes]]]
    new_run = np.diff(rank[suffixes], prepend=-1) != 0
    new_page = new_run | (np.diff(page[suffixes], prepend=-1) != 0)
    return stream, suffixes[new_run], np.bincount(np.cumsum(new_run)[new_page] - 1, minlength=new_run.sum())


def _frequent(group: pa.Table) -> pa.Table:
    """The runs on a good share of the pages in one slice of a host."""
    pages = [np.frombuffer(data, "<u4") for data in group.column("words").to_pylist()]
    stream, places, count = shared_runs(pages)
    alone = group.column("slices")[0].as_py() == 1
    places = places[(count >= PAGES * len(pages)) & (count > alone)]
    return pa.table({"host": pa.array([group.column("host")[0].as_py()] * len(places), pa.string()), "run": _runs(stream, places)})


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which of the host's frequent runs each page has, and what stands beside them."""
    for part, pages in _texts(batches):
        word, block, first = _words(pages)
        beside = np.array([x for page in pages for x in _beside([text for text, _ in page])], np.int64)
        for row, runs in enumerate(part.column("runs")):
            run = _runs(word, np.arange(first[row], max(first[row], first[row + 1] - RUN + 1)))
            run, at = np.unique(run, return_index=True)
            keep = np.isin(run, runs.values.to_numpy())
            yield pa.record_batch([pa.array([part.column("host")[row].as_py()] * keep.sum(), pa.string()), pa.array(run[keep]),
                                   pa.array(beside[block[first[row] + at[keep]]])], ["host", "run", "beside"])


def repeated_runs(pages: DataFrame) -> DataFrame:
    """(host, runs, common): the runs of words that each host repeats, and those that it repeats even in articles.

    A run on a share of a host's pages has that share in one slice of them at least. So each slice names its
    frequent runs, and these alone are counted over all pages: the result is the same for any slices.
    """
    total = stored(pages.groupBy("host").agg(F.count("*").alias("pages")), "host-pages")  # of known size, so a small one is broadcast
    cut = F.ceil(F.col("pages") / SLICE).cast("int")
    found = pages.select("host", "html", F.xxhash64("page_id", "url").alias("page")).mapInArrow(_page_words, "host string, page long, words binary")
    sliced = found.join(total, "host").select("host", F.pmod("page", cut).alias("slice"), cut.alias("slices"), "words")

    def frequent(group: pa.Table) -> pa.Table:
        return _frequent(group)

    named = sliced.groupBy("host", "slice").applyInArrow(frequent, "host string, run long")
    named = stored(named.groupBy("host").agg(F.collect_set("run").alias("runs")), "frequent-runs")
    found = pages.join(named, "host").select("host", "html", "runs").mapInArrow(_found, "host string, run long, beside long")
    counted = found.groupBy("host", "run", "beside").agg(F.count("*").alias("n")).groupBy("host", "run").agg(
        F.sum("n").alias("n"), F.count("*").alias("texts")).filter("texts > 1")
    common = F.when((F.col("n") >= F.greatest(F.lit(ARTICLE_PAGES), ARTICLES * F.col("pages"))) & (2 * F.col("texts") >= F.col("n")), F.col("run"))
    return counted.join(total, "host").filter(F.col("n") >= PAGES * F.col("pages")).groupBy("host").agg(
        F.collect_list("run").alias("runs"), F.collect_list(common).alias("common"))  # at most the words of 1 / PAGES pages


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's text: the blocks of its article, or all outside frames, that repeated runs do not cover."""
    for part, pages in _texts(batches):
        word, block, first = _words(pages)
        texts, before = [], 0
        for row, page in enumerate(pages):
            marked = any(article for _, article in page)
            runs = part.column("common" if marked else "runs")[row].values
            again = np.zeros(first[row + 1] - first[row], bool)
            if runs is not None and len(runs) and len(again) >= RUN:
                begin = np.arange(len(again) - RUN + 1)
                begin = begin[np.isin(_runs(word, begin + first[row]), runs.to_numpy())]
                for k in range(RUN):
                    again[begin + k] = True
            own = block[first[row] : first[row + 1]] - before
            share = np.bincount(own, again, len(page)) / np.maximum(np.bincount(own, minlength=len(page)), 1)
            texts.append("\n".join(text for (text, article), s in zip(page, share, strict=True) if article >= marked and s < COVERED))
            before += len(page)
        yield pa.record_batch([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars), one row for each row of `pages`.

    Character references are decoded, white space within a block becomes one space, and blocks
    follow each other on lines of their own. A null or empty page, and one that has no main text, gives an
    empty text of 0 characters; an empty table gives no rows. Pages are read whole, however long. Pages without a
    url count as one host's; ids and urls may repeat; other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_column), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).alias("url"),
                        F.col(html_column).alias("html"), host.alias("host"))
    repeated = stored(repeated_runs(rows), "repeated-runs")
    texts = rows.join(repeated, "host", "left").select("page_id", "url", "html", "runs", "common").mapInArrow(
        _without_repeats, "page_id long, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
