"""Main text of web pages, by containers that a host's pages agree on.

Pages of one host share a few templates. Each page scores its containers and
votes for the best one's path of tags and classes. The paths that many of the
host's pages agree on then say where the article is on all its pages, also on
those whose own best guess was misled by a long sidebar or a short article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.llm.urls import host_of
from orrery.runtime import Workspace

#: Comments, declarations and tags. Whatever is unclosed ends with the page, and no character is read twice.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements without content.
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title noscript template iframe xmp noframes".split())
#: Elements that never hold article text.
_LEFT_OUT = _RAW | frozenset("head nav footer aside form button select dialog menu svg canvas object audio video".split())
#: Elements that begin a line of their own.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Words in class, id or role that mark what is not the article.
_MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|gdpr|popup|modal|overlay|newsletter|subscribe|signup|"
    r"nav|navbar|navigation|menu|breadcrumbs?|pagination|pager|sidebar|widget|related|recommended|share|sharing|social|"
    r"comments?|disqus|replies|respond|footer|masthead|complementary|contentinfo|search)(?:$|[\s_-])",
    re.I,
)
#: Class names of wrappers that say what a page has or lacks, such as no-sidebar or comments-open.
_STATE = re.compile(r"(?:^|\s)(?:(?:no|has|with|without|is|hide|show)[_-]\S+|\S+[_-](?:open|opened|closed|enabled|disabled|on|off|left|right|none))(?!\S)", re.I)
#: An open element on the left ends where one of those on the right begins.
_ENDS = {
    "p": _BLOCKS,
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "option": frozenset(["option"]),
    "a": frozenset(["a"]),
}
_ENDING = frozenset().union(*_ENDS.values())
#: Elements are nested no deeper than this; further ones follow each other.
_DEEPEST = 512
#: A path counts for a host from this share of its pages on.
SUPPORT = 0.1
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class Page:
    """Block texts of a page, each with the chain of containers it stands in.

    ``paths[c]`` is a hash of container c's path, ``parents[c]`` the container
    around it, and ``blocks`` holds (container, text, characters in links,
    whether it is a heading) in page order.
    """

    def __init__(self, source: str):
        self.paths, self.parents, self.blocks = [0], [-1], []
        self.article = [False]  # whether the container is an article or main element, or in one
        self.semantic = [False]  # whether it is such an element itself
        self.body = [True]  # whether it is the page's body or around it
        marked, titled = set(), {0}
        # Open elements: tag, container, whether text below is left out.
        stack = [("", 0, False)]
        opened = Counter()
        parts, links = [], 0

        def close_block() -> None:
            nonlocal links
            text = " ".join("".join(parts).split())
            if text:
                self.blocks.append((stack[-1][1], text, links, stack[-1][0] in _HEADINGS))
            parts.clear()
            links = 0

        def pop() -> None:
            tag = stack[-1][0]
            if tag in _BLOCKS:
                close_block()
            opened[tag] -= 1
            stack.pop()

        at, end = 0, len(source)
        while at < end:
            found = _TAG.search(source, at)
            text = source[at : found.start() if found else end]
            if text and not stack[-1][2]:
                text = html.unescape(text)
                parts.append(text)
                links += len(text) if opened["a"] else 0
            if not found:
                break
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if found[1]:
                depth = next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag) if opened[tag] else 0
                # A closing inline tag does not reach out of the block it stands in.
                if depth and (tag in _BLOCKS or not any(s[0] in _BLOCKS for s in stack[depth + 1 :])):
                    while len(stack) > depth:
                        pop()
                elif tag == "p":
                    close_block()
                continue
            if tag in _RAW:
                closing = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
                at = closing.end() if closing else end
                continue
            if tag in _VOID:
                if tag == "hr":
                    close_block()
                elif tag == "br" and not stack[-1][2]:
                    parts.append(" ")
                continue
            # A new block also ends an open paragraph around unclosed inline elements.
            for k in range(len(stack) - 1, 0, -1) if tag in _ENDING else ():
                if tag in _ENDS.get(stack[k][0], ()):
                    while len(stack) > k:
                        pop()
                    break
                if stack[k][0] in _BLOCKS or stack[k][0] in ("td", "th"):
                    break
            if len(stack) > _DEEPEST:
                pop()
            if tag in _BLOCKS:
                close_block()
            elif tag in ("td", "th") and not stack[-1][2]:
                parts.append(" ")
            marks = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(found[3])}
            container, hidden = stack[-1][1], stack[-1][2]
            hidden = hidden or tag in _LEFT_OUT or (tag == "header" and not self.article[container])
            mark = tag not in ("html", "body", "article", "main") and any(_MARKED.search(_STATE.sub(" ", v)) for v in marks.values())
            if tag in _BLOCKS and tag != "p" and tag not in _HEADINGS or mark and tag in _BLOCKS:
                self.paths.append(xxhash.xxh3_64_intdigest(_step(tag, marks.get("class", "")), self.paths[container]) >> 1)
                self.parents.append(container)
                self.semantic.append(tag in ("article", "main"))
                self.article.append(self.article[container] or self.semantic[-1])
                self.body.append(tag in ("html", "body"))
                container = len(self.paths) - 1
                if mark:
                    marked.add(container)
            elif mark:
                hidden = True
            if tag in ("h1", "main") and not hidden:
                c = container
                while c not in titled:
                    titled.add(c)
                    c = self.parents[c]
            if not found[3].endswith("/") or tag in _BLOCKS or tag == "a":
                stack.append((tag, container, hidden))
                opened[tag] += 1
        while len(stack) > 1:
            pop()
        close_block()
        self._leave_out(marked, titled)

    def _leave_out(self, marked: set[int], titled: set[int]) -> None:
        """Drop the blocks in marked containers, but for one that holds the title and most of the page's text: that is a wrapper."""
        held = [0] * len(self.paths)
        for container, text, links, _ in self.blocks:
            held[container] += max(len(text) - links, 0)
        for c in range(len(held) - 1, 0, -1):
            held[self.parents[c]] += held[c]
        out = [False] * len(held)
        for c in range(1, len(out)):
            out[c] = out[self.parents[c]] or (c in marked and not (c in titled and 2 * held[c] > held[0]))
        self.blocks = [b for b in self.blocks if not out[b[0]]]

    def scores(self) -> dict[int, float]:
        """By path, how much text outside links its best container's own paragraphs hold, where above 0.

        A container gets its own blocks in full and half of what its direct
        children hold, so a body split into sections wins over each section.
        Semantic article elements count double.
        """
        own = [0.0] * len(self.paths)
        for container, text, links, _ in self.blocks:
            own[container] += max(len(text) - 2 * links, 0)
        scores = own[:]
        for c in range(1, len(own)):
            scores[self.parents[c]] += own[c] / 2
        best = {}
        for path, score, semantic in zip(self.paths, scores, self.semantic):
            if score > 0:
                best[path] = max(best.get(path, 0), score * (1 + semantic))
        return best

    def best_path(self) -> int | None:
        """Path with the highest score; ties go to the first in the page."""
        scores = self.scores()
        return max(scores, key=scores.get) if scores else None

    def text(self, paths: list[int] | None) -> str:
        """The article: blocks under the containers whose path scores best among ``paths``, or on the whole page if none of those has text.

        Headings and paragraphs that stand directly in a container around the
        chosen one belong to it, up to the article element; of those directly in
        the page's body only headings do.
        """
        scores = self.scores()
        path = max((p for p in scores if p in (paths or ())), key=scores.get, default=None)
        if path is None:
            path = self.best_path()
        inside = [False] * len(self.paths)
        around = set()
        for c, p in enumerate(self.paths):
            inside[c] = p == path or (c > 0 and inside[self.parents[c]])
            if p == path:
                while c > 0 and not self.semantic[c] and self.parents[c] not in around:
                    c = self.parents[c]
                    around.add(c)
        return "\n".join(
            text
            for container, text, links, heading in self.blocks
            if inside[container] or (container in around and (heading or not self.body[container] and 2 * links < len(text)))
        )


def _step(tag: str, classes: str) -> str:
    """An element in a path: its tag and classes, without the parts that number single pages."""
    kept = sorted({re.sub(r"\d+", "", c) for c in classes.lower().split()} - {""})
    return ".".join([tag, *kept])


def host_paths(pages: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """(host, paths): the container paths that at least a tenth of each host's pages, and more than one, vote for, and always the one with most votes."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [Page(h or "").best_path() for h in batch["html"].to_pylist()]
            yield pa.record_batch([batch["host"], pa.array(best, pa.int64())], names=["host", "path"])

    votes = (
        pages.select(host_of("url").alias("host"), F.col("html").cast("string").alias("html"))
        .mapInArrow(vote, "host string, path long")
        .where("path is not null")
        .groupBy("host", "path")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    votes = (workspace or Workspace(pages.sparkSession, "host-paths")).persist(votes, "votes")
    hosts = votes.groupBy("host").agg(F.sum("votes").alias("pages"), F.min(F.struct(-F.col("votes"), "path")).alias("first"))
    agreed = votes.join(hosts, "host").where(((F.col("votes") > 1) & (F.col("votes") >= SUPPORT * F.col("pages"))) | (F.col("path") == F.col("first.path")))
    return agreed.groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("paths"))


def main_text(pages: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every page.

    ``pages`` needs page_id, url and html; further columns are ignored, and
    repeated rows stay. A null or empty html gives an empty text. Pages whose
    url is null or names no host vote together as one host. A page without text
    on its host's paths falls back to its own best container. Broken and deeply
    nested markup is read in one pass.
    """
    ws = workspace or Workspace(pages.sparkSession, "main-text")
    winners = ws.persist(host_paths(pages, ws), "host-paths")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(h).text(p) if h else "" for h, p in zip(batch["html"].to_pylist(), batch["paths"].to_pylist())]
            yield pa.record_batch([batch["page_id"], batch["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host_of("url").alias("host"))
    kind = dict(rows.dtypes)
    return (
        rows.join(winners, "host", "left")
        .select("page_id", "url", "html", "paths")
        .mapInArrow(extract, f"page_id {kind['page_id']}, url {kind['url']}, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
