"""Main text of web pages, found by the consensus of each host's pages.

Pages of one host share a template, so their articles sit in the same place. Every page
scores its containers by how much running text they hold, widens the best one to the whole
article, and votes for its path: the tags from the root with their classes, numbers left out. Spark adds the votes
up per host, and every page is then read again at the winning path. One odd page, such as
one with more comments than article, is outvoted by its neighbours. A page that lacks the
host's path uses its own best container.

Votes are summed before they are shuffled, so a host with a third of all pages is no hot key.
The winners are one short row per host. They are broadcast while they are few; beyond that
they are joined on the host, where Spark splits hot ones.

What is no part of an article is cut before that, whatever its length: by tags such as footer, and by
names such as comments or cookie-notice. A wrapper with such a name stays if it holds
the article, main element or headline, and names that may be an article's subject, such as social, cut
nothing inside an article but lists of links.

Null html is empty and gives empty text. Broken markup is read as far as it makes sense:
unclosed elements end with their parent.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to so many hosts are broadcast, at most 300 bytes each.
FEW_HOSTS = 100_000
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select|button)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_CONTAINERS = {"article", "main", "section", "div", "td", "body"}
_UNSEEN_TAGS = {"dialog", "head", "title"}
_CUT_TAGS = {"nav", "header", "footer", "aside", "form", "menu"}
# Names in class, id or role that mark what is not the article, wherever it stands.
_CUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|breadcrumbs?|comments?|complementary|consent|cookies?|disqus|footer|masthead|modal|"
    r"navbar|newsletter|notices?|popup|replies|sharing|sidebar|sponsor\w*|subscribe)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names that can also be the subject of a part of an article. There, its sections and lists are cut only if they are mostly links.
_TOPICS = re.compile(
    r"(?:^|[\s_-])(?:banner|header|menu|nav|navigation|promo\w*|related|search|share|social|widget)(?:$|[\s_-])", re.IGNORECASE
)
# Parts of a name that tell how a page is laid out, such as has-sidebar.
_LAYOUT = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S*", re.IGNORECASE)
_REPLIES = re.compile(r"comments?|disqus|replies", re.IGNORECASE)
# Names of a site's own headings, which are no sign of an article.
_SITE = re.compile(r"banner|footer|header|masthead|nav|sidebar", re.IGNORECASE)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that an article is made of, unlike those that only group others.
_PARTS = _HEADINGS | {"section", "ul", "ol", "dl", "table", "p", "figure", "blockquote"}
# Text with a larger share of links is no running text; a part with more than the second share is a menu.
LINKED, MENU = 0.2, 0.5


class Text(NamedTuple):
    """A block of text, the numbers of the containers it is in, and how much of it is links."""

    text: str
    inside: tuple[int, ...]
    linked: int


class Cut(NamedTuple):
    """An element that looks like no part of the article."""

    wraps: str  # tags that, found inside, show that it is a wrapper of the article after all
    menu: bool = False  # whether it goes only if it is mostly links
    doubtful: bool = False  # whether it stays where a page has no other text


def _judged(tag: str, names: dict[str, str], path: str) -> Cut | None:
    """Why an element is cut, if it is, by its tag and names."""
    if tag in ("html", "body", "main"):
        return None
    within = re.search(r"/(?:article|main)\b", path)
    if tag in _CUT_TAGS and not (tag == "header" and within):
        return Cut("article main h1", doubtful=True) if tag == "form" else Cut("")
    # Headings, and sections of an article, have ids made from their titles.
    titled = tag in _HEADINGS or (tag == "section" and within)
    for kind, value in names.items():
        name = "" if titled and kind == "id" else _LAYOUT.sub("", value)
        if _CUT_NAMES.search(name):
            return Cut("main h1" if _REPLIES.search(name) else "article main" if _SITE.search(name) else "article main h1")
        if _TOPICS.search(name):
            return Cut("article main" if _SITE.search(name) else "article main h1", tag in _PARTS and (bool(within) or tag in _HEADINGS), True)
    return None


def parse(source: str | None) -> tuple[list[Text], list[str]]:
    """The visible blocks of a page outside menus, notices and the like, and the path of each container."""
    source = source or ""
    blocks: list[tuple[Text, tuple[int, ...]]] = []  # with the numbers of the cut elements around
    cut: list[Cut] = []
    wrappers: set[int] = set()
    paths = [""]
    # Tag, hidden, cut elements, path, containers.
    open_tags: list[tuple[str, bool, tuple[int, ...], str, tuple[int, ...]]] = [("", False, (), "", (0,))]
    pending: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        if pending:
            text = " ".join(html.unescape("".join(pending)).split())
            if text:
                blocks.append((Text(text, open_tags[-1][4], linked), open_tags[-1][2]))
            pending.clear()
        linked = 0

    def take(piece: str) -> None:
        nonlocal linked
        if piece and not open_tags[-1][1]:
            pending.append(piece)
            linked += len(piece) if links else 0

    for m in _TOKEN.finditer(source):
        take(source[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        attributes = m["attrs"]
        names = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
        unseen = tag in _UNSEEN_TAGS or (bool(attributes) and bool(_HIDDEN.search(attributes)))
        # Elements with names of their own are inline unless they mark a part of the page.
        if tag in _INLINE or ("-" in tag and not unseen and not _judged(tag, names, open_tags[-1][3])):
            if tag == "br":
                take(" ")
            links = max(0, links + (-1 if m["close"] else 1)) if tag == "a" else links
            if m["close"]:
                if open_tags[-1][0] == tag:
                    open_tags.pop()
            elif tag not in _VOID and (unseen or open_tags[-1][0] == tag or any(_CUT_NAMES.search(n) for n in names.values())):
                # Goes on the stack to hide its text, up to its own end; the text around it stays one block.
                open_tags.append((tag, True, *open_tags[-1][2:]))
            continue
        flush()
        links = 0
        if m["close"]:
            depth = next((d for d in range(len(open_tags) - 1, 0, -1) if open_tags[d][0] == tag), 0)
            del open_tags[depth or len(open_tags) :]
            continue
        if tag in _VOID:
            continue
        if open_tags[-1][0] == "p" or (tag in ("li", "td", "th", "tr", "dt", "dd") and open_tags[-1][0] == tag):
            open_tags.pop()
        _, hidden, cuts, path, inside = open_tags[-1]
        hidden = hidden or unseen
        judged = _judged(tag, names, path)
        if tag in ("article", "main", "h1") and not judged:
            wrappers.update(c for c in cuts if tag in cut[c].wraps.split())
        if judged:
            cuts = (*cuts, len(cut))
            cut.append(judged)
        if tag in _CONTAINERS and not hidden:
            kind = re.sub(r"\d+", "", ".".join(sorted(names.get("class", "").lower().split())))
            path = f"{path}/{tag}.{kind}" if kind else f"{path}/{tag}"
            inside = (*inside, len(paths))
            paths.append(path)
        if not m["attrs"].rstrip().endswith("/") or tag in _CONTAINERS:
            open_tags.append((tag, hidden, cuts, path, inside))
    take(source[at:])
    flush()
    size, linked_in = [0] * len(cut), [0] * len(cut)
    for b, cuts in blocks:
        for c in cuts:
            size[c] += len(b.text)
            linked_in[c] += b.linked
    kept = {n for n, c in enumerate(cut) if n in wrappers or (c.menu and linked_in[n] <= MENU * size[n])}
    if not any(kept.issuperset(cuts) for _, cuts in blocks):
        kept.update(n for n, c in enumerate(cut) if c.doubtful)
    return [b for b, cuts in blocks if kept.issuperset(cuts)], paths


def best_container(blocks: list[Text], paths: list[str]) -> int:
    """The deepest container that holds most of the page's running text."""
    score = [0.0] * len(paths)
    for b in blocks:
        worth = len(b.text) - 2 * b.linked
        for depth, c in enumerate(reversed(b.inside)):
            # Text counts in full for its own container and for less further out, so that the page as a whole doesn't win.
            score[c] += worth * 0.9**depth
    return max({c for b in blocks for c in b.inside} or {0}, key=lambda c: (score[c], c))


def whole_article(blocks: list[Text], paths: list[str]) -> int:
    """The best container, widened to the article around it.

    That is the enclosing article or main element. Without one, it is the outermost container
    up to which everything added is running text, such as a headline and a lead, and not links.
    """
    best = best_container(blocks, paths)
    chain = next((b.inside[: b.inside.index(best) + 1] for b in blocks if best in b.inside), (best,))
    tags = {c: paths[c][len(paths[outer]) :].split(".")[0] for outer, c in zip(chain, chain[1:], strict=False)}
    for tag in ("/article", "/main"):
        if named := [c for c in chain if tags.get(c) == tag]:
            return named[-1]
    for c in chain[-2::-1]:
        added = [b for b in blocks if c in b.inside and best not in b.inside]
        if sum(b.linked for b in added) > LINKED * sum(len(b.text) for b in added):
            break
        best = c if added else best
    return best


def main_text(source: str | None, path: str | None) -> str:
    """The text at ``path``, or the page's own article if nothing is there; blocks are joined by an empty line."""
    blocks, paths = parse(source)
    chosen = {n for n, p in enumerate(paths) if path and p == path}
    # A menu without a class can have the article's path.
    running = dict.fromkeys(chosen, 0)
    for b in blocks:
        for c in chosen.intersection(b.inside):
            running[c] += len(b.text) - 2 * b.linked
    chosen = {c for c in chosen if running[c] >= 0}
    text = "\n\n".join(b.text for b in blocks if chosen.intersection(b.inside))
    if not text and blocks:
        best = whole_article(blocks, paths)
        text = "\n\n".join(b.text for b in blocks if best in b.inside)
    return text


def _vote(pages: pd.Series) -> pd.DataFrame:
    out = []
    for source in pages:
        blocks, paths = parse(source)
        best = whole_article(blocks, paths)
        out.append((paths[best], float(sum(len(b.text) for b in blocks if best in b.inside)) ** 0.5))
    return pd.DataFrame(out, columns=["path", "score"])


def _extract(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([main_text(source, path) for source, path in zip(pages, paths, strict=True)], dtype=object)


def host(url: Column) -> Column:
    """The host of a URL in lower case, empty if it has none."""
    return F.lower(F.coalesce(F.regexp_extract(url, "^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def host_paths(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """One row per host: ``host`` and the ``path`` with most votes; ties go to the first path in order."""
    votes = pages.select(host(F.col(url)).alias("host"), F.pandas_udf(_vote, "path string, score double")(F.col(source)).alias("v"))
    return (
        votes.where("v.score > 0")
        .groupBy("host", "v.path")
        .agg(F.sum("v.score").alias("score"))
        .groupBy("host")
        .agg(F.min_by("path", F.struct(-F.col("score"), F.col("path"))).alias("path"))
    )


def extracted(pages: DataFrame, ident: str = "page_id", url: str = "url", source: str = "html") -> DataFrame:
    """Per page its id and URL, the main ``text`` and its length ``n_chars``."""
    winners = host_paths(pages, url, source).checkpoint()
    if winners.count() <= FEW_HOSTS:
        winners = F.broadcast(winners)
    keyed = pages.select(F.col(ident), F.col(url), F.col(source).alias("__html"), host(F.col(url)).alias("host"))
    return (
        keyed.join(winners, "host", "left")
        .select(ident, url, F.pandas_udf(_extract, "string")("__html", "path").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
