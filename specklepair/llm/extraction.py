"""Main text of web pages by wrapper induction.

Pages of one host share a template. The element trees of a host's pages are aligned by
simple tree matching: the largest set of matching node pairs that keeps the order of
siblings and their parents. Aligned nodes whose text is the same on several distinct pages
are template; all others are slots. The smallest element around all slots becomes the
host's content root, and every page is read below it, without the texts of the template.

Hosts are folded in two steps, so that a host with a third of all pages never gathers
in one task: each task folds its own pages into one tree for each host, and these trees are
folded once more.

What the alignment cannot tell, an element's meaning does: menus, footers, asides, forms,
adverts and comments are left out even if they vary, and paragraphs, headings and lists
below the content root stay even if they repeat. Class names can mislead, as layout classes
name what stands beside the article: an element is read whatever its class if most of the
host's varying text stands in it.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.llm.common import saved, small_side
from specklepair.sources.tables import load_table

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+>|"""
                   r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[^<]*+|[^<]++""", re.DOTALL)
NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
#: Attributes without either word cannot hide an element.
MAY_HIDE = re.compile("hidden|display", re.IGNORECASE)
UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.IGNORECASE)
#: Added to the label of a hidden element; no attribute of a page holds this character.
HIDDEN = "\0"

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe svg object xmp noembed".split())
RAW_END = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE) for name in RAW}
BLOCK = frozenset("address article aside blockquote body caption dd details div dl dt fieldset figcaption figure "
                  "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary "
                  "table tbody td tfoot th thead tr ul".split())
#: Elements that end an open element of the second kind when they begin.
ENDS_P = BLOCK - {"body", "html", "caption", "tbody", "td", "tfoot", "th", "thead", "tr"}
ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
#: Elements, and words in their class, id or role, that mark what is not the article.
ASIDE = frozenset("nav header footer aside button select dialog head menu".split())
NOISE = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|masthead|footer|"
    r"side-?bar|aside|widget|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscri\w*|sign-?up|"
    r"login|search|share|sharing|social|related|recommend\w*|comments?|disqus|replies|respond|pagination|pager|"
    r"copyright|skip|toolbar|complementary|contentinfo|navigation)(?=$|[\s_-])", re.IGNORECASE)
#: Text elements that stay below the content root even if their text never changes.
TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption article main body html".split())
#: Elements that a content root may be; the first two are one as soon as they are met.
ROOTS = ("article", "main", "html", "body", "div", "section", "table", "tbody", "tr", "td")
#: Distinct pages that a host needs before an unchanged node counts as template.
LEAST_PAGES = 3
#: Block elements nested deeper than this count as part of the one at this depth.
DEEPEST = 100
VARIES = -1


def is_hidden(attributes: str) -> bool:
    """Whether an element's attributes keep it from being shown."""
    if not MAY_HIDE.search(attributes):
        return False
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).strip()
        if (name == "hidden" and value.lower() != "false" or name == "aria-hidden" and value.lower() == "true" or
                name == "style" and UNSEEN.search(value)):
            return True
    return False


def walk(page: str) -> Iterator[tuple[str, str, str]]:
    """(event, name, label) of a page: open, close and text events, void elements skipped.

    For text the name is the text with character references decoded. Elements that HTML ends
    by itself are closed; stray end tags are ignored. The content of a raw element is jumped over,
    so that a '<' in a script is not read as markup. An article's own header is a plain block.
    """
    stack: list[str] = []
    at = 0
    while at < len(page):
        m = TOKEN.match(page, at)
        at = m.end()
        closing, name, rest = m[1], m[2], m[3]
        if name is None:
            cut_off = at == len(page) and re.match("</?[a-zA-Z]", m[0])
            if not cut_off and not m[0].startswith(("<!", "<?")):
                yield "text", html.unescape(m[0]), ""
            continue
        name = name.lower()
        if closing:
            if name in stack:
                while True:
                    top = stack.pop()
                    yield "close", top, ""
                    if top == name:
                        break
            elif name == "p":
                yield "break", "p", ""
            continue
        if name in RAW:
            if not (rest.endswith("/") and name == "svg"):
                end = RAW_END[name].search(page, at)
                at = end.end() if end else len(page)
            continue
        if name in VOID:
            yield "break" if name == "hr" else "space", name, ""
            continue
        ends = ENDS.get(name) or ({"p"} if name in ENDS_P else set())
        while stack and (stack[-1] in ends or "p" in ends and stack[-1] not in BLOCK and "p" in stack and
                         not BLOCK.intersection(stack[len(stack) - stack[::-1].index("p"):])):
            yield "close", stack.pop(), ""
        own_header = name == "header" and "article" in stack
        stack.append(name)
        label = " ".join(a or b or c for a, b, c in NAMED.findall(rest)) if rest and not own_header else ""
        name = "div" if own_header else name
        yield "open", name, label + HIDDEN if rest and is_hidden(rest) else label
    while stack:
        yield "close", stack.pop(), ""


def is_noise(name: str, label: str) -> bool:
    """Whether an element is never content, by its kind or as it is hidden."""
    return name not in ("html", "body", "main", "article") and (name in ASIDE or HIDDEN in label)


def looks_like_noise(name: str, label: str) -> bool:
    """Whether an element's class, id or role names something else than content, or it is a form."""
    return name == "form" or bool(label) and name not in ("html", "body", "main", "article") and bool(NOISE.search(label))


class Node:
    """A block element of one page, or of all pages folded so far.

    ``text`` is the hash of its own text, 0 without any, or ``VARIES``; ``size`` is the length
    of that text over all pages. ``pages`` has hashes of distinct pages that hold the element,
    ``LEAST_PAGES`` at most, as more make no difference.
    """
    __slots__ = ("key", "text", "size", "pages", "children")

    def __init__(self, key: str, text: int = 0, size: int = 0, pages: Sequence[int] = (), children=None):
        self.key, self.text, self.size, self.pages = key, text, size, pages
        self.children = children or []

    def packed(self) -> list:
        return [self.key, self.text, self.size, self.pages, [c.packed() for c in self.children]]

    @classmethod
    def unpacked(cls, x: list) -> Node:
        return cls(*x[:4], [cls.unpacked(c) for c in x[4]])

    def kind(self) -> tuple[str, str]:
        """Name and label of the element."""
        name, _, label = self.key.partition(".")
        return name, label

    def is_template(self) -> bool:
        return self.text not in (0, VARIES) and len(self.pages) >= LEAST_PAGES

    def own_varying(self) -> int:
        """Length of its own text unless that is known to be template."""
        return 0 if self.is_template() else self.size

    def varying(self) -> int:
        return self.own_varying() + sum(c.varying() for c in self.children)


def text_hash(pieces: list[str]) -> tuple[int, int]:
    """Hash, 0 without any words, and length of an element's own text."""
    words = " ".join(" ".join(pieces).split())
    return zlib.crc32(words.encode("utf-8", "replace")) if words else 0, len(words)


def page_tree(page: str) -> Node:
    """Block elements of a page outside what is never content; equal siblings are folded."""
    number = (zlib.crc32(page.encode("utf-8", "replace")),)
    root = Node("", pages=number)
    path, texts, quiet = [root], [[]], 0
    marks: list[str] = []
    for event, name, label in walk(page):
        if event == "open":
            if quiet or is_noise(name, label):
                quiet += 1
                marks.append("quiet")
            elif len(path) < DEEPEST and (name in BLOCK or looks_like_noise(name, label)):
                node = Node(f"{name}.{label}" if label else name, pages=number)
                path[-1].children.append(node)
                path.append(node)
                texts.append([])
                marks.append("block")
            else:
                marks.append("inline")
        elif event == "close":
            mark = marks.pop()
            if mark == "quiet":
                quiet -= 1
            elif mark == "block":
                node = path.pop()
                node.text, node.size = text_hash(texts.pop())
                node.children = _folded_runs(node.children)
        elif event == "text" and not quiet:
            texts[-1].append(name)
    root.text, root.size = text_hash(texts[0])
    root.children = _folded_runs(root.children)
    return root


def _folded_runs(children: list[Node]) -> list[Node]:
    """Neighbouring siblings of the same kind as one repeated slot."""
    out: list[Node] = []
    for c in children:
        if out and out[-1].key == c.key:
            fold(out[-1], c)
        else:
            out.append(c)
    return out


def matching(a: Node, b: Node) -> int:
    """Simple tree matching: most node pairs that keep kind, parent and order of siblings."""
    if a.key != b.key:
        return 0
    row = [0] * (len(b.children) + 1)
    for x in a.children:
        last, row = row, [0]
        for j, y in enumerate(b.children):
            row.append(max(last[j + 1], row[j], last[j] + matching(x, y) if x.key == y.key else 0))
    return row[-1] + 1


def _aligned(a: list[Node], b: list[Node]) -> Iterator[tuple[Node | None, Node | None]]:
    """Siblings of two matched nodes side by side, in order; None where one has no partner."""
    if [x.key for x in a] == [y.key for y in b]:
        yield from zip(a, b)
        return
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    score = [[matching(x, y) for y in b] for x in a]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = max(best[i + 1][j], best[i][j + 1], score[i][j] and score[i][j] + best[i + 1][j + 1])
    i = j = 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and score[i][j] and best[i][j] == score[i][j] + best[i + 1][j + 1]:
            yield a[i], b[j]
            i, j = i + 1, j + 1
        elif i < len(a) and (j == len(b) or best[i][j] == best[i + 1][j]):
            yield a[i], None
            i += 1
        else:
            yield None, b[j]
            j += 1


def fold(a: Node, b: Node) -> Node:
    """``a`` with ``b`` aligned to it: what differs varies, what has no partner is added."""
    if a.text != b.text:
        a.text = VARIES
    a.size += b.size
    if len(a.pages) < LEAST_PAGES and a.pages != b.pages:
        a.pages = sorted({*a.pages, *b.pages})[:LEAST_PAGES]
    a.children = [fold(x, y) if x and y else x or y for x, y in _aligned(a.children, b.children)]
    return a


def drop_noise(tree: Node) -> list[str]:
    """Take out what looks like noise, except where most of the varying text stands.

    Elements that look like noise cut the tree into regions. The region with most varying text
    stays, with all that it stands in; returned are the paths of such elements.
    """
    regions: dict[tuple[str, ...], int] = {(): 0}

    def weigh(n: Node, at: str, inside: tuple[str, ...]) -> None:
        regions[inside] = regions.get(inside, 0) + n.own_varying()
        for c in n.children:
            below = f"{at}/{c.key}"
            weigh(c, below, (*inside, below) if looks_like_noise(*c.kind()) else inside)

    def prune(n: Node, at: str) -> None:
        n.children = [c for c in n.children if f"{at}/{c.key}" in kept or not looks_like_noise(*c.kind())]
        for c in n.children:
            prune(c, f"{at}/{c.key}")

    weigh(tree, "", ())
    kept = max(regions, key=lambda r: (regions[r], -len(r), r))
    prune(tree, "")
    return list(kept)


def induce_wrapper(tree: Node) -> dict:
    """Content root of a host's pages, hashes of the template texts below it by element, and the
    elements that only look like noise. Elements are given as paths of kinds."""
    kept = drop_noise(tree)
    path, node = "", tree
    while True:
        full = [c for c in node.children if c.varying()]
        if len(full) != 1 or node.own_varying() or full[0].key.split(".")[0] not in ROOTS:
            break
        node = full[0]
        path = f"{path}/{node.key}"
        if node.key.split(".")[0] in ROOTS[:2]:
            break
    fixed: dict[str, list[int]] = {}

    def collect(n: Node, at: str) -> None:
        for c in n.children:
            below = f"{at}/{c.key}"
            if c.is_template() and c.kind()[0] in BLOCK - TEXTUAL:
                fixed.setdefault(below, []).append(c.text)
            collect(c, below)

    if node.varying():
        collect(node, path)
    return {"root": path, "fixed": fixed, "kept": kept}


def page_text(page: str | None, wrapper: dict | None) -> str:
    """Main text by the host's wrapper, or by the page's own if it has none by the former."""
    return main_text(page, wrapper) or (main_text(page, induce_wrapper(page_tree(page))) if page else "")


def main_text(page: str | None, wrapper: dict | None) -> str:
    """Text blocks of a page below the wrapper's root, one a line; of the whole page if the
    root isn't there or holds no text."""
    root, fixed, kept = (wrapper["root"], wrapper["fixed"], wrapper["kept"]) if wrapper else ("", {}, ())
    blocks: list[tuple[str, bool]] = []
    words: list[str] = []
    #: For each open element that may be template: its own text, and the places of its blocks.
    own: list[tuple[list[str], list[int]] | None] = [None]
    paths, marks, quiet, depth = [""], [], 0, 0 if root else 1

    def flush() -> None:
        block = " ".join("".join(words).split())
        words.clear()
        if block:
            if own[-1]:
                own[-1][1].append(len(blocks))
            blocks.append((block, depth > 0))

    for event, name, label in walk(page or ""):
        if event == "text":
            if not quiet:
                words.append(name)
                if own[-1]:
                    own[-1][0].append(name)
        elif event == "space":
            words.append(" ")
        elif event == "break":
            flush()
        elif event == "open":
            deep = len(paths) >= DEEPEST
            path = paths[-1] if deep else f"{paths[-1]}/{name}.{label}" if label else f"{paths[-1]}/{name}"
            noise = not quiet and not deep and looks_like_noise(name, label)
            if quiet or is_noise(name, label) or noise and path not in kept:
                if not quiet and name in BLOCK:
                    flush()
                quiet += 1
                marks.append("quiet")
            elif name in BLOCK or noise:
                if name in BLOCK:
                    flush()
                paths.append(path)
                own.append(([], []) if path in fixed and not deep else None)
                depth += path == root
                marks.append("block")
            else:
                marks.append("inline")
        else:
            mark = marks.pop()
            if mark == "quiet":
                quiet -= 1
            elif mark == "block":
                if name in BLOCK:
                    flush()
                path, mine = paths.pop(), own.pop()
                depth -= path == root
                if mine and text_hash(mine[0])[0] in fixed[path]:
                    for place in mine[1]:
                        blocks[place] = ("", False)
    flush()
    return "\n".join([b for b, inside in blocks if inside] or [b for b, _ in blocks if b])


def _fold_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    trees: dict[str, Node] = {}
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"]):
            tree = page_tree(page or "")
            trees[host] = fold(trees[host], tree) if host in trees else tree
        if len(trees) > 10_000:
            yield _packed(trees)
            trees = {}
    yield _packed(trees)


def _packed(trees: dict[str, Node]) -> pd.DataFrame:
    return pd.DataFrame([(h, json.dumps(t.packed())) for h, t in trees.items()], columns=["host", "tree"])


def _fold_trees(group: pd.DataFrame) -> pd.DataFrame:
    first, *others = (Node.unpacked(json.loads(t)) for t in sorted(group["tree"]))
    for tree in others:
        fold(first, tree)
    return pd.DataFrame({"host": group["host"][:1], "wrapper": [json.dumps(induce_wrapper(first))]})


def _extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = [page_text(page, json.loads(w) if w else None) for page, w in zip(batch["html"], batch["wrapper"])]
        yield pd.DataFrame({"page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "text": texts})


def host_of(url: str):
    """Lower-cased host of a URL column, without port; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1),
                              F.lit("")))


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages``: page_id, url, html; other columns are ignored. Returns page_id, url and text: the
    blocks of the article in page order, one a line, white space inside a block as one space.
    Null and empty pages have an empty text. Pages without a host are read as those of one host.
    Repeated rows are returned as often as they come; an empty table gives an empty result.
    """
    read = pages.select(F.col("page_id").cast("long"), "url", F.col("html").cast("string"),
                        host_of("url").alias("host"))
    wrappers = saved(read.select("host", "html").mapInPandas(_fold_pages, "host string, tree string")
                     .groupBy("host").applyInPandas(_fold_trees, "host string, wrapper string"))
    return read.join(small_side(wrappers, 100_000), "host", "left").select("page_id", "url", "html", "wrapper") \
        .mapInPandas(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages and its length in code points."""
    return extract_pages(load_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
