"""Main text of web pages by wrappers inferred for each host.

Pages of one host share a template. A wrapper is a regular expression without
alternatives over the template's tokens. It starts as one page and is aligned
with a few more, one after the other: texts that differ become slots, tokens that
one side lacks become optional, and runs of the same tokens become repeated
groups. Texts found on most pages of the host, all of them counted, belong to the
template; the element that holds nearly all other text holds the article.

The wrapper's element decides where a page's article is. If the page marks articles
inside it, only these count; marks elsewhere, as on links to other stories, only count on pages without that element. Menus, page headers, footers, sidebars, notices, adverts, forms, scripts
and reader comments inside it are left out by their element, role, class or id.
Headings always stay, and names that only contain such a word do too. All other text inside it stays, however many pages repeat it.

A null or empty page has an empty text. A null address counts as a host of its own.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container, Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloquy.operators.sizing import bounded
from colloquy.session import materialize

# Pages of a host that its wrapper is inferred from, at most.
SAMPLED = 12
# Share of the changing text that the article's element holds.
HELD = 0.9

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?][^>]*>|([^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)
# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements within a line; all others begin and end a block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup td th time tt u var wbr".split())
_SPACED = frozenset(("br", "td", "th"))
# Elements that can hold a whole article.
_HOLDERS = frozenset("html body main article section div td center".split())
_LEFT_OUT = frozenset("nav footer aside form button dialog menu".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Class names, ids and roles of what isn't the article.
_OTHER = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner sidebar widget menu nav navbar navigation breadcrumb breadcrumbs"
    " footer masthead notice notices cookie cookies consent alert popup modal newsletter subscribe share sharing social related recommended"
    " comment comments replies respond disqus complementary contentinfo search".split()
)
# Words that such names are combined with, as in "related-posts" (but not in "related-work").
_BESIDE = frozenset("area articles bar block bottom box buttons container content form group inner left links list page panel post posts right section site slot top unit wrapper".split())


def _is_other(element: str, marks: dict[str, str]) -> bool:
    """Whether an element's marks name something else than the article.

    Headings never are, and the id of a paragraph is only a place to link to.
    """
    if element in _HEADINGS:
        return False
    names = " ".join(marks.get(a, "") for a in (("class", "role") if element == "p" else ("class", "id", "role"))).split()
    if " ".join(names) in ("header", "page-header", "site-header"):
        return True
    parts = ({p for p in re.split(r"[_\W\d]+", name) if p} for name in names)
    return any(p & _OTHER and p <= _OTHER | _BESIDE for p in parts)


class Token(NamedTuple):
    kind: str  # "open", "close" or "text"
    name: str  # of the element, with its class
    text: str = ""
    other: bool = False  # opens something that isn't the article


def tokens(page: str) -> Iterator[Token]:
    for m in _TOKEN.finditer(page):
        if m[5] is not None:
            yield Token("text", "", m[5])
        elif m[3]:
            name = m[3].lower()
            if m[2]:
                yield Token("close", name)
                continue
            found = {a[1].lower(): (a[2] or a[3] or a[4] or "").lower() for a in _ATTRIBUTE.finditer(m[4])} if m[4] else {}
            other = name in _LEFT_OUT or "hidden" in found or _is_other(name, found)
            yield Token("open", f"{name}.{found['class']}" if found.get("class") else name, other=other)


class Piece(NamedTuple):
    """A part of a wrapper: a tag, a text (None: a slot) or a repeated group of names."""

    name: str
    text: str | None = None
    optional: bool = False


def fold(pieces: list[Piece], longest: int = 12) -> list[Piece]:
    """``pieces`` with runs of the same names (up to ``longest`` of them) as one repeated group."""
    out: list[Piece] = []
    for piece in pieces:
        out.append(piece)
        for n in range(1, min(longest, len(out) // 2) + 1):
            names = [p.name for p in out[-n:]]
            if n > 1 and [p.name for p in out[-2 * n : -n]] == names:
                out[-2 * n :] = [Piece(f"({''.join(names)})+")]
                break
            if len(out) > n and out[-n - 1].name == f"({''.join(names)})+":
                del out[-n:]
                break
    return out


def align(wrapper: list[Piece], page: list[Piece]) -> list[Piece]:
    """The wrapper that also matches ``page``: differing texts become slots, what one side lacks optional."""
    out: list[Piece] = []
    for same, a, b, c, d in SequenceMatcher(None, [p.name for p in wrapper], [p.name for p in page], False).get_opcodes():
        if same == "equal":
            out += [w if w.text == p.text else w._replace(text=None) for w, p in zip(wrapper[a:b], page[c:d], strict=True)]
        else:
            out += [p._replace(optional=True) for p in (*wrapper[a:b], *page[c:d])]
    return out


class Wrapper(NamedTuple):
    expression: str
    article: str  # names of the open elements around the article, up to one that holds all that is marked as such


def infer(pages: Sequence[str], template: Container[int] = frozenset()) -> Wrapper:
    """The wrapper of a few pages of one host; ``template`` has the hashes of its template's texts."""
    wrapper: list[Piece] | None = None
    for page in pages:
        parts = [Piece("#", _plain(t.text)) if t.kind == "text" else Piece(f"<{'/' * (t.kind == 'close')}{t.name}>") for t in tokens(page) if t.kind != "text" or t.text.strip()]
        wrapper = fold(parts) if wrapper is None else align(wrapper, fold(parts))
    wrapper = wrapper or []
    held: Counter[str] = Counter()
    for known in (template, frozenset()):  # where the template has all text, all of it counts
        for page in pages:
            for around, text in _texts(page):
                if text.strip() and _hash(text) not in known:
                    for i in range(len(around) + 1):
                        if not i or around[i - 1].partition(".")[0] in _HOLDERS:
                            held["/".join(around[:i])] += len(text)
        if held:
            break
    inner = max((k for k, v in held.items() if v >= HELD * held[""]), key=lambda k: (len(k.split("/")), k), default="")
    steps = inner.split("/")
    inner = "/".join(steps[: next((i for i, step in enumerate(steps) if step.partition(".")[0] == "article"), None)])
    expression = "".join((p.name if p.text is None else html.escape(p.text)) + "?" * p.optional for p in wrapper)
    return Wrapper(expression, inner)


def _plain(text: str) -> str:
    return " ".join(html.unescape(text).split())


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(_plain(text).encode("utf-8", "surrogatepass")) - (1 << 63)


def _texts(page: str, breaks: list[int] | None = None) -> Iterator[tuple[list[str], str]]:
    """Texts outside of menus and the like, each with the names of its open elements.

    ``breaks[0]`` counts the blocks begun so far.
    """
    around: list[str] = []
    left_out = 0  # depth of the outermost element that is left out
    for t in tokens(page):
        if t.kind == "text":
            if not left_out:
                yield around, t.text
            continue
        name = t.name.partition(".")[0]
        if breaks is not None and name not in _INLINE:
            breaks[0] += 1
        if t.kind == "open":
            if name in _SPACED and not left_out:
                yield around, " "
            if name in _VOID:
                continue
            if name not in _INLINE:  # a new block ends an open paragraph, and what is open in it
                last = next((i for i in range(len(around) - 1, -1, -1) if around[i].partition(".")[0] not in _INLINE), -1)
                if last >= 0 and around[last].partition(".")[0] == "p":
                    del around[last:]
            around.append(t.name)
            inside = any(a.partition(".")[0] in ("article", "main") for a in around[:-1])
            if not left_out and (t.other or name == "header" and not inside):
                left_out = len(around)
        else:
            at = next((i for i in range(len(around) - 1, -1, -1) if around[i].partition(".")[0] == name), None)
            if at is not None:
                del around[at:]
        if len(around) < left_out:
            left_out = 0


def main_text(page: str | None, article: str = "") -> str:
    """The article's blocks, one a line, white space within them as one space."""
    counter = [0]
    inner: list[tuple[int, str]] = []
    marked: list[tuple[int, str]] = []
    both: list[tuple[int, str]] = []
    every: list[tuple[int, str]] = []
    path = article.split("/") if article else []
    for around, text in _texts(page or "", counter):
        row = (counter[0], text)
        every.append(row)
        is_inner = around[: len(path)] == path
        is_marked = any(a.partition(".")[0] == "article" for a in around)
        if is_inner:
            inner.append(row)
        if is_marked:
            marked.append(row)
        if is_inner and is_marked:
            both.append(row)
    for rows in (both, inner, marked, every):
        blocks: dict[int, list[str]] = {}
        for block, text in rows:
            blocks.setdefault(block, []).append(text)
        lines = [line for parts in blocks.values() if (line := _plain("".join(parts)))]
        if lines:
            return "\n".join(lines)
    return ""


def host(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(F.lower(url), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//([^/:?#]*)", 1), F.lit(""))


def template_texts(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host`` and ``template``, the hashes of the texts on more than half of its pages (and on two at least)."""

    def run(page: pa.Array) -> pa.Array:
        return pa.array((list({_hash(text) for _, text in _texts(p.as_py()) if text.strip()}) for p in page), pa.list_(pa.int64()))

    run.__annotations__ = dict.fromkeys(("page", "return"), pa.Array)
    rows = pages.where(F.col(html_col).isNotNull()).select(host(F.col(url_col)).alias("host"), F.col(html_col).alias("page"))
    # The null that each page adds counts the pages of its host.
    texts = rows.select("host", F.explode(F.array_append(F.arrow_udf(run, "array<long>").asNondeterministic()("page"), F.lit(None).cast("long"))).alias("text"))
    counts = materialize(texts.groupBy("host", "text").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    every, _ = bounded(counts.where("text is null").select("host", F.col("n").alias("pages")))
    return counts.where("text is not null").join(every, "host").where("2 * n > pages").groupBy("host").agg(F.collect_list("text").alias("template"))


def wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host``, ``expression`` and ``article`` of every host, from at most SAMPLED pages each and its template's texts."""
    rows = pages.select(host(F.col(url_col)).alias("host"), F.col(html_col).alias("page"), F.xxhash64(html_col).alias("order")).where("page is not null")
    # Hash parts, not a ranking: each task sends at most one page a host and part.
    few = rows.groupBy("host", F.pmod("order", F.lit(SAMPLED)).alias("part")).agg(F.min_by("page", "order").alias("page"))
    few = few.join(template_texts(pages, url_col, html_col), "host", "left")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        template = group["template"].iloc[0]
        found = infer(sorted(group["page"]), frozenset() if template is None else frozenset(template.tolist()))
        return pd.DataFrame([{"host": group["host"].iloc[0], **found._asdict()}])

    return few.select("host", "page", "template").groupBy("host").applyInPandas(learn, "host string, expression string, article string")


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each page in ``out_col``."""

    def run(page: pa.Array, article: pa.Array) -> pa.Array:
        return pa.array((main_text(page[i].as_py(), article[i].as_py() or "") for i in range(len(page))), pa.string())

    run.__annotations__ = dict.fromkeys(("page", "article", "return"), pa.Array)
    known, _ = bounded(materialize(wrappers(pages, url_col, html_col).select(F.col("host").alias("_host"), F.col("article").alias("_article"))))
    joined = pages.join(known, host(pages[url_col]) == known["_host"], "left")
    text = F.arrow_udf(run, "string").asNondeterministic()(pages[html_col], "_article")
    return joined.select(*[pages[c] for c in pages.columns if c != out_col], text.alias(out_col))
