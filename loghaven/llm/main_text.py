"""Main text of web pages by the distribution of text over lines.

A page is stripped of markup into lines, one per block element. Lines inside elements that by
their name, role or class never hold an article (menus, footers, adverts, forms, comments) count as
empty, and so do lines that are mostly links. Summed over a sliding window, the lengths of the
others surge where the article starts and dive where it ends. A text may dive for a while inside the
article, at a short list or an advert; only a menu between two different sections of the page
ends it. Every line from the first surge to the last dive that is not empty by these rules
is kept, however short it is.

A mark is only a hint. A form or a marked box that holds all the prose of a page is its frame, and
a box whose name only contains such a word, as "promo-box" does, counts if it is short or holds comments.

Lines in an ``<article>`` or ``<main>`` weigh more, but do not decide alone: such elements may also mark
teasers beside the text. A section that surges is kept to its ends.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghaven.llm.wordhash import blocks

#: Lines of a window, and the characters in a window at which text surges.
WINDOW, SURGE = 3, 80
#: Share of linked characters from which a line belongs to a menu.
LINKED = 0.6
#: Weight of a character in an article or main element; elsewhere it is 1.
MARKED_WEIGHT = 2

#: A comment, a tag (slash, name, attributes, end) or a declaration. A tag ends at the first ``>`` outside
#: quotes, or at the first of all where quotes do not match. Nothing is retried, so time grows with the page only.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?=>)|[^>]*+)(>?)|<[!?][^>]*+>?", re.S)
#: Name and value of an attribute; the value is in one of three groups.
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++)))?""")
#: Elements whose content is not shown as text.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "xmp"}
#: Elements that hold page furniture. A header counts only outside an article.
_FURNITURE = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "select", "head"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
           "tt", "u", "var", "wbr"}
#: Elements that divide a page into sections.
_SECTIONS = {"article", "main", "section", "div", "td"}
#: Classes, ids and roles that mark page furniture, with "-" for "_". Only the whole name counts: "related" marks
#: a list of other pages, but "related-work" may be a chapter.
_MARKED = set("""
    ad ads advert adverts advertisement advertisements advertising ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle
    banner site-banner breadcrumb breadcrumbs comment comments comment-list commentlist comments-area comment-section comment-respond
    disqus disqus-thread cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice consent consent-banner copyright
    footer site-footer page-footer footer-nav footer-menu footer-links masthead site-header page-header menu main-menu menu-bar menubar
    nav-menu nav navbar nav-bar navigation main-nav site-nav main-navigation site-navigation post-navigation newsletter newsletter-signup
    notice popup modal promo promoted promotion related related-articles related-posts related-stories related-links replies
    share sharing share-bar share-buttons share-links social-share sharedaddy sidebar side-bar left-sidebar right-sidebar sidebar-left
    sidebar-right social social-buttons social-icons social-links social-media sponsor sponsored sponsored-content subscribe
    subscribe-form toolbar widget widget-area complementary contentinfo search search-bar search-box search-form alert
""".split())
#: Parts of names that mark comments, and those that mark a notice or an advert if the box is short.
_COMMENTS = {"comment", "comments", "respond", "replies", "disqus"}
_NOTICES = {"ad", "ads", "advert", "adverts", "consent", "cookie", "cookies", "gdpr", "newsletter", "popup", "promo", "sponsor", "sponsored"}
#: Parts that turn a name into a statement about something else, as in "has-comments".
_STATES = {"closed", "has", "hide", "is", "no", "non", "not", "open", "show", "with", "without"}
_BOXES = {"div", "section", "ul", "ol", "li", "table"}
#: Characters up to which a box is short, those that make a line a sentence, and those of a page's prose.
NOTICE, SENTENCE, PROSE = 400, 40, 240
#: What the mark of an element means: always furniture, furniture unless it frames the page, or furniture if short.
_ALWAYS, _UNLESS_FRAME, _IF_SHORT = 1, 2, 3
_SPACE = re.compile(r"\s+")


def _mark(name: str, attributes: str, in_article: bool) -> int:
    """What marks an element as furniture, 0 for nothing."""
    if name in _FURNITURE or name == "header" and not in_article:
        return _UNLESS_FRAME if name == "form" else _ALWAYS
    if not attributes or name in ("html", "body", "article", "main"):
        return 0
    # The first of repeated attributes counts.
    values = {key.lower(): a or b or c for key, a, b, c in reversed(_ATTRIBUTE.findall(attributes))}
    if "hidden" in values or values.get("aria-hidden", "").lower() == "true":
        return _ALWAYS
    mark = 0
    for word in (word for key in ("class", "id", "role") if key in values for word in values[key].lower().replace("_", "-").split()):
        parts = set(word.split("-"))
        if word in _MARKED:
            return _ALWAYS if parts & (_COMMENTS | _NOTICES) else _UNLESS_FRAME
        if name in _BOXES and not parts & _STATES:
            if parts & _COMMENTS:
                return _ALWAYS
            mark = _IF_SHORT if parts & _NOTICES else mark
    return mark


def _furniture(lines: list[tuple], marks: list[tuple[int, int]]) -> list[bool]:
    """Whether each mark holds. ``marks`` has the meaning and the surrounding mark of each, outer ones first."""
    own, total = [0] * len(marks), [0] * len(marks)
    for text, linked, mark, _, _ in lines:
        total[mark] += len(text)
        own[mark] += len(text) if len(text) >= SENTENCE and linked <= LINKED * len(text) else 0
    for mark in range(len(marks) - 1, 0, -1):
        total[marks[mark][1]] += total[mark]
    holds, prose = [False], own[0]
    for mark, (meaning, around) in enumerate(marks[1:], 1):
        frame = meaning == _UNLESS_FRAME and prose < SURGE and own[mark] >= PROSE
        free = not holds[around] and (frame or meaning == _IF_SHORT and total[mark] > NOTICE)
        prose += own[mark] if free else 0
        holds.append(not free)
    return holds


def page_lines(page: str) -> list[tuple[str, int, bool, bool, int]]:
    """``(text, linked characters, furniture, in article, section)`` for each block of the page with text. An
    article is one section with all that it holds; elsewhere the innermost one counts."""
    lines, parts, linked = [], [], 0
    stack: list[tuple[str, int, int, int]] = []  # open elements, what marks each, and the mark and section around it
    marks = [(0, 0)]  # each with the one around it
    named: Counter[str] = Counter()  # how many of them have each name
    mark = article = anchors = breaks = muted = section = sections = 0
    at, end = 0, len(page)

    def flush() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", entities.unescape("".join(parts))).strip()
        if text:
            lines.append((text, linked, mark, article > 0, section))
        parts.clear()
        linked = 0

    def leave() -> None:
        nonlocal mark, article, muted, section
        opened, odd, mark, section = stack.pop()
        named[opened] -= 1
        muted -= odd > 0 and opened in _INLINE
        article -= opened in ("article", "main")

    while at < end:
        token = _TOKEN.search(page, at)
        if token and token[2] and not token[4]:
            token = None  # no tag ends after this, so the rest is text
        text = page[at:token.start() if token else end]
        if text and not muted:  # an inline advert is left out of its line
            parts.append(text)
            linked += len(text) if anchors else 0
            breaks = breaks if text.isspace() else 0
        if token is None:
            break
        at, name = token.end(), (token[2] or "").lower()
        if not name:
            continue
        if token[1]:
            if name == "a":
                anchors = max(anchors - 1, 0)
            if name not in _INLINE:
                flush()
            if named[name]:
                while stack[-1][0] != name:
                    leave()
                leave()
            continue
        if name in _RAW:
            if not token[3].endswith("/"):
                close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = close.end() if close else end
            continue
        if name == "br":
            parts.append(" ")
            breaks += 1
            if breaks == 2:  # an empty line ends a paragraph
                flush()
            continue
        if name not in _INLINE:
            flush()
        if name == "a":
            anchors += 1
        elif name == "p":
            # A paragraph cannot hold another; the end tag is optional.
            while stack and stack[-1][0] in ("p", *_INLINE):
                leave()
        elif name in ("li", "tr", "td", "th", "dt", "dd", "option") and stack and stack[-1][0] == name:
            leave()
        if name not in _VOID and not token[3].endswith("/"):
            odd = _mark(name, token[3], article > 0)
            stack.append((name, odd, mark, section))
            if name in _SECTIONS and not article:
                section = sections = sections + 1
            named[name] += 1
            muted += odd > 0 and name in _INLINE
            if odd:
                marks.append((odd, mark))
                mark = len(marks) - 1
            article += name in ("article", "main")
    flush()
    holds = _furniture(lines, marks)
    return [(text, linked, holds[mark], inside, section) for text, linked, mark, inside, section in lines]


def _surges(weight: np.ndarray, menu: np.ndarray, section: np.ndarray) -> list[tuple[int, int]]:
    """First and last line of each text that surges, joined across dives unless a menu parts two sections there."""
    sums = np.convolve(weight, np.ones(WINDOW, dtype=np.int64))  # sums[i]: lines i - WINDOW + 1 to i
    high = sums >= min(SURGE, sums.max())
    edges = np.flatnonzero(np.diff(np.concatenate([[False], high, [False]])))
    spans, dive, before = [], 0, set()
    for a, b in zip(edges[::2], edges[1::2], strict=True):
        first, last = max(a - WINDOW + 1, 0), min(b - 1, len(weight) - 1)
        here = set(section[first:last + 1][weight[first:last + 1] > 0].tolist())
        if spans and (menu[max(dive - WINDOW + 1, 0):a].sum() <= WINDOW or here & before):
            spans[-1], before = (spans[-1][0], last), here | before
        else:
            spans.append((first, last))
            before = here
        dive = b
    return spans


def main_text(page: str) -> str:
    """The page's article, one line per block."""
    lines = page_lines(page)
    if not lines:
        return ""
    texts, linked, odd, inside, section = zip(*lines, strict=True)
    odd, inside, section = np.array(odd), np.array(inside), np.array(section)
    length, linked = np.where(odd, 0, [len(t) for t in texts]), np.where(odd, 0, linked)
    # In an article that is text as a whole, linked lines are text too.
    prose = np.bincount(section, linked) <= LINKED * np.bincount(section, length)
    menu = (linked > LINKED * length) & ~(inside & prose[section])
    if not length[~menu].any():
        menu &= ~inside  # nothing but links: those of an article are its text
    length[menu] = 0
    if not length.any():
        return ""
    weight = length * np.where(inside, MARKED_WEIGHT, 1)
    first, last = max(_surges(weight, menu, section), key=lambda s: int(weight[s[0]:s[1] + 1].sum()))
    # A window reaches over the border of an article; a little text beyond it belongs to something else.
    span = np.arange(first, last + 1)
    span = span[length[span] > 0]
    ours = span[inside[span] == (weight[span][inside[span]].sum() * 2 >= weight[span].sum())]
    if length[span[span < ours[0]]].sum() < SURGE:
        span = span[span >= ours[0]]
    if length[span[span > ours[-1]]].sum() < SURGE:
        span = span[span <= ours[-1]]
    amount = np.bincount(section[span], length[span])
    whole = np.isin(section, np.flatnonzero(amount >= min(SURGE, amount.max()))) & (section > 0)
    span = np.append(span, np.flatnonzero(whole))
    return "\n".join(texts[i] for i in range(span.min(), span.max() + 1) if length[i])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``).

    Character references are decoded, white space inside a block is one space, and blocks are joined
    by one newline. A null or empty page, or one without an article, gives an empty text.
    Rows may repeat; other columns are not read, and an empty table gives an empty result.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html"):
            texts = [main_text(x or "") for x in block.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [block.column("page_id"), block.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.col("html").cast("string").alias("html")).mapInArrow(
        extracted, "page_id bigint, url string, text string, n_chars bigint")
