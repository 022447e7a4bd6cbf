"""The main text of web pages: a linear-chain conditional random field over the leaf blocks of the page tree.

A leaf block is text without block-level markup inside. Its features are the tags and the class, id and role
words of all elements around it, how much of the page these hold, its own element, and its length, links and
punctuation. Labels come from
example pages that are put together here from common layouts, each block known to be main text or not.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.chains import Chain, decode_scores, fit
from larder.llm.shared import table

#: Length of the feature table.
TABLE = 2**14
#: Example pages to learn from.
EXAMPLES = 1500

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|template|noscript|iframe|textarea|svg)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^'\">])*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: An element of the first kind ends an open one of the second, unless a third stands between.
ENDED_BY = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr"), "th": ("td th", "tr"), "option": ("option", "select")}


#: How names begin that say which other parts an element has or lacks.
HAVING = frozenset("has have no not with without hide show enable disable is".split())


class Element(NamedTuple):
    """An open element: its tag, the words of its class, id and role, and its number on the page."""

    tag: str
    names: tuple[str, ...]
    number: int


class Block(NamedTuple):
    """Text of a leaf block, the elements around it, and how much of it is links."""

    text: str
    around: list[Element]
    linked: int


def _close(stack: list, tags: str, walls: str) -> None:
    for i in reversed(range(len(stack))):
        if stack[i][0] in tags.split():
            del stack[i:]
            return
        if stack[i][0] in walls.split():
            return


@lru_cache(maxsize=10_000)
def _names(attributes: str) -> tuple[str, ...]:
    """Words of an element's class, id and role, without names such as `has-sidebar`, which are about other elements."""
    found = (re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()) for m in ATTRIBUTE.finditer(attributes) for name in m[1].strip("\"'").split())
    return tuple(word for words in found if words and words[0] not in HAVING for word in words)


def blocks(page: str) -> list[Block]:
    """Leaf blocks of a page in order, white space turned into single spaces; broken markup is taken as it comes."""
    out: list[Block] = []
    stack: list[Element] = []
    parts: list[str] = []
    linked, at, around = 0, 0, None

    def end() -> None:
        nonlocal linked, parts, around
        if text := " ".join("".join(parts).split()):
            out.append(Block(text, around or [], linked))
        parts, linked, around = [], 0, None

    for token in [*TOKEN.finditer(page), None]:
        if text := page[at : token.start() if token else len(page)]:
            parts.append(html.unescape(text))
            if text.strip():
                around = list(stack) if around is None else around
                linked += len(text) if any(e.tag == "a" for e in stack) else 0
        if not token:
            break
        at, tag = token.end(), (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end()
        elif tag == "br":
            parts.append(" ")
        if token[2]:
            _close(stack, tag, "" if tag not in INLINE else "p div li td th section article")
        elif tag not in VOID:
            if tag not in INLINE:
                _close(stack, "p", "div li td th section article aside main body table button")
            if tag in ENDED_BY:
                _close(stack, *ENDED_BY[tag])
            stack.append(Element(tag, _names(token[4]) if "=" in token[4] else (), at))
    end()
    return out


@lru_cache(maxsize=100_000)
def _index(name: str) -> int:
    return 1 + zlib.crc32(name.encode()) % (TABLE - 1)


def _indices(found: list[Block]) -> tuple[np.ndarray, np.ndarray]:
    """Feature indices of all blocks of a page in a row, and how many each block has.

    The same word says little on an element that holds most of the page (`has-sidebar` on a wrapper) and much on one
    that holds a part of it, so the two count as different features. Names around every block say nothing.
    """
    held: Counter[int] = Counter()
    for block in found:
        for element in block.around:
            held[element.number] += len(block.text)
    total = sum(len(block.text) for block in found)
    out, sizes = array("i"), []
    for block in found:
        size = len(block.text)
        names = [f"length {min(size.bit_length(), 9)}", f"links {round(4 * min(block.linked, size) / size)}", f"stop {block.text[-1] in '.!?…'}"]
        tags = [e.tag for e in block.around if e.tag not in INLINE]
        names += [f"in {tags[-1]}"] if tags else []
        told = [f"tag {tag}" for tag in tags]
        for element in block.around:
            if (share := held[element.number] / total) < 1:
                told += [f"{'wide' if share > 0.75 else 'name'} {n}" for n in element.names]
        names += dict.fromkeys(told)
        out.extend(map(_index, names))
        sizes.append(len(names))
    return np.array(out, np.int32), np.array(sizes, np.int64)


def features(pages: list[list[Block]]) -> np.ndarray:
    """Feature indices of the blocks of all pages, a row for each, as wide as the block with most features needs."""
    own = [_indices(found) for found in pages]
    index, sizes = (np.concatenate(x) for x in zip(*own, strict=True))
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int32)
    out[np.arange(out.shape[1]) < sizes[:, None]] = index
    return out


def _scores(chain: Chain, found: list[Block]) -> np.ndarray:
    """Summed weights of each block's features for every tag."""
    index, sizes = _indices(found)
    block = np.repeat(np.arange(len(found)), sizes)
    return np.stack([np.bincount(block, weight[index], len(found)) for weight in chain.emit.T], 1)


#: Names that web pages give to their parts.
MAIN_NAMES = "article content post entry story main text body page-content post-body entry-content article-body article__body story-text prose copy markdown rich-text".split()
OTHER_NAMES = (
    "nav menu navbar navigation breadcrumb header top masthead banner footer bottom copyright legal sidebar side aside widget related recommended "
    "ad ads advert advertisement sponsored promo cookie cookies consent gdpr notice alert popup modal overlay login signup search subscribe newsletter "
    "discussion share sharing social tags meta byline author-box pagination pager skip toolbar toc teaser more popular trending links categories"
).split()
COMMENT_NAMES = "comments comment comment-list comments-area comment-thread responses replies reply discussion disqus feedback reader-comments user-comments".split()
#: Names without a meaning for the text inside.
PLAIN_NAMES = "container wrapper wrap inner row col grid box site page layout block section group view root app region js clearfix single template default".split()


def example_page(rng: random.Random) -> str:
    """A page in a common layout; main text begins with +, all other text with -."""
    chance = lambda share: rng.random() < share
    words = lambda low, high: " ".join("lorem" for _ in range(int(low * (1 + high / low) ** rng.random())))
    named = lambda *names: f' {rng.choice(["class", "class", "id"])}="{" ".join(names)}"' if names else ""
    having = lambda: [f"{rng.choice(["sticky", "fixed", "left", "right"])}-{rng.choice([*OTHER_NAMES, *COMMENT_NAMES])}" for _ in range(rng.randint(0, 3))]
    plain = lambda: rng.sample(PLAIN_NAMES, rng.randint(0, 2))
    sentence = lambda sign, most: f"{sign}{words(1, most)}{rng.choice(['.', '.', '', '!'])}"

    def other() -> str:
        tag = rng.choice(["nav", "header", "footer", "aside", "form", "div", "div", "div", "section", "ul"])
        bare = tag in ("nav", "header", "footer", "aside", "form") and chance(0.6)
        links = "".join(f"<li><a>-{words(1, 6)}</a></li>" for _ in range(rng.randint(2, 5)))
        inner = {"ul": links, "form": f"<label>-{words(1, 4)}</label><button>-go</button>"}
        text = sentence("-", 40)
        body = inner.get(tag) or rng.choice([text, f"<p>{text}</p>", f"<h3>-{words(1, 4)}</h3><p>{text}</p>", f"<ul>{links}</ul>", f"<a>-{words(1, 6)}</a>"])
        body = f"<div{named(*plain())}>{body}</div>" if chance(0.3) else body
        return f"<{tag}{'' if bare else named(rng.choice(OTHER_NAMES), *plain())}>{body}</{tag}>"

    def comment() -> str:
        who = rng.choice([f"<footer><b>-{words(1, 2)}</b></footer>", f"<div class=comment-author>-{words(1, 3)}</div>", f"<h4>-{words(1, 3)}</h4>", ""])
        said = "".join(f"<p>{sentence('-', 60)}</p>" for _ in range(rng.randint(1, 3)))
        said = f"<div class={rng.choice(['comment-content', 'comment-body', 'content', 'text', 'body'])}>{said}</div>" if chance(0.6) else said
        tag = rng.choice(["article", "article", "div", "section"])
        return f"<{tag}{named(rng.choice(['comment-body', 'comment', 'reply', 'comment-item'])) if chance(0.7) else ''}>{who}{said}</{tag}>"

    def comments() -> str:
        all_ = [comment() for _ in range(rng.randint(1, 5))]
        listed = "<ol>" + "".join(f"<li>{c}</li>" for c in all_) + "</ol>" if chance(0.5) else "".join(all_)
        tag = rng.choice(["div", "div", "section", "aside"])
        return f"<{tag}{named(rng.choice(COMMENT_NAMES), *plain())}>{rng.choice(['', f'<h2>-{words(1, 4)}</h2>'])}{listed}{rng.choice(['', other()])}</{tag}>"

    def main() -> str:
        kind = rng.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", "figcaption", "div"])
        text = f"+{words(1, 4 if kind == 'h2' else 80)}{rng.choice(['.', '.', ''])}"
        return {"li": f"<ul><li>{text}</li><li>{text}</li></ul>", "td": f"<table><tr><td>{text}</td></tr></table>"}.get(kind, f"<{kind}>{text}</{kind}>")

    text = "".join(main() for _ in range(rng.randint(1, 8)))
    text = f"<div{named(rng.choice(MAIN_NAMES), *plain())}>{text}</div>" if chance(0.4) else text
    inside = [f"<h1>+{words(1, 8)}</h1>"] * rng.randint(0, 1) + [text]
    for _ in range(rng.choice([0, 0, 1, 2])):
        inside.insert(rng.randint(1, len(inside)), other())
    inside += [comments()] if chance(0.2) else []
    tag = rng.choice(["article", "article", "main", "div", "section"])
    body = f"<{tag}{named(rng.choice(MAIN_NAMES), *plain()) if tag in ('div', 'section') or chance(0.3) else ''}>{''.join(inside)}</{tag}>"
    body += comments() if chance(0.3) else ""
    beside = lambda: "".join(other() for _ in range(rng.randint(0, 2)))
    if chance(0.05):
        body = f"<table><tr><td{named(rng.choice(OTHER_NAMES))}>{other()}</td><td>{body}</td></tr></table>"
    elif chance(0.9):
        body = beside() + body + beside()
    for _ in range(rng.randint(0, 4)):
        body = f"<{rng.choice(['div', 'div', 'main'])}{named(*plain())}>{body}</div>"
    body = body if chance(0.1) else other() + beside() + body + other() + beside()
    return f"<html><body{named(*plain(), *having()) if chance(0.5) else ''}>{body}</body></html>"


def train(examples: int = EXAMPLES, seed: int = 1) -> Chain:
    """Learn from example pages."""
    rng = random.Random(seed)
    pages = [blocks(example_page(rng)) for _ in range(examples)]
    tags = np.array([b.text[0] == "+" for page in pages for b in page], np.int64)
    return fit(features(pages), tags, np.cumsum([0, *map(len, pages)]), TABLE, 2, rounds=120, decay=3e-4)


def page_texts(pages: DataFrame, chain: Chain) -> DataFrame:
    """The main text of every row of `pages`: page_id, url, text.

    Reads page_id, url and html; other columns do not matter. Blocks of main text are joined by one line
    feed. A null or empty page, or one without main text, gives an empty text. Repeated rows give equal rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(page.as_py() or "") for page in batch.column("html")]
            first = np.cumsum([0, *map(len, found)])
            tags = decode_scores(chain, np.concatenate([np.zeros((0, 2)), *(_scores(chain, own) for own in found)]), first)
            texts = ["\n".join(b.text for b, tag in zip(own, tags[a:], strict=False) if tag) for own, a in zip(found, first[:-1], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html").mapInArrow(extract, "page_id long, url string, text string")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the `pages` table and its length in characters."""
    return page_texts(table(spark, folder, "pages"), train()).withColumn("n_chars", F.length("text").cast("long"))
