"""The main text of web pages, without menus, notices, adverts, comments and other surroundings.

A page is cut into leaf blocks: stretches of text with no block element inside.  Each is
described by the elements it stands in, by telling words in their class, id and role, and by
its own length, links and punctuation.  A linear-chain conditional random field labels the
blocks as main text or not, from these features and from the neighbours' labels; Viterbi
decoding finds the most probable labels of the whole page.

The model learns from pages that mark their main text themselves, by ``article`` or ``main``.
As others don't, the learner also sees these pages' blocks in other common surroundings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm import crf
from reelhouse.llm.texts import portions, sample_texts

OTHER, MAIN = 0, 1
LEVELS = 8  # each measure of a block is told to the model as one of so many levels
MEASURES = 5

#: Elements that say something about the text in them.
ELEMENTS = ("article", "main", "section", "nav", "aside", "header", "footer", "form", "ul", "ol", "table", "figure", "h1", "h2", "p", "a", "button", "dialog", "address")
#: Words in class, id and role attributes, by what they speak for.
CUES = {
    "text": "article content post entry story main body text",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs toolbar pagination pager",
    "side": "sidebar aside widget related recommended trending popular complementary",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup paywall",
    "comment": "comment comments disqus reply replies respond discussion",
    "edge": "footer header masthead copyright legal contentinfo",
    "search": "form search login",
    "share": "share sharing social",
}
#: Surroundings of main text and of other text, as elements and cues.
MAIN_PLACES = (
    "article p", "main p", "text p", "section p", "p", "article text p", "main article section p", "text", "article h1", "h1",
    "", "", "article h2", "text h2", "article ol p", "article table", "article figure", "text table",
)
OTHER_PLACES = (
    "nav ul a", "menu ul a", "ul a", "header", "header a", "footer", "footer p", "edge", "edge p", "aside", "aside p", "side", "side ul a",
    "advert", "advert p", "form", "form p", "search", "address", "notice", "notice p", "dialog p", "comment", "comment p", "comment ul p", "share a", "button",
    "main aside p", "main advert", "main comment p", "main nav a", "article aside p", "article advert p", "article comment p",
    "article comment text p", "article form", "article notice p", "article footer p", "article header", "article share a", "section comment p",
)

_NUMBERS = {name: 1 + i for i, name in enumerate([*ELEMENTS, *(f"cue {cue}" for cue in CUES)])}
_CUE_OF = {word: _NUMBERS[f"cue {cue}"] for cue, words in CUES.items() for word in words.split()}
N_FEATURES = 1 + len(_NUMBERS) + MEASURES * LEVELS
NOT_MAIN = frozenset(_NUMBERS[name] for name in ("nav", "aside", "header", "footer", "form", "dialog", "button")) | frozenset(_CUE_OF.values()) - {_NUMBERS["cue text"]}

#: Elements inside a line of text; all others but these end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text of the page.
HIDDEN = frozenset("script style title textarea template noscript iframe svg object select".split())

#: A comment, declaration or tag.  One that never ends takes in the rest of the page.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*|'[^']*|[^\s"'>]+)""", re.IGNORECASE)
_LETTERS = re.compile("[a-z]+")


class Block(NamedTuple):
    text: str
    places: frozenset[int]  # feature numbers of what the block stands in
    linked: int  # characters in links
    marked: bool | None  # whether the page marks it as main text; None where no mark is near


class _Place(NamedTuple):
    features: frozenset[int]
    marked: bool | None


def _entered(place: _Place, name: str, attributes: str) -> _Place:
    own = {_NUMBERS[name]} if name in _NUMBERS else set()
    if attributes and (named := _NAMES.findall(attributes)):
        own |= {_CUE_OF[word] for word in _LETTERS.findall(" ".join(named).lower()) if word in _CUE_OF}
    marked = place.marked
    if name in ("article", "main"):
        marked = marked is not False
    if own & NOT_MAIN:
        marked = False
    return place if own <= place.features and marked == place.marked else _Place(place.features | own, marked)


def blocks_of(html: str | None) -> list[Block]:
    """A page's leaf blocks with text, white space in them being one space each."""
    html = html or ""
    found: list[Block] = []
    parts: list[str] = []
    linked = at = 0
    place = _Place(frozenset(), None)
    inside: list[tuple[str, _Place]] = []  # open elements, and where each of them stands
    opened: Counter[str] = Counter()

    def take(upto: int) -> None:
        nonlocal linked
        if upto > at:
            parts.append(unescape(html[at:upto]))
            linked += len(parts[-1]) if opened["a"] else 0

    def end_block() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            found.append(Block(text, place.features, linked, place.marked))
        parts.clear()
        linked = 0

    while tag := _MARKUP.search(html, at):
        take(tag.start())
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name and name not in INLINE:
            end_block()
        if not name or name in VOID:
            continue
        if tag["end"]:
            while opened[name]:
                last, place = inside.pop()
                opened[last] -= 1
                if last == name:
                    break
        elif name in HIDDEN:
            closing = re.compile(f"</{name}(?![^\\s/>])", re.IGNORECASE).search(html, at)
            at = closing.start() if closing else len(html)
        else:
            inside.append((name, place))
            opened[name] += 1
            place = _entered(place, name, tag["rest"])
    take(len(html))
    end_block()
    return found


def _measures(block: Block) -> list[int]:
    """One feature number for each measure of a block's text."""
    text, size = block.text, len(block.text)
    levels = (
        size.bit_length() // 2,
        block.linked * (LEVELS - 1) // size,
        text.count(" ").bit_length(),
        2 * (text[-1] in ".!?:\"”»") + (text[0].isupper()),
        min(sum(map(text.count, "©|»·")), 3),
    )
    first = 1 + len(_NUMBERS)
    return [first + LEVELS * i + min(level, LEVELS - 1) for i, level in enumerate(levels)]


def _rows(steps: Sequence[Sequence[int]]) -> np.ndarray:
    """Lists of feature numbers as rows of equal length, filled with zeros."""
    sizes = np.array([len(step) for step in steps], dtype=np.int64)
    rows = np.zeros((len(steps), sizes.max(initial=1)), dtype=np.int64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = [number for step in steps for number in step]
    return rows


def fit_pages(pages: Sequence[str | None], layouts: int = 4) -> crf.ChainModel:
    """Learn from pages that mark their main text; each is also shown in so many made-up layouts."""
    numbers = _NUMBERS | {cue: _NUMBERS[f"cue {cue}"] for cue in CUES if cue not in _NUMBERS}
    places = [[[numbers[word] for word in place.split()] for place in group] for group in (OTHER_PLACES, MAIN_PLACES)]
    random = np.random.default_rng(0)
    # Surroundings alone teach what they mean where no page does.
    sequences = [[(place, label) for label in (OTHER, MAIN, OTHER) for place in [places[label][random.integers(len(places[label]))]] * 3] for _ in range(200)]
    for page in pages:
        blocks = blocks_of(page)
        if not any(block.marked for block in blocks):
            continue
        known = [(_measures(block), MAIN if block.marked else OTHER, block.places) for block in blocks]
        sequences.append([([*place, *own], label) for own, label, place in known])
        main = [own for own, label, _ in known if label]
        for _ in range(layouts):
            laid, before, place = [], None, []
            for own, label, _ in known:
                if label != before or random.random() < 0.1:
                    place = places[label][random.integers(len(places[label]))]
                before = label
                laid.append(([*place, *own], label))
            # Comments and notices read like main text, and may stand within or after it.
            place = places[OTHER][random.integers(len(places[OTHER]))]
            extra = [([*place, *own], OTHER) for own in main[: int(random.integers(1, 6))]]
            cut = int(random.integers(len(laid) + 1))
            sequences.append(laid[:cut] + extra + laid[cut:])
    lengths = np.array([len(own) for own in sequences], dtype=np.int64)
    steps = [step for own in sequences for step in own]
    gold = np.array([label for _, label in steps], dtype=np.int64)
    return crf.fit(_rows([features for features, _ in steps]), gold, lengths, N_FEATURES, 2, rounds=30, batch=64)


def learn_pages(pages: DataFrame, html: str = "html", sample: int = 300, longest: int = 100_000) -> crf.ChainModel:
    """Fit on up to ``sample`` different pages of at most ``longest`` characters, picked by their hash.

    Pages that mark no main text teach nothing; without any that do, the model goes by the surroundings alone.
    """
    marked = pages.where(F.col(html).rlike("(?i)<(article|main)[ >]"))
    return fit_pages(sample_texts(marked, html, sample, longest))


def main_text(pages: Sequence[str | None], model: crf.ChainModel) -> list[str]:
    """The main text of each page: its blocks in order, joined by a space; empty if there is none."""
    blocks = [blocks_of(page) for page in pages]
    lengths = np.array([len(own) for own in blocks], dtype=np.int64)
    if not lengths.sum():
        return [""] * len(blocks)
    rows = _rows([[*block.places, *_measures(block)] for own in blocks for block in own])
    label = crf.viterbi(crf.scores(model, rows), model.moves, lengths)
    ends = np.cumsum(lengths)
    return [
        " ".join(block.text for block, own in zip(page, label[end - len(page) : end]) if own == MAIN)
        for page, end in zip(blocks, ends)
    ]


def main_text_of(html: Column, model: crf.ChainModel) -> Column:
    """The main text of an HTML column; a null page, or one without main text, gives an empty text."""

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            pages = batch.tolist()
            yield pd.Series([text for part in portions(pages) for text in main_text(pages[part], model)], dtype=object)

    return extract.asNondeterministic()(html)  # keeps Spark from extracting twice
