"""Main text of web pages, found by deducing each host's page template.

Pages of a host come from one template. A page's tokens are its blocks of text, its sections and
the whole text of each section, every one in its place: the same words elsewhere are another token.
Tokens that share their occurrence vector, how often each of the host's pages has them, form an
equivalence class, and the classes that most distinct pages have make the template. Tokens that
every page has once, always in the same order, part the page into slots, in which the other classes
nest. A token that a page repeats has a role of its own in every slot: as part of the template it goes,
but where only few pages have it, it is text. A page's main text is what the slots hold, without menus,
adverts and the like.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripclock.llm.url_rules import host_of
from tripclock.plans.workspace import stored

#: Elements whose content is never text of the page.
HIDDEN = "script|style|title|template|noscript|iframe|svg|object|canvas|textarea|select|button"
#: Elements around a page's text; all others are white space or markup inside it.
SECTIONS = frozenset(
    "html head body main article section div nav header footer aside form dialog menu table tr td ul ol dl figure".split()
)
#: Elements that begin and end a block of text.
BLOCKS = SECTIONS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre hr th tbody thead tfoot caption figcaption address fieldset details summary".split()
)
#: Elements that articles themselves use for nothing but layout, unlike lists and tables.
CONTAINERS = frozenset(("div", "section"))
#: Elements outside the main text by name.
OUTSIDE = frozenset("head nav footer aside dialog menu".split())
#: Words in the class, id or role of a section that tell that it is no part of an article, even inside one.
NEVER_TEXT_WORDS = frozenset(
    "ad ads advert adverts advertisement banner sponsored promo promotion cookie cookies consent notice notices popup modal "
    "newsletter subscribe signup login comment comments reply replies respond disqus".split()
)
#: Words that hint so, but inside an article only if the host's template has the section.
OUTSIDE_WORDS = NEVER_TEXT_WORDS | frozenset(
    "alert sidebar menu nav navbar navigation breadcrumb breadcrumbs footer discussion share sharing social related "
    "recommended widget".split()
)
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg(?=[\s/])[^>]*/>|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)"
    r"""((?:[^<>"']|"[^"]*"|'[^']*')*+|[^>]*+)>|<[!?][^>]*>|([^<]++|<)""",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
#: A space, or a letter of a script that is written without spaces.
_PHRASE = re.compile("[ \u0e00-\u0eff\u2e80-\U0010ffff]")


@dataclass(slots=True, eq=False)
class Section:
    """An element around text, and what speaks for and against its being outside the main text."""

    name: str
    around: Section | None
    place: int  # hash of the names and classes from the top of the page
    hint: str  # "name", "never", "words", "header" or none
    article: bool  # is an article or main element that is not itself named like a comment or advert
    in_article: bool
    in_main: bool
    holds_article: bool = False
    holds_title: bool = False
    text: int = 0  # hash of its own blocks of text
    chars: int = 0
    outside: bool = False
    doubted: bool = False  # outside if the host's template has it


def _signed_hash(text: str) -> int:
    value = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))
    return value - (1 << 64) if value >> 63 else value


def _section(name: str, attributes: str, around: Section | None) -> Section:
    named = {a.lower(): (b or c or d or "").lower() for a, b, c, d in _NAMED.findall(attributes)}
    # The classes of a whole article often tell of its comments or adverts, such as comments-open.
    words = set(" ".join(named.values()).split() if name == "article" else _WORD.findall(" ".join(named.values())))
    never = name == "form" or not words.isdisjoint(NEVER_TEXT_WORDS)
    hinted = never or not words.isdisjoint(OUTSIDE_WORDS)
    header = name == "header" or "header" in words
    hint = "name" if name in OUTSIDE else "never" if never else "words" if hinted else "header" if header else ""
    kept = name in ("html", "body", "main")
    place = f"{around.place if around else 0}>{name}.{' '.join(named.get('class', '').split()[:1])}"
    return Section(
        name,
        around,
        _signed_hash(place),
        "" if kept else hint,
        name in ("article", "main") and not hinted,
        around is not None and (around.in_article or around.name == "article"),
        around is not None and (around.in_main or around.name in ("article", "main")),
    )


def _parsed(page: str) -> tuple[list[Section], list[tuple[Section | None, str]]]:
    """The page's sections, outer ones first, and its blocks of text in order, each with its section."""
    sections: list[Section] = []
    blocks: list[tuple[Section | None, str]] = []
    path: list[Section] = []
    held: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            blocks.append((path[-1] if path else None, text))

    for m in _TOKEN.finditer(page):
        closing, name, attributes, text = m[2], m[3], m[4], m[5]
        if text:
            held.append(text)
            continue
        name = (name or "").lower()
        if name == "br":
            held.append(" ")
        if name not in BLOCKS:
            continue
        end_block()
        if name == "h1" and path:
            path[-1].holds_title = True
        if name not in SECTIONS:
            continue
        if closing:
            depth = next((i for i in reversed(range(len(path))) if path[i].name == name), None)
            if depth is not None:
                del path[depth:]
        elif not (attributes or "").endswith("/") or name in ("td", "tr"):
            path.append(_section(name, attributes or "", path[-1] if path else None))
            sections.append(path[-1])
    end_block()
    return sections, blocks


def text_blocks(page: str) -> Iterator[tuple[Section | None, int, str]]:
    """Section, token and text of the page's blocks in order, without those in sections outside the main text.

    A section named like an advert or a menu stays if it holds an article, or most text of a page without
    one. Inside an article some such sections are only doubted: they go if the host's template has them.
    """
    sections, blocks = _parsed(page)
    for section, text in blocks:
        if section:
            section.chars += len(text)
            section.text = _signed_hash(f"{section.text}|{text}")
    for section in reversed(sections):
        if around := section.around:
            around.chars += section.chars
            around.holds_article |= section.holds_article or section.article
            around.holds_title |= section.holds_title
    most = sum(len(text) for _, text in blocks) / 2
    has_article = any(s.article for s in sections)
    for s in sections:
        outside = bool(s.hint) and not s.holds_article
        if s.hint != "name" and not has_article and s.chars > most:
            outside = False
        if s.hint == "words" and s.in_article:
            s.doubted, outside = outside, False
        if s.hint == "header" and (s.in_main or s.holds_title):
            outside = False
        s.outside = outside or s.around is not None and s.around.outside
    for section, text in blocks:
        if section is None or not section.outside:
            yield section, _signed_hash(f"{section.place if section else 0}|{text}"), text


def _whole(section: Section) -> int:
    """The token of a section's own text as a whole."""
    return _signed_hash(f"{section.place}={section.text}")


def _tells(text: str) -> bool:
    """Whether a repeated block tells of a template by itself: single words are often headings that articles share."""
    return _PHRASE.search(text) is not None or text.lower() in OUTSIDE_WORDS


def _begun(blocks: list[tuple[Section | None, int, str]]) -> Iterator[list[int]]:
    """The tokens that begin with each block: its section, the section's whole text, and the block itself."""
    seen: set[int] = set()
    for section, token, text in blocks:
        begun = []
        if section and id(section) not in seen:
            seen.add(id(section))
            begun = [section.place, _whole(section)] if section.name in CONTAINERS else [section.place]
        yield [*begun, token] if _tells(text) else begun


def _tokens(page: str) -> dict:
    """The page's tokens in order, how often it has each, and a hash of its text that is equal for copies of a page."""
    blocks = list(text_blocks(page))
    sequence = [0, *(token for begun in _begun(blocks) for token in begun)]
    return {
        "page": _signed_hash("\n".join(text for _, _, text in blocks)),
        "sequence": sequence,
        "tokens": [{"token": token, "times": times} for token, times in Counter(sequence).items()],
    }


def _orders(sequence: list[int], shared: Collection[int]) -> list[dict]:
    """Each ``shared`` token of a page with a hash of the shared tokens before it, whatever their order."""
    before, found = 0, []
    for token in sequence:
        if token in shared:
            found.append({"token": token, "before": before})
            before ^= token
    return found


def _roles(sequence: list[int], borders: Collection[int]) -> Iterator[tuple[int, int]]:
    """Each token of a page in order, with its role: the token in the slot behind the last of the ``borders``."""
    slot = 0
    for token in sequence:
        yield token, _signed_hash(f"{token}@{slot}")
        if token in borders:
            slot = token


@dataclass(frozen=True, slots=True)
class Template:
    """What the pages of a host share."""

    tokens: Collection[int] = frozenset()
    borders: Collection[int] = frozenset()  # between its slots
    divided: Collection[int] = frozenset()  # tokens that belong to it in some slots only
    roles: Collection[int] = frozenset()  # the divided tokens in those slots

    def has(self, token: int, role: int) -> bool:
        return token in self.tokens and (token not in self.divided or role in self.roles)


def text_in(page: str, template: Template) -> str:
    """The page's main text: what fills the slots of its host's ``template``."""
    blocks = list(text_blocks(page))
    begun = list(_begun(blocks))
    roles = _roles([token for tokens in begun for token in tokens], template.borders)
    fixed: set[int] = set()  # sections whose whole text belongs to the template
    kept = []
    for (section, own, text), tokens in zip(blocks, begun):
        known = {token for token in tokens if template.has(*next(roles))}
        if section and section.name in CONTAINERS and _whole(section) in known:
            fixed.add(id(section))
        around = section
        while around and not (around.doubted and around.place in template.tokens):
            around = around.around
        if around is None and id(section) not in fixed and own not in known:
            kept.append(text)
    return "\n".join(kept)


def page_templates(pages: DataFrame) -> DataFrame:
    """``host`` and the parts of its ``Template``, from the equivalence classes that most of its distinct pages have.

    ``pages`` has ``host`` and ``html``. Copies of a page count once. One page less than those with a class must
    still be more than half of them all, so that a single page, or two alike, prove nothing. No host's pages
    meet in one task: an occurrence vector is told by the combined hash of its pages and counts. Tokens of the class that
    every page has once are borders of slots if the same tokens come before them on every page. A token that repeats on
    a page is divided by slots if most pages have it in one of them; otherwise it belongs to the template everywhere.
    """
    entries = pa.list_(pa.struct([("token", pa.int64()), ("times", pa.int32())]))
    arrow = pa.struct([("page", pa.int64()), ("sequence", pa.list_(pa.int64())), ("tokens", entries)])
    read = F.arrow_udf(
        lambda texts: pa.array([_tokens(t.as_py()) for t in texts], arrow),
        "page long, sequence array<long>, tokens array<struct<token:long,times:int>>",
    )
    found = stored(pages.select("host", read.asNondeterministic()("html").alias("found")).select("host", "found.*"), "page-tokens")
    vectors = (
        found.dropDuplicates(["host", "page"])
        .select("host", "page", F.inline("tokens"))
        .groupBy("host", "token")
        .agg(F.count("*").alias("pages"), F.max("times").alias("most"), F.bit_xor(F.xxhash64("page", "times")).alias("vector"))
    )
    vectors = stored(vectors.where("pages > 1"), "page-token-vectors")
    # Every page has token 0 once.
    whole = vectors.where("token = 0").select("host", F.col("pages").alias("all_pages"), F.col("vector").alias("every_page"))
    frequent = vectors.where("token <> 0").join(whole, "host").where("2 * (pages - 1) > all_pages")
    classes = frequent.groupBy("host", "all_pages").agg(
        F.collect_list("token").alias("tokens"),
        F.collect_list(F.when(F.col("vector") == F.col("every_page"), F.col("token"))).alias("shared"),
        F.collect_list(F.when(F.col("most") > 1, F.col("token"))).alias("repeated"),
    )
    classes = stored(classes, "page-classes")

    orders = F.arrow_udf(
        lambda sequences, shared: pa.array(
            [_orders(s, frozenset(known)) for s, known in zip(sequences.to_pylist(), shared.to_pylist())],
            pa.list_(pa.struct([("token", pa.int64()), ("before", pa.int64())])),
        ),
        "array<struct<token:long,before:long>>",
    ).asNondeterministic()
    borders = (
        found.join(classes.where("size(shared) > 0"), "host")
        .select("host", F.inline(orders("sequence", "shared")))
        .groupBy("host", "token")
        .agg(F.min("before").alias("least"), F.max("before").alias("most"))
        .where("least = most")
        .groupBy("host")
        .agg(F.collect_list("token").alias("borders"))
    )
    parted = stored(classes.join(borders, "host", "left"), "page-slots")

    def roles_of(sequence: list[int], borders: list[int], repeated: list[int]) -> list[dict]:
        wanted = frozenset(repeated)
        found = {(token, role) for token, role in _roles(sequence, frozenset(borders)) if token in wanted}
        return [{"token": token, "role": role} for token, role in found]

    roles = F.arrow_udf(
        lambda *columns: pa.array(
            [roles_of(*row) for row in zip(*(c.to_pylist() for c in columns))],
            pa.list_(pa.struct([("token", pa.int64()), ("role", pa.int64())])),
        ),
        "array<struct<token:long,role:long>>",
    ).asNondeterministic()
    divided = (
        found.dropDuplicates(["host", "page"])
        .join(parted.where("size(repeated) > 0 AND size(borders) > 0"), "host")
        .select("host", "all_pages", F.inline(roles("sequence", "borders", "repeated")))
        .groupBy("host", "all_pages", "token", "role")
        .agg(F.count("*").alias("pages"))
        .where("2 * (pages - 1) > all_pages")
        .groupBy("host")
        .agg(F.collect_set("token").alias("divided"), F.collect_list("role").alias("roles"))
    )
    return parted.join(divided, "host", "left").select("host", "tokens", "borders", "divided", "roles")


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``id``, ``url`` and main ``text`` of every row of ``pages``, its blocks one to a line.

    Character references are decoded and white space inside a block becomes one space. A null or
    empty page, or one without text, gives an empty text. Pages without a host are taken as
    one host's. Repeated rows are each returned, other columns are ignored, and an empty table
    gives no rows.
    """
    read = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        host_of(F.col(url_col)).alias("host"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"),
    )
    templates = stored(page_templates(read.select("host", "html")), "page-templates")
    extract = F.arrow_udf(
        lambda texts, *parts: pa.array(
            [
                text_in(t.as_py(), Template(*(frozenset(part or ()) for part in known)))
                for t, *known in zip(texts, *(part.to_pylist() for part in parts))
            ],
            pa.string(),
        ),
        "string",
    ).asNondeterministic()
    return read.join(templates, "host", "left").select("id", "url", extract("html", "tokens", "borders", "divided", "roles").alias("text"))
