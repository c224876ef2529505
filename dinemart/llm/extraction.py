"""Extract the main text of web pages by removing each site's template.

The subtree of every block element is hashed, and the hashes are counted per host. Subtrees that appear
on a large share of a host's pages form its template and are removed. Boilerplate that varies by page,
such as ads and comments, and the templates of hosts with few pages are detected by markup heuristics.

The pages are read twice, and are shuffled only if the templates are too large to broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinemart.llm.markup import HEADING_TAGS, Element, Page
from dinemart.llm.words import rechunk_batches, sanitize_text
from dinemart.operators.joins import broadcast_if_small, skew_join
from dinemart.session import materialize_as_table

# Tags, roles and class or id keywords that indicate boilerplate.
_CLUTTER_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object select svg template "
    "video".split()
)
_CLUTTER_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu menubar modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies search share sidebar social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)

# Prose blocks. Inside an article or main element they count as content, however often a site repeats them.
_PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"

# Link density above which a block is treated as a menu, unless article elements identify the main content.
_MENU_LINK_SHARE = 0.8

_BROADCAST_BYTES = 16 << 20


def extract_main_texts(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and its code point count `n_chars` for each row of `pages`.

    The text is the article's blocks in document order with whitespace collapsed. It is empty if `html`
    is null or contains no article. `templates` may come from an earlier crawl; by default they are
    detected from `pages`. Duplicate rows are preserved.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "html"):
            pairs = zip(chunk["html"].to_pylist(), chunk["subtrees"].to_pylist())
            texts = [
                extract_main_text(Page(html), set(template or ()))
                for html, template in pairs
            ]
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    templates = (
        materialize_as_table(detect_site_templates(pages))
        if templates is None
        else templates
    )
    with_host = pages.select(
        F.col("page_id").cast("long"),
        "url",
        sanitize_text("html").alias("html"),
        _host(),
    )
    with_templates = skew_join(
        with_host, broadcast_if_small(templates, _BROADCAST_BYTES), ["host"], "left"
    )
    extracted = with_templates.mapInArrow(
        extract_partition, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def detect_site_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Return, per `host`, the `subtrees` that appear on at least `min_pages` and `min_share` of its pages.

    Pages are deduplicated by text so that an article served at many URLs is not mistaken for a
    template. Each list is bounded by `1 / min_share` times the host's mean element count per page.
    Pages whose `url` has no host get no template.
    """

    def fingerprint_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, "html"):
            content_hashes, subtrees = [], []
            for page in map(Page, chunk["html"].to_pylist()):
                content_hashes.append(
                    xxhash.xxh3_64_intdigest(extract_main_text(page).encode()) >> 1
                )
                subtrees.append(
                    sorted(
                        {
                            element.subtree
                            for element in page.elements[1:]
                            if element.is_block
                        }
                        - {0}
                    )
                )
            columns = [
                chunk["host"],
                pa.array(content_hashes, pa.int64()),
                pa.array(subtrees, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["host", "content", "subtrees"])

    with_host = pages.select(_host(), sanitize_text("html").alias("html")).filter(
        F.col("host") != ""
    )
    fingerprints = with_host.mapInArrow(
        fingerprint_pages, "host string, content long, subtrees array<long>"
    )
    by_content = fingerprints.filter(F.size("subtrees") > 0).groupBy("host", "content")
    deduplicated = materialize_as_table(
        by_content.agg(F.min("subtrees").alias("subtrees"))
    )
    page_counts = deduplicated.groupBy("host").agg(F.count("*").alias("site_pages"))
    counts = (
        deduplicated.select("host", F.explode("subtrees").alias("subtree"))
        .groupBy("host", "subtree")
        .count()
    )
    recurring = skew_join(
        counts.filter(F.col("count") >= min_pages), page_counts, ["host"]
    )
    template = recurring.filter(F.col("count") >= F.col("site_pages") * min_share)
    return template.groupBy("host").agg(F.collect_list("subtree").alias("subtrees"))


def extract_main_text(page: Page, template: Collection[int] = ()) -> str:
    """Return a page's text after removing the subtrees in `template` and boilerplate detected from markup."""
    pruned = _PrunedPage(page)
    in_article = pruned.below(_is_article_or_main)
    wrappers = _find_content_wrappers(pruned)

    def is_template(element: Element) -> bool:
        is_content = element in in_article and element.tag in _PROSE_TAGS
        return element.subtree in template and not is_content

    def is_boilerplate(element: Element) -> bool:
        signals = _get_boilerplate_signals(element)
        return (
            bool(signals)
            and element not in wrappers
            and not (signals == {"header"} and element in in_article)
        )

    pruned.delete(is_template)
    pruned.delete(is_boilerplate)
    articles, main_regions = pruned.outermost(_is_article), pruned.outermost(_is_main)
    if not pruned.length(*articles) > pruned.length(*main_regions) / 2:
        link_length = pruned.length_within(
            pruned.outermost(lambda element: element.tag == "a")
        )
        pruned.delete(
            lambda block: _may_be_menu(block)
            and link_length(block) > _MENU_LINK_SHARE * pruned.length(block)
        )
        articles = main_regions if pruned.length(*main_regions) else page.elements[:1]
    return " ".join(" ".join(pruned.text(article) for article in articles).split())


class _PrunedPage:
    """A working copy of a page from which subtrees can be removed."""

    def __init__(self, page: Page):
        self.elements = page.elements
        self._runs = page.runs[:]
        self.length = self.length_within(page.elements[:1])

    def below(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements matching `predicate` and their descendants."""
        matches: set[Element] = set()
        for element in self.elements[1:]:
            if element.parent in matches or predicate(element):
                matches.add(element)
        return matches

    def above(self, predicate: Callable[[Element], bool]) -> set[Element]:
        """Return the elements matching `predicate` and their ancestors."""
        matches: set[Element] = set()
        for element in reversed(self.elements[1:]):
            if element in matches or predicate(element):
                matches.update((element, element.parent))
        return matches

    def outermost(self, predicate: Callable[[Element], bool]) -> list[Element]:
        """Return the elements matching `predicate` that have no matching ancestor, in document order."""
        matches = self.below(predicate)
        return [
            element
            for element in self.elements
            if element in matches and element.parent not in matches
        ]

    def delete(self, predicate: Callable[[Element], bool]) -> None:
        """Delete the elements matching `predicate` and their descendants."""
        if to_delete := self.below(predicate):
            for element in to_delete:
                if element.parent not in to_delete:
                    self._runs[element.start : element.stop] = [""] * (
                        element.stop - element.start
                    )
            self.elements = [
                element for element in self.elements if element not in to_delete
            ]
            self.length = self.length_within(self.elements[:1])

    def length_within(self, regions: Iterable[Element]) -> Callable[..., int]:
        """Return a function that counts the characters of the given elements within the disjoint `regions`."""
        lengths = [0] * len(self._runs)
        for region in regions:
            lengths[region.start : region.stop] = map(
                len, map(str.strip, self._runs[region.start : region.stop])
            )
        prefix_sums = [0, *accumulate(lengths)]
        return lambda *elements: sum(
            prefix_sums[element.stop] - prefix_sums[element.start]
            for element in elements
        )

    def text(self, element: Element) -> str:
        return "".join(self._runs[element.start : element.stop])


def _host() -> Column:
    return F.regexp_extract(F.lower("url"), _HOST, 1).alias("host")


def _is_article(element: Element) -> bool:
    return element.tag == "article"


def _is_main(element: Element) -> bool:
    return element.tag == "main" or (
        "main" in element.raw_attributes and element.attributes().get("role") == "main"
    )


def _is_article_or_main(element: Element) -> bool:
    return _is_article(element) or _is_main(element)


def _may_be_menu(element: Element) -> bool:
    return element.tag in ("div", "ol", "p", "section", "table", "td", "ul")


def _get_boilerplate_signals(element: Element) -> set[str]:
    signals = {element.tag} & _CLUTTER_TAGS
    if element.raw_attributes:
        attributes = element.attributes()
        if "hidden" in attributes or _INVISIBLE_STYLE.search(
            attributes.get("style", "")
        ):
            signals.add("hidden")
        # Heading ids are derived from their text, and in code blocks `comment` is a syntax highlighting class.
        if element.tag not in HEADING_TAGS and element.parent.tag not in (
            "code",
            "pre",
        ):
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            signals |= _CLUTTER_WORDS.intersection(
                map(str.lower, _NAME_WORD.findall(names))
            )
    return signals


def _find_content_wrappers(page: _PrunedPage) -> set[Element]:
    """Return the content wrappers, which are kept even if they are forms or have a class like `with-sidebar`.

    A wrapper contains the main region, the longest article with an `h1`, or an `h1` and most of the page's text.
    """
    with_h1 = page.above(lambda element: element.tag == "h1")
    half_length = page.length(page.elements[0]) / 2
    main_article = max(
        (el for el in page.elements if el in with_h1 and _is_article(el)),
        key=page.length,
        default=None,
    )

    def is_main_content(element: Element) -> bool:
        return (
            _is_main(element)
            or element is main_article
            or (element in with_h1 and page.length(element) > half_length)
        )

    return {
        element
        for element in page.above(is_main_content)
        if element.tag == "form" or element.tag not in _CLUTTER_TAGS
    }
