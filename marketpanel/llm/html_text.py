"""Extract the main text of web pages by removing each site's template.

The first pass hashes every block-level subtree and counts the pages it appears on per host.
Frequent subtrees make up the host's template. The second pass removes them, along with boilerplate
identified from markup. The markup rules are needed because ads and comments vary between pages,
and a single-page host has no template.

Many articles may legitimately quote the same text, so a subtree inside the article is removed
only if it appears on nearly every page of the host.
"""

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Element,
    TextRun,
    parse_page,
)
from marketpanel.llm.tasks import Batches, ship_package, materialize, text_slices
from marketpanel.operators.joins import lookup_join

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select textarea".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar widget""".split()
)

_PROSE_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "li",
    "dd",
    "dt",
    "figcaption",
    "caption",
}
_CONTAINER_TAGS = frozenset(("", "body", "div", "section", "td", "form", "center"))
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A class such as "has-sidebar" or "tag-social" describes the page, not the element.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)\S*\b(?:has|with|no|tag|category)[-_]\S*")
_HOST_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)"


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum number and fraction of a host's pages on which a template subtree must appear."""

    pages: int
    share: float

    def condition(self) -> str:
        return f"n >= {self.pages} AND n >= {self.share} * host_pages"


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    template_threshold: TemplateThreshold = TemplateThreshold(3, 0.5),
    in_article_threshold: TemplateThreshold = TemplateThreshold(8, 0.9),
) -> DataFrame:
    """Return ``page_id``, ``url`` and the extracted main ``text`` for each row.

    Character references are decoded, whitespace is collapsed within each block, and blocks are
    separated by a blank line. Null or empty HTML yields empty text. A page without a host has no
    template, and a page consisting entirely of template keeps its article. Null ids and duplicate
    rows get no special handling. Empty input returns no rows.
    """
    ship_package(pages.sparkSession)
    url = F.col(url_col).cast("string")
    df = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        url.alias("url"),
        F.regexp_extract(
            F.lower(F.trim(F.coalesce(url, F.lit("")))), _HOST_PATTERN, 1
        ).alias("host"),
        F.coalesce(F.col(html_col).cast("string"), F.lit(""))
        .cast("binary")
        .alias("html"),
    )
    # Materialize so Spark knows the size and can broadcast if small or split skewed hosts if large.
    templates_df = materialize(
        _detect_site_templates(df, template_threshold, in_article_threshold)
    )
    return df.join(templates_df, "host", "left").mapInArrow(
        _extract_text_batches, "page_id long, url string, text string"
    )


def extract_page_text(
    html: str, template: Collection[int] = (), sitewide: Collection[int] = ()
) -> str:
    """Extract a page's article, removing ``template`` subtrees around it and ``sitewide`` ones in it."""
    elements, runs = parse_page(html)
    root = _find_article(elements, runs, template) or _find_article(elements, runs, ())
    if root is None:
        return ""

    def is_template(element: Element) -> bool:
        is_content = element.tag in _PROSE_TAGS or _declares_article(root)
        return element.subtree in (sitewide if is_content else template)

    return _join_text_runs(
        runs, _prune_elements(elements, root, is_template)
    ) or _join_text_runs(runs, _prune_elements(elements, root, lambda element: False))


def _detect_site_templates(
    df: DataFrame,
    template_threshold: TemplateThreshold,
    in_article_threshold: TemplateThreshold,
) -> DataFrame:
    """Return the hashes of each host's recurring subtrees.

    Each must appear on a fixed fraction of pages, which bounds a list to a few pages' worth.
    """
    counts_df = materialize(
        df.filter("host <> ''")
        .select("host", "html")
        .mapInArrow(_count_subtrees, "host string, subtree long, n long")
        .groupBy("host", "subtree")
        .agg(F.sum("n").alias("n"))
        .filter(f"n >= {template_threshold.pages}")
    )
    host_totals_df = counts_df.filter("subtree IS NULL").selectExpr(
        "host", "n AS host_pages"
    )
    return (
        lookup_join(counts_df.filter("subtree IS NOT NULL"), host_totals_df, "host")
        .filter(template_threshold.condition())
        .groupBy("host")
        .agg(
            F.collect_list("subtree").alias("template"),
            F.expr(
                f"collect_list(subtree) FILTER (WHERE {in_article_threshold.condition()}) AS pervasive"
            ),
        )
    )


def _count_subtrees(batches: Batches) -> Batches:
    """Yield partial page counts per (host, subtree). A null subtree holds the host's page count."""
    for batch in batches:
        for row_slice, pages in text_slices(batch["html"], 4 << 20):
            counts = Counter()
            for host, html in zip(batch["host"][row_slice].to_pylist(), pages):
                elements, _ = parse_page(html.decode(errors="replace"))
                page_subtrees = {
                    e.subtree for e in elements if e.chars and e.tag in BLOCK_TAGS
                }
                counts.update((host, subtree) for subtree in (None, *page_subtrees))
            hosts, subtrees = zip(*counts)
            subtrees = pa.array(subtrees, pa.int64())
            yield pa.record_batch(
                {"host": hosts, "subtree": subtrees, "n": list(counts.values())}
            )


def _extract_text_batches(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice, pages in text_slices(batch["html"]):
            hash_lists = (
                batch[name][row_slice].to_pylist() for name in ("template", "pervasive")
            )
            texts = [
                extract_page_text(
                    html.decode(errors="replace"),
                    set(template or ()),
                    set(sitewide or ()),
                )
                for html, template, sitewide in zip(pages, *hash_lists)
            ]
            yield batch[row_slice].select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )


def _declares_article(element: Element) -> bool:
    roles = (element.tag, element.attributes.get("role"))
    return "article" in roles or "main" in roles


def _is_boilerplate(element: Element, page: Element, in_article: bool) -> bool:
    attributes = element.attributes
    signals = {element.tag} & BOILERPLATE_TAGS
    if attributes and element.tag not in ("html", "body", "main"):
        style = (attributes.get("style") or "").replace(" ", "").lower()
        if (
            "hidden" in attributes
            or "display:none" in style
            or "visibility:hidden" in style
        ):
            return True
        # Ignore heading ids, which are usually slugs of the heading text.
        element_id = attributes.get("id") if element.tag not in HEADING_TAGS else ""
        names = _DESCRIPTIVE_CLASS.sub(
            "", f"{attributes.get('class') or ''} {element_id or ''}"
        )
        signals |= BOILERPLATE_WORDS.intersection(
            map(str.lower, _NAME_WORDS.findall(names))
        )
        signals |= {attributes.get("role")} & BOILERPLATE_ROLES
    if signals:
        is_page_wrapper = element.has_title and element.chars > page.chars / 2
        is_article_header = element.has_title and in_article and signals == {"header"}
        return not (is_page_wrapper or is_article_header)
    high_link_density = element.links > 1 and element.link_chars > 0.8 * element.chars
    return (
        high_link_density
        and not element.has_title
        and element.tag in ("div", "ul", "ol", "td")
    )


def _prune_elements(
    elements: list[Element], root: Element, is_template
) -> dict[Element, bool]:
    """Prune boilerplate under ``root``, mapping each retained element to whether it is in an article."""
    retained = {root: root.tag not in ("", "body")}
    for element in elements:
        in_article = retained.get(element.parent)
        if (
            in_article is None
            or is_template(element)
            or _is_boilerplate(element, elements[0], in_article)
        ):
            continue
        retained[element] = in_article or _declares_article(element)
    return retained


def _find_article(
    elements: list[Element], runs: list[TextRun], template: Collection[int]
) -> Element | None:
    """Return the main content element after template removal, or None if no content remains."""
    page = elements[0]
    retained = _prune_elements(
        elements, page, lambda element: element.subtree in template
    )
    chars, prose_chars = Counter(), Counter()
    for run in runs:
        if run.element in retained:
            chars[run.element] += len(run.text.strip())
    for element in reversed(retained):
        chars[element.parent] += chars[element]
        prose_chars[element] = (
            chars[element] if element.tag in _PROSE_TAGS else prose_chars[element]
        )
        prose_chars[element.parent] += prose_chars[element]
    if not chars[page]:
        return None

    candidates = [e for e in retained if _declares_article(e) and chars[e]]
    if candidates := [
        e for e in candidates if e.has_title or chars[e] > chars[page] / 3
    ]:
        return max(
            candidates, key=lambda e: (e.has_title, e.tag == "article", chars[e])
        )
    if any(
        e.tag == "article" and e.has_title and e.subtree in template for e in elements
    ):
        return None
    # Fall back to the innermost container with the headline and over a quarter of the prose, which
    # excludes unmarked comments. Without a headline, use the innermost one with all the prose.
    scores = prose_chars if prose_chars[page] > chars[page] / 2 else chars
    headline = next((e for e in retained if e.tag == "h1" and chars[e]), None)
    if headline is None:
        return next(
            e
            for e in reversed(retained)
            if e.tag in _CONTAINER_TAGS and scores[e] == scores[page]
        )
    container = headline.parent
    body_score = scores[page] - scores[headline]
    while (
        container is not page and scores[container] - scores[headline] <= body_score / 4
    ):
        container = container.parent
    return container


def _join_text_runs(runs: list[TextRun], retained: Collection[Element]) -> str:
    blocks = groupby(
        (run for run in runs if run.element in retained), lambda run: run.block
    )
    lines = (
        " ".join("".join(run.text for run in block).split()) for _, block in blocks
    )
    return "\n\n".join(filter(None, lines))
