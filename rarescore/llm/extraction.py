"""Extract the main text of web pages using per-host voting on the content's DOM path.

Scoring a page in isolation is unreliable, since an article may be shorter than its comments, but
pages from the same host share a few templates. Each page therefore votes for the path of its
top-scoring container, Spark aggregates the votes by host, and a second pass extracts each page's
text using its host's winning paths.
"""

from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarescore.errors import SettingsError
from rarescore.llm.batches import as_objects, iter_slices
from rarescore.llm.documents import sanitize_text
from rarescore.llm.html_outline import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    parse_outline,
)
from rarescore.operators.joins import lookup_join
from rarescore.session import checkpoint

# Fraction of a container's score propagated to its parent, so a wrapper only wins if it adds more
# text than its best child contains.
INHERITED_SHARE = 0.5

# Score multipliers for the semantic HTML tags that mark main content.
SEMANTIC_WEIGHTS = {"article": 3.0, "main": 1.5}

# Link density above which a list or container with several blocks is treated as a menu.
MENU_LINK_SHARE = 0.8


class Page:
    """A parsed page with boilerplate blocks removed, used to locate the main content container."""

    def __init__(self, html: str) -> None:
        outline = parse_outline(html)
        self.elements = outline.elements
        boilerplate = self._furniture(outline.blocks)
        self.blocks = [
            block for block in outline.blocks if block.element not in boilerplate
        ]

    def best_path(self) -> str | None:
        """Return the path of the top-scoring container, or None if the page has no text."""
        if not self.blocks:
            return None
        scores: Counter[Element] = Counter()
        for block in self.blocks:
            scores[block.element] += max(len(block.text) - block.link_chars, 1)
        for element in self.elements[:0:-1]:
            decay = INHERITED_SHARE if element.tag in CONTAINER_TAGS else 1
            scores[element.parent] += decay * scores[element]
        containers = (
            e for e in self.elements if e.tag in CONTAINER_TAGS or e.parent is None
        )
        ancestors = [
            max(containers, key=lambda e: scores[e] * SEMANTIC_WEIGHTS.get(e.tag, 1))
        ]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        return " ".join(
            element.step for element in reversed(ancestors[self._widening(ancestors) :])
        )

    def main_text(self, host_paths: Sequence[str] = ()) -> str:
        """Join the blocks under the first matching host path, falling back to ``best_path``."""
        matched_roots = next(filter(None, map(self._find, host_paths)), None)
        content_elements = self._with_descendants(
            matched_roots or self._find(self.best_path() or "body")
        )
        return "\n\n".join(
            block.text for block in self.blocks if block.element in content_elements
        )

    def _furniture(self, blocks: list[Block]) -> set[Element]:
        """Return flagged boilerplate and menus, except containers that wrap the main content."""
        chars = self._totals((block.element, len(block.text)) for block in blocks)
        link_chars = self._totals((block.element, block.link_chars) for block in blocks)
        n_blocks = self._totals((block.element, 1) for block in blocks)
        content_markers = self._totals(
            (e, 1) for e in self.elements if e.tag in ("h1", "main")
        )
        boilerplate = set()
        for element in self.elements[1:]:
            is_long = n_blocks[element] > 2
            wraps_content = (
                is_long
                and content_markers[element]
                and 2 * chars[element] > chars[self.elements[0]]
            )
            is_menu = is_long and link_chars[element] > MENU_LINK_SHARE * chars[element]
            if element.is_furniture and not (
                wraps_content and element.tag in CONTAINER_TAGS
            ):
                boilerplate.add(element)
            elif (
                is_menu
                and not content_markers[element]
                and element.tag not in SEMANTIC_WEIGHTS
            ):
                boilerplate.add(element)
        return self._with_descendants(boilerplate)

    def _widening(self, ancestors: list[Element]) -> int:
        """Count the levels up to the enclosing article, or to an ancestor that only adds a title."""
        tags = [element.tag for element in ancestors]
        if "article" in tags:
            return tags.index("article")
        n_prose = self._totals(
            (b.element, b.element.tag not in HEADING_TAGS) for b in self.blocks
        )
        n_titles = self._totals((b.element, b.element.tag == "h1") for b in self.blocks)
        title_levels = (
            i
            for i, e in enumerate(ancestors)
            if n_titles[e] and n_prose[e] == n_prose[ancestors[0]]
        )
        return next(title_levels, 0)

    def _find(self, path: str) -> set[Element]:
        steps = path.split(" ")
        depths = {self.elements[0]: 1}
        for element in self.elements[1:]:
            depth = depths.get(element.parent, len(steps))
            if depth < len(steps) and element.step == steps[depth]:
                depths[element] = depth + 1
        return {element for element, depth in depths.items() if depth == len(steps)}

    def _with_descendants(self, roots: set[Element]) -> set[Element]:
        for element in self.elements:
            if element.parent in roots:
                roots.add(element)
        return roots

    def _totals(self, counts: Iterable[tuple[Element, int]]) -> dict[Element, int]:
        """Sum ``(element, count)`` pairs over each element's subtree."""
        totals = dict.fromkeys(self.elements, 0)
        for element, count in counts:
            totals[element] += count
        for element in self.elements[:0:-1]:
            totals[element.parent] += totals[element]
        return totals


def elect_host_paths(
    pages: DataFrame, min_share: float = 0.2, min_votes: int = 2
) -> DataFrame:
    """Return the winning ``paths`` per ``host``, one per line, by descending votes and then name.

    A path needs at least ``min_votes`` votes and ``min_share`` of its host's total, which bounds
    the paths per host regardless of page count. Pages with no host or no text do not vote.
    """
    if not 0 < min_share <= 1:
        raise SettingsError(f"the share of votes must lie in (0, 1], got {min_share}")

    @F.arrow_udf("string")
    def find_best_paths(htmls: pa.Array) -> pa.Array:
        html_iter = (
            html for chunk in iter_slices(htmls) for html in as_objects(htmls[chunk])
        )
        return pa.array([Page(html).best_path() for html in html_iter], pa.string())

    page_paths = pages.select(
        _host(), find_best_paths(sanitize_text("html")).alias("path")
    ).filter("host != ''")
    votes = page_paths.groupBy("host", "path").agg(F.count("path").alias("votes"))
    votes = checkpoint(votes.filter("votes > 0"))
    votes_with_totals = votes.join(
        votes.groupBy("host").agg(F.sum("votes").alias("cast")), "host"
    )
    threshold = F.greatest(min_share * F.col("cast"), F.lit(min_votes))
    winning_paths = votes_with_totals.filter(F.col("votes") >= threshold)
    ranked = F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path")))
    return winning_paths.groupBy("host").agg(
        F.array_join(ranked["path"], "\n").alias("paths")
    )


def extract_main_text(
    pages: DataFrame, host_paths: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, and the article ``text`` from its full ``html``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed.
    Blocks are separated by a blank line, and whitespace within a block is collapsed to one space.
    Paths are computed from ``pages`` unless ``host_paths`` from ``elect_host_paths`` is provided.

    A page with no host or no matching host path falls back to its own scores, with ties going to
    the first container. Null or empty HTML produces an empty string. Duplicate rows and rows with
    null ids each vote and are preserved in the output. Other columns are ignored, and empty input
    returns an empty result.
    """

    @F.arrow_udf("string")
    def extract_texts(htmls: pa.Array, paths: pa.Array) -> pa.Array:
        def extract_chunk(chunk: slice) -> pa.Array:
            pairs = zip(as_objects(htmls[chunk]), as_objects(paths[chunk]), strict=True)
            texts = [
                Page(html).main_text(row_paths.split("\n") if row_paths else ())
                for html, row_paths in pairs
            ]
            return pa.array(texts, pa.string())

        return pa.concat_arrays([extract_chunk(chunk) for chunk in iter_slices(htmls)])

    host_paths = elect_host_paths(pages) if host_paths is None else host_paths
    pages_with_host = pages.select(
        "page_id", "url", sanitize_text("html").alias("html"), _host()
    )
    pages_with_paths = lookup_join(
        pages_with_host, host_paths, ["host"], spread_by="page_id", how="left"
    )
    return pages_with_paths.select(
        "page_id", "url", extract_texts("html", "paths").alias("text")
    )


def _host() -> Column:
    """Return the URL's lowercase host, or an empty string if it has none."""
    host = F.regexp_extract(
        sanitize_text("url"), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.lower(host).alias("host")
