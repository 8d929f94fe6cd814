"""Extract the main text of web pages using tag ratios (after Weninger, Hsu and Han, WWW 2010).

Each line gets a text-to-tag ratio, which is 0 inside menus, adverts and other flagged boilerplate.
The ratios are smoothed with a Gaussian kernel and split into two clusters. The high-ratio cluster
locates the article, and the whole region around it is kept to retain headings and short paragraphs.
"""

from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from viewtrail.llm.batches import make_scalar_udf
from viewtrail.llm.columns import text_or_empty
from viewtrail.llm.markup import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    parse_lines,
)

SMOOTHING_LINES = 1.0
# Weight of a low-ratio line's text in its region's score, relative to a high-ratio line.
LOW_LINE_WEIGHT = 0.25
# Region score multipliers for having neither, one or both of a headline and an article landmark.
REGION_BONUS = (1, 3, 1000)
# Maximum length of a byline, the name and date above a user comment.
BYLINE_CHARS = 60

_ROOT_TAGS = ("html", "body")
_GAUSSIAN_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SMOOTHING_LINES) ** 2)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with the article's ``text``, one line per block, and its length ``n_chars``.

    Keeps every row and does not shuffle. Null and boilerplate-only pages produce empty text.
    Malformed markup is parsed on a best-effort basis. Output columns overwrite existing columns
    of the same name.
    """
    extracted = pages.withColumn(
        "text", make_scalar_udf(main_text, "string")(text_or_empty("html"))
    )
    return extracted.withColumn("n_chars", length("text").cast("long")).drop("html")


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    lines, elements = parse_lines(html)
    page = _Page(lines, elements)
    ratios = (
        page.usable * page.plain_chars / np.maximum([line.tags for line in lines], 1)
    )
    if not ratios.any():
        return ""
    smoothed = smooth(ratios)
    is_high_ratio = (ratios > 0) & (
        np.maximum(smoothed, ratios) >= two_means_threshold(smoothed)
    )
    return "\n".join(
        lines[i].text for i in np.flatnonzero(page.region(is_high_ratio) & page.usable)
    )


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing to the ratios, with zero padding at both ends."""
    radius = len(_GAUSSIAN_KERNEL) // 2
    return np.convolve(ratios, _GAUSSIAN_KERNEL / _GAUSSIAN_KERNEL.sum())[
        radius:-radius
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the split with the least within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) < 2:
        return sorted_values[0]
    n_below = np.arange(1, len(sorted_values))
    cum_deviation = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    return sorted_values[
        1 + np.argmax(cum_deviation**2 / (n_below * (len(sorted_values) - n_below)))
    ]


class _Page:
    """A page's lines, with a ``usable`` mask that excludes boilerplate, menus and user comments."""

    def __init__(self, lines: list[Line], elements: list[Element]):
        self.lines, self.elements = lines, elements
        self.plain_chars = np.array([line.plain_chars for line in lines])
        self.is_headline = np.array([line.block.tag == "h1" for line in lines], bool)
        self.is_link = np.array([line.is_link for line in lines], bool)
        self.is_menu = self._menus()
        is_banner = self.is_link & np.array(
            [line.block.tag == "div" for line in lines], bool
        )
        self.usable = ~(self._furniture() | self.is_menu | is_banner)
        self.usable &= ~self._comment_threads()
        in_main = self._covered_by(
            [element for element in elements if element.landmark == "main"]
        )
        if (in_main & self.usable).any():
            self.usable &= in_main

    def region(self, is_high_ratio: np.ndarray) -> np.ndarray:
        """Return a line mask for the region with the most high-ratio text."""
        line_containers = [_find_container(line) for line in self.lines]
        best = self._densest_box(line_containers, is_high_ratio)
        if best.landmark == "article":
            first, stop = best.first, best.stop
        elif best.tag in _ROOT_TAGS or not self.usable[best.first]:
            first, stop = self._core(best, line_containers, is_high_ratio)
        else:
            first, stop = self._with_sections_alike(
                self._outermost_prose(best), is_high_ratio
            )
        mask = np.zeros(len(self.lines), bool)
        mask[first:stop] = True
        if not (mask & self.is_headline).any():
            preceding = np.flatnonzero(self.usable[:first])[-3:]
            adjacent = [i for i in preceding if not self.is_link[i:first].any()]
            mask[[i for i in adjacent if self.is_headline[i]][-1:]] = True
        return mask

    def _densest_box(
        self, line_containers: list[Element], is_high_ratio: np.ndarray
    ) -> Element:
        weights = (
            self.usable * self.plain_chars * np.where(is_high_ratio, 1, LOW_LINE_WEIGHT)
        )
        scores: Counter[Element] = Counter()
        for line_container, weight in zip(line_containers, weights.tolist()):
            scores[line_container] += weight
        sum_weights = _make_range_sum(weights)
        count_headlines = _make_range_sum(self.is_headline & self.usable)
        for element in self.elements:
            if element.landmark == "article":
                scores[element] = sum_weights(element)

        def boosted_score(container: Element) -> float:
            n_signals = (container.landmark == "article") + (
                count_headlines(container) > 0
            )
            return scores[container] * REGION_BONUS[n_signals]

        return max(scores, key=boosted_score)

    def _core(
        self,
        container: Element,
        line_containers: list[Element],
        is_high_ratio: np.ndarray,
    ) -> tuple[int, int]:
        """Return the range of high-ratio lines and adjacent prose in a page-level container."""
        direct_lines = [
            i
            for i in range(container.first, container.stop)
            if line_containers[i] is container and self.usable[i]
        ]
        seeds = [i for i in direct_lines if is_high_ratio[i]] or direct_lines
        longest_block = self.lines[max(seeds, key=self.plain_chars.__getitem__)].block
        seeds = [
            i
            for i in seeds
            if _style_key(self.lines[i].block) == _style_key(longest_block)
        ]

        def can_extend_to(i: int) -> bool:
            line = self.lines[i]
            is_direct_text = line.box is container and (
                line.block.tag not in CONTAINER_TAGS or longest_block is container
            )
            has_same_style = bool(longest_block.classes) and _style_key(
                line.block
            ) == _style_key(longest_block)
            return not self.is_menu[i] and (
                is_direct_text or has_same_style or not self.usable[i]
            )

        first, stop = seeds[0], seeds[-1] + 1
        while (
            first > container.first
            and not self.is_headline[first]
            and can_extend_to(first - 1)
        ):
            first -= 1
        while stop < container.stop and can_extend_to(stop):
            stop += 1
        return first, stop

    def _outermost_prose(self, container: Element) -> Element:
        """Walk up the tree until a container has its own title or its parent adds a menu."""
        count_menu_lines = _make_range_sum(self.is_menu)
        count_headlines = _make_range_sum(self.is_headline)
        while (parent := container.box).tag not in _ROOT_TAGS and count_menu_lines(
            parent
        ) == count_menu_lines(container):
            has_leading_heading = (
                container.first == parent.first
                and self.lines[container.first].block.tag in HEADING_TAGS
            )
            if has_leading_heading or count_headlines(container):
                break
            container = parent
        return container

    def _with_sections_alike(
        self, container: Element, is_high_ratio: np.ndarray
    ) -> tuple[int, int]:
        """Return the line range spanning ``container`` and same-style, high-ratio siblings."""
        count_high_ratio = _make_range_sum(is_high_ratio)
        is_section_like = bool(container.classes) or container.tag == "section"
        siblings = [
            element
            for element in self.elements
            if element.box is container.box
            and _style_key(element) == _style_key(container)
        ]
        sections = [
            element
            for element in siblings
            if element is container or (is_section_like and count_high_ratio(element))
        ]
        return sections[0].first, sections[-1].stop

    def _furniture(self) -> np.ndarray:
        """Return a line mask for flagged boilerplate, ignoring flags on article wrappers."""
        count_chars = _make_range_sum(self.plain_chars)
        count_headlines = _make_range_sum(self.is_headline)
        count_prose_lines = _make_range_sum(~self.is_link)
        landmarks = [element for element in self.elements if element.landmark]
        wrappers = set()
        for element in (
            node
            for node in landmarks
            if node.landmark == "main" or count_headlines(node)
        ):
            while (element := element.block) and element not in wrappers:
                wrappers.add(element)

        def wraps_article(element: Element) -> bool:
            if (
                element.tag in BOILERPLATE_TAGS
                and element.tag != "form"
                and element not in wrappers
            ):
                return False
            text_fraction = count_chars(element) / max(
                count_chars(self.elements[-1]), 1
            )
            is_full_article = count_headlines(element) or (
                element.tag == "form" and text_fraction > 0.9
            )
            return text_fraction > 0.5 and (
                element in wrappers
                or (is_full_article and count_prose_lines(element) > 2)
            )

        flagged = [element for element in self.elements if element.is_furniture]
        return self._covered_by(
            [element for element in flagged if not wraps_article(element)]
        )

    def _menus(self) -> np.ndarray:
        """Return a mask of link lines that have over two links or are next to another link line."""
        padded = np.concatenate([[False], self.is_link, [False]])
        has_many_links = np.array([line.links > 2 for line in self.lines], bool)
        return (
            self.is_link
            & ~self.is_headline
            & (has_many_links | padded[:-2] | padded[2:])
        )

    def _comment_threads(self) -> np.ndarray:
        """Mask unflagged containers that follow prose and mostly hold entries led by a byline."""
        entries_by_parent = defaultdict(list)
        for container in self.elements:
            if (
                container.box
                and container.tag in ("div", "li", "article")
                and container.stop - container.first > 1
            ):
                byline = self.lines[container.first]
                last_line = self.lines[container.stop - 1]
                is_byline_like = (
                    len(byline.text) <= BYLINE_CHARS
                    and byline.block.tag not in HEADING_TAGS
                )
                if is_byline_like and (byline.block is container or last_line.is_link):
                    entries_by_parent[container.box].append(container)

        def is_thread(container: Element, entries: list[Element]) -> bool:
            n_other_lines = (
                container.stop
                - container.first
                - sum(entry.stop - entry.first for entry in entries)
            )
            has_thread_signal = len(entries) > 1 or self.is_link[entries[0].stop - 1]
            return (
                has_thread_signal
                and n_other_lines <= 2
                and container.first > prose_start
            )

        prose_start = (
            np.argmax(self.usable & (self.plain_chars > BYLINE_CHARS))
            if entries_by_parent
            else 0
        )
        return self._covered_by(
            [
                container
                for container, entries in entries_by_parent.items()
                if is_thread(container, entries)
            ]
        )

    def _covered_by(self, elements: list[Element]) -> np.ndarray:
        deltas = np.zeros(len(self.lines) + 1, int)
        for element in elements:
            deltas[element.first] += 1
            deltas[element.stop] -= 1
        return np.cumsum(deltas[:-1]) > 0


def _find_container(line: Line) -> Element:
    """Return the nearest enclosing container that is a landmark or spans multiple lines."""
    container = line.box
    while (
        container.stop - container.first == 1
        and container.box
        and not container.landmark
    ):
        container = container.box
    return container


def _style_key(element: Element) -> tuple[str, str]:
    return element.tag, element.classes


def _make_range_sum(values: np.ndarray) -> Callable[[Element], float]:
    """Return a function that sums ``values`` over the lines of an element."""
    prefix_sums = [0, *np.cumsum(values).tolist()]
    return lambda element: prefix_sums[element.stop] - prefix_sums[element.first]
