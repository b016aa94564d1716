"""Find and score the containers that may hold a page's article, and extract their text."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import xxhash

from plumbline.llm.html_outline import CONTAINER_TAGS, Outline

NESTING_DECAY = 0.5
TITLE_BONUS = 3.0
# Element names are unreliable, so a boilerplate ancestor only lowers a container's score. The penalty is much stronger
# if the page has explicitly marked content outside the boilerplate.
CLUTTER_PENALTY, OUTCLASSED_PENALTY = 0.25, 0.001
# Paragraphs after the title's container count as a continuation if they reach this fraction of its text score.
MIN_CONTINUATION_RATIO = 0.75
MAX_DISPLAY_STEPS = 16

# Numbers in grid column names are widths and are preserved. In other names they are page or post serial numbers.
GRID_COLUMN_PATTERN = re.compile(
    r"^td\b|(?<=[.#])(?:col|column|grid|span|small|medium|large|w)-?(?:[a-z]{2}-)?\d\d?(?![^.#])"
)
SERIAL_NUMBER = re.compile(rf"({GRID_COLUMN_PATTERN.pattern})|(?<=[-_])\d+|\d{{3,}}")


class Candidate(NamedTuple):
    """An article candidate: one container, or several that share a name or are marked as article parts.

    ``path`` is a hash of the container names from the root down. Serial numbers are stripped first, so the hash is
    stable across pages that use the same template.
    """

    path: int
    containers: list[int]


class ParsedPage:
    """A parsed page with its ``candidates`` sorted by descending weighted text score, outermost first on ties."""

    def __init__(self, page: str) -> None:
        outline = Outline(page)
        self._containers = outline.containers
        self._blocks = outline.blocks
        paths = self._paths()
        text_scores = self._prose()
        penalties = self._penalties()
        containers_by_key = defaultdict(list)
        scores = Counter()

        def add_candidate(key: tuple, indices: list[int]) -> None:
            first = self._containers[indices[0]]
            weight = (
                first.weight
                * penalties[indices[0]]
                * (TITLE_BONUS if first.has_title else 1)
            )
            containers_by_key[key] += indices
            scores[key] += weight * sum(max(text_scores[index], 0) for index in indices)

        for index, container in enumerate(self._containers):
            if container.is_part and container.weight and not container.clutter:
                add_candidate(
                    (
                        _extend_path_hash(paths[container.parent], "parts"),
                        container.parent,
                    ),
                    [index],
                )
            elif container.weight and (
                not container.clutter
                or container.weight > 1
                or container.paragraphs > 1
            ):
                is_standalone = (
                    container.name in CONTAINER_TAGS and container.name != "section"
                )
                add_candidate(
                    (paths[index], index if is_standalone else container.name), [index]
                )
        for first, second in self._sequels():
            key = (_extend_path_hash(paths[first], f"+{paths[second]}"), first)
            add_candidate(key, [first, second])
            scores[key] *= (
                text_scores[second] >= MIN_CONTINUATION_RATIO * text_scores[first]
            )
        self.candidates = [
            Candidate(key[0], containers_by_key[key]) for key, _ in scores.most_common()
        ]

    def text(self, candidate: Candidate) -> str:
        """Return the candidate's text blocks, one per line, excluding nested boilerplate.

        If the candidate has no title, prepend the closest eligible title before it.
        """
        included = set(candidate.containers)
        for index, container in enumerate(self._containers):
            if container.parent in included and not container.clutter:
                included.add(index)
        blocks = [block for block in self._blocks if block.container in included]
        if blocks and not any(block.is_title for block in blocks):
            preceding = self._blocks[: self._containers[min(included)].first_block]
            blocks[:0] = [
                b
                for b in preceding
                if b.is_title and self._can_head(b.container, min(included))
            ][-1:]
        return "\n".join(block.text for block in blocks)

    def describe(self, candidate: Candidate) -> str:
        """Format the last steps of a candidate's path, e.g. ``body > div#page > article.post-``."""
        steps = zip(range(MAX_DISPLAY_STEPS), self._upward(candidate.containers[0]))
        return " > ".join(
            reversed(
                [
                    _strip_serial_numbers(self._containers[index].name)
                    for _, index in steps
                ]
            )
        )

    def _upward(self, index: int) -> Iterator[int]:
        while index:
            yield index
            index = self._containers[index].parent
        yield 0

    def _can_head(self, title_index: int, article_index: int) -> bool:
        """Return whether a title can be used for the article.

        Any boilerplate around the title must also enclose the article. A title next to a menu is treated as a masthead.
        """
        title_branch = set(self._upward(title_index)) - set(self._upward(article_index))
        menu_flags = (
            container.parent in title_branch and container.is_menu
            for container in self._containers
        )
        return not any(
            self._containers[index].clutter for index in title_branch
        ) and not any(menu_flags)

    def _paths(self) -> list[int]:
        """Hash each container's path. Siblings that differ only by serial number are distinguished by their order."""
        paths, variants = [0], defaultdict(dict)
        for container in self._containers[1:]:
            base_path = _extend_path_hash(
                paths[container.parent], _strip_serial_numbers(container.name)
            )
            variant = variants[base_path].setdefault(
                container.name, len(variants[base_path])
            )
            paths.append(
                _extend_path_hash(base_path, str(variant)) if variant else base_path
            )
        return paths

    def _prose(self) -> list[float]:
        """Score each container by its plain text length minus its link text length, discounting nested containers."""
        text_scores = [
            float(container.plain_chars - container.link_chars)
            for container in self._containers
        ]
        for index, container in reversed(list(enumerate(self._containers))):
            if index and not container.clutter:
                text_scores[container.parent] += NESTING_DECAY * text_scores[index]
        return text_scores

    def _penalties(self) -> list[float]:
        """Return each container's score multiplier, which decreases with every level of boilerplate nesting.

        Comment sections get zero so that they are not selected in place of a missing article.
        """
        depths = [0]
        for container in self._containers[1:]:
            depths.append(
                math.inf
                if container.is_talk
                else depths[container.parent] + container.clutter
            )
        content_flags = (
            c.weight > 1 and c.plain_chars and not depth
            for c, depth in zip(self._containers, depths)
        )
        penalty = OUTCLASSED_PENALTY if any(content_flags) else CLUTTER_PENALTY
        return [penalty**depth for depth in depths]

    def _sequels(self) -> Iterator[tuple[int, int]]:
        """Yield pairs of adjacent siblings where the second may continue an article started in the first.

        The first must have a title and paragraphs but no content marker. The second must have multiple paragraphs and
        no title, and must not be a grid column.
        """
        children = defaultdict(list)
        for index, container in enumerate(self._containers):
            if index and container.weight and not container.clutter:
                children[container.parent].append(index)
        for pair in (
            pair for siblings in children.values() for pair in pairwise(siblings)
        ):
            first, second = (self._containers[index] for index in pair)
            starts_article = first.has_title and first.paragraphs and first.weight == 1
            if (
                starts_article
                and second.paragraphs > 1
                and not (second.has_title or GRID_COLUMN_PATTERN.search(second.name))
            ):
                yield pair


def _strip_serial_numbers(name: str) -> str:
    return SERIAL_NUMBER.sub(r"\1", name)


def _extend_path_hash(path: int, step: str) -> int:
    return xxhash.xxh64_intdigest(step, path) >> 1
