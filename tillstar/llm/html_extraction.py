"""Extract the main text of web pages by two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block independently by link density, length and stop-word density.
This resolves long prose and link lists, but not short blocks. In the second pass, unresolved blocks
inherit the label of the nearest resolved neighbour. Distance is measured in the DOM tree, so a
short final paragraph is grouped with its enclosing article rather than the footer that follows it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.batches import split_batches
from tillstar.llm.html_blocks import HEADINGS, Block, parse_blocks
from tillstar.llm.stop_words import STOP_WORDS
from tillstar.llm.text import text_or_empty

BATCH_BYTES = 4 << 20


class BlockLabel(Enum):
    """First-pass block label. `NEAR_GOOD` and `AMBIGUOUS` are resolved from neighbouring blocks.

    `KEYWORDS` is long text with few or no stop words. It is treated as `BAD` except inside an
    article, where it may be a table.
    """

    GOOD = auto()
    BAD = auto()
    KEYWORDS = auto()
    NEAR_GOOD = auto()
    AMBIGUOUS = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    few_links: float = 0.2
    many_links: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block) -> BlockLabel:
        """Classify a block independently of its neighbours."""
        is_link_heavy = block.link_density > self.many_links and block.tag != "h1"
        is_copyright_notice = "©" in block.text and len(block.text) < self.long_length
        if (
            block.is_furniture
            or is_link_heavy
            or is_copyright_notice
            and not block.article_depth
        ):
            return BlockLabel.BAD
        if len(block.text) < self.short_length or block.link_density > self.few_links:
            return BlockLabel.AMBIGUOUS
        words = block.text.lower().split()
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if (
            stop_word_density >= self.many_stop_words
            and len(block.text) >= self.long_length
        ):
            return BlockLabel.GOOD
        if stop_word_density >= self.few_stop_words:
            return BlockLabel.NEAR_GOOD
        return (
            BlockLabel.AMBIGUOUS
            if block.tag in ("p", "pre", *HEADINGS)
            else BlockLabel.KEYWORDS
        )


class _Neighbour(NamedTuple):
    """Proximity and label of a resolved neighbouring block. Closer neighbours compare greater."""

    shared_depth: int
    is_sibling: bool
    is_alike: bool
    is_good: bool


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules()
) -> DataFrame:
    """Extract the main text from each row's full `html`.

    Returns `page_id`, `url`, `text` and `n_chars` for each input row. The text is empty if the HTML
    is null, empty or has no main content. Rows are processed independently without a shuffle, so
    null and duplicate ids pass through. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            texts = [
                extract_page_text(html, rules) for html in batch["text"].to_pylist()
            ]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    html_df = pages_df.select(
        "page_id", "url", F.make_valid_utf8(text_or_empty("html")).alias("text")
    )
    extracted_df = html_df.mapInArrow(extract_partition, html_df.schema)
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return one content block per line, with HTML entities decoded and whitespace collapsed."""
    blocks = parse_blocks(html)
    titles = [block for block in blocks if block.tag == "h1"]
    content_blocks = _select_content_blocks(blocks, rules)
    if (
        titles
        and all(title.is_furniture for title in titles)
        and not any(map(_is_in_article_or_main, content_blocks))
    ):
        content_blocks = _select_content_blocks(
            parse_blocks(html, trust_wrappers=False), rules
        )
    return "\n".join(block.text for block in content_blocks)


def _is_in_article_or_main(block: Block) -> bool:
    return bool(block.article_depth or block.main_depth)


def _select_content_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    labels = [rules.label(block) for block in blocks]
    article_depths = _article_depths(blocks, labels)
    if any(article_depths):
        labels = [
            label if depth else BlockLabel.BAD
            for label, depth in zip(labels, article_depths)
        ]
    else:
        labels = [
            BlockLabel.BAD if label is BlockLabel.KEYWORDS else label
            for label in labels
        ]
        _promote_longest_paragraph(blocks, labels)
    content_mask = list(_classify_by_context(blocks, labels, article_depths))
    content_blocks = [
        block for block, is_content in zip(blocks, content_mask) if is_content
    ]
    # Drop a trailing heading that introduces a removed section, such as the comments.
    if (
        len(content_blocks) > 1
        and content_blocks[-1].tag in HEADINGS
        and not content_mask[-1]
    ):
        next_block = blocks[len(content_mask) - content_mask[::-1].index(True)]
        if next_block.shared_depth >= content_blocks[-1].depth - 1:
            content_blocks.pop()
    return content_blocks


def _article_depths(blocks: list[Block], labels: list[BlockLabel]) -> list[int]:
    """Return the depth of each block's article container, or 0 for blocks outside it.

    Article or main markup is ignored if it contains neither the title nor prose while the page has
    prose elsewhere.
    """
    has_prose = BlockLabel.GOOD in labels
    content_signals = [
        label is BlockLabel.GOOD
        or label is not BlockLabel.BAD
        and (block.tag == "h1" or not has_prose)
        for block, label in zip(blocks, labels)
    ]
    for depths in [b.article_depth for b in blocks], [b.main_depth for b in blocks]:
        if any(
            depth and has_signal for depth, has_signal in zip(depths, content_signals)
        ):
            return depths
    return _infer_article_depths(blocks, labels) or [0] * len(blocks)


def _infer_article_depths(
    blocks: list[Block], labels: list[BlockLabel]
) -> list[int] | None:
    """Infer article depths for a page without usable article or main markup.

    The container is the smallest element that encloses the title and most of the prose.
    """
    weights = [
        len(b.text) * (label is not BlockLabel.BAD) for b, label in zip(blocks, labels)
    ]
    title_index = next(
        (k for k, block in enumerate(blocks) if block.tag == "h1" and weights[k]), None
    )
    if title_index is None:
        return None
    boundary_depths = [block.shared_depth for block in blocks]
    preceding_depths = list(accumulate(boundary_depths[title_index:0:-1], min))[::-1]
    shared_depths = [
        *preceding_depths,
        blocks[title_index].depth,
        *accumulate(boundary_depths[title_index + 1 :], min),
    ]
    weights[title_index], remaining_weight = (
        0,
        (sum(weights) - weights[title_index]) / 2,
    )
    for depth, weight in sorted(zip(shared_depths, weights), reverse=True):
        if (remaining_weight := remaining_weight - weight) < 0:
            return (
                [depth * (d >= depth) for d in shared_depths]
                if depth > min(shared_depths)
                else None
            )
    return None


def _promote_longest_paragraph(blocks: list[Block], labels: list[BlockLabel]) -> None:
    """Relabel the longest candidate paragraph as `GOOD`, in place, if no block has that label.

    This gives the second pass a label to propagate on short pages.
    """
    candidate_indices = [
        k
        for k, label in enumerate(labels)
        if label is BlockLabel.NEAR_GOOD
        or label is BlockLabel.AMBIGUOUS
        and blocks[k].tag == "p"
    ]
    if candidate_indices and BlockLabel.GOOD not in labels:
        labels[max(candidate_indices, key=lambda k: len(blocks[k].text))] = (
            BlockLabel.GOOD
        )


def _classify_by_context(
    blocks: list[Block], labels: list[BlockLabel], article_depths: list[int]
) -> Iterator[bool]:
    boundary_depths = [block.shared_depth for block in blocks]
    before = _find_previous_neighbours(blocks, labels, article_depths, boundary_depths)
    after = _find_previous_neighbours(
        blocks[::-1], labels[::-1], article_depths[::-1], [0, *boundary_depths[:0:-1]]
    )[::-1]
    for block, label, article_depth, previous, following in zip(
        blocks, labels, article_depths, before, after
    ):
        nearest = max(previous, following)
        if label in (BlockLabel.GOOD, BlockLabel.BAD):
            yield label is BlockLabel.GOOD
        elif article_depth and nearest.shared_depth <= article_depth:
            yield True
        elif previous[:3] != following[:3]:
            yield nearest.is_good
        elif block.tag in HEADINGS:
            yield following.is_good
        else:
            yield (any if label is BlockLabel.NEAR_GOOD else all)(
                (previous.is_good, following.is_good)
            )


def _find_previous_neighbours(
    blocks: Sequence[Block],
    labels: Sequence[BlockLabel],
    article_depths: Sequence[int],
    boundary_depths: Sequence[int],
) -> list[_Neighbour]:
    """Return each block's previous `GOOD` or `BAD` neighbour. The page boundary counts as `BAD`.

    Boilerplate inside an article, such as an advert, is skipped because it is not evidence that
    the adjacent blocks are boilerplate.
    """
    page_depth = min(boundary_depths[1:], default=0) if BlockLabel.BAD in labels else 0
    neighbours = []
    previous = None
    is_good = False
    shared_depth = 0
    for block, label, article_depth, boundary_depth in zip(
        blocks, labels, article_depths, boundary_depths
    ):
        shared_depth = min(shared_depth, boundary_depth)
        is_sibling = (
            previous is not None and previous.depth == block.depth <= shared_depth + 1
        )
        is_same_tag_sibling = is_sibling and previous.tag == block.tag
        neighbours.append(
            _Neighbour(
                max(shared_depth, page_depth), is_sibling, is_same_tag_sibling, is_good
            )
        )
        if label in (BlockLabel.GOOD, BlockLabel.BAD) and not (
            article_depth and block.is_furniture
        ):
            previous = block
            is_good = label is BlockLabel.GOOD
            shared_depth = block.depth
    return neighbours
