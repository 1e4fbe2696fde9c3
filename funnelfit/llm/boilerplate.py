"""Classify a page's blocks as content or boilerplate, based on their frequency across its host."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

from funnelfit.llm.html_blocks import (
    ARTICLE,
    CODE,
    FURNITURE,
    LINKS,
    MAIN,
    NAMED,
    SUBHEADING,
    TITLE,
    Block,
)

# Keywords typical of site notices and calls to action, in English, German, French and Spanish.
NOTICE_WORDS = (
    *(
        "cookie",
        "cookies",
        "javascript",
        "privacy policy",
        "terms of use",
        "terms of service",
    ),
    *(
        "newsletter",
        "subscribe",
        "sign up",
        "log in",
        "follow us",
        "share this",
        "read more",
    ),
    *(
        "advertisement",
        "sponsored",
        "affiliate links",
        "donate",
        "support our",
        "support us",
    ),
    *("datenschutzerklärung", "abonnieren", "anzeige"),
    *("politique de confidentialité", "abonnez-vous", "publicité"),
    *("política de privacidad", "suscríbete", "publicidad"),
)

_LINK_WEIGHT = 1e-6


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying repeated text as boilerplate. None depends on the host's size.

    Text counts as repeated if it has at least ``least_bytes`` bytes and appears on at least
    ``least_pages`` pages of its host. Articles also quote each other, so repeated text in an article
    body needs more evidence: it must contain one of ``notice_words``, or appear verbatim on at least
    ``house_pages`` pages and on no other host.
    """

    least_bytes: int = 40
    least_pages: int = 2
    house_pages: int = 16
    notice_words: tuple[str, ...] = NOTICE_WORDS

    def reads_as_notice(self, text: str) -> bool:
        """Return whether the text contains a notice keyword (whole-word, case-insensitive)."""
        lowered = text.lower()
        candidates = (word for word in self.notice_words if word in lowered)
        return any(re.search(rf"\b{re.escape(word)}\b", lowered) for word in candidates)


def select_content_blocks(
    blocks: Block,
    page_counts: np.ndarray,
    host_only_counts: np.ndarray,
    rule: BoilerplateRule,
) -> np.ndarray:
    """Return a mask of the blocks to keep, given one page's blocks as parallel arrays.

    ``page_counts`` is the number of pages on which most of each block is repeated, or 0.
    ``host_only_counts`` is the number with its exact text, or 0 if another host also has that text.
    Repeated boilerplate is removed regardless of its position or container name. The markup is then
    used to remove adverts, comments and teasers from the remaining runs of unique blocks.
    """
    is_candidate = blocks.flags & FURNITURE == 0
    content_flag = next(
        (flag for flag in (ARTICLE, MAIN) if (blocks.flags[is_candidate] & flag).any()),
        0,
    )
    is_candidate &= blocks.flags & content_flag == content_flag
    if not is_candidate.any():
        return is_candidate
    word_counts = np.array([text.count(" ") + 1 for text in blocks.text])
    is_link = blocks.flags & LINKS > 0
    is_title = blocks.flags & TITLE > 0
    weights = (
        word_counts
        * is_candidate
        * (1 - page_counts / (page_counts.max() + 1))
        * np.where(is_link, _LINK_WEIGHT, 1)
    )
    is_body = is_candidate & _find_body_blocks(blocks, weights)
    is_repeated = page_counts > _weighted_median(page_counts[is_body], weights[is_body])
    is_unique = ~_find_template_blocks(
        blocks,
        is_repeated,
        host_only_counts >= rule.house_pages,
        is_body,
        content_flag,
        rule,
    )

    in_prose = is_title | is_body & ~is_repeated & (content_flag == ARTICLE)
    keep_mask = is_unique & is_candidate & (~is_link | in_prose)
    if content_flag == ARTICLE or not (keep_mask & is_body).any():
        return keep_mask
    return _expand_body(
        blocks, word_counts, keep_mask, keep_mask & is_body, keep_mask & is_title
    )


def _find_template_blocks(
    blocks: Block,
    is_repeated: np.ndarray,
    is_host_boilerplate: np.ndarray,
    is_body: np.ndarray,
    content_flag: int,
    rule: BoilerplateRule,
) -> np.ndarray:
    """Return a mask of repeated blocks, except the article's title, headings, code and quotes."""
    is_structural = (is_body | (content_flag == ARTICLE)) & (
        blocks.flags & (SUBHEADING | CODE) > 0
    )
    is_repeated = is_repeated & (blocks.flags & TITLE == 0)
    is_quote = is_repeated & is_body & ~is_host_boilerplate
    if not content_flag:
        is_quote &= ~_find_header_footer_blocks(is_repeated, is_body)
    for index in np.flatnonzero(is_quote):
        is_quote[index] = not rule.reads_as_notice(blocks.text[index])
    return is_repeated & ~is_quote & ~is_structural


def _find_body_blocks(blocks: Block, weights: np.ndarray) -> np.ndarray:
    """Return a mask of the article body: the blocks in the slot with the highest weight.

    Container weights are squared, so one long text outweighs many comments. Unnamed containers can
    share a slot by chance, so they are included only at half the slot's top container weight or more.
    """
    _, slots = np.unique(blocks.slot, return_inverse=True)
    _, containers = np.unique(slots << 32 | blocks.container, return_inverse=True)
    container_weights = np.bincount(containers, weights)[containers]
    in_best_slot = (
        slots == slots[np.bincount(slots, weights * container_weights)[slots].argmax()]
    )
    meets_min_weight = 2 * container_weights >= container_weights[in_best_slot].max()
    return in_best_slot & (meets_min_weight | (blocks.flags & NAMED > 0))


def _find_header_footer_blocks(
    is_repeated: np.ndarray, is_body: np.ndarray
) -> np.ndarray:
    """Mark leading and trailing runs of repeated blocks that no container separates from the body."""
    leading, trailing = (
        np.logical_and.accumulate(mask) for mask in (is_repeated, is_repeated[::-1])
    )
    return leading & is_body[0] | trailing[::-1] & is_body[-1]


def _expand_body(
    blocks: Block,
    word_counts: np.ndarray,
    keep_mask: np.ndarray,
    is_body: np.ndarray,
    is_title: np.ndarray,
) -> np.ndarray:
    """Expand the body to adjacent unique blocks when the markup does not declare an article.

    Runs beyond the surrounding boilerplate are treated as teasers or comments. So are blocks outside
    the body's container, unless they hold most of the text and the container has no title.
    """
    indices = np.arange(len(keep_mask))
    run_ids = np.cumsum(~keep_mask)
    first, last = indices[is_body | is_title][[0, -1]]
    expanded_mask = keep_mask & (run_ids >= run_ids[first]) & (run_ids <= run_ids[last])
    container_start = blocks.container[is_body].min()
    container_end = blocks.container_end[is_body].max()
    is_nested = (blocks.container >= container_start) & (
        blocks.container < container_end
    )
    core_mask = expanded_mask & (is_nested | (indices >= first) & (indices <= last))
    is_complete = (is_body & is_title).any() or 2 * word_counts[
        core_mask
    ].sum() >= word_counts[expanded_mask].sum()
    return core_mask if is_complete else expanded_mask


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> int:
    order = values.argsort()
    cumulative_weights = weights[order].cumsum()
    return values[order[cumulative_weights.searchsorted(cumulative_weights[-1] / 2)]]
