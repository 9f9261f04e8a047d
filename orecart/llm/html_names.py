"""Keyword heuristics for classifying HTML elements by class, id and other naming attributes."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import lru_cache

NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop", "aria-label")

# Keywords for boilerplate embedded in the content, such as ads. These also apply to inline elements.
INLINE_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle adsense advert advertisement advertising adverts promo share sharing sponsor
    sponsored""".split()
)
# Keywords for boilerplate surrounding the main content.
BOILERPLATE_NAMES = INLINE_BOILERPLATE_NAMES | frozenset(
    """alert alertdialog banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo
    cookie cookies copyright dialog disclaimer discussion disqus footer gdpr login mainmenu masthead menu menubar modal
    nav navbar navigation newsletter notice pager pagination popup recommended related replies reply respond responses
    sidebar sidenav signup social submenu subscribe toolbar topbar topnav widget""".split()
)
# Keywords that distinguish a site header from an article header.
SITE_HEADER_NAMES = frozenset("header main page site top".split())
TEXT_HEADER_NAMES = frozenset("article entry post story".split())

COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? |user )?comments?( \(\d+\))?:?|\d+ (reply|replies|responses?)|leave a (comment|reply)",
    re.IGNORECASE,
)

_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Modifier classes like "has-sidebar" or "category-social" describe an element's contents or topic, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(has|with|without|category|tag)[-_]\S+")


def extract_element_names(
    tag: str, attributes: Mapping[str, str | None]
) -> frozenset[str]:
    """The lower-case words in an element's naming attributes and, if it is a custom element, in its tag."""
    labels = " ".join(filter(None, map(attributes.get, NAMING_ATTRIBUTES)))
    return _tokenize_labels(f"{tag} {labels}" if "-" in tag else labels)


def is_inline_boilerplate(tag: str, names: frozenset[str]) -> bool:
    """Whether an inline or custom element is named as no part of the text around it."""
    return not names.isdisjoint(
        BOILERPLATE_NAMES if "-" in tag else INLINE_BOILERPLATE_NAMES
    )


@lru_cache(maxsize=4096)
def _tokenize_labels(labels: str) -> frozenset[str]:
    return frozenset(
        word.lower()
        for word in _WORD_PATTERN.findall(_MODIFIER_CLASS_PATTERN.sub("", labels))
    )
