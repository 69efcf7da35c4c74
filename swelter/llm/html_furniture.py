"""Heuristics for detecting boilerplate (non-article) elements from a page's own markup."""

import re
from collections.abc import Mapping

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment commentlist comments "
    "consent cookie cookies copyright disclaimer discussion footer gdpr legal login masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo recommended related replies responses share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)

# Headings that introduce comment sections and related articles.
BOILERPLATE_CAPTION = re.compile(
    r"(?:\d+ (?:comments?|responses?|replies)|(?:readers?'? )?comments(?: \(\d+\))?|leave a (?:reply|comment)"
    r"|related (?:articles|posts|stories)):?",
    re.IGNORECASE,
)

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def is_furniture(
    tag: str, attributes: Mapping[str, str], check_id: bool = True
) -> bool:
    """Return whether a start tag marks its element as boilerplate or hidden."""
    if (
        tag in BOILERPLATE_TAGS
        or "hidden" in attributes
        or attributes.get("role", "").lower() in BOILERPLATE_ROLES
    ):
        return True
    if "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]):
        return True
    names = (
        f"{attributes.get('class', '')} {attributes.get('id', '') if check_id else ''}"
    )
    return len(names) > 1 and not BOILERPLATE_KEYWORDS.isdisjoint(
        map(str.lower, _NAME_PART.findall(_STATE_CLASS.sub("", names)))
    )
