"""Parse HTML into one text line per block element, with each line's zone classified from the markup."""

import re
from collections import Counter
from html import unescape

# Line zones: no markup signal, marked article content, surrounding boilerplate (FURNITURE), or not rendered.
UNMARKED, ARTICLE, FURNITURE, HIDDEN = range(4)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
# Matches a comment, raw-text element, tag or declaration. Any of them may be truncated at the end of the page.
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|iframe|noscript)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#0*+[0-9]{8,};?")

# Element names from the HTML standard.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role attribute that identify boilerplate or article content.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)(?:ads?|advert\w*|aside|banner|breadcrumbs?"
    r"|colophon|comments?|complementary|consent|contentinfo|cookies?|copyright|footer|gdpr|masthead|menu|modal|nav"
    r"|navbar|navigation|newsletter|notice|pagination|popup|promo|rail|related|replies|reply|share|sidebar|social"
    r"|sponsor\w*|subscribe|toolbar|widget)(?![a-z])"
)
_HEADER_NAME_PATTERN = re.compile(
    r"(?<!\S)(?:(?:site|page|top)[-_]?)?(?:header|bar)(?!\S)"
)
_ARTICLE_NAME_PATTERN = re.compile(r"(?<!\S)(?:article|main|main[-_]?content)(?!\S)")
# An unmarked line is treated as a menu if its link density exceeds this threshold.
_MENU_LINK_DENSITY = 0.6


def extract_page_lines(html: str) -> list[tuple[str, int]]:
    """Return the text and zone of every block with visible text, in document order.

    Character references are decoded and whitespace is collapsed to single spaces. Unclosed elements
    are closed with their parent, and unmatched end tags are ignored.
    """
    lines, fragments, link_words = [], [], []
    stack, open_counts, zone = [("", UNMARKED)], Counter(), UNMARKED

    def flush_line() -> None:
        if text := " ".join("".join(fragments).split()):
            is_menu = zone == UNMARKED and len(
                "".join(link_words)
            ) > _MENU_LINK_DENSITY * (len(text) - text.count(" "))
            lines.append((text, FURNITURE if is_menu else zone))
        fragments.clear()
        link_words.clear()

    def close_element(name: str) -> None:
        while open_counts[name]:
            closed_tag, _ = stack.pop()
            open_counts[closed_tag] -= 1
            if closed_tag == name:
                break

    parts = [None] * 4 + _MARKUP_PATTERN.split(html.removeprefix("\N{BYTE ORDER MARK}"))
    for closing_slash, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if tag:
            tag = tag.lower()
            is_block = tag in _BLOCK_TAGS
            if is_block and fragments:
                flush_line()
            if tag == "br":
                fragments.append(" ")
            elif closing_slash:
                close_element(tag)
            elif tag not in _VOID_TAGS and not (
                tag in _HIDDEN_TAGS and attributes.endswith("/")
            ):
                if is_block:
                    close_element("p")
                if tag in _IMPLICITLY_CLOSED_TAGS and stack[-1][0] == tag:
                    close_element(tag)
                stack.append(
                    (
                        tag,
                        _classify_zone(
                            tag, attributes, stack[-1][1], open_counts["form"] > 0
                        ),
                    )
                )
                open_counts[tag] += 1
            zone = stack[-1][1]
        if text and zone != HIDDEN:
            fragments.append(_decode_entities(text) if "&" in text else text)
            if zone == UNMARKED and open_counts["a"]:
                link_words += fragments[-1].split()
    flush_line()
    return lines


def _decode_entities(text: str) -> str:
    return unescape(
        re.sub(
            "&#0+(?=[0-9])",
            "&#",
            _OVERSIZED_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text),
        )
    )


def _classify_zone(tag: str, attributes: str, parent_zone: int, in_form: bool) -> int:
    """Return the zone of an element's content. Inline boilerplate is hidden to keep the enclosing line intact."""
    if parent_zone == HIDDEN or tag in _HIDDEN_TAGS:
        return HIDDEN
    names = ""
    if (
        attributes
        and tag not in ("html", "body")
        and (parent_zone != FURNITURE or tag in _BLOCK_TAGS)
    ):
        attr_values = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
        }
        if "hidden" in attr_values or "display:none" in attr_values.get(
            "style", ""
        ).replace(" ", ""):
            return HIDDEN
        names = " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
    if tag == "main":
        return ARTICLE
    if tag == "header" or names and _HEADER_NAME_PATTERN.search(names):
        return ARTICLE if parent_zone == ARTICLE else FURNITURE
    if tag in _BOILERPLATE_TAGS or names and _BOILERPLATE_NAME_PATTERN.search(names):
        return FURNITURE if tag in _BLOCK_TAGS else HIDDEN
    is_article = (
        tag == "article"
        or names
        and tag in _BLOCK_TAGS
        and _ARTICLE_NAME_PATTERN.search(names)
    )
    return (
        ARTICLE if is_article and (parent_zone != FURNITURE or in_form) else parent_zone
    )
