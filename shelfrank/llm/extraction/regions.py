"""Classify a page's text slots as article content or boilerplate.

The wrapper provides host-level statistics: which text is constant across pages, which is mostly links, and how much
variable text each element holds on average. The article is the innermost element containing most of that text. Tag
and class names are also used, since a wrapper cannot distinguish an article from ads or comments, which vary too.
"""

import re
from collections.abc import Iterator

from shelfrank.llm.extraction.expressions import GROUP, TEXT, Term, align

# Text counts as part of the template if it is identical on at least this many distinct pages.
MIN_TEMPLATE_PAGES = 3
MAX_LINK_DENSITY = 0.6

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav search select".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus footer header hidden masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar".split()
)
# Some sites wrap the whole page in a form, or name the article's container after the sidebar it contains.
_LAYOUT_MARKERS = frozenset(["form", "sidebar"])
# Names such as "has-sidebar" or "tag-cookies" describe the page, not the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(^|-)(has|with|no|and|overflow)-|^(tag|category)-"
)

_HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6", "hgroup"])
_PROSE_TAGS = _HEADING_TAGS | {"p", "blockquote", "pre"}
_CONTAINER_TAGS = frozenset(
    ["article", "center", "div", "form", "main", "section", "table", "td", "tr"]
)


def _get_tag(term: Term) -> str:
    return term.label.partition(" ")[0]


def _flatten_children(term: Term) -> Iterator[Term]:
    """Yield the term's children, recursively flattening groups."""
    for child in term.children:
        yield from _flatten_children(child) if child.label == GROUP else [child]


def _find_boilerplate_markers(term: Term) -> set[str]:
    tag, *names = term.label.split(" ")
    words = {
        word
        for name in names
        if not _MODIFIER_CLASS_PATTERN.search(name)
        for word in name.split("-")
    }
    return (words & _BOILERPLATE_KEYWORDS) | ({tag} & _BOILERPLATE_TAGS)


def _is_declared_article(term: Term) -> bool:
    tag, *names = term.label.split(" ")
    return tag in ("article", "main") or "article-body" in names


def _contains_titled_article(term: Term) -> bool:
    articles = (node for node in term.walk() if _get_tag(node) in ("article", "main"))
    return any(
        _get_tag(article) == "main" or "h1" in map(_get_tag, article.walk())
        for article in articles
    )


def _copy_wrapper_stats(term: Term, wrapper: Term) -> None:
    """Copy host-level statistics to each term that aligns with the wrapper."""
    term.count, term.chars, term.link_chars, term.constant = (
        wrapper.count,
        wrapper.chars,
        wrapper.link_chars,
        wrapper.constant,
    )
    term.pages = wrapper.pages
    for child, wrapper_child in align(
        list(_flatten_children(term)), list(_flatten_children(wrapper))
    ):
        if child and wrapper_child:
            _copy_wrapper_stats(child, wrapper_child)


def _is_link_list(term: Term) -> bool:
    slots = term.walk()
    return sum(slot.link_chars for slot in slots) > MAX_LINK_DENSITY * sum(
        slot.chars for slot in slots
    )


def _count_non_link_chars(term: Term) -> int:
    return sum(slot.chars - slot.link_chars for slot in term.walk())


def _relabel_layout_containers(page: Term) -> None:
    """Relabel a form or sidebar as a ``div`` if it contains a title, paragraphs and most of the page's text."""
    half_page_chars = _count_non_link_chars(page) / 2
    for term in page.walk():
        markers = _find_boilerplate_markers(term)
        if (
            markers
            and markers <= _LAYOUT_MARKERS
            and _count_non_link_chars(term) > half_page_chars
            and {"h1", "p"} <= set(map(_get_tag, term.walk()))
        ):
            term.label = "div"


def _remove_boilerplate(term: Term, in_article: bool = False) -> None:
    """Remove elements with boilerplate markers or high link density, keeping the headings in an article's header."""
    in_article = in_article or _is_declared_article(term)
    content_nodes = []
    for child in _flatten_children(term):
        markers = (
            set()
            if _contains_titled_article(child)
            else _find_boilerplate_markers(child)
        )
        if markers == {"header"} and (
            in_article or re.search(r"\b(article|entry|post)-header", child.label)
        ):
            content_nodes += [
                node for node in child.walk() if _get_tag(node) in _HEADING_TAGS
            ]
        elif not markers:
            _remove_boilerplate(child, in_article)
            if (
                _get_tag(child) in _PROSE_TAGS
                or _get_tag(term) in _PROSE_TAGS
                or not _is_link_list(child)
            ):
                content_nodes.append(child)
            elif _get_tag(child) in ("li", "td", "th", TEXT) and _get_tag(term) not in (
                "article",
                "div",
                "main",
                "section",
            ):
                content_nodes.append(child)
    term.children = content_nodes


def _is_template(slot: Term) -> bool:
    return slot.constant is not None and slot.pages >= MIN_TEMPLATE_PAGES


def _remove_template(term: Term) -> None:
    """Remove constant template text, except for titles and terms that repeat within a page."""
    if _get_tag(term) != "h1" and not term.repeated:
        term.children = [
            child
            for child in term.children
            if child.repeated or not _is_template(child)
        ]
        for child in term.children:
            _remove_template(child)


def _content_weight(term: Term) -> float:
    """Return the non-link character count per occurrence, so a list of records is weighted as a single record."""
    if term.label == TEXT:
        return (term.chars - term.link_chars) / term.count
    child_counts = (
        (
            min(child.count, term.count)
            if _get_tag(child) in ("div", "li", "article")
            else child.count
        )
        for child in term.children
    )
    return (
        sum(
            _content_weight(child) * count
            for child, count in zip(term.children, child_counts)
        )
        / term.count
    )


def _find_article_root(term: Term) -> Term:
    """Descend while one container holds most of the text and no sibling heading or paragraph would be dropped."""
    candidates = [(_content_weight(child), child) for child in term.children]
    candidates = [(weight, child) for weight, child in candidates if weight > 0]
    if _get_tag(term) == "article" or not candidates:
        return term
    semantic_candidates = [
        (weight, child)
        for weight, child in candidates
        if any(_get_tag(node) in ("article", "main") for node in child.walk())
    ]
    weight, best_child = max(
        semantic_candidates or candidates, key=lambda entry: entry[0]
    )
    total = sum(weight for weight, _ in candidates)
    siblings = [child for _, child in candidates if child is not best_child]
    if semantic_candidates and (
        _contains_titled_article(best_child) or weight > total / 4
    ):
        return _find_article_root(best_child)
    has_prose_sibling = any(_get_tag(child) in _PROSE_TAGS for child in siblings)
    return (
        _find_article_root(best_child)
        if _get_tag(best_child) in _CONTAINER_TAGS
        and weight > total / 2
        and not has_prose_sibling
        else term
    )


def compute_article_mask(shape: Term, wrapper: Term | None) -> list[bool]:
    """Return whether each term in ``shape.walk()`` belongs to the article. Mutates ``shape``.

    Terms missing from the wrapper fall back to the statistics of pages with this exact shape. If only boilerplate
    varies, the pages are treated as duplicates of one article and their constant text is kept.
    """
    terms = shape.walk()
    if wrapper:
        _copy_wrapper_stats(shape, wrapper)
    _relabel_layout_containers(shape)
    _remove_boilerplate(shape)
    slots = [term for term in shape.walk() if term.label == TEXT]
    if (
        wrapper
        and sum(slot.chars for slot in slots if slot.constant is None)
        > sum(slot.chars for slot in slots) / 10
    ):
        _remove_template(shape)
    article_term_ids = set(map(id, _find_article_root(shape).walk()))
    return [id(term) in article_term_ids for term in terms]
