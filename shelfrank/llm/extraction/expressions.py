"""Union-free regular expressions over tags and text, inferred as in RoadRunner (Crescenzi et al., 2001).

An expression is a sequence of terms: text slots, elements with nested sequences, and repeated groups. Any term may
be optional. A page is an expression that matches only itself. Aligning two expressions generalizes them: a text
mismatch turns a constant into a slot, and a tag mismatch makes the unmatched terms repeated or optional.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

TEXT = "#text"
GROUP = "#group"

# Maximum number of adjacent terms in a repeating pattern, such as a heading followed by its paragraphs.
_MAX_REPEAT_LENGTH = 3


@dataclass(slots=True)
class Term:
    """An expression node with its occurrence ``count`` and, for slots, total ``chars`` and ``link_chars``.

    A slot's ``constant`` is a hash of its text, or ``None`` if the text varies. ``pages`` is the number of pages
    with distinct content that contain the term, and is populated during aggregation.
    """

    label: str
    children: list["Term"] = field(default_factory=list)
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int | None = None
    pages: int = 0
    optional: bool = False
    repeated: bool = False
    blocks: list[int] = field(default_factory=list)

    @property
    def name(self) -> str:
        """The alignment key: the term's label or, for a group, the names of its children."""
        return (
            f"({' '.join(child.name for child in self.children)})"
            if self.label == GROUP
            else self.label
        )

    def walk(self) -> list["Term"]:
        """Return this term and its descendants in breadth-first order."""
        terms = [self]
        for term in terms:
            terms += term.children
        return terms

    def absorb(self, other: "Term") -> None:
        """Generalize this term in place to also match ``other``, which must have the same name and is consumed."""
        self.count += other.count
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.pages += other.pages
        self.optional |= other.optional
        self.repeated |= other.repeated
        self.blocks += other.blocks
        if self.constant != other.constant:
            self.constant = None
        if self.children or other.children:
            self.children = _generalise(self.children, other.children)

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        if self.label == TEXT:
            body = "{slot}" if self.constant is None else "{constant}"
        else:
            body = f"({inner})" if self.label == GROUP else f"<{self.label}>{inner}</>"
        return body + ["", "?", "+", "*"][self.optional + 2 * self.repeated]


def align(
    left: list[Term], right: list[Term]
) -> Iterator[tuple[Term | None, Term | None]]:
    """Align two term sequences by name, preserving order. Unmatched terms are paired with ``None``."""
    left_names = [term.name for term in left]
    right_names = [term.name for term in right]
    if left_names == right_names:
        yield from zip(left, right)
        return
    for opcode, left_start, left_end, right_start, right_end in SequenceMatcher(
        None, left_names, right_names
    ).get_opcodes():
        if opcode == "equal":
            yield from zip(left[left_start:left_end], right[right_start:right_end])
        else:
            yield from ((term, None) for term in left[left_start:left_end])
            yield from ((None, term) for term in right[right_start:right_end])


def _wrap_matching_groups(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Group each slice of ``terms`` that matches one repetition of a group in ``other_terms``."""
    for body in dict.fromkeys(
        tuple(child.name for child in term.children)
        for term in other_terms
        if term.label == GROUP
    ):
        for start in reversed(range(len(terms))):
            if tuple(term.name for term in terms[start : start + len(body)]) == body:
                group = Term(
                    GROUP, terms[start : start + len(body)], terms[start].count
                )
                terms = [*terms[:start], group, *terms[start + len(body) :]]
    return terms


def _generalise(left: list[Term], right: list[Term]) -> list[Term]:
    merged = []
    for left_term, right_term in align(
        _wrap_matching_groups(left, right), _wrap_matching_groups(right, left)
    ):
        if left_term and right_term:
            left_term.absorb(right_term)
        else:
            (left_term or right_term).optional = True
        merged.append(left_term or right_term)
    return merged


def _collapse_last_repeat(terms: list[Term]) -> None:
    """If the trailing terms repeat the preceding pattern, merge both into one repeated term in place."""
    names = [term.name for term in terms[-2 * _MAX_REPEAT_LENGTH :]]
    for length in range(1, min(_MAX_REPEAT_LENGTH + 1, len(terms))):
        suffix = terms[-1] if length == 1 else Term(GROUP, terms[-length:])
        if length > 1 and names[-2 * length : -length] == names[-length:]:
            terms[-2 * length : -length] = [Term(GROUP, terms[-2 * length : -length])]
        elif names[-length - 1] != suffix.name:
            continue
        del terms[-length:]
        terms[-1].absorb(suffix)
        terms[-1].repeated = True
        return


def collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse adjacent repeats: single terms first, then multi-term patterns."""
    merged: list[Term] = []
    for term in terms:
        if merged and merged[-1].label == term.label:
            merged[-1].absorb(term)
            merged[-1].repeated = True
        else:
            merged.append(term)
    if len({term.label for term in merged}) == len(merged):
        return merged
    collapsed: list[Term] = []
    for term in merged:
        collapsed.append(term)
        _collapse_last_repeat(collapsed)
    return collapsed


def dump(term: Term, with_figures: bool = True) -> str:
    """Serialize an expression to JSON. Without statistics, pages of the same shape serialize identically."""

    def encode(node: Term) -> list:
        stats = (
            [node.count, node.chars, node.link_chars, node.constant, node.pages]
            if with_figures
            else []
        )
        return [
            node.label,
            list(map(encode, node.children)),
            int(node.optional),
            int(node.repeated),
            *stats,
        ]

    return json.dumps(encode(term), separators=(",", ":"))


def load(serialized: str) -> Term:
    """Deserialize an expression produced by ``dump``."""

    def decode(
        label: str, children: list, optional: int, repeated: int, *stats: int | None
    ) -> Term:
        return Term(
            label,
            [decode(*child) for child in children],
            *stats,
            optional=bool(optional),
            repeated=bool(repeated),
        )

    return decode(*json.loads(serialized))
