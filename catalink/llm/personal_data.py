"""Personal data in whole texts: patterns, and a skip-chain CRF over mentions.

Patterns find addresses and numbers written in full.  The same entity often
occurs again in a form that no pattern takes: a mailbox name without its host,
a phone number without country code, a card number with other separators.
Each such mention and each pattern match is a node of a conditional random
field.  Neighbouring mentions share a weak potential, and a mention shares a
strong one with the occurrences before and after it of the same entity, and with
the nearest pattern match of it, however far away.  Loopy belief propagation then labels all mentions of a document
consistently.  Pattern matches keep their label.

Texts without a pattern match have no evidence to pass on and need no inference.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Log-potentials: no entity without evidence, one label for mentions of one
#: entity, and for mentions within ``NEAR`` characters.
PLAIN, SAME_ENTITY, NEIGHBOURS, NEAR, ROUNDS = 1.5, 2.5, 0.1, 40, 10
#: Log-potential of a pattern match's label, above all that others can add up to.
SURE = 1e6

_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Possessive runs from their first digit: the same matches, in time linear in the text.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_DIGITS = re.compile("[0-9]+")
_APART = re.compile(r"[ ().\-/]{0,2}")
_WORD = re.compile(r"[\w.%+-]+")
_LOCAL_END = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[int, int, int]  # kind, start, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans that the patterns find, by kind and start."""
    found: list[Span] = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_END:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            found.append((0, start, end))
        # A failed address may still lend its host to the next mark.
        at = text.find("@", max(at + 1, end))
    if not (first := _DIGIT.search(text)):
        return found
    begin = first.start()
    for m in _IP.finditer(text, begin):
        if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
            found.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text, begin):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, m.start(), m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                found.append((3, m.start(), m.end()))
    return found


def _mailbox_mentions(text: str, names: set[str]) -> Iterator[tuple[str, int, int]]:
    """Places where a word is one of ``names``, in any case; a full stop may follow."""
    sizes = sorted({len(name) for name in names}, reverse=True)
    for word in _WORD.finditer(text) if names else ():
        start, stop = word.span()
        for end in (start + size for size in sizes):
            if (end == stop or end < stop and text[end] == ".") and (name := text[start:end].lower()) in names:
                yield name, start, end
                break


def _number_mentions(text: str, numbers: set[str]) -> Iterator[tuple[str, int, int]]:
    """Places where groups of digits, up to two separators apart, make one of ``numbers``."""
    longest = max(map(len, numbers), default=0)
    groups = [m.span() for m in _DIGITS.finditer(text)] if numbers else []
    end = -1
    for i, (start, _) in enumerate(groups):
        digits, last = "", start
        for j in range(i, len(groups)):
            a, b = groups[j]
            if start < end or len(digits) + b - a > longest or not _APART.fullmatch(text, last, a):
                break
            digits, last = digits + text[a:b], b
            if digits in numbers:
                yield digits, start - (text[start - 1 : start] == "("), last
                end = last
                break


def _other_forms(text: str, spans: list[Span]) -> dict[str, list[Span]]:
    """Mentions of each found entity, by entity: its spans, and other forms outside all spans."""
    found: dict[str, list[Span]] = defaultdict(list)
    for kind, start, end in spans:
        value = text[start:end]
        if kind == 0:
            key = value.partition("@")[0].lower()
        else:
            key = "".join(_DIGITS.findall(value))[-10 if kind == 3 else 0 :]
        if kind != 1 and len(key) >= (6 if kind == 0 else 9):
            found[key].append((kind, start, end))
    taken = sorted((start, end) for _, start, end in spans)
    starts = np.array([start for start, _ in taken])
    ends = np.maximum.accumulate([end for _, end in taken])
    names = {key for key, mentions in found.items() if mentions[0][0] == 0}
    for key, start, end in (*_mailbox_mentions(text, names), *_number_mentions(text, found.keys() - names)):
        before = int(np.searchsorted(starts, end)) - 1
        if before < 0 or ends[before] <= start:
            found[key].append((found[key][0][0], start, end))
    return found


def linked(nodes: list[Span], known: set[Span], entities: list[list[int]]) -> list[tuple[int, int, float]]:
    """Pairs of nodes that share a potential, and how strong it is."""
    edges = [(i, i + 1, NEIGHBOURS) for i in range(len(nodes) - 1) if nodes[i + 1][1] - nodes[i][2] < NEAR]
    for group in entities:
        edges += [(a, b, SAME_ENTITY) for a, b in zip(group, group[1:])]
        sure = [i for i in group if nodes[i] in known]
        for i in group:
            at = bisect_left(sure, i)
            near = min(sure[max(0, at - 1) : at + 1], key=lambda j: abs(j - i))
            if near != i:
                edges.append((near, i, SAME_ENTITY))
    return edges


def infer(nodes: list[Span], known: set[Span], entities: list[list[int]]) -> np.ndarray:
    """Most likely label of each node (``len(KINDS)``: none) by loopy belief propagation.

    ``nodes`` are in text order, and ``entities`` lists the nodes that mention
    one entity, in that order too.
    """
    labels = len(KINDS) + 1
    own = np.zeros((len(nodes), labels))
    for i, node in enumerate(nodes):
        own[i, node[0] if node in known else labels - 1] = SURE if node in known else PLAIN
    edges = linked(nodes, known, entities)
    if not edges:
        return own.argmax(1)
    a, b, weight = (np.array(c) for c in zip(*edges))
    source, target, weight = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([weight, weight])
    back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
    messages = np.zeros((len(source), labels))
    for _ in range(ROUNDS + len(nodes)):
        belief = own.copy()
        np.add.at(belief, target, messages)
        out = belief[source] - messages[back]
        # The best label of the source for each label of the target.
        new = np.maximum(out + weight[:, None], out.max(1, keepdims=True))
        new -= new.max(1, keepdims=True)
        if np.abs(new - messages).max() < 1e-6:
            break
        messages = new
    belief = own.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(1)


def all_spans(text: str, patterns: list[Span]) -> list[Span]:
    """The pattern spans and those that inference adds, by kind and start."""
    if not patterns:
        return []
    forms = _other_forms(text, patterns)
    known = set(patterns)
    if not any(node not in known for group in forms.values() for node in group):
        return patterns
    nodes = sorted({*known, *(node for group in forms.values() for node in group)}, key=lambda s: s[1:])
    place = {node: i for i, node in enumerate(nodes)}
    label = infer(nodes, known, [sorted({place[n] for n in group}) for group in forms.values()])
    added, end = [], -1
    for node, kind in zip(nodes, label.tolist()):
        if node not in known and kind < len(KINDS) and node[1] >= end:
            added.append((kind, *node[1:]))
            end = node[2]
    return sorted([*patterns, *added])


_SPANS = "array<struct<kind:string,start:int,stop:int,pattern:boolean>>"


def personal_spans(text: Column) -> Column:
    """Spans of personal data in a text column (code points, end exclusive), by
    kind and start; ``pattern`` tells those that a pattern found.  NULL and
    empty texts have none.  Each row stands for itself, repeated ones too, and an
    empty table gives no rows."""

    @F.arrow_udf(_SPANS)
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            patterns = pattern_spans(value)
            known = set(patterns)
            out.append([{"kind": KINDS[s[0]], "start": s[1], "stop": s[2], "pattern": s in known} for s in all_spans(value, patterns)])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("pattern", pa.bool_())])
        return pa.array(out, pa.list_(kind))

    return find(F.coalesce(text, F.lit("")))


def mask_personal_data(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every span of personal data by its kind in angle brackets."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            kept, at = [], 0
            for kind, start, end in sorted(all_spans(text, pattern_spans(text)), key=lambda s: s[1:]) if text else []:
                if end > at:
                    kept += [text[at:start], f"<{KINDS[kind]}>"] if start >= at else []
                    at = end
            out.append("".join(kept) + text[at:] if kept else text)
        return pa.array(out, pa.string())

    return documents.withColumn(text_col, mask(text_col))
