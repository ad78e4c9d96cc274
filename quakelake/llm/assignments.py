"""Reads source code and configuration as pairs of a name and its value.

One scan over a text cuts it into words, quoted strings, operators and
brackets, whatever the language, and follows which name waits for a value:
``name = "x"``, ``"name": "x"``, ``name: str = "x"``, ``table["name"] = "x"``,
``set("name", "x")``, ``name=x&other=y``, ``<name>x</name>``, also with the value in
brackets or on the next line. Calls, attributes and comparisons give no value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

#: Parts of the names that hold secrets. Such a word before "=" is a name, never the type of another.
TELLING = "pass|pwd|secret|key|token|credential|auth"
_TOKEN = re.compile(
    r"""
      \\.
    | <(?P<element>[\w.:-]++)>(?P<content>[^<>\n]*+)</
    | (?<!\w)[bBfFrRuU]{0,2}(?P<quote>\"{3}|'{3}|["'`])(?P<string>(?:(?!(?P=quote))[^\\\n]|\\.)*+)(?P=quote)
    | (?P<word>[A-Za-z_$][\w$]*+(?:[.-][\w$]++)*+)
    | (?P<comparison>[=!<>~]=++|=~)
    | (?P<operator>:=|=>|=|:(?:(?![^=:\n]*(?i:"""
    + TELLING
    + r"""))[ \t]*+[A-Za-z_&][\w.|<>\[\]&?' \t]*+=(?=[ \t]*+[bBfFrRuU]{0,2}["'`(]))?)
    | (?P<mark>[(),\[\]{};&])
    """,
    re.VERBOSE,
)
#: A value without quotes, and the character behind it if that tells what it is.
_BARE = re.compile(r"""[ \t]*+([^\s"'`,;&<>()\[\]{}=:\\]++(?:=++(?![^\s"'`,;&<>()\[\]{}]))?)(["'`(\[=:]?)""")
_PATH = re.compile(r"[A-Za-z_$][\w$]*+(?:(?:\.|->)[A-Za-z_$][\w$]*+)*+")


class Pair(NamedTuple):
    """``text[start:end]`` is the value of ``name``; ``reference`` if it may be another name."""

    name: str
    start: int
    end: int
    reference: bool


def _is_reference(value: str) -> bool:
    """True for names and attributes; letters and digits mixed in one piece are more likely a value."""
    pieces = re.split(r"\.|->", value)
    mixed = any(re.search("[0-9]", p) and "_" not in p and (len(pieces) == 1 or len(p) >= 16) for p in pieces)
    return bool(_PATH.fullmatch(value)) and not mixed


def pairs(text: str) -> Iterator[Pair]:
    """The pairs of ``text`` in order, in time proportional to its length."""
    name = target = None  # the name read last, and the one that waits for its value
    at, argument, opened = 0, False, False
    while token := _TOKEN.search(text, at):
        at, kind = token.end(), token.lastgroup
        after_bracket, opened = opened, token[0] == "("
        if kind == "content":
            yield Pair(token["element"], *token.span("content"), False)
            name = target = None
        elif kind == "string":
            if target:
                yield Pair(target, *token.span("string"), False)
                name = target = None
            else:
                name, argument = token["string"], after_bracket
        elif kind == "word":
            name, target, argument = token[0], None, False
        elif kind == "operator" and name:
            target = name
            bare = _BARE.match(text, at)
            if bare and bare[2] in ("=", ":"):
                name, target, at = bare[1], None, bare.end(1)
            elif bare and bare[2] not in ('"', "'", "`"):
                if bare[2] == "":
                    yield Pair(target, *bare.span(1), _is_reference(bare[1]))
                name, target, at = bare[1], None, bare.end(1)
        elif kind == "mark" and token[0] == "," and argument:
            target, argument = name, False
        elif kind == "comparison" or (kind == "mark" and token[0] not in "([]"):
            name = target = None
