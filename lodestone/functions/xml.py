"""Schemaless XML to JSON, one XML fragment per row, converted on the executors.

Conversion rules: the element name is the key; attributes become plain keys; a
tag repeated under one parent becomes an array in document order; trimmed text
beside attributes or children goes under ``content`` (an array when children
split it); an empty element is ``""``; the texts ``true``, ``false``, ``null``
and canonical JSON numbers become JSON values while ``007`` stays text;
entities and CDATA give their text; comments, processing instructions and the
XML declaration give nothing; a fragment without any element gives ``{}``. Names
and namespace declarations are kept as written, and nesting may be of any depth.

Fragments that are not well formed, or that carry a DTD, are rejected with a
reason instead of failing the query. Parsing stops where a DTD begins, so no
entity expansion or external resource is ever touched.
"""

from __future__ import annotations

import json
import re
import sys
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
_DECLARATION = re.compile(r"^\s*<\?xml\b[^>]*\?>")
_WRAPPER = "lodestone-fragment"

# Ship this module's code with the UDF, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULT_TYPE = T.StructType([
    T.StructField("json", T.StringType()),
    T.StructField("reason", T.StringType()),
])


class Digits(str):
    """A whole number of any length, kept as its digits."""


class _Dtd(Exception):
    """The fragment declares a document type."""


def typed_text(text: str):
    low = text.lower()
    if low == "true":
        return True
    if low == "false":
        return False
    if low == "null":
        return None
    if _NUMBER.fullmatch(text):
        if any(c in text for c in ".eE"):
            return float(text) if abs(float(text)) != float("inf") else text
        return Digits(text)
    return text


def _accumulate(obj: dict, key: str, value) -> None:
    if key not in obj:
        obj[key] = value
    elif isinstance(obj[key], list):
        obj[key].append(value)
    else:
        obj[key] = [obj[key], value]


def _value(obj: dict, texts: list[str]):
    """What an element stands for, from its attributes and children and its pieces of text."""
    if not obj:
        if not texts:
            return ""
        if len(texts) == 1:
            return typed_text(texts[0])
    for t in texts:
        _accumulate(obj, "content", typed_text(t))
    return obj


class _Builder:
    """Builds values while the parser reads, with one open entry per nesting level."""

    def __init__(self):
        self.open: list[tuple[str, dict, list[str]]] = [("", {}, [])]
        self.text: list[str] = []
        self.result: dict = {}

    def _end_text(self) -> None:
        text = "".join(self.text).strip()
        if text:
            self.open[-1][2].append(text)
        self.text = []

    def start(self, name: str, attributes: dict[str, str]) -> None:
        self._end_text()
        obj: dict = {}
        for k, v in attributes.items():
            _accumulate(obj, k, typed_text(v))
        self.open.append((name, obj, []))

    def text_piece(self, text: str) -> None:
        self.text.append(text)

    def end(self, name: str) -> None:
        self._end_text()
        _, obj, texts = self.open.pop()
        if len(self.open) > 1:
            _accumulate(self.open[-1][1], name, _value(obj, texts))
        else:  # the wrapper: text between root elements gives nothing
            self.result = obj

    def dtd(self, *_) -> None:
        raise _Dtd


def json_text(value) -> str:
    """Compact JSON with sorted keys; walks nested values with a list, not by recursion."""
    out, todo = [], [(False, value)]
    while todo:
        written, item = todo.pop()
        if written or isinstance(item, Digits):
            out.append(item)
        elif isinstance(item, (dict, list)):
            keys = sorted(item) if isinstance(item, dict) else range(len(item))
            steps = [(True, "{" if isinstance(item, dict) else "[")]
            for n, k in enumerate(keys):
                lead = "," if n else ""
                steps += [(True, f"{lead}{json.dumps(k, ensure_ascii=False)}:" if isinstance(item, dict) else lead), (False, item[k])]
            steps.append((True, "}" if isinstance(item, dict) else "]"))
            todo += reversed(steps)
        else:
            out.append(json.dumps(item, ensure_ascii=False))
    return "".join(out)


def xml_fragment_to_json(fragment: str | None) -> tuple[str | None, str | None]:
    """``(json, None)`` for a convertible fragment, else ``(None, reason)``."""
    if fragment is None:
        return None, "null"
    body = _DECLARATION.sub("", fragment, count=1)
    doctype = re.match(r"(?:\s|<!--.*?-->|<\?.*?\?>)*<!(?:DOCTYPE|ENTITY)", body, re.DOTALL | re.IGNORECASE)
    if doctype:
        return None, "dtd"
    builder, parser = _Builder(), expat.ParserCreate("UTF-8")
    parser.buffer_text, parser.StartElementHandler, parser.EndElementHandler = True, builder.start, builder.end
    parser.CharacterDataHandler, parser.StartDoctypeDeclHandler = builder.text_piece, builder.dtd
    try:
        parser.Parse(f"<{_WRAPPER}>{body}</{_WRAPPER}>".encode("utf-8", "replace"), True)
    except _Dtd:
        return None, "dtd"
    except expat.ExpatError:
        return None, "malformed"
    return json_text(builder.result), None


@F.pandas_udf(RESULT_TYPE)
def _convert(fragments: pd.Series) -> pd.DataFrame:
    pairs = [xml_fragment_to_json(f) for f in fragments]
    return pd.DataFrame(pairs, columns=["json", "reason"])


def xml_to_json(fragment: Column) -> Column:
    """``struct<json string, reason string>``: exactly one of the two is set."""
    return _convert(fragment)
