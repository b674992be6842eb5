"""LIKE patterns with bracket classes, as the assignment search accepts them.

Spark's ``LIKE`` knows ``%`` and ``_`` but not the ``[abc]`` / ``[a-c]`` /
``[^a-c]`` character classes that operators type into the search box, so a
pattern is translated once, on the driver, into an anchored Java regular
expression and evaluated with ``rlike`` inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _literal(ch: str) -> str:
    return ch if ch.isalnum() or ch == " " else "\\" + ch


def _class_body(body: str) -> str:
    out = []
    for i, ch in enumerate(body):
        if ch == "^" and i == 0:
            out.append("^")
        elif ch == "-" and 0 < i < len(body) - 1 and not (i == 1 and body[0] == "^"):
            out.append("-")
        elif ch.isalnum() or ch == " ":
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "".join(out)


def like_to_regex(pattern: str, case_insensitive: bool = True) -> str:
    """Translate a LIKE pattern into an anchored regular expression.

    ``%`` is any run of characters, ``_`` exactly one, ``[...]`` one character
    of a set (ranges and a leading ``^`` allowed); every other character,
    spaces included, stands for itself. An unclosed ``[`` is a literal.
    """
    parts = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            parts.append(".*")
        elif ch == "_":
            parts.append(".")
        elif ch == "[":
            close = pattern.find("]", i + 2 if i + 1 < len(pattern) and pattern[i + 1] == "]" else i + 1)
            if close == -1:
                parts.append(_literal(ch))
            else:
                body = pattern[i + 1 : close]
                parts.append("[" + _class_body(body) + "]" if body else _literal("[") + _literal("]"))
                i = close
        else:
            parts.append(_literal(ch))
        i += 1
    flags = "(?s" + ("iu" if case_insensitive else "") + ")"
    return flags + r"\A" + "".join(parts) + r"\z"


def like(col: Column | str, pattern: str, case_insensitive: bool = True) -> Column:
    """``col LIKE pattern`` with bracket classes; NULL never matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(like_to_regex(pattern, case_insensitive)), F.lit(False))


def contains_like(col: Column | str, text: str, case_insensitive: bool = True) -> Column:
    """``col LIKE '%' + text + '%'``: the search box's containment test."""
    return like(col, "%" + text + "%", case_insensitive)
