"""A plain Python model of replaying one database script: character by character, one statement at a time."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "0": "\x00", "Z": "\x1a", "b": "\x08"}


def statements(script: str) -> list[tuple[str, bool]]:
    """Each statement without its comments, and whether a semicolon ended it."""
    found, text, at = [], [], 0
    while at < len(script):
        c = script[at]
        if c in "'\"`":
            end = at + 1
            while end < len(script):
                if script[end] == "\\" and c != "`":
                    end += 2
                elif script[end] == c:
                    if script[end + 1:end + 2] != c:
                        break
                    end += 2
                else:
                    end += 1
            text.append(script[at:end + 1])
            at = end + 1
        elif c == "#" or (script.startswith("--", at) and (at + 2 >= len(script) or script[at + 2].isspace())):
            end = script.find("\n", at)
            at = len(script) if end < 0 else end
            text.append(" ")
        elif script.startswith("/*", at):
            end = script.find("*/", at + 2)
            at = len(script) if end < 0 else end + 2
            text.append(" ")
        elif c == ";":
            found.append(("".join(text).strip(), True))
            text = []
            at += 1
        else:
            text.append(c)
            at += 1
    if "".join(text).strip():
        found.append(("".join(text).strip(), False))
    return found


def split_list(text: str) -> list[str]:
    """Parts between commas outside quotes and parentheses."""
    parts, depth, last, at = [], 0, 0, 0
    while at < len(text):
        if text[at] in "'`":
            quote, at = text[at], at + 1
            while text[at] != quote:
                at += 2 if text[at] == "\\" else 1
        depth += {"(": 1, ")": -1}.get(text[at], 0)
        if text[at] == "," and depth == 0:
            parts.append(text[last:at].strip())
            last = at + 1
        at += 1
    return parts + [text[last:].strip()]


def value(token: str, kind: str):
    """The typed value of a literal; raises ValueError where it doesn't fit."""
    if token.upper() == "NULL":
        return None
    if token.startswith("'"):
        token = re.sub(r"(?s)''|\\(.)", lambda m: "'" if m[1] is None else ESCAPES.get(m[1], m[1]), token[1:-1])
    if kind.startswith("bit(1)"):
        return {"0": False, "1": True}[token]
    if kind.startswith("bit"):
        width = int(kind[4:-1])
        if not 0 <= int(token) < 2**width:
            raise ValueError(token)
        return int(token).to_bytes(-(-width // 8))
    if "int" in kind:
        return int(token)
    if kind.startswith("decimal"):
        return Decimal(token)
    if kind.startswith("datetime"):
        return dt.datetime.fromisoformat(token)
    return token


def replay(script: str) -> tuple[dict[str, list[tuple[str, str]]], dict[str, list[tuple]], list[str]]:
    """Declared columns of each table, its rows, and the INSERT statements that were rejected."""
    tables, inserts, rejected = {}, [], []
    for text, ended in statements(script):
        created = re.match(r"(?is)create\s+table\s+(?:if\s+not\s+exists\s+)?`?(\w+)`?\s*\((.*)\)[^)]*$", text)
        if created and ended:
            tables[created[1].lower()] = [(name.strip("`").lower(), kind.lower()) for name, kind in (
                re.match(r"(`[^`]+`|\w+)\s+(\w+(?:\([^)]*\))?)", part).groups() for part in split_list(created[2])
                if not re.match(r"(?i)(primary|key|unique|constraint|index|check)\b", part))]
        elif re.match(r"(?i)insert\b", text):
            inserts.append((text, ended))
    rows = {name: [] for name in tables}
    for text, ended in inserts:
        try:
            table, names, body = re.fullmatch(r"(?is)insert\s+into\s+`?(\w+)`?\s*(?:\(([^)]*)\))?\s*values\s*(.*)", text).groups()
            declared = tables[table.lower()]
            names = [n.strip().strip("`").lower() for n in names.split(",")] if names else [n for n, _ in declared]
            if not ended or len(set(names)) < len(names) or not set(names) <= {n for n, _ in declared}:
                raise ValueError(text)
            made = []
            for part in split_list(body):
                if not re.fullmatch(r"(?s)\(.*\)", part):
                    raise ValueError(part)
                tokens = split_list(part[1:-1])
                if len(tokens) != len(names):
                    raise ValueError(part)
                given = dict(zip(names, tokens))
                made.append(tuple(value(given.get(n, "NULL"), kind) for n, kind in declared))
            rows[table.lower()].extend(made)
        except (ValueError, KeyError, AttributeError, IndexError, InvalidOperation):
            rejected.append(text)
    return tables, rows, rejected
