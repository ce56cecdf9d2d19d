"""A line-by-line Python model of backup restoring, used to check the Spark jobs.

It walks each file in line order with an explicit state machine and a
hand-written value scanner, independent of the regular expressions the
library uses.
"""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import re

INSERT_START = re.compile(r"^\s*insert\s+into\b", re.I)
CREATE_START = re.compile(r"^\s*create\s+table\b", re.I)
TERMINATOR = re.compile(r";\s*$")
HEADER = re.compile(r"^\s*insert\s+into\s+(`[^`]+`|[A-Za-z_][A-Za-z0-9_$]*)\s*(?:\(([^)]*)\)\s*)?values\s*(.*)$",
                    re.I | re.S)

USER_COLUMNS = ["id", "login", "email", "display_name", "role", "is_active", "created_at"]
VARIANT_COLUMNS = ["id", "sku", "name", "price", "qty_on_hand", "flags", "updated_at", "description"]
TYPES = {
    "tbl_user": dict(id="bigint", login="str", email="str", display_name="str", role="str",
                     is_active="bit1", created_at="ts"),
    "tbl_inventory_variant": dict(id="bigint", sku="str", name="str", price="dec", qty_on_hand="int",
                                  flags="bit16", updated_at="ts", description="str"),
}
ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "0": "\x00", "Z": "\x1a", "b": "\x08"}


class Bad(Exception):
    pass


def scan_tuples(body: str) -> list[list[tuple[str, str]]]:
    """Tuples of (kind, text) values; raises Bad on any malformed input."""
    i, n = 0, len(body)
    tuples = []

    def skip(j):
        while j < n and body[j].isspace():
            j += 1
        return j

    i = skip(i)
    while True:
        if i >= n or body[i] != "(":
            raise Bad("expected (")
        i += 1
        values = []
        while True:
            i = skip(i)
            if i >= n:
                raise Bad("cut")
            ch = body[i]
            if ch == "'":
                i += 1
                out = []
                while True:
                    if i >= n:
                        raise Bad("open string")
                    c = body[i]
                    if c == "\\":
                        if i + 1 >= n:
                            raise Bad("dangling escape")
                        out.append(ESCAPES.get(body[i + 1], body[i + 1]))
                        i += 2
                    elif c == "'":
                        if i + 1 < n and body[i + 1] == "'":
                            out.append("'")
                            i += 2
                        else:
                            i += 1
                            break
                    else:
                        out.append(c)
                        i += 1
                values.append(("str", "".join(out)))
            else:
                j = i
                while j < n and not body[j].isspace() and body[j] not in ",()'":
                    j += 1
                if j == i:
                    raise Bad("empty value")
                values.append(("bare", body[i:j]))
                i = j
            i = skip(i)
            if i < n and body[i] == ",":
                i += 1
                continue
            if i < n and body[i] == ")":
                i += 1
                break
            raise Bad("expected , or )")
        tuples.append(values)
        i = skip(i)
        if i < n and body[i] == ",":
            i = skip(i + 1)
            continue
        if i == n:
            return tuples
        raise Bad("trailing text")


def convert(kind: str, text: str, typ: str):
    if kind == "bare" and text.upper() == "NULL":
        return None
    t = text
    try:
        if typ == "str":
            return t
        if typ in ("bigint", "int"):
            if not re.fullmatch(r"\s*[+-]?\d+\s*", t):
                raise Bad("int")
            v = int(t)
            if typ == "int" and not -2**31 <= v < 2**31:
                raise Bad("int range")
            return v
        if typ == "dec":
            return decimal.Decimal(t.strip()).quantize(decimal.Decimal("0.0001"), rounding=decimal.ROUND_HALF_UP)
        if typ == "ts":
            return dt.datetime.fromisoformat(t.strip())
        if typ == "bit1":
            if t.lower() in ("1", "true"):
                return True
            if t.lower() in ("0", "false"):
                return False
            raise Bad("bit")
        if typ == "bit16":
            if not re.fullmatch(r"\d+", t):
                raise Bad("bits")
            return int(t).to_bytes(2, "big")
    except (ValueError, decimal.InvalidOperation, OverflowError) as exc:
        raise Bad(str(exc)) from exc
    raise Bad(typ)


def parse_statement(line: str):
    """(table, rows) of a one-line INSERT; raises Bad when it does not restore."""
    m = HEADER.match(line)
    if not m:
        raise Bad("header")
    rest = m.group(3).rstrip()
    if not rest.endswith(";"):
        raise Bad("no ;")
    body = rest[:-1]
    table = m.group(1).replace("`", "").strip().lower()
    if table not in TYPES:
        raise Bad("table")
    cols = ([c.replace("`", "").strip().lower() for c in m.group(2).split(",")] if m.group(2) and m.group(2).strip()
            else list(TYPES[table]))
    if len(set(cols)) != len(cols) or any(c not in TYPES[table] for c in cols):
        raise Bad("columns")
    tuples = scan_tuples(body)
    rows = []
    for values in tuples:
        if len(values) != len(cols):
            raise Bad("arity")
        named = dict(zip(cols, values))
        rows.append({c: (convert(*named[c], TYPES[table][c]) if c in named else None) for c in TYPES[table]})
    return table, rows


def restore_file(lines: list[tuple[int, str]]):
    """Restored rows per table (with line and tuple numbers) and rejected line numbers of one file."""
    blocks: dict[int, tuple[int, str] | None] = {}
    current = None
    for n, line in sorted(lines):
        if current is not None:
            pass  # an open statement or block goes on to its terminator
        elif INSERT_START.match(line):
            current = (n, "insert")
        elif CREATE_START.match(line):
            current = (n, "create")
        blocks[n] = current
        if current is not None and TERMINATOR.search(line):
            current = None
    text = dict(lines)
    rows = collections.defaultdict(list)
    rejected = []
    for n in sorted(text):
        block = blocks[n]
        line = text[n]
        if block is None:
            s = line.strip()
            if s and not s.startswith("--") and not re.match(r"^(SET|TRUNCATE)\b", s.upper()):
                rejected.append(n)
            continue
        start, kind = block
        if kind != "insert":
            continue
        single = start == n and TERMINATOR.search(line)
        if single:
            try:
                table, parsed = parse_statement(line)
            except Bad:
                rejected.append(n)
                continue
            for k, r in enumerate(parsed, start=1):
                rows[table].append((n, k, r))
        else:
            rejected.append(n)
    return rows, rejected


def tenant_of(file_name: str) -> str:
    return file_name.split("_full_")[0]


def stamp_of(file_name: str) -> dt.datetime:
    m = re.search(r"_(\d{8}_\d{6})", file_name)
    return dt.datetime.strptime(m.group(1), "%Y%m%d_%H%M%S")


def restore_all(lines: list[tuple[str, int, str]]):
    """Per file: (rows per table, rejected line numbers, complete flag)."""
    by_file = collections.defaultdict(list)
    for f, n, line in lines:
        by_file[f].append((n, line))
    out = {}
    for f, ls in by_file.items():
        rows, rejected = restore_file(ls)
        non_blank = [line for n, line in sorted(ls) if line.strip()]
        complete = bool(non_blank) and non_blank[-1].strip().lower() == "set foreign_key_checks = 1;"
        out[f] = (rows, rejected, complete)
    return out


def latest_files(files: list[str]) -> dict[str, str]:
    best = {}
    for f in files:
        t = tenant_of(f)
        if t not in best or (stamp_of(f), f) > (stamp_of(best[t]), best[t]):
            best[t] = f
    return best
