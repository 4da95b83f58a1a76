"""Run-variable slots: ``#name#`` everywhere and ``{{ name }}`` in SQL text.

Two renderings share one slot grammar:

* ``render`` fills one job's text on the driver (a job is a handful of short
  strings).  Values are inserted literally, so ``$`` and ``\\`` stay as
  given, and an unbound name is an error rather than text left in place.
* ``render_column`` does the same as a Spark expression over a table of job
  fields and a map of variables, so that rendering every recorded run is a
  distributed job.

``to_sql_parameters`` turns slots into Spark named parameter markers so that
values are bound as typed literals instead of pasted into SQL.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_SLOT = r"#([A-Za-z_][A-Za-z0-9_]*)#"
BRACE_SLOT = r"\{\{\s*([A-Za-z_][A-Za-z0-9_]*)\s*\}\}"
_HASH_RE = re.compile(HASH_SLOT)
_BRACE_RE = re.compile(BRACE_SLOT)
_ANY_SLOT = f"{HASH_SLOT}|{BRACE_SLOT}"
#: Quoted text in Spark SQL, in which a backslash or a doubled quote keeps a quote inside.
_LITERAL_RE = re.compile(r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*\"""", re.DOTALL)


class UnboundSlotError(ValueError):
    """A text names a run variable that the run does not give."""

    def __init__(self, names: list[str], text: str):
        self.names = sorted(set(names))
        super().__init__(f"unbound slot(s) {', '.join(self.names)} in {text!r}")


def slot_names(text: str | None, braces: bool = False) -> list[str]:
    """Distinct slot names in order of first appearance."""
    if not text:
        return []
    found = [m.group(1) for m in _HASH_RE.finditer(text)]
    if braces:
        found += [m.group(1) for m in _BRACE_RE.finditer(text)]
    return list(dict.fromkeys(found))


def render(text: str | None, values: Mapping[str, object], braces: bool = False) -> str | None:
    """Fill slots with the text of each value; raise on any unbound name."""
    if text is None:
        return None
    missing = [n for n in slot_names(text, braces) if n not in values]
    if missing:
        raise UnboundSlotError(missing, text)
    pattern = re.compile(_ANY_SLOT) if braces else _HASH_RE

    def fill(m: re.Match) -> str:
        name = m.group(1) or m.group(2)
        return str(values[name])

    return pattern.sub(fill, text)


def to_sql_parameters(
    text: str, values: Mapping[str, object], braces: bool = True
) -> tuple[str, dict[str, object]]:
    """Rewrite slots as ``:name`` markers and return the values to bind.

    Slots inside quotes stand for text: ``'#name#'`` becomes one marker, and
    ``'#name#%'`` the marker joined with the rest.  Other slots bind numbers
    when the value text is a number, else text.
    """
    missing = [n for n in slot_names(text, braces) if n not in values]
    if missing:
        raise UnboundSlotError(missing, text)
    slot = re.compile(_ANY_SLOT if braces else HASH_SLOT)
    args: dict[str, object] = {}

    def bound(m: re.Match, convert) -> str:
        name = next(g for g in m.groups() if g)
        value = convert(values[name])
        while name in args and (type(args[name]), args[name]) != (type(value), value):
            name += "_"
        args[name] = value
        return f":{name}"

    def outside(part: str) -> str:
        return slot.sub(lambda m: bound(m, typed_value), part)

    def quoted(literal: str) -> str:
        quote, inside, at, parts = literal[0], literal[1:-1], 0, []
        for m in slot.finditer(inside):
            parts += [quote + inside[at : m.start()] + quote, bound(m, str)]
            at = m.end()
        if not parts:
            return literal
        parts = [p for p in (*parts, quote + inside[at:] + quote) if p != quote * 2]
        return parts[0] if len(parts) == 1 else f"concat({', '.join(parts)})"

    out, at = "", 0
    for m in _LITERAL_RE.finditer(text):
        out += outside(text[at : m.start()]) + quoted(m.group())
        at = m.end()
    return out + outside(text[at:]), args


def typed_value(value: object) -> object:
    """Integers and decimal numbers given as text become numbers."""
    if isinstance(value, str):
        text = value.strip()
        if re.fullmatch(r"[+-]?[0-9]+", text):
            return int(text)
        if re.fullmatch(r"[+-]?([0-9]+\.[0-9]*|\.[0-9]+)", text):
            return float(text)
    return value


def sql_literal(value: object) -> str:
    """A SQL literal for a database that takes no bind parameters."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("'", "''") + "'"


def render_sql_literals(text: str, values: Mapping[str, object], braces: bool = True) -> str:
    """Fill slots with escaped typed literals; inside quotes, with escaped text."""
    missing = [n for n in slot_names(text, braces) if n not in values]
    if missing:
        raise UnboundSlotError(missing, text)
    slot = re.compile(_ANY_SLOT if braces else HASH_SLOT)

    def value(m: re.Match) -> object:
        return values[next(g for g in m.groups() if g)]

    out, at = "", 0
    for m in re.finditer(r"'(?:[^']|'')*'", text):
        out += slot.sub(lambda s: sql_literal(typed_value(value(s))), text[at : m.start()])
        out += slot.sub(lambda s: str(value(s)).replace("'", "''"), m.group())
        at = m.end()
    return out + slot.sub(lambda s: sql_literal(typed_value(value(s))), text[at:])


def strip_statement_end(sql: str) -> str:
    """Drop trailing white space and one trailing semicolon."""
    text = sql.rstrip()
    if text.endswith(";"):
        text = text[:-1].rstrip()
    return text


def render_column(text: Column, variables: Column, braces: Column | bool = False) -> Column:
    """Spark expression: fill slots of ``text`` from the map ``variables``.

    One pass splits the text at its slots, looks every slot up and joins the
    pieces again, so inserted values are never searched for slots and keep
    ``$`` and ``\\`` as given.  The result is NULL when any slot is unbound.
    """
    hash_only = F.lit(HASH_SLOT)
    both = F.lit(_ANY_SLOT)
    regex = F.when(F.lit(braces) if isinstance(braces, bool) else braces, both).otherwise(hash_only)
    tokens = F.regexp_extract_all(text, regex, 0)
    literal_parts = F.split(text, regex, -1)
    names = F.transform(tokens, _token_name)
    values = F.transform(names, lambda n: F.try_element_at(variables, n))
    pieces = F.transform(
        F.sequence(F.lit(0), F.size(tokens)),
        lambda i: F.concat(
            F.try_element_at(literal_parts, i + 1),
            F.when(i < F.size(tokens), F.try_element_at(values, i + 1)).otherwise(F.lit("")),
        ),
    )
    complete = F.forall(values, lambda v: v.isNotNull())
    return F.when(complete, F.array_join(pieces, ""))


def unbound_column(text: Column, variables: Column, braces: Column | bool = False) -> Column:
    """Sorted distinct slot names of ``text`` that ``variables`` lacks."""
    hash_only = F.lit(HASH_SLOT)
    both = F.lit(_ANY_SLOT)
    regex = F.when(F.lit(braces) if isinstance(braces, bool) else braces, both).otherwise(hash_only)
    names = F.transform(F.regexp_extract_all(text, regex, 0), _token_name)
    missing = F.filter(names, lambda n: ~F.map_contains_key(variables, n))
    return F.array_sort(F.array_distinct(missing))


def _token_name(token: Column) -> Column:
    return F.regexp_extract(token, r"^(?:#|\{\{\s*)([A-Za-z_][A-Za-z0-9_]*)", 1)
