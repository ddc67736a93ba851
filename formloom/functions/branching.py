"""Parse a data dictionary's branching logic into a Spark condition."""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from formloom.functions.cells import quote_literal, quote_identifier
from formloom.names import OPTION_SEPARATOR

_TOKEN = re.compile(
    r"""
    \[ (?P<field>[^\[\]()]+) (?:\( (?P<code>[^\[\]()]+) \))? \]
        \s* (?P<comparison>=|<>) \s* '(?P<text>[^']*)'
    | (?P<joiner>\b(?:and|or)\b)
    | (?P<bracket>[()])
    | \S
    """,
    re.VERBOSE | re.IGNORECASE,
)


def parse_branching_logic(logic: str, columns: Collection[str]) -> Column | None:
    """Return the condition under which a field is shown, or None if the logic is unsupported.

    Supports the comparisons `[field] = 'text'` and `[field(code)] <> 'text'` on exported columns,
    combined with `and`, `or` and parentheses. An unanswered field is treated as ''.
    """
    sql_parts, token_types = [], ""
    for token in _TOKEN.finditer(logic):
        if token["field"] and (name := _token_column_name(token)) in columns:
            operand = f"coalesce({quote_identifier(name)}, '')"
            sql_parts.append(
                f"{operand} {token['comparison']} {quote_literal(token['text'])}"
            )
            token_types += "t"
        elif token["joiner"] or token["bracket"]:
            sql_parts.append(token[0])
            token_types += token["bracket"] or "&"
        else:
            return None
    return F.expr(" ".join(sql_parts)) if _is_valid_expression(token_types) else None


def _token_column_name(token: re.Match) -> str:
    if token["code"] is None:
        return token["field"]
    return token["field"] + OPTION_SEPARATOR + token["code"].replace("-", "_")


def _is_valid_expression(token_types: str) -> bool:
    """Check whether comparisons (t), operators (&) and parentheses reduce to one expression."""
    n_reductions = 1
    while n_reductions:
        token_types, n_reductions = re.subn(r"t&t|\(t\)", "t", token_types)
    return token_types == "t"
