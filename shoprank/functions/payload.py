"""Reading an order's ``products`` payload without evaluating it.

Payloads are JSON or Python-style literals: single- or double-quoted strings, the words
``None``, ``True`` and ``False``, and possibly trailing commas. Spark's JSON reader accepts
single quotes, so the text is split into quoted strings, words and the rest; words are
mapped to JSON, trailing commas are dropped from the rest, and quoted text keeps all but the way in which
Python writes some characters.
A payload is readable when the result is a JSON array whose elements are all objects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoprank.sources.schemas import ORDER_LINE

# Quoted strings (with backslash escapes), runs of letters, runs of anything else, or a lone
# quote that opens a string never closed (a cut-off payload). Possessive, so that long strings take
# no stack.
TOKEN_PATTERN = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[A-Za-z_]+|[^'"A-Za-z_]+|['"]"""
# Escapes that Python writes and JSON lacks, any other escape, or text without one.
ESCAPE_PATTERN = r"\\x[0-9a-fA-F]{2}|\\U00(?:0[0-9a-fA-F]|10)[0-9a-fA-F]{4}|\\[\s\S]|[^\\]+"
# A comma followed only by blanks and a closing bracket.
TRAILING_COMMA = r",(\s*[\]}])"


def _json_escapes(quoted: Column) -> Column:
    """A quoted string with ``\\xa0`` and ``\\U0001f600`` as JSON knows them: the latter as the character itself."""
    def rewrite(part: Column) -> Column:
        digits = F.substring(part, 3, 8)
        return (
            F.when(part.startswith("\\U0000"), F.concat(F.lit("\\u"), F.substring(digits, 5, 4)))
            .when(part.startswith("\\U"), F.decode(F.unhex(digits), "UTF-32"))
            .when(part.startswith("\\x"), F.concat(F.lit("\\u00"), digits))
            .otherwise(part)
        )

    parts = F.regexp_extract_all(quoted, F.lit(ESCAPE_PATTERN), 0)
    return F.when(quoted.rlike(r"\\[xU]"), F.array_join(F.transform(parts, rewrite), "")).otherwise(quoted)


def literal_to_json(text: Column) -> Column:
    """Rewrite Python literal words and trailing commas to JSON, outside quoted strings."""
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)

    def rewrite(tok: Column) -> Column:
        first = F.substring(tok, 1, 1)
        quoted = (first == F.lit("'")) | (first == F.lit('"'))
        return (
            F.when(quoted, _json_escapes(tok))
            .when(tok == "None", F.lit("null"))
            .when(tok == "True", F.lit("true"))
            .when(tok == "False", F.lit("false"))
            .otherwise(F.regexp_replace(tok, TRAILING_COMMA, "$1"))
        )

    return F.array_join(F.transform(tokens, rewrite), "")


def wrap_and_parse(json_text: Column) -> Column:
    """Parse rewritten text as the first of two elements of an array, the second an empty list. Spark
    ignores text after the last bracket, so a bracket too many in the payload loses the second."""
    return F.from_json(F.concat(F.lit("["), json_text, F.lit(",[]]")), T.ArrayType(ORDER_LINE))


def readable_items(json_text: Column, wrapped: Column) -> Column:
    """The parsed list when the text is one JSON array whose elements are all objects, else NULL
    (a bare object is not taken for a list)."""
    items = F.try_element_at(wrapped, F.lit(1))
    whole = (F.size(wrapped) == 2) & (F.size(F.try_element_at(wrapped, F.lit(2))) == 0)
    ok = json_text.startswith("[") & whole & ~F.exists(items, lambda x: x.isNull())
    return F.when(ok, items)


def parse_products(text: Column) -> Column:
    """The payload as ``array<struct>`` of text leaves, or NULL when it is not readable.

    A single expression for ad-hoc use; jobs project the steps as separate columns
    (``shoprank.operators.orders.parse_orders``) so the rewrite runs once per row.
    """
    json_text = F.trim(literal_to_json(text))
    return readable_items(json_text, wrap_and_parse(json_text))
