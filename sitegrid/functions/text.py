"""Column functions for text taken from pages and typed by people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..layout import WS


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (the set ``str.strip`` removes).

    Spark's ``trim`` removes only U+0020, so the character set is passed explicitly.
    U+200B and U+FEFF are not whitespace here. NULL stays NULL.
    """
    return F.btrim(col, F.lit(WS))


def text_compact(texts: Column) -> Column:
    """Cell text: strip each text node, then join them with nothing between.

    ``Project <b>Managers</b>`` reads ``ProjectManagers``; ``&nbsp;`` reads ``""``.
    """
    return F.array_join(F.transform(texts, lambda t: F.btrim(t, F.lit(WS))), "")


def text_trimmed(texts: Column) -> Column:
    """Option text: join the text nodes, then strip only the ends (inner spaces stay)."""
    return F.btrim(F.array_join(texts, ""), F.lit(WS))


def element_attr(attrs: Column, name: str) -> Column:
    """Attribute value of an element's attribute map; NULL when absent.

    Attribute names are stored lower-cased, so the lookup ignores case.
    """
    return attrs.getItem(name.lower())
