"""Fold personal names, so that spellings with and without accents compare equal."""

from __future__ import annotations

import sys
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.session import ship_by_value


def folded(name: str | None) -> str | None:
    """``name`` in lower case without accents, with single spaces; ``ł`` counts as ``l``."""
    if name is None:
        return None
    letters = unicodedata.normalize("NFD", " ".join(name.split()).lower().replace("ł", "l"))
    return "".join(c for c in letters if not unicodedata.combining(c))


def fold_name(name: str | Column) -> Column:
    """``folded`` as a column function. Spark has no decomposition of its own."""
    ship_by_value(sys.modules[__name__])

    @F.arrow_udf("string")
    def fold(names: pa.Array) -> pa.Array:
        return pa.array(map(folded, names.to_pylist()), pa.string())

    return fold(name)
