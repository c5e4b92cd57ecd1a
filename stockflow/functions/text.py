"""Text cleaning of imported cells and chart-ready labels.

Receipts and issues exports are cleaned differently:

* receipts: only the three Unicode dashes become ``-``;
* issues: NFKC normalisation, then ``≥``/``≤`` spelled out, dashes, the
  modifier grave accent and the no-break space replaced, and finally every
  character that Windows-1252 cannot encode deleted.

NFKC has no Spark built-in, so the issues cleaner runs as one Arrow-batched
pandas UDF over the array of a row's cells; measured, doing the
substitutions and the Windows-1252 filter in the same Python pass is
cheaper than a chain of JVM regular expressions over every cell.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# U+2010 hyphen, U+2013 en dash, U+2014 em dash -> ASCII hyphen-minus.
UNICODE_DASHES = "‐–—"

# Issues cleaner substitutions applied after NFKC: greater/less-than or equal
# to, the three dashes, U+02CB modifier letter grave accent, U+00A0 no-break
# space.
ISSUE_REPLACEMENTS = {
    "≥": ">=",
    "≤": "<=",
    "‐": "-",
    "–": "-",
    "—": "-",
    "ˋ": "`",
    "\u00a0": " ",
}


def _issue_cleaner(drop_unmappable: bool = True):
    # The body is defined inside this factory so that it is shipped to the
    # executors by value: they need no copy of this package to run it.
    table = str.maketrans(ISSUE_REPLACEMENTS)

    def clean(cells: pd.Series) -> pd.Series:
        import unicodedata

        def one(values):
            if values is None:
                return None
            out = []
            for v in values:
                if v is None:
                    out.append(None)
                    continue
                v = unicodedata.normalize("NFKC", v).translate(table)
                if drop_unmappable:
                    # Delete whatever Windows-1252 cannot encode.
                    v = v.encode("cp1252", errors="ignore").decode("cp1252")
                out.append(v)
            return out

        return cells.map(one)

    return F.pandas_udf(clean, T.ArrayType(T.StringType()))


# Issues cleaner over an array column of cells (NULL stays NULL), with and
# without the final Windows-1252 filter.
clean_issue_cells_udf = _issue_cleaner()
clean_issue_cells_keeping_udf = _issue_cleaner(drop_unmappable=False)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_dashes(c: str | Column) -> Column:
    """Receipts cleaner: the three Unicode dashes become ``-``."""
    return F.translate(_col(c), UNICODE_DASHES, "---")


def clean_issue_cells(cells: str | Column, drop_unmappable: bool = True) -> Column:
    """Issues cleaner over an array of cells, in order: NFKC, the
    substitutions above, then (unless ``drop_unmappable`` is false) deletion
    of every character Windows-1252 cannot encode - which also loses meaning,
    e.g. a micro sign. One Arrow-batched Python step per batch of rows: the
    string work itself runs in Python's C routines."""
    udf = clean_issue_cells_udf if drop_unmappable else clean_issue_cells_keeping_udf
    return udf(_col(cells))


def clean_issue_text(c: str | Column, drop_unmappable: bool = True) -> Column:
    """Issues cleaner for a single text column."""
    return F.element_at(clean_issue_cells(F.array(_col(c)), drop_unmappable), 1)


def short_label(c: str | Column, width: int = 45) -> Column:
    """Text longer than ``width`` characters becomes its first ``width``
    characters followed by ``...``."""
    c = _col(c)
    return F.when(F.length(c) > width,
                  F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)
