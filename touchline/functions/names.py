"""Folding player names into link keys.

Two providers spell names differently (``Mbappé`` and ``Mbappe``), and share
no player ids, so names are folded before linking: Unicode NFKD decomposition,
then every non-ASCII character deleted. Case and spaces are kept; letters with
no ASCII decomposition disappear (``ß``, ``ø``, Hangul), and compatibility
characters expand (``ﬁ`` becomes ``fi``). NULL stays NULL.

Spark SQL has no Unicode normalisation function, so folding is one
vectorised (Arrow-batched) pandas UDF; everything around it stays in the JVM.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(values: pd.Series) -> pd.Series:
    """Fold a pandas Series of strings (None/NaN pass through)."""
    return (
        values.str.normalize("NFKD")
        .str.encode("ascii", errors="ignore")
        .str.decode("ascii")
    )


# Ship this module's functions to executors by value, so the UDF runs on
# workers that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return fold_text(values)


# Folding is deterministic, but marking the UDF otherwise keeps Catalyst
# from copying it into inferred filters (a join on the folded key implies
# "key IS NOT NULL"), which would run the Python function twice per row.
_fold_once = _fold_udf.asNondeterministic()


def fold_name(col: Column | str) -> Column:
    """Column expression folding a name into its link key."""
    return _fold_once(F.col(col) if isinstance(col, str) else col)
