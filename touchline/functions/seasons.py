"""Season arithmetic as Spark column expressions.

A season has three spellings: the start year as an integer (2022), the
transfer label ``22/23`` and the statistics label ``2022-2023``. The jobs
compute on the integer start year and keep labels for display.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.config import SEASON_START_MONTH


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_of_date(date: Column | str, start_month: int = SEASON_START_MONTH) -> Column:
    """Start year of the season a date falls in: its year from July on, else
    the year before. NULL stays NULL."""
    d = _col(date)
    return (F.year(d) - (F.month(d) < start_month).cast("int")).cast("int")


def season_of_label(label: Column | str) -> Column:
    """Start year from a statistics label such as ``2021-2022``.

    The first four characters must be digits; anything else raises an error
    instead of silently becoming NULL.
    """
    s = _col(label)
    head = F.substring(s, 1, 4)
    return (
        F.when(s.isNull(), F.lit(None).cast("int"))
        .when(head.rlike(r"^[0-9]{4}$"), head.cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("season label does not start with a year: "), s)).cast("int"))
    )


def transfer_label(start_year: Column | str) -> Column:
    """Transfer-season label ``YY/YY`` of a start year, e.g. 1999 -> ``99/00``."""
    y = _col(start_year)
    return F.concat(
        F.lpad(F.pmod(y, F.lit(100)).cast("string"), 2, "0"),
        F.lit("/"),
        F.lpad(F.pmod(y + 1, F.lit(100)).cast("string"), 2, "0"),
    )


def year_of_transfer_label(label: Column | str, pivot: int = 50) -> Column:
    """Start year of a ``YY/YY`` label: ``YY >= 50`` is 19YY, else 20YY.

    Labels not of that form, and NULL, give NULL.
    """
    s = _col(label)
    yy = F.substring(s, 1, 2).cast("int")
    return F.when(
        s.rlike(r"^[0-9]{2}/[0-9]{2}$"),
        F.when(yy >= pivot, yy + 1900).otherwise(yy + 2000),
    ).cast("int")
