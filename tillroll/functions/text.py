"""Column expressions that clean and type text cells as they were landed from uploaded files.

Every expression here is a built-in Spark SQL expression, so it runs inside whole-stage code
generation on the executors. The only Python in this module is :func:`fold_key`, an
Arrow-batched pandas UDF for Unicode normalisation, which Spark SQL lacks.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space stripped from both ends of a cell: the characters Python's str.strip() removes,
# U+0009–000D, U+001C–0020, U+0085, U+00A0, U+1680, U+2000–200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    *range(0x1C, 0x21),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODE_POINTS)

# Cell texts read as missing once trimmed, compared case-sensitively: the default missing-value
# markers of the common CSV readers.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# A plain decimal numeral: optional sign, digits, then optionally a point and more digits.
DECIMAL_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A plain integer numeral: optional sign and digits; leading zeros allowed.
INTEGER_NUMERAL = r"^[+-]?[0-9]+$"
# The day format unless another one is given, and its pattern; year 0000 does not exist.
DAY_FORMAT = "yyyy-MM-dd"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
BOOLEAN_WORDS = ("true", "false")

# Exact type used to add money: sums do not depend on the order of addition, so results are the
# same whatever the partitioning.
MONEY = "decimal(38,6)"
# Amounts from here on are added as doubles: so many of them could leave the range of MONEY.
LARGE_AMOUNT = 1e15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cell(c: Column | str) -> Column:
    """Remove leading and trailing white space of the 29-character set; null stays null.

    Searching the set costs far more than comparing two characters, so cells with visible ASCII at both ends are left alone.
    """
    c = _col(c)
    bare = F.substring(c, 1, 1).between("!", "~") & F.substring(c, -1, 1).between("!", "~")
    return F.when(bare, c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def clean_cell(c: Column | str) -> Column:
    """Strip a text cell, then turn a null token (the empty string included) into null."""
    return filled_cell(strip_cell(c))


def filled_cell(c: Column | str) -> Column:
    """A stripped cell, or null for a null token."""
    c = _col(c)
    return F.when(~c.isin(*NULL_TOKENS), c)


def is_numeral(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_NUMERAL)


def to_number(c: Column | str) -> Column:
    """A cleaned cell as a double when it is a plain decimal numeral, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMERAL), c.cast("double"))


def to_day(c: Column | str, day_format: str = DAY_FORMAT) -> Column:
    """A cleaned cell as a date when it is a valid day in ``day_format``, else null."""
    c = _col(c)
    if day_format != DAY_FORMAT:
        day = F.try_to_date(c, day_format)
        # Text that can't be parsed costs much more time than other text, and a number is no day between separators.
        return F.when(~is_numeral(c), day) if re.fullmatch("[dMy]+[/-][dMy]+[/-][dMy]+", day_format) else day
    # A cast reads this one format in less than half the time that a parser of any format takes.
    return F.when(c.rlike(ISO_DAY) & (F.substring(c, 1, 4) != "0000"), c.try_cast("date"))


def number_fails(c: Column | str) -> Column:
    """True when a cleaned cell holds text that is not a plain decimal numeral."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(DECIMAL_NUMERAL)


def day_fails(c: Column | str) -> Column:
    """True when a cleaned cell holds text that is not a valid yyyy-MM-dd day."""
    c = _col(c)
    return c.isNotNull() & to_day(c).isNull()


def revenue(line_total: Column | str, price: Column | str, quantity: Column | str) -> Column:
    """A line's revenue: its carried total when present, else price times quantity."""
    return F.coalesce(_col(line_total), _col(price) * _col(quantity))


def exact_sum(c: Column | str) -> Column:
    """Sum of a money column; 0 when every value is null.

    Ordinary amounts are added exactly. What they have beyond six decimals, and very large amounts,
    are added as doubles, so that nothing is lost and no amount stops a job.
    """
    amount = _col(c).cast("double")
    exact = F.when(F.abs(amount) < LARGE_AMOUNT, amount).cast(MONEY)
    rest = amount - F.coalesce(exact.cast("double"), F.lit(0.0))
    return F.coalesce(F.sum(exact).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(rest), F.lit(0.0))


def money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


_WHITESPACE_RUN = re.compile("[" + re.escape(WHITESPACE) + "]+")


def fold_text(value: str | None) -> str | None:
    """Unicode NFC, case-folded, inner runs of white space collapsed to one space."""
    if value is None:
        return None
    return _WHITESPACE_RUN.sub(" ", unicodedata.normalize("NFC", value).casefold())


@F.pandas_udf(T.StringType())
def fold_key(texts: pd.Series) -> pd.Series:
    """Key under which labels that differ only in case, Unicode form or spacing fall together."""
    return texts.map(fold_text, na_action="ignore")
