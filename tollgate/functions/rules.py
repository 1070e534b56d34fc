"""The four rules of the feed and the date repair, as Spark column expressions.

Every rule is an unanchored, case-sensitive Java regex search (``rlike``), so a
NULL input gives a NULL verdict.  The patterns are kept exactly as the feed's
quality checks define them; their quirks are part of the feed's behaviour:

* the date rule checks shape and midnight only, not calendar validity;
* the type rule is a deny-list: a match means the value is bad;
* the recovery rule reduces to "a hyphen followed by two digits".
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the four quality checks, verbatim.
# Accepted publication date: a year-first date at exactly midnight.
DATE_OK = r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0]{2}):([0]{2}):([0]{2})"
# Repairable publication date: a day-first date-time at any time of day.
DATE_DMY = r"([0-9]{2})-([0-9]{2})-([0-9]{4})T([0-9]{2}):([0-9]{2}):([0-9]{2})"
# Replacement that turns a DATE_DMY match into year-first order.
DATE_DMY_TO_YMD = "$3-$2-$1T$4:$5:$6"
# Forbidden characters in a type: ASCII digits, lower-case letters, '-' and '_'.
TYPE_BAD = r"[0-9-a-z0-9_]"
# Recoverable type: a hyphen followed by two to four digits.
TYPE_RECOVER = r"([A-Za-z]*)-([0-9]{2,4})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_ok(c="publicationDate") -> Column:
    """True where the value holds a year-first midnight date; NULL for NULL."""
    return _col(c).rlike(DATE_OK)


def date_dmy(c="publicationDate") -> Column:
    """True where the value holds a day-first date-time; NULL for NULL."""
    return _col(c).rlike(DATE_DMY)


def type_bad(c="type") -> Column:
    """True where the type holds a forbidden character; NULL for NULL."""
    return _col(c).rlike(TYPE_BAD)


def type_recover(c="type") -> Column:
    """True where the type holds a hyphen followed by two digits; NULL for NULL."""
    return _col(c).rlike(TYPE_RECOVER)


def date_rewrite(c="publicationDate") -> Column:
    """Rewrite every day-first date-time in the value into year-first order.

    Matches are replaced left to right without overlap; the time of day and all
    other text are kept, and no calendar check is made.
    """
    return F.regexp_replace(_col(c), DATE_DMY, DATE_DMY_TO_YMD)


def first_ok_date(c="publicationDate") -> Column:
    """The first text in the value that passes the date rule, or NULL."""
    found = F.regexp_extract(_col(c), DATE_OK, 0)
    return F.when(found != "", found)


def digit_shape(c) -> Column:
    """The value with every ASCII digit replaced by '9'."""
    return F.regexp_replace(_col(c), "[0-9]", "9")


def period_year(c="ps") -> Column:
    """Year of a period code: YYYY as is, YYYYMM divided by 100, else NULL."""
    ps = _col(c)
    return (
        F.when((ps >= 1000) & (ps <= 9999), ps)
        .when((ps >= 100000) & (ps <= 999999), F.floor(ps / 100).cast("int"))
        .cast("int")
    )
