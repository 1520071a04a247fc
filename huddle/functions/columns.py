"""Column expressions for cleaning and linking the feeds.

Each function maps Columns to a Column built from Spark's own expressions, so it runs
inside whole-stage code generation and never fails on malformed text: where a value
cannot be read the result is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Position codes of the three defensive groups and of the offensive tables.
LINEBACKERS = ["OLB", "ILB", "MLB", "LB"]
SAFETIES = ["SS", "FS"]
CORNERBACKS = ["CB"]
DEFENDERS = LINEBACKERS + SAFETIES + CORNERBACKS

#: passResult codes: complete, incomplete, sack, interception, scramble.
FAILED_PASS_RESULTS = ["I", "S", "IN"]
ATTEMPT_RESULTS = ["C", "I", "IN"]
PASS_RESULTS = ["C", "I", "S", "IN", "R"]
PLAY_TYPES = ["play_type_pass", "play_type_sack", "play_type_unknown"]
TRACKING_SIDES = ["home", "away", "football"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_token(c) -> Column:
    """Second ``/``-separated token of a ``<slug>/<id>`` text; null when there is none."""
    return F.get(F.split(_col(c), "/"), 1)


def extract_id(c) -> Column:
    """The numeric player id inside ``<slug>/<id>``; null when missing or not a number."""
    return id_token(c).try_cast("bigint")


def extract_slug(c) -> Column:
    """Text before the first ``/``, or the whole text when it has none."""
    return F.substring_index(_col(c), "/", 1)


def name_key(c) -> Column:
    """Name matching key: every U+0020 space removed, then lower-cased. Punctuation stays."""
    return F.lower(F.replace(_col(c), F.lit(" "), F.lit("")))


def resolve_team(side, home, visitor) -> Column:
    """Team code of a tracking side: the home team for ``home``, else the visitor (null included)."""
    return F.when(_col(side) == "home", _col(home)).otherwise(_col(visitor))


def _stripped(c) -> Column:
    """Text without the white space around it, tabs and line breaks included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def height_feet(c) -> Column:
    """Height as feet with one decimal, from ``6-2`` (read as 6.2) or inches (``74`` -> 74/12).

    ``-`` becomes ``.``; a number below 10 is taken as given, otherwise as inches. The
    result is rounded to one decimal with halves to even (``75`` -> 6.2, ``69`` -> 5.8).
    """
    text = _stripped(c)
    n = F.when(text.rlike("^[0-9]+([-.][0-9]+)?$"), F.replace(text, F.lit("-"), F.lit(".")).try_cast("double"))
    return F.bround(F.when(n < 10, n).otherwise(n / 12), 1)


def height_inches(c) -> Column:
    """Exact height in inches: ``12 * feet + inches`` for ``f-i``, else the whole number."""
    text = _stripped(c)
    parts = F.split(text, "-")
    feet_inches = F.get(parts, 0).try_cast("int") * 12 + F.get(parts, 1).try_cast("int")
    return F.when(text.rlike("^[0-9]+-[0-9]+$"), feet_inches).otherwise(text.try_cast("int"))


US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(c, formats: tuple[tuple[str, str], ...] = ((US_DATE, "MM/dd/yyyy"), (ISO_DATE, "yyyy-MM-dd"))) -> Column:
    """First format that parses wins; each format only applies to text of its exact shape.

    The default tries ``MM/dd/yyyy`` (two-digit month and day), then ``yyyy-MM-dd``.
    Impossible dates (``02/30/1989``), unpadded ones (``2/8/1989``), ``NA`` and null give null.
    """
    text = _col(c)
    return F.coalesce(*[F.when(text.rlike(shape), F.try_to_date(text, fmt)) for shape, fmt in formats])


def parse_game_date(c) -> Column:
    """Game dates are written ``MM/dd/yyyy``."""
    return parse_date(c, ((US_DATE, "MM/dd/yyyy"),))


def distance_band(c) -> Column:
    """Yards-to-go band: ``1-3``, ``4-6``, ``7-10``, ``11+``; null below 1 or when null."""
    c = _col(c)
    return (
        F.when(c < 1, F.lit(None).cast("string"))
        .when(c <= 3, "1-3")
        .when(c <= 6, "4-6")
        .when(c <= 10, "7-10")
        .when(c >= 11, "11+")
    )


def nulls_last(**named) -> Column:
    """A struct that orders ascending by the given columns, in order, with nulls last.

    ``min`` of it picks the row first in ``ORDER BY a NULLS LAST, b NULLS LAST, ...``; as
    an aggregate it combines per partition before the shuffle. Field ``name`` of the
    result holds the value of each column.
    """
    fields = []
    for name, c in named.items():
        c = _col(c)
        fields.append(c.isNull().alias(f"_null_{name}"))
        fields.append(c.alias(name))
    return F.struct(*fields)


def age_on(birth, day) -> Column:
    """Full years completed on ``day`` by someone born on ``birth``."""
    birth, day = _col(birth), _col(day)
    before_birthday = (F.month(day) < F.month(birth)) | (
        (F.month(day) == F.month(birth)) & (F.dayofmonth(day) < F.dayofmonth(birth))
    )
    return F.year(day) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)
