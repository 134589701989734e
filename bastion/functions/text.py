"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts, as a Java regex class.
WS_CLASS = r"[\t\n\x0B\f\r\x1C-\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# The same characters as a plain string, for trimming without a regular expression.
WS_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Trim leading and trailing white space, as Python's str.strip() does.

    ``btrim`` with an explicit character set walks in from both ends only,
    so long texts cost no more than their white-space margins.
    """
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def blank_to_null(c) -> Column:
    """Trimmed text, or null when it is null or blank."""
    s = strip(c)
    return F.when(s != "", s)


def is_dotted_quad(c) -> Column:
    """Four dot-separated groups of 1 to 3 ASCII digits, each at most 255."""
    c = col_of(c)
    in_range = F.forall(F.split(c, r"\."), lambda o: o.cast("int") <= 255)
    return F.coalesce(c.rlike(DOTTED_QUAD) & in_range, F.lit(False))


def contains_any(c, words, ignore_case: bool = False) -> Column:
    """True when the text contains one of the words (literal substrings)."""
    c = col_of(c)
    if ignore_case:
        c = F.lower(c)
        words = [w.lower() for w in words]
    cond = None
    for w in words:
        part = c.contains(F.lit(w))
        cond = part if cond is None else (cond | part)
    return cond


def first_match(c, rules, default=None) -> Column:
    """Label of the first (label, words) rule whose words the text contains."""
    expr = None
    for label, words in rules:
        cond = contains_any(c, words)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def py_round(c, places: int) -> Column:
    """Round a double to ``places`` decimals exactly as Python's round() does.

    ``format_number`` rounds half-even on the exact binary value, which is
    Python's rule; it mis-rounds values below one unit of the last place, so
    those are decided against the half-unit constant here.

    The rule reads its input several times. The input is bound once as a
    lambda parameter, so however far the optimizer inlines nested scores
    (for example into a pushed-down filter), each input is computed once.
    """
    unit = float(f"1e-{places}") if places > 0 else 1.0
    half = float(f"5e-{places + 1}") if places > 0 else 0.5
    exact_half = Decimal(f"5e-{places + 1}") if places > 0 else Decimal("0.5")
    half_rounds_up = Decimal(half) > exact_half

    def rule(x: Column) -> Column:
        rounded = F.regexp_replace(F.format_number(x, places), ",", "").cast("double")
        mag = F.abs(x)
        small_up = (mag > F.lit(half)) | ((mag == F.lit(half)) & F.lit(half_rounds_up))
        small = F.when(small_up, F.signum(x) * F.lit(unit)).otherwise(F.lit(0.0))
        return F.when(x.isNull(), F.lit(None).cast("double")) \
            .when(mag < F.lit(unit), small).otherwise(rounded)

    return F.get(F.transform(F.array(col_of(c).cast("double")), rule), 0)


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond precision, as a double."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)).cast("double") / 1e6


def truthy(c, spellings) -> Column:
    """True when the trimmed, lower-cased text is one of the spellings."""
    return F.coalesce(F.lower(strip(c)).isin(list(spellings)), F.lit(False))


def clip_text(c, limit: int) -> Column:
    """Text cut to ``limit`` characters with '...' appended when longer."""
    c = col_of(c)
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, limit), F.lit("..."))) \
        .otherwise(c)
