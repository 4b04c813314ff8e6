"""Column expressions for tokenising text and for exact hundredth arithmetic.

Everything here is a built-in Spark expression, so it runs inside the JVM and
within whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters.
LETTER_RUN = r"\p{L}+"



def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def letter_tokens(text: Column | str) -> Column:
    """Lower-cased words of ``text``: its maximal letter runs, in order."""
    return F.regexp_extract_all(F.lower(col_of(text)), F.lit(LETTER_RUN), 0)


def letter_runs_and_gaps(text: Column | str) -> tuple[Column, Column]:
    """(letter runs of ``text`` with case kept, the n+1 pieces between and around them).

    Joining gap 0, run 0, gap 1, run 1, ... gives the text back; only the runs
    need word lookups, which halves the lookups of a word-for-word rewrite.
    """
    c = col_of(text)
    return F.regexp_extract_all(c, F.lit(LETTER_RUN), 0), F.split(c, LETTER_RUN, -1)


def normalized_word(word: Column | str) -> Column:
    """Word-list entries are compared trimmed and lower-cased."""
    return F.lower(F.trim(col_of(word)))


def int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative integers, exact (no floating point rounding)."""
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def ratio_in_hundredths(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` in whole hundredths, rounded half away from zero.

    Integer arithmetic only, so the result is exact: for d = numerator and
    n = denominator > 0 it is sign(d) * floor((200 * |d| + n) / (2 * n)).
    """
    d = numerator.cast("bigint")
    n = denominator.cast("bigint")
    magnitude = int_div(F.abs(d) * 200 + n, n * 2)
    return F.when(d < 0, -magnitude).otherwise(magnitude)


def mean_in_hundredths(total_hundredths: Column, count: Column) -> Column:
    """Mean of values given in hundredths, rounded half away from zero to hundredths."""
    s = total_hundredths.cast("bigint")
    n = count.cast("bigint")
    magnitude = int_div(F.abs(s) * 2 + n, n * 2)
    return F.when(n == 0, F.lit(None).cast("bigint")).when(s < 0, -magnitude).otherwise(magnitude)


def to_hundredths(score: Column | str) -> Column:
    """A score that holds whole hundredths (double or decimal), as an exact integer."""
    return F.round(col_of(score).cast("double") * 100).cast("bigint")


def exact_mean_score(score: Column | str) -> Column:
    """Aggregate: mean of whole-hundredth scores, rounded half away from zero.

    NULL scores are ignored; an all-NULL group gives NULL. Summing integers
    keeps the result exact, so a tie such as 0.445 rounds to 0.45 on every
    engine and every partitioning.
    """
    h = to_hundredths(score)
    return (mean_in_hundredths(F.sum(h), F.count(h)) / F.lit(100.0)).cast("double")


def sample_bucket(seed: Column | int, key: Column | str) -> Column:
    """Repeatable sampling bucket in [0, 100) for ``key``.

    The first 8 hex digits of md5(seed || ':' || key), read as an unsigned
    integer, modulo 100. It depends only on the key, so all rows of a key fall
    in the same bucket however the data is partitioned, and raising the
    percentage only adds keys.
    """
    seed_col = F.lit(seed) if isinstance(seed, int) else seed
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), col_of(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100


def first_day_of_month(d: Column | str) -> Column:
    return F.trunc(col_of(d), "month")


def monday_on_or_before(d: Column | str) -> Column:
    """The Monday of the ISO week of date ``d``."""
    return F.date_trunc("week", col_of(d)).cast("date")
