"""Column expressions shared by the jobs.

Every helper returns a :class:`pyspark.sql.Column` built only from Spark's
built-in functions, so the expressions run inside whole-stage codegen and
never leave the JVM.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that Unicode decomposition does not reduce to a plain Latin letter,
# with the spelling used in matching keys.
SPECIAL_LETTERS = {
    "ø": "o",
    "ð": "d",
    "þ": "th",
    "ß": "ss",
    "æ": "ae",
    "ł": "l",
    "đ": "d",
    "œ": "oe",
    "ŋ": "n",
}

@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Source and target strings for ``translate``: each accented letter of any script to its base letter.

    Built from the Unicode decomposition on the driver, because Spark has no
    normalisation function.
    """
    src, dst = [], []
    for ch in map(chr, range(0x00C0, 0x10000)):
        base = unicodedata.normalize("NFD", ch)
        if len(base) > 1 and base[0].isalpha() and all(unicodedata.category(c) == "Mn" for c in base[1:]):
            src.append(ch)
            dst.append(base[0])
    return "".join(src), "".join(dst)


def fold_sql(c: str) -> str:
    """The same folding as :func:`fold_name`, as SQL text over column ``c`` (for SQL statements)."""
    s = f"lower(coalesce({c}, ''))"
    for letter, repl in SPECIAL_LETTERS.items():
        s = f"replace({s}, '{letter}', '{repl}')"
    return f"trim(lower(strip_accents({s})))"


def trim_ws(c: Column) -> Column:
    """Strip surrounding white space, Unicode spaces and tabs included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def fold_name(c: Column, special: dict[str, str] | None = None) -> Column:
    """Matching key for a person or team name.

    Null becomes ``''``; the text is lower-cased, the special letters are
    spelled out, accents are removed and surrounding white space is trimmed.
    Hyphens and inner spaces are kept, so ``' Søren Vélez '`` gives
    ``'soren velez'``. Folding twice gives the same key.
    """
    special = SPECIAL_LETTERS if special is None else special
    out = F.lower(F.coalesce(c.cast("string"), F.lit("")))
    for letter, repl in special.items():
        out = F.replace(out, F.lit(letter), F.lit(repl))
    src, dst = _accent_table()
    out = F.translate(out, src, dst)
    out = F.regexp_replace(out, r"\p{M}+", "")
    return trim_ws(F.lower(out))


def words(key: Column) -> Column:
    """Array of the white-space separated tokens of a folded key."""
    return F.filter(F.split(key, r"\s+"), lambda t: t != "")


def classify_position(pos: Column) -> Column:
    """One position letter from a comma list such as ``'MF,FW'``.

    Any GK gives G; else any FW gives F; else a first code DF gives D; else M.
    """
    codes = F.transform(F.split(F.coalesce(pos, F.lit("")), ","), lambda x: F.upper(F.trim(x)))
    return (
        F.when(F.array_contains(codes, "GK"), "G")
        .when(F.array_contains(codes, "FW"), "F")
        .when(F.get(codes, 0) == "DF", "D")
        .otherwise("M")
    )


def clean_position(pos: Column) -> Column:
    """Trimmed, upper-cased G, D, M or F; anything else becomes M."""
    p = F.upper(trim_ws(pos))
    return F.when(p.isin("G", "D", "M", "F"), p).otherwise(F.lit("M"))


def position_rank(pos: Column) -> Column:
    """Squad order of a position letter: G, D, M, F, then anything else."""
    return (
        F.when(pos == "G", 0).when(pos == "D", 1).when(pos == "M", 2).when(pos == "F", 3).otherwise(4)
    )


def matchday_of(round_col: Column) -> Column:
    """The whole number written before the first ``'.'`` of a round label, else null.

    ``'12. Matchday'`` gives 12, ``'7'`` gives 7, ``'Matchday 7'`` and
    ``'Group Stage'`` give null.
    """
    head = F.trim(F.substring_index(round_col, ".", 1))
    return F.when(head.rlike(r"^[0-9]{1,9}$"), head.cast("int"))


def count_text(c: Column) -> Column:
    """Integer count from delivered text: blank gives 0, number text is
    truncated towards zero, other text gives null."""
    t = trim_ws(c)
    num = t.try_cast("double")
    return (
        F.when(t == "", F.lit(0))
        .otherwise(F.when(F.isnan(num), None).otherwise(num.try_cast("int")))
        .cast("int")
    )


def rate_text(c: Column, places: int = 2) -> Column:
    """Rate from delivered text: blank gives 0, numbers rounded half-even, other text null."""
    t = trim_ws(c)
    num = t.try_cast("double")
    return F.when(t == "", F.lit(0.0)).otherwise(
        F.when(F.isnan(num), None).otherwise(F.bround(num, places))
    )


def season_of(d: Column) -> Column:
    """Starting year of the July-to-June season holding a date."""
    return (F.year(d) - F.when(F.month(d) < 7, 1).otherwise(0)).cast("int")


def primary_team(team: Column) -> Column:
    """The first entry of a comma list of teams, trimmed."""
    return trim_ws(F.substring_index(team, ",", 1))


def result_code(gf: Column, ga: Column) -> Column:
    """'W', 'D' or 'L' from goals for and against; null when either is missing."""
    return F.when(gf > ga, "W").when(gf < ga, "L").when(gf == ga, "D")


def points_of(result: Column) -> Column:
    """League points for a result code: 3 for a win, 1 for a draw, 0 otherwise."""
    return F.when(result == "W", 3).when(result == "D", 1).otherwise(0)

