"""Text cleaning and missing-value handling as Column expressions.

Stored job tables encode "missing" with sentinel strings rather than
NULL.  Different consumers recognise different sets of sentinels, so the
sets are kept here as named profiles and compiled into plain ``isin`` /
``lower`` tests that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming cells: ASCII white
# space plus the Unicode separators.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex for one run of Unicode white space.
WS_RUN = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

# Sentinel profiles: (tokens, case_insensitive).  Matching is always done
# on the trimmed cell; case-insensitive profiles compare lower-cased text.
PROFILES: dict[str, tuple[tuple[str, ...], bool]] = {
    # the master build, the audit and the dashboards
    "full": (
        ("", "Non", "non", "N/A", "na", "NA", "-", "—", "None", "NONE",
         "<na>", "<NA>", "nan", "NaN", "NULL", "null"),
        False,
    ),
    # the key-aligned merge of portal tables
    "upsert": (("", "Non", "N/A", "-", "—", "None", "nan", "<NA>"), False),
    # reading the stored keys of a portal table
    "key_load": (("", "Non", "N/A", "-", "—", "None", "nan"), False),
    # URLs given to the id extraction
    "url": (("", "Non", "N/A", "-", "—", "None", "nan", "null"), False),
    # the highlights page and top-N panels
    "highlights": (
        ("", "Non", "non", "N/A", "na", "NA", "-", "—", "None", "NONE",
         "nan", "NaN", "<na>"),
        False,
    ),
    # taxonomy backfill of portal tables
    "backfill": (("", "non", "none", "na", "n/a", "-", "—", "<na>", "nan"), True),
    # taxonomy gaps in the master
    "master_tax": (("", "non", "none", "na", "n/a", "null", "nan", "<na>"), True),
    # the portal name column
    "source": (("", "<na>", "nan", "none", "null"), True),
    # single items of a list, whatever their case
    "any_case": (("", "non", "n/a", "na", "-", "—", "none", "<na>", "nan", "null"), True),
    # the narrow sparsity report
    "sparsity": (("", "Non", "non"), False),
    # the basic dashboard view
    "app": (("", "None", "nan", "<NA>"), False),
    # cross-portal matching, compared after lower-casing
    "lower_full": (("", "non", "n/a", "na", "-", "—", "none", "nan", "null", "<na>"), True),
}

# Columns that the narrow sparsity report inspects.
SPARSITY_COLUMNS = (
    "company", "company_link", "location", "posted_date", "num_applicants",
    "work_mode", "employment_type", "position", "type", "compensation",
    "commitment", "skills", "category_primary",
)


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


WHITESPACE_SQL = _sql_lit(WHITESPACE)


def _name_sql(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def _trim_sql(c: str) -> str:
    return f"btrim({_name_sql(c)}, {WHITESPACE_SQL})"


def _token_sql(trimmed_sql: str, profile: str) -> str:
    tokens, ci = PROFILES[profile]
    probe = f"lower({trimmed_sql})" if ci else trimmed_sql
    return f"{probe} IN ({', '.join(_sql_lit(t) for t in tokens)})"


def trimmed(c: str | Column) -> Column:
    """Cell with white space removed at both ends (NULL stays NULL)."""
    if isinstance(c, str):
        return F.expr(_trim_sql(c))
    return F.btrim(c, F.lit(WHITESPACE))


def is_token(trimmed_value: Column, profile: str) -> Column:
    tokens, ci = PROFILES[profile]
    probe = F.lower(trimmed_value) if ci else trimmed_value
    return probe.isin(*tokens)


def is_missing(c: str | Column, profile: str = "full") -> Column:
    """True when the cell is NULL or, trimmed, a sentinel of ``profile``."""
    if isinstance(c, str):
        t = _trim_sql(c)
        return F.expr(f"({t} IS NULL OR {_token_sql(t, profile)})")
    t = trimmed(c)
    return t.isNull() | is_token(t, profile)


def nullify(c: str | Column, profile: str = "full") -> Column:
    """Trimmed cell, or NULL when it is missing under ``profile``."""
    if isinstance(c, str):
        t = _trim_sql(c)
        return F.expr(f"CASE WHEN {_token_sql(t, profile)} THEN NULL ELSE {t} END")
    t = trimmed(c)
    return F.when(~is_token(t, profile), t)


def collapse_ws(c: str | Column) -> Column:
    """Every run of Unicode white space becomes one space; ends trimmed."""
    return F.btrim(F.regexp_replace(as_col(c), F.lit(WS_RUN), F.lit(" ")), F.lit(" "))


def clean_text(c: str | Column, default: str | None = None) -> Column:
    """Collapsed, trimmed text; empty becomes NULL or ``default``."""
    v = F.nullif(collapse_ws(c), F.lit(""))
    return v if default is None else F.coalesce(v, F.lit(default))


def null_placeholders(df, profile: str = "full", keep: tuple[str, ...] = ()):
    """Apply ``nullify`` to every string column of ``df`` in one projection."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string" and f.name not in keep:
            cols.append(nullify(f.name, profile).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)
