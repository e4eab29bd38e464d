"""Pieces of DuckDB SQL used to state what a job returns.

Several jobs carry their expected result as plain SQL next to their code; the
tests run it in DuckDB over the same tables and compare.  These helpers
spell the shared cleaning and time-parsing rules once, in SQL, written
independently of the Spark expressions they are compared against.
"""

from __future__ import annotations

from jobtide.functions.cleaning import PROFILES

WS_CHARS = "' ' || chr(9) || chr(10) || chr(13)"


def trim(col: str) -> str:
    return f"trim({col}, {WS_CHARS})"


def tokens(profile: str) -> str:
    toks, _ = PROFILES[profile]
    return ", ".join("'" + t + "'" for t in toks)


def missing(col: str, profile: str = "full") -> str:
    toks, ci = PROFILES[profile]
    t = trim(col)
    probe = f"lower({t})" if ci else t
    return f"({col} IS NULL OR {probe} IN ({tokens(profile)}))"


def clean(col: str, profile: str = "full") -> str:
    return f"(CASE WHEN {missing(col, profile)} THEN NULL ELSE {trim(col)} END)"


def iso_utc(col: str) -> str:
    """UTC TIMESTAMP of ISO text, NULL for anything else."""
    t = trim(col)
    zone = f"regexp_extract({t}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1)"
    minutes = (f"(CASE WHEN length({zone}) = 6 THEN "
               f"(CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) * "
               f"(CAST(substr({zone}, 2, 2) AS INTEGER) * 60 + CAST(substr({zone}, 5, 2) AS INTEGER)) "
               f"ELSE 0 END)")
    local = (f"TRY_CAST(substr({t}, 1, 10) || ' ' || "
             f"regexp_extract({t}, '^.{{11}}([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?)', 1) AS TIMESTAMP)")
    pattern = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"
    return (f"(CASE WHEN regexp_matches(coalesce({t}, ''), '{pattern}') "
            f"THEN {local} - to_minutes({minutes}) END)")


def global_key(url: str, source: str, job_id: str, title: str, company: str, location: str) -> str:
    """Global key over cleaned columns (NULL = missing)."""
    fallback = (f"trim(lower(coalesce({source}, '') || ':' || coalesce({title}, '') || ':' || "
                f"coalesce({company}, '') || ':' || coalesce({location}, '')), ':')")
    return (f"coalesce({url}, CASE WHEN {job_id} IS NOT NULL THEN {source} || ':' || {job_id} END, "
            f"{fallback})")


def cleaned_keys(table: str, extra: str = "") -> str:
    """SELECT over ``table`` with cleaned key parts, global_key and ts."""
    return f"""
    SELECT *, {global_key('c_url', 'c_source', 'c_job_id', 'c_title', 'c_company', 'c_location')} AS global_key
    FROM (
      SELECT *, {clean('job_url')} AS c_url, lower({clean('source')}) AS c_source,
             {clean('job_id')} AS c_job_id, {clean('title')} AS c_title,
             {clean('company')} AS c_company, {clean('location')} AS c_location,
             {iso_utc('scraped_at')} AS ts {extra}
      FROM {table}
    )"""
