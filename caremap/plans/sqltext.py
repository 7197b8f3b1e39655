"""SQL fragments shared by the statements that check the jobs.

The statements run on DuckDB over the tables as views.  Exact decimal means
are written as scaled-integer arithmetic (HUGEINT) with explicit half-up
rounding, so they reproduce the jobs' decimal results digit for digit.
"""

from __future__ import annotations

from caremap.functions.states import STATE_ALIASES

TEXT_COLS = ["name", "description", "address_city", "address_stateOrRegion", "address_country", "specialties",
             "equipment", "procedure", "source_ids", "source_urls", "organization_type", "capability", "cluster_id"]


def clean(c: str) -> str:
    """NUL removed, spaces trimmed, '' as NULL."""
    return f"nullif(trim(replace({c}, chr(0), ''), ' '), '')"


def num(c: str) -> str:
    """Plain decimal literal to DOUBLE, else NULL."""
    return (rf"CASE WHEN regexp_matches(CAST({c} AS VARCHAR), '^\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\s*$') "
            rf"THEN CAST(regexp_extract(CAST({c} AS VARCHAR), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') AS DOUBLE) END")


def initcap(c: str) -> str:
    return (f"CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform(string_split(lower({c}), ' '), "
            f"lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ') END")


ALIASES = ", ".join(f"'{k}': '{v}'" for k, v in sorted(STATE_ALIASES.items()))


def canonical(c: str) -> str:
    return f"coalesce(map_extract_value(MAP {{{ALIASES}}}, lower(trim({c}, ' '))), {initcap(c)})"


def key(c: str) -> str:
    return f"lower(trim({c}, ' '))"


def scaled(c: str, scale: int = 1_000_000) -> str:
    """A double with at most six decimals as an exact HUGEINT in units of 1/scale."""
    return f"CAST(round({c} * {scale}) AS HUGEINT)"


def div_half_up(a: str, b: str) -> str:
    """a / b rounded half up (away from zero) to a whole number; b > 0."""
    return f"(sign({a}) * ((2 * abs({a}) + ({b})) // (2 * ({b}))))"


def ratio(a: str, b: str, places: int) -> str:
    """a / b rounded half up to ``places`` decimals, as DOUBLE; b > 0."""
    f = 10 ** places
    return f"(CAST({div_half_up(f'({a}) * {f}', b)} AS DOUBLE) / {f})"


def spark_round(c: str, places: int) -> str:
    """Half-up rounding of a DOUBLE through its shortest decimal text, as DOUBLE."""
    return f"CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38,20)), {places}) AS DOUBLE)"


SOURCE_COUNT = ("CASE WHEN source_types IS NULL OR trim(source_types, ' ') = '' THEN 1 "
                "ELSE length(source_types) - length(replace(source_types, ',', '')) + 1 END")
# Trust weight in millionths: 1/3, 2/3 or 1 at six places.
WEIGHT_MICROS = f"CASE WHEN ({SOURCE_COUNT}) = 1 THEN 333333 WHEN ({SOURCE_COUNT}) = 2 THEN 666667 ELSE 1000000 END"
TRUST_WEIGHT = f"CAST(({WEIGHT_MICROS}) AS DOUBLE) / 1000000"
