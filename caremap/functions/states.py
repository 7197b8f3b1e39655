"""Canonical spelling of Indian state names."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from caremap.functions.text import col, lower_trim

# Old names and aliases of states, keyed by lower-cased trimmed spelling,
# mapped to the current official name.
STATE_ALIASES: dict[str, str] = {
    "orissa": "Odisha",
    "uttaranchal": "Uttarakhand",
    "pondicherry": "Puducherry",
    "nct of delhi": "Delhi",
    "new delhi": "Delhi",
    "jammu and kashmir": "Jammu & Kashmir",
    "j&k": "Jammu & Kashmir",
    "chattisgarh": "Chhattisgarh",
    "telengana": "Telangana",
    "andaman and nicobar islands": "Andaman & Nicobar Islands",
    "a&n islands": "Andaman & Nicobar Islands",
    "dadra and nagar haveli": "Dadra & Nagar Haveli and Daman & Diu",
    "daman and diu": "Dadra & Nagar Haveli and Daman & Diu",
    "d&n haveli": "Dadra & Nagar Haveli and Daman & Diu",
}


def alias_map(aliases: dict[str, str] = STATE_ALIASES) -> Column:
    """The alias table as a literal map column (small and fixed, so no join)."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(sorted(aliases.items()))])


def canonical_state(state: str | Column, aliases: dict[str, str] = STATE_ALIASES) -> Column:
    """Alias for the state's key, else the state with each space-separated word
    capitalised (first letter upper, rest lower).  NULL stays NULL."""
    s = col(state)
    return F.coalesce(F.try_element_at(alias_map(aliases), lower_trim(s)), F.initcap(s))


def state_key(state: str | Column) -> Column:
    """Normalised state key used to join registry, survey and marts."""
    return lower_trim(state)
