"""Player name forms.

The warehouse spells a player's name in two ways and cleans it in three:

* ``display_name``: given name, space, family name, with the placeholder given
  name dropped; NULL when the given name is NULL (first build of the mart);
* ``raw_name``: given name, space, family name, NULL parts as empty, always
  with the space (refresh of the mart);
* ``strip_placeholder``, ``first_last_name`` and ``strip_placeholder_loose``:
  the three ways the top-ten snapshot cleans a stored name.

Words are split on single spaces and compared binary; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchday.schemas import NAME_PLACEHOLDER


def _first_word(name: Column) -> Column:
    return F.substring_index(name, " ", 1)


def _first_two_words(name: Column) -> Column:
    return F.substring_index(name, " ", 2)


def _last_word(name: Column) -> Column:
    return F.substring_index(name, " ", -1)


def display_name(given: Column, family: Column) -> Column:
    """Given name, space, family name; the placeholder given name is dropped.

    A NULL family name counts as empty; a NULL given name makes the result NULL
    (``concat`` keeps NULL, unlike ``concat_ws``).
    """
    family_text = F.coalesce(family, F.lit(""))
    return F.when(given == F.lit(NAME_PLACEHOLDER), family_text).otherwise(
        F.concat(given, F.lit(" "), family_text)
    )


def raw_name(given: Column, family: Column) -> Column:
    """Given name, space, family name with NULL parts as empty text."""
    return F.concat(F.coalesce(given, F.lit("")), F.lit(" "), F.coalesce(family, F.lit("")))


def strip_placeholder(name: Column) -> Column:
    """Only the last word when the first two words are the placeholder."""
    return F.when(_first_two_words(name) == F.lit(NAME_PLACEHOLDER), _last_word(name)).otherwise(name)


def first_last_name(name: Column) -> Column:
    """First word, space, last word; a one-word name is doubled."""
    return F.concat(_first_word(name), F.lit(" "), _last_word(name))


def strip_placeholder_loose(name: Column) -> Column:
    """Only the last word whenever the first word is the bare word ``not``."""
    placeholder_head = NAME_PLACEHOLDER.split(" ")[0]
    return F.when(_first_word(name) == F.lit(placeholder_head), _last_word(name)).otherwise(name)


NAME_RULES = {
    "strip_placeholder": strip_placeholder,
    "first_last_name": first_last_name,
    "strip_placeholder_loose": strip_placeholder_loose,
    "unchanged": lambda name: name,
}
