"""Name keys: the text two sources must agree on to match a player.

The key is built in a fixed order, and the order matters:

1. Unicode NFKD decomposition, then every non-ASCII character is deleted
   (``Perić`` -> ``Peric``; ``Ⅲ`` -> ``III``; ``ø``, ``đ``, Cyrillic and the
   curly apostrophe vanish because they have no ASCII decomposition).
2. ASCII white space is trimmed at both ends.
3. One trailing generational suffix is removed together with the white
   space before it; the match is case-sensitive.
4. The result is lower-cased.

Only step 1 needs Python (Spark has no Unicode normalisation function); it
runs as an Arrow UDF that returns pure-ASCII input untouched.
Steps 2 to 4 are JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Python's ASCII white space: space, \t \n \v \f \r and the separators
# 0x1C-0x1F. Java's \s covers the first six.
ASCII_SPACE = r"[\s\x1c-\x1f]"

_SUFFIX_PATTERN = ASCII_SPACE + r"+(Jr\.?|Sr\.?|II|III|IV)$"
_TRIM_PATTERN = rf"^{ASCII_SPACE}+|{ASCII_SPACE}+$"


def fold_to_ascii_text(value: str | None) -> str | None:
    """NFKD-decompose and drop what is not ASCII; None stays None."""
    if value is None:
        return None
    if value.isascii():
        return value
    return unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode("ascii")


def _fold_array(names: pa.Array) -> pa.Array:
    """Fold a column; only its names that are not ASCII become Python text."""
    foreign = pc.fill_null(pc.invert(pc.string_is_ascii(names)), False)
    folded = [fold_to_ascii_text(name) for name in names.filter(foreign).to_pylist()]
    return pc.replace_with_mask(names, foreign, pa.array(folded, names.type)) if folded else names


# Marked non-deterministic only so Catalyst evaluates it once per row: a
# deterministic UDF is copied into every filter inferred from a join on the
# key (``isnotnull(key)``), and each copy is another pass through Python.
_ascii_fold_udf = F.arrow_udf(_fold_array, StringType()).asNondeterministic()


def ascii_fold(name: Column | str) -> Column:
    """Column form of :func:`fold_to_ascii_text`."""
    return _ascii_fold_udf(F.col(name) if isinstance(name, str) else name)


def trim_ascii_space(text: Column) -> Column:
    """Trim the ASCII white space Python's ``str.strip`` removes."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def strip_name_suffix(text: Column) -> Column:
    """Trim, then drop one trailing generation suffix, such as ``Jr.`` or ``III``."""
    return F.regexp_replace(trim_ascii_space(text), _SUFFIX_PATTERN, "")


def name_key(name: Column | str) -> Column:
    """The matching key of a display name; null gives null."""
    return F.lower(strip_name_suffix(ascii_fold(name)))


def _roman_numeral_expansions() -> list[tuple[str, str]]:
    # Compatibility Roman numerals (U+2160-U+217F) and their NFKD letters.
    return [(chr(cp), unicodedata.normalize("NFKD", chr(cp))) for cp in range(0x2160, 0x2180)]


def name_key_sql(expr: str) -> str:
    """The name key as a DuckDB expression over ``expr``.

    DuckDB's ``strip_accents`` agrees with NFKD folding on accented Latin
    letters; the compatibility Roman numerals are expanded first because it
    leaves them alone. Used by the reference SQL the tests compare with.
    """
    folded = expr
    for src, dst in _roman_numeral_expansions():
        folded = f"replace({folded}, '{src}', '{dst}')"
    space = r"[\s\x0b\x1c-\x1f]"
    ascii_only = rf"regexp_replace(strip_accents({folded}), '[^\x00-\x7f]', '', 'g')"
    trimmed = f"regexp_replace({ascii_only}, '^{space}+|{space}+$', '', 'g')"
    stripped = rf"regexp_replace({trimmed}, '{space}+(Jr\.?|Sr\.?|II|III|IV)$', '')"
    return f"lower({stripped})"
