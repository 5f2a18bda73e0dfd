"""Parsing of record values, archive lines and store keys as Column expressions."""

from __future__ import annotations

from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.model import DEFAULT_CLOCK, KEY_SEPARATOR, MicroBatchClock

# Whole text is an optional sign and ASCII digits.  \A and \z anchor the whole
# input, so a trailing line break is not accepted (as '$' would allow).
STRICT_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

_INT32_RANGE = 1 << 32
_INT32_HALF = 1 << 31


def strict_int(text: Column) -> Column:
    """The 32-bit integer spelled by ``text``, else null.

    The pattern guard rejects white space, decimals, exponents, hex and
    non-ASCII digits, which a bare cast would accept or round; the cast then
    rejects values outside the 32-bit range.
    """
    return F.when(text.rlike(STRICT_INTEGER_PATTERN), text.try_cast("int"))


def strict_bigint(text: Column) -> Column:
    """The 64-bit integer spelled by ``text``, else null."""
    return F.when(text.rlike(STRICT_INTEGER_PATTERN), text.try_cast("bigint"))


def record_value(text: Column) -> Column:
    """A record's value: the strict 32-bit integer, or 1 when the text is anything else."""
    return F.coalesce(strict_int(text), F.lit(1))


def micro_batch_id(ts: Column, clock: MicroBatchClock = DEFAULT_CLOCK) -> Column:
    """Micro-batch number of an arrival time: floor((ts - origin) / interval), exact."""
    offset = F.unix_micros(ts) - F.lit(clock.origin_micros)
    period = F.lit(clock.interval_micros)
    return ((offset - F.pmod(offset, period)) / period).cast("bigint")


def archive_fields(line: Column) -> Column:
    """Fields of an archive line: every '(' and ')' removed, split on ',',
    trailing empty fields dropped (inner and leading empty fields stay)."""
    bare = F.replace(F.replace(line, F.lit("("), F.lit("")), F.lit(")"), F.lit(""))
    # Few lines end in a comma, so most are spared the search for the last ones.
    trimmed = F.when(F.endswith(bare, F.lit(",")), F.regexp_replace(bare, r",+\z", "")).otherwise(bare)
    return F.split(trimmed, ",", -1)


def archive_key(fields: Column) -> Column:
    """Key of a parsed archive line, null when the line is rejected."""
    return F.when(_archive_ok(fields), F.get(fields, 0))


def archive_value(fields: Column) -> Column:
    """Value of a parsed archive line, null when the line is rejected."""
    return F.when(_archive_ok(fields), strict_int(F.get(fields, 1)))


def _archive_ok(fields: Column) -> Column:
    return (F.size(fields) == 2) & strict_int(F.get(fields, 1)).isNotNull()


def caseless(text: Column) -> Column:
    """``text`` in a form that is equal for canonical caseless matches, as Unicode defines them.

    Decomposed, case-folded in full and decomposed again: 'Straße' gives what
    'STRASSE' gives, and composed accents what decomposed ones give.  Spark has
    no such folding, so the texts pass through Python in Arrow batches; use it
    on distinct values.
    """

    def fold(texts: pd.Series) -> pd.Series:
        def one(word: str | None) -> str | None:
            return None if word is None else normalize("NFD", normalize("NFD", word).casefold())

        return texts.map(one)

    return F.pandas_udf(fold, "string")(text)


def tuple_line(key: Column, value: Column) -> Column:
    """The archive text form '(key,value)' with no quoting or escaping."""
    return F.concat(F.lit("("), key, F.lit(","), value.cast("string"), F.lit(")"))


def store_view(store_key: Column) -> Column:
    """Text before the first '::' of a store key, null without one."""
    pos = F.instr(store_key, KEY_SEPARATOR)
    return F.when(pos > 0, store_key.substr(F.lit(1), pos - 1))


def store_key_suffix(store_key: Column) -> Column:
    """Text after the first '::' of a store key (may be empty), null without one."""
    pos = F.instr(store_key, KEY_SEPARATOR)
    return F.when(pos > 0, store_key.substr(pos + len(KEY_SEPARATOR), F.length(store_key)))


def store_key(view: Column, key: Column) -> Column:
    """'<view>::<key>' byte for byte."""
    return F.concat(view, F.lit(KEY_SEPARATOR), key)


def wrap_int32(total: Column) -> Column:
    """A 64-bit total reduced to 32-bit two's complement, as a 32-bit sum would wrap."""
    low = F.pmod(total, F.lit(_INT32_RANGE))
    return F.when(low >= _INT32_HALF, low - F.lit(_INT32_RANGE)).otherwise(low).cast("int")
