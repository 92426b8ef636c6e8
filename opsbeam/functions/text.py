"""Column expressions over log and signal text.

All run inside the JVM (whole-stage code generation) except ``fixed_decimals``,
which needs Python's exact rounding of the binary value of a double.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsbeam.session import ship_package

WILDCARD = "<*>"

# Variable parts of a log line, masked in this order. (?U) makes \d, \w and \b
# Unicode-aware, so digits and letters of any script count. As those tests are slow, each
# pattern first looks ahead for how a match starts.
UUID_PATTERN = r"(?U)(?=[0-9a-fA-F]{8}-)\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b"
IPV4_PATTERN = r"(?U)(?=\d{1,3}\.)\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b"
HEX_PATTERN = r"(?U)(?=0x)\b0x[0-9a-fA-F]+\b"
NUMBER_PATTERN = r"(?U)(?=\d)(?<!\w)\d+(?:\.\d+)?"
MASK_PATTERNS = (UUID_PATTERN, IPV4_PATTERN, HEX_PATTERN, NUMBER_PATTERN)

# Severity keywords, matched as substrings of the lower-cased line; the first
# tier with a hit wins, otherwise the line is info.
SEVERITY_TIERS = (
    ("critical", ("panic", "fatal", "oom", "out of memory", "segfault", "deadlock", "corrupt")),
    ("error", ("error", "exception", "traceback", "failed", "failure", "refused", "timeout", "timed out")),
    ("warning", ("warn", "retry", "retrying", "deprecated", "slow")),
)

# Severity order used to pick the worst signal of an incident; anything else ranks as info.
SEVERITY_RANK = {"info": 0, "warning": 1, "error": 2, "critical": 3}

# Tokens are runs of characters that are not Unicode whitespace (including the
# information separators U+001C..U+001F, which Python also treats as spaces).
TOKEN_PATTERN = r"(?U)[^\s\x1c-\x1f]+"


def mask_variables(message: Column) -> Column:
    """Replace UUIDs, IPv4 addresses, hex literals and numbers by ``<*>``."""
    out = message
    for pattern in MASK_PATTERNS:
        out = F.regexp_replace(out, pattern, WILDCARD)
    return out


def classify_severity(message: Column) -> Column:
    lowered = F.lower(message)
    expr = None
    for level, words in SEVERITY_TIERS:
        hit = None
        for w in words:
            c = lowered.contains(w)
            hit = c if hit is None else (hit | c)
        expr = F.when(hit, F.lit(level)) if expr is None else expr.when(hit, F.lit(level))
    return expr.otherwise(F.lit("info"))


def severity_rank(severity: Column) -> Column:
    expr = None
    for name, rank in SEVERITY_RANK.items():
        expr = F.when(severity == name, F.lit(rank)) if expr is None else expr.when(severity == name, F.lit(rank))
    return expr.otherwise(F.lit(0))


def tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def has_visible_char(text: Column) -> Column:
    """True when the text holds a character other than whitespace."""
    return F.coalesce(text.rlike(r"(?U)[^\s\x1c-\x1f]"), F.lit(False))


def _format_fixed(values: pd.Series, decimals: int) -> pd.Series:
    fmt = "%." + str(decimals) + "f"
    return pd.Series([None if v is None or pd.isna(v) else fmt % v for v in values], dtype=object)


@F.pandas_udf(T.StringType())
def _two_decimals(values: pd.Series) -> pd.Series:
    return _format_fixed(values, 2)


@F.pandas_udf(T.StringType())
def _one_decimal(values: pd.Series) -> pd.Series:
    return _format_fixed(values, 1)


def fixed_decimals(value: Column, decimals: int) -> Column:
    """Fixed-point text rounded from the exact binary value (2.675 -> 2.67).

    Java's formatter rounds the shortest decimal form instead (2.675 -> 2.68),
    so this small Arrow-batched helper formats in Python.
    """
    ship_package()
    if decimals == 2:
        return _two_decimals(value)
    if decimals == 1:
        return _one_decimal(value)
    raise ValueError("decimals must be 1 or 2")
