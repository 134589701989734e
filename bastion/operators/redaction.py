"""Scrubbing secrets, URLs and private addresses out of text and nested records.

Every rewrite is a ``regexp_replace`` on the JVM; nested records are walked
once on the schema (not per row) to build one expression per column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from bastion.functions import rules

MASK = "[REDACTED]"


def _one_of(words: list[str]) -> str:
    return "(?:" + "|".join(re.escape(w) for w in words) + ")"


def _header_lines(names: list[str]) -> str:
    return rf"(?imU)^(\s*{_one_of(names)}\s*:\s*)[^\r\n]*"


def _json_fields(keys: list[str]) -> str:
    """A quoted key with its value: a string, an object of one inner level, or anything up to the next comma.

    Repeated groups are possessive: the matcher walks through them in a loop,
    so a value of any length is safe.
    """
    string = r'"(?:[^"\\]++|\\.)*+"'
    record = r"\{(?:[^\n{}]++|\{[^\n{}]*+\})*+\}"
    return rf'(?i)("{_one_of(keys)}"\s*:\s*)(?:{string}|{record}|[^,}}\n]+)'


def _flags(names: list[str]) -> str:
    return rf"(?iU)(--{_one_of(names)}\s+)\S+"


def _assignments(keys: list[str]) -> str:
    return rf"(?iU)\b({_one_of(keys)}=)[^\s;&,]+"


# Private addresses: 10.0.0.0/8, 172.16.0.0/12 and 192.168.0.0/16.
PRIVATE_ADDRESS = r"(?U)\b(?:10\.\d{1,3}|172\.(?:1[6-9]|2\d|3[01])|192\.168)\.\d{1,3}\.\d{1,3}\b"
# A bearer token: letters, digits and -._~+/, then any number of equals signs.
BEARER_TOKEN = r"(?i)(\bBearer\s+)[a-z0-9._~+/-]+=*"

# Applied in this order: URLs go after the secrets inside them, bare addresses last.
TEXT_REWRITES = [
    (_header_lines(rules.SECRET_HEADERS), f"$1{MASK}"),
    (BEARER_TOKEN, f"$1{MASK}"),
    (_json_fields(rules.SECRET_FIELDS), f'$1"{MASK}"'),
    (_flags(rules.SECRET_FLAGS), f"$1{MASK}"),
    (_assignments(rules.SECRET_PARAMETERS), f"$1{MASK}"),
    (r"(?iU)\bhttps?://[^\s\"'<>]+", "[REDACTED_URL]"),
    (PRIVATE_ADDRESS, "[REDACTED_IP]"),
]


def redact_text(c) -> Column:
    """Apply the rewrites, in order, to a string column."""
    c = F.col(c) if isinstance(c, str) else c
    for pattern, replacement in TEXT_REWRITES:
        c = F.regexp_replace(c, pattern, replacement)
    return c


def redact_table(df: DataFrame, columns) -> DataFrame:
    """Scrub the given text columns of a table; other columns pass through."""
    columns = set(columns)
    return df.select(*[redact_text(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def _redact_value(c: Column, dtype) -> Column:
    if isinstance(dtype, StringType):
        return redact_text(c)
    if isinstance(dtype, StructType):
        fields = []
        for f in dtype.fields:
            if f.name.lower() in rules.SECRET_KEYS:
                fields.append(F.when(c.isNotNull(), F.lit("[REDACTED]")).alias(f.name))
            else:
                fields.append(_redact_value(c[f.name], f.dataType).alias(f.name))
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, ArrayType):
        return F.transform(c, lambda x: _redact_value(x, dtype.elementType))
    if isinstance(dtype, MapType):
        secret = lambda k: F.lower(k.cast("string")).isin(rules.SECRET_KEYS)
        nested = isinstance(dtype.valueType, (StructType, ArrayType, MapType))

        def shown(v: Column) -> Column:
            """A value as text, so that the mask fits beside it."""
            v = _redact_value(v, dtype.valueType)
            return F.to_json(v) if nested else v.cast("string")
        return F.transform_values(c, lambda k, v: F.when(v.isNotNull(), F.when(secret(k), MASK).otherwise(shown(v))))
    return c


def redact_nested(df: DataFrame) -> DataFrame:
    """Scrub nested records: values under secret keys become '[REDACTED]' whole.

    Other strings, at any depth, go through the text rewrites; other types
    are untouched, but for the values of maps, which become text (nested ones
    as JSON) since any key may turn out secret. A top-level column named like a secret key is replaced too.
    """
    cols = []
    for f in df.schema.fields:
        if f.name.lower() in rules.SECRET_KEYS:
            cols.append(F.when(F.col(f.name).isNotNull(), F.lit("[REDACTED]")).alias(f.name))
        else:
            cols.append(_redact_value(F.col(f.name), f.dataType).alias(f.name))
    return df.select(*cols)
