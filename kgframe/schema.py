"""Declared schemas of the entity dump and the fixed code tables of the serving tables.

The dump is never schema-inferred: inference would turn every language, site and property
key into its own struct field. Open key sets are maps instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Top level of one entity line. The five map-like members are captured as raw JSON text
# first, so that their shape (object, empty list, anything else) can be checked exactly
# before they are parsed into maps; id and type are variants so that only JSON strings
# count as an id or a type.
ENTITY_TOP_LEVEL = T.StructType([
    T.StructField("id", T.VariantType()),
    T.StructField("type", T.VariantType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("lastrevid", T.StringType()),
    T.StructField("modified", T.StringType()),
    T.StructField("labels", T.StringType()),
    T.StructField("descriptions", T.StringType()),
    T.StructField("aliases", T.StringType()),
    T.StructField("sitelinks", T.StringType()),
    T.StructField("claims", T.StringType()),
])

TERM = T.StructType([T.StructField("language", T.StringType()), T.StructField("value", T.StringType())])
TERM_MAP = T.MapType(T.StringType(), TERM)
ALIAS_MAP = T.MapType(T.StringType(), T.ArrayType(TERM))
SITELINK = T.StructType([
    T.StructField("site", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("badges", T.ArrayType(T.StringType())),
])
SITELINK_MAP = T.MapType(T.StringType(), SITELINK)

# A data value keeps its payload as a variant: strings, objects and numbers stay distinct,
# numbers keep their exact decimal value, and the JSON text can be rendered back.
DATAVALUE = T.StructType([T.StructField("type", T.StringType()), T.StructField("value", T.VariantType())])
SNAK = T.StructType([
    T.StructField("snaktype", T.StringType()),
    T.StructField("property", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("datatype", T.StringType()),
    T.StructField("datavalue", DATAVALUE),
])
SNAK_MAP = T.MapType(T.StringType(), T.ArrayType(SNAK))
REFERENCE = T.StructType([T.StructField("hash", T.StringType()), T.StructField("snaks", SNAK_MAP)])
STATEMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("rank", T.StringType()),
    T.StructField("mainsnak", SNAK),
    T.StructField("qualifiers", SNAK_MAP),
    T.StructField("references", T.ArrayType(REFERENCE)),
])
CLAIMS = T.MapType(T.StringType(), T.ArrayType(STATEMENT))
CLAIMS_OR_BROKEN = T.StructType([T.StructField("claims", CLAIMS), T.StructField("broken", T.StringType())])

# A statement and a reference whose maps are still JSON text, for those that do not parse as a whole.
STATEMENT_TEXT = T.StructType([T.StructField(f.name, T.StringType() if f.name in ("qualifiers", "references") else f.dataType) for f in STATEMENT])
REFERENCE_TEXT = T.StructType([T.StructField("hash", T.StringType()), T.StructField("snaks", T.StringType())])

# The parsed entity table every later job reads.
ENTITY_COLUMNS = [
    "line_no", "id", "type", "datatype", "lastrevid", "modified", "labels", "descriptions",
    "aliases", "sitelinks", "claims", "statement_count",
]

# Item statement codes: datatype names (10 stands for any other datatype) and value types.
ITEM_DATATYPE_CODES = {
    "globe-coordinate": 1, "quantity": 2, "commonsMedia": 3, "string": 4, "wikibase-item": 5,
    "url": 6, "time": 7, "monolingualtext": 8, "wikibase-property": 9,
}
ITEM_OTHER_DATATYPE_CODE = 10
ITEM_VALUE_TYPE_CODES = {
    "quantity": 1, "string": 2, "wikibase-entityid": 3, "time": 4, "monolingualtext": 5,
    "globecoordinate": 6,
}

# Property statement codes: a separate, incompatible numbering of datatypes and value types.
PROPERTY_DATATYPE_CODES = {
    "url": 0, "wikibase-item": 1, "wikibase-property": 2, "external-id": 3, "quantity": 4,
    "commonsMedia": 5, "wikibase-form": 6, "wikibase-lexeme": 7, "wikibase-sense": 8, "math": 9,
    "time": 10, "monolingualtext": 11, "string": 12,
}
PROPERTY_VALUE_TYPE_CODES = {
    "string": 0, "wikibase-entityid": 1, "monolingualtext": 2, "quantity": 3, "time": 4,
}

# Snak kinds and claim kinds as stored in the statement tables.
SNAK_TYPE_CODES = {"value": 0, "novalue": 1, "somevalue": 2}
CLAIM_TYPE_CODES = {"statement": 0, "claim": 1}

# Question status codes: unknown subject name, unknown relation name, nothing to answer.
STATUS_UNKNOWN_SUBJECT = 0
STATUS_UNKNOWN_RELATION = 1
STATUS_NO_ANSWER = 2

# Separator of stored lists in the text exports.
LIST_SEPARATOR = "&&&&"
PROPERTY_TEXT_SEPARATOR = "****"

# Default number of statement shards and the default id bound of the two-run split.
DEFAULT_SHARDS = 10
DEFAULT_ID_BOUND = 10_000_000
