"""Parsing of texts that must hold exactly one JSON object."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

END = "end_of_text"
STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_objects(rows: DataFrame, text: Column, schema: StructType, name: str, keep: list[str]) -> DataFrame:
    """The columns ``keep``, and ``name``: an array of the one object that ``text`` holds, null if it holds anything else.

    Spark's parser stops after the first value and ignores what follows.  So the
    text is parsed as the first element of an array, with a closing object after
    it whose value no text can know: only if the text is one whole JSON value
    does that object come second and last.  Every text is parsed once.
    """
    value = uuid.uuid4().hex
    whole = F.concat(F.lit("["), text, F.lit(f',{{"{END}":"{value}"}}]'))
    kind = ArrayType(StructType([*schema.fields, StructField(END, StringType())]))
    parsed = rows.select(*keep, F.from_json(whole, kind, STRICT).alias("_parsed"))
    single = (F.size("_parsed") == 2) & F.get("_parsed", 0).isNotNull() & (F.get("_parsed", 1)[END] == value)
    return parsed.select(*keep, F.when(single, F.slice("_parsed", 1, 1)).alias(name))
