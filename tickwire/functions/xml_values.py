"""Strict XML parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tickwire.functions.evaluation import let
from tickwire.schemas import TEXT, columns

# Markup allowed outside the root element: whitespace, processing instructions and comments, plus
# a DOCTYPE declaration before the root.
_XML_MISC_PATTERN = r"\s++|<\?.*?\?>|<!--.*?-->"
_DOCTYPE_PATTERN = r"<!DOCTYPE[^>\[]*+(?:\[.*?\]\s*+)?>"


def parse_xml_document(text: Column, root_tag: str, root_schema: StructType) -> Column:
    """Parse the root element's content; null if the XML is malformed or has a different root tag.

    ``from_xml`` does not check the root tag or read past the end of the root element. Wrapping the
    root in an outer element, followed by an empty sibling with the same tag, forces it to do both.
    """
    prolog = rf"(?s)^\ufeff?+(?:{_XML_MISC_PATTERN}|{_DOCTYPE_PATTERN})*+(?=<{root_tag}[\s>])"
    epilog = rf"(?s)</{root_tag}\s*+>(?:{_XML_MISC_PATTERN})*+\z"
    wrapped = F.concat(
        F.regexp_replace(text, prolog, "$0<all>"), F.lit(f"<{root_tag}/></all>")
    )
    schema = columns(**{root_tag: ArrayType(root_schema)}, _malformed=TEXT)
    return let(
        F.from_xml(wrapped, schema, {"columnNameOfCorruptRecord": "_malformed"}),
        lambda parsed: F.when(
            parsed["_malformed"].isNull()
            & (F.array_size(parsed[root_tag]) == 2)
            & text.rlike(epilog),
            F.get(parsed[root_tag], 0),
        ),
    )


def is_malformed(text: Column) -> Column:
    """Return true if XML parsing fails before the end of the root element."""
    options = {"columnNameOfCorruptRecord": "_malformed"}
    schema = columns(title=ArrayType(TEXT), _malformed=TEXT)
    return F.from_xml(F.ltrim(text, F.lit("\ufeff")), schema, options)[
        "_malformed"
    ].isNotNull()
