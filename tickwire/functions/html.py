"""HTML entity decoding and sanitization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowlist of formatting tags. They are kept with their attributes stripped.
SAFE_TAGS = (
    "a b blockquote br code em figcaption figure h1 h2 h3 h4 h5 h6 hr i li ol p pre q s small "
    "span strong sub sup table tbody td th thead tr u ul"
).split()

# Elements that are dropped together with their content.
ACTIVE_ELEMENTS = "applet iframe object script style".split()

_TAG_PATTERN = r"""</?[a-z](?:"[^"]*+"|'[^']*+'|[^<>"']++)*+>"""
_ACTIVE_ELEMENT_PATTERN = rf"<({'|'.join(ACTIVE_ELEMENTS)})\b.*?(?:</\1\s*>|\z)"
_TOKEN_PATTERN = (
    rf"(?is){_ACTIVE_ELEMENT_PATTERN}|<!--.*?(?:-->|\z)|{_TAG_PATTERN}|<\s?|[^<]++"
)
_SAFE_TAG_PATTERN = rf"(?i)^<(/?(?:{'|'.join(SAFE_TAGS)}))[\s/>]"


def unescape(text: Column) -> Column:
    """Decode named and numeric entities in a single pass, leaving bare ampersands unchanged."""
    decoded = F.try_reflect(
        F.lit("org.apache.commons.text.StringEscapeUtils"),
        F.lit("unescapeHtml4"),
        F.replace(text, F.lit("&apos;"), F.lit("&#39;")),
    )
    return F.coalesce(F.when(text.contains("&"), decoded), text)


def sanitize(html: Column) -> Column:
    """Strip everything except text, allowlisted tags, and links and images with an HTTP(S) URL.

    Retained tags are rebuilt and any other ``<`` that could open a tag is escaped, so removing a
    token can never merge the adjacent tokens into a new tag.
    """
    tokens = F.regexp_extract_all(html, F.lit(_TOKEN_PATTERN), 0)
    return F.array_join(F.transform(tokens, _sanitize_token), "")


def _sanitize_token(token: Column) -> Column:
    safe_tag_name = F.nullif(F.regexp_extract(token, _SAFE_TAG_PATTERN, 1), F.lit(""))
    sanitized_tag = F.coalesce(
        _build_tag_with_url(token, "a", "href"),
        _build_tag_with_url(token, "img", "src"),
        F.concat(F.lit("<"), safe_tag_name, F.lit(">")),
    )
    return (
        F.when(token == "<", "&lt;")
        .when(token.rlike(r"^<\S"), sanitized_tag)
        .otherwise(token)
    )


def _build_tag_with_url(token: Column, tag: str, attribute: str) -> Column:
    pattern = (
        rf"""(?is)^<{tag}(?:\s.*?)?\s{attribute}\s*=\s*["']?(https?://[^\s"'<>]++)"""
    )
    url = F.nullif(F.regexp_extract(token, pattern, 1), F.lit(""))
    return F.concat(F.lit(f'<{tag} {attribute}="'), url, F.lit('">'))
