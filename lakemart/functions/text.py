"""Text expressions: tokens, code-fence stripping, whitespace trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
# Leading/trailing white space in the Unicode sense (Spark's trim strips spaces only).
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` as ``array<string>``."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.lower)


def strip_blank_edges(text: Column) -> Column:
    """Remove leading and trailing white space (newlines and tabs included)."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def strip_code_fences(text: Column) -> Column:
    """Trim, drop one leading ```sql fence, drop every other ```, trim again."""
    t = strip_blank_edges(text)
    t = F.regexp_replace(t, r"^```sql", "")
    t = F.replace(t, F.lit("```"), F.lit(""))
    return strip_blank_edges(t)
