"""Text helpers: brand-name cleaning, keyword labels, money and percent labels.

``clean_text`` folds a brand name or category to plain ASCII words:

1. NULL or '' gives NULL;
2. Unicode NFKD decomposition, then every non-ASCII character is dropped
   (so 'Café' becomes 'Cafe', '½' becomes '12' and '™' becomes 'TM');
3. '&' becomes 'and' (no spaces added);
4. everything but ASCII letters, digits and white space is deleted;
5. white space is stripped from both ends (inner spacing and case survive).

Only the decomposition runs in Python, on whole Arrow batches; the rest are
column functions.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


#: ASCII white space: tab to carriage return, the four separators, and space.
_WHITE = r"\x09-\x0D\x1C-\x20"


@F.pandas_udf(StringType())
def decomposed(values: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition, which Spark has no function for."""
    return values.str.normalize("NFKD")


def clean_text(col: Column | str) -> Column:
    """Clean a name or category as described in the module docstring."""
    value = F.col(col) if isinstance(col, str) else col
    words = F.replace(decomposed(F.nullif(value, F.lit(""))), F.lit("&"), F.lit("and"))
    kept = F.regexp_replace(words, rf"[^a-zA-Z0-9{_WHITE}]", "")
    return F.regexp_replace(kept, rf"^[{_WHITE}]+|[{_WHITE}]+\z", "")


# Description keywords that name a brand when the barcode does not, in the
# order they are tried: (lower-case keyword, brand label).
DESCRIPTION_KEYWORD_BRANDS: tuple[tuple[str, str], ...] = (
    ("mueller austria", "Mueller Austria"),
    ("thindust", "Thindust"),
)


def keyword_label(description: Column | str,
                  rules: Sequence[tuple[str, str]] = DESCRIPTION_KEYWORD_BRANDS) -> Column:
    """First rule whose keyword occurs in lower(description) names the brand;
    otherwise the description itself, unchanged (NULL stays NULL)."""
    d = F.col(description) if isinstance(description, str) else description
    lowered = F.lower(d)
    label: Column | None = None
    for keyword, name in rules:
        cond = lowered.contains(keyword.lower())
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return d if label is None else label.otherwise(d)


def money_label(amount: Column) -> Column:
    """'$' and the amount rounded half up to two decimals, e.g. '$4.50', '$-1.25'.

    No thousands separator; NULL in gives NULL out.
    """
    fixed = F.round(amount.cast("decimal(38,10)"), 2).cast("decimal(38,2)")
    return F.concat(F.lit("$"), fixed.cast("string"))


def percent_label(share: Column, scale: int = 5) -> Column:
    """A percentage rounded half up to ``scale`` decimals followed by '%'."""
    fixed = F.round(share.cast("decimal(38,18)"), scale).cast(f"decimal(38,{scale})")
    return F.concat(fixed.cast("string"), F.lit("%"))
