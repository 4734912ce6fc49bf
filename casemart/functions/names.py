"""Location name normalization for matching spelling variants."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _normalize_nfc(names: pd.Series) -> pd.Series:
    """Apply Unicode NFC normalization, for which Spark has no built-in function."""
    return names.str.normalize("NFC")


def folded_name(name: Column) -> Column:
    """Lowercase the name and trim leading and trailing spaces."""
    return F.trim(F.lower(name))


def canonical_name(name: Column) -> Column:
    """Normalize the name to NFC, lowercase and trim it, and collapse repeated spaces."""
    return F.regexp_replace(folded_name(_normalize_nfc(name)), " {2,}", " ")
