"""Column expressions for formatting and normalizing person and buyer names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(
    first_name_col: str = "first_name", surname_col: str = "surname"
) -> Column:
    """Concatenate first name and surname with a space; null if either is null."""
    return F.concat(first_name_col, F.lit(" "), surname_col)


def normalized_name(name: Column) -> Column:
    """Normalize a name to Unicode NFC, lowercase it, trim it and collapse repeated spaces."""

    # Spark has no built-in for Unicode normalization.
    @F.pandas_udf("string")
    def normalize_and_lowercase(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFC").str.lower()

    return F.regexp_replace(F.trim(normalize_and_lowercase(name)), " {2,}", " ")
