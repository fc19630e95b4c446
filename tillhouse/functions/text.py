"""Text expressions for file names, headers and case- and accent-insensitive comparison."""

import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales exports are named raw_sales*.csv (case-sensitive).
SALES_FILE_PREFIX = "raw_sales"
SALES_FILE_SUFFIX = ".csv"


def is_sales_file(file_name: Column) -> Column:
    return file_name.startswith(SALES_FILE_PREFIX) & file_name.endswith(
        SALES_FILE_SUFFIX
    )


def column_name(header: Column) -> Column:
    """Normalise a header: lower-case it and replace spaces and hyphens with underscores."""
    return F.translate(F.lower(header), " -", "__")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold_case_and_accents(text: Column | str) -> Column:
    """Normalise text to NFD, strip combining marks and lower-case the result.

    Spark has no Unicode normalisation, and its accent-insensitive collations also equate letters that
    merely sort together, so this uses an Arrow UDF. Apply it after aggregating where possible.
    """

    @F.arrow_udf("string")
    def fold_batch(values: pa.Array) -> pa.Array:
        decomposed = pc.utf8_normalize(values, "NFD")
        return pc.utf8_lower(pc.replace_substring_regex(decomposed, r"\p{M}", ""))

    return fold_batch(text)
