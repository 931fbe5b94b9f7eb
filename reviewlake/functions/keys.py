"""Review and product keys.

Three keys coexist for one review:

* the natural key ``(platform, item_id, reviewer_name, review_time)``, compared
  null-safely with the reviewer trimmed of spaces; this is what deduplication
  and loads use;
* the legacy fingerprint: MD5 over the four parts concatenated with no
  separator, nulls skipped.  Distinct reviews can share it (item 1 by ``23``
  and item 12 by ``3``), so it is kept only for compatibility and reporting;
* the warehouse surrogate key: MD5 over parts joined by ``-`` with a sentinel
  for nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a null part inside a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def as_text(c: Column) -> Column:
    """Decimal text for numbers; 'yyyy-MM-dd HH:mm:ss[.fff]' for timestamps.

    Spark drops trailing zeros of the fraction (and the dot when it is zero)
    when casting a timestamp to a string, which is the required form.
    """
    return c.cast("string")


def review_fingerprint(platform="platform", item_id="item_id",
                       reviewer_name="reviewer_name", review_time="review_time") -> Column:
    parts = [F.col(platform), as_text(F.col(item_id)), F.col(reviewer_name),
             as_text(F.col(review_time))]
    return F.md5(F.concat_ws("", *parts))


def surrogate_key(*cols) -> Column:
    parts = [F.coalesce(as_text(F.col(c) if isinstance(c, str) else c), F.lit(SURROGATE_NULL))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def product_key() -> Column:
    return surrogate_key("item_id", "platform")


def review_key() -> Column:
    return surrogate_key("platform", "item_id", "reviewer_name", "review_time")


#: Column that holds a row's ``natural_key`` while rows are compared.
KEY = "_key"


def natural_key() -> Column:
    """The natural key as one value, never null itself, whose null parts equal each other.

    Joins and groups on this one column share a single shuffle.
    """
    return F.struct("platform", "item_id", F.trim("reviewer_name").alias("reviewer"), "review_time")


def reviewer_key(c="reviewer_name") -> Column:
    """Reviewer part of the natural key: the name trimmed of spaces."""
    return F.trim(F.col(c))
