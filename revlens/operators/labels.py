"""One standard label for every spelling of a category column.

Exports hold typing variants (``smb``, ``SMB ``), accents and tracking strings behind a channel's name. Labels are
compared by their slugs; the common ones become standard and the others are led back to them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from revlens.operators.skew import hot_key_join
from revlens.sources.workbooks import slug

OTHER = "other"


@pandas_udf(T.StringType())
def _slugs(texts: pd.Series) -> pd.Series:
    return texts.map(slug)


def spellings(df: DataFrame, column: str) -> DataFrame:
    """Every distinct non-NULL text of ``column`` with its number of rows: column_name, value, rows."""
    counted = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
    return counted.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(column).alias("column_name"), "value", "rows")


def standard_labels(values: DataFrame, min_percent: int = 1, max_edits: int = 2) -> DataFrame:
    """``values`` (see :func:`spellings`) with ``standard_value``; each ``column_name`` is judged by itself.

    Texts with equal slugs are one label. A label with at least ``min_percent`` of the column's rows is standard and
    written in its most frequent spelling. Any other label takes the longest standard label that its slug continues
    after an underscore, else the nearest one within ``max_edits`` single-character edits, else ``other``. So do texts
    without any letter or digit.

    A column has at most ``100 / min_percent`` standard labels, so the list of them is broadcast.
    """
    slugged = values.withColumn("slug", _slugs("value"))
    labels = slugged.groupBy("column_name", "slug").agg(
        F.sum("rows").alias("label_rows"), F.min(F.struct(-F.col("rows"), "value"))["value"].alias("spelling")
    )
    totals = values.groupBy("column_name").agg(F.sum("rows").alias("total"))
    common = labels.join(F.broadcast(totals), "column_name").where(
        (F.col("slug") != "") & (F.col("label_rows") * 100 >= F.col("total") * min_percent)
    )
    standards = common.groupBy("column_name").agg(
        F.collect_list(F.struct("slug", "label_rows", "spelling")).alias("standards")
    )
    own = F.filter("standards", lambda s: s["slug"] == F.col("slug"))
    continued = F.transform(
        F.filter("standards", lambda s: F.startswith("slug", F.concat(s["slug"], F.lit("_")))),
        lambda s: F.struct(F.length(s["slug"]), s["spelling"].alias("spelling")),
    )
    near = F.filter(
        F.transform(
            "standards",
            lambda s: F.struct(
                F.levenshtein(s["slug"], "slug", max_edits).alias("edits"),
                -s["label_rows"],
                s["slug"],
                s["spelling"].alias("spelling"),
            ),
        ),
        lambda s: s["edits"] >= 0,
    )
    standard = F.when(F.col("slug") == "", OTHER).otherwise(
        F.coalesce(
            F.get(own, F.lit(0))["spelling"],
            F.array_max(continued)["spelling"],
            F.array_min(near)["spelling"],
            F.lit(OTHER),
        )
    )
    led = labels.join(F.broadcast(standards), "column_name", "left")
    led = led.select("column_name", "slug", standard.alias("standard_value"))
    return slugged.join(led, ["column_name", "slug"]).select("column_name", "value", "standard_value", "rows")


def with_standard_labels(df: DataFrame, labels: DataFrame, columns: list[str], hot_rows: int = 1_000_000) -> DataFrame:
    """``df`` with the texts of ``columns`` replaced by their standard labels; NULLs and all else stay.

    A common label may hold most rows, so its rows are spread over tasks.
    """
    names = df.columns
    for column in columns:
        known = labels.where(F.col("column_name") == column).select(F.col("value").alias(column), "standard_value")
        df = hot_key_join(df, known, column, "left", min_rows=hot_rows).drop(column)
        df = df.withColumnRenamed("standard_value", column)
    return df.select(names)
