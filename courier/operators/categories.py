"""Category labels that lie beside the archive's messages, in files of the same name.

A label line holds category, subcategory and how often the label was given, as
whole numbers with commas between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courier.functions.text import message_text
from courier.sources.files import DEFAULT_DIRS, DEFAULT_ROOT, DEFAULT_SUFFIX, is_message_path

LABEL_SUFFIX = ".cats"
_LABEL = r"^ *([0-9]{1,9}) *, *([0-9]{1,9}) *, *([0-9]{1,9}) *$"


def label_lines(files: DataFrame, root: str = DEFAULT_ROOT, dirs: str = DEFAULT_DIRS, suffix: str = DEFAULT_SUFFIX) -> DataFrame:
    """Every line of every label file, with what it says or why it can't be used.

    Columns: ``path`` of the label file, ``msg_key`` of its message, ``line`` from 1,
    ``label`` (category, subcategory, assigned; null where there is a ``reason``).
    A label file without a message gives one row, whatever its lines: ``no_message``
    with a null ``line``.  Other lines that are no labels are ``bad_line``; blank ones
    are skipped.
    """
    beside = F.concat(F.expr(f"left(path, length(path) - {len(LABEL_SUFFIX)})"), F.lit(suffix))
    labels = files.where(is_message_path(F.col("path"), root, dirs, LABEL_SUFFIX)).select("path", "content", beside.alias("msg_key"))
    messages = files.where(is_message_path(F.col("path"), root, dirs, suffix)).select(F.col("path").alias("msg_key")).distinct()
    known = labels.join(messages.withColumn("known", F.lit(True)), "msg_key", "left")
    lines = F.when(F.col("known"), F.split(message_text(F.col("content")), "\n")).otherwise(F.array(F.lit("")))
    each = known.select("path", "msg_key", F.col("known").isNull().alias("alone"), F.posexplode(lines).alias("at", "text"))
    number = lambda group: F.regexp_extract("text", _LABEL, group).cast("long")
    label = F.struct(number(1).alias("category"), number(2).alias("subcategory"), number(3).alias("assigned"))
    good = F.col("text").rlike(_LABEL)
    return each.where(F.col("alone") | F.col("text").rlike(r"(?U)\S")).select(
        "path",
        "msg_key",
        F.when(~F.col("alone"), F.col("at").cast("long") + 1).alias("line"),
        F.when(good, label).alias("label"),
        F.when(F.col("alone"), "no_message").when(~good, "bad_line").alias("reason"),
    )


def message_labels(lines: DataFrame) -> DataFrame:
    """``msg_key``, ``category``, ``subcategory`` and ``assigned``, summed over repeated lines."""
    given = lines.where(F.col("reason").isNull()).select("msg_key", "label.*")
    return given.groupBy("msg_key", "category", "subcategory").agg(F.sum("assigned").alias("assigned"))


def label_rejects(lines: DataFrame) -> DataFrame:
    """``path``, ``line`` and ``reason`` of everything that gave no label."""
    return lines.where(F.col("reason").isNotNull()).select("path", "line", "reason")
