"""Fill-in-the-middle samples: texts cut into prefix, middle and suffix, and reordered.

Every row has a pattern of its own. Counting the characters of a text gives the
range for its two cuts, and one match of a regular expression with counted,
possessive groups captures all three parts and puts them in their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Any one code point, line breaks included.
UNIT = "(?s)."


def _draws(id: str, seed: int) -> list[Column]:
    """Four numbers of 32 bits that depend on the seed and the row's id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id).cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: its id, n, form, prefix_chars, middle_chars and output.

    ``n`` counts the code points of the whole text. ``form`` is 'psm' (prefix,
    suffix, middle), 'spm' (suffix, prefix, middle), or 'plain' for an unchanged
    text: ``plain_percent`` of all, and those that are empty or hold one of the
    marks themselves. Plain rows have null part lengths. Of the others,
    ``suffix_first_percent`` become 'spm'. Cuts and forms follow from the seed and the id
    alone, so rows with equal ids and texts have equal results. A null text
    counts as empty, a null id as an empty one; other columns play no part.
    """
    first, second, third, fourth = _draws("doc_id", seed)
    rows = docs.select(F.col(id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains("text", F.lit(mark))
    plain = (F.col("n") == 0) | marked | (third % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(fourth % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = [first % (F.col("n") + 1), second % (F.col("n") + 1)]
    rows = rows.select("*", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    pattern = F.format_string(r"(?s)\A(.{%d}+)(.{%d}+)(.*+)\z", F.col("a"), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    cut = F.col("form") != "plain"
    return rows.select(
        "doc_id",
        "n",
        "form",
        F.when(cut, F.col("a")).alias("prefix_chars"),
        F.when(cut, F.col("b") - F.col("a")).alias("middle_chars"),
        F.when(cut, F.regexp_replace("text", pattern, order)).otherwise(F.col("text")).alias("output"),
    )


def restored_text(output: str | Column, form: str | Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    psm = F.regexp_replace(output, rf"(?s)\A{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)\z", "$1$3$2")
    spm = F.regexp_replace(output, rf"(?s)\A{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)\z", "$2$3$1")
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
