"""Rearrange texts for fill-in-the-middle training: prefix, middle and suffix, cut between lines.

A model that learns to fill gaps reads a document's prefix and suffix before
its middle. Each text is cut at two line ends. The cut points follow from a
hash of the document's key, so a rerun gives the same result. One regular
expression per row counts off the lines: its first group holds the lines of
the prefix, its second those of the middle, and what follows is the suffix, so
a single match takes the text apart and puts it together in its new order. The
counted groups are possessive: the matcher steps through them in a loop and
never goes back, so a text may have any number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearstation.io import read_table

# One line with its line feed, or a last line without one.
LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

PLAIN = "plain"  # the text as it was
PSM = "psm"  # prefix, suffix, middle
SPM = "spm"  # suffix, prefix, middle
_ORDERS = {PSM: f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", SPM: f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def _draws(key: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32, drawn from the SHA-256 of the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", rate: int = 100, spm_rate: int = 50,
                   seed: int = 7) -> DataFrame:
    """``docs`` with ``fim_lines``, ``fim_form``, ``fim_prefix_chars``, ``fim_middle_chars`` and ``fim_text``.

    ``rate`` percent of the documents are rearranged, ``spm_rate`` percent of
    them with the suffix first; the others keep their text (form ``plain``).
    So do empty texts and texts that already hold a marker, since they could
    not be taken apart again. A null text counts as empty, a null key as an
    empty one. Rows that repeat a key are cut by the same draws, each in its
    own text. Columns that already have one of the added names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    first, second, chosen, order = _draws(F.col(key), seed)
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(body, F.lit(marker))
    plain = (body == "") | marked | (chosen % 100 >= rate)
    form = F.when(plain, PLAIN).when(order % 100 < spm_rate, SPM).otherwise(PSM)
    counted = docs.withColumns({"fim_lines": F.regexp_count(body, F.lit(LINE)).cast("long"), "fim_form": form})

    parts = F.col("fim_lines") + 1
    start, end = F.least(first % parts, second % parts), F.greatest(first % parts, second % parts)
    pattern = F.format_string(rf"(?s)\A((?:{LINE}){{%d}}+)((?:{LINE}){{%d}}+)(.*)\z", start, end - start)
    replacement = F.when(F.col("fim_form") == SPM, _ORDERS[SPM]).otherwise(_ORDERS[PSM])
    joined = F.when(F.col("fim_form") == PLAIN, body).otherwise(F.regexp_replace(body, pattern, replacement))
    rearranged = counted.withColumn("fim_text", joined)

    prefix, middle, _ = _parts(F.col("fim_text"), F.col("fim_form"))
    rearranged_row = F.col("fim_form") != PLAIN
    return rearranged.withColumns({
        "fim_prefix_chars": F.when(rearranged_row, F.char_length(prefix)).cast("long"),
        "fim_middle_chars": F.when(rearranged_row, F.char_length(middle)).cast("long"),
    })


def _parts(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rearranged text; each marker stands in it once."""
    head = F.substring_index(output, MIDDLE, 1)
    prefix = F.when(form == SPM, F.substring_index(head, PREFIX, -1)).otherwise(
        F.substring_index(F.substring_index(head, SUFFIX, 1), PREFIX, -1))
    suffix = F.when(form == SPM, F.substring_index(F.substring_index(head, PREFIX, 1), SUFFIX, -1)).otherwise(
        F.substring_index(head, SUFFIX, -1))
    return prefix, F.substring_index(output, MIDDLE, -1), suffix


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, rebuilt from its output and form alone."""
    prefix, middle, suffix = _parts(output, form)
    return F.when(form == PLAIN, output).otherwise(F.concat(prefix, middle, suffix))


def document_infills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document, and give digests of the result and of the text rebuilt from it."""
    done = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = original_text(F.col("fim_text"), F.col("fim_form"))
    return done.select(
        "doc_id",
        F.col("fim_lines").alias("n"),
        F.col("fim_form").alias("form"),
        F.col("fim_prefix_chars").alias("prefix_chars"),
        F.col("fim_middle_chars").alias("middle_chars"),
        F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )
