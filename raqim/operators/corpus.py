"""Preparing a labelled corpus: cleaning, quarantine, labelling raw records,
the seeded hash split and simple counts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raqim.functions.text import clean_text, strip_space
from raqim.operators.common import LABELS, bounded_broadcast, count_where, with_all_labels
from raqim.session import work_dir

SPLITS = ("train", "validation", "test")


def with_doc_ids(df: DataFrame, path: str) -> DataFrame:
    """Give keyless rows (``label, text``) a ``doc_id`` and write them to
    ``path``, returning the written table.  The ids come from
    ``monotonically_increasing_id``, which is only stable for one computation,
    so the table is written once and every later step reads the same ids."""
    df.select(F.monotonically_increasing_id().alias("doc_id"), *df.columns).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_corpus(df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Trim labels and texts, strip wrapping quotes, keep known labels and
    non-empty texts.  Labels are compared case-sensitively after trimming; a
    text that is only white space inside its quotes is kept."""
    label = strip_space("label")
    text = clean_text("text")
    present = F.col("label").isNotNull() & F.col("text").isNotNull()
    return (
        df.filter(present)
        .select("doc_id", label.alias("label"), text.alias("text"))
        .filter(F.col("label").isin(*labels) & F.col("text").isNotNull() & (F.col("text") != ""))
    )


def reject_reason(labels: Sequence[str] = LABELS):
    """The first reason ``clean_corpus`` drops a row, or null when it keeps it."""
    return (
        F.when(F.col("label").isNull(), F.lit("null_label"))
        .when(~strip_space("label").isin(*labels), F.lit("unknown_label"))
        .when(F.col("text").isNull(), F.lit("null_text"))
        .when(clean_text("text") == "", F.lit("empty_text"))
    )


def corpus_rejects(df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """The rows ``clean_corpus`` drops, unchanged, each with its first reason."""
    return (
        df.select("doc_id", "label", "text", reject_reason(labels).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def drop_invalid(df: DataFrame, labels: Sequence[str] | None = LABELS) -> DataFrame:
    """Drop rows with a null label or text and, when ``labels`` is given, rows
    whose label is not one of them exactly.  Nothing is trimmed."""
    keep = F.col("label").isNotNull() & F.col("text").isNotNull()
    if labels is not None:
        keep = keep & F.col("label").isin(*labels)
    return df.select("doc_id", "label", "text").filter(keep)


# Which raw column holds which kind of abstract: the original is human-written,
# the four generated ones come from language models.
RAW_TEXT_LABELS = {
    "original_abstract": "human",
    "generated_a": "ai",
    "generated_b": "ai",
    "generated_c": "ai",
    "generated_d": "ai",
}


def label_raw_records(
    raw: DataFrame,
    column_labels: Mapping[str, str] = RAW_TEXT_LABELS,
    id_column: str = "record_id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot wide raw records into one labelled row per record and text column.

    Rows sharing ``id_column`` are copies of one record and count once.  Texts
    are trimmed and stripped of wrapping quotes; null or empty results drop.
    ``keep`` names record columns (such as ``subject``) to carry along.
    """
    columns = list(column_labels)
    long = raw.select(id_column, *keep, *columns).unpivot([id_column, *keep], columns, "origin", "text")
    label = F.coalesce(*[F.when(F.col("origin") == c, F.lit(l)) for c, l in column_labels.items()])
    return (
        long.select(id_column, "origin", label.alias("label"), clean_text("text").alias("text"), *keep)
        .filter(F.col("text").isNotNull() & (F.col("text") != ""))
        .dropDuplicates([id_column, "origin"])
    )


def label_conflicts(corpus: DataFrame) -> DataFrame:
    """Texts that occur under more than one label: ``text, ai_rows,
    human_rows, first_doc_id``.

    Only 64-bit text hashes and labels are shuffled to find candidate texts;
    the rows of those candidates are then grouped by their full text, so a
    hash collision can never merge two different texts and the corpus text is
    never shuffled whole."""
    spark, path = corpus.sparkSession, work_dir(corpus.sparkSession, "conflict-candidates")
    keyed = corpus.withColumn("_h", F.xxhash64("text"))
    per_label = [count_where(F.col("label") == label).alias(f"{label}_rows") for label in LABELS]
    mixed = (F.col("ai_rows") > 0) & (F.col("human_rows") > 0)
    keyed.groupBy("_h").agg(*per_label).filter(mixed).select("_h").write.parquet(path)
    rows = keyed.join(bounded_broadcast(spark.read.parquet(path)), "_h", "left_semi")
    grouped = rows.groupBy("text").agg(*per_label, F.min("doc_id").alias("first_doc_id"))
    return grouped.filter(mixed).select("text", "ai_rows", "human_rows", "first_doc_id")


def split_bucket(text: str = "text", seed: int = 42):
    """0..99 from the first eight hex digits of md5('<seed>:' || text)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(text)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")


def split_corpus(
    df: DataFrame,
    weights: Sequence[float] = (0.70, 0.15, 0.15),
    seed: int = 42,
    method: str = "hash",
    by: str = "text",
) -> DataFrame:
    """Add ``split`` (train, validation or test).

    The default hash method depends only on the column ``by``, so equal texts always
    share a split and the result does not depend on partitioning.  ``random``
    is Spark's seeded random split, whose result depends on partitioning.
    """
    if method == "random":
        parts = df.randomSplit(list(weights), seed)
        tagged = [p.withColumn("split", F.lit(name)) for p, name in zip(parts, SPLITS)]
        out = tagged[0]
        for part in tagged[1:]:
            out = out.unionByName(part)
        return out
    total = sum(weights)
    train_cut = round(100 * weights[0] / total)
    validation_cut = round(100 * (weights[0] + weights[1]) / total)
    bucket = split_bucket(by, seed)
    split = (
        F.when(bucket < train_cut, F.lit("train"))
        .when(bucket < validation_cut, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return df.withColumn("split", split)


def preview(df: DataFrame, n: int = 20, width: int | None = 50) -> DataFrame:
    """The ``n`` rows with the lowest ``doc_id``, text cut to ``width`` characters.

    Spark plans the ordered limit as a per-partition top-n followed by a merge of
    those few rows, so the whole corpus is never sorted.
    """
    text = F.col("text") if width is None else F.substring("text", 1, width)
    return df.orderBy("doc_id").limit(n).select("doc_id", "label", text.alias("text_preview"))


def record_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row counts, overall or per ``by`` columns."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("records"))


def label_counts(df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Rows per label, listing every label in ``labels`` (0 when absent)."""
    return with_all_labels(df.sparkSession, record_counts(df, ["label"]), ["records"], labels)


def split_sizes(split_df: DataFrame, labels: Sequence[str] = LABELS) -> DataFrame:
    """Rows per split and label over every combination (0 when absent)."""
    spark = split_df.sparkSession
    cells = [F.struct(F.lit(s).alias("split"), F.lit(l).alias("label")) for s in SPLITS for l in labels]
    grid = spark.range(1).select(F.inline(F.array(*cells)))
    counts = record_counts(split_df, ["split", "label"])
    return (
        grid.join(F.broadcast(counts), ["split", "label"], "left")
        .select("split", "label", F.coalesce("records", F.lit(0)).cast("long").alias("records"))
    )
