"""Drop lines that an earlier document already holds.

Line hashes are range-partitioned and sorted by document and position, so the first document of
each line streams past before its later holders. What leaves that sort is a compressed bitmap per
document of the lines to drop; no line text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.columns import WHITE_SPACE, ascii_lower, let



def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer white space, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(WHITE_SPACE)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Per document that loses lines: `doc_id`, `text_hash` and `drops`, a bitmap in 64-line words.

    A line is dropped when a document with a smaller doc_id holds the same key of at least
    `min_chars` code points. Words of the bitmap without a dropped line are left out.

    Holders of one line are dealt into bands by document, so a line that a third of all documents
    hold is sorted by many tasks; only each band's first document goes on to the second sort.
    """
    spark = docs.sparkSession
    bands = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(_lines(F.col("text"))))
        .select("doc_id", "text_hash", "pos", line_key(F.col("col")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(
            F.xxhash64("key").alias("h1"),
            F.xxhash64(F.lit(1), "key").alias("h2"),
            F.pmod(F.xxhash64("doc_id"), F.lit(bands)).cast("int").alias("band"),
            "doc_id",
            "text_hash",
            "pos",
        )
    )
    order = [F.asc_nulls_last("doc_id"), F.col("pos")]
    in_band = Window.partitionBy("h1", "h2", "band").orderBy(*order)
    banded = lines.repartitionByRange("h1", "h2", "band").withColumn(
        "later", ~F.col("doc_id").eqNullSafe(F.first("doc_id").over(in_band))
    )
    # Lines already known to be later copies stay with their band; first holders meet in band -1.
    across = Window.partitionBy("h1", "h2", "meet").orderBy(*order)
    dropped = (
        banded.withColumn("meet", F.when(F.col("later"), F.col("band")).otherwise(F.lit(-1)))
        .withColumn("first_doc", F.first("doc_id").over(across))
        .where(F.col("later") | ~F.col("doc_id").eqNullSafe(F.col("first_doc")))
    )
    return (
        dropped.groupBy("doc_id", "text_hash", F.shiftright("pos", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("drops"))
    )


def _dense(drops: Column) -> Column:
    """The bitmap with its empty words filled in, so a line's word is found by its number."""
    gap = lambda e, i: e["word"] - F.when(i == 0, F.lit(-1)).otherwise(F.get(drops, i - 1)["word"]) - 1
    return F.flatten(
        F.transform(drops, lambda e, i: F.concat(F.array_repeat(F.lit(0).cast("long"), gap(e, i)), F.array(e["bits"])))
    )


def _without(text: Column, drops: Column) -> Column:
    def kept(dense: Column) -> Column:
        word = lambda i: F.coalesce(F.get(dense, F.shiftright(i, 6)), F.lit(0).cast("long"))
        return F.array_join(F.filter(_lines(text), lambda _, i: F.getbit(word(i), i % 64) == 0), "\n")

    return let(_dense(drops), kept)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """`docs` with `text` freed of lines that a smaller doc_id holds, plus `n_lines` and `n_dropped`.

    Lines are split at line feeds. Lines whose key is shorter than `min_chars` always stay, as do
    repeats of a line within the first document that holds it. A null text counts as one empty
    line and becomes empty; rows that share a doc_id count as one document, each judged on its own
    text; a null doc_id sorts after all others. Other columns pass unchanged, except that earlier
    columns named n_lines or n_dropped are replaced.
    """
    bitmaps = repeated_line_bitmaps(docs, min_chars).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("drops").alias("_drops")
    )
    joined = docs.join(
        bitmaps, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left"
    )
    text, drops = docs["text"], F.col("_drops")
    n_dropped = F.aggregate(drops, F.lit(0).cast("long"), lambda n, e: n + F.bit_count(e["bits"]))
    results = {
        "text": F.when(drops.isNull(), F.coalesce(text, F.lit(""))).otherwise(_without(text, drops)),
        "n_lines": F.size(_lines(text)).cast("long"),
        "n_dropped": F.coalesce(n_dropped, F.lit(0).cast("long")),
    }
    names = [*docs.columns, *(c for c in ("n_lines", "n_dropped") if c not in docs.columns)]
    return joined.select(*(results[c].alias(c) if c in results else docs[c] for c in names))
