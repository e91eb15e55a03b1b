"""How filters of a corpus overlap: what each removes in every order they could run in.

Documents are read as a stream of files. What a filter decides from a text alone is
found once per document. The duplicate filter removes a text that a smaller doc_id has
too, and which one that is can change with every new file. So the stream keeps, for each
text, the rows of its smallest doc_id. When a smaller one arrives, the earlier row's
contribution to the counters is taken back and booked again as a duplicate. The counters
(documents by part and set of failed filters) are small, and everything about any order of
the filters follows from them.

A micro-batch writes to folders of its own and reads those of earlier ones only, so one
that runs again after a failure replaces what it wrote and changes nothing else.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.streaming.stream_jobs import stream_source_path

#: The filter that removes repeated texts; its letter must come after those of the others.
DUPLICATE = "E"
FILTERS = "ABCD" + DUPLICATE
#: Files are read in about this many micro-batches.
BATCHES = 4

_ARRIVED = "part string, fails string, text_key binary, doc_id long, good boolean, toxic boolean, n long, batch int"
_CHANGES = "part string, fails string, n long, n_good long, n_toxic long, batch int"


def failed_filters(text: Column) -> Column:
    """Letters of the filters that a text fails; null is an empty text.

    A: under 200 words; B: under half of the words are different; C: capitals A-Z are
    over 3 % of the characters; D: a character that prose seldom has. Words are runs of
    anything but blanks and the controls 09 to 0D.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""), r"[\x20\x09-\x0D]+")
    # An array of one, so that the words are made once.
    sizes = F.transform(F.array(words), lambda w: F.struct(F.when(w[0] == "", 0).otherwise(F.size(w)).alias("all"), F.size(F.array_distinct(w)).alias("different")))
    return F.transform(sizes, lambda n: F.concat(
        F.when(n["all"] < 200, "A").otherwise(""),
        F.when(100 * n["different"] < 50 * n["all"], "B").otherwise(""),
        F.when(100 * F.regexp_count(text, F.lit("[A-Z]")).cast("bigint") > 3 * F.length(text), "C").otherwise(""),
        F.when(text.rlike("[#$%&*|]"), "D").otherwise(""),
    ))[0]


def _arrivals(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Small rows that stand for documents, equal ones counted together."""
    marked = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select(
        F.coalesce(F.col("lang"), F.lit("")).alias("part"),
        failed_filters(F.col("text")).alias("fails"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_key"),
        "doc_id",
    )
    rows = rows.join(marked, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    # A null id comes after all others.
    rows = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    return rows.groupBy("part", "fails", "text_key", "doc_id", "good", "toxic").agg(F.count("*").alias("n"))


def _add_batch(docs: DataFrame, batch: int, labels: DataFrame, folder: str) -> None:
    """Book a micro-batch: its documents, and earlier ones that are no longer the first of their text."""
    spark = docs.sparkSession
    _arrivals(docs, labels).write.mode("overwrite").parquet(f"{folder}/arrived/batch={batch}")
    new = spark.read.schema(_ARRIVED).parquet(f"{folder}/arrived").where(F.col("batch") == batch)
    rows = new.withColumn("known", F.lit(False))
    if batch:
        firsts = spark.read.schema(_ARRIVED).parquet(f"{folder}/firsts").where(F.col("batch") < batch)
        rows = rows.union(firsts.withColumn("known", F.lit(True)))

    least = rows.groupBy("text_key").agg(F.min("doc_id").alias("now"), F.min(F.when(F.col("known"), F.col("doc_id"))).alias("before"))
    # Joined by text and id together, so the copies of a common text are spread over all tasks.
    events = F.array(F.struct(F.col("now").alias("doc_id"), F.lit(False).alias("known")), F.struct(F.when(F.col("before") > F.col("now"), F.col("before")).alias("doc_id"), F.lit(True).alias("known")))
    events = least.select("text_key", F.inline(events)).where("doc_id IS NOT NULL").withColumn("hit", F.lit(True))
    rows = rows.join(events, ["text_key", "doc_id", "known"], "left")
    rows.where("hit AND NOT known").select(*new.drop("batch").columns).write.mode("overwrite").parquet(f"{folder}/firsts/batch={batch}")

    as_duplicate = F.concat("fails", F.lit(DUPLICATE))
    entries = F.when(~F.col("known"), F.array(F.struct(F.when(F.col("hit"), F.col("fails")).otherwise(as_duplicate).alias("fails"), F.col("n").alias("n"))))
    entries = entries.when(F.col("hit"), F.array(F.struct(F.col("fails").alias("fails"), (-F.col("n")).alias("n")), F.struct(as_duplicate.alias("fails"), F.col("n").alias("n"))))
    booked = rows.select("part", "good", "toxic", F.inline(entries)).groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("n_good"), F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("n_toxic")
    )
    booked.write.mode("overwrite").parquet(f"{folder}/changes/batch={batch}")


def count_failures(spark: SparkSession, source: str, labels: DataFrame, folder: str, batches: int = BATCHES) -> DataFrame:
    """Documents, and the good and the toxic ones, by part (lang) and set of failed filters.

    source holds Parquet files with doc_id (integer), text and lang; labels has doc_id,
    quality and toxic. Progress and counters are kept in folder; run again with the same
    folder, only new files are read. A null lang is the part ''. Rows that repeat a
    doc_id and its text are no duplicates of each other. No documents, no rows.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(path).getFileCount()
    docs = spark.readStream.schema("doc_id long, text string, lang string").option("maxFilesPerTrigger", max(1, -(-files // batches)))
    stream = docs.parquet(stream_source_path(spark, source)).writeStream.foreachBatch(lambda new, batch: _add_batch(new, batch, labels, folder))
    stream.option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination()
    changes = spark.read.schema(_CHANGES).parquet(f"{folder}/changes")
    return changes.groupBy("part", "fails").agg(*(F.sum(c).alias(c) for c in ("n", "n_good", "n_toxic"))).where("n > 0")


def filter_interactions(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """For every part, order of the filters and step: what the step's filter does there.

    failures as from count_failures. kept: documents left after the step; removed: by it;
    redundant: they fail the filter but were removed earlier; unique_fails: they fail no
    other filter; good_lost and toxic_lost: removed ones so labelled; shapley: removed by
    the filter in all orders together.
    """
    orders = F.array(*(F.lit("".join(p)) for p in permutations(filters)))
    cases = failures.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    cases = cases.withColumns({"filter": F.expr("substring(filter_order, step, 1)"), "earlier": F.expr("substring(filter_order, 1, step - 1)")})
    fails = F.contains("fails", "filter")
    there = F.expr("translate(fails, earlier, '') = fails")
    counts = {
        "kept": ("n", there & ~fails),
        "removed": ("n", there & fails),
        "redundant": ("n", ~there & fails),
        "unique_fails": ("n", F.col("fails") == F.col("filter")),
        "good_lost": ("n_good", there & fails),
        "toxic_lost": ("n_toxic", there & fails),
    }
    steps = cases.groupBy("part", "filter_order", "step", "filter").agg(*(F.sum(F.when(cond, F.col(c)).otherwise(0)).alias(name) for name, (c, cond) in counts.items()))
    shares = steps.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return steps.join(shares, ["part", "filter"]).select("part", "filter_order", "step", *counts, "shapley", "filter")
