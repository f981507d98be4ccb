"""Drop lines that follow a template found in many documents, in DataFrame operations only.

Lines are parsed as log lines are: a tree of fixed depth splits them by their
number of tokens and then by their leading tokens, digits being one variable
field. A leaf holds any number of templates, and is never gathered in one place.
Lines that agree in most tokens have at least one segment in common, if lines are
cut into one segment more than they may have different tokens. So each line
looks at the most frequent line with each of its segments, and joins the most
frequent one that it does agree with. Lines joined in this way, step by step, follow
one template; the tokens that differ are its variable fields.

A template is boilerplate if it turns up in several different documents. Equal
texts count once. A text made up almost wholly of recurring lines is taken for
a near copy, and near copies of each other count once too, so a document is not
emptied because it has copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import remove_own_dir, run_dir
from ..operators.bitmaps import bitmaps, in_range, is_marked
from ..operators.graph import component_roots

LEADING = 3
#: Share of a text in recurring lines from which it counts as a near copy.
COPIED = 0.8
LEAF_BITS = 1 << 24


def _lines(docs: DataFrame) -> DataFrame:
    """(key, at, share, line, leaf) for each line that has a token: its number and its share of the text's length."""
    rows = docs.select("key", F.length("text").alias("size"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    leading = F.regexp_replace(F.substring_index("line", " ", LEADING), "[0-9]+", "0")
    share = (F.length("line") + 1) / (F.col("size") + 1)
    return rows.where(F.trim("line") != "").select("key", "at", share.alias("share"), "line", F.xxhash64(spaces, leading).alias("leaf"))


def _segment_keys(size: Column, agreement: float) -> Column:
    """A key for each segment of ``tokens``; two lines of a leaf that agree in the share ``agreement`` have one in common."""
    segments = size - F.ceil(size * agreement) + 1
    start = lambda j: F.floor(j * size / segments).cast("int")
    return F.transform(F.sequence(F.lit(0), (segments - 1).cast("int")),
                       lambda j: F.xxhash64("leaf", j, F.slice("tokens", start(j) + 1, start(j + 1) - start(j))))


def _templates(shapes: DataFrame, agreement: float) -> DataFrame:
    """(leaf, shape, template) for each of (leaf, shape, n, id, tokens)."""
    keyed = shapes.select("id", "n", F.explode(_segment_keys(F.size("tokens"), agreement)).alias("key"))
    usual = (keyed.groupBy("key").agg(F.max(F.struct("n", "id")).alias("usual"), F.count("*").alias("lines")).where("lines > 1")
                  .select("key", F.col("usual.id").alias("other")))
    pairs = keyed.join(usual, "key").where("id != other").select("id", "other").distinct()
    known = shapes.select(F.col("id").alias("other"), F.col("n").alias("n_other"), F.col("tokens").alias("theirs"))
    same = F.size(F.filter(F.zip_with("tokens", "theirs", lambda x, y: x == y), lambda equal: equal))
    joined = (pairs.join(shapes.select("id", "tokens"), "id").join(known, "other").where(same >= F.size("tokens") * agreement)
                   .groupBy("id").agg(F.max(F.struct("n_other", "other")).alias("best")).select("id", "best.other"))
    roots = component_roots(joined, "id", "other").toDF("id", "root")
    return shapes.join(roots, "id", "left").select("leaf", "shape", F.coalesce("root", "id").alias("template"))


def drop_template_lines(docs: DataFrame, text_column: str = "text", min_places: int = 5, agreement: float = 0.7) -> DataFrame:
    """``docs`` with the recurring lines of ``text_column`` taken out; rows and other columns stay.

    A template recurs if it is in ``min_places`` different documents or more, and
    these are at least half of the different texts that have it, near copies
    included. A line joins another of its template if the share ``agreement`` of
    their tokens is equal. Null and empty texts stay as they are; a text
    that consists of such lines becomes empty.
    """
    spark, out = docs.sparkSession, run_dir(docs.sparkSession, "template-lines")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    keyed = docs.withColumn("__key", F.xxhash64(text_column))
    lines = _lines(keyed.select(F.col("__key").alias("key"), F.col(text_column).alias("text")))
    busy = stored(lines.groupBy("leaf").agg(F.count("*").alias("n_leaf")).where(F.col("n_leaf") >= min_places).select("leaf"), "busy")
    # Most lines are in no busy leaf. Bitmaps of at most 2 MB, whatever the input, tell nearly all of those before any text is shuffled.
    bit = F.pmod("leaf", F.lit(LEAF_BITS))
    lines = lines.join(F.broadcast(bitmaps(busy, bit)), in_range(bit)).where(is_marked(bit))
    lines = stored(lines.join(busy, "leaf", "left_semi").select("key", "at", "share", "leaf", F.regexp_replace("line", "[0-9]+", "0").alias("shape")), "lines")
    shapes = stored(lines.groupBy("leaf", "shape").agg(F.count("*").alias("n")).select(
        "leaf", "shape", "n", F.xxhash64("leaf", "shape").alias("id"), F.split("shape", " ").alias("tokens")), "shapes")
    parsed = stored(lines.join(_templates(shapes, agreement), ["leaf", "shape"]).select("key", "at", "share", "template"), "parsed")
    several = parsed.groupBy("template", "key").agg(F.lit(1)).groupBy("template").agg(F.count("*").alias("texts")).where(F.col("texts") >= min_places)
    texts = (parsed.join(several.select("template"), "template").groupBy("key")
                   .agg(F.collect_set(F.struct("template", "at", "share")).alias("lines")))
    copied = F.aggregate("lines", F.lit(0.0), lambda total, line: total + line["share"]) >= COPIED
    document = F.when(copied, F.array_min("lines.template")).otherwise(F.col("key"))
    recurring = (texts.select(document.alias("document"), F.explode(F.array_distinct("lines.template")).alias("template"))
                      .groupBy("template", "document").agg(F.count("*").alias("n")).groupBy("template").agg(F.count("*").alias("places"), F.sum("n").alias("n"))
                      .where((F.col("places") >= min_places) & (F.col("places") * 2 >= F.col("n"))).select("template"))
    result = run_dir(spark, "dropped-lines")
    parsed.join(recurring, "template").groupBy(F.col("key").alias("__key")).agg(F.collect_set("at").alias("__drop")).write.parquet(result)
    remove_own_dir(spark, out)
    hits = spark.read.parquet(result).hint("merge")  # they grow with the documents, and are larger in memory than their files
    kept = F.array_join(F.filter(F.split(text_column, "\n"), lambda line, at: ~F.array_contains("__drop", at)), "\n")
    return (keyed.join(hits, "__key", "left").withColumn(text_column, F.when(F.col("__drop").isNull(), F.col(text_column)).otherwise(kept))
                 .select(*docs.columns))
