"""Finding and removing benchmark passages in training documents.

Texts are normalised to lower-case words of letters, digits and characters
beyond ASCII. Every run of ``window`` consecutive words of a benchmark item is
a passage; an item with fewer words is one passage as a whole. The distinct
passages are broadcast as a hash set, after their size has been measured, and
every run of words of every document is looked up there. The set holds the
words themselves, so a hit is an equal passage, not just an equal hash.

Everything runs inside Spark's own operators. Documents are read in segments,
so that the work in memory doesn't grow with the length of a text, and only
hits are shuffled.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookalike.operators.sizing import BROADCAST_BYTES

#: What stands between words: ASCII control characters, space and punctuation.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Words of a document whose passages are held at once.
SEGMENT = 256
#: Estimated bytes of a broadcast passage besides its text.
PASSAGE_BYTES = 160
FOUND = ("n_words", "n_hit", "spans", "items")


def _words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for NULL. Plain ASCII takes the faster way."""
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), f"{BETWEEN}+"), "")


def _passages(words: Column, count: Column, width: Column) -> Column:
    """The first ``count`` runs of ``width`` words, joined by spaces."""
    run = lambda i: F.array_join(F.slice(words, i, width), " ")
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), count), run)).otherwise(F.array().cast("array<string>"))


def benchmark_passages(benchmark: DataFrame, window: int = 10, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(passage, width, item_set, item_ids)``: distinct passages and the sorted ids, as text, of the items that have them.

    ``item_set`` is a digest of these ids. Items without words have no
    passages. An item with a NULL id has passages, but isn't among the ids.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), _words(F.col(text_col)).alias("words"))
    items = items.withColumn("width", F.least(F.size("words"), F.lit(window))).where("width > 0")
    runs = _passages(F.col("words"), F.size("words") - F.col("width") + 1, F.col("width"))
    known = items.select("item", "width", F.explode(runs).alias("passage")).groupBy("passage", "width")
    known = known.agg(F.sort_array(F.collect_set("item")).alias("item_ids"))
    return known.select("passage", "width", F.unhex(F.sha2(F.to_json("item_ids"), 256)).alias("item_set"), "item_ids")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    benchmark_text_col: str = "text",
) -> DataFrame:
    """All documents with the benchmark passages that they contain.

    Adds ``n_words``; ``n_hit``, the words that lie in any occurrence of a
    passage; ``spans``, the stretches of such words as ``(first, after)``,
    counted from 1; and ``items``, the sorted ids, as text, of the benchmark
    items with an occurring passage. Input columns of these names are replaced.
    A NULL or wordless text has no hits. Rows with equal ids are judged by their
    own texts, and repeated rows each get the same result.
    """
    documents = documents.drop(*FOUND)
    known = benchmark_passages(benchmark, window, item_col, benchmark_text_col)
    size = known.agg(F.collect_set("width").alias("widths"), F.sum(F.octet_length("passage") + PASSAGE_BYTES).alias("size")).first()
    lookup = known.select("passage", "width", "item_set")
    if (size["size"] or 0) <= BROADCAST_BYTES:
        lookup = F.broadcast(lookup)

    text, words = F.col(text_col), F.col("_words")
    # Rows of one document are told apart from others with its id by a digest of the text.
    row = [F.col(id_col).alias("_id"), F.md5(F.coalesce(text, F.lit("")).cast("binary")).alias("_digest")]
    pieces = F.transform(F.sequence(F.lit(1), F.size(words), F.lit(SEGMENT)), lambda i: F.slice(words, i, SEGMENT + window - 1))
    segments = documents.select(*row, _words(text).alias("_words")).where(F.size(words) > 0)
    segments = segments.select("_id", "_digest", F.posexplode(pieces).alias("_segment", "_words"))
    runs = [_passages(words, F.least(F.size(words) - width + 1, F.lit(SEGMENT)), F.lit(width)) for width in sorted(size["widths"])]
    starts = [F.transform(r, lambda passage, i: F.struct((i + 1).alias("at"), passage.alias("passage"))) for r in runs]
    places = reduce(F.concat, starts) if starts else F.array().cast("array<struct<at:int,passage:string>>")
    hits = segments.select("_id", "_digest", "_segment", F.explode(places).alias("_run"))
    hits = hits.select("_id", "_digest", (F.col("_segment") * SEGMENT + F.col("_run.at")).alias("_first"), F.col("_run.passage").alias("passage"))
    hits = hits.join(lookup, "passage").select("_id", "_digest", "_first", (F.col("_first") + F.col("width")).alias("_after"), "item_set")
    return _attach(documents, row, _merged(hits, known), text)


def _merged(hits: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document with hits: overlapping hits as one span, and the items behind them."""
    before = Window.partitionBy("_id", "_digest").orderBy("_first", "_after")
    reached = F.coalesce(F.max("_after").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = hits.withColumn("_reached", reached)
    spans = spans.withColumn("_span", F.sum(F.when(F.col("_first") > F.col("_reached"), 1).otherwise(0)).over(before.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy("_id", "_digest", "_span").agg(
        F.min("_first").alias("first"), F.max("_after").alias("after"), F.collect_set("item_set").alias("_sets")
    )
    found = spans.groupBy("_id", "_digest").agg(
        F.sum(F.col("after") - F.col("first")).alias("n_hit"),
        F.sort_array(F.collect_list(F.struct("first", "after"))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("_sets")))).alias("_sets"),
    )
    # Many documents share a few combinations of items, so each combination is put together once.
    sets = known.select("item_set", "item_ids").distinct()
    combined = found.select("_sets").distinct().select("_sets", F.explode("_sets").alias("item_set")).join(sets, "item_set")
    items = combined.groupBy("_sets").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("items"))
    return found.join(items, "_sets").drop("_sets")


def _attach(documents: DataFrame, row: list[Column], found: DataFrame, text: Column) -> DataFrame:
    """Documents with the findings of their text, or empty ones."""
    found = found.withColumnsRenamed({"_id": "_found_id", "_digest": "_found_digest"})
    rows = documents.select("*", *row, F.size(_words(text)).cast("long").alias("n_words"))
    joined = rows.join(found, F.col("_id").eqNullSafe(F.col("_found_id")) & (F.col("_digest") == F.col("_found_digest")), "left")
    return joined.select(
        *documents.columns,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<first:int,after:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def remove_contamination(found: DataFrame, drop_share: float = 0.5, text_col: str = "text") -> DataFrame:
    """Documents of :func:`find_contamination` without the benchmark passages.

    A document goes if more than ``drop_share`` of its words are hit. From the
    others, hit words are cut out together with what follows each up to the next
    word. Texts without hits stay as they are.
    """
    text, spans, n = F.col(text_col), F.col("spans"), F.col("n_words").cast("int")
    # Parts begin where a word does, but for a first one that may hold only what stands before all words.
    parts, before = F.split(text, f"(?<={BETWEEN})(?!{BETWEEN})"), text.rlike(f"^{BETWEEN}").cast("int")
    ends = F.concat(spans, F.array(F.struct((n + 1).alias("first"), (n + 1).alias("after"))))
    since = lambda i: F.when(i == 0, 1).otherwise(F.get(spans, i - 1)["after"])
    kept = F.transform(ends, lambda span, i: F.array_join(F.slice(parts, since(i) + before, span["first"] - since(i)), ""))
    cut = F.concat(F.when(before == 1, parts[0]).otherwise(""), F.array_join(kept, ""))
    left = found.where(F.col("n_hit") <= F.col("n_words") * F.lit(drop_share))
    return left.withColumn(text_col, F.when(F.col("n_hit") > 0, cut).otherwise(text)).select(found.columns)
