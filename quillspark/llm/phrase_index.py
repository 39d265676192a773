"""Benchmark passages in training text, found with a positional inverted index.

The index holds postings (term, document, position) and is saved as a table.
Only terms that a search needs are posted: for each phrase the two that are
rarest in the corpus. Their posting lists, each shifted by the term's place in
the phrase, are intersected, the rarest first; where both agree on a start, the
words around the posting decide whether the whole phrase stands there. Where
they agree only nearly, the phrase is a proximity match.

Everything is built-in DataFrame functions. Terms are compared in lower case;
the final comparison folds A-Z only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .blocks import saved

PHRASE_WORDS = 13
# Phrases up to this number are sent to every task; more of them are joined by a shuffle.
BROADCAST_PHRASES = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything but digits, letters and characters outside ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_words(text: Column) -> Column:
    """Words in their original case; null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def phrases(items: DataFrame, n: int = PHRASE_WORDS) -> DataFrame:
    """Distinct (phrase, item_id): every n consecutive words of an item, or all words of a shorter one.

    ``phrase`` is an array of words with A-Z folded to lower case. Items
    without words have no phrase.
    """
    words = items.select("item_id", text_words(F.translate("text", UPPER, LOWER)).alias("words")).where("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1)))
    return (words.withColumn("start", F.explode(starts))
            .select("item_id", F.slice("words", F.col("start"), F.lit(n)).alias("phrase")).distinct())


def _broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def build_index(docs: DataFrame, terms: DataFrame, context: int, small: bool) -> DataFrame:
    """Saved postings of the given ``term`` values: (term, doc_id, position, first, nearby).

    ``nearby`` are the words around the posting, from position ``first`` on.
    The empty term has one posting per document, at its number of words.
    """
    words = docs.select("doc_id", F.array_append(text_words(F.col("text")), "").alias("words"))
    # the outer form keeps the optimiser from computing the words once more for a filter
    postings = (words.select("doc_id", "words", F.posexplode_outer("words").alias("position", "word"))
                .withColumn("term", F.lower("word")))
    first = F.greatest(F.col("position") - (context - 1), F.lit(0))
    kept = terms.select("term").unionByName(terms.sparkSession.createDataFrame([("",)], "term string")).distinct()
    return saved(postings.join(_broadcast_if(kept, small), "term")
                 .select("term", "doc_id", "position", first.alias("first"),
                         F.when(F.col("term") != "", F.slice("words", first + 1, F.lit(2 * context - 1))).alias("nearby")))


def rarest_terms(docs: DataFrame, wanted: DataFrame, small: bool) -> DataFrame:
    """(phrase, n, term_1, offset_1, term_2, offset_2): the two places of each phrase whose terms are rarest in ``docs``."""
    places = wanted.select("phrase", F.posexplode("phrase").alias("offset", "word")).withColumn("term", F.lower("word"))
    words = docs.select(F.explode_outer(text_words(F.col("text"))).alias("word")).select(F.lower("word").alias("term"))
    counts = (words.join(_broadcast_if(places.select("term").distinct(), small), "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    order = Window.partitionBy("phrase").orderBy(F.coalesce("n", F.lit(0)), "offset")
    place = lambda k, field: F.max(F.when(F.col("rank") == k, F.col(field)))
    return (places.join(counts, "term", "left").withColumn("rank", F.row_number().over(order)).where("rank <= 2")
            .groupBy("phrase").agg(F.size("phrase").alias("n"), place(1, "term").alias("term_1"), place(1, "offset").alias("offset_1"),
                                   place(2, "term").alias("term_2"), place(2, "offset").alias("offset_2")))


def find_phrases(index: DataFrame, rarest: DataFrame, small: bool, slop: int = 0) -> DataFrame:
    """(doc_id, start, n, phrase, exact): where phrases stand in documents.

    With ``slop`` over 0, places at which the two rarest terms of a phrase
    stand up to that many words closer together or further apart than in the
    phrase are returned too, with exact false.
    """
    postings = index.where("term <> ''")
    led = (postings.join(_broadcast_if(rarest, small), F.col("term") == F.col("term_1"))
           .withColumn("start", F.col("position") - F.col("offset_1")))
    stands = F.translate(F.array_join(F.slice("nearby", F.greatest(F.col("start") - F.col("first"), F.lit(0)) + 1, F.col("n")), " "),
                         UPPER, LOWER) == F.array_join("phrase", " ")
    led = led.select("doc_id", "start", "n", "phrase", "term_2", "offset_2",
                     ((F.col("start") >= 0) & stands).alias("exact"))
    second = postings.select("doc_id", F.col("term").alias("term_2"), F.col("position").alias("position_2"))
    if slop:
        near = F.abs(F.col("position_2") - F.col("offset_2") - F.col("start")) <= slop
        both = led.join(second, ["doc_id", "term_2"]).where(near)
    else:
        led = led.withColumn("position_2", F.col("start") + F.col("offset_2")).where("exact")
        both = led.join(second, ["doc_id", "term_2", "position_2"])
    alone = led.where("term_2 is null").where("exact")
    columns = ["doc_id", "start", "n", "phrase", "exact"]
    return both.select(*columns).unionByName(alone.select(*columns)).distinct()


def contamination(docs: DataFrame, items: DataFrame, n: int = PHRASE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) of every document.

    ``n_hit`` counts the words inside any occurrence of an item's phrase,
    ``item_ids`` are those items as sorted strings. Null and empty texts have
    no words; null items are ignored. ``doc_id`` must be unique.
    """
    docs, wanted = docs.select("doc_id", "text"), saved(phrases(items.select("item_id", "text"), n))
    small = wanted.count() <= BROADCAST_PHRASES
    rarest = saved(rarest_terms(docs, wanted.select("phrase").distinct(), small))
    terms = rarest.select(F.explode(F.array("term_1", "term_2")).alias("term")).where("term is not null")
    index = build_index(docs, terms, n, small)
    found = saved(find_phrases(index, rarest, small))
    hits = (found.select("doc_id", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n") - 1)).alias("position"))
            .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    named = (found.select("doc_id", "phrase").distinct().join(_broadcast_if(wanted, small), "phrase")
             .groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    return (index.where("term = ''").select("doc_id", F.col("position").cast("long").alias("n_words"))
            .join(hits, "doc_id", "left").join(named, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
