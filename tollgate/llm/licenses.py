"""Licence scan by a positional index of rare words.

The index holds, for each licence notice, its words, their weight (inverse document
frequency over all notices, so that "licensed" counts little and "apache" much) and
the key phrase that must be present.  A text is searched only where the rarest word
of a key phrase stands.  Each such place fixes where the notice would start; the
other words of the notice are then looked up at the same relative positions.

Whole licence texts are a table, and so is their index: the places of each text's rarest words and of
its key phrase.  The words of the documents meet it in a join, so any number of texts can be
looked up.  Words that agree on where the text would start, give or take some edits, speak for it.
"""

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.text import ascii_lower, filled
from tollgate.session import Scratch

# Characters between words: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# (label, key phrase, whole notice)
NOTICES = (
    ("mit", "mit license", "released under the mit license"),
    ("apache", "apache license", "licensed under the apache license version 2 0"),
    ("gpl", "general public license", "this work is licensed under the gnu general public license version 3"),
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by", "creative commons attribution",
     "this work is licensed under a creative commons attribution 4 0 international license"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
)
# Key phrases whose every place is reported.
NAMED = ("mit license", "apache license", "general public license")


RAREST = 40  # words of a licence text that are looked up
SHIFT = 32  # words that edits may have added to a copy or taken from it
LEAST_SHARE = 0.6  # weight of the looked-up words that a copy must have


def _words(text: Column) -> Column:
    return F.filter(F.split(ascii_lower(filled(text)), SEPARATORS), lambda w: w != "")


def text_index(texts: DataFrame) -> DataFrame:
    """The postings of licence texts: ``word``, its place ``at`` in the text ``label``, and its ``weight``.

    ``texts`` has ``label``, ``key`` (words of the mandatory phrase with single blanks) and ``text``.  The
    words of the key phrase are marked as ``in_key``; a text without its phrase is never found.
    """
    split = texts.select("label", F.split("key", " ").alias("key"), _words(F.col("text")).alias("words"))
    starts = F.filter(F.sequence(F.lit(0), F.size("words")), lambda i: F.slice("words", i + 1, F.size("key")) == F.col("key"))
    placed = split.withColumn("key_at", F.get(starts, F.lit(0))).select("label", "key_at", F.size("key").alias("key_words"), F.posexplode("words").alias("at", "word"))
    known = placed.groupBy("word").agg(F.count_distinct("label").alias("texts"))
    weighed = placed.join(known, "word").withColumn("weight", F.log1p(texts.agg(F.count("*")).scalar() / F.col("texts")))
    text = Window.partitionBy("label")
    ranked = weighed.withColumn("rank", F.row_number().over(text.orderBy(F.desc("weight"), F.desc(F.length("word")), "at")))
    in_key = F.coalesce(F.col("at").between(F.col("key_at"), F.col("key_at") + F.col("key_words") - 1), F.lit(False))
    chosen = ranked.withColumn("in_key", in_key).filter(F.col("in_key") | (F.col("rank") <= RAREST))
    return chosen.select("label", "key_words", "word", "at", "in_key", "weight", F.sum("weight").over(text).alias("total"))


def words_of_holders(docs: DataFrame, texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``label``, ``place`` and ``word`` of every document that holds the key phrase of the licence ``label``.

    No other document can be a copy, so the words of the others are neither looked up nor shuffled.
    """
    longest = F.array_max(F.transform(F.split("key", " "), lambda w: F.struct(F.length(w).alias("letters"), w.alias("word"))))["word"]
    keys = F.broadcast(texts.select("label", F.concat(F.lit(" "), "key", F.lit(" ")).alias("phrase"), longest.alias("longest")))
    lower = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), ascii_lower(filled(F.col(text_col))).alias("lower"))
    # Few texts hold the longest word of a phrase; only those are split into words.
    likely = lower.join(keys, F.col("lower").contains(F.col("longest")))
    line = F.concat(F.lit(" "), F.array_join(_words(F.col("lower")), " "), F.lit(" "))
    return likely.filter(line.contains(F.col("phrase"))).select("id", "label", F.posexplode(_words(F.col("lower"))).alias("place", "word"))


def find_texts(docs: DataFrame, texts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``label`` and ``share`` of every licence text of which a document holds a copy.

    ``texts`` is as for ``text_index``.  A copy has the key phrase whole and at least ``LEAST_SHARE`` of the weight of the
    other words, at their places up to ``SHIFT`` words.  Rows without an identifier hold none; rows that share
    one are judged together.
    """
    index = Scratch(docs.sparkSession, "licenses").keep(text_index(texts), "index")
    words = words_of_holders(docs, texts, id_col, text_col)
    met = words.join(index, ["label", "word"]).withColumn("start", F.col("place") - F.col("at"))
    starts = met.groupBy("id", "label", "key_words", "total", "start").agg(F.sum("weight").alias("weight"), F.count_if("in_key").alias("in_key"))
    # Every start lies in two stretches, so a copy whose parts are shifted is whole in one of them.
    stretch = F.floor(F.col("start") / SHIFT)
    near = starts.withColumn("stretch", F.explode(F.array(stretch, stretch + 1))).groupBy("id", "label", "key_words", "total", "stretch").agg(
        F.sum("weight").alias("weight"), F.max("in_key").alias("in_key"))
    copies = near.filter((F.col("in_key") == F.col("key_words")) & (F.col("weight") >= LEAST_SHARE * F.col("total")))
    return copies.groupBy("id", "label").agg(F.least(F.lit(1.0), F.max(F.col("weight") / F.col("total"))).alias("share")).withColumnRenamed("id", id_col)


def _index(notices, named) -> tuple[Column, list[str]]:
    """The notices as a literal array of structs, and the words at which to look."""
    seen_in = Counter(word for _, _, notice in notices for word in set(notice.split()))
    weight = {word: math.log(1 + len(notices) / n) for word, n in seen_in.items()}
    entries, anchors = [], set()
    for label, phrase, notice in notices:
        words, key = notice.split(), phrase.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rare = max(range(len(key)), key=lambda i: weight[key[i]])
        anchors.add(key[rare])
        entries.append(F.struct(
            F.lit(label).alias("label"), F.lit(phrase in named).alias("named"),
            F.lit(key[rare]).alias("anchor"), F.lit(rare).alias("anchor_at"), F.lit(at).alias("key_at"),
            F.array(*map(F.lit, key)).alias("key"), F.array(*map(F.lit, words)).alias("words"),
            F.array(*(F.lit(weight[w]) for w in words)).alias("weights"),
            F.lit(sum(weight[w] for w in words)).alias("total"),
        ))
    return F.array(*entries), sorted(anchors)


def license_scan(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices=NOTICES, named=NAMED
) -> DataFrame:
    """One row per input row with the licences that its text names.

    ``notices`` are (label, key phrase, whole notice) in lower case; ``named`` are the
    key phrases whose places are counted.  Words are runs of digits, letters and
    non-ASCII characters, counted from 0, with A to Z lower-cased.

    Returns ``id_col``, ``n_words``, ``n_base`` (places of the ``named`` phrases),
    ``first_word`` and ``last_word`` (smallest and largest start of those places,
    else NULL), ``base_labels`` and ``labels`` (of the named phrases, and of all;
    distinct, sorted, comma-joined), ``score`` (largest weighted share of a notice
    that stands around its key phrase, 0 without one) and ``matches`` (label, start of
    the key phrase, share).

    A NULL text counts as empty and has no words.  Rows are judged one by one, so
    repeated rows, NULL identifiers and further columns change nothing.
    """
    index, anchors = _index(notices, named)

    def at_anchor(words: Column, place: Column) -> Column:
        here = F.filter(index, lambda n: n["anchor"] == F.get(words, place))
        return F.transform(here, lambda n: F.struct(n.alias("notice"), (place - n["anchor_at"]).alias("start")))

    def has_key(words: Column, hit: Column) -> Column:
        key = hit["notice"]["key"]
        inside = (hit["start"] >= 0) & (hit["start"] + F.size(key) <= F.size(words))
        return F.when(inside, F.slice(words, hit["start"] + 1, F.size(key)) == key).otherwise(False)

    def share(words: Column, hit: Column) -> Column:
        notice = hit["notice"]
        begin = hit["start"] - notice["key_at"]
        found = F.zip_with(
            F.transform(notice["words"], lambda w, i: F.coalesce(w == F.get(words, begin + i), F.lit(False))),
            notice["weights"], lambda same, weight: F.when(same, weight).otherwise(0.0))
        return F.least(F.lit(1.0), F.aggregate(found, F.lit(0.0), lambda a, b: a + b) / notice["total"])

    split = docs.select(F.col(id_col), _words(F.col(text_col)).alias("words"))
    placed = split.select(id_col, "words", F.array_compact(
        F.transform("words", lambda w, i: F.when(w.isin(anchors), i))).alias("places"))
    hits = placed.select(id_col, "words", F.filter(
        F.flatten(F.transform("places", lambda i: at_anchor(F.col("words"), i))),
        lambda hit: has_key(F.col("words"), hit)).alias("hits"))
    matched = hits.select(id_col, F.size("words").cast("long").alias("n_words"), F.transform("hits", lambda hit: F.struct(
        hit["notice"]["label"].alias("label"), hit["notice"]["named"].alias("named"), hit["start"].cast("long").alias("start"),
        share(F.col("words"), hit).alias("share"))).alias("found"))

    def joined(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")

    base = F.filter("found", lambda m: m["named"])
    starts = F.transform(base, lambda m: m["start"])
    return matched.select(
        id_col, "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["share"])), F.lit(0.0)).alias("score"),
        F.transform("found", lambda m: F.struct(m["label"].alias("label"), m["start"].alias("start"), m["share"].alias("share"))).alias("matches"),
    )
