"""Find license texts in documents by diagonal voting.

Documents and templates are split into words.  Every pair of neighbouring
words of a document is joined to the places where templates hold the same pair.
Each match votes for a diagonal, the document position less the template
position: a copy of a template is a run of votes on one diagonal, and a word
added or left out moves the rest to a neighbouring one.  Neighbouring diagonals
are merged, and what they cover of a template is its score.  A notice may differ
from its template by one word in eight or part of it, but not in the words that
name the license.  A word whose neighbours all differ counts as different too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.sources.tables import read_table

# Phrases that count only word for word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Names of licenses in notices, and the two words of each that tell it from the others.
NAMES = {
    "mit license": ("mit", "mit license"),
    "apache license version 2 0": ("apache-2.0", "apache license"),
    "gnu general public license": ("gpl", "gnu general"),
    "gnu lesser general public license": ("lgpl", "lesser general"),
    "gnu affero general public license": ("agpl", "affero general"),
    "mozilla public license": ("mpl", "mozilla public"),
    "bsd license": ("bsd", "bsd license"),
    "3 clause bsd license": ("bsd", "clause bsd"),
    "isc license": ("isc", "isc license"),
}
# Notices that may differ by a few words, with label and telling words, if any.
NOTICES = {f"{start} the {name}": found for name, found in NAMES.items()
           for start in ("licensed under", "under the terms of")} | {
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", None),
    "you may not use this file except in compliance with the license": ("apache-2.0", None),
    "licensed under cc by nc 4 0": ("cc-by-nc", "by nc"),
    "licensed under cc by sa 4 0": ("cc-by-sa", "by sa"),
    "creative commons attribution noncommercial 4 0": ("cc-by-nc", "attribution noncommercial"),
    "creative commons attribution sharealike 4 0": ("cc-by-sa", "attribution sharealike"),
    "redistribution and use in source and binary forms with or without modification": ("bsd", None),
    "permission to use copy modify and or distribute this software for any purpose": ("isc", None),
    "this is free and unencumbered software released into the public domain": ("unlicense", None),
}
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A template may have one changed word for each so many words or part of them.
WORDS_PER_CHANGE = 8
MAX_SHIFT = 2


def license_words(text: Column) -> Column:
    """Lower-case words of letters, digits and non-ASCII characters; null has none.

    ``lower`` also changes non-ASCII letters, which no template holds.
    """
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def _word_pairs(words: Column) -> Column:
    """A hash of every two neighbouring words, in order; null for fewer words."""
    return F.when(F.size(words) >= 2, F.transform(
        F.sequence(F.lit(0), F.size(words) - 2),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1))))


def template_pairs(spark: SparkSession) -> DataFrame:
    """The word pairs of every template: some hundred rows, whatever the corpus.

    ``telling`` is the place of the pair that names the license, -1 if any will do,
    and ``name`` its hash; ``changes`` is the number of words that may differ.
    """
    templates = {text: (label, None) for text, label in PHRASES.items()} | NOTICES
    rows = []
    for text, (label, name) in templates.items():
        words = text.split()
        pairs = [*zip(words, words[1:])]
        telling = pairs.index(tuple(name.split())) if name else -1
        changes = 0 if text in PHRASES else -(-len(words) // WORDS_PER_CHANGE)
        rows += [(text, label, text in PHRASES, i, len(pairs), changes, telling, *pairs[telling], *pair)
                 for i, pair in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "template string, label string, exact boolean, place int, pairs int, changes int, "
              "telling int, name_first string, name_second string, first string, second string"
    ).withColumn("pair", F.xxhash64("first", "second")).withColumn(
        "name", F.xxhash64("name_first", "name_second")).drop("name_first", "name_second")


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``.

    ``licenses`` lists label, exact, score (share of the template found), start
    and words of each place, in words from 0; it is empty for a null text.
    Repeated rows each get the same result.  Columns of these names are replaced.
    """
    docs = docs.drop("n_words", "licenses")
    split = docs.select("doc_id", F.xxhash64("text").alias("_text"),
                        license_words(F.col("text")).alias("_words"))
    # Which licenses a document names: common words vote for these alone.
    names = F.array(*[F.xxhash64(*map(F.lit, name.split()))
                      for name in sorted({name for _, name in NOTICES.values() if name})])
    split = (split.withColumn("_pairs", _word_pairs(F.col("_words")))
             .withColumn("_names", F.array_intersect("_pairs", names)))
    # An inner explode would add a filter on "_pairs" that splits the text again for every word.
    pairs = split.select("doc_id", "_text", "_words", "_names", F.posexplode_outer("_pairs"))
    # The templates are constants of this module, so this side is always small.
    votes = (pairs.join(F.broadcast(template_pairs(docs.sparkSession)), F.col("col") == F.col("pair"))
             .where((F.get("_words", F.col("pos")) == F.col("first"))
                    & (F.get("_words", F.col("pos") + 1) == F.col("second"))
                    & ((F.col("telling") < 0) | F.array_contains("_names", F.col("name"))))
             .select("doc_id", "_text", "template", "label", "exact", "pairs", "changes", "telling",
                     "place", "pos",
                     (F.col("pos") - F.col("place")).alias("diagonal")).distinct())
    group = ["doc_id", "_text", "template", "label", "exact", "pairs", "changes", "telling"]
    diagonals = votes.groupBy(*group, "diagonal").agg(
        F.collect_set("place").alias("places"), F.min("pos").alias("start"),
        F.max("pos").alias("last"))
    along = Window.partitionBy(*group).orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along)
                                         > MAX_SHIFT), F.lit(True))
    places = (diagonals.withColumn("_new", apart.cast("int"))
              .withColumn("_band", F.sum("_new").over(along))
              .groupBy(*group, "_band")
              .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("covered"),
                   F.min("start").alias("start"), (F.max("last") + 2).alias("end"))
              .withColumn("score", F.size("covered") / F.col("pairs"))
              # Each covered pair holds the word at its place and the next.
              .withColumn("same", F.size(F.array_union(
                  "covered", F.transform("covered", lambda place: place + 1))))
              .where(F.when(F.col("exact"), F.col("score") == 1).otherwise(
                  (F.col("same") >= F.col("pairs") + 1 - F.col("changes"))
                  & ((F.col("telling") < 0) | F.array_contains("covered", F.col("telling")))
                  & (F.col("end") - F.col("start") <= F.col("pairs") + 1 + 2 * MAX_SHIFT))))
    found = places.groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_found")).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("start").cast("long").alias("start"),
            (F.col("end") - F.col("start")).cast("long").alias("words"),
            "label", "exact", "score"))).alias("licenses"))
    counted = docs.withColumn("_text", F.xxhash64("text")).withColumn(
        "n_words", F.coalesce(F.regexp_count(F.lower("text"), F.lit(WORD)), F.lit(0)).cast("long"))
    none = F.array().cast(found.schema["licenses"].dataType)
    return (counted.join(found, F.col("doc_id").eqNullSafe(F.col("_id"))
                         & (F.col("_text") == F.col("_found")), "left")
            .select(*docs.columns, "n_words", F.coalesce("licenses", none).alias("licenses")))


def licenses_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    exact = F.filter("licenses", lambda m: m["exact"])

    def labels(found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(
            found, lambda m: m["label"]))), ",")

    starts = F.transform(exact, lambda m: m["start"])
    return find_licenses(docs).select(
        "doc_id", "n_words", F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda m: m["score"])),
                   F.lit(0.0)).alias("score"))
