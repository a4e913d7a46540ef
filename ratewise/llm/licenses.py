"""Licence notices in texts, found through a positional index of rare words.

The index holds short notices of common licences, word by word with positions.  The
document frequency of every indexed word is counted over the whole corpus.  A text is looked up by
the rarest of the licence words that it holds: a notice can only be in it if the rarest word of the
notice's key phrase is.  The postings of all its licence words are then intersected by position, and
a notice is reported where its key phrase stands in full, however the rest is worded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.words import split_words

NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, notice, key phrase within the notice.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files", "permission is hereby granted free of charge"),
    ("apache", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    ("gpl", "under the terms of the gnu general public license as published by the free software foundation",
     "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
     "gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by", "licensed under cc by 4 0", "cc by 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
]


def _constant_table(spark: SparkSession, rows: list[tuple], columns: str) -> DataFrame:
    return spark.sql(f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t({columns})")


def notice_postings(spark: SparkSession) -> DataFrame:
    """``notice, label, word, at, in_phrase``: every word of every notice with its position."""
    rows = []
    for number, (label, notice, phrase) in enumerate(NOTICES):
        words, key = notice.split(), phrase.split()
        first = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rows += [(number, label, word, at, first <= at < first + len(key)) for at, word in enumerate(words)]
    return _constant_table(spark, rows, "notice, label, word, at, in_phrase")


def rarest_words(texts: DataFrame) -> list[str]:
    """The word of each key phrase that the fewest of ``texts(words)`` hold.

    What returns to the driver is one number for each word of the phrases.
    """
    vocabulary = sorted({word for _, _, phrase in NOTICES for word in phrase.split()})
    known = F.array(*map(F.lit, vocabulary))
    counts = dict(texts.select(F.explode(F.array_intersect("words", known)).alias("word")).groupBy("word").count().collect())
    return sorted({min(phrase.split(), key=lambda w: (counts.get(w, 0), w)) for _, _, phrase in NOTICES})


def places(words: Column, phrase: str) -> Column:
    """Where the words of ``phrase`` stand one after another, counted from 0."""
    parts = phrase.split()
    starts = F.sequence(F.lit(0), F.size(words) - len(parts))

    def at(i: Column) -> Column:
        test = F.lit(True)
        for k, part in enumerate(parts):
            test = test & (F.get(words, i + k) == part)
        return test

    can_hold = F.array_contains(words, parts[0]) & F.array_contains(words, parts[-1]) & (F.size(words) >= len(parts))
    return F.when(can_hold, F.filter(starts, at)).otherwise(F.array().cast("array<int>"))


def labelled_places(words: Column, phrase: str, label: str) -> Column:
    return F.transform(places(words, phrase), lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of every text.

    Returns ``doc_id, n_words``, ``found`` (an array of ``start, label`` for each place of a known
    phrase), ``notices`` (the distinct labels that the index finds) and ``score``: 1 with a known
    phrase, else the largest share of a found notice's words that stand in their place.  Null and empty texts have no
    words.  Rows repeated under one id share the notices of all.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"),
                        split_words(F.lower(F.col(text_col)), NOT_IN_WORDS).alias("words"))
    index = notice_postings(spark)
    needed = index.groupBy("notice").agg(F.count("*").alias("n_notice"), F.count_if("in_phrase").alias("n_phrase"))

    lookup = F.array(*map(F.lit, rarest_words(texts)))
    hits = (texts.where(F.arrays_overlap("words", lookup))
            .select("doc_id", F.monotonically_increasing_id().alias("row"), "words")
            .select("doc_id", "row", F.posexplode("words").alias("pos", "word"))
            .join(F.broadcast(index), "word")
            .groupBy("doc_id", "row", "notice", "label", (F.col("pos") - F.col("at")).alias("start"))
            .agg(F.count("*").alias("agree"), F.count_if("in_phrase").alias("phrase"))
            .join(F.broadcast(needed), "notice").where("phrase = n_phrase"))
    notices = hits.groupBy("doc_id").agg(F.array_sort(F.collect_set("label")).alias("notices"),
                                         F.max(F.col("agree") / F.col("n_notice")).alias("share"))

    found = F.concat(*(labelled_places(F.col("words"), phrase, label) for phrase, label in PHRASES.items()))
    scanned = texts.select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("found"))
    return (scanned.join(notices, "doc_id", "left")
            .select("doc_id", "n_words", "found", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
                    F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score")))
