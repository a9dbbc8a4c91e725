"""Licence notices in texts, found by a trained paragraph classifier and confirmed against templates.

A multinomial logistic regression over hashed runs of one to three words tells licence families from each
other and from ordinary text.  It is trained on the templates below, on parts of them, and on a sample of
ordinary paragraphs of the corpus.  A paragraph is a notice if the classifier is surer of that than for
nearly all ordinary paragraphs that were kept from training, and if it holds enough of a template, the short
name of a licence it is put under, or the wording by which any licence is granted.  Its family is the likeliest of those whose template or name it holds, or
``unknown`` if it holds none.  Wording is cheaper to look for, so only paragraphs that have it are classified.

A notice may be wrapped, so every run of neighbouring lines that it can fill is judged as a paragraph.  Of
runs that overlap, the one most like a template stays, and of equals the shortest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .work import store

#: Wording of the notices of each family, as it stands in files and on pages.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
        "SPDX-License-Identifier: Apache-2.0",
        "Released under the Apache License 2.0",
    ],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License",
        "Released under the BSD License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "Released under the GNU General Public License version 2",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
    ],
    "all-rights-reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
}
#: Notices of licences without a family, from which the classifier learns how any notice sounds.
OTHERS = [
    "Licensed under the Eclipse Public License 2.0",
    "Released under the ISC License",
    "Distributed under the terms of the Boost Software License, Version 1.0",
    "This file is made available under the terms of the Artistic License",
    "SPDX-License-Identifier: Zlib",
    "This is free and unencumbered software released into the public domain",
    "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
]
#: Short names of licences as people write them, and the wordings that they stand in; the classifier learns from all of them.
SHORT_NAMES = {
    "apache": ["Apache 2.0", "the Apache"],
    "mit": ["MIT", "the MIT"],
    "bsd": ["BSD 2-Clause", "the BSD 3-Clause"],
    "gpl": ["GPL v3", "the GPLv3", "GPL-2.0", "LGPLv2"],
    "mpl": ["MPL 2.0", "the MPL-2.0"],
}
WORDINGS = ["Licensed under {}", "Released under {}", "Published under {} licence", "Distributed under {} license", "This project is {} licensed", "License: {}"]
#: Patterns of the short names, in lower-case words with single spaces.
NAMES = {"apache": "apache", "mit": "mit", "bsd": "bsd", "gpl": "[al]?gpl(?:v?[0-9])?", "mpl": "mpl"}
#: Wording that grants some licence, in lower-case words with single spaces.
GRANT = (
    r"\b(?:licen[sc]ed (?:to \w+ )?under (?:the |terms |of |an? |this )*+(?!licen[sc]e\b)[\p{L}\p{N}]"
    r"|(?:released|distributed|redistributed|published|available|provided|covered|governed) (?:under|by) (?:the |terms |of |an? |this )*+(?!licen[sc]e\b)(?:[\p{L}\p{N}]+ ){1,8}licen[sc]e\b"
    r"|spdx licen[sc]e identifier [\p{L}\p{N}]|(?:released|dedicated|placed) (?:in|into|to) the public domain\b|hereby granted\b)"
)
FAMILIES = ["text", *TEMPLATES, "unknown"]

#: Ordinary paragraphs used for training and, as many again, for the confidence an answer needs.
SAMPLE = 2_000
#: Share of ordinary paragraphs whose confidence a notice must exceed, and of a template's word runs it must hold.
CONFIDENCE_QUANTILE, TEMPLATE_SHARE = 0.999, 0.6
#: Paragraphs with these words may be notices and are not used as ordinary text in training.
NOTICE_WORDS = "licen[sc]e|copy of this software|redistribut|rights reserved|rechte vorbehalten|droits réservés|derechos reservados|public domain|hereby granted"
#: Most words between the first and the last line of a notice; no template has as many.
REACH = 40
_FEATURES = 1 << 14
#: SQL: a text cut at everything but letters and digits.
WORDS = r"split(lower(text), '[^\\p{L}\\p{N}]+')"


def runs(of: str, longest: int = 3) -> str:
    """SQL: all runs of one to ``longest`` words of the array ``of``."""
    parts = [f"if(size({of}) < {n}, array(), transform(sequence(1, size({of}) - {n - 1}), i -> array_join(slice({of}, i, {n}), ' ')))" for n in range(2, longest + 1)]
    return f"concat({', '.join([of, *parts])})"


def paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, text): the lines of every text that hold a word, numbered from 0."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", r"\n")).alias("paragraph", "text"))
    return lines.where(F.col("text").rlike(r"\p{L}"))


def train(lines: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier and the confidence that a notice needs, from at most twice ``SAMPLE`` rows of ``lines``."""
    spark = lines.sparkSession
    notices = []
    for label, templates in enumerate([*TEMPLATES.values(), OTHERS], 1):
        family = FAMILIES[label]
        notices += [(float(label), wording.format(name), 20.0) for name in SHORT_NAMES.get(family, []) for wording in WORDINGS]
        for template in templates:
            parts = template.split(" ")
            notices += [(float(label), " ".join(parts[i:j]), 20.0) for i, j in {(0, len(parts)), (0, max(4, len(parts) * 3 // 4)), (len(parts) // 4, len(parts))}]
    known = spark.createDataFrame(notices, "label double, text string, weight double")
    ordinary = store(
        lines.select("text").where(~F.lower("text").rlike(NOTICE_WORDS))
        .select("text", F.xxhash64("text").alias("draw")).orderBy("draw").limit(2 * SAMPLE)
        .select(F.lit(0.0).alias("label"), "text", F.lit(1.0).alias("weight"), (F.col("draw") % 2 == 0).alias("trains")),
        "ordinary-paragraphs")
    stages = [
        SQLTransformer(statement=f"SELECT *, {runs('words_')} AS runs_ FROM (SELECT *, filter({WORDS}, w -> w != '') AS words_ FROM __THIS__)"),
        HashingTF(inputCol="runs_", outputCol="features_", numFeatures=_FEATURES, binary=True),
        LogisticRegression(featuresCol="features_", labelCol="label", weightCol="weight", predictionCol="label_", probabilityCol="probability_", rawPredictionCol="raw_", family="multinomial", regParam=1e-4, maxIter=20),
    ]
    model = Pipeline(stages=stages).fit(known.union(ordinary.where("trains").drop("trains")))
    level = model.transform(ordinary.where("not trains")).agg(F.percentile(1 - vector_to_array("probability_")[0], F.lit(CONFIDENCE_QUANTILE))).first()[0]
    return model, max(0.5, level or 0.0)


def word_runs(template: str) -> list[str]:
    """The distinct runs of three words of a template, as they stand in the ``runs`` of a text."""
    tokens = "".join(c.lower() if c.isalnum() else " " for c in template).split()
    return sorted({" ".join(tokens[i : i + 3]) for i in range(len(tokens) - 2)})


def similarity(family: str, text_runs: Column) -> Column:
    """The largest share of the word runs of one of the family's templates that the text holds."""
    shares = []
    for own in map(word_runs, TEMPLATES[family]):
        shares.append(F.size(F.array_intersect(text_runs, F.array(*map(F.lit, own)))) / F.lit(float(len(own))))
    return F.greatest(*shares)


def grants_by_name(family: str) -> str:
    """A pattern of wordings that put something under a licence of the family by its short name."""
    name = NAMES[family]
    verbs = "licen[sc]ed|released|distributed|redistributed|published|available|provided|covered|governed"
    return rf"\b(?:(?:{verbs}) (?:under|by) (?:the |terms |of |an? )*+{name}\b|licen[sc]e {name}\b|{name}(?: v?[0-9]+| clause)* licen[sc]ed?\b)"


def signs() -> str:
    """A pattern that every text matches which holds enough of a template or grants a licence.

    Of each template it has as many words, longest first, as leave too few word runs without one of them.
    """
    words = {"license", "licence", "licensed", "licenced", "domain", "hereby", "cc", "apache", "bsd", "mpl", "[al]?gpl(?:v?[0-9])?"}
    for own in (word_runs(t) for templates in TEMPLATES.values() for t in templates):
        for word in sorted({w for run in own for w in run.split()}, key=lambda w: (-len(w), w)):
            if sum(words.isdisjoint(run.split()) for run in own) < TEMPLATE_SHARE * len(own):
                break
            words.add(word)
    return f"(?<![a-z0-9])(?:{'|'.join(sorted(words))})(?![a-z0-9])"


def worded(paragraphs: DataFrame) -> DataFrame:
    """The rows whose ``text`` is worded as a notice, with ``shares``, its similarity to each family.

    A grant by a family's short name counts as holding just enough of a template.
    """
    # generating a value keeps the optimizer from repeating its computation for each use
    words = paragraphs.where(F.lower("text").rlike(signs())).select("*", F.explode(F.array(F.expr(f"filter({WORDS}, w -> w != '')"))).alias("words_"))
    found = words.select("*", F.explode(F.array(F.expr(runs("words_")))).alias("runs_"), F.array_join("words_", " ").alias("joined_"))

    def share(family: str) -> Column:
        held = similarity(family, F.col("runs_"))
        return F.greatest(held, F.when(F.col("joined_").rlike(grants_by_name(family)), TEMPLATE_SHARE)) if family in NAMES else held

    found = found.select("*", F.explode(F.array(F.array(*map(share, TEMPLATES)))).alias("shares"))
    return found.where((F.array_max("shares") >= TEMPLATE_SHARE) | F.col("joined_").rlike(GRANT)).drop("words_", "runs_", "joined_")


def beginnings(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, paragraph, lines): each line with words, and the lines after it that a notice begun there can fill.

    These end before a line without words.  Texts that can't hold a notice are left out.
    """

    def length(counts: Column, i: Column) -> Column:
        def step(a: Column, n: Column) -> Column:
            ended = (a["words"] > REACH) | (n == 0)
            return F.struct((a["lines"] + F.when(ended, 0).otherwise(1)).alias("lines"), F.when(ended, REACH + 1).otherwise(a["words"] + n).alias("words"))

        return F.aggregate(F.slice(counts, i + 2, F.lit(REACH + 1)), F.struct(F.lit(1).alias("lines"), F.lit(0).alias("words")), step)["lines"]

    def starts(lines: Column) -> Column:
        counts = F.array(F.transform(lines, lambda line: F.regexp_count(line, F.lit(r"[\p{L}\p{N}]+"))))
        return F.flatten(F.transform(counts, lambda n: F.transform(lines, lambda _, i: F.struct(i.alias("paragraph"), F.slice(lines, i + 1, length(n, i)).alias("lines")))))

    texts = docs.where(F.lower("text").rlike(signs())).select("doc_id", F.monotonically_increasing_id().alias("text_id"), "text")
    # a lambda's argument is computed once, however often it is used
    begun = texts.select("doc_id", "text_id", F.explode(F.flatten(F.transform(F.array(F.split("text", r"\n")), starts))).alias("begun"))
    return begun.select("doc_id", "text_id", "begun.*").where(F.col("lines")[0].rlike(r"\p{L}"))


def apart(notices: DataFrame) -> DataFrame:
    """The notices of each text without those that overlap a better one."""
    rank = F.struct((-F.col("similarity")).alias("unlike"), (F.col("last") - F.col("paragraph")).alias("more"), "paragraph", "last", "family", "confidence", "similarity")
    ranked = notices.groupBy("text_id").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(rank)).alias("ranked"))

    def add(kept: Column, n: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["paragraph"] <= n["last"]) & (n["paragraph"] <= k["last"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(n)))

    return ranked.select("doc_id", F.explode(F.aggregate("ranked", F.slice("ranked", 1, 0), add)).alias("notice")).select("doc_id", "notice.*")


def find_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, family, confidence, similarity) for every licence notice; ``paragraph`` is its first line.

    Null, empty and wordless texts have no paragraphs and give no rows.
    """
    model, level = train(paragraphs(docs))
    # what the longest run from a line doesn't hold, no shorter one does
    longest = store(worded(beginnings(docs).withColumn("text", F.array_join("lines", " "))).drop("text", "shares"), "notice-beginnings")
    cut = F.transform(F.sequence(F.lit(1), F.size("lines")), lambda n: F.array_join(F.slice("lines", 1, n), " "))
    every = longest.select("doc_id", "text_id", "paragraph", F.posexplode(cut).alias("more", "text")).withColumn("last", F.col("paragraph") + F.col("more"))
    notices = named(store(worded(every), "worded-paragraphs"), model, level)
    return apart(notices).select("doc_id", "paragraph", "family", "confidence", "similarity")


def named(likely: DataFrame, model: PipelineModel, level: float) -> DataFrame:
    """The rows of ``worded`` that the classifier takes for notices, with ``family``, ``confidence`` and ``similarity``."""
    scored = model.transform(likely).select(*likely.columns, F.explode(F.array(vector_to_array("probability_"))).alias("p"))
    held = [F.when(F.col("shares")[i] >= TEMPLATE_SHARE, F.struct(F.col("p")[i + 1].alias("p"), F.lit(f).alias("family"), F.col("shares")[i].alias("similarity"))) for i, f in enumerate(TEMPLATES)]
    none = F.struct(F.lit(0.0).alias("p"), F.lit("unknown").alias("family"), F.array_max("shares").alias("similarity"))
    notices = scored.withColumns({"confidence": 1 - F.col("p")[0], "best": F.coalesce(F.array_max(F.array(*held)), none)}).where(F.col("confidence") >= level)
    return notices.select(*likely.columns, "best.family", "confidence", "best.similarity")
