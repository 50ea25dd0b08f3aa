"""License notices in documents, found by voting of word shingles along diagonals.

Templates are known phrases with a label. Every run of three words of a document that also stands in a template is
joined to its positions there. Shingles of one copy of the phrase lie on one diagonal: the document position less
the template position. Neighbouring diagonals that continue each other (words put in or left out) are merged,
and the span they make is verified: the share of the template's shingles that it holds, each once. Licenses share most of
their wording, so the words that tell one from its variants, name and version, must all be there (``needs``).

``exact`` templates count only where all their words stand consecutively. Words are runs of letters and digits, with
A-Z in lower case. Null and empty texts have no words and no labels. Repeated documents each get their row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creatorlens.llm.scratch import written
from creatorlens.llm.shingle_runs import find_runs
from creatorlens.llm.words import KeySet, WordHashes, plain_words, shingle_hashes

SHINGLE = 3
#: Words that may be missing or put in between two parts of one notice.
DRIFT = 3
#: The least share of a template's shingles for a notice.
COVERAGE = 0.6


class Template(NamedTuple):
    label: str
    text: str
    exact: bool = False
    #: Phrases of the text, of three words at least, that a notice must hold as they are.
    needs: tuple[str, ...] = ()


def _gnu() -> list[Template]:
    names = [("gpl", "", "2"), ("gpl", "", "3"), ("lgpl", "Library ", "2"), ("lgpl", "Lesser ", "2.1"), ("lgpl", "Lesser ", "3"), ("agpl", "Affero ", "3")]
    templates = []
    for short, kind, version in names:
        name, label = f"GNU {kind}General Public License", f"{short}-{version}"
        for named in (f"{name}, version {version}", f"{name} v{version}", f"{name} ({short}), version {version}", f"{name} ({short}) v{version}"):
            templates.append(Template(label, f"This work is licensed under the {named}.", needs=(named,)))
        templates.append(Template(label, f"licensed under version {version} of the {name}", needs=(f"version {version} of the {name}",)))
        published = f"under the terms of the {name} as published by the Free Software Foundation, either version {version} of the License"
        templates.append(Template(label, published, needs=(name, f"version {version} of")))
    return templates


def _creative_commons() -> list[Template]:
    kinds = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives", "by-nc": "Attribution-NonCommercial"}
    kinds |= {"by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
    templates = []
    for kind, name in kinds.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            long, short = f"Creative Commons {name} {version}", f"CC {kind} {version}"
            templates.append(Template(f"cc-{kind}", f"licensed under a {long} {scope} License", needs=(long,)))
            templates.append(Template(f"cc-{kind}", f"Licensed under {short}.", needs=(short,)))
        templates.append(Template(f"cc-{kind}", f"licensed under a Creative Commons {name} License", needs=(f"Commons {name} License",)))
    return templates


TEMPLATES = [
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
    Template("mit", "Released under the MIT License.", needs=("the MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        needs=("any person obtaining",),
    ),
    Template("boost-1", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software", needs=("person or organization",)),
    Template("apache-2", "Licensed under the Apache License, Version 2.0.", needs=("Apache License, Version 2",)),
    Template("apache-2", "Licensed under the Apache License 2.0.", needs=("Apache License 2",)),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    Template("bsd", "under the BSD License", needs=("under the BSD License",)),
    Template("isc", "under the ISC License", needs=("under the ISC License",)),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that",
        needs=("granted, provided that",),
    ),
    Template("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable"),
    Template("unlicense", "This is free and unencumbered software released into the public domain"),
    Template("cc0", "has waived all copyright and related or neighboring rights to"),
    Template("cc0", "CC0 1.0 Universal", needs=("CC0 1.0 Universal",)),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", needs=("Mozilla Public License, v. 2",)),
    Template("mpl-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", needs=("Mozilla Public License Version 1.1",)),
    Template("epl-2", "made available under the terms of the Eclipse Public License 2.0", needs=("Eclipse Public License 2",)),
    Template("epl-1", "made available under the terms of the Eclipse Public License v1.0", needs=("Eclipse Public License v1",)),
    Template("all-rights-reserved", "All rights reserved."),
    *_gnu(),
    *_creative_commons(),
]


def license_notices(
    docs: DataFrame, templates: list[Template] = TEMPLATES, doc_id: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """All documents (``key``, ``doc_id``, ``n_words``) and their notices (``key``, ``label``, ``exact``, ``start``, ``end``, ``score``).

    Templates need three words at least.
    """
    spark, hashes, positions = docs.sparkSession, WordHashes(), []
    for number, template in enumerate(templates):
        shingles = shingle_hashes(hashes.of(plain_words(template.text)), SHINGLE).view(np.int64).tolist()
        if not shingles:
            raise ValueError(f"a template needs {SHINGLE} words: {template.text!r}")
        needed = {s for phrase in template.needs for s in shingle_hashes(hashes.of(plain_words(phrase)), SHINGLE).view(np.int64).tolist()}
        needed = {at for at, shingle in enumerate(shingles) if shingle in needed}
        of_all = (number, len(shingles), len(needed), template.label, template.exact)
        positions += [(shingle, at, at in needed, *of_all) for at, shingle in enumerate(shingles)]
    known = spark.createDataFrame(
        positions, "shingle long, at int, needed boolean, template int, size int, needs int, label string, exact boolean"
    )
    found = written(find_runs(docs, KeySet(known, "shingle"), {SHINGLE: 1}, doc_id, text))

    votes = (
        found.select("key", F.explode("runs").alias("run"))
        .select("key", "run.start", F.posexplode("run.shingles").alias("i", "shingle"))
        .join(F.broadcast(known), "shingle")  # the templates, a list given by the caller
        .select("key", "template", "label", "exact", "size", "needs", "at", "needed", (F.col("start") + F.col("i")).alias("position"))
        .distinct()  # repeated documents vote once
    )
    of_one = ["key", "template", "label", "exact", "size", "needs"]
    diagonals = votes.groupBy(*of_one, (F.col("position") - F.col("at")).alias("diagonal")).agg(
        F.min("position").alias("start"), F.max("position").alias("last"), F.collect_set("at").alias("ats"),
        F.collect_set(F.when(F.col("needed"), F.col("at"))).alias("held"),
    )
    order = Window.partitionBy("key", "template").orderBy("start", "diagonal")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    continues = (
        ~F.col("exact")
        & (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) <= DRIFT)
        & (F.col("start") <= F.max("last").over(earlier) + SHINGLE + DRIFT)
    )
    spans = (
        diagonals.withColumn("new", F.when(continues, 0).otherwise(1))
        .withColumn("span", F.sum("new").over(order))
        .groupBy(*of_one, "span")
        .agg(
            F.min("start").alias("start"),
            (F.max("last") + SHINGLE).alias("end"),
            F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("matched"),
            F.size(F.array_distinct(F.flatten(F.collect_list("held")))).alias("held"),
        )
        .withColumn("score", F.col("matched") / F.col("size"))
    )
    notices = spans.where(F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(COVERAGE)).where(F.col("held") == F.col("needs"))
    best = F.max("score").over(Window.partitionBy("key", "start", "exact"))  # versions of a license share their first words
    notices = notices.withColumn("best", best).where(F.col("exact") | (F.col("score") == F.col("best")))
    return found.select("key", "doc_id", "n_words"), notices.select("key", "label", "exact", "start", "end", "score")
