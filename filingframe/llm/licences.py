"""Licence statements and notices in texts, found through a positional index of rare words.

A statement is a short phrase that must stand word for word. A notice is a longer text that may have
been reworded. Document frequencies over the whole corpus tell which of its words are rare. Of these
words a text looks up the rarest that it holds; every occurrence tells where the notice would begin,
and the other rare words must stand near their places relative to that. The share of their weight
that does is the likeness. At last the notice's key phrases are verified word by word. All of it is
column expressions.

Words are runs of digits, letters a-z (A-Z in lower case) and characters beyond ASCII. A null
text has no words. Rows are scanned one by one, so repeated rows and ties change nothing, and an
empty table gives an empty result. Columns named ``n_words``, ``licences`` or ``base`` are replaced.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-/:-@\[-`{-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ANCHORS = 3  # words that tell where a template begins
INDEXED = 20  # rare words of a notice that are compared
SLACK = 8  # words by which a rare word may be off its place
LEAST_LIKENESS = 0.5
FOUND = "array<struct<label: string, places: array<bigint>, likeness: double>>"


@dataclass(frozen=True)
class Template:
    """A text that stands for a licence: a statement, or with key phrases a notice."""

    label: str
    phrase: str
    keys: tuple[str, ...] = ()

    @property
    def words(self) -> list[str]:
        return self.phrase.split()


# Customary licence statements and the labels they stand for.
STATEMENTS = (
    Template("mit", "mit license"),
    Template("apache-2", "apache license version 2"),
    Template("apache-2", "spdx license identifier apache 2 0"),
    Template("gpl", "gnu general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("mpl-2", "mozilla public license version 2"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-nc", "creative commons attribution noncommercial"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc0", "cc0 1 0 universal"),
    Template("reserved", "all rights reserved"),
)

# Customary licence notices, with the phrases that none of them can do without.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
             "documentation files the software to deal in the software without restriction including without limitation the "
             "rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
             ("permission is hereby granted",)),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
             "the following conditions are met redistributions of source code must retain the above copyright notice this list "
             "of conditions and the following disclaimer", ("source and binary",)),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
             "granted provided that the above copyright notice and this permission notice appear in all copies",
             ("with or without fee",)),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in "
             "compliance with the license you may obtain a copy of the license at", ("apache license",)),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
             "public license as published by the free software foundation either version 3 of the license or at your option any "
             "later version", ("general public license",)),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was "
             "not distributed with this file you can obtain one at", ("mozilla public license",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain anyone is free to copy modify "
             "publish use compile sell or distribute this software", ("public domain",)),
)
TEMPLATES = STATEMENTS + NOTICES


def word_frequencies(df: DataFrame, templates: Sequence[Template], text: str = "text") -> tuple[int, dict[str, int]]:
    """The number of rows, and in how many of them each word of the templates occurs."""
    known = sorted({w for t in templates for w in t.words})
    words = F.split(F.lower(F.col(text)), SEPARATORS)
    held = F.coalesce(F.array_intersect(F.array(*map(F.lit, known)), words), F.array().cast("array<string>"))
    found = df.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("word"))  # the empty word counts the rows
    count = {r.word: r["count"] for r in found.groupBy("word").count().collect()}  # at most the known words
    return count.pop("", 0), count


def _statement(template: Template, frequency: dict[str, int]) -> str:
    """SQL for where the statement begins in the array ``words``, from 0."""
    words = template.words
    rare = sorted(range(len(words)), key=lambda i: (frequency.get(words[i], 0), -len(words[i]), i))[:ANCHORS]
    first = rare[0]
    begins = f"p - {first}"
    aligned = [f"get(w, {begins} + {i}) = '{words[i]}'" for i in rare[1:]]
    phrase = ", ".join(f"'{w}'" for w in words)
    verified = f"slice(w, {begins} + 1, {len(words)}) = array({phrase})"
    found = f"filter(transform(w, (x, i) -> if(x = '{words[first]}', i, -1)), p -> {' and '.join([f'p >= {first}', *aligned, verified])})"
    # one pass over an array with a single element binds the words to a name
    places = (f"if(array_contains(words, '{words[first]}'), transform(transform(array(words), w -> {found})[0], "
              f"p -> cast({begins} as bigint)), cast(array() as array<bigint>))")
    return f"named_struct('label', '{template.label}', 'places', {places}, 'likeness', 1D)"


def _notice(template: Template, rows: int, frequency: dict[str, int]) -> str:
    """SQL for where the notice begins in ``words``, and the highest likeness."""
    words, often = template.words, Counter(template.words)
    weight = {w: math.log((rows + 2) / (frequency.get(w, 0) + 1)) for w in words if often[w] == 1}
    rare = sorted(weight, key=lambda w: (-weight[w], words.index(w)))[:INDEXED]
    total = sum(weight[w] for w in rare)
    index = ", ".join(f"named_struct('word', '{w}', 'at', {words.index(w)}, 'share', {weight[w] / total!r}D)" for w in rare)
    share = lambda entries, value: f"aggregate({entries}, 0D, (sum, e) -> sum + {value})"
    # the text's rarest words of the notice, and every beginning that they suggest
    own = f"filter(array({index}), e -> array_contains(rare_words, e.word))"
    begins = (f"array_distinct(flatten(transform(slice(own, 1, {ANCHORS}), e -> "
              "transform(filter(transform(words, (x, i) -> if(x = e.word, i, -1)), i -> i >= 0), i -> i - e.at))))")
    near = f"slice(words, greatest(b + e.at - {SLACK}, 0) + 1, {SLACK} + 1 + least(b + e.at, {SLACK}))"
    likeness = share("own", f"if(b + e.at + {SLACK} >= 0 and array_contains({near}, e.word), e.share, 0D)")
    whole = f"concat(' ', array_join(slice(words, greatest(b - {SLACK}, 0) + 1, {len(words) + 2 * SLACK}), ' '), ' ')"
    verified = " and ".join(f"contains({whole}, ' {key} ')" for key in template.keys)
    judged = f"transform({begins}, b -> named_struct('at', greatest(b, 0), 'likeness', {likeness}))"
    good = f"filter({judged}, f -> f.likeness >= {LEAST_LIKENESS} and exists(array(f.at), b -> {verified}))"
    # beginnings within one notice's length are one find
    apart = (f"aggregate(array_sort(transform(good, f -> cast(f.at as bigint))), cast(array() as array<bigint>), (kept, p) -> "
             f"if(size(kept) = 0 or p - element_at(kept, -1) >= {len(words) // 2}, concat(kept, array(p)), kept))")
    result = f"named_struct('label', '{template.label}', 'places', {apart}, 'likeness', least(array_max(good.likeness), 1D))"
    bound = f"transform(array({good}), good -> {result})[0]"
    enough = f"{share('own', 'e.share')} >= {LEAST_LIKENESS}"
    return f"transform(array({own}), own -> if({enough}, {bound}, null))[0]"


def find_licences(df: DataFrame, templates: Sequence[Template] = TEMPLATES, base: Sequence[Template] = (),
                  text: str = "text") -> DataFrame:
    """Adds ``n_words``, ``licences`` and ``base``: structs of a label, the places where it stands and its likeness.

    ``base`` holds templates of the caller's own, which are found in the same way. The likeness of a
    statement is 1, that of a notice the weighted share of its rare words that stand in place.
    """
    every = [*base, *templates]
    rows, frequency = word_frequencies(df, every, text)
    known = ", ".join(f"'{w}'" for w in sorted({w for t in every if t.keys for w in t.words}))
    content = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    row = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in ("n_words", "licences", "base")]).alias("row"),
                    F.array_remove(F.split(content, SEPARATORS), "").alias("words"))
    row = row.withColumn("rare_words", F.expr(f"array_intersect(array({known}), words)" if known else "cast(array() as array<string>)"))

    def found(chosen: Sequence[Template]) -> Column:
        each = [_notice(t, rows, frequency) if t.keys else _statement(t, frequency) for t in chosen]
        return F.expr(f"filter(cast(array({', '.join(each)}) as {FOUND}), x -> size(x.places) > 0)")

    return row.select("row.*", F.size("words").cast("bigint").alias("n_words"), found(templates).alias("licences"),
                      found(base).alias("base"))
