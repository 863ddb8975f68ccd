"""Finding licence phrases and notices by the positions of their rarest words.

Of the licence words in a document, those that are rarest in the corpus are
looked up in an index of the templates.  Where such a word stands, its place in
the template tells where the template would begin.  Templates that several rare
words agree on are compared there word by word, give or take a few inserted or
missing words, and need the phrase that tells them from others.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molino.llm.words import NOT_ALPHANUMERIC, WordHasher, by_size


@dataclass(frozen=True)
class Template:
    """A text to look for; ``phrase`` must stand in it word for word, of the rest ``LEAST_SHARE`` must."""

    label: str
    text: str
    phrase: str


#: Phrases that name a licence.
PHRASES = (
    Template("mit", "mit license", "mit license"),
    Template("apache", "apache license", "apache license"),
    Template("gpl", "general public license", "general public license"),
)
#: Notices that licences ask to be put into files, and the phrase that tells each from others.
NOTICES = (
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        "permission is hereby granted free of charge",
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses",
        "except in compliance with the license",
    ),
    Template(
        "gpl",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
        "gnu general public license",
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "for any purpose with or without fee",
    ),
    Template(
        "gpl-2",
        "free software foundation either version 2 of the license or at your option any later version",
        "version 2 of the license",
    ),
    Template(
        "gpl-3",
        "free software foundation either version 3 of the license or at your option any later version",
        "version 3 of the license",
    ),
    Template("gpl-2", "gnu general public license version 2", "general public license version 2"),
    Template("gpl-3", "gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Template("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template(
        "bsd-3",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
        "may be used to endorse or promote products derived from this software",
    ),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
)
#: Share of a notice's words that must stand in their places.
LEAST_SHARE = 0.7
#: So many of a document's rarest words of a notice are looked up, and so many must agree on a place.
RARE_WORDS, AGREEING = 5, 2
#: Words of a notice may stand this far from their places, nearest first.
SHIFTS = np.array([0, -1, 1, -2, 2])
#: Places compared at once.
PLACES = 4096


def license_scan(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """``doc_id``, ``n_words``, ``places`` for each row of ``docs``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  ``places`` holds
    a struct (``label``, ``is_phrase``, ``start``, ``share``) for each place
    where a phrase or notice stands: its first word, counted from 0, and the
    share of its words found there.  Of notices with one label and template
    that overlap, the fullest counts.  Words are runs of letters and digits,
    A-Z lower-cased.  Whole texts are searched; a null or empty one has no
    words and no places.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hasher = WordHasher(NOT_ALPHANUMERIC)
    templates = [*phrases, *notices]
    words = [next(hasher.documents(pa.array([t.text]))) for t in templates]
    vocabulary = np.unique(np.concatenate(words))

    def known_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(len(vocabulary), np.int64), 0
        for batch in by_size(batches):
            for found in hasher.documents(batch["text"]):
                at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                seen[np.unique(at[vocabulary[at] == found])] += 1
                total += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(np.arange(-1, len(vocabulary))), "texts": pa.array(np.append(total, seen))})

    # one number per word of the templates, whatever the size of the corpus
    counts = texts.select("text").mapInArrow(known_words, "word bigint, texts bigint").groupBy("word").agg(F.sum("texts"))
    frequency = defaultdict(int, {row[0]: row[1] for row in counts.collect()})
    index = [np.searchsorted(vocabulary, own) for own in words]
    by_rarity = [sorted(range(len(own)), key=lambda i: (frequency[int(own[i])], i)) for own in index]
    needed, required = [], np.zeros((len(templates), len(vocabulary)), bool)
    for t, own in enumerate(words):
        phrase = next(hasher.documents(pa.array([templates[t].phrase])))
        at = next(i for i in range(len(own)) if np.array_equal(own[i : i + len(phrase)], phrase))
        needed.append(slice(at, at + len(phrase)))
        required[t, index[t][needed[t]]] = True

    def agreed_places(t: int, known: np.ndarray, present: np.ndarray) -> np.ndarray:
        """Where template ``t`` would begin by the rarest of its words that the document has."""
        looked_up, agreeing, reach = (1, 1, 0) if t < len(phrases) else (RARE_WORDS, AGREEING, SHIFTS.max())
        rare = [i for i in by_rarity[t] if present[index[t][i]]][:looked_up]
        starts = [np.flatnonzero(known == index[t][i]) - i for i in rare]
        every = np.unique(np.concatenate(starts))
        votes = sum((np.searchsorted(s, every + reach, "right") > np.searchsorted(s, every - reach)).astype(int) for s in starts)
        return every[votes >= agreeing]

    def places(found: np.ndarray) -> list[dict]:
        known = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
        known[vocabulary[known] != found] = -1
        present = np.zeros(len(vocabulary) + 1, bool)
        present[known] = True
        result = []
        for t in np.flatnonzero(~(required & ~present[:-1]).any(axis=1)).tolist():
            own, exact = index[t], t < len(phrases)
            shifts = SHIFTS[:1] if exact else SHIFTS
            margin = len(own) + SHIFTS.max()
            padded = np.pad(known, margin, constant_values=-1)
            every, last = agreed_places(t, known, present), None
            for at in range(0, len(every), PLACES):
                starts = every[at : at + PLACES]
                equal = padded[starts + margin + np.arange(len(own))[:, None] + shifts[:, None, None]] == own[:, None]
                share = equal.any(axis=0).mean(axis=0)
                for i in np.flatnonzero(equal[:, needed[t]].all(axis=1).any(axis=0) & (share >= LEAST_SHARE)).tolist():
                    first = int(equal[:, :, i].any(axis=0).argmax())
                    start = max(0, int(starts[i] + shifts[equal[:, first, i].argmax()]))
                    place = {"label": templates[t].label, "is_phrase": exact, "start": start, "share": float(share[i])}
                    if exact or last is None or start >= last["start"] + len(own) // 2:
                        result.append(place)
                        last = place
                    elif place["share"] > last["share"]:
                        last.update(place)
        return sorted(result, key=lambda place: place["start"])

    struct = pa.struct({"label": pa.string(), "is_phrase": pa.bool_(), "start": pa.int64(), "share": pa.float64()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches):
            sizes, found = [], []
            for text in hasher.documents(batch["text"]):
                sizes.append(len(text))
                found.append(places(text))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(struct))], names=["doc_id", "n_words", "places"]
            )

    return texts.mapInArrow(
        scan, "doc_id bigint, n_words bigint, places array<struct<label:string,is_phrase:boolean,start:bigint,share:double>>"
    )
