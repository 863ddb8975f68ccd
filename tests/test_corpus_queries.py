"""Topics, likely misspellings, set phrases and phrase searches against plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from molino.operators import phrases, recurring
from molino.operators.phrases import PhraseIndex
from molino.operators.recurring import longest_recurring
from molino.operators.spelling import likely_misspellings

LINES = "file_path string, line_no bigint, value string"


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_misspellings_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    words = {"".join(draw.choice("abñ") for _ in range(draw.randrange(4, 7))) for _ in range(250)} | {"camion", "camión", "𝒳bcd", "abcd"}
    for length in (19, 20, 21, 22, 23, 5000):  # long words, each with changed, longer and shorter ones
        word = "".join(draw.choice("abñ") for _ in range(length))
        for at in (0, length // 2 - 1, length // 2, length - 1):
            words |= {word, word[:at] + "x" + word[at + 1 :], word[:at] + "y" + word[at:], word[:at] + word[at + 1 :]}
    counts = {word: draw.choice((1, 2, 9, 10, 20, 100, 100)) for word in words}
    expected = {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if m >= 10 * n and one_apart(word, other)]
        if near:
            expected[word] = (n, min(near)[1], -min(near)[0])
    found = likely_misspellings(spark.createDataFrame(list(counts.items()), "word string, count bigint")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected and len(found) == len(expected) > 20


def tokens(text: str | None) -> list[str]:
    return re.sub(r"[^a-z0-9_ \t\n\x0b\f\r]", "", (text or "").lower()).split()


def set_phrases(lines, least_count=5):
    """All recurring sequences by plain counting, one length after the other, without those in a longer one."""
    found, length = {}, 3
    while counts := Counter(tuple(words[i : i + length]) for words in lines for i in range(len(words) - length + 1)):
        recurring = {s: n for s, n in counts.items() if n >= least_count}
        if not recurring:
            break
        for s in recurring:
            found.pop(s[1:], None), found.pop(s[:-1], None)
        found |= recurring
        length += 1
    return {(" ".join(s), len(s), n) for s, n in found.items()}


def test_set_phrases_equal_a_plain_count(spark):
    draw = random.Random(8)
    lines = [[draw.choice("abcdefgh") for _ in range(draw.randrange(30))] for _ in range(300)]
    passage = [draw.choice("klmnop") for _ in range(150)]
    for i in range(7):  # a long passage in different surroundings, cut at different places
        lines.append([draw.choice("abc"), *passage[i * 3 :], draw.choice("abc")])
    lines += [["ja"] * 60, ["x", "y"] * 20, [], None] + [["one", "line", "copied", "often"]] * 40
    rows = spark.createDataFrame([(words,) for words in lines], "words array<string>")
    found = [tuple(r) for r in longest_recurring(rows).collect()]
    assert set(found) == set_phrases([words or [] for words in lines]) and len(found) == len(set(found)) > 100


def test_set_phrases_in_many_blocks_and_parts(spark, monkeypatch):
    monkeypatch.setattr(recurring, "BLOCK_PLACES", 200)
    monkeypatch.setattr(recurring, "PART_PLACES", 500)
    draw = random.Random(5)
    lines = [[draw.choice("abcdef") for _ in range(draw.randrange(25))] for _ in range(250)] + [["one", "line", "copied", "often"]] * 300
    found = [tuple(r) for r in longest_recurring(spark.createDataFrame([(words,) for words in lines], "words array<string>")).collect()]
    assert set(found) == set_phrases(lines) and len(found) == len(set(found)) > 50


def test_sequences_are_counted_without_a_row_for_each_place(spark):
    """Such rows would take many times the room of the text in a shuffle."""
    weight = F.lit(1).cast("bigint").alias("weight")
    words = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda i: F.xxhash64("id", i).cast("string"))
    pieces = spark.range(4000).select(F.array_join(words, "\x1f").alias("words"), weight)
    copies = spark.range(0, 4000, 1, 1).select(F.lit("one\x1fline\x1fcopied\x1foften").alias("words"), weight)
    blocks = recurring._in_blocks(pieces.union(copies), lengths=1)
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda n, count: n + count)
    rows, names, places = recurring._sequences(blocks, 3, 3, parts=4).agg(F.count("*"), F.sum(F.size("names")), F.sum(total)).first()
    assert rows < 200 and 40_000 < names < 40_100 and places == 48_000


def hits(lines, phrases):
    for phrase in phrases:
        wanted = tokens(phrase)
        for path, number, value in lines:
            words = tokens(value)
            for i in range(len(words)):
                if wanted and words[i : i + len(wanted)] == wanted:
                    yield phrase, path, number, i + 1, " ".join(words[max(0, i - 5) : i]), " ".join(words[i + len(wanted) :][:5])


def test_phrase_search_equals_a_scan(spark, scratch_dir):
    draw = random.Random(6)
    lines = [("/a" if i % 3 else "/b", i, " ".join(draw.choice(("de", "La", "¡que!", "sí", "ñ")) for _ in range(draw.randrange(25)))) for i in range(200)]
    lines += [("/c", 1, None), ("/c", 2, ""), ("/c", 3, "de de de de")]
    asked = ["de la", "De la de", "de de", "que", "¡!", "not there", "sí"]
    index = PhraseIndex(spark, os.path.join(scratch_dir, "phrases"))
    index.write(spark.createDataFrame(lines, LINES))
    assert Counter(map(tuple, index.search(asked).collect())) == Counter(hits(lines, asked))


def test_a_larger_phrase_index_has_more_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(phrases, "FILE_POSITIONS", 100)
    root = os.path.join(scratch_dir, "many_files")
    PhraseIndex(spark, root).write(spark.createDataFrame([("/a", i, "uno dos tres") for i in range(1000)], LINES))
    files = spark.read.parquet(f"{root}/postings").groupBy("_metadata.file_path").count().collect()
    assert len(files) > 20 and max(row["count"] for row in files) < 400
