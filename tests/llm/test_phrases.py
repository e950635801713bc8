"""Phrase mining against a plain count of all phrases.  Texts are made up."""

import random
import re
from collections import Counter

from catalink.llm import phrases


def plain_collocations(rows, least, top, covered):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = []
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        longer = [
            f for (other, *more), f in counts.items()
            if other == lang and len(more) == 3 > len(words) and f >= least and words in (more[:2], more[1:])
        ]
        if any(100 * f >= covered * a for f in longer):
            continue
        cuts = [
            (1000000 * a * a // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))
        ]
        score, k = min(cuts)
        out.append((lang, " ".join(words), a, counts[(lang, *words[:k])], counts[(lang, *words[k:])], totals[lang], score))
    found = []
    for lang in totals:
        own = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        found += [(r[0], i + 1, *r[1:]) for i, r in enumerate(own[:top])]
    return sorted(found)


def mined(spark, rows, **settings):
    table = spark.createDataFrame(
        [(i, t, lang, i, 0) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, n long, rank int"
    )
    return sorted(map(tuple, phrases.collocations(table, **settings).collect()))


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "_WORDS", 50)  # windows reach over the words counted at once
    rng = random.Random(3)
    words = ["New", "york", "CITY", "été", "\x01", "a\x01", "a", "b", "of", "the", "naïve", "日本", "İ"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " ! "]
    rows = [
        (rng.choice(["en", "en", "de", None, ""]),
         "".join(rng.choice(words[: rng.randint(2, 13)]) + rng.choice(ends) for _ in range(rng.randint(0, 60))))
        for _ in range(150)
    ]
    rows += [("en", None), ("en", ""), ("fr", " .\n"), ("en", "new york city hall"), *[("en", "the end of the line")] * 30]
    for settings in ({"least": 10, "top": 2000, "covered": 50}, {"least": 3, "top": 5, "covered": 90}):
        want = plain_collocations(rows, **settings)
        assert want and mined(spark, rows, **settings) == want


def test_a_text_of_one_phrase_and_an_empty_table(spark):
    # One long text, and one phrase that holds all windows of its language.
    rows = [("en", "ping pong " * 30_000)]
    assert mined(spark, rows) == plain_collocations(rows, 10, 2000, 50)
    assert mined(spark, []) == []
