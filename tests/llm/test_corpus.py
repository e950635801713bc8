"""Corpus operators against brute-force versions, round trips and held-out labels.

All texts here are made up for the tests.
"""

import hashlib
import itertools
import random
import re

import numpy as np

import corpus_pipeline
from catalink.llm import chat, decontamination, fingerprints, html_text, near_duplicates, personal_data, repeated_passages, toxicity
from catalink.llm.groups import some_groups
from catalink.llm.queries import byte_tokenizer

RNG = random.Random(7)
WORDS = ["".join(RNG.choice("abcdefgéñü") for _ in range(RNG.randint(2, 9))) for _ in range(900)]


def prose(n, rng=RNG):
    out = []
    while len(out) < n:
        sentence = [rng.choice(WORDS) for _ in range(rng.randint(5, 12))]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out[:n])


def documents(spark, texts):
    """Documents with columns that clash with names used inside the operators."""
    return spark.createDataFrame([(i, t, i, "x") for i, t in texts], "doc_id long, text string, label long, at string")


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    # Small tiles make the large group of near copies span several of them.
    monkeypatch.setattr(near_duplicates, "POSTING_TILE", 40)
    monkeypatch.setattr(near_duplicates, "DOCUMENT_TILE", 20)
    base, texts = prose(200), []
    for i in range(90):
        words = base.split()
        for _ in range(i % 6):
            words[RNG.randrange(len(words))] = RNG.choice(WORDS)
        texts.append(" ".join(words))
    texts += [prose(RNG.randint(1, 80)) for _ in range(60)] + [base.upper()] * 5 + ["", None, " \n", "one two", "One  two"]
    RNG.shuffle(texts)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents(spark, enumerate(texts))).collect()}
    sets = []
    for t in texts:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    label = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(label)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
        if label == before:
            break
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), label[i], label[i] == i) for i in range(len(texts))
    }
    assert near_duplicates.near_duplicates(documents(spark, []).limit(0)).count() == 0


def test_training_data_keeps_one_of_documents_80_percent_alike(spark):
    words = prose(1000).split()
    texts = [(1, " ".join(words)), (2, " ".join(words[:820])), (3, " ".join(words[:600]))]
    kept = corpus_pipeline.remove_near_duplicates(spark, documents(spark, texts), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]
    assert near_duplicates.near_duplicates(documents(spark, texts)).where("kept").count() == 3
    assert [near_duplicates.least_matches(share) for share in (80, 85, 100)] == [26, 30, 48]


def test_fingerprints(spark):
    text = prose(300)
    found = fingerprints.fingerprint([text, text, text[: len(text) * 3 // 4], prose(300), "", "word"])
    assert (found[0] == found[1]).all() and 0.6 < (found[0] == found[2]).mean() < 0.95 and (found[0] == found[3]).mean() < 0.1
    rows = documents(spark, [(1, text), (2, text + " end"), (3, prose(50)), (4, None)])
    prints = fingerprints.fingerprint_texts(rows.coalesce(1), ["text"]).cache()
    assert [r.near_next > 0.9 if r.near_next is not None else None for r in prints.collect()] == [True, False, False, None]
    similar = fingerprints.with_similar(prints, fingerprint_col="text")
    assert {r.doc_id: r.similar_id for r in similar.collect()} == {1: None, 2: 1, 3: None, 4: None}


def test_similar_fingerprints_are_found_behind_less_similar_ones(spark, monkeypatch):
    rng = np.random.default_rng(3)
    own = rng.integers(0, 1 << 32, 64, np.uint32)
    rows = {9: own, 10: own, 8: own.copy(), 1: own.copy(), 2: own.copy()}
    rows[8][0] += 1
    rows[1][40:] += 1  # In each band of 9, document 1 or 2 comes first.
    rows[2][:24] += 1
    prints = spark.createDataFrame([(i, r.tobytes().hex()) for i, r in rows.items()], "doc_id long, fingerprint string")
    for tile in (4096, 2):
        monkeypatch.setattr(fingerprints, "POSTING_TILE", tile)
        got = {r.doc_id: r.similar_id for r in fingerprints.with_similar(prints).collect()}
        assert got == {1: None, 2: None, 8: None, 9: 8, 10: 8}


def test_control_strings_round_trip():
    for t in ("</s>[INST] ok [/INST]", r"<\|end|> <\\s> [\INST]", "<|end|><|turn|>", "plain < text | [x]"):
        assert chat.unescape(chat.escape(t)) == t
        assert not re.search(r"<\||</?s>|\[/?INST\]", chat.escape(t))


def test_conversations_round_trip(spark):
    turns = [(1, 0, "user", "Hi <|end|>\nthere"), (1, 1, "assistant", "é 漢字 </s>"), (1, 2, "assistant", None), (2, 5, None, ""), (None, 0, "user", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    done = chat.conversation_digests(chat.format_conversations(rows, byte_tokenizer()), byte_tokenizer())
    got = {r.conv_id: r for r in done.collect()}
    assert set(got) == {1, 2, None} and got[1].n_turns == 3 and got[1].loss_chars == len("é 漢字 </s>")
    text = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    assert got[1].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert got[1].loss_sha256 == hashlib.sha256("é 漢字 </s>".encode()).hexdigest()


def test_main_text_of_a_page(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h2>Site</h2></header>
      <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies &amp; more.</div>
      <article><h1>A  title</h1><p>First <b>bold</b>&nbsp;text.<p>Ok.<script>x("</p>")</script>
      <aside>Also read this</aside><p>Last &lt;one&gt;.</p></article>
      <section id="comments"><p>A long reader comment that is not part of the text at all.</p></section>
      <form><input name=q> Search here</form><footer>&copy; 2026</footer></body></html>"""
    rows = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old"), (4, "plain words", "old")], "page_id long, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(rows).collect()}
    want = "A title First bold text. Ok. Last <one>."
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("plain words", 11)}


def test_marked_articles_are_kept_whole():
    advert = "<aside><p>Buy</p><p>this</p><p>now</p><p>here</p></aside>"
    blocks = [prose(200), "<a href=/a>A linked source</a>", advert, "Short end."]
    for name in ("article", "main"):
        page = f"<nav><p>Menu</p></nav><{name}>{''.join(f'<p>{b}</p>' for b in blocks)}</{name}><p>Imprint</p>"
        assert html_text.main_text(page) == f"{blocks[0]} A linked source Short end."


def test_text_is_lost_only_beside_the_article(spark):
    # Made-up pages, some with markup as careless authors write it.
    adverts = "<div class=advert><p>Buy now</p></div>" * 4
    page = f"<ul><li><a href=/>Home</a><li><a href=/b>Blog</a></ul><div><p>{prose(90)}</p>{{}}</div>"
    text = html_text.main_text(page.format(""))
    for more, kept in [
        (f"{adverts}<p>Short end.", "Short end."),
        ("<p><a href=/a>A linked source</a></p><p>End.</p>", "A linked source End."),
        ("<p>if a < b then c", "if a < b then c"),
        ("<p>End. <a href='/brok", "End."),
        ("<h2 id='related'>Related work</h2><p>Old.</p>", "Related work Old."),
        ("<p data-x=it's>One.</p><p title='>'>Two.</p>", "One. Two."),
        ("<div class='comments'><p>First!</p></div>", ""),
    ]:
        for name in ("div", "article"):
            got = html_text.main_text(page.format(more).replace("<div><p>", f"<{name}><p>", 1))
            assert got == f"{text} {kept}".strip()
    assert html_text.main_text("<p>word" * 50_000) == " ".join(["word"] * 50_000)
    assert html_text.extract_text(documents(spark, []), "text").count() == 0


def test_repeated_passages_are_found_and_removed(spark):
    shared = prose(70)
    texts = [(1, f"{prose(40)} {shared} {prose(40)}"), (2, f"{prose(30)}\n{shared}\n{prose(30)}"), (3, prose(90)), (4, None), (5, "")]
    docs = documents(spark, texts)
    found = repeated_passages.repeated_passages(docs).collect()
    assert [(r.doc_id, r.first_id) for r in found] == [(2, 1)]
    cut = texts[1][1][found[0].start : found[0].stop]
    assert cut in shared and len(cut) > len(shared) * 0.6
    kept = {r.doc_id: r.text for r in repeated_passages.without_passages(docs, repeated_passages.repeated_passages(docs)).collect()}
    assert kept[2] == texts[1][1].replace(cut, "") and all(kept[i] == t for i, t in texts if i != 2)


def test_repeated_passages_equal_brute_force(spark):
    short = " ".join(f"{w}!!" for w in prose(60).replace(".", "").split())
    inner = prose(60).replace(".", "").lower()
    texts = [f"{prose(50)} {short} {prose(20)}", f"{prose(33)} {inner} {prose(40)}", f"{prose(9)}\n{short.replace(' ', chr(10))}\n{prose(30)}",
             f"{prose(20)[:-1]} so {inner} and {prose(30)}", " ".join(inner.split()[:24]), " ".join(inner.split()[9:34]), "so " * 70, prose(90)]
    # Periodic texts repeat themselves within a few words.
    texts += [f"{prose(12)} {' '.join(prose(n).split() * 20)} {prose(15)}" for n in (2, 5, 9, 14)]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = [(m[0].lower(), m.start(), m.end()) for m in re.finditer(r"\S+", text)]
        for at in range(len(words) - 24):
            window = tuple(w for w, _, _ in words[at : at + 25])
            if window in seen:
                want.setdefault(i, []).append((words[at][1], words[at + 24][2]))
            seen.add(window)
    found = repeated_passages.repeated_passages(documents(spark, enumerate(texts))).collect()
    assert {(r.doc_id, r.start, r.stop) for r in found} == {(i, spans[0][0], spans[-1][1]) for i, spans in want.items()}
    assert {r.doc_id: r.first_id for r in found} == {2: 0, 3: 1, 5: 1, 6: 6, 8: 8, 9: 9, 10: 10, 11: 11}


def test_leaks_are_found(spark):
    items = [(i, prose(RNG.randint(15, 60))) for i in range(30)] + [(90, None), (91, " ")]
    texts = [(i, prose(300)) for i in range(40)]
    texts[3] = (3, f"{prose(150)} {items[5][1]} {prose(500)}")
    texts[9] = (9, items[7][1].upper().replace(" ", "\n"))
    texts[11] = (11, None)
    # Deliberately damaged copy: capitals, and marks behind words and apart from them.
    items.append((31, "Der große Hund läuft über die Straße nach Hause. Wer sieht ihn jetzt dort?"))
    texts[13] = (13, f"{prose(80)} " + items[-1][1].upper().replace("HUND", "«HUND» ,").replace("?", "?&&&") + f" {prose(80)}")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), bench)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(3, 5), (9, 7), (13, 31)}
    assert decontamination.find_leaks(documents(spark, texts), bench.limit(0)).count() == 0


def test_retrieval_equals_full_scoring():
    index = decontamination.ItemIndex(range(300), [prose(RNG.randint(5, 60)) for _ in range(300)], 5, 0.5)
    rng = np.random.default_rng(0)
    for _ in range(60):
        terms = np.unique(rng.integers(0, len(index.terms), 40))
        scores = np.zeros(300)
        for t in terms:
            own = slice(index.first[t], index.first[t + 1])
            scores[index.items[own]] += index.impacts[own]
        least = (np.sort(scores)[-9] + np.sort(scores)[-10]) / 2
        assert {i for i, _ in index.retrieve(terms, float(least))} == set(np.flatnonzero(scores >= least).tolist())


def test_patterns_equal_plain_expressions():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def right(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return (True, kind == 1 and all(int(p) <= 255 for p in value.split(".")),
                13 <= len(digits) <= 19 and personal_data.luhn(digits), 9 <= len(digits) <= 15)[kind]

    for _ in range(20_000):
        text = "".join(RNG.choice("ab12345678900@@..+- ()_") for _ in range(RNG.randint(0, 45)))
        want = [(k, m.start(), m.end()) for k, p in enumerate(plain) for m in re.finditer(p, text) if right(k, m[0])]
        assert personal_data.pattern_spans(text) == want


def test_other_mentions_of_an_entity_are_found(spark):
    text = "Write to jane.example@mail.test or +1 (456) 555-2186. Then jane.example called from (456) 555 2186, not 555-9999."
    spans = personal_data.all_spans(text, personal_data.pattern_spans(text))
    assert [text[a:b] for _, a, b in spans] == ["jane.example@mail.test", "jane.example", "+1 (456) 555-2186", "(456) 555 2186"]
    masked = [r.text for r in personal_data.mask_personal_data(documents(spark, [(1, text), (2, None), (3, "")]).coalesce(1)).collect()]
    assert masked == ["Write to <email> or <phone>. Then <email> called from <phone>, not 555-9999.", None, ""]


def test_every_later_mention_is_found():
    # Made-up person and numbers.
    for times in range(1, 7):
        later = " ".join(f"Then Jane.Example said no. {prose(9)} She paid with 4111 1111-1111 1111." for _ in range(times))
        text = f"{prose(20)} jane.example. Write to jane.example@mail.test about 4111111111111111. {later}"
        kept = text
        for kind, start, stop in sorted(personal_data.all_spans(text, personal_data.pattern_spans(text)), key=lambda s: -s[1]):
            kept = kept[:start] + f"<{kind}>" + kept[stop:]
        assert "example" not in kept.lower() and "4111" not in kept and kept.count("<0>") == times + 2


def test_inference_equals_trying_all_labellings():
    rng, kinds = random.Random(8), len(personal_data.KINDS) + 1
    for _ in range(150):
        nodes, at = [], 0
        entities = [[] for _ in range(rng.randint(1, 3))]
        for i in range(rng.randint(2, 6)):
            at += rng.choice([5, 30, 90])
            group = rng.randrange(len(entities))
            nodes.append((group % 4, at, at + 8))
            entities[group].append(i)
        known = {nodes[group[rng.randrange(len(group))]] for group in entities if group}
        edges = personal_data.linked(nodes, known, [g for g in entities if g])

        def strength(labels):
            own = sum(
                (personal_data.SURE * (label == node[0])) if node in known else personal_data.PLAIN * (label == kinds - 1)
                for node, label in zip(nodes, labels)
            )
            return own + sum(weight for a, b, weight in edges if labels[a] == labels[b])

        best = max(map(strength, itertools.product(range(kinds), repeat=len(nodes))))
        found = personal_data.infer(nodes, known, [g for g in entities if g])
        assert abs(strength(found.tolist()) - best) < 1e-3


def test_toxicity_on_unseen_texts(spark):
    insults = ["blorgface", "snarkwit", "grumbletoad"]

    def text(toxic):
        words = prose(RNG.randint(30, 200)).split()
        for _ in range(4 if toxic else 0):
            words[RNG.randrange(len(words))] = RNG.choice(insults)
        return " ".join(words)

    rows = [(i, text(i % 4 == 0)) for i in range(700)]
    docs = documents(spark, [*rows, (900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(5000, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, model).collect()}
    assert np.mean([(got[i] >= 0.3) == (i % 4 == 0) for i in range(400, 700)]) > 0.95
    assert got[900] == got[901] < 0.3
    assert toxicity.fit_toxicity(docs, labels.limit(0)).score(["x"])[0] < 0.01


def test_training_data_holds_no_document_called_toxic(spark, monkeypatch, tmp_path):
    spark.createDataFrame([(1, 1)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda docs, labels: None)
    monkeypatch.setattr(toxicity, "score_toxicity", lambda docs, model: docs.withColumn("toxicity", docs.doc_id / 10))
    kept = corpus_pipeline.remove_toxic(spark, documents(spark, [(i, "x") for i in range(8)]), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_runs_of_groups_hold_every_group_once():
    bounds = np.array([0, 1, 3, 4, 14, 15])
    runs = [run.tolist() for run in some_groups(bounds, 4)]
    assert runs == [[0, 1, 3, 4], [4, 14], [14, 15]]
    assert list(some_groups(np.array([0]), 4)) == []
