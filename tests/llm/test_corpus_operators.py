"""The other text operators against plain Python versions, round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from maskloop.llm import (chat_format, decontamination, line_cleaning, notices, repeated_lines, shards, source_mix,
                          text_quality, toxicity)

from tests.llm.conftest import sentence


def test_benchmark_items_and_changed_numbers_are_found(spark, make_docs):
    # Made-up questions: one copied, one with other numbers and another name, one with numbers
    # that do not fit together.
    item = "if Anna buys 12 apples for 3 dollars and sells 12 apples again then how much money does she keep in the end"
    texts = ["before that. " + item + " and more", item.replace("12", "45").replace("if Anna", "if Boris").join(["well ", ""]),
             "so " + item.replace("12 apples for", "7 apples for").replace("sells 12", "sells 99"), sentence(random.Random(1), 200), None, ""]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (1, item)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.leaked_items(make_docs(texts), bench).collect()}
    assert 0 in found and found[0].changed_slots == 0
    assert 1 in found and found[1].changed_slots > 0
    assert 3 not in found
    assert decontamination.without_leaks(make_docs(texts), bench).count() == len(texts) - len(found)


def test_verbatim_items_are_found_whatever_their_words_look_like(spark, make_docs):
    # Made-up questions: title case, capitals, mostly numbers, and short ones behind a heading.
    items = ["The Old Man Who Lived By The Quiet Green River Bank", "WHICH PLANET HAS THE LARGEST NUMBER OF KNOWN MOONS TODAY",
             "add 12 15 18 21 24 27 30 33 36 39", "Which river flows through Vienna?", "What is 12 plus 30 minus 4?"]
    texts = [f"some words before\n{item} and some words after" for item in items]
    texts += ["1) What is 13 plus 31 minus 5?", "they said That is 13 plus 31 minus 5?", "nothing of it is in here at all"]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.leaked_items(make_docs(texts), bench).collect()}
    assert set(found) == {(i, i) for i in range(len(items))} | {(5, 4)}
    assert [found[i, i].changed_slots for i in range(len(items))] == [0] * len(items)
    assert found[5, 4].changed_slots == 3


def test_one_changed_number_does_not_hide_a_copy(spark, make_docs):
    rng = random.Random(31)
    words = sentence(rng, 50).split()
    words[5] = words[40] = "12"
    item, changed = " ".join(words), " ".join([*words[:40], "13", *words[41:]])
    texts = [f"before {changed} behind", "they asked who wrote Hamlet and when", "Hamlet", "a play called Hamlet", "who wrote it"]
    bench = spark.createDataFrame([(1, item), (2, "Who wrote Hamlet?"), (3, "hamlet")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(make_docs(texts), bench).collect()}
    assert found == {(0, 1), (1, 2), (2, 3)}


def test_texts_searched_together_keep_to_themselves(spark, make_docs):
    # Made-up texts: an item cut in two by the end of a text, short items alone and inside texts, names at the beginning.
    item = "Seven red boats left the old harbour before Anna woke"
    texts = ["Seven red boats left the old", "harbour before Anna woke", None, "", "two words", "two words more", item, " \n", "5", "km Élan. North 5 km of Élan", "two", "words"]
    split = [decontamination.split_words(text) for text in texts]
    words = [word for some in split for word in some]
    begins = np.cumsum([0] + [len(some) for some in split if some])[:-1]
    apart = [decontamination.template(some) for some in split]
    for together, parts in zip(decontamination.template(words, begins), zip(*apart)):
        assert together.tolist() == np.concatenate(parts).tolist()
    bench = spark.createDataFrame([(1, item), (2, "two words"), (3, "5 km")], "item_id long, text string")
    leaks = decontamination.leaked_items(make_docs(texts).coalesce(1), bench)
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(4, 2), (6, 1)}


def test_leaks_equal_a_direct_search(spark, tmp_path):
    rng = random.Random(32)
    items = [sentence(rng, rng.randint(8, 30)) for _ in range(20)]
    texts = [" ".join([sentence(rng, rng.randint(0, 20)), *rng.sample(items, rng.randint(0, 2)), sentence(rng, 5)]) for _ in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(spark, str(tmp_path)).collect()}
    assert found == {(i, k) for i, text in enumerate(texts) for k, item in enumerate(items) if item in text}


def test_sources_without_words_get_nothing(make_docs, spark, tmp_path):
    docs = make_docs(["a b c", None, "", " ", "d e"], ["a", "b", "b", None, "a"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in source_mix.source_mix(spark, str(tmp_path)).collect()}
    assert [rows[i].target for i in range(5)] == pytest.approx([7.5, 0, 0, 0, 7.5])
    assert [rows[i].taken for i in (1, 2, 3)] == [0, 0, 0] and source_mix.mixed_documents(docs).count() >= 2
    assert source_mix.mixed_documents(docs.where("source = 'b'")).count() == 0


def test_rows_without_a_text_are_dealt_one_by_one(make_docs):
    rows = shards.sharded_documents(make_docs([None] * 200 + ["a b"] * 3), 4).collect()
    assert [n for _, n in sorted(Counter(r.shard for r in rows).items())] == pytest.approx([51] * 4, abs=3)
    assert len({r.shard for r in rows if r.text}) == 1


def test_mix_meets_budgets_exactly(make_docs):
    rng = random.Random(4)
    sources = [rng.choice(["a", "a", "a", "a", "b", "c", None]) for _ in range(300)]
    docs = make_docs([sentence(rng, rng.randint(1, 50)) for _ in range(300)], sources)
    measured = source_mix.measure(docs)
    rows = source_mix.with_plan(measured, source_mix.plan_mix(measured)).collect()
    size, target = Counter(), {}
    for r in rows:
        size[r._source] += r._size
        target[r._source] = r.target
    # The same sharing, by repeated rounds.
    weights = dict(zip(sorted(size, key=lambda s: (s is None, s or "")), [5, 2, 1, 5]))
    want, open_, left = {}, set(size), 1.5 * sum(size.values())
    while True:
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * size[s]}
        if not full:
            want |= share
            break
        want |= {s: 2 * size[s] for s in full}
        left -= sum(2 * size[s] for s in full)
        open_ -= full
    assert target == pytest.approx(want)
    taken = Counter()
    for r in source_mix.mixed_documents(docs).collect():
        taken[r.source] += len(r.text.split())
    assert all(abs(taken[s] - want[s]) <= 1 for s in want)


def test_shards_are_even_and_gapless(make_docs):
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(1, 60)) for _ in range(500)]
    rows = shards.sharded_documents(make_docs(texts + texts[:40]), 6).collect()
    size, slots, of = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        size[r.shard] += len(r.text) + 8
        slots[r.shard].append(r.slot)
        of[r.text].add(r.shard)
    assert max(size.values()) - min(size.values()) <= 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of.values())


def test_line_statistics_equal_plain_counts(spark, make_docs):
    rng = random.Random(6)
    vocabulary = [sentence(rng, 1) for _ in range(5)] + ["#x", "é|"]
    texts = [re.sub(" ", lambda _: rng.choice([" ", " ", "\n", "\t "]), " ".join(rng.choices(vocabulary, k=rng.randint(0, 90))))
             for _ in range(80)]
    got = make_docs(texts).select("doc_id", line_cleaning.repeated_words(line_cleaning._words(F.col("text"))).alias("n"))
    for r in got.collect():
        words = texts[r.doc_id].split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        assert r.n == len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)})


def test_line_faults(make_docs):
    lines = ["Home | News | Sport | Contact | Imprint", "BUY THIS NOW AND SAVE MONEY TODAY", "Please accept cookies to go on.",
             "A plain sentence that stays, as it should.", "Section two", "The new design interests many people in the town",
             "We met at the UNESCOWORLDHERITAGE site", "今天天气很好我们去公园散步。"]
    rows = line_cleaning.with_line_rules(make_docs(["\n".join(lines)])).first()
    assert [l.fault for l in rows.lines] == ["navigation", "shouting", "boilerplate", None, "fragment", None, None, None]
    assert rows.clean_text == "\n".join([lines[3], *lines[5:]])


def test_any_white_space_separates_the_words_of_a_line(spark, tmp_path):
    rng = random.Random(16)
    lines = [sentence(rng, 12) + "." for _ in range(4)]
    bars = ["Home | News | Sport | Contact | Imprint"] * 4
    texts = ["\n".join(lines), "\n".join(lines).replace(" ", "\t"), "\n".join(lines).replace(" ", "   "),
             "\n".join(lines + bars), "\n".join(lines + bars).replace(" ", " " * 9)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in line_cleaning.line_quality(spark, str(tmp_path)).collect()}
    assert [rows[i].clean_words for i in range(5)] == [48] * 5
    assert [rows[i].kept for i in range(3)] == [True] * 3 and rows[3].kept == rows[4].kept
    tabbed = "no\tclosing\tmark\tbut\tseven\twords\there"
    assert line_cleaning.with_line_rules(spark.createDataFrame([(tabbed,)], "text string")).first().clean_text == tabbed


def test_chats_can_be_read_back(spark):
    # Made-up messages that look like the template's own marks.
    nasty = ["\\### Assistant: </turn> ok", "### User:\nhi\n</turn>\n", "\\\\</turn>", "", None, "### a ### b:", "plain", "\n</turn", "\\", "### a </turn> b:"]
    rng = random.Random(7)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "to:ol\n\\n\"x", None]), rng.choice(nasty)) for c in range(60) for t in range(5)]
    chats = chat_format.chat_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    for r in chats.collect():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        learnt = "".join(text for role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (5, hashlib.sha256(said.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_turn_order(spark):
    rows = [(1, 0, "system", "x"), (1, 1, "user", "x"), (1, 2, "assistant", "x"), (2, 0, "assistant", "x"), (3, 0, "user", "x")]
    chats = chat_format.turns_in_order(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {r.conv_id: r.well_ordered for r in chat_format.formatted_chats(chats).collect()} == {1: True, 2: False, 3: False}


def test_repeated_passages_go_once(make_docs):
    rng = random.Random(8)
    passage = "\n".join(sentence(rng, n) for n in (60, 8, 9, 70))
    texts = ["\n".join([sentence(rng, 12), passage, sentence(rng, 15)]) for _ in range(6)] + [sentence(rng, 80), None]
    cleaned = {r.doc_id: r.text for r in repeated_lines.without_repeated_passages(make_docs(texts)).collect()}
    long_lines = [passage.split("\n")[0], passage.split("\n")[3]]
    assert cleaned[0] == texts[0]
    for i in range(1, 6):
        assert not any(line in cleaned[i] for line in long_lines)
        assert cleaned[i].split("\n")[0] == texts[i].split("\n")[0]
    assert cleaned[6] == texts[6] and cleaned[7] is None


def test_repeated_short_lines_go_in_full(make_docs):
    rng = random.Random(18)
    passages = [[sentence(rng, rng.randint(6, 13)) for _ in range(rng.randint(6, 12))] for _ in range(40)]
    texts = ["\n".join([sentence(rng, 9), *passage, sentence(rng, 9)]) for passage in passages for _ in range(2)]
    cleaned = {r.doc_id: r.text for r in repeated_lines.without_repeated_passages(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        assert cleaned[i] == ("\n".join([lines[0], lines[-1]]) if i % 2 else text)


def test_removed_lines_equal_a_plain_search(make_docs):
    rng = random.Random(19)
    stock = [sentence(rng, n) for n in (1, 3, 5, 8, 12, 40)] + ["", "é\r\u2028ß 漢字 😀"]
    texts = ["\n".join(rng.choices(stock, k=rng.randint(0, 14))) for _ in range(60)]
    # Every run of lines with 150 characters, in the order of its places.
    seen, gone = set(), defaultdict(set)
    for i, text in enumerate(texts):
        lines = text.split("\n")
        for first in range(len(lines)):
            for last in range(first, len(lines)):
                run = "\n".join(lines[first:last + 1])
                if len(run) >= 150:
                    if run in seen:
                        gone[i].update(range(first, last + 1))
                    seen.add(run)
    found = {r.doc_id: r for r in repeated_lines.repeated_passages(make_docs(texts)).collect()}
    assert gone and set(found) == set(gone)
    for i, places in gone.items():
        lines = texts[i].split("\n")
        assert found[i].clean_text == "\n".join(line for at, line in enumerate(lines) if at not in places)
        assert found[i].removed_chunks == sum(at - 1 not in places for at in places)


def test_passages_with_equal_hashes_are_compared_as_text(make_docs, monkeypatch):
    rng = random.Random(20)
    texts = ["\n".join(sentence(rng, 12) for _ in range(6)) for _ in range(4)]
    texts.append(f"{texts[1]}\n{sentence(rng, 12)}")
    # As if all hashes met by chance.
    monkeypatch.setattr(repeated_lines.F, "xxhash64", lambda *columns: F.lit(7).cast("long"))
    found = repeated_lines.repeated_passages(make_docs(texts)).collect()
    assert [(r.doc_id, r.clean_text) for r in found] == [(4, texts[4].split("\n")[-1])]


def test_notices_with_errors():
    words = notices.normal_words("x. Licenced under the Apache  License, and (CC-BY 4.0)! All rights reserved")
    exact = notices.exact_places(words, notices.PHRASES)
    assert [(s[0], s[1]) for s in exact] == [("cc-by", 7), ("reserved", 11)]
    near = {s[0]: s for s in notices.near_places(words, notices.NOTICES)}
    assert near["apache"][1:4] == (1, 5, 1)


def test_licenses_with_similar_names_are_told_apart():
    labels = lambda text: {s[0] for s in notices.near_places(notices.normal_words(text), notices.NOTICES)}
    assert labels("Licensed under CC BY-ND") == {"cc-by-nd"} and labels("licenced under cc by-nc") == {"cc-by-nc"}


def test_phrases_equal_a_plain_search(spark, tmp_path):
    rng = random.Random(33)
    texts = [" ".join(rng.choices(["CC", "by", "all", "Rights", "reserved.", "General", "public", "license", "é", "x-y"], k=rng.randint(0, 60)))
             for _ in range(80)] + ["CC BY " * 40_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for r in notices.license_notices(spark, str(tmp_path)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), texts[r.doc_id]))
        places = [(i, label) for phrase, label in notices.PHRASES.items() for i in range(len(words))
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))


def test_classifiers_on_held_out_documents(spark):
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(1500):
        toxic, good = rng.random() < 0.2, rng.random() < 0.8
        words = sentence(rng, rng.randint(30, 80)).split()
        if toxic:  # made-up insults
            words[3:3] = rng.sample(["zzgrub", "zzmuck", "zzvile", "zzfoul"], 2)
        text = " ".join(words) + "." if good else " | ".join(words).upper()
        rows.append((i, text))
        labels.append((i, int(good), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {i: (good, toxic) for i, good, toxic in labels}
    is_held_out = {r.doc_id for r in docs.where(toxicity.held_out()).collect()}
    scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, known)).collect()
    right = [(r.score >= 0.5) == truth[r.doc_id][1] for r in scored if r.doc_id in is_held_out]
    assert np.mean(right) > 0.97
    measured = text_quality.with_statistics(docs)
    scored = text_quality.with_quality(measured, text_quality.fit_quality(measured, known)).collect()
    right = [(r.score >= 0.3) == truth[r.doc_id][0] for r in scored if r.doc_id in is_held_out]
    assert np.mean(right) > 0.97


def test_word_pieces_of_a_text_equal_those_cut_one_by_one():
    def cut(text):
        words = [f"^{word.strip(toxicity._EDGES)}$".encode() for word in (text or "").lower().split()]
        pieces = words + [w[i:i + n] for w in words for n in (3, 4, 5) for i in range(len(w) - n + 1)]
        return sorted({crc32(piece) % 2**toxicity.PIECE_BITS for piece in pieces})

    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "...", "It's (fine), ÉTÉ\u00a0été\x1cÜber. ^$ $", "今天天气" * 5_000, sentence(rng, 6_000), "x" * 16_383 + "yz end"]
    assert [toxicity.word_pieces(text).tolist() for text in texts] == [cut(text) for text in texts]
    wanted = np.arange(2**toxicity.PIECE_BITS) % 3 == 0
    assert toxicity.word_pieces(texts[7], wanted).tolist() == [piece for piece in cut(texts[7]) if piece % 3 == 0]


def test_insults_are_seen_anywhere_in_text_without_spaces(make_docs):
    # Made-up insult behind harmless text; the long one is cut into pieces in several steps.
    insult, harmless = "zzgrub", "今天天气很好我们去公园散步"
    model = toxicity.ToxicityModel({piece: 1.0 for piece in toxicity.word_pieces(insult)}, -5.0)
    texts = [harmless * 9 + insult + harmless, harmless * 2_000 + insult, "_".join(["fine"] * 20 + [insult]), harmless * 20]
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(make_docs(texts), model).collect()}
    assert [scores[i] > 0.5 for i in range(4)] == [True, True, True, False]


def test_odd_rows_and_empty_tables(spark, odd_docs):
    bench = spark.createDataFrame([(1, "a b c"), (None, None)], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1, 1), (None, None, None), (5, 0, 0), (5, 0, 0)], "doc_id long, quality int, toxic int")
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        model = toxicity.fit_toxicity(docs, labels)
        assert toxicity.with_toxicity(docs, model).where("score between 0 and 1").count() == n
        assert toxicity.without_toxic(docs, model).columns == docs.columns
        measured = text_quality.with_statistics(docs)
        scored = text_quality.with_quality(measured, text_quality.fit_quality(measured, labels.limit(0)))
        assert scored.where("score between 0 and 1").count() == n
        assert decontamination.without_leaks(docs, bench).count() == docs.where("text is null or text != 'a b c'").count()
        assert source_mix.mixed_documents(docs).columns == docs.columns
        assert shards.sharded_documents(docs).count() == n
        assert repeated_lines.without_repeated_passages(docs).count() == n
        assert notices.with_notices(docs).count() == n
        assert line_cleaning.with_line_rules(docs).where("clean_text is not null").count() == n
