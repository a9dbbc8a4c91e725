"""Corpus jobs against brute force, exact round trips and held-out labels, over small made-up rows."""

from __future__ import annotations

import os
import pickle
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from siftwork.llm import embeddings, licenses, mixing, packing, sharding, simhash, surrogates, token_files, toxicity, version_sketch

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, rank string"
rng = random.Random(3)
WORDS = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]


def sentence(n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Ordinary texts, exact and near copies, nulls, empty and very long texts, a repeated row, a clashing column name."""
    rows = [(i, "\n".join(sentence(rng.randint(3, 30)) for _ in range(rng.randint(1, 9))), f"s{i % 5}" if i % 11 else None, "x") for i in range(150)]
    rows += [(1000 + i, rows[3][1], "s0", "x") for i in range(20)]
    rows += [(2000, None, "s1", None), (2001, "", "s1", None), (2002, " \t\n", None, "x"), (None, "no id here.", "s2", "x"), (2003, "word " * 60_000, "s3", "x"), rows[5]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def size(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs.where("doc_id <> 2003 or doc_id is null"), weights=(5, 2, 1)).collect()
    by = defaultdict(list)
    for r in rows:
        assert r["mix_size"] == size(r["text"]) and 0 <= r["mix_copies"] <= 3
        by[r["source"]].append(r)
    assert sum(x[0]["mix_target"] for x in by.values()) == pytest.approx(sum(r["mix_size"] for r in rows))
    for own in by.values():
        assert own[0]["mix_source_size"] == sum(r["mix_size"] for r in own)
        assert abs(sum(r["mix_size"] * r["mix_copies"] for r in own) - own[0]["mix_target"]) <= max(r["mix_size"] for r in own)


def test_near_duplicates_match_all_pairs(docs):
    marked = docs.select("doc_id", simhash.simhash(F.col("text"), 3).alias("fingerprint"))
    got = {r["fingerprint"]: r["component_id"] for r in simhash.near_duplicates(marked).collect()}
    ids = defaultdict(list)
    for r in marked.collect():
        ids[r["fingerprint"]].append(r["doc_id"])
    prints = list(ids)
    group = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
    for p in prints:
        members = [i for q in prints if group[q] == group[p] for i in ids[q] if i is not None]
        assert got[p] == (min(members) if members else None)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()).most_common(1)[0][1] == 1


def test_shard_links_equal_brute_force():
    g = np.random.default_rng(2)
    points = g.integers(0, 2**63, 3000, dtype=np.uint64)
    near = points[:1500] ^ (np.uint64(1) << g.integers(0, 64, 1500, dtype=np.uint64))
    points = np.unique(np.concatenate([points, near]))
    a, b = np.nonzero(simhash.distance(points[:, None], points[None]) <= 2)
    assert (simhash.link_shard(points, 2) == simhash.merge_labels(np.arange(len(points)), a, b)).all()


def test_shards_hold_every_row_once(docs):
    rows = sharding.shuffle_into_shards(docs, shards=7, bucket_bytes=20_000).collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(slots) == 7


def test_shards_replace_columns_of_their_names(spark):
    rows = spark.createDataFrame([(i, "some text", "old", -1) for i in range(9)], "doc_id long, text string, shard string, Slot int")
    out = sharding.shuffle_into_shards(rows, shards=3)
    assert sorted(out.columns) == ["doc_id", "shard", "slot", "text"]
    assert sorted((r["shard"], r["slot"]) for r in out.collect()) == [(s, k) for s in range(3) for k in range(3)]


def test_packing_round_trip(docs):
    rows = packing.pack(packing.token_pieces(docs, TOKENIZER, 256), 256).collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append((r["start"], r["ids"]))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256
    used = sum(r["length"] for r in rows)
    assert len(sequences) * 256 < 1.03 * used + 256
    for r in docs.where("doc_id is not null and doc_id <> 5").collect():
        ids = np.frombuffer(b"".join(i for _, i in sorted(pieces[r["doc_id"]])), "<u4").tolist()
        assert ids == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [1]


def test_forms_of_a_word_share_an_entry_and_forgotten_words_return(monkeypatch):
    texts = pa.array(["Table table, TABLE. table?! a1, <|endoftext|> x<|y ,", "", " chair\tTable;", "naïve naïve. don't ... é"])
    words = packing.WordTokenizer(TOKENIZER)
    whole = [Tokenizer.from_file(TOKENIZER).encode(t, add_special_tokens=False).ids for t in texts.to_pylist()]
    for kept in (packing.KEPT_WORDS, 5):
        monkeypatch.setattr(packing, "KEPT_WORDS", kept)
        for _ in range(2):
            ids, counts = words.encode(texts)
            assert ids.tolist() == sum(whole, []) and counts.tolist() == [len(w) for w in whole]
            held = words.words.to_pylist()
            assert len(held) == len(set(held)) and [w for w in held if w.lower().startswith("table")] == ["table"]


def test_tasks_of_a_process_share_a_tokenizer():
    sent = [pickle.dumps(packing.WordTokenizer(TOKENIZER, special)) for special in (False, False, True)]
    first, second, other = map(pickle.loads, sent)
    assert first is second and other is not first and other.literal_specials


def test_cut_patterns_hold_the_histogram():
    # no length exceeds half a bin, so hardly any room need be lost
    histogram = {n: 100 * (1 + (n * 37) % 50) for n in range(1, 65)}
    plan = packing.cut_patterns(histogram, 128)
    held = Counter()
    for pattern, times in plan:
        assert sum(n * k for n, k in pattern.items()) <= 128
        held.update({n: k * times for n, k in pattern.items()})
    assert held == histogram
    assert sum(t for _, t in plan) <= 1.005 * sum(n * k for n, k in histogram.items()) / 128


def test_token_files_are_counted_across_blocks(spark, docs, tmp_path):
    written = token_files.write_token_files(docs, TOKENIZER, str(tmp_path))
    end = Tokenizer.from_file(TOKENIZER).token_to_id("<|endoftext|>")
    counts = token_files.count_tokens(spark, str(tmp_path), end, block_bytes=512)
    got = Counter((r["doc_id"], r["tokens"]) for r in written.join(counts, ["file", "nth"]).collect())
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert got == Counter((r["doc_id"], len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids)) for r in docs.collect())


def test_similar_vectors_match_all_pairs(spark):
    g = np.random.default_rng(4)
    base = g.normal(size=(60, 16))
    vectors = np.concatenate([base + s * g.normal(size=base.shape) for s in (0, 0.1, 0.2, 0.3)] + [np.repeat(base[:1], 30, 0)])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (904, [1.0, 2.0])]
    got = {r["vec_id"]: r for r in embeddings.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum() > 0
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i, _ in odd)


def test_surrogates_keep_form_and_tell_values_apart(spark):
    # all values are made up for the test
    texts = ["Write to jo.doe42@mail.example or 10.20.30.40.", "jo.doe42@mail.example again, card 4111111111111111", "call +1 (212) 555-0188, Mrs Jane Smith", 'token = "0123456789abcdef0123"', None, "", "nothing here"]
    out = {r["doc_id"]: r for r in surrogates.replace_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()}
    for value in ("jo.doe42", "10.20.30.40", "4111111111111111", "212", "Smith", "0123456789abcdef"):
        assert not any(value in (r["text"] or "") for r in out.values())
    assert re.search(r"\S+@\S+", out[0]["text"])[0] == re.search(r"\S+@[^,\s]+", out[1]["text"])[0].split(" ")[0]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}, Mrs (Anna|Clara|Elena|Julia|Laura|Maria|Nina|Sofia) [A-Z][a-z]{4}", out[2]["text"])
    assert [out[i]["text"] for i in (4, 5, 6)] == [None, "", "nothing here"]


def test_a_person_keeps_one_surname(spark):
    # all names are made up for the test
    given = ["Jane", "Mary", "Ruth", "Edith", "Agnes", "Joan", "Alice", "Emma", "Grace", "Ivy"]
    texts = ["Mrs Jane Smith met Mr Brown. Mrs Smith left.", "; ".join(f"Mrs {g} Smith" for g in given), "Mrs Jane Brown"]
    out = [r["text"] for r in surrogates.replace_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    jane, smith, brown = re.fullmatch(r"Mrs (\S+) (\w+) met Mr (\w+)\. Mrs \2 left\.", out[0]).groups()
    people = out[1].split("; ")
    assert people[0] == f"Mrs {jane} {smith}" and {p.split(" ")[2] for p in people} == {smith} and len(set(people)) == len(given)
    assert out[2] == f"Mrs {jane} {brown}" and smith != brown


def test_names_of_every_form_are_replaced(spark):
    # all names are made up for the test
    texts = [
        "Mr McDonald met Mrs O'Brien and Mr. J. Smith.", "Mr John Fitzgerald Kennedy spoke to Herr Müller-Lüdenscheidt.",
        "Mrs Jane Smith came. Jane Smith sat down; Smith's hat stayed. Smithfield is a place.", "Herr Otto von Bremer", "Smith without a title",
    ]
    out = [r["text"] for r in surrogates.replace_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").orderBy("doc_id").collect()]
    for name in ("Donald", "Brien", "J. ", "John", "Fitzgerald", "Kennedy", "Müller", "denscheidt", "Jane", "Otto", "Bremer"):
        assert not any(name in text for text in out), name
    assert re.fullmatch(r"Mr \w{8} met Mrs [A-Z]'[A-Z][a-z]{4} and Mr\. [A-Z]\. (\w+)\.", out[0])
    assert re.fullmatch(r"Mrs (\w+) (\w+) came\. \1 \2 sat down; \2's hat stayed\. Smithfield is a place\.", out[2])
    assert re.fullmatch(r"Herr [\w-]+ von \w+", out[3]) and out[4] == texts[4]


def test_colliding_surrogates_are_settled(spark):
    values = spark.createDataFrame([(f"v{i}",) for i in range(50)], "value string")
    make = lambda v, n: F.concat(F.pmod(F.xxhash64(v, n), F.lit(40)).cast("string"), F.repeat(F.lit("-"), n))
    retried = {r["value"]: r["attempt"] for r in surrogates.settle(values, make).collect()}
    made = [r[0] for r in spark.createDataFrame([(f"v{i}", retried.get(f"v{i}", 0)) for i in range(50)], "v string, n int").select(make(F.col("v"), F.col("n"))).collect()]
    assert retried and len(set(made)) == 50


def test_toxicity_on_unseen_texts():
    def text(toxic):
        words = sentence(40).split(" ")
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grobbo", "zumpfig", "krexend" + rng.choice(WORDS)]))
        return " ".join(words)

    labels = [i % 4 == 0 for i in range(800)]
    texts = [text(t) for t in labels]
    tagger = toxicity.fit(texts[:600], [int(t) for t in labels[:600]])
    import pyarrow as pa
    scores, spans = tagger.score(pa.array(texts[600:] + [""]))
    assert np.mean([(s >= 0.5) == t for s, t in zip(scores, labels[600:])]) > 0.95
    assert all(0 <= s <= 1 for s in scores) and spans[-1] == []


def test_toxic_words_of_a_rare_language_are_learnt(spark):
    # one toxic text in a hundred uses the rare word, so a sample holds only a few of them
    texts = [sentence(12) + (" zumpfig" if i % 200 == 0 else " grobbo" if i % 2 == 0 else "") for i in range(6000)]
    rows = spark.createDataFrame([(i, t, int(i % 2 == 0)) for i, t in enumerate(texts)], "doc_id long, text string, toxic int").cache()
    tagger = toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    unseen = spark.createDataFrame([(0, sentence(12) + " zumpfig"), (1, sentence(12) + " grobbo"), (2, sentence(12))], "doc_id long, text string")
    assert [r["toxicity"] >= 0.5 for r in toxicity.score(unseen, tagger).orderBy("doc_id").collect()] == [True, True, False]


def test_marginals_equal_enumeration():
    emission, step = np.array([0.3, -1.0, 0.7]), np.array([[0.2, -0.4], [-0.1, 0.5]])
    weight = np.zeros((3, 2))
    for y in np.ndindex(2, 2, 2):
        w = np.exp(sum(emission[t] * y[t] for t in range(3)) + sum(step[y[t], y[t + 1]] for t in range(2)))
        for t in range(3):
            weight[t, y[t]] += w
    got = toxicity.marginals(emission, np.array([0]), np.array([3]), step)[0]
    assert got == pytest.approx(np.log(weight[:, 1] / weight[:, 0]))


def test_version_likeness_equals_the_sets(docs):
    small = docs.where("doc_id <> 2003")
    pairs = version_sketch.with_next_text(small).select("doc_id", "text", "next_text", version_sketch.passage_digests(F.col("text")).alias("a"), version_sketch.passage_digests(F.col("next_text")).alias("b"))
    pairs = pairs.withColumns({"left": F.col("a"), "right": F.col("b")})
    rows = version_sketch.likeness(pairs, {"near": ("left", "right", 1.0), "back": ("right", "left", 0.1)}).collect()
    ordered = sorted(((r["doc_id"], r["text"] or "") for r in small.collect()), key=lambda r: -r[0])
    follows = {i: ordered[(k + 1) % len(ordered)][1] for k, (i, _) in enumerate(ordered)}
    assert len(rows) == len(ordered)
    for r in rows:
        a, b = set(r["a"]), set(r["b"])
        assert r["near"] == r["back"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert r["doc_id"] == 5 or r["next_text"] == follows[r["doc_id"]]


def test_license_notices(spark, docs):
    extra = spark.createDataFrame([(1, f"{sentence(9)}\nReleased under the MIT License.\n{sentence(5)}"), (2, "Licensed under the Apache License, Version 2.0."), (3, "The club renewed its licence to sell tea."), (4, None)], "doc_id long, text string")
    found = licenses.find_notices(docs.where("doc_id <> 2003").selectExpr("doc_id + 100 doc_id", "text").union(extra)).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [(1, 1, "mit"), (2, 0, "apache")]


def test_notices_without_a_licence_or_a_family(spark, docs):
    texts = ["All rights reserved.", "Licensed under the Eclipse Public License 2.0.", "Distributed under the terms of the Universal Permissive Licence.", "All seats are reserved for members."]
    extra = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_notices(docs.where("doc_id <> 2003").selectExpr("doc_id + 100 doc_id", "text").union(extra)).collect()
    assert sorted((r["doc_id"], r["family"]) for r in found) == [(0, "all-rights-reserved"), (1, "unknown"), (2, "unknown")]


def test_licences_by_short_names(spark, docs):
    texts = {
        "Licensed under Apache 2.0": "apache", "Published under the MIT licence": "mit", "Licensed under the GPL v3": "gpl",
        "Distributed under the BSD 2-Clause licence": "bsd", "This project is MIT licensed.": "mit", "License: GPLv3": "gpl",
        "Copyright 2020 Foo. Released under GPL-2.0.": "gpl", "The Apache helicopter was licensed to fly.": None, "Er kam mit dem Zug.": None,
    }
    extra = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_notices(docs.where("doc_id <> 2003").selectExpr("doc_id + 100 doc_id", "text").union(extra)).collect()
    assert sorted((r["doc_id"], r["family"]) for r in found) == [(i, f) for i, f in enumerate(texts.values()) if f]


def test_wrapped_notices(spark, docs):
    texts = [
        "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.",
        f"{sentence(9)}\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:",
        "This work is licensed under a Creative Commons Attribution\n-NonCommercial 4.0 International License.",
        "Released under the MIT License.\nReleased under the MIT License.",
    ]
    extra = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.find_notices(docs.where("doc_id <> 2003").selectExpr("doc_id + 100 doc_id", "text").union(extra)).collect()
    assert sorted((r["doc_id"], r["paragraph"], r["family"]) for r in found) == [(0, 0, "gpl"), (1, 2, "bsd"), (2, 0, "cc-by-nc"), (3, 0, "mit"), (3, 1, "mit")]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert mixing.mixed_documents(none).isEmpty() and simhash.drop_near_duplicates(none).isEmpty()
    assert surrogates.replace_private(none, "k").isEmpty() and sharding.shuffle_into_shards(none).isEmpty()
    assert packing.pack(packing.token_pieces(none, TOKENIZER)).isEmpty() and token_files.document_token_counts(none, TOKENIZER).isEmpty()
    assert toxicity.score(none, toxicity.fit([], [])).isEmpty() and version_sketch.with_next_text(none).isEmpty()
    assert embeddings.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).isEmpty()


def test_near_copies_stay_apart_where_ids_repeat(spark):
    texts = [sentence(60), sentence(60), sentence(60)]
    rows = [(1, texts[0], "a"), (1, texts[1], "b"), (2, texts[2], "c"), (3, texts[2], "d")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    assert sorted(tuple(r) for r in kept.collect()) == sorted(rows[:3])


def test_vectors_of_every_length_are_compared(spark):
    vectors = [[1.0, 0.0], [2.0, 0.0], [1.0, 2.0, 3.0], [1.0, 2.0, 3.1], [3.0, -1.0, 0.0], None, [0.0, 0.0]]
    found = embeddings.similar_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"))
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 0), (1, 1, 0), (2, 1, 2), (3, 1, 2), (4, 0, 4), (5, 0, 5), (6, 0, 6)]
