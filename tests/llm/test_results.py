"""Corpus operators against brute force, exact round trips or held-out labels, on rows made up for the test."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from catalogflow.llm import (
    bpe,
    decontaminate,
    labelled,
    license_scan,
    pii,
    quality_model,
    quality_rules,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from catalogflow.operators.components import connected_components

WORDS = "river stone lamp orange quiet seven window garden paper silver bread tower yellow candle winter music".split()


def prose(rng, size):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(size))


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)


def test_repeats_match_brute_force(spark):
    rng = random.Random(1)
    passages = [prose(rng, n) for n in (12, 20, 60, 200)]
    texts = ["é".join(rng.choice([prose(rng, 9), rng.choice(passages), rng.choice(passages)[7:]]) for _ in range(rng.randrange(5))) for _ in range(80)]
    texts += [texts[3], "ab" * 400, "z" * 99, "z" * 100, "z" * 101]
    seen, wanted = set(), {}
    for number, text in enumerate(texts):
        data = text.encode()
        cut = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                cut[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        wanted[number] = bytes(c for c, gone in zip(data, cut) if not gone)
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeats.without_repeats(frame(spark, texts)).collect()}
    assert found == wanted
    assert sum(map(len, wanted.values())) < 0.8 * sum(len(t.encode()) for t in texts)


def test_licence_expressions():
    assert license_scan.evaluate("MIT OR GPL-2.0-only") == ({"mit", "gpl"}, license_scan.PERMISSIVE)
    assert license_scan.evaluate("MIT AND (GPL-2.0-only WITH Classpath-exception-2.0)") == ({"mit", "gpl"}, license_scan.WEAK_COPYLEFT)
    assert license_scan.evaluate("Apache-2.0 OR MIT AND GPL-3.0-only") == ({"apache", "mit", "gpl"}, license_scan.PERMISSIVE)
    for broken in ("", "MIT OR", "(MIT", "MIT)", "MIT MIT", "AND MIT"):
        assert license_scan.evaluate(broken) is None


def test_licence_places(spark):
    texts = ["The MIT-License, mit license", "Apache licenses", "x GNU General Public License v3 é mit license",
             "SPDX-License-Identifier: MIT OR Proprietary-1\nrest"]
    found = [tuple(r)[1:7] for r in license_scan.license_report(frame(spark, texts)).orderBy("doc_id").collect()]
    assert found[0] == (5, 2, 1, 3, "mit", "mit")
    assert found[1] == (2, 0, None, None, "", "")
    assert found[2] == (9, 2, 2, 7, "gpl,mit", "gpl,mit")
    assert found[3][5] == "mit,proprietary-1"


def test_licence_expressions_inside_other_text(spark):
    texts = {
        "<!-- SPDX-License-Identifier: MIT -->": ("mit", "permissive"), "SPDX-License-Identifier: MIT This file is old": ("mit", "permissive"),
        "SPDX-License-Identifier: (MIT OR GPL-2.0+) AND BSD-3-Clause. See below": ("bsd,gpl,mit", "permissive"),
        "SPDX-License-Identifier: GPL-3.0-only and so on it goes": ("gpl", "copyleft"), "SPDX-License-Identifier: MIT) rest": ("mit", "permissive"),
        "SPDX-License-Identifier: MIT AND (GPL-2.0-only see there": ("mit", "permissive"), "SPDX-License-Identifier: MIT.": ("mit", "permissive"),
        "SPDX-License-Identifier: mit or house-rules-1 as you like": ("house-rules-1,mit", "permissive"), "SPDX-License-Identifier: (MIT": ("", None),
    }
    found = license_scan.license_report(frame(spark, list(texts))).orderBy("doc_id").collect()
    assert [(r["labels"], r["terms"]) for r in found] == list(texts.values())


def test_creative_commons_forms(spark):
    texts = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc", "CC-BY": "cc-by", "cc by-sa 3.0": "cc-by-sa", "(CC BY-NC-ND)": "cc-by-nc-nd", "CC0 1.0": "cc0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa", "https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
        "Creative Commons Attribution 4.0": "cc-by", "a cc of it": "",
    }
    found = license_scan.license_report(frame(spark, list(texts))).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == list(texts.values())
    assert all((r["score"] > 0.7) == bool(r["labels"]) for r in found)
    for licence in ("CC-BY-NC-4.0", "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-3.0-IGO"):
        assert license_scan.evaluate(licence)[1] == license_scan.CLOSED
    assert license_scan.evaluate("CC-BY-4.0") == ({"cc-by"}, license_scan.PERMISSIVE)


def test_quality_measures():
    rng = random.Random(2)
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randrange(12))]
        windows = Counter(zip(words, words[1:], words[2:]))
        wanted = {at + k for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for k in range(3)}
        assert quality_rules.repeated_window_words(words) == len(wanted)


def test_quality_bands(spark):
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    varied = " ".join("".join(rng.choice(letters[:9]) for _ in range(rng.randrange(2, 9))) for _ in range(400))
    noise = " ".join("".join(chr(rng.randrange(33, 127)) for _ in range(30)) for _ in range(200))
    kept = [r["kept"] for r in quality_rules.quality_report(frame(spark, [varied, "word " * 400, noise])).orderBy("doc_id").collect()]
    assert kept == [True, False, False]


def test_every_chunk_counts(spark):
    rng = random.Random(11)
    varied = lambda size: " ".join("".join(rng.choice("abcdefghi") for _ in range(rng.randrange(2, 9))) for _ in range(size))[:size]
    noise = "".join(chr(rng.randrange(33, 127)) if k % 30 else " " for k in range(2_000))
    texts = [varied(20_480), varied(20_481), varied(8_192) + "word " * 820 + varied(16_384), varied(20_480) + noise]
    assert [r["kept"] for r in quality_rules.quality_report(frame(spark, texts)).orderBy("doc_id").collect()] == [True, True, False, False]


def test_encoding_matches_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    exact, coder = Tokenizer.from_file(path), bpe.WordBpe(open(path).read())
    rng = random.Random(4)
    texts = ["", "Don't STOP!", "a<|endoftext|>b <|x|>", "a" * 1_000, "!" * 1_000, "Straße ǅ İ é É", "日本語 नमस्ते 😀", "\x1c\x85\xa0x ½²3①"]
    texts += ["".join(rng.choice("abcdeéü'<|>st 0½!\n") for _ in range(rng.randrange(60))) for _ in range(500)]
    texts += ["".join(chr(rng.randrange(32, 0x2FFF)) for _ in range(20)) for _ in range(200)]
    for text, ids in zip(texts, coder.encode(texts)):
        known = exact.encode(text, add_special_tokens=False).ids
        assert ids == known, text
        assert coder.decode(ids) == exact.decode(known, skip_special_tokens=False)


def test_personal_data_patterns():
    # Made-up numbers and addresses.
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")

    def right(kind, text):
        numbers = re.sub("[^0-9]", "", text)
        if kind == 1:
            return all(int(part) <= 255 for part in text.split("."))
        if kind == 2:
            turned = [int(n) * (1 + at % 2) for at, n in enumerate(reversed(numbers))]
            return 16 <= len(numbers) <= 19 and sum(n // 10 + n % 10 for n in turned) % 10 == 0
        return kind == 0 or 8 <= len(numbers) <= 15

    rng = random.Random(5)
    for _ in range(3_000):
        text = "".join(rng.choice("a.b@-+ 0123456()%é\n") for _ in range(80))
        assert pii.pattern_spans(text) == [(kind, *m.span()) for kind, p in enumerate(patterns) for m in re.finditer(p, text) if right(kind, m[0])]


@pytest.fixture(scope="module")
def personal_data_model():
    return pii.train(pii.labelled_examples())


def test_personal_data_model_finds_what_it_was_shown(personal_data_model):
    # All numbers are made up; the cards' checksums are mostly wrong, so only the model can find them.
    rng = random.Random(21)
    forms = ["### ###-####", "(###) ###-####", "###-###-####", "###.###.####", "## ## ## ## ##", "################", "#### #### #### ####", "####-####-####-####", "card=################"]
    for form in forms:
        texts, spans = [], []
        for _ in range(100):
            before, number = prose(rng, 12) + " ", re.sub("#", lambda _: str(rng.randrange(10)), form)
            texts.append(f"{before}{number} {prose(rng, 9)}")
            spans.append((len(before) + number.find("=") + 1, len(before + number)))
        found = [{span[1:] for span in every} for _, every in pii.all_spans(texts, personal_data_model)]
        assert sum(span in own for span, own in zip(spans, found)) >= 95, form
    harmless = [f"{prose(rng, 9)} 2024-0{k % 9 + 1}-11 {prose(rng, 9)} {k}.5 times in 1999 2004 2011" for k in range(100)]
    assert sum(bool(every) for _, every in pii.all_spans(harmless, personal_data_model)) <= 2


def test_many_findings_in_one_text(personal_data_model):
    # Made-up card numbers.
    text = "card 4785380592391138 and " * 20_000
    (_, spans), = pii.all_spans([text], personal_data_model)
    assert len(spans) == 20_000
    assert pii.redact(text, spans) == "card <card> and " * 20_000


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(6)
    long = [prose(rng, 400) for _ in range(4)]
    texts = [prose(rng, 30) for _ in range(30)]
    for text in long:
        for _ in range(12):
            words = text.split()
            words[rng.randrange(400)] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0], "", " \n", "two words"]

    def fingerprint(text):
        words = text.lower().split()
        shingles = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = list(map(fingerprint, texts))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = simhash.near_duplicate_groups(frame(spark, texts)).orderBy("doc_id").collect()
    assert [r["fingerprint"] for r in found] == [f"{p:016x}" for p in prints]
    assert [r["component_id"] for r in found] == group
    assert len(set(group)) < len(texts) - 20


def test_large_buckets_are_compared_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE", 20)
    prints = [5 | 1 << k for k in range(3, 60)] + [127 << 50 | 1 << k for k in range(20)]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert len({roots[p] for p in prints}) == 2


def test_changed_questions_are_found(spark):
    question = "Maria drives 120 miles in 3 hours and then Maria rests; how far does she come in 5 hours at that speed"
    same = question.replace("Maria", "Peter").replace("120", "90").replace("3", "2")
    mixed = question.replace("Maria drives", "Peter drives").replace("3 hours", "3 days")
    merged = question.replace("Maria drives", "Peter drives").replace("3", "5")
    texts = ["Before it. " + question + " And after.", same, mixed, prose(random.Random(7), 300), merged]
    found = decontaminate.benchmark_leaks(frame(spark, texts), spark.createDataFrame([(9, question)], "item_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == {0, 1, 4}


def test_questions_in_other_letter_case_are_found(spark):
    question = "In Genève Élodie and Marco Rossi walk 12 km to Bern with Anna Weiß before Marco Rossi rests for 3 hours in Basel"
    texts = [question.upper(), "so " + question.lower(), question.title().replace("12", "15"), question.upper().replace("BERN", "ROME AND THEN")]
    found = decontaminate.benchmark_leaks(frame(spark, texts), spark.createDataFrame([(9, question)], "item_id long, text string"))
    assert {r["doc_id"]: r["share"] for r in found.collect()} == {0: 1, 1: 1, 2: 1}


def test_short_questions_are_found_in_long_texts(spark):
    before, after = prose(random.Random(9), 50), prose(random.Random(10), 50)
    texts = [f"{before} {middle} {after}" for middle in ("what is 12 + 7?", "What is 12 + 8?", "Who wrote Faust? Who wrote Faust?", "Who wrote Emma?")]
    texts += ["What is 30 + 4", "what", ""]
    items = spark.createDataFrame([(1, "What is 12 + 7"), (2, "Who wrote Faust?")], "item_id long, text string")
    found = decontaminate.benchmark_leaks(frame(spark, texts), items)
    assert sorted((r["doc_id"], r["item_id"], r["share"]) for r in found.collect()) == [(0, 1, 1), (2, 2, 1), (4, 1, 1)]


def test_shards_have_the_mixture(spark):
    rows = [(k, str(k % 97), "big" if k % 3 else f"s{k % 5}") for k in range(1_003)]
    found = sharding.interleaved_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=10).collect()
    sizes = Counter(r["shard"] for r in found)
    assert sorted(sizes) == list(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(size))
    for source, share in Counter(r[2] for r in rows).items():
        own = Counter(r["shard"] for r in found if r["source"] == source)
        assert all(abs(own[shard] - share / 10) <= 3 for shard in range(10))


def test_labelled_texts_are_whole(spark):
    texts = ["calm words " * 4_000 + "grubhead", "short text", "x" * 90_000]
    known = spark.createDataFrame([(0, 1), (1, 0), (2, 0)], "doc_id long, toxic int")
    sample = lambda **bound: list(zip(*labelled.labelled_sample(frame(spark, texts), known, "toxic", 5, 9, 10, **bound)))
    whole = sample()
    assert sorted(whole) == sorted(zip(texts, (1, 0, 0)))
    # A smaller sample is the start of the larger one, whatever the texts' lengths.
    assert sample(most_characters=1) == whole[:1]
    assert sample(most_characters=len(whole[0][0]) + 1) == whole[:2]


def test_quality_in_every_language(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    scores = quality_model.score_quality(docs, labels).where("held_out")
    known = scores.join(labels.where("quality is not null"), "doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    found = {}
    for r in known.select("lang", "quality", "predicted").collect():
        found.setdefault(r["lang"], []).append(r["quality"] == r["predicted"])
    assert len(found) == 4
    assert all(sum(right) > 0.9 * len(right) for right in found.values()), {name: sum(right) / len(right) for name, right in found.items()}


def test_classifiers_on_held_out_texts():
    rng = random.Random(8)
    good = [prose(rng, 120) for _ in range(120)]
    bad = [" ".join(word.upper() + "!!" for word in prose(rng, 120).split()) for _ in range(120)]
    texts, labels = [t for pair in zip(good, good, bad, bad) for t in pair][:240], [1, 1, 0, 0] * 60
    score = quality_model.scorer(quality_model.fit(texts, labels))
    assert all(score(prose(rng, 80)) > 0.7 > score(" ".join(w.upper() + "!!" for w in prose(rng, 80).split())) for _ in range(30))
    # Made-up insults.
    insult = lambda: f"{prose(rng, 40)} {rng.choice(['grubhead', 'grubface', 'snotling'])} {prose(rng, 40)}"
    texts = [insult() if k % 2 else prose(rng, 80) for k in range(400)]
    score = toxicity.fit(texts, [k % 2 for k in range(400)]).scorer()
    assert all(score(insult()) >= 0.5 > score(prose(rng, 80)) for _ in range(50))


def test_toxicity_is_learned_from_every_labelled_text(spark, monkeypatch):
    """More made-up texts than one task trains on: all are counted, and the averaged weights tell them apart."""
    monkeypatch.setattr(toxicity, "TEXTS_IN_TASK", 100)
    rng, began = random.Random(9), []
    texts = [f"{prose(rng, 20)} {'grubhead' if k % 2 else 'friend'} {prose(rng, 20)}" for k in range(2_400)]
    begin = toxicity.begin
    monkeypatch.setattr(toxicity, "begin", lambda counts, total: began.append(total.tolist()) or begin(counts, total))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    known = spark.createDataFrame([(k, k % 2) for k in range(2_400)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(docs, known, held_out=9).collect()
    assert began == [[1_200, 1_200]]
    assert all(r["predicted"] == r["doc_id"] % 2 for r in rows)


def test_toxicity_spreads_copies_and_keeps_words_in_little_room(spark, monkeypatch):
    """Two made-up texts, each 200 times: what training keeps is smaller than they are, and no task gets all copies."""
    monkeypatch.setattr(toxicity, "TEXTS_IN_TASK", 100)
    kept, settled = [], toxicity.settled
    monkeypatch.setattr(toxicity, "settled", lambda rows: kept.append(settled(rows)) or kept[-1])
    rng = random.Random(10)
    texts = [f"{prose(rng, 200)} grubhead", f"{prose(rng, 200)} friend"] * 200
    known = spark.createDataFrame([(k, 1 - k % 2) for k in range(400)], "doc_id long, toxic int")
    toxicity.score_toxicity(frame(spark, texts), known, held_out=9)
    parts = kept[0].groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.sum(F.octet_length(kept[0].columns[0])).alias("bytes")).collect()
    assert len(parts) == 4 and max(r["rows"] for r in parts) < 200 and sum(r["rows"] for r in parts) == 400
    assert sum(r["bytes"] for r in parts) < 0.75 * sum(map(len, texts))
