"""Licences, quality measures and leaked questions against plain models of their rules, on texts made up for the test."""

import random
import re

from catalogflow.llm import decontaminate, license_scan, quality_rules
from tests.llm.test_results import frame, prose

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def test_licence_places_match_brute_force(spark):
    rng = random.Random(31)
    parts = ["MIT", "mit", "License", "license", "LICENSES", "apache", "General", "public", "é", "x", "2"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", "-", "\n", ".", "_", ""]) for _ in range(rng.randrange(40))) for _ in range(400)]
    found = license_scan.license_report(frame(spark, texts)).orderBy("doc_id").collect()
    for text, row in zip(texts, found):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(at, label) for at in range(len(words)) for phrase, label in PHRASES.items() if words[at:at + phrase.count(" ") + 1] == phrase.split()]
        starts = [at for at, _ in places] or [None]
        assert tuple(row)[1:6] == (len(words), len(places), starts[0], starts[-1], ",".join(sorted({label for _, label in places}))), text
    assert sum(row["n_base"] > 1 for row in found) > 20


def test_common_licence_names(spark):
    texts = {
        "BSD 3-Clause License": "bsd", "under the GNU GPL v3": "gpl", "GPLv3": "gpl", "Apache 2.0 license": "apache", "MIT licence": "mit",
        "The Unlicense": "public-domain", "LGPLv3 or later": "lgpl", "SPDX-License-Identifier: GPLv2": "gpl", "SPDX-License-Identifier: LGPLv2.1+": "lgpl",
        "he is an apache, in a public place": "", "a clause of 3 parts": "",
    }
    found = license_scan.license_report(frame(spark, list(texts))).orderBy("doc_id").collect()
    assert [r["labels"] for r in found] == list(texts.values())
    assert license_scan.evaluate("GPLv2") == ({"gpl"}, license_scan.COPYLEFT)
    assert license_scan.evaluate("CC0-1.0") == ({"cc0"}, license_scan.PERMISSIVE)


def test_quality_measures_match_brute_force(spark):
    rng = random.Random(32)
    texts = ["".join(rng.choice(["a", "bé", "#", "$", "word", "|"]) + rng.choice([" ", " ", "\n", "\t", "\n\n", "\xa0"]) for _ in range(rng.randrange(90))) for _ in range(300)]
    for text, row in zip(texts, quality_rules.quality_report(frame(spark, texts)).orderBy("doc_id").collect()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[at:at + 3]) for at in range(len(words) - 2)]
        repeated = len({at + k for at, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
                                   len(words) < 50 or 100 * repeated > 50 * len(words))


def test_long_texts_may_hold_a_table(spark):
    rng = random.Random(33)
    varied = lambda size: " ".join("".join(rng.choice("abcdefghi") for _ in range(rng.randrange(2, 9))) for _ in range(size))[:size]
    table = "".join(f"| {k} | 0.00 | none | none |\n" for k in range(220))
    half = "".join(varied(4_096) + f"{k} the same line again and again\n" * 120 for k in range(18))
    texts = [varied(70_000) + "\n" + table + varied(70_000), varied(8_000) + "\n" + table + varied(8_000), half]
    assert [r["kept"] for r in quality_rules.quality_report(frame(spark, texts)).orderBy("doc_id").collect()] == [True, False, False]


QUESTION = ("A shop sells 10 boxes for 3 euros each and gives 20 percent back at the end of the week when Maria pays for all of them "
            "with a card that she got from the bank; how much does she pay for the boxes in the end")


def test_questions_with_several_changes_are_found(spark):
    merged = QUESTION.replace("10", "5").replace(" 3 ", " 5 ")
    texts = [merged, QUESTION.replace("20 percent", "20%"), QUESTION.replace("Maria", "Peter").upper(), merged.replace("Maria", "anna").lower(),
             QUESTION.replace("boxes for", "old red boxes for").replace("gives", "never ever gives").replace("pays", "then pays").replace("card", "small card")
             .replace("how much", "what then").replace("week", "long week")]
    found = decontaminate.benchmark_leaks(frame(spark, texts), spark.createDataFrame([(9, QUESTION)], "item_id long, text string"))
    assert {r["doc_id"] for r in found.collect()} == {0, 1, 2, 3}


def windows_found(question, document):
    """Shares of a question's five-word windows in a document, with placeholders for names and without."""
    def codes(text, names):
        words = re.findall(r"[^\W_]+", text)
        return words, ["<n>" if re.search("[0-9]", w) else "<N>" if names and w.istitle() else w.lower() for w in words]

    for names in (True, False):
        (asked, q), (written, d) = codes(question, names), codes(document, names)
        total = set()
        for line in range(-len(q), len(d)):
            same = [at for at in range(len(q) - 4) if 0 <= at + line <= len(d) - 5 and q[at:at + 5] == d[at + line:at + line + 5]]
            slots = {(asked[k].lower(), written[k + line].lower()) for at in same for k in range(at, at + 5) if q[k] in ("<n>", "<N>")}
            if len(same) >= 3 and len({slot for slot, _ in slots}) == len(slots):
                total |= set(same)
        yield len(total) / (len(q) - 4)


def test_leaks_match_brute_force(spark):
    rng = random.Random(34)
    word = lambda: rng.choice(["river", "stone", "Anna", "Peter", "12", "7", "seven", "Rome", "quiet", "lamps", "Oslo"])
    # Every window holds a name, so those between names never decide.
    questions = [" ".join(word() if at % 4 else rng.choice(["Anna", "Peter", "Rome", "Oslo"]) for at in range(30)) for _ in range(6)]
    texts = []
    for _ in range(150):
        words = rng.choice(questions).split()
        for _ in range(rng.randrange(5)):
            at = rng.randrange(30)
            words[at] = word()
        old, new = rng.choice([("12", "9"), ("Anna", "Marta"), ("12", "7"), ("7", "7")])
        text = " ".join(new if w == old else w for w in words)
        texts.append(f"{prose(rng, 5)} {rng.choice([text, text, text.upper()])} {prose(rng, 5)}")
    wanted = {(doc, item) for doc, text in enumerate(texts) for item, question in enumerate(questions) if max(windows_found(question, text)) >= 0.8}
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.benchmark_leaks(frame(spark, texts), items).collect()} == wanted
    assert 20 < len(wanted) < 140
