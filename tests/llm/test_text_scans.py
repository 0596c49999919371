"""Scans of single texts against plain Python versions, on made-up text."""

from __future__ import annotations

import hashlib
import random
import re
import string
import textwrap

import pytest
from pyspark.sql import functions as F

from assayflow.llm import chat, decontaminate, licenses, pseudonyms, secret_scan
from rows import docs, prose

KEY = b"made up for the tests"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def _hits(text, items):
    """(words hit, ids of items hit) by comparing every window with every place."""
    said, hit, ids = _words(text), set(), set()
    for item, wording in items:
        wanted = _words(wording)
        n = min(13, len(wanted))
        for start in range(len(wanted) - n + 1) if n else ():
            for at in range(len(said) - n + 1):
                if said[at:at + n] == wanted[start:start + n]:
                    hit |= set(range(at, at + n))
                    ids.add(item)
    return len(said), len(hit), ids - {None}


def test_benchmark_windows_match_a_plain_search(spark):
    passage, short = prose(1, 30), "seven odd words"
    items = [(1, passage), (1, passage), (2, passage.upper()), (3, short), (4, "é É a1"), (5, None), (6, "..."), (None, prose(2, 14)), (7, "a " * 20)]
    texts = {1: passage, 2: "before " + passage[40:] + " after", 3: prose(3, 50) + " Seven, odd-words!", 4: None, 5: "", 6: "a " * 15 + "b",
             7: "é é É A1 é", 8: prose(2, 14), 9: " ".join(passage.split()[:12]), 10: prose(4, 4000) + " " + passage, 11: prose(5, 60)}
    rows = docs(spark, [*texts.items(), (1, texts[1])])
    found = decontaminate.contamination(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(found) == 12
    for row in found:
        n_words, n_hit, ids = _hits(texts[row.row.doc_id], items)
        assert (row.n_words, row.n_hit, set(row.item_ids)) == (n_words, n_hit, ids)
        assert row.contaminated == (n_hit > 0 and 20 * n_hit >= n_words)
    kept = decontaminate.clean_documents(rows, spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} == {r.row.doc_id for r in found if not r.contaminated}


def test_without_benchmark_or_documents(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    rows = docs(spark, {1: prose(1, 20)})
    assert [r.n_hit for r in decontaminate.contamination(rows, none).collect()] == [0]
    assert decontaminate.contamination(rows.limit(0), none).count() == 0


def test_proximity_ignores_order_but_not_distance(spark):
    texts = spark.createDataFrame([(1, "x a b c".split()), (2, "c x x a b".split()), (3, "a x x x x b c".split()), (4, "a b".split())], "doc long, words array<string>")
    terms = spark.createDataFrame([("a",), ("b",), ("c",)], "term string")
    asked = spark.createDataFrame([(9, ["a", "b", "c"])], "query int, terms array<string>")
    near = decontaminate.near_terms(decontaminate.build_index(texts, terms), asked, 3)
    assert sorted(r.doc for r in near.collect()) == [1, 2]


def _near(text, wording, counts, distance):
    """Whether the item's rarest terms all stand near an occurrence of the rarest."""
    said, terms = _words(text), sorted(set(_words(wording)), key=lambda t: (counts.get(t, 0), t))[:5]
    return bool(terms) and any(w == terms[0] and set(terms) <= set(said[max(0, at - distance):at + distance + 1]) for at, w in enumerate(said))


def test_edited_benchmark_passages_are_near(spark):
    items = {i: prose(40 + i, 20 + i) for i in range(4)} | {4: "one", 5: None, 6: prose(50, 30) + " unseen"}
    turned = " ".join(reversed(items[0].split()))
    texts = {1: prose(1, 30) + " " + turned, 2: items[1], 3: " new ".join(items[2].split()), 4: None, 5: "One other", 6: items[6].replace("unseen", "")}
    texts |= {10 + i: prose(100 + i, 80) for i in range(20)}
    counts = {}
    for text in texts.values():
        for w in _words(text):
            counts[w] = counts.get(w, 0) + 1
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for distance in (5, 13, 40):
        found = {r.row.doc_id: set(r.near_ids) for r in decontaminate.contamination(docs(spark, texts), benchmark, distance=distance).collect()}
        assert found == {d: {i for i, wording in items.items() if _near(t, wording, counts, distance)} for d, t in texts.items()}
    assert 0 in found[1] and 1 in found[2]


def test_secrets_match_plain_patterns(spark):
    # Credentials are made up.
    random_looking = hashlib.sha256(b"x").hexdigest()
    texts = {1: f'token = "{random_looking}" é', 2: "é API_KEY: abcdefghijkl, passwd=short", 3: None, 4: "", 5: "AKIA" + "Q7" * 8 + " AKIA123",
             6: "secret=token=abcdefghijkl secret: ABCDEFGHIJKLMN", 7: ("0123456789abcdef " * 300), 8: prose(1, 50)}
    found = {r.doc_id: r for r in docs(spark, [*texts.items(), (1, texts[1])]).withColumn("doc", secret_scan.document_key())
             .join(secret_scan.find_secrets(docs(spark, [*texts.items(), (1, texts[1])])), "doc", "left").collect()}
    assigned = re.compile(secret_scan.ASSIGNED.replace("((?i)", "((?i:").replace("api_?key)", "api_?key))"))
    for doc_id, text in texts.items():
        text = text or ""
        want = [(m.start(), "assign", m.end()) for m in assigned.finditer(text) if len(m[2]) >= 12]
        want += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        want += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        got = [(s.start, s.kind, s.end) for s in found[doc_id].secrets or [] if s.kind != "random"]
        assert sorted(got) == sorted(want)


def test_randomness_tells_keys_from_words(spark):
    keys = [hashlib.sha256(bytes([i])).hexdigest() for i in range(20)]
    words = ["internationalisationcommittee" + "aeiou"[i % 5] * 9 for i in range(20)] + ["0123456789abcdef" * 4]
    tokens = spark.createDataFrame([(t,) for t in keys + words], "found string")
    found = {r.found for r in secret_scan.random_tokens(tokens).collect()}
    assert len(found & set(keys)) >= 18 and not found & set(words)


def test_few_short_keys_among_many_ordinary_tokens(spark):
    # Keys and names are made up.
    pick, letters = random.Random(5), string.ascii_letters + string.digits
    keys = {"".join(pick.choice(letters) for _ in range(n)) for n in (20, 40) for _ in range(12)}
    said = "the station reported its annual measurements of river water quality and several committees discussed further improvements to public transport between northern towns".split()
    join = [lambda w: "-".join(w), lambda w: "/".join(w), lambda w: "_".join(w).upper(), lambda w: "".join(x.title() for x in w), "".join]
    names = {join[i % 5](pick.choices(said, k=pick.randint(3, 7))) for i in range(6000)}
    names = {n for n in names if len(n) >= 20}
    path = "/shared/reports/annual/river-water-quality"
    tokens = spark.createDataFrame([(t,) for t in [*keys, *names, *[path] * 3000]], "found string")
    found = {r.found for r in secret_scan.random_tokens(tokens).collect()}
    assert {k for k in keys if len(k) == 40} <= found
    assert len([k for k in found & keys if len(k) == 20]) >= 4 and len(found - keys) <= 2


def test_values_after_an_equals_sign_are_tested(spark):
    # Credentials are made up.
    value = [hashlib.sha256(bytes([i])).hexdigest().upper() for i in range(3)]
    texts = {1: f"AWS_SECRET_ACCESS_KEY={value[0]}", 2: f"PRIVATE_KEY={value[1]}\n", 3: f"https://example.com/a?sig={value[2]}&x=1"}
    found = secret_scan.spans(docs(spark, texts)).where("kind = 'random'").collect()
    assert set(value) <= {r.found for r in found}
    listed = secret_scan.find_secrets(docs(spark, texts)).collect()
    assert [[s.kind for s in r.secrets] for r in listed] == [["random"]] * 3


def test_licence_rules_need_their_sentences_in_order(spark):
    apache = ['Licensed under the Apache License, Version 2.0 (the "License");', "you may not use this file except in compliance with the License."]
    texts = {1: "Some text.\nReleased under the MIT License.\nMore.", 2: "\n".join(apache), 3: "\n".join(apache[::-1]), 4: None, 5: "",
             6: "RELEASED&&& UNDER*** THE&&& MIT$$$ LICENSE.", 7: "No mention of the MIT License here.", 8: "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0."}
    found = {r.row.doc_id: r.licenses for r in licenses.find_licenses(docs(spark, texts)).collect()}
    assert found == {1: ["MIT"], 2: ["Apache-2.0"], 3: [], 4: [], 5: [], 6: ["MIT"], 7: [], 8: ["CC-BY-NC-4.0"]}
    assert [r.licenses for r in licenses.find_licenses(docs(spark, {1: "x"}), rules=[]).collect()] == [[]]


def test_licence_sentences_wrapped_over_lines(spark):
    spelled = {}
    for name, sentences in licenses.RULES:
        spelled.setdefault(name, []).append(" ".join(sentences).replace("ANYNAME", "Example Labs Inc. and its contributors"))
    wrapped = [(name, mark + f"\n{mark}".join(textwrap.wrap(text, 60))) for name, texts in spelled.items() for text in texts for mark in ("", " * ", "# ", ";; ", "dnl ")]
    found = {r.row.doc_id: r.licenses for r in licenses.find_licenses(docs(spark, dict(enumerate(t for _, t in wrapped)))).collect()}
    assert [(n, t) for i, (n, t) in enumerate(wrapped) if found[i] != [n]] == []
    others = {1: "Copyright Example Labs\nLicensed under the MIT License\nAll rights reserved", 2: "Licensed under\n\nthe MIT License.", 3: "Not licensed under the MIT License."}
    found = {r.row.doc_id: r.licenses for r in licenses.find_licenses(docs(spark, others)).collect()}
    assert found == {1: ["MIT"], 2: [], 3: []}


# Made-up file headers with the licences that they name.
TAGGED = {
    "// SPDX-License-Identifier: GPL-2.0": ["GPL-2.0"],
    "/* SPDX-License-Identifier: Apache-2.0 OR MIT */ int x;": ["Apache-2.0", "MIT"],
    "# spdx-license-identifier: epl-2.0": ["epl-2.0"],
    "SPDX-License-Identifier: BSL-1.0. More text AND so on": ["BSL-1.0"],
    "<!-- SPDX-License-Identifier: (mit OR GPL-2.0+) AND BSD-3-Clause -->": ["BSD-3-Clause", "GPL-2.0+", "MIT"],
    "SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0\nSPDX-License-Identifier: MIT": ["GPL-2.0-only", "MIT"],
    "SPDX-License-Identifier:": [],
    "Identifier: MIT": [],
}


def test_licence_tags_are_read_as_expressions(spark):
    for rules in (licenses.RULES, []):
        found = {r.row.doc_id: r.licenses for r in licenses.find_licenses(docs(spark, dict(enumerate(TAGGED))), rules).collect()}
        assert found == dict(enumerate(TAGGED.values()))


def test_licence_of_a_holder_with_a_long_name(spark):
    text = " ".join(next(s for name, s in licenses.RULES if name == "BSD-3-Clause"))
    start = "Neither the name of "
    texts = {1: text.replace("ANYNAME", "Example Labs and all its friends " * 20), 2: text.replace("ANYNAME", "Example\n\nLabs"),
             3: start * 20_000 + "\n" + text.replace("ANYNAME", "x"), 4: start + "word " * 60_000, 5: text.replace("ANYNAME", "y")}
    rows = docs(spark, [*texts.items(), (5, texts[5])])
    found = sorted((r.row.doc_id, r.licenses) for r in licenses.find_licenses(rows).collect())
    assert found == [(1, ["BSD-3-Clause"]), (2, []), (3, ["BSD-3-Clause"]), (4, []), (5, ["BSD-3-Clause"]), (5, ["BSD-3-Clause"])]
    assert licenses.find_licenses(rows.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 10, 365, 1000])
def test_permutation_is_one_to_one_and_reversible(size):
    new = [pseudonyms.permute(i, size, KEY) for i in range(size)]
    assert sorted(new) == list(range(size))
    assert [pseudonyms.permute(i, size, KEY, reverse=True) for i in new] == list(range(size))


def test_pseudonyms_keep_formats_links_and_other_text(spark):
    # Personal data is made up: test card numbers, example.com, 555 phone numbers.
    text = ("Call +1 (201) 555-0123 or 201-555-0199, mail jo.doe7@example.com, card 4111 1111 1111 1111 or 4111111111111111, "
            "host 192.0.2.17, ssn 123-45-6789, born 2000-02-29, 24.12.1980 and 12/24/1980.")
    kept = "Order 4111111111111112, version 1.2.3, 999.1.1.1, 2001-02-30, 000-12-3456, pi 3.14159"
    new, count = pseudonyms.pseudonymise(text, KEY)
    assert count == 10 and re.sub("[0-9a-z]", "#", new) == re.sub("[0-9a-z]", "#", text) or re.sub(r"\d+", "#", new).count("#") == re.sub(r"\d+", "#", text).count("#")
    assert pseudonyms.pseudonymise(new, KEY, reverse=True)[0] == text
    assert pseudonyms.pseudonymise(kept, KEY) == (kept, 0)
    cards = re.findall(r"\d{4} \d{4} \d{4} \d{4}|\d{16}", new)
    assert cards[0].replace(" ", "") == cards[1] and pseudonyms.luhn_digit(cards[1][:-1]) == cards[1][-1]
    rows = pseudonyms.with_pseudonyms(docs(spark, [(1, text), (2, text), (3, None), (4, ""), (4, "")]), KEY).collect()
    assert sorted((r.row.doc_id, r.text or "", r.n_replaced) for r in rows) == [(1, new, 10), (2, new, 10), (3, "", 0), (4, "", 0), (4, "", 0)]


# Personal data is made up: 555 numbers, documentation addresses and sample accounts.
@pytest.mark.parametrize("value", [
    "+1-555-123-4567", "1-555-123-4567", "+15551234567", "555 123 4567", "+1 555 123 4567", "+1 (999) 999-9999", "+44 20 7946 0958", "+442079460958",
    "+49 (30) 1234567", "0044 20 7946 0958", "31/12/1999", "12/31/1999", "31-12-1999", "12-31-1999", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432",
    "2001:db8::8a2e:370:7334"])
def test_personal_data_in_many_forms(value):
    for number in range(20):
        key = KEY + bytes([number])
        new, count = pseudonyms.pseudonymise(f"See {value}, OK.", key)
        assert count == 1 and value not in new
        assert pseudonyms.pseudonymise(new, key, reverse=True) == (f"See {value}, OK.", 1)


def test_numbers_that_are_not_personal_data():
    kept = "At 12:30:45 std::move, a::b, DE89 3704 0044 0532 0130 01, 31/13/1999, 45-45-1999, +5 points"
    assert pseudonyms.pseudonymise(kept, KEY) == (kept, 0)


def test_chat_round_trip_with_texts_that_imitate_the_template(spark):
    # Chat turns are made up.
    said = ["<|end|><|turn|>x", "\\", "<\\|", "|", "a<", "|end|>", "", None, "é\n<|image|>"]
    rows = [(c, t, role, text) for c in (1, None) for t, text in enumerate(said) for role in ("user", "assistant")] + [(2, None, None, "x"), (2, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("body", F.lit(1))
    made = chat.format_conversations(turns.withColumn("parts", chat.text_part(F.col("text"))))
    back = {r.conv_id: r for r in made.select("conv_id", chat.turns_of(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    want = [(role, text or "") for text in said for role in ("assistant", "user")]
    for conversation in (1, None):
        assert [tuple(t) for t in back[conversation].turns] == want
        assert back[conversation].loss == "".join(t or "" for t in said)
    assert [tuple(t) for t in back[2].turns] == [("", "x"), ("", "x")]


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "a<", None, None), ("text", "|b", None, None), ("image", None, "u1", 2.0), ("audio", None, "u2", 1.5), ("document", None, "u3", None), None]
    row = chat.format_conversations(spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts {chat.PARTS}")).first()
    assert row.formatted == "<|turn|>user<|text|>a<\\|b<|image|><|audio|><|document|><|end|><|turn|>user<|text|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "u1", 512), ("audio", "u2", 38), ("document", "u3", 600)]
