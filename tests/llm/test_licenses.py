"""Licence notices: the plain phrases against a word-by-word scan, suppression on small texts."""

from __future__ import annotations

import random
import re

from quotebook.llm.licenses import CLAUSES, PHRASES, SIGNATURES, find_licenses, license_summary, rules
from tests.llm.rows import documents, words


def test_rules_are_many_and_distinct():
    assert len(rules()) > 250 and len({r[4] for r in rules()}) == len(rules())
    written = (SIGNATURES + "\n" + CLAUSES).splitlines()
    assert len({line.split(";", 2)[2] for line in written}) == len(written) > 250


def examples(pattern):
    """Texts that match a rule: one for each choice of its alternatives."""
    if group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        choices = group[1].split("|") + [""] * bool(group[2])
        return [e for c in choices for e in examples(pattern[:group.start()] + c + pattern[group.end():])]
    return [re.sub(r"\[(.).*?\]", r"\1", re.sub(r".\?", "", pattern))]


def test_every_rule_passes_its_keyword():
    for _, _, _, keyword, pattern in rules():
        if "redistributed) under" not in pattern:      # grants have the keywords of the names behind them
            for example in examples(pattern):
                assert re.fullmatch(pattern, example) and f" {keyword}" in f" {example}", (keyword, example)


def test_phrases_equal_a_plain_scan(spark):
    rng = random.Random(9)
    parts = ["GNU", "general", "public", "license", "Apache", "CC", "by", "BY", "MIT", "mit license", "x", "é", "apache license",
             "GNU General Public License", "version", "2.0", "the"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", ", ", "\n", "", "\t "]) for _ in range(rng.randint(0, 40))) for _ in range(250)]
    texts += [None, "", " ", "?", "cc by" * 3, "cc by " * 3000, "word " * 20_000 + "MIT License", "CC-BY\x7f4"]
    found = {r.doc_id: r for r in license_summary(find_licenses(documents(spark, texts).repartition(3), ["doc_id"])).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        own, places = words(text), []
        for phrase, label in PHRASES.items():
            phrase = phrase.split()
            places += [(at, label) for at in range(len(own)) if own[at:at + len(phrase)] == phrase]
        starts, labels = [p[0] for p in places], sorted({p[1] for p in places})
        r = found[i]
        assert (r.n_words, r.n_base, r.base_labels) == (len(own), len(places), ",".join(labels)), text
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert set(labels) <= set(r.labels.split(",")) and (r.score > 0) >= bool(places)


def test_names_without_other_words(spark):
    texts = ["Expat license", "0BSD"]
    rows = license_summary(find_licenses(documents(spark, texts), ["doc_id"])).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["mit", "0bsd"]


def test_licence_texts_without_names(spark):
    texts = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided",
             "Code is AGPL-3.0", "You may not use this file except in compliance with the License."]
    rows = license_summary(find_licenses(documents(spark, texts), ["doc_id"])).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == ["bsd", "isc", "agpl-3.0", "apache-2.0"]


def test_overlaps_and_priorities(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: BSD-3-Clause",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
             "a bsd license", "no notice"]
    rows = license_summary(find_licenses(documents(spark, texts), ["doc_id"])).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in rows] == [
        ("apache,apache-2.0", 0.9), ("bsd-3-clause", 1.0), ("gpl,gpl-3.0", 0.9), ("cc-by,cc-by-nc-4.0", 0.9), ("bsd", 0.6), ("", 0.0)]
    assert find_licenses(documents(spark, []), ["doc_id"]).count() == 0


def test_notices_as_licences_ask_for_them(spark):
    notices = {
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": "mpl-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0": "epl-2.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-4.0",
        "You must give appropriate credit, provide a link to the license, and indicate if changes were made.": "cc-by",
        "such that the Copyright Holder maintains some semblance of artistic control over the package": "artistic-1.0",
        "This library is free software; you can redistribute it and/or modify it under the same terms as Perl itself.": "perl-5",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License": "agpl,agpl-3.0",
        "The origin of this software must not be misrepresented; you must not claim that you wrote it.": "zlib",
        "The Software shall be used for Good, not Evil.": "json",
        "Apache License 2.0": "apache,apache-2.0", "Apache License v2.0": "apache,apache-2.0", "EPL-1.0 or MPL 1.1": "epl-1.0,mpl-1.1",
        "Eclipse Public License 2.0": "epl-2.0", "Boost Software License 1.0": "bsl-1.0",
        # Keywords count at the start of words only, and ordinary prose has no notice.
        "The committee discussed a permit for the common market; a python ate free art in the open.": "",
    }
    rows = license_summary(find_licenses(documents(spark, list(notices)), ["doc_id"])).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(notices.values())
