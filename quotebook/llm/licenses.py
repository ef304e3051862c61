"""Detect licence notices with ordered signature rules, using DataFrame functions only.

Texts are reduced to lower-case words parted by single spaces, so a rule is a short
regular expression over words.  A rule runs only on texts that hold its keyword.  Where
detections overlap, one that lies inside a detection of the same or a higher priority
is dropped: the "MIT license" inside "SPDX-License-Identifier: MIT license" adds nothing.
Four plain phrases are always reported, whatever overlaps them.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that are reported wherever their words stand consecutively, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Label; start of a word, or words, without which the rule can't match; pattern over lower-case words.
# Names of licences.
SIGNATURES = """
0bsd; 0bsd; 0bsd(?: license)?
0bsd; bsd; (?:zero clause bsd|bsd zero clause)(?: license)?
afl-3.0; academic; academic free license(?: afl)?(?: v| version)? ?3 0
agpl-3.0; affero; gnu affero general public license(?: agpl)?(?: as published by the free software foundation)?(?: either)?(?: v ?| version | )3(?: 0)?
agpl; affero; (?:gnu )?affero general public license
apache-1.1; apache; apache(?: software)? license(?: v ?| version | )1 1
apache-2.0; apache; apache(?: software)? license(?: v ?| version | )2(?: 0)?
apache-2.0; asl 2; asl 2 0
artistic-1.0; artistic; artistic license(?: v ?| version | )1 0
artistic-2.0; artistic; artistic license(?: v ?| version | )2 0
artistic; artistic; artistic license
beerware; beerware; beerware license
beerware; beer ware; beer ware license
bsd-2-clause; bsd; (?:simplified|2 clause|two clause) bsd(?: license)?|bsd (?:2|two) clause(?: license)?
bsd-2-clause; freebsd; freebsd license
bsd-3-clause; bsd; (?:new|modified|revised|3 clause|three clause) bsd(?: license)?|bsd (?:3|three) clause(?: license)?
bsd-4-clause; bsd; (?:original|4 clause|four clause) bsd(?: license)?|bsd (?:4|four) clause(?: license)?
bsd; bsd; bsd(?: style)? licen[cs]e
bsl-1.0; boost; boost software license(?:(?: v ?| version | )1 0)?
busl-1.1; business; business source license(?:(?: v ?| version | )1 1)?
cc0-1.0; cc0; cc0(?: 1 0)?(?: universal)?
cc0-1.0; dedication; creative commons public domain dedication
cc-by-1.0; cc; cc by 1 0
cc-by-2.0; cc; cc by 2 0
cc-by-2.5; cc; cc by 2 5
cc-by-3.0; cc; cc by 3 0
cc-by-4.0; cc; cc by 4 0
cc-by-sa-2.0; cc; cc by sa 2 0
cc-by-sa-2.5; cc; cc by sa 2 5
cc-by-sa-3.0; cc; cc by sa 3 0
cc-by-sa-4.0; cc; cc by sa 4 0
cc-by-sa; cc; cc by sa
cc-by-nd-3.0; cc; cc by nd 3 0
cc-by-nd-4.0; cc; cc by nd 4 0
cc-by-nd; cc; cc by nd
cc-by-nc-2.0; cc; cc by nc 2 0
cc-by-nc-3.0; cc; cc by nc 3 0
cc-by-nc-4.0; cc; cc by nc 4 0
cc-by-nc; cc; cc by nc
cc-by-nc-sa-3.0; cc; cc by nc sa 3 0
cc-by-nc-sa-4.0; cc; cc by nc sa 4 0
cc-by-nc-sa; cc; cc by nc sa
cc-by-nc-nd-3.0; cc; cc by nc nd 3 0
cc-by-nc-nd-4.0; cc; cc by nc nd 4 0
cc-by-nc-nd; cc; cc by nc nd
cc-by-4.0; creative; creative commons attribution 4 0(?: international)?
cc-by-3.0; creative; creative commons attribution 3 0(?: unported)?
cc-by-sa-4.0; creative; creative commons attribution share ?alike 4 0(?: international)?
cc-by-sa-3.0; creative; creative commons attribution share ?alike 3 0(?: unported)?
cc-by-nc-4.0; creative; creative commons attribution non ?commercial 4 0(?: international)?
cc-by-nc-sa-4.0; creative; creative commons attribution non ?commercial share ?alike 4 0(?: international)?
cc-by-nc-nd-4.0; creative; creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0(?: international)?
cc-by; creative; creative commons attribution(?: license)?
cc; creative; creative commons license
cddl-1.0; distribution; common development and distribution license(?: cddl)?(?:(?: v ?| version | )1 0)?
cecill-2.1; cecill; cecill(?: free software license agreement)?(?: v ?| version | )2 1
cpl-1.0; common; common public license(?:(?: v ?| version | )1 0)?
ecl-2.0; educational; educational community license(?:(?: v ?| version | )2 0)?
epl-1.0; eclipse; eclipse public license(?: v ?| version | )1 0
epl-2.0; eclipse; eclipse public license(?: v ?| version | )2 0
epl; eclipse; eclipse public license
eupl-1.2; european; european union public licen[cs]e(?: eupl)?(?:(?: v ?| version | )1 2)?
gfdl-1.2; documentation; gnu free documentation license(?: v ?| version | )1 2
gfdl-1.3; documentation; gnu free documentation license(?: v ?| version | )1 3
gfdl; documentation; gnu free documentation license
gpl-1.0; general; gnu general public license(?: v ?| version | )1(?: 0)?
gpl-2.0; general; gnu general public license(?: gpl)?(?: as published by the free software foundation)?(?: either)?(?: v ?| version | )2(?: 0)?
gpl-3.0; general; gnu general public license(?: gpl)?(?: as published by the free software foundation)?(?: either)?(?: v ?| version | )3(?: 0)?
gpl-2.0; gpl; (?:gnu )?gpl ?v?(?: version )?2(?: 0)?|gplv2
gpl-3.0; gpl; (?:gnu )?gpl ?v?(?: version )?3(?: 0)?|gplv3
hpnd; historical; historical permission notice and disclaimer
isc; isc; isc licen[cs]e
lgpl-2.0; lgpl; (?:gnu )?lgpl ?v?(?: version )?2(?: 0)?
lgpl-2.1; lgpl; (?:gnu )?lgpl ?v?(?: version )?2 1
lgpl-3.0; lgpl; (?:gnu )?lgpl ?v?(?: version )?3(?: 0)?
lgpl-2.1; lesser; gnu lesser general public license(?: lgpl)?(?: v ?| version | )2 1
lgpl-3.0; lesser; gnu lesser general public license(?: lgpl)?(?: v ?| version | )3(?: 0)?
lgpl; lesser; (?:gnu )?lesser general public license
lppl-1.3c; latex; latex project public license(?:(?: v ?| version | )1 3c?)?
mit; x11; (?:the )?(?:mit x11|x11 mit) licen[cs]e
mit; expat; (?:the )?expat licen[cs]e
mit-0; mit no attribution; mit no attribution
mit-0; mit 0; mit 0
mpl-1.1; mozilla; mozilla public license(?: mpl)?(?: v ?| version | )1 1
mpl-2.0; mozilla; mozilla public license(?: mpl)?(?: v ?| version | )2 0
mpl; mozilla; mozilla public license
ms-pl; microsoft; microsoft public license
ms-rl; microsoft; microsoft reciprocal license
ncsa; illinois; university of illinois(?: ncsa)? open source license
odbl-1.0; database; open (?:data commons open )?database license(?: odbl)?(?:(?: v ?| version | )1 0)?
odc-by-1.0; commons; open data commons attribution license
ofl-1.1; font; sil open font license(?:(?: v ?| version | )1 1)?
openssl; openssl; openssl license
osl-3.0; open; open software license(?: v ?| version | )3 0
php-3.01; php; php license(?:(?: v ?| version | )3 01)?
postgresql; postgresql; postgresql licen[cs]e
public-domain; public; (?:released into|placed in|dedicated to) the public domain
python-2.0; python; python software foundation license(?:(?: v ?| version | )2(?: 0)?)?
ruby; ruby; ruby license
sspl-1.0; server; server side public license
unlicense; unlicense; (?:the )?unlicense
upl-1.0; universal; universal permissive license
vim; vim license; vim license
w3c; w3c; w3c software(?: notice and)? license
wtfpl; wtfpl; wtfpl
x11; x11; x11 license
zlib; zlib; zlib(?: libpng)? license
zpl-2.1; zope; zope public license(?:(?: v ?| version | )2 1)?
agpl-3.0; agpl; (?:gnu )?agpl ?v?(?: version )?3(?: 0)?
agpl; agpl; (?:gnu )?agpl
lgpl; lgpl; (?:gnu )?lgpl
lgpl-2.1; lesser; gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-3.0; lesser; gnu lesser general public license as published by the free software foundation either version 3
proprietary; confidential; proprietary and confidential
all-rights-reserved; reserved; all rights reserved
apache-2.0; apache; apache ?v?2(?: 0)?
mpl-2.0; mpl; mpl ?v?2(?: 0)?
mpl-1.1; mpl; mpl ?v?1 1
epl-1.0; epl; epl ?v?1 0
epl-2.0; epl; epl ?v?2 0
cddl-1.0; cddl; cddl(?: ?v?1 0)?
eupl-1.2; eupl; eupl ?v?1 2
gfdl; gfdl; (?:gnu )?gfdl
gpl; gpl; (?:gnu )?gpl
adaptive-1.0; adaptive; adaptive public license
aladdin; aladdin; aladdin free public license
apsl-2.0; apple; apple public source license(?:(?: v ?| version | )2 0)?
blueoak-1.0.0; blue; blue oak model license(?:(?: v ?| version | )1 0 0)?
catosl-1.1; computer; computer associates trusted open source license
cdla-permissive; community; community data license agreement permissive
cdla-sharing; community; community data license agreement sharing
cecill-b; cecill; cecill b
cecill-c; cecill; cecill c
cern-ohl; cern; cern open hardware licen[cs]e
commons-clause; commons; commons clause(?: license condition)?
cpal-1.0; common; common public attribution license
dsl; design; design science license
edl-1.0; eclipse; eclipse distribution license
efl-2.0; eiffel; eiffel forum license
elastic-2.0; elastic; elastic license(?:(?: v ?| version | )2(?: 0)?)?
fair; fair; fair license
fal-1.3; free; free art license
frameworx-1.0; frameworx; frameworx open license
ftl; freetype; freetype (?:project )?license
gpl-2.0-classpath; classpath; (?:with (?:the )?)?classpath exception
hippocratic; hippocratic; hippocratic license
icu; icu; icu license
ijg; jpeg; independent jpeg group license
info-zip; info; info zip license
intel; intel; intel open source license
ipl-1.0; ibm; ibm public license
llama; llama; llama [0-9](?: [0-9])? community license(?: agreement)?
lpl-1.02; lucent; lucent public license
mulanpsl-2.0; mulan; mulan permissive software license
nasa-1.3; nasa; nasa open source agreement
naumen; naumen; naumen public license
ngpl; nethack; nethack general public license
nokia; nokia; nokia open source license
npl-1.1; netscape; netscape public license
oldap-2.8; openldap; openldap public license
openrail; openrail; (?:creative ml |bigscience )?openrail(?: m)?(?: license)?
opl-1.0; open; open publication license
pddl-1.0; open; open data commons public domain dedication(?: and)? license
polyform-noncommercial; polyform; polyform noncommercial license
polyform-shield; polyform; polyform shield license
polyform-small-business; polyform; polyform small business license
qpl-1.0; public; q public license
rpl-1.5; reciprocal; reciprocal public license
rpsl-1.0; realnetworks; realnetworks public source license
simpl-2.0; simple; simple public license
sissl; sun; sun industry standards source license
sleepycat; sleepycat; sleepycat license
spl-1.0; sun; sun public license
vsl-1.0; vovida; vovida software license
watcom-1.0; sybase; sybase open watcom public license
wxwindows; wxwindows; wxwindows library licen[cs]e
xnet; net; x net license
zend-2.0; zend; zend (?:engine )?license
""".strip()

# Sentences of the licences themselves and of the notices they ask for, in the same form.
CLAUSES = """
0bsd; permission; permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software
agpl-3.0; contrast; by contrast our general public licenses are intended to guarantee your freedom to share and change all versions of a program
agpl-3.0; remotely; interacting with it remotely through a computer network
agpl; received; you should have received a copy of the gnu affero general public license
agpl; redistribute; you can redistribute it and(?: or)? modify it under the terms of the gnu affero general public license
apache-1.1; derived; products derived from this software may not be called apache nor may apache appear in their name
apache-2.0; agreed; unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
apache-2.0; compliance; you may not use this file except in compliance with the license
apache-2.0; contributor; each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
artistic-1.0; prominent; insert a prominent notice in each changed file stating how and when you changed that file
artistic-1.0; semblance; the copyright holder maintains some semblance of artistic control
artistic-1.0; verbatim; verbatim copies of the source form of the standard version of this package
artistic-2.0; establishes; this license establishes the terms under which a given free software package may be copied modified distributed
artistic-2.0; verbatim; verbatim copies of the source form of the standard version of this package in any medium without restriction
beerware; beer in return; you can buy me a beer in return
blessing; evil; may you do good and not evil
bsd-2-clause-patent; contributor; each copyright holder and contributor hereby grants to those receiving rights under this license a perpetual
bsd-3-clause-clear; patent; no express or implied licenses to any party s patent rights are granted by this license
bsd-3-clause-no-nuclear; nuclear; maintenance of any nuclear facility
bsd-3-clause; endorse; may be used to endorse or promote products derived from this software
bsd-4-clause; advertising; all advertising materials mentioning features or use of this software
bsd-4-clause; california; this product includes software developed by the university of california
bsd; redistribution; redistribution and use in source and binary forms with or without modification are permitted
bsd; redistributions; redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer
bsd; redistributions; redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
bsl-1.0; disclaimer; this entire statement including the above license grant this restriction and the following disclaimer must be included in all copies
bsl-1.0; permission; permission is hereby granted free of charge to any person or organization obtaining a copy
busl-1.1; licensor; the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
bzip2; bzip2; this program bzip2 the associated library libbzip2 and all documentation
cc-by-nc; commercial; you may not use the material for commercial purposes
cc-by-nd; remix; if you remix transform or build upon the material you may not distribute the modified material
cc-by-sa; remix; if you remix transform or build upon the material you must distribute your contributions under the same license as the original
cc-by; credit; you must give appropriate credit provide a link to the license and indicate if changes were made
cc0-1.0; affirmer; affirmer hereby overtly fully permanently irrevocably and unconditionally waives
cc0-1.0; waived; has waived all copyright and related or neighboring rights
cc; creative; is provided under the terms of this creative commons public license
cddl-1.0; conditioned; conditioned upon your compliance with section 3 1 below and subject to third party intellectual property claims the initial developer hereby grants you
cecill; cecill; (?:ce logiciel est r[ée]gi par|this software is governed by) (?:la licence|the) cecill
commons-clause; grant; the license does not grant to you the right to sell the software
cpl-1.0; accompanying; the accompanying program is provided under the terms of this common public license
elastic-2.0; hosted; you may not provide the software to third parties as a hosted or managed service
epl-1.0; accompanying; this program and the accompanying materials are made available under the terms of the eclipse public license (?:v ?|version )?1 0
epl-2.0; accompanying; this program and the accompanying materials are made available under the terms of the eclipse public license (?:v ?|version )?2 0
epl-2.0; secondary; this source code may also be made available under the following secondary licenses
epl; accompanying; the accompanying program is provided under the terms of this eclipse public license
fsfap; copying; copying and distribution of this file with or without modification are permitted in any medium without royalty
gfdl; invariant; with no invariant sections no front cover texts and no back cover texts
gpl-2.0-classpath; linking; linking this library statically or dynamically with other modules is making a combined work based on this library
gpl-2.0; contrast; by contrast the gnu general public license is intended to guarantee your freedom to share and change free software
gpl-3.0; contrast; by contrast the gnu general public license is intended to guarantee your freedom to share and change all versions of a program
gpl-3.0; copyleft; the gnu general public license is a free copyleft license for software and other kinds of works
gpl; received; you should have received a copy of the gnu general public license
gpl; redistribute; you can redistribute it and(?: or)? modify it under the terms of the gnu general public license
hpnd; permission; permission to use copy modify and(?: or)? distribute this software and its documentation for any purpose and without fee is hereby granted
ijg; jpeg; this software is based in part on the work of the independent jpeg group
ipl-1.0; accompanying; the accompanying program is provided under the terms of this ibm public license
isc; permission; permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided
json; evil; the software shall be used for good not evil
lgpl-2.0; specially; the library general public license applies to some specially designated free software foundation software
lgpl-2.1; specially; the lesser general public license applies to some specially designated software packages
lgpl-3.0; incorporates; this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license
lgpl; received; you should have received a copy of the gnu (?:lesser|library) general public license
lgpl; redistribute; you can redistribute it and(?: or)? modify it under the terms of the gnu (?:lesser|library) general public license
lppl-1.3c; latex; this work may be distributed and(?: or)? modified under the conditions of the latex project public license
mit; permission; permission is hereby granted free of charge to any person obtaining a copy
mit; substantial; the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mpl-1.1; developer; the initial developer hereby grants you a world wide royalty free non exclusive license subject to third party intellectual property claims
mpl-1.1; mozilla; the contents of this file are subject to the mozilla public license version 1 1
mpl-2.0; covered; covered software is provided under this license on an as is basis
mpl-2.0; mozilla; this source code form is subject to the terms of the mozilla public license v ?2 0
mpl-2.0; mpl; if a copy of the mpl was not distributed with this file you can obtain one at
ms-rl; reciprocal; reciprocal grants for any file you distribute that contains code from the software
ncsa; permission; permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software
ofl-1.1; font; neither the font software nor any of its individual components in original or modified versions may be sold by itself
ofl-1.1; font; the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects
openssl; openssl; this product includes software developed by the openssl project
perl-5; perl; under the same terms as (?:the )?perl(?: 5)?(?: itself| programming language)?
php-3.01; php; this product includes php software freely available from
postgresql; permission; permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
public-domain; public; this (?:work|file|software|code|program) is in the public domain
python-2.0; psf; psf is making python available to licensee on an as is basis
ruby; verbatim; verbatim copies of the source form of the software without restriction
ssleay; cryptographic; this product includes cryptographic software written by eric young
sspl-1.0; functionality; if you make the functionality of the program or a modified version available to third parties as a service
unicode; data; obtaining a copy of (?:the unicode )?data files and any associated documentation
unlicense; dedicate; dedicate any and all copyright interest in the software to the public domain
unlicense; unencumbered; this is free and unencumbered software released into the public domain
vim; distributing unmodified; there are no restrictions on distributing unmodified copies of vim
w3c; royalty; with or without modification for any purpose and without fee or royalty is hereby granted
wtfpl; fuck; do what the fuck you want to(?: public license)?
x11; dealings; to promote the sale use or other dealings in this software without prior written authorization
zlib; altered; altered source versions must be plainly marked as such
zlib; altered; this notice may not be removed or altered from any source distribution
zlib; misrepresented; the origin of this software must not be misrepresented
""".strip()

_GRANT = "(?:licensed|released|distributed|published|available|redistributed) under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
# Priorities: 1 a machine-readable tag, 2 a grant under a licence or the licence's own words, 3 its name alone.
_SCORES = {1: 1.0, 2: 0.9, 3: 0.6}

_RULE = "number int, priority int, label string, pattern string"
_GROUPS = f"array<struct<start string, rules array<struct<{_RULE}>>>>"


def rules() -> list[tuple[int, int, str, str, str]]:
    """``(number, priority, label, keyword, pattern)``: the phrases first, with priority 0, then all others.

    Every name counts alone and behind words that grant the licence; every label
    also has a rule for the SPDX tag that names it.
    """
    found = [(0, label, phrase, phrase) for phrase, label in PHRASES.items()]
    signatures, clauses = ([tuple(part.strip() for part in line.split(";", 2)) for line in lines.splitlines()]
                           for lines in (SIGNATURES, CLAUSES))
    for label in dict.fromkeys(label for label, *_ in signatures + clauses):
        tag = " ".join(label.replace(".", " ").replace("-", " ").split())
        found.append((1, label, "spdx", f"spdx license identifier {tag}(?: only| or later)?"))
    found += [(2, label, keyword, f"(?:{pattern})") for label, keyword, pattern in clauses]
    found += [(2, label, keyword, f"{_GRANT}(?:{pattern})") for label, keyword, pattern in signatures]
    found += [(3, label, keyword, f"(?:{pattern})") for label, keyword, pattern in signatures]
    found += [(2, label, phrase, f"{_GRANT}{phrase}") for phrase, label in PHRASES.items()]
    return [(number, *rule) for number, rule in enumerate(found)]


def _starts_any(keywords: list[str]) -> str:
    """A pattern whose group is the longest keyword behind a space; by first letter, so that most words fail at once."""
    by_letter = {}
    for keyword in sorted(keywords, reverse=True):
        by_letter.setdefault(keyword[0], []).append(keyword[1:])
    return f" (?=({'|'.join(f'{letter}(?:{"|".join(rest)})' for letter, rest in by_letter.items())}))"


def _plain_words(text: Column) -> Column:
    """The text's lower-case words, each between single spaces; two spaces if there are none."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    spaced = F.regexp_replace(F.translate(F.coalesce(text.cast("string"), F.lit("")), capitals, capitals.lower()),
                              r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.trim(spaced), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def find_licenses(documents: DataFrame, carry: list[str], text: str = "text") -> DataFrame:
    """Licence notices of every text; a null text is empty.

    Returns ``row`` (the columns named by ``carry``), ``n_words``, and ``detections``: an
    array of ``label``, ``priority``, ``first`` and ``past`` (word numbers, end exclusive)
    by place.  Priority 0 marks the plain phrases; the others are those left after
    suppression.
    """
    by_keyword = {}
    for number, priority, label, keyword, pattern in rules():
        by_keyword.setdefault(keyword, []).append(
            {"number": number, "priority": priority, "label": label, "pattern": f"(?<= ){pattern}(?= )"})
    # As one constant; hundreds of single ones take longer to plan than many texts to scan.
    groups = F.from_json(F.lit(json.dumps([{"start": k, "rules": r} for k, r in by_keyword.items()])), _GROUPS)
    words = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.monotonically_increasing_id().alias("id"),
        _plain_words(F.col(f"`{text}`")).alias("words"))
    # Every text keeps one row that stands for no rule.
    no_rule = F.from_json(F.lit('{"number": -1}'), _RULE)
    # One pass finds all keywords; most texts have none.  As a lambda's argument they are computed once a text.
    starts = F.array_distinct(F.regexp_extract_all("words", F.lit(_starts_any(list(by_keyword))), F.lit(1)))
    opened = F.transform(F.array(starts), lambda found: F.when(F.size(found) > 0, F.flatten(F.transform(
        F.filter(groups, lambda g: F.exists(found, lambda s: F.startswith(s, g.start))), lambda g: g.rules))))
    gated = words.select(
        "row", "id", "words", F.when(F.octet_length("words") > 2, _spaces(F.col("words")) - 1).otherwise(0).cast("long").alias("n_words"),
        F.concat(F.array(no_rule), F.coalesce(opened[0], F.slice(F.array(no_rule), 1, 0))).alias("rules"))
    # There is always a rule; plain ``explode`` would compute ``rules`` once more, to filter by its size.
    ruled = gated.select("row", "id", "n_words", "words", F.explode_outer("rules").alias("rule"))
    # A text cut at a rule's matches: the words before each match, and those of the match.
    cut = ruled.select("row", "id", "n_words", "rule.number", "rule.priority", "rule.label", F.posexplode_outer(F.arrays_zip(
        F.transform(F.expr("regexp_extract_all(words, rule.pattern, 0)"), lambda m: _spaces(m) + 1).alias("size"),
        F.transform(F.split("words", F.col("rule.pattern"), -1), lambda gap: _spaces(gap) - 1).alias("gap"))).alias("nth", "match"))
    # The piece behind the last match has no size.
    kept = cut.filter(F.col("match.size").isNotNull() | (F.col("number") < 0))
    before = Window.partitionBy("id", "number").orderBy("nth")
    placed = kept.select("row", "id", "n_words", "number", "priority", "label", F.col("match.size").alias("size"),
                         F.sum(F.col("match.gap") + F.col("match.size")).over(before).cast("int").alias("past"))
    placed = placed.withColumn("first", F.col("past") - F.col("size"))
    # Whatever contains a detection starts no later, and ends no earlier if it starts there too.
    earlier = (Window.partitionBy("id").orderBy(F.col("first").asc_nulls_first(), F.desc("past"), "priority", "number")
               .rowsBetween(Window.unboundedPreceding, -1))
    reach = [F.max(F.when(F.col("priority").between(1, p), F.col("past"))).over(earlier) for p in (1, 2, 3)]
    covered = F.coalesce(F.element_at(F.array(*reach), F.greatest(F.col("priority"), F.lit(1))) >= F.col("past"), F.lit(False))
    left = placed.withColumn("covered", covered)
    found = F.when(F.col("size").isNotNull() & ((F.col("priority") == 0) | ~F.col("covered")),
                   F.struct("first", "past", "priority", "label"))
    return (left.groupBy("id").agg(F.first("row").alias("row"), F.first("n_words").alias("n_words"),
                                   F.array_sort(F.collect_list(found)).alias("found"))
            .select("row", "n_words", F.transform("found", lambda d: F.struct(
                d.label.alias("label"), d.priority.alias("priority"), d["first"].alias("first"), d.past.alias("past"))).alias("detections")))


def license_summary(found: DataFrame) -> DataFrame:
    """One row per document: counts and places of the plain phrases, all labels, and a score.

    The score is that of the strongest notice: 1 for a tag, 0.9 for a grant or a licence's own words, 0.6 for a name.
    """
    base = F.filter("detections", lambda d: d.priority == 0)
    starts = F.transform(base, lambda d: d["first"].cast("long"))

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d.label))), ",")

    strength = F.transform("detections", lambda d: F.when(d.priority == 1, _SCORES[1]).when(d.priority == 2, _SCORES[2]).otherwise(_SCORES[3]))
    return found.select("row.*", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"),
                        labels(F.col("detections")).alias("labels"), F.coalesce(F.array_max(strength), F.lit(0.0)).alias("score"))
