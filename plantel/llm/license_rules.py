"""Signature rules of software and content licences.

A rule is a regular expression over a text's words, in lower case and one
space apart, so ``Version 2.0`` reads ``version 2 0``.  Its first word is
plain: it is the keyword that gates the rule.  Rules stand in order; where two
match the same words, the earlier one wins.
"""

from __future__ import annotations

from itertools import chain
from typing import NamedTuple


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: str
    pattern: str


# Phrases whose labels always stand.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The most words that "..." stands for in a sentence.
GAP_WORDS = 60

# Sentences that identify a licence text or notice.
SENTENCES = """
mit            permission is hereby granted free of charge to any person obtaining a copy
isc            permission to use copy modify and (or )?distribute this software for any purpose with or without fee
historical     permission to use copy modify and distribute this software and its documentation
bsd-source     redistribution and use in source and binary forms
bsd            redistributions of source code must retain the above copyright notice
bsd            redistributions in binary form must reproduce the above copyright notice
bsd-3-clause   neither the name of ... nor the names of its contributors
bsd-4-clause   all advertising materials mentioning features or use of this software
apache-2.0     licensed to the apache software foundation asf under one or more
apache-2.0     unless required by applicable law or agreed to in writing software
gpl            this program is free software you can redistribute it and or modify
gpl            this program is distributed in the hope that it will be useful
lgpl           this library is free software you can redistribute it and or modify
gpl            you should have received a copy of the gnu general public license
lgpl           you should have received a copy of the gnu lesser general public license
agpl-3.0       you should have received a copy of the gnu affero general public license
mpl-2.0        this source code form is subject to the terms of the mozilla public license
epl            this program and the accompanying materials are made available under the terms of the eclipse
unlicense      this is free and unencumbered software released into the public domain
zlib           this software is provided as is without any express or implied warranty
boost-1.0      permission is hereby granted free of charge to any person or organization
cc0-1.0        to the extent possible under law the author s have dedicated all copyright
cc             this work is licensed under a creative commons
cc             except where otherwise noted (the )?content (on this site )?is licensed
wtfpl          everyone is permitted to copy and distribute verbatim or modified copies
gfdl           permission is granted to copy distribute and or modify this document
public-domain  this (work|file|software) is in the public domain
public-domain  released into the public domain
public-domain  dedicated to the public domain
proprietary    all rights reserved
proprietary    unauthorized (copying|reproduction|use|distribution) ... prohibited
proprietary    no part of this (publication|book|document) may be reproduced
proprietary    confidential and proprietary
"""

# Names of licences; the words after the first are a pattern.
NAMES = """
mit              mit license
mit              expat license
mit-0            mit no attribution license
x11              x11 license
apache-2.0       apache (software )?license (version )?2( 0)?
apache-1.1       apache (software )?license (version )?1 1
apache-1.0       apache (software )?license (version )?1 0
apache           apache (software )?license
agpl-3.0         gnu affero general public license( version 3| v3)?
agpl-3.0         affero general public license( version 3| v3)?
lgpl-3.0         gnu lesser general public license (version 3|v3)( 0)?
lgpl-2.1         gnu lesser general public license (version 2 1|v2 1)
lgpl-2.0         gnu library general public license( version 2| v2)?
lgpl             gnu lesser general public license
lgpl             lesser general public license
gpl-3.0          gnu general public license (version 3|v3)( 0)?
gpl-2.0          gnu general public license (version 2|v2)( 0)?
gpl-1.0          gnu general public license (version 1|v1)( 0)?
gpl-3.0          general public license (version 3|v3)( 0)?
gpl-2.0          general public license (version 2|v2)( 0)?
gpl              gnu general public license
gpl              gnu gpl
gfdl             gnu free documentation license( version 1 [123])?
bsd-2-clause     bsd 2 clause( license)?
bsd-2-clause     simplified bsd license
bsd-3-clause     bsd 3 clause( license)?
bsd-3-clause     new bsd license
bsd-3-clause     modified bsd license
bsd-4-clause     bsd 4 clause( license)?
0bsd             zero clause bsd( license)?
bsd              bsd license
isc              isc license
zlib             zlib license
boost-1.0        boost software license( version)?( 1 0)?
mpl-2.0          mozilla public license (version |v )?2( 0)?
mpl-1.1          mozilla public license (version |v )?1 1
mpl              mozilla public license
epl-2.0          eclipse public license (version |v )?2( 0)?
epl-1.0          eclipse public license (version |v )?1( 0)?
epl              eclipse public license
eupl             european union public licen[cs]e( version)?( 1 [012])?
cddl             common development and distribution license
cpl-1.0          common public license
artistic-2.0     artistic license 2( 0)?
artistic         artistic license
python-2.0       python software foundation license
php              php license
ruby             ruby license
postgresql       postgresql license
openssl          openssl license
unlicense        unlicense
wtfpl            do what the fuck you want to public license
ofl-1.1          sil open font license( version)?( 1 1)?
odbl             open database license
odc-by           open data commons attribution license
cdla             community data license agreement
ogl              open government licen[cs]e
ms-pl            microsoft public license
ms-rl            microsoft reciprocal license
ncsa             university of illinois ncsa open source license
afl-3.0          academic free license
osl-3.0          open software license
elastic-2.0      elastic license( 2 0)?
sspl-1.0         server side public license
busl-1.1         business source license( 1 1)?
polyform         polyform (noncommercial|small business|strict) license
openrail         openrail( m)? license
cc0-1.0          cc0( 1 0)?( universal)?
cc0-1.0          creative commons zero
cc-by-nc-nd      cc by nc nd( [1-4] [05])?
cc-by-nc-sa      cc by nc sa( [1-4] [05])?
cc-by-nc         cc by nc( [1-4] [05])?
cc-by-nd         cc by nd( [1-4] [05])?
cc-by-sa         cc by sa( [1-4] [05])?
cc-by            cc by( [1-4] [05])?
cc-by-nc-nd      creative commons attribution non ?commercial no ?deriv(ative)?s?( [1-4] [05])?
cc-by-nc-sa      creative commons attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nc         creative commons attribution non ?commercial( [1-4] [05])?
cc-by-nd         creative commons attribution no ?deriv(ative)?s?( [1-4] [05])?
cc-by-sa         creative commons attribution share ?alike( [1-4] [05])?
cc-by            creative commons attribution( [1-4] [05])?
cc               creative commons
apache-2.0       apache (v|version )?2( 0)?
apache-2.0       apache license v2( 0)?
gpl-3.0          gpl (v|version )?3( 0)?( only| or later)?
gpl-2.0          gpl (v|version )?2( 0)?( only| or later)?
gpl-1.0          gpl (v|version )?1( 0)?( only| or later)?
gpl-3.0          gplv3( 0)?
gpl-2.0          gplv2( 0)?
lgpl-3.0         lgpl (v|version )?3( 0)?( only| or later)?
lgpl-2.1         lgpl (v|version )?2 1( only| or later)?
lgpl-2.0         lgpl (v|version )?2( 0)?( only| or later)?
lgpl-3.0         lgplv3( 0)?
lgpl-2.1         lgplv2 1
lgpl-2.0         lgplv2( 0)?
agpl-3.0         agpl (v|version )?3( 0)?( only| or later)?
agpl-3.0         agplv3( 0)?
gfdl             gfdl 1 [123]( only| or later)?
mpl-2.0          mpl (v|version )?2( 0)?
mpl-1.1          mpl (v|version )?1 1
epl-2.0          epl (v|version )?2( 0)?
epl-1.0          epl (v|version )?1( 0)?
eupl             eupl (v|version )?1 [012]
"""

# Identifiers and short names that are common words or say little on their own: they count in a notice only.
SHORT_NAMES = """
mit              mit
mit-0            mit 0
x11              x11
apache           apache
gpl              (gnu )?gpl
lgpl             (gnu )?lgpl
agpl-3.0         (gnu )?agpl
bsd              bsd
isc              isc
zlib             zlib
boost-1.0        bsl 1 0
mpl              mpl
epl              epl
cddl             cddl( 1 [01])?
cpl-1.0          cpl 1 0
artistic-2.0     artistic 2 0
artistic         artistic 1 0
python-2.0       (python|psf) 2 0
php              php 3 01?
ruby             ruby
postgresql       postgresql
openssl          openssl
ofl-1.1          ofl 1 1
odbl             odbl 1 0
odc-by           odc by 1 0
cdla             cdla (permissive|sharing) [12] 0
ogl              ogl uk [123] 0
ms-pl            ms pl
ms-rl            ms rl
ncsa             ncsa
afl-3.0          afl 3 0
osl-3.0          osl 3 0
elastic-2.0      elastic 2 0
sspl-1.0         sspl 1 0
busl-1.1         busl 1 1
polyform         polyform (noncommercial|small business|strict) 1 0 0
"""

# How a notice refers to a licence by name, longest first.
NOTICES = (
    "licensed under (the )?(terms of )?(the )?{}",
    "released under (the )?(terms of )?(the )?{}",
    "distributed under (the )?(terms of )?(the )?{}",
    "available under (the )?(terms of )?(the )?{}",
    "subject to (the )?(terms of )?(the )?{}",
    "spdx license identifier {}",
    "license {}",
    "{}",
)
SHORT_NOTICES = tuple(notice for notice in NOTICES if notice.startswith(("license", "released", "distributed", "spdx")))

# Every rule needs one of these in the lower-case text; the others are not searched.
PREFILTER = (
    "licens", "licenc", "copyright", "domain", "reserved", "permission", "permitted", "redistribut", "creative",
    "cc by", "cc-by", "cc0", "gnu", "clause", "software", "verbatim", "prohibited", "proprietary", "reproduced",
    "contributors", "program", "gpl", "apache", "gfdl", "mpl", "epl", "eupl", "released under", "distributed under",
)


_GAP = f"([^ ]+ ){{0,{GAP_WORDS}}}?"


def _entries(table: str) -> list[tuple[str, str]]:
    return [tuple(line.split(None, 1)) for line in table.strip().splitlines()]


def most_words(rules: list[Rule]) -> int:
    """No rule matches more words than this."""
    return max(len(rule.pattern.split(" ")) + GAP_WORDS * (_GAP in rule.pattern) for rule in rules)


def license_rules() -> list[Rule]:
    """All rules, in order of priority: sentences, names within each form of notice, then short names in theirs."""
    named = ((label, notice.format(f"({name})")) for notice in NOTICES for label, name in _entries(NAMES))
    short = ((label, notice.format(f"({name})")) for notice in SHORT_NOTICES for label, name in _entries(SHORT_NAMES))
    rules = []
    for priority, (label, pattern) in enumerate(chain(_entries(SENTENCES), named, short)):
        rules.append(Rule(priority, label, pattern.lstrip("(").partition(" ")[0].rstrip(")(?").partition("(")[0], pattern.replace("... ", _GAP)))
    return rules
