"""Licence scans: which licences and copyright notices a text names, and where.

Texts are reduced to lower-case words with one space between them, and rules are
regular expressions over that.  A rule is tried only on texts that hold its keyword.
Where one detection lies inside another, the rule of higher rank decides: a named
version hides the family's bare name, and a full notice hides both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitalwatch.llm.frames import map_batches, prepared, utf8

#: Phrases whose places are always reported, whatever else is found around them.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licences by label, keyword and name; names are patterns over words.
NAMES = """
0bsd              | bsd        | (0 clause bsd|bsd zero clause|0bsd)
academic-3.0      | academic   | academic free( license)?( version| v)? 3( 0)?
agpl-3.0          | affero     | (gnu )?affero general public( license)?( version| v)? ?3( 0)?
agpl-3.0          | agpl       | (gnu )?agpl( version| v)? ?3( 0)?
agpl-3.0          | agplv3     | (gnu )?agplv3
apache-1.1        | apache     | apache( software)?( license)?( version| v)? 1 1
apache-2.0        | apache     | apache( software)?( license)?( version| v)? ?2( 0)?
artistic-1.0      | artistic   | artistic( license)?( version| v)? 1( 0)?
artistic-2.0      | artistic   | artistic( license)?( version| v)? 2( 0)?
beerware          | beerware   | beerware
bsd-2-clause      | bsd        | (bsd 2 clause|2 clause bsd|simplified bsd|freebsd)
bsd-3-clause      | bsd        | (bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)
bsd-4-clause      | bsd        | (bsd 4 clause|4 clause bsd|original bsd)
bsl-1.0           | boost      | boost( software)?( license)?( version| v)?( 1 0)?
bsl-1.1           | business   | business source( license)?( version| v)?( 1 1)?
cc-by-1.0         | cc         | cc by( version| v)? 1 0
cc-by-2.0         | cc         | cc by( version| v)? 2 0
cc-by-2.5         | cc         | cc by( version| v)? 2 5
cc-by-3.0         | cc         | cc by( version| v)? 3 0
cc-by-4.0         | cc         | cc by( version| v)? 4 0
cc-by-nc-2.0      | cc         | cc by nc( version| v)? 2 0
cc-by-nc-3.0      | cc         | cc by nc( version| v)? 3 0
cc-by-nc-4.0      | cc         | cc by nc( version| v)? 4 0
cc-by-nc-nd-3.0   | cc         | cc by nc nd( version| v)? 3 0
cc-by-nc-nd-4.0   | cc         | cc by nc nd( version| v)? 4 0
cc-by-nc-sa-3.0   | cc         | cc by nc sa( version| v)? 3 0
cc-by-nc-sa-4.0   | cc         | cc by nc sa( version| v)? 4 0
cc-by-nd-3.0      | cc         | cc by nd( version| v)? 3 0
cc-by-nd-4.0      | cc         | cc by nd( version| v)? 4 0
cc-by-sa-3.0      | cc         | cc by sa( version| v)? 3 0
cc-by-sa-4.0      | cc         | cc by sa( version| v)? 4 0
cc-by-4.0         | attribution | creative commons attribution( license)? 4 0( international)?
cc-by-3.0         | attribution | creative commons attribution( license)? 3 0( unported)?
cc-by-nc-4.0      | noncommercial | creative commons attribution noncommercial( license)? 4 0( international)?
cc-by-sa-4.0      | sharealike | creative commons attribution sharealike( license)? 4 0( international)?
cc-by-sa-3.0      | sharealike | creative commons attribution sharealike( license)? 3 0( unported)?
cc-by-nc-sa-4.0   | sharealike | creative commons attribution noncommercial sharealike( license)? 4 0( international)?
cc-by-nd-4.0      | noderivatives | creative commons attribution noderivatives( license)? 4 0( international)?
cc0-1.0           | cc0        | cc0( 1 0)?( universal)?
cddl-1.0          | cddl       | cddl( version| v)?( 1 0)?
cddl-1.0          | distribution | common development and distribution( license)?( version| v)?( 1 0)?
cecill-2.1        | cecill     | cecill( version| v)?( 2 1)?
cpl-1.0           | common     | common public( license)?( version| v)? 1 0
ecl-2.0           | educational | educational community( license)?( version| v)?( 2 0)?
epl-1.0           | eclipse    | eclipse public( license)?( version| v)? 1 0
epl-2.0           | eclipse    | eclipse public( license)?( version| v)? 2 0
eupl-1.2          | eupl       | eupl( version| v)?( 1 2)?
eupl-1.2          | european   | european union public( licen[cs]e)?( version| v)?( 1 2)?
gfdl-1.2          | documentation | gnu free documentation( license)?( version| v)? 1 2
gfdl-1.3          | documentation | gnu free documentation( license)?( version| v)? 1 3
gpl-1.0           | gpl        | (gnu )?gpl( version| v)? ?1( 0)?
gpl-2.0           | gpl        | (gnu )?gpl( version| v)? ?2( 0)?
gpl-2.0           | gplv2      | (gnu )?gplv2
gpl-2.0           | general    | (gnu )?general public( license)?( version| v)? ?2( 0)?
gpl-3.0           | gpl        | (gnu )?gpl( version| v)? ?3( 0)?
gpl-3.0           | gplv3      | (gnu )?gplv3
gpl-3.0           | general    | (gnu )?general public( license)?( version| v)? ?3( 0)?
hpnd              | historical | historical permission notice and disclaimer
isc               | isc        | isc
lgpl-2.1          | lgpl       | (gnu )?lgpl( version| v)? ?2 1
lgpl-2.1          | lesser     | (gnu )?lesser general public( license)?( version| v)? ?2 1
lgpl-3.0          | lgpl       | (gnu )?lgpl( version| v)? ?3( 0)?
lgpl-3.0          | lesser     | (gnu )?lesser general public( license)?( version| v)? ?3( 0)?
lppl-1.3c         | latex      | latex project public( license)?( version| v)?( 1 3c)?
mit               | mit        | (mit|mit x11|x11 mit)
mit-0             | mit        | (mit 0|mit no attribution)
mpl-1.1           | mozilla    | mozilla public( license)?( version| v)? 1 1
mpl-1.1           | mpl        | mpl( version| v)? 1 1
mpl-2.0           | mozilla    | mozilla public( license)?( version| v)? 2 0
mpl-2.0           | mpl        | mpl( version| v)? 2 0
ms-pl             | microsoft  | microsoft public
ms-rl             | microsoft  | microsoft reciprocal
mulan-2.0         | mulan      | mulan( permissive software| psl)?( license)?( version| v)?( 2)?
ncsa              | ncsa       | (university of illinois )?ncsa( open source)?
odbl-1.0          | odbl       | odbl( version| v)?( 1 0)?
odbl-1.0          | database   | open database( license)?( version| v)?( 1 0)?
odc-by-1.0        | odc        | odc by( 1 0)?
ofl-1.1           | sil        | sil open font( license)?( version| v)?( 1 1)?
openrail          | openrail   | (creativeml )?openrail( m)?
openssl           | openssl    | openssl
osl-3.0           | open       | open software( license)?( version| v)? 3 0
php-3.01          | php        | php( license)?( version| v)? 3 01
postgresql        | postgresql | postgresql
psf-2.0           | python     | python software foundation( license)?( version| v)?( 2)?
ruby              | ruby       | ruby
sspl-1.0          | server     | server side public( license)?( version| v)?( 1)?
unlicense         | unlicense  | (the )?unlicense
upl-1.0           | universal  | universal permissive( license)?( version| v)?( 1 0)?
vim               | vim        | vim
w3c               | w3c        | w3c( software)?
wtfpl             | wtfpl      | wtfpl( version| v)?( 2)?
zlib              | zlib       | zlib( libpng)?
zpl-2.1           | zope       | zope public( license)?( version| v)?( 2 1)?
"""

# Names of licence families, and wording that a notice or a whole licence text holds.
PHRASES = """
1 | agpl          | affero        | affero general public licen[cs]e
1 | apache        | apache        | apache( software)? licen[cs]e
1 | artistic      | artistic      | artistic licen[cs]e
1 | bsd           | bsd           | bsd( style)? licen[cs]e
1 | cc            | commons       | creative commons( licen[cs]e)?
1 | cc-by-nc      | cc            | cc by nc
1 | cc-by-nc-nd   | cc            | cc by nc nd
1 | cc-by-nc-sa   | cc            | cc by nc sa
1 | cc-by-nd      | cc            | cc by nd
1 | cc-by-sa      | cc            | cc by sa
1 | eclipse       | eclipse       | eclipse public licen[cs]e
1 | gfdl          | documentation | free documentation licen[cs]e
1 | lgpl          | lesser        | (lesser|library) general public licen[cs]e
1 | mpl           | mozilla       | mozilla public licen[cs]e
3 | apache-2.0    | apache        | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
3 | bsd           | redistributions | redistributions of source code must retain the above copyright notice
3 | bsd           | redistributions | redistributions in binary form must reproduce the above copyright notice
3 | bsd-3-clause  | endorse       | neither the name of( [^ ]+){1,12} nor the names of its contributors may be used to endorse or promote products
3 | bsd-4-clause  | advertising   | all advertising materials mentioning features or use of this software must display
3 | boost         | boost         | distributed under the boost software license
3 | gpl           | redistribute  | you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation
3 | isc           | permission    | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
3 | mit           | permission    | permission is hereby granted free of charge to any person obtaining a copy of this software
3 | mpl-2.0       | mozilla       | this source code form is subject to the terms of the mozilla public license v 2 0
3 | unlicense     | unencumbered  | free and unencumbered software released into the public domain
3 | wtfpl         | fuck          | do what the fuck you want to public license
3 | zlib          | misrepresented | the origin of this software must not be misrepresented
2 | as-is         | warranty      | provided as is without( any)? warranty( of any kind)?
2 | copyright     | copyright     | copyright( c|\xc2\xa9)? (19|20)[0-9][0-9]( (19|20)[0-9][0-9])?
2 | non-commercial | commercial   | (for )?non commercial use only
2 | no-redistribution | redistribution | redistribution( [^ ]+){0,6} (is )?(prohibited|not permitted|forbidden)
2 | proprietary   | proprietary   | (this [^ ]+ is |confidential and )proprietary( and confidential)?
2 | public-domain | domain        | (in|into|to) the public domain
2 | reserved      | rights        | (all|some|no) rights reserved
2 | terms-of-use  | terms         | subject to( the| our)? terms (of (use|service)|and conditions)
"""

# How a text points at a licence by name (with its version, or the word licence), and how
# strong that evidence is.
FORMS = [
    (2, 0.5, r"{name}( licen[cs]e|(?<=[0-9]))"),
    (2, 0.9, r"(licen[cs]ed|released|distributed|available|published|provided|covered|governed|shared)( [^ ]+)? (under|by)( the)?( terms of( the)?)? {name}( licen[cs]e)?( (19|20)[0-9][0-9])?"),
    (3, 0.95, r"spdx license identifier {name}( only| or later)?"),
]
_STRENGTH = {1: 0.4, 2: 0.6, 3: 0.95}
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


@dataclass(frozen=True)
class Rule:
    label: str
    rank: int
    strength: float
    pattern: re.Pattern


def _rule(label: str, rank: int, strength: float, pattern: str) -> Rule:
    return Rule(label, rank, strength, re.compile(rf"(?<= )(?:{pattern})(?= )".encode("latin-1")))


@cache
def rules() -> dict[bytes, list[Rule]]:
    """The signature rules in order, by the keyword that calls for them."""
    found: dict[bytes, list[Rule]] = {}
    for line in PHRASES.strip().splitlines():
        rank, label, keyword, pattern = (x.strip() for x in line.split("|", 3))
        found.setdefault(keyword.encode(), []).append(_rule(label, int(rank), _STRENGTH[int(rank)], pattern))
    for line in NAMES.strip().splitlines():
        label, keyword, name = (x.strip() for x in line.split("|", 2))
        found.setdefault(keyword.encode(), []).extend(_rule(label, rank, strength, form.format(name=name)) for rank, strength, form in FORMS)
    return found


def _starts(text: bytes, phrase: bytes) -> Iterator[int]:
    """Where a phrase with spaces around it begins; its last space may begin the next one."""
    at = text.find(phrase)
    while at >= 0:
        yield at + 1
        at = text.find(phrase, at + 1)


def detections(text: bytes) -> tuple[int, list[tuple[str, int, int, float, bool]]]:
    """Number of words, and what was found: label, first word, word after the last, strength, base."""
    words = text.translate(_WORDS).split()
    line, present = b" %s " % b" ".join(words), set(words)
    hits = [(s, s + len(phrase), 9, 0.3, label, True) for phrase, label in BASE.items() for s in _starts(line, f" {phrase} ".encode())]
    for keyword in rules().keys() & present:
        for rule in rules()[keyword]:
            hits += [(*m.span(), rule.rank, rule.strength, rule.label, False) for m in rule.pattern.finditer(line)]
    hits.sort(key=lambda h: (h[0], -h[1], -h[2], -h[3], h[4]))
    found, at, word, reach = [], 0, 0, [0, 0, 0, 0]
    for start, end, rank, strength, label, base in hits:
        if not base:
            if max(reach[rank:]) >= end:
                continue
            reach[rank] = end
        word += line.count(b" ", at, start)
        at = start
        found.append((label, word - 1, word + line.count(b" ", start, end), strength, base))
    return len(words), found


def find_licenses(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, n_words and the detections in each whole text, in order.

    A detection has a label, first_word, end_word (the word after its last), strength (0
    to 1) and base (one of the phrases that are always reported).  A null, empty or
    wordless text has none; repeated rows get equal results.
    """
    prepared(spark)
    detection = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64()), ("strength", pa.float64()), ("base", pa.bool_())])
    names = [field.name for field in detection]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, found = zip(*(detections(x.as_py()) for x in batch.column(1)))
        lists = pa.array([[dict(zip(names, d)) for d in row] for row in found], pa.list_(detection))
        return pa.record_batch([batch.column(0), pa.array(counts, pa.int64()), lists], names=["doc_id", "n_words", "detections"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(
        docs.select("doc_id", utf8().alias("data")), work,
        f"doc_id {kind}, n_words long, detections array<struct<label: string, first_word: long, end_word: long, strength: double, base: boolean>>",
    )
