"""Signature rules for licence detection, in order of precedence.

Each line holds a label and a regex that matches normalised text: lower-case words joined by single
spaces, so "Apache-2.0" becomes "apache 2 0". The first word of the regex is its prefilter keyword.
The patterns cover the names, standard notices and distinctive clauses of public licences. Labels
follow SPDX, in lower case; "-" marks a rule that only suppresses other matches.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# A regex atom that cannot match a space, regardless of its quantifier.
_WORD_ATOM_PATTERN = r"(?:\[\^ \]|\[[\w-]+\]|\\[dw]|(?<!\\)[^\W\d])(?:[*+]|\{[\d,]+\})?"
_INNERMOST_GROUP = r"\(([^()]*)\)(?:\{(?:\d+,)?(\d+)\})?"


class Signature(NamedTuple):
    """A licence detection rule.

    `pattern` must be a single literal word, or start with one followed by a space. Patterns that
    can match an unbounded number of words must set `max_words` to limit the match window.
    """

    label: str | None
    pattern: str
    priority: int
    confidence: float
    max_words: int | None = None

    @property
    def keyword(self) -> str:
        """The word that must be present for the rule to be evaluated."""
        return self.pattern.split(" ")[0]

    @property
    def reach(self) -> int:
        """An upper bound on this rule's match length, in words."""
        if self.max_words:
            return self.max_words
        simplified = re.sub(_WORD_ATOM_PATTERN, "x", self.pattern)
        if re.search(r"[*+.\\\[]|,\}", simplified):
            raise ValueError(f"The rule {self.pattern!r} needs max_words")
        simplified, changed = f"({simplified})", True
        while changed:
            simplified, changed = re.subn(
                _INNERMOST_GROUP, _expand_to_max_spaces, simplified
            )
        return 1 + simplified.count(" ")


def _expand_to_max_spaces(group: re.Match) -> str:
    return (
        " "
        * max(branch.count(" ") for branch in group[1].split("|"))
        * int(group[2] or 1)
    )


PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION ": "(?:version |ver |v ?)?",
    "PUBLISHED": "as published by the free software foundation(?: either)?",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVATIVES": "no ?deriv(?:atives?|s)(?: works)?",
}

NEGATION_PATTERNS = r"""
- not (?:licen[cs]ed|released|distributed|available) under (?:the |an? )?(?:[^ ]+ ){0,4}?LICENSE
- not (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?(?:[al]?gpl|cc by)
- not (?:covered|governed) by (?:the |an? )?(?:[^ ]+ ){0,4}?LICENSE
- not (?:in|part of) the public domain
- incompatible with (?:the |an? )?(?:[^ ]+ ){0,4}?LICENSE
- incompatible with (?:the )?(?:gnu )?[al]?gpl(?:v[23])?
- unlike (?:the |an? )?(?:[^ ]+ ){0,4}?LICENSE
"""

# The identifiers that are recognised in an SPDX-License-Identifier tag.
SPDX_IDENTIFIERS = """
0bsd afl-3.0 agpl-3.0 apache-1.1 apache-2.0 artistic-2.0 bsd-2-clause bsd-3-clause bsd-4-clause
bsl-1.0 busl-1.1 cc-by-4.0 cc-by-nc-4.0 cc-by-sa-4.0 cc0-1.0 cddl-1.0 epl-1.0 epl-2.0 eupl-1.2
gfdl-1.3 gpl-2.0 gpl-3.0 isc lgpl-2.1 lgpl-3.0 mit mit-0 mpl-1.1 mpl-2.0 ms-pl ncsa odbl-1.0
ofl-1.1 postgresql python-2.0 sspl-1.0 unlicense upl-1.0 wtfpl zlib
"""

CLAUSE_PATTERNS = r"""
mit permission is hereby granted free of charge to any person obtaining a copy of this software
mit deal in the software without restriction including without limitation the rights to use
mit included in all copies or substantial portions of the software
ncsa deal with the software without restriction including without limitation the rights to use
bsl-1.0 permission is hereby granted free of charge to any person or organization obtaining a copy
bsl-1.0 solely in the form of machine executable object code generated by a source language
ofl-1.1 permission is hereby granted free of charge to any person obtaining a copy of the font
unicode permission is hereby granted free of charge to any person obtaining a copy of the unicode
isc permission to use copy modify and (?:or )?distribute this software for any purpose with or
postgresql without fee and without a written agreement is hereby granted
hpnd permission to use copy modify and distribute this software and its documentation
apache-2.0 licensed to the apache software foundation asf under one or more contributor LICENSE
apache-2.0 perpetual worldwide non exclusive no charge royalty free irrevocable copyright LICENSE
apache-1.1 includes software developed by the apache software foundation
bsd redistribution and use in source and binary forms with or without modification are permitted
bsd redistributions of source code must retain the above copyright notice
bsd-3-clause endorse or promote products derived from this software without specific prior written
bsd-4-clause advertising materials mentioning features or use of this software must display
openssl includes software developed by the openssl project
zlib origin of this software must not be misrepresented
zlib altered source versions must be plainly marked as such
unlicense unencumbered software released into the public domain
cc0-1.0 waived all copyright and related or neighbou?ring rights to
gpl-1.0 gnu general public LICENSE PUBLISHED version 1
gpl-2.0 gnu general public LICENSE PUBLISHED version 2
gpl-3.0 gnu general public LICENSE PUBLISHED version 3
gpl-3.0 copyleft LICENSE for software and other kinds of works(?! specifically)
lgpl-2.0 gnu library general public LICENSE PUBLISHED version 2
lgpl-2.1 gnu lesser general public LICENSE PUBLISHED version 2 1
lgpl-3.0 gnu lesser general public LICENSE PUBLISHED version 3
agpl-3.0 gnu affero general public LICENSE PUBLISHED version 3
agpl-3.0 cooperation with the community in the case of network server software
gfdl permission is granted to copy distribute and or modify this document under the terms of
gfdl invariant sections (?:with )?no front cover texts and (?:with )?no back cover texts
mpl-2.0 mpl was not distributed with this file
epl accompanying materials are made available under the terms of the(?= eclipse public)
artistic-1.0 redistribute it and or modify it under the same terms as perl itself
beerware buy me a beer in return
fsfap copying and distribution of this file with or without modification are permitted in any medium
json shall be used for good not evil
blessing disclaims copyright to this source code in place of a legal notice here is a blessing
commons-clause commons clause LICENSE condition
proprietary unauthorized copying of this file via any medium is strictly prohibited
proprietary reproduced (?:[^ ]+ ){0,20}?without (?:the )?(?:prior |express ){1,4}written permission
"""

URL_PATTERNS = r"""
apache-2.0 apache org licenses license 2 0
mit opensource org licenses? mit
bsd-2-clause opensource org licenses? bsd 2 clause
bsd-3-clause opensource org licenses? bsd 3 clause
isc opensource org licenses? isc
gpl gnu org (?:licenses|copyleft) (?:old licenses )?gpl
lgpl gnu org (?:licenses|copyleft) (?:old licenses )?(?:lgpl|lesser)
agpl gnu org licenses agpl
gfdl gnu org (?:licenses|copyleft) fdl
mpl-2.0 mozilla org (?:en us )?mpl 2 0
epl-1.0 eclipse org legal epl v10
epl-2.0 eclipse org legal epl (?:2 0|v20)
bsl-1.0 boost org license 1 0
ofl-1.1 sil org ofl
unlicense unlicense org
wtfpl wtfpl net
odbl-1.0 opendatacommons org licenses odbl
pddl-1.0 opendatacommons org licenses pddl
odc-by-1.0 opendatacommons org licenses by
cc0-1.0 creativecommons org publicdomain zero
public-domain creativecommons org publicdomain mark
cc-by creativecommons org licenses by
cc-by-sa creativecommons org licenses by sa
cc-by-nd creativecommons org licenses by nd
cc-by-nc creativecommons org licenses by nc
cc-by-nc-sa creativecommons org licenses by nc sa
cc-by-nc-nd creativecommons org licenses by nc nd
ogl-uk nationalarchives gov uk doc open government licence
"""

VERSIONED_NAME_PATTERNS = r"""
apache-1.0 apache (?:software )?LICENSE VERSION 1 0
apache-1.1 apache (?:software )?LICENSE VERSION 1 1
apache-2.0 apache (?:software )?LICENSE VERSION 2(?: 0)?
apache-2.0 apache VERSION 2(?: 0)? licen[cs]ed?
gpl-1.0 general public LICENSE (?:gpl )?VERSION 1(?: 0)?
gpl-2.0 general public LICENSE (?:gpl )?VERSION 2(?: 0)?
gpl-3.0 general public LICENSE (?:gpl )?VERSION 3(?: 0)?
gpl-2.0 gpl VERSION 2(?: 0)?
gpl-3.0 gpl VERSION 3(?: 0)?
gpl-2.0 gplv2
gpl-3.0 gplv3
lgpl-2.0 library general public LICENSE (?:lgpl )?VERSION 2(?: 0)?
lgpl-2.1 lesser general public LICENSE (?:lgpl )?VERSION 2(?: [01])?
lgpl-3.0 lesser general public LICENSE (?:lgpl )?VERSION 3(?: 0)?
lgpl-2.1 lgpl VERSION 2 1
lgpl-3.0 lgpl VERSION 3(?: 0)?
lgpl-2.1 lgplv2 1
lgpl-3.0 lgplv3
agpl-1.0 affero general public LICENSE VERSION 1(?: 0)?
agpl-3.0 affero (?:general public LICENSE|gpl) (?:agpl )?VERSION 3(?: 0)?
agpl-3.0 agpl VERSION 3(?: 0)?
agpl-3.0 agplv3
gfdl-1.2 gnu free documentation LICENSE VERSION 1 2
gfdl-1.3 gnu free documentation LICENSE VERSION 1 3
mpl-1.1 mozilla public LICENSE (?:mpl )?VERSION 1 1
mpl-2.0 mozilla public LICENSE (?:mpl )?VERSION 2(?: 0)?
mpl-1.1 mpl VERSION 1 1
mpl-2.0 mpl VERSION 2 0
epl-1.0 eclipse public LICENSE VERSION 1(?: 0)?
epl-2.0 eclipse public LICENSE VERSION 2(?: 0)?
eupl-1.1 eupl VERSION 1 1
eupl-1.2 eupl VERSION 1 2
cddl-1.0 cddl VERSION 1 0
cddl-1.1 cddl VERSION 1 1
artistic-1.0 artistic LICENSE VERSION 1(?: 0)?
artistic-2.0 artistic LICENSE VERSION 2(?: 0)?
afl-3.0 academic free LICENSE (?:afl )?VERSION 3(?: 0)?
lppl-1.3 latex project public LICENSE (?:either )?VERSION 1 3c?
bsd-2-clause bsd (?:2|two) clause(?: LICENSE)?
bsd-3-clause bsd (?:3|three) clause(?: LICENSE)?
bsd-4-clause bsd (?:4|four) clause(?: LICENSE)?
bsd-2-clause simplified bsd LICENSE
bsd-2-clause freebsd LICENSE
bsd-3-clause revised bsd LICENSE
bsd-3-clause modified bsd LICENSE
0bsd bsd zero clause LICENSE
mit-0 mit no attribution
cc0-1.0 cc0 1 0(?: universal)?
"""

NAME_PATTERNS = r"""
mit mit (?:style |x11 |expat )?licen[cs]ed?
mit expat LICENSE
mit mit lizenz
mit licence mit
mit licencia mit
mit license mit
x11 x11 LICENSE
apache apache (?:software |style )?licen[cs]ed?
apache apache lizenz
apache licence apache
apache licencia apache
gpl general public licence
gpl gnu (?:gpl|public LICENSE)
gpl gpl licen[cs]ed?
gpl licence publique générale
gpl licencia pública general
gpl allgemeine öffentliche (?:gnu )?lizenz
lgpl lesser (?:general public LICENSE|gpl)
lgpl library general public LICENSE
lgpl gnu lgpl
lgpl licence publique générale (?:limitée|amoindrie)
lgpl licencia pública general (?:reducida|menor)
agpl affero (?:general public LICENSE|gpl)
agpl gnu agpl
gfdl gnu (?:free documentation LICENSE|fdl)
bsd bsd (?:style |like )?licen[cs]ed?
isc isc licen[cs]ed?
zlib zlib (?:libpng )?LICENSE
mpl mozilla public LICENSE
npl netscape public LICENSE
epl eclipse public LICENSE
edl eclipse distribution LICENSE
cpl common public LICENSE
cpal common public attribution LICENSE
cddl common development and distribution LICENSE
ipl ibm public LICENSE
spl sun public LICENSE
eupl european union public LICENSE
cecill cecill (?:[bc] )?(?:free software )?LICENSE
artistic perl artistic LICENSE
artistic clarified artistic LICENSE
afl academic free LICENSE
osl open software LICENSE
apsl apple public source LICENSE
bsl-1.0 boost software LICENSE
busl-1.1 business source LICENSE
sspl-1.0 server side public LICENSE
elastic elastic LICENSE
ecl educational community LICENSE
efl eiffel forum LICENSE
erlpl erlang public LICENSE
lppl latex project public LICENSE
ms-pl microsoft public LICENSE
ms-rl microsoft reciprocal LICENSE
mulanpsl mulan (?:permissive software LICENSE|psl)
nasa nasa open source agreement
ncsa ncsa open source LICENSE
ofl-1.1 open font LICENSE
openldap openldap public LICENSE
openssl openssl LICENSE
php php LICENSE
postgresql postgresql LICENSE
python-2.0 python software foundation LICENSE
ruby ruby LICENSE
rpl reciprocal public LICENSE
sleepycat sleepycat LICENSE
upl-1.0 universal permissive LICENSE
vim vim LICENSE
w3c w3c (?:software |document )(?:notice and |and document )?LICENSE
zpl zope public LICENSE
blueoak blue oak model LICENSE
polyform polyform (?:noncommercial|shield|strict|small business) LICENSE
hippocratic hippocratic LICENSE
openrail openrail (?:m )?LICENSE
unlicense unlicense
wtfpl wtfpl
odbl-1.0 open database LICENSE
odc-by-1.0 open data commons attribution LICENSE
pddl-1.0 public domain dedication and LICENSE
cdla community data LICENSE agreement
ogl-uk open government licence
etalab licence ouverte
dl-de datenlizenz deutschland
lal licence art libre
opl open publication LICENSE
cc0-1.0 cc0
cc0-1.0 creative commons (?:zero|cc0)
cc-by cc by(?= (?:[1-4] [05]|LICENSE))
cc-by-sa cc by sa
cc-by-nd cc by nd
cc-by-nc cc by nc
cc-by-nc-sa cc by nc sa
cc-by-nc-nd cc by nc nd
cc-by creative commons (?:attribution|namensnennung|atribución|reconocimiento)
cc-by-sa creative commons attribution SHAREALIKE
cc-by-nd creative commons attribution NODERIVATIVES
cc-by-nc creative commons attribution NONCOMMERCIAL
cc-by-nc-sa creative commons attribution NONCOMMERCIAL SHAREALIKE
cc-by-nc-nd creative commons attribution NONCOMMERCIAL NODERIVATIVES
cc-by-sa creative commons namensnennung weitergabe unter gleichen bedingungen
cc-by-nc creative commons namensnennung nicht ?kommerziell
cc-by-sa creative commons attribution partage dans les mêmes conditions
cc-by-nc creative commons attribution pas d utilisation commerciale
cc-by-sa creative commons (?:atribución|reconocimiento) compartir ?igual
cc-by-nc creative commons (?:atribución|reconocimiento) no ?comercial
"""

HINT_PATTERNS = r"""
cc creative commons licen[cs]ed?
public-domain released (?:in|into|to) the public domain
public-domain dedicated to the public domain
public-domain placed (?:in|into) the public domain
public-domain public domain (?:dedication|mark)
all-rights-reserved all rights reserved
all-rights-reserved alle rechte vorbehalten
all-rights-reserved tous droits réservés
all-rights-reserved todos los derechos reservados
proprietary proprietary and confidential
proprietary confidential and proprietary
proprietary proprietary (?:software )?LICENSE
eula end user LICENSE agreement
non-commercial personal (?:and )?NONCOMMERCIAL use only
non-commercial noncommercial (?:use|purposes) only
no-redistribution redistribution is (?:strictly )?(?:prohibited|not permitted)
no-text-mining mining (?:and ai training )?(?:is|are) (?:expressly )?(?:prohibited|reserved)
"""


def _parse_signatures(table: str, priority: int, confidence: float) -> list[Signature]:
    for macro, expansion in PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    lines = [line.split(" ", 1) for line in table.strip().splitlines()]
    return [
        Signature(label.strip("-") or None, regex, priority, confidence)
        for label, regex in lines
    ]


def _build_spdx_rule(identifier: str) -> str:
    return f"{identifier} spdx license identifier {identifier.replace('-', ' ').replace('.', ' ')}"


# Matches of these three rules are also reported separately, before suppression.
BASE_RULES = (
    Signature("mit", "mit license", 2, 0.7),
    Signature("apache", "apache license", 2, 0.7),
    Signature("gpl", "general public license", 2, 0.7),
)

RULES = (
    *BASE_RULES,
    *_parse_signatures(NEGATION_PATTERNS, 6, 0.0),
    *_parse_signatures(
        "\n".join(map(_build_spdx_rule, SPDX_IDENTIFIERS.split())), 5, 1.0
    ),
    *_parse_signatures(CLAUSE_PATTERNS, 4, 0.95),
    *_parse_signatures(URL_PATTERNS, 3, 0.9),
    *_parse_signatures(VERSIONED_NAME_PATTERNS, 3, 0.85),
    *_parse_signatures(NAME_PATTERNS, 2, 0.7),
    *_parse_signatures(HINT_PATTERNS, 1, 0.4),
)
