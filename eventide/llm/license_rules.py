"""Signatures of software and content licenses, the more specific ones first.

Patterns see a text as its lower-case words with one space between them, so punctuation,
versions ("2.0" is "2 0") and addresses come as words too.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """A license's label, the words of which a text needs one, the pattern, and how sure a match is."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    weight: float


#: Plain phrases. They come first, so nothing outranks them.
PHRASES = (
    Signature("mit", ("mit",), "under the mit license", 0.9),
    Signature("apache-2", ("apache",), "apache license version 2", 0.9),
    Signature("cc-by-nc", ("cc",), "cc by nc", 0.8),
)

#: Sentences that only the license itself has: label | keywords | pattern.
CLAUSES = r"""
mit-0 | hereby | permission is hereby granted free of charge to any person obtaining a copy(?: \S+){20,60} to do so the software is provided
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy
isc | hereby | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
hpnd | hereby | permission to use copy modify and distribute this software and its documentation for any purpose
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
bsd-3-clause | endorse | neither the names? of(?: \S+){1,20} may be used to endorse or promote products
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
zlib | misrepresented | the origin of this software must not be misrepresented
agpl-3.0 | affero | under the terms of the gnu affero general public licen[sc]e
lgpl | lesser | under the terms of the gnu lesser general public licen[sc]e
gpl-3.0-or-later | gnu | terms of the gnu general public licen[sc]e(?: \S+){1,12} either version 3 of the licen[sc]e or(?: at your option)? any later version
gpl-2.0-or-later | gnu | terms of the gnu general public licen[sc]e(?: \S+){1,12} either version 2 of the licen[sc]e or(?: at your option)? any later version
mpl-2.0 | mozilla | subject to the terms of the mozilla public licen[sc]e v 2 0
unlicense | unencumbered | free and unencumbered software released into the public domain
wtfpl | fuck | you just do what the fuck you want to
cc0-1.0 | waived | has waived all copyright and related or neighbou?ring rights
public-domain | dedicated | dedicated to the public domain
all-rights-reserved | reserved | copyright(?: \S+){1,8} all rights reserved
all-rights-reserved | reproduced | no part of this (?:publication|book|work) may be reproduced
proprietary | confidential | proprietary and confidential
proprietary | unauthori[sz]ed | unauthori[sz]ed copying of this file via any medium is strictly prohibited
"""

#: label | keywords | short name, as tags have it | written-out names | address of the text ("-": none)
LICENSES = r"""
agpl-3.0-or-later | agpl affero | agpl v?3(?: 0)?(?: or later| plus) | gnu affero general public licen[sc]e (?:version |v )?3(?: 0)? or (?:any )?later | gnu org licenses agpl 3 0 or later
agpl-3.0 | agpl agplv3 affero | agpl ?v?3?(?: 0)?(?: only)? | (?:gnu )?affero (?:general )?public licen[sc]e(?: (?:version |v )?3(?: 0)?)? | gnu org licenses agpl(?: 3 0)?
lgpl-3.0-or-later | lgpl lesser | lgpl v?3(?: 0)?(?: or later| plus) | gnu lesser general public licen[sc]e (?:version |v )?3(?: 0)? or (?:any )?later | gnu org licenses lgpl 3 0 or later
lgpl-3.0 | lgpl lgplv3 lesser | lgpl ?v?3(?: 0)?(?: only)? | (?:gnu )?lesser general public licen[sc]e (?:version |v )?3(?: 0)? | gnu org licenses lgpl 3 0
lgpl-2.1-or-later | lgpl lesser | lgpl v?2 1(?: or later| plus) | gnu lesser general public licen[sc]e (?:version |v )?2 1 or (?:any )?later | gnu org licenses old licenses lgpl 2 1 or later
lgpl-2.1 | lgpl lesser | lgpl ?v?2 1(?: only)? | (?:gnu )?lesser general public licen[sc]e (?:version |v )?2 1 | gnu org licenses old licenses lgpl 2 1
lgpl-2.0 | lgpl lgplv2 library | lgpl ?v?2(?: 0)?(?: only)? | gnu library general public licen[sc]e(?: (?:version |v )?2(?: 0)?)? | gnu org licenses old licenses lgpl 2 0
lgpl | lgpl lesser | lgpl | (?:gnu )?lesser general public licen[sc]e | gnu org (?:copyleft|licenses) lesser
gpl-3.0-or-later | gpl gnu | gpl v?3(?: 0)?(?: or later| plus) | gnu general public licen[sc]e (?:version |v )?3(?: 0)? or (?:any )?later | gnu org licenses gpl 3 0 or later
gpl-3.0 | gpl gplv3 gnu | gpl ?v?3(?: 0)?(?: only)? | (?:gnu )?general public licen[sc]e (?:version |v )?3(?: 0)? | gnu org licenses gpl 3 0
gpl-2.0-or-later | gpl gnu | gpl v?2(?: 0)?(?: or later| plus) | gnu general public licen[sc]e (?:version |v )?2(?: 0)? or (?:any )?later | gnu org licenses old licenses gpl 2 0 or later
gpl-2.0 | gpl gplv2 gnu | gpl ?v?2(?: 0)?(?: only)? | (?:gnu )?general public licen[sc]e (?:version |v )?2(?: 0)? | gnu org licenses old licenses gpl 2 0
gpl-1.0 | gpl gnu | gpl ?v?1(?: 0)?(?: only)? | (?:gnu )?general public licen[sc]e (?:version |v )?1(?: 0)? | gnu org licenses old licenses gpl 1 0
gpl | gpl gnu | gpl | gnu general public licen[sc]e | gnu org (?:copyleft|licenses) gpl
gfdl-1.3 | gfdl gnu | gfdl 1 3(?: or later| only)? | gnu free documentation licen[sc]e (?:version |v )?1 3 | gnu org licenses fdl 1 3
gfdl-1.2 | gfdl gnu | gfdl 1 2(?: or later| only)? | gnu free documentation licen[sc]e (?:version |v )?1 2 | gnu org licenses old licenses fdl 1 2
gfdl | gfdl gnu | gfdl | gnu free documentation licen[sc]e | gnu org (?:copyleft|licenses) fdl
apache-1.1 | apache | apache(?: licen[sc]e)? 1 1 | apache software licen[sc]e (?:version )?1 1 | apache org licenses licen[sc]e 1 1
apache-1.0 | apache | apache(?: licen[sc]e)? 1 0 | apache software licen[sc]e (?:version )?1 0 | apache org licenses licen[sc]e 1 0
apache-2 | apache | apache(?: licen[sc]e)? v?2(?: 0)? | apache(?: software)? licen[sc]e v?2(?: 0)? | apache org licenses licen[sc]e 2 0
mit-0 | mit | mit 0 | mit no attribution(?: licen[sc]e)? | github com aws mit 0
mit | mit | mit | (?:the )?(?:mit|expat|x11) licen[sc]e | opensource org licen[sc]es? mit
bsd-2-clause-patent | bsd | bsd 2 clause patent | bsd 2 clause plus patent licen[sc]e | opensource org licen[sc]es? bsdpluspatent
bsd-3-clause-clear | bsd | bsd 3 clause clear | clear bsd licen[sc]e | labs metacarta com license explanation
bsd-4-clause | bsd | bsd 4 clause | (?:original|four clause|4 clause|old) bsd licen[sc]e | directory fsf org wiki license bsd 4clause
bsd-3-clause | bsd | bsd 3 clause | (?:(?:new|modified|revised|three clause|3 clause) bsd|bsd (?:new|3 clause)) licen[sc]e | opensource org licen[sc]es? bsd 3 clause
bsd-2-clause | bsd | bsd 2 clause | (?:(?:simplified|freebsd|two clause|2 clause) bsd|bsd (?:simplified|2 clause)) licen[sc]e | opensource org licen[sc]es? bsd 2 clause
0bsd | 0bsd bsd | 0bsd | (?:bsd zero clause|zero clause bsd) licen[sc]e | opensource org licen[sc]es? 0bsd
bsd | bsd | bsd | bsd(?: style)? licen[sc]e | opensource org licen[sc]es? bsd licen[sc]e
isc | isc | isc | isc licen[sc]e | opensource org licen[sc]es? isc
mpl-2.0 | mpl mozilla | mpl 2(?: 0)? | mozilla public licen[sc]e (?:version |v )?2(?: 0)? | mozilla org (?:en us )?mpl 2 0
mpl-1.1 | mpl mozilla | mpl 1 1 | mozilla public licen[sc]e (?:version |v )?1 1 | mozilla org (?:en us )?mpl (?:mpl )?1 1
mpl-1.0 | mpl mozilla | mpl 1 0 | mozilla public licen[sc]e (?:version |v )?1 0 | mozilla org (?:en us )?mpl (?:mpl )?1 0
mpl | mpl mozilla | mpl | mozilla public licen[sc]e | mozilla org (?:en us )?mpl
epl-2.0 | epl eclipse | epl 2(?: 0)? | eclipse public licen[sc]e (?:version |v )?2(?: 0)? | eclipse org legal epl (?:v20|2 0)
epl-1.0 | epl eclipse | epl 1(?: 0)? | eclipse public licen[sc]e (?:version |v )?1(?: 0)? | eclipse org legal epl v10
edl-1.0 | edl eclipse | edl 1(?: 0)? | eclipse distribution licen[sc]e | eclipse org org documents edl v10
eupl-1.2 | eupl european | eupl 1 2 | european union public licen[sc]e (?:version |v )?1 2 | joinup ec europa eu(?: \S+){1,6} eupl
eupl-1.1 | eupl european | eupl 1 1 | european union public licen[sc]e (?:version |v )?1 1 | -
cddl-1.1 | cddl | cddl 1 1 | common development and distribution licen[sc]e (?:version |v )?1 1 | -
cddl-1.0 | cddl common | cddl(?: 1 0)? | common development and distribution licen[sc]e(?: (?:version |v )?1 0)? | opensource org licen[sc]es? cddl
cpl-1.0 | cpl common | cpl(?: 1 0)? | common public licen[sc]e(?: (?:version |v )?1 0)? | opensource org licen[sc]es? cpl
artistic-2.0 | artistic | artistic 2(?: 0)? | artistic licen[sc]e (?:version |v )?2(?: 0)? | perlfoundation org artistic licen[sc]e 2 0
artistic-1.0 | artistic | artistic 1(?: 0)? | (?:perl )?artistic licen[sc]e | opensource org licen[sc]es? artistic
bsl-1.0 | bsl boost | bsl 1 0 | boost software licen[sc]e(?: (?:version )?1 0)? | boost org licen[sc]e 1 0
busl-1.1 | busl business | busl 1 1 | business source licen[sc]e(?: (?:version )?1 1)? | mariadb com bsl11
sspl-1.0 | sspl server | sspl(?: 1 0)? | server side public licen[sc]e | mongodb com licensing server side public license
elastic-2.0 | elastic | elastic 2 0 | elastic licen[sc]e(?: (?:version )?2(?: 0)?)? | elastic co licensing elastic license
zlib | zlib | zlib | (?:zlib|zlib libpng) licen[sc]e | zlib net zlib license
libpng-2.0 | libpng | libpng(?: 2 0)? | (?:png reference library|libpng) licen[sc]e | libpng org pub png src libpng license
openssl | openssl | openssl | openssl licen[sc]e | openssl org source license
postgresql | postgresql | postgresql | postgresql licen[sc]e | postgresql org about licen[sc]e
python-2.0 | python psf | (?:python|psf) 2(?: 0)? | (?:python software foundation|psf|python) licen[sc]e | docs python org(?: 3)? license
php-3.01 | php | php 3 0?1 | php licen[sc]e(?: (?:version |v )?3 0?1)? | php net license 3 01
ruby | ruby | ruby | ruby licen[sc]e | ruby lang org en about license
ofl-1.1 | ofl sil | ofl(?: 1 1)? | (?:sil )?open font licen[sc]e(?: (?:version )?1 1)? | (?:scripts sil org|openfontlicense org)(?: ofl)?
ncsa | ncsa | ncsa | (?:university of illinois )?ncsa open source licen[sc]e | opensource org licen[sc]es? ncsa
upl-1.0 | upl | upl(?: 1 0)? | universal permissive licen[sc]e | oss oracle com licenses upl
afl-3.0 | afl academic | afl(?: 3 0)? | academic free licen[sc]e | opensource org licen[sc]es? afl
osl-3.0 | osl | osl(?: 3 0)? | open software licen[sc]e | opensource org licen[sc]es? osl
ms-pl | ms microsoft | ms pl | microsoft public licen[sc]e | opensource org licen[sc]es? ms pl
ms-rl | ms microsoft | ms rl | microsoft reciprocal licen[sc]e | opensource org licen[sc]es? ms rl
wtfpl | wtfpl fuck | wtfpl | do what the fuck you want to public licen[sc]e | wtfpl net
unlicense | unlicense | unlicense | the unlicense | unlicense org
vim | vim | vim | vim licen[sc]e | vimdoc sourceforge net htmldoc uganda
beerware | beerware beer | beerware | (?:the )?beer ware licen[sc]e | -
json | json | json | json licen[sc]e | json org license
unicode-3.0 | unicode | unicode(?: dfs 2016| 3 0) | unicode licen[sc]e v3 | unicode org license
w3c | w3c | w3c | w3c software (?:notice and )?licen[sc]e | w3 org consortium legal(?: \S+){1,3} copyright software
cecill-2.1 | cecill | cecill 2 1 | cecill (?:free software )?licen[sc]e(?: (?:version |v )?2 1)? | cecill info licences
odbl-1.0 | odbl database | odbl(?: 1 0)? | open database licen[sc]e | opendatacommons org licenses odbl
odc-by-1.0 | odc attribution | odc by(?: 1 0)? | open data commons attribution licen[sc]e | opendatacommons org licenses by
pddl-1.0 | pddl commons | pddl(?: 1 0)? | (?:open data commons )?public domain dedication and licen[sc]e | opendatacommons org licenses pddl
cc0-1.0 | cc0 creativecommons creative | cc0(?: 1 0)? | (?:creative commons|cc) (?:zero|cc0)(?: 1 0)? | creativecommons org publicdomain zero
public-domain | creativecommons domain | public domain | public domain mark | creativecommons org publicdomain mark
cc-by-nc-nd | cc creativecommons creative | cc by nc nd(?: [1-4] [05])? | creative commons attribution non ?commercial no ?deriv(?:s|atives|ative works)(?: [1-4] [05])? | creativecommons org licenses by nc nd
cc-by-nc-sa | cc creativecommons creative | cc by nc sa(?: [1-4] [05])? | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])? | creativecommons org licenses by nc sa
cc-by-nc | cc creativecommons creative | cc by nc(?: [1-4] [05])? | creative commons attribution non ?commercial(?: [1-4] [05])? | creativecommons org licenses by nc
cc-by-nd | cc creativecommons creative | cc by nd(?: [1-4] [05])? | creative commons attribution no ?deriv(?:s|atives|ative works)(?: [1-4] [05])? | creativecommons org licenses by nd
cc-by-sa | cc creativecommons creative | cc by sa(?: [1-4] [05])? | creative commons attribution share ?alike(?: [1-4] [05])? | creativecommons org licenses by sa
cc-by | cc creativecommons creative | cc by(?: [1-4] [05])? | creative commons attribution(?: [1-4] [05])? | creativecommons org licenses by
creative-commons | creativecommons creative | creative commons | creative commons licen[sc]e | creativecommons org licenses
openrail | openrail rail | (?:open ?rail|bigscience openrail)(?: m)? | (?:open )?responsible ai licen[sc]e | licenses ai
llama-community | llama llama2 llama3 llama4 | llama ?[2-4]? | llama [2-4](?: [0-9])? community licen[sc]e(?: agreement)? | llama meta com(?: \S+){1,2} license
"""


def _cells(table: str) -> list[list[str]]:
    # A pattern's own bars have no space on both sides.
    return [[cell.strip() for cell in line.split(" | ")] for line in table.strip().splitlines()]


def signatures() -> list[Signature]:
    """All signatures in order: phrases, clauses, then each license's tag, address and names."""
    found = [*PHRASES, *(Signature(label, tuple(words.split()), pattern, 1.0) for label, words, pattern in _cells(CLAUSES))]
    tags, addresses, names = [], [], []
    for label, words, tag, name, address in _cells(LICENSES):
        keys = tuple(words.split())
        tags.append(Signature(label, keys, f"(?:spdx licen[sc]e identifier|licen[sc]e(?:d under)?) (?:{tag})", 0.95))
        names.append(Signature(label, keys, name, 0.7))
        if address != "-":
            addresses.append(Signature(label, keys, address, 0.85))
    return [*found, *tags, *addresses, *names]
