"""Signatures for detecting licenses and rights-reserved notices.

A signature is a regular expression matched against a text's lowercase words, joined by single
spaces. The word in angle brackets is its keyword: it appears in every match, so it serves as a
prefilter to skip texts that do not contain it.
"""

import re
from typing import NamedTuple

MENTION, NAME, VERSION, WORDING, IDENTIFIER = range(1, 6)


class Signature(NamedTuple):
    """A detection rule. Higher ``priority`` (``MENTION`` to ``IDENTIFIER``) is stronger evidence."""

    label: str
    priority: int
    keyword: str
    regex: str


def parse_signature(label: str, priority: int, pattern: str) -> Signature:
    """Parse a signature from a pattern that marks its keyword with angle brackets."""
    keywords = re.findall(r"<([a-z0-9]+)>", pattern)
    if len(keywords) != 1 or not MENTION <= priority <= IDENTIFIER:
        raise ValueError(f"{pattern!r} needs one <keyword> and a known priority")
    return Signature(
        label, priority, keywords[0], pattern.replace(f"<{keywords[0]}>", keywords[0])
    )


def _parse_signature_table(priority: int, table: str) -> list[Signature]:
    """Parse one label and pattern per line. ``~`` expands to an optional "version" prefix."""
    lines = table.replace("~", "(?:version |ver |v ?)?").strip().splitlines()
    rows = (line.split(maxsplit=1) for line in lines)
    return [parse_signature(label, priority, pattern) for label, pattern in rows]


_NAME_PATTERNS = """
afl             <academic> free licen[sc]e
agpl            (?:gnu )?<affero> (?:general public licen[sc]e|gpl)
agpl            (?:gnu|under the) <agpl>
apache          <apache> (?:software )?licen[sc]ed?
apsl            <apple> public source licen[sc]e
artistic        (?:perl )?<artistic> licen[sc]e
beerware        <beer> ware licen[sc]e
blueoak         blue <oak> model licen[sc]e
bsd             <bsd> (?:style |like )?licen[sc]ed?
bsl             <boost> software licen[sc]e
busl            <business> source licen[sc]e
cc              creative <commons> (?:public )?licen[sc]e[sd]?
cc              licen[cz](?:e|ia|a) creative <commons>
cc-by           creative <commons> (?:attribution|namensnennung|atribución|paternité)
cc-by-nc        <cc> by nc
cc-by-nc        (?:creative commons )?<attribution> non ?commercial
cc-by-nc-nd     <cc> by nc nd
cc-by-nc-nd     (?:creative commons )?<attribution> non ?commercial no ?deriv(?:s|atives)
cc-by-nc-sa     <cc> by nc sa
cc-by-nc-sa     (?:creative commons )?<attribution> non ?commercial share ?alike
cc-by-nd        <cc> by nd
cc-by-nd        (?:creative commons )?<attribution> no ?deriv(?:s|atives|ative works)
cc-by-sa        <cc> by sa
cc-by-sa        (?:creative commons )?<attribution> share ?alike
cc0             <cc0>
cc0             (?:cc|creative commons) <zero>
cddl            common development and <distribution> licen[sc]e
cdla-permissive (?:cdla|community data licen[sc]e agreement) <permissive>
cdla-sharing    (?:cdla|community data licen[sc]e agreement) <sharing>
cecill          (?:licence|under the) <cecill>
commons-clause  commons <clause> licen[sc]e condition
cpal            common public <attribution> licen[sc]e
cpl             <common> public licen[sc]e
dl-de           <datenlizenz> deutschland
ecl             <educational> community licen[sc]e
elastic         <elastic> licen[sc]e
epl             <eclipse> public licen[sc]e
etalab          licence <ouverte>
eupl            <european> union public licen[sc]e
fal             free <art> licen[sc]e
fal             licence art <libre>
gfdl            (?:gnu )?free <documentation> licen[sc]e
gfdl            under the <gfdl>
gpl             <gnu> (?:general public licen[sc]e|public licen[sc]e|gpl)
gpl             under (?:the )?<gpl>
gpl             licence publique générale <gnu>
ipl             <ibm> public licen[sc]e
isc             <isc> licen[sc]ed?
lgpl            (?:gnu )?<lesser> (?:general public licen[sc]e|gpl)
lgpl            (?:gnu )?<library> general public licen[sc]e
lgpl            (?:gnu|under the) <lgpl>
lppl            <latex> project public licen[sc]e
mit             <mit> (?:x11 |style )?licen[sc]ed?
mit             (?:licen[sc]e|licen[sc]ed under(?: the)?) <mit>
mit             <expat> licen[sc]e
mit-0           <mit> no attribution
mpl             <mozilla> public licen[sc]e
ms-pl           <microsoft> public licen[sc]e
ms-rl           microsoft <reciprocal> licen[sc]e
mulan           <mulan> permissive software licen[sc]e
ncsa            (?:university of )?illinois <ncsa> open source licen[sc]e
odbl            open <database> licen[sc]e
odbl            <odbl>
odc-by          open data <commons> attribution licen[sc]e
ofl             (?:sil )?open <font> licen[sc]e
ogl             open <government> licen[sc]e
openrail        (?:creativeml |bigscience )?<openrail>
openssl         <openssl> licen[sc]e
opl             open <publication> licen[sc]e
osl             open <software> licen[sc]e
pddl            public domain <dedication> and licen[sc]e
php             <php> licen[sc]e
polyform-nc     <polyform> non ?commercial licen[sc]e
postgresql      <postgresql> licen[sc]e
proprietary     end user licen[sc]e <agreement>
proprietary     <proprietary> and confidential
proprietary     confidential and <proprietary>
psf             <python> software foundation licen[sc]e
public-domain   (?:released|placed|dedicated|is) (?:in|into|to) the public <domain>
public-domain   public <domain> mark
public-domain   (?:dans|au) (?:le )?<domaine> public
public-domain   (?:de|en el) <dominio> público
public-domain   ist <gemeinfrei>
reserved        alle rechte <vorbehalten>
reserved        tous <droits> r[eé]serv[eé]s
reserved        todos los <derechos> reservados
reserved        todos os <direitos> reservados
reserved        tutti i <diritti> (?:sono )?riservati
reserved        alle rechten <voorbehouden>
ruby            <ruby> licen[sc]e
sleepycat       <sleepycat> licen[sc]e
sspl            <server> side public licen[sc]e
unicode         <unicode> (?:inc )?licen[sc]e
unlicense       the <unlicense>
upl             universal <permissive> licen[sc]e
vim             <vim> licen[sc]e
w3c             <w3c> (?:software |document )?(?:notice and )?licen[sc]e
wtfpl           <wtfpl>
zlib            <zlib> (?:libpng )?licen[sc]e
zpl             <zope> public licen[sc]e
"""

_VERSION_PATTERNS = """
afl-2.1         <academic> free licen[sc]e (?:afl )?~2 1
afl-3.0         <academic> free licen[sc]e (?:afl )?~3 0
agpl-3.0        (?:gnu )?<affero> general public licen[sc]e (?:agpl )?~3(?: 0)?
agpl-3.0        <agpl> ~3(?: 0)?
agpl-3.0        <agplv3>
apache-1.1      <apache> (?:software )?licen[sc]e ~1 1
apache-2.0      <apache> (?:software )?licen[sc]e ~2(?: 0)?
apache-2.0      <apache> ~2(?: 0)? licen[sc]ed?
apache-2.0      under (?:the )?<apache> ~2 0
apsl-2.0        <apple> public source licen[sc]e ~2 0
artistic-1.0    <artistic> licen[sc]e ~1 0
artistic-2.0    <artistic> licen[sc]e ~2 0
bsd-0-clause    (?:zero|0) clause <bsd>
bsd-0-clause    <0bsd>
bsd-2-clause    <bsd> (?:2|two) clause
bsd-2-clause    (?:2 clause|two clause|simplified) <bsd>
bsd-2-clause    <freebsd> licen[sc]e
bsd-3-clause    <bsd> (?:3|three) clause
bsd-3-clause    (?:3 clause|three clause|new|modified|revised) <bsd> licen[sc]e
bsd-4-clause    <bsd> (?:4|four) clause
bsd-4-clause    (?:4 clause|four clause|original) <bsd> licen[sc]e
bsl-1.0         <boost> software licen[sc]e ~1 0
busl-1.1        <business> source licen[sc]e ~1 1
cc-by           <cc> by [1-4] [05]
cc-by-nc        <cc> by nc [1-4] [05]
cc-by-nc-nd     <cc> by nc nd [1-4] [05]
cc-by-nc-sa     <cc> by nc sa [1-4] [05]
cc-by-nd        <cc> by nd [1-4] [05]
cc-by-sa        <cc> by sa [1-4] [05]
cc0             <cc0> 1 0(?: universal)?
cddl-1.0        <cddl> ~1 0
cddl-1.1        <cddl> ~1 1
cecill-2.1      <cecill> ~2 1
cecill-b        <cecill> b
cecill-c        <cecill> c
cpl-1.0         <common> public licen[sc]e ~1 0
ecl-2.0         <educational> community licen[sc]e ~2 0
elastic-2.0     <elastic> licen[sc]e ~2(?: 0)?
epl-1.0         <eclipse> public licen[sc]e (?:epl )?~1 0
epl-2.0         <eclipse> public licen[sc]e (?:epl )?~2 0
eupl-1.1        <eupl> ~1 1
eupl-1.2        <eupl> ~1 2
gfdl-1.2        (?:gnu )?free <documentation> licen[sc]e ~1 2
gfdl-1.3        (?:gnu )?free <documentation> licen[sc]e ~1 3
gpl-1.0         (?:gnu )?<general> public licen[sc]e (?:gpl )?~1(?: 0)?
gpl-2.0         (?:gnu )?<general> public licen[sc]e (?:gpl )?~2(?: 0)?
gpl-2.0         <gpl> ~2(?: 0)?
gpl-2.0         <gplv2>
gpl-2.0         version 2 of the <gnu> general public licen[sc]e
gpl-3.0         (?:gnu )?<general> public licen[sc]e (?:gpl )?~3(?: 0)?
gpl-3.0         <gpl> ~3(?: 0)?
gpl-3.0         <gplv3>
gpl-3.0         version 3 of the <gnu> general public licen[sc]e
lgpl-2.0        (?:gnu )?<library> general public licen[sc]e (?:lgpl )?~2(?: 0)?
lgpl-2.1        (?:gnu )?<lesser> (?:general public licen[sc]e|gpl) (?:lgpl )?~2(?: 1)?
lgpl-2.1        <lgpl> ~2 1
lgpl-2.1        <lgplv2> 1
lgpl-3.0        (?:gnu )?<lesser> (?:general public licen[sc]e|gpl) (?:lgpl )?~3(?: 0)?
lgpl-3.0        <lgpl> ~3(?: 0)?
lgpl-3.0        <lgplv3>
lppl-1.3        <latex> project public licen[sc]e (?:either )?~1 3[abc]?
mpl-1.1         <mozilla> public licen[sc]e (?:mpl )?~1 1
mpl-2.0         <mozilla> public licen[sc]e (?:mpl )?~2 0
mpl-2.0         <mpl> ~2 0
odbl-1.0        open <database> licen[sc]e (?:odbl )?~1 0
ofl-1.1         (?:sil )?open <font> licen[sc]e (?:ofl )?~1 1
ogl-2.0         open <government> licen[sc]e ~2 0
ogl-3.0         open <government> licen[sc]e ~3 0
osl-3.0         open <software> licen[sc]e (?:osl )?~3 0
php-3.01        version 3 01 of the <php> licen[sc]e
sspl-1.0        <server> side public licen[sc]e ~1(?: 0)?
upl-1.0         universal <permissive> licen[sc]e (?:upl )?~1 0
zpl-2.1         <zope> public licen[sc]e (?:zpl )?~2 1
"""

_WORDING_PATTERNS = """
agpl-3.0        users interacting with it <remotely> through a computer network
apache-2.0      licensed to the <apache> software foundation asf under one or more
apache-2.0      grant of patent license subject to .{1,80} each <contributor> hereby grants
beerware        you can buy me a <beer> in return
bsd             <redistribution> and use in source and binary forms with or without modification
bsd             <redistributions> of source code must retain the above copyright notice
bsd-3-clause    neither the name of .{1,160} may be used to <endorse> or promote products
bsd-4-clause    all <advertising> materials mentioning features or use of this software
bsl-1.0         <granted> free of charge to any person or organization obtaining a copy
cc0             has <waived> all copyright and related or neighbou?ring rights
cddl            include this <cddl> header in each file
fsf-ap          are permitted in any medium without <royalty> provided the copyright notice
gfdl            with no <invariant> sections no front cover texts
gpl-2.0         <gnu> general public licen[sc]e as published by .{1,40} version 2
gpl-3.0         <gnu> general public licen[sc]e as published by .{1,40} version 3
agpl-3.0        gnu <affero> general public licen[sc]e as published by .{1,40} version 3
lgpl-2.1        gnu <lesser> general public licen[sc]e as published by .{1,40} version 2 1
lgpl-3.0        gnu <lesser> general public licen[sc]e as published by .{1,40} version 3
isc             copy modify and or <distribute> this software for any purpose with or without fee
json            the software shall be used for good not <evil>
mit             permission is <hereby> granted free of charge to any person obtaining a copy
mit             shall be included in all copies or <substantial> portions of the software
mpl-2.0         if a copy of the <mpl> was not distributed with this file
no-ai-training  (?:may|must|shall) not be used (?:to train|for training) (?:any )?<ai>
no-ai-training  text and data <mining> (?:is prohibited|rights are reserved)
non-commercial  for (?:personal|educational|research) (?:and )?non <commercial> use only
non-commercial  <commercial> use is (?:strictly )?(?:prohibited|forbidden|not permitted)
ofl             with reserved <font> names?
openssl         includes software developed by the <openssl> project
perl            under the same terms as <perl> itself
postgresql      for any purpose without fee and without a written <agreement> is hereby granted
proprietary     unauthori[sz]ed (?:copying|reproduction|use) .{0,80}is strictly <prohibited>
reserved        no part of this [a-z]+ may be <reproduced>
reserved        may not be published broadcast <rewritten> or redistributed
reserved        not be <reproduced> .{0,80}without (?:the )?(?:prior |express )*written permission
sqlite-blessing in place of a legal notice here is a <blessing>
unlicense       free and <unencumbered> software released into the public domain
zlib            the origin of this software must not be <misrepresented>
zlib            <altered> source versions must be plainly marked as such
"""

_IDENTIFIER_PATTERNS = """
agpl-3.0        <spdx> license identifier agpl 3 0
agpl-3.0        <gnu> org licenses agpl(?: 3 0)?
apache-2.0      <spdx> license identifier apache 2 0
apache-2.0      <apache> org licenses license 2 0
bsd-2-clause    <spdx> license identifier bsd 2 clause
bsd-2-clause    <opensource> org licenses? bsd 2 clause
bsd-3-clause    <spdx> license identifier bsd 3 clause
bsd-3-clause    <opensource> org licenses? bsd 3 clause
bsl-1.0         <spdx> license identifier bsl 1 0
bsl-1.0         <boost> org license 1 0 txt
cc-by           <creativecommons> org licenses by [1-4] [05]
cc-by-nc        <creativecommons> org licenses by nc [1-4] [05]
cc-by-nc-nd     <creativecommons> org licenses by nc nd [1-4] [05]
cc-by-nc-sa     <creativecommons> org licenses by nc sa [1-4] [05]
cc-by-nd        <creativecommons> org licenses by nd [1-4] [05]
cc-by-sa        <creativecommons> org licenses by sa [1-4] [05]
cc0             <creativecommons> org publicdomain zero 1 0
epl-1.0         <eclipse> org legal epl v10
epl-2.0         <eclipse> org legal epl 2 0
epl-2.0         <spdx> license identifier epl 2 0
gpl-2.0         <spdx> license identifier gpl 2 0
gpl-2.0         <gnu> org licenses (?:old licenses )?gpl 2 0
gpl-3.0         <spdx> license identifier gpl 3 0
gpl-3.0         <gnu> org licenses gpl 3 0
isc             <spdx> license identifier isc
lgpl-2.1        <spdx> license identifier lgpl 2 1
lgpl-3.0        <spdx> license identifier lgpl 3 0
mit             <spdx> license identifier mit
mit             <opensource> org licenses? mit
mit-0           <spdx> license identifier mit 0
mpl-2.0         <spdx> license identifier mpl 2 0
mpl-2.0         <mozilla> org mpl 2 0
odbl-1.0        <opendatacommons> org licenses odbl
public-domain   <creativecommons> org publicdomain mark 1 0
unlicense       <unlicense> org
zlib            <spdx> license identifier zlib
"""

# Three generic fallback phrases that match most notices regardless of their exact wording.
MENTIONS = (
    parse_signature("cc-by", MENTION, "<cc> by"),
    parse_signature("gpl", MENTION, "<general> public license"),
    parse_signature("reserved", MENTION, "all rights <reserved>"),
)

SIGNATURES = (
    *_parse_signature_table(IDENTIFIER, _IDENTIFIER_PATTERNS),
    *_parse_signature_table(WORDING, _WORDING_PATTERNS),
    *_parse_signature_table(VERSION, _VERSION_PATTERNS),
    *_parse_signature_table(NAME, _NAME_PATTERNS),
    *MENTIONS,
)
