"""License signatures used by the license scanner.

Patterns match on word boundaries in normalized text: lowercased, with ASCII punctuation collapsed to single spaces,
so "Apache-2.0" becomes "apache 2 0". Each pattern has a keyword that appears in every match and acts as a prefilter:
the pattern is skipped if the keyword is absent. Patterns have no unbounded quantifiers, so scanning takes linear time.
"""

from __future__ import annotations

from enum import IntEnum
from typing import NamedTuple


class Evidence(IntEnum):
    """Match types. Each value is both the priority and the confidence, in percent, that the license applies."""

    MENTION = 30
    FAMILY = 50
    NAME = 70
    VERSION = 80
    LINK = 85
    WORDING = 90
    TAG = 99
    DENIAL = 100


class Signature(NamedTuple):
    """A pattern and the license it indicates. Unlabeled signatures are not reported and only suppress other matches."""

    label: str | None
    evidence: Evidence
    keyword: str
    pattern: str


MENTION, FAMILY, NAME, VERSION, LINK, WORDING, TAG, DENIAL = Evidence

# These phrases are always reported, even inside a higher-priority match.
BASE_PHRASES = (
    Signature("cc-by", FAMILY, "cc", "cc by"),
    Signature("gpl", FAMILY, "general", "general public license"),
    Signature("reserved", FAMILY, "reserved", "all rights reserved"),
)

_LICENSE = "licen[sc]e"
_VERSION = "(?:version |ver |v ?)?"
_SPDX = "spdx license identifier"
_GPL = f"general public {_LICENSE}"
_FSF = "(?:as published by the free software foundation (?:either )?)?"
_CC_LICENSE_URL = "creativecommons org licenses"
_ATTRIBUTION = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_AI_TERMS = "(?:any )?(?:ai|artificial intelligence|machine learning)"
_ANY_WORD = "[a-z0-9]{1,30}"
_YEAR = r"(?:19|20)\d\d"

_PATTERNS_BY_LABEL = {
    None: [
        (
            DENIAL,
            "under",
            f"(?:not|no longer) (?:{_LICENSE}d|released|available) under (?:the |an? )?(?:gnu )?{_ANY_WORD}",
        ),
        (DENIAL, "covered", f"not covered by the (?:gnu )?{_ANY_WORD}"),
        (DENIAL, "domain", "not (?:yet )?(?:in|part of) the public domain"),
        (DENIAL, "domain", "public domain (?:names?|controllers?|registry)"),
        (
            DENIAL,
            "incompatible",
            "incompatible with (?:the )?(?:gnu )?[al]?gpl(?:v[23])?",
        ),
        (DENIAL, "compatible", "[al]?gpl(?:v[23])? compatible"),
    ],
    "cc-by": [
        (TAG, "spdx", f"{_SPDX} cc by [1-4] [05]"),
        (LINK, "creativecommons", f"{_CC_LICENSE_URL} by [1-4] [05]"),
        (VERSION, "cc", "cc by [1-4] [05]"),
        (NAME, "attribution", _ATTRIBUTION),
        (NAME, "namensnennung", "creative commons namensnennung"),
        (
            NAME,
            "commons",
            "creative commons (?:atribución|reconocimiento|paternité|attribuzione)",
        ),
    ],
    "cc-by-sa": [
        (LINK, "creativecommons", f"{_CC_LICENSE_URL} by sa"),
        (VERSION, "sa", "cc by sa"),
        (VERSION, "attribution", f"(?:creative commons )?attribution {_SA}"),
        (
            VERSION,
            "namensnennung",
            "namensnennung weitergabe unter gleichen bedingungen",
        ),
        (VERSION, "partage", "attribution partage dans les mêmes conditions"),
        (VERSION, "compartirigual", "(?:atribución|reconocimiento) compartirigual"),
    ],
    "cc-by-nd": [
        (LINK, "creativecommons", f"{_CC_LICENSE_URL} by nd"),
        (VERSION, "cc", "cc by nd"),
        (VERSION, "attribution", f"(?:creative commons )?attribution {_ND}"),
        (VERSION, "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    ],
    "cc-by-nc": [
        (LINK, "creativecommons", f"{_CC_LICENSE_URL} by nc"),
        (VERSION, "nc", "cc by nc"),
        (VERSION, "attribution", f"(?:creative commons )?attribution {_NC}"),
        (VERSION, "namensnennung", "namensnennung nicht ?kommerziell"),
        (VERSION, "commerciale", "attribution pas d(?: |’)utilisation commerciale"),
        (VERSION, "nocomercial", "(?:atribución|reconocimiento) nocomercial"),
    ],
    "cc-by-nc-sa": [
        (LINK, "creativecommons", f"{_CC_LICENSE_URL} by nc sa"),
        (VERSION, "nc", "cc by nc sa"),
        (VERSION, "attribution", f"(?:creative commons )?attribution {_NC} {_SA}"),
    ],
    "cc-by-nc-nd": [
        (LINK, "creativecommons", f"{_CC_LICENSE_URL} by nc nd"),
        (VERSION, "nc", "cc by nc nd"),
        (VERSION, "attribution", f"(?:creative commons )?attribution {_NC} {_ND}"),
    ],
    "creative-commons": [(MENTION, "commons", "creative commons")],
    "cc0": [
        (TAG, "spdx", f"{_SPDX} cc0 1 0"),
        (
            WORDING,
            "waived",
            "has waived all copyright and related or neighbou?ring rights",
        ),
        (LINK, "publicdomain", "creativecommons org publicdomain zero"),
        (NAME, "cc0", "cc0(?: 1 0)?(?: universal)?"),
        (NAME, "zero", "(?:creative commons|cc) zero"),
    ],
    "public-domain": [
        (LINK, "publicdomain", "creativecommons org publicdomain mark"),
        (
            NAME,
            "domain",
            "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
        ),
        (
            NAME,
            "domain",
            "this (?:work|file|image|text|code|software|book) is in the public domain",
        ),
        (NAME, "restrictions", "no known copyright restrictions"),
        (NAME, "disclaims", "authors? disclaims copyright"),
        (MENTION, "domain", "public domain"),
        (MENTION, "gemeinfrei", "gemeinfrei"),
        (MENTION, "domaine", "domaine public"),
        (MENTION, "dominio", "dominio público"),
    ],
    "unlicense": [
        (
            WORDING,
            "unencumbered",
            "free and unencumbered software released into the public domain",
        ),
        (LINK, "unlicense", "unlicense org"),
        (NAME, "unlicense", f"(?:the|{_SPDX}) unlicense"),
    ],
    "gpl": [
        (FAMILY, "general", f"(?:gnu )?{_GPL}"),
        (FAMILY, "gpl", f"(?:gnu gpl|gpl {_LICENSE}d?|gnu org licenses gpl)"),
        (FAMILY, "générale", "licence publique générale"),
        (FAMILY, "licencia", "licencia pública general"),
        (MENTION, "gpl", "gpl"),
    ],
    "gpl-2.0": [
        (TAG, "spdx", f"{_SPDX} gpl 2 0"),
        (LINK, "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
        (VERSION, "general", f"(?:gnu )?{_GPL} (?:gpl )?{_FSF}{_VERSION}2"),
        (VERSION, "general", f"version 2 of the gnu {_GPL}"),
        (VERSION, "gpl", f"gpl {_VERSION}2"),
        (VERSION, "gplv2", "gplv2"),
    ],
    "gpl-3.0": [
        (TAG, "spdx", f"{_SPDX} gpl 3 0"),
        (WORDING, "copyleft", f"gnu {_GPL} is a free copyleft license for software"),
        (LINK, "gnu", "gnu org licenses gpl 3 0"),
        (VERSION, "general", f"(?:gnu )?{_GPL} (?:gpl )?{_FSF}{_VERSION}3"),
        (VERSION, "general", f"version 3 of the gnu {_GPL}"),
        (VERSION, "gpl", f"gpl {_VERSION}3"),
        (VERSION, "gplv3", "gplv3"),
    ],
    "lgpl": [
        (NAME, "general", f"(?:gnu )?(?:lesser|library) {_GPL}"),
        (FAMILY, "lgpl", "lgpl"),
    ],
    "lgpl-2.0": [
        (TAG, "spdx", f"{_SPDX} lgpl 2 0"),
        (VERSION, "general", f"(?:gnu )?library {_GPL} {_FSF}{_VERSION}2"),
    ],
    "lgpl-2.1": [
        (TAG, "spdx", f"{_SPDX} lgpl 2 1"),
        (VERSION, "lesser", f"(?:gnu )?lesser {_GPL} {_FSF}{_VERSION}2 1"),
        (VERSION, "lgpl", f"lgpl {_VERSION}2 1"),
        (VERSION, "lgplv2", "lgplv2 1"),
    ],
    "lgpl-3.0": [
        (TAG, "spdx", f"{_SPDX} lgpl 3 0"),
        (VERSION, "lesser", f"(?:gnu )?lesser {_GPL} {_FSF}{_VERSION}3"),
        (VERSION, "lgpl", f"lgpl {_VERSION}3"),
        (VERSION, "lgplv3", "lgplv3"),
    ],
    "agpl": [
        (NAME, "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
        (FAMILY, "agpl", "agpl"),
    ],
    "agpl-3.0": [
        (TAG, "spdx", f"{_SPDX} agpl 3 0"),
        (VERSION, "affero", f"(?:gnu )?affero (?:{_GPL}|gpl) {_FSF}{_VERSION}3"),
        (VERSION, "agpl", f"agpl {_VERSION}3"),
        (VERSION, "agplv3", "agplv3"),
    ],
    "gfdl": [
        (
            WORDING,
            "invariant",
            "with no invariant sections (?:with )?no front cover texts",
        ),
        (LINK, "fdl", "gnu org (?:licenses|copyleft) fdl"),
        (NAME, "documentation", f"gnu free documentation {_LICENSE}"),
        (FAMILY, "gfdl", "gfdl"),
    ],
    "apache": [(FAMILY, "apache", f"apache (?:software )?{_LICENSE}d?")],
    "apache-1.1": [
        (VERSION, "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1")
    ],
    "apache-2.0": [
        (TAG, "spdx", f"{_SPDX} apache 2 0"),
        (
            WORDING,
            "asf",
            "licensed to the apache software foundation asf under one or more",
        ),
        (
            WORDING,
            "applicable",
            "unless required by applicable law or agreed to in writing software distributed",
        ),
        (LINK, "apache", "apache org licenses license 2 0"),
        (VERSION, "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
        (VERSION, "apache", f"apache v?2(?: 0)? {_LICENSE}d?"),
        (VERSION, "apache", f"(?:under|{_LICENSE}) apache v?2 0"),
    ],
    "mit": [
        (TAG, "spdx", f"{_SPDX} mit"),
        (
            WORDING,
            "hereby",
            "permission is hereby granted free of charge to any person obtaining a copy of this",
        ),
        (
            WORDING,
            "substantial",
            "shall be included in all copies or substantial portions of the software",
        ),
        (LINK, "opensource", "opensource org licenses? mit"),
        (NAME, "license", "mit (?:x11 |expat |style )?license"),
        (NAME, "licence", "(?:mit licence|licence mit)"),
        (NAME, "licensed", "(?:mit licensed|licensed under mit)"),
        (NAME, "expat", f"expat {_LICENSE}"),
        (FAMILY, "license", "license mit"),
    ],
    "mit-0": [
        (TAG, "spdx", f"{_SPDX} mit 0"),
        (VERSION, "attribution", "mit no attribution"),
    ],
    "x11": [
        (WORDING, "consortium", "name of the x consortium shall not be used"),
        (NAME, "x11", f"x11 {_LICENSE}"),
    ],
    "bsd": [
        (
            WORDING,
            "redistribution",
            "redistribution and use in source and binary forms with or without modification",
        ),
        (FAMILY, "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ],
    "bsd-2-clause": [
        (TAG, "spdx", f"{_SPDX} bsd 2 clause"),
        (
            VERSION,
            "bsd",
            "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)",
        ),
        (NAME, "freebsd", f"freebsd {_LICENSE}"),
    ],
    "bsd-3-clause": [
        (TAG, "spdx", f"{_SPDX} bsd 3 clause"),
        (
            WORDING,
            "endorse",
            "contributors may be used to endorse or promote products derived from this software",
        ),
        (
            VERSION,
            "bsd",
            f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd {_LICENSE})",
        ),
    ],
    "bsd-4-clause": [
        (
            WORDING,
            "advertising",
            "all advertising materials mentioning features or use of this software",
        ),
        (
            VERSION,
            "bsd",
            f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {_LICENSE})",
        ),
    ],
    "0bsd": [
        (VERSION, "0bsd", "0bsd"),
        (VERSION, "bsd", "(?:bsd zero clause|zero clause bsd)"),
    ],
    "isc": [
        (TAG, "spdx", f"{_SPDX} isc"),
        (
            WORDING,
            "fee",
            "this software for any purpose with or without fee is hereby granted provided",
        ),
        (NAME, "isc", f"isc {_LICENSE}d?"),
    ],
    "zlib": [
        (TAG, "spdx", f"{_SPDX} zlib"),
        (
            WORDING,
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
        (NAME, "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ],
    "bsl-1.0": [
        (TAG, "spdx", f"{_SPDX} bsl 1 0"),
        (LINK, "boost", "boost org license 1 0"),
        (NAME, "boost", f"boost software {_LICENSE}"),
    ],
    "mpl": [(FAMILY, "mozilla", f"mozilla public {_LICENSE}")],
    "mpl-1.1": [
        (VERSION, "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 1"),
        (VERSION, "mpl", f"mpl {_VERSION}1 1"),
    ],
    "mpl-2.0": [
        (TAG, "spdx", f"{_SPDX} mpl 2 0"),
        (WORDING, "mpl", "if a copy of the mpl was not distributed with this file"),
        (VERSION, "mozilla", f"mozilla public {_LICENSE} {_VERSION}2(?: 0)?"),
        (VERSION, "mpl", f"mpl {_VERSION}2 0"),
    ],
    "epl": [(FAMILY, "eclipse", f"eclipse public {_LICENSE}")],
    "epl-1.0": [
        (LINK, "epl", "eclipse org legal epl v10"),
        (VERSION, "eclipse", f"eclipse public {_LICENSE} {_VERSION}1 0"),
        (VERSION, "epl", f"epl {_VERSION}1 0"),
    ],
    "epl-2.0": [
        (VERSION, "eclipse", f"eclipse public {_LICENSE} {_VERSION}2 0"),
        (VERSION, "epl", f"epl {_VERSION}2 0"),
    ],
    "cddl": [
        (NAME, "distribution", f"common development and distribution {_LICENSE}"),
        (FAMILY, "cddl", "cddl"),
    ],
    "cpl": [(NAME, "common", f"common public {_LICENSE}")],
    "eupl": [
        (NAME, "union", f"european union public {_LICENSE}"),
        (FAMILY, "eupl", "eupl"),
    ],
    "cecill": [(NAME, "cecill", "cecill(?: [bc])?")],
    "osl": [
        (NAME, "software", f"open software {_LICENSE}"),
        (VERSION, "osl", "osl [1-3] [01]"),
    ],
    "afl": [
        (NAME, "academic", f"academic free {_LICENSE}"),
        (TAG, "spdx", f"{_SPDX} afl [1-3] [0-2]"),
    ],
    "ecl": [(NAME, "educational", f"educational community {_LICENSE}")],
    "artistic": [
        (WORDING, "perl", "the same terms as perl itself"),
        (MENTION, "artistic", f"artistic {_LICENSE}"),
    ],
    "artistic-2.0": [(VERSION, "artistic", f"artistic (?:{_LICENSE} )?{_VERSION}2 0")],
    "psf": [
        (NAME, "python", f"python software foundation {_LICENSE}"),
        (NAME, "psf", f"psf (?:{_LICENSE}|2 0)"),
    ],
    "php": [(NAME, "php", f"the php {_LICENSE}"), (LINK, "php", "php net license")],
    "ruby": [(NAME, "ruby", f"(?:the ruby|ruby s) {_LICENSE}")],
    "postgresql": [(NAME, "postgresql", f"postgresql {_LICENSE}")],
    "openssl": [(NAME, "openssl", f"openssl {_LICENSE}")],
    "ncsa": [(NAME, "ncsa", f"ncsa (?:open source )?{_LICENSE}")],
    "upl": [(NAME, "permissive", f"universal permissive {_LICENSE}")],
    "ms-pl": [
        (NAME, "microsoft", f"microsoft public {_LICENSE}"),
        (TAG, "spdx", f"{_SPDX} ms pl"),
    ],
    "ms-rl": [(NAME, "reciprocal", f"microsoft reciprocal {_LICENSE}")],
    "lppl": [
        (NAME, "latex", f"latex project public {_LICENSE}"),
        (FAMILY, "lppl", "lppl"),
    ],
    "ofl": [
        (NAME, "font", f"(?:sil )?open font {_LICENSE}"),
        (VERSION, "ofl", f"ofl {_VERSION}1 [01]"),
    ],
    "unicode": [(NAME, "unicode", f"unicode (?:inc )?{_LICENSE}")],
    "w3c": [
        (
            NAME,
            "w3c",
            f"w3c (?:software|document|software and document) (?:notice and )?{_LICENSE}",
        )
    ],
    "zpl": [(NAME, "zope", f"zope public {_LICENSE}")],
    "mulan": [(NAME, "mulan", f"mulan (?:psl|permissive software {_LICENSE})")],
    "blue-oak": [(NAME, "oak", f"blue oak model {_LICENSE}")],
    "wtfpl": [(NAME, "wtfpl", "wtfpl")],
    "beerware": [
        (NAME, "ware", f"beer ware {_LICENSE}"),
        (FAMILY, "beerware", "beerware"),
    ],
    "json": [(WORDING, "evil", "the software shall be used for good not evil")],
    "odbl": [
        (LINK, "opendatacommons", "opendatacommons org licenses odbl"),
        (NAME, "database", f"open database {_LICENSE}"),
        (FAMILY, "odbl", "odbl"),
    ],
    "odc-by": [
        (NAME, "commons", "open data commons attribution"),
        (NAME, "odc", "odc by"),
    ],
    "pddl": [
        (NAME, "dedication", f"public domain dedication and {_LICENSE}"),
        (NAME, "pddl", "(?:odc pddl|pddl 1 0)"),
    ],
    "cdla": [
        (NAME, "agreement", f"community data {_LICENSE} agreement"),
        (NAME, "cdla", "cdla (?:permissive|sharing)"),
    ],
    "ogl": [
        (NAME, "government", f"open government {_LICENSE}"),
        (VERSION, "ogl", "ogl (?:uk|canada) [1-3] 0"),
    ],
    "etalab": [(NAME, "ouverte", "licence ouverte"), (VERSION, "etalab", "etalab 2 0")],
    "dl-de": [(NAME, "datenlizenz", "datenlizenz deutschland")],
    "free-art": [(NAME, "art", f"(?:free art {_LICENSE}|licence art libre)")],
    "open-game": [(NAME, "game", f"open game {_LICENSE}")],
    "sspl": [
        (NAME, "server", f"server side public {_LICENSE}"),
        (FAMILY, "sspl", "sspl"),
    ],
    "busl": [
        (NAME, "business", f"business source {_LICENSE}"),
        (VERSION, "busl", "busl 1 1"),
    ],
    "elastic": [(NAME, "elastic", f"elastic {_LICENSE}")],
    "commons-clause": [(NAME, "clause", f"commons clause (?:{_LICENSE}|restriction)")],
    "polyform": [
        (
            NAME,
            "polyform",
            "polyform (?:noncommercial|strict|shield|perimeter|small business|free trial)",
        )
    ],
    "rail": [
        (NAME, "openrail", "openrail"),
        (NAME, "responsible", f"responsible ai {_LICENSE}"),
    ],
    "reserved": [
        (NAME, "reserved", "all rights? (?:are )?reserved"),
        (NAME, "vorbehalten", "alle rechte (?:sind )?vorbehalten"),
        (NAME, "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
        (
            NAME,
            "derechos",
            "(?:todos los derechos reservados|reservados todos los derechos)",
        ),
        (NAME, "direitos", "todos os direitos reservados"),
        (NAME, "diritti", "tutti i diritti (?:sono )?riservati"),
        (NAME, "voorbehouden", "alle rechten voorbehouden"),
        (NAME, "wszelkie", "wszelkie prawa zastrzeżone"),
        (NAME, "защищены", "(?:Все|все) права защищены"),
    ],
    "copyright": [
        (MENTION, "copyright", f"copyright (?:c |© )?{_YEAR}"),
        (MENTION, "©", f"© {_YEAR}"),
        (MENTION, "copyright", "protected by (?:international )?copyright"),
        (MENTION, "urheberrechtlich", "urheberrechtlich geschützt"),
    ],
    "proprietary": [
        (
            WORDING,
            "reproduced",
            "no part of this (?:publication|book|work|document|website) may be reproduced",
        ),
        (
            WORDING,
            "rewritten",
            "may not be published broadcast rewritten or redistributed",
        ),
        (
            NAME,
            "prohibited",
            f"unauthori[sz]ed (?:copying|reproduction|distribution)(?: {_ANY_WORD}){{0,8}} prohibited",
        ),
        (
            NAME,
            "proprietary",
            "(?:proprietary and confidential|confidential and proprietary)",
        ),
        (FAMILY, "agreement", f"end user {_LICENSE} agreement"),
    ],
    "non-commercial": [
        (NAME, "only", f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only"),
        (NAME, "commercial", "not (?:be used )?for commercial (?:use|purposes)"),
        (FAMILY, "only", "for (?:research|educational|academic) (?:use|purposes) only"),
    ],
    "no-training": [
        (
            WORDING,
            "mining",
            "text and data mining (?:rights )?(?:is |are )?(?:expressly )?(?:prohibited|reserved)",
        ),
        (WORDING, "train", f"not be used to train {_AI_TERMS}"),
        (WORDING, "training", f"not be used for training {_AI_TERMS}"),
        (NAME, "tdm", "tdm reservation 1"),
        (MENTION, "noai", "noai"),
    ],
}

SIGNATURES = tuple(
    Signature(label, *rest)
    for label, entries in _PATTERNS_BY_LABEL.items()
    for rest in entries
)
