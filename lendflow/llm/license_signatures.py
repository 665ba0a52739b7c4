"""Signatures of software and content licenses, in the order in which they are trusted.

Signatures are expressions over text reduced to its words: letters, digits and characters beyond
ASCII, with one space after each word. "Apache License, Version 2.0" reads "apache license version 2 0 ".
Sentences out of license texts come first, then identifiers, names with a version, grants ("released
under ...") and mere mentions of a name.
"""

from __future__ import annotations

from dataclasses import dataclass

#: License, the words that name it, a literal found in all of them, and its versions.
NAMES = (
    ("afl", "academic free", "academic", "1.1 2.0 3.0"),
    ("agpl", "(?:gnu )?affero general public", "affero", "1 3"),
    ("apache", "apache(?: software)?", "apache", "1.0 1.1 2.0"),
    ("apple", "apple public source", "apple", "1.0 1.2 2.0"),
    ("artistic", "(?:perl )?artistic", "artistic", "1.0 2.0"),
    ("blueoak", "blue oak model", "blue oak", "1.0.0"),
    ("boost", "boost(?: software)?", "boost", "1.0"),
    ("bsd", "(?:(?:original|modified|new|revised|simplified) )?bsd(?: [0-4] clause)?", "bsd", ""),
    ("bsl", "business source", "business", "1.1"),
    ("cc", "creative commons(?: [a-z]+){0,5}?", "creative", "1.0 2.0 2.5 3.0 4.0"),
    ("cddl", "common development and distribution", "common dev", "1.0 1.1"),
    ("cecill", "cecill(?: [bc])?", "cecill", "1.0 2.0 2.1"),
    ("cpal", "common public attribution", "attribution", "1.0"),
    ("cpl", "common public", "common", "1.0"),
    ("ecl", "educational community", "educational", "1.0 2.0"),
    ("efl", "eiffel forum", "eiffel", "1 2"),
    ("elastic", "elastic", "elastic", "2.0"),
    ("epl", "eclipse public", "eclipse", "1.0 2.0"),
    ("eupl", "european union public", "european", "1.0 1.1 1.2"),
    ("fdl", "(?:gnu )?free documentation", "documentation", "1.1 1.2 1.3"),
    ("ftl", "freetype(?: project)?", "freetype", ""),
    ("gpl", "(?:gnu )?general public", "general", "1 2 3"),
    ("hpnd", "historical permission notice and disclaimer", "historical", ""),
    ("ibm", "ibm public", "ibm", "1.0"),
    ("icu", "icu", "icu", ""),
    ("intel", "intel open source", "intel", ""),
    ("isc", "isc", "isc", ""),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public", "general", "2 2.1 3"),
    ("lppl", "latex project public", "latex", "1.0 1.1 1.2 1.3"),
    ("lucent", "lucent public", "lucent", "1.0 1.02"),
    ("mit", "mit", "mit", ""),
    ("mpl", "mozilla public", "mozilla", "1.0 1.1 2.0"),
    ("mspl", "microsoft public", "microsoft", ""),
    ("msrl", "microsoft reciprocal", "microsoft", ""),
    ("mulan", "mulan(?: permissive software| public)?", "mulan", "1 2"),
    ("ncsa", "(?:university of illinois )?ncsa(?: open source)?", "ncsa", ""),
    ("nokia", "nokia open source", "nokia", "1.0"),
    ("odbl", "open (?:data commons )?(?:open )?database", "database", "1.0"),
    ("ofl", "(?:sil )?open font", "open font", "1.0 1.1"),
    ("openssl", "openssl", "openssl", ""),
    ("osl", "open software", "open software", "1.0 2.0 2.1 3.0"),
    ("php", "php", "php", "3.0 3.01"),
    ("postgresql", "postgresql", "postgresql", ""),
    ("psf", "python software foundation", "python", "2"),
    ("qpl", "q public", "q public", "1.0"),
    ("rpl", "reciprocal public", "reciprocal", "1.1 1.5"),
    ("ruby", "ruby", "ruby", ""),
    ("sissl", "sun industry standards source", "sun ", ""),
    ("sleepycat", "sleepycat", "sleepycat", ""),
    ("spl", "sun public", "sun ", "1.0"),
    ("sspl", "server side public", "server side", "1"),
    ("upl", "universal permissive", "universal", "1.0"),
    ("vim", "vim", "vim", ""),
    ("w3c", "w3c(?: software(?: notice and)?)?", "w3c", ""),
    ("wtfpl", "do what the fuck you want to public", "what the", "2"),
    ("zlib", "zlib(?: libpng)?", "zlib", ""),
    ("zpl", "zope public", "zope", "1.1 2.0 2.1"),
)

#: Short names that stand for a license without the word, with their versions.
SHORT_NAMES = (("agpl", "1 3"), ("gpl", "1 2 3"), ("lgpl", "2 2.1 3"))

#: License, a literal of the sentence, and a sentence that stands in its text or its notice.
SENTENCES = (
    ("agpl", "interacting", "interacting with it remotely through a computer network"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("artistic-2.0", "verbatim", "permitted to copy and distribute verbatim copies of this license document but changing"),
    ("boost-1.0", "accompanying", "obtaining a copy of the software and accompanying documentation covered by this license"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", "used to endorse or promote products derived from this software without specific prior"),
    ("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("cc0", "waived", "waived all copyright and related or neighboring rights"),
    ("epl", "accompanying", "the accompanying materials are made available under the terms of the eclipse"),
    ("gpl", "redistribute", "redistribute it and or modify it under the terms of the gnu general public"),
    ("isc", "any purpose", "use copy modify and or distribute this software for any purpose with or without fee"),
    ("lgpl", "redistribute", "redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public"),
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mpl-2.0", "source code form", "this source code form is subject to the terms of the mozilla public"),
    ("ofl-1.1", "font software", "the font software may be sold as part of a larger software package"),
    ("public-domain", "public domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "held liable", "in no event will the authors be held liable for any damages arising from the use of this"),
)

#: Phrases that name a license beyond doubt; a longer signature around one does not hide its label.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

#: How sure each kind of signature is, the most trusted first.
STRENGTH = {"sentence": 1.0, "identifier": 0.95, "version": 0.9, "grant": 0.8, "mention": 0.6, "phrase": 0.5}

_LICENSE = "licen[cs]es?"
_GRANT = "(?:licen[cs]ed|released|distributed|published|available|offered) (?:under|by) (?:the )?(?:terms of (?:the )?)?"


@dataclass(frozen=True)
class Signature:
    """The expression of one license; every match holds both literals, ``hint`` and ``keyword``."""

    kind: str
    label: str
    hint: str
    keyword: str
    pattern: str


def _version(number: str) -> str:
    """A version as words. A final zero may be left out, and no other number may follow."""
    parts = number.split(".")
    if len(parts) == 1:
        parts.append("0")
    tail = "(?: 0)?" if parts[-1] == "0" else f" {parts[-1]}"
    return f"(?:version |v ?)?{' '.join(parts[:-1])}{tail}(?! [0-9])"


def _named(label: str, called: str, hint: str, keyword: str, versions: str) -> list[Signature]:
    """Identifier, versions and grant of a license that is ``called`` by an expression."""
    code = "(?:cc by(?: [a-z]{2}){0,2}|cc0)" if label == "cc" else label
    found = [
        Signature("identifier", label, "licen", "spdx", f"spdx license identifier {code}"),
        Signature("grant", label, hint, keyword, f"{_GRANT}(?:gnu )?{called}"),
    ]
    for number in versions.split():
        own, words = f"{label}-{number}", _version(number)
        found += [
            Signature("identifier", own, "licen", "spdx", f"spdx license identifier {code} {words}"),
            Signature("version", own, hint, keyword, f"{called} {words}"),
        ]
    return found


def _signatures() -> list[Signature]:
    found = [Signature("sentence", label, literal, literal, text) for label, literal, text in SENTENCES]
    for label, name, keyword, versions in NAMES:
        found += _named(label, f"{name} {_LICENSE}", "licen", keyword, versions)
        found.append(Signature("mention", label, "licen", keyword, f"{name} {_LICENSE}"))
    for label, versions in SHORT_NAMES:
        found += _named(label, label, "gpl", label, versions)
    found += [Signature("phrase", label, "licen", text, text) for label, text in PHRASES]
    order = list(STRENGTH)
    return sorted(dict.fromkeys(found), key=lambda signature: order.index(signature.kind))


SIGNATURES = tuple(_signatures())
