"""The licence signatures: names per licence, and the phrases a name occurs in."""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A regular expression over lower-case words, each with one space on either side."""

    label: str
    pattern: str
    priority: int
    confidence: float


# Label, and a pattern for the words of the licence's name (version included
# where the licence has versions; "2 0" is how "2.0" reads as words).
NAMES = [
    ("0bsd", "(0bsd|zero clause bsd|bsd zero clause)"),
    ("afl-3.0", "academic free( license)? (v|version )?3 0"),
    ("agpl", "(gnu )?affero general public"),
    ("agpl-3.0", "((gnu )?affero general public( license)?( v| version)? ?3( 0)?|agpl ?v?3( 0)?)"),
    ("apache", "apache( software)?"),
    ("apache-1.1", "apache( software)?( license)?( v| version)? ?1 1"),
    ("apache-2.0", "apache( software)?( license)?( v| version)? ?2( 0)?"),
    ("artistic-1.0", "artistic( license)?( v| version)? ?1 0"),
    ("artistic-2.0", "artistic( license)?( v| version)? ?2 0"),
    ("bsd", "bsd( style)?"),
    ("bsd-2-clause", "(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "(bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsl-1.0", "(boost software( license)?( version)?( 1 0)?|bsl 1 0)"),
    ("busl-1.1", "(business source( license)?( 1 1)?|busl 1 1)"),
    ("cc-by", "(cc by|creative commons attribution)"),
    ("cc-by-4.0", "(cc by 4 0|creative commons attribution 4 0( international)?)"),
    ("cc-by-nc", "(cc by nc|creative commons attribution non ?commercial)"),
    ("cc-by-nc-4.0", "(cc by nc 4 0|creative commons attribution non ?commercial 4 0( international)?)"),
    ("cc-by-nc-nd", "(cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s)"),
    ("cc-by-nc-sa", "(cc by nc sa|creative commons attribution non ?commercial share ?alike)"),
    ("cc-by-nd", "(cc by nd|creative commons attribution no ?deriv(ative)?s)"),
    ("cc-by-sa", "(cc by sa|creative commons attribution share ?alike)"),
    ("cc-by-sa-4.0", "(cc by sa 4 0|creative commons attribution share ?alike 4 0( international)?)"),
    ("cc0-1.0", "(cc0( 1 0)?|cc zero|creative commons zero)"),
    ("cddl-1.0", "(common development and distribution( license)?( 1 0)?|cddl( 1 0)?)"),
    ("cecill-2.1", "cecill( 2 1)?"),
    ("cpal-1.0", "common public attribution"),
    ("cpl-1.0", "common public"),
    ("ecl-2.0", "educational community"),
    ("epl-1.0", "(eclipse public( license)?( v| version)? ?1 0|epl 1 0)"),
    ("epl-2.0", "(eclipse public( license)?( v| version)? ?2 0|epl 2 0)"),
    ("eupl-1.2", "(european union public|eupl( 1 2)?)"),
    ("gfdl", "(gnu )?free documentation"),
    ("gpl", "(gnu )?(general public|gpl)"),
    ("gpl-1.0", "(gnu )?(general public( license)?( v| version)? ?1( 0)?|gpl ?v?1( 0)?)"),
    ("gpl-2.0", "(gnu )?(general public( license)?( v| version)? ?2( 0)?|gpl ?v?2( 0)?)"),
    ("gpl-3.0", "(gnu )?(general public( license)?( v| version)? ?3( 0)?|gpl ?v?3( 0)?)"),
    ("isc", "(isc|internet systems consortium)"),
    ("lgpl", "(gnu )?((lesser|library) general public|lgpl)"),
    ("lgpl-2.1", "(gnu )?(lesser general public( license)?( v| version)? ?2 1|lgpl ?v?2 1)"),
    ("lgpl-3.0", "(gnu )?(lesser general public( license)?( v| version)? ?3( 0)?|lgpl ?v?3( 0)?)"),
    ("lppl-1.3c", "latex project public"),
    ("mit", "(mit|expat)"),
    ("mit-0", "(mit 0|mit no attribution)"),
    ("mpl", "mozilla public"),
    ("mpl-1.1", "(mozilla public( license)?( v| version)? ?1 1|mpl 1 1)"),
    ("mpl-2.0", "(mozilla public( license)?( v| version)? ?2 0|mpl 2 0)"),
    ("ms-pl", "(microsoft public|ms pl)"),
    ("ms-rl", "(microsoft reciprocal|ms rl)"),
    ("ncsa", "(university of illinois ncsa open source|ncsa)"),
    ("odbl-1.0", "(open database|odbl( 1 0)?)"),
    ("odc-by-1.0", "(open data commons attribution|odc by)"),
    ("ofl-1.1", "(sil open font|ofl 1 1)"),
    ("openssl", "openssl"),
    ("osl-3.0", "open software( license)?( v| version)? ?3 0"),
    ("php-3.01", "php( license)?( v| version)? ?3 01"),
    ("postgresql", "postgresql"),
    ("psf-2.0", "python software foundation"),
    ("ruby", "ruby"),
    ("sspl-1.0", "(server side public|sspl)"),
    ("unicode", "unicode( data files and software| inc)?"),
    ("unlicense", "(unlicense|the unlicense)"),
    ("upl-1.0", "(universal permissive|upl 1 0)"),
    ("vim", "vim"),
    ("w3c", "w3c( software( and document)?)?"),
    ("wtfpl", "(wtfpl|do what the fuck you want to public)"),
    ("zlib", "(zlib|zlib libpng)"),
    ("zpl-2.1", "zope public"),
]

GRANTED = "(licen[sc]ed|released|distributed|available|published|provided|made available|redistribute it)( \\w+)? under( the)?( terms of( the)?)?"

# How a name may stand in a text, from the surest to the weakest.
FORMS = [
    (" spdx license identifier {name} ", 40, 1.0),
    (" {granted} {name}( public)?( licen[sc]e)? ", 30, 0.95),
    (" {name} licen[sc]e ", 20, 0.8),
    (" licen[sc]e {name} ", 10, 0.6),
]

# A name with a version after it needs no other words around it.
VERSION = "( v| version)? ?"

# The licences' own wording: label, a keyword, and words of its text or notice that
# contain the keyword. A notice that also names the licence outranks the bare name.
TEXTS = [
    ("apache-1.1", "apache", "this product includes software developed by the apache software foundation"),
    ("apache-2.0", "license", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "license", "unless required by applicable law or agreed to in writing software distributed under the license"),
    ("apache-2.0", "license", "perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("artistic-1.0", "under", "the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2.0", "license", "this license establishes the terms under which a given free software package may be copied"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("bsd", "copyright", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "copyright", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "endorse", "the names of its contributors may be used to endorse or promote products"),
    ("bsd-4-clause", "acknowledgement", "all advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("bsl-1.0", "permission", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("busl-1.1", "licensor", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use"),
    ("cc0-1.0", "copyright", "has waived all copyright and related or neighboring rights"),
    ("cc0-1.0", "domain", "has dedicated the work to the public domain by waiving all of his or her rights"),
    ("cddl-1.0", "license", "subject to the terms of the common development and distribution license"),
    ("cecill-2.1", "license", "governed by the cecill license under french law and abiding by the rules of distribution of free software"),
    ("cpl-1.0", "license", "provided under the terms of this common public license"),
    ("epl", "eclipse", "made available under the terms of the eclipse public license"),
    ("epl", "eclipse", "provided under the terms of this eclipse public license"),
    ("gfdl", "permission", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation"),
    ("gpl", "licenses", "the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3.0", "license", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3.0", "license", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("isc", "permission", "permission to use copy modify and or distribute this software for any purpose"),
    ("lgpl-2.1", "license", "either version 2 1 of the license or at your option any later version"),
    ("lgpl-3.0", "license", "gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("lppl-1.3c", "license", "distributed and or modified under the conditions of the latex project public license"),
    ("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "permission", "the above copyright notice and this permission notice shall be included in all copies"),
    ("mit", "sublicense", "use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit", "copyright", "in no event shall the authors or copyright holders be liable for any claim damages or other liability"),
    ("mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("odbl-1.0", "license", "any rights in individual contents of the database are licensed under the database contents license"),
    ("ofl-1.1", "licensed", "the ofl allows the licensed fonts to be used studied modified and redistributed freely"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("php-3.01", "php", "this product includes php software freely available from"),
    ("psf-2.0", "licensee", "psf is making python available to licensee on an as is basis"),
    ("public-domain", "domain", "(released|dedicated|placed) (in)?to the public domain"),
    ("unicode", "permission", "permission is hereby granted free of charge to any person obtaining a copy of the unicode data files"),
    ("unlicense", "domain", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "copyright", "in jurisdictions that recognize copyright laws the author or authors of this software dedicate any and all copyright"),
    ("upl-1.0", "permission", "subject to the condition set forth below permission is hereby granted to any person obtaining a copy"),
    ("w3c", "permission", "permission to copy modify and distribute this work with or without modification for any purpose and without fee or royalty"),
    ("wtfpl", "license", "everyone is permitted to copy and distribute verbatim or modified copies of this license document"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty"),
    ("zlib", "permission", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("zlib", "misrepresented", "altered source versions must be plainly marked as such and must not be misrepresented"),
]

# No match of any rule is longer.
MAX_WORDS = 24


class Signature(NamedTuple):
    """Rules of which none matches where the pattern ``needs`` does not."""

    needs: str
    rules: list[Rule]


def signatures() -> list[Signature]:
    """Every name in every form, then the licences' own wording."""
    named = [Signature(f" {name} ", [Rule(label, form.format(name=name, granted=GRANTED), priority, confidence)
                                     for form, priority, confidence in FORMS]
                       + [Rule(label, f" {name} ", 25, 0.85)] * (VERSION in name)) for label, name in NAMES]
    worded = [Signature(f" {words} ", [Rule(label, f" {words} ", 35, 0.9)]) for label, _, words in TEXTS]
    return [*named, *worded, Signature(" all rights reserved ", [Rule("proprietary", " all rights reserved ", 5, 0.5)])]


# Every match of a rule holds one of these words, or words that begin with one of
# these pairs: what the forms and texts say around a name, and how the versioned
# names start, which stand alone.
KEYWORDS = sorted({
    "license", "licence", "licensed", "licenced", "under", "reserved",
    "affero", "agpl", "agpl3", "agplv3", "apache", "apache1", "apache2", "artistic", "artistic1", "artistic2", "eclipse", "epl",
    "gpl", "gpl1", "gpl2", "gpl3", "gplv1", "gplv2", "gplv3", "lgpl", "lgpl2", "lgpl3", "lgplv2", "lgplv3", "mozilla", "mpl", "php", "php3",
    *(keyword for _, keyword, _ in TEXTS)})
KEYWORD_PAIRS = (("general", "public"), ("open", "software"))

# The same for whole texts in any case, before any other work. It may find more.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
KEYWORD_IN_TEXT = (
    "(?i)licen[sc]|permission|redistribution|warranty|copyright|endorse|acknowledgement|misrepresented|openssl|affero|apache|artistic|eclipse|mozilla|gpl|(?<![a-z0-9])(under|epl|mpl|php3?)(?![a-z0-9])|"
    + "|".join(BETWEEN_WORDS.join(pair) for pair in (("public", "domain"), ("rights", "reserved"), *KEYWORD_PAIRS)))
