"""Signatures of software and content licences, as regular expressions over lower-case words.

``NAMES`` has, by label, a keyword and how the licence is named. Every spelling of the name
holds the keyword, as the label's rules are tried only on texts with it. ``PHRASINGS`` are the
ways in which texts refer to a licence. Each name in each phrasing is a rule, and so is each of
``BODIES``, parts of the licences' own texts. Words are joined
by single spaces; one also stands before the first word and after the last.
"""

from __future__ import annotations

from dataclasses import dataclass

_V = "(?: licen[sc]e)?(?: version | v ?| )"

#: Label: (keyword, pattern of the name).
NAMES = {
    "0bsd": ("bsd", "(?:zero clause bsd|0bsd)"),
    "afl-3": ("academic free", f"academic free{_V}3(?: 0)?"),
    "agpl-3": ("affero", f"(?:gnu )?affero general public{_V}3(?: 0)?"),
    "agpl-3-short": ("agpl", "agpl(?: v| version)? ?v?3(?: 0)?"),
    "apache": ("apache", "apache(?: software)?"),
    "apache-1.1": ("apache", f"apache(?: software)?{_V}1 1"),
    "apache-2": ("apache", f"apache(?: software)?{_V}2(?: 0)?"),
    "artistic-2": ("artistic", f"artistic{_V}2(?: 0)?"),
    "bsd": ("bsd", "bsd"),
    "bsd-2-clause": ("bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    "bsd-3-clause": ("bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    "bsl-1": ("boost software", f"boost software{_V}1(?: 0)?"),
    "busl-1.1": ("business source", "business source licen[sc]e(?: 1 1)?"),
    "cc0": ("cc0", "cc0(?: 1 0)?"),
    "cc-by": ("creative commons", "creative commons attribution(?: [1-4] [05])?(?: international)?"),
    "cc-by-nc": ("creative commons", "creative commons attribution non ?commercial(?: [1-4] [05])?"),
    "cc-by-nc-short": ("cc by", "cc by nc(?: [1-4] [05])?"),
    "cc-by-nc-nd": ("cc by", "cc by nc nd(?: [1-4] [05])?"),
    "cc-by-nc-sa": ("cc by", "cc by nc sa(?: [1-4] [05])?"),
    "cc-by-nd": ("cc by", "cc by nd(?: [1-4] [05])?"),
    "cc-by-sa": ("cc by", "cc by sa(?: [1-4] [05])?"),
    "cc-by-sa-long": ("creative commons", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    "cc-by-short": ("cc by", "cc by(?: [1-4] [05])?"),
    "cddl-1": ("cddl", "cddl(?: 1 [01])?"),
    "cecill-2.1": ("cecill", "cecill(?: v| version)?(?: 2 1)?"),
    "ecl-2": ("educational community", f"educational community{_V}2(?: 0)?"),
    "epl-2-short": (" epl", "epl ?v?2(?: 0)?"),
    "epl-2": ("eclipse public", f"eclipse public{_V}2(?: 0)?"),
    "eupl-1.2": ("eupl", "eupl(?: v| version)?(?: 1 2)?"),
    "gfdl-1.3": ("free documentation", f"gnu free documentation{_V}1 3"),
    "gpl": ("general public", "(?:gnu )?general public"),
    "gpl-2": ("general public", f"(?:gnu )?general public{_V}2(?: 0)?"),
    "gpl-3": ("general public", f"(?:gnu )?general public{_V}3(?: 0)?"),
    "gpl-2-short": (" gpl", "(?:gnu )?gpl(?: version)? ?v?2(?: 0)?"),
    "gpl-3-short": (" gpl", "(?:gnu )?gpl(?: version)? ?v?3(?: 0)?"),
    "gpl-short": (" gpl", "(?:gnu )?gpl"),
    "isc": (" isc ", "isc"),
    "lgpl-2.1": ("lesser", f"(?:gnu )?lesser general public{_V}2 1"),
    "lgpl-3": ("lesser", f"(?:gnu )?lesser general public{_V}3(?: 0)?"),
    "lgpl-2.1-short": ("lgpl", "(?:gnu )?lgpl(?: version)? ?v?2 1"),
    "lgpl-3-short": ("lgpl", "(?:gnu )?lgpl(?: version)? ?v?3(?: 0)?"),
    "lgpl-short": ("lgpl", "(?:gnu )?lgpl"),
    "lppl-1.3": ("latex project", f"latex project public{_V}1 3c?"),
    "mit": (" mit ", "mit"),
    "mpl-1.1": ("mozilla public", f"mozilla public{_V}1 1"),
    "mpl-2-short": (" mpl", "mpl ?v?2(?: 0)?"),
    "mpl-2": ("mozilla public", f"mozilla public{_V}2(?: 0)?"),
    "ms-pl": ("microsoft public", "microsoft public"),
    "ncsa": ("illinois", "(?:university of )?illinois(?: ncsa)?(?: open source)?"),
    "odbl-1": ("odbl", "odbl(?: 1 0)?"),
    "ofl-1.1": ("open font", f"(?:sil )?open font{_V}1 1"),
    "osl-3": (" osl ", "osl(?: 3 0)?"),
    "postgresql": ("postgresql", "postgresql"),
    "psf-2": ("python software", "python software foundation(?: licen[sc]e)?(?: version)?(?: 2)?"),
    "unlicense": ("unlicense", "unlicense"),
    "upl-1": ("universal permissive", "universal permissive(?: licen[sc]e)?(?: 1 0)?"),
    "wtfpl": ("wtfpl", "wtfpl"),
    "zlib": ("zlib", "zlib(?: libpng)?"),
}
#: Labels that name one licence in two ways.
SAME = {
    "agpl-3-short": "agpl-3",
    "cc-by-nc-short": "cc-by-nc",
    "cc-by-sa-long": "cc-by-sa",
    "cc-by-short": "cc-by",
    "epl-2-short": "epl-2",
    "gpl-2-short": "gpl-2",
    "gpl-3-short": "gpl-3",
    "gpl-short": "gpl",
    "lgpl-2.1-short": "lgpl-2.1",
    "lgpl-3-short": "lgpl-3",
    "lgpl-short": "lgpl",
    "mpl-2-short": "mpl-2",
}
#: Names that also mean something else, such as a university or an airport.
AMBIGUOUS = ("isc", "mit", "ncsa", "osl-3")

#: How the texts of licences themselves begin or go on: keywords, labels and patterns.
BODIES = [
    ("free of charge to any person", "mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("redistribution and use in source", "bsd", "redistribution and use in source and binary forms"),
    ("with or without fee", "isc", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("for use reproduction and distribution", "apache-2", "terms and conditions for use reproduction and distribution"),
    ("this source code form is subject", "mpl-2", "this source code form is subject to the terms of the mozilla public license v ?2 0"),
    ("terms and conditions for copying distribution", "gpl-2", "terms and conditions for copying distribution and modification"),
    ("free copyleft license for software", "gpl-3", "gnu general public license is a free copyleft license for software"),
]

#: A name by itself says enough if it ends with its version.
VERSIONED = "{name}(?<=[0-9]c?)"
#: Some names are telling without their version, in a text that speaks of licences.
BARE = "{name}"
#: What is offered under a name need not be under its licence.
OFFERED = "(?:published|available|provided) under (?:the )?(?:terms of the )?{name}(?: licen[sc]e)?"
#: (Confidence, pattern around the name), most telling first.
PHRASINGS = [
    (1.0, "spdx licen[sc]e identifier {name}"),
    (0.95, "(?:dual |re)?licen[sc]ed under (?:the )?(?:terms of the )?{name}(?: public)?(?: licen[sc]e)?"),
    (0.9, "(?:released|distributed) under (?:the )?(?:terms of the )?{name}(?: licen[sc]e)?"),
    (0.9, OFFERED),
    (0.85, "under (?:the )?(?:terms of the )?{name} licen[sc]e"),
    (0.8, "subject to (?:the )?(?:terms of the )?{name}(?: licen[sc]e)?"),
    (0.6, "(?:see|read) the {name} licen[sc]e"),
    (0.5, "{name} licen[sc]e"),
    (0.5, VERSIONED),
    (0.5, BARE),
]

#: Phrases that count wherever they stand: their keywords and labels.
PHRASES = {
    "under the mit license": (" mit ", "mit"),
    "apache license version 2": ("apache", "apache-2"),
    "cc by nc": ("cc by", "cc-by-nc"),
}
#: A text without any of these parts speaks of no licence: all that it can hold is a name with
#: its version, or a licence's own text. Each phrase, and each phrasing but ``VERSIONED`` and
#: ``BARE``, has one of them.
HINTS = ("licen", "under ", "subject to ", "cc by nc")


@dataclass(frozen=True)
class Signature:
    """A rule. Of detections in the same place, that of lowest ``rank`` stays. One that is
    ``hinted`` is tried only on texts with one of ``HINTS``."""

    rank: int
    label: str
    keyword: str
    pattern: str
    confidence: float
    phrase: bool = False
    hinted: bool = False


def signatures() -> list[Signature]:
    """All rules in their order: fixed phrases, licence texts, then phrasings from telling to vague."""
    rules = [(label, keyword, phrase, 0.9, True, True) for phrase, (keyword, label) in PHRASES.items()]
    rules += [(label, keyword, body, 0.9, False, False) for keyword, label, body in BODIES]
    for confidence, around in PHRASINGS:
        for label, (keyword, name) in NAMES.items():
            label = SAME.get(label, label)
            if around in (OFFERED, BARE) and label in AMBIGUOUS:
                continue
            if around not in (VERSIONED, BARE) or label[-1].isdigit():
                rules.append((label, keyword, around.format(name=name), confidence, False, around != VERSIONED))
    return [Signature(rank, *rule) for rank, rule in enumerate(rules)]
