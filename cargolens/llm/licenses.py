"""License notices in texts: MinHash bands over windows find candidates, containment confirms them.

Templates are the full texts of common licences, their standard headers and
the short phrases that name them.  Words are runs of letters and digits, so
punctuation and comment marks don't matter.

A text's windows overlap by half and are twice as long as the templates they
look for, so one of them holds a whole notice.  Such a window agrees with the
template in each of ``BANDS`` one-row bands with a chance of at least a
quarter, hence in some band with more than 0.9999.  A candidate counts if the
window holds enough of the template's word triples.  Where finds overlap, the
one that explains most of the text stays, so a licence isn't taken for one
whose text it contains or resembles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from cargolens.llm.common import by_size, share_code
from cargolens.llm.hashing import shingle_hashes, word_hashes

BANDS, SHINGLE, LEAST_HELD = 32, 3, 0.75
SHORTEST = 4
#: Notices of up to so many triples must hold every triple with a number, as those tell the version.
EXACT_NUMBERS = 64

_PUNCTUATION = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_WIDE_PUNCTUATION = re.compile("[\u00a0-\u00bf\u2000-\u206f\u3000-\u3003]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: Names by which texts refer to a licence, by SPDX identifier.
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "AGPL v3", "AGPLv3 license", "AGPL-3.0"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license", "Apache-2.0 license"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPL v2", "GPLv2 license", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPL v3", "GPLv3 license", "GPL-3.0"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "LGPL v2.1", "LGPL-2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "LGPL v3", "LGPLv3 license", "LGPL-3.0"),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense license",),
}
_LEADS = ("Licensed under the", "Released under the", "Distributed under the", "under the", "terms of the",
          "Licensed under", "Released under", "Distributed under", "available under")
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Standard headers and opening sentences, by SPDX identifier; ``BSD`` where the text breaks off before its conditions tell which.
HEADERS = {
    "Apache-2.0": ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
                "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    "MIT": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
}
_GNU = {"AGPL-3.0": ("Affero General", "3"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
        "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3")}


def _full_texts() -> dict[str, str]:
    """The stored texts, and those of close relatives with the passages in which they differ."""
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("cargolens.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")}
    network = ("13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, if you modify the "
               "Program, your modified version must prominently offer all users interacting with it remotely through a computer network an opportunity to receive "
               "the Corresponding Source of your version\n\n  14.")
    named = re.sub(r"GNU\s+General", "GNU Affero General", re.sub("GNU GENERAL", "GNU AFFERO GENERAL", texts["GPL-3.0"]))
    texts["AGPL-3.0"] = re.sub(r"13\. Use with.*?\n  14\.", network, named, flags=re.DOTALL)
    alike = texts["CC-BY-SA-4.0"]
    plain = re.sub(r"\n  b\. ShareAlike\..*?(?=\nSection 4)", "", alike, flags=re.DOTALL)
    for code, name in _CREATIVE_COMMONS.items():
        if code != "BY-SA":
            text = (alike if code.endswith("SA") else plain).replace("Attribution-ShareAlike", name)
            if "NC" in code:
                text = text.replace("Section 2 -- Scope.", "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary "
                                    "compensation.\n\nSection 2 -- Scope.")
            texts[f"CC-{code}-4.0"] = text
    return texts


def standard_notices() -> dict[str, list[str]]:
    """Templates of the common licences by SPDX identifier: full texts, headers, and phrases that name them."""
    notices = {name: [text] for name, text in _full_texts().items()}
    for name, headers in HEADERS.items():
        notices.setdefault(name, []).extend(headers)
    for name, (kind, version) in _GNU.items():
        notices.setdefault(name, []).extend(
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version." for work in ("program", "library"))
    for name, known in NAMES.items():
        notices[name].extend(f"{lead} {known}" for lead, known in product(_LEADS, known))
    for code, name in _CREATIVE_COMMONS.items():
        notices[f"CC-{code}-4.0"].extend(
            [f"{lead} {known}" for lead in ("Licensed under", "under", "under the", "under a")
             for known in (f"CC {code} 4.0", f"Creative Commons {name} 4.0 International License", f"Creative Commons {name} 4.0")]
            + [f"This work is licensed under a Creative Commons {name} 4.0 International License."])
    notices["GPL-3.0"].append("This work is licensed under the GNU General Public License, version 3.")
    for name in notices.keys() - {"BSD"}:
        notices[name].append(f"SPDX-License-Identifier: {name}")
    return notices


def _plain(text: str | None) -> str:
    """The text with punctuation as spaces."""
    return _WIDE_PUNCTUATION.sub(" ", text or "").encode("utf-8", "surrogatepass").translate(_PUNCTUATION).decode("utf-8", "surrogatepass")


def _place_in_text(text: str, places: Sequence[int]) -> list[int]:
    """For places among the plain words, those among the words between white space."""
    ends = np.cumsum([len(_WORD.findall(_plain(word))) for word in _WORD.findall(text)])
    return [int(p) for p in np.searchsorted(ends, places, side="right")]


_FACTORS = np.random.default_rng(9).integers(1, 1 << 62, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _fullest(found: set[tuple[float, int, int, str, float]]) -> list[tuple[int, str, float]]:
    """Of a text's finds ``(weight, begin, end, name, held)`` that overlap, the weightiest: ``(begin, name, held)``."""
    kept: list[tuple[int, int, str, float]] = []
    for _, begin, end, name, held in sorted(found, key=lambda x: (-x[0], *x[1:])):
        if all(end <= b or e <= begin for b, e, *_ in kept):
            kept.append((begin, end, name, held))
    return sorted((begin, name, held) for begin, _, name, held in kept)


class NoticeIndex:
    """Templates by window length, with their band values."""

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        pairs = sorted({(name, " ".join(_plain(t).lower().split())) for name, texts in notices.items() for t in texts})
        self.names = [name for name, _ in pairs]
        hashes, owners = shingle_hashes(*word_hashes([t for _, t in pairs]), SHINGLE)
        #: Each template's triples, ascending, with the place where each first stands, and those that a find must hold.
        self.sets, self.places, self.needed = [], [], []
        self.by_length: dict[int, list[int]] = {}
        for i, (_, text) in enumerate(pairs):
            own, place = np.unique(hashes[owners == i], return_index=True)
            numbers = np.array([any(c.isdigit() for c in w) for w in text.split()])
            told = np.array([numbers[p:p + SHINGLE].any() for p in place]) & (len(own) <= EXACT_NUMBERS)
            self.sets.append(own)
            self.places.append(place)
            self.needed.append(own[told])
            self.by_length.setdefault(max(SHORTEST, 1 << (len(own) - 1).bit_length()), []).append(i)
        self.bands = {length: [self._band(templates, factor) for factor in _FACTORS] for length, templates in sorted(self.by_length.items())}

    def _band(self, templates: list[int], factor: np.uint64) -> tuple[np.ndarray, dict[int, list[int]]]:
        """Which leading 16 bits the templates' least values have, and the templates by value."""
        least: dict[int, list[int]] = {}
        for i in templates:
            least.setdefault(int((self.sets[i] * factor).min()), []).append(i)
        leading = np.zeros(1 << 16, bool)
        leading[[value >> 48 for value in least]] = True
        return leading, least

    def _finds(self, i: int, hashes: np.ndarray) -> Iterator[tuple[float, int, int, str, float]]:
        """Places in a run of triples where template ``i`` stands."""
        own = self.sets[i]
        at = np.minimum(np.searchsorted(own, hashes), len(own) - 1)
        places = np.flatnonzero(own[at] == hashes)
        if len(places) < LEAST_HELD * len(own):
            return
        begins = places - self.places[i][at[places]]  # where the notice would begin by each triple
        order = np.argsort(begins, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(begins[order]) > len(own) // 2) + 1):
            triples = np.unique(hashes[places[part]])
            held = len(triples) / len(own)
            if held >= LEAST_HELD and np.isin(self.needed[i], triples).all():
                near = places[part][np.abs(begins[part] - np.median(begins[part])) <= max(4, len(own) // 8)]
                yield (2 * held - 1) * len(own), int(near.min()), int(near.max()) + SHINGLE, self.names[i], held

    def scan(self, texts: Sequence[str | None]) -> list[tuple[int, str, int, float]]:
        """Text number, licence, first word of the notice, share of it that the text holds."""
        hashes, owners = shingle_hashes(*word_hashes([_plain(t) for t in texts]), SHINGLE)
        found: dict[int, set[tuple[float, int, int, str, float]]] = {}
        if not len(hashes):
            return []
        text_starts = np.searchsorted(owners, np.arange(len(texts)))
        candidates = set()
        for band, factor in enumerate(_FACTORS):
            size, least = SHORTEST, np.minimum.reduceat(hashes * factor, np.arange(0, len(hashes), SHORTEST))
            for length, bands in self.bands.items():
                while size < length:  # twice as long stretches from pairs of shorter ones
                    least = np.minimum(least[::2], np.append(least[1::2], least[-1:] if len(least) % 2 else least[:0]))
                    size *= 2
                window = np.minimum(least, np.append(least[1:], least[-1]))
                leading, templates = bands[band]
                for w in np.flatnonzero(leading[window >> np.uint64(48)]):
                    candidates.update((int(w) * length, length, i) for i in templates.get(int(window[w]), ()))
        for start, length, i in candidates:
            part = slice(start, start + 2 * length)
            for owner in np.unique(owners[part]):
                mine = np.flatnonzero(owners[part] == owner)
                shift = int(start + mine[0] - text_starts[owner])
                for weight, begin, end, name, held in self._finds(i, hashes[part][mine]):
                    found.setdefault(int(owner), set()).add((weight, begin + shift, end + shift, name, held))
        rows = []
        for owner, finds in sorted(found.items()):
            kept = _fullest(finds)
            places = _place_in_text(texts[owner], [begin for begin, *_ in kept])
            rows += [(owner, name, place, held) for place, (_, name, held) in zip(places, kept)]
        return rows


def scan_licenses(documents: DataFrame, notices: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Every licence notice in the whole texts: ``doc_id, license, first_word, containment``.

    ``notices`` are templates by name, by default the ``standard_notices``.
    ``first_word`` counts from 0.  Texts without a notice, null and empty
    texts give no row; a text with several gives one for each place, and
    repeated documents give their rows repeatedly.
    """
    share_code(documents.sparkSession)
    index = NoticeIndex(standard_notices() if notices is None else notices)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in by_size(frames, "text", 1 << 21):
            ids = part["doc_id"].to_numpy()
            rows = [(ids[i], *found) for i, *found in index.scan(list(part["text"]))]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "first_word", "containment"])

    return documents.select("doc_id", "text").mapInPandas(scan, "doc_id long, license string, first_word long, containment double")
