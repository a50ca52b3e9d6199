"""License notices in texts, by MinHash of overlapping windows and exact containment."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Short license notices.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT license.",
}
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution."
)
#: The headers that licenses ask for, and what opens or makes up the text of the short ones.
TEXTS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software "
        "is furnished to do so, subject to the following conditions:",
    ),
    ("MIT", "is licensed under the MIT license"),
    ("BSD-2-Clause", BSD_CONDITIONS),
    (
        "BSD-3-Clause",
        BSD_CONDITIONS + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    (
        "GPL-2.0",
        "is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    (
        "GPL-3.0",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-2.1",
        "is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    (
        "LGPL-3.0",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation; either version 3 of the License, or (at your option) any later version.",
    ),
    (
        "AGPL-3.0",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation; either version 3 of the License, or (at your option) any later version.",
    ),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
        "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means.",
    ),
    *[
        (f"CC-{code}-{version}", f"licensed under a Creative Commons {name} {version} {scope} License")
        for code, name in {
            "BY": "Attribution",
            "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
        for version, scope in (("4.0", "International"), ("3.0", "Unported"))
    ],
    *[(f"CC-{code}-{version}", f"licensed under CC {code} {version}") for code in ("BY", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND") for version in ("4.0", "3.0")],
]
SHINGLE_WORDS = 5
#: With these, windows of 0.8 similarity share a band with a probability of over 0.9999.
BANDS, ROWS = 10, 2


def _words(text: str) -> list[str]:
    return [word.strip(".,;:!?()[]\"'") for word in text.lower().split()]


def _shingles(words: list[str]) -> np.ndarray:
    """A hash of each run of five words; of all words, if there are fewer."""
    codes = np.fromiter((zlib.crc32(word.encode()) for word in words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        out = (out ^ codes[i : i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(31)
    return out


def _bands(shingles: np.ndarray, window: int, step: int) -> np.ndarray:
    """Band keys (windows x bands) of windows of ``window`` shingles, ``step`` apart."""
    window = min(window, len(shingles))
    starts = np.minimum(np.arange(0, len(shingles) - window + step, step), len(shingles) - window)
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for i in range(BANDS * ROWS):
        mixed = (shingles ^ np.uint64(i * 0xD1342543DE82EF95 & (1 << 64) - 1)) * np.uint64(0xC2B2AE3D27D4EB4F)
        mixed ^= mixed >> np.uint64(29)
        low, size = mixed, 1  # the least of ``size`` shingles from each place on
        while 2 * size <= window:
            low, size = np.minimum(low[: len(low) - size], low[size:]), 2 * size
        least = np.minimum(low[starts], low[np.minimum(starts + window, len(shingles)) - size])
        keys[:, i // ROWS] = keys[:, i // ROWS] * np.uint64(31) + least
    return keys


def _best(matches: list[tuple[int, int, int, str, int, float]]) -> list[tuple[str, int, float]]:
    """Of matches (shingles, first, last, license, word, containment) in the same place, the one with most shingles."""
    chosen: list[tuple[int, int, int, str, int, float]] = []
    for match in sorted(matches, key=lambda m: (-m[0], -m[5], m[1:5])):
        _, first, last, *_ = match
        shared = (min(last, b) - max(first, a) + 1 for _, a, b, *_ in chosen)
        if all(2 * both <= last - first + 1 for both in shared):
            chosen.append(match)
    return sorted((m[3:] for m in chosen), key=lambda m: (m[1], m[0]))


def license_matches(
    documents: DataFrame, notices: Iterable[tuple[str, str]] = (*NOTICES.items(), *TEXTS), containment: float = 0.8
) -> DataFrame:
    """Where texts hold at least ``containment`` of the five-word shingles of a license's wording.

    ``notices`` are licenses with their wordings.  Windows a little longer than a
    wording overlap so that one of them holds the whole of it.  Those that share a
    MinHash band with it are compared shingle by shingle; texts that hold too few
    of its shingles altogether are left out before.  Returns one row per document
    and place: doc_id, license, word (number of the first word of the window) and
    containment.  Licenses have much wording in common, so that of those found in
    one place, the one with most shingles counts.  A null text has no matches.
    """
    kind, notices = documents.schema["doc_id"].dataType.simpleString(), list(notices)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, seen = [], np.zeros(1 << 20, bool)
        for name, notice in notices:
            shingles = np.unique(_shingles(_words(notice)))
            step = max(1, len(shingles) // 8)
            templates.append((name, shingles, len(shingles) + step - 1, step, _bands(shingles, len(shingles), 1)[0]))
            seen[shingles & np.uint64(len(seen) - 1)] = True
        for batch in batches:
            rows = [[], [], [], []]
            for i, text in enumerate(batch.column(1)):
                words = _words(text.as_py() or "")
                if not words:
                    continue
                shingles, known, matches = _shingles(words), {}, []
                present = shingles[seen[shingles & np.uint64(len(seen) - 1)]]
                if not len(present):
                    continue
                for name, own, window, step, bands in templates:
                    if np.isin(own, present).mean() < containment:
                        continue
                    if (window, step) not in known:
                        known[window, step] = _bands(shingles, window, step)
                    hits = np.flatnonzero((known[window, step] == bands).any(axis=1))
                    for start in np.minimum(hits * step, max(len(shingles) - window, 0)).tolist():
                        here = shingles[start : start + window]
                        share = float(np.isin(own, here).mean())
                        if share >= containment:
                            places = start + np.flatnonzero(np.isin(here, own))
                            matches.append((round(share * len(own)), int(places[0]), int(places[-1]), name, start, share))
                for match in _best(matches):
                    for column, value in zip(rows, (i, *match)):
                        column.append(value)
            ids = batch.column(0).take(pa.array(rows[0], pa.int64()))
            kinds = (pa.string(), pa.int64(), pa.float64())
            yield pa.record_batch([ids, *map(pa.array, rows[1:], kinds)], ["doc_id", "license", "word", "containment"])

    schema = f"doc_id {kind}, license string, word long, containment double"
    return documents.select("doc_id", "text").mapInArrow(found, schema)
