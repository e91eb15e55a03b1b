"""Find license notices in texts by MinHash over overlapping windows.

Windows as long as a template, at half its length from each other, are hashed in
bands of one minimum each. With BANDS bands, a window that shares a third of its
shingles with a template misses it with a probability below one in a million. Each
template found is then verified: the exact share of its shingles that stand in the
text around the window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.words import NOT_ALPHANUMERIC, batch_words, mix, window_hashes

#: Words of a shingle, bands of a window, and the share of a template's shingles (in percent) that make a match.
SHINGLE, BANDS, LEAST_PERCENT = 5, 36, 80

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = "under the terms of the GNU {} License as published by"
_GNU_VERSION = _GNU + " the Free Software Foundation, either version {} of the License"

#: Notices and characteristic passages of common licenses; a name without a version stands for any.
TEMPLATES = {
    "AGPL": [_GNU.format("Affero General Public")],
    "AGPL-3.0": [
        _GNU_VERSION.format("Affero General Public", "3"),
        "specifically designed to ensure cooperation with the community in the case of network server software",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that"],
    "BSD-3-Clause": ["may be used to endorse or promote products derived from this software without specific prior written permission"],
    "BSL-1.0": ["to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "CC0-1.0": ["Licensed under CC0 1.0", "has waived all copyright and related or neighboring rights to"],
    **{f"CC-{k}-4.0": [f"Licensed under CC {k} 4.0", f"licensed under a Creative Commons {v} 4.0 International License"] for k, v in _CREATIVE_COMMONS.items()},
    **{f"CC-{k}-3.0": [f"Licensed under CC {k} 3.0", f"licensed under a Creative Commons {v} 3.0 Unported License"] for k, v in _CREATIVE_COMMONS.items()},
    "CDDL": ["subject to the terms of the Common Development and Distribution License"],
    "EPL": ["made available under the terms of the Eclipse Public License", "provided under the terms of this Eclipse Public License"],
    "GFDL": ["under the terms of the GNU Free Documentation License"],
    "GPL": [_GNU.format("General Public")],
    "GPL-2.0": [_GNU_VERSION.format("General Public", "2"), "it may be distributed under the terms of this General Public License"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        _GNU_VERSION.format("General Public", "3"),
        "The GNU General Public License is a free, copyleft license",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "LGPL": [_GNU.format("Lesser General Public"), _GNU.format("Library General Public")],
    "LGPL-2.1": [
        _GNU_VERSION.format("Lesser General Public", "2.1"),
        "the Lesser General Public License, applies to some specially designated software packages",
    ],
    "LGPL-3.0": [
        _GNU_VERSION.format("Lesser General Public", "3"),
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    "OFL-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": ["In no event will the authors be held liable for any damages arising from the use of this software"],
}


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """doc_id, license, template, first word, end word and percent of every notice in docs (doc_id and text).

    Words are lower-cased runs of letters and digits. A null or empty text has no
    notices; every row is scanned whole, repeated rows each time. templates need
    SHINGLE words at least and are sent to all tasks, so they must be few.
    """
    entries = [(name, text) for name, texts in (TEMPLATES if templates is None else templates).items() for text in texts]
    shingled = []
    for part in batch_words(pa.array([t for _, t in entries], pa.string()), NOT_ALPHANUMERIC, lower=True):
        shingled += [window_hashes(part.hashes[a:b], SHINGLE) for a, b in zip(part.bounds[:-1], part.bounds[1:], strict=True)]
    if any(len(s) == 0 for s in shingled):
        raise ValueError(f"a template needs at least {SHINGLE} words")
    known = np.unique(np.concatenate([np.zeros(0, np.uint64), *shingled]))
    names = ["doc_id", "license", "template", "start", "end", "percent"]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_pylist(), []
            for words in batch_words(batch.column(1), NOT_ALPHANUMERIC, lower=True):
                tokens, row = window_hashes(words.hashes, SHINGLE), words.row
                inside = words.room()[: len(tokens)] >= SHINGLE
                # Only windows with a shingle of some template can share a minimum with one.
                met = np.flatnonzero(known[np.minimum(np.searchsorted(known, tokens), len(known) - 1)] == tokens) if len(known) else np.zeros(0, np.int64)
                if not len(met):
                    continue
                for size in sorted({len(s) for s in shingled}):
                    starts = np.arange(0, len(tokens), max(1, size // 2))
                    starts = starts[np.searchsorted(met, starts + size) > np.searchsorted(met, starts)]
                    if not len(starts):
                        continue
                    place = np.minimum(starts[:, None] + np.arange(size), len(tokens) - 1)
                    # Shingles over a text's end never are a minimum.
                    minima = [np.where(inside[place], mix(tokens[place], k), np.uint64((1 << 64) - 1)).min(axis=1) for k in range(BANDS)]
                    for (name, text), own in zip(entries, shingled, strict=True):
                        if len(own) != size:
                            continue
                        hit = np.logical_or.reduce([m == mix(own, k).min() for k, m in enumerate(minima)])
                        seen = set()
                        for at in starts[hit].tolist():
                            first, last = max(0, at - size), min(len(tokens), at + 2 * size)
                            place = np.arange(first, last)[inside[first:last] & np.isin(tokens[first:last], own)]
                            for r in np.unique(row[place]):
                                mine = place[row[place] == r]
                                percent = 100 * len(np.unique(tokens[mine])) // len(np.unique(own))
                                span = (int(r), int(mine[0] - words.bounds[r]), int(mine[-1] - words.bounds[r]) + SHINGLE)
                                if percent >= LEAST_PERCENT and span not in seen:
                                    seen.add(span)
                                    found.append((ids[span[0] + words.first_row], name, text, *span[1:], int(percent)))
            columns = zip(*found, strict=True) if found else [()] * 6
            types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = "doc_id bigint, license string, template string, start bigint, end bigint, percent bigint"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, schema)
