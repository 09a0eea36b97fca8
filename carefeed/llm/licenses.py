"""Licence notices in text, by patience alignment with templates.

Words that are unique in both text and template are anchors. The longest run of
anchors in the same order in both is kept, and the gaps between them are aligned
the same way, down to equal ends. Coverage is the aligned share of the template.

A whole document has few unique words, so alignment looks at stretches of it: the
places where enough of a template's words stand close together to reach the coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carefeed.llm.words import words_of

#: Notices by licence: short statements, and passages by which files and full licence texts name their licence.
NOTICES = {
    "AGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "Artistic-1.0": (
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC0-1.0": (
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights "
        "upon the creator and subsequent owner(s) of an original work of authorship and/or a database",
    ),
    "GFDL-1.2": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.2",
    ),
    "GFDL-1.3": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License, Version 1.3",
    ),
    "GPL-1.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 1, or",
    ),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "LGPL-2.0": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General "
        "Public License as published by the Free Software Foundation; either version 2 of the License",
    ),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License",
    ),
    "LGPL-3.0": (
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the "
        "GNU General Public License, supplemented by the additional permissions listed below",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ),
    "MPL-1.1": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use "
        "this file except in compliance with the License",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
}
COVERAGE = 0.9
SCANNED_TEXTS = 2048
FOUND = "array<struct<license:string,coverage:double,first_word:bigint,last_word:bigint>>"


def patience_pairs(a: list, b: list) -> list[tuple[int, int]]:
    """Aligned places of two word lists, in order."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        anchors = [(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place]
        kept = longest_rising(anchors)
        if kept:
            pairs += kept
            edges = [(a0 - 1, b0 - 1), *kept, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False)]
    return sorted(pairs)


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence whose second numbers rise, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for n, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1] = [value]
        piles[pile : pile + 1] = [n]
    chain, at = [], piles[-1] if piles else -1
    while at >= 0:
        chain.append(pairs[at])
        at = before[at]
    return chain[::-1]


def stretches(member: np.ndarray, owner: np.ndarray, span: int, least: int) -> list[tuple[int, int]]:
    """Runs of words in which some ``span`` words of one text hold ``least`` members."""
    places = np.flatnonzero(member)
    if len(places) < least:
        return []
    first, last = places[: len(places) - least + 1], places[least - 1 :]
    dense = (last - first < span) & (owner[first] == owner[last])
    found: list[tuple[int, int]] = []
    for begin, end in zip(first[dense], last[dense] + 1, strict=True):
        if found and begin < found[-1][1] and owner[begin] == owner[found[-1][0]]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((begin, end))
    return found


def promising(words: list, template: list, least: int, deciding: set[int]) -> list[int]:
    """Places from which twice the template's length holds its ``deciding`` words and ``least`` of all.

    Each word counts as often as the template has it.
    """
    full = Counter(template)
    missing, held, places, ahead = Counter(template), 0, [], 0
    needed = {template[j] for j in deciding}
    for begin, word in enumerate(words):
        while ahead < min(begin + 2 * len(template), len(words)):
            held += missing[words[ahead]] > 0
            missing[words[ahead]] -= 1
            ahead += 1
        if held >= least and all(missing[w] < full[w] for w in needed):
            places.append(begin)
        missing[word] += 1
        held -= missing[word] > 0
    return places


def notices_within(words: list, template: list, least: int, deciding: set[int]) -> list[tuple[int, int, int]]:
    """First word, last word and number of aligned words of each notice in a stretch.

    A notice reaches over at most twice its template's length, so alignment only ever looks that far. It must
    hold the ``deciding`` words of the template.
    """

    def aligned(begin: int, end: int) -> list[tuple[int, int]]:
        pairs = patience_pairs(words[begin:end], template)
        return [(begin + i, j) for i, j in pairs] if len(pairs) >= least and deciding <= {j for _, j in pairs} else []

    places = promising(words, template, least, deciding)
    found, parts = [], [(0, len(words))]
    while parts:
        start, end = parts.pop()
        for begin in places[bisect_left(places, start) : bisect_left(places, end - least + 1)]:
            pairs = aligned(begin, min(begin + 2 * len(template), end))
            if not pairs or pairs[-1][0] - pairs[0][0] + 1 >= 2 * least:
                # Repeated notices hide each other's anchors or are aligned as one: look at one notice's length at a time.
                at = pairs[0][0] if pairs else begin
                pairs = aligned(at, min(at + len(template), end)) or pairs
            if pairs:
                # The first place to succeed may not see the end of the notice.
                more = aligned(pairs[0][0], min(pairs[0][0] + 2 * len(template), end))
                if more and more[-1][0] - more[0][0] + 1 < 2 * least:
                    pairs = max(pairs, more, key=len)
                first, last = pairs[0][0], pairs[-1][0]
                found.append((first, last, len(pairs)))
                # The alignment may have taken a later notice, so others can stand on both sides.
                parts += [(max(start, begin - 2 * len(template)), first), (last + 1, end)]
                break
    return found


def _best(found: list[dict]) -> list[dict]:
    """Of notices that overlap, the one with the best coverage, then with most words; in the order of the text."""
    kept: list[dict] = []
    for one in sorted(found, key=lambda x: (-x["coverage"], -x["aligned"], x["first_word"], x["license"])):
        at = bisect_left(kept, one["first_word"], key=lambda x: x["first_word"])
        clear = (not at or kept[at - 1]["last_word"] < one["first_word"]) and (at == len(kept) or kept[at]["first_word"] > one["last_word"])
        if clear:
            kept.insert(at, one)
    return [{k: v for k, v in one.items() if k != "aligned"} for one in kept]


def licenses_in(texts: pa.Array, notices: dict[str, tuple[str, ...]], coverage: float) -> list[list[dict]]:
    """Notices found in each text, with the places of their first and last word."""
    templates = [(name, words_of(pa.array([t]))[0]) for name, group in notices.items() for t in group]
    known = pc.unique(pa.concat_arrays([w for _, w in templates]))
    words, owner = words_of(texts)
    ids = pc.fill_null(pc.index_in(words, known), -1).to_numpy(zero_copy_only=False)
    begins = np.searchsorted(owner, np.arange(len(texts)))
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for name, template in templates:
        wanted = pc.index_in(template, known).to_numpy(zero_copy_only=False)
        # Licences of one family differ by little more than the version.
        versions = set(np.flatnonzero(pc.match_substring_regex(template, "[0-9]")).tolist())
        least = int(np.ceil(coverage * len(wanted) - 1e-9))
        member = np.append(np.isin(np.arange(len(known)), wanted), False)[ids]
        for begin, end in stretches(member, owner, 2 * len(wanted), least):
            for first, last, aligned in notices_within(ids[begin:end].tolist(), wanted.tolist(), least, versions):
                text = owner[begin]
                place = {"first_word": int(begin + first - begins[text]), "last_word": int(begin + last - begins[text])}
                found[text].append({"license": name, "coverage": aligned / len(wanted), "aligned": aligned, **place})
    return [_best(f) for f in found]


def find_licenses(
    documents: DataFrame, text: str = "text", notices: dict | None = None, coverage: float = COVERAGE
) -> DataFrame:
    """``documents`` with ``licenses``: the notices in each text that cover enough of a template.

    Each has ``license``, ``coverage``, ``first_word`` and ``last_word`` (counted from 0).
    Version numbers must be those of the template, and of overlapping notices the one with the best coverage counts.
    Null and empty texts have none, repeated notices are listed each time, and an
    input column named ``licenses`` is replaced.
    """
    chosen = notices or NOTICES

    def scan(texts: pa.Array) -> pa.Array:
        found = []
        for at in range(0, len(texts), SCANNED_TEXTS):
            found += licenses_in(texts.slice(at, SCANNED_TEXTS), chosen, coverage)
        place = {"first_word": pa.int64(), "last_word": pa.int64()}
        return pa.array(found, pa.list_(pa.struct({"license": pa.string(), "coverage": pa.float64(), **place})))

    return documents.withColumn("licenses", F.arrow_udf(scan, FOUND)(F.col(text).cast("string")))
